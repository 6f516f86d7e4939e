"""Listing positions, against brute force."""

from __future__ import annotations

import os

from payspan.operators.ordering import with_position
from payspan.plans import jobs


def test_positions_follow_the_sort_with_nulls_first(spark):
    rows = [(k, v) for k, v in zip([3, None, 1, 2, 2, None, 5, 1], range(8))]
    df = spark.createDataFrame(rows, "k int, v int").repartition(3)
    out = sorted(with_position(df, ["k"]).collect(), key=lambda r: r["Position"])
    assert [r["Position"] for r in out] == list(range(1, 9))
    keys = [r["k"] for r in out]
    assert keys[:2] == [None, None] and keys[2:] == sorted(k for k in keys if k is not None)


def test_descending_positions_put_nulls_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("c",)], "name string")
    out = sorted(with_position(df, ["name"], descending=True).collect(), key=lambda r: r["Position"])
    assert [r["name"] for r in out] == ["c", "b", "a", None]


def test_listing_jobs_are_permutations_in_order(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    daily = jobs.wages_by_work_day_sorted(spark, root).collect()
    assert sorted(r["Position"] for r in daily) == list(range(1, len(daily) + 1))
    in_order = sorted(daily, key=lambda r: r["Position"])
    keys = [(r["Department"], r["EmployeeNumber"], r["PayBatchID"], r["GLAccount"]) for r in in_order]
    assert keys == sorted(keys)
    by_name = sorted(jobs.wages_by_batch_by_name(spark, root).collect(), key=lambda r: r["Position"])
    names = [r["EmployeeName"] for r in by_name]
    present = [n for n in names if n is not None]
    assert present == sorted(present, key=lambda s: s.encode(), reverse=True)


def test_hours_by_date_lists_every_line_in_date_order(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = jobs.employee_hours_by_date(spark, root).collect()
    assert [r["Position"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a["WorkDate"] <= b["WorkDate"] for a, b in zip(rows, rows[1:]))
    assert sorted(r["EarningDetailID"] for r in rows) == sorted(r["EarningDetailID"] for r in jobs.employee_hours_detail(spark, root).collect())
