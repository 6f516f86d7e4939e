"""Streams converge to the batch answer, drop repeated lines, and resume after a stop."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import edge_fixture as fx
from oracle import assert_same, duck
from payspan.operators.reference_sql import reference_sql
from payspan.plans import jobs
from payspan.sources.tables import PayrollTables, read_table
from payspan.streaming import jobs as S


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate files, in a fixed order, into ``folder``."""
    numbered = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/staging-{i}")
    return [f"{folder}/staging-{i}" for i in range(parts)]


def publish(staged, folder, prefix):
    """Move one staged part into the watched folder as a single new file."""
    files = [f for f in os.listdir(staged.removeprefix("file:")) if f.endswith(".parquet")]
    for n, f in enumerate(files):
        os.rename(os.path.join(staged, f), os.path.join(folder, f"{prefix}-{os.path.basename(staged)}-{n}.parquet"))


def test_daily_totals_resume_after_stop(spark, root, scratch):
    watched, stored = os.path.join(scratch, "incoming"), f"{scratch}/tables"
    os.makedirs(watched)
    lines, entries = read_table(spark, root, "earning_detail"), read_table(spark, root, "payroll_hours")
    for name in ("org_structure", "org_group"):
        read_table(spark, root, name).write.parquet(f"{stored}/{name}.parquet")
    tables = PayrollTables.parquet(spark, stored)
    # Deliver every line, plus a second copy of some lines in a later file.
    staged = split_into_files(lines, scratch, 3)
    repeats = lines.where(F.col("EarningDetailID") % 7 == 0)
    repeats.coalesce(1).write.parquet(f"{scratch}/staging-repeats")
    source = S.StreamSource(watched, "*.parquet", files_per_batch=1)
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    arrive = lambda which: entries.where(which).coalesce(1).write.mode("append").parquet(f"{stored}/payroll_hours.parquet")

    # Some time entries come after their lines, one part even after the last line; some come twice.
    arrive("PayrollHoursID % 3 = 0")
    publish(staged[0], watched, "ed")
    S.daily_wage_totals_stream(spark, source, tables, table, checkpoint)
    arrive("PayrollHoursID % 3 = 1 OR PayrollHoursID % 5 = 0")
    for part in staged[1:] + [f"{scratch}/staging-repeats"]:
        publish(part, watched, "ed")
    S.daily_wage_totals_stream(spark, source, tables, table, checkpoint)
    arrive("PayrollHoursID % 3 = 2")

    assert_same(S.read_daily_wage_totals(spark, tables, table), duck(root), reference_sql("streaming_daily_wage_totals"))


def test_daily_totals_count_a_repeated_micro_batch_once(spark):
    """Invented totals: the first try of batch 5 had changed one row, the second finds other lines."""
    day, other = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    money = lambda x: None if x is None else Decimal(x)
    stored = [("A", day, money("30"), 3, 5, money("10"), 1, "2024-03"), ("A", other, money("7"), 1, 5, None, 0, "2024-03"),
              ("B", day, money("4"), 2, 4, money("1"), 1, "2024-03"), ("B", dt.datetime(2024, 4, 1), money("9"), 1, 4, None, 0, "2024-04")]
    new = spark.createDataFrame([("A", day, money("25"), 3)], "Department string, WorkDay timestamp_ntz, Wages decimal(28,2), Lines bigint")
    rows = S._updated_totals(spark.createDataFrame(stored, S.TOTALS_SCHEMA), new, 5).collect()
    got = {(r["Department"], r["WorkDay"]): (r["Wages"], r["Lines"]) for r in rows}
    assert got == {("A", day): (money("35"), 4), ("A", other): (None, 0), ("B", day): (money("4"), 2)}


def test_daily_totals_sum_new_lines_once(spark):
    new = spark.range(3).selectExpr("'A' AS Department", "timestamp_ntz'2024-03-01' AS WorkDay", "CAST(id AS decimal(28,2)) AS Wages", "id AS Lines")
    updated = S._updated_totals(spark.createDataFrame([], S.TOTALS_SCHEMA), new, 0)
    assert updated._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1


def test_daily_totals_of_odd_entries(spark, scratch):
    """Made-up entries: copies that differ, a voided one, one without a day, and one that never comes."""
    day = fx.d(2024, 3, 1, 9)
    entry = lambda i, voided, worked=day: (i, 1, 1, 1, worked, None, voided, day, None)
    line = lambda i, entry, amount: (i, entry, 1, 1, 0, 1, "REG", fx.money(amount))
    frames = fx.frames(
        spark,
        payroll_hours=[entry(1, True), entry(1, False), entry(1, False), entry(2, True), entry(3, None), entry(4, False, None), entry(5, False)],
        earning_detail=[line(1, 1, "10.00"), line(1, 1, "10.00"), line(2, 1, None), line(3, 2, "1.00"), line(4, 3, "2.00"),
                        line(5, 4, "4.00"), line(6, 5, "20.00"), line(7, 6, "8.00"), line(8, None, "16.00"), line(None, 5, "40.00")],
    )
    frames["earning_detail"].write.parquet(f"{scratch}/lines")
    tables, table = PayrollTables.of(frames), f"{scratch}/table"
    S.daily_wage_totals_stream(spark, S.StreamSource(f"{scratch}/lines"), tables, table, f"{scratch}/checkpoint")
    totals = [tuple(r) for r in S.read_daily_wage_totals(spark, tables, table).collect()]
    assert totals == [("10 - Field", dt.datetime(2024, 3, 1), Decimal("70.00"), 4)]
    waiting = spark.read.schema(S.WAITING_SCHEMA).option("recursiveFileLookup", True).parquet(f"{table}/waiting")
    assert {tuple(r) for r in waiting.collect()} == {(7, 6, Decimal("8.00"))}


def test_late_alerts_land_once_across_restarts(spark, root, scratch):
    tables = PayrollTables.parquet(spark, root)
    watched = os.path.join(scratch, "incoming")
    os.makedirs(watched)
    staged = split_into_files(read_table(spark, root, "payroll_hours"), scratch, 2)
    source = S.StreamSource(watched, "*.parquet")
    alerts, checkpoint = f"{scratch}/alerts", f"{scratch}/checkpoint"
    for part in staged:
        publish(part, watched, "ph")
        S.late_entry_alerts_stream(spark, source, tables, alerts, checkpoint)
    S.late_entry_alerts_stream(spark, source, tables, alerts, checkpoint)
    assert_same(S.read_late_entry_alerts(spark, alerts), duck(root), reference_sql("streaming_late_entry_alerts"))


def test_journal_totals_of_a_folder_resume_and_ignore_repeated_lines(spark, root, scratch):
    lines, folder = read_table(spark, root, "payroll_journal"), f"{scratch}/payroll_journal.parquet"
    lines.where("PayrollJournalID % 2 = 0").repartition(2).write.parquet(folder)
    source = S.StreamSource(folder)
    S.journal_batch_totals_stream(spark, source, f"{scratch}/table", f"{scratch}/checkpoint")
    lines.where("PayrollJournalID % 3 > 0 OR PayrollJournalID % 2 = 1").write.mode("append").parquet(folder)
    S.journal_batch_totals_stream(spark, source, f"{scratch}/table", f"{scratch}/checkpoint")
    expected = reference_sql("streaming_journal_batch_totals")
    assert_same(S.read_journal_batch_totals(spark, f"{scratch}/table"), duck(root), expected)
    assert_same(jobs.streaming_journal_batch_totals(spark, scratch), duck(root), expected)


def test_journal_totals(spark, root, scratch):
    source = S.StreamSource(root, "payroll_journal.parquet")
    S.journal_batch_totals_stream(spark, source, f"{scratch}/table", f"{scratch}/checkpoint")
    assert_same(
        S.read_journal_batch_totals(spark, f"{scratch}/table"), duck(root),
        reference_sql("streaming_journal_batch_totals"),
    )
