"""The SQL table functions return what the DataFrame jobs return."""

from __future__ import annotations

import os

import pytest

from oracle import multiset
from payspan.operators import daily, journal, periods
from payspan.plans.sql_functions import register_year_functions
from payspan.sources.tables import PayrollTables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    t = PayrollTables.parquet(spark, os.path.join(data_dir, "sf0.01"))
    register_year_functions(spark, t)
    return t


def same(a, b):
    assert a.columns == b.columns
    assert multiset(a.collect()) == multiset(b.collect())


@pytest.mark.parametrize("year", [2023, 2024])
def test_sql_functions_equal_jobs(spark, tables, year):
    same(spark.sql(f"SELECT * FROM batches_by_year({year})"), periods.batches_by_year(tables.pay_batch, year))
    same(
        spark.sql(f"SELECT * FROM batches_with_hanging_dates({year})"),
        periods.batches_with_hanging_dates(tables.pay_batch, tables.utility_calendar, year),
    )
    same(spark.sql(f"SELECT * FROM wages_by_work_day({year})"), daily.wages_by_work_day(tables, year))
    same(spark.sql(f"SELECT * FROM wages_by_batch({year})"), journal.wages_by_batch(tables, year))


def test_default_year_is_null(spark, tables):
    for name in ("batches_by_year", "batches_with_hanging_dates", "wages_by_work_day", "wages_by_batch"):
        assert spark.sql(f"SELECT * FROM {name}()").count() == 0


def test_year_reaches_the_scans_and_the_batches_both_facts_are_joined_with(spark, tables, capsys):
    spark.sql("SELECT * FROM wages_by_work_day(2024)").explain("formatted")
    filters = [x for x in capsys.readouterr().out.splitlines() if x.startswith("PushedFilters")]
    assert any("VoidedFlag" in x and "GreaterThanOrEqual(WorkDate,2024-01-01" in x for x in filters)
    spark.sql("SELECT * FROM wages_by_batch(2024)").explain("formatted")
    conditions = [x for x in capsys.readouterr().out.splitlines() if x.startswith("Condition")]
    assert len([x for x in conditions if "StartDate" in x and "2025-01-01" in x]) == 2
