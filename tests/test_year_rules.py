"""Boundary rules of the yearly report on the hand-written 2020 payroll."""

from __future__ import annotations

import dataclasses
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import edge_fixture as fx
from payspan.config import LEGACY_CONFIG, ReportConfig
from payspan.operators import daily, journal, periods, report

CONFIG = ReportConfig(departments=fx.DEPARTMENTS)
LEGACY = dataclasses.replace(LEGACY_CONFIG, departments=fx.DEPARTMENTS)


@pytest.fixture(scope="module")
def t(spark):
    return fx.tables(spark)


def ids(df, col="PayBatchID"):
    return sorted({r[col] for r in df.select(col).collect()})


def total(df, col):
    return df.agg(F.sum(col)).collect()[0][0]


def test_whole_batches(t):
    assert ids(periods.batches_by_year(t.pay_batch, fx.YEAR)) == [2, 4, 6]


def test_whole_batches_compat_excludes_january_first_start(t):
    assert ids(periods.batches_by_year_compat(t.pay_batch, "2020")) == [2, 6]


def test_hanging_days(t):
    days = periods.batches_with_hanging_dates(t.pay_batch, t.utility_calendar, fx.YEAR)
    assert days.count() == 48
    assert ids(days) == [1, 3, 5, 8, 10]
    assert days.where(F.year("WorkDate") != fx.YEAR).count() == 0


def test_hanging_days_compat(t):
    days = periods.batches_with_hanging_dates_compat(t.pay_batch, t.utility_calendar, fx.YEAR)
    assert days.count() == 42
    assert ids(days) == [1, 3, 9]
    clipped = days.where(F.col("WorkDate").between(fx.d(2020, 1, 1), fx.d(2021, 1, 1)))
    assert clipped.count() == 17


def test_whole_and_hanging_cover_overlapping_regular_batches_once(t):
    whole = set(ids(periods.batches_by_year(t.pay_batch, fx.YEAR)))
    hanging = set(ids(periods.batches_with_hanging_dates(t.pay_batch, t.utility_calendar, fx.YEAR)))
    assert not whole & hanging
    assert whole | hanging == {1, 2, 3, 4, 5, 6, 8, 10}


def test_wages_by_work_day(t):
    rows = daily.wages_by_work_day(t, fx.YEAR)
    assert rows.count() == 8
    assert total(rows, "SumTransactionAmount") == Decimal("2357.10")
    dec31 = rows.where((F.col("PayBatchID") == 3)).collect()
    assert len(dec31) == 1 and dec31[0]["SumTransactionAmount"] == Decimal("260.00")
    assert dec31[0]["CheckStart"] == dec31[0]["CheckEnd"] == dec31[0]["WorkDate"] == fx.d(2020, 12, 31)


def test_wages_by_work_day_compat(t):
    rows = daily.wages_by_work_day_compat(t, fx.YEAR)
    assert rows.count() == 8
    assert total(rows, "SumTransactionAmount") == 2305
    jan2 = rows.where((F.col("PayBatchID") == 1) & (F.col("WorkDate") == fx.d(2020, 1, 2))).collect()[0]
    assert (jan2["SumHoursWorked"], jan2["SumTransactionAmount"]) == (7, 200)
    assert dict(rows.dtypes)["SumTransactionAmount"] == "bigint"


def test_wages_by_batch(t):
    rows = journal.wages_by_batch(t, fx.YEAR, CONFIG)
    assert rows.count() == 4
    assert total(rows, "TransactionAmount") == Decimal("1800.60")
    assert {r["Department"] for r in rows.collect()} == {"10 - Field"}


def test_wages_by_batch_compat_fan_out(t):
    rows = journal.wages_by_batch_compat(t, fx.YEAR, LEGACY)
    assert total(rows, "copies") == 22
    assert rows.agg(F.sum(F.col("TransactionAmount") * F.col("copies"))).collect()[0][0] == 9900
    assert rows.count() == 4


def test_annual_report(t):
    rows = report.annual_wage_report(t, fx.YEAR, CONFIG)
    assert rows.count() == 6
    assert total(rows, "Wages") == Decimal("2262.10")
    assert rows.columns == ["Account", "EmployeeNumber", "EmployeeName", "Wages", "PayPeriod"]


def test_annual_report_compat(t):
    rows = report.annual_wage_report_compat(t, "2020", LEGACY)
    assert total(rows, "copies") == 13
    assert rows.agg(F.sum(F.col("Wages") * F.col("copies"))).collect()[0][0] == 3435


def test_pay_period_text(t):
    rows = report.annual_wage_report(t, fx.YEAR, CONFIG)
    periods_ = {r["PayPeriod"] for r in rows.collect()}
    assert "Jan  2 2020 12:00AM - Jan  2 2020 12:00AM" in periods_
    assert "Jan  6 2020 12:00AM - Jan 19 2020 12:00AM" in periods_


def test_department_match_ignores_case_and_trailing_space(t):
    base = report.annual_wage_report(t, fx.YEAR, CONFIG)
    shouted = report.annual_wage_report(t, fx.YEAR, CONFIG.with_departments(["10 - FIELD "]))
    assert sorted(base.collect()) == sorted(shouted.collect())


def test_null_year_gives_empty_results_with_schema(t):
    for df in [
        periods.batches_by_year(t.pay_batch, None),
        periods.batches_by_year_compat(t.pay_batch, None),
        periods.batches_with_hanging_dates(t.pay_batch, t.utility_calendar, None),
        periods.batches_with_hanging_dates_compat(t.pay_batch, t.utility_calendar, None),
        daily.wages_by_work_day(t, None),
        daily.wages_by_work_day_compat(t, None),
        journal.wages_by_batch(t, None),
        journal.wages_by_batch_compat(t, None),
        report.annual_wage_report(t, None, CONFIG),
    ]:
        assert df.count() == 0
        assert len(df.columns) >= 4


def test_malformed_year_raises(t):
    with pytest.raises(ValueError):
        periods.batches_by_year_compat(t.pay_batch, "20x0")


def test_compat_whole_batches_fail_on_repeated_batch(spark):
    t = fx.tables(spark, batches=fx.BATCHES + [fx.BATCHES[1]])
    with pytest.raises(Exception, match="duplicate PayBatchID"):
        periods.batches_by_year_compat(t.pay_batch, "2020").collect()
    for narrow in (lambda df: df.select("StartDate"), lambda df: df.groupBy().count()):  # the key itself is not read
        with pytest.raises(Exception, match="duplicate PayBatchID"):
            narrow(periods.batches_by_year_compat(t.pay_batch, "2020")).collect()
    assert ids(periods.batches_by_year(t.pay_batch, fx.YEAR)) == [2, 4, 6]


def test_compat_batch_in_both_lists_repeats_days(spark):
    both = (11, 20200131, 2020, fx.d(2019, 12, 30), fx.d(2021, 1, 2), fx.d(2021, 1, 8), "BIWEEKLY")
    t = fx.tables(spark, batches=fx.BATCHES + [both])
    days = periods.batches_with_hanging_dates_compat(t.pay_batch, t.utility_calendar, fx.YEAR)
    per_day = days.where(F.col("PayBatchID") == 11).groupBy("WorkDate").count()
    assert {r["count"] for r in per_day.collect()} == {2}


def test_second_name_record_repeats_compat_wages_only(spark):
    names = [(1, "Doe", "Al", None), (1, "DOE", "AL", None), (2, "Roe", "Bo", "C")]
    t = fx.tables(spark, names=names)
    assert total(daily.wages_by_work_day_compat(t, fx.YEAR), "SumTransactionAmount") > 2305
    corrected = daily.wages_by_work_day(t, fx.YEAR)
    assert total(corrected, "SumTransactionAmount") == Decimal("2357.10")
    assert {r["EmployeeName"] for r in corrected.where(F.col("EmployeeNumber") == 1001).collect()} == {"Doe, Al "}


def test_negative_amount_truncates_toward_zero(spark):
    entries = [e if e[0] != 2 else (2, 1, 1, fx.d(2020, 1, 2), "3.50", "-100.75", False, 1) for e in fx.ENTRIES]
    entries = [e for e in entries if e[0] != 3]
    t = fx.tables(spark, entries=entries)
    row = daily.wages_by_work_day_compat(t, fx.YEAR).where(
        (F.col("PayBatchID") == 1) & (F.col("WorkDate") == fx.d(2020, 1, 2))
    ).collect()[0]
    assert row["SumTransactionAmount"] == -100


def test_reversed_period_and_missing_calendar_day(spark):
    reversed_ = (12, 20200301, 2020, fx.d(2020, 12, 30), fx.d(2020, 12, 20), fx.d(2021, 1, 5), "BIWEEKLY")
    calendar = fx.calendar_rows(missing=(fx.d(2020, 1, 3),))
    t = fx.tables(spark, batches=fx.BATCHES + [reversed_], calendar=calendar)
    days = periods.batch_calendar_days(t.pay_batch, t.utility_calendar)
    assert days.where(F.col("PayBatchID") == 12).count() == 0
    batch1 = days.where(F.col("PayBatchID") == 1)
    assert batch1.count() == 13
    assert batch1.where(F.col("WorkDate") == fx.d(2020, 1, 3)).count() == 0


def test_allocation_over_three_equal_departments(spark):
    from payspan.sources.tables import SCHEMAS

    groups = [(1, "10", "Field", True), (2, "20", "Office", True), (3, "30", "Yard", True)]
    units = [(1, "u1", 1, 102), (2, "u2", 2, 102), (3, "u3", 3, 102)]
    entries = [
        (1, 1, 2, fx.d(2020, 1, 7), "8.00", "50.00", False, 1),
        (2, 1, 2, fx.d(2020, 1, 8), "8.00", "50.00", False, 2),
        (3, 1, 2, fx.d(2020, 1, 9), "8.00", "50.00", False, 3),
    ]
    frames = fx.frames(spark, entries=entries, journal=[(1, 2, 102, 1, "100.00")])
    frames["org_group"] = spark.createDataFrame(groups, SCHEMAS["org_group"])
    frames["org_structure"] = spark.createDataFrame(units, SCHEMAS["org_structure"])
    from payspan.sources.tables import PayrollTables

    rows = journal.wages_by_batch(PayrollTables.of(frames), fx.YEAR).collect()
    pieces = sorted((r["Department"], r["TransactionAmount"]) for r in rows)
    assert pieces == [
        ("10 - Field", Decimal("33.34")), ("20 - Office", Decimal("33.33")), ("30 - Yard", Decimal("33.33")),
    ]


def test_identical_journal_lines_are_each_split(spark):
    journal_rows = [(1, 2, 102, 1, "300.60"), (1, 2, 102, 1, "300.60")]
    t = fx.tables(spark, journal=journal_rows)
    rows = journal.wages_by_batch(t, fx.YEAR)
    assert rows.count() == 2
    assert total(rows, "TransactionAmount") == Decimal("601.20")


def test_line_without_earnings_keeps_null_department(spark):
    t = fx.tables(spark, journal=[(2, 4, 102, 1, "75.00")])
    rows = journal.wages_by_batch(t, fx.YEAR).collect()
    assert [(r["Department"], r["TransactionAmount"]) for r in rows] == [(None, Decimal("75.00"))]


def test_multi_year_equals_each_year(t):
    many = report.multi_year_wage_report(t, [2019, 2020, 2021], CONFIG)
    one = report.annual_wage_report(t, 2020, CONFIG)
    assert sorted(many.where(F.col("ReportYear") == 2020).drop("ReportYear").collect()) == sorted(one.collect())


def test_control_totals_match_report(t):
    totals = report.report_control_totals(t, [2020], CONFIG).collect()
    assert sum(r["RowCount"] for r in totals) == 6
    assert sum(r["Wages"] for r in totals) == Decimal("2262.10")
    assert {r["Branch"] for r in totals} == {"daily", "batch"}


def test_report_inputs_checks(spark):
    from payspan.sources.checks import PayBatchKeyError, require_consistent_batches

    require_consistent_batches(fx.tables(spark).pay_batch)
    conflicting = list(fx.BATCHES[1])
    conflicting[1] = 20200125
    with pytest.raises(PayBatchKeyError):
        require_consistent_batches(fx.tables(spark, batches=fx.BATCHES + [tuple(conflicting)]).pay_batch)


def test_pay_after_termination_flags_only_later_work(spark):
    from payspan.operators import analytics

    # Made-up termination: employee 1 left on 2020-06-30, so the December entries are after it.
    employees = [(1, 1001, fx.d(2010, 1, 1), fx.d(2020, 6, 30)), (2, 1002, fx.d(2010, 1, 1), None)]
    t = fx.tables(spark, employee=employees)
    rows = {r["PayBatchID"]: r for r in analytics.pay_after_termination(t).collect()}
    assert set(rows) == {3, 6}
    assert rows[3]["Lines"] == 3 and rows[3]["Amount"] == Decimal("480.00")
    assert rows[6]["Amount"] == Decimal("500.00")


def test_report_scans_only_the_ends_of_a_year_for_crossing_batches(spark, data_dir, capsys):
    import os

    from payspan.sources.tables import PayrollTables

    t = PayrollTables.parquet(spark, os.path.join(data_dir, "sf0.001"))
    report.daily_branch(t, [2024]).explain("formatted")
    filters = [x for x in capsys.readouterr().out.splitlines() if x.startswith("PushedFilters")]
    hours = next(x for x in filters if "VoidedFlag" in x)
    assert "LessThan(WorkDate,2024-01-" in hours and "GreaterThanOrEqual(WorkDate,2024-12-" in hours
    assert any("LessThanOrEqual(PayBatchID" in x and "PayrollID" in x for x in filters)
    report.batch_branch(t, [2024]).explain("formatted")
    filters = [x for x in capsys.readouterr().out.splitlines() if x.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(PayBatchID" in x and "PayrollTypeID" in x for x in filters)


def test_year_sets_in_one_plan_equal_each_year(spark, data_dir):
    import os

    from payspan.sources.tables import PayrollTables

    for t in (fx.tables(spark), PayrollTables.parquet(spark, os.path.join(data_dir, "odd"))):
        years = [2019, 2020, 2021, 2022, 2023, 2024, 2025]
        whole = periods.whole_batches_for_years(t.pay_batch, years).collect()
        hanging = periods.hanging_days_for_years(t.pay_batch, t.utility_calendar, years).collect()
        for y in years:
            assert sorted(tuple(r)[:4] for r in whole if r["ReportYear"] == y) == sorted(
                map(tuple, periods.batches_by_year(t.pay_batch, y).collect())
            )
            assert sorted(tuple(r)[:6] for r in hanging if r["ReportYear"] == y) == sorted(
                map(tuple, periods.batches_with_hanging_dates(t.pay_batch, t.utility_calendar, y).collect())
            )


def test_checked_report_fails_on_conflicting_batch(spark):
    from payspan.sources.checks import PayBatchKeyError

    conflicting = list(fx.BATCHES[1])
    conflicting[3] = fx.d(2020, 1, 7)
    t = fx.tables(spark, batches=fx.BATCHES + [tuple(conflicting)])
    with pytest.raises(PayBatchKeyError):
        report.annual_wage_report(t, fx.YEAR, CONFIG, checked=True)
    assert report.annual_wage_report(fx.tables(spark), fx.YEAR, CONFIG, checked=True).count() == 6
