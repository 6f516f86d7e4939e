"""The yearly payroll expense report.

A year's wages are reported in two branches:

* **batch**: regular batches whose whole period lies inside the year, from the
  posted wage journal, each line split across departments;
* **daily**: the in-year days of regular batches that cross a year boundary,
  from daily earnings, matched on batch *and* day.

Both are limited to the chosen departments and unioned with duplicates kept.
Every regular batch overlapping the year lands in exactly one branch, and a
time entry or journal line lands in at most one year.

All functions take a list of years so a back-fill covers many years in one
pass over the facts: a work day belongs to one year and a whole batch to one
year, so rows are tagged with ``ReportYear`` instead of re-reading the tables
per year.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payspan.config import LEGACY_CONFIG, ReportConfig
from payspan.functions import dates as D
from payspan.functions.labels import matches_any_label
from payspan.functions.money import MONEY
from payspan.operators import daily, journal, periods
from payspan.operators.keys import within
from payspan.sources.checks import require_consistent_batches
from payspan.sources.tables import PayrollTables

REPORT_COLUMNS = ("Account", "EmployeeNumber", "EmployeeName", "Wages", "PayPeriod")


def _years(years) -> list[int]:
    parsed = [D.parse_year(y) for y in years]
    return sorted({y for y in parsed if y is not None})


def _part_ranges(tables: PayrollTables, years: list[int], config: ReportConfig) -> list:
    return periods.year_part_ranges(tables.pay_batch, years, config).collect() if years else []


def daily_branch_lines(tables: PayrollTables, years, config: ReportConfig = ReportConfig(), ranges=None,
                       entries: Column | None = None) -> DataFrame:
    """The earning lines behind the daily branch, one row per EarningDetailID, tagged ReportYear.

    Only lines paid in a crossing batch, on a calendar day of its period
    inside the year, reach the report.  Their days lie at the ends of a year,
    so the scans are cut to the days and batch ids found there (``ranges``,
    rows of :func:`payspan.operators.periods.year_part_ranges`).  ``entries``
    is a further condition on the time entries.
    """
    years = _years(years)
    ranges = _part_ranges(tables, years, config) if ranges is None else ranges
    ends = [r for r in ranges if r["Part"] != "whole"]
    on_days = reduce(Column.__or__, [
        (F.col("WorkDate") >= D.ts(f"{r['FirstDay']} 00:00:00")) & (F.col("WorkDate") < D.ts(f"{r['DayAfter']} 00:00:00"))
        for r in ends
    ], F.lit(False))
    crossing = periods.crossing_batches_for_years(tables.pay_batch, years, config).select(
        "PayBatchID", "StartDate", "EndDate", "ReportYear"
    )
    lines = daily.labelled_lines_where(
        tables, on_days if entries is None else on_days & entries,
        department_filter=config.departments, batches=crossing,
        earnings_condition=within("PayBatchID", [(r["FirstBatch"], r["LastBatch"]) for r in ends]),
    )
    days = tables.utility_calendar.select(F.col("UTDate").alias("WorkDate"))
    return (
        lines.withColumn("WorkDate", D.day_of("WorkDate"))
        .withColumn("ReportYear", F.year("WorkDate"))
        .join(crossing, ["PayBatchID", "ReportYear"], "inner")
        .where(F.col("WorkDate").between(F.col("StartDate"), F.col("EndDate")))
        .join(days, "WorkDate", "left_semi")
    )


def daily_branch(tables: PayrollTables, years, config: ReportConfig = ReportConfig(), ranges=None) -> DataFrame:
    """Daily wage rows of the years' hanging days, for the chosen departments.

    ``ranges`` is as in :func:`daily_branch_lines`.  Columns: ReportYear,
    Department, PayBatchID, plus the report columns.
    """
    grouped = daily_branch_lines(tables, years, config, ranges).groupBy("ReportYear", *daily.GROUP_COLUMNS).agg(
        F.sum("TransactionAmount").cast(MONEY).alias("Wages")
    )
    return grouped.select(
        F.col("ReportYear").cast("int").alias("ReportYear"), "Department", "PayBatchID",
        F.col("GLAccount").alias("Account"), "EmployeeNumber", "EmployeeName", "Wages",
        D.pay_period_text("WorkDate", "WorkDate").alias("PayPeriod"),
    )


def batch_branch_lines(tables: PayrollTables, years, config: ReportConfig = ReportConfig(), ranges=None) -> DataFrame:
    """The parts of journal lines behind the batch branch, with their PayrollJournalID, tagged ReportYear.

    ``ranges`` is as in :func:`daily_branch_lines`.
    """
    years = _years(years)
    ranges = _part_ranges(tables, years, config) if ranges is None else ranges
    in_range = within("PayBatchID", [(r["FirstBatch"], r["LastBatch"]) for r in ranges if r["Part"] == "whole"])
    whole = periods.whole_batches_for_years(tables.pay_batch, years, config)
    return journal.allocated_wage_lines(tables, whole, config, in_range).where(
        matches_any_label("Department", config.departments)
    )


def batch_branch(tables: PayrollTables, years, config: ReportConfig = ReportConfig(), ranges=None) -> DataFrame:
    """Allocated journal lines of the years' whole batches, for the chosen departments."""
    return batch_branch_lines(tables, years, config, ranges).select(
        F.col("ReportYear").cast("int").alias("ReportYear"), "Department", "PayBatchID",
        "Account", "EmployeeNumber", "EmployeeName", F.col("TransactionAmount").cast(MONEY).alias("Wages"),
        D.pay_period_text("StartDate", "EndDate").alias("PayPeriod"),
    )


def report_branches(tables: PayrollTables, years, config: ReportConfig = ReportConfig(),
                    checked: bool = False) -> DataFrame:
    """Both branches before the union, tagged with ``Branch`` ('daily' or 'batch').

    With ``checked``, a PayBatchID that is null or names two different batches
    fails the report first.
    """
    if checked:
        require_consistent_batches(tables.pay_batch)
    ranges = _part_ranges(tables, _years(years), config)
    return daily_branch(tables, years, config, ranges).withColumn("Branch", F.lit("daily")).unionByName(
        batch_branch(tables, years, config, ranges).withColumn("Branch", F.lit("batch"))
    )


def annual_wage_report(tables: PayrollTables, year, config: ReportConfig = ReportConfig(),
                       checked: bool = False) -> DataFrame:
    """The yearly payroll expense report for the chosen departments.

    A null year gives no rows.  Rows have no order.
    """
    year = D.parse_year(year)
    return report_branches(tables, [] if year is None else [year], config, checked).select(*REPORT_COLUMNS)


def multi_year_wage_report(tables: PayrollTables, years, config: ReportConfig = ReportConfig(),
                           checked: bool = False) -> DataFrame:
    """The yearly report for every year in ``years`` at once, tagged ReportYear."""
    return report_branches(tables, years, config, checked).select("ReportYear", *REPORT_COLUMNS)


def report_control_totals(tables: PayrollTables, years, config: ReportConfig = ReportConfig()) -> DataFrame:
    """Row count, wage total and distinct employees per year, branch and department."""
    return (
        report_branches(tables, years, config)
        .groupBy("ReportYear", "Branch", "Department")
        .agg(
            F.count(F.lit(1)).alias("RowCount"),
            F.sum("Wages").cast("decimal(28,2)").alias("Wages"),
            F.countDistinct("EmployeeNumber").alias("Employees"),
        )
    )


def annual_wage_report_compat(tables: PayrollTables, year, config: ReportConfig = LEGACY_CONFIG) -> DataFrame:
    """The yearly report as the legacy queries define it, as distinct rows with ``copies``.

    Daily rows come from the legacy daily aggregation on any legacy hanging
    day (matched on the day only, so other batches' pay on those days gets
    in); batch rows come from the legacy wage-by-batch fan-out on the legacy
    whole batches.  Only the broken list building is repaired, by semi-joins.
    """
    year = D.parse_year(year)
    daily_rows = daily.wages_by_work_day_compat(tables, year).where(
        matches_any_label("Department", config.departments)
    )
    batch_rows = journal.wages_by_batch_compat(tables, year, config).where(
        matches_any_label("Department", config.departments)
    )
    if year is not None:
        days = periods.batches_with_hanging_dates_compat(
            tables.pay_batch, tables.utility_calendar, year, config
        ).where(F.col("WorkDate").between(D.year_start(year), D.year_end(year))).select("WorkDate").distinct()
        whole = tables.pay_batch.where(
            (F.col("StartDate") > D.year_start(year))
            & (F.col("EndDate") < D.year_end(year))
            & periods.is_regular(config.batch_threshold)
        ).select("PayBatchID").distinct()
        daily_rows = daily_rows.join(days, "WorkDate", "left_semi")
        batch_rows = batch_rows.join(whole, "PayBatchID", "left_semi")
    daily_out = daily_rows.select(
        F.col("GLAccount").alias("Account"), "EmployeeNumber", "EmployeeName",
        F.col("SumTransactionAmount").alias("Wages"),
        D.pay_period_text("CheckStart", "CheckEnd").alias("PayPeriod"), F.lit(1).cast("bigint").alias("copies"),
    )
    batch_out = batch_rows.select(
        "Account", "EmployeeNumber", "EmployeeName", F.col("TransactionAmount").alias("Wages"),
        D.pay_period_text("StartDate", "EndDate").alias("PayPeriod"), "copies",
    )
    return (
        daily_out.unionByName(batch_out)
        .groupBy(*REPORT_COLUMNS)
        .agg(F.sum("copies").cast("bigint").alias("copies"))
    )
