"""Runnable jobs: one function of ``(spark, root)`` per question the library answers.

``root`` is a folder holding the payroll tables as ``<name>.parquet``.  Each
job opens only the tables it needs, with their declared schemas, and returns a
lazy DataFrame; nothing is collected to the driver except the small pre-report
checks named in the docstrings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payspan.config import (
    DEFAULT_DEPARTMENTS,
    DEFAULT_REPORT_YEAR,
    DEFAULT_REPORT_YEARS,
    LEGACY_CONFIG,
    ReportConfig,
)
from payspan.operators import analytics, closing, daily, journal, periods, quality, report, resubmission
from payspan.sources.checks import require_consistent_batches
from payspan.sources.tables import PayrollTables, table_path


def _tables(spark: SparkSession, root: str) -> PayrollTables:
    return PayrollTables.parquet(spark, root)


def _config(departments=None, base: ReportConfig = ReportConfig()) -> ReportConfig:
    return base if departments is None else base.with_departments(departments)


# --- the yearly report and its parts -------------------------------------------------


def batches_by_year(spark: SparkSession, root: str, year=DEFAULT_REPORT_YEAR) -> DataFrame:
    """Whole regular batches of the year; fails first if a PayBatchID has two different rows."""
    t = _tables(spark, root)
    require_consistent_batches(t.pay_batch)
    return periods.batches_by_year(t.pay_batch, year)


def batches_by_year_compat(spark: SparkSession, root: str, year=str(DEFAULT_REPORT_YEAR)) -> DataFrame:
    """Legacy whole-batch selection (strict bounds, fails on a repeated PayBatchID)."""
    return periods.batches_by_year_compat(_tables(spark, root).pay_batch, year)


def batches_with_hanging_dates(spark: SparkSession, root: str, year=DEFAULT_REPORT_YEAR) -> DataFrame:
    t = _tables(spark, root)
    return periods.batches_with_hanging_dates(t.pay_batch, t.utility_calendar, year)


def batches_with_hanging_dates_compat(spark: SparkSession, root: str, year=DEFAULT_REPORT_YEAR) -> DataFrame:
    t = _tables(spark, root)
    return periods.batches_with_hanging_dates_compat(t.pay_batch, t.utility_calendar, year)


def wages_by_work_day(spark: SparkSession, root: str, year=DEFAULT_REPORT_YEAR) -> DataFrame:
    return daily.wages_by_work_day(_tables(spark, root), year)


def wages_by_work_day_compat(spark: SparkSession, root: str, year=DEFAULT_REPORT_YEAR) -> DataFrame:
    return daily.wages_by_work_day_compat(_tables(spark, root), year)


def wages_by_work_day_sorted(spark: SparkSession, root: str, year=DEFAULT_REPORT_YEAR) -> DataFrame:
    return daily.wages_by_work_day_sorted(_tables(spark, root), year)


def employee_hours_detail(spark: SparkSession, root: str, year=DEFAULT_REPORT_YEAR) -> DataFrame:
    return daily.employee_hours_detail(_tables(spark, root), year)


def employee_hours_by_date(spark: SparkSession, root: str, year=DEFAULT_REPORT_YEAR) -> DataFrame:
    return daily.employee_hours_by_date(_tables(spark, root), year)


def wages_by_batch(spark: SparkSession, root: str, year=DEFAULT_REPORT_YEAR) -> DataFrame:
    return journal.wages_by_batch(_tables(spark, root), year)


def wages_by_batch_compat(spark: SparkSession, root: str, year=DEFAULT_REPORT_YEAR) -> DataFrame:
    return journal.wages_by_batch_compat(_tables(spark, root), year)


def wages_by_batch_by_name(spark: SparkSession, root: str, year=DEFAULT_REPORT_YEAR) -> DataFrame:
    return journal.wages_by_batch_by_name(_tables(spark, root), year)


def annual_wage_report(spark: SparkSession, root: str, year=DEFAULT_REPORT_YEAR, departments=None) -> DataFrame:
    """The yearly report; checks the batch keys first."""
    t = _tables(spark, root)
    return report.annual_wage_report(t, year, _config(departments), checked=True)


def annual_wage_report_compat(spark: SparkSession, root: str, year=str(DEFAULT_REPORT_YEAR),
                              departments=None) -> DataFrame:
    return report.annual_wage_report_compat(_tables(spark, root), year, _config(departments, LEGACY_CONFIG))


def multi_year_wage_report(spark: SparkSession, root: str, years=DEFAULT_REPORT_YEARS, departments=None) -> DataFrame:
    t = _tables(spark, root)
    return report.multi_year_wage_report(t, years, _config(departments), checked=True)


def report_control_totals(spark: SparkSession, root: str, years=DEFAULT_REPORT_YEARS, departments=None) -> DataFrame:
    return report.report_control_totals(_tables(spark, root), years, _config(departments))


def hanging_date_list(spark: SparkSession, root: str, year=DEFAULT_REPORT_YEAR) -> DataFrame:
    t = _tables(spark, root)
    return periods.hanging_date_list(t.pay_batch, t.utility_calendar, year)


def whole_batch_id_list(spark: SparkSession, root: str, year=DEFAULT_REPORT_YEAR) -> DataFrame:
    return periods.whole_batch_id_list(_tables(spark, root).pay_batch, year)


def batch_calendar_days(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return periods.batch_calendar_days(t.pay_batch, t.utility_calendar)


def batch_year_classification(spark: SparkSession, root: str) -> DataFrame:
    return periods.batch_year_classification(_tables(spark, root).pay_batch)


def employee_fanout_counts(spark: SparkSession, root: str) -> DataFrame:
    return journal.employee_fanout_counts(_tables(spark, root))


def moved_employees(spark: SparkSession, root: str, year=DEFAULT_REPORT_YEAR) -> DataFrame:
    return analytics.moved_employees(_tables(spark, root), year)


def department_label_matches(spark: SparkSession, root: str, requested=DEFAULT_DEPARTMENTS) -> DataFrame:
    return quality.department_label_matches(_tables(spark, root), spark, requested)


# --- analytics ------------------------------------------------------------------------


def department_annual_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.department_annual_totals(_tables(spark, root))


def employee_annual_wages(spark: SparkSession, root: str) -> DataFrame:
    return analytics.employee_annual_wages(_tables(spark, root))


def employee_wage_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return analytics.employee_wage_year_over_year(_tables(spark, root))


def monthly_wage_expense(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_wage_expense(_tables(spark, root))


def department_daily_hours(spark: SparkSession, root: str) -> DataFrame:
    return analytics.department_daily_hours(_tables(spark, root))


def top_earners_by_department(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_earners_by_department(_tables(spark, root))


def employee_cumulative_wages(spark: SparkSession, root: str) -> DataFrame:
    return analytics.employee_cumulative_wages(_tables(spark, root))


def gl_account_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analytics.gl_account_rollup(_tables(spark, root))


def department_batch_headcount(spark: SparkSession, root: str) -> DataFrame:
    return analytics.department_batch_headcount(_tables(spark, root))


def department_cost_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.department_cost_share(_tables(spark, root))


def journal_earnings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.journal_earnings_reconciliation(_tables(spark, root))


def late_time_entries(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_time_entries(_tables(spark, root))


def cross_year_pay(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cross_year_pay(_tables(spark, root))


def voided_hours_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.voided_hours_summary(_tables(spark, root))


def payroll_type_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payroll_type_summary(_tables(spark, root))


def org_set_coverage(spark: SparkSession, root: str) -> DataFrame:
    return analytics.org_set_coverage(_tables(spark, root))


def employee_department_history(spark: SparkSession, root: str) -> DataFrame:
    return analytics.employee_department_history(_tables(spark, root))


def separate_check_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.separate_check_summary(_tables(spark, root))


def hourly_rate_outliers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hourly_rate_outliers(_tables(spark, root))


def employee_work_streaks(spark: SparkSession, root: str) -> DataFrame:
    return analytics.employee_work_streaks(_tables(spark, root))


def boundary_batch_year_split(spark: SparkSession, root: str) -> DataFrame:
    return analytics.boundary_batch_year_split(_tables(spark, root))


def approx_distinct_employees_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_employees_by_month(_tables(spark, root))


def approx_daily_hours_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_daily_hours_quantiles(_tables(spark, root))


def month_end_wage_accrual(spark: SparkSession, root: str) -> DataFrame:
    return closing.month_end_wage_accrual(_tables(spark, root))


# --- runs already sent ------------------------------------------------------------------


def report_year_diff(spark: SparkSession, root: str) -> DataFrame:
    return resubmission.report_year_diff(_tables(spark, root))


def report_rerun_check(spark: SparkSession, root: str, departments=None) -> DataFrame:
    return resubmission.report_rerun_check(_tables(spark, root), _config(departments))


def journal_report_bridge(spark: SparkSession, root: str, years=DEFAULT_REPORT_YEARS, departments=None) -> DataFrame:
    return resubmission.journal_report_bridge(_tables(spark, root), years, _config(departments))


# --- data checks ----------------------------------------------------------------------


def pay_batch_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.pay_batch_key_violations(_tables(spark, root).pay_batch)


def pay_batch_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.pay_batch_anomalies(_tables(spark, root).pay_batch)


def calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.calendar_gaps(t.pay_batch, t.utility_calendar)


def payroll_hours_repeats(spark: SparkSession, root: str) -> DataFrame:
    return quality.payroll_hours_repeats(_tables(spark, root))


def earning_detail_repeats(spark: SparkSession, root: str) -> DataFrame:
    return quality.earning_detail_repeats(_tables(spark, root))


def earning_orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.earning_orphans(_tables(spark, root))


def hours_without_earnings(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hours_without_earnings(_tables(spark, root))


def employee_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.employee_name_conflicts(_tables(spark, root))


def employee_display_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.employee_display_names(_tables(spark, root))


def gl_account_labels(spark: SparkSession, root: str) -> DataFrame:
    return quality.gl_account_labels(_tables(spark, root))


def gl_account_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.gl_account_label_conflicts(_tables(spark, root))


def org_unit_departments(spark: SparkSession, root: str) -> DataFrame:
    return quality.org_unit_departments(_tables(spark, root))


def pay_period_labels(spark: SparkSession, root: str) -> DataFrame:
    return periods.pay_period_labels(_tables(spark, root).pay_batch)


# --- SQL access -----------------------------------------------------------------------


def year_table_functions(spark: SparkSession, root: str, year=DEFAULT_REPORT_YEAR) -> DataFrame:
    """Register the four year jobs as SQL table functions and call each through SQL.

    Returns one row per function: its name, the year it was called with, and
    the rows and money (where the function returns money) it gave.
    """
    from payspan.plans.sql_functions import register_year_functions

    register_year_functions(spark, _tables(spark, root))
    y = "NULL" if year is None else str(int(year))
    return spark.sql(f"""
        SELECT 'batches_by_year' AS Function, {y} AS Year, count(*) AS RowCount,
               CAST(NULL AS DECIMAL(28,2)) AS Amount FROM batches_by_year({y})
        UNION ALL SELECT 'batches_with_hanging_dates', {y}, count(*), CAST(NULL AS DECIMAL(28,2))
               FROM batches_with_hanging_dates({y})
        UNION ALL SELECT 'wages_by_work_day', {y}, count(*), CAST(sum(SumTransactionAmount) AS DECIMAL(28,2))
               FROM wages_by_work_day({y})
        UNION ALL SELECT 'wages_by_batch', {y}, count(*), CAST(sum(TransactionAmount) AS DECIMAL(28,2))
               FROM wages_by_batch({y})
    """)


# --- stored outputs -------------------------------------------------------------------


def wage_report_upsert(spark: SparkSession, root: str, years=(2023, 2024, 2023), path: str | None = None,
                       departments=None) -> DataFrame:
    """Run ``years`` in order against a stored year-partitioned report; returns the final table.

    Without ``path`` the stored report starts empty in a new folder under the
    session's shared checkpoint folder.
    """
    from payspan.plans.stored_report import upsert_report_years
    from payspan.sources.sinks import run_dir

    target = path or run_dir(spark, "wage_report")
    return upsert_report_years(spark, _tables(spark, root), target, years, _config(departments))


def payroll_tables_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the twelve tables with declared schemas into typed tables plus a quarantine."""
    from payspan.sources.load import load_payroll_tables
    from payspan.sources.sinks import run_dir

    return load_payroll_tables(spark, root, out or run_dir(spark, "payroll_load"))


def export_annual_wage_report(spark: SparkSession, root: str, out: str, year=DEFAULT_REPORT_YEAR,
                              departments=None) -> str:
    """Build the yearly report and write it as a CSV folder with a header."""
    from payspan.sources.sinks import write_report_csv

    return write_report_csv(annual_wage_report(spark, root, year, departments), out)


def export_multi_year_wage_report(spark: SparkSession, root: str, out: str, years=DEFAULT_REPORT_YEARS,
                                  departments=None) -> str:
    """Back-fill several years into one parquet folder partitioned by ReportYear."""
    from payspan.sources.sinks import write_by_year

    return write_by_year(multi_year_wage_report(spark, root, years, departments), out)


# --- streams --------------------------------------------------------------------------


def _table_stream(spark: SparkSession, root: str, table: str):
    """A stream of a table's files, whether it is one file or a folder of them."""
    from payspan.streaming.jobs import StreamSource

    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, table))
    is_folder = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    return StreamSource(table_path(root, table)) if is_folder else StreamSource(root, f"{table}.parquet")


def streaming_daily_wage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stream the earning lines of ``root`` into a fresh daily totals table; return the table."""
    from payspan.sources.sinks import run_dir
    from payspan.streaming.jobs import daily_wage_totals_stream, read_daily_wage_totals

    run, tables = run_dir(spark, "daily_wage_totals"), _tables(spark, root)
    daily_wage_totals_stream(spark, _table_stream(spark, root, "earning_detail"), tables, f"{run}/table", f"{run}/checkpoint")
    return read_daily_wage_totals(spark, tables, f"{run}/table")


def streaming_journal_batch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stream the journal lines of ``root`` into a fresh batch totals table; return the table."""
    from payspan.sources.sinks import run_dir
    from payspan.streaming.jobs import journal_batch_totals_stream, read_journal_batch_totals

    run = run_dir(spark, "journal_batch_totals")
    journal_batch_totals_stream(spark, _table_stream(spark, root, "payroll_journal"), f"{run}/table", f"{run}/checkpoint")
    return read_journal_batch_totals(spark, f"{run}/table")


def streaming_late_entry_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the time entries of ``root`` into a fresh alert folder; return the alerts."""
    from payspan.sources.sinks import run_dir
    from payspan.streaming.jobs import late_entry_alerts_stream, read_late_entry_alerts

    run = run_dir(spark, "late_entry_alerts")
    late_entry_alerts_stream(spark, _table_stream(spark, root, "payroll_hours"), _tables(spark, root),
                             f"{run}/alerts", f"{run}/checkpoint")
    return read_late_entry_alerts(spark, f"{run}/alerts")


# --- forecast and controls ---------------------------------------------------------------


def wage_expense_forecast(spark: SparkSession, root: str, basis_years=DEFAULT_REPORT_YEARS) -> DataFrame:
    """Next year's monthly wage expense per department from the basis years."""
    from payspan.operators.predictive import wage_expense_forecast as forecast

    return forecast(_tables(spark, root), basis_years)


def premium_pay_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.premium_pay_share(_tables(spark, root))


def pay_after_termination(spark: SparkSession, root: str) -> DataFrame:
    return analytics.pay_after_termination(_tables(spark, root))


def journal_posting_lag(spark: SparkSession, root: str) -> DataFrame:
    return analytics.journal_posting_lag(_tables(spark, root))
