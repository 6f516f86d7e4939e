"""Reports that were already sent: what changed since, and what they leave out.

A year's report is run more than once, since time is entered and journal lines are
posted after the year's end.  These jobs compare stored runs, find what reached
payroll after the last run, and account for all posted wages of a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payspan.config import ReportConfig
from payspan.functions import dates as D
from payspan.functions.labels import matches_any_label
from payspan.functions.money import TOTAL
from payspan.operators import journal, periods, report
from payspan.operators.keys import batch_range
from payspan.sources.tables import PayrollTables


def report_year_diff(tables: PayrollTables) -> DataFrame:
    """The rows whose number of copies differs between a stored run and the year's run before it.

    Runs are ordered by RunAt, then RunID.  Rows are equal if all five report columns are, nulls included.
    Each stored row counts once for its own run and once for the run that follows, so all
    pairs of runs are compared by one grouping.
    """
    in_turn = Window.partitionBy("ReportYear").orderBy("RunAt", "RunID")
    runs = tables.report_run.dropDuplicates(["RunID"]).select(
        "ReportYear", "RunID", F.lag("RunID").over(in_turn).alias("Before"), F.lead("RunID").over(in_turn).alias("After")
    )
    pair = lambda old, new, is_new: F.when(F.col(old).isNotNull() & F.col(new).isNotNull(), F.struct(
        F.col(old).alias("OldRunID"), F.col(new).alias("NewRunID"), F.lit(is_new).alias("New")
    ))
    sides = runs.select(
        "ReportYear", "RunID", F.explode(F.array(pair("Before", "RunID", 1), pair("RunID", "After", 0))).alias("Pair")
    ).where(F.col("Pair").isNotNull())
    copies = tables.report_run_row.join(sides, "RunID", "inner").groupBy(
        "ReportYear", "Pair.OldRunID", "Pair.NewRunID", *report.REPORT_COLUMNS
    ).agg(F.sum(1 - F.col("Pair.New")).alias("OldCopies"), F.sum("Pair.New").alias("NewCopies"))
    change = (F.col("Wages") * (F.col("NewCopies") - F.col("OldCopies"))).cast(TOTAL)
    return copies.where(F.col("OldCopies") != F.col("NewCopies")).withColumn("WagesChange", change)


def report_rerun_check(tables: PayrollTables, config: ReportConfig = ReportConfig()) -> DataFrame:
    """Per reported year: journal lines and time entries of the report that arrived after its last run.

    Only facts that the year's report would show count.  A journal line split over departments counts once,
    as does a time entry with several earning lines.  The last runs, a row per year, are read first.
    """
    last = tables.report_run.groupBy("ReportYear").agg(F.max(F.struct("RunAt", "RunID")).alias("Last")).select(
        "ReportYear", F.col("Last.RunID").alias("LastRunID"), F.col("Last.RunAt").alias("LastRunAt")
    )
    found = last.select("ReportYear", F.col("LastRunAt").cast("string").alias("LastRunAt")).collect()
    years = [r["ReportYear"] for r in found]
    earliest = D.ts(min((r["LastRunAt"] for r in found), default=None))
    ranges = periods.year_part_ranges(tables.pay_batch, years, config).collect()
    runs = last.select("ReportYear", "LastRunAt")

    lines = report.batch_branch_lines(tables, years, config, ranges).where(F.col("PostedAt") > earliest)
    posted = lines.join(runs, "ReportYear").where(F.col("PostedAt") > F.col("LastRunAt")).groupBy("ReportYear").agg(
        F.count_distinct("PayrollJournalID").alias("LateJournalLines"), F.sum("TransactionAmount").alias("LateBatchWages")
    )
    entries = report.daily_branch_lines(tables, years, config, ranges, F.col("EnteredAt") > earliest)
    entered = entries.join(runs, "ReportYear").where(F.col("EnteredAt") > F.col("LastRunAt")).groupBy("ReportYear").agg(
        F.count_distinct("PayrollID").alias("LateEntries"), F.sum("TransactionAmount").alias("LateDailyWages")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    total = lambda c: F.coalesce(c, F.lit(0)).cast(TOTAL).alias(c)
    checked = last.join(posted, "ReportYear", "left").join(entered, "ReportYear", "left").select(
        "ReportYear", "LastRunID", "LastRunAt",
        count("LateJournalLines"), total("LateBatchWages"), count("LateEntries"), total("LateDailyWages"),
    )
    return checked.withColumn("RerunNeeded", (F.col("LateJournalLines") > 0) | (F.col("LateEntries") > 0))


def journal_report_bridge(tables: PayrollTables, years, config: ReportConfig = ReportConfig()) -> DataFrame:
    """All posted wages of the batches overlapping each year, by what becomes of them in the year's report.

    A line belongs wholly to the first reason that keeps it out: 'no_master_row', 'outside_org_sets',
    'irregular_batch' or 'hanging_batch' (reported from daily earnings).  The others are split by department
    into 'reported', 'no_department' and 'other_department'.  A line's parts add up to the line, so the
    categories add up to all posted wages.
    """
    whole = periods.whole_batches_for_years(tables.pay_batch, years, config)
    batches = periods.overlapping_batches_for_years(tables.pay_batch, years).select(*periods.BATCH_COLUMNS, "ReportYear")
    batches = batches.join(whole.select("PayBatchID", "ReportYear", F.lit(True).alias("IsWhole")), ["PayBatchID", "ReportYear"], "left")
    known = lambda table, key, flag: table.select(key).distinct().withColumn(flag, F.lit(True))
    lines = (
        tables.payroll_journal.where((F.col("PayrollTypeID") == config.payroll_type) & batch_range(batches))
        .select("PayrollJournalID", "EmployeeID", "PayBatchID", "GLAccountID", "OrgSetID", "TransactionAmount")
        .join(batches, "PayBatchID", "inner")
        .join(known(tables.gl_account, "GLAccountID", "HasAccount"), "GLAccountID", "left")
        .join(known(tables.employee_info.withColumnRenamed("EmployeeId", "EmployeeID"), "EmployeeID", "HasEmployee"), "EmployeeID", "left")
    )
    left_out = (
        F.when(F.col("HasAccount").isNull() | F.col("HasEmployee").isNull(), "no_master_row")
        .when(~F.coalesce(F.col("OrgSetID").isin(list(config.org_sets)), F.lit(False)), "outside_org_sets")
        .when(~periods.is_regular(config.batch_threshold), "irregular_batch")
        .when(F.col("IsWhole").isNull(), "hanging_batch")
    )
    weights = journal.department_weights(tables, whole.drop("ReportYear").distinct(), batch_range(whole))
    by_department = (
        F.when(F.col("Department").isNull(), "no_department")
        .when(matches_any_label("Department", config.departments), "reported")
        .otherwise("other_department")
    )
    parts = journal.allocate(lines.withColumn("LeftOut", left_out), weights)
    return parts.groupBy("ReportYear", F.coalesce("LeftOut", by_department).alias("Category")).agg(
        F.sum("TransactionAmount").cast(TOTAL).alias("Amount"), F.count_distinct("PayrollJournalID").alias("Lines")
    )
