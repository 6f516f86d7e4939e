"""Wages by batch: posted wage journal lines with employee, batch and department.

A journal line carries employee, batch and GL account but no department.  The
department is found through the employee's earning lines: each line is split
across the departments the employee earned in for that batch and account, in
proportion to those non-voided earnings, and rounded to cents so the pieces add
up to the line.

The legacy listing instead joined the journal to *every* earning line of the
employee, which repeats each journal line once per earning line ever paid.
:func:`wages_by_batch_compat` keeps that result for reconciling old
submissions but returns it as distinct rows with a ``copies`` count, computed
from per-employee counts so the multiplied rows are never materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payspan.config import LEGACY_CONFIG, ReportConfig
from payspan.functions import dates as D
from payspan.functions.money import MONEY, share_of, truncate_to_int
from payspan.operators.keys import batch_range
from payspan.operators.lines import batch_gl_labels, not_voided, with_departments, worked_lines
from payspan.operators.periods import distinct_batches, empty_like
from payspan.sources.tables import PayrollTables

OUTPUT_COLUMNS = (
    "Account", "EmployeeNumber", "EmployeeName", "TransactionAmount", "PayrollTypeID", "BatchNumber",
    "PayBatchID", "GLAccountID", "DepartmentId", "Department", "StartDate", "EndDate",
)
# The dates follow from the batch; as part of the key, a filter on them reaches both facts.
BATCH_DATES = ("StartDate", "EndDate")
LINE_KEY = ("EmployeeID", "PayBatchID", "GLAccountID", *BATCH_DATES)


def wage_journal_lines(tables: PayrollTables, batches: DataFrame, config: ReportConfig = ReportConfig(),
                       in_range: Column | None = None) -> DataFrame:
    """Wage journal lines of the given batches with GL and employee labels.

    Every journal row counts, even two equal ones.  ``batches`` must hold one
    row per PayBatchID with BatchNumber, StartDate and EndDate; any further
    columns (such as a report year) are carried along.  ``in_range``, a
    condition on PayBatchID that all of ``batches`` meet, spares the scan the rest.
    """
    wanted = (F.col("PayrollTypeID") == config.payroll_type) & F.col("OrgSetID").isin(list(config.org_sets))
    if in_range is not None:
        wanted = wanted & in_range
    journal = tables.payroll_journal.where(wanted).select(
        "PayrollJournalID", "EmployeeID", "PayBatchID", "GLAccountID", "PayrollTypeID", "TransactionAmount", "PostedAt"
    )
    info = tables.employee_info.select(
        F.col("EmployeeId").alias("EmployeeID"), "EmployeeNumber", "EmployeeName", "DepartmentId"
    )
    if config.current_department is not None:
        info = info.where(F.col("DepartmentId") == config.current_department)
    return (
        journal.join(batches, "PayBatchID", "inner")
        .join(batch_gl_labels(tables), "GLAccountID", "inner")
        .join(info, "EmployeeID", "inner")
    )


def department_weights(tables: PayrollTables, batches: DataFrame, in_range: Column | None = None) -> DataFrame:
    """Per employee, batch and GL account: the departments it earned in.

    ``Shares`` is an array of (NegWeight, Department, Weight) for departments
    with a positive sum of distinct non-voided earnings, sorted largest first
    and then by Department; ``TotalWeight`` is their sum.  One array holds at
    most one entry per department, a number fixed by the organisation.
    """
    lines = worked_lines(
        tables,
        hours_condition=not_voided(),
        hours_columns=("OrgStructureID",),
        earning_columns=("GLAccountID", "TransactionAmount"),
        earnings_condition=in_range,
        batches=batches,
        batch_columns=BATCH_DATES,
    ).transform(with_departments, tables)
    per_department = (
        lines.groupBy(*LINE_KEY, "Department")
        .agg(F.sum("TransactionAmount").alias("Weight"))
        .where(F.col("Weight") > 0)
    )
    return per_department.groupBy(*LINE_KEY).agg(
        F.sum("Weight").alias("TotalWeight"),
        F.array_sort(
            F.collect_list(F.struct((-F.col("Weight")).alias("NegWeight"), "Department", "Weight"))
        ).alias("Shares"),
    )


def allocate(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Split each journal line across its departments.

    Each piece is the line amount times the department's share, rounded to
    cents; the rounding remainder goes to the largest share (ties: smallest
    Department).  A line without positive weight stays one piece with a null
    Department.  The split is computed on the array before it is exploded, so
    identical journal lines are each split on their own.
    """
    joined = lines.join(weights, list(LINE_KEY), "left")
    amount = F.col("TransactionAmount")
    rounded = F.transform("Shares", lambda s: share_of(amount, s["Weight"], F.col("TotalWeight")))
    joined = joined.withColumn("_pieces", rounded)
    remainder = amount - F.aggregate(
        "_pieces", F.lit(0).cast("decimal(28,2)"), lambda acc, p: (acc + p).cast("decimal(28,2)")
    )
    split = F.transform(
        "Shares",
        lambda s, i: F.struct(
            s["Department"].alias("Department"),
            (F.col("_pieces")[i] + F.when(i == 0, remainder).otherwise(F.lit(0))).cast(MONEY).alias("Amount"),
        ),
    )
    whole_line = F.array(F.struct(F.lit(None).cast("string").alias("Department"), amount.cast(MONEY).alias("Amount")))
    pieces = F.when(F.col("Shares").isNull() | (F.size("Shares") == 0), whole_line).otherwise(split)
    return (
        joined.withColumn("_piece", F.explode(pieces))
        .withColumn("Department", F.col("_piece.Department"))
        .withColumn("TransactionAmount", F.col("_piece.Amount"))
        .drop("_piece", "_pieces", "Shares", "TotalWeight")
    )


def allocated_wage_lines(tables: PayrollTables, batches: DataFrame, config: ReportConfig = ReportConfig(),
                         in_range: Column | None = None) -> DataFrame:
    """Allocated wage journal lines of ``batches``, which have both dates (all columns, extras kept)."""
    lines = wage_journal_lines(tables, batches, config, in_range)
    return allocate(lines, department_weights(tables, batches, in_range))


def overlapping_batches(pay_batch: DataFrame, year: int) -> DataFrame:
    """Distinct batches whose period overlaps ``[Y0, Y1)``, regular or not."""
    return distinct_batches(pay_batch).where(D.overlaps_year("StartDate", "EndDate", year)).select(
        "PayBatchID", "BatchNumber", "StartDate", "EndDate"
    )


def wages_by_batch(tables: PayrollTables, year, config: ReportConfig = ReportConfig()) -> DataFrame:
    """Wage journal lines of batches overlapping the year, split by department.

    The range of the year's batch ids is read first, for the journal and earning scans.
    """
    year = D.parse_year(year)
    batches = distinct_batches(tables.pay_batch).select("PayBatchID", "BatchNumber", "StartDate", "EndDate")
    if year is None:
        return allocated_wage_lines(tables, empty_like(batches), config).select(*OUTPUT_COLUMNS)
    batches = overlapping_batches(tables.pay_batch, year)
    return allocated_wage_lines(tables, batches, config, batch_range(batches)).select(*OUTPUT_COLUMNS)


def wages_by_batch_by_name(tables: PayrollTables, year, config: ReportConfig = ReportConfig()) -> DataFrame:
    """:func:`wages_by_batch` rows with their position by EmployeeName descending."""
    from payspan.operators.ordering import with_position

    rows = wages_by_batch(tables, year, config)
    return with_position(rows, ["EmployeeName"], descending=True, nulls_last=True).select("Position", *OUTPUT_COLUMNS)


def employee_department_counts(tables: PayrollTables, employees: DataFrame | None = None) -> DataFrame:
    """Legacy fan-out factors: per employee and department label, how many
    (earning row, time-entry row) pairs the employee-only join produces.

    Every earning row and every time-entry row counts (repeats and voids
    included), as the legacy join had no other condition.
    """
    earnings = tables.earning_detail.where(F.col("PayrollID").isNotNull()).select("PayrollID", "EmployeeID")
    if employees is not None:
        earnings = earnings.join(employees.select("EmployeeID").distinct(), "EmployeeID", "left_semi")
    # Count repeats on each side first so the join multiplies counts, not rows.
    earnings = earnings.groupBy("PayrollID", "EmployeeID").agg(F.count(F.lit(1)).alias("_e"))
    entries = tables.payroll_hours.groupBy(F.col("PayrollHoursID").alias("PayrollID"), "OrgStructureID").agg(
        F.count(F.lit(1)).alias("_h")
    )
    return (
        earnings.join(entries, "PayrollID", "inner")
        .transform(with_departments, tables)
        .groupBy("EmployeeID", "Department")
        .agg(F.sum(F.col("_e") * F.col("_h")).alias("Pairs"))
    )


def wages_by_batch_compat(tables: PayrollTables, year, config: ReportConfig = LEGACY_CONFIG) -> DataFrame:
    """Legacy wage-by-batch listing as distinct rows with a ``copies`` count.

    Batches are chosen by check date between 1 January and 31 December 00:00,
    every batch row counts, the current-department filter applies, amounts
    are truncated to whole numbers, and the department comes from the
    employee-only fan-out.
    """
    year = D.parse_year(year)
    batches = tables.pay_batch.select("PayBatchID", "BatchNumber", "StartDate", "EndDate", "CheckDate")
    if year is None:
        batches = empty_like(batches)
    else:
        batches = batches.where(F.col("CheckDate").between(D.year_start(year), D.last_midnight(year)))
    lines = wage_journal_lines(tables, batches.drop("CheckDate"), config).withColumn(
        "TransactionAmount", truncate_to_int("TransactionAmount")
    )
    keep = [c for c in OUTPUT_COLUMNS if c != "Department"]
    per_line = lines.groupBy("EmployeeID", *keep).agg(F.count(F.lit(1)).alias("_n"))
    fanout = employee_department_counts(tables, per_line)
    return (
        per_line.join(fanout, "EmployeeID", "inner")
        .groupBy(*OUTPUT_COLUMNS)
        .agg(F.sum(F.col("_n") * F.col("Pairs")).cast("bigint").alias("copies"))
    )


def employee_fanout_counts(tables: PayrollTables, config: ReportConfig = ReportConfig()) -> DataFrame:
    """How many copies the legacy employee-only join makes of each wage journal
    line, and under how many departments (0 and 0 when it makes none)."""
    journal = tables.payroll_journal.where(F.col("PayrollTypeID") == config.payroll_type).select(
        "PayrollJournalID", "EmployeeID"
    )
    per_employee = employee_department_counts(tables).groupBy("EmployeeID").agg(
        F.sum("Pairs").alias("Copies"), F.count(F.lit(1)).alias("Departments")
    )
    return journal.join(per_employee, "EmployeeID", "left").select(
        "PayrollJournalID", "EmployeeID",
        F.coalesce("Copies", F.lit(0)).cast("bigint").alias("Copies"),
        F.coalesce("Departments", F.lit(0)).cast("bigint").alias("Departments"),
    )
