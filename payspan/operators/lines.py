"""Shared building blocks: distinct fact rows and labelled dimensions.

Two facts are large and grow with the data: time entries (``payroll_hours``)
and earning lines (``earning_detail``).  Both may deliver the same row twice,
so every job that sums them starts from :func:`distinct_hours` and
:func:`distinct_earnings`, which keep one row per id.  Filters are applied
before the de-duplication so Spark pushes them into the parquet scan and only
the rows that matter are shuffled.

Facts are dealt out by :func:`spread`, in numbers that grow with the tables.  Shuffled
rows compress so well that partitions sized by their bytes would hold millions of
them, which take gigabytes once they are sorted and hashed.

Dimensions are joined one table at a time and without hints, so Spark knows the
size of each: it broadcasts the small ones and shuffles for the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payspan.functions import labels as L
from payspan.sources.tables import PayrollTables


#: Rows of a fact table for each task that joins or groups it.
TASK_ROWS = 250_000


def spread(rows: DataFrame, tables: PayrollTables, facts: tuple[str, ...], *key: str) -> DataFrame:
    """``rows`` dealt out by ``key``, into a partition for every ``TASK_ROWS`` rows of the largest of ``facts``.

    Frames spread by the same facts and key are joined without another shuffle.
    """
    return rows.repartition(max(1, -(-max(map(tables.rows, facts)) // TASK_ROWS)), *key)


def distinct_hours(hours: DataFrame, condition: Column | None = None, columns=None) -> DataFrame:
    """One row per PayrollHoursID, filtered first.

    Rows equal in PayrollHoursID are copies, so ``dropDuplicates`` on the id
    keeps the entry once; ``columns`` prunes what is carried through the shuffle.
    """
    if condition is not None:
        hours = hours.where(condition)
    if columns is not None:
        hours = hours.select(*dict.fromkeys(["PayrollHoursID", *columns]))
    return hours.dropDuplicates(["PayrollHoursID"])


def distinct_earnings(earnings: DataFrame, condition: Column | None = None, columns=None) -> DataFrame:
    """One row per EarningDetailID, filtered first (rows equal in the id are copies)."""
    if condition is not None:
        earnings = earnings.where(condition)
    if columns is not None:
        earnings = earnings.select(*dict.fromkeys(["EarningDetailID", *columns]))
    return earnings.dropDuplicates(["EarningDetailID"])


def not_voided() -> Column:
    """VoidedFlag false; true and unknown (null) entries drop."""
    return F.col("VoidedFlag") == F.lit(False)


def with_departments(rows: DataFrame, tables: PayrollTables, wanted=None) -> DataFrame:
    """``rows`` with the level-1 department of their org unit: OrgGroupID and its label Department.

    Rows drop when their unit has no department, or one that isn't ``wanted``
    (labels, matched ignoring case and trailing spaces; default all).
    """
    units = tables.org_structure.select("OrgStructureID", F.col("Level1ID").alias("OrgGroupID"))
    groups = tables.org_group.select("OrgGroupID", L.department_label().alias("Department"))
    if wanted is not None:
        groups = groups.where(L.matches_any_label("Department", wanted))
    return rows.join(units, "OrgStructureID", "inner").join(groups, "OrgGroupID", "inner")


def with_gl_labels(rows: DataFrame, tables: PayrollTables) -> DataFrame:
    """``rows`` with the daily-branch label GLAccount; accounts without an account code drop."""
    gl = tables.gl_account.select("GLAccountID", "AccountID", "Org1Code", "Org2Code")
    chart = tables.account_chart.select("AccountID", "AccountCode", "AccountDescription")
    labelled = rows.join(gl, "GLAccountID", "inner").join(chart, "AccountID", "inner")
    return labelled.select(*rows.columns, L.daily_gl_label().alias("GLAccount"))


def batch_gl_labels(tables: PayrollTables) -> DataFrame:
    """GL account -> batch-branch label ``delimiter description``."""
    return tables.gl_account.select("GLAccountID", L.batch_gl_label().alias("Account"))


def display_names(tables: PayrollTables) -> DataFrame:
    """One display name per employee: the greatest ``Last, First Middle`` label.

    No effective date is recorded for name changes, so the choice is the
    greatest label by binary comparison; it is deterministic and the same for
    every job.  Employees without a name record are absent.
    """
    names = tables.employee_name.select("EmployeeId", L.employee_label().alias("EmployeeName"))
    return names.groupBy("EmployeeId").agg(
        F.max("EmployeeName").alias("EmployeeName"), F.count(F.lit(1)).alias("NameRecords")
    )


def worked_lines(tables: PayrollTables, hours_condition: Column | None = None, hours_columns=(),
                 earnings_condition: Column | None = None, earning_columns=(),
                 batches: DataFrame | None = None, batch_columns=()) -> DataFrame:
    """Distinct earning lines joined to their distinct time entry.

    Bonus lines have no time entry (null PayrollID) and drop, as do lines
    whose PayrollID names no entry.  The null filter runs before the shuffle.
    ``batches`` (a frame with PayBatchID) keeps only lines paid in those batches
    and adds their ``batch_columns``.
    """
    cond = F.col("PayrollID").isNotNull()
    if earnings_condition is not None:
        cond = cond & earnings_condition
    earning_rows = tables.earning_detail
    if batches is not None:
        earning_rows = earning_rows.join(
            batches.select("PayBatchID", *batch_columns), "PayBatchID", "inner" if batch_columns else "left_semi"
        )
    earnings = earning_rows.where(cond).select(
        *dict.fromkeys(["EarningDetailID", "PayrollID", "EmployeeID", "PayBatchID", *batch_columns, *earning_columns])
    )
    hour_rows = tables.payroll_hours
    if hours_condition is not None:
        hour_rows = hour_rows.where(hours_condition)
    # The entry's own EmployeeID and PayBatchID are not carried: the earning
    # line's are the ones paid.
    hours = hour_rows.select(F.col("PayrollHoursID").alias("PayrollID"), *hours_columns)
    earnings, hours = (spread(side, tables, ("earning_detail", "payroll_hours"), "PayrollID") for side in (earnings, hours))
    # Both facts go straight from their filtered scans into one join on the
    # entry id, so each is shuffled once and Spark's runtime filters can reach
    # either scan.  Repeated deliveries are identical rows, so dropping
    # repeats of (PayrollID, EarningDetailID) after the join keeps one row per
    # line and entry, inside the join's own partitioning.  Batch and work date
    # are named as well, so that later filters on them still apply before the join.
    key = ["PayrollID", "EarningDetailID", "PayBatchID", *batch_columns] + [c for c in hours_columns if c == "WorkDate"]
    return earnings.join(hours, "PayrollID", "inner").dropDuplicates(key)


def paid_lines(tables: PayrollTables, year_condition: Column | None = None,
               batches: DataFrame | None = None,
               earnings_condition: Column | None = None) -> DataFrame:
    """Distinct earning lines on non-voided time entries with a work date.

    Columns: EarningDetailID, PayrollID, EmployeeID, PayBatchID, SeparateCheckID,
    GLAccountID, EarningCode, TransactionAmount, OrgStructureID, WorkDate,
    HoursWorked, EnteredAt.
    """
    cond = not_voided() & F.col("WorkDate").isNotNull()
    if year_condition is not None:
        cond = cond & year_condition
    return worked_lines(
        tables,
        hours_condition=cond,
        hours_columns=("OrgStructureID", "WorkDate", "HoursWorked", "EnteredAt"),
        earnings_condition=earnings_condition,
        earning_columns=("SeparateCheckID", "GLAccountID", "EarningCode", "TransactionAmount"),
        batches=batches,
    )
