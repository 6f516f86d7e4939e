"""Month-end accruals: wages worked but not yet paid when a month closes.

A line is owed from the end of the month it was worked in until the last month end
before its check date.  Instead of repeating a line for every month end in
between, it is counted twice: when it becomes owed and when it gets paid.
Running sums of these changes give the amount owed at every month end, so the
work doesn't grow with how long lines stay unpaid.

Employees are counted by their own changes: an employee enters the count with the
first open line and leaves it when the last one is paid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payspan.functions.money import TOTAL
from payspan.operators.lines import paid_lines, spread, with_departments
from payspan.operators.periods import distinct_batches
from payspan.sources.tables import PayrollTables

ACCOUNT = ("Department", "GLAccountID")


def _running(column: str, *keys: str) -> Column:
    """The sum of ``column`` over this month and all earlier ones."""
    months = Window.partitionBy(*keys).orderBy("Month").rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(column).over(months)


def owed_changes(tables: PayrollTables) -> DataFrame:
    """Per department, account, employee and month end: what becomes owed less what has been paid.

    Columns: Department, GLAccountID, EmployeeID, Month, Amount, Lines and Amounts (lines whose amount is
    known).  A line that is paid in the month it was worked in leaves a row of zeros.
    """
    checks = distinct_batches(tables.pay_batch).select("PayBatchID", "CheckDate")
    worked = F.last_day("WorkDate")
    # The first month end at which it is no longer owed; null while unpaid.
    paid = F.greatest(worked, F.last_day("CheckDate"))
    change = lambda month, sign: F.struct(month.alias("Month"), F.lit(sign).alias("Sign"))
    both = F.array(change(worked, 1), F.when(F.col("CheckDate").isNotNull(), change(paid, -1)))
    lines = (
        paid_lines(tables)
        .join(checks, "PayBatchID", "inner")
        .transform(with_departments, tables)
        .select(*ACCOUNT, "EmployeeID", "TransactionAmount", "WorkDate", "CheckDate")
    )
    # All that follows is per account and employee, so one shuffle serves both the sums and the running sums.
    lines = spread(lines, tables, ("earning_detail",), *ACCOUNT, "EmployeeID").select(
        *ACCOUNT, "EmployeeID", "TransactionAmount", F.explode(both).alias("Change")
    ).where(F.col("Change").isNotNull())
    sign = F.col("Change.Sign")
    return lines.groupBy(*ACCOUNT, "EmployeeID", F.col("Change.Month").alias("Month")).agg(
        F.sum(F.col("TransactionAmount") * sign).cast(TOTAL).alias("Amount"),
        F.sum(sign).alias("Lines"),
        F.sum(F.when(F.col("TransactionAmount").isNotNull(), sign).otherwise(0)).alias("Amounts"),
        F.max(F.when(sign > 0, F.col("Change.Month"))).alias("Worked"),
    )


def month_end_wage_accrual(tables: PayrollTables) -> DataFrame:
    """Wages owed at every month end from the first to the last month worked, per department and GL account.

    Columns: MonthEnd, Department, GLAccountID, Accrued, Lines, Employees.  Month ends with nothing owed
    have no row; Accrued is null if no owed line has an amount.
    """
    changes = owed_changes(tables)
    open_lines = _running("Lines", *ACCOUNT, "EmployeeID")
    owed = (open_lines > 0).cast("int")
    before = (open_lines - F.col("Lines") > 0).cast("int")
    monthly = changes.withColumn("Employees", owed - before).groupBy(*ACCOUNT, "Month").agg(
        *[F.sum(c).alias(c) for c in ("Amount", "Lines", "Amounts", "Employees")], F.max("Worked").alias("Worked")
    )
    last = monthly.agg(F.max("Worked")).scalar()
    standing = monthly.select(
        *ACCOUNT, "Month", F.lead("Month").over(Window.partitionBy(*ACCOUNT).orderBy("Month")).alias("Next"),
        *[_running(c, *ACCOUNT).alias(c) for c in ("Amount", "Lines", "Amounts", "Employees")],
    ).withColumn("Last", last)
    # What is owed stays so until the month end before the account's next change.
    until = F.least(F.last_day(F.add_months("Next", -1)), "Last")
    months = F.sequence(F.trunc("Month", "month"), F.trunc(until, "month"), F.expr("INTERVAL 1 MONTH"))
    return standing.where((F.col("Lines") > 0) & (F.col("Month") <= until)).select(
        F.explode(F.transform(months, lambda m: F.last_day(m).cast("timestamp_ntz"))).alias("MonthEnd"), *ACCOUNT,
        F.when(F.col("Amounts") > 0, F.col("Amount")).cast(TOTAL).alias("Accrued"), "Lines", "Employees",
    )
