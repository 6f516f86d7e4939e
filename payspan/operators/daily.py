"""Daily wages: earnings summed per department, employee, batch, account and day.

This is the daily branch of the yearly report and the basis of the boundary
batches' in-year share.  Rows are grouped by the report labels, so two org
units of one department, or two GL accounts with the same label, merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payspan.functions import dates as D
from payspan.functions import labels as L
from payspan.functions.money import MONEY, truncate_to_int
from payspan.operators.ordering import with_position
from payspan.operators.lines import (
    display_names,
    not_voided,
    paid_lines,
    with_departments,
    with_gl_labels,
)
from payspan.sources.tables import PayrollTables

GROUP_COLUMNS = ("Department", "EmployeeNumber", "EmployeeName", "PayBatchID", "SeparateCheckID", "GLAccount", "WorkDate")
OUTPUT_COLUMNS = (
    "Department", "EmployeeNumber", "EmployeeName", "PayBatchID", "SeparateCheckID",
    "CheckStart", "CheckEnd", "WorkDate", "GLAccount", "SumHoursWorked", "SumTransactionAmount",
)


def labelled_lines(tables: PayrollTables, year) -> DataFrame:
    """The distinct, non-voided earning lines worked in the year, with report labels.

    One row per EarningDetailID kept by the inner joins to time entry, org
    unit, department, employee, display name, GL account and account code.
    WorkDate is as stored.
    """
    year = D.parse_year(year)
    cond = D.in_year("WorkDate", year) if year is not None else F.lit(False)
    return labelled_lines_where(tables, cond)


def labelled_lines_where(tables: PayrollTables, work_date_condition, department_filter=None,
                         batches: DataFrame | None = None,
                         earnings_condition=None) -> DataFrame:
    """:func:`labelled_lines` for any WorkDate condition.

    ``department_filter`` names the report labels to keep (default all).
    ``batches`` and ``earnings_condition`` restrict the earning lines before
    they are shuffled (see :func:`payspan.operators.lines.worked_lines`).
    """
    lines = paid_lines(tables, work_date_condition, batches, earnings_condition)
    employees = tables.employee.select("EmployeeId", "EmployeeNumber")
    names = display_names(tables).select("EmployeeId", "EmployeeName")
    people = employees.join(names, "EmployeeId", "inner").withColumnRenamed("EmployeeId", "EmployeeID")
    return (
        lines.transform(with_departments, tables, department_filter)
        .transform(with_gl_labels, tables)
        .join(people, "EmployeeID", "inner")
    )


def employee_hours_detail(tables: PayrollTables, year) -> DataFrame:
    """The labelled lines that :func:`wages_by_work_day` sums, one per earning line."""
    return labelled_lines(tables, year).select(
        "EarningDetailID", "Department", "EmployeeNumber", "EmployeeName", "PayBatchID",
        "SeparateCheckID", "WorkDate", "HoursWorked", "GLAccount", "GLAccountID", "TransactionAmount",
    )


def wages_by_work_day(tables: PayrollTables, year) -> DataFrame:
    """Non-voided hours and earnings worked in the year, per label group and day.

    The year is ``[Y0, Y1)``; WorkDate is truncated to the day, so a pay
    period of a daily row is that one day (CheckStart = CheckEnd = WorkDate).
    """
    lines = labelled_lines(tables, year).withColumn("WorkDate", D.day_of("WorkDate"))
    out = lines.groupBy(*GROUP_COLUMNS).agg(
        F.sum("HoursWorked").cast(MONEY).alias("SumHoursWorked"),
        F.sum("TransactionAmount").cast(MONEY).alias("SumTransactionAmount"),
    )
    return out.select(
        "Department", "EmployeeNumber", "EmployeeName", "PayBatchID", "SeparateCheckID",
        F.col("WorkDate").alias("CheckStart"), F.col("WorkDate").alias("CheckEnd"), "WorkDate",
        "GLAccount", "SumHoursWorked", "SumTransactionAmount",
    )


def wages_by_work_day_compat(tables: PayrollTables, year) -> DataFrame:
    """Legacy daily aggregation, defects included.

    Every earning row meets every time-entry row of its id and every name
    record of its employee (so repeats and name changes multiply wages); the
    year ends at 31 December 00:00; WorkDate keeps its time of day; hours and
    money are truncated to whole numbers before they are summed.
    """
    year = D.parse_year(year)
    if year is None:
        cond = F.lit(False)
    else:
        cond = F.col("WorkDate").between(D.year_start(year), D.last_midnight(year))
    hours = tables.payroll_hours.where(not_voided() & cond).select(
        F.col("PayrollHoursID").alias("PayrollID"), "OrgStructureID", "WorkDate", "HoursWorked"
    )
    earnings = tables.earning_detail.where(F.col("PayrollID").isNotNull()).select(
        "PayrollID", "EmployeeID", "PayBatchID", "SeparateCheckID", "GLAccountID", "TransactionAmount"
    )
    employees = tables.employee.select(F.col("EmployeeId").alias("EmployeeID"), "EmployeeNumber")
    names = tables.employee_name.select(F.col("EmployeeId").alias("EmployeeID"), L.employee_label().alias("EmployeeName"))
    rows = (
        earnings.join(hours, "PayrollID", "inner")
        .transform(with_departments, tables)
        .join(employees, "EmployeeID", "inner")
        .transform(with_gl_labels, tables)
        .join(names, "EmployeeID", "inner")
    )
    out = rows.groupBy(*GROUP_COLUMNS).agg(
        F.sum(truncate_to_int("HoursWorked")).cast("bigint").alias("SumHoursWorked"),
        F.sum(truncate_to_int("TransactionAmount")).cast("bigint").alias("SumTransactionAmount"),
    )
    return out.select(
        "Department", "EmployeeNumber", "EmployeeName", "PayBatchID", "SeparateCheckID",
        F.col("WorkDate").alias("CheckStart"), F.col("WorkDate").alias("CheckEnd"), "WorkDate",
        "GLAccount", "SumHoursWorked", "SumTransactionAmount",
    )


def employee_hours_by_date(tables: PayrollTables, year) -> DataFrame:
    """The year's labelled time-entry lines in order of their work date, time of day included."""
    rows = employee_hours_detail(tables, year)
    return with_position(rows, ["WorkDate"], descending=False).select("Position", *rows.columns).orderBy("Position")


def wages_by_work_day_sorted(tables: PayrollTables, year) -> DataFrame:
    """Daily wage rows with their legacy listing position.

    Position orders by Department, EmployeeNumber, PayBatchID and GLAccount
    (binary text order, nulls first); rows tied on all four take their
    positions in any order.
    """
    rows = wages_by_work_day(tables, year)
    ordered = with_position(rows, ["Department", "EmployeeNumber", "PayBatchID", "GLAccount"], descending=False)
    return ordered.select("Position", *OUTPUT_COLUMNS)

