"""Payroll analytics over the distinct, non-voided earning lines.

Most questions here are sums of earning lines attributed by *work date*, the
attribution the yearly report cares about, rather than by pay batch.  Every
sum starts from distinct earning lines joined to distinct time entries, so
repeated deliveries never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payspan.config import RANGER_GROUP_CODES, RANGER_HR_DEPARTMENT
from payspan.functions import dates as D
from payspan.operators.lines import (
    distinct_earnings,
    distinct_hours,
    not_voided,
    paid_lines,
    spread,
    with_departments,
    worked_lines,
)
from payspan.operators.periods import distinct_batches
from payspan.sources.tables import PayrollTables

TOTAL = "decimal(28,2)"


def department_lines(tables: PayrollTables) -> DataFrame:
    """Paid lines with their department and ``EntryHours``.

    ``EntryHours`` is the entry's HoursWorked on one of its lines and null on
    the others, so summing it counts each entry's hours once even when the
    entry has two earning lines.  The window is keyed by the entry id, on
    which the line/entry join has already partitioned the rows.
    """
    lines = paid_lines(tables).transform(with_departments, tables)
    first = F.row_number().over(Window.partitionBy("PayrollID").orderBy("EarningDetailID")) == 1
    return lines.withColumn("EntryHours", F.when(first, F.col("HoursWorked")))


def department_annual_totals(tables: PayrollTables) -> DataFrame:
    """Non-voided wages, hours and headcount per department and work year."""
    lines = department_lines(tables)
    return lines.groupBy("Department", F.year("WorkDate").cast("int").alias("WorkYear")).agg(
        F.sum("TransactionAmount").cast(TOTAL).alias("Wages"),
        F.sum("EntryHours").cast(TOTAL).alias("Hours"),
        F.count_distinct("EmployeeID").alias("Employees"),
    )


def monthly_wage_expense(tables: PayrollTables) -> DataFrame:
    """Wage expense per department and calendar month of the work date."""
    lines = department_lines(tables)
    month = F.date_trunc("month", "WorkDate").cast("timestamp_ntz").alias("Month")
    return lines.groupBy("Department", month).agg(
        F.sum("TransactionAmount").cast(TOTAL).alias("Wages"),
        F.sum("EntryHours").cast(TOTAL).alias("Hours"),
        F.count(F.lit(1)).alias("Lines"),
    )


def department_cost_share(tables: PayrollTables) -> DataFrame:
    """Each department's share of the year's wage expense.

    The year total is a window over one work year's department rows, a
    group bounded by the number of departments.
    """
    totals = department_annual_totals(tables).select("Department", "WorkYear", "Wages")
    year_total = F.sum("Wages").over(Window.partitionBy("WorkYear")).cast(TOTAL)
    return totals.withColumn("YearTotal", year_total).withColumn(
        "Share",
        F.when(F.col("YearTotal") != 0, F.col("Wages").cast("double") / F.col("YearTotal").cast("double")),
    )


def top_earners_by_department(tables: PayrollTables, top: int = 10) -> DataFrame:
    """The ``top`` highest-paid employees per department and work year.

    Ties share a rank, so ties at the last place may give more rows.  Spark
    applies the rank limit on each map partition before the shuffle, so a
    department's window sees at most ``top`` candidates (plus ties) per
    partition rather than all of its employees.
    """
    lines = paid_lines(tables).transform(with_departments, tables)
    amounts = lines.groupBy(
        "Department", F.year("WorkDate").cast("int").alias("WorkYear"), "EmployeeID"
    ).agg(F.sum("TransactionAmount").cast(TOTAL).alias("Amount"))
    rank = F.rank().over(Window.partitionBy("Department", "WorkYear").orderBy(F.col("Amount").desc_nulls_last()))
    return amounts.withColumn("Rank", rank.cast("int")).where(F.col("Rank") <= top)


def employee_annual_wages(tables: PayrollTables) -> DataFrame:
    """Each employee's non-voided earnings per work year and earning code."""
    lines = paid_lines(tables)
    per_code = lines.groupBy(
        "EmployeeID", F.year("WorkDate").cast("int").alias("WorkYear"), "EarningCode"
    ).agg(F.sum("TransactionAmount").cast(TOTAL).alias("Amount"), F.count(F.lit(1)).alias("Lines"))
    numbers = tables.employee.select(F.col("EmployeeId").alias("EmployeeID"), "EmployeeNumber")
    return per_code.join(numbers, "EmployeeID", "left").select(
        "EmployeeID", "EmployeeNumber", "WorkYear", "EarningCode", "Amount", "Lines"
    )


def employee_wage_year_over_year(tables: PayrollTables) -> DataFrame:
    """Yearly non-voided earnings per employee against the previous year.

    The previous year is found with ``lag`` over one employee's years, a
    window bounded by the length of the payroll history.
    """
    yearly = paid_lines(tables).groupBy(
        "EmployeeID", F.year("WorkDate").cast("int").alias("WorkYear")
    ).agg(F.sum("TransactionAmount").cast(TOTAL).alias("Amount"))
    w = Window.partitionBy("EmployeeID").orderBy("WorkYear")
    prior = F.when(F.lag("WorkYear").over(w) == F.col("WorkYear") - 1, F.lag("Amount").over(w))
    out = yearly.withColumn("PriorAmount", prior.cast(TOTAL))
    return out.select(
        "EmployeeID", "WorkYear", "Amount", "PriorAmount",
        (F.col("Amount") - F.col("PriorAmount")).cast("decimal(29,2)").alias("Change"),
        F.when(
            F.col("PriorAmount") != 0,
            (F.col("Amount") - F.col("PriorAmount")).cast("double") / F.col("PriorAmount").cast("double"),
        ).alias("ChangeRatio"),
    )


def employee_cumulative_wages(tables: PayrollTables) -> DataFrame:
    """Running year-to-date earnings of each employee by pay batch (check order).

    Every distinct earning line counts, bonus lines included.  The running
    sum is a window over one employee's batches of one pay year.
    """
    lines = distinct_earnings(tables.earning_detail, None, ["EmployeeID", "PayBatchID", "TransactionAmount"])
    per_batch = lines.groupBy("EmployeeID", "PayBatchID").agg(
        F.sum("TransactionAmount").cast(TOTAL).alias("BatchAmount")
    )
    batches = (
        distinct_batches(tables.pay_batch).where(F.col("CheckDate").isNotNull())
        .select("PayBatchID", "PayYear", "CheckDate")
    )
    w = (
        Window.partitionBy("EmployeeID", "PayYear").orderBy("CheckDate", "PayBatchID")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_batch.join(batches, "PayBatchID", "inner").select(
        "EmployeeID", "PayBatchID", "PayYear", "CheckDate", "BatchAmount",
        F.sum("BatchAmount").over(w).cast(TOTAL).alias("YearToDate"),
    )


def _paid_entries(tables: PayrollTables, columns) -> DataFrame:
    entries = tables.payroll_hours.where(not_voided() & F.col("WorkDate").isNotNull()).select("PayrollHoursID", *columns)
    return distinct_hours(spread(entries, tables, ("payroll_hours",), "PayrollHoursID"))


def employee_department_history(tables: PayrollTables) -> DataFrame:
    """Each employee's first and last non-voided work date in each department."""
    entries = _paid_entries(tables, ["EmployeeID", "OrgStructureID", "WorkDate", "HoursWorked"]).transform(
        with_departments, tables
    )
    return entries.groupBy("EmployeeID", "OrgGroupID").agg(
        F.min("WorkDate").alias("FirstWorkDate"),
        F.max("WorkDate").alias("LastWorkDate"),
        F.count(F.lit(1)).alias("Entries"),
        F.sum("HoursWorked").cast(TOTAL).alias("Hours"),
    )


def department_daily_hours(tables: PayrollTables) -> DataFrame:
    """Non-voided hours, entries and headcount per org unit and day."""
    entries = _paid_entries(tables, ["EmployeeID", "OrgStructureID", "WorkDate", "HoursWorked"])
    return entries.groupBy("OrgStructureID", D.day_of("WorkDate").alias("WorkDay")).agg(
        F.sum("HoursWorked").cast(TOTAL).alias("Hours"),
        F.count(F.lit(1)).alias("Entries"),
        F.count_distinct("EmployeeID").alias("Employees"),
    )


def department_batch_headcount(tables: PayrollTables) -> DataFrame:
    """Employees paid, money and voided lines per department and pay batch."""
    lines = worked_lines(
        tables, hours_columns=("OrgStructureID", "VoidedFlag"), earning_columns=("TransactionAmount",)
    ).transform(with_departments, tables)
    paid = not_voided()
    return lines.groupBy("Department", "PayBatchID").agg(
        F.count_distinct(F.when(paid, F.col("EmployeeID"))).alias("Employees"),
        F.sum(F.when(paid, F.col("TransactionAmount"))).cast(TOTAL).alias("Amount"),
        F.count(F.when(~F.coalesce(paid, F.lit(False)), F.lit(1))).alias("VoidedLines"),
    )


def cross_year_pay(tables: PayrollTables) -> DataFrame:
    """Earnings worked in one year but paid in a batch of another pay year."""
    lines = paid_lines(tables).transform(with_departments, tables)
    batches = distinct_batches(tables.pay_batch).select("PayBatchID", "PayYear")
    crossing = lines.join(batches, "PayBatchID", "inner").where(F.year("WorkDate") != F.col("PayYear"))
    return crossing.groupBy(
        "Department", F.year("WorkDate").cast("int").alias("WorkYear"), F.col("PayYear").cast("int").alias("PayYear")
    ).agg(F.sum("TransactionAmount").cast(TOTAL).alias("Amount"), F.count(F.lit(1)).alias("Lines"))


def boundary_batch_year_split(tables: PayrollTables, threshold: int | None = None) -> DataFrame:
    """How each year-crossing regular batch's non-voided earnings split by work year."""
    from payspan.config import REGULAR_BATCH_THRESHOLD

    limit = REGULAR_BATCH_THRESHOLD if threshold is None else threshold
    crossing = distinct_batches(tables.pay_batch).where(
        (F.col("BatchNumber") > limit) & (F.year("StartDate") != F.year("EndDate"))
    ).select("PayBatchID", "BatchNumber")
    lines = paid_lines(tables, batches=crossing).join(crossing, "PayBatchID", "inner")
    return lines.groupBy("PayBatchID", "BatchNumber", F.year("WorkDate").cast("int").alias("WorkYear")).agg(
        F.sum("TransactionAmount").cast(TOTAL).alias("Amount"),
        F.sum("HoursWorked").cast(TOTAL).alias("Hours"),
        F.count(F.lit(1)).alias("Lines"),
    )


def separate_check_summary(tables: PayrollTables) -> DataFrame:
    """Employees, money and lines per batch and check (0 is the main check)."""
    lines = distinct_earnings(
        tables.earning_detail, None, ["EmployeeID", "PayBatchID", "SeparateCheckID", "TransactionAmount"]
    )
    return lines.groupBy("PayBatchID", "SeparateCheckID").agg(
        F.count_distinct("EmployeeID").alias("Employees"),
        F.sum("TransactionAmount").cast(TOTAL).alias("Amount"),
        F.count(F.lit(1)).alias("Lines"),
    )


def payroll_type_summary(tables: PayrollTables) -> DataFrame:
    """Posted journal money per pay year, payroll type and org set."""
    batches = distinct_batches(tables.pay_batch).select("PayBatchID", "PayYear")
    journal = tables.payroll_journal.join(batches, "PayBatchID", "inner")
    return journal.groupBy("PayYear", "PayrollTypeID", "OrgSetID").agg(
        F.sum("TransactionAmount").cast(TOTAL).alias("Amount"),
        F.count(F.lit(1)).alias("Lines"),
        F.count_distinct("EmployeeID").alias("Employees"),
    )


def org_set_coverage(tables: PayrollTables, org_sets=None, payroll_type: int = 1) -> DataFrame:
    """Wage journal money inside and outside the report's org sets, per check year."""
    from payspan.config import REPORT_ORG_SETS

    sets = list(REPORT_ORG_SETS if org_sets is None else org_sets)
    batches = (
        distinct_batches(tables.pay_batch).where(F.col("CheckDate").isNotNull()).select("PayBatchID", "CheckDate")
    )
    journal = tables.payroll_journal.where(F.col("PayrollTypeID") == payroll_type).join(batches, "PayBatchID")
    return journal.groupBy(
        F.year("CheckDate").cast("int").alias("CheckYear"), F.col("OrgSetID").isin(sets).alias("InReportSets")
    ).agg(F.sum("TransactionAmount").cast(TOTAL).alias("Amount"), F.count(F.lit(1)).alias("Lines"))


def gl_account_rollup(tables: PayrollTables, payroll_type: int = 1) -> DataFrame:
    """Posted wage totals per pay year, rolled up account -> org2 -> org1 -> year."""
    batches = distinct_batches(tables.pay_batch).select("PayBatchID", "PayYear")
    accounts = tables.gl_account.select("GLAccountID", "AccountID", "Org1Code", "Org2Code")
    journal = (
        tables.payroll_journal.where(F.col("PayrollTypeID") == payroll_type)
        .join(batches, "PayBatchID", "inner")
        .join(accounts, "GLAccountID", "inner")
        .join(tables.account_chart.select("AccountID", "AccountCode"), "AccountID", "inner")
    )
    rolled = journal.rollup("PayYear", "Org1Code", "Org2Code", "AccountCode").agg(
        F.sum("TransactionAmount").cast(TOTAL).alias("Amount"),
        F.count(F.lit(1)).alias("Lines"),
        F.grouping_id().alias("_level"),
    )
    level = (
        F.when(F.col("_level") == 0, "account").when(F.col("_level") == 1, "org2")
        .when(F.col("_level") == 3, "org1").when(F.col("_level") == 7, "year")
    )
    return rolled.where(F.col("_level") < 15).select(
        F.col("PayYear").cast("int").alias("PayYear"), level.alias("Level"),
        "Org1Code", "Org2Code", "AccountCode", "Amount", "Lines",
    )


def voided_hours_summary(tables: PayrollTables) -> DataFrame:
    """Voided and unknown-status time per org unit and work year."""
    entries = distinct_hours(
        tables.payroll_hours, F.col("WorkDate").isNotNull(),
        ["OrgStructureID", "WorkDate", "HoursWorked", "VoidedFlag"],
    )
    voided = F.col("VoidedFlag") == F.lit(True)
    return entries.groupBy("OrgStructureID", F.year("WorkDate").cast("int").alias("WorkYear")).agg(
        F.count(F.lit(1)).alias("TotalEntries"),
        F.count(F.when(voided, F.lit(1))).alias("VoidedEntries"),
        F.coalesce(F.sum(F.when(voided, F.col("HoursWorked"))), F.lit(0)).cast(TOTAL).alias("VoidedHours"),
        F.count(F.when(F.col("VoidedFlag").isNull(), F.lit(1))).alias("UnknownEntries"),
    )


def hours_without_earnings(tables: PayrollTables) -> DataFrame:
    """Non-voided time entries of paid batches that no earning line pays."""
    paid_batches = (
        distinct_batches(tables.pay_batch).where(F.col("CheckDate").isNotNull()).select("PayBatchID")
    )
    entries = distinct_hours(tables.payroll_hours, not_voided(), ["EmployeeID", "PayBatchID", "HoursWorked"])
    entries = entries.join(paid_batches, "PayBatchID", "left_semi")
    named = tables.earning_detail.where(F.col("PayrollID").isNotNull()).select(
        F.col("PayrollID").alias("PayrollHoursID")
    )
    unpaid = entries.join(named, "PayrollHoursID", "left_anti")
    return unpaid.groupBy("EmployeeID", "PayBatchID").agg(
        F.count(F.lit(1)).alias("Entries"), F.sum("HoursWorked").cast(TOTAL).alias("Hours")
    )


def journal_earnings_reconciliation(tables: PayrollTables, payroll_type: int = 1) -> DataFrame:
    """Posted wage journal totals against the non-voided earnings behind them.

    Keyed by employee, batch and GL account; only keys where the two sides
    differ (or one is missing) are returned.
    """
    key = ["EmployeeID", "PayBatchID", "GLAccountID"]
    facts = ("payroll_journal", "earning_detail")
    journal = tables.payroll_journal.where(F.col("PayrollTypeID") == payroll_type).select(*key, "TransactionAmount")
    posted = spread(journal, tables, facts, *key).groupBy(*key).agg(F.sum("TransactionAmount").cast(TOTAL).alias("Posted"))
    on_entries = worked_lines(
        tables, hours_condition=not_voided(), earning_columns=("GLAccountID", "TransactionAmount")
    ).select(*key, "TransactionAmount")
    bonus = distinct_earnings(
        tables.earning_detail, F.col("PayrollID").isNull(), [*key, "TransactionAmount"]
    ).select(*key, "TransactionAmount")
    earned = spread(on_entries.unionByName(bonus), tables, facts, *key).groupBy(*key).agg(
        F.sum("TransactionAmount").cast(TOTAL).alias("Earned")
    )
    both = posted.withColumn("_posted", F.lit(True)).join(
        earned.withColumn("_earned", F.lit(True)), key, "full_outer"
    )
    one_sided = F.col("_posted").isNull() | F.col("_earned").isNull()
    return both.where(one_sided | ~F.col("Posted").eqNullSafe(F.col("Earned"))).select(
        *key, "Posted", "Earned",
        (F.coalesce("Posted", F.lit(0)) - F.coalesce("Earned", F.lit(0))).cast("decimal(29,2)").alias("Difference"),
    )


def late_time_entries(tables: PayrollTables) -> DataFrame:
    """Time entries entered after their batch was checked, or paid in a later batch."""
    entries = distinct_hours(
        tables.payroll_hours, F.col("WorkDate").isNotNull(), ["EmployeeID", "PayBatchID", "WorkDate", "EnteredAt"]
    )
    batches = distinct_batches(tables.pay_batch).select("PayBatchID", "StartDate", "CheckDate")
    joined = entries.join(batches, "PayBatchID", "inner")
    entered_late = F.coalesce(F.col("EnteredAt") > F.col("CheckDate"), F.lit(False))
    paid_later = F.coalesce(F.col("WorkDate") < F.col("StartDate"), F.lit(False))
    return joined.where(entered_late | paid_later).select(
        "PayrollHoursID", "EmployeeID", "PayBatchID", "WorkDate",
        entered_late.alias("EnteredLate"), paid_later.alias("PaidLater"),
        F.when(entered_late, F.timestamp_diff("DAY", F.col("CheckDate"), F.col("EnteredAt"))).cast("int").alias(
            "DaysLate"
        ),
    )


def moved_employees(tables: PayrollTables, year, group_codes=RANGER_GROUP_CODES,
                    department: int = RANGER_HR_DEPARTMENT) -> DataFrame:
    """Employees who worked in the ranger groups in the year but now sit elsewhere.

    The legacy batch branch filtered on the *current* HR department and so
    missed their wages.
    """
    year = D.parse_year(year)
    cond = D.in_year("WorkDate", year) if year is not None else F.lit(False)
    entries = distinct_hours(
        tables.payroll_hours, not_voided() & cond, ["EmployeeID", "OrgStructureID", "HoursWorked"]
    )
    units = tables.org_structure.select("OrgStructureID", F.col("Level1ID").alias("OrgGroupID"))
    groups = tables.org_group.where(F.col("OrgGroupCode").isin(list(group_codes))).select("OrgGroupID")
    ranger_entries = entries.join(units, "OrgStructureID", "inner").join(groups, "OrgGroupID", "inner")
    worked = ranger_entries.groupBy("EmployeeID").agg(
        F.sum("HoursWorked").cast(TOTAL).alias("WorkedHours")
    )
    info = tables.employee_info.where(F.col("DepartmentId") != department).select(
        F.col("EmployeeId").alias("EmployeeID"), "EmployeeNumber", F.col("DepartmentId").alias("CurrentDepartmentId")
    )
    return info.join(worked, "EmployeeID", "inner").select(
        F.col("EmployeeID").alias("EmployeeId"), "EmployeeNumber", "CurrentDepartmentId", "WorkedHours"
    )


def employee_work_streaks(tables: PayrollTables, min_days: int = 7) -> DataFrame:
    """Runs of consecutive worked calendar days per employee, ``min_days`` or longer.

    A worked day is a day with a non-voided entry of positive hours.  Runs are
    found by the gaps-and-islands rule (day minus its rank is constant along a
    run) over one employee's days, a window bounded by the payroll history.
    """
    days = tables.payroll_hours.where(not_voided() & (F.col("HoursWorked") > 0) & F.col("WorkDate").isNotNull()).select(
        "EmployeeID", F.to_date("WorkDate").alias("Day")
    ).distinct()
    w = Window.partitionBy("EmployeeID").orderBy("Day")
    islands = days.withColumn("_island", F.date_sub("Day", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("EmployeeID", "_island").agg(
        F.min("Day").alias("StartDay"), F.max("Day").alias("EndDay"), F.count(F.lit(1)).alias("Days")
    )
    return runs.where(F.col("Days") >= min_days).select(
        "EmployeeID", F.col("StartDay").cast("timestamp_ntz").alias("StartDay"),
        F.col("EndDay").cast("timestamp_ntz").alias("EndDay"), F.col("Days").cast("int").alias("Days"),
    )


def hourly_rate_outliers(tables: PayrollTables, factor: float = 3.0, earning_code: str = "REG") -> DataFrame:
    """Regular earning lines whose hourly rate is far from the employee's median.

    The median is exact (the mean of the two middle rates for an even count).
    One employee's lines are bounded by a working life, so they fit one task.
    """
    lines = worked_lines(
        tables,
        hours_condition=not_voided() & (F.col("HoursWorked") > 0),
        hours_columns=("HoursWorked",),
        earnings_condition=(F.col("EarningCode") == earning_code) & F.col("TransactionAmount").isNotNull(),
        earning_columns=("TransactionAmount",),
    ).withColumn("Rate", F.col("TransactionAmount").cast("double") / F.col("HoursWorked").cast("double"))
    medians = lines.groupBy("EmployeeID").agg(F.median("Rate").alias("MedianRate"))
    return lines.join(medians, "EmployeeID", "inner").where(
        (F.col("Rate") > factor * F.col("MedianRate")) | (F.col("Rate") < F.col("MedianRate") / factor)
    ).select("EarningDetailID", "EmployeeID", "Rate", "MedianRate")


def approx_distinct_employees_by_month(tables: PayrollTables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct employees working per department and month (HyperLogLog++)."""
    entries = tables.payroll_hours.where(not_voided() & F.col("WorkDate").isNotNull()).select(
        "EmployeeID", "OrgStructureID", "WorkDate"
    ).transform(with_departments, tables)
    return entries.groupBy(
        "Department", F.date_trunc("month", "WorkDate").cast("timestamp_ntz").alias("Month")
    ).agg(F.approx_count_distinct("EmployeeID", rsd).alias("Employees"))


def approx_daily_hours_quantiles(tables: PayrollTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of an employee's daily hours, per department and year."""
    entries = _paid_entries(tables, ["EmployeeID", "OrgStructureID", "WorkDate", "HoursWorked"]).transform(
        with_departments, tables
    )
    daily = entries.groupBy("EmployeeID", "Department", D.day_of("WorkDate").alias("Day")).agg(
        F.sum("HoursWorked").alias("DayHours")
    )
    q = daily.groupBy("Department", F.year("Day").cast("int").alias("WorkYear")).agg(
        F.count(F.lit(1)).alias("Days"),
        F.percentile_approx("DayHours", [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select(
        "Department", "WorkYear", "Days",
        F.col("_q")[0].cast(TOTAL).alias("P50"), F.col("_q")[1].cast(TOTAL).alias("P95"),
    )


PREMIUM_CODES = ("OT", "DIFF", "HOL")


def premium_pay_share(tables: PayrollTables, codes=PREMIUM_CODES) -> DataFrame:
    """Share of premium earnings (overtime, differential, holiday) in each department's wages per work month."""
    lines = paid_lines(tables).transform(with_departments, tables)
    premium = F.col("EarningCode").isin(list(codes))
    out = lines.groupBy("Department", F.date_trunc("month", "WorkDate").cast("timestamp_ntz").alias("Month")).agg(
        F.sum("TransactionAmount").cast(TOTAL).alias("Wages"),
        F.coalesce(F.sum(F.when(premium, F.col("TransactionAmount"))), F.lit(0)).cast(TOTAL).alias("PremiumWages"),
    )
    return out.withColumn(
        "PremiumShare",
        F.when(F.col("Wages") != 0, F.col("PremiumWages").cast("double") / F.col("Wages").cast("double")),
    )


def pay_after_termination(tables: PayrollTables) -> DataFrame:
    """Non-voided earning lines worked after the employee's termination date, per employee and batch."""
    lines = paid_lines(tables)
    ended = tables.employee.where(F.col("TerminationDate").isNotNull()).select(
        F.col("EmployeeId").alias("EmployeeID"), "TerminationDate"
    )
    after = lines.join(ended, "EmployeeID", "inner").where(F.to_date("WorkDate") > F.to_date("TerminationDate"))
    return after.groupBy("EmployeeID", "PayBatchID", "TerminationDate").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("TransactionAmount").cast(TOTAL).alias("Amount"),
        F.min("WorkDate").alias("FirstWorkDate"),
        F.max("WorkDate").alias("LastWorkDate"),
    )


def journal_posting_lag(tables: PayrollTables, payroll_type: int = 1, late_days: int = 14) -> DataFrame:
    """How long after the check date each batch's wage lines were posted, per batch and org set.

    Lines posted more than ``late_days`` after the check date can move wages
    between two runs of the same report.
    """
    batches = (
        distinct_batches(tables.pay_batch).where(F.col("CheckDate").isNotNull()).select("PayBatchID", "CheckDate")
    )
    lines = tables.payroll_journal.where(F.col("PayrollTypeID") == payroll_type).join(batches, "PayBatchID", "inner")
    lag = F.timestamp_diff("DAY", F.col("CheckDate"), F.col("PostedAt"))
    late = F.col("PostedAt") > F.col("CheckDate") + F.make_dt_interval(F.lit(late_days))
    return lines.groupBy("PayBatchID", "OrgSetID").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("TransactionAmount").cast(TOTAL).alias("Amount"),
        F.max(lag).cast("int").alias("MaxLagDays"),
        F.count(F.when(late, F.lit(1))).alias("LateLines"),
        F.coalesce(F.sum(F.when(late, F.col("TransactionAmount"))), F.lit(0)).cast(TOTAL).alias(
            "LateAmount"
        ),
    )
