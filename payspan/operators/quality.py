"""Data checks that guard the yearly report.

Each check names the rows that would silently distort the report: repeated
deliveries, keys that do not join, batches whose definition misleads year
attribution, names and labels that split one employee or account in two.

Repeat checks first find the repeated ids from the id column alone (a cheap,
column-pruned scan) and only then compare whole rows for those few ids, so the
kilobyte-long comment column of a time entry is never shuffled for the
millions of entries delivered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payspan.config import DEFAULT_DEPARTMENTS, REGULAR_BATCH_THRESHOLD
from payspan.functions import labels as L
from payspan.operators.lines import distinct_earnings, distinct_hours
from payspan.operators.periods import distinct_batches
from payspan.sources.tables import PayrollTables

TOTAL = "decimal(28,2)"


def _repeats(df: DataFrame, key: str, measure: str, extra_name: str) -> DataFrame:
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)
    rows = df.join(repeated, key, "left_semi")
    per_row = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("Copies"),
        F.count(F.lit(1)).alias("Distinct"),
        (F.sum(F.col(measure) * F.col("_copies")) - F.max(measure)).cast(TOTAL).alias(extra_name),
    )


def pay_batch_key_violations(pay_batch: DataFrame) -> DataFrame:
    """PayBatchID values that are null or occur in more than one row."""
    per_row = pay_batch.groupBy(*pay_batch.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy("PayBatchID").agg(
        F.sum("_copies").cast("bigint").alias("Occurrences"), F.count(F.lit(1)).alias("DistinctRows")
    )
    return per_key.where(F.col("PayBatchID").isNull() | (F.col("Occurrences") > 1))


def payroll_hours_repeats(tables: PayrollTables) -> DataFrame:
    """Time entries delivered more than once and the hours they would add."""
    return _repeats(tables.payroll_hours, "PayrollHoursID", "HoursWorked", "ExtraHours")


def earning_detail_repeats(tables: PayrollTables) -> DataFrame:
    """Earning lines delivered more than once and the money they would double count."""
    return _repeats(tables.earning_detail, "EarningDetailID", "TransactionAmount", "ExtraAmount")


def earning_orphans(tables: PayrollTables) -> DataFrame:
    """Earning lines the report's inner joins would silently drop, with the reason."""
    lines = distinct_earnings(
        tables.earning_detail, None, ["PayrollID", "EmployeeID", "PayBatchID", "GLAccountID", "TransactionAmount"]
    )
    entries = distinct_hours(tables.payroll_hours, None, ["OrgStructureID"]).select(
        F.col("PayrollHoursID").alias("PayrollID"), "OrgStructureID", F.lit(True).alias("_has_entry")
    )
    units = tables.org_structure.select("OrgStructureID", "Level1ID")
    groups = tables.org_group.select(F.col("OrgGroupID").alias("Level1ID"), F.lit(True).alias("_has_department"))
    employees = tables.employee.select(F.col("EmployeeId").alias("EmployeeID"), F.lit(True).alias("_has_employee"))
    accounts = tables.gl_account.select("GLAccountID", F.lit(True).alias("_has_account")).distinct()
    batches = distinct_batches(tables.pay_batch).select("PayBatchID", F.lit(True).alias("_has_batch"))
    # Lines without a PayrollID (bonus lines) can match no entry; they skip
    # the shuffled join so that null keys never pile up in one task.
    unmatched = lines.where(F.col("PayrollID").isNull()).select(
        *lines.columns, F.lit(None).cast("bigint").alias("OrgStructureID"), F.lit(None).cast("boolean").alias("_has_entry")
    )
    with_entries = lines.where(F.col("PayrollID").isNotNull()).join(entries, "PayrollID", "left").unionByName(unmatched)
    joined = (
        with_entries
        .join(units, "OrgStructureID", "left")
        .join(groups, "Level1ID", "left")
        .join(employees, "EmployeeID", "left")
        .join(accounts, "GLAccountID", "left")
        .join(batches, "PayBatchID", "left")
    )
    reasons = F.array_compact(F.array(
        F.when(F.col("_has_entry").isNull(), F.lit("no_hours")),
        F.when(F.col("_has_employee").isNull(), F.lit("no_employee")),
        F.when(F.col("_has_account").isNull(), F.lit("no_gl_account")),
        F.when(F.col("_has_batch").isNull(), F.lit("no_batch")),
        F.when(F.col("_has_entry") & ~F.coalesce(F.col("_has_department"), F.lit(False)), F.lit("no_department")),
    ))
    return joined.select(
        "EarningDetailID", F.explode(reasons).alias("Reason"), "EmployeeID", "PayBatchID",
        F.col("TransactionAmount").alias("Amount"),
    )


def employee_name_conflicts(tables: PayrollTables) -> DataFrame:
    """Employees with more than one distinct name label."""
    names = tables.employee_name.select("EmployeeId", L.employee_label().alias("Label"))
    per_employee = names.groupBy("EmployeeId").agg(
        F.count(F.lit(1)).alias("Records"),
        F.count_distinct("Label").alias("Labels"),
        F.max("Label").alias("Chosen"),
        (F.count_distinct(F.lower(F.trim("Label"))) == 1).alias("CaseOnly"),
    )
    return per_employee.where(F.col("Labels") >= 2)


def employee_display_names(tables: PayrollTables) -> DataFrame:
    """One display name per employee (the greatest label) and its record count."""
    from payspan.operators.lines import display_names

    return tables.employee.select("EmployeeId", "EmployeeNumber").join(display_names(tables), "EmployeeId", "inner")


def _chart(tables: PayrollTables) -> DataFrame:
    return tables.account_chart.select("AccountID", "AccountCode", "AccountDescription", F.lit(True).alias("_chart"))


def gl_account_labels(tables: PayrollTables) -> DataFrame:
    """Both report labels of every GL account (daily label null without an account code)."""
    gl = tables.gl_account.join(_chart(tables), "AccountID", "left")
    return gl.select(
        "GLAccountID",
        F.when(F.col("_chart"), L.daily_gl_label()).alias("GLAccount"),
        L.batch_gl_label().alias("Account"),
    )


def gl_account_label_conflicts(tables: PayrollTables) -> DataFrame:
    """GL accounts whose daily-branch and batch-branch labels differ."""
    gl = tables.gl_account.join(_chart(tables), "AccountID", "left")
    labelled = gl.select("GLAccountID", L.daily_gl_label().alias("DailyLabel"), L.batch_gl_label().alias("BatchLabel"))
    return labelled.where(F.col("DailyLabel") != F.col("BatchLabel"))


def org_unit_departments(tables: PayrollTables) -> DataFrame:
    """Every org unit with its level-1 department id and label (null when unresolved)."""
    groups = tables.org_group.select(F.col("OrgGroupID").alias("Level1ID"), L.department_label().alias("Department"))
    return tables.org_structure.join(groups, "Level1ID", "left").select(
        "OrgStructureID", "OrgSetID", F.col("Level1ID").alias("OrgGroupID"), "Department"
    )


def department_label_matches(tables: PayrollTables, spark, requested=DEFAULT_DEPARTMENTS) -> DataFrame:
    """Which department groups each requested report label selects.

    Matching ignores letter case and trailing spaces only.  A label that
    selects nothing gives one row with a null OrgGroupID.
    """
    asked = spark.createDataFrame([(r,) for r in requested], "Requested string")
    groups = tables.org_group.select("OrgGroupID", L.department_label().alias("Label"), "IsActive")
    cond = L.label_key(asked["Requested"]) == L.label_key(groups["Label"])
    return asked.join(groups, cond, "left").select("Requested", "OrgGroupID", "Label", "IsActive")


def period_days(batches: DataFrame) -> DataFrame:
    """Each batch row's midnights ``StartDate <= day <= EndDate`` as ``Day`` (a date)."""
    forward = batches.where(
        F.col("StartDate").isNotNull() & F.col("EndDate").isNotNull() & (F.col("StartDate") <= F.col("EndDate"))
    )
    days = forward.withColumn("Day", F.explode(F.sequence(F.to_date("StartDate"), F.to_date("EndDate"))))
    midnight = F.col("Day").cast("timestamp_ntz")
    return days.where((midnight >= F.col("StartDate")) & (midnight <= F.col("EndDate")))


def pay_batch_anomalies(pay_batch: DataFrame, threshold: int = REGULAR_BATCH_THRESHOLD) -> DataFrame:
    """Pay batches whose definition would mislead year attribution, one row per problem.

    Overlaps are found by expanding regular periods into days and joining on
    the day, so only batches that really share a day meet.
    """
    batches = pay_batch.distinct()
    check_number = F.date_format("CheckDate", "yyyyMMdd").cast("bigint")
    regular = F.col("BatchNumber") > threshold
    days = period_days(batches.select("PayBatchID", "StartDate", "EndDate", "BatchNumber"))
    regular_days = days.where(regular).select(F.col("PayBatchID").alias("_other"), "Day")
    overlapping = (
        days.select("PayBatchID", "Day").join(regular_days, "Day", "inner")
        .where(F.col("PayBatchID") != F.col("_other"))
        .select("PayBatchID").distinct().withColumn("_overlap", F.lit(True))
    )
    flagged = batches.join(overlapping, "PayBatchID", "left")
    problems = F.array_compact(F.array(
        F.when(F.col("EndDate") < F.col("StartDate"), F.lit("reversed")),
        F.when(F.col("CheckDate").isNull(), F.lit("no_check_date")),
        F.when(~regular, F.lit("irregular_number")),
        F.when(regular & (F.col("CheckDate").isNull() | (F.col("BatchNumber") != check_number)),
               F.lit("number_not_check_date")),
        F.when(F.col("CheckDate").isNotNull() & (F.col("PayYear") != F.year("CheckDate")),
               F.lit("pay_year_not_check_year")),
        F.when(F.col("_overlap"), F.lit("overlap")),
    ))
    return flagged.select("PayBatchID", "BatchNumber", F.explode(problems).alias("Problem")).distinct()


def calendar_gaps(pay_batch: DataFrame, calendar: DataFrame) -> DataFrame:
    """Days missing from the calendar inside the span the pay batches cover."""
    forward = pay_batch.where(F.col("StartDate") <= F.col("EndDate"))
    span = forward.agg(F.min(F.to_date("StartDate")).alias("_lo"), F.max(F.to_date("EndDate")).alias("_hi"))
    days = span.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence("_lo", "_hi")).alias("Day"))
    present = calendar.select(F.col("UTDate"))
    missing = days.join(
        present, F.col("Day").cast("timestamp_ntz") == F.col("UTDate"), "left_anti"
    ).select("Day")
    covering = period_days(distinct_batches(pay_batch).select("PayBatchID", "StartDate", "EndDate")).select(
        "PayBatchID", "Day"
    )
    counted = missing.join(covering, "Day", "left").groupBy("Day").agg(
        F.count_distinct("PayBatchID").alias("Batches")
    )
    return counted.select(F.col("Day").cast("timestamp_ntz").alias("MissingDate"), "Batches")
