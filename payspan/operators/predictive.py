"""A forecast built on the payroll facts.

:func:`wage_expense_forecast` projects next year's monthly wage expense per
department with a damped trend: the last basis year's total plus half the
least-squares yearly change, spread over the months by the department's
average monthly shares.  Everything is a grouped aggregate; a department's
history is a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payspan.functions import dates as D
from payspan.operators.lines import paid_lines, with_departments
from payspan.sources.tables import PayrollTables

TOTAL = "decimal(28,2)"


def monthly_department_wages(tables: PayrollTables, years) -> DataFrame:
    """Non-voided wages per department, work year and month number for ``years``."""
    years = sorted(set(years))
    cond = (F.col("WorkDate") >= D.year_start(years[0])) & (F.col("WorkDate") < D.year_end(years[-1]))
    lines = paid_lines(tables, cond & F.year("WorkDate").isin(years)).transform(with_departments, tables)
    return lines.groupBy(
        "Department", F.year("WorkDate").alias("Year"), F.month("WorkDate").alias("MonthNo")
    ).agg(F.sum("TransactionAmount").alias("Wages"))


def wage_expense_forecast(tables: PayrollTables, basis_years, target_year: int | None = None,
                          damping: float = 0.5) -> DataFrame:
    """Monthly wage expense per department for ``target_year`` (default: the year after the basis).

    Columns: Department, Month (first day of the month), Forecast, BasisYears.
    """
    basis = sorted(set(basis_years))
    target = basis[-1] + 1 if target_year is None else target_year
    monthly = monthly_department_wages(tables, basis)
    yearly = monthly.groupBy("Department", "Year").agg(F.sum("Wages").cast("double").alias("Total"))
    x, y = F.col("Year").cast("double"), F.col("Total")
    fit = yearly.groupBy("Department").agg(
        F.count(F.lit(1)).alias("n"), F.max("Year").alias("last_year"), F.max_by(y, x).alias("last"),
        F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    ahead = F.lit(float(target)) - F.col("last_year")
    projected = fit.select(
        "Department", F.col("n").alias("BasisYears"),
        F.greatest(F.col("last") + F.lit(damping) * slope * ahead, F.lit(0.0)).alias("YearForecast"),
    )
    shares = monthly.groupBy("Department", "MonthNo").agg(F.sum("Wages").cast("double").alias("m")).withColumn(
        "Share", F.col("m") / F.sum("m").over(Window.partitionBy("Department"))
    )
    month = F.make_timestamp_ntz(F.lit(target), F.col("MonthNo"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return shares.join(projected, "Department", "inner").select(
        "Department", month.alias("Month"),
        (F.col("YearForecast") * F.col("Share")).cast(TOTAL).alias("Forecast"),
        F.col("BasisYears").cast("int").alias("BasisYears"),
    )
