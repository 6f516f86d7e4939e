"""The four year jobs as SQL table functions: ``SELECT * FROM wages_by_batch(2024)``.

The year-independent part of each job is registered as a temporary view
built by the DataFrame code (the same building blocks the Python jobs use),
and each function only applies its year to that view.  Spark inlines a SQL
table function into the calling query, so the year filter reaches the time
entry scan, and the batch table that journal and earning lines are joined with
before anything is shuffled.  The year argument defaults to NULL, which returns
no rows, as a null year does for the Python jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from payspan.config import ReportConfig
from payspan.functions import dates as D
from payspan.operators import daily, journal, periods
from payspan.sources.tables import PayrollTables

VIEW_PREFIX = "payspan_"

_Y0 = "make_timestamp_ntz(year, 1, 1, 0, 0, 0)"
_Y1 = "make_timestamp_ntz(year + 1, 1, 1, 0, 0, 0)"

FUNCTIONS = {
    "batches_by_year": f"""
        CREATE OR REPLACE TEMPORARY FUNCTION batches_by_year(year INT DEFAULT NULL)
        RETURNS TABLE (PayBatchID BIGINT, BatchNumber BIGINT, StartDate TIMESTAMP_NTZ, EndDate TIMESTAMP_NTZ)
        RETURN SELECT PayBatchID, BatchNumber, StartDate, EndDate
               FROM {VIEW_PREFIX}regular_batches
               WHERE StartDate >= {_Y0} AND EndDate < {_Y1}
    """,
    "batches_with_hanging_dates": f"""
        CREATE OR REPLACE TEMPORARY FUNCTION batches_with_hanging_dates(year INT DEFAULT NULL)
        RETURNS TABLE (PayBatchID BIGINT, BatchNumber BIGINT, PayYear INT, StartDate TIMESTAMP_NTZ,
                       EndDate TIMESTAMP_NTZ, WorkDate TIMESTAMP_NTZ)
        RETURN SELECT PayBatchID, BatchNumber, PayYear, StartDate, EndDate, WorkDate
               FROM {VIEW_PREFIX}regular_batch_days
               WHERE StartDate < {_Y1} AND EndDate >= {_Y0}
                 AND NOT (StartDate >= {_Y0} AND EndDate < {_Y1})
                 AND WorkDate >= {_Y0} AND WorkDate < {_Y1}
    """,
    "wages_by_work_day": f"""
        CREATE OR REPLACE TEMPORARY FUNCTION wages_by_work_day(year INT DEFAULT NULL)
        RETURNS TABLE (Department STRING, EmployeeNumber BIGINT, EmployeeName STRING, PayBatchID BIGINT,
                       SeparateCheckID INT, CheckStart TIMESTAMP_NTZ, CheckEnd TIMESTAMP_NTZ,
                       WorkDate TIMESTAMP_NTZ, GLAccount STRING, SumHoursWorked DECIMAL(18,2),
                       SumTransactionAmount DECIMAL(18,2))
        RETURN SELECT Department, EmployeeNumber, EmployeeName, PayBatchID, SeparateCheckID,
                      WorkDay AS CheckStart, WorkDay AS CheckEnd, WorkDay AS WorkDate, GLAccount,
                      CAST(sum(HoursWorked) AS DECIMAL(18,2)), CAST(sum(TransactionAmount) AS DECIMAL(18,2))
               FROM {VIEW_PREFIX}labelled_lines
               WHERE WorkDate >= {_Y0} AND WorkDate < {_Y1}
               GROUP BY Department, EmployeeNumber, EmployeeName, PayBatchID, SeparateCheckID, GLAccount, WorkDay
    """,
    "wages_by_batch": f"""
        CREATE OR REPLACE TEMPORARY FUNCTION wages_by_batch(year INT DEFAULT NULL)
        RETURNS TABLE (Account STRING, EmployeeNumber BIGINT, EmployeeName STRING,
                       TransactionAmount DECIMAL(18,2), PayrollTypeID INT, BatchNumber BIGINT, PayBatchID BIGINT,
                       GLAccountID BIGINT, DepartmentId BIGINT, Department STRING, StartDate TIMESTAMP_NTZ,
                       EndDate TIMESTAMP_NTZ)
        RETURN SELECT Account, EmployeeNumber, EmployeeName, TransactionAmount, PayrollTypeID, BatchNumber,
                      PayBatchID, GLAccountID, DepartmentId, Department, StartDate, EndDate
               FROM {VIEW_PREFIX}allocated_wage_lines
               WHERE StartDate < {_Y1} AND EndDate >= {_Y0}
    """,
}


def register_year_functions(spark: SparkSession, tables: PayrollTables, config: ReportConfig = ReportConfig()) -> list[str]:
    """Register the building-block views and the four table functions; returns their names."""
    regular = periods.distinct_batches(tables.pay_batch).where(periods.is_regular(config.batch_threshold))
    regular.select("PayBatchID", "BatchNumber", "PayYear", "StartDate", "EndDate").createOrReplaceTempView(
        f"{VIEW_PREFIX}regular_batches"
    )
    periods.expand_days(regular, tables.utility_calendar).select(*periods.HANGING_COLUMNS).createOrReplaceTempView(
        f"{VIEW_PREFIX}regular_batch_days"
    )
    daily.labelled_lines_where(tables, F.lit(True)).withColumn("WorkDay", D.day_of("WorkDate")).createOrReplaceTempView(
        f"{VIEW_PREFIX}labelled_lines"
    )
    all_batches = periods.distinct_batches(tables.pay_batch).select("PayBatchID", "BatchNumber", "StartDate", "EndDate")
    journal.allocated_wage_lines(tables, all_batches, config).select(*journal.OUTPUT_COLUMNS).createOrReplaceTempView(
        f"{VIEW_PREFIX}allocated_wage_lines"
    )
    for statement in FUNCTIONS.values():
        spark.sql(statement)
    return list(FUNCTIONS)
