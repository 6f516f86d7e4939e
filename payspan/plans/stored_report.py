"""Keep a stored wage report current, one year at a time.

Each run of a year is written to a new folder under ``runs``.  Only when it is
complete is it published, by creating one empty file whose name carries a
version, the year and the run.  Readers take the latest published run of
each year.  A run that fails midway therefore leaves the year's earlier rows in
place, a rerun replaces them as a whole, and any session that can read the
folder sees every stored year.  A run without rows leaves its year empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payspan.config import ReportConfig
from payspan.operators.report import multi_year_wage_report
from payspan.sources.checks import require_consistent_batches
from payspan.sources.sinks import shared_dir
from payspan.sources.tables import PayrollTables

STORED_SCHEMA = (
    "ReportYear INT, Account STRING, EmployeeNumber BIGINT, EmployeeName STRING, Wages DECIMAL(18,2), PayPeriod STRING"
)


def _published(spark: SparkSession, path: str):
    """The folder of published runs with its file system, and (version, year, run) of each, oldest first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/published")
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return folder, fs, sorted((int(v), int(year), run) for v, year, run in (n.split("-") for n in names))


def store_year(spark: SparkSession, rows: DataFrame, path: str, year: int) -> None:
    """Replace ``year`` in the stored report at ``path`` by those of ``rows`` that belong to it."""
    run = uuid.uuid4().hex
    columns = [c.split()[0] for c in STORED_SCHEMA.split(", ")]
    rows.where(F.col("ReportYear") == year).select(*columns).write.parquet(f"{path}/runs/{run}")
    folder, fs, runs = _published(spark, path)
    version = runs[-1][0] + 1 if runs else 1
    fs.create(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{version:012d}-{year}-{run}"), False).close()


def read_stored_report(spark: SparkSession, path: str) -> DataFrame:
    """The latest published rows of every year."""
    latest = {year: run for _, year, run in _published(spark, path)[2]}
    if not latest:
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(*[f"{path}/runs/{run}" for run in latest.values()])


def upsert_report_years(spark: SparkSession, tables: PayrollTables, path: str, years,
                        config: ReportConfig = ReportConfig()) -> DataFrame:
    """Run ``years`` in the given order against the stored report and return the final table.

    The inputs do not change during one call, so the report of all distinct
    years is computed in one pass over the facts and checkpointed; each run
    in the list then replaces its year from that result.  The inputs are
    checked once before anything is written.
    """
    years = [int(y) for y in years]
    if not years:
        require_consistent_batches(tables.pay_batch)
        return read_stored_report(spark, path)
    shared_dir(spark)
    rows = multi_year_wage_report(tables, sorted(set(years)), config, checked=True).checkpoint(eager=True)
    for year in years:
        store_year(spark, rows, path, year)
    return read_stored_report(spark, path)
