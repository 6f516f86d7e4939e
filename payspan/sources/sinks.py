"""Where jobs write: the shared work folder, report exports and stored tables.

Jobs that store results or keep streaming state write under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder: every executor and a restarted driver must see
the same files.  Each run takes a fresh sub-folder, so runs never clean up
after one another.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When none is configured and Spark runs in local mode (a single machine,
    as in tests), a temporary folder is taken and set as the checkpoint
    folder; on a cluster a missing setting is an error.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="payspan-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/payspan/{job}/{uuid.uuid4().hex}"


def write_report_csv(report: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a report as a CSV folder with a header.

    Leading and trailing spaces are part of the labels (a name without a
    middle name ends in a space), so CSV trimming is switched off.
    """
    (
        report.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_report_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a report folder written by :func:`write_report_csv`."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_by_year(rows: DataFrame, path: str, column: str = "ReportYear") -> str:
    """Write rows into one folder partitioned by year, replacing only the years present.

    Spark's dynamic partition overwrite stages each year's files and swaps the
    year's folder in when the write commits, so other years stay untouched
    and a rerun of a year replaces it.
    """
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    return path
