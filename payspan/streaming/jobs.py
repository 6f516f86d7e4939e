"""Streaming jobs: payroll facts arriving as files, totals kept current.

Each job reads one fact table as a file stream with its declared schema and
removes repeated ids with state kept for the whole stream, so a line delivered
twice counts once however late the copy arrives.  (The id state grows with the
number of distinct ids; on a cluster, run with the RocksDB state store.)

Totals are small tables (batches x payroll types, departments x days), so each
micro-batch rewrites the partitions it touches with a dynamic partition
overwrite.  Replaying a micro-batch after a restart gives the same totals
again.  Alerts are appended through the file sink, whose commit log makes
every alert land exactly once.

All progress lives in the checkpoint folder: a restarted query resumes from
the last committed micro-batch and neither loses nor double counts lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payspan.functions import dates as D
from payspan.operators.lines import not_voided, with_departments
from payspan.operators.periods import distinct_batches
from payspan.sources.tables import SCHEMAS, PayrollTables

TOTAL = "decimal(28,2)"


@dataclass(frozen=True)
class StreamSource:
    """Files of one table arriving in ``folder``; ``pattern`` picks that table's files."""

    folder: str
    pattern: str = "*.parquet"
    files_per_batch: int | None = None


def read_stream(spark: SparkSession, table: str, source: StreamSource) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", source.pattern)
    if source.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", source.files_per_batch)
    return reader.parquet(source.folder)


def _overwrite_partitions(path: str, partition: str):
    # Totals are small: one file per output partition instead of one per
    # state partition keeps the stored table free of small files.
    def write(batch: DataFrame, _batch_id: int) -> None:
        (
            batch.repartition(partition).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition)
            .parquet(path)
        )

    return write


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


TOTALS_SCHEMA = (
    "Department string, WorkDay timestamp_ntz, Wages decimal(28,2), Lines bigint, "
    "Batch bigint, WagesBefore decimal(28,2), LinesBefore bigint, Month string"
)
WAITING_SCHEMA = "EarningDetailID bigint, PayrollID bigint, TransactionAmount decimal(18,2)"


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    fs, folder = _folder(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(folder) else spark.createDataFrame([], schema)


def _with_entries(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """``lines`` with the org unit and day of their time entry, and whether it ``Counts`` (null without an entry).

    A repeated entry repeats the line.
    """
    counts = F.coalesce(not_voided() & F.col("WorkDate").isNotNull(), F.lit(False))
    found = entries.select(
        F.col("PayrollHoursID").alias("PayrollID"), "OrgStructureID", D.day_of("WorkDate").alias("WorkDay"), counts.alias("Counts")
    )
    return lines.join(found, "PayrollID", "left")


def _entered_wages(lines: DataFrame, tables: PayrollTables) -> DataFrame:
    """Daily totals per department of the ``lines`` whose time entry counts (see :func:`_with_entries`)."""
    # A line names one entry.  With the entry's id in the key, repeats are dropped where the join left them; numbering
    # them takes one sort, where dropping duplicates would hash a task's lines twice.
    copy = F.row_number().over(Window.partitionBy("PayrollID", "EarningDetailID").orderBy("WorkDay"))
    valid = lines.where("Counts").withColumn("Copy", copy).where("Copy = 1")
    return valid.transform(with_departments, tables).groupBy("Department", "WorkDay").agg(
        F.sum("TransactionAmount").cast(TOTAL).alias("Wages"), F.count(F.lit(1)).alias("Lines")
    )


def _updated_totals(stored: DataFrame, new: DataFrame, batch_id: int) -> DataFrame:
    """The rows of ``stored`` in every month that ``new`` touches, with ``new`` added.

    Each row keeps what it was before its last batch.  If that batch is run again, because the first try
    didn't finish, the row starts from there; so no try counts twice.
    """
    again = F.col("Batch") == batch_id
    before = stored.select(
        "Department", "WorkDay", "Month", again.alias("Again"),
        F.when(again, F.col("WagesBefore")).otherwise(F.col("Wages")).alias("WagesBefore"),
        F.when(again, F.col("LinesBefore")).otherwise(F.col("Lines")).alias("LinesBefore"),
        F.when(~again, F.col("Batch")).alias("Batch"),
    )
    new = new.withColumn("Month", F.date_format("WorkDay", "yyyy-MM"))
    rows = before.join(new, ["Department", "WorkDay", "Month"], "full")
    # A month has one row per department and day.  Finding the touched ones here keeps ``new`` from being summed twice.
    touched = F.max(F.col("Lines").isNotNull() | F.col("Again")).over(Window.partitionBy("Month"))
    rows = rows.withColumn("Touched", touched).where("Touched")
    # A sum skips nulls: days whose lines have no amount stay null.
    wages = F.coalesce(F.col("WagesBefore") + F.col("Wages"), "WagesBefore", "Wages")
    return rows.select(
        "Department", "WorkDay", wages.cast(TOTAL).alias("Wages"),
        (F.coalesce("LinesBefore", F.lit(0)) + F.coalesce("Lines", F.lit(0))).alias("Lines"),
        F.when(F.col("Lines").isNotNull(), F.lit(batch_id)).otherwise(F.col("Batch")).cast("bigint").alias("Batch"),
        "WagesBefore", F.coalesce("LinesBefore", F.lit(0)).cast("bigint").alias("LinesBefore"), "Month",
    )


def daily_wage_totals_stream(spark: SparkSession, source: StreamSource, tables: PayrollTables,
                             table_path: str, checkpoint: str, until_caught_up: bool = True):
    """Keep daily non-voided wage totals per department current as earning lines arrive.

    Time entries, org units and departments are looked up as tables, opened anew for every micro-batch.
    A line that comes before its time entry waits in a table of its own and is looked up again with
    every later micro-batch, and whenever the totals are read.  Returns the started query (already finished
    when ``until_caught_up``).
    """
    lines = read_stream(spark, "earning_detail", source).where(F.col("PayrollID").isNotNull()).select(
        "EarningDetailID", "PayrollID", "TransactionAmount"
    ).dropDuplicates(["EarningDetailID"])

    made: list[str] = []

    def add_totals(batch: DataFrame, batch_id: int) -> None:
        session, current = batch.sparkSession, tables.reopened()
        waiting, totals = f"{table_path}/waiting", f"{table_path}/totals"
        lines = batch.unionByName(_read_or_empty(session, f"{waiting}/{batch_id - 1}", WAITING_SCHEMA))
        # Both outputs come from one look-up.  It is kept on disk, as a micro-batch may hold more than memory does.
        found = _with_entries(lines, current.payroll_hours).persist(StorageLevel.DISK_ONLY)
        try:
            found.where("Counts IS NULL").select("EarningDetailID", "PayrollID", "TransactionAmount").write.mode(
                "overwrite"
            ).parquet(f"{waiting}/{batch_id}")
            stored = _read_or_empty(session, totals, TOTALS_SCHEMA)
            new = _entered_wages(found, current)
            _overwrite_partitions(totals, "Month")(_updated_totals(stored, new, batch_id), batch_id)
        finally:
            found.unpersist()
        made.append(f"{waiting}/{batch_id}")
        if len(made) > 2:  # a micro-batch reads the one before, also when it is run again
            fs, oldest = _folder(session, made.pop(0))
            fs.delete(oldest, True)

    writer = lines.writeStream.outputMode("append").foreachBatch(add_totals).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if until_caught_up else writer.start()
    if until_caught_up:
        _run(query)
    return query


def read_daily_wage_totals(spark: SparkSession, tables: PayrollTables, table_path: str) -> DataFrame:
    """The current totals, with the lines whose time entry has come since the last micro-batch.

    If the stream stopped within a micro-batch, that batch is only complete once it runs again.
    """
    totals = _read_or_empty(spark, f"{table_path}/totals", TOTALS_SCHEMA).where("Lines > 0")
    fs, folder = _folder(spark, f"{table_path}/waiting")
    last = max((int(f.getPath().getName()) for f in fs.listStatus(folder)), default=-1) if fs.exists(folder) else -1
    waiting = _read_or_empty(spark, f"{table_path}/waiting/{last}", WAITING_SCHEMA)
    current = tables.reopened()
    late = _entered_wages(_with_entries(waiting, current.payroll_hours), current)
    return totals.select("Department", "WorkDay", "Wages", "Lines").unionByName(late).groupBy("Department", "WorkDay").agg(
        F.sum("Wages").cast(TOTAL).alias("Wages"), F.sum("Lines").alias("Lines")
    )


def journal_batch_totals_stream(spark: SparkSession, source: StreamSource, table_path: str, checkpoint: str,
                                until_caught_up: bool = True):
    """Running posted totals per pay batch and payroll type as journal lines are posted."""
    lines = read_stream(spark, "payroll_journal", source).dropDuplicates(["PayrollJournalID"])
    totals = lines.groupBy("PayBatchID", "PayrollTypeID").agg(
        F.sum("TransactionAmount").cast(TOTAL).alias("Amount"),
        F.count(F.lit(1)).alias("Lines"),
        F.max("PostedAt").alias("LastPostedAt"),
    )
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_partitions(table_path, "PayrollTypeID"))
        .option("checkpointLocation", checkpoint)
    )
    query = writer.trigger(availableNow=True).start() if until_caught_up else writer.start()
    if until_caught_up:
        _run(query)
    return query


def read_journal_batch_totals(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(
        "PayBatchID", F.col("PayrollTypeID").cast("int").alias("PayrollTypeID"), "Amount", "Lines",
        F.col("LastPostedAt").cast("timestamp_ntz").alias("LastPostedAt"),
    )


def late_entry_alerts_stream(spark: SparkSession, source: StreamSource, tables: PayrollTables,
                             alerts_path: str, checkpoint: str, until_caught_up: bool = True):
    """Append one alert per time entry that arrives after its paying batch was checked."""
    entries = read_stream(spark, "payroll_hours", source).select(
        "PayrollHoursID", "EmployeeID", "PayBatchID", "EnteredAt"
    )
    checked = (
        distinct_batches(tables.pay_batch).where(F.col("CheckDate").isNotNull()).select("PayBatchID", "CheckDate")
    )
    late = entries.join(checked, "PayBatchID", "inner").where(F.col("EnteredAt") > F.col("CheckDate"))
    alerts = late.dropDuplicates(["PayrollHoursID"]).select(
        "PayrollHoursID", "EmployeeID", "PayBatchID", "EnteredAt",
        F.timestamp_diff("DAY", F.col("CheckDate"), F.col("EnteredAt")).cast("int").alias("DaysLate"),
    )
    writer = (
        alerts.writeStream.outputMode("append").format("parquet")
        .option("path", alerts_path).option("checkpointLocation", checkpoint)
    )
    query = writer.trigger(availableNow=True).start() if until_caught_up else writer.start()
    if until_caught_up:
        _run(query)
    return query


def read_late_entry_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    schema = "PayrollHoursID bigint, EmployeeID bigint, PayBatchID bigint, EnteredAt timestamp_ntz, DaysLate int"
    return spark.read.schema(schema).parquet(alerts_path)
