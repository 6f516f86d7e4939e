"""Shards that all hold the same mixture of sources.

The rows of each source are put in a seeded random order.  A row's rank divided by
the size of its source says how far through the source it lies; sorting all
rows by that fraction interleaves the sources in proportion, and cutting
the order into equal runs gives shards whose sizes differ by one row at most.
Each source begins at a seeded random part of its first step, so that the rows
of many small sources don't meet at the same fraction.

Neither ranking sends a source, or the whole table, through one task: rows are
ranked inside narrow ranges of their sort value, and the rows in the ranges
before are added from a small table of counts.

Defined cases: rows without a source are a source of their own; a null text has
no bytes; rows that are equal in everything are interchangeable; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from payspan.llm.tables import documents, stored, whole_row

SHARDS = 40
SEED = 17
#: Bytes a row takes besides its text.
ROW_OVERHEAD = 16
#: Rows of the table per range of sort values, about; a source with a third of all rows has as many ranges as a small one.
ROWS_PER_RANGE = 5_000


def rank_by_range(df: DataFrame, by: list[str], value: str, ranges: Column, ties: list[str]) -> DataFrame:
    """Add ``rank`` (from 0) and ``total`` per group of ``by``, in order of ``value`` (from 0 to below 1) and ``ties``.

    ``ranges`` is the number of equal ranges that the values of every group are split into.
    """
    df = df.withColumn("range", F.floor(F.col(value) * ranges))
    counts = df.groupBy(*by, "range").agg(F.count(F.lit(1)).alias("in_range"))
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    before = F.sum("in_range").over(group.orderBy("range")) - F.col("in_range")
    counts = counts.select(*by, "range", before.alias("before"), F.sum("in_range").over(group).alias("total"))
    inside = F.row_number().over(Window.partitionBy(*by, "range").orderBy(value, *ties)) - 1
    ranked = df.withColumn("inside", inside).join(counts, [*by, "range"])
    return ranked.withColumn("rank", F.col("before") + F.col("inside")).drop("range", "inside", "before")


def assign_shards(rows: DataFrame, key: str = "doc_id", source: str = "source", shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Columns ``page`` (the whole row), ``shard`` and ``slot`` (its place in the shard, from 0)."""
    page = F.col("page")
    df = rows.select(whole_row(rows).alias("page"))
    # The hash of the whole row settles ties between rows that share a key.
    df = df.select(
        "page",
        F.coalesce(page[source].cast("string"), F.lit("")).alias("stratum"),
        F.xxhash64(F.lit(seed), page[key]).alias("order"),
        F.xxhash64("page").alias("tie"),
    ).withColumn("at", F.shiftrightunsigned("order", 11) * F.lit(2.0**-53))
    df = stored(df, "sharding")
    ranges = F.lit(-(-df.count() // ROWS_PER_RANGE))
    ranked = rank_by_range(df, ["stratum"], "at", ranges, ["order", "tie"])
    begins = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "stratum"), 11) * F.lit(2.0**-53)
    ranked = ranked.withColumn("through", (F.col("rank") + begins) / F.col("total")).drop("rank", "total")
    ordered = rank_by_range(ranked, [], "through", ranges, ["stratum", "order", "tie"])
    # Integer arithmetic: the first rank r with r * shards >= shard * n.
    shard = F.expr(f"(rank * {shards}) div total")
    begin = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select("page", F.col("shard").cast("int"), (F.col("rank") - begin).alias("slot"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, with its size and a checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = documents(spark, root).select(
        "doc_id",
        "source",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(narrow).select(
        "page.doc_id",
        "page.size",
        "page.text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
