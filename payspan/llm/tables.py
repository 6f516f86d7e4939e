"""Reading the corpus and keeping intermediate tables where every executor can read them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payspan.sources.sinks import run_dir

#: Places in the bitmaps that :func:`listed_rows` broadcasts: 8 MB, however large the tables are.
PLACES = 1 << 26
#: Places in one of Spark's bitmaps.
BITMAP = 1 << 15

#: Where :func:`stored` notes the folders it makes, if anywhere.
_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared checkpoint folder and read it back.

    This cuts the lineage: what follows reads files that survive a lost
    executor, and each reader loads only the columns it uses.  Results read
    these tables, so they stay unless a caller notes them (:func:`noting_tables`) and drops them.
    """
    path = f"{run_dir(df.sparkSession, job)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if (noted := _noted.get()) is not None:
        noted.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def noting_tables(made: list[str]) -> Iterator[None]:
    """Add the folders of all tables stored inside this context to ``made``."""
    before = _noted.set(made)
    try:
        yield
    finally:
        _noted.reset(before)


def drop_tables(spark: SparkSession, made: list[str]) -> None:
    """Delete the tables noted in ``made`` and empty it, once every result that reads them has been written."""
    while made:
        path = spark._jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def listed_rows(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is listed in the only column of ``ids``.

    Made for rows that hold whole texts, of which few are listed.  Bitmaps of the hashed ids
    keep most others out of the shuffle, and the join that follows is exact.
    """
    place = F.pmod(F.xxhash64(key), F.lit(PLACES))
    row = df.select(whole_row(df).alias("row"), F.col(key).alias("id"), F.floor(place / BITMAP).alias("part"), (place % BITMAP).cast("int").alias("bit"))
    listed = ids.toDF(key).where(F.col(key).isNotNull()).distinct()
    bitmaps = listed.groupBy(F.floor(place / BITMAP).alias("part")).agg(F.bitmap_construct_agg(place % BITMAP).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = row.join(F.broadcast(bitmaps), "part").where(F.getbit(byte, F.col("bit") % 8) == 1)
    # An inner join, since Spark would move a semi-join in front of the bitmaps.
    return likely.join(listed.toDF("id"), "id").select("row.*")


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so added columns cannot clash with a caller's names."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])
