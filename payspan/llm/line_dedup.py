"""Removing lines that many documents repeat, with an index that can take documents back.

The index keeps three tables, none of which holds text:

* ``references``: one row per long line (as a 128-bit key) and document holding it;
* ``counts``: per key, the exact number of documents and the largest doc_id;
* ``filters``: per shard of the key space, a cuckoo filter of the shard's keys.

A batch of new documents is first asked of the filters, which are a few bytes
per key: keys no filter knows go straight into the counts, and only the others
are joined with the exact counts.  Deleting documents lowers the counts and takes
a key out of its filter exactly when its last reference goes, which is what
makes deletion from a cuckoo filter safe.  Inserting and then deleting a batch
therefore leaves the same references, counts and filter answers as before.

Keys are summed per batch before they are dealt to shards, so a line found in a
third of all documents is one row there.

Defined cases: a null text is one empty line; short lines are never dropped; a
line repeated inside one document counts once; rows sharing a doc_id count as
one document; an empty batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payspan.llm.cuckoo import FilterChain
from payspan.llm.tables import documents, stored, whole_row

BLANKS = b" \t\n\x0b\x0c\r"
MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: Keys a shard is meant to hold; a fuller shard gets a further filter.
KEYS_PER_SHARD = 400_000
#: Insertions that a whole corpus is split into.
BATCHES = 2

KEY = ["key_hi", "key_lo"]


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """The 16-byte key of a line, or None if it is too short to be dropped.

    Blanks at the ends and the case of A-Z are ignored; the length is in code points.
    """
    line = line.strip(BLANKS)
    if len(line) < min_chars or (len(line) < 4 * min_chars and len(line.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line.lower())


def line_references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per long line and row of ``docs``: key_hi, key_lo, doc_id."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for text in batch.column(1):
                lines = {line_key(x, min_chars) for x in (text.as_py() or "").encode().split(b"\n")} - {None}
                found.extend(lines)
                sizes.append(len(lines))
            pair = np.frombuffer(b"".join(found), dtype="<i8").reshape(-1, 2)
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair[:, 0]), pa.array(pair[:, 1]), pa.array(ids, pa.int64())], names=[*KEY, "doc_id"]
            )

    narrow = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(keys, "key_hi long, key_lo long, doc_id long")


@dataclass(frozen=True)
class LineIndex:
    """The state after some insertions and deletions; each change returns a new index and keeps the old one."""

    references: DataFrame  # key_hi, key_lo, doc_id
    counts: DataFrame  # key_hi, key_lo, documents, keeper
    filters: DataFrame  # shard, slots
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, keys: int = KEYS_PER_SHARD) -> LineIndex:
        """An index without documents, with shards for about ``keys`` keys (more still fit)."""
        none = [
            spark.sql(f"SELECT {columns} WHERE false")
            for columns in (
                "0L AS key_hi, 0L AS key_lo, 0L AS doc_id",
                "0L AS key_hi, 0L AS key_lo, 0L AS documents, 0L AS keeper",
                "0L AS shard, X'' AS slots",
            )
        ]
        return cls(*none, shards=-(-keys // KEYS_PER_SHARD) or 1)

    def insert(self, references: DataFrame) -> LineIndex:
        """Add the :func:`line_references` of documents that the index does not hold yet."""
        added = references.groupBy(*KEY).agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        asked = self._ask_filters(added, "insert")
        counts = asked.where("slots IS NULL")
        fresh, known = (counts.where(c).select(*self.counts.columns) for c in ("NOT known", "known"))
        index = self._with_filters(asked)
        references = self.references.unionByName(references)
        if known.isEmpty():
            return replace(index, references=references, counts=self.counts.unionByName(fresh))
        before = self.counts.select(*KEY, F.col("documents").alias("held"), F.col("keeper").alias("kept"))
        exact = stored(known.join(before, KEY, "left"), "line-index")
        summed = exact.select(
            *KEY,
            (F.col("documents") + F.coalesce("held", F.lit(0))).alias("documents"),
            F.greatest("keeper", "kept").alias("keeper"),
        )
        # Keys that a filter only seemed to know still need a fingerprint of their own.
        index = index._with_filters(index._ask_filters(exact.where("held IS NULL").select(*counts.columns[:4]), "force"))
        counts = self.counts.join(exact, KEY, "left_anti").unionByName(fresh).unionByName(summed)
        return replace(index, references=references, counts=stored(counts, "line-index"))

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Take out the documents whose ``doc_id`` is listed, as if they had never been inserted."""
        ids = doc_ids.select(F.col("doc_id").cast("long")).distinct()
        left = stored(self.references.join(ids, "doc_id", "left_anti").select(*KEY, "doc_id"), "line-index")
        touched = stored(self.references.join(ids, "doc_id", "left_semi").select(*KEY).distinct(), "line-index")
        recount = (
            left.join(touched, KEY, "left_semi")
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        )
        counts = stored(self.counts.join(touched, KEY, "left_anti").unionByName(recount), "line-index")
        unused = self.counts.join(touched, KEY, "left_semi").join(counts, KEY, "left_anti")
        return replace(self._with_filters(self._ask_filters(unused, "delete")), references=left, counts=counts)

    def repeated(self, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """Keys held by at least ``min_documents`` documents."""
        return self.counts.where(F.col("documents") >= min_documents)

    def _with_filters(self, asked: DataFrame) -> LineIndex:
        changed = asked.where("slots IS NOT NULL").select("shard", "slots")
        same = self.filters.join(changed.select("shard").distinct(), "shard", "left_anti")
        return replace(self, filters=same.unionByName(changed))

    def _ask_filters(self, counts: DataFrame, change: str) -> DataFrame:
        """Ask the shards' filters about keys and update them in the same pass.

        Gives each key with ``known`` (the filter seemed to hold it) and, as rows
        with ``slots``, the new filters of all shards that were asked.  "insert"
        adds the unknown keys, "force" adds all and "delete" takes all out.
        """
        columns = [*self.counts.columns, "shard", "known", "slots"]

        def ask(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            if keys.empty:
                return pd.DataFrame(columns=columns)
            chain = FilterChain(list(filters["slots"]))
            pair = np.stack([keys["key_hi"].to_numpy(), keys["key_lo"].to_numpy()])
            known = chain.contains(*pair)
            if change == "delete":
                chain.delete(*pair)
            else:
                chain.insert(*(pair if change == "force" else pair[:, ~known]))
            new = pd.DataFrame({"shard": keys["shard"].iloc[0], "slots": [f.to_bytes() for f in chain.filters]})
            # Nullable integers throughout: a missing value would turn 64-bit keys into inexact floats.
            exact = [d.reindex(columns=columns).astype({c: "Int64" for c in columns[:5]}) for d in (keys.assign(known=known), new)]
            return pd.concat(exact)

        schema = "key_hi long, key_lo long, documents long, keeper long, shard long, known boolean, slots binary"
        sharded = counts.withColumn("shard", F.pmod("key_lo", F.lit(self.shards)).cast("long"))
        pairs = sharded.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        return stored(pairs.applyInPandas(ask, schema), "line-index")


def drop_repeated_lines(docs: DataFrame, index: LineIndex, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop each repeated line from all documents but the largest doc_id holding it.

    Returns ``page`` (the whole row), ``kept_text``, ``n_lines`` and
    ``n_dropped``.  Only documents that lose lines are sent to Python.
    """
    lost = (
        index.references.join(index.repeated(min_documents), KEY)
        .where("doc_id < keeper")
        .groupBy("doc_id")
        .agg(F.collect_list("key_hi").alias("lost"))
        .withColumnRenamed("doc_id", "lost_doc_id")
    )

    @F.pandas_udf("text string, dropped long")
    def without(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for text, keys in zip(texts, lost, strict=True):
            if keys is None:
                rows.append((None, 0))
                continue
            keys, lines = set(keys.tolist()), (text or "").split("\n")
            kept = [x for x in lines if (k := line_key(x.encode())) is None or int.from_bytes(k[:8], "little", signed=True) not in keys]
            rows.append(("\n".join(kept), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "dropped"])

    text = F.coalesce(F.col("page.text").cast("string"), F.lit(""))
    joined = docs.select(whole_row(docs).alias("page")).join(
        lost, F.col("page.doc_id").cast("long") == F.col("lost_doc_id"), "left"
    )
    changed = joined.withColumn("changed", without(F.when(F.col("lost").isNotNull(), text), "lost"))
    return changed.select(
        "page",
        F.coalesce("changed.text", text).alias("kept_text"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
        F.col("changed.dropped").alias("n_dropped"),
    )


def dedup_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """:func:`drop_repeated_lines` with an index of ``docs`` themselves, inserted in ``batches``.

    After the first batch the filters hold back all lines that are new, mostly
    the great majority, from the join with the exact counts.
    """
    references = stored(line_references(docs).distinct(), "line-index")
    index = LineIndex.empty(docs.sparkSession, keys=references.count())
    for batch in range(batches):
        index = index.insert(references.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    return drop_repeated_lines(docs, index)


def repeated_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, the lines dropped and a digest of the text that stays."""
    cleaned = dedup_lines(documents(spark, root).select("doc_id", "text"))
    return cleaned.select("page.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def unrepeated_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with repeated lines taken out of ``text``; ``n_chars`` follows the text."""
    cleaned = dedup_lines(docs)
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cleaned.select(*[new.get(c, F.col(f"page.`{c}`")).alias(c) for c in docs.columns])
