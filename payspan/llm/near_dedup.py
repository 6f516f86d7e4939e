"""Groups of near-duplicate documents by weighted MinHash.

A document is the multiset of its phrases of five words.  Each occurrence is a
region into which hashed darts fall at random times; a signature coordinate
keeps the element hit by its earliest dart.  Two documents agree in a
coordinate with a probability equal to their weighted Jaccard similarity, and
one pass over the phrases fills all coordinates.

Signatures are cut into bands, and documents that share a band meet in a bucket.  They are compared on
all their phrases; ``grouping`` spares thousands of variants of one text most of these comparisons.

Defined cases: a text of fewer than five words is one phrase; empty and null
texts are copies of each other; rows that share a doc_id are one document; rows
without a doc_id belong to no group; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payspan.llm.grouping import linked_groups
from payspan.llm.tables import documents, listed_rows, stored
from payspan.llm.words import mix, phrases, word_hashes

PHRASE = 5
SIMILARITY = 0.8
BANDS = 20
ROWS = 4
JOB = "near-dedup"


def occurrences(codes: np.ndarray) -> np.ndarray:
    """A distinct code for each occurrence of an element: the first, second, ... of equal ones."""
    codes = np.sort(codes)
    new = np.r_[True, codes[1:] != codes[:-1]] if len(codes) else np.zeros(0, bool)
    at = np.arange(len(codes))
    nth = at - np.maximum.accumulate(np.where(new, at, 0)) if len(codes) else at
    return np.where(nth == 0, codes, mix(codes + nth.astype(np.uint64)))


def dart_signatures(sets: list[np.ndarray], size: int = BANDS * ROWS) -> np.ndarray:
    """A row per set: the element hit first in each of ``size`` coordinates, zeros for an empty set.

    Darts hit each unit of weight at exponential intervals.  Only those before a
    time limit are looked at; it is set so that every coordinate of the set is most
    likely hit, and raised if one is not.  All sets are thrown at together.
    """
    lengths = np.array([len(x) for x in sets])
    limit = size * (math.log(size) + 4) / np.maximum(lengths, 1)
    signatures, left = np.zeros(len(sets) * size, np.uint64), np.flatnonzero(lengths)
    while len(left):
        live, owner, times = np.concatenate([sets[i] for i in left]), np.repeat(left, lengths[left]), []
        at, state = np.zeros(len(live)), live
        while len(live):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            at = at - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
            soon = at <= limit[owner]
            live, owner, at, state = live[soon], owner[soon], at[soon], state[soon]
            times.append((at, live, owner * size + (mix(state) % np.uint64(size)).astype(np.int64)))
        at, hit, where = (np.concatenate(x) for x in zip(*times, strict=True))
        latest_first = np.argsort(-at, kind="stable")
        signatures[where[latest_first]] = hit[latest_first]  # of equal places the last one written stays: the earliest
        filled = np.zeros(len(signatures), bool)
        filled[where] = True
        left = left[~filled.reshape(-1, size)[left].all(axis=1)]
        limit[left] *= 2
    return signatures.reshape(-1, size)


def _together(arrays: Iterator[np.ndarray], elements: int = 200_000) -> Iterator[list[np.ndarray]]:
    """Lists of neighbouring arrays, each closed once it holds so many elements."""
    held, size = [], 0
    for array in arrays:
        held.append(array)
        size += len(array)
        if size >= elements:
            yield held
            held, size = [], 0
    if held:
        yield held


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: ``digest`` of its words and the ``bands`` of its signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, bands = [], []
            for texts in _together(word_hashes(batch.column(1))):
                digests.extend(xxhash.xxh3_128_digest(words.tobytes()) for words in texts)
                keys = band_keys(dart_signatures([occurrences(phrases(words, PHRASE)) for words in texts])).view(np.int64)
                bands.extend(own if len(words) else own[:0] for words, own in zip(texts, keys, strict=True))
            columns = [batch.column(0), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "digest", "bands"])

    return _texts(docs).mapInArrow(sketch, "doc_id long, digest binary, bands array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def phrase_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The phrases of the documents listed in ``nodes``: node, n and the ``elements`` in ascending order."""

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [occurrences(phrases(words, PHRASE)) >> np.uint64(32) for words in word_hashes(batch.column(1))]
            elements = pa.array([np.sort(x.astype(np.uint32)).tobytes() for x in own], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, own), pa.int64()), elements], names=["node", "n", "elements"])

    return listed_rows(_texts(docs), nodes, "doc_id").mapInArrow(units, "node long, n long, elements binary")


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per signature and band, different for the same values in another band."""
    total = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        total = mix(total + signatures.reshape(-1, BANDS, ROWS)[:, :, k])
    return total


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per doc_id: ``class_id``, the smallest doc_id of its group.

    Documents are grouped when a chain of texts, each at least ``similarity``
    alike to the next, connects them.
    """
    sketched = stored(sketches(docs), JOB)
    copies = stored(sketched.groupBy("digest").agg(F.min("doc_id").alias("first")), JOB)
    # A copy belongs where the first document with its text does, so only these are grouped.
    texts = stored(sketched.select("doc_id", "digest").join(copies, "digest").select("doc_id", "first"), JOB)
    ids = stored(texts.groupBy("doc_id").agg(F.min("first").alias("first")), JOB)
    # A doc_id with several texts holds their groups together.
    same_id = texts.join(ids.withColumnRenamed("first", "a"), "doc_id").where("first > a").select("a", F.col("first").alias("b")).distinct()

    originals = sketched.select("doc_id", "digest", "bands").join(
        copies.select("digest", F.col("first").alias("doc_id")), ["digest", "doc_id"], "left_semi"
    )
    originals = originals.dropDuplicates(["digest", "doc_id"])  # dealt by these already
    index = originals.select(F.explode("bands").alias("key"), F.col("doc_id").alias("node"))
    # Most documents meet no other: only the others' phrases are kept, read from the texts again.
    sets = lambda nodes: phrase_sets(docs, nodes)
    classes = linked_groups(stored(index, JOB), stored(same_id, JOB), sets, round(100 * similarity), JOB, "uint32")
    return ids.join(classes.withColumnRenamed("node", "first"), "first", "left").select(
        "doc_id", F.coalesce("class_id", "first").alias("class_id")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document: doc_id, class_id."""
    return near_duplicate_classes(documents(spark, root))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller doc_id."""
    classes = near_duplicate_classes(docs.select("doc_id", "text"))
    dropped = stored(classes.where("class_id <> doc_id").select("doc_id"), JOB)
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
