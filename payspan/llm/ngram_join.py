"""Documents that share nearly all their word n-grams, linked by an exact set similarity join.

A document is the set of its shingles of three words.  Two documents are linked if the
sets' intersection is at least ``percent`` of their union.  Then each set lacks only few
elements of the other, so with all elements in one order, rarest first, the two must meet
early: in a prefix of each set.

* A *rare* element that both prefixes hold is indexed by itself.
* *Frequent* ones would bring together crowds that share a passage.  The prefix is
  extended, and neighbouring frequent elements are indexed in combinations.  An element that one
  side lacks parts at most two combinations, so with a prefix long enough one is left whole.

Most documents resemble no other.  A sample of the element space, a fifth of all elements, shows
which: a document with more elements found nowhere else than a link allows is out.  Only the rest
is indexed in full.

Documents that share an index key are verified on all their shingles; see ``grouping`` for how
thousands of variants of one text are spared most comparisons.

Defined cases: null and empty texts have no shingles and are linked with nothing; with fewer than
three words the whole text is one shingle; rows that share a doc_id are one document; rows without a
doc_id have no group; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payspan.llm.frequencies import with_frequencies
from payspan.llm.grouping import linked_groups
from payspan.llm.tables import documents, listed_rows, stored
from payspan.llm.words import mix, phrases, word_hashes

SHINGLE = 3
PERCENT = 90
#: One in so many elements decides which documents can have a partner at all.
SAMPLE = 5
#: An element in more documents than this is only indexed in combination with its neighbour.
RARE = 8

JOB = "ngram-join"


def shingle_sets(docs: DataFrame, one_in: int = 1) -> DataFrame:
    """Per row: ``node``, ``n`` (size of the set), ``digest`` of the set, and the elements in a share of the element space."""
    limit = np.uint64((1 << 64) // one_in - 1)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digests, elements = [], [], []
            for words in word_hashes(batch.column(1)):
                own = np.unique(phrases(words, SHINGLE))
                n.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                elements.append(own[: np.searchsorted(own, limit, side="right")].tobytes())
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(elements, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "n", "digest", "elements"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(sets, "node long, n long, digest binary, elements binary")


def index_keys(elements: np.ndarray, frequency: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The keys under which a set is indexed; any set it is linked with has one of them too.

    A linked set lacks at most ``missing`` of this one's elements.  More rare elements than that in the prefix
    must include a shared one.  With fewer, they may all be missing; the frequent ones that follow
    are then paired with their neighbours.  Each that one side lacks breaks two pairs at
    most, and each that only the other side has breaks one.
    """
    missing = len(elements) * (100 - percent) // 100
    order = np.lexsort((elements, frequency))
    elements, frequency = elements[order], frequency[order]
    rare = int(np.searchsorted(frequency, RARE, side="right"))
    if rare > missing:
        alone = slice(0, missing + 1)
        return elements[alone][frequency[alone] > 1]
    frequent = elements[rare : rare + max(2, 2 * len(elements) * (100 - percent) // 100 - 2 * rare + 2)]
    pairs = mix(frequent[:-1] * np.uint64(0x9E3779B97F4A7C15) + frequent[1:])
    return np.concatenate([elements[:rare][frequency[:rare] > 1], pairs])


def _index(firsts: DataFrame, docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The index (key, node) of all documents that can have a partner, and their whole sets.

    ``firsts`` are the sampled sets of one document for each distinct set.
    """

    def unshared(node: int, elements: np.ndarray, frequency: np.ndarray) -> dict[str, np.ndarray]:
        return {"node": np.full(1, node), "alone": np.full(1, np.count_nonzero(frequency == 1))}

    def keys(node: int, elements: np.ndarray, frequency: np.ndarray) -> dict[str, np.ndarray]:
        found = index_keys(elements, frequency, percent).view(np.int64)
        return {"key": found, "node": np.full(len(found), node)}

    alone = with_frequencies(firsts, unshared, "node long, alone long", JOB).join(firsts.select("node", "n"), "node")
    able = stored(alone.where(F.col("alone") * 100 <= F.col("n") * (100 - percent)).select("node"), JOB)
    sets = stored(shingle_sets(listed_rows(docs.select(F.col("doc_id").cast("long"), "text"), able, "doc_id")), JOB)
    return with_frequencies(sets, keys, "key long, node long", JOB), sets


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to."""
    sampled = stored(shingle_sets(docs, SAMPLE), JOB)
    filled = sampled.where("n > 0 AND node IS NOT NULL")
    copies = stored(filled.groupBy("digest").agg(F.min("node").alias("first")), JOB)
    same = filled.select("node", "digest").join(copies, "digest").where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b"))
    firsts = filled.join(copies.select(F.col("first").alias("node"), "digest"), ["node", "digest"], "left_semi").dropDuplicates(["node", "digest"])
    index, sets = _index(firsts, docs, percent)

    sets_of = lambda nodes: sets.join(nodes, "node", "left_semi")
    classes = linked_groups(index, stored(same, JOB), sets_of, percent, JOB)
    found = sampled.select("node", "n").join(classes, "node", "left")
    return found.select(F.col("node").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("class_id", "node").alias("component_id"))


def shingle_components(spark: SparkSession, root: str) -> DataFrame:
    """The shingle count and the component of every document."""
    return similar_documents(documents(spark, root))
