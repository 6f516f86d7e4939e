"""How usual a document's wording is, by a backoff language model of the whole corpus.

The score of a word is the share of the times its predecessor was followed by it
(stupid backoff: if never, a factor times the word's own share).  A document's score
is the mean logarithm over its words.  Its own n-grams are taken out of the
counts first, since every text would otherwise find itself in the model.

Documents are dealt to blocks.  A block adds up its own n-grams and sends each
distinct one, once, to the count table partition that its hash names.  The
partition sums all blocks' counts and sends the sums back to be joined with the
block's n-grams and added up per document.  An n-gram that every document has
is one entry per block, so frequent phrases don't weigh on a partition.

Defined cases: null and empty texts have no words and a null score; the first
word of a text is scored by its own share; equal rows are documents of their
own and count for each other; rows without a doc_id count and are scored too;
an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payspan.llm.tables import documents
from payspan.llm.words import WordCodes, mix, texts_of, worker_cache

BACKOFF = 0.4
#: Characters of text in a block.
BLOCK_CHARS = 16_000_000


def ngram_codes(text: str) -> np.ndarray:
    """Codes of the words of a text, then those of its pairs of neighbours."""
    words = worker_cache(WordCodes).of(text.lower().split())
    return np.concatenate([words, mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])])


def _block(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of each document of a block, and the distinct ones, sorted, with their places and counts."""
    grams = [ngram_codes(text) for text in texts_of(table.column("text"))]
    return grams, *np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)


def _sum_per_partition(table: pa.Table) -> pa.Table:
    """Add up the counts that all blocks sent to one partition; each block gets the sums in its own order."""
    keys = [np.frombuffer(k.as_buffer(), np.uint64) for k in table.column("grams")]
    counts = np.concatenate([np.frombuffer(c.as_buffer(), np.int64) for c in table.column("counts")])
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, weights=counts).astype(np.int64)[place]
    back = np.split(totals, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"block": table.column("block"), "part": table.column("part"), "totals": [x.tobytes() for x in back]})


def word_scores(grams: np.ndarray, place: np.ndarray, totals: np.ndarray, corpus_words: int) -> np.ndarray:
    """Log score of each word of a document, given the corpus totals of all n-grams of its block."""
    _, own_place, own = np.unique(place, return_inverse=True, return_counts=True)
    others = totals[place] - own[own_place]
    n = (len(grams) + 1) // 2
    single, pair = others[:n], others[n:]
    share = np.maximum(single, 0.5) / corpus_words  # a word no other document has counts as half an occurrence
    followed = np.where(pair > 0, pair / np.maximum(single[:-1], 1), BACKOFF * share[1:])
    return np.log(np.concatenate([share[:1], followed]))


def language_model_scores(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score`` (mean log score of a word) of every row."""
    narrow = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = narrow.agg(F.sum(F.length("text")).alias("chars"), F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("words")).first()
    blocks = -(-(size["chars"] or 1) // block_chars)
    bits, corpus_words = max(1, math.ceil(math.log2(blocks))), max(1, size["words"] or 0)
    # The text is hashed too, so that rows without a doc_id spread as well.
    dealt = narrow.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def ask(table: pa.Table) -> pa.Table:
        _, grams, _, counts = _block(table)
        part = (grams >> np.uint64(64 - bits)).astype(np.int64)  # grams are sorted, so those of a partition lie together
        parts, starts = np.unique(part, return_index=True)
        split = lambda values: [x.tobytes() for x in np.split(values, starts[1:])] if len(parts) else []
        block = np.full(len(parts), table.column("block")[0].as_py())
        return pa.table({"block": block, "part": parts, "grams": pa.array(split(grams), pa.binary()), "counts": pa.array(split(counts.astype(np.int64)), pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return empty
        grams, _, place, _ = _block(table)
        answers = answers.sort_by("part").column("totals")
        totals = np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(t.as_buffer(), np.int64) for t in answers]])
        scores = [
            float(word_scores(own, at, totals, corpus_words).mean()) if len(own) else None
            for own, at in zip(grams, np.split(place, np.cumsum([len(g) for g in grams])[:-1]), strict=True)
        ]
        n_words = [(len(g) + 1) // 2 for g in grams]
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(n_words, pa.int64()), "score": pa.array(scores, pa.float64())})

    empty = pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    asked = dealt.groupBy("block").applyInArrow(ask, "block long, part long, grams binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(_sum_per_partition, "block long, part long, totals binary")
    return dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(score, "doc_id long, n_words long, score double")


def corpus_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """The language model score of every document."""
    return language_model_scores(documents(spark, root))
