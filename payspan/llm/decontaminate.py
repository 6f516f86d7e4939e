"""Benchmark questions inside the corpus, also with other numbers, names or units.

Texts are turned into templates: numbers, names (capitalised words) and units
after a number become typed slots.  Every run of eight template words of the
benchmark is looked up in the corpus by a hash join.  A matching run only counts
if its slots are filled consistently: where the question repeats a value, the
document must repeat one too, and nowhere else.

A capitalised word that begins a sentence may be a name or any other word, so
texts are read both ways, and the reading that finds the larger share counts.
A third reading has no slots: thirteen consecutive words of a question, word for
word, are a leak however long the question is.  A shorter question is one if all of
its words are there.  A question of few words, or mostly of numbers and names, has no run of
its own kind; its whole template is looked up instead.

Many questions of a benchmark may begin with the same instruction.  Runs that questions with
different templates share say nothing about any of them, so they only count for a question
that has no others.

Before the join, corpus runs are tested against a bitmap of the benchmark's
hashes.  Its size is fixed; a larger benchmark only lets more runs through to
the join, which is exact.

Defined cases: questions of under five words are phrases that any text may have, and are not
looked for; rows without a doc_id are not reported, and kept by the filter; rows that share a
doc_id are one document; null and empty texts, and texts without words, match nothing; an
empty table of documents or of questions gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payspan.llm.tables import documents, stored
from payspan.llm.words import WordCodes, mix, phrases, texts_of, worker_cache

WINDOW = 8
#: A run needs this many words that are not slots, and the template of a whole question this many.
MIN_LITERALS = 4
MIN_WHOLE_LITERALS = 2
#: A shorter question is no evidence.
MIN_WORDS = 5
#: A document holds a question if it has this share of the question's runs, or a passage of it.
MIN_SHARE = 0.3
#: So many words in a row that are the same, slot values included, are a leak whatever their share; of a shorter question, all.
PASSAGE = 13
#: The reading without slots; the others are the rows of :func:`template`.
EXACT = 2
BITMAP_BITS = 24

TOKEN = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[.!?:\n]")
#: Words that are units when they follow a number.
UNITS = frozenset(
    """cm dm dollars euros days feet foot ft g gallons grams hours inches kg kilograms kilometers km l lb lbs liters litres m
    meters metres miles minutes ml mm months mph ounces oz percent pounds seconds weeks yards years""".split()
)
WORD, NUMBER, CAPITALISED, UNIT, STOP = range(5)  # kept in the low three bits of a code


class TemplateCodes(WordCodes):
    def make(self, word: str) -> int:
        lower = word.lower()
        if not word[0].isalnum():
            kind = STOP
        elif word[0].isdecimal():
            kind = NUMBER
        elif word[0].isupper():
            kind = CAPITALISED
        else:
            kind = UNIT if lower in UNITS else WORD
        return super().make(lower) & ~7 | kind


def template(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The words of a text as codes, and the kind of slot each fills (0: none).

    The slots have two rows: words that begin a sentence are no names in the first, and may be in the second.
    """
    tokens = worker_cache(TemplateCodes).of(TOKEN.findall(text))
    kind = (tokens & np.uint64(7)).astype(np.int8)
    before = np.r_[np.int8(STOP), kind[:-1]] if len(kind) else kind
    name = kind == CAPITALISED
    slot = np.zeros((2, len(kind)), np.uint8)
    slot[:, kind == NUMBER] = 1
    slot[0, name & (before != STOP)] = slot[1, name] = 2
    slot[:, (kind == UNIT) & (before == NUMBER)] = 3
    real = kind != STOP
    return (tokens & ~np.uint64(7))[real], slot[:, real]


def runs_of(words: np.ndarray) -> np.ndarray:
    """A hash of every run of ``WINDOW`` words, for each row of ``words``."""
    if words.shape[1] < WINDOW:
        return np.zeros((len(words), 0), np.uint64)
    width = 1
    while width < WINDOW:  # two neighbouring runs make one of twice the width
        factor = np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64))
        words = words[:, :-width] * factor + words[:, width:]
        width *= 2
    return mix(words)


def slot_patterns(value: np.ndarray, slot: np.ndarray, at: np.ndarray, width: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """For the runs of ``width`` words that begin ``at``, which slots repeat an earlier value, and the number of words that are not slots."""
    back = np.zeros(len(value), np.int64)  # how many words ago the same value last filled a slot
    filled = np.flatnonzero(slot)
    order = filled[np.argsort(value[filled], kind="stable")]
    same = value[order[1:]] == value[order[:-1]]
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    step = np.arange(width)
    places = at[:, None] + step
    repeats = np.where(back[places] <= step, back[places], 0)
    return repeats @ (width + 1) ** step[::-1], (slot[places] == 0).sum(axis=1)


def _runs(texts: DataFrame, bitmap: bytes | None = None, lengths: list[int] | None = None, spans: list[int] | None = None) -> DataFrame:
    """``id``, ``reading``, ``at``, ``run`` and ``pattern`` of the runs of ``texts`` (id, text) that are in ``bitmap``.

    Passages have the ``lengths`` given, or else one that fits the text; their pattern is the negative length.
    Whole templates have the lengths in ``spans``, or else that of the text if it has no usable run.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)
    columns = ["id", "reading", "at", "run", "pattern"]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if shared.value is None else np.frombuffer(shared.value, np.uint8)

        def known(run: np.ndarray) -> np.ndarray:
            if bits is None:
                return np.ones(run.shape, bool)
            bit = run & np.uint64((1 << BITMAP_BITS) - 1)
            return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * len(columns)]

            def add(key: int, reading: int, at: np.ndarray, run: np.ndarray, pattern: np.ndarray) -> None:
                found.append((np.full(len(at), key), np.full(len(at), reading), at, run.view(np.int64), pattern))

            for key, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
                value, slots = template(text)
                if bits is None and len(value) < MIN_WORDS:
                    continue
                words = np.where(slots > 0, slots.astype(np.uint64), value)
                run = runs_of(words)
                hits, usable = known(run), [False, False]
                for reading in np.flatnonzero(hits.any(axis=1)):
                    at = np.flatnonzero(hits[reading])
                    pattern, literals = slot_patterns(value, slots[reading], at)
                    enough = literals >= MIN_LITERALS
                    add(key, reading, at[enough], run[reading, at[enough]], pattern[enough])
                    usable[reading] = enough.any()
                for reading in (0, 1):
                    for span in ([] if usable[reading] else [len(value)]) if spans is None else spans:
                        if span <= len(value):
                            whole = phrases(words[reading], span)
                            at = np.flatnonzero(known(whole))
                            pattern, literals = slot_patterns(value, slots[reading], at, span)
                            enough = literals >= MIN_WHOLE_LITERALS
                            # The span is part of the pattern, above what a run's repeats can make.
                            add(key, reading, at[enough], whole[at[enough]], (pattern[enough] & 0xFFFFFFFFFFFF) | span << 48)
                for length in [min(PASSAGE, len(value))] if lengths is None else lengths:
                    if 0 < length <= len(value):
                        passage = phrases(value, length)
                        at = np.flatnonzero(known(passage))
                        add(key, EXACT, at, passage[at], np.full(len(at), -length))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], columns)

    narrow = texts.where("id IS NOT NULL").select(F.col("id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(runs, ", ".join(f"{c} long" for c in columns))


def _bitmap(runs: DataFrame) -> bytes:
    """One bit for each value of the low bits of ``run``; its size doesn't depend on the number of runs."""
    bit = F.col("run").bitwiseAND((1 << BITMAP_BITS) - 1) + 1
    pages = runs.groupBy(F.bitmap_bucket_number(bit).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = bytearray((1 << BITMAP_BITS) // 8)
    for page in pages.toLocalIterator():
        start = (page["page"] - 1) * len(page["bits"])
        bitmap[start : start + len(page["bits"])] = page["bits"]
    return bytes(bitmap)


def _own_runs(runs: DataFrame) -> DataFrame:
    """``runs`` without those that items of different templates share, unless an item has no others.

    Items with the same template, such as a question asked again with other values, count as one.
    """
    runs = stored(runs, "decontaminate")
    templates = runs.groupBy("id").agg(F.xxhash64(F.sort_array(F.collect_set(F.when(F.col("reading") != EXACT, F.col("run"))))).alias("template"))
    holders = runs.join(templates, "id").groupBy("run", "pattern").agg((F.count_distinct("template") == 1).alias("own"))
    judged = runs.join(holders, ["run", "pattern"])
    any_own = judged.groupBy("id", "reading").agg(F.max("own").alias("any_own"))
    return judged.join(any_own, ["id", "reading"]).where("own OR NOT any_own").select(*runs.columns)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """One row per document and benchmark item it contains a part of: doc_id, item_id, runs found, share of the item's runs.

    The part is ``min_share`` of the item's runs, or ``PASSAGE`` words in a row that are the same, or all words of a shorter item.
    """
    items = stored(_own_runs(_runs(benchmark.select(F.col("item_id").alias("id"), "text"))), "decontaminate")
    sizes = items.groupBy("id", "reading").agg(F.count(F.lit(1)).alias("runs"))
    items = items.join(sizes, ["id", "reading"]).select(F.col("id").alias("item_id"), "reading", F.col("at").alias("item_at"), "run", "pattern", "runs")
    lengths = [-r["pattern"] for r in items.where(F.col("reading") == EXACT).select("pattern").distinct().collect()]
    spans = [r["span"] for r in items.select(F.shiftright("pattern", 48).alias("span")).where("span > 0").distinct().collect()]
    candidates = _runs(docs.select(F.col("doc_id").alias("id"), "text"), _bitmap(items), lengths, spans).select(F.col("id").alias("doc_id"), "run", "pattern")
    places = candidates.join(items, ["run", "pattern"]).select("doc_id", "item_id", "reading", "item_at", "runs").distinct()
    found = places.groupBy("doc_id", "item_id", "reading").agg(F.count(F.lit(1)).alias("runs_found"), F.max("runs").alias("runs"))
    share = F.struct((F.col("runs_found") / F.col("runs")).alias("share"), "runs_found")
    best = found.groupBy("doc_id", "item_id").agg(F.max(share).alias("best"), F.max(F.col("reading") == EXACT).alias("exact"))
    return best.where(F.col("exact") | (F.col("best.share") >= min_share)).select("doc_id", "item_id", "best.runs_found", "best.share")


def leaked_questions(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return benchmark_leaks(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def without_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without those that contain a benchmark item."""
    leaks = benchmark_leaks(docs.select("doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    leaks = stored(leaks.select("doc_id").distinct(), "decontaminate")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
