"""Packing documents into token sequences of one length by best-fit decreasing.

Documents are tokenised and closed with an end token; those longer than a
sequence are cut into full sequences and a shorter first piece.  Pieces are
placed from the longest to the shortest, each into the open sequence with the
least room that still takes it.

Best fit only looks at lengths, and there are no more lengths than a sequence
has tokens.  So the plan is made from the count of pieces of each length, a table
of a few thousand numbers whatever the corpus: a segment tree over remaining
capacities gives the tightest open sequences in logarithmic time, and all
equal pieces that go to equal sequences are placed in one step.  Every piece then
finds its place from its number among the pieces of its length.

Defined cases: a null or empty text is the end token alone; equal rows are
packed once each; an empty table gives no sequences.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from payspan.llm.tables import documents, stored
from payspan.llm.words import Remembered, texts_of, worker_cache

SEQUENCE = 2048
END_TOKEN = 0
TOKENIZER_FILE = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class ChunkTokens(Remembered):
    """Text chunk -> its token ids as little-endian 32-bit integers.

    A byte-level tokenizer never joins a space to the word before it, so a text
    can be cut before every single space and frequent chunks looked up.  Texts
    with runs of white space around a space, where this doesn't hold, are
    tokenised whole.
    """

    BLANK_RUN = re.compile(r"\s | \s")

    def __init__(self, tokenizer_json: str, *limits: int):
        from tokenizers import Tokenizer

        super().__init__(*limits)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(self, text: str) -> bytes:
        ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids)
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def make(self, chunk: str) -> bytes:
        return self.encode(" " + chunk)

    def of(self, text: str) -> bytes:
        if self.BLANK_RUN.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def token_pieces(
    docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, with_ids: bool = True, remembered: tuple[int, int] = (600_000, 600_000)
) -> DataFrame:
    """Cut each document into pieces of at most ``sequence`` tokens.

    ``remembered`` is how many chunks a worker keeps the tokens of: repeated and recent ones.  Fewer take
    less memory and more time.

    ``task`` and ``nth`` number the pieces of one length within a task; they are only
    stable once the result is stored.
    """
    with open(tokenizer, encoding="utf-8") as f:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END_TOKEN], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, task, seen = worker_cache(ChunkTokens, tokenizer_json.value, *remembered), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True):
                ids = chunks.of(text) + end
                length = len(ids) // 4
                bounds = [0, *range((length - 1) % sequence + 1, length + 1, sequence)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    own = ids[4 * a : 4 * b]
                    kept = np.frombuffer(own, "<i4") if with_ids else None
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(own), task, seen[b - a], kept))
                    seen[b - a] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * 8
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", "ids"]
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.list_(pa.int32())]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, nth long, ids array<int>"
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)
    return pieces if with_ids else pieces.drop("ids")


class TightestRoom:
    """A segment tree over remaining capacities; a leaf counts the open sequences with that much room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, sequences: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += sequences
            at //= 2

    def find(self, need: int) -> int | None:
        """The least room of at least ``need`` that any open sequence has."""
        at = need + self.leaves
        while not self.count[at]:
            while at % 2:  # a right child: nothing further right below this parent
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int = SEQUENCE) -> pd.DataFrame:
    """Place ``counts[length]`` pieces of each length, longest first, each into the tightest open sequence.

    Each row places the pieces from number ``first`` of a length into sequences
    from ``sequence`` on, ``each`` per sequence, one after another from ``offset``.
    """
    tree, open_runs, plan, made = TightestRoom(capacity), defaultdict(list), [], 0
    for length in sorted(counts, reverse=True):
        left, first = counts[length], 0
        while left:
            room = tree.find(length)
            if room is None:  # no open sequence takes this length: open as many as all its pieces need
                room, run = capacity, (made, -(-left // (capacity // length)))
                made += run[1]
            else:
                run = open_runs[room].pop()
                tree.add(room, -run[1])
            start, sequences = run
            each = room // length
            full, rest = divmod(min(left, sequences * each), each)
            plan.append((length, first, start, each, capacity - room))
            placed = full * each + rest
            for begin, n, used in ((start, full, each), (start + full, int(rest > 0), rest), (start + full + (rest > 0), sequences - full - (rest > 0), 0)):
                if n and (free := room - used * length):
                    open_runs[free].append((begin, n))
                    tree.add(free, n)
            left, first = left - placed, first + placed
    return pd.DataFrame(plan, columns=["length", "first", "sequence", "each", "offset"])


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored :func:`token_pieces`."""
    per_task = pieces.groupBy("length", "task").agg((F.max("nth") + 1).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    per_task = stored(per_task.select("length", "task", "n", before.alias("before")), "packing")
    # At most one row per possible length.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).toLocalIterator()}
    plan = best_fit_plan(counts, capacity)
    steps = {length: own.to_numpy()[:, 1:].T for length, own in plan.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        for length, at in lengths.groupby(lengths).indices.items():
            first, sequence, each, offset = steps[length]
            number = numbers.to_numpy()[at]
            step = np.searchsorted(first, number, side="right") - 1
            nth, slot = np.divmod(number - first[step], each[step])
            out[at] = np.stack([sequence[step] + nth, offset[step] + slot * length], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    numbered = pieces.join(per_task.select("length", "task", "before"), ["length", "task"])
    placed = numbered.withColumn("place", place("length", F.col("before") + F.col("nth")))
    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    return placed.select(*kept, "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    docs = documents(spark, root)
    return pack(stored(token_pieces(docs, default_tokenizer(), with_ids=False), "packing"))


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of ``docs`` with their token ids and places, ready to be written out by sequence."""
    pieces = token_pieces(docs, default_tokenizer(), remembered=(300_000, 100_000))  # workers still hold memory of earlier stages
    return pack(stored(pieces, "packing"))
