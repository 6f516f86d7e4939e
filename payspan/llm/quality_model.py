"""A text quality score from a small byte-level convolutional network.

The bytes of a text are cut into chunks of eight that overlap by half and cover
all of it.  Learned filters respond to each chunk, the strongest response of
each filter anywhere in the text is kept, and these are combined into one
probability.  A filter is the sum of one learned table per place in the chunk, so
applying it takes eight table look-ups.

The network is trained on a bounded sample of labelled texts, each whole.

Defined cases: a null or empty text is a chunk of padding and gets a score like
any other; rows without a label are never learned from; with no labels of both
kinds all scores are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payspan.llm.tables import documents
from payspan.llm.words import texts_of

CHUNK = 8
STRIDE = 4
FILTERS = 16
EMBEDDING = 6
#: Labelled texts of each class learned from, at most.
MAX_EXAMPLES = 600
EPOCHS = 40
THRESHOLD = 0.3
FOLDS = 5
#: Bytes that a text is worked through at a time.
SLICE = 1 << 18


@dataclass
class ByteNetwork:
    embedding: np.ndarray  # byte, dimension
    filters: np.ndarray  # place in the chunk, dimension, filter
    bias: np.ndarray  # filter
    weights: np.ndarray  # filter
    offset: float

    @classmethod
    def random(cls, seed: int = 5) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        return cls(
            normal(256, EMBEDDING, scale=0.5),
            normal(CHUNK, EMBEDDING, FILTERS, scale=0.3),
            np.zeros(FILTERS, np.float32),
            normal(FILTERS, scale=0.3),
            0.0,
        )

    def tables(self) -> np.ndarray:
        """The response of every filter to every byte at every place."""
        return np.einsum("be,kef->kbf", self.embedding, self.filters).astype(np.float32)

    def strongest(self, text: bytes, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter to a text, and where its chunk begins."""
        data = np.frombuffer(text.ljust(CHUNK, b"\0") + b"\0" * STRIDE, np.uint8)
        best, where = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        for begin in range(0, len(data) - CHUNK + 1, SLICE):
            part = data[begin : begin + SLICE + CHUNK - STRIDE]
            n = (len(part) - CHUNK) // STRIDE + 1
            if n < 1:
                break
            response = tables[0][part[: n * STRIDE : STRIDE]]
            for k in range(1, CHUNK):
                response += tables[k][part[k : k + n * STRIDE : STRIDE][:n]]
            top = response.argmax(axis=0)
            value = response[top, np.arange(FILTERS)]
            where = np.where(value > best, begin + STRIDE * top, where)
            best = np.maximum(best, value)
        return best + self.bias, where

    def score(self, text: bytes, tables: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-(np.tanh(self.strongest(text, tables)[0]) @ self.weights + self.offset))))


def train(texts: list[bytes], labels: list[int], epochs: int = EPOCHS, seed: int = 5, batch: int = 32) -> ByteNetwork:
    """Fit a network by Adam.  Only the chunks that give a filter's maximum pass a gradient on."""
    net, rng, step = ByteNetwork.random(seed), np.random.default_rng(seed), 0
    y = np.array(labels, np.float32)
    names = ["embedding", "filters", "bias", "weights", "offset"]
    state = {n: [np.zeros_like(np.asarray(getattr(net, n), np.float32)) for _ in range(2)] for n in names}
    places = np.arange(CHUNK)
    padded = [np.frombuffer(t.ljust(CHUNK, b"\0") + b"\0" * STRIDE, np.uint8) for t in texts]
    for _ in range(epochs if len(set(labels)) == 2 else 0):
        order = rng.permutation(len(texts))
        for chosen in np.array_split(order, -(-len(order) // batch)):
            tables = net.tables()
            grad = {n: np.zeros_like(state[n][0]) for n in names}
            for i in chosen:
                best, where = net.strongest(texts[i], tables)
                out = np.tanh(best)
                error = 1 / (1 + np.exp(-(out @ net.weights + net.offset))) - y[i]
                inner = error * net.weights * (1 - out * out)
                chunk = padded[i][where[:, None] + places]  # filter, place
                embedded = net.embedding[chunk]  # filter, place, dimension
                grad["offset"] += error
                grad["weights"] += error * out
                grad["bias"] += inner
                grad["filters"] += np.einsum("f,fke->kef", inner, embedded)
                np.add.at(grad["embedding"], chunk, np.einsum("f,kef->fke", inner, net.filters))
            step += 1
            for n in names:
                g = grad[n] / len(chosen) + 1e-4 * np.asarray(getattr(net, n))
                m, v = state[n]
                m[...], v[...] = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
                change = 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
                setattr(net, n, getattr(net, n) - change if n != "offset" else float(net.offset - change))
    return net


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def learn_quality(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ByteNetwork:
    """Train on at most ``max_examples`` labelled texts of each class, chosen by a hash of their doc_id."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").where(~held_out(F.col("doc_id")))
    by_class = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples) for q in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(by_class[0].union(by_class[1])), "doc_id")
    examples = sorted((r["doc_id"], r["quality"], (r["text"] or "").encode()) for r in rows.collect())
    return train([t for *_, t in examples], [q for _, q, _ in examples])


def score_quality(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """``doc_id`` and ``score`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        tables = net.tables()
        for batch in batches:
            found = [net.score(text.encode(), tables) for text in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scores, "doc_id long, score double")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, from a network trained on the labelled ones."""
    docs = documents(spark, root)
    net = learn_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = score_quality(docs, net)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
