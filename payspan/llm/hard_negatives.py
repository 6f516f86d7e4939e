"""Hard negatives for training embeddings: close rows of another label, scored exactly by table lookups.

Components are turned into integers and stored as bit planes: for each bit, one byte holds that bit of
eight neighbouring dimensions.  For an anchor, the sums of all subsets of each group of eight
components are worked out once, a table of 256 numbers per group.  A candidate's byte then looks up
what its group adds to the inner product, and shifting by the bit's place and adding up over all
planes gives the full, exact score without a multiplication.

Anchors are scored against all rows, in blocks.  First the rows of the anchor's own label, whose best are its
positives; then the others, which count as negatives if their score lies in a band below a positive's.  Each
block only returns the best few rows per anchor.

Defined cases: rows without an id, label or vector, or with a null or non-finite component, take no part, nor
do those with a component of 2^20 or more; of rows that share an id the first by label and vector counts;
shorter vectors count as filled up with zeros; an anchor without positives or negatives has no rows; an
empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payspan.llm.tables import stored

GROUP = 8
#: Rows and anchors in a block, and anchors scored at once.
ROWS, ANCHORS, TOGETHER = 16_384, 2_048, 128
JOB = "hard-negatives"


@dataclass(frozen=True)
class Mining:
    positives: int = 5
    negatives: int = 3
    #: A negative's score lies between these percentages of the positive's.
    low: int = 50
    high: int = 95
    #: Components are multiplied by this and rounded down.
    scale: int = 256


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Rows of integers (n, dimensions) as bytes (n, planes, groups); the last plane is the sign's."""
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % GROUP)))
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """The sum of every subset of each group of eight components: (groups, 256, anchors)."""
    anchors = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % GROUP)))
    groups = anchors.T.reshape(-1, GROUP, len(anchors))
    sums = np.zeros((len(groups), 1 << GROUP, len(anchors)), anchors.dtype)
    for bit in range(GROUP):  # those with this component are those without it, plus it
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    return sums


def scores(packed: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products (rows, anchors) of packed rows with the anchors that ``sums`` was made from."""
    n, planes, groups = packed.shape
    total, plane = np.zeros((n, sums.shape[2]), np.int64), np.empty((n, sums.shape[2]), sums.dtype)
    for p in range(planes):
        np.take(sums[0], packed[:, p, 0], axis=0, out=plane)
        for g in range(1, groups):
            plane += sums[g][packed[:, p, g]]
        shifted = plane.astype(np.int64) << p
        total = total - shifted if p == planes - 1 else total + shifted
    return total


def usable_vectors(vectors: DataFrame, mining: Mining, vector: str) -> DataFrame:
    """vec_id, label and ``values`` (integers) of the rows that take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * mining.scale) < 2**20))
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * mining.scale).cast("int"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), values.alias("values"))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "values")).alias("row")).select("vec_id", "row.label", "row.values")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for row, values in zip(out, column, strict=True):
        own = values.values.to_numpy(zero_copy_only=False)
        row[: len(own)] = own
    return out


def _best(found: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    if len(found) > 4 * keep:
        least = np.partition(found, len(found) - keep)[-keep]
        at = np.flatnonzero(found >= least)
    else:
        at = np.arange(len(found))
    return at[np.lexsort((ids[at], -found[at]))][:keep]


def _meet(anchors: DataFrame, rows: DataFrame, work, schema: str) -> DataFrame:
    """Call ``work`` for every block of anchors with every block of rows."""
    blocks = lambda df, size: max(1, -(-df.count() // size))
    n_anchors, n_rows = blocks(anchors, ANCHORS), blocks(rows, ROWS)
    dealt = lambda name, n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)
    copies = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = anchors.select("*", dealt("anchors", n_anchors), copies("rows", n_rows))
    right = rows.select("*", dealt("rows", n_rows), copies("anchors", n_anchors))
    return left.groupBy("anchors", "rows").cogroup(right.groupBy("anchors", "rows")).applyInArrow(work, schema)


def _first(rows: DataFrame, keys: list[str], keep: int, identity: str, score: str) -> DataFrame:
    """The ``keep`` rows of each key with the highest score, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(identity))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, mining: Mining = Mining(), vector: str = "embedding") -> DataFrame:
    """For each anchor and each of its positives the best negatives: anchor_id, positive_id, rank, negative_id and both scores.

    ``is_anchor`` is a condition on ``vec_id``.
    """
    usable = stored(usable_vectors(vectors, mining, vector), JOB)
    size = usable.agg(F.max(F.size("values")), F.max(F.array_max("values")), F.min(F.array_min("values"))).first()
    width, largest = max(1, size[0] or 1), max(size[1] or 0, -1 - (size[2] or 0), 1)
    planes = int(largest).bit_length() + 1
    # Sums over one plane fit into 32 bits, or need 64.
    kind = np.int32 if width * (largest + 1) < 2**31 else np.int64

    def pack(batches):
        for batch in batches:
            packed = bit_planes(_matrix(batch.column(2), width), planes)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([x.tobytes() for x in packed], pa.binary())], ["vec_id", "label", "packed"])

    rows = stored(usable.mapInArrow(pack, "vec_id long, label long, packed binary"), JOB)
    anchors = usable.where(is_anchor)

    def scored(left: pa.Table, right: pa.Table, same_label: bool):
        """Per anchor: its place, and the ids and scores of the rows of its label or of all others."""
        packed = np.frombuffer(b"".join(right.column("packed").to_pylist()), np.uint8).reshape(len(right), planes, -1)
        ids, labels = right.column("vec_id").to_numpy(), right.column("label").to_numpy()
        own, values = left.column("label").to_numpy(), _matrix(left.column("values"), width).astype(kind)
        for label in np.unique(own):
            chosen = np.flatnonzero((labels == label) == same_label)
            for at in np.array_split(of := np.flatnonzero(own == label), -(-len(of) // TOGETHER)):
                sums = subset_sums(values[at])
                parts = [scores(packed[part], sums) for part in np.array_split(chosen, max(1, len(chosen) // 2048))]
                yield at, ids[chosen], np.concatenate(parts)

    def result(columns: list[list], names: list[str]) -> pa.Table:
        return pa.table({n: pa.array(np.concatenate([np.zeros(0, np.int64), *c]), pa.int64()) for n, c in zip(names, columns, strict=True)})

    def positives(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if len(left) and len(right):
            anchor_ids = left.column("vec_id").to_numpy()
            for at, ids, found in scored(left, right, True):
                for k, anchor in enumerate(anchor_ids[at]):
                    others = np.flatnonzero(ids != anchor)
                    best = others[_best(found[others, k], ids[others], mining.positives)]
                    for c, values in zip(out, (np.full(len(best), anchor), ids[best], found[best, k]), strict=True):
                        c.append(values)
        return result(out, ["anchor_id", "positive_id", "positive_score"])

    def negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[list] = [[], [], [], [], []]
        if len(left) and len(right):
            anchor_ids, wanted = left.column("vec_id").to_numpy(), left.column("positives").to_pylist()
            for at, ids, found in scored(left, right, False):
                for k, place in enumerate(at):
                    column = found[:, k]
                    near = np.flatnonzero(100 * column >= mining.low * min(p["positive_score"] for p in wanted[place]))
                    for p in wanted[place]:
                        score, own = p["positive_score"], column[near]
                        band = near[(100 * own >= mining.low * score) & (100 * own <= mining.high * score)]
                        best = band[_best(column[band], ids[band], mining.negatives)]
                        same = lambda x: np.full(len(best), x, np.int64)
                        for c, values in zip(out, (same(anchor_ids[place]), same(p["positive_id"]), same(score), ids[best], column[best]), strict=True):
                            c.append(values)
        return result(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = _meet(anchors, rows, positives, "anchor_id long, positive_id long, positive_score long")
    chosen = _first(found, ["anchor_id"], mining.positives, "positive_id", "positive_score")
    chosen = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    with_positives = stored(anchors.join(chosen, "vec_id"), JOB)
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _meet(with_positives, rows, negatives, schema)
    return _first(found, ["anchor_id", "positive_id"], mining.negatives, "negative_id", "negative_score").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; every seventh label is moved on by one, as noise that mining has to bear."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)
