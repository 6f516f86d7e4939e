"""Groups of similar sets, found without comparing all pairs that an index brings together.

An index key may bring together thousands of variants of one text.  Each set is first
compared with the most central one it shares a key with, then with the centres of its
other keys, and only sets of different groups go on.  Two of them that resemble the same centre
differ from each other only where they differ from it, so they can only be similar if
their *differences* from the centre overlap.  These are short, and mostly a variant's own; so
variants that have grown too far apart are never paired, however many there are.

Of the pairs left, most are still unlike.  Each set has *marks*, a bitmap that tells for each part of the
element space if the set has an odd number of elements there.  Where two sets' marks differ, at least one
element does, so pairs whose marks differ in too many places are dropped before their elements are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from payspan.llm.components import connected_components
from payspan.llm.tables import stored


#: Elements of a difference that are kept beside the next one, to tell the first shared one from later ones.
BEFORE = 8
#: The bitmap of a set that is kept beside its differences, 64 places in each column.
MARKS = [f"mark{k}" for k in range(8)]


def _pairs(left: str, right: str) -> list:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _most_apart(n, other_n, percent: int):
    """The largest number of elements that only one of two sets has if their similarity is ``percent`` or more."""
    return (100 - percent) * (n + other_n) // (100 + percent)


def _column_apart(n: Column, other_n: Column, percent: int) -> Column:
    return F.floor((n + other_n) * (100 - percent) / (100 + percent) + 1e-9)


def marks(elements: np.ndarray) -> np.ndarray:
    """A bit for each place that ``elements`` fall into: 1 if an odd number of them does."""
    places = 64 * len(MARKS)
    odd = np.bincount((elements % places).astype(np.int64), minlength=places) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _marks_apart() -> Column:
    """How many places differ: no more than the elements that only one of the two sets has."""
    return sum((F.bit_count(F.col(m).bitwiseXOR(F.col(f"other_{m}"))) for m in MARKS), F.lit(0))


def linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int, kind: str) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose sets have an intersection of at least ``percent`` of their union."""

    @F.pandas_udf(LongType())
    def common(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(left, right, strict=True):
            both = np.sort(np.concatenate([np.frombuffer(a, kind), np.frombuffer(b, kind)]), kind="stable")
            found.append(int((both[1:] == both[:-1]).sum()))
        return pd.Series(found, dtype="int64")

    side = lambda name: sets.select(F.col("node").alias(name), F.col("n").alias(f"{name}_n"), F.col("elements").alias(f"{name}_elements"))
    # Sets of too different a size can't be linked.
    near = F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent
    both = pairs.join(side("a"), "a").join(side("b"), "b").where(near).withColumn("common", common("a_elements", "b_elements"))
    return both.where(F.col("common") * 100 >= (F.col("a_n") + F.col("b_n") - F.col("common")) * percent).select("a", "b")


def linked_groups(
    index: DataFrame, known: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, job: str, kind: str = "uint64"
) -> DataFrame:
    """The groups that links between sets make: ``node`` and ``class_id``, the group's smallest node.

    ``index`` has a row (key, node) for every key of a set; only sets that share a key are linked.
    ``known`` has links (a, b) that need no check.  ``sets_of`` gives the sets of a table of nodes: node, n and
    the n elements, integers of ``kind`` in ascending order.
    """
    sizes = index.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(index.join(sizes, "key"), job)
    # Most sets share no key with another: only the others' elements are read again and again.
    sets = stored(sets_of(members.select("node").distinct()), job)
    # The text that variants were made from shares more keys with them than they do with each other.
    weight = members.groupBy("node").agg(F.sum("size").alias("weight"))
    ranked = members.join(weight, "node").select("key", "node", F.struct("weight", (-F.col("node")).alias("minus")).alias("rank"))
    centres = ranked.groupBy("key").agg(F.max("rank").alias("centre"))
    members = stored(ranked.join(centres, "key").select("key", "node", "centre"), job)

    best = members.groupBy("node").agg((-F.max("centre").getField("minus")).alias("centre"))
    compared = stored(best.where("node <> centre").select(*_pairs("node", "centre")).distinct(), job)
    links = known.select("a", "b").unionByName(stored(linked_pairs(compared, sets, percent, kind), job))
    members = members.select("key", "node", (-F.col("centre.minus")).alias("centre"))
    classes = connected_components(links)
    for candidates in (_other_centres, _other_members):
        pairs = candidates(members, classes, sets, percent, job, kind)
        pairs = stored(pairs.join(compared, ["a", "b"], "left_anti"), job)
        if not pairs.isEmpty():
            compared = compared.unionByName(pairs)
            links = links.unionByName(stored(linked_pairs(pairs, sets, percent, kind), job))
            classes = connected_components(links)
    return classes


def _other_centres(members: DataFrame, classes: DataFrame, *_) -> DataFrame:
    """Sets and the centres of their keys, where their groups differ."""
    own = classes.withColumnRenamed("class_id", "class")
    of_centre = classes.select(F.col("node").alias("centre"), F.col("class_id").alias("centre_class"))
    both = members.select("node", "centre").distinct().join(own, "node", "left").join(of_centre, "centre", "left")
    return both.where(F.coalesce("class", "node") != F.coalesce("centre_class", "centre")).select(*_pairs("node", "centre")).distinct()


def differences(sets: DataFrame, percent: int, kind: str) -> DataFrame:
    """How each set (``node``, ``n``, ``elements``) differs from its ``centre`` (``centre_elements``).

    Of a set that shares half of all elements with the centre, a row for each of the first places of the
    difference: what only the set has, then what only the centre has.  A set that is linked with it
    leaves out at most ``_most_apart`` of these, so the first one both have is among them.  Of any
    other set a single row without an element.  ``size`` is the whole difference, and ``before`` are
    the elements just before this one.  ``MARKS`` are those of the whole set.
    """

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few sets at a time, since each can have many rows.
        for batch in (whole.slice(start, 64) for whole in batches for start in range(0, len(whole), 64)):
            size, near, at, elements, before, rows, marked = [], [], [], [], [], [], []
            for row, (n, own, centre) in enumerate(zip(batch.column(3).to_pylist(), batch.column(4), batch.column(5), strict=True)):
                own, centre = np.frombuffer(own.as_buffer(), kind), np.frombuffer(centre.as_buffer(), kind)
                new = np.setdiff1d(own, centre, assume_unique=True)
                gone = np.setdiff1d(centre, own, assume_unique=True)
                apart = np.concatenate([new, gone])
                close = 3 * len(apart) <= len(own) + len(centre)
                first = apart[: _most_apart(n, 100 * n // percent, percent) + 1] if close else apart[:1]
                rows.append(np.full(len(first), row))
                marked.append(marks(own))
                size.append(np.full(len(first), len(apart)))
                near.append(np.full(len(first), close))
                at.append(np.arange(len(first)))
                elements.append(first.astype(np.uint64).view(np.int64))
                places = np.arange(len(first))[:, None] + np.arange(-BEFORE, 0)
                before.append(first.view(signed)[places[places >= 0]])
            if rows:
                which = pa.array(np.concatenate(rows))
                kept = [batch.column(k).take(which) for k in range(4)]
                more = [pa.array(np.concatenate(c)) for c in (size, near, at, elements)]
                ends = np.cumsum(np.minimum(np.concatenate(at), BEFORE))
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(np.concatenate(before)))
                of_set = [pa.array(c).take(which) for c in np.stack(marked, axis=1)]
                yield pa.RecordBatch.from_arrays([*kept, *more, lists, *of_set], names)

    signed, signed_type = (np.int32, "int") if kind == "uint32" else (np.int64, "long")
    names = ["centre", "node", "class", "n", "size", "near", "at", "element", "before", *MARKS]
    columns = sets.select("centre", "node", "class", "n", "elements", "centre_elements")
    return columns.mapInArrow(
        differ,
        f"centre long, node long, class long, n long, size long, near boolean, at long, element long, before array<{signed_type}>, "
        + ", ".join(f"{m} long" for m in MARKS),
    )


def _other_members(members: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, job: str, kind: str) -> DataFrame:
    """Pairs of sets of different groups that share a key, or its centre, and may be similar."""
    classed = members.join(classes, "node", "left").select("key", "node", "centre", F.coalesce("class_id", "node").alias("class"))
    mixed = classed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    classed = stored(classed.join(mixed.select("key"), "key", "left_semi"), job)
    of_centre = sets.select(F.col("node").alias("centre"), F.col("elements").alias("centre_elements"))
    apart = classed.select("centre", "node", "class").distinct().join(sets.select("node", "n", "elements"), "node").join(of_centre, "centre")
    apart = stored(differences(apart, percent, kind), job)
    other = lambda df, keys: df.select(*keys, *[F.col(c).alias(f"other_{c}") for c in df.columns if c not in keys])

    # The first element that two differences share must leave room for all they have to share.  Later ones
    # would only repeat the pair; they mostly follow the one before closely, in both.
    close = apart.where("near").drop("near")
    shared = (F.col("size") + F.col("other_size") - _column_apart(F.col("n"), F.col("other_n"), percent)) / 2
    left = F.least(F.col("size") - F.col("at"), F.col("other_size") - F.col("other_at"))
    likely = _marks_apart() <= _column_apart(F.col("n"), F.col("other_n"), percent)
    alike = close.join(other(close, ["centre", "element"]), ["centre", "element"]).where(
        (F.col("class") < F.col("other_class")) & (left >= shared) & ~F.arrays_overlap("before", "other_before") & likely
    )
    # A set far from its key's centre is paired with those about as far from it.
    placed = classed.join(apart.where("at = 0").select("centre", "node", "n", "size", "near", *MARKS), ["centre", "node"]).drop("centre")
    far = placed.where("NOT near").join(other(placed, ["key"]), "key").where(
        (F.col("class") != F.col("other_class"))
        & (F.abs(F.col("size") - F.col("other_size")) <= _column_apart(F.col("n"), F.col("other_n"), percent))
        & (F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * percent)
        & likely
    )
    return alike.select(*_pairs("node", "other_node")).union(far.select(*_pairs("node", "other_node"))).distinct()
