"""How many sets hold each element, told to every set, without a row per element.

Sets are put together into blocks.  A block sends each distinct element once, with its
count, to the partition that the element's leading bits name.  The partition adds
up all blocks' counts and sends the sums back in the block's own order.  An element that
every set has is one entry per block, so frequent ones don't weigh on a partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payspan.llm.tables import stored

#: Elements in a block, and in a partition about.
BLOCK_ELEMENTS = 1_000_000


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, made = TaskContext.get().partitionId(), 0
    nodes: list[int] = []
    elements: list[bytes] = []
    held = 0

    def block() -> pa.RecordBatch:
        sizes = np.array([len(e) // 8 for e in elements], np.int64)
        columns = [[task << 32 | made], [np.array(nodes, np.int64).tobytes()], [sizes.tobytes()], [b"".join(elements)]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "nodes", "sizes", "elements"])

    for batch in batches:
        for node, own in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            nodes.append(node)
            elements.append(own.as_py())
            held += len(elements[-1]) // 8
            if held >= BLOCK_ELEMENTS:
                yield block()
                made, nodes, elements, held = made + 1, [], [], 0
    if nodes:
        yield block()


def _numbers(value, kind) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), kind)


def _sums(table: pa.Table) -> pa.Table:
    keys = [_numbers(k, np.uint64) for k in table.column("elements")]
    counts = np.concatenate([_numbers(c, np.uint32) for c in table.column("counts")])
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(place, weights=counts).astype(np.uint32)[place]
    back = np.split(sums, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"block": table.column("block"), "part": table.column("part"), "sums": [x.tobytes() for x in back]})


def with_frequencies(
    sets: DataFrame, work: Callable[[int, np.ndarray, np.ndarray], dict[str, np.ndarray]], schema: str, job: str
) -> DataFrame:
    """Call ``work(node, elements, frequencies)`` for each row of ``sets`` and return all its rows.

    ``sets`` has the columns node (long) and elements (distinct 64-bit integers as binary).  ``work``
    returns arrays of one length for the columns of ``schema``.
    """
    blocks = stored(
        sets.select("node", "elements").mapInArrow(_blocks, "block long, nodes binary, sizes binary, elements binary"), job
    )
    total = blocks.agg(F.sum(F.octet_length("elements"))).first()[0] or 0
    bits = max(1, math.ceil(math.log2(total / 8 / BLOCK_ELEMENTS + 1)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, elements in zip(batch.column(0), batch.column(1), strict=True):
                distinct, counts = np.unique(_numbers(elements, np.uint64), return_counts=True)
                parts, starts = np.unique((distinct >> np.uint64(64 - bits)).astype(np.int64), return_index=True)
                if len(parts):
                    split = lambda values: pa.array([x.tobytes() for x in np.split(values, starts[1:])], pa.binary())
                    columns = [pa.array([block.as_py()] * len(parts)), pa.array(parts), split(distinct), split(counts.astype(np.uint32))]
                    yield pa.RecordBatch.from_arrays(columns, ["block", "part", "elements", "counts"])

    names = [c.split()[0] for c in schema.split(", ")]

    def answer(block: pa.Table, answers: pa.Table) -> pa.Table:
        elements = _numbers(block.column("elements")[0], np.uint64)
        sums = [_numbers(s, np.uint32) for s in answers.sort_by("part").column("sums")]
        _, place = np.unique(elements, return_inverse=True)
        frequency = np.concatenate([np.zeros(0, np.uint32), *sums])[place]
        ends = np.cumsum(_numbers(block.column("sizes")[0], np.int64))
        found = [
            work(int(node), elements[end - size : end], frequency[end - size : end])
            for node, size, end in zip(_numbers(block.column("nodes")[0], np.int64), np.diff(ends, prepend=0), ends, strict=True)
        ]
        return pa.table({name: np.concatenate([f[name] for f in found]) for name in names})

    asked = blocks.select("block", "elements").mapInArrow(ask, "block long, part long, elements binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(_sums, "block long, part long, sums binary")
    return blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(answer, schema)
