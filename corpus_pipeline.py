"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's ``docs``.  Every stage but the last
returns the columns of ``docs``.  ``root`` holds the tables that stages compare
with, such as the benchmark.
"""

from __future__ import annotations

from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from payspan.llm.decontaminate import without_leaks
from payspan.llm.line_dedup import unrepeated_documents
from payspan.llm.near_dedup import one_of_each
from payspan.llm.packing import packed_sequences
from payspan.llm.quality_rules import good_pages
from payspan.llm.tables import documents, drop_tables, noting_tables
from payspan.sources.sinks import run_dir


#: Working tables of the last stage that this thread has called.
_working: ContextVar[list[str] | None] = ContextVar("working", default=None)


def _stage(work):
    """A stage first drops the working tables of the stage before, whose result has been written by then."""

    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        drop_tables(spark, _working.get() or [])
        _working.set(made := [])
        with noting_tables(made):
            return work(spark, docs, root)

    return run_stage


STAGES = [
    ("quality rules", _stage(good_pages)),
    ("line dedup", _stage(unrepeated_documents)),
    ("near dedup", _stage(one_of_each)),
    ("benchmark decontamination", _stage(without_leaks)),
    ("packing", _stage(packed_sequences)),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences.

    Null and empty texts, and all texts of under 50 words, end with the first stage; of equal rows one stays.  An
    empty table gives no sequences, and an empty benchmark finds no leaks.
    """
    docs, folder = documents(spark, root), run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
