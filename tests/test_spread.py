"""Facts are dealt out by their number of rows, so that no task's share grows with the tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from payspan.operators import analytics, closing, lines
from payspan.sources.tables import PayrollTables


@pytest.fixture()
def tables(spark, data_dir, monkeypatch):
    monkeypatch.setattr(lines, "TASK_ROWS", 100)
    return PayrollTables.parquet(spark, os.path.join(data_dir, "sf0.001"))


def _largest_share(rows):
    """The rows of the fullest partition, and of all."""
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    return max(sizes), sum(sizes)


@pytest.mark.parametrize("job", [
    lines.worked_lines,
    lambda tables: analytics._paid_entries(tables, ["EmployeeID"]),
    closing.owed_changes,
], ids=["lines", "entries", "owed"])
def test_no_task_gets_most_rows(tables, job):
    largest, rows = _largest_share(job(tables))
    assert rows > 1000 and largest < rows / 4
