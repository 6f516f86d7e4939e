"""Checks that run before a report is built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payspan.operators.quality import pay_batch_key_violations

NAMED_IDS = 20


class PayBatchKeyError(ValueError):
    """A PayBatchID names two different batch definitions."""


def require_consistent_batches(pay_batch: DataFrame) -> None:
    """Fail when a PayBatchID is null or has two *different* rows.

    Identical repeated rows are copies of one batch and pass.  The message
    names at most ``NAMED_IDS`` of the ids.
    """
    bad = pay_batch_key_violations(pay_batch).where(
        F.col("PayBatchID").isNull() | (F.col("DistinctRows") > 1)
    )
    found = bad.limit(NAMED_IDS).collect()
    if found:
        ids = ", ".join("null" if r["PayBatchID"] is None else str(r["PayBatchID"]) for r in found)
        raise PayBatchKeyError(f"pay_batch has conflicting or null PayBatchID: {ids}")
