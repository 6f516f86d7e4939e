"""Ranges of batch ids and days that the parquet scans of the large facts can use.

A report year needs a few dozen pay batches and, for batches that cross its
ends, a few days.  The exact choice is made by joins with the batch table.  The
ranges found here come on top: they are read from the batch table as one row
per part of a year, whatever its size, and let the scans skip row groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def within(column: str, ranges) -> Column:
    """``column`` lies in one of the inclusive ``(low, high)`` ranges; a null end matches nothing."""
    known = sorted({(low, high) for low, high in ranges if low is not None and high is not None})
    return reduce(Column.__or__, [F.col(column).between(low, high) for low, high in known], F.lit(False))


def batch_range(batches: DataFrame) -> Column:
    """``PayBatchID`` lies between the smallest and the largest of ``batches``."""
    return within("PayBatchID", [tuple(batches.agg(F.min("PayBatchID"), F.max("PayBatchID")).first())])
