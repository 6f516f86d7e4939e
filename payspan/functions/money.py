"""Money arithmetic: legacy integer narrowing and exact proportional shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"


def truncate_to_int(c: Column | str) -> Column:
    """Narrow money or hours to a whole number, toward zero (the legacy insert)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("bigint")


def share_of(amount: Column, weight: Column, total: Column) -> Column:
    """``amount * weight / total`` rounded half away from zero to cents.

    The product is exact at four decimals and the quotient is carried to
    sixteen before the final rounding, so a share never lands on the wrong
    side of half a cent for any realistic payroll amount.
    """
    product = (amount.cast("decimal(18,2)") * weight.cast("decimal(18,2)")).cast("decimal(24,4)")
    return F.round(product / total.cast("decimal(18,2)"), 2).cast(MONEY)
