"""Year bounds, day arithmetic and the printed pay period.

A report year ``Y`` is the half-open interval ``[Y0, Y1)`` where ``Y0`` is
1 January of ``Y`` at midnight and ``Y1`` is 1 January of ``Y + 1``.  The legacy
queries used two other ends (31 December at midnight, and a "23:59:59.999"
that the old datetime type rounded up to ``Y1``); those are named here too so
each is defined once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_year(year) -> int | None:
    """Accept an int or four-digit text; ``None`` stays ``None``.

    Malformed text raises ``ValueError``, as the legacy date conversion did.
    """
    if year is None:
        return None
    if isinstance(year, bool):
        raise ValueError(f"not a year: {year!r}")
    if isinstance(year, int):
        if not 1 <= year <= 9998:
            raise ValueError(f"year out of range: {year!r}")
        return year
    text = str(year)
    if not re.fullmatch(r"[0-9]{4}", text):
        raise ValueError(f"not a four-digit year: {year!r}")
    return parse_year(int(text))


def ts(text: str) -> Column:
    """A zone-free timestamp literal."""
    return F.lit(text).cast("timestamp_ntz")


def year_start(year: int) -> Column:
    """``Y0``: 1 January of ``year`` at 00:00."""
    return ts(f"{year:04d}-01-01 00:00:00")


def year_end(year: int) -> Column:
    """``Y1``: 1 January of ``year + 1`` at 00:00 (exclusive end of ``year``)."""
    return ts(f"{year + 1:04d}-01-01 00:00:00")


def last_midnight(year: int) -> Column:
    """31 December of ``year`` at 00:00, the legacy inclusive end of a year."""
    return ts(f"{year:04d}-12-31 00:00:00")


def january_cap(year: int, day: int) -> Column:
    """``day`` January of ``year + 1`` at 00:00, the legacy trailing-batch cap."""
    return ts(f"{year + 1:04d}-01-{day:02d} 00:00:00")


def day_of(c: Column | str) -> Column:
    """Truncate a timestamp to midnight, keeping it zone-free."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(c).cast("timestamp_ntz")


def in_year(c: Column | str, year: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (c >= year_start(year)) & (c < year_end(year))


def overlaps_year(start: Column | str, end: Column | str, year: int) -> Column:
    """Period ``[start, end]`` shares at least one instant with ``[Y0, Y1)``."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (start < year_end(year)) & (end >= year_start(year))


def inside_year(start: Column | str, end: Column | str, year: int) -> Column:
    """Period lies wholly inside ``[Y0, Y1)``."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (start >= year_start(year)) & (end < year_end(year))


def legacy_datetime_text(c: Column | str) -> Column:
    """A timestamp printed the way the legacy report concatenated it.

    Month abbreviation, day right-aligned in two characters, four-digit year,
    hour on a 12-hour clock right-aligned in two, ``:``, minutes and AM/PM:
    ``'Jan  2 2023 12:00AM'``.  Null prints as empty text.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.concat(
        F.date_format(c, "MMM"), F.lit(" "),
        F.lpad(F.date_format(c, "d"), 2, " "), F.lit(" "),
        F.date_format(c, "yyyy"), F.lit(" "),
        F.lpad(F.date_format(c, "h"), 2, " "), F.lit(":"),
        F.date_format(c, "mm"), F.date_format(c, "a"),
    )
    return F.coalesce(text, F.lit(""))


def pay_period_text(start: Column | str, end: Column | str) -> Column:
    """``'Dec 19 2022 12:00AM - Jan  1 2023 12:00AM'``."""
    return F.concat(legacy_datetime_text(start), F.lit(" - "), legacy_datetime_text(end))
