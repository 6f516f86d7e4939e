"""Reference SQL of the jobs, for checking them with an independent engine.

Each ``sql/<name>.sql`` file states in plain relational SQL (DuckDB dialect,
tables as views under their own names) what the job of the same name
returns.  The files are tests of the Spark jobs, not a second
implementation: they join and filter row by row, without the de-duplication
tricks, broadcasts or pre-aggregation the jobs use.

Placeholders: ``{year}``, ``{next_year}`` and ``{prev_year}`` for the report
year, ``{departments}`` for the requested department labels as a SQL list and
``{departments_rows}`` as ``VALUES`` rows, ``{pay_period:COL}`` for the legacy
printed form of a timestamp column, ``{{name}}`` to inline another file as a
sub-query and ``{per_year:name}`` for the union of ``name`` over the report
years (or the years listed after a second colon), tagged ReportYear.
"""

from __future__ import annotations

import re
from pathlib import Path

from payspan.config import DEFAULT_DEPARTMENTS, DEFAULT_REPORT_YEAR, DEFAULT_REPORT_YEARS

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    """Jobs with a reference file (files starting with ``_`` are shared parts)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def reference_sql(name: str, year: int = DEFAULT_REPORT_YEAR, departments=DEFAULT_DEPARTMENTS,
                  years=DEFAULT_REPORT_YEARS) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()

    def inline(match: re.Match) -> str:
        return "(" + reference_sql(match.group(1), year, departments, years) + ")"

    text = re.sub(r"\{\{(\w+)\}\}", inline, text)
    if "{per_year:" in text:
        text = _expand_years(text, years, departments)
    text = re.sub(r"\{pay_period:(\w+)\}", lambda m: _pay_period(m.group(1)), text)
    return (
        text.replace("{year}", str(year))
        .replace("{next_year}", str(year + 1))
        .replace("{prev_year}", str(year - 1))
        .replace("{departments_rows}", ", ".join(f"({_quote(d)})" for d in departments))
        .replace("{departments}", ", ".join(_quote(d) for d in departments))
        .strip().rstrip(";")
    )


def _pay_period(col: str) -> str:
    """``'Jan  2 2023 12:00AM'``: month, padded day, year, padded 12-hour clock, minutes, AM/PM."""
    return (
        f"coalesce(strftime({col}, '%b') || ' ' || lpad(CAST(day({col}) AS VARCHAR), 2, ' ') || ' ' "
        f"|| strftime({col}, '%Y') || ' ' || lpad(CAST(((hour({col}) + 11) % 12) + 1 AS VARCHAR), 2, ' ') "
        f"|| ':' || strftime({col}, '%M') || strftime({col}, '%p'), '')"
    )


def _expand_years(text: str, years, departments) -> str:
    """``{per_year:name}`` becomes the union over ``years`` of ``name`` tagged ReportYear."""

    def expand(match: re.Match) -> str:
        parts = [
            f"SELECT {y} AS ReportYear, * FROM ({reference_sql(match.group(1), y, departments, years)})"
            for y in (map(int, match.group(2).split(",")) if match.group(2) else years)
        ]
        return "(" + " UNION ALL ".join(parts) + ")"

    return re.sub(r"\{per_year:(\w+)(?::([\d,]+))?\}", expand, text)
