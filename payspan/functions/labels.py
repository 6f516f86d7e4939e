"""Report labels built from dimension columns.

All labels follow one rule: a null part counts as empty text and the literal
separators always stay, so ``'2010' + null`` gives ``'2010 - '`` rather than
null.  Text is kept exactly as stored (case, accents, trailing spaces).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def joined(*parts: Column | str, separators: tuple[str, ...]) -> Column:
    """``part0 || sep0 || part1 || sep1 || ...`` with null parts as empty text."""
    if len(separators) != len(parts) - 1:
        raise ValueError("need one separator between each pair of parts")
    pieces: list[Column] = [_text(parts[0])]
    for sep, part in zip(separators, parts[1:]):
        pieces += [F.lit(sep), _text(part)]
    return F.concat(*pieces)


def department_label(code: Column | str = "OrgGroupCode", desc: Column | str = "OrgGroupCodeDesc") -> Column:
    """``'2010 - Harbor Rangers'``."""
    return joined(code, desc, separators=(" - ",))


def employee_label(
    last: Column | str = "LastName", first: Column | str = "FirstName", middle: Column | str = "MiddleName"
) -> Column:
    """``'Last, First Middle'``; a null middle name leaves the trailing space."""
    return joined(last, first, middle, separators=(", ", " "))


def daily_gl_label(
    org1: Column | str = "Org1Code",
    org2: Column | str = "Org2Code",
    code: Column | str = "AccountCode",
    desc: Column | str = "AccountDescription",
) -> Column:
    """GL label of the daily branch: ``'100.010.5100 - Regular Wages'``."""
    return joined(org1, org2, code, desc, separators=(".", ".", " - "))


def batch_gl_label(delimiter: Column | str = "GLAccountDelimiter", desc: Column | str = "GLAccountDescription") -> Column:
    """GL label of the batch branch: ``'100.010.5100 Harbor Rangers Regular Wages'``."""
    return joined(delimiter, desc, separators=(" ",))


def label_key(label: Column | str) -> Column:
    """Comparison key for requested report labels: letter case and trailing
    spaces are ignored, leading spaces and accents are not."""
    label = F.col(label) if isinstance(label, str) else label
    return F.lower(F.rtrim(label))


def matches_any_label(label: Column | str, requested) -> Column:
    """True where ``label`` equals one of ``requested`` ignoring case and trailing spaces."""
    requested = list(requested)
    if not requested:
        return F.lit(False)
    return label_key(label).isin([label_key(F.lit(r)) for r in requested])
