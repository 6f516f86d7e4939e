"""Page rules judged per host.

Every page is measured (words, symbols, repeated lines and phrases) and tested
against a few rules.  A host's failures are then added up per rule, its failure
rate is pulled towards the rate of all hosts by a beta prior fitted to the
hosts themselves, and pages of hosts that fail a rule nearly everywhere are
rejected along with the pages that break a base rule on their own.  A few bad
pages never condemn a host, however bad the others' pages are.

Defined cases: a null or empty text has no words and fails; a page without a
host is judged alone; repeated rows are judged, and counted, row by row; an
empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payspan.llm.tables import documents, stored, whole_row

BLANKS = " \t\n\x0b\x0c\r"
BLANK = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
PHRASE = 3  # words in a phrase when looking for repetition


@dataclass(frozen=True)
class HostRules:
    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_repeated_line_share: float = 0.3
    #: A host is rejected when its shrunk failure rate for any rule is above this.
    max_host_failure_rate: float = 0.8
    #: ... and at least so many of its pages fail that rule.
    min_host_failures: int = 5
    #: The prior counts as at least one page and at most this many.
    max_prior_pages: float = 1000.0


RULES = ("too_short", "repetitive", "symbols", "repeated_lines")


def _repeated_words(words: Column, n: Column) -> tuple[Column, ...]:
    """Three steps (each needs the one before as a column) to the words inside repeated phrases."""
    phrase = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(PHRASE)])
    starts = F.when(n >= PHRASE, F.sequence(F.lit(0), n - PHRASE)).otherwise(F.array().cast("array<int>"))
    by_phrase = F.sort_array(F.transform(starts, lambda i: F.struct(phrase(i).alias("phrase"), i.alias("at"))))
    s = F.col("by_phrase")
    twice = F.filter(
        s, lambda x, j: (x["phrase"] == F.get(s, j - 1)["phrase"]) | (x["phrase"] == F.get(s, j + 1)["phrase"])
    )
    at = F.sort_array(F.transform(twice, lambda x: x["at"]))
    p = F.col("repeated_at")
    # Overlapping phrases share words: each start adds the words up to the next start, at most a phrase.
    fresh = F.transform(p, lambda a, j: F.least(F.lit(PHRASE), F.coalesce(F.get(p, j + 1) - a, F.lit(PHRASE))))
    return by_phrase, at, F.aggregate(fresh, F.lit(0).cast("long"), lambda total, x: total + x)


def measure_pages(pages: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Measure each page: the columns ``page`` (its row, the text only if asked for) and ``measures`` (a struct)."""
    row = whole_row(pages) if keep_text else whole_row(pages.drop(text))
    df = pages.select(row.alias("page"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("body"))
    trimmed = F.btrim("body", F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK + "+"))
    df = df.select("page", "body", words.alias("words")).withColumn("n", F.size("words"))
    by_phrase, at, repeated = _repeated_words(F.col("words"), F.col("n"))
    lines = F.filter(F.split("body", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    df = df.select(
        "page",
        "n",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.regexp_replace("body", SYMBOL, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        by_phrase.alias("by_phrase"),
    )
    df = df.withColumn("repeated_at", at)
    return df.select(
        "page",
        F.struct(
            F.col("n").cast("long").alias("n_words"),
            "word_chars",
            "n_symbols",
            F.size("lines").cast("long").alias("n_text_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated.alias("n_repeat_words"),
        ).alias("measures"),
    )


def _failures(rules: HostRules) -> dict[str, Column]:
    m = F.col("measures")
    return {
        "too_short": m["n_words"] < rules.min_words,
        "repetitive": 100 * m["n_repeat_words"] > rules.max_repeated_percent * m["n_words"],
        "symbols": m["n_symbols"] > rules.max_symbols_per_word * m["n_words"],
        "repeated_lines": m["n_dup_lines"] > rules.max_repeated_line_share * m["n_text_lines"],
    }


def host_failure_rates(measured: DataFrame, host: str, rules: HostRules) -> DataFrame:
    """One row per host: pages, failures per rule and the shrunk failure rates.

    The prior of a rule is the beta distribution with the mean of the hosts' rates and the variance that is
    left without their sampling noise: hosts of one page say nothing about how much hosts differ.  Only
    its few moments, one row, reach the driver.
    """
    failed = _failures(rules)
    hosts = (
        measured.select(F.col("page")[host].alias("host"), *[c.cast("long").alias(r) for r, c in failed.items()])
        .where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("pages"), *[F.sum(r).alias(r) for r in RULES])
    )
    pages = F.col("pages")
    moments = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("pages").alias("pages"),
        F.sum(pages.cast("double") * pages).alias("pages_squares"),
        *[F.sum(r).alias(r) for r in RULES],
        *[F.sum(F.col(r) * F.col(r) / pages).alias(f"{r}_squares") for r in RULES],
    ).first()
    rates, n, noise = [], moments["pages"] or 1, moments["hosts"] - 1
    informative = n - (moments["pages_squares"] or 0) / n - noise  # 0 if every host has one page
    for r in RULES:
        mean = (moments[r] or 0) / n
        spread = (moments[f"{r}_squares"] or 0) - n * mean * mean
        # How alike two pages of a host are; equal hosts differ by the noise alone.
        alike = (spread / (mean * (1 - mean)) - noise) / informative if 0 < mean < 1 and informative > 1e-6 else 0
        strength = 1 / alike - 1 if alike > 0 else rules.max_prior_pages
        strength = min(max(strength, 1.0), rules.max_prior_pages)
        rates.append(((F.col(r) + mean * strength) / (pages + strength)).alias(f"{r}_rate"))
    return hosts.select("host", "pages", *RULES, *rates)


def judge_pages(
    pages: DataFrame, host: str = "source", rules: HostRules = HostRules(), keep_text: bool = True
) -> DataFrame:
    """Columns ``page``, ``measures``, ``base_failed`` and ``kept`` for every row of ``pages``.

    The measures are computed once and stored, since both the hosts' totals and
    the verdicts read them.  Only rejected hosts are joined back.
    """
    measured = stored(measure_pages(pages, keep_text=keep_text), "host-rules")
    fails = [(F.col(f"{r}_rate") > rules.max_host_failure_rate) & (F.col(r) >= rules.min_host_failures) for r in RULES]
    rejected = host_failure_rates(measured, host, rules).where(reduce(or_, fails))
    # As a table of known size it is broadcast if small; otherwise a host with very many pages can still be split.
    rejected = stored(rejected.select("host", F.lit(True).alias("host_rejected")), "host-rules")
    failed = _failures(rules)
    base = failed["too_short"] | failed["repetitive"]
    return measured.join(rejected, F.col("page")[host] == F.col("host"), "left").select(
        "page", "measures", base.alias("base_failed"), (~base & F.col("host_rejected").isNull()).alias("kept")
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge_pages(documents(spark, root).select("doc_id", "source", "text"), keep_text=False)
    return judged.select("page.doc_id", "measures.*", "base_failed", "kept")


def good_pages(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """The rows of ``pages`` that pass, with their columns unchanged."""
    return judge_pages(pages).where("kept").select("page.*")
