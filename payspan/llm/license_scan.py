"""Licence notices in documents, found as known phrases and by set similarity with notice templates.

The similarity join looks for blocks of text that contain at least a given share
of a template's distinct words.  Words are ordered by how many documents have them,
rarest first.  A block and a template that share enough words must then
share one among the first few of each (prefix filter), the block must have enough
template words at all (length filter), and enough words must be left after the
first shared one (positional filter).  Only pairs that pass are compared in full, and must have
the words that are the licence's own, such as its name and version.

Blocks overlap by half, so a notice is whole in at least one, however its lines
are broken.  Words that no template has cannot count and are left out.

Defined cases: a null or empty text has no words, no labels and score 0; equal
rows are scanned row by row; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from payspan.llm.tables import documents, stored, whole_row

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: The built-in notices: label, wording, words a block must have as well, and words it must not have.
#: A licence's own words and version are needed: the others also stand in texts about quite different things.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2", ""),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
     "permission granted software", ""),
    ("gpl-2.0", "This work is licensed under the GNU General Public License, version 2", "gnu general public 2", "lesser library affero 3"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", "gnu general public 3", "lesser library affero"),
    ("lgpl", "This work is licensed under the GNU Lesser General Public License", "gnu lesser", ""),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
     "gnu general public", "lesser library affero"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "cc by nc 4", ""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License", "creative commons attribution", ""),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
     "redistribution source binary", ""),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla", ""),
)
NOTICE_SCHEMA = "label string, notice string, required string, excluded string"
CONTAINMENT = 0.8
BLOCK = 64
STEP = BLOCK // 2


def _words(text: str) -> list[str]:
    return [w for w in re.split(NOT_WORD, text.lower()) if w]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _phrase_places(padded: Column, n_words: Column, phrase: str) -> Column:
    """Number of places of a phrase, its first and its last word number."""
    # Each place is cut out with the space before it, so places that share a space are all found.
    parts = F.split(padded, f" {phrase}(?= )")
    places = (F.size(parts) - 1).cast("long")
    last = n_words - (_spaces(F.element_at(parts, -1)) - 1) - len(phrase.split())
    found = F.struct(places.alias("n"), _spaces(parts[0]).cast("long").alias("first"), last.cast("long").alias("last"))
    return F.when(F.contains(padded, F.lit(f" {phrase} ")), found)


@dataclass(frozen=True)
class Template:
    label: str
    #: Distinct words, rarest first, and how many of them a block needs.
    words: tuple[str, ...]
    need: int
    required: tuple[str, ...]
    excluded: tuple[str, ...]

    @classmethod
    def of(cls, notice: Row) -> Template:
        words = tuple(sorted(set(_words(notice["notice"] or ""))))
        own = lambda column: tuple(_words(notice[column] or ""))
        return cls(notice["label"], words, math.ceil(CONTAINMENT * len(words)), own("required"), own("excluded"))

    def ordered(self, rarity: dict[str, int]) -> Template:
        return replace(self, words=tuple(sorted(self.words, key=lambda w: (rarity.get(w, 0), w))))


def _strings(words) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def scan_phrases(docs: DataFrame, templates: list[Template], text: str = "text", keep_text: bool = True) -> DataFrame:
    """Per row: ``page``, word count, phrase places, the template words it has and, if they may suffice, its ``body``."""
    vocabulary = sorted({w for t in templates for w in (*t.words, *t.required, *t.excluded)})
    row = whole_row(docs) if keep_text else whole_row(docs.drop(text))
    lowered = F.translate(F.coalesce(F.col(f"`{text}`"), F.lit("")), UPPER, LOWER)
    df = docs.select(row.alias("page"), F.btrim(F.regexp_replace(lowered, NOT_WORD, " ")).alias("body"))
    df = df.withColumn("n_words", F.when(F.col("body") == "", 0).otherwise(_spaces(F.col("body")) + 1).cast("long"))
    df = df.withColumn("padded", F.concat(F.lit(" "), "body", F.lit(" ")))
    places = F.array(*[_phrase_places(F.col("padded"), F.col("n_words"), p) for p in PHRASES])
    labels = F.array(*[F.lit(label) for label in PHRASES.values()])
    df = df.select(
        "page", "body", "n_words",
        places.alias("places"),
        F.array_intersect(F.split("body", " "), _strings(vocabulary)).alias("known"),
    )
    # All templates are one constant, however many there are.
    needs = F.array(*[F.struct(_strings(t.words).alias("words"), F.lit(t.need).alias("need"), _strings(t.required).alias("required")) for t in templates])
    enough = F.exists(needs, lambda t: (F.size(F.array_except(t["required"], "known")) == 0) & (F.size(F.array_intersect("known", t["words"])) >= t["need"]))
    found = F.filter("places", lambda p: p.isNotNull())
    return df.select(
        F.monotonically_increasing_id().alias("row"),
        "page",
        "n_words",
        F.aggregate(found, F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform(found, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(found, lambda p: p["last"])).alias("last_word"),
        F.filter(F.transform(labels, lambda label, i: F.when(F.get("places", i).isNotNull(), label)), lambda x: x.isNotNull()).alias("base_labels"),
        "known",
        F.when(enough if templates else F.lit(False), F.col("body")).alias("body"),
    )


def matching_blocks(scanned: DataFrame, templates: list[Template]) -> DataFrame:
    """The similarity join: ``row``, ``block`` (its first word), ``label`` and ``containment`` of every match."""
    spark = scanned.sparkSession
    counts = scanned.select(F.explode("known").alias("word")).groupBy("word").count()
    rarity = {r["word"]: r["count"] for r in counts.collect()}  # a row per template word at most
    templates = [t.ordered(rarity) for t in templates]
    order = sorted({w for t in templates for w in (*t.words, *t.required, *t.excluded)}, key=lambda w: (rarity.get(w, 0), w))
    prefixes = spark.createDataFrame(
        [
            (word, number, t.label, at, t.need, list(t.words), list(t.required), list(t.excluded))
            for number, t in enumerate(templates)
            for at, word in enumerate(t.words[: len(t.words) - t.need + 1])
        ],
        "word string, template int, label string, template_at int, need int, template_words array<string>, "
        "required array<string>, excluded array<string>",
    )
    words = F.split("body", " ")
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - STEP - 1, F.lit(0)), F.lit(STEP)),
        # array_intersect keeps the order of its first argument: rarest first
        lambda start: F.struct(start.alias("start"), F.array_intersect(_strings(order), F.slice(words, start + 1, BLOCK)).alias("words")),
    )
    blocks = scanned.where("body IS NOT NULL").select("row", F.explode(blocks).alias("block"))
    tokens = blocks.select("row", "block", F.posexplode("block.words").alias("at", "word"))
    size = F.size("block.words")
    candidates = tokens.join(prefixes, "word").where(
        (size >= F.col("need"))
        & (F.col("at") <= size - F.col("need"))
        & (1 + F.least(size - F.col("at") - 1, F.size("template_words") - F.col("template_at") - 1) >= F.col("need"))
    )
    common = F.size(F.array_intersect("block.words", "template_words"))
    its_own = (F.size(F.array_except("required", "block.words")) == 0) & ~F.arrays_overlap("excluded", "block.words")
    return (
        candidates.where((common >= F.col("need")) & its_own)
        .select("row", F.col("block.start").alias("block"), "template", "label", (common / F.size("template_words")).alias("containment"))
        .distinct()
    )


def scan_licenses(docs: DataFrame, notices: DataFrame | None = None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Per row: ``page``, counts and places of known phrases, ``labels`` of both methods and the best ``score``.

    ``notices`` is a table of wordings to look for (columns of ``NOTICE_SCHEMA``, the last two with words
    separated by spaces or null); without it the built-in ones are used.  It is read whole.
    """
    notices = docs.sparkSession.createDataFrame(NOTICES, NOTICE_SCHEMA) if notices is None else notices
    templates = [t for t in map(Template.of, notices.collect()) if t.words]
    scanned = stored(scan_phrases(docs, templates, text, keep_text), "license-scan")
    found = matching_blocks(scanned, templates).groupBy("row").agg(F.collect_set("label").alias("found"), F.max("containment").alias("best"))
    join = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    none = F.array().cast("array<string>")
    return scanned.join(found, "row", "left").select(
        "page", "n_words", "n_base", "first_word", "last_word",
        join(F.col("base_labels")).alias("base_labels"),
        join(F.concat("base_labels", F.coalesce("found", none))).alias("labels"),
        F.greatest(F.when(F.col("n_base") > 0, 1.0).otherwise(0.0), F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    scanned = scan_licenses(documents(spark, root).select("doc_id", "text"), keep_text=False)
    return scanned.select("page.doc_id", *scanned.columns[1:])
