"""Personal data in texts, and the words around it that give it away.

E-mail and IP addresses, card and phone numbers are found by pattern.  Hiding them
is not enough if a word next to one always comes with it, so the corpus is
asked how much each nearby word says about each value.  With ``IC(v)``, the
information in value v, and what is still missing of it once word w is known, the
share 1 - missing / IC is 1 for a word that only occurs with the value and 0 for an
unrelated one.  Words above a threshold are generalised, those that identify the
value outright are removed.  ``IC`` has an upper limit, so that a text is not cleaned
differently because the corpus around it has grown.

Every value is judged from its first occurrence on.  What few surroundings show may
be chance, so a word counts as more frequent than it is: twice as frequent if it
accompanies the value in one surrounding, a tenth more if in ten.  Copies of a
text have the same surroundings, so they are no further evidence.

Defined cases: a null text is empty and has no spans; equal rows are treated
row by row; an empty table gives an empty result.  Spans are in code points,
the end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payspan.llm.tables import documents, stored, whole_row

# The possessive quantifiers and look-behinds leave what is matched as it is; they keep very long
# runs of word characters or digits from being tried again from each of their places.
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
OCTETS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$"
#: In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = NOT_WORD.replace("[", "[^", 1)


@dataclass(frozen=True)
class DisclosureRules:
    #: Characters looked at on either side of a value.
    reach: int = 60
    generalise_from: float = 0.8
    remove_from: float = 0.95
    #: A value found in fewer than one of so many documents counts as no rarer.
    rarest: int = 10_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(digits, lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _matches(text: Column, kind: str, pattern: str, present: Column, valid) -> Column:
    """The places of a pattern as structs.  Texts without ``present`` are not searched further."""
    regex = F.lit(pattern)
    found, gaps = F.regexp_extract_all(text, regex, F.lit(0)), F.split(text, pattern)
    start = F.lit(0)
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), pair["value"].alias("value"))
        spans = F.when(valid(pair["value"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda v, g: F.struct(g.alias("gap"), v.alias("value")))
    walked = F.aggregate(pairs, F.struct(start.alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(present, F.when(F.size(found) > 0, walked)).otherwise(none)


def personal_spans(text: Column) -> Column:
    """All personal data of a text as an array of (start, kind, end, value), in order."""
    kinds = {
        "email": (EMAIL, F.contains(text, F.lit("@")), lambda v: F.lit(True)),
        "ip": (IP, text.rlike(r"[0-9]\.[0-9]+\.[0-9]"), lambda v: v.rlike(OCTETS)),
        "card": (CARD, text.rlike(r"[0-9](?:[ -]?[0-9]){11}"), _passes_luhn),
        "phone": (PHONE, F.contains(text, F.lit("+")), lambda v: F.length(_digits(v)).between(9, 15)),
    }
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return F.sort_array(F.concat(*[F.coalesce(_matches(text, k, *how), none) for k, how in kinds.items()]))


def _words_at(text: Column, start: Column) -> Column:
    """Lower-case words of a short text as (word, start, end); the text begins at ``start`` in its document."""
    found, gaps = F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.split(text, WORD)
    none = F.array().cast("array<struct<word:string,start:int,end:int>>")

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        word = F.struct(F.lower(pair["value"]).alias("word"), begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(state["words"], F.array(word)).alias("words"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda v, g: F.struct(g.alias("gap"), v.alias("value")))
    return F.aggregate(pairs, F.struct(start.alias("at"), none.alias("words")), step, lambda state: state["words"])


def _surroundings(spanned: DataFrame) -> DataFrame:
    """One row per personal value and word near it, or null if there is none: row, value, context, word, start, end."""
    context = F.col("context")
    exploded = spanned.select("row", F.explode("contexts").alias("context"))
    words = F.concat(
        _words_at(context["left"], context["start"] - F.length(context["left"])),
        _words_at(context["right"], context["end"]),
    )
    around = F.xxhash64(context["left"], context["right"])
    near = exploded.select("row", F.lower(context["value"]).alias("value"), around.alias("context"), F.explode_outer(words).alias("w"))
    return near.select("row", "value", "context", "w.*")


def disclosing_words(near: DataFrame, docs: DataFrame, text: str, rules: DisclosureRules) -> DataFrame:
    """``value``, ``word`` and ``disclosure`` (the share of its information) of the words that reveal a value."""
    # All three counts are of documents, copies included.
    documents_with = F.count_distinct("row")
    together = near.groupBy("value", "word").agg(documents_with.alias("together"), F.count_distinct("context").alias("contexts"))
    values = near.groupBy("value").agg(documents_with.alias("value_n"))
    words = F.array_distinct(F.split(F.lower(F.col(f"`{text}`")), NOT_WORD))
    spread = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("word_n"))
    n = F.lit(float(docs.count()))
    # Letters that touch a value are part of a longer word in the text, and may be in fewer documents as such.
    elsewhere = F.greatest("word_n", "together") * (1 + 1 / F.col("contexts"))
    information = F.least(F.log(n / F.col("value_n")), F.log(F.lit(float(rules.rarest))))
    ratio = 1 - F.try_divide(F.log(elsewhere / F.col("together")), information)
    scored = together.join(values, "value").join(spread, "word").select("value", "word", ratio.alias("disclosure"))
    return scored.where(F.col("disclosure") >= rules.generalise_from)


def find_disclosures(docs: DataFrame, text: str = "text", rules: DisclosureRules = DisclosureRules(), keep_text: bool = True) -> DataFrame:
    """Per row: ``page``, its personal ``spans`` and the ``telling`` words near them (start, end, disclosure)."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    row = whole_row(docs) if keep_text else whole_row(docs.drop(text))
    reach = rules.reach

    def context(span: Column) -> Column:
        # One character more shows whether the outermost word is cut off; a part of a word would count as a rare word.
        begin = F.greatest(span["start"] - reach - 1, F.lit(0))
        left, right = F.substr(F.col("body"), begin + 1, span["start"] - begin), F.substr(F.col("body"), span["end"] + 1, F.lit(reach + 1))
        left = F.when(F.length(left) > reach, F.regexp_replace(left, "^" + WORD, "")).otherwise(left)
        right = F.when(F.length(right) > reach, F.regexp_replace(right, WORD + "$", "")).otherwise(right)
        return F.struct(span["value"], span["start"], span["end"], left.alias("left"), right.alias("right"))

    spanned = docs.select(row.alias("page"), body.alias("body")).withColumn("spans", personal_spans(F.col("body")))
    spanned = spanned.select(F.monotonically_increasing_id().alias("row"), "page", "spans", F.transform("spans", context).alias("contexts"))
    spanned = stored(spanned, "disclosure")
    near = stored(_surroundings(spanned), "disclosure")
    telling = near.join(disclosing_words(near, docs, text, rules), ["value", "word"])
    telling = telling.groupBy("row", "start", "end").agg(F.max("disclosure").alias("disclosure"))
    telling = telling.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "disclosure"))).alias("telling"))
    none = F.array().cast("array<struct<start:int,end:int,disclosure:double>>")
    return spanned.join(telling, "row", "left").select("page", "spans", F.coalesce("telling", none).alias("telling"))


def sanitise(docs: DataFrame, text: str = "text", rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """:func:`find_disclosures` with ``clean_text``, where values become their kind, and telling words a dash or nothing."""
    found = find_disclosures(docs, text, rules)
    body = F.coalesce(F.col("page")[text], F.lit(""))
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    hidden = F.transform("spans", lambda s: F.struct(s["start"], s["end"], F.get(names, s["kind"]).alias("by")))
    telling = F.transform(
        "telling", lambda s: F.struct(s["start"], s["end"], F.when(s["disclosure"] >= rules.remove_from, "").otherwise("[word]").alias("by"))
    )

    def step(state: Column, span: Column) -> Column:
        piece = F.concat(state["text"], F.substr(body, state["at"] + 1, span["start"] - state["at"]), span["by"])
        inside = span["start"] < state["at"]  # part of what is hidden already
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.when(inside, state["text"]).otherwise(piece).alias("text")
        )

    spans = F.sort_array(F.concat(hidden, telling))
    clean = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, lambda s: F.concat(s["text"], F.substr(body, s["at"] + 1))
    )
    return found.withColumn("clean_text", clean)


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data of every document, and of the words that give it away."""
    found = find_disclosures(documents(spark, root).select("doc_id", "text"), keep_text=False)
    kinds = F.array(*map(F.lit, KINDS))
    place = lambda s, kind: F.concat_ws(":", kind, s["start"], s["end"])
    base = F.transform("spans", lambda s: F.struct(s["start"], s["kind"], place(s, F.get(kinds, s["kind"])).alias("place")))
    added = F.transform("telling", lambda s: F.struct(s["start"], F.lit(len(KINDS)).alias("kind"), place(s, F.lit("word")).alias("place")))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: s["place"]), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select(
        "page.doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.sort_array(F.concat(base, added))).alias("spans")
    )
