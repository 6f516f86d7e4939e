"""Every text operator against a plain version, on a small corpus with odd rows, and on an empty table."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from payspan.llm import decontaminate, disclosure, grouping, license_scan, line_dedup, lm_scores, near_dedup
from payspan.llm import packing, quality_model, quality_rules, sharding
from payspan.llm.cuckoo import CAPACITY, CuckooFilter
from payspan.llm.tables import stored


def test_repeated_lines(docs, no_docs, texts):
    rows = line_dedup.dedup_lines(docs).select("page.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == plain.line_dedup(texts)
    assert sum(r["n_dropped"] for r in rows) == 5
    assert line_dedup.dedup_lines(no_docs).count() == 0


def test_line_index_takes_documents_back(spark, docs):
    references = stored(line_dedup.line_references(docs), "test")
    early, late = references.where("doc_id < 23"), references.where("doc_id >= 23")
    before = line_dedup.LineIndex.empty(spark).insert(early)
    after = before.insert(late).delete(late.select("doc_id"))
    for table in ("references", "counts"):
        assert sorted(getattr(after, table).collect()) == sorted(getattr(before, table).collect())
    whole = line_dedup.LineIndex.empty(spark).insert(references)
    assert sorted(before.insert(late).counts.collect()) == sorted(whole.counts.collect())


def test_cuckoo_filter_forgets_what_is_deleted():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, (2, 20_000))
    small = CuckooFilter()
    small.insert(*keys)
    assert small.contains(*keys).all()
    assert small.delete(*keys[:, :10_000]).all()
    assert small.contains(*keys[:, 10_000:]).all()
    assert small.contains(*keys[:, :10_000]).mean() < 0.01


def test_cuckoo_filter_takes_its_whole_capacity():
    keys = np.random.default_rng(2).integers(-(2**62), 2**62, (2, CAPACITY))
    full = CuckooFilter()
    full.insert(*keys)
    assert len(full) == CAPACITY and full.contains(*keys).all()


def test_page_measures(docs, no_docs, texts):
    rows = quality_rules.judge_pages(docs).select("page.doc_id", "measures.*", "base_failed", "kept").collect()
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) for r in rows}
    assert got == {k: plain.page_measures(t) for k, t in texts.items()}
    assert not any(r["kept"] and r["base_failed"] for r in rows)
    assert quality_rules.judge_pages(no_docs).count() == 0


def test_hosts_are_only_rejected_on_much_evidence(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(f"bad{i}", "bad", "short") for i in range(40)] + [("last", "bad", good), ("few", "new", good), ("few2", "new", "short")]
    rows += [(f"g{i}", f"host{i % 9}", good) for i in range(90)]
    kept = {r["id"]: r["kept"] for r in quality_rules.judge_pages(spark.createDataFrame(rows, "id string, source string, text string")).select("page.id", "kept").collect()}
    assert not kept["last"] and kept["few"] and kept["g1"]


def test_license_phrases_and_notices(docs, no_docs, texts):
    rows = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).select("page.doc_id", "*").drop("page").collect()}
    got = {k: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for k, r in rows.items()}
    assert got == {k: plain.license_phrases(t) for k, t in texts.items()}
    assert rows[59]["labels"] == "apache-2.0" and 0.8 <= rows[59]["score"] <= 1  # reworded, so no phrase is found
    assert rows[1]["labels"] == "" and rows[1]["score"] == 0
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_texts_about_other_licences_get_no_wrong_label(spark):
    # Invented sentences.
    asked = ["The vendor released a plan under which the buyer needs a license.",
             "This library is licensed under the GNU Lesser General Public License, version 2.0.",
             "This work is licensed under the GNU General Public License, version 2.",
             "All of this work may be used as the GNU General Public License says, licensed under its version 3."]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"))
    assert {r[0]: r[1] for r in rows.select("page.doc_id", "labels").collect()} == {0: "", 1: "lgpl", 2: "gpl,gpl-2.0", 3: "gpl,gpl-3.0"}


def test_notices_equal_those_of_a_plain_search(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(30)]
    notices = [(f"label{i}", " ".join(rng.sample(words, rng.randint(4, 12))), words[i], rng.choice([None, words[-i - 1]])) for i in range(8)]
    texts = {i: [rng.choice(words) if rng.random() < 0.3 else f"other{rng.randint(0, 99)}" for _ in range(rng.randint(0, 300))] for i in range(80)}
    table = spark.createDataFrame(notices, license_scan.NOTICE_SCHEMA)
    rows = license_scan.scan_licenses(spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "doc_id long, text string"), table)
    got = {r[0]: r[1] for r in rows.select("page.doc_id", "labels").collect()}
    assert got == {k: plain.notices(v, notices) for k, v in texts.items()} and len(set(got.values())) > 5


def test_personal_data(docs, no_docs, texts):
    kinds = disclosure.find_disclosures(docs).select("page.doc_id", "spans").collect()
    got = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"]] for r in kinds}
    assert got == {k: plain.personal_data(t) for k, t in texts.items()}
    assert len(got[56]) > 4
    assert disclosure.find_disclosures(no_docs).count() == 0


def test_personal_data_report_counts_every_kind(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = disclosure.personal_data_report(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256").collect()
    count = lambda text: tuple(sum(k == kind for _, k, _ in plain.personal_data(text)) for kind in range(4))
    assert {r[0]: tuple(r[1:]) for r in rows} == {k: (*count(t), plain.personal_digest(t)) for k, t in texts.items()}
    assert len(set(count(texts[56]))) > 1


def test_words_that_give_a_value_away_are_hidden(spark):
    # Invented address and name.
    told = [(i, f"filler{i} Zorblatt writes from jo@example.org about thing{i}") for i in range(5)]
    rest = [(10 + i, f"somebody writes from home about thing{i}") for i in range(60)]
    clean = disclosure.sanitise(spark.createDataFrame(told + rest, "doc_id long, text string"))
    clean = {r["doc_id"]: r["clean_text"] for r in clean.select("page.doc_id", "clean_text").collect()}
    assert "Zorblatt" not in clean[0] and "[email]" in clean[0] and "writes" in clean[0] and "thing0" in clean[0]
    assert clean[10] == rest[0][1]


def test_names_beside_rare_values_are_hidden(spark):
    # Invented address and name.
    rare = [(0, "yesterday Quibbern wrote from al@example.org about the thing")]
    rest = [(1 + i, f"yesterday somebody wrote from number {i} about the thing") for i in range(999)]
    clean = disclosure.sanitise(spark.createDataFrame(rare + rest, "doc_id long, text string"))
    clean = {r["doc_id"]: r["clean_text"] for r in clean.where("page.doc_id < 2").select("page.doc_id", "clean_text").collect()}
    assert "Quibbern" not in clean[0] and "yesterday" in clean[0] and "wrote" in clean[0]
    assert clean[1] == rest[0][1]


def test_names_in_copies_are_hidden(spark):
    # Invented address and name.
    copies = [(i, "somebody called Zorblatt writes from jo@example.org about the thing") for i in range(30)]
    others = [(30 + i, f"number {i} says Zorblatt writes from jo@example.org at noon") for i in range(3)]
    rest = [(100 + i, f"somebody called who writes from number {i} about the thing at noon") for i in range(967)]
    clean = disclosure.sanitise(spark.createDataFrame(copies + others + rest, "doc_id long, text string"))
    clean = {r["doc_id"]: r["clean_text"] for r in clean.where("page.doc_id < 100").select("page.doc_id", "clean_text").collect()}
    assert "Zorblatt" not in clean[0] + clean[30] and "somebody called" in clean[0]


def test_language_model_scores(docs, no_docs, texts):
    whole = {r["doc_id"]: (r["n_words"], r["score"]) for r in lm_scores.language_model_scores(docs).collect()}
    split = {r["doc_id"]: (r["n_words"], r["score"]) for r in lm_scores.language_model_scores(docs, block_chars=5_000).collect()}
    words = {k: (t or "").lower().split() for k, t in texts.items()}
    single = Counter(w for x in words.values() for w in x)
    pairs = Counter(p for x in words.values() for p in zip(x, x[1:]))
    total = sum(single.values())
    for k, own in words.items():
        mine, my_pairs, logs = Counter(own), Counter(zip(own, own[1:])), []
        for i, w in enumerate(own):
            share = max(single[w] - mine[w], 0.5) / total
            seen = pairs[own[i - 1], w] - my_pairs[own[i - 1], w] if i else 0
            before = single[own[i - 1]] - mine[own[i - 1]]
            logs.append(np.log(seen / max(before, 1) if seen else share if i == 0 else 0.4 * share))
        expected = float(np.mean(logs)) if logs else None
        assert whole[k] == (len(own), pytest.approx(expected)) and split[k] == (len(own), pytest.approx(expected))
    assert lm_scores.language_model_scores(no_docs).count() == 0


def test_quality_network_learns_a_byte_pattern(spark):
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 5))
    texts = [" ".join(word() + ("$$$" if i % 3 == 0 else "") for _ in range(80)) for i in range(240)]
    docs = spark.createDataFrame([*enumerate(texts), (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)], "doc_id long, quality int")
    net = quality_model.learn_quality(docs, labels)
    rows = quality_model.score_quality(docs, net).withColumn("held_out", quality_model.held_out(F.col("doc_id"))).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 500]
    assert len(held) > 20 and np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in held]) > 0.95
    assert len(rows) == 242 and all(0 <= r["score"] <= 1 for r in rows)


def test_packed_pieces(docs, no_docs, texts):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    rows = packing.pack(stored(packing.token_pieces(docs, path), "test")).collect()
    tokenizer, got, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        got[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(r["ids"]) == r["length"]
    assert {k: sorted(v) for k, v in got.items()} == {k: plain.pieces(t, tokenizer) for k, t in texts.items()}
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [0, *ends[:-1]] == [a for a, _ in sorted(places)] and ends[-1] <= packing.SEQUENCE
    assert packing.pack(stored(packing.token_pieces(no_docs, path), "test")).count() == 0


def test_best_fit_plan_equals_placing_pieces_one_by_one():
    rng = np.random.default_rng(4)
    for capacity in (10, 64):
        lengths = Counter(rng.integers(1, capacity + 1, 300).tolist())
        room: list[int] = []
        for length in sorted(lengths.elements(), reverse=True):
            open_rooms = [r for r in room if r >= length]
            if open_rooms:
                room[room.index(min(open_rooms))] -= length
            else:
                room.append(capacity - length)
        plan = packing.best_fit_plan(dict(lengths), capacity)
        used = Counter()
        for length, own in plan.groupby("length"):
            ends = [*own["first"][1:], lengths[length]]
            for step, end in zip(own.itertuples(), ends, strict=True):
                for i in range(end - step.first):
                    used[step.sequence + i // step.each] += length
        assert sorted(capacity - u for u in used.values()) == sorted(room)


def test_shards_hold_the_mixture(spark, docs, no_docs):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"))
    placed = sharding.assign_shards(rows, shards=7).select("page.*", "shard", "slot").toPandas()
    sizes = placed.groupby("shard").size()
    assert len(placed) == 1000 and sizes.max() - sizes.min() <= 1
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard").slot)
    mixture = placed.groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert mixture.sub(mixture.sum(axis=1) / 7, axis=0).abs().to_numpy().max() < 2  # rows off a source's exact share
    assert sharding.assign_shards(docs).count() == docs.count() and sharding.assign_shards(no_docs).count() == 0


def test_sources_of_one_row_spread_over_all_shards(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 700, "big").otherwise(F.concat(F.lit("host"), "id")).alias("source"))
    placed = sharding.assign_shards(rows, shards=5).select("page.source", "shard").toPandas()
    single = placed[placed.source != "big"].groupby("shard").size()
    assert len(single) == 5 and single.min() > 30 and single.max() < 90


def test_near_duplicates(docs, no_docs, texts):
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs).collect()}
    expected = {k: k for k in texts}
    for a in texts:
        for b in texts:
            blank = not (texts[a] or "").split() and not (texts[b] or "").split()
            if a < b and (blank or plain.phrase_similarity(texts[a] or "", texts[b] or "") >= 0.8):
                low, high = sorted((expected[a], expected[b]))
                expected = {k: low if v == high else v for k, v in expected.items()}
    assert got == expected and got[34] == 30 and got[41] == 0
    assert near_dedup.near_duplicate_classes(no_docs).count() == 0


def test_pages_of_one_template_are_not_compared_with_each_other(spark, monkeypatch):
    # Invented pages: 300 that share three quarters of their phrases, and one near copy.
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=7))
    frame, compared = [word() for _ in range(240)], []
    pages = [(i, " ".join(frame + [word() for _ in range(40)])) for i in range(300)]
    pages.append((300, pages[7][1] + " more"))
    linked = grouping.linked_pairs
    monkeypatch.setattr(grouping, "linked_pairs", lambda pairs, *more: compared.append(pairs.count()) or linked(pairs, *more))
    classes = near_dedup.near_duplicate_classes(spark.createDataFrame(pages, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in classes} == {i: 7 if i == 300 else i for i in range(301)}
    assert sum(compared) < 10 * len(pages)


def test_copies_follow_the_first_document_with_their_text(spark, monkeypatch):
    # Invented texts; two of them share the id 7.
    repeated, other = "one text that many pages repeat word for word", "another text under an id that is taken"
    rows, linked = [(i, repeated) for i in range(200)] + [(7, other), (300, other)], []
    connected = grouping.connected_components
    monkeypatch.setattr(grouping, "connected_components", lambda links: linked.append(links.count()) or connected(links))
    classes = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["class_id"]) for r in classes) == [(i, 0) for i in [*range(200), 300]]
    assert max(linked) == 1


@pytest.mark.parametrize("kind", ["uint32", "uint64"])
def test_marks_tell_unlike_sets_apart_but_never_similar_ones(kind):
    rng = np.random.default_rng(5)
    for shared, own in [(300, 0), (300, 30), (200, 150), (0, 200), (5000, 400), (0, 0)]:
        both, left, right = (rng.integers(0, 2**32, n).astype(kind) for n in (shared, own, own))
        a, b = np.unique(np.concatenate([both, left])), np.unique(np.concatenate([both, right]))
        differ = sum(int(x).bit_count() for x in (grouping.marks(a) ^ grouping.marks(b)).view(np.uint64))
        assert differ <= len(np.setxor1d(a, b))
        if (shared, own) == (200, 150):
            assert differ > (len(a) + len(b)) * 20 // 180  # more than sets with a similarity of 80 % have


def test_leaked_questions_with_other_values(spark, docs, no_docs):
    question = "Yesterday the trader Anna sold 12 kg of rice and 12 kg of beans to her old neighbour near the river"
    again = question.replace("12", "35").replace("Anna", "Peter").replace("kg", "pounds")
    benchmark = spark.createDataFrame([(1, question), (2, "too short"), (3, None)], "item_id long, text string")
    asked = spark.createDataFrame(
        [(100, f"before. {question} after"), (101, again), (102, again.replace("35", "9", 1)), (103, "the trader sold rice"), (None, question)],
        "doc_id long, text string",
    ).unionByName(docs.select("doc_id", "text"))
    found = {(r["doc_id"], r["item_id"]): r["share"] for r in decontaminate.benchmark_leaks(asked, benchmark).collect()}
    assert found[100, 1] == found[101, 1] == 1.0
    assert found.get((102, 1), 0) < 1  # 9 and 35 where the question repeats a number
    assert {k for k, _ in found} <= {100, 101, 102}
    assert decontaminate.benchmark_leaks(no_docs, benchmark).count() == 0


def test_questions_whose_sentences_begin_with_another_name(spark):
    # Invented questions.
    question = "Anna has 12 apples. Anna buys 7 more. Anna gives 5 to Ben. How many are left?"
    asked = [(1, question.replace("Anna", "Lisa")), (2, question.lower()), (3, question.replace("Anna", "Lisa", 1))]
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = decontaminate.benchmark_leaks(spark.createDataFrame(asked, "doc_id long, text string"), benchmark).collect()
    share = {r["doc_id"]: r["share"] for r in found}
    assert share[1] == 1.0 and 2 in share and share[3] < 1


def test_copied_passages_of_long_questions(spark):
    words = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    asked = [(1, " ".join(["before", *words[20:42], "after"])), (2, " ".join(["before", *words[20:32], "after"]))]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = decontaminate.benchmark_leaks(spark.createDataFrame(asked, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1)}


def _leaks(spark, asked, items):
    rows = decontaminate.benchmark_leaks(
        spark.createDataFrame(asked, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    return {(r["doc_id"], r["item_id"]): r["share"] for r in rows.collect()}


def test_questions_of_few_words_or_mostly_numbers(spark):
    # Invented questions.
    items = [(1, "What is the capital of France?"), (2, "Add 3, 5, 7, 9, 11 and 13."), (3, "?"), (4, "How old is the king of Peru?"), (5, "Paris")]
    asked = [(1, f"He asked: {items[0][1]} Nobody knew."), (2, f"Homework. {items[1][1]}"), (3, "Now add 4, 6, 8, 10, 12 and 14?"),
             (4, "Now add 4, 4, 8, 10, 12 and 14?"), (5, "We flew to Paris in May."), (6, "What is the capital of Spain?")]
    assert _leaks(spark, asked, items) == {(1, 1): 1.0, (6, 1): 1.0, (2, 2): 1.0, (3, 2): 1.0}


def test_shared_instructions_are_no_leak(spark):
    # Invented questions that begin alike.
    start = "Read the following passage with care and then choose the one answer that fits the meaning of the text best."
    own = ["Why did the old miller leave his wheel before the storm came up the valley?",
           "Which of the sailors kept the letter that the captain had thrown into the sea?",
           "What made the gardener dig up every rose that his mother had planted there?"]
    items = [(i, f"{start} {q}") for i, q in enumerate(own)] + [(9, f"{start} {own[0]}")]
    asked = [(1, f"The form says: {start} Then it ends."), (2, items[0][1]), (3, f"Somebody asked: {own[1]}")]
    assert set(_leaks(spark, asked, items)) == {(2, 0), (2, 9), (3, 1)}


def test_leaks_equal_those_of_a_plain_search(spark):
    rng = random.Random(5)
    words = [f"{a}o{b}" for a in "bcdfg" for b in "lmnpr"]  # none is a unit
    text = lambda n: [rng.choice(words) if rng.random() < 0.8 else str(rng.randint(1, 9)) for _ in range(n)]
    items = {i: text(rng.randint(9, 30)) for i in range(12)}
    docs = {}
    for i in range(60):
        item = items[i % 12]
        cut = item[: rng.randint(1, len(item))]
        docs[i] = text(5) + [str(int(w) + 1) if w.isdigit() and i % 2 else w for w in cut] + text(5)
    expected = plain.leaks(docs, items)
    found = _leaks(spark, [(k, " ".join(v)) for k, v in docs.items()], [(k, " ".join(v)) for k, v in items.items()])
    assert set(found) == set(expected) and 10 < len(found) < 60
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path, texts):
    import corpus_pipeline

    rows = [(k, t, "en", f"host{k % 3}", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()
    kept = {r["doc_id"] for r in packed}
    assert {1, 2, 3, 30, 55} <= kept and not kept & {5, 31, 40, 41, 50, 51, 60}


def test_bad_pages_of_small_hosts_do_not_condemn_them(spark):
    """Every host has one page and most pages are bad: a host's only page says nothing about the host."""
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"host{i}", good if i % 4 == 0 else good + " #" * 60) for i in range(80)]
    rows += [(100 + i, "mixed", good + " #" * 60 if i < 4 else good) for i in range(5)]
    rows += [(200 + i, "bad", good + " #" * 60) for i in range(300)]
    judged = quality_rules.judge_pages(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {r[0] for r in judged.where("NOT kept").select("page.source").distinct().collect()} == {"bad"}


def test_a_larger_corpus_does_not_change_what_gives_a_value_away(spark):
    """The address is made up for the test; the other documents have nothing to do with it."""
    rules = disclosure.DisclosureRules(rarest=40)
    told = [(0, "Write to Quentin at quentin@example.org today"), (1, "Quentin was here"), (2, "today is fine")]

    def clean(n):
        docs = spark.createDataFrame(told + [(10 + i, f"nothing to see today {i}") for i in range(n)], "doc_id long, text string")
        return disclosure.sanitise(docs, rules=rules).where("page.doc_id = 0").first()["clean_text"]

    assert clean(60) == clean(1500)
    assert "today" in clean(60)
