"""Hard negatives, the n-gram join and the manifest against plain versions, with odd rows and empty tables."""

from __future__ import annotations

import math

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from payspan.llm import hard_negatives, manifest, ngram_join, tables
from payspan.llm.tables import stored


def test_subset_sums_give_exact_products():
    rng = np.random.default_rng(1)
    rows, anchors = rng.integers(-900, 900, (50, 21)), rng.integers(-900, 900, (7, 21))
    found = hard_negatives.scores(hard_negatives.bit_planes(rows, 11), hard_negatives.subset_sums(anchors))
    assert (found == rows @ anchors.T).all()


@pytest.mark.parametrize("block", [16_384, 40])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", max(2, block // 10))
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-4, 5, 10) / 16 + (i % 3 == 0)], int(i % 4), "x") for i in range(150)]
    rows += [(200, None, 1, "x"), (201, [1.0, None], 1, "x"), (202, [math.nan] * 10, 1, "x"), (203, [1.0] * 10, None, "x"), (210, [1.0, 1.0], 2, "x"), (None, [1.0] * 10, 1, "x")]
    rows += [rows[3], (20, rows[20][1], 0, "x"), (220, [1.0] * 10, 9, "alone")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, rank string")
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    expected = plain.hard_negatives({r[0]: (r[1], r[2]) for r in rows if r[0] is not None and r[0] not in (200, 201, 202, 203)})
    assert sorted(map(tuple, got)) == expected and len(got) > 50
    assert hard_negatives.hard_negatives(vectors.where("vec_id < 0"), F.col("vec_id") % 10 == 0).count() == 0


def test_documents_linked_by_their_shingles(docs, no_docs, texts):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs).collect()}
    assert got == plain.shingle_components(texts)
    assert got[34][1] == 30 and got[41][1] == 0 and got[51] == (0, 51)
    assert ngram_join.similar_documents(no_docs).count() == 0


def test_linked_sets_always_share_an_index_key():
    rng = np.random.default_rng(4)
    for _ in range(300):
        n = int(rng.integers(10, 200))
        frequency = dict(enumerate(rng.choice([1, 3, 50, 900], 3 * n).tolist()))
        own = rng.choice(2 * n, n, replace=False)
        budget = n // 10
        gone = int(rng.integers(0, budget + 1))
        new = min(budget - gone, int(rng.integers(0, budget + 1)))
        other = np.concatenate([own[gone:], 2 * n + np.arange(new)])
        if 100 * (n - gone) < 90 * (n + new):
            continue
        frequency |= {int(x): max(2, frequency[int(x)]) for x in own[gone:]}
        keys = [ngram_join.index_keys(np.sort(s).astype(np.uint64), np.array([frequency[int(x)] for x in np.sort(s)])) for s in (own, other)]
        assert np.intersect1d(*keys).size


def test_manifest_proves_every_document(spark, docs, no_docs, texts):
    rows = docs.select("doc_id", "source", "text", "row", manifest.row_hash("doc_id", "text").alias("leaf"))
    proven = stored(manifest.manifest(rows), "test").select(
        "row.doc_id", "row.leaf", "subroot", "root", manifest.path_hash("path"), manifest.folded("row.leaf", "path").alias("folded")
    ).collect()
    leaves = {}
    for k, t in texts.items():
        encoded = "-" if t is None else f"{len(t.encode())}:{t}"
        leaves[k] = (None if k % 7 == 0 else f"host{k % 3}", plain.sha(f"{len(str(k))}:{k}{encoded}"))
    assert {r[0]: tuple(r)[1:5] for r in proven} == plain.manifest(leaves)
    assert all(r["folded"] == r["root"] for r in proven)
    none = no_docs.select("doc_id", "source", manifest.row_hash("doc_id", "text").alias("leaf"))
    assert manifest.manifest(none).count() == 0
    assert manifest.manifest(rows.where("doc_id = 1")).select((F.col("subroot") == F.col("root")) & (F.size("path") == 0)).first()[0]


def test_listed_rows_equal_those_of_a_semi_join(spark, monkeypatch):
    monkeypatch.setattr(tables, "PLACES", 1 << 17)  # so few places that ids share them
    rows = spark.range(20_000).selectExpr("IF(id % 9 = 0, NULL, id % 15000) AS doc_id", "id AS part", "'x' AS bits")
    ids = spark.range(0, 20_000, 7).union(spark.range(70)).selectExpr("IF(id = 3, NULL, id) AS node")
    found = tables.listed_rows(rows, ids, "doc_id")
    expected = rows.join(ids.toDF("doc_id"), "doc_id", "left_semi").select(*rows.columns)
    assert found.columns == rows.columns and found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty() and tables.listed_rows(rows, ids.limit(0), "doc_id").isEmpty()
