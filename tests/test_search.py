"""Search jobs against reference SQL, plus small hand-made cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecatlas.functions import vectors as V
from vecatlas.operators import blocks
from vecatlas.operators import search as S
from vecatlas.plans import search_jobs as J
from vecatlas.session import work_path

from .helpers import assert_same, duck

CASES = [
    (J.knn_l2_job, J.KNN_L2_SQL),
    (J.knn_inner_product_job, J.KNN_INNER_PRODUCT_SQL),
    (J.knn_cosine_job, J.KNN_COSINE_SQL),
    (J.knn_l1_job, J.KNN_L1_SQL),
    (J.knn_hamming_job, J.KNN_HAMMING_SQL),
    (J.knn_jaccard_job, J.KNN_JACCARD_SQL),
    (J.knn_join_job, J.KNN_JOIN_SQL),
    (J.hybrid_search_job, J.HYBRID_SEARCH_SQL),
    (J.partition_vectors_job, J.PARTITION_VECTORS_SQL),
    (J.ann_search_job, J.ANN_SEARCH_SQL),
    (J.hybrid_ann_search_job, J.HYBRID_ANN_SEARCH_SQL),
    (J.check_search_precision_job, J.CHECK_SEARCH_PRECISION_SQL),
    (J.keyword_vector_search_job, J.KEYWORD_VECTOR_SEARCH_SQL),
    (J.precision_by_collection_job, J.PRECISION_BY_COLLECTION_SQL),
]

BLOCK_JOBS = [J.knn_join_job, J.hybrid_search_job, J.ann_search_job, J.hybrid_ann_search_job]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_six_distances_on_small_vectors(spark):
    df = spark.createDataFrame([([1.0, 2.0, 2.0], [2.0, 0.0, 0.0])], "a array<float>, b array<float>")
    row = df.select(*[V.distance(m, "a", "b").alias(m) for m in V.METRICS]).first()
    assert row["l2"] == pytest.approx(3.0)
    assert row["inner_product"] == pytest.approx(-2.0)
    assert row["cosine"] == pytest.approx(0.666667, abs=1e-6)
    assert row["l1"] == pytest.approx(5.0)
    bits = spark.createDataFrame([([1.0, 1.0, 0.0, 0.0], [1.0, 0.0, 1.0, 0.0])], "a array<float>, b array<float>")
    row = bits.select(V.hamming_distance("a", "b").alias("h"), V.jaccard_distance("a", "b").alias("j")).first()
    assert row["h"] == 2.0
    assert row["j"] == pytest.approx(0.666667, abs=1e-6)


def test_unequal_lengths_and_zero_vectors(spark):
    df = spark.createDataFrame([([1.0, 2.0], [1.0, 2.0, 3.0]), ([0.0, 0.0], [1.0, 1.0]), (None, [1.0, 1.0])],
                               "a array<float>, b array<float>")
    rows = df.select(V.l2_distance("a", "b").alias("l2"), V.cosine_distance("a", "b").alias("c"),
                     V.jaccard_distance("a", "b").alias("j")).collect()
    assert rows[0]["l2"] is None
    assert rows[1]["c"] is None and rows[1]["j"] == 1.0
    assert rows[2]["l2"] is None


def test_ann_with_all_cells_equals_exact(spark, sf001):
    from vecatlas.sources.tables import read_table
    items = read_table(spark, sf001, "vec_items")
    probes = read_table(spark, sf001, "probe_vectors")
    cents = read_table(spark, sf001, "ivf_centroids")
    cells = S.assign_cells(items, cents, keep_vector=True)
    ann = S.ann_search(cells, probes, cents, k=10, probes=64)
    exact = S.knn_join(items, probes, k=10)
    cols = ["query_id", "item_id", "rank"]
    assert sorted(ann.select(cols).collect()) == sorted(exact.select(cols).collect())


def test_trained_cells_do_not_lose_quality(spark, sf001):
    from vecatlas.sources.tables import read_table
    items = read_table(spark, sf001, "vec_items")
    init = read_table(spark, sf001, "ivf_centroids")
    trained = J.train_ivf_cells_job(spark, sf001)
    assert trained.count() == 64
    before = S.mean_squared_distance(items, init)
    after = S.mean_squared_distance(items, trained)
    assert after <= before + 1e-9
    assert trained.where(F.exists("centroid", lambda x: F.isnan(x))).count() == 0


def _with_unsound_rows(spark, n=1000):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=64).tolist(), "t") for i in range(n)]
    bad = [(n, [float("nan")] + [0.0] * 63, "t"), (n + 1, [float("inf")] * 64, "t")]
    schema = "item_id bigint, embedding array<float>, collection string"
    return spark.createDataFrame(rows, schema).coalesce(1), spark.createDataFrame(rows + bad, schema).coalesce(1)


def test_nan_and_infinite_vectors_change_no_other_result(spark):
    clean, mixed = _with_unsound_rows(spark)
    queries = clean.limit(5).select(F.col("item_id").alias("query_id"), "embedding", "collection")
    for search in (S.knn_join, S.hybrid_search):
        want = sorted(search(clean, queries).collect())
        assert len(want) == 50 and sorted(search(mixed, queries).collect()) == want
    centroids = clean.where("item_id < 8").select(F.col("item_id").cast("int").alias("cell_id"),
                                                  F.col("embedding").alias("centroid"))
    cells = {r.item_id: r.cell_id for r in S.assign_cells(mixed, centroids).collect()}
    assert len(cells) == 1002
    assert [i for i, c in cells.items() if c is None] == [1000, 1001]


def test_a_search_reads_only_the_cells_it_probes(spark):
    clean, mixed = _with_unsound_rows(spark)
    centroids = clean.where("item_id < 8").select(F.col("item_id").cast("int").alias("cell_id"),
                                                  F.col("embedding").alias("centroid"))
    stored = S.store_by_cell(S.assign_cells(mixed, centroids, keep_vector=True), work_path(spark, "cells-test"))
    query = clean.where("item_id = 3").select(F.col("item_id").alias("query_id"), "embedding")
    found = S.ann_search(stored, query, centroids, k=5, probes=1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "cell_id" in filters and "= 3" in filters
    assert found.first().item_id == 3


def test_small_blocks_change_no_result(spark, sf0001, monkeypatch):
    """Blocks of a few rows split every collection and cell, and the queries."""
    want = [sorted(map(tuple, job(spark, sf0001).collect())) for job in BLOCK_JOBS]
    monkeypatch.setattr(blocks, "BLOCK_ITEMS", 40)
    monkeypatch.setattr(blocks, "BLOCK_QUERIES", 3)
    monkeypatch.setattr(blocks, "MAX_DISTANCES", 100)
    assert [sorted(map(tuple, job(spark, sf0001).collect())) for job in BLOCK_JOBS] == want


def _varied(items, query, k=10):
    """Pick by pick over all items, with plain loops."""
    near = sorted((math.dist(v, query), i) for i, v in items.items())[:100]
    picked = []
    while near and len(picked) < k:
        gaps = {i: min((math.dist(items[i], items[j]) for j, *_ in picked), default=0.0) for _, i in near}
        best = max(gaps[i] - 2 * d for d, i in near)
        i, d = min((i, d) for d, i in near if gaps[i] - 2 * d >= best - 1e-9)
        picked.append((i, d, gaps[i] if picked else None))
        near.remove((d, i))
    return picked


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_varied_results_match_plain_picking(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duck(folder)

    def vectors(key, table):
        return {i: v for i, v in con.execute(f"select {key}, embedding from {table} where len(embedding) = 64").fetchall()
                if all(x is not None and math.isfinite(x) for x in v)}

    items, queries = vectors("item_id", "vec_items"), vectors("query_id", "probe_vectors")
    found = {q: [] for q in queries}
    for r in J.diverse_search_job(spark, folder).orderBy("query_id", "rank").collect():
        assert r.rank == len(found[r.query_id]) + 1
        found[r.query_id].append((r.item_id, pytest.approx(r.dist), None if r.gap is None else pytest.approx(r.gap)))
    assert queries
    for q in sorted(queries)[:40]:
        assert _varied(items, queries[q]) == found[q]
