"""Stored tiles, overlays, legends, styles and the SQL surface."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vecatlas.functions.hashing import hash_shard, key_hash
from vecatlas.operators import explore as X
from vecatlas.plans import explore_jobs as E
from vecatlas.plans import sql as Q

from .helpers import assert_same, duck

CASES = [
    (E.mark_selected_job, E.MARK_SELECTED_SQL),
    (E.category_legend_job, E.CATEGORY_LEGEND_SQL),
    (E.point_details_job, E.POINT_DETAILS_SQL),
    (Q.run_sql_job, Q.RUN_SQL_SQL),
    (Q.sql_vector_search_job, Q.SQL_VECTOR_SEARCH_SQL),
    (Q.key_hashes_job, Q.KEY_HASHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_key_hash_examples(spark):
    df = spark.createDataFrame([("0",), ("1",), ("2",), ("abc",)], "k string")
    rows = df.select(key_hash("k").alias("h")).select("h", hash_shard(F.col("h"), 3).alias("s")).collect()
    assert [r["h"] for r in rows] == [3486326916, 3301589560, 3357438605, 2416005272]
    assert [r["s"] for r in rows] == [1, 0, 2, 2]


def test_overlay_matches_real_keys_not_hashes(spark):
    pts = spark.createDataFrame([(25302, 1.0, 1.0, 0, 0, 0), (82945, 2.0, 2.0, 0, 0, 0)],
                                "ix bigint, x float, y float, z int, tx int, ty int")
    same = pts.select(key_hash("ix").alias("h")).distinct().count()
    assert same == 1
    result = spark.createDataFrame([(82945,), (82945,), (None,)], "item_id bigint")
    assert [r["ix"] for r in X.query_overlay(pts, result).collect()] == [82945]
    assert X.query_overlay(pts, result, max_keys=0).count() == 0
    marks = {r["ix"]: r["selected"] for r in X.mark_selected(pts, result).collect()}
    assert marks == {25302: False, 82945: True}


def test_viewport_example_with_all_tiles(spark):
    rows = [(z, tx, ty) for z in range(0, 4) for tx in range(2 ** z) for ty in range(2 ** z)]
    index = spark.createDataFrame(rows, "z int, tx int, ty int")
    got = sorted(r["tile_id"] for r in X.viewport_tiles(index, (10, 10, 50, 60), 5).collect())
    assert got == ["0/0_0", "1/0_0", "1/0_1"]


def test_category_slots():
    assert X.selected_size(10, 60_000) == 8.5 and X.selected_size(10, 20_000) == 6.0
    assert X.selected_size(5000, 60_000) == 2.0 and X.selected_size(10, 100) == 2.0


def test_overlay_and_style_agree(spark, sf001):
    overlay = {r["ix"] for r in E.query_overlay_job(spark, sf001).collect()}
    marks = E.mark_selected_job(spark, sf001).collect()
    assert overlay == {r["ix"] for r in marks if r["selected"]}
    styled = E.style_points_job(spark, sf001).collect()
    assert len(styled) == len(marks)
    for r in styled:
        if r["selected"]:
            assert r["size"] == 2.0 and r["colour_kind"] in ("decile", "primary")
        else:
            assert r["size"] == 0.5 and r["colour_kind"] == "faded" and r["slot"] is None


def test_manifest_round_trip(spark, sf001):
    man = E.read_manifest_job(spark, sf001).collect()
    assert sum(r["node_count"] for r in man) == E.the_map(spark, sf001).count()
    assert {tuple(r["continuous_columns"]) for r in man} == {
        ("user_created_at", "user_price", "user_rating", "user_score")}


def test_show_query_on_map(spark, sf001):
    rows = E.show_query_on_map_job(spark, sf001).collect()
    sel = [r for r in rows if r["selected"]]
    assert sel and all(r["colour_kind"] == "category" and r["slot"] is not None for r in sel)
    assert all(r["colour_kind"] == "faded" for r in rows if not r["selected"])
