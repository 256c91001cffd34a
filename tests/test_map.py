"""Layout, pyramid and legend jobs: reference SQL and the pyramid's laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecatlas.operators import layout as L
from vecatlas.operators import plane
from vecatlas.operators import pyramid as Y
from vecatlas.operators import strips
from vecatlas.plans import map_jobs as M

from .helpers import assert_same, duck

CASES = [
    (M.clip_bounds_job, M.CLIP_BOUNDS_SQL),
    (M.clip_normalize_job, M.CLIP_NORMALIZE_SQL),
    (M.assign_cell_job, M.ASSIGN_CELL_SQL),
    (M.local_density_job, M.LOCAL_DENSITY_SQL),
    (M.snap_to_points_job, M.SNAP_TO_POINTS_SQL),
    (M.tile_attributes_job, M.TILE_ATTRIBUTES_SQL),
    (M.attach_attributes_job, M.ATTACH_ATTRIBUTES_SQL),
    (M.decile_bucket_job, M.DECILE_BUCKET_SQL),
    (M.decile_legend_job, M.DECILE_LEGEND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql, places=5)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql, places=5)


def _xs(spark, values):
    return spark.createDataFrame([(i, float(v), float(v)) for i, v in enumerate(values)],
                                 "ix bigint, x double, y double")


def test_clip_bounds_and_scaling(spark):
    xy = _xs(spark, range(101))
    b = L.clip_bounds(xy)
    assert b["x_lo"] == pytest.approx(1.0) and b["x_hi"] == pytest.approx(99.0)
    row = L.clip_normalize(xy, b).where("ix = 50").first()
    assert row["x"] == pytest.approx(50.0)
    jit = {r["ix"]: r["x"] for r in L.edge_jitter(xy, b).collect()}
    for i in (0, 1):
        assert 0.0 <= jit[i] <= 0.9
    for i in (99, 100):
        assert 99.1 <= jit[i] <= 100.0


def test_zero_range_axis_goes_to_high_edge(spark):
    xy = spark.createDataFrame([(i, 5.0, float(i)) for i in range(20)], "ix bigint, x double, y double")
    b = L.clip_bounds(xy)
    xs = [r["x"] for r in L.edge_jitter(xy, b).collect()]
    assert all(99.1 <= x <= 100.0 for x in xs)
    assert all(r["x"] is None for r in L.clip_normalize(xy, b).collect())


def test_assign_cell_on_dividing_lines(spark):
    xy = spark.createDataFrame([(i, v, v) for i, v in enumerate([0.0, 25.0, 50.0, 50.001, 100.0])],
                               "ix bigint, x double, y double")
    z1 = [r["tx"] for r in L.assign_cell(xy, 1).orderBy("ix").collect()]
    z2 = [r["tx"] for r in L.assign_cell(xy, 2).orderBy("ix").collect()]
    assert z1 == [0, 0, 0, 1, 1]
    assert z2 == [0, 0, 1, 2, 3]


def test_density_on_a_line(spark):
    pts = Y.with_root(spark.createDataFrame([(i, float(i), 0.0) for i in range(10)],
                                            "ix bigint, x float, y float"))
    row = Y.local_density(pts).where("ix = 0").first()
    assert row["r"] == pytest.approx(7.0)
    assert row["density"] == pytest.approx(0.006496, abs=1e-6)


def _check_pyramid(tiles, n, cap):
    rows = tiles.collect()
    assert len(rows) == n and len({r["ix"] for r in rows}) == n
    counts = {}
    for r in rows:
        counts[(r["z"], r["tx"], r["ty"])] = counts.get((r["z"], r["tx"], r["ty"]), 0) + 1
        s = 2 ** r["z"] / 100.0
        assert r["tx"] == max(0, -(-r["x"] * s // 1) - 1) or r["x"] is None
    for (z, tx, ty), c in counts.items():
        has_child = any((z + 1, cx, cy) in counts for cx in (2 * tx, 2 * tx + 1)
                        for cy in (2 * ty, 2 * ty + 1))
        if has_child:
            assert c == cap
        else:
            assert c <= cap
    return counts


def test_coincident_points_form_a_chain(spark):
    pts = spark.createDataFrame([(i, 50.0, 50.0) for i in range(100)], "ix bigint, x float, y float")
    counts = _check_pyramid(Y.build_pyramid(pts, cap=40), 100, 40)
    assert counts == {(0, 0, 0): 40, (1, 0, 0): 40, (2, 1, 1): 20}


def test_pyramid_small_cases(spark):
    pts = spark.createDataFrame([(i, float(i % 7) * 10, float(i % 5) * 20) for i in range(41)],
                                "ix bigint, x float, y float")
    counts = _check_pyramid(Y.build_pyramid(pts, cap=40), 41, 40)
    assert counts[(0, 0, 0)] == 40 and sum(counts.values()) == 41
    one = _check_pyramid(Y.build_pyramid(pts.limit(40), cap=40), 40, 40)
    assert one == {(0, 0, 0): 40}


@pytest.mark.parametrize("subtree", [0, 1000, 200_000])
def test_pyramid_on_a_skewed_plane(spark, subtree):
    rows = []
    for i in range(3000):
        if i % 10:
            rows.append((i, 10.0 + (i * 7919 % 1000) / 1000.0, 10.0 + (i * 104729 % 1000) / 1000.0))
        else:
            rows.append((i, (i * 31 % 100) * 1.0, (i * 17 % 100) * 1.0))
    rows += [(10_000 + i, 42.0, 42.0) for i in range(30)]  # exact duplicates
    pts = spark.createDataFrame(rows, "ix bigint, x float, y float")
    tiles = Y.build_pyramid(pts, cap=200, subtree_points=subtree)
    counts = _check_pyramid(tiles, len(rows), 200)
    index = Y.tile_index(tiles).collect()
    assert sum(r["node_count"] for r in index) == len(rows)
    ids = {r["tile_id"] for r in index}
    for r in index:
        assert all(c in ids for c in r["children"])
        if r["children"]:
            assert r["node_count"] == 200
    assert len(counts) == len(index)


@pytest.mark.parametrize("subtree", [10, 200_000])
def test_too_many_coincident_points_are_an_error(spark, subtree):
    pts = spark.createDataFrame([(i, 50.0, 50.0) for i in range(100)], "ix bigint, x float, y float")
    with pytest.raises(ValueError, match="coincident"):
        Y.build_pyramid(pts, cap=20, max_depth=3, subtree_points=subtree).count()


def test_sampling_asks_for_the_density_of_few_points_and_draws_the_same(spark, monkeypatch):
    rng = np.random.default_rng(5)
    xy = np.r_[rng.random((3000, 2)) * 100, 30 + rng.random((3000, 2)) / 100, np.full((50, 2), 70.0)]
    points = Y.with_root(spark.createDataFrame([(i, *p) for i, p in enumerate(xy.tolist())],
                                               "ix bigint, x double, y double")).checkpoint()
    asked, search = [], Y.nearest_positions
    monkeypatch.setattr(Y, "nearest_positions", lambda probes, *rest: asked.append(probes.count()) or search(probes, *rest))
    kept = [r.ix for r in Y.tile_sample(points, 200).collect()]
    assert len(kept) == 200 == len(set(kept))
    assert len(asked) == 1 and asked[0] < 600
    drawn = {r.ix for r in Y.density_sample(points, Y.local_density(points), Y.split_sizes(200)[1]).collect()}
    assert len(drawn) == 30 and drawn <= set(kept)
    some = rng.permutation(len(xy))[:500]
    assert (plane.kth_distance(*xy.T, 8, some) == plane.kth_distance(*xy.T, 8)[some]).all()


@pytest.mark.parametrize("strip_rows", [7, 60, 50_000])
def test_nearest_points_in_strips_match_all_pairs(spark, monkeypatch, strip_rows):
    """Two tiles, one with a dense spot and a pile on an axis; some probes lie outside of all points."""
    monkeypatch.setattr(strips, "STRIP_ROWS", strip_rows)
    rng = np.random.default_rng(3)
    pts = [(i, int(i % 3 == 0), float(x), float(y)) for i, (x, y) in enumerate(np.r_[
        rng.random((150, 2)) * 100, 30 + rng.random((100, 2)) / 100, np.c_[np.zeros(60), rng.integers(0, 40, 60)]].round(3))]
    probes = [(i, i % 2, *(rng.random(2) * 120 - 10).tolist()) for i in range(60)] + [(99, 5, 1.0, 1.0)]
    frame = spark.createDataFrame(pts, "ix bigint, tile int, x double, y double").repartition(3)
    got = {r.pid: (r.ix, round(r.dist, 9)) for r in strips.nearest_point(
        spark.createDataFrame(probes, "pid bigint, tile int, px double, py double"), frame, ["tile"]).collect()}
    want = {str(p): min((round(math.dist((px, py), (x, y)), 9), i) for i, t, x, y in pts if t == tile)[::-1]
            for p, tile, px, py in probes[:-1]}
    assert got == want
    far = {r.ix: r.r for r in strips.kth_distance(frame, 5, ["tile"]).collect()}
    for i, t, x, y in pts:
        assert far[i] == pytest.approx(sorted(math.dist((x, y), p[2:]) for p in pts if p[1] == t)[4])


def test_pyramid_job_laws(spark, sf001):
    tiles = M.pyramid(spark, sf001)
    _check_pyramid(tiles, tiles.count(), M.SAMPLE_CAP)


def test_tile_sample_sizes(spark, sf001):
    kept = M.tile_sample_job(spark, sf001).collect()
    assert len(kept) == M.SAMPLE_CAP == len({r["ix"] for r in kept})
    rest = M.remaining_points_job(spark, sf001)
    n = M.root_points(spark, sf001).count()
    assert rest.count() == n - M.SAMPLE_CAP
    assert rest.join(spark.createDataFrame([(r["ix"],) for r in kept], "ix bigint"), "ix").count() == 0


def test_samples_and_probes(spark, sf001):
    d = M.density_sample_job(spark, sf001).collect()
    assert len(d) == 300 == len({r["ix"] for r in d})
    probes = M.uniform_probes_job(spark, sf001)
    assert probes.count() == 1700
    pts = M.root_points(spark, sf001)
    box = pts.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    pb = probes.agg(F.min("px"), F.max("px"), F.min("py"), F.max("py")).first()
    assert box[0] <= pb[0] and pb[1] <= box[1] and box[2] <= pb[2] and pb[3] <= box[3]


def test_shuffle_is_a_permutation(spark, sf001):
    rows = M.shuffle_points_job(spark, sf001).collect()
    assert sorted(r["pos"] for r in rows) == list(range(len(rows)))
    by_ix = [r["pos"] for r in sorted(rows, key=lambda r: r["ix"])]
    assert by_ix != sorted(by_ix)
