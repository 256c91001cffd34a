"""Jobs on published maps against reference SQL, and their laws on small made-up maps."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecatlas.operators import published as P
from vecatlas.operators.align import align_maps
from vecatlas.plans import published_jobs as J
from vecatlas.session import work_path

from .helpers import assert_same, duck

CASES = [
    (J.layout_quality_job, J.LAYOUT_QUALITY_SQL),
    (J.compare_embeddings_job, J.COMPARE_EMBEDDINGS_SQL),
    (J.extend_map_job, J.EXTEND_MAP_SQL),
    (J.describe_map_regions_job, J.DESCRIBE_MAP_REGIONS_SQL),
    (J.align_rebuilt_map_job, J.ALIGN_REBUILT_MAP_SQL),
]
POINTS = "point_id bigint, map_id string, label string, embedding array<float>, x float, y float"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, folder, job, sql):
    folder = request.getfixturevalue(folder)
    assert_same(job(spark, folder), duck(folder), sql)


def a_map(n=1500, seed=1):
    """Made-up vectors on a bent sheet, whose flat coordinates are their places."""
    rng = np.random.default_rng(seed)
    flat = rng.random((n, 2)) * 100
    vectors = np.c_[flat, np.sin(flat / 30) * 20]
    return [(i, "m", None, v.tolist(), *p.tolist()) for i, (v, p) in enumerate(zip(vectors, flat, strict=True))]


def test_neighbours_in_a_map_of_many_cells(spark):
    points = spark.createDataFrame(a_map(), POINTS)
    exact, split = (P.neighbours_in_maps(points, 14, 4, rows_per_cell=n) for n in (4000, 150))
    assert exact.join(split, ["src", "dst"]).count() >= 0.95 * exact.count() == 0.95 * 14 * 1500


def test_quality_ignores_turns_and_scale(spark):
    rows = a_map(300)
    turned = [(*r[:4], 5 - r[5] / 3, r[4] / 3) for r in rows]
    first, second = ({r.point_id: r.share for r in P.layout_quality(spark.createDataFrame(x, POINTS), 4).collect()}
                     for x in (rows, turned))
    assert np.mean([abs(first[i] - second[i]) for i in first]) < 0.01
    assert np.mean(list(first.values())) > 0.7


def test_a_later_run_adds_only_newer_rows(spark):
    rows = a_map(200)
    late = [(*r[:4], None, None) for r in rows[:20]]
    published = spark.createDataFrame(rows[20:] + late[:10], POINTS)
    first = P.extend_stored_map(published, None, work_path(spark, "map"), dim=4)
    more = spark.createDataFrame(rows[20:] + late, POINTS)
    second = P.extend_stored_map(more, first, work_path(spark, "map"), dim=4)
    was, now = ({r.point_id: tuple(r) for r in t.collect()} for t in (first, second))
    assert len(now) == 200 and all(now[i] == row for i, row in was.items())
    assert [i for i in now if now[i][-1]] and sorted(i for i in now if now[i][-1]) == list(range(20))
    assert all(abs(now[i][2] - rows[i][4]) < 20 and abs(now[i][3] - rows[i][5]) < 20 for i in range(20))


def test_regions_touch_at_sides(spark):
    """Two cells that share a side and one that only shares a corner."""
    spots = {"a": (3.0, 3.0), "b": (9.0, 3.0), "c": (15.0, 9.0)}
    rows = [(i, "m", label, None, *spots[label]) for i, label in enumerate("aab" * 20 + "c" * 30)]
    got = P.describe_map_regions(spark.createDataFrame(rows, POINTS)).orderBy("region").collect()
    assert [(r.region, r.cells, r.points, r.label) for r in got] == [(0, 2, 60, "a"), (33, 1, 30, "c")]
    none = spark.createDataFrame(rows, POINTS).withColumn("label", F.lit(None).cast("string"))
    assert {r.label for r in P.describe_map_regions(none).collect()} == {None}


def test_a_moved_map_comes_back_to_its_place(spark):
    """Made-up places, turned, mirrored, scaled and shifted; new rows move with them."""
    rng = np.random.default_rng(5)
    old = rng.random((200, 2)) * 100
    turn = np.array([[np.cos(2), -np.sin(2)], [np.sin(2), np.cos(2)]])
    rows = []
    for name, flip in (("turned", 1), ("mirrored", -1)):
        new = (old * [1, flip]) @ turn * 0.03 + [7, -4]
        rows += [(i, name, *(p.tolist() if i % 10 else (None, None)), *q.tolist()) for i, (p, q) in enumerate(zip(old, new, strict=True))]
    rows += [(0, "alone", 5.0, 6.0, 1.0, 1.0), (1, "alone", None, 3.0, 2.0, 1.0), (0, "unplaced", None, None, 3.0, 4.0),
             (1, "unplaced", 1.0, 1.0, float("nan"), 4.0), (0, None, 1.0, 2.0, 3.0, 4.0)]
    moved = align_maps(spark.createDataFrame(rows, "point_id bigint, map_id string, x double, y double, u double, v double"))
    found = {(r.map_id, r.point_id): r[2:] for r in moved.collect()}
    for name in ("turned", "mirrored"):
        for i, place in enumerate(old):
            assert np.allclose(found[name, i][:2], place)
            assert (found[name, i][2] is None) == (i % 10 == 0)
    assert found["alone", 0] == (5, 6, 0) and found["alone", 1] == (6, 6, None)
    assert found["unplaced", 0] == (3, 4, None) and ("unplaced", 1) not in found
    assert found[None, 0] == (1, 2, 0)
