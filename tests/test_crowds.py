"""Dense spots, common words and wide tables must not multiply the work of a search."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vecatlas.operators import blocks
from vecatlas.operators import plane
from vecatlas.operators import pyramid as Y
from vecatlas.operators import strips
from vecatlas.plans.map_jobs import remaining_points_job


class CountingNumpy:
    """NumPy that counts the distances taken."""

    distances = 0

    def __getattr__(self, name):
        return getattr(np, name)

    def sqrt(self, values):
        self.distances += np.size(values)
        return np.sqrt(values)


@pytest.mark.parametrize("k", [1, 8])
def test_probes_far_from_a_dense_spot_see_few_of_its_points(monkeypatch, k):
    rng = np.random.default_rng(3)
    x, y = rng.normal(50, 0.1, (2, 20_000))
    px, py = rng.uniform(0, 100, (2, 300))
    counting = CountingNumpy()
    monkeypatch.setattr(plane, "np", counting)
    probe, found, distance = plane.nearest(px, py, x, y, np.arange(x.size), k)
    every = np.hypot(px[:, None] - x, py[:, None] - y)
    assert probe.tolist() == np.repeat(np.arange(px.size), k).tolist()
    assert np.array_equal(found.reshape(-1, k), np.argsort(every, axis=1, kind="stable")[:, :k])
    assert np.allclose(distance.reshape(-1, k), np.sort(every, axis=1)[:, :k])
    assert counting.distances < px.size * 1000


def test_equal_vectors_do_not_hold_all_differences_at_once():
    same = np.ones((1000, 64))
    tracemalloc.start()
    row, found, distance = blocks.candidates(same, same, 15)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert row.size == found.size == 1_000_000 and not distance.any()
    assert peak < 300 << 20


def test_items_beyond_a_querys_reach_do_not_leave_their_block():
    items = pa.table({"item_id": np.arange(100), "embedding": [[float(i), 0.0] for i in range(100)]})
    queries = pa.table({"query_id": [1, 2], "cell_rank": [3, 0], "embedding": [[0.0, 0.0]] * 2, "reach": [2.0, None]})
    found = blocks._best_of_block(10, 2, "item_id", "embedding", False)(items, queries)
    rows = list(zip(found["query_id"].to_pylist(), found["item_id"].to_pylist()))
    assert sorted(rows) == [(1, i) for i in range(3)] + [(2, i) for i in range(10)]


def test_other_strips_are_found_for_all_probes_together(spark):
    rows = [("a", s, s + d) for s in range(4) for d in (0.0, 0.9)] + [("b", 7, 0.0)]
    edges = strips._Edges(spark.createDataFrame(rows, "t string, strip int, u double"))
    tiles, u = np.array(["a", "b", "a", "c"], object), np.array([1.5, 3.0, -2.0, 0.0])
    home = edges.home(tiles, u)
    assert home.tolist() == [1, 7, 0, -1]
    others = edges.touched(tiles[:3], u[:3], np.array([0.7, np.inf, 3.5]), home[:3])
    assert others.to_pylist() == [[0, 2], [], [1]]


def test_a_tile_is_not_brought_together_to_learn_its_size(spark, monkeypatch):
    joined = []
    join_small = Y.join_small
    monkeypatch.setattr(Y, "join_small", lambda big, small, *how: joined.append(join_small(big, small, *how)) or joined[-1])
    points = Y.with_root(spark.range(3000).select(
        F.col("id").alias("ix"), (F.rand(1) * 100).alias("x"), (F.rand(2) * 100).alias("y"))).checkpoint()
    assert Y.tile_sample(points, 500).distinct().count() == 500
    assert joined
    for frame in joined:
        assert "BroadcastHashJoin" in frame._jdf.queryExecution().executedPlan().toString()


def test_a_large_tile_leaves_the_tiles_below_it_to_other_tasks():
    rng = np.random.default_rng(3)
    x, y = rng.random((2, 3000)) * 100
    none = np.zeros(3000, np.int32)
    tile = pa.table({"ix": np.arange(3000), "x": x, "y": y, "z": none, "tx": none, "ty": none})
    alone = Y._subtree(100, 42, 30, 1000)(tile).to_pandas()
    whole = Y._subtree(100, 42, 30, 3000)(tile).to_pandas()
    assert not whole["open"].any() and (~alone["open"]).sum() == 100
    assert set(alone["ix"][~alone["open"]]) == set(whole["ix"][whole["z"] == 0])
    below = alone[alone["open"]]
    assert (below["z"] == 1).all() and below.groupby(["tx", "ty"]).ngroups == 4


def test_a_task_searches_few_strips_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(strips, "STRIP_ROWS", 50)
    points = Y.with_root(spark.range(2000).select(
        F.col("id").alias("ix"), (F.rand(1) * 100).alias("x"), (F.rand(2) * 100).alias("y"))).checkpoint()
    found = strips.Strips(points, Y.TILE)
    assert found.dealt(found.placed).count()._jdf.queryExecution().toRdd().getNumPartitions() == 40


def test_remaining_points_meet_the_kept_ones_by_broadcast(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2500, 64)).astype("f4").tolist()
    (spark.createDataFrame(list(enumerate(vectors)), "item_id long, embedding array<float>")
     .write.parquet(str(tmp_path / "vec_items.parquet")))
    rest = remaining_points_job(spark, str(tmp_path))
    assert rest.count() == 500
    assert "BroadcastHashJoin" in rest._jdf.queryExecution().executedPlan().toString()


def test_blocks_give_names_of_vectors_instead_of_vectors(spark):
    items = pa.table({"item_id": [1, 2], "embedding": [[1.0, 0.0], [2.0, 0.0]], "_named": [11, 12]})
    queries = pa.table({"query_id": [1], "cell_rank": [0], "embedding": [[0.0, 0.0]]})
    found = blocks._best_of_block(2, 2, "item_id", "embedding", True)(items, queries)
    assert found.column_names == ["query_id", "cell_rank", "item_id", "dist", "_named"]
    # A key may repeat, and each row keeps its own vector.
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0])], "item_id long, embedding array<float>")
    asked = spark.createDataFrame([(7, [0.0, 0.0])], "query_id long, embedding array<float>")
    best = blocks.block_topk(rows, asked, 3, 2, carry_vector=True).orderBy("rank").collect()
    assert [(r["item_id"], r["dist"], r["embedding"][0]) for r in best] == [(1, 1.0, 1.0), (1, 2.0, 2.0), (2, 3.0, 3.0)]
