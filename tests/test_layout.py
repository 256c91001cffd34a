"""Neighbour graphs, fuzzy weights, the 2-D layout and whole-map builds."""

from __future__ import annotations

import math
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from vecatlas.plans.maps import build_map, read_status
from vecatlas.session import work_path
from vecatlas.sources.tables import read_table

from .helpers import assert_same, duck


def _brute_graph(ids, X, k):
    d = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    out = {}
    for i, src in enumerate(ids):
        order = sorted((d[i, j], ids[j]) for j in range(len(ids)) if j != i)[: k - 1]
        out[src] = [(src, 0.0)] + [(dst, dist) for dist, dst in order]
    return out


def _vectors(spark, X):
    return spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(X)],
                                 "item_id bigint, embedding array<float>")


def _brute_fuzzy(edges, k):
    by_src = {}
    for s, d, dist, rank in edges:
        if rank > 1:
            by_src.setdefault(s, []).append((d, dist))
    a = {}
    for s, lst in by_src.items():
        ds = np.array([x for _, x in lst])
        nz = ds[ds > 0]
        rho = nz.min() if nz.size else 0.0
        lo, hi = 0.0, np.inf
        mid = 1.0
        for _ in range(200):
            total = np.exp(-np.maximum(ds - rho, 0) / mid).sum()
            if total > math.log2(k):
                hi = mid
            else:
                lo = mid
            mid = mid * 2 if hi == np.inf else (lo + hi) / 2
        for d, dist in lst:
            a[(s, d)] = math.exp(-max(dist - rho, 0.0) / mid)
    w = {}
    for (s, d), v in a.items():
        u, t = min(s, d), max(s, d)
        if (u, t) in w:
            continue
        x, y = a.get((u, t), 0.0), a.get((t, u), 0.0)
        w[(u, t)] = x + y - x * y
    return {p: v for p, v in w.items() if v > 0}


def test_build_map_publishes_every_point_once(spark, sf0001):
    root = work_path(spark, "build-test")
    items = read_table(spark, sf0001, "vec_items")
    out = build_map(items, root, str(uuid.uuid4()), cap=40)
    pts = spark.read.parquet(out["points"])
    valid = items.where(F.size("embedding") == 64).count()
    assert pts.count() == valid and pts.select("ix").distinct().count() == valid
    counts = pts.groupBy("z", "tx", "ty").count()
    parents = counts.select((F.col("z") - 1).alias("z"), (F.col("tx") / 2).cast("int").alias("tx"),
                            (F.col("ty") / 2).cast("int").alias("ty")).distinct()
    assert counts.join(parents, ["z", "tx", "ty"]).where("count <> 40").count() == 0
    assert pts.where("x < 0 or x > 100 or y < 0 or y > 100").count() == 0
    assert [r["status"] for r in read_status(spark, root).collect()] == ["creating", "live"]


def test_a_map_with_unsound_vectors_goes_live(spark):
    rng = np.random.default_rng(8)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(300, 8)).tolist())]
    rows[5][1][3], rows[9][1][0] = math.nan, math.inf
    items = spark.createDataFrame(rows, "item_id bigint, embedding array<float>")
    root = work_path(spark, "map")
    assert build_map(items, root, "m1")["number_points"] == 298
    assert [r.status for r in read_status(spark, root).collect()] == ["creating", "live"]
