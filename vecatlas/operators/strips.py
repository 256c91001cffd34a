"""Nearest points in the plane, within tiles, by strips of about equal size.

A tile can hold every point of the map, so a tile is no unit of work. Instead
all positions are range-partitioned by tile and by their place along a slanted
line: each partition is a strip of a tile (or several small tiles) with a
bounded number of positions. A probe is first answered by the strip it lies in.
No position outside the strip can be nearer than the strip's edge, so only
probes whose answer reaches beyond it also visit the strips that their circle
touches, and the answers are merged. Two visits are always enough.

The line is slanted so that points piled up along an axis still spread over
strips. Points at the same position are merged first and carry a multiplicity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .plane import nearest

#: Positions of one strip, about.
STRIP_ROWS = 50_000
_COS, _SIN = math.cos(1.0), math.sin(1.0)
_FOUND = "pid string, t string, px double, py double, nbrs array<struct<d:double,cid:bigint,m:bigint>>"


def _along(x: str, y: str):
    return F.col(x) * F.lit(_COS) + F.col(y) * F.lit(_SIN)


class _Edges:
    """Where the strips of every tile begin and end; one row for each strip and for each tile in it."""

    def __init__(self, placed: DataFrame):
        self.of_tile: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        rows = placed.groupBy("t", "strip").agg(F.min("u").alias("low"), F.max("u").alias("high")).collect()
        by_tile: dict[str, list] = {}
        for r in rows:
            by_tile.setdefault(r["t"], []).append((r["low"], r["high"], r["strip"]))
        for t, strips in by_tile.items():
            low, high, number = zip(*sorted(strips), strict=True)
            self.of_tile[t] = np.array(low), np.array(high), np.array(number)

    def home(self, tiles: np.ndarray, u: np.ndarray) -> np.ndarray:
        """The strip that each probe lies in or behind; -1 for tiles without positions."""
        out = np.full(u.size, -1)
        for t, here in _by_tile(tiles):
            if t in self.of_tile:
                low, _, number = self.of_tile[t]
                out[here] = number[np.maximum(np.searchsorted(low, u[here], side="right") - 1, 0)]
        return out

    def touched(self, tiles: np.ndarray, u: np.ndarray, reach: np.ndarray, home: np.ndarray) -> pa.Array:
        """For each probe, the other strips of its tile that have a position within ``reach`` along the line."""
        probe, strip = [np.zeros(0, int)], [np.zeros(0, int)]
        for t, here in _by_tile(tiles):
            low, high, number = self.of_tile[t]
            first = np.searchsorted(high, u[here] - reach[here])
            many = np.maximum(np.searchsorted(low, u[here] + reach[here], side="right") - first, 0)
            place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - first, many)
            probe.append(np.repeat(here, many))
            strip.append(number[place])
        probe, strip = np.concatenate(probe), np.concatenate(strip)
        other = strip != home[probe]
        probe, strip = probe[other], strip[other]
        order = np.argsort(probe, kind="stable")
        start = np.searchsorted(probe[order], np.arange(u.size + 1))
        return pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(strip[order], pa.int32()))


def _by_tile(tiles: np.ndarray):
    """(tile, the places it has in ``tiles``) for each distinct tile."""
    names, which = np.unique(tiles.astype(str), return_inverse=True)
    ends = np.cumsum(np.bincount(which, minlength=names.size))
    return zip(names.tolist(), np.split(np.argsort(which, kind="stable"), ends[:-1]), strict=True) if names.size else ()


def _search(k: int, edges: _Edges | None):
    """Answer the probes of a strip; with ``edges``, also tell which other strips they have to visit."""
    def run(probes: pa.Table, cands: pa.Table) -> pa.Table:
        p = {c: probes.column(c).to_numpy() for c in ("px", "py", "u", "strip")}
        c = {n: cands.column(n).to_numpy() for n in ("x", "y", "cid", "m")}
        probe_tiles, cand_tiles = (x.column("t").to_numpy() for x in (probes, cands))
        rows, found, dist = [], [], []
        held = dict(_by_tile(cand_tiles))
        for t, mine in _by_tile(probe_tiles):
            theirs = held.get(t, np.zeros(0, int))
            a, b, d = nearest(p["px"][mine], p["py"][mine], c["x"][theirs], c["y"][theirs], c["cid"][theirs], k)
            rows.append(mine[a])
            found.append(theirs[b])
            dist.append(d)
        row, found, dist = (np.concatenate(x) if x else np.zeros(0, int) for x in (rows, found, dist))
        order = np.argsort(row, kind="stable")
        row, found, dist = row[order], found[order], dist[order].astype(np.float64)
        start = np.searchsorted(row, np.arange(len(probe_tiles) + 1))
        near = pa.StructArray.from_arrays([pa.array(dist), pa.array(c["cid"][found]), pa.array(c["m"][found])],
                                          ["d", "cid", "m"])
        columns = {n: probes.column(n).combine_chunks() for n in ("pid", "t", "px", "py")}
        columns["nbrs"] = pa.ListArray.from_arrays(pa.array(start, pa.int32()), near)
        if edges is not None:
            reached = np.full(len(probe_tiles), np.inf)
            full = np.diff(start) == k
            reached[full] = dist[start[1:][full] - 1]
            columns["others"] = edges.touched(probe_tiles, p["u"], reached * (1 + 1e-9) + 1e-12, p["strip"])
        return pa.table(columns)

    return run


class Strips:
    """Distinct positions of all points, range-partitioned into strips.

    ``points`` has ``<key>, <tile>, x, y``. A position carries the number of its
    points (``m``) and their smallest key (``cid``). The driver keeps the two ends of every
    strip: about one row for every ``STRIP_ROWS`` positions, and one for each tile.
    """

    def __init__(self, points: DataFrame, tile: list[str], key: str = "ix"):
        self.tile = tile
        cands = points.groupBy(*tile, "x", "y").agg(F.count(F.lit(1)).alias("m"), F.min(key).alias("cid"))
        cands = cands.select(_name(tile).alias("t"), F.col("x").cast("double").alias("x"),
                             F.col("y").cast("double").alias("y"), "m", F.col("cid").cast("bigint").alias("cid"))
        cands = cands.withColumn("u", _along("x", "y")).checkpoint(eager=True)
        self.number = max(1, -(-cands.count() // STRIP_ROWS))
        self.placed = (cands.repartitionByRange(self.number, "t", "u").withColumn("strip", F.spark_partition_id())
                       .checkpoint(eager=True))
        self.edges = _Edges(self.placed)

    def dealt(self, rows: DataFrame):
        """``rows`` grouped by ``strip``, in a task for each strip, about: tasks don't grow with the map."""
        parts = max(self.number, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return rows.repartition(parts, "strip").groupBy("strip")


def _name(tile: list[str]):
    return F.concat_ws("/", *[F.col(t).cast("string") for t in tile])


def nearest_positions(probes: DataFrame, strips: Strips, k: int) -> DataFrame:
    """The ``k`` nearest positions of every probe: ``pid, nbrs``.

    ``probes``: ``pid, <tile>, px, py``. ``nbrs`` is an array of ``struct(d, cid, m)``
    sorted by distance, then id; it holds all positions of a tile with fewer than
    ``k``. Probes of tiles without positions are dropped.
    """
    placed, edges, name = strips.placed, strips.edges, _name(strips.tile)
    home = F.pandas_udf(lambda t, u: t.__class__(edges.home(t.to_numpy(), u.to_numpy())), "int")
    asked = (probes.select(F.col("pid").cast("string").alias("pid"), name.alias("t"),
                           F.col("px").cast("double").alias("px"), F.col("py").cast("double").alias("py"))
             .withColumn("u", _along("px", "py")).withColumn("strip", home("t", "u")).where("strip >= 0"))
    by_strip = strips.dealt(placed)
    first = (strips.dealt(asked).cogroup(by_strip).applyInArrow(_search(k, edges), f"{_FOUND}, others array<int>")
             .checkpoint(eager=True))
    beyond = F.size("others") > 0
    visits = first.where(beyond).select("pid", "t", "px", "py", _along("px", "py").alias("u"),
                                        F.explode("others").alias("strip"))
    again = strips.dealt(visits).cogroup(by_strip).applyInArrow(_search(k, None), _FOUND)
    merged = (first.where(beyond).select("pid", "nbrs").unionByName(again.select("pid", "nbrs"))
              .groupBy("pid").agg(F.slice(F.sort_array(F.flatten(F.collect_list("nbrs"))), 1, k).alias("nbrs")))
    return first.where(~beyond).select("pid", "nbrs").unionByName(merged)


def _kth(nbrs: str, k: int):
    """Distance at which the cumulative multiplicity of sorted nbrs reaches k."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("r"))
    return F.aggregate(
        nbrs, start,
        lambda acc, e: F.struct(
            (acc["n"] + e["m"]).alias("n"),
            F.when(acc["r"].isNull() & (acc["n"] + e["m"] >= k), e["d"])
            .otherwise(acc["r"]).alias("r")))["r"]


def kth_distance(points: DataFrame, k: int, tile: list[str], key: str = "ix", near: DataFrame | None = None) -> DataFrame:
    """Distance from each point to its k-th nearest point of the same tile.

    The point itself counts (at distance 0), and so do coincident points.
    Returns ``key, r``; r is null when the tile holds fewer than k points.
    ``near`` may give the :func:`nearest_positions` of some points, by their keys;
    then only these are answered for.
    """
    if near is not None:
        return near.select(F.col("pid").cast("bigint").alias(key), _kth("nbrs", k).alias("r"))
    positions = points.groupBy(*tile, "x", "y").agg(F.min(key).alias("cid"))
    probes = positions.select(F.col("cid").alias("pid"), *tile,
                              F.col("x").alias("px"), F.col("y").alias("py"))
    r = nearest_positions(probes, Strips(points, tile, key), k).select(
        F.col("pid").cast("bigint").alias("cid"), _kth("nbrs", k).alias("r"))
    with_cid = positions.join(r, "cid", "left").select(*tile, "x", "y", "r")
    return points.join(with_cid, [*tile, "x", "y"], "inner").select(key, "r")


def nearest_point(probes: DataFrame, points: DataFrame, tile: list[str],
                  key: str = "ix", near: DataFrame | None = None) -> DataFrame:
    """For each probe ``pid, <tile>, px, py``: the nearest point of its tile.

    Ties go to the smaller key; coincident points are separate candidates (the
    smaller key wins). Returns ``pid, key, dist``. ``near`` are the probes'
    :func:`nearest_positions`, if they are found already.
    """
    if near is None:
        near = nearest_positions(probes, Strips(points, tile, key), 1)
    first = F.element_at("nbrs", 1)
    return near.select("pid", first["cid"].alias(key), first["d"].alias("dist"))
