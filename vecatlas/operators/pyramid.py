"""Level-of-detail quadtree over map points, built one level at a time.

The root tile (level 0) receives every point. A tile that receives at most
``cap`` points keeps them all. A larger tile keeps exactly ``cap``: a
density-weighted sample that favours sparse regions, plus the points nearest
to uniform random probes, filled up with random unused points; the rest pass
to its four children. Every level is processed for all of its tiles at once,
and its leftovers are checkpointed before the next level.

A tile with many points is never gathered into one task: sampling uses window
top-m limits that Spark applies before the shuffle, and neighbour searches use
the strips of :mod:`vecatlas.operators.strips`. Per-tile figures are joined to the
points by broadcast, since a shuffle by tile would bring a tile together. Once a tile has at most
``SUBTREE_POINTS``, one task picks what it keeps, and once it has at most a fifth of
them, one task builds it with all tiles below it. So only the top levels of a large map
take Spark jobs of their own, and its dense parts still spread over tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import uniform
from . import plane
from .joins import join_small
from .layout import EXTENT, cell_at
from .strips import Strips, kth_distance, nearest_point, nearest_positions

TILE = ["z", "tx", "ty"]
DEFAULT_CAP = 64_000
PROBE_SHARE = 0.85
DENSITY_K = 8
ALPHA = 0.1
BETA = 0.05
#: Most points of a tile that one task picks from; with all tiles below it, it builds one of a fifth of them.
SUBTREE_POINTS = 1_000_000


def split_sizes(cap: int) -> tuple[int, int]:
    """(uniform probes, weighted picks) for a split tile of capacity ``cap``."""
    probes = math.floor(PROBE_SHARE * cap)
    return probes, cap - probes


def with_root(points: DataFrame) -> DataFrame:
    """Put every point in the root tile (z = 0, tx = 0, ty = 0)."""
    return (points.withColumn("z", F.lit(0)).withColumn("tx", F.lit(0))
            .withColumn("ty", F.lit(0)))


def local_density(points: DataFrame, k: int = DENSITY_K, tile=TILE, near: DataFrame | None = None) -> DataFrame:
    """Per point: r = distance to its k-th nearest point of its tile (itself
    included) and ``density = 1 / (pi r^2 + 1e-12)``. Returns ``ix, r, density``.
    ``near`` as in :func:`~vecatlas.operators.strips.kth_distance`."""
    r = kth_distance(points.select("ix", *tile, "x", "y"), k, list(tile), near=near)
    return r.withColumn("density", F.lit(1.0) / (F.lit(math.pi) * F.col("r") ** 2 + F.lit(1e-12)))


def _expected_margin(m) -> Column:
    """Rows to keep beyond m so that a random cut rarely keeps fewer than m (6 sigma)."""
    m = m if isinstance(m, Column) else F.lit(m)
    return m + F.lit(6.0) * F.sqrt(m) + F.lit(64.0)


def _top_per_tile(df: DataFrame, order_col, m, tile, rank: str | None = None,
                  cut: Column | None = None, sizes: DataFrame | None = None) -> DataFrame:
    """The m rows with the smallest ``order_col`` per tile (ties by ix).

    ``m`` is a number or a column (per-tile need). The literal-limit window lets
    Spark cut each tile to m rows per partition before the shuffle. With
    ``cut``, a condition that keeps a random subset expected to exceed m rows
    per tile, the window sees only that subset, so the one task that ranks a
    large tile gets about m rows rather than m per input partition. Tiles where
    the cut kept fewer than ``min(m, tile rows)`` are ranked again in full, so
    the result is the same as without the cut. ``sizes``, if known, has each tile's
    rows and need (``_rows, _want``) and spares storing and counting all rows.
    """
    w = Window.partitionBy(*tile).orderBy(order_col, "ix")
    limit = m if isinstance(m, Column) else F.lit(m)

    def top(frame: DataFrame) -> DataFrame:
        ranked = frame.withColumn("_rn", F.row_number().over(w))
        if isinstance(m, int):
            return ranked.where(F.col("_rn") <= m)
        return ranked.where(F.col("_rn") <= limit)

    if cut is None:
        out = top(df)
    else:
        if sizes is None:
            df = df.checkpoint(eager=True)
            sizes = df.groupBy(*tile).agg(F.count(F.lit(1)).alias("_rows"),
                                          F.first(limit).alias("_want"))
        first = top(df.where(cut)).checkpoint(eager=True)
        got = first.groupBy(*tile).agg(F.count(F.lit(1)).alias("_got"))
        short = (sizes.join(got, list(tile), "left")
                 .where(F.coalesce("_got", F.lit(0)) < F.least("_rows", "_want"))
                 .select(*tile).checkpoint(eager=True))
        if short.isEmpty():
            out = first
        else:
            redo = top(join_small(df, short, list(tile), "left_semi"))
            out = join_small(first, short, list(tile), "left_anti").unionByName(redo)
    return out.withColumnRenamed("_rn", rank) if rank else out.drop("_rn")


def density_sample(points: DataFrame, densities: DataFrame, m: int, seed: int = 42,
                   alpha: float = ALPHA, beta: float = BETA, tile=TILE) -> DataFrame:
    """m distinct points per tile, drawn without replacement with weight
    ``(1 - beta) + beta * density^-alpha`` (Efraimidis and Spirakis: the m
    smallest ``-ln(u) / weight``). A tile with at most m points gives all.
    Returns ``ix`` plus the tile columns.

    Every weight is at least ``1 - beta``, so ``key <= -ln(1 - q) / (1 - beta)``
    holds with probability at least ``q`` per row; with ``q`` set for a little
    more than m rows, that cut spares the ranking of large tiles.
    """
    weight = F.lit(1.0 - beta) + F.lit(beta) * F.pow(F.col("density"), F.lit(-alpha))
    u = uniform("weighted", "ix", *tile, seed=seed)
    counts = points.groupBy(*tile).agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    keyed = (join_small(points.select("ix", *tile).join(densities.select("ix", "density"), "ix"), counts, list(tile))
             .withColumn("_key", -F.log(u) / weight))
    q = _expected_margin(m) / F.col("_n")
    cut = (q >= 1) | (F.col("_key") <= -F.log(F.lit(1.0) - q) / F.lit(1.0 - beta))
    return _top_per_tile(keyed, "_key", m, tile, cut=cut).select("ix", *tile)


def uniform_probes(points: DataFrame, m: int, seed: int = 42, tile=TILE) -> DataFrame:
    """m probes per tile, uniform in the bounding box of the tile's points.

    Returns ``probe_id`` (1..m), the tile columns, ``px`` and ``py``.
    """
    boxes = points.groupBy(*tile).agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                                      F.min("y").alias("y0"), F.max("y").alias("y1"))
    probes = boxes.withColumn("probe_id", F.explode(F.sequence(F.lit(1), F.lit(int(m)))))
    ux = uniform("probe-x", "probe_id", *tile, seed=seed)
    uy = uniform("probe-y", "probe_id", *tile, seed=seed)
    return probes.select(
        F.col("probe_id").cast("int"), *tile,
        (F.col("x0") + ux * (F.col("x1") - F.col("x0"))).alias("px"),
        (F.col("y0") + uy * (F.col("y1") - F.col("y0"))).alias("py"))


def _named(probes: DataFrame, tile) -> DataFrame:
    """Add ``pid``, a name for each probe of all tiles."""
    return probes.withColumn("pid", F.concat_ws("/", *[F.col(c).cast("string") for c in ("probe_id", *tile)]))


def snap_to_points(probes: DataFrame, points: DataFrame, tile=TILE, near: DataFrame | None = None) -> DataFrame:
    """Nearest point of the same tile for each probe (ties to the smaller ix).

    ``probes`` has ``probe_id``, the tile columns, ``px`` and ``py``. Returns
    ``probe_id``, the tile columns, ``ix`` and ``dist``. ``near`` as in
    :func:`~vecatlas.operators.strips.nearest_point`.
    """
    p = _named(probes, tile)
    near = nearest_point(p.select("pid", *tile, "px", "py"), points.select("ix", *tile, "x", "y"),
                         list(tile), near=near)
    return p.join(near, "pid").select("probe_id", *tile, "ix", "dist")


def _most_weight(reach):
    """Bound of a point's weight in :func:`density_sample`, with all of its tile within ``reach``; over the least weight."""
    return (1 - BETA + BETA * (math.pi * reach**2 + 1e-12)**ALPHA) / (1 - BETA) * (1 + 1e-9)


def _likely_draws(points: DataFrame, counts: DataFrame, m: int, seed: int, tile) -> DataFrame:
    """The points that :func:`density_sample` can draw, whatever their density: a little more than ``m`` per tile.

    ``counts`` has each tile's number of points ``_n`` and a bound ``_reach`` of their distances.
    A point's key is ``-ln(u) / weight``, and weights differ by a bounded factor. So
    where ``m`` points have an ``-ln(u)`` of at most ``e``, no point beyond ``e`` times that factor is drawn.
    """
    u = uniform("weighted", "ix", *tile, seed=seed)
    q = _expected_margin(m) / F.col("_n")
    e = F.when(q < 1, -F.log(F.lit(1.0) - q)).otherwise(F.lit(float("inf")))
    drawn = (join_small(points, counts, list(tile)).withColumn("_e", -F.log(u)).withColumn("_most", e)
             .where(F.col("_e") <= F.col("_most") * _most_weight(F.col("_reach"))).checkpoint(eager=True))
    got = drawn.groupBy(*tile).agg(F.count_if(F.col("_e") <= F.col("_most")).alias("_got"))
    short = counts.join(got, list(tile), "left").where(F.coalesce("_got", F.lit(0)) < F.least("_n", F.lit(m)))
    return (drawn if short.isEmpty() else points).select("ix", *tile, "x", "y")


def tile_sample(points: DataFrame, cap: int, seed: int = 42, tile=TILE) -> DataFrame:
    """The points each tile keeps: all of them when it holds at most ``cap``,
    else exactly ``cap`` (weighted picks, snapped probes, random fill-up).

    Returns ``ix`` plus the tile columns.
    """
    sides = [F.max(c).cast("double") - F.min(c).cast("double") for c in "xy"]
    counts = (points.groupBy(*tile).agg(F.count(F.lit(1)).alias("_n"), F.hypot(*sides).alias("_reach"))
              .checkpoint(eager=True))
    if counts.where(F.col("_n") > cap).isEmpty():
        return points.select("ix", *tile)
    sized = join_small(points, counts.select(*tile, "_n"), list(tile))
    small = sized.where(F.col("_n") <= cap).select("ix", *tile)
    big = sized.where(F.col("_n") > cap).drop("_n")
    counts = counts.where(F.col("_n") > cap)
    n_probes, n_weighted = split_sizes(cap)
    likely = _likely_draws(big, counts, n_weighted, seed, tile)
    probes = uniform_probes(big, n_probes, seed, tile).checkpoint(eager=True)
    # One search answers both for the points that can be drawn and for the probes.
    asked = likely.select(F.col("ix").cast("string").alias("pid"), *tile, F.col("x").alias("px"), F.col("y").alias("py"))
    asked = asked.unionByName(_named(probes, tile).select(*asked.columns))
    near = nearest_positions(asked, Strips(big, list(tile)), DENSITY_K).checkpoint(eager=True)
    # Names of probes hold a slash, keys of points none.
    is_probe = F.contains("pid", F.lit("/"))
    dens = local_density(big, DENSITY_K, tile, near.where(~is_probe))
    picked = density_sample(likely, dens, n_weighted, seed, tile=tile)
    snapped = snap_to_points(probes, big, tile, near.where(is_probe))
    chosen = picked.unionByName(snapped.select("ix", *tile)).distinct().checkpoint(eager=True)
    have = chosen.groupBy(*tile).agg(F.count(F.lit(1)).alias("_have"))
    # Chosen points are points of the tile, and no point is chosen twice.
    figures = (counts.join(have, list(tile), "left").select(
        *tile, (F.lit(cap) - F.coalesce("_have", F.lit(0))).alias("_need"),
        (F.col("_n") - F.coalesce("_have", F.lit(0))).alias("_left")).checkpoint(eager=True))
    unused = join_small(big.withColumn("_u", uniform("fill", "ix", *tile, seed=seed)), figures, list(tile))
    # The fill draws are uniform: keep those below the need's share, plus a margin.
    cut = F.col("_u") <= _expected_margin(F.col("_need").cast("double")) / F.col("_left")
    unused = join_small(unused, chosen.select("ix"), "ix", "left_anti")
    sizes = figures.select(*tile, F.col("_left").alias("_rows"), F.col("_need").alias("_want"))
    fill = (_top_per_tile(unused, "_u", F.col("_need"), tile, cut=cut, sizes=sizes)
            .select("ix", *tile))
    return small.unionByName(chosen).unionByName(fill)


def pick_points(x: np.ndarray, y: np.ndarray, cap: int, rng: np.random.Generator) -> np.ndarray:
    """:func:`tile_sample` for one tile of more than ``cap`` points: the places of exactly ``cap`` of them."""
    probes, weighted = split_sizes(cap)
    draw = rng.exponential(size=x.size)
    # Weights differ by a bounded factor, so most points are out whatever their density.
    most = np.partition(draw, weighted - 1)[weighted - 1] * _most_weight(math.hypot(np.ptp(x), np.ptp(y)))
    likely = np.nonzero(draw <= most)[0] if x.size >= DENSITY_K else np.arange(x.size)
    places = plane.distinct_positions(x, y, np.arange(x.size))
    r = plane.kth_distance(x, y, DENSITY_K, likely, places)
    density = 1 / (math.pi * np.nan_to_num(r, nan=np.inf) ** 2 + 1e-12)
    weight = 1 - BETA + BETA * density**-ALPHA
    chosen = np.zeros(x.size, bool)
    chosen[likely[np.argsort(draw[likely] / weight, kind="stable")[:weighted]]] = True
    px, py = (rng.uniform(v.min(), v.max(), probes) for v in (x, y))
    ux, uy, first, _, _ = places
    chosen[first[plane.nearest(px, py, ux, uy, first, 1)[1]]] = True
    unused = np.nonzero(~chosen)[0]
    chosen[rng.permutation(unused)[:cap - int(chosen.sum())]] = True
    return np.nonzero(chosen)[0]


def _cells(v: np.ndarray, z: int) -> np.ndarray:
    """:func:`cell_at` in NumPy."""
    return np.maximum(np.ceil(v * (2.0**z / EXTENT)) - 1, 0).astype(np.int64)


def _subtree(cap: int, seed: int, max_depth: int, whole: int):
    """Build a tile and all below it; points that find no place down to ``max_depth`` get a null level.

    Of a tile with more than ``whole`` points, only the tile itself is built; the others are ``open``
    points of its children.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("ix")
        x, y = (table.column(c).to_numpy().astype(np.float64) for c in "xy")
        level, further = np.full(x.size, -1), np.zeros(x.size, bool)
        tx, ty = np.zeros((2, x.size), np.int64)
        top = tuple(int(table.column(c)[0].as_py()) for c in TILE)
        open_ = [(*top, np.arange(x.size))]
        while open_:
            z, cx, cy, rows = open_.pop()
            if z > max_depth:
                continue
            if rows.size > cap:
                rng = np.random.default_rng([seed, z, cx, cy])
                kept = pick_points(x[rows], y[rows], cap, rng)
                rest = np.delete(rows, kept)
                rows = rows[kept]
                ax, ay = _cells(x[rest], z + 1), _cells(y[rest], z + 1)
                if x.size > whole:
                    level[rest], tx[rest], ty[rest], further[rest] = z + 1, ax, ay, True
                else:
                    for bx, by in {(bx, by) for bx in (2 * cx, 2 * cx + 1) for by in (2 * cy, 2 * cy + 1)}:
                        inside = (ax == bx) & (ay == by)
                        if inside.any():
                            open_.append((z + 1, bx, by, rest[inside]))
            level[rows], tx[rows], ty[rows] = z, cx, cy
        return pa.table({"ix": table.column("ix"), "x": table.column("x"), "y": table.column("y"),
                         "z": pa.array(level, pa.int32(), mask=level < 0), "tx": pa.array(tx, pa.int32()),
                         "ty": pa.array(ty, pa.int32()), "open": further})

    return run


def build_pyramid(points: DataFrame, cap: int = DEFAULT_CAP, seed: int = 42,
                  max_depth: int = 30, subtree_points: int = SUBTREE_POINTS) -> DataFrame:
    """Assign every point ``(ix, x, y)`` to its tile: ``ix, x, y, z, tx, ty``.

    Each point lands in exactly one tile; a tile with children holds exactly
    ``cap`` points; each point lies in its tile's cell. Coincident points form
    a chain of levels; needing more than ``max_depth`` levels is an error.
    """
    remaining = with_root(points.select("ix", "x", "y")).checkpoint(eager=True)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in remaining.schema[:3])
    schema += ", z int, tx int, ty int, open boolean"
    placed = []
    for z in range(0, max_depth + 1):
        # One row for each tile of a level, and so few; each tile that fits gets a task of its own.
        counts = remaining.groupBy(*TILE).agg(F.count(F.lit(1)).alias("_n")).withColumn(
            "_task", F.row_number().over(Window.orderBy("_n", *TILE)) - 1).checkpoint(eager=True)
        small = F.col("_n") <= subtree_points
        tasks = counts.where(small).count()
        sized = join_small(remaining, counts, TILE)
        built = (sized.where(small).drop("_n").repartitionById(max(1, tasks), "_task").groupBy("_task")
                 .applyInArrow(_subtree(cap, seed, max_depth, subtree_points // 5), schema).checkpoint(eager=True))
        placed.append(built.where(~F.col("open")))
        below = built.where("open").drop("open")
        if tasks < counts.count():
            large = sized.where(~small).drop("_n", "_task").checkpoint(eager=True)
            kept = tile_sample(large, cap, seed).select("ix").checkpoint(eager=True)
            placed.append(join_small(large, kept, "ix", "left_semi"))
            rest = join_small(large, kept, "ix", "left_anti")
            below = below.unionByName(rest.withColumn("z", F.lit(z + 1))
                                      .withColumn("tx", cell_at(F.col("x"), z + 1))
                                      .withColumn("ty", cell_at(F.col("y"), z + 1)))
            below = below.checkpoint(eager=True)
        remaining = below
        if remaining.isEmpty():
            break
    out = remaining.where("false").select("ix", "x", "y", *[F.col(c).cast("int").alias(c) for c in TILE])
    for p in placed:
        out = out.unionByName(p.select("ix", "x", "y", *[F.col(c).cast("int").alias(c) for c in TILE]))
    if not remaining.isEmpty() or not out.where("z is null").isEmpty():
        raise ValueError(f"points still unplaced below level {max_depth}; "
                         "too many coincident points for the tile capacity")
    return out


def tile_index(tiles: DataFrame) -> DataFrame:
    """Per non-empty tile: ``tile_id, z, tx, ty, node_count, children``.

    ``tile_id`` is ``'z/tx_ty'``; ``children`` lists the ids of the non-empty
    tiles one level down inside it, sorted as text.
    """
    def tid(z, x, y):
        return F.concat(z.cast("string"), F.lit("/"), x.cast("string"), F.lit("_"),
                        y.cast("string"))

    counts = tiles.groupBy("z", "tx", "ty").agg(F.count(F.lit(1)).alias("node_count"))
    kids = counts.select(
        (F.col("z") - 1).alias("z"), F.floor(F.col("tx") / 2).cast("int").alias("tx"),
        F.floor(F.col("ty") / 2).cast("int").alias("ty"),
        tid(F.col("z"), F.col("tx"), F.col("ty")).alias("child"))
    children = kids.groupBy("z", "tx", "ty").agg(F.sort_array(F.collect_list("child")).alias("children"))
    return (counts.join(children, ["z", "tx", "ty"], "left")
            .select(tid(F.col("z"), F.col("tx"), F.col("ty")).alias("tile_id"),
                    F.col("z").cast("int"), F.col("tx").cast("int"), F.col("ty").cast("int"),
                    F.col("node_count").cast("bigint"),
                    F.coalesce("children", F.array().cast("array<string>")).alias("children")))
