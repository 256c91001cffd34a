"""Lay a rebuilt map over the old one, so that known regions are found again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import join_small


def _finite(value: Column) -> Column:
    return F.coalesce(~F.isnan(value) & (F.abs(value) < float("inf")), F.lit(False))


def align_maps(points: DataFrame, key: str = "point_id", map_id: str = "map_id", old: tuple[str, str] = ("x", "y"),
               new: tuple[str, str] = ("u", "v")) -> DataFrame:
    """``<key>, <map_id>, new_x, new_y, distance``: the rebuilt places ``new`` moved onto the ``old`` ones.

    Each map is turned, mirrored, evenly scaled and shifted as a whole, such that
    the squared distances between moved and old places add up to the least
    possible. Rows with both places decide the movement; ``distance`` is how far
    apart theirs end up, null for rows without an old place. Rows without a
    finite new place are left out. A map without any old place stays as it was
    rebuilt; one whose rows decide only a shift, such as a single row, is shifted.

    With places as complex numbers about their means, old places ``q`` and new
    ones ``p`` (or their mirror images), the best turn and scale is the factor
    ``sum(conj(p) q) / sum(|p|^2)``. So one aggregate per map is all that is needed.
    """
    rows = points.select(key, map_id, *[F.col(c).cast("double").alias(a) for a, c in zip("xyuv", (*old, *new), strict=True)])
    rows = rows.where(_finite(F.col("u")) & _finite(F.col("v")))
    anchor = _finite(F.col("x")) & _finite(F.col("y"))

    def of(value: str) -> Column:
        return F.when(anchor, F.col(value))

    def cov(a: str, b: str) -> Column:
        return F.covar_pop(of(a), of(b))

    moves = rows.groupBy(map_id).agg(
        *[F.avg(of(c)).alias(f"mean_{c}") for c in "xyuv"], (F.var_pop(of("u")) + F.var_pop(of("v"))).alias("size"),
        (cov("u", "x") + cov("v", "y")).alias("a"), (cov("u", "y") - cov("v", "x")).alias("b"),
        (cov("u", "x") - cov("v", "y")).alias("c"), (cov("u", "y") + cov("v", "x")).alias("d"))
    mirrored = F.hypot("c", "d") > F.hypot("a", "b")
    turns = F.col("size") > 0
    moves = moves.select(
        F.col(map_id).alias("_map"), *[f"mean_{c}" for c in "xyuv"], F.when(mirrored, -1.0).otherwise(1.0).alias("flip"),
        F.when(turns, F.when(mirrored, F.col("c")).otherwise(F.col("a")) / F.col("size")).otherwise(1.0).alias("re"),
        F.when(turns, F.when(mirrored, F.col("d")).otherwise(F.col("b")) / F.col("size")).otherwise(0.0).alias("im"),
    ).where("mean_x is not null").checkpoint(eager=True)
    u, v = F.col("u") - F.col("mean_u"), (F.col("v") - F.col("mean_v")) * F.col("flip")
    moved = join_small(rows, moves, F.col(map_id).eqNullSafe(F.col("_map")), "left").withColumns({
        "new_x": F.coalesce(F.col("re") * u - F.col("im") * v + F.col("mean_x"), "u"),
        "new_y": F.coalesce(F.col("re") * v + F.col("im") * u + F.col("mean_y"), "v")})
    apart = F.hypot(F.col("new_x") - F.col("x"), F.col("new_y") - F.col("y"))
    return moved.select(key, map_id, "new_x", "new_y", F.when(anchor, apart).alias("distance"))
