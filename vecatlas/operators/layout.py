"""From 2-D positions to the map square, and source rows to tile attributes.

A layout is a DataFrame ``(ix, x, y)``. Outliers would squeeze the map, so
each axis is clipped to a low and high percentile, chosen by point count, and
scaled to [0, 100]. Points piled on a clip bound are spread into thin random
bands at the square's edges. Random draws are hashes of (seed, purpose, key),
so a retried task draws the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import uniform
from .quantiles import exact_quantiles_many, with_positions

EXTENT = 100.0
EDGE_BAND = 0.9


def percentile_pair(n: int) -> tuple[float, float]:
    """Clip percentiles (in %) for a layout of n points."""
    if n > 100_000:
        return 0.07, 99.3
    if n > 10_000:
        return 0.3, 99.7
    if n > 1_000:
        return 0.5, 99.5
    return 1.0, 99.0


def first_two_components(df: DataFrame, key: str = "item_id", vec: str = "embedding",
                         dim: int = 64) -> DataFrame:
    """A raw layout ``(ix, x, y)`` from the first two components of valid vectors."""
    valid = F.col(vec).isNotNull() & (F.size(vec) == dim)
    return df.where(valid).select(F.col(key).alias("ix"),
                                  F.col(vec)[0].alias("x"), F.col(vec)[1].alias("y"))


def clip_bounds(xy: DataFrame) -> dict:
    """Low and high clip bound of each axis: ``{x_lo, x_hi, y_lo, y_hi}``.

    Percentiles interpolate linearly between closest ranks (rank p * (n - 1)).
    """
    n = xy.where(F.col("x").isNotNull() & F.col("y").isNotNull()).count()
    lo, hi = percentile_pair(n)
    q = exact_quantiles_many(xy, ["x", "y"], [lo / 100.0, hi / 100.0])
    bounds = {}
    for axis in ("x", "y"):
        vals = q[axis] or [None, None]
        bounds[f"{axis}_lo"], bounds[f"{axis}_hi"] = vals
    return bounds


def bounds_frame(spark, bounds: dict) -> DataFrame:
    return spark.createDataFrame(
        [(bounds["x_lo"], bounds["x_hi"], bounds["y_lo"], bounds["y_hi"])],
        "x_lo double, x_hi double, y_lo double, y_hi double")


def _clamped(axis: str, lo: float, hi: float):
    return F.least(F.greatest(F.col(axis).cast("double"), F.lit(lo)), F.lit(hi))


def _scaled(axis: str, lo: float, hi: float):
    if lo is None or hi is None or hi == lo:
        return F.lit(None).cast("double")
    return (_clamped(axis, lo, hi) - F.lit(lo)) / F.lit(hi - lo) * F.lit(EXTENT)


def clip_normalize(xy: DataFrame, bounds: dict) -> DataFrame:
    """Clamp each axis to its bounds and scale to [0, 100], as float.

    An axis with equal bounds has null values.
    """
    return xy.select(
        "ix",
        _scaled("x", bounds["x_lo"], bounds["x_hi"]).cast("float").alias("x"),
        _scaled("y", bounds["y_lo"], bounds["y_hi"]).cast("float").alias("y"))


def _jittered(axis: str, lo, hi, seed: int):
    clamped = _clamped(axis, lo, hi)
    u = uniform(f"jitter-{axis}", "ix", seed=seed)
    high_band = F.lit(EXTENT - EDGE_BAND) + u * F.lit(EDGE_BAND)
    low_band = u * F.lit(EDGE_BAND)
    return (F.when(clamped == F.lit(hi), high_band)
            .when(clamped == F.lit(lo), low_band)
            .otherwise(_scaled(axis, lo, hi)))


def edge_jitter(xy: DataFrame, bounds: dict, seed: int = 42) -> DataFrame:
    """Clip and scale, then move points on a clip bound into an edge band.

    The edge test uses the clamped raw value, and the high edge wins, so on a
    zero-range axis every point lands in [99.1, 100].
    """
    return xy.select(
        "ix",
        _jittered("x", bounds["x_lo"], bounds["x_hi"], seed).cast("float").alias("x"),
        _jittered("y", bounds["y_lo"], bounds["y_hi"], seed).cast("float").alias("y"))


def shuffle_points(points: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``pos``, a seeded random permutation of 0 .. n-1."""
    keyed = points.withColumn("_u", uniform("shuffle", "ix", seed=seed))
    return with_positions(keyed, "_u", "ix").drop("_u")


def assign_cell(xy: DataFrame, z) -> DataFrame:
    """Quadtree cell ``(tx, ty)`` at level ``z`` (a number or a column).

    ``t = max(0, ceil(v * 2^z / 100) - 1)``: a point on a dividing line goes
    to the lower cell, and 100 to the last one.
    """
    zc = z if not isinstance(z, int) else F.lit(z)
    scale = F.pow(F.lit(2.0), zc) / F.lit(EXTENT)

    def cell(axis):
        return F.greatest(F.lit(0), F.ceil(F.col(axis).cast("double") * scale) - 1).cast("int")

    return xy.withColumn("tx", cell("x")).withColumn("ty", cell("y"))


def cell_at(axis_col, z) -> "F.Column":
    """Cell index along one axis at level z, as an expression."""
    zc = z if not isinstance(z, int) else F.lit(z)
    scale = F.pow(F.lit(2.0), zc) / F.lit(EXTENT)
    return F.greatest(F.lit(0), F.ceil(axis_col.cast("double") * scale) - 1).cast("int")


def tile_attributes(df: DataFrame, key: str = "item_id", vec: str = "embedding") -> DataFrame:
    """Attributes for tiles: key renamed ``ix``, vector dropped, others ``user_<name>``.

    Decimals become float; timestamps (with or without zone, the latter read
    as UTC) are truncated to milliseconds. Other values pass unchanged.
    """
    cols = [F.col(key).alias("ix")]
    for field in df.schema.fields:
        if field.name in (key, vec):
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, T.DecimalType):
            c = c.cast("float")
        elif isinstance(field.dataType, T.TimestampNTZType):
            # Wall time read as UTC (jobs run with the session time zone UTC).
            c = F.date_trunc("millisecond", c.cast("timestamp"))
        elif isinstance(field.dataType, T.TimestampType):
            c = F.date_trunc("millisecond", c)
        cols.append(c.alias(f"user_{field.name}"))
    return df.select(*cols)


def attach_attributes(xy: DataFrame, attrs: DataFrame) -> DataFrame:
    """Join coordinates one to one with their attributes on ``ix``."""
    return xy.join(attrs, "ix", "inner")
