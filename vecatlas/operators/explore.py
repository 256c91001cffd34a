"""Showing a query on a map: viewports, selections, legends and styles.

A query result selects map points by the key in its first column. Points are
matched on the real key (never only on its 32-bit hash, which can collide),
then every point gets a colour kind, a palette slot and a relative size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .quantiles import with_positions
from .stats import bucket_expr, exact_deciles, as_number

TILE = ["z", "tx", "ty"]
PALETTE_SLOTS = 11
MAX_CATEGORIES = 200
OTHER_SLOT = 11
# A viewport shows few tiles; refuse to broadcast a tile list beyond this.
MAX_VIEWPORT_TILES = 100_000


def viewport_level(zoom: float, deepest: int) -> int:
    """Deepest level drawn at a zoom: ceil(zoom) - 4, clamped to [0, deepest]."""
    return max(0, min(int(math.ceil(zoom)) - 4, int(deepest)))


def viewport_tiles(index: DataFrame, bbox, zoom: float) -> DataFrame:
    """Existing tiles meeting the box on every level from 0 to the zoom's level.

    ``index`` has ``z, tx, ty`` (and usually ``tile_id``). The box
    ``(x0, y0, x1, y1)`` is clamped to [0, 100]. On level l, with
    s = 2^l / 100, a tile matches when floor(x0 s) <= tx < x1 s and likewise
    for y.
    """
    x0, y0, x1, y1 = (min(max(float(v), 0.0), 100.0) for v in bbox)
    deepest = index.agg(F.max("z")).first()[0]
    if deepest is None:
        return index.select("tile_id", "z", "tx", "ty").where(F.lit(False))
    level = viewport_level(zoom, deepest)
    s = F.pow(F.lit(2.0), F.col("z")) / F.lit(100.0)
    cond = ((F.col("z") <= level)
            & (F.col("tx") >= F.floor(F.lit(x0) * s)) & (F.col("tx") < F.lit(x1) * s)
            & (F.col("ty") >= F.floor(F.lit(y0) * s)) & (F.col("ty") < F.lit(y1) * s))
    tid = F.concat(F.col("z").cast("string"), F.lit("/"), F.col("tx").cast("string"), F.lit("_"),
                   F.col("ty").cast("string"))
    return index.where(cond).select(tid.alias("tile_id"), F.col("z").cast("int"),
                                    F.col("tx").cast("int"), F.col("ty").cast("int"))


def viewport_points(points: DataFrame, tiles: DataFrame) -> DataFrame:
    """All points of the given tiles; tiles come whole, points are not cut."""
    n = tiles.count()
    keys = tiles.select(*TILE)
    if n <= MAX_VIEWPORT_TILES:
        keys = F.broadcast(keys)
    return points.join(keys, TILE, "left_semi")


def selection_keys(result: DataFrame) -> DataFrame:
    """Distinct non-null values of a query result's first column, as ``ix``."""
    first = result.columns[0]
    return result.select(F.col(first).alias("ix")).where(F.col("ix").isNotNull()).distinct()


def query_overlay(points: DataFrame, result: DataFrame, max_keys: int | None = None) -> DataFrame:
    """The points whose key is in the first column of ``result``.

    With ``max_keys``, an empty selection or one of more keys gives nothing.
    """
    keys = selection_keys(result)
    if max_keys is not None:
        n = keys.count()
        if n == 0 or n > max_keys:
            return points.where(F.lit(False))
    return points.join(keys, "ix", "left_semi")


def mark_selected(points: DataFrame, result: DataFrame) -> DataFrame:
    """Every point with ``selected``: is its key in the result's first column."""
    keys = selection_keys(result).withColumn("_hit", F.lit(True))
    return (points.join(keys, "ix", "left")
            .withColumn("selected", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit"))


def category_legend(points: DataFrame, col: str, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Categories numbered 1, 2, ... by their smallest key, with palette slots.

    Values compare exactly and null is one category. Slot = n mod 11 for
    n <= max_categories, else 11 ("Other"). Returns ``value, first_ix, n, slot``.
    """
    firsts = points.groupBy(F.col(col).alias("value")).agg(F.min("ix").alias("first_ix"))
    numbered = with_positions(firsts, "first_ix", name="_pos")
    n = (F.col("_pos") + 1).cast("int")
    slot = F.when(n <= max_categories, n % PALETTE_SLOTS).otherwise(OTHER_SLOT).cast("int")
    return numbered.select(F.col("value").cast("string").alias("value"), "first_ix",
                           n.alias("n"), slot.alias("slot"))


def selected_size(selected_count: int, root_count: int) -> float:
    """Relative size of a selected point: larger on crowded maps with few keys."""
    if selected_count < 1000 and root_count > 50_000:
        return 8.5
    if selected_count < 1000 and root_count > 10_000:
        return 6.0
    return 2.0


def _sizes(marked: DataFrame, root_count: int):
    n_selected = marked.where("selected").count()
    size = selected_size(n_selected, root_count)
    return n_selected, F.when(F.col("selected"), F.lit(size)).otherwise(F.lit(0.5))


def style_points(points: DataFrame, result: DataFrame, color_col: str | None,
                 root_count: int, discrete: bool | None = None) -> DataFrame:
    """Colour kind, palette slot and size of every point.

    A non-empty selection fades the unselected points. Other points take their
    category slot (discrete column), their decile bucket (continuous column),
    or the primary colour when neither applies. Size is 0.5, or the selected
    size when the point is selected. ``root_count`` is the root tile's size.
    """
    marked = mark_selected(points, result)
    n_selected, size = _sizes(marked, root_count)
    faded = F.lit(n_selected > 0) & ~F.col("selected")
    if color_col is None:
        kind = F.when(faded, "faded").otherwise("primary")
        return marked.select("ix", "selected", kind.alias("colour_kind"),
                             F.lit(None).cast("int").alias("slot"), size.alias("size"))
    dtype = points.schema[color_col].dataType
    if discrete is None:
        discrete = isinstance(dtype, (T.StringType, T.BooleanType, T.DateType))
    if discrete:
        legend = category_legend(points, color_col)
        joined = marked.join(legend.select(F.col("value").alias("_value"), "slot"),
                             F.col(color_col).cast("string").eqNullSafe(F.col("_value")), "left")
        kind = F.when(faded, "faded").otherwise("category")
        return joined.select("ix", "selected", kind.alias("colour_kind"),
                             F.when(faded, F.lit(None)).otherwise(F.col("slot")).cast("int").alias("slot"),
                             size.alias("size"))
    cuts = exact_deciles(points, [color_col])[color_col]
    bucket = bucket_expr(as_number(points, color_col), cuts)
    kind = (F.when(faded, "faded").when(bucket.isNotNull(), "decile").otherwise("primary"))
    slot = F.when(faded, F.lit(None)).otherwise(bucket).cast("int")
    return marked.select("ix", "selected", kind.alias("colour_kind"), slot.alias("slot"),
                         size.alias("size"))


def field_label(column: str) -> str:
    """A column name as shown to a user: no ``user_`` prefix, spaces for '_'."""
    name = column[len("user_"):] if column.startswith("user_") else column
    return name.replace("_", " ")


def value_text(col: str, dtype) -> F.Column:
    """A value as display text (null stays null)."""
    c = F.col(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c.cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    if isinstance(dtype, T.ArrayType):
        return F.array_join(F.transform(c, lambda e: e.cast("string")), ",")
    return c.cast("string")


def point_details(points: DataFrame, keys: DataFrame, hidden=("x", "y", "hash", *TILE)) -> DataFrame:
    """Field and value pairs for chosen points: ``ix, field, value``.

    Fields are ``ix`` and every ``user_`` column; position, tile and hash are
    hidden. Values are text; timestamps in ISO-8601 UTC with milliseconds.
    """
    chosen = points.join(selection_keys(keys), "ix", "left_semi")
    fields = [f for f in points.schema.fields if f.name not in hidden
              and (f.name == "ix" or f.name.startswith("user_"))]
    pairs = F.array(*[F.struct(F.lit(field_label(f.name)).alias("field"),
                               value_text(f.name, f.dataType).alias("value")) for f in fields])
    return chosen.select("ix", F.explode(pairs).alias("p")).select("ix", "p.field", "p.value")
