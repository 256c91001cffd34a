"""What the points of published maps tell: quality, regions, and places for rows that came later.

``points`` holds many maps side by side: ``point_id, map_id, label, embedding, x,
y``. Only points of the same map are ever compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.vectors import is_finite
from .celltree import tree_cells
from .graph import BLOCK_ROWS, _blocked_pairs, _pair_topk
from .joins import join_small
from .layout import EXTENT, cell_at

NEIGHBOURS = 14
# Groups of up to about so many rows are searched whole, larger ones cell by cell.
ROWS_PER_CELL = 4000
# Level of the cells that regions are made of, and the share of a map's points that makes one dense.
REGION_LEVEL = 4
DENSE_SHARE = 1 / 128


def is_placed() -> Column:
    return F.coalesce((F.abs("x") < float("inf")) & (F.abs("y") < float("inf")), F.lit(False))


def neighbours_in_maps(points: DataFrame, k: int, dim: int, vec: str = "embedding", asking: str | None = None,
                       rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """The ``k`` nearest other points of the same map: ``src, dst, dist``.

    Maps of up to about ``rows_per_cell`` points are searched exactly. Larger ones
    are split into cells of close vectors, and a point is compared with those that
    share one of its cells. With ``asking``, a boolean column, its points look for
    neighbours among all others. Ties go to the smaller ``point_id``.
    """
    maps = points.select("map_id").distinct().withColumn("_map", F.row_number().over(Window.orderBy("map_id")))
    rows = points.where(is_finite(vec, dim)).select("map_id", "point_id", F.col(vec).alias("_v"), *([asking] if asking else []))
    rows = join_small(rows, maps, "map_id").checkpoint(eager=True)
    members = tree_cells(rows, rows_per_cell, 2, dim, "point_id", "_v", within="_map")
    pairs = _blocked_pairs(members, "point_id", "_v", BLOCK_ROWS)
    if asking:
        asks = rows.select("point_id", F.when(F.col(asking), 0).otherwise(1).alias("_role"))
        pairs = pairs.join(asks, ["point_id", "_role"], "left_semi").select(*pairs.columns)
    found = (pairs.groupBy("cell", "gi", "gj").applyInArrow(
        _pair_topk(k, dim, "point_id", "_v"), "src bigint, dst bigint, dist double")
        .groupBy("src", "dst").agg(F.min("dist").alias("dist")))
    nearest = Window.partitionBy("src").orderBy("dist", "dst")
    return found.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= k).drop("_rank")


def _agreement(points: DataFrame, one: DataFrame, other: DataFrame) -> DataFrame:
    """``point_id, map_id, neighbours, share``: the share of each point's neighbours that both lists have."""
    both = (one.select("src", "dst").join(other.select("src", "dst"), ["src", "dst"])
            .groupBy(F.col("src").alias("point_id")).agg(F.count("*").alias("_both")))
    sizes = points.groupBy("map_id").agg(F.least(F.lit(NEIGHBOURS), F.count("*") - 1).cast("int").alias("neighbours"))
    return (join_small(points.select("point_id", "map_id"), sizes, "map_id").join(both, "point_id", "left")
            .select("point_id", "map_id", "neighbours",
                    F.try_divide(F.coalesce("_both", F.lit(0)).cast("double"), F.col("neighbours")).alias("share")))


def layout_quality(points: DataFrame, dim: int = 32, vec: str = "embedding") -> DataFrame:
    """``point_id, map_id, neighbours, share``: how many of a point's nearest by vector are also near on the map.

    Points without a position or with an unsound vector play no part.
    """
    points = points.where(is_placed() & is_finite(vec, dim)).select(
        "point_id", "map_id", F.col(vec).alias("_vector"), F.array("x", "y").alias("_place")).checkpoint(eager=True)
    return _agreement(points, neighbours_in_maps(points, NEIGHBOURS, dim, "_vector"),
                      neighbours_in_maps(points, NEIGHBOURS, 2, "_place"))


def quality_report(quality: DataFrame) -> DataFrame:
    """Mean share of each map: ``map_id, points, mean_share``."""
    return quality.groupBy("map_id").agg(F.count("*").alias("points"), F.avg("share").alias("mean_share"))


def compare_embeddings(points: DataFrame, old: str = "embedding", old_dim: int = 32,
                       new: str = "embedding_new", new_dim: int = 48) -> DataFrame:
    """Per map: do two models agree on neighbours, and do neighbours share a point's label?

    Returns ``map_id, points, overlap, label_match, label_match_new`` over the
    points with two sound vectors.
    """
    points = points.where(is_finite(old, old_dim) & is_finite(new, new_dim)).select(
        "point_id", "map_id", "label", old, new).checkpoint(eager=True)
    graphs = [neighbours_in_maps(points, NEIGHBOURS, dim, vec).checkpoint(eager=True)
              for vec, dim in ((old, old_dim), (new, new_dim))]
    shares = _agreement(points, *graphs)
    labels = points.select("point_id", "label")
    for graph, name in zip(graphs, ("label_match", "label_match_new"), strict=True):
        near = (graph.join(labels.toDF("src", "_own"), "src").join(labels.toDF("dst", "_other"), "dst")
                .where("_own is not null").groupBy(F.col("src").alias("point_id"))
                .agg(F.avg(F.col("_own").eqNullSafe(F.col("_other")).cast("int")).alias(name)))
        shares = shares.join(near, "point_id", "left")
    return shares.groupBy("map_id").agg(F.count("*").alias("points"), F.avg("share").alias("overlap"),
                                        F.avg("label_match").alias("label_match"),
                                        F.avg("label_match_new").alias("label_match_new"))


def extend_map(points: DataFrame, dim: int = 32, vec: str = "embedding", k: int = 15) -> DataFrame:
    """``point_id, map_id, x, y, added``: published points as they are, and places for those without one.

    A new point goes to the median x and y of the ``k`` placed points of its map
    with the nearest vectors. Points with an unsound vector, and those of maps
    without a placed vector, are left out.
    """
    placed = points.where(is_placed())
    known = points.select("point_id", "map_id", vec, "x", "y", (~is_placed()).alias("_new")).checkpoint(eager=True)
    near = neighbours_in_maps(known, k, dim, vec, asking="_new")
    spots = known.where("not _new").select(F.col("point_id").alias("dst"), "x", "y")
    middle = [F.median(F.col(c).cast("double")).cast("float").alias(c) for c in "xy"]
    added = (near.join(spots, "dst").groupBy(F.col("src").alias("point_id")).agg(*middle)
             .join(known.select("point_id", "map_id"), "point_id"))
    columns = ["point_id", "map_id", F.col("x").cast("float").alias("x"), F.col("y").cast("float").alias("y")]
    return placed.select(*columns, F.lit(False).alias("added")).unionByName(
        added.select(*columns, F.lit(True).alias("added")))


def extend_stored_map(points: DataFrame, stored: DataFrame | None, path: str, **options) -> DataFrame:
    """Store :func:`extend_map` at ``path``; only points that ``stored`` lacks are given a place.

    ``stored`` is the table that an earlier run wrote, or None for the first run.
    What it added keeps its place and has no influence on newer points.
    """
    if stored is None:
        result = extend_map(points, **options)
    else:
        earlier = stored.where("added")
        result = extend_map(points.join(earlier, "point_id", "left_anti"), **options).unionByName(earlier)
    result.write.parquet(path)
    return points.sparkSession.read.parquet(path)


def _regions(table: pa.Table) -> pa.Table:
    """Connected dense cells of one map: every cell with the smallest number of its region."""
    side = 2**REGION_LEVEL
    cells = table.column("cell").to_numpy()
    region = np.full((side + 2, side + 2), side * side)
    region[cells // side + 1, cells % side + 1] = cells
    dense = region < side * side
    while True:
        least = np.minimum.reduce([region[1:-1, 1:-1], region[:-2, 1:-1], region[2:, 1:-1], region[1:-1, :-2], region[1:-1, 2:]])
        least = np.where(dense[1:-1, 1:-1], least, side * side)
        if (least == region[1:-1, 1:-1]).all():
            break
        region[1:-1, 1:-1] = least
    return table.append_column("region", pa.array(region[cells // side + 1, cells % side + 1].astype(np.int32)))


def describe_map_regions(points: DataFrame) -> DataFrame:
    """Dense regions of every map and the label that sets each apart.

    Returns ``map_id, region, cells, points, label, label_share, map_share``. A
    region is a set of dense grid cells that touch at their sides; its label is
    the one whose share of the region exceeds its share of the map the most.
    """
    side = 2**REGION_LEVEL
    inside = points.where(F.col("x").between(0, EXTENT) & F.col("y").between(0, EXTENT))
    cell = cell_at(F.col("x"), REGION_LEVEL) * side + cell_at(F.col("y"), REGION_LEVEL)
    counts = (inside.groupBy("map_id", cell.cast("int").alias("cell"), "label").agg(F.count("*").alias("n"))
              .checkpoint(eager=True))
    total = counts.groupBy("map_id").agg(F.sum("n").alias("total"))
    dense = (counts.groupBy("map_id", "cell").agg(F.sum("n").alias("n")).join(total, "map_id")
             .where(F.col("n") >= F.col("total") * DENSE_SHARE).select("map_id", "cell"))
    regions = (dense.groupBy("map_id").applyInArrow(_regions, "map_id string, cell int, region int")
               .checkpoint(eager=True))
    sizes = (counts.join(regions, ["map_id", "cell"]).groupBy("map_id", "region")
             .agg(F.countDistinct("cell").cast("int").alias("cells"), F.sum("n").alias("points")))
    of_map = (counts.where("label is not null").groupBy("map_id", "label").agg(F.sum("n").alias("n")).join(total, "map_id")
              .select("map_id", "label", (F.col("n") / F.col("total")).alias("map_share")))
    shares = (counts.where("label is not null").join(regions, ["map_id", "cell"]).groupBy("map_id", "region", "label")
              .agg(F.sum("n").alias("n")).join(sizes, ["map_id", "region"]).join(of_map, ["map_id", "label"])
              .withColumn("label_share", F.col("n") / F.col("points"))
              .withColumn("_more", F.col("label_share") - F.col("map_share")))
    best = F.max("_more").over(Window.partitionBy("map_id", "region"))
    chosen = (shares.withColumn("_best", best).where(F.col("_more") >= F.col("_best") - 1e-9)
              .groupBy("map_id", "region").agg(F.min(F.struct("label", "label_share", "map_share")).alias("_l"))
              .select("map_id", "region", "_l.*"))
    return sizes.join(chosen, ["map_id", "region"], "left").select(
        "map_id", "region", "cells", "points", "label", "label_share", "map_share")
