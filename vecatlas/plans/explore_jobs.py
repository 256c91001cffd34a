"""Jobs that publish a map of the source table and show queries on it.

The map here uses the first two vector components as its layout and the
default tile capacity, so the stored tiles, the manifest and every overlay can
be checked independently of the neighbour-preserving layout.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import explore as X
from ..operators import layout as L
from ..operators import pyramid as Y
from ..operators import search as S
from ..session import prepare, work_path
from ..sources import tiles as TS
from ..sources.tables import read_table
from . import map_jobs as MJ
from .maps import map_points, publish_map
from .sql import register_tables, run_sql

BOX = (10.0, 10.0, 50.0, 60.0)
ZOOM = 5.0
POINT_COLUMNS = ["ix", "x", "y", "z", "tx", "ty", "user_collection", "user_category", "user_brand",
                 "user_rating", "user_score", "user_price", "user_created_at", "user_day",
                 "user_active", "user_tags", "user_title"]
# Example overlay query: items whose category is exactly 'Books'.
BOOKS_SQL = "select item_id from vec_items where category = 'Books'"
# Example query shown on a map: top-rated items of one collection.
TOP_RATED_SQL = "select item_id from vec_items where rating = 5 and collection = 'tenant-000'"


def _items(spark, folder):
    prepare(spark)
    return read_table(spark, folder, "vec_items")


def the_map(spark: SparkSession, folder: str) -> DataFrame:
    """Tiled points of the source table (capacity 64,000), checkpointed."""
    return map_points(_items(spark, folder)).select(*POINT_COLUMNS).checkpoint(eager=True)


def _root_count(points: DataFrame) -> int:
    return points.where((F.col("z") == 0) & (F.col("tx") == 0) & (F.col("ty") == 0)).count()


def map_tiles_from_layout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the map (tiles, deciles, manifest, live status); return its points."""
    out = publish_map(lambda: the_map(spark, folder), work_path(spark, "map"), str(uuid.uuid4()), spark=spark)
    return spark.read.parquet(out["points"]).select(*POINT_COLUMNS)


def write_tiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the map's points by tile and read them back."""
    path = work_path(spark, "tiles")
    TS.write_tiles(the_map(spark, folder), path)
    return spark.read.parquet(path).select("ix", "x", "y", "z", "tx", "ty", "user_collection",
                                           "user_category", "user_rating", "user_price",
                                           "user_created_at")


def export_arrow_tiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """One zstd-compressed Arrow file per tile, with both byte sizes."""
    rows = TS.export_arrow_tiles(the_map(spark, folder), work_path(spark, "arrow"))
    return rows.checkpoint(eager=True)


def read_tiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored points of the tiles on levels 0 and 1, with their key hashes."""
    path = work_path(spark, "tiles")
    TS.write_tiles(the_map(spark, folder), path)
    return TS.read_tiles(spark, path, levels=[0, 1]).select("ix", "x", "y", "z", "tx", "ty", "hash")


def read_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tile rows of the published manifest with deepest level and columns."""
    out = publish_map(the_map(spark, folder), work_path(spark, "map"), str(uuid.uuid4()))
    return TS.read_manifest(spark, out["manifest"])


def viewport_tiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tiles of the capacity-2000 pyramid that meet box (10, 10, 50, 60) at zoom 5."""
    index = Y.tile_index(MJ.pyramid(spark, folder))
    return X.viewport_tiles(index, BOX, ZOOM)


def viewport_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """All points of the stored tiles that meet the viewport at zoom 5; other tiles' files stay closed."""
    path = work_path(spark, "tiles")
    TS.write_tiles(the_map(spark, folder), path)
    files = TS.index_files(spark, path, f"{path}-files")
    tiles = X.viewport_tiles(files.select("z", "tx", "ty").distinct(), BOX, ZOOM)
    return TS.read_tiles_by_file(spark, path, files, tiles).select("ix", "x", "y", "z", "tx", "ty")


def point_details_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hover text of the ten items nearest to the first query vector."""
    points = MJ.attach_attributes_job(spark, folder)
    probes = read_table(spark, folder, "probe_vectors")
    chosen = S.knn(_items(spark, folder), S.first_query(probes), 10, "l2").select("item_id")
    return X.point_details(points, chosen)


def _books(spark, folder):
    register_tables(spark, folder, ["vec_items"])
    return run_sql(spark, BOOKS_SQL, limit=None)


def query_overlay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Map points, from all levels, of the items in category 'Books'."""
    points = the_map(spark, folder)
    return X.query_overlay(points, _books(spark, folder)).select("ix", "x", "y", "z", "tx", "ty")


def mark_selected_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every map point, flagged when its item is in category 'Books'."""
    points = the_map(spark, folder)
    return X.mark_selected(points, _books(spark, folder)).select("ix", "selected")


def category_legend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Palette slots of the brand column's categories."""
    return X.category_legend(MJ.attach_attributes_job(spark, folder), "user_brand")


def style_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Style of every point: 'Books' selected, coloured by score deciles."""
    points = the_map(spark, folder)
    return X.style_points(points, _books(spark, folder), "user_score", _root_count(points),
                          discrete=False)


def show_query_on_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run a key query and style the stored map by selection and category."""
    path = work_path(spark, "tiles")
    TS.write_tiles(the_map(spark, folder), path)
    points = TS.read_tiles(spark, path, with_hash=False)
    register_tables(spark, folder, ["vec_items"])
    result = run_sql(spark, TOP_RATED_SQL, limit=None)
    styled = X.style_points(points, result, "user_category", _root_count(points), discrete=True)
    return (points.select("ix", "z", "tx", "ty").join(styled, "ix")
            .select("ix", "z", "tx", "ty", "selected", "colour_kind", "slot", "size"))


# Reference SQL (DuckDB dialect) for the deterministic parts above.

MARK_SELECTED_SQL = f"""
with {MJ._RAW_SQL}
select ix, ix in (select item_id from vec_items where category = 'Books' and item_id is not null)
       as selected from raw
"""

CATEGORY_LEGEND_SQL = f"""
with {MJ._RAW_SQL},
firsts as (select v.brand as value, min(v.item_id) as first_ix
           from vec_items v join raw r on r.ix = v.item_id group by v.brand),
numbered as (select value, first_ix, row_number() over (order by first_ix)::integer as n from firsts)
select value, first_ix, n, (case when n <= 200 then n % 11 else 11 end)::integer as slot from numbered
"""

POINT_DETAILS_SQL = """
with q as (select embedding as qv from probe_vectors order by query_id limit 1),
near as (select item_id from vec_items, q
         where embedding is not null and len(embedding) = len(qv)
         order by sqrt(list_sum(list_transform(range(1, len(qv) + 1),
                  lambda i: (embedding[i]::double - qv[i]::double) ^ 2))), item_id limit 10),
v as (select * from vec_items where item_id in (select item_id from near))
select ix, p.field as field, p.value as value from (
  select item_id as ix, unnest([
    {'field': 'ix', 'value': item_id::varchar},
    {'field': 'collection', 'value': collection},
    {'field': 'category', 'value': category},
    {'field': 'brand', 'value': brand},
    {'field': 'rating', 'value': rating::varchar},
    {'field': 'score', 'value': case when isnan(score) then 'NaN' else score::varchar end},
    {'field': 'price', 'value': price::float::varchar},
    {'field': 'created at',
     'value': strftime(date_trunc('millisecond', created_at), '%Y-%m-%dT%H:%M:%S.%g') || 'Z'},
    {'field': 'day', 'value': day::varchar},
    {'field': 'active', 'value': active::varchar},
    {'field': 'tags', 'value': array_to_string(tags, ',')},
    {'field': 'title', 'value': title}]) as p
  from v)
"""
