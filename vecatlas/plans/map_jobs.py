"""Map layout and pyramid jobs over a folder of tables.

The layout here is the first two components of each valid vector, so every
stage after the layout can be checked without the neighbour-preserving
reduction. Sampling stages work on the root tile with ``cap = 2000`` so that
the root splits at test sizes; a real map uses the default of 64,000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import layout as L
from ..operators import pyramid as Y
from ..operators import stats as ST
from ..operators.joins import join_small
from ..session import prepare
from ..sources.tables import read_table

SAMPLE_CAP = 2000
DIM = 64


def raw_layout(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return L.first_two_components(read_table(spark, folder, "vec_items"), dim=DIM)


def normalized(spark: SparkSession, folder: str):
    """(clip_normalize points, bounds, raw layout)."""
    raw = raw_layout(spark, folder)
    bounds = L.clip_bounds(raw)
    return L.clip_normalize(raw, bounds), bounds, raw


def root_points(spark: SparkSession, folder: str) -> DataFrame:
    pts, _, _ = normalized(spark, folder)
    return Y.with_root(pts.where(F.col("x").isNotNull() & F.col("y").isNotNull()))


def clip_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clip percentiles of the first two vector components, chosen by point count."""
    raw = raw_layout(spark, folder)
    return L.bounds_frame(spark, L.clip_bounds(raw))


def clip_normalize_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clamp each axis to its clip bounds and scale to the 0..100 square."""
    pts, _, _ = normalized(spark, folder)
    return pts


def edge_jitter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped and scaled layout with points on a bound spread into edge bands."""
    raw = raw_layout(spark, folder)
    return L.edge_jitter(raw, L.clip_bounds(raw))


def shuffle_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded random order (``pos``) of the jittered map points."""
    return L.shuffle_points(edge_jitter_job(spark, folder))


def tile_attributes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows as tile attributes: key ix, user_ columns, tile casts."""
    prepare(spark)
    return L.tile_attributes(read_table(spark, folder, "vec_items"))


def attach_attributes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised coordinates joined one to one with their tile attributes."""
    pts, _, _ = normalized(spark, folder)
    attrs = L.tile_attributes(read_table(spark, folder, "vec_items"))
    return L.attach_attributes(pts, attrs)


def assign_cell_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quadtree cell of each normalised point at levels 0 to 3."""
    pts, _, _ = normalized(spark, folder)
    valid = pts.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    levels = valid.withColumn("z", F.explode(F.sequence(F.lit(0), F.lit(3))))
    return levels.select("ix", F.col("z").cast("int"), L.cell_at(F.col("x"), F.col("z")).alias("tx"),
                         L.cell_at(F.col("y"), F.col("z")).alias("ty"))


def local_density_job(spark: SparkSession, folder: str) -> DataFrame:
    """Density of each point from its 8th nearest point (itself included)."""
    return Y.local_density(root_points(spark, folder), Y.DENSITY_K)


def density_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted sample of the root tile favouring sparse points (cap 2000)."""
    pts = root_points(spark, folder).checkpoint(eager=True)
    dens = Y.local_density(pts, Y.DENSITY_K)
    _, m = Y.split_sizes(SAMPLE_CAP)
    return Y.density_sample(pts, dens, m).select("ix")


def uniform_probes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Uniform probe positions in the bounding box of the root tile's points."""
    m, _ = Y.split_sizes(SAMPLE_CAP)
    return Y.uniform_probes(root_points(spark, folder), m).select("probe_id", "px", "py")


def snap_to_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest map point to each query vector's position on the map."""
    pts, bounds, _ = normalized(spark, folder)
    pts = Y.with_root(pts.where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    probes = read_table(spark, folder, "probe_vectors")
    raw = probes.select(F.col("query_id").alias("ix"), F.col("embedding")[0].alias("x"),
                        F.col("embedding")[1].alias("y"))
    scaled = L.clip_normalize(raw, bounds)
    p = Y.with_root(scaled.select(F.col("ix").alias("probe_id"),
                                  F.col("x").cast("double").alias("px"),
                                  F.col("y").cast("double").alias("py")))
    snapped = Y.snap_to_points(p, pts)
    return snapped.select(F.col("probe_id").alias("query_id"), "ix", "dist")


def tile_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """The points the root tile keeps when its capacity is 2000."""
    pts = root_points(spark, folder).checkpoint(eager=True)
    return Y.tile_sample(pts, SAMPLE_CAP).select("ix")


def remaining_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """The root tile's points it did not keep (capacity 2000)."""
    pts = root_points(spark, folder).checkpoint(eager=True)
    kept = Y.tile_sample(pts, SAMPLE_CAP).select("ix")
    return join_small(pts, kept.checkpoint(eager=True), "ix", "left_anti").select("ix", "x", "y")


def pyramid(spark: SparkSession, folder: str, cap: int = SAMPLE_CAP) -> DataFrame:
    return Y.build_pyramid(edge_jitter_job(spark, folder), cap=cap)


def build_pyramid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Level-of-detail tiles of the jittered layout with capacity 2000."""
    return pyramid(spark, folder).select("ix", "z", "tx", "ty")


def tile_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tile ids, point counts and children of the capacity-2000 pyramid."""
    return Y.tile_index(pyramid(spark, folder))


def _map_attributes(spark, folder):
    pts, _, _ = normalized(spark, folder)
    return L.attach_attributes(pts, L.tile_attributes(read_table(spark, folder, "vec_items")))


CONTINUOUS = ["user_rating", "user_score", "user_price", "user_created_at"]


def column_deciles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of the numeric and timestamp attributes of a map."""
    return ST.column_deciles(_map_attributes(spark, folder), CONTINUOUS)


def decile_bucket_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact decile bucket of every map point for the score column."""
    return ST.decile_bucket(_map_attributes(spark, folder), "user_score")


def decile_legend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Printable labels of the exact deciles of the continuous columns."""
    return ST.decile_legend(_map_attributes(spark, folder), CONTINUOUS)


# Reference SQL (DuckDB dialect) for the deterministic jobs above.

_RAW_SQL = f"""raw as (
  select item_id as ix, embedding[1] as x, embedding[2] as y from vec_items
  where embedding is not null and len(embedding) = {DIM})"""


def _tier(axis: str) -> str:
    def pick(lo: bool) -> str:
        fr = [(100000, 0.0007, 0.993), (10000, 0.003, 0.997), (1000, 0.005, 0.995)]
        parts = " ".join(f"when count(*) > {n} then quantile_cont({axis}::double, {a if lo else b})"
                         for n, a, b in fr)
        return f"case {parts} else quantile_cont({axis}::double, {0.01 if lo else 0.99}) end"
    return f"{pick(True)} as {axis}_lo, {pick(False)} as {axis}_hi"


_BOUNDS_SQL = f"""bounds as (select {_tier('x')}, {_tier('y')} from raw)"""


def _scaled_sql(axis: str) -> str:
    lo, hi = f"b.{axis}_lo", f"b.{axis}_hi"
    return (f"(case when {hi} = {lo} then null else (least(greatest(r.{axis}::double, {lo}), {hi}) - {lo})"
            f" / ({hi} - {lo}) * 100 end)::float")


_NORM_SQL = f"""norm as (
  select r.ix, {_scaled_sql('x')} as x, {_scaled_sql('y')} as y from raw r, bounds b)"""

CLIP_BOUNDS_SQL = f"with {_RAW_SQL}, {_BOUNDS_SQL} select x_lo, x_hi, y_lo, y_hi from bounds"

CLIP_NORMALIZE_SQL = f"with {_RAW_SQL}, {_BOUNDS_SQL}, {_NORM_SQL} select ix, x, y from norm"

ASSIGN_CELL_SQL = f"""
with {_RAW_SQL}, {_BOUNDS_SQL}, {_NORM_SQL}
select ix, z::integer as z,
       greatest(0, ceil(x::double * pow(2, z) / 100) - 1)::integer as tx,
       greatest(0, ceil(y::double * pow(2, z) / 100) - 1)::integer as ty
from norm, range(0, 4) t(z) where x is not null and y is not null
"""

LOCAL_DENSITY_SQL = f"""
with {_RAW_SQL}, {_BOUNDS_SQL}, {_NORM_SQL},
pts as (select * from norm where x is not null and y is not null),
d as (select a.ix, sqrt((a.x::double - b.x::double) ^ 2 + (a.y::double - b.y::double) ^ 2) as d
      from pts a join pts b on true),
r as (select ix, d as r from d qualify row_number() over (partition by ix order by d) = 8)
select ix, r, 1.0 / (pi() * r * r + 1e-12) as density from r
"""

SNAP_TO_POINTS_SQL = f"""
with {_RAW_SQL}, {_BOUNDS_SQL}, {_NORM_SQL},
pts as (select * from norm where x is not null and y is not null),
probe_raw as (select query_id as ix, embedding[1] as x, embedding[2] as y from probe_vectors),
probes as (select r.ix as query_id, {_scaled_sql('x')}::double as px, {_scaled_sql('y')}::double as py
           from probe_raw r, bounds b)
select q.query_id, p.ix, sqrt((q.px - p.x::double) ^ 2 + (q.py - p.y::double) ^ 2) as dist
from probes q join pts p on true
qualify row_number() over (partition by q.query_id order by dist, p.ix) = 1
"""

TILE_ATTRIBUTES_SQL = """
select item_id as ix, collection as user_collection, category as user_category,
       brand as user_brand, rating as user_rating, score as user_score,
       price::float as user_price, date_trunc('millisecond', created_at) as user_created_at,
       day as user_day, active as user_active, tags as user_tags, title as user_title
from vec_items
"""

ATTACH_ATTRIBUTES_SQL = f"""
with {_RAW_SQL}, {_BOUNDS_SQL}, {_NORM_SQL}, attrs as ({TILE_ATTRIBUTES_SQL})
select n.ix, n.x, n.y, a.* exclude (ix) from norm n join attrs a on a.ix = n.ix
"""

_POINTS_SQL = f"""{_RAW_SQL}, {_BOUNDS_SQL}, {_NORM_SQL}, attrs as ({TILE_ATTRIBUTES_SQL}),
points as (select n.ix, n.x, n.y, a.* exclude (ix) from norm n join attrs a on a.ix = n.ix)"""

DECILE_BUCKET_SQL = f"""
with {_POINTS_SQL},
cuts as (select quantile_cont(user_score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) as c
         from points where user_score is not null and not isnan(user_score))
select ix, case when user_score is null or isnan(user_score) then null
                else len(list_filter(c, lambda v: v <= user_score)) end::integer as bucket
from points, cuts
"""


def _legend_part(col: str, expr: str, is_time: bool) -> str:
    fr = "[0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]"
    if is_time:
        label = "strftime(epoch_ms(floor(cut)::bigint), '%Y-%m-%dT%H:%M:%S.%g') || 'Z'"
    else:
        label = ("rtrim(rtrim((trunc(cut::decimal(38,10) * 100) / 100)::decimal(38,2)::varchar, '0'), '.')")
    return f"""
select '{col}' as column, (p - 1)::integer as position, cut, {label} as label
from (select unnest(q) as cut, generate_subscripts(q, 1) as p
      from (select quantile_cont(v, {fr}) as q from
              (select {expr}::double as v from points) where v is not null and not isnan(v)
            having count(*) > 0))"""


DECILE_LEGEND_SQL = f"""
with {_POINTS_SQL}
{' union all '.join([
    _legend_part('user_rating', 'user_rating', False),
    _legend_part('user_score', 'user_score', False),
    _legend_part('user_price', 'user_price', False),
    _legend_part('user_created_at', 'epoch_us(user_created_at) // 1000', True)])}
"""
