"""Jobs on the points of published maps (``map_points``), with the DuckDB SQL that states their exact results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import published as P
from ..operators.align import align_maps
from ..session import prepare, work_path
from ..sources.tables import read_table


def _points(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "map_points")


def layout_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each point's nearest neighbours the map keeps near it; stores the mean of each map."""
    quality = P.layout_quality(_points(spark, folder)).checkpoint(eager=True)
    P.quality_report(quality).write.parquet(work_path(spark, "layout-quality"))
    return quality


def compare_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of two embedding models on neighbours, and which keeps rows of one label together."""
    return P.compare_embeddings(_points(spark, folder))


def extend_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Places for the rows that came after their map was published, stored with the published points."""
    return P.extend_stored_map(_points(spark, folder), None, work_path(spark, "extended-map"))


def describe_map_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dense regions of every published map and the label that sets each one apart."""
    return P.describe_map_regions(_points(spark, folder))


def align_rebuilt_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Maps rebuilt from the newer model's first two components, laid over the published ones."""
    new = [F.get("embedding_new", F.lit(i)).alias(c) for i, c in enumerate("uv")]
    return align_maps(_points(spark, folder).select("point_id", "map_id", "x", "y", *new))


# Reference SQL (DuckDB dialect).


def _sound(vec: str, dim: int) -> str:
    return f"coalesce(len({vec}) = {dim} and len(list_filter({vec}, lambda v: isfinite(v))) = {dim}, false)"


def _near_sql(name: str, table: str, distance: str) -> str:
    return f"""{name} as (
  select a.point_id as src, b.point_id as dst from {table} a join {table} b on a.map_id = b.map_id and a.point_id <> b.point_id
  qualify row_number() over (partition by a.point_id order by {distance}, b.point_id) <= {P.NEIGHBOURS})"""


def _vector_distance(vec: str) -> str:
    return f"list_distance(a.{vec}::double[], b.{vec}::double[])"


_PLACE_DISTANCE = "sqrt((a.x::double - b.x::double) ^ 2 + (a.y::double - b.y::double) ^ 2)"
_PLACED = "coalesce(isfinite(x) and isfinite(y), false)"

LAYOUT_QUALITY_SQL = f"""
with p as (select * from map_points where {_PLACED} and {_sound('embedding', 32)}),
{_near_sql('v', 'p', _vector_distance('embedding'))}, {_near_sql('m', 'p', _PLACE_DISTANCE)},
hits as (select src, count(*) as n from v join m using (src, dst) group by src),
sizes as (select map_id, least({P.NEIGHBOURS}, count(*) - 1)::integer as neighbours from p group by map_id)
select p.point_id, p.map_id, neighbours, case when neighbours > 0 then coalesce(n, 0) / neighbours end as share
from p join sizes using (map_id) left join hits on src = point_id
"""

COMPARE_EMBEDDINGS_SQL = f"""
with p as (select * from map_points where {_sound('embedding', 32)} and {_sound('embedding_new', 48)}),
{_near_sql('a_near', 'p', _vector_distance('embedding'))}, {_near_sql('b_near', 'p', _vector_distance('embedding_new'))},
hits as (select src, count(*) as n from a_near join b_near using (src, dst) group by src),
sizes as (select map_id, count(*) as points, least({P.NEIGHBOURS}, count(*) - 1) as k from p group by map_id),
old as (select src, avg((o.label is not distinct from p.label)::integer) as same
        from a_near join p on p.point_id = src join p o on o.point_id = dst where p.label is not null group by src),
new as (select src, avg((o.label is not distinct from p.label)::integer) as same
        from b_near join p on p.point_id = src join p o on o.point_id = dst where p.label is not null group by src)
select map_id, any_value(points) as points, avg(case when k > 0 then coalesce(n, 0) / k end) as overlap,
       avg(old.same) as label_match, avg(new.same) as label_match_new
from p join sizes using (map_id) left join hits on hits.src = point_id left join old on old.src = point_id
  left join new on new.src = point_id
group by map_id
"""

EXTEND_MAP_SQL = f"""
with near as (
  select a.point_id, a.map_id, b.x, b.y
  from (select * from map_points where not {_PLACED} and {_sound('embedding', 32)}) a
  join (select * from map_points where {_PLACED} and {_sound('embedding', 32)}) b on a.map_id = b.map_id
  qualify row_number() over (partition by a.point_id order by {_vector_distance('embedding')}, b.point_id) <= 15)
select point_id, map_id, x, y, false as added from map_points where {_PLACED}
union all
select point_id, map_id, median(x::double)::float, median(y::double)::float, true from near group by point_id, map_id
"""

DESCRIBE_MAP_REGIONS_SQL = f"""
with recursive inside as (
  select map_id, label, greatest(0, ceil(x::double * 16 / 100) - 1)::integer as tx,
         greatest(0, ceil(y::double * 16 / 100) - 1)::integer as ty
  from map_points where x between 0 and 100 and y between 0 and 100),
total as (select map_id, count(*) as n from inside group by map_id),
dense as (select map_id, tx, ty from inside join total using (map_id) group by map_id, tx, ty having count(*) >= any_value(n) / 128),
reach as (
  select map_id, tx, ty, 16 * tx + ty as region from dense
  union
  select d.map_id, d.tx, d.ty, r.region from reach r join dense d
    on d.map_id = r.map_id and abs(d.tx - r.tx) + abs(d.ty - r.ty) = 1),
cells as (select map_id, tx, ty, min(region) as region from reach group by all),
own as (select i.map_id, region, label, tx, ty from inside i join cells using (map_id, tx, ty)),
sizes as (select map_id, region, count(distinct 16 * tx + ty)::integer as cells, count(*) as points from own group by all),
shares as (
  select o.map_id, region, label, o.n / points as label_share, m.n / total.n as map_share, label_share - map_share as more
  from (select map_id, region, label, count(*) as n from own where label is not null group by all) o
  join (select map_id, label, count(*) as n from inside where label is not null group by all) m using (map_id, label)
  join sizes using (map_id, region) join total using (map_id)),
best as (
  select * from shares qualify more >= max(more) over (partition by map_id, region) - 1e-9),
chosen as (select * from best qualify row_number() over (partition by map_id, region order by label) = 1)
select s.map_id, s.region, s.cells, s.points, c.label, c.label_share, c.map_share
from sizes s left join chosen c on c.map_id = s.map_id and c.region = s.region
"""

# Both ways round, with the sums written out; the way that leaves the smaller sum of squares counts.
ALIGN_REBUILT_MAP_SQL = """
with p as (
  select point_id, map_id, x::double as x, y::double as y, embedding_new[1]::double as u, embedding_new[2]::double as v,
         coalesce(isfinite(x) and isfinite(y), false) as anchor
  from map_points where isfinite(embedding_new[1]) and isfinite(embedding_new[2])),
means as (select map_id, avg(x) as mx, avg(y) as my, avg(u) as mu, avg(v) as mv from p where anchor group by map_id),
c as (
  select p.map_id, x - mx as x, y - my as y, u - mu as u, (v - mv) * flip as v, flip
  from p join means using (map_id), (values (1), (-1)) f(flip) where anchor),
fits as (
  select map_id, flip, sum(u * x + v * y) / sum(u * u + v * v) as re, sum(u * y - v * x) / sum(u * u + v * v) as im
  from c group by map_id, flip having sum(u * u + v * v) > 0),
best as (
  select map_id, flip, any_value(re) as re, any_value(im) as im from fits join c using (map_id, flip) group by map_id, flip
  qualify row_number() over (partition by map_id order by sum((re * u - im * v - x) ^ 2 + (re * v + im * u - y) ^ 2)) = 1),
moved as (
  select p.*, coalesce(coalesce(re, 1) * (u - mu) - coalesce(im, 0) * (v - mv) * coalesce(flip, 1) + mx, u) as new_x,
         coalesce(coalesce(re, 1) * (v - mv) * coalesce(flip, 1) + coalesce(im, 0) * (u - mu) + my, v) as new_y
  from p left join means using (map_id) left join best using (map_id))
select point_id, map_id, new_x, new_y, case when anchor then sqrt((new_x - x) ^ 2 + (new_y - y) ^ 2) end as distance from moved
"""
