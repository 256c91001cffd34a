"""Search jobs over a folder of tables.

Each job takes ``(spark, folder)``, reads the tables it needs from ``folder``
and returns a DataFrame. They fix the parameters a search service uses by
default: k = 10, Euclidean distance, the query with the smallest id for
single-query search, and the stored index cells for approximate search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import diverse, keywords
from ..operators import precision as P
from ..operators import search as S
from ..session import prepare, work_path
from ..sources.tables import read_table

K = 10
DIM = 64


def _inputs(spark: SparkSession, folder: str):
    prepare(spark)
    return read_table(spark, folder, "vec_items"), read_table(spark, folder, "probe_vectors")


def _single(spark, folder, metric):
    items, probes = _inputs(spark, folder)
    q = S.first_query(probes)
    return S.knn(items, q, K, metric).select("item_id", "dist", F.col("rank").cast("int"))


def knn_l2_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest items to the first query vector by Euclidean distance."""
    return _single(spark, folder, "l2")


def knn_inner_product_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best items for the first query vector by negative inner product."""
    return _single(spark, folder, "inner_product")


def knn_cosine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest items by cosine distance; zero vectors rank last."""
    return _single(spark, folder, "cosine")


def knn_l1_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest items by taxicab distance."""
    return _single(spark, folder, "l1")


def knn_hamming_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest items by differing sign bits."""
    return _single(spark, folder, "hamming")


def knn_jaccard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest items by Jaccard distance of sign bits."""
    return _single(spark, folder, "jaccard")


def knn_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact top-10 items of every query vector (ground truth for precision)."""
    items, probes = _inputs(spark, folder)
    return S.knn_join(items, probes, K, DIM)


def hybrid_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact top-10 per query among items of the query's own collection."""
    items, probes = _inputs(spark, folder)
    return S.hybrid_search(items, probes, K, DIM, group_col="collection")


def partition_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Assign items to their nearest index cell and store them grouped by cell."""
    items, _ = _inputs(spark, folder)
    centroids = read_table(spark, folder, "ivf_centroids")
    cells = S.assign_cells(items, centroids, DIM, keep_vector=True)
    stored = S.store_by_cell(cells, work_path(spark, "cells"))
    return stored.select("item_id", F.col("cell_id").cast("int"), "dist")


def _stored_cells(spark, folder, items):
    centroids = read_table(spark, folder, "ivf_centroids")
    cells = S.assign_cells(items, centroids, DIM, keep_vector=True)
    return S.store_by_cell(cells, work_path(spark, "cells")), centroids


def ann_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate top-10 per query, searching only the nearest index cell."""
    items, probes = _inputs(spark, folder)
    cells, centroids = _stored_cells(spark, folder, items)
    return S.ann_search(cells, probes, centroids, k=K, probes=1, dim=DIM)


def hybrid_ann_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate filtered search: 4 nearest cells, then the query's collection."""
    items, probes = _inputs(spark, folder)
    centroids = read_table(spark, folder, "ivf_centroids")
    cells = S.assign_cells(items.where(F.col("collection").isNotNull()), centroids, DIM,
                           keep_vector=True)
    with_group = cells.join(items.select("item_id", "collection"), "item_id")
    q = probes.where(F.col("collection").isNotNull())
    return S.hybrid_ann_search(with_group, q, centroids, k=K, probes=4, dim=DIM)


def keyword_vector_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best items of every query by the words of titles and by vectors together."""
    items, probes = _inputs(spark, folder)
    return keywords.keyword_vector_search(items, probes, K, dim=DIM)


def diverse_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten items for every query that are near it but differ from each other."""
    items, probes = _inputs(spark, folder)
    return diverse.diverse_search(items, probes, K, dim=DIM)


def train_ivf_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn 64 cell centroids, refining the stored ones with Lloyd iterations."""
    items, _ = _inputs(spark, folder)
    init = read_table(spark, folder, "ivf_centroids")
    return S.train_cells(items, n_cells=64, dim=DIM, init=init, iterations=8)


def search_precision_job(spark: SparkSession, folder: str) -> DataFrame:
    """Precision of the first query's 1-cell approximate top-10 against exact top-10."""
    items, probes = _inputs(spark, folder)
    cells, centroids = _stored_cells(spark, folder, items)
    first_id = probes.agg(F.min("query_id")).first()[0]
    one = probes.where(F.col("query_id") == F.lit(first_id))
    approx = S.ann_search(cells, one, centroids, k=K, probes=1, dim=DIM, carry_vector=True)
    exact = S.knn(items, S.first_query(probes), K, "l2")
    exact = exact.join(items.select("item_id", "embedding"), "item_id")
    return P.search_precision(approx, exact, on="embedding")


def check_search_precision_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per query precision of 1-cell approximate top-10 against exact top-10."""
    items, probes = _inputs(spark, folder)
    cells, centroids = _stored_cells(spark, folder, items)
    return P.check_search_precision(cells, probes, centroids, k=K, probes=1, dim=DIM)


def precision_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and minimum precision for k in {10, 100} and 1 to 64 probed cells."""
    items, probes = _inputs(spark, folder)
    cells, centroids = _stored_cells(spark, folder, items)
    return P.precision_report(cells, probes, centroids, ks=(10, 100),
                              probes=(1, 2, 4, 8, 16, 64), dim=DIM)


def precision_by_collection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Precision of filtered approximate search per collection, for 1 to 64 probed cells."""
    items, probes = _inputs(spark, folder)
    cells, centroids = _stored_cells(spark, folder, items)
    return P.precision_by_collection(cells.join(items.select("item_id", "collection"), "item_id"), probes, centroids,
                                     K, dim=DIM)


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# same tables registered as views. Used by the tests as an independent check.

def _duck_sum(body: str, a: str, b: str) -> str:
    return (f"list_sum(list_transform(range(1, len({b}) + 1), "
            f"lambda i: {body.format(x=f'{a}[i]::double', y=f'{b}[i]::double')}))")


def _duck_distance(metric: str, a: str, b: str) -> str:
    if metric == "l2":
        return f"sqrt({_duck_sum('({x} - {y}) ^ 2', a, b)})"
    if metric == "inner_product":
        return f"-{_duck_sum('{x} * {y}', a, b)}"
    if metric == "l1":
        return _duck_sum("abs({x} - {y})", a, b)
    if metric == "cosine":
        dot = _duck_sum("{x} * {y}", a, b)
        na, nb = _duck_sum("{x} * {x}", a, a), _duck_sum("{y} * {y}", b, b)
        return (f"(case when {na} = 0 or {nb} = 0 then null "
                f"else 1.0 - {dot} / (sqrt({na}) * sqrt({nb})) end)")
    if metric == "hamming":
        return _duck_sum("(case when ({x} > 0) <> ({y} > 0) then 1 else 0 end)", a, b) + "::double"
    if metric == "jaccard":
        both = _duck_sum("(case when {x} > 0 and {y} > 0 then 1 else 0 end)", a, b)
        either = _duck_sum("(case when {x} > 0 or {y} > 0 then 1 else 0 end)", a, b)
        return f"(case when {both} = 0 then 1.0 else 1.0 - {both}::double / {either} end)"
    raise ValueError(metric)


def _single_sql(metric: str) -> str:
    return f"""
with q as (select embedding as qv from probe_vectors order by query_id limit 1),
d as (select item_id, {_duck_distance(metric, 'embedding', 'qv')} as dist
      from vec_items, q where embedding is not null and len(embedding) = len(qv))
select item_id, dist,
       cast(row_number() over (order by dist nulls last, item_id) as integer) as rank
from d order by dist nulls last, item_id limit {K}
"""


KNN_L2_SQL = _single_sql("l2")
KNN_INNER_PRODUCT_SQL = _single_sql("inner_product")
KNN_COSINE_SQL = _single_sql("cosine")
KNN_L1_SQL = _single_sql("l1")
KNN_HAMMING_SQL = _single_sql("hamming")
KNN_JACCARD_SQL = _single_sql("jaccard")

KNN_JOIN_SQL = f"""
select q.query_id, v.item_id, {_duck_distance('l2', 'v.embedding', 'q.embedding')} as dist,
       cast(row_number() over (partition by q.query_id order by dist, v.item_id) as integer) as rank
from probe_vectors q join vec_items v on v.embedding is not null and len(v.embedding) = {DIM}
qualify rank <= {K}
"""

HYBRID_SEARCH_SQL = f"""
select q.query_id, v.item_id, {_duck_distance('l2', 'v.embedding', 'q.embedding')} as dist,
       cast(row_number() over (partition by q.query_id order by dist, v.item_id) as integer) as rank
from probe_vectors q join vec_items v
  on v.collection = q.collection and v.embedding is not null and len(v.embedding) = {DIM}
qualify rank <= {K}
"""

# Nearest cell of every valid item; ties to the smaller cell id.
_CELLS_SQL = f"""
cells as (
  select v.item_id, v.embedding, v.collection, c.cell_id,
         {_duck_distance('l2', 'v.embedding', 'c.centroid')} as cell_dist
  from vec_items v join ivf_centroids c
    on v.embedding is not null and len(v.embedding) = {DIM}
  qualify row_number() over (partition by v.item_id order by cell_dist, c.cell_id) = 1)"""

# Rank of every cell for every query; ties to the smaller cell id.
_PROBED_SQL = f"""
probed as (
  select q.query_id, q.embedding as qv, q.collection as qcoll, c.cell_id,
         row_number() over (partition by q.query_id
                            order by {_duck_distance('l2', 'q.embedding', 'c.centroid')}, c.cell_id)
           as cell_rank
  from probe_vectors q join ivf_centroids c on true)"""

PARTITION_VECTORS_SQL = f"""
with {_CELLS_SQL}
select item_id, cast(cell_id as integer) as cell_id, cell_dist as dist from cells
"""


def _ann_sql(probes: int, k: int, filtered: bool) -> str:
    extra = " and x.collection = p.qcoll" if filtered else ""
    where = "where p.qcoll is not null and " if filtered else "where "
    return f"""
with {_CELLS_SQL}, {_PROBED_SQL}
select p.query_id, x.item_id, {_duck_distance('l2', 'x.embedding', 'p.qv')} as dist,
       cast(row_number() over (partition by p.query_id order by dist, x.item_id) as integer) as rank
from probed p join cells x on x.cell_id = p.cell_id{extra}
{where}p.cell_rank <= {probes}
qualify rank <= {k}
"""


ANN_SEARCH_SQL = _ann_sql(1, K, False)
HYBRID_ANN_SEARCH_SQL = _ann_sql(4, K, True)

CHECK_SEARCH_PRECISION_SQL = f"""
with approx as ({_ann_sql(1, K, False).replace('select p.query_id, x.item_id,', 'select p.query_id, x.item_id, x.embedding,')}),
exact as (
  select q.query_id, v.item_id, v.embedding,
         {_duck_distance('l2', 'v.embedding', 'q.embedding')} as dist,
         row_number() over (partition by q.query_id order by dist, v.item_id) as rank
  from probe_vectors q join vec_items v on v.embedding is not null and len(v.embedding) = {DIM}
  qualify rank <= {K}),
a as (select query_id, embedding, count(*) as n from approx group by all),
e as (select query_id, embedding, count(*) as n from exact group by all),
m as (select coalesce(a.query_id, e.query_id) as query_id, coalesce(a.n, 0) as na,
             coalesce(e.n, 0) as ne, least(coalesce(a.n, 0), coalesce(e.n, 0)) as nm
      from a full join e on a.query_id = e.query_id and a.embedding = e.embedding)
select query_id, sum(na)::bigint as approx_rows, sum(ne)::bigint as exact_rows,
       sum(nm)::bigint as matched,
       case when sum(na) = 0 then null
            else round(100.0 * sum(nm)::decimal(38, 6) / sum(na), 2)::double end as precision
from m group by query_id
"""

KEYWORD_VECTOR_SEARCH_SQL = f"""
with near as (
  select q.query_id, v.item_id, v.title, {_duck_distance('l2', 'v.embedding', 'q.embedding')} as dist,
         row_number() over (partition by q.query_id order by dist, v.item_id) as vector_rank
  from probe_vectors q join vec_items v on v.embedding is not null and len(v.embedding) = {DIM}
  qualify vector_rank <= 100),
words as (
  select distinct item_id, lower(unnest(regexp_extract_all(title, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'))) as word from vec_items),
weights as (select word, ln((select count(*) from vec_items) / count(*)) as weight from words group by word),
scored as (
  select n.query_id, w.item_id, round(sum(t.weight), 11) as score
  from near n join words own on own.item_id = n.item_id join words w on w.word = own.word join weights t on t.word = w.word
  where n.vector_rank = 1 group by all),
by_word as (
  select query_id, item_id, row_number() over (partition by query_id order by score desc, item_id) as keyword_rank
  from scored qualify keyword_rank <= 100),
fused as (
  select coalesce(n.query_id, k.query_id) as query_id, coalesce(n.item_id, k.item_id) as item_id, keyword_rank, vector_rank,
         coalesce(1 / (60 + keyword_rank), 0) + coalesce(1 / (60 + vector_rank), 0) as score
  from near n full join by_word k on n.query_id = k.query_id and n.item_id = k.item_id)
select query_id, item_id, (row_number() over (partition by query_id order by score desc, item_id))::integer as rank, score,
       keyword_rank::integer as keyword_rank, vector_rank::integer as vector_rank
from fused qualify rank <= {K}
"""

PRECISION_BY_COLLECTION_SQL = f"""
with q as (select query_id, collection, embedding from probe_vectors where collection is not null),
v as (select item_id, collection, embedding from vec_items
      where coalesce(len(embedding) = {DIM} and len(list_filter(embedding, lambda x: isfinite(x))) = {DIM}, false)),
cells as (select item_id, cell_id from v, ivf_centroids
          qualify row_number() over (partition by item_id order by {_duck_distance('l2', 'embedding', 'centroid')}, cell_id) = 1),
near as (select query_id, cell_id,
                row_number() over (partition by query_id order by {_duck_distance('l2', 'embedding', 'centroid')}, cell_id) as place
         from q, ivf_centroids),
pairs as (select query_id, item_id, v.embedding, place, {_duck_distance('l2', 'v.embedding', 'q.embedding')} as dist
          from q join v using (collection) join cells using (item_id) join near using (query_id, cell_id)),
grid as (select unnest([1, 2, 4, 8, 16, 64]) as probes),
approx as (select probes, query_id, embedding from pairs join grid on place <= probes
           qualify row_number() over (partition by probes, query_id order by dist, item_id) <= {K}),
exact as (select query_id, embedding from pairs qualify row_number() over (partition by query_id order by dist, item_id) <= {K}),
a as (select probes, query_id, embedding, count(*) as n from approx group by all),
e as (select query_id, embedding, count(*) as n from exact group by all),
hits as (select probes, query_id, sum(a.n) as approx_rows, sum(least(a.n, coalesce(e.n, 0))) as matched
         from a left join e using (query_id, embedding) group by all),
want as (select query_id, sum(n) as exact_rows from e group by all)
select q.collection, probes, count(*) as queries,
       (select count(*) from v where v.collection = q.collection) as items,
       count(*) filter (approx_rows is null) as empty_results, avg(100.0 * matched / approx_rows) as mean_precision,
       100.0 * coalesce(sum(matched), 0) / nullif(sum(exact_rows), 0) as found_pct
from q cross join grid left join hits using (probes, query_id) left join want using (query_id)
group by q.collection, probes
"""
