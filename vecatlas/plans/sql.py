"""SQL over registered tables: parameterised statements and vector functions.

``run_sql`` runs one statement in Spark's dialect with named parameters
(``:name``) and a row cap that can be turned off. ``register_vector_functions``
makes the six distances callable by name, because the infix operators of
vector databases do not exist in Spark SQL (and ``<=>`` already means
null-safe equality there). A distance of arrays of different length, or with
a null argument, is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import hash_shard, key_hash
from ..session import prepare
from ..sources.tables import read_table

DEFAULT_LIMIT = 1000


def register_tables(spark: SparkSession, folder: str, names) -> None:
    """Register tables of ``folder`` as temporary views under their names."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, sql: str, args: dict | None = None,
            limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Run one statement with named parameters, capped at ``limit`` rows.

    ``limit=None`` returns every row. The cap keeps the statement's order.
    """
    df = spark.sql(sql, args=args or {})
    return df.limit(int(limit)) if limit is not None else df


def _sum(body: str) -> str:
    pairs = f"zip_with(a, b, (x, y) -> {body})"
    return f"aggregate({pairs}, CAST(0 AS DOUBLE), (acc, v) -> acc + v)"


_X, _Y = "CAST(x AS DOUBLE)", "CAST(y AS DOUBLE)"
_NORM_A = "aggregate(a, CAST(0 AS DOUBLE), (acc, v) -> acc + CAST(v AS DOUBLE) * CAST(v AS DOUBLE))"
_NORM_B = "aggregate(b, CAST(0 AS DOUBLE), (acc, v) -> acc + CAST(v AS DOUBLE) * CAST(v AS DOUBLE))"
_COUNT = "size(filter(zip_with(a, b, (x, y) -> {cond}), t -> t))"

# Bodies of the six distance functions, each over arrays a and b.
VECTOR_FUNCTIONS = {
    "l2_distance": f"sqrt({_sum(f'({_X} - {_Y}) * ({_X} - {_Y})')})",
    "negative_inner_product": f"-{_sum(f'{_X} * {_Y}')}",
    "cosine_distance": (f"1.0D - try_divide({_sum(f'{_X} * {_Y}')}, "
                        f"sqrt({_NORM_A}) * sqrt({_NORM_B}))"),
    "l1_distance": _sum(f"abs({_X} - {_Y})"),
    "hamming_distance": f"CAST({_COUNT.format(cond='(x > 0) != (y > 0)')} AS DOUBLE)",
    "jaccard_distance": (f"CASE WHEN {_COUNT.format(cond='x > 0 AND y > 0')} = 0 THEN 1.0D "
                         f"ELSE 1.0D - {_COUNT.format(cond='x > 0 AND y > 0')} / "
                         f"{_COUNT.format(cond='x > 0 OR y > 0')} END"),
}


def register_vector_functions(spark: SparkSession) -> list[str]:
    """Create the six distance functions as temporary SQL functions."""
    for name, body in VECTOR_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(a ARRAY<FLOAT>, b ARRAY<FLOAT>) "
                  f"RETURNS DOUBLE RETURN CASE WHEN a IS NOT NULL AND b IS NOT NULL "
                  f"AND size(a) = size(b) THEN {body} END")
    return list(VECTOR_FUNCTIONS)


def key_hashes(result: DataFrame, shards: int = 3) -> DataFrame:
    """Distinct 32-bit hashes of a result's first column, with a shard number.

    The hash is the first 8 hex digits of the MD5 of the key's text; the shard
    is |hash read as signed 32-bit| mod shards. Returns ``hash, shard``.
    """
    first = result.columns[0]
    hashes = result.where(F.col(first).isNotNull()).select(key_hash(F.col(first)).alias("hash"))
    return hashes.distinct().select("hash", hash_shard(F.col("hash"), shards).alias("shard"))


# Example statement of a map service: collections with many well-rated items.
COLLECTION_COUNTS_SQL = ("select collection, count(*) as n from vec_items "
                         "where rating >= :min_rating group by collection "
                         "order by n desc, collection")

# Example similarity statement written with a named distance function.
COSINE_SEARCH_SQL = ("select item_id, cosine_distance(embedding, "
                     "(select embedding from probe_vectors order by query_id limit 1)) as dist "
                     "from vec_items order by dist nulls last, item_id limit 10")


def run_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    """Collections ranked by items rated at least 4, capped at 1000 rows."""
    prepare(spark)
    register_tables(spark, folder, ["vec_items"])
    return run_sql(spark, COLLECTION_COUNTS_SQL, {"min_rating": 4}, limit=DEFAULT_LIMIT)


def sql_vector_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest items by cosine distance, written in SQL."""
    prepare(spark)
    register_tables(spark, folder, ["vec_items", "probe_vectors"])
    register_vector_functions(spark)
    return run_sql(spark, COSINE_SEARCH_SQL, limit=None)


def key_hashes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Key hashes and shards of the items of collection 'tenant-000'."""
    prepare(spark)
    items = read_table(spark, folder, "vec_items")
    result = items.where(F.col("collection") == "tenant-000").select("item_id")
    return key_hashes(result, 3)


RUN_SQL_SQL = COLLECTION_COUNTS_SQL.replace(":min_rating", "4") + " limit 1000"

SQL_VECTOR_SEARCH_SQL = """
with q as (select embedding as qv from probe_vectors order by query_id limit 1),
d as (select item_id,
        case when embedding is null or len(embedding) <> len(qv) then null
             when list_sum(list_transform(embedding, lambda v: v::double * v::double)) = 0
               or list_sum(list_transform(qv, lambda v: v::double * v::double)) = 0 then null
             else 1.0 - list_sum(list_transform(range(1, len(qv) + 1),
                                 lambda i: embedding[i]::double * qv[i]::double))
                  / (sqrt(list_sum(list_transform(embedding, lambda v: v::double * v::double)))
                     * sqrt(list_sum(list_transform(qv, lambda v: v::double * v::double)))) end as dist
      from vec_items, q)
select item_id, dist from d order by dist nulls last, item_id limit 10
"""

KEY_HASHES_SQL = """
select distinct ('0x' || substr(md5(item_id::varchar), 1, 8))::bigint as hash,
       (abs(case when ('0x' || substr(md5(item_id::varchar), 1, 8))::bigint >= 2147483648
                 then ('0x' || substr(md5(item_id::varchar), 1, 8))::bigint - 4294967296
                 else ('0x' || substr(md5(item_id::varchar), 1, 8))::bigint end) % 3)::integer as shard
from vec_items where collection = 'tenant-000'
"""
