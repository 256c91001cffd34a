"""Source table jobs: validation, text vector loading, merges and snapshots.

Each job takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare, work_path
from ..sources import ingest as I
from ..sources.tables import read_table
from ..sources.upserts import KeyedTable

SHARDS = 8
# Columns of the current vector table merged from raw exports; the export
# text is kept as the tie-break of equally new exports.
VECTOR_TABLE_SCHEMA = ("item_key string, embedding array<float>, source_db string, "
                       "dumped_at timestamp, vec_text string")
VECTOR_COLUMNS = ["item_key", "embedding", "source_db", "dumped_at"]


def vector_table(root: str) -> KeyedTable:
    """The current vector table under ``root``: newest good export per key."""
    return KeyedTable(root, VECTOR_TABLE_SCHEMA, lambda rows: I.merge_vectors(None, rows))


def validate_source_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readiness report of the items table keyed by item_id."""
    prepare(spark)
    return I.validate_source(read_table(spark, folder, "vec_items"), "item_id")


def load_text_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed export vectors with a reason per bad row; bad rows also go to quarantine."""
    prepare(spark)
    loaded = I.load_text_vectors(read_table(spark, folder, "vec_dump"), keep_text=True)
    loaded = loaded.checkpoint(eager=True)
    I.write_quarantine(loaded, work_path(spark, "quarantine"))
    return loaded.select("item_key", "embedding", "error", "source_db", "dumped_at")


def merge_vector_dump_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current vector table after merging the whole export into an empty target."""
    prepare(spark)
    loaded = I.load_text_vectors(read_table(spark, folder, "vec_dump"), keep_text=True)
    loaded = loaded.checkpoint(eager=True)
    I.write_quarantine(loaded, work_path(spark, "quarantine"))
    table = vector_table(work_path(spark, "vectors"))
    table.upsert(loaded.where("error is null"), 0)
    return table.read(spark).select(*VECTOR_COLUMNS)


def compact_vector_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The vector table merged month by month from the export, then folded into one base."""
    prepare(spark)
    loaded = I.load_text_vectors(read_table(spark, folder, "vec_dump"), keep_text=True).where("error is null")
    month = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.to_timestamp_ntz("dumped_at")), "yyyyMM").cast("int")
    loaded = loaded.withColumn("month", month).checkpoint(eager=True)
    months = sorted(r.month for r in loaded.select("month").distinct().collect())
    table = vector_table(work_path(spark, "vectors"))
    for m in months:
        table.upsert(loaded.where(F.col("month") == m), m)
    if months:
        table.compact(spark, months[-1])
    return table.read(spark).select(*VECTOR_COLUMNS)


def snapshot_source_job(spark: SparkSession, folder: str) -> DataFrame:
    """The items table copied into 8 key-hash shards, read back with its shard."""
    prepare(spark)
    items = read_table(spark, folder, "vec_items")
    path = work_path(spark, "snapshot")
    I.snapshot_table(items, "item_id", path, SHARDS)
    return I.read_snapshot(spark, path, items.schema)


# Reference SQL (DuckDB dialect).

_NUMBER = r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))"
_VECTOR_TEXT = rf"^\s*\[\s*{_NUMBER}(?:\s*,\s*{_NUMBER})*\s*\]\s*$"

_PARSED = rf"""
parsed as (
  select *, case when vec_text is null then 'null'
                 when regexp_matches(vec_text, '^\s*(?:\[\s*\])?\s*$') then 'empty'
                 when not regexp_matches(vec_text, '{_VECTOR_TEXT}') then 'malformed' end as syntax,
            case when syntax is null then list_transform(
              string_split(regexp_extract(vec_text, '^\s*\[(.*)\]\s*$', 1), ','),
              lambda t: trim(t)::float) end as vals
  from vec_dump),
dim as (
  select len(vals) as n from parsed where syntax is null
  group by n order by count(*) desc, n limit 1),
loaded as (
  select item_key, vec_text, source_db, dumped_at,
         coalesce(syntax,
                  case when list_bool_or(list_transform(vals, lambda v: isnan(v) or isinf(v)))
                       then 'non_finite'
                       when len(vals) <> (select n from dim) then 'wrong_dim' end) as error,
         vals
  from parsed)"""

LOAD_TEXT_VECTORS_SQL = f"""
with {_PARSED}
select item_key, case when error is null then vals end as embedding, error, source_db, dumped_at
from loaded
"""

MERGE_VECTOR_DUMP_SQL = f"""
with {_PARSED}
select item_key, vals as embedding, source_db, dumped_at from loaded where error is null
qualify row_number() over (partition by item_key order by dumped_at desc, vec_text, source_db) = 1
"""

VALIDATE_SOURCE_SQL = """
with lens as (
  select len(embedding) as n, count(*) as c from vec_items where embedding is not null
  group by n order by c desc, n limit 1)
select (select count(item_id) from vec_items)::bigint as row_count,
       'item_id' as key_column, 'embedding' as vector_column,
       ['collection', 'category', 'brand', 'rating', 'score', 'price', 'created_at', 'day',
        'active', 'tags', 'title'] as other_columns,
       (select n from lens)::integer as dimension,
       (select count(*) from vec_items where embedding is null)::bigint as null_vectors,
       (select count(*) from vec_items where embedding is not null
          and (len(embedding) <> (select n from lens)
               or list_bool_or(list_transform(embedding, lambda v: isnan(v) or isinf(v)))))::bigint
         as bad_vectors,
       (select count(*) from vec_items where len(embedding) > 0
          and list_bool_and(list_transform(embedding, lambda v: v = 0)))::bigint as zero_vectors,
       (select count(*) from (select item_id from vec_items where item_id is not null
                              group by item_id having count(*) > 1))::bigint as duplicate_keys,
       (select count(item_id) from vec_items) >= 10
         and (select count(*) from (select item_id from vec_items where item_id is not null
                                    group by item_id having count(*) > 1)) = 0 as passes
"""
