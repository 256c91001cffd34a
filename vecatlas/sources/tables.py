"""Table loading with declared schemas.

A map service keeps a handful of tables: the user's source table (one key,
one vector column, any attributes), query vectors, index centroids, a raw
text export of vectors, and the account and map registry tables. Their
schemas are declared here so batch reads and file streams agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_ITEMS_DATA = ("struct<price:struct<id:string>, current_period_start:bigint, "
               "current_period_end:bigint>")
_ITEMS = f"struct<data:array<{_ITEMS_DATA}>>"

SCHEMAS = {
    "vec_items": ("item_id bigint, embedding array<float>, collection string, category string, "
                  "brand string, rating int, score double, price decimal(12,2), "
                  "created_at timestamp_ntz, day date, active boolean, tags array<string>, "
                  "title string"),
    "vec_dump": "item_key string, vec_text string, source_db string, dumped_at timestamp",
    "probe_vectors": ("query_id bigint, embedding array<float>, collection string, "
                      "asked_at timestamp"),
    "ivf_centroids": "cell_id int, centroid array<float>, trained_at timestamp",
    "accounts": ("user_id string, auth_id string, billing_id string, active_db string, "
                 "plan string, monthly_projected_rows bigint, monthly_projections int, "
                 "subscription_period_end timestamp, created_at timestamp"),
    "linked_databases": ("database_id string, user_id string, db_host string, db_name string, "
                         "created_at timestamp"),
    "map_status_log": ("log_id bigint, projection_id string, database_id string, "
                       "display_name string, schema_name string, table_name string, "
                       "columns array<string>, number_points bigint, status string, "
                       "logged_at timestamp"),
    "build_requests": ("request_id bigint, user_id string, database_id string, title string, "
                       "table_name string, estimated_rows bigint, actual_rows bigint, "
                       "outcome string, requested_at timestamp"),
    "billing_events": (f"event_id bigint, ts timestamp, kind string, "
                       f"data struct<object:struct<customer:string, items:{_ITEMS}>, "
                       f"previous_attributes:struct<latest_invoice:string, items:{_ITEMS}>>"),
    "map_points": ("point_id bigint, map_id string, label string, embedding array<float>, "
                   "embedding_new array<float>, x float, y float"),
    "signup_events": ("event_id bigint, ts timestamp, type string, "
                      "data struct<user:struct<id:string>>"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table from ``folder``, with its declared schema if known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """A file-stream source path for table ``name`` of ``folder``.

    A table may be one ``name.parquet`` file or a folder of that name; a file
    stream needs a folder or a glob, so the name is given as a glob.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of one table as a stream (schema declared)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
