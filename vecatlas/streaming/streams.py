"""Structured Streaming jobs that keep the service tables current.

Every stream reads files with a declared schema and writes each micro-batch
into a :class:`~vecatlas.sources.upserts.KeyedTable` through ``foreachBatch``.
A keyed table overwrites a replayed batch's folder, so a restart from the
checkpoint neither loses nor repeats rows, and the table read back equals the
batch job over the whole input for any split into micro-batches.

* plan events: classified without state; redeliveries are dropped by the
  table's rule, malformed events also go to a quarantine table.
* sign-ups: new ids with their earliest creation time; known accounts are
  removed by a stream-static anti join.
* map registry: per map, the row with the latest ``(logged_at, log_id)``;
  late rows lose against newer ones, and deleted maps drop out of the view.
* vector export: parsed against a declared dimension, bad rows quarantined
  per batch, good rows merged newest-first.
* account state: events are held per account since its last reset, and each
  micro-batch writes the state of the accounts it touches to the accounts table.
  Builds whose time is final are folded into one sum per account.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts as A
from ..sources import ingest as I
from ..sources.tables import SCHEMAS
from ..sources.upserts import KeyedTable


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of table ``name`` under ``path`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


COMPACT_EVERY = 50


def run_into(stream: DataFrame, table: KeyedTable, checkpoint: str,
             prepare_batch: Callable[[DataFrame, int], DataFrame] | None = None,
             output_mode: str = "append", available_now: bool = True, wait: bool = True,
             compact_every: int = COMPACT_EVERY,
             then: Callable[[DataFrame, int], None] | None = None):
    """Upsert each micro-batch of ``stream`` into ``table``; returns the query.

    ``prepare_batch(batch, batch_id)`` may turn a micro-batch into table rows
    (and write side outputs) first, and ``then(rows, batch_id)`` may keep other
    tables current after it; both run again if a batch is repeated. Every ``compact_every`` batches the table
    is folded into a new base, so reads never fold more than that many batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare_batch(batch, batch_id) if prepare_batch is not None else batch
        table.upsert(rows, batch_id)
        if then is not None:
            then(rows, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact(batch.sparkSession, batch_id)

    writer = (stream.writeStream.foreachBatch(write).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


# Plan events ---------------------------------------------------------------

PLAN_EVENTS_SCHEMA = ("event_id bigint, ts timestamp, customer string, error string, tier string, "
                      "period_end timestamp, renewal boolean, switch string")


def plan_events_table(root: str) -> KeyedTable:
    return KeyedTable(root, PLAN_EVENTS_SCHEMA, lambda rows: rows.dropDuplicates(["event_id"]))


def stream_plan_events(events: DataFrame, table: KeyedTable, checkpoint: str,
                       quarantine: str | None = None, **kw):
    """Classify a stream of billing events into ``table`` (see module notes).

    Redelivered events are dropped by the table's merge rule, so the stream keeps
    no state. With ``quarantine``, malformed events are also written there.
    """
    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        if quarantine:
            A.quarantine_plan_events(batch, f"{quarantine.rstrip('/')}/batch={batch_id:012d}")
        return batch
    return run_into(A.classify_plan_events(events, dedupe=False), table, checkpoint, prepare_batch=prepare, **kw)


# Sign-ups ------------------------------------------------------------------

SIGNUPS_SCHEMA = "auth_id string, first_seen timestamp"


def signups_table(root: str) -> KeyedTable:
    return KeyedTable(root, SIGNUPS_SCHEMA,
                      lambda rows: rows.groupBy("auth_id").agg(F.min("first_seen").alias("first_seen")),
                      view=lambda cur: cur.select(*A.new_account_columns()))


def stream_signups(events: DataFrame, accounts: DataFrame, table: KeyedTable, checkpoint: str, **kw):
    """New accounts from a stream of sign-in events (known ``auth_id`` removed)."""
    created = (events.where((F.col("type") == "user.created") & F.col("data.user.id").isNotNull())
               .select(F.col("data.user.id").alias("auth_id"), F.col("ts").alias("first_seen")))
    fresh = created.join(accounts.select("auth_id"), "auth_id", "left_anti")
    return run_into(fresh, table, checkpoint, **kw)


# Map registry --------------------------------------------------------------

REGISTRY_SCHEMA = ("projection_id string, database_id string, display_name string, status string, "
                   "number_points bigint, logged_at timestamp, log_id bigint, created_at timestamp")
REGISTRY_COLUMNS = ["projection_id", "database_id", "display_name", "status", "number_points",
                    "created_at"]


def _latest_map_rows(rows: DataFrame) -> DataFrame:
    cur = F.struct("database_id", "display_name", "status", "number_points", "logged_at", "log_id")
    best = rows.groupBy("projection_id").agg(
        F.max_by(cur, F.struct("logged_at", "log_id")).alias("c"),
        F.min("created_at").alias("created_at"))
    return best.select("projection_id", "c.*", "created_at")


def registry_table(root: str, live_only: bool = False) -> KeyedTable:
    def view(cur: DataFrame) -> DataFrame:
        keep = F.col("status") == "live" if live_only else F.col("status") != "deleted"
        return cur.where(keep).select(*REGISTRY_COLUMNS)
    return KeyedTable(root, REGISTRY_SCHEMA, _latest_map_rows, view=view)


def stream_map_registry(log: DataFrame, table: KeyedTable, checkpoint: str, **kw):
    """Maintain the registry table from the append-only registry log."""
    rows = log.select("projection_id", "database_id", "display_name", "status", "number_points",
                      "logged_at", "log_id", F.col("logged_at").alias("created_at"))
    return run_into(rows, table, checkpoint, **kw)


# Vector export -------------------------------------------------------------

def stream_vector_dump(dump: DataFrame, table: KeyedTable, checkpoint: str, dim: int,
                       quarantine: str, **kw):
    """Parse each micro-batch against ``dim``, quarantine bad rows, merge good ones."""
    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        loaded = I.load_text_vectors(batch, dim=dim, keep_text=True).checkpoint(eager=True)
        (loaded.where(F.col("error").isNotNull()).drop("embedding").write.mode("overwrite")
         .option("compression", "zstd").parquet(f"{quarantine.rstrip('/')}/batch={batch_id:012d}"))
        return loaded.where(F.col("error").isNull())
    return run_into(dump, table, checkpoint, prepare_batch=prepare, **kw)


# Account state -------------------------------------------------------------

EVENT_SCHEMA = ("user_id string, ts timestamp, kind int, id bigint, rows bigint, maps int, reset boolean, "
                "plan_change boolean, tier string, period_end timestamp")
ACCOUNT_STATE_COLUMNS = ["user_id", "plan", "subscription_period_end", "monthly_projected_rows",
                         "monthly_projections"]
STATE_SCHEMA = ("user_id string, plan string, subscription_period_end timestamp, monthly_projected_rows bigint, "
                "monthly_projections int, batch bigint")
# Kind of a row that sums up builds; it comes after a build of the same time.
FOLDED_BUILDS = A.BUILD_SECOND + 1
# Days after which an event's time is final.
HOLD_DAYS = 90


def account_events(builds: DataFrame, plan_events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Builds and plan changes as one event stream of ``EVENT_SCHEMA``.

    Works on streams and on static tables; plan events are matched to their
    account by billing id through a join with the (static) accounts table.
    """
    valid = plan_events.where(F.col("error").isNull()
                              & (F.col("renewal") | F.col("switch").isin("pro_to_free", "free_to_pro")))
    owners = accounts.select(F.col("billing_id").alias("customer"), "user_id")
    changes = valid.join(owners, "customer").select(
        "user_id", "ts", F.lit(A.BILLING_FIRST).alias("kind"), F.col("event_id").alias("id"),
        F.lit(0).cast("bigint").alias("rows"), F.lit(0).alias("maps"),
        (F.col("renewal") | (F.col("switch") == "pro_to_free")).alias("reset"),
        F.lit(True).alias("plan_change"), "tier", "period_end")
    built = builds.select(
        "user_id", F.col("requested_at").alias("ts"), F.lit(A.BUILD_SECOND).alias("kind"),
        F.col("request_id").alias("id"),
        F.coalesce("actual_rows", "estimated_rows").cast("bigint").alias("rows"), F.lit(1).alias("maps"),
        F.lit(False).alias("reset"), F.lit(False).alias("plan_change"),
        F.lit(None).cast("string").alias("tier"), F.lit(None).cast("timestamp").alias("period_end"))
    return built.unionByName(changes)


def _since_reset(events: DataFrame) -> DataFrame:
    """Each account's distinct events from its last reset on; nothing before can still matter."""
    order = F.struct("ts", "kind", "id")
    last = (events.where("reset").groupBy(F.col("user_id").alias("owner"))
            .agg(F.max(order).alias("last_reset")))
    return (events.dropDuplicates(["user_id", "kind", "id"])
            .join(last, F.col("user_id") == F.col("owner"), "left")
            .where(F.col("last_reset").isNull() | (order >= F.col("last_reset")))
            .select(*events.columns))


def _fold_final_builds(hold_days: int):
    """Sum up each account's builds that are over ``hold_days`` older than the newest event."""
    def fold(events: DataFrame) -> DataFrame:
        events = _since_reset(events)
        newest = events.agg(F.max("ts")).first()[0]
        if newest is None:
            return events
        final = ~F.col("plan_change") & (F.col("ts") < F.lit(newest) - F.make_dt_interval(F.lit(hold_days)))
        sums = events.where(final).groupBy("user_id").agg(
            F.max("ts").alias("ts"), F.lit(FOLDED_BUILDS).alias("kind"), F.lit(0).cast("bigint").alias("id"),
            F.sum("rows").alias("rows"), F.sum("maps").cast("int").alias("maps"), F.lit(False).alias("reset"),
            F.lit(False).alias("plan_change"), F.lit(None).cast("string").alias("tier"),
            F.lit(None).cast("timestamp").alias("period_end"))
        return events.where(~final).unionByName(sums)
    return fold


def _state(events: DataFrame) -> DataFrame:
    """``ACCOUNT_STATE_COLUMNS`` of every account that has events."""
    change = F.when(F.col("plan_change"), F.struct("ts", "kind", "id"))
    state = events.groupBy("user_id").agg(
        F.max_by(F.struct("tier", "period_end"), change).alias("last"),
        F.sum("rows").alias("rows"), F.sum("maps").alias("maps"))
    return state.select(
        "user_id", F.coalesce("last.tier", F.lit("free")).alias("plan"),
        F.col("last.period_end").alias("subscription_period_end"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("monthly_projected_rows"),
        F.coalesce("maps", F.lit(0)).cast("int").alias("monthly_projections"))


def _with_state(accounts: DataFrame, state: DataFrame) -> DataFrame:
    """``accounts`` with the plan and counters of ``state``; free and unused where it has none."""
    rest = accounts.drop(*ACCOUNT_STATE_COLUMNS[1:])
    return (rest.join(state.select(*ACCOUNT_STATE_COLUMNS), "user_id", "left")
            .fillna({"plan": "free", "monthly_projected_rows": 0, "monthly_projections": 0}))


def account_state_table(root: str, accounts: DataFrame, hold_days: int = HOLD_DAYS) -> KeyedTable:
    """Events that count for each account's current period, shown as the state of every account.

    Compaction sums up builds older than ``hold_days``, counted back from the
    newest event. A reset that arrives later than that no longer takes back
    builds summed up before it; all other late events count as if in time.
    """
    return KeyedTable(root, EVENT_SCHEMA, _since_reset, fold=_fold_final_builds(hold_days),
                      view=lambda events: _with_state(accounts.select("user_id"), _state(events)))


def accounts_table(root: str, accounts: DataFrame) -> KeyedTable:
    """The accounts table with the plan and counters that :func:`stream_account_state` writes."""
    def newest(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("user_id").agg(F.max_by(F.struct(*rows.columns), "batch").alias("row"))
                .select("row.*"))
    return KeyedTable(root, STATE_SCHEMA, newest, view=lambda state: _with_state(accounts, state).select(*accounts.columns))


def stream_account_state(events: DataFrame, table: KeyedTable, checkpoint: str,
                         accounts: KeyedTable | None = None, **kw):
    """Keep ``table`` and ``accounts`` current from a stream of ``account_events``.

    ``table`` holds the events of each account since its last reset, so an event
    counts however the sources are out of step, and a redelivered one changes
    nothing while it is held. After each micro-batch the accounts that it
    touched get their new plan and counters in ``accounts``.
    """
    def write_state(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        touched = rows.select("user_id").distinct()
        held = table.stored(spark).join(touched, "user_id", "left_semi").select(*rows.columns)
        accounts.upsert(_state(_since_reset(held)).withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            accounts.compact(spark, batch_id)

    return run_into(events, table, checkpoint, then=write_state if accounts is not None else None, **kw)
