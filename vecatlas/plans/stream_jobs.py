"""Streaming jobs over a folder of tables.

Each job streams one or two tables of ``folder`` through its Structured
Streaming query (``availableNow``), keeps the result in a keyed table under
the session's checkpoint folder and returns that table as it stands after the
stream caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import accounts as A
from ..session import prepare, work_path
from ..sources.tables import read_table, stream_path
from ..streaming import streams as S
from . import source_jobs as SJ

# Declared dimension of the current vector table fed by text exports.
DUMP_DIM = 32


def _stream(spark, folder, name):
    return S.read_stream(spark, stream_path(folder, name), name)


def stream_plan_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classified billing events kept current from the billing event stream."""
    prepare(spark)
    root = work_path(spark, "plan-events")
    table = S.plan_events_table(f"{root}/table")
    S.stream_plan_events(_stream(spark, folder, "billing_events"), table, f"{root}/checkpoint",
                         quarantine=f"{root}/quarantine")
    return table.read(spark)


def stream_signups_job(spark: SparkSession, folder: str) -> DataFrame:
    """New accounts created from the sign-in event stream."""
    prepare(spark)
    root = work_path(spark, "signups")
    table = S.signups_table(f"{root}/table")
    S.stream_signups(_stream(spark, folder, "signup_events"), read_table(spark, folder, "accounts"),
                     table, f"{root}/checkpoint")
    return table.read(spark)


def stream_map_registry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Registry table maintained from the registry log stream."""
    prepare(spark)
    root = work_path(spark, "registry")
    table = S.registry_table(f"{root}/table")
    S.stream_map_registry(_stream(spark, folder, "map_status_log"), table, f"{root}/checkpoint")
    return table.read(spark)


def stream_vector_dump_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current vector table kept up to date from the raw export stream."""
    prepare(spark)
    root = work_path(spark, "vector-dump")
    table = SJ.vector_table(f"{root}/table")
    S.stream_vector_dump(_stream(spark, folder, "vec_dump"), table, f"{root}/checkpoint",
                         dim=DUMP_DIM, quarantine=f"{root}/quarantine")
    return table.read(spark).select(*SJ.VECTOR_COLUMNS)


def stream_account_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plans and counters of the accounts table, kept current from the build and billing streams."""
    prepare(spark)
    root = work_path(spark, "account-state")
    accounts = read_table(spark, folder, "accounts")
    plan = A.classify_plan_events(_stream(spark, folder, "billing_events"), dedupe=False)
    events = S.account_events(_stream(spark, folder, "build_requests"), plan, accounts)
    table = S.accounts_table(f"{root}/accounts", accounts)
    S.stream_account_state(events, S.account_state_table(f"{root}/events", accounts), f"{root}/checkpoint", table)
    return table.read(spark).select(*S.ACCOUNT_STATE_COLUMNS)
