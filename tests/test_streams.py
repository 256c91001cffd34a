"""Streams equal their batch jobs for any split into micro-batches, across a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vecatlas.operators import accounts as A
from vecatlas.plans import account_jobs as AJ
from vecatlas.plans import source_jobs as SO
from vecatlas.sources.tables import read_table
from vecatlas.streaming import streams as S

from .helpers import assert_same, duck


def _split(folder: str, name: str, parts: int, order: str | None = None, copies: int = 0):
    """Arrow slices of one table (optionally in ``order``, with some rows sent twice)."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    if order:
        table = table.sort_by(order)
    n = table.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    slices = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]
    if copies:
        slices[-1] = slices[-1].__class__.from_batches(
            slices[-1].to_batches() + table.slice(0, copies).to_batches(), schema=table.schema)
    return slices


def _drop(slices, into: str, start: int, stop: int):
    os.makedirs(into, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(slices[i], os.path.join(into, f"part-{i:03d}.parquet"))


def _run_in_two_legs(spark, folder, name, start_query, parts=4, order=None, copies=0):
    """Stream a table in one-file batches, stopping after half the files and restarting."""
    work = tempfile.mkdtemp(prefix=f"stream-{name}-")
    source, checkpoint = os.path.join(work, "source"), os.path.join(work, "checkpoint")
    slices = _split(folder, name, parts, order, copies)
    _drop(slices, source, 0, parts // 2)
    start_query(S.read_stream(spark, source, name, max_files_per_trigger=1), checkpoint)
    _drop(slices, source, parts // 2, parts)
    query = start_query(S.read_stream(spark, source, name, max_files_per_trigger=1), checkpoint)
    assert query.lastProgress is not None
    return work


def test_plan_event_stream_equals_batch(spark, sf001):
    table = S.plan_events_table(tempfile.mkdtemp(prefix="plan-table-"))
    quarantine = tempfile.mkdtemp(prefix="plan-quarantine-")
    _run_in_two_legs(spark, sf001, "billing_events",
                     lambda s, c: S.stream_plan_events(s, table, c, quarantine=quarantine), copies=5)
    bad = {r.event_id for r in spark.read.parquet(quarantine).collect()}
    assert bad and bad == {r.event_id for r in table.read(spark).where("error is not null").collect()}
    assert_same(table.read(spark), duck(sf001), AJ.CLASSIFY_PLAN_EVENTS_SQL)


def test_signup_stream_equals_batch(spark, sf001):
    table = S.signups_table(tempfile.mkdtemp(prefix="signup-table-"))
    accounts = read_table(spark, sf001, "accounts")
    _run_in_two_legs(spark, sf001, "signup_events",
                     lambda s, c: S.stream_signups(s, accounts, table, c), parts=5, copies=3)
    assert_same(table.read(spark), duck(sf001), AJ.NEW_ACCOUNTS_SQL)


def test_registry_stream_equals_batch(spark, odd):
    table = S.registry_table(tempfile.mkdtemp(prefix="registry-table-"))
    _run_in_two_legs(spark, odd, "map_status_log",
                     lambda s, c: S.stream_map_registry(s, table, c, compact_every=2),
                     parts=6, copies=7)
    assert any(name.startswith("base=") for name in table._folders(spark))
    assert_same(table.read(spark), duck(odd), AJ.MAP_REGISTRY_SQL)


def test_vector_dump_stream_equals_batch(spark, odd):
    root = tempfile.mkdtemp(prefix="dump-table-")
    table = SO.vector_table(os.path.join(root, "table"))
    _run_in_two_legs(spark, odd, "vec_dump",
                     lambda s, c: S.stream_vector_dump(s, table, c, dim=32,
                                                       quarantine=os.path.join(root, "quarantine")),
                     parts=4, order=[("dumped_at", "descending")], copies=4)
    assert_same(table.read(spark).select(*SO.VECTOR_COLUMNS), duck(odd), SO.MERGE_VECTOR_DUMP_SQL)
    bad = spark.read.parquet(os.path.join(root, "quarantine"))
    assert bad.where(F.col("error").isNull()).count() == 0 and bad.count() > 0


def test_account_state_stream_keeps_late_events(spark, sf001):
    """Files out of time order, one source far ahead of the other, and a restart between them."""
    work = tempfile.mkdtemp(prefix="account-stream-")
    accounts = read_table(spark, sf001, "accounts")
    table = S.account_state_table(os.path.join(work, "table"), accounts, hold_days=10_000)
    current = S.accounts_table(os.path.join(work, "accounts"), accounts)
    billing = _split(sf001, "billing_events", 4, [("ts", "descending")], copies=9)
    builds = _split(sf001, "build_requests", 4, [("requested_at", "ascending")])
    src_b, src_r = os.path.join(work, "billing"), os.path.join(work, "builds")
    for first, last in ((0, 1), (1, 4)):
        _drop(billing, src_b, first, last)
        _drop(builds, src_r, first, last)
        plan = A.classify_plan_events(S.read_stream(spark, src_b, "billing_events", 1), dedupe=False)
        events = S.account_events(S.read_stream(spark, src_r, "build_requests", 1), plan, accounts)
        S.stream_account_state(events, table, os.path.join(work, "checkpoint"), current, compact_every=2)
    assert_same(table.read(spark).select(*S.ACCOUNT_STATE_COLUMNS), duck(sf001), AJ.ACCOUNT_STATE_SQL)
    whole = current.read(spark)
    assert whole.columns == accounts.columns
    assert_same(whole.select(*S.ACCOUNT_STATE_COLUMNS), duck(sf001), AJ.ACCOUNT_STATE_SQL)


def test_old_builds_of_an_account_are_summed_up(spark):
    """A made-up account that never renews: its old builds take one row, and later events still count."""
    start = dt.datetime(2024, 1, 1)

    def events(rows):
        return spark.createDataFrame(
            [("u", start + dt.timedelta(days=day), A.BUILD_SECOND if build else A.BILLING_FIRST, i, build, int(build > 0), not build, not build,
              None if build else "pro", None) for i, day, build in rows], S.EVENT_SCHEMA)

    accounts = spark.createDataFrame([("u",), ("v",)], "user_id string")
    table = S.account_state_table(tempfile.mkdtemp(prefix="events-"), accounts, hold_days=30)
    table.upsert(events([(i, i, 10) for i in range(100)]), 0)
    table.compact(spark, 0)
    assert table.stored(spark).count() == 32
    table.upsert(events([(200, 5, 7), (201, 101, 1)]), 1)
    table.compact(spark, 1)
    state = {r.user_id: (r.plan, r.monthly_projected_rows, r.monthly_projections) for r in table.read(spark).collect()}
    assert state == {"u": ("free", 1008, 102), "v": ("free", 0, 0)}
    table.upsert(events([(300, 102, 0), (301, 103, 4)]), 2)
    table.compact(spark, 2)
    assert table.read(spark).where("user_id = 'u'").first()[1:] == ("pro", None, 4, 1)
