"""Account replay, plan events, usage audit and the map registry."""

from __future__ import annotations

import datetime as dt

import pytest

from vecatlas.operators import accounts as A
from vecatlas.plans import account_jobs as J
from vecatlas.session import work_path
from vecatlas.sources.tables import SCHEMAS

from .helpers import assert_same, duck

CASES = [
    (J.classify_plan_events_job, J.CLASSIFY_PLAN_EVENTS_SQL),
    (J.new_accounts_job, J.NEW_ACCOUNTS_SQL),
    (J.account_state_job, J.ACCOUNT_STATE_SQL),
    (J.usage_report_job, J.USAGE_REPORT_SQL),
    (J.audit_builds_job, J.AUDIT_BUILDS_SQL),
    (J.map_registry_job, J.MAP_REGISTRY_SQL),
    (J.expired_maps_job, J.EXPIRED_MAPS_SQL),
    (J.registry_history_job, J.REGISTRY_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def _t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour)


FREE, PRO = A.FREE_PRICE, A.PRO_PRICE


def _item(price, start, end):
    return {"price": {"id": price}, "current_period_start": start, "current_period_end": end}


def _event(event_id, ts, customer, new, old=None, invoice=None):
    """A subscription update webhook event, made up for the test."""
    obj = {"customer": customer, "items": {"data": new}} if new is not None else None
    prev = {"latest_invoice": invoice, "items": {"data": old} if old is not None else None}
    return (event_id, ts, "customer.subscription.updated", {"object": obj, "previous_attributes": prev})


def _accounts(spark):
    # Made-up accounts for the test.
    return spark.createDataFrame(
        [("u1", "au_1", "cust_1", None, "free", 0, 0, _t(1), _t(1))], SCHEMAS["accounts"])


def _builds(spark, rows):
    return spark.createDataFrame(
        [(rid, "u1", "db1", f"t{rid}", "tbl", est, act, "live", ts) for rid, ts, est, act in rows],
        SCHEMAS["build_requests"])


def test_replay_example(spark):
    # build 100, upgrade, build 50, renew, build 7 -> pro, 7 rows, 1 map
    events = spark.createDataFrame([
        _event(1, _t(2), "cust_1", [_item(PRO, 100, 200)], [_item(FREE, 0, 100)]),
        _event(2, _t(4), "cust_1", [_item(PRO, 200, 300)], [_item(PRO, 100, 200)], "in_1"),
    ], SCHEMAS["billing_events"])
    builds = _builds(spark, [(1, _t(1), 100, None), (2, _t(3), 50, 50), (3, _t(5), 7, 7)])
    plan = A.classify_plan_events(events)
    got = {r["event_id"]: (r["switch"], r["renewal"]) for r in plan.collect()}
    assert got == {1: ("free_to_pro", False), 2: ("none", True)}
    state = A.account_state(_accounts(spark), builds, plan).collect()
    assert [(r["plan"], r["monthly_projected_rows"], r["monthly_projections"]) for r in state] == \
        [("pro", 7, 1)]
    assert state[0]["subscription_period_end"] == dt.datetime(1970, 1, 1, 0, 5)


def test_build_at_the_instant_of_a_reset_counts_after_it(spark):
    events = spark.createDataFrame([
        _event(1, _t(3), "cust_1", [_item(FREE, 100, 200)], [_item(PRO, 0, 100)]),
    ], SCHEMAS["billing_events"])
    builds = _builds(spark, [(1, _t(1), 10, 10), (2, _t(3), 20, 20)])
    plan = A.classify_plan_events(events)
    state = A.account_state(_accounts(spark), builds, plan).collect()[0]
    assert (state["plan"], state["monthly_projected_rows"], state["monthly_projections"]) == \
        ("free", 20, 1)


def test_audit_example(spark):
    # free with 200,000 rows used: 50,000 more passes, 50,001 fails
    events = spark.createDataFrame([], SCHEMAS["billing_events"])
    builds = _builds(spark, [(1, _t(1), 200_000, 200_000), (2, _t(2), 50_000, None),
                             (3, _t(2, 1), 50_001, 40_000)])
    rows = {r["request_id"]: r for r in
            A.audit_builds(_accounts(spark), builds, A.classify_plan_events(events)).collect()}
    assert rows[2]["rows_left_before"] == 50_000 and not rows[2]["too_many_rows"]
    assert rows[2]["row_correction"] == 0
    assert rows[3]["rows_left_before"] == 0 and rows[3]["too_many_rows"]
    assert rows[3]["maps_left_before"] == 8 and rows[3]["row_correction"] == -10_001


def test_malformed_events_are_quarantined(spark):
    events = spark.createDataFrame([
        _event(1, _t(1), "cust_1", []),
        _event(2, _t(1), None, [_item(PRO, 0, 1)]),
        _event(3, _t(1), "cust_1", None),
        _event(3, _t(1), "cust_1", None),
    ], SCHEMAS["billing_events"])
    rows = A.classify_plan_events(events).collect()
    assert len(rows) == 3
    assert all(r["error"] == "malformed" and r["tier"] is None and r["switch"] is None for r in rows)


def test_usage_report_example(spark):
    acc = spark.createDataFrame([("u1", "a", "c", None, "free", 200_000, 3, _t(1), _t(1))],
                                SCHEMAS["accounts"])
    r = A.usage_report(acc).collect()[0]
    assert (r["rows_left"], r["maps_left"], r["rows_pct"], r["maps_pct"]) == (50_000, 7, 80.0, 30.0)


def test_appended_accounts_have_their_keys(spark):
    """Made-up sign-ins; appending them twice gives the same keys."""
    fresh = spark.createDataFrame([("au_2", _t(3)), ("au_3", _t(4))], "auth_id string, first_seen timestamp").select(
        *A.new_account_columns())
    table = work_path(spark, "accounts")
    _accounts(spark).write.parquet(table)
    for _ in range(2):
        A.append_accounts(fresh, table)
    rows = spark.read.schema(SCHEMAS["accounts"]).parquet(table).where("auth_id <> 'au_1'").collect()
    assert len(rows) == 4 and len({r.user_id for r in rows}) == len({r.billing_id for r in rows}) == 2
    assert all(r[c] is not None for r in rows for c in r.asDict() if c != "active_db")
    assert {r.subscription_period_end.month for r in rows} == {2}


def test_stages_of_a_renamed_and_deleted_map(spark):
    rows = [(4, "m", "deleted", _t(1, 12)), (1, "m", "creating", _t(1, 10)), (3, "m", "live", _t(1, 11)),
            (2, "m", "live", _t(1, 10) + dt.timedelta(minutes=5)), (3, "m", "live", _t(1, 11))]
    log = spark.createDataFrame(rows, "log_id bigint, projection_id string, status string, logged_at timestamp")
    got = [(r.position, r.status, r.seconds) for r in A.status_stages(log).orderBy("position").collect()]
    assert got == [(1, "creating", 300.0), (2, "live", 6900.0), (3, "deleted", None)]
