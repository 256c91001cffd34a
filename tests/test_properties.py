"""Laws: precision examples, full probing, and results independent of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from vecatlas.operators import accounts as A
from vecatlas.operators import search as S
from vecatlas.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replay_does_not_depend_on_partitioning(spark, sf001):
    acc = read_table(spark, sf001, "accounts")
    builds = read_table(spark, sf001, "build_requests")
    plan = A.classify_plan_events(read_table(spark, sf001, "billing_events"))
    base_state = A.account_state(acc, builds, plan)
    base_audit = A.audit_builds(acc, builds, plan)
    for n in (1, 13):
        b, p = builds.repartition(n), plan.repartition(n, "event_id")
        assert _same(A.account_state(acc.repartition(n), b, p), base_state)
        assert _same(A.audit_builds(acc.repartition(n), b, p), base_audit)


def test_search_does_not_depend_on_partitioning(spark, sf001):
    items = read_table(spark, sf001, "vec_items")
    probes = read_table(spark, sf001, "probe_vectors")
    base = S.knn_join(items, probes, 10, 64)
    hybrid = S.hybrid_search(items, probes, 10, 64)
    for n in (1, 17):
        assert _same(S.knn_join(items.repartition(n), probes, 10, 64), base)
        assert _same(S.hybrid_search(items.repartition(n, "collection"), probes, 10, 64), hybrid)
    assert base.groupBy("query_id").count().where(F.col("count") != 10).count() == 0
