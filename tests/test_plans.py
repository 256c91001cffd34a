"""Physical plans: pruned scans, pushed filters, and no Cartesian products."""

from __future__ import annotations

import pytest

from vecatlas.plans import account_jobs as AJ
from vecatlas.plans import explore_jobs as EJ
from vecatlas.plans import map_jobs as MJ
from vecatlas.plans import search_jobs as SJ
from vecatlas.plans import source_jobs as SO


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [SJ.knn_l2_job, SJ.knn_cosine_job, SJ.hybrid_search_job, AJ.account_state_job,
        AJ.audit_builds_job, AJ.map_registry_job, AJ.expired_maps_job, EJ.query_overlay_job,
        EJ.mark_selected_job, MJ.clip_normalize_job, SO.validate_source_job]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_product(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_single_query_search_reads_two_columns_and_keeps_top_k(spark, sf001):
    plan = _plan(SJ.knn_l2_job(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<item_id:bigint,embedding:array<float>>" in plan


def test_event_filters_reach_the_scan(spark, sf001):
    plan = _plan(AJ.classify_plan_events_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,customer.subscription.updated)]" in plan
