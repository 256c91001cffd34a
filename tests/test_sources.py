"""Source checks, text vector parsing, merges and sharded snapshots."""

from __future__ import annotations

import datetime as dt

import pytest

from vecatlas.plans import source_jobs as J
from vecatlas.session import work_path
from vecatlas.sources.tables import read_table

from .helpers import assert_same, duck

CASES = [
    (J.validate_source_job, J.VALIDATE_SOURCE_SQL),
    (J.load_text_vectors_job, J.LOAD_TEXT_VECTORS_SQL),
    (J.merge_vector_dump_job, J.MERGE_VECTOR_DUMP_SQL),
    (J.compact_vector_table_job, J.MERGE_VECTOR_DUMP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def _dump(spark, rows):
    return spark.createDataFrame(rows, "item_key string, vec_text string, source_db string, dumped_at timestamp")


def test_compaction_keeps_the_table(spark):
    """Made-up exports: one base replaces all batches, and later batches count as without it."""
    def rows(*items):
        return spark.createDataFrame([(k, [float(v)], "s", dt.datetime(2024, 1, day), f"[{v}]") for k, v, day in items],
                                     J.VECTOR_TABLE_SCHEMA)

    table = J.vector_table(work_path(spark, "compacted"))
    table.upsert(rows(("a", 1, 1), ("b", 2, 5)), 0)
    table.upsert(rows(("a", 3, 2), ("b", 4, 4)), 1)
    before = sorted(table.read(spark).collect())
    table.compact(spark, 1)
    assert table._folders(spark) == ["base=000000000001"]
    table.compact(spark, 1)
    assert sorted(table.read(spark).collect()) == before
    table.upsert(rows(("a", 5, 1), ("c", 6, 1)), 2)
    assert {r.item_key: r.vec_text for r in table.read(spark).collect()} == {"a": "[3]", "b": "[2]", "c": "[6]"}
