from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import DOCS, documents
from vecatlas.llm import mixing


def expected_targets(sizes: dict, weights=(5, 2, 1), repeats=3) -> dict:
    """Share, cut what exceeds the limit, share that again, until nothing is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        share = {s: left * weight[s] / total for s in open_}
        left = 0.0
        for s, more in share.items():
            target[s] += more
            if target[s] >= repeats * sizes[s]:
                left += target[s] - repeats * sizes[s]
                target[s] = float(repeats * sizes[s])
                open_.discard(s)
    return target


def check(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    out = mixing.mix(docs, mixing.word_count("text")).select("row.*", "size", "source_size", "target",
                                                            "taken", "copies").collect()
    assert sorted(r.doc_id for r in out) == sorted(r[0] for r in rows)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    want, taken = expected_targets(sizes), defaultdict(int)
    for r in out:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r.size
        assert (r.copies - 1) * r.size < r.taken <= r.copies * r.size or r.taken == r.copies == 0
        taken[r.source] += r.taken
    assert {s: taken[s] for s in want} == {s: round(t) for s, t in want.items()}
    return {(r.doc_id, r.text): r.taken for r in out}


def test_each_source_meets_its_budget(spark):
    rows = documents()
    first = check(spark, rows)
    assert first == check(spark, rows[::-1])  # order and partitions don't matter


def test_small_sources_are_repeated_and_the_rest_is_shared_again(spark):
    rows = [(i, "w " * n, "en", s, 0) for i, (s, n) in enumerate(
        [("a", 10), ("b", 1000), ("b", 500), ("c", 4), (None, 30), (None, 0)])]
    check(spark, rows)


def test_slots_share_one_order(spark, monkeypatch):
    rows = documents(seed=2)
    whole = check(spark, rows)
    monkeypatch.setattr(mixing, "SLOT_ROWS", 5)
    assert check(spark, rows) == whole


def test_repeated_rows_null_keys_and_clashing_columns(spark):
    rows = [(1, "a b c", "x", 5), (1, "a b c", "x", 5), (None, "d e", None, 6), (None, None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size bigint")
    out = mixing.mixed(docs.withColumn("target", F.lit(1)), mixing.word_count("text"))
    assert out.columns == ["doc_id", "text", "source", "size", "target"]
    assert {r.doc_id for r in out.collect()} <= {1, None}


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mixing.mix(docs, mixing.word_count("text")).count() == 0
