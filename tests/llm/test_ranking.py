from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import DOCS, documents
from vecatlas.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id bigint, text string"


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, most):
    """Every query against every document."""
    counts = [(key, Counter(terms_of(text))) for key, text in docs]
    n = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        found = []
        for key, c in counts:
            size = 50 + (50 * c.total() * n) // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * size))
                        for t in set(terms_of(text)) if c[t])
            if score > 0:
                found.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def queries(rows):
    """Pieces of documents, so that queries share many terms, and odd ones."""
    texts = [" ".join((r[1] or "").split()[i:i + 25]) for r in rows[:40] for i in (0, 10)]
    return [*((7 * i, t) for i, t in enumerate(texts)), (900, None), (901, ""), (902, "unheard-of"), (903, "ONE one!")]


@pytest.mark.parametrize("block, sums", [(512, 4 << 20), (20, 3000)])
def test_ranks_match_every_query_against_every_document(spark, monkeypatch, block, sums):
    monkeypatch.setattr(ranking, "BLOCK_QUERIES", block)
    monkeypatch.setattr(ranking, "MOST_SUMS", sums)
    rows = documents()
    items = queries(rows)
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("source", "score").repartition(5)
    got = ranking.search(docs, spark.createDataFrame(items, ITEMS), most=12).collect()
    assert sorted(map(tuple, got)) == ranked([r[:2] for r in rows], items, 12)


def test_queries_share_partial_sums():
    rng = np.random.default_rng(1)
    member = rng.random((60, 40)) < 0.4
    leaves = rng.integers(0, 1000, (60, 7))
    steps, left = ranking.share_sums(member)
    query, part = np.nonzero(left.T)
    plan = ranking.Plan(np.arange(40), [], np.arange(60), steps, part, np.searchsorted(query, np.arange(40), "right"))
    assert (ranking.add_up(plan, leaves) == member.T.astype(np.int64) @ leaves).all()
    additions = sum(a.size for a, _ in steps) + left.sum() - 40
    assert additions < 0.7 * (member.sum() - 40)


def test_repeated_and_null_keys(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red fox"), (2, "dog")], ITEMS.replace("item", "doc"))
    items = spark.createDataFrame([(5, "fox"), (5, "fox"), (None, "dog")], ITEMS)
    got = [(r.query_id, r.rank, r.id) for r in ranking.search(docs, items).collect()]
    assert sorted(got, key=str) == sorted([(5, 1, None), (5, 2, 1), (5, 3, 1)] * 2 + [(None, 1, 2)], key=str)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame(documents(), DOCS), spark.createDataFrame([], ITEMS)
    assert ranking.search(docs, none).count() == 0
    assert ranking.search(docs.limit(0), spark.createDataFrame([(1, "ka lo")], ITEMS)).count() == 0
