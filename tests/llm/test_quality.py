from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.texts import DOCS, documents, sentence
from vecatlas.llm import quality


def spoiled(rng, words):
    """Text made bad for the test: shouted, cut into table cells, or one word over and over."""
    kind = rng.randrange(3)
    if kind == 0:
        return " ".join(w.upper() + "!!" for w in words)
    return " | ".join(words) if kind == 1 else " ".join([words[0]] * len(words))


def corpus(seed, n):
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        words = sentence(rng, rng.choice([12, 60, 800])).split()
        good = rng.random() < 0.7
        rows.append((i, " ".join(words) if good else spoiled(rng, words)))
        labels.append((i, int(good)))
    return rows, labels


def test_held_out_documents(spark):
    rows, labels = corpus(4, 1500)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    known = spark.createDataFrame([x for x in labels if x[0] < 1000], "doc_id bigint, quality int")
    model = quality.train(docs, known)
    scores = {r.row.doc_id: r.score for r in quality.score(docs, model).collect()}
    late = [(scores[i], good) for i, good in labels if i >= 1000]
    assert np.mean([s >= 0.7 for s, good in late if good]) >= 0.97
    assert np.mean([s < 0.7 for s, good in late if not good]) >= 0.97
    # Scores are chances: among documents of middling score, about that share is good.
    assert abs(np.mean([s for s, _ in late]) - np.mean([good for _, good in late])) < 0.03


def test_more_labels_than_the_sample_holds(spark):
    rows, labels = corpus(5, 900)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = quality.train(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"), most=200)
    scores = {r.row.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.7) == good for i, good in labels]) >= 0.95


@pytest.mark.parametrize("labels", [[], [(3, 0)], [(3, 1), (None, 1), (13, None)], [(3, 1), (13, 0), (3, 1)]])
def test_odd_rows_get_a_score(spark, labels):
    docs = spark.createDataFrame([*documents(), (None, "x", None, None, 1)], DOCS)
    model = quality.train(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"))
    out = quality.score(docs.withColumnRenamed("source", "score"), model).collect()
    assert len(out) == docs.count()
    assert all(0 <= r.score <= 1 for r in out)


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    model = quality.train(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert quality.score(docs, model).count() == 0
