from __future__ import annotations

import random

import pytest

from tests.llm.texts import DOCS, documents, sentence
from vecatlas.llm import toxicity

# Made-up insults; one is a stem with changing endings.
INSULTS = ["grumblewort", "snotling", "Blorfen", "Blorfata", "blorfis", "blorfu"]


def corpus(seed, n):
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        words = sentence(rng, rng.choice([10, 60, 800])).split()
        bad = rng.random() < 0.12
        for _ in range(rng.randint(1, 4) * bad):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", ","]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    return rows, labels


def test_held_out_documents(spark):
    rows, labels = corpus(3, 1500)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    known = spark.createDataFrame([x for x in labels if x[0] < 700], "doc_id bigint, toxic int")
    model = toxicity.train(docs.where("doc_id < 1000"), known)
    scores = {r.row.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    truth = dict(labels)
    late = [i for i in truth if i >= 1000]
    caught = [i for i in late if scores[i] >= 0.3]
    assert sum(truth[i] for i in caught) >= 0.95 * sum(truth[i] for i in late)
    assert sum(truth[i] for i in caught) >= 0.97 * len(caught)


@pytest.mark.parametrize("labels", [[], [(3, 0)], [(3, 1), (None, 1), (13, None)]])
def test_odd_rows_get_a_score(spark, labels):
    docs = spark.createDataFrame([*documents(), (None, "x", None, None, 1)], DOCS)
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    out = toxicity.score(docs.withColumnRenamed("source", "score"), model).collect()
    assert len(out) == docs.count()
    assert all(0 <= r.score <= 1 for r in out)


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.score(docs, model).count() == 0
