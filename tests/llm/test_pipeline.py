"""The corpus pipeline's stages one after the other, on invented documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.texts import DOCS, documents, sentence
from vecatlas.llm.tables import stored

INSULT = "grumblewort"  # made up


def write(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def corpus():
    """Odd rows, copies, toxic documents and one passage that two documents share."""
    rng = random.Random(99)
    rows = documents(seed=13)
    toxic = [(5000 + i, f"{sentence(rng, 20)} {INSULT} {INSULT} {sentence(rng, 20)}", "en", "web", 1) for i in range(60)]
    passage = sentence(rng, 60)
    shared = [(6000 + i, f"{sentence(rng, 30)}\n{passage}\n{sentence(rng, 30)}", None, None, None) for i in range(2)]
    rows += [*toxic, *shared, (None, sentence(rng, 40), "en", None, 1), (7000, sentence(rng, 40), "de", "web", 1)]
    labels = [(r[0], 1, int(INSULT in (r[1] or ""))) for r in rows if r[0] is not None]
    return rows, labels, passage


def test_each_stage_does_its_work(spark, tmp_path):
    rows, labels, passage = corpus()
    docs = spark.createDataFrame(rows, DOCS)
    for name in ("row", "id", "_id", "chunk", "score"):  # columns that stages might use themselves
        docs = docs.withColumn(name, docs.doc_id * 2)
    folder = write(spark, tmp_path, docs, labels)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"] and len(docs.columns) == 10
        kept[name] = docs.collect()
        assert all(r["id"] == r["_id"] == r["chunk"] == (r.doc_id * 2 if r.doc_id is not None else None) for r in kept[name])
    clean = {r[0] for r in rows if INSULT not in (r[1] or "")}
    assert clean - {r.doc_id for r in kept["toxicity"]} == set()
    assert sum(INSULT in (r.text or "") for r in kept["toxicity"]) <= 3
    texts = Counter(r.text for r in kept["near duplicates"])
    assert max(texts.values()) == 1 and {None, 6000, 6001, 7000} <= {r.doc_id for r in kept["near duplicates"]}
    assert sum(passage in (r.text or "") for r in kept["repeated passages"]) == 1
    assert {r.doc_id for r in kept["mixing"]} <= {r.doc_id for r in kept["repeated passages"]}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert Counter(r.doc_id for r in packed if r.piece == 0) == Counter(r.doc_id for r in kept["mixing"])


@pytest.mark.parametrize("labelled", [False, True])
def test_an_empty_table_gives_no_sequences(spark, tmp_path, labelled):
    folder = write(spark, tmp_path, spark.createDataFrame([], DOCS), [(1, 1, 1)] if labelled else [])
    assert corpus_pipeline.run(spark, folder).count() == 0
