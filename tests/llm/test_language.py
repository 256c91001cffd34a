from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa

from tests.llm.texts import DOCS, documents
from vecatlas.llm import language

# Invented languages: some shared syllables, some of their own.
PARTS = {"aa": ["ka", "lo", "the", "ing", "sh"], "bb": ["ka", "lo", "sch", "ung", "ü"], "cc": ["ka", "eau", "é", "ment"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_chances_match_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    scores, moves, start = rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), rng.normal(size=3)
    first = np.array([1, 0, 0, 0, 1, 1, 0, 0, 0], bool)
    want = np.zeros((9, 3))
    for labels in product(range(3), repeat=9):
        total = sum(scores[i, y] + (start[y] if first[i] else moves[labels[i - 1], y]) for i, y in enumerate(labels))
        for i, y in enumerate(labels):
            want[i, y] += np.exp(total)
    want /= want.sum(1, keepdims=True)
    for segment in (2, 4, 100):
        assert np.allclose(language.chances(scores, first, moves, start, segment), want)


def test_pairs_match_a_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    scores, moves, start = rng.normal(size=(8, 3)), rng.normal(size=(3, 3)), rng.normal(size=3)
    first = np.array([1, 0, 0, 0, 0, 1, 0, 0], bool)
    want = np.zeros((8, 3, 3))
    for labels in product(range(3), repeat=8):
        total = np.exp(sum(scores[i, y] + (start[y] if first[i] else moves[labels[i - 1], y]) for i, y in enumerate(labels)))
        for i in range(1, 8):
            want[i, labels[i - 1], labels[i]] += total
    want = (want / want.sum((1, 2), keepdims=True).clip(1e-300))[~first]
    both = language.both_ways(scores, first, moves, start, 4)
    assert np.allclose(language.pair_chances(*both, scores, first, moves), want)


def test_long_words_are_learned_whole():
    """Invented text without spaces: only the letters far behind the start tell the languages apart."""
    same = "ka" * 30
    texts = [f"{same}{tail}{same}" for tail in ("bolimu" * 5, "defaxo" * 5)] * 10
    field = language.fit(pa.array(texts), np.array([0, 1] * 10), ["aa", "bb"])
    far = field.triples[language._features(language.Words(*language.joined(pa.array(["bolimu"])), language.NO_LETTER))[0][2:4]]
    assert (far[:, 0] > far[:, 1]).all()


def test_held_out_documents_and_switches(spark):
    rng = random.Random(6)
    rows = [(i, text(rng, lang, rng.choice([3, 30, 400])), lang) for i, lang in enumerate(rng.choices(list(PARTS), k=400))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    field = language.train(docs.where("doc_id < 300"))
    out = {r.row.doc_id: r for r in language.predict(docs.where("doc_id >= 300"), field).collect()}
    assert np.mean([out[i].lang == lang for i, _, lang in rows[300:]]) >= 0.97
    mixed = " ".join(text(rng, lang, 25) for lang in ("aa", "cc", "bb"))
    words, found = language.label_words(field, pa.array([mixed, text(rng, "bb", 5)]))
    labels = np.array(field.languages)[found.argmax(1)]
    assert np.mean(labels == np.repeat(["aa", "cc", "bb", "bb"], [25, 25, 25, 5])) >= 0.95


def test_rare_languages_of_large_tables_are_learned(spark):
    rng = random.Random(8)
    rows = [(i, text(rng, lang, 20), lang) for i, lang in enumerate(["aa", "bb"] * 3000 + ["cc"] * 60)]
    field = language.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), most=10)
    assert field.languages == ["aa", "bb", "cc"]
    new = [(i, text(rng, lang, 20), lang) for i, lang in enumerate(list(PARTS) * 20)]
    out = language.predict(spark.createDataFrame(new, "doc_id bigint, text string, lang string"), field).collect()
    assert np.mean([r.lang == r.row.lang for r in out]) >= 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([*documents(), (1, "…—😀 12", "en", None, 1), (None, "é", None, None, 1)], DOCS)
    out = language.predict(docs, language.train(docs)).collect()
    assert len(out) == docs.count()
    for r in out:
        assert (r.lang == "und") == (not any(c.isalpha() for c in r.row.text or ""))
        assert 0 <= r.score <= 1 and r.lang in ("en", "de", "und")


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b", None, None, 3)], DOCS)
    assert [r.lang for r in language.predict(docs, language.train(docs)).collect()] == ["und"]
    assert language.predict(docs.limit(0), language.train(docs.limit(0))).count() == 0
