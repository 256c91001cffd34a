from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.texts import DOCS, documents
from vecatlas.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets_of(text, most_words, buckets):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def drawn(docs, target, most_words, buckets, percent, min_words):
    """Document by document: features, weight, score and rank."""
    found = [(key, *buckets_of(text, most_words, buckets)) for key, text in docs]
    s = Counter(b for *_, f in found for b in f)
    t = Counter(b for text in target for b in buckets_of(text, most_words, buckets)[1])
    out = []
    for key, n_words, features in found:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
                 for b in features]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        out.append((key, n_words, len(features), weight,
                    weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((-score, key) for key, n_words, *_, score in out if n_words >= min_words)
    ranks = {key: i for i, (_, key) in enumerate(able[:len(able) * percent // 100], 1)}
    return sorted((*row, ranks.get(row[0])) for row in out)


@pytest.mark.parametrize("most_words, buckets, percent, min_words", [(1, 10_000, 10, 20), (3, 50, 65, 0)])
def test_draw_matches_one_document_at_a_time(spark, most_words, buckets, percent, min_words):
    rows = documents()
    target = [r[1] for r in rows[5:15]] + [None, ""]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("source", "weight").repartition(5)
    like = spark.createDataFrame([(t,) for t in target], "text string")
    weighed = importance.weigh(docs, like, most_words=most_words, buckets=buckets)
    got = importance.draw(weighed.select("row.doc_id", "n_words", "n_features", "weight"), percent=percent,
                          min_words=min_words).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
    assert sorted(map(tuple, got.collect())) == drawn([r[:2] for r in rows], target, most_words, buckets, percent, min_words)


def test_checksums_of_any_length():
    values = [b"", b"a", b"the", b"\xc3\xa9", b"x" * 95, b"y" * 96, b"z" * 97, b"long" * 4000] * 2
    found = importance.crc32_of_each(pa.array([b"skipped", *values], pa.large_binary())[1:])
    assert found.tolist() == [zlib.crc32(v) for v in values]


def test_repeated_rows_null_keys_and_empty_tables(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id bigint, text string")
    out = importance.draw(importance.weigh(docs, docs.limit(0)).select("row.*", "n_words", "weight"), percent=100)
    assert sorted(r["rank"] or 0 for r in out.collect()) == [0, 1, 2, 3]
    none = importance.draw(importance.weigh(docs.limit(0), docs).select("row.*", "n_words", "weight"))
    assert none.count() == 0
