from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.texts import DOCS, documents, sentence
from vecatlas.llm import chunks, substrings


def plain(rows):
    """Every 50-byte string with the smallest key it starts in, then one pass over all bytes."""
    first: dict[bytes, int] = {}
    data = [(-1 if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    for key, text in data:
        for i in range(len(text) - 49):
            s = text[i:i + 50]
            first[s] = min(first.get(s, key), key)
    out = []
    for key, text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < key:
                gone[i:i + 50] = b"\1" * 50
        out.append((key, len(text), sum(gone), bytes(c for c, g in zip(text, gone, strict=True) if not g)))
    return sorted(out)


def check(spark, rows):
    frame = spark.createDataFrame([(r[0], r[1]) for r in rows], "doc_id bigint, text string").repartition(5)
    out = substrings.remove_repeats(frame).collect()
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, sum(s.length for s in r.spans), bytes(r.kept))
                   for r in out)
    assert found == plain(rows)
    for r in out:
        ends = [0]
        for s in r.spans:
            assert s.start > ends[-1] or ends == [0]
            ends.append(s.start + s.length)
    return found


@pytest.mark.parametrize("chunk", [2_000, 40_000, 4 << 20])
def test_matches_a_search_for_every_string(spark, monkeypatch, chunk):
    rng = random.Random(chunk)
    shared = [sentence(rng, 14), "ab" * 60, "x" * 49, "y" * 50, sentence(rng, 40)]
    rows = [(r[0], r[1]) for r in documents(seed=9, n=60)]
    for i in range(60):
        parts = [sentence(rng, rng.randint(0, 9)), rng.choice(shared), sentence(rng, rng.randint(0, 9)),
                 rng.choice(shared)[rng.randint(0, 30):]]
        rows.append((rng.randint(-5, 2000), rng.choice(["", " "]).join(parts)))
    rows += [rows[-1], (None, shared[0]), (None, None), (5000, "ab" * 4000), (5001, "ba" * 300)]
    rng.shuffle(rows)
    monkeypatch.setattr(chunks, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(substrings, "BUCKET_BYTES", max(500, chunk // 8))
    assert sum(r[2] for r in check(spark, rows)) > 10_000


def test_equal_windows_pick_the_same_place_across_blocks(monkeypatch):
    monkeypatch.setattr(substrings, "BLOCK", 300)
    rng = random.Random(5)
    passage = sentence(rng, 200).encode()
    data = sentence(rng, 60).encode() + passage + sentence(rng, 30).encode() + passage
    place, first, last, _ = substrings.suffixes(data + bytes(64), np.array([len(data)]))
    picked = {w: p - w for p, a, b in zip(place.tolist(), first.tolist(), last.tolist(), strict=True)
              for w in range(a, b + 1)}
    assert sorted(picked) == list(range(len(data) - 49))
    one, two = data.index(passage), data.rindex(passage)
    assert all(picked[one + i] == picked[two + i] for i in range(len(passage) - 49))


def test_empty_table(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
