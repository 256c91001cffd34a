from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.texts import DOCS, documents
from vecatlas.llm import simhash


def plain_fingerprint(text) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(prints: dict, distance: int = 2) -> dict:
    """Smallest id reachable, by comparing all pairs."""
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance:
            a, b = sorted((top(a), top(b)))
            root[b] = a
    return {i: top(i) for i in prints}


def test_two_words_within_two_bits_share_a_codeword():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 23, 400)
    keys = simhash.codeword_keys(words)
    assert set((keys >= 0).sum(1)) == {1, 6}
    for a, b in combinations(range(23), 2):
        for flip in (1 << a, 1 << a | 1 << b):
            other = simhash.codeword_keys(words ^ flip)
            assert ((keys[:, :, None] == other[:, None]) & (keys[:, :, None] >= 0)).any((1, 2)).all()


def test_documents_match_a_comparison_of_all_pairs(spark):
    rows = documents(seed=5)
    out = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    assert {r.doc_id: r.print % 2**64 for r in out} == prints
    assert {r.doc_id: r.component for r in out} == groups(prints)


@pytest.mark.parametrize("crowd", [50, 4000])
def test_crowds_of_near_prints_connect(spark, crowd):
    """Long chains and dense groups of invented fingerprints."""
    rng = random.Random(crowd)
    prints, at = {0}, rng.getrandbits(64)
    while len(prints) < crowd:
        at = at ^ (1 << rng.randrange(20)) if rng.random() < 0.9 else rng.getrandbits(64)
        prints.add(at)
    frame = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "print bigint")
    found = {r.node: r.component for r in simhash.link_prints(frame).collect()}
    want = np.array(sorted(prints), np.uint64)
    a, b = simhash._near_pairs(want, 2)
    short = want[:600]
    i, j = np.nonzero(np.triu(np.bitwise_count(short[:, None] ^ short) <= 2, 1))
    assert {(x, y) for x, y in zip(a, b, strict=True) if y < 600} == set(zip(i, j, strict=True))
    signed = want.view(np.int64)
    for x, y in zip(signed[a].tolist(), signed[b].tolist(), strict=True):
        assert found[x] == found[y]
    assert len(set(found.values())) == len({min(g) for g in [tuple(sorted((found[x], found[y])))
                                            for x, y in zip(signed[a].tolist(), signed[b].tolist(), strict=True)]})


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "a b c d"), (2, "A b  c d"), (None, None), (9, ""), (7, "other words are here"), (7, "other words are here")]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or -1) for r in kept) == [-1, 2, 7]


def test_columns_may_have_any_names(spark):
    docs = spark.createDataFrame([(1, "some words", "x", 5), (2, "some words", "y", 6)], "doc_id bigint, text string, _id string, print int")
    assert [tuple(r) for r in simhash.one_per_group(docs).collect()] == [(1, "some words", "x", 5)]


def test_unlike_documents_with_equal_or_null_keys_stay(spark):
    texts = ["one two three four five", "quite other words are here", "and a third text that is unlike both"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[1]), (7, texts[2]), (7, texts[2]), (7, "last of all texts"), (8, texts[0])]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r.doc_id or 0), r.text) for r in kept) == sorted(
        [(0, texts[0]), (0, texts[1]), (7, texts[2]), (7, "last of all texts")])


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
