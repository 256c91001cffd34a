from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import DOCS, documents
from vecatlas.llm import packing
from vecatlas.llm.words import joined


def check_packing(rows, capacity):
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(bins)


def test_a_full_memory_changes_no_ids(monkeypatch):
    texts = [t or "" for _, t, *_ in documents()]
    plain = Tokenizer.from_file(packing.default_tokenizer())
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 50)
    words = packing.WordTokenizer(packing.default_tokenizer())
    for i in range(0, len(texts), 7):
        ids, ends = words.ids(*joined(pa.array(texts[i:i + 7])))
        for t, own in zip(texts[i:i + 7], np.split(ids, ends[:-1]), strict=True):
            assert own.tolist() == [*plain.encode(t, add_special_tokens=False).ids, packing.END_ID]


def test_pieces_are_the_tokenizers_ids(spark):
    rows = documents() + [(9001, "It's O'Clock, über-ΣΑΣ. x\x1fy<|endoftext|> 12²3a,b_c... É!É é,́", None, None, 0)]
    path = packing.default_tokenizer()
    out = defaultdict(list)
    for r in packing.pieces(spark.createDataFrame(rows, DOCS), path, capacity=500).collect():
        out[r.doc_id].append(r)
    plain = Tokenizer.from_file(path)
    for key, text, *_ in rows:
        found = sorted(out[key], key=lambda r: r.piece)
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(r.ids for r in found), "<u4").tolist() == ids
        assert [r.start for r in found] == list(range(0, len(ids), 500))
        assert [r.length for r in found] == [len(r.ids) // 4 for r in found]


def test_bound_is_never_above_a_packing():
    rng = np.random.default_rng(4)
    for _ in range(100):
        lengths = rng.integers(1, 101, rng.integers(1, 200)) if rng.random() < 0.5 else rng.choice([34, 51, 67, 100], 50)
        bins, offsets = packing.best_fit(lengths, 100)
        bound = packing.fewest_bins(*np.unique(lengths, return_counts=True), 100)
        assert -(-lengths.sum() // 100) <= bound <= bins.max() + 1 <= bound * 1.25 + 1
    assert packing.fewest_bins(np.array([51]), np.array([7]), 100) == 7
    assert packing.fewest_bins(np.array([34]), np.array([7]), 100) == 4


def test_groups_exchange_pieces_until_the_bound_is_near(spark, monkeypatch):
    rng = random.Random(2)
    lengths = [rng.choice([rng.randint(1, 60), rng.randint(30, 100)]) for _ in range(3000)]
    items = spark.createDataFrame(list(enumerate(lengths)), "item bigint, length bigint")
    counts = []
    monkeypatch.setattr(packing, "GROUP_PIECES", 200)
    for rounds in (0, 3):
        out = packing.assign(items, 100, rounds).join(items, "item").collect()
        assert len(out) == 3000
        counts.append(check_packing(out, 100))
    bound = packing.fewest_bins(*np.unique(lengths, return_counts=True), 100)
    assert bound <= counts[1] < counts[0]
    assert counts[1] <= bound * 1.02 + 2


def test_documents_pack_whole(spark):
    rows = documents() + [(3, "again", None, None, 0), (None, None, None, None, None)]
    cut = packing.pieces(spark.createDataFrame(rows, DOCS), packing.default_tokenizer())
    out = packing.pack(cut.drop("ids")).collect()
    assert len(out) == cut.count()
    tokens = sum(r.length for r in out)
    assert check_packing(out, 2048) <= -(-tokens // 2048) + 1


@pytest.mark.parametrize("rows", [[]])
def test_empty_table(spark, rows):
    cut = packing.pieces(spark.createDataFrame(rows, DOCS), packing.default_tokenizer())
    assert packing.pack(cut).count() == 0
