from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import DOCS, documents, sentence
from vecatlas.llm import chunks, paragraphs


def removed(spark, rows, schema="doc_id bigint, text string"):
    out = paragraphs.remove_repeated_paragraphs(spark.createDataFrame(rows, schema).repartition(4)).collect()
    assert len(out) == len(rows)
    return {r.row.doc_id: r for r in out}


def test_groups_match_a_comparison_of_all_pairs():
    rng = np.random.default_rng(2)
    for _ in range(60):
        base = rng.integers(0, 2**60, 40, dtype=np.uint64)
        sets = []
        for _ in range(rng.integers(2, 40)):
            own = base.copy()
            at = rng.integers(0, 40, rng.integers(0, 7))
            own[at] = rng.integers(0, 2**60, at.size, dtype=np.uint64)
            sets.append(np.unique(own))
            if rng.random() < 0.3:
                base = own
        want = np.arange(len(sets))
        for _ in sets:
            for i, a in enumerate(sets):
                for j, b in enumerate(sets):
                    both = np.intersect1d(a, b).size
                    if both / (a.size + b.size - both) >= 0.8:
                        want[i] = want[j] = min(want[i], want[j])
        assert paragraphs.alike(sets, 0.8).tolist() == want.tolist()


@pytest.mark.parametrize("size", [3_000, 4 << 20])
def test_repeated_passages_go_and_other_text_stays(spark, monkeypatch, size):
    """Invented prose with one passage as its own line, inside lines, and slightly changed."""
    monkeypatch.setattr(chunks, "CHUNK_BYTES", size)
    rng = random.Random(4)
    passage = sentence(rng, 60)
    words = passage.split()
    near = " ".join([*words[:30], "changed", *words[31:]])
    clean = {i: "\n".join(sentence(rng, 40) for _ in range(3)) + "\nA short line that all of them have." for i in range(30)}
    rows = dict(clean)
    rows[40] = f"{sentence(rng, 30)}\n{passage}\n{sentence(rng, 30)}"
    rows[41] = f"{sentence(rng, 30)} {passage} {sentence(rng, 30)}"
    rows[42] = near
    rows[43] = f"{passage}\n{sentence(rng, 25)}"
    out = removed(spark, list(rows.items()))
    for i, text in {**clean, 40: rows[40]}.items():
        assert out[i].n_removed == 0 and out[i].row.text == text
    assert 40 <= out[41].n_removed <= 60
    assert out[41].row.text.startswith(rows[41][:100]) and out[41].row.text.endswith(rows[41][-100:])
    assert (out[42].n_removed, out[42].row.text, out[42].repeats) == (60, "", [40])
    assert out[43].n_removed == 60 and out[43].row.text == rows[43].split("\n")[1]


@pytest.mark.parametrize("size", [500, 4 << 20])
def test_one_copy_of_every_passage_stays(spark, monkeypatch, size):
    """A near copy has 24 words of its own, which a later document repeats: the near copy goes, the repeat stays."""
    monkeypatch.setattr(chunks, "CHUNK_BYTES", size)
    rng = random.Random(6)
    shared, first, own = sentence(rng, 400), sentence(rng, 24), sentence(rng, 24)
    rows = [(1, f"{shared} {first}"), (2, f"{shared} {own}"), (3, f"{sentence(rng, 30)} {own} {sentence(rng, 30)}"),
            (4, f"{sentence(rng, 30)} {own}")]
    out = removed(spark, rows)
    assert [out[i].n_removed for i, _ in rows] == [0, 424, 0, 24]


@pytest.mark.parametrize("size", [500, 4 << 20])
def test_passages_over_several_lines_go_whole(spark, monkeypatch, size):
    """Invented passages in short lines, between other text in the same line or on lines of their own."""
    monkeypatch.setattr(chunks, "CHUNK_BYTES", size)
    rng = random.Random(5)
    rows, want = [], {}
    for i, lines in enumerate([[10, 25, 12, 8], [25, 25], [7] * 8, [1] * 20]):
        passage = "\n".join(sentence(rng, n) for n in lines)
        a, b, c, d, e, f = (sentence(rng, 12) for _ in range(6))
        texts = f"{a} {passage} {b}", f"{c} {passage} {d}", f"{e}\n{passage}\n{f}", " ".join(passage.split()[:19])
        rows += [(10 * i + j, text) for j, text in enumerate(texts)]
        left = (texts[0], 0), (f"{c} {d}", sum(lines)), (f"{e}\n{f}", sum(lines)), (texts[3], 0)
        want |= {10 * i + j: x for j, x in enumerate(left)}
    assert {i: (r.row.text, r.n_removed) for i, r in removed(spark, rows).items()} == want


def test_short_lines_from_different_documents_stay(spark):
    """Invented lines that earlier documents have, but not one after the other."""
    rng = random.Random(9)
    a, b, c = (sentence(rng, 15) for _ in range(3))
    out = removed(spark, [(1, a), (2, b), (3, c), (4, f"{a}\n{b}\n{c}")])
    assert out[4].n_removed == 0


def test_odd_rows_and_clashing_columns(spark):
    rng = random.Random(7)
    text = sentence(rng, 30)
    rows = [(None, text, 1, "a"), (5, text, 2, None), (5, text, 3, "b"), (6, None, None, None), (7, "", 4, ""), (8, text + "\n" + text, 5, "c")]
    out = paragraphs.remove_repeated_paragraphs(
        spark.createDataFrame(rows, "doc_id bigint, text string, chunk int, row string")).collect()
    found = sorted(((r.row.doc_id or 0), r.row.text, r.row.chunk, r.row.row, r.n_removed) for r in out if r.row.text is not None)
    assert found == [(0, text, 1, "a", 0), (5, "", 2, None, 30), (5, "", 3, "b", 30), (7, "", 4, "", 0), (8, "", 5, "c", 60)]


def test_mixed_documents(spark):
    rows = documents(seed=11)
    out = removed(spark, rows, DOCS)
    for key, text, lang, source, n in rows:
        r = out[key]
        assert (r.row.lang, r.row.source, r.row.n_chars) == (lang, source, n)
        assert r.n_words == len((text or "").encode().split())
        assert r.n_removed or r.row.text == text


def test_empty_table(spark):
    assert paragraphs.remove_repeated_paragraphs(spark.createDataFrame([], DOCS)).count() == 0


def test_leads_spread_over_all_ranges():
    rng = random.Random(12)
    text = sentence(rng, 60_000).encode()
    row = next(iter(chunk_row(text)))
    leads = paragraphs.Runs(paragraphs.Paragraphs(row)).leads
    sizes = [s.stop - s.start for s in chunks.by_range(leads, 4).values()]
    assert len(sizes) == 16 and max(sizes) < 2 * leads.size / 16


def chunk_row(text):
    """A chunk with one document, as the stored table has it."""
    sink = pa.BufferOutputStream()
    rows = pa.table({"id": [1]})
    with pa.ipc.new_stream(sink, rows.schema) as out:
        out.write_table(rows)
    yield {"rows": sink.getvalue().to_pybytes(), "ends": np.array([len(text)]).tobytes(), "text": chunks.packed(np.frombuffer(text, np.uint8))}
