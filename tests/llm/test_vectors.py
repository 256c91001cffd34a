from __future__ import annotations

import numpy as np
import pytest

from vecatlas.llm import vectors

VECTORS = "vec_id bigint, embedding array<float>, label int, item string"


def plain(rows, similarity=0.98):
    """All pairs, in double precision."""
    n = len(rows)
    ids = [-1 if r[0] is None else r[0] for r in rows]
    linked = np.zeros((n, n), bool)
    sound = [i for i, r in enumerate(rows) if r[1] and r[2] is not None and None not in r[1]
             and np.isfinite(r[1]).all() and np.any(r[1])]
    for i in sound:
        for j in sound:
            if i != j and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]):
                a, b = (np.array(rows[k][1], np.float32).astype(float) for k in (i, j))
                linked[i, j] = a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= similarity
    reach = list(ids)
    for _ in range(n):
        new = [min([reach[i], *(reach[j] for j in np.nonzero(linked[i])[0])]) for i in range(n)]
        if new == reach:
            break
        reach = new
    return sorted(zip(ids, linked.sum(1).tolist(), reach, [a == b for a, b in zip(ids, reach, strict=True)], strict=True))


def found(spark, rows):
    out = vectors.near_duplicates(spark.createDataFrame(rows, VECTORS)).collect()
    return sorted((-1 if r.vec_id is None else r.vec_id, r.n_links, -1 if r.component is None else r.component, r.kept)
                  for r in out)


@pytest.mark.parametrize("block", [16, 2048])
def test_links_match_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(block)
    base = rng.normal(size=(25, 8))
    rows = []
    for i in range(500):
        v = base[rng.integers(25) if rng.random() < 0.6 else 0] + rng.normal(size=8) * rng.choice([0, 0.05, 0.15, 1])
        rows.append(((i * 37) % 1000, (v * rng.choice([1, 3])).tolist(), int(rng.integers(3)), "x"))
    assert found(spark, rows) == plain(rows)


@pytest.mark.parametrize("fanout", [3, 8])
def test_no_link_is_lost_over_several_levels_of_cells(spark, monkeypatch, fanout):
    monkeypatch.setattr(vectors, "CELL_ROWS", 10)
    monkeypatch.setattr(vectors, "FANOUT", fanout)
    monkeypatch.setattr(vectors, "PART_VALUES", 500)
    rng = np.random.default_rng(fanout)
    rows = [(i, (np.array([4, 0, 0, 0]) * (i % 3) + rng.normal(size=4)).tolist(), int(i % 5 == 0), "x") for i in range(700)]
    assert found(spark, rows) == plain(rows)


def test_odd_vectors_link_with_nothing(spark):
    one = [1.0, 2.0, 3.0]
    rows = [(1, one, 1, None), (2, one, 1, None), (3, one, 2, None), (4, one, None, None), (5, None, 1, None),
            (6, [], 1, None), (7, [0.0] * 3, 1, None), (8, [0.0] * 3, 1, None), (9, [1.0, None, 3.0], 1, None),
            (10, [1.0, float("nan"), 3.0], 1, None), (11, [float("inf"), 1.0, 1.0], 1, None), (12, [1.0, 2.0], 1, None),
            (13, [1e30, 2e30, 3e30], 1, None), (14, [1e-30, 2e-30, 3e-30], 1, None), (None, one, 1, None), (2, one, 1, None)]
    assert found(spark, rows) == plain(rows[:12]
                                       + [(13, one, 1, None), (14, one, 1, None)] + rows[14:])


def test_empty_table(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], VECTORS)).count() == 0
