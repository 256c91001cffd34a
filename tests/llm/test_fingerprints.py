from __future__ import annotations

import random

import pytest

from tests.llm.texts import documents
from vecatlas.llm.fingerprints import Fingerprint, compare


def test_spans_and_common_stretches_match_plain_comparison():
    rng = random.Random(8)
    for _ in range(200):
        a = "".join(rng.choices("abé😀", k=rng.randint(1, 60)))
        b = rng.choice([a[:20] + "b" + a[20:], "".join(rng.choices("ab", k=40))])
        x, y = Fingerprint(a), Fingerprint(b)
        i, j = rng.randrange(len(a)), rng.randrange(len(b))
        n = rng.randint(0, min(len(a) - i, len(b) - j))
        assert x.same(i, y, j, n) == (a[i:i + n] == b[j:j + n])
        on = next((k for k in range(min(len(a) - i, len(b) - j)) if a[i + k] != b[j + k]), min(len(a) - i, len(b) - j))
        assert x.common_after(i, y, j) == on
        back = next((k for k in range(min(i, j)) if a[i - k - 1] != b[j - k - 1]), min(i, j))
        assert x.common_before(i, y, j) == back


def test_likeness_follows_the_shared_part():
    rng = random.Random(1)
    one, two, three = ("".join(rng.choices("abcdefgh ", k=3000)) for _ in range(3))
    assert Fingerprint(one).likeness(Fingerprint(one)) == 1
    assert Fingerprint(one).likeness(Fingerprint(two)) < 0.05
    assert Fingerprint(one).likeness(Fingerprint(one[:2250] + two[:750])) == pytest.approx(0.75, abs=0.02)
    moved = two[:500] + one[1000:2000] + three[:500] + one[:1000]
    assert Fingerprint(one).likeness(Fingerprint(moved)) == pytest.approx(2 / 3, abs=0.05)


def test_equal_texts_and_only_they_have_equal_fingerprints(spark):
    rows = [(r[0], r[1], s[1]) for r, s in zip(documents(), documents()[1:], strict=False)]
    out = compare(spark.createDataFrame(rows, "fingerprint bigint, text string, other string"), "text", ["other"])
    found = {r.row.fingerprint: r for r in out.collect()}
    assert len(found) == len(rows)
    for key, a, b in rows:
        r = found[key]
        assert (r.fingerprint == r.other_fingerprint) == ((a or "") == (b or ""))
        assert 0 <= r.other_likeness <= 1
    assert len({r.fingerprint for r in found.values()}) == len({a or "" for _, a, _ in rows})


def test_empty_table(spark):
    assert compare(spark.createDataFrame([], "a string, b string"), "a", ["b"]).count() == 0
