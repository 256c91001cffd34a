"""Words of many texts at once, as places in their joined bytes, with hashes of any span."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything but a-z, A-Z and the bytes of non-ASCII characters.
NO_LETTER = np.ones(256, bool)
NO_LETTER[65:91] = NO_LETTER[97:123] = NO_LETTER[128:] = False

_STEP = 0xD1342543DE82EF95
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]  # A-Z count as a-z


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers with every bit depending on all of the input's."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_KNOWN_POWERS: dict[int, np.ndarray] = {}
MOST_KNOWN = 5 << 19  # a batch of 2 MB and the text that ends it


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 to base^(n - 1) modulo 2^64; a worker remembers up to ``MOST_KNOWN`` of each base."""
    known = _KNOWN_POWERS.get(base, np.ones(1, np.uint64))
    if known.size < n:
        out = np.ones(max(n, min(MOST_KNOWN, 1 << (n - 1).bit_length())), np.uint64)
        out[:known.size] = known
        size = known.size
        while size < out.size:
            more = out[size:2 * size]
            np.multiply(out[:more.size], np.uint64(pow(base, size, 2**64)), out=more)
            size += more.size
        if known.size < MOST_KNOWN:
            _KNOWN_POWERS[base] = out[:MOST_KNOWN].copy()
        known = out
    return known[:n]


class SpanHashes:
    """Hashes of spans of a sequence, equal for equal spans wherever they are."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(values.size + 1, np.uint64)
        np.multiply(values, _powers(_STEP, values.size), out=self.sums[1:])
        np.cumsum(self.sums, out=self.sums)
        self.lower = _powers(pow(_STEP, -1, 2**64), values.size + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.lower[start] + (end - start).astype(np.uint64))


class Words:
    """``start, end`` and ``doc`` of each word of texts that lie one after the other in ``data``.

    Words are runs of bytes that ``apart`` doesn't mark; none reaches from one
    text into the next. ``hashes(start, end)`` ignores the case of A-Z.
    """

    def __init__(self, data: bytes, ends: np.ndarray, apart: np.ndarray = SPACE):
        total = int(ends[-1]) if ends.size else 0
        self.ends, self.codes = ends, np.frombuffer(data, np.uint8, total)
        out = apart[self.codes]
        begins = ~out
        begins[1:] &= out[:-1]
        first = ends[:-1][ends[:-1] < total]
        begins[first] |= ~out[first]  # a text's first word, whatever came before
        self.start = np.nonzero(begins)[0]
        self.doc = np.searchsorted(ends, self.start, side="right")
        stop = np.r_[np.nonzero(out)[0], total]
        self.end = np.minimum(stop[np.searchsorted(stop, self.start)], ends[self.doc]) if self.start.size else self.start
        self.hashes = SpanHashes(_CODES[self.codes])


def joined(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts of an Arrow column as UTF-8 bytes, and where each ends; null is empty."""
    parts = [b"" if t is None else t.encode("utf-8", "replace") for t in texts.to_pylist()]
    return b"".join(parts), np.cumsum([len(p) for p in parts]).astype(np.int64)
