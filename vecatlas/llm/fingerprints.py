"""Document fingerprints from prefix hashes, and how alike two texts are by them.

The hash of a text's first i characters, for every i, tells in constant time
whether any two spans are equal. The longest stretch that two texts share from
a given pair of places on is then a binary search.
"""

from __future__ import annotations

from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import slices

# Two primes below 2^31 and a base for each: a sum of up to 2^32 terms fits into 64 bits.
MODULI = (2147483647, 2147483629)
BASES = (1103515245, 1540483477)
# Characters of the windows that show where two texts may agree; one in `ANCHOR_EVERY` is looked at.
WINDOW = 24
ANCHOR_EVERY = 8
BATCH_BYTES = 4 << 20


@cache
def _powers(base: int, prime: int, bits: int) -> np.ndarray:
    """base^0 to base^(2^bits - 1) modulo the prime."""
    out = np.ones(1, np.uint64)
    for _ in range(bits):
        out = np.concatenate([out, out * np.uint64(base) % np.uint64(prime)])
        base = base * base % prime
    return out


class Fingerprint:
    """The prefix hashes of one text, modulo two primes.

    A prefix's hash is the sum of character times base^position, so a span's
    hash carries the power of its start; spans are compared after each is
    multiplied by the power of the other's start.
    """

    def __init__(self, text: str | None):
        codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        codes += np.uint64(1)
        self.n = codes.size
        self.bits = max(6, int(self.n).bit_length())
        self.prefix = [np.r_[np.zeros(1, np.uint64),
                             np.cumsum(codes * _powers(base, p, self.bits)[:self.n] % np.uint64(p)) % np.uint64(p)]
                       for base, p in zip(BASES, MODULI, strict=True)]

    def __str__(self) -> str:
        """The length and both hashes of the whole text, in hexadecimal."""
        return f"{self.n:x}-{int(self.prefix[0][-1]):08x}{int(self.prefix[1][-1]):08x}"

    def same(self, start: int, other: Fingerprint, at: int, length: int) -> bool:
        """Whether ``length`` characters from ``start`` equal those of ``other`` from ``at``."""
        for i, p in enumerate(MODULI):
            powers = _powers(BASES[i], p, max(self.bits, other.bits))
            mine = (int(self.prefix[i][start + length]) - int(self.prefix[i][start])) * int(powers[at])
            theirs = (int(other.prefix[i][at + length]) - int(other.prefix[i][at])) * int(powers[start])
            if (mine - theirs) % p:
                return False
        return True

    def common_after(self, start: int, other: Fingerprint, at: int) -> int:
        """How many characters agree from the two places on."""
        low, high = 0, min(self.n - start, other.n - at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same(start, other, at, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def common_before(self, end: int, other: Fingerprint, until: int) -> int:
        """How many characters agree back from just before the two places."""
        low, high = 0, min(end, until)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same(end - middle, other, until - middle, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and places of those windows whose content selects them."""
        if self.n < WINDOW:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        p = np.uint64(MODULI[0])
        span = (self.prefix[0][WINDOW:] + p - self.prefix[0][:-WINDOW]) % p
        # Without the power of its start, a window's hash is the same at every place.
        lower = _powers(pow(BASES[0], -1, MODULI[0]), MODULI[0], self.bits)
        span = span * lower[:span.size] % p
        chosen = np.nonzero(span % np.uint64(ANCHOR_EVERY) == 0)[0]
        values, first = np.unique(span[chosen], return_index=True)
        return values, chosen[first]

    def likeness(self, other: Fingerprint) -> float:
        """Share of both texts' characters that lie in stretches found in both, 0 to 1.

        The common start and end count first. Equal windows elsewhere are
        extended both ways as far as the texts agree, so moved or shifted
        passages count too. Two empty texts are alike.
        """
        if not self.n or not other.n:
            return float(self.n == other.n)
        start = self.common_after(0, other, 0)
        end = min(self.common_before(self.n, other, other.n), min(self.n, other.n) - start)
        mine, theirs = [(0, start), (self.n - end, self.n)], [(0, start), (other.n - end, other.n)]
        if start + end < min(self.n, other.n):
            (a, at_a), (b, at_b) = self.anchors(), other.anchors()
            _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            order = np.argsort(at_a[i])
            reached = 0
            for x, y in zip(at_a[i][order].tolist(), at_b[j][order].tolist(), strict=True):
                if x < max(reached, start) or x >= self.n - end or not self.same(x, other, y, WINDOW):
                    continue
                back, on = self.common_before(x, other, y), self.common_after(x, other, y)
                mine.append((x - back, x + on))
                theirs.append((y - back, y + on))
                reached = x + on
        return (_covered(mine) + _covered(theirs)) / (self.n + other.n)


def _covered(spans: list[tuple[int, int]]) -> int:
    total, reached = 0, 0
    for a, b in sorted(spans):
        total += max(0, b - max(a, reached))
        reached = max(reached, b)
    return total


def compare(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Fingerprint ``text`` and each column of ``others``, and tell how alike they are.

    Returns ``row`` (the input row without those texts, as a struct),
    ``fingerprint``, and for each other column ``<name>_fingerprint`` and
    ``<name>_likeness``, from 0 to 1. Equal texts have equal fingerprints and
    likeness 1. Null counts as empty. Rows are worked on one by one, so their
    order, repeats and other columns don't matter.
    """
    names = [text, *others]
    kept = [c for c in rows.columns if c not in names]
    held = rows.select(F.struct(*kept).alias("row") if kept else F.struct(F.lit(1).alias("one")).alias("row"),
                       *[F.col(c).cast("string").alias(f"text{i}") for i, c in enumerate(names)])
    fields = "".join(f", `{c}_fingerprint` string, `{c}_likeness` double" for c in others)
    schema = f"row {held.schema['row'].dataType.simpleString()}, fingerprint string{fields}"

    def run(batches):
        hashed = lru_cache(4)(Fingerprint)  # a text often comes again in the next row
        for batch in slices(batches, "text0", BATCH_BYTES):
            columns = [[] for _ in range(1 + 2 * len(others))]
            for own, *rest in zip(*[batch.column(f"text{i}").to_pylist() for i in range(len(names))], strict=True):
                mine = hashed(own)
                columns[0].append(str(mine))
                for i, other in enumerate(map(hashed, rest)):
                    columns[2 * i + 1].append(str(other))
                    columns[2 * i + 2].append(mine.likeness(other))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *[pa.array(c, pa.float64() if i and i % 2 == 0 else pa.string())
                                        for i, c in enumerate(columns)]],
                names=["row", "fingerprint", *[f"{c}_{x}" for c in others for x in ("fingerprint", "likeness")]])

    return held.mapInArrow(run, schema)
