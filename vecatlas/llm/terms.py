"""Terms of many texts at once: runs of ASCII letters, digits and non-ASCII characters, A-Z as a-z."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IN_TERM = np.zeros(256, bool)
_IN_TERM[48:58] = _IN_TERM[65:91] = _IN_TERM[97:123] = _IN_TERM[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE = 32


class Terms(NamedTuple):
    """All terms of some texts in order: ``data[start:end]`` are the bytes of each, ``doc`` its text's place."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray


def find_terms(texts: pa.Array) -> Terms:
    """The terms of an Arrow text column; null has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1] if n else np.zeros(1, int)
    size = int(offsets[-1] - offsets[0])
    if not size:
        return Terms(np.zeros(0, np.uint8), *(np.zeros(0, np.int64) for _ in range(3)))
    codes = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0]))
    bounds = offsets - offsets[0]
    inside = _IN_TERM[codes]
    # A term ends where its text does, also if the next text goes on with a letter.
    begins = np.r_[True, ~inside[:-1]]
    begins[bounds[:-1][bounds[:-1] < size]] = True
    stops = np.r_[begins[1:] | ~inside[1:], True]
    start = np.nonzero(begins & inside)[0]
    return Terms(_LOWER[codes], start, np.nonzero(stops & inside)[0] + 1,
                 np.searchsorted(bounds[1:], start, side="right"))


def binaries(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte strings ``data[start:end]`` as an Arrow column."""
    size = end - start
    offsets = np.r_[0, np.cumsum(size)]
    taken = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
    return pa.Array.from_buffers(pa.large_binary(), start.size, [None, pa.py_buffer(offsets), pa.py_buffer(taken)])


def runs(terms: Terms, most: int) -> tuple[np.ndarray, pa.Array]:
    """(text, bytes) of all runs of 1 to ``most`` neighbouring terms of a text, joined by one space."""
    if most == 1 or not terms.start.size:
        return terms.doc, binaries(terms.data, terms.start, terms.end)
    size = terms.end - terms.start
    start = np.r_[0, np.cumsum(size + 1)[:-1]]
    line = np.full(int(start[-1] + size[-1]) + 1, SPACE, np.uint8)
    places = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    line[places + np.repeat(start, size)] = terms.data[places + np.repeat(terms.start, size)]
    docs, found = [], []
    for n in range(1, most + 1):
        first = np.nonzero(terms.doc[n - 1:] == terms.doc[:terms.doc.size - n + 1])[0]
        docs.append(terms.doc[first])
        last = first + n - 1
        found.append(binaries(line, start[first], start[last] + size[last]))
    return np.concatenate(docs), pa.concat_arrays(found)
