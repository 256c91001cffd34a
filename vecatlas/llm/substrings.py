"""Remove passages that an earlier document already has, byte by byte exact.

A repeated string of ``LENGTH`` bytes is found through suffixes. Not every
suffix is needed: each window of ``LENGTH`` bytes picks one of its places by the
smallest hash of the ``LEAD`` bytes there, so two equal windows pick the same
place. The suffixes at picked places, an eighteenth of all, decide everything.

1. Documents are stored in chunks. Chunks tell which leads they hold, and learn
   which of them occur elsewhere. Text that is unlike any other ends here.
2. The other suffixes, with the bytes around their lead that their windows
   cover, go to buckets: ranges of leads between sampled splitters, so suffixes
   that start alike meet. A bucket sorts them by multikey quicksort, once
   onward and once backward from the lead; runs with long common prefixes in
   both orders are equal windows. The answer names the windows that a smaller
   document id has too.
3. Chunks remove what the answers cover.

Within a chunk equal suffixes are sent once, so a passage that a third of all
documents hold reaches its bucket once per chunk, not once per document.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import chunks as ch
from .tables import id_or_min, null_if_min, stored
from .words import mixed

LENGTH = 50
LEAD = 16
# Places that a window can pick, and bytes of context around a lead.
PLACES = LENGTH - LEAD + 1
BEFORE = LENGTH - LEAD
CONTEXT = BEFORE + LENGTH
BUCKET_BYTES = 12 << 20
BLOCK = 1 << 19
SAMPLED_CHUNKS = 2048


def _words(data: bytes, start: int, n: int) -> np.ndarray:
    """The 8 bytes from each of n places on, as big-endian numbers, so that they sort like bytes."""
    out = np.empty(n + 7, np.uint64)
    for i in range(8):
        part = np.frombuffer(data, ">u8", (n + 7 - i) // 8, start + i)
        out[i:i + 8 * part.size:8] = part
    return out[:n]


def suffixes(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(place, first window, last window, hash of the lead) of the picked suffixes.

    ``data`` holds the documents one after the other and 64 bytes more; ``ends``
    is where each document ends. Windows are named by their first byte and lie
    within one document.
    """
    total = int(ends[-1]) if ends.size else 0
    inner = np.ones(total, bool)
    for i in range(1, LENGTH):
        at = ends - i
        inner[at[at >= 0]] = False
    out = []
    for start in range(0, total, BLOCK):
        n = min(BLOCK, total - start)
        if not inner[start:start + n].any():
            continue
        m = n + PLACES - 1
        words = _words(data + b"\0" * 64, start, m + 8) if start + m + 24 > len(data) else _words(data, start, m + 8)
        hashes = words[:m] * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        hashes += words[8:]
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
        # The place in the low bits makes the first of equal leads the smallest.
        low = (hashes & np.uint64(~((1 << 21) - 1) & (2**64 - 1))) | np.arange(m, dtype=np.uint64)
        for step in (1, 2, 4, 8, 16):
            low = np.minimum(low[:-step], low[step:])
        low = np.minimum(low[:n], low[PLACES - 32:PLACES - 32 + n])
        window = np.nonzero(inner[start:start + n])[0]
        place = (low[window] & np.uint64((1 << 21) - 1)).astype(np.int64)
        new = np.nonzero((np.diff(place, prepend=-1) != 0) | (np.diff(window, prepend=-2) != 1))[0]
        last = window[np.r_[new[1:], window.size] - 1]
        out.append((place[new] + start, window[new] + start, last + start, hashes[place[new]]))
    if not out:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


class Chunk:
    """Some documents' bytes, and the suffixes picked from them."""

    def __init__(self, row: dict):
        rows, self.ends, self.data = ch.opened(row)
        self.ids = rows.column("id").to_numpy()
        self.place, self.first, self.last, lead = suffixes(self.data, self.ends)
        self.owner = self.ids[np.searchsorted(self.ends, self.place, side="right")]
        # Mixed once more, since smallest hashes are small and would all fall into the first ranges.
        self.leads, self.which = np.unique(mixed(lead), return_inverse=True)

    def shared(self) -> np.ndarray:
        """For each lead, whether several documents of this chunk have it."""
        least = np.full(self.leads.size, np.iinfo(np.int64).max)
        most = np.full(self.leads.size, np.iinfo(np.int64).min)
        np.minimum.at(least, self.which, self.owner)
        np.maximum.at(most, self.which, self.owner)
        return least < most

    def ask(self, elsewhere: np.ndarray) -> np.ndarray:
        """Keep the suffixes whose lead occurs in other documents and gather equal ones.

        Sets ``asked``, one suffix of each group, in the order of their leads, and
        ``group``, the number of each kept suffix's group. Returns their contexts.
        """
        keep = (self.shared() | elsewhere)[self.which]
        self.place, self.first, self.last, self.owner = (
            x[keep] for x in (self.place, self.first, self.last, self.owner))
        n = self.place.size
        data = np.frombuffer(b"\0" * BEFORE + self.data, np.uint8)
        around = np.lib.stride_tricks.sliding_window_view(data, CONTEXT)[self.place] if n else np.zeros((0, CONTEXT), np.uint8)
        columns = np.arange(CONTEXT) - BEFORE
        around = np.where((columns >= (self.first - self.place)[:, None])
                          & (columns < (self.last - self.place)[:, None] + LENGTH), around, 0).astype(np.uint8)
        words = np.zeros((n, 11), np.uint64)
        words.view(np.uint8)[:, :CONTEXT] = around
        code = np.zeros(n, np.uint64)
        for i in range(11):
            code = (code ^ words[:, i]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(31)
        order = np.lexsort((self.owner, code))
        new = np.ones(n, bool)
        new[1:] = (code[order[1:]] != code[order[:-1]]) | (around[order[1:]] != around[order[:-1]]).any(1)
        asked = order[new]  # the smallest owner of each group
        lead = big_endian(around[asked, BEFORE:BEFORE + LEAD])
        by_lead = np.lexsort((lead[:, 1], lead[:, 0]))
        rank = np.empty(asked.size, np.int64)
        rank[by_lead] = np.arange(asked.size)
        self.group = np.empty(n, np.int64)
        self.group[order] = rank[np.cumsum(new) - 1]
        self.asked = asked[by_lead]
        return around[self.asked]

    def covered(self, answers: np.ndarray) -> np.ndarray:
        """For each byte, whether it lies in a window that a smaller id has too."""
        own = answers[self.group]
        offset = (self.place - self.last, self.place - self.first)
        every = self.owner > self.owner[self.asked][self.group]
        steps = np.zeros(len(self.data) + 1, np.int32)
        for i in range(PLACES):
            hit = (every | (own >> np.uint64(i) & np.uint64(1) > 0)) & (offset[0] <= i) & (offset[1] >= i)
            start = self.place[hit] - i
            steps[start] += 1  # a window has one place, so no start occurs twice
            steps[start + LENGTH] -= 1
        return np.cumsum(steps[:-1]) > 0


def big_endian(rows: np.ndarray) -> np.ndarray:
    """Rows of bytes as columns of 8-byte numbers that sort like the bytes."""
    n, width = rows.shape
    out = np.zeros((n, -(-width // 8) * 8), np.uint8)
    out[:, :width] = rows
    return out.view(">u8").astype(np.uint64)


def multikey_order(words: np.ndarray) -> np.ndarray:
    """The order of rows by their words; each later word is looked at only where all before it tie."""
    order = np.argsort(words[:, 0], kind="stable")
    tied = np.ones(max(0, order.size - 1), bool)
    for i in range(1, words.shape[1]):
        before = words[order, i - 1]
        tied &= before[1:] == before[:-1]
        if not tied.any():
            break
        at = np.nonzero(np.r_[tied, False] | np.r_[False, tied])[0]
        run = np.cumsum(np.r_[True, ~tied])[at]
        rows = order[at]
        order[at] = rows[np.lexsort((words[rows, i], run))]
    return order


def _common(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each row shares with the one before it in the order."""
    out = np.zeros(order.size, np.int64)
    for start in range(1, order.size, 1 << 17):
        part = order[start - 1:start + (1 << 17)]
        differ = rows[part[1:]] != rows[part[:-1]]
        out[start:start + part.size - 1] = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    return out


def resolve(around: np.ndarray, owner: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """For each suffix, a bit for each of its windows that a smaller owner has too.

    Bit i stands for the window that begins i bytes before the lead; a suffix has
    the windows from ``least`` to ``most``.
    """
    answers = np.zeros(owner.size, np.uint64)
    if not owner.size:
        return answers
    onward, backward = around[:, BEFORE:], around[:, BEFORE + LEAD - 1::-1]
    after, before = multikey_order(big_endian(onward)), multikey_order(big_endian(backward))
    same_after, same_before = _common(onward, after), _common(backward, before)
    right, left = np.empty(owner.size, np.int64), np.empty(owner.size, np.int64)
    for i in range(PLACES):
        right[after] = np.cumsum(same_after < LENGTH - i)
        left[before] = np.cumsum(same_before < LEAD + i)
        rows = np.nonzero((least <= i) & (most >= i))[0]
        if not rows.size:
            continue
        key = left[rows] * (owner.size + 1) + right[rows]
        order = np.argsort(key)
        key, rows = key[order], rows[order]
        start = np.nonzero(np.diff(key, prepend=-1))[0]
        first = np.repeat(np.minimum.reduceat(owner[rows], start), np.diff(np.r_[start, rows.size]))
        answers[rows[owner[rows] > first]] |= np.uint64(1 << i)
    return answers


def _leads_elsewhere(chunks: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """(whether each lead of a chunk occurs in another one, some leads of every chunk)"""
    def tell(row):
        chunk = Chunk(row)
        arrays = {b: chunk.leads[s].tobytes() for b, s in ch.by_range(chunk.leads, bits).items()}
        likely = chunk.place[chunk.shared()[chunk.which]][::499]
        arrays[-1] = b"".join(chunk.data[p:p + LEAD] for p in likely.tolist())
        yield ch.questions(row["chunk"], arrays)

    def compare(blobs):
        arrays = [np.frombuffer(b, np.uint64) for b in blobs]
        _, which, count = np.unique(np.concatenate(arrays), return_inverse=True, return_counts=True)
        cuts = np.cumsum([a.size for a in arrays])[:-1]
        return [ch.packed_bits(x) for x in np.split(count[which] > 1, cuts)]

    told = stored(ch.each_chunk(chunks, tell, ch.ROWS), "leads")
    found = stored(ch.answers(told.where("bucket >= 0"), compare, "elsewhere"), "leads-elsewhere")
    return found, told.where("bucket < 0")


def _splitters(samples: DataFrame, parts: int) -> np.ndarray:
    """``parts - 1`` leads that cut the sampled ones into equal ranges."""
    blobs = samples.orderBy(F.xxhash64("chunk")).limit(SAMPLED_CHUNKS).collect()
    leads = np.frombuffer(b"".join(r["blob"] for r in blobs), np.uint8).reshape(-1, LEAD)
    words = big_endian(leads)
    words = words[multikey_order(words)] if len(words) else words
    return words[[len(words) * i // parts for i in range(1, parts)]] if len(words) else words


def _cuts(lead: np.ndarray, splitters: np.ndarray) -> list[int]:
    """Where each splitter falls in sorted leads."""
    cuts = [0]
    for high, low in splitters:
        a, b = np.searchsorted(lead[:, 0], high, "left"), np.searchsorted(lead[:, 0], high, "right")
        cuts.append(int(a + np.searchsorted(lead[a:b, 1], low)))
    return [*cuts, len(lead)]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte that lies in a string of 50 bytes which also starts in a document with a smaller key.

    Returns ``key, n_bytes, spans, kept``: the UTF-8 length of the text, the
    removed runs as an array of (start, length), and the bytes that are left.
    Strings are judged on the whole input, may overlap, and never reach over the
    end of a document. A null text is empty, a null key counts as the smallest,
    and rows with equal keys don't remove each other's text.
    """
    rows = docs.select(id_or_min(key).alias("id"), F.col(text).cast("string").alias("text"))
    chunks = stored(ch.chunk_rows(rows), "chunks")
    parts = max(1, chunks.count() * ch.CHUNK_BYTES // BUCKET_BYTES)
    elsewhere, samples = _leads_elsewhere(chunks, parts.bit_length())
    splitters = _splitters(samples, parts)
    joined = chunks.join(elsewhere, "chunk", "left")

    def ask(row):
        chunk = Chunk(row)
        around = chunk.ask(ch.unpacked_bits(row["elsewhere"], chunk.leads.size))
        a = chunk.asked
        columns = [around, (chunk.place - chunk.last)[a, None].astype(np.uint8),
                   (chunk.place - chunk.first)[a, None].astype(np.uint8),
                   chunk.owner[a, None].view(np.uint8).reshape(-1, 8)]
        cuts = pairwise(_cuts(big_endian(around[:, BEFORE:BEFORE + LEAD]), splitters))
        yield ch.questions(row["chunk"], {
            bucket: ch.packed(np.concatenate([c[x:y] for c in columns], axis=1))
            for bucket, (x, y) in enumerate(cuts) if x < y})

    def answer(blobs):
        parts = [ch.unpacked(b, np.uint8).reshape(-1, CONTEXT + 10) for b in blobs]
        rows = np.concatenate(parts)
        found = resolve(rows[:, :CONTEXT], np.ascontiguousarray(rows[:, CONTEXT + 2:]).view(np.int64)[:, 0],
                        rows[:, CONTEXT], rows[:, CONTEXT + 1])
        return [ch.packed(x) for x in np.split(found, np.cumsum([len(p) for p in parts])[:-1])]

    repeats = stored(ch.answers(ch.each_chunk(joined, ask, ch.ROWS), answer, "repeats"), "repeats")

    def remove(row):
        chunk = Chunk(row)
        chunk.ask(ch.unpacked_bits(row["elsewhere"], chunk.leads.size))
        found = [ch.unpacked(b, np.uint64) for b in row["repeats"] or []]
        gone = chunk.covered(np.concatenate(found) if found else np.zeros(0, np.uint64))
        data = np.frombuffer(chunk.data, np.uint8)
        out, start = [], 0
        for key, end in zip(chunk.ids.tolist(), chunk.ends.tolist(), strict=True):
            own = gone[start:end]
            edge = np.nonzero(np.diff(own.view(np.int8), prepend=0, append=0))[0].reshape(-1, 2)
            out.append((key, end - start, [{"start": int(a), "length": int(b - a)} for a, b in edge],
                        data[start:end][~own].tobytes()))
            start = end
        spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), spans, pa.binary()),
                                            strict=True)], names=["id", "n_bytes", "spans", "kept"])

    schema = "id bigint, n_bytes bigint, spans array<struct<start:bigint,length:bigint>>, kept binary"
    return (ch.each_chunk(joined.join(repeats, "chunk", "left"), remove, schema)
            .select(null_if_min("id").alias(key), "n_bytes", "spans", "kept"))
