"""Pack tokenized documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import os
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import id_or_min, null_if_min, slices, stored
from .words import Words, joined

CAPACITY = 2048
END_ID = 0
BATCH_BYTES = 1 << 20
# Words whose ids a worker remembers; about 50 bytes each.
REMEMBERED_WORDS = 1_000_000
# Pieces that one task packs, about.
GROUP_PIECES = 100_000
_ALNUM = np.zeros(256, bool)
_ALNUM[48:58] = _ALNUM[65:91] = _ALNUM[97:123] = True
# ASCII punctuation other than an apostrophe: the tokenizer's own pattern always splits a letter from it.
_PUNCTUATION = ~_ALNUM
_PUNCTUATION[:33] = _PUNCTUATION[39] = _PUNCTUATION[127:] = False


def _parts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word, or of its letters and the rest if punctuation follows them."""
    codes, start, end = words.codes, words.start, words.end
    other = np.r_[np.nonzero(_PUNCTUATION[codes])[0], codes.size]
    at = other[np.searchsorted(other, start)]
    cut = at[(at > start) & (at < end)]
    before, lead = codes[cut - 1], codes[np.maximum(cut - 2, 0)]
    # The letters from U+00C0 to U+00FF have the lead byte C3; two signs among them are no letters.
    cut = cut[_ALNUM[before] | (lead == 0xC3) & (before != 0x97) & (before != 0xB7)]
    return np.sort(np.r_[start, cut]), np.sort(np.r_[end, cut])


class WordTokenizer:
    """Token ids of texts by a tokenizer that drops white space and ignores case.

    Such a tokenizer treats each word alone, so the ids of up to
    ``REMEMBERED_WORDS`` words are remembered, found by a 64-bit hash.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.slots = np.zeros(0, np.int64)  # for each hash, the place of its word in ``sizes``
        self.sizes = np.zeros(0, np.int64)  # number of ids of each word, whose ids lie in ``flat`` one after the other
        self.flat = np.zeros(0, np.uint32)

    def ids(self, data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts with ``END_ID`` after each, where each text's ids end)."""
        words = Words(data, ends)
        start, end = _parts(words)
        coded = pa.array(words.hashes(start, end)).dictionary_encode()
        which, distinct = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        at = np.searchsorted(self.hashes, distinct)
        new = np.nonzero(np.r_[self.hashes, np.uint64(0)][at] != distinct if self.hashes.size else distinct == distinct)[0]
        some = np.zeros(distinct.size, np.int64)
        some[which] = np.arange(which.size)  # a place where each word occurs
        found = self.tokenizer.encode_batch_fast(
            [data[a:b].decode("utf-8", "replace") for a, b in zip(start[some[new]].tolist(), end[some[new]].tolist(), strict=True)],
            add_special_tokens=False)
        found = [e.ids for e in found]
        known = self.sizes.size
        sizes = np.r_[self.sizes, np.fromiter(map(len, found), np.int64, new.size)]
        flat = np.r_[self.flat, np.fromiter(chain.from_iterable(found), np.uint32)]
        slot = np.r_[self.slots, 0][at]
        slot[new] = known + np.arange(new.size)
        if sizes.size <= REMEMBERED_WORDS:
            order = new[np.argsort(distinct[new])]
            self.hashes = np.insert(self.hashes, at[order], distinct[order])
            self.slots = np.insert(self.slots, at[order], slot[order])
            self.sizes, self.flat = sizes, flat
        slot = slot[which]
        size = sizes[slot]
        doc = np.searchsorted(ends, start, side="right")
        until = np.cumsum(size)
        out = np.full(int(size.sum()) + ends.size, END_ID, np.uint32)
        taken = np.repeat((np.cumsum(sizes) - sizes)[slot] - (until - size), size)
        taken += np.arange(taken.size)
        out[np.arange(taken.size) + np.repeat(doc, size)] = flat[taken]
        return out, np.r_[0, until][np.searchsorted(doc, np.arange(ends.size), side="right")] + np.arange(1, ends.size + 1)


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
           capacity: int = CAPACITY) -> DataFrame:
    """``key, piece, start, length, ids``: each document's token ids and an end id, cut if too long.

    Only documents of more than ``capacity`` ids are cut, into pieces of that
    length; the last may be shorter. ``ids`` is binary, unsigned 32-bit little
    endian. A null text counts as empty and has the end id alone; a null key
    stays null; repeated rows are separate documents. ``tokenizer`` is the path
    of a word tokenizer's file, which every worker must be able to open.
    """
    def cut(batches):
        encoder = _tokenizer(tokenizer)
        for batch in slices(batches, "text", BATCH_BYTES):
            ids, ends = encoder.ids(*joined(batch.column("text")))
            size = np.diff(ends, prepend=0)
            count = -(-size // capacity)
            doc = np.repeat(np.arange(size.size), count)
            piece = np.arange(doc.size) - np.repeat(np.cumsum(count) - count, count)
            begin = (ends - size)[doc] + piece * capacity
            places = pa.py_buffer((4 * np.r_[begin, ids.size]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity),
                 pa.array(np.diff(np.r_[begin, ids.size])),
                 pa.Array.from_buffers(pa.binary(), doc.size, [None, places, pa.py_buffer(ids.astype("<u4"))])],
                names=["id", "piece", "start", "length", "ids"])

    return (docs.select(id_or_min(key).alias("id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(cut, "id bigint, piece int, start bigint, length bigint, ids binary")
            .select(null_if_min("id").alias(key), "piece", "start", "length", "ids"))


def fewest_bins(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    A dual feasible function maps lengths to shares of a bin such that what
    fits into a bin never adds up to more than 1. The sum of the shares of all
    pieces is then a lower bound. Two families are tried: one counts pieces
    over ``capacity - a`` as whole bins and ignores those under ``a``, the other
    rounds lengths to multiples of ``1 / k``.
    """
    lengths, counts = lengths.astype(np.int64), counts.astype(np.int64)
    if not lengths.size:
        return 0
    most = 0
    for a in np.unique(np.r_[0, lengths[lengths * 2 <= capacity]]):
        share = np.where(lengths > capacity - a, capacity, np.where(lengths < a, 0, lengths))
        most = max(most, -(-int(share @ counts) // capacity))
    for k in range(1, 21):
        whole = (k + 1) * lengths % capacity == 0
        share = np.where(whole, k * lengths, (k + 1) * lengths // capacity * capacity)
        most = max(most, -(-int(share @ counts) // (k * capacity)))
    return most


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each piece by best fit, longest first.

    Bins are kept by the room they have left and one big integer has a bit for
    every room in use, so the tightest fit is found without a search.
    """
    bins, offsets = np.empty(lengths.size, np.int64), np.empty(lengths.size, np.int64)
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            into = open_[room].pop()
            if not open_[room]:
                rooms &= ~(1 << room)
        else:
            room, into = capacity, used
            used += 1
        bins[i], offsets[i] = into, capacity - room
        if room > size:
            open_[room - size].append(into)
            rooms |= 1 << (room - size)
    return bins, offsets


def _pack_group(capacity: int):
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        """Repack a group's pieces; keep what it had unless that saves bins."""
        lengths = group["length"].to_numpy()
        old = np.unique(group["bin"].to_numpy())
        first = old[0] < 0
        bound = fewest_bins(*np.unique(lengths, return_counts=True), capacity)
        if first or old.size > bound:
            bins, offsets = best_fit(lengths, capacity)
            used = int(bins.max()) + 1
            if first:
                group["bin"], group["offset"] = bins + (int(group["part"].iloc[0]) << 32), offsets
            elif used < old.size:
                group["bin"], group["offset"] = old[bins], offsets
        filled = group.groupby("bin")["length"].transform("sum")
        group["gap"] = capacity - filled
        return group

    return pack


def assign(items: DataFrame, capacity: int = CAPACITY, rounds: int = 3) -> DataFrame:
    """``item, sequence_id, offset`` for rows of ``item, length`` with lengths of 1 to ``capacity``.

    Pieces are dealt to groups of about ``GROUP_PIECES`` and each group is packed
    by best fit, longest first. A lower bound over all lengths tells whether the
    total can still fall. If so, the sequences with gaps are dealt anew, whole,
    so that pieces from different groups meet, and those groups are packed
    again; a group keeps the better packing. This ends when the bound is
    reached, when a round saves nothing, or after ``rounds`` rounds.
    """
    n = items.count()
    parts = max(1, -(-n // GROUP_PIECES))
    schema = "item bigint, length bigint, part bigint, bin bigint, offset bigint, gap bigint"
    packed = stored(
        items.select("item", F.col("length").cast("bigint").alias("length"),
                     F.pmod(F.xxhash64("item"), F.lit(parts)).alias("part"), F.lit(-1).cast("bigint").alias("bin"),
                     F.lit(0).cast("bigint").alias("offset"), F.lit(0).cast("bigint").alias("gap"))
        .groupBy("part").applyInPandas(_pack_group(capacity), schema), "packed")
    by_length = packed.groupBy("length").count().toPandas()  # at most `capacity` rows
    bound = fewest_bins(by_length["length"].to_numpy(), by_length["count"].to_numpy(), capacity)

    def sequences(frame: DataFrame) -> int:
        return frame.where("offset = 0").count()

    used = sequences(packed)
    for turn in range(rounds if parts > 1 else 0):
        if used <= bound:
            break
        loose = packed.where("gap > 0")
        groups = max(1, -(-loose.count() // GROUP_PIECES))
        again = (loose.withColumn("part", F.pmod(F.xxhash64("bin", F.lit(turn)), F.lit(groups)))
                 .groupBy("part").applyInPandas(_pack_group(capacity), schema))
        packed = stored(packed.where("gap = 0").unionByName(again), "packed")
        before, used = used, sequences(packed)
        if used == before:
            break
    return packed.select("item", F.col("bin").alias("sequence_id"), "offset")


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The rows of :func:`pieces`, or a selection of their columns, with ``sequence_id, offset``.

    Every piece has a place in one sequence, and a sequence has no gap between
    its pieces. An empty table stays empty.
    """
    cut = stored(cut.withColumn("item", F.monotonically_increasing_id()), "pieces")
    return cut.join(assign(cut.select("item", "length"), capacity), "item").drop("item")
