"""Near-duplicate documents by SimHash, found with Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into segments of 22, 21 and 21 bits. Every 23-bit
word lies within 3 bits of exactly one codeword of the binary Golay code. The
codewords within 4 bits of a word, 1 or 6 of them, are its keys: two words
that differ in at most 2 bits always share one. When two fingerprints differ
in at most 2 bits, then some segment is equal and the one after it, in turn,
differs in at most 1, so the pair (equal segment, key of the next) meets.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components, roots
from .tables import id_or_min, null_if_min, slices, stored

BATCH_BYTES = 2 << 20
# First bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 2
# Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011
_BITS = np.arange(64, dtype=np.uint64)


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z count as lower case. A bit is set if over half of the shingles' hashes
    have it. Fewer words than ``shingle`` make one shingle of all of them.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    ends = ends.tolist()
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], seed) for a, b in zip(starts[:n], ends[-n:], strict=True)),
                         np.uint64, n)
    votes = np.zeros(64, np.int64)
    for i in range(0, n, 65536):
        part = hashes[i:i + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.bitwise_or.reduce(np.where(votes * 2 > n, np.uint64(1) << _BITS, np.uint64(0))))


@cache
def _code() -> tuple[np.ndarray, list[np.ndarray]]:
    """The parity bits' errors by syndrome: for each of 2048, the words that lead to a near codeword."""
    syndromes = np.zeros(23, np.int64)
    for i in range(23):
        rest = 1 << i
        for j in range(22, 10, -1):
            if rest >> j & 1:
                rest ^= GENERATOR << (j - 11)
        syndromes[i] = rest
    errors: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            s = 0
            for b in bits:
                s ^= int(syndromes[b])
            errors[s].append(sum(1 << b for b in bits))
    table = np.full((2048, 6), -1, np.int64)
    for s, found in enumerate(errors):
        table[s, :len(found)] = found
    return syndromes, table


def codeword_keys(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word, the 12-bit indices of the codewords within 4 bits; -1 fills up to 6."""
    syndromes, errors = _code()
    s = np.zeros(words.size, np.int64)
    for i in range(23):
        s ^= np.where(words >> i & 1, syndromes[i], 0)
    near = errors[s]
    return np.where(near >= 0, (words[:, None] ^ near) >> 11, -1)


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row of ``prints``, key) for every key of every fingerprint (uint64)."""
    parts = [((prints >> np.uint64(a)) & np.uint64((1 << n) - 1)).astype(np.int64) for a, n in SEGMENTS]
    rows, keys = [], []
    for i, same in enumerate(parts):
        near = codeword_keys(parts[(i + 1) % 3])
        row, col = np.nonzero(near >= 0)
        rows.append(row)
        keys.append((same[row] << 14) | (near[row, col] << 2) | i)
    return np.concatenate(rows), np.concatenate(keys)


def _near_pairs(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in sorted distinct ``prints`` that differ in at most ``distance`` bits.

    A short list is compared pair by pair; in a long one every print looks up
    the prints that 1 or 2 flipped bits lead to, so the work stays linear.
    """
    n = prints.size
    if n <= 3000:
        first, second = [], []
        for i in range(0, n, 512):
            near = np.bitwise_count(prints[i:i + 512, None] ^ prints[None]) <= distance
            a, b = np.nonzero(near)
            keep = a + i < b
            first.append(a[keep] + i)
            second.append(b[keep])
        return np.concatenate(first), np.concatenate(second)
    first, second = [], []
    for count in range(1, distance + 1):
        for bits in combinations(range(64), count):
            other = prints ^ np.uint64(sum(1 << b for b in bits))
            at = np.minimum(np.searchsorted(prints, other), n - 1)
            hit = np.nonzero((prints[at] == other) & (at > np.arange(n)))[0]
            first.append(hit)
            second.append(at[hit])
    return np.concatenate(first), np.concatenate(second)


def _links(distance: int):
    """Turn rows sorted by key into links; every near pair of a key ends up connected."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def linked(keys, prints):
        starts = np.r_[0, np.nonzero(np.diff(keys))[0] + 1, keys.size]
        sizes = np.diff(starts)
        a, b = [], []
        for size in np.unique(sizes[(sizes > 1) & (sizes <= 8)]):  # short runs, all at once
            run = prints[starts[:-1][sizes == size][:, None] + np.arange(size)]
            for i, j in combinations(range(size), 2):
                near = np.bitwise_count(run[:, i] ^ run[:, j]) <= distance
                a.append(run[near, i])
                b.append(run[near, j])
        for i in np.nonzero(sizes > 8)[0]:
            run = np.unique(prints[starts[i]:starts[i + 1]])
            root = roots(run.size, *_near_pairs(run, distance))
            moved = root != np.arange(run.size)
            a.append(run[root[moved]])
            b.append(run[moved])
        if a:
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                             schema=schema)

    def run(batches):
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            k = batch.column("key").to_numpy()
            p = batch.column("print").to_numpy().view(np.uint64)
            held.append((k, p))
            if k[-1] == held[0][0][0]:  # one key so far
                continue
            keys, prints = (np.concatenate(x) for x in zip(*held, strict=True))
            last = np.searchsorted(keys, keys[-1])
            yield from linked(keys[:last], prints[:last])
            held = [(keys[last:], prints[last:])]
        if held:
            yield from linked(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return run


def link_prints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``node, component`` of the distinct fingerprints (column ``print``) that have a near one."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")

    def keyed(batches):
        for batch in batches:
            p = batch.column("print").to_numpy()
            row, key = fuzzy_keys(p.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(p[row])], names=["key", "print"])

    keys = prints.mapInArrow(keyed, "key bigint, print bigint")
    links = (keys.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_links(distance), "a bigint, b bigint"))
    return components(links, "a", "b")


def _groups(docs: DataFrame, key: str, text: str, shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """(``id, print`` of every document, ``print, first, root`` of every distinct fingerprint).

    ``first`` is the smallest id with that fingerprint; a group's fingerprints have the same ``root``.
    """
    def fingerprints(batches):
        for batch in slices(batches, "text", BATCH_BYTES):
            prints = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                names=["id", "print"])

    rows = stored(docs.select(id_or_min(key).alias("id"), F.col(text).cast("string").alias("text"))
                  .mapInArrow(fingerprints, "id bigint, print bigint"), "fingerprints")
    distinct = stored(rows.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = link_prints(distinct.select("print"), distance)
    return rows, distinct.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("root"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """``key, print, component`` for every document.

    ``print`` is the 64-bit SimHash as a bigint. ``component`` is the smallest
    key among the documents reachable over links, a link being two fingerprints
    that differ in at most ``distance`` (0 to 2) bits. Null and empty texts have
    fingerprint 0 and link like any other. A null key counts as the smallest.
    Rows that repeat stay, each with the same result. Other columns are ignored.
    """
    rows, named = _groups(docs, key, text, shingle, distance)
    smallest = named.groupBy("root").agg(F.min("first").alias("component"))
    found = named.join(smallest, "root").select("print", "component")
    return rows.join(found, "print").select(
        null_if_min("id").alias(key), "print", null_if_min("component").alias("component"))


def one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                  distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents that have the smallest key of their near-duplicate group, one of each group.

    Groups are told apart by their fingerprints, so of rows with equal or null
    keys but unlike texts, each stands for its own group.
    """
    rows, named = _groups(docs, key, text, shingle, distance)
    kept = (named.groupBy("root").agg(F.min(F.struct(F.col("first").alias("id"), "print")).alias("kept"))
            .select("kept.*"))
    # Where an id has one row, it is enough to find the document; others need their fingerprint again.
    repeated = stored(rows.groupBy("id").count().where("count > 1").select("id"), "repeated-ids")
    keyed = docs.select(F.struct("*").alias("row"), id_or_min(key).alias("id"))

    def prints(texts):
        return texts.map(lambda t: int(np.uint64(fingerprint(t, shingle)).view(np.int64)), na_action=None)

    own = F.pandas_udf(prints, "bigint")(F.col("row").getField(text).cast("string"))
    several = (keyed.join(repeated, "id", "left_semi").withColumn("print", own)
               .join(kept, ["id", "print"], "left_semi").dropDuplicates(["id", "print"]))
    single = keyed.join(kept.join(repeated, "id", "left_anti"), "id", "left_semi")
    return single.select("row.*").unionByName(several.select("row.*"))
