"""Remove paragraphs and longer passages that an earlier document already has.

A paragraph is a line. Its set of five-word shingles gets a MinHash signature,
cut into bands; paragraphs that agree in a band are compared by the exact
Jaccard similarity of their sets, and those of 0.8 or more are linked. Of each
connected group the first paragraph stays.

A passage can also sit in the middle of a paragraph, where it is too small a
part to make the two alike, or spread over many short lines. So every run of 20
words that an earlier document has is removed too, whatever line breaks lie in
it. Only runs that are left after the paragraphs have gone count as what a
document has, so one copy of every passage stays. Equal runs have the same lead,
the smallest hash of a few words in them. Chunks first learn which leads occur in
other documents; only the runs with those are then compared, each by one exact
hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import chunks as ch
from .components import components
from .tables import id_or_min, stored, whole_keys
from .words import SpanHashes, Words, mixed

SHINGLE = 5
SIMILARITY = 0.8
# Fewest words of a paragraph or a passage that is removed.
MIN_WORDS = 20
# Words of a lead, and places that it can have in a run of MIN_WORDS words.
LEAD = 8
PLACES = MIN_WORDS - LEAD + 1
# A pair of similarity s meets with probability 1 - (1 - s^3)^9: 0.998 at 0.8.
BANDS, BAND_ROWS = 9, 3
BUCKET_BYTES = 8 << 20
# Stands for the id of a document that has a run, where none has.
NOBODY = np.iinfo(np.int64).max

_RANDOM = np.random.default_rng(21)
_MULTIPLY = _RANDOM.integers(0, 2**62, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _RANDOM.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64)


class Paragraphs(Words):
    """The words of a chunk and the paragraphs they form."""

    def __init__(self, row: dict):
        self.rows, ends, self.data = ch.opened(row)
        super().__init__(self.data, ends)
        self.ids = self.rows.column("id").to_numpy()
        self.hash = self.hashes(self.start, self.end)
        self.exact = SpanHashes(self.hash)
        line = np.cumsum(self.codes == 10)[self.start] + self.doc  # rises with each line break and document
        self.first = np.nonzero(np.diff(line, prepend=-1))[0]  # first word of each paragraph
        self.size = np.diff(np.r_[self.first, self.start.size])
        self.line = np.repeat(np.arange(self.first.size), self.size)

    def in_lines(self, numbers: list[int] | None) -> np.ndarray:
        """For each word, whether it lies in one of the paragraphs of these numbers."""
        chosen = np.zeros(self.first.size, bool)
        chosen[numbers or []] = True
        return chosen[self.line]

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all shingles, and of each paragraph's the first; a short one has one shingle."""
        at = np.arange(self.start.size)
        last = (self.first + self.size)[self.line]
        whole = (at + SHINGLE <= last) | (at == self.first[self.line])
        code = np.zeros(at.size, np.uint64)
        for i in range(SHINGLE):
            word = self.hash[np.minimum(at + i, at.size - 1)]
            code = mixed(code + np.where(at + i < last, word, np.uint64(i)))
        kept = np.nonzero(whole)[0]
        return code[kept], np.searchsorted(kept, self.first)


class Runs:
    """All runs of MIN_WORDS words that lie in one document of a chunk."""

    def __init__(self, words: Paragraphs):
        self.words = words
        n = max(0, words.start.size - MIN_WORDS + 1)
        at = np.arange(max(0, words.start.size - LEAD + 1))
        hashes = words.exact(at, at + LEAD)
        lead = hashes[:n].copy()
        for i in range(1, PLACES):
            np.minimum(lead, hashes[i:i + n], out=lead)
        self.first = np.nonzero(words.doc[:n] == words.doc[MIN_WORDS - 1:])[0]  # first word of each run
        lead, doc = lead[self.first], words.doc[self.first]
        new = (np.diff(lead, prepend=np.uint64(0)) != 0) | (np.diff(doc, prepend=-1) != 0)
        # Mixed once more, since smallest hashes are small and would all fall into the first ranges.
        self.leads, which = np.unique(mixed(lead[new]), return_inverse=True)
        self.which = which[np.cumsum(new) - 1]
        least, most = np.full((2, self.leads.size), [[np.iinfo(np.int64).max], [np.iinfo(np.int64).min]])
        np.minimum.at(least, which, words.ids[doc[new]])
        np.maximum.at(most, which, words.ids[doc[new]])
        self.shared = least < most  # leads that several documents of this chunk have

    def distinct(self, elsewhere: np.ndarray, lines: list[int] | None) -> tuple[np.ndarray, np.ndarray]:
        """(hash, smallest id) of the distinct runs whose lead other documents have.

        Keeps only those runs; ``which`` then has the number of each one's hash.
        Runs that touch a paragraph in ``lines`` have no id: they are about to go.
        """
        self.first = self.first[(self.shared | elsewhere)[self.which]]
        keys, self.which = np.unique(self.words.exact(self.first, self.first + MIN_WORDS), return_inverse=True)
        least = np.full(keys.size, NOBODY)
        cut = np.r_[0, np.cumsum(self.words.in_lines(lines))]
        stays = cut[self.first + MIN_WORDS] == cut[self.first]
        np.minimum.at(least, self.which[stays], self.owner()[stays])
        return keys, least

    def owner(self) -> np.ndarray:
        return self.words.ids[self.words.doc[self.first]]

    def covered(self, known: np.ndarray) -> np.ndarray:
        """For each word, whether it lies in a run that is ``known``."""
        steps = np.zeros(self.words.start.size + 1, np.int32)
        steps[self.first[known]] += 1
        steps[self.first[known] + MIN_WORDS] -= 1
        return np.cumsum(steps[:-1]) > 0


def alike(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For sets of hashes: the smallest position that each one reaches over pairs of that similarity.

    A set that no earlier leader is similar to becomes a leader and is compared
    with all sets. The distance 1 - similarity obeys the triangle inequality, so
    what a leader's member is similar to lies within twice the allowed distance
    of the leader. Once all of that is connected, the members need no look.
    """
    n = len(sets)
    sizes = np.array([s.size for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    having = np.repeat(np.arange(n), sizes)[np.argsort(codes, kind="stable")]  # sets by the hashes they have
    first = np.r_[0, np.cumsum(np.bincount(codes, minlength=values.size))]
    starts = np.r_[0, np.cumsum(sizes)]
    root = np.arange(n)

    def compare(i: int) -> np.ndarray:
        """Similarity of set i to all; connects it to those that are similar."""
        own = codes[starts[i]:starts[i + 1]]
        both = np.bincount(np.concatenate([having[first[c]:first[c + 1]] for c in own.tolist()]), minlength=n)
        found = both / (sizes + sizes[i] - both)
        groups = np.unique(root[found >= similarity])
        if groups.size > 1:
            root[np.isin(root, groups)] = groups[0]
        return found

    leader, close = np.full(n, -1), {}
    for i in range(n):
        if leader[i] < 0:
            found = compare(i)
            leader[(found >= similarity) & (leader < 0)] = i
            close[i] = np.nonzero(found >= 1 - 2 * (1 - similarity) - 1e-9)[0]
    for i, near in close.items():
        if (root[near] != root[i]).any():
            for member in np.nonzero(leader == i)[0].tolist():
                if member != i:
                    compare(member)
                    if (root[near] == root[i]).all():
                        break
    return root


def _similar(paragraphs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between hashes of similar paragraphs that share a band."""
    bands = paragraphs.select("hash", F.posexplode("bands").alias("band", "value"))
    # Bands with the same members need one look.
    groups = (bands.groupBy("band", "value").agg(F.expr("bit_xor(xxhash64(hash))").alias("members"),
                                                 F.count("*").alias("n"), F.min("hash").alias("least"))
              .where("n > 1").groupBy("members", "n", "least").agg(F.min(F.struct("band", "value")).alias("one"))
              .select("one.*"))
    meet = bands.join(groups, ["band", "value"]).select(F.xxhash64("band", "value").alias("key"), "hash")

    def compare(batches):
        for batch in whole_keys(batches, "key"):
            keys = batch.column("key").to_numpy()
            own = batch.column("hash").to_numpy()
            blobs = batch.column("shingles")
            cuts = np.r_[np.nonzero(np.diff(keys, prepend=keys[0] - 1))[0], keys.size]
            a, b = [], []
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                found = [np.frombuffer(blobs[i].as_py(), np.uint64) for i in range(start, end)]
                root = alike(found, SIMILARITY)
                moved = np.nonzero(root != np.arange(root.size))[0]
                a.append(own[start + root[moved]])
                b.append(own[start + moved])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return (meet.join(sets, "hash").repartition("key").sortWithinPartitions("key")
            .mapInArrow(compare, "a bigint, b bigint"))


def _repeated_paragraphs(chunks: DataFrame) -> DataFrame:
    """``chunk, lines``: the numbers of the paragraphs that an earlier document has, or one like them."""
    def sign(row):
        words = Paragraphs(row)
        kept = np.nonzero(words.size >= MIN_WORDS)[0]
        codes, first = words.shingles()
        if not kept.size:
            return
        signature = np.empty((first.size, BANDS * BAND_ROWS), np.uint64)
        for i, (m, c) in enumerate(zip(_MULTIPLY, _ADD, strict=True)):
            signature[:, i] = np.minimum.reduceat((codes * m + c) >> np.uint64(8), first)
        signature = signature[kept].reshape(-1, BANDS, BAND_ROWS)
        bands = mixed(mixed(signature[:, :, 0]) + signature[:, :, 1]) * np.uint64(3) + mixed(signature[:, :, 2])
        exact = words.exact(words.first[kept], words.first[kept] + words.size[kept])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(kept.size, row["chunk"])), pa.array(kept),
             pa.array(words.ids[words.doc[words.first[kept]]]), pa.array(exact.view(np.int64)),
             pa.ListArray.from_arrays(pa.array(np.arange(0, kept.size * BANDS + 1, BANDS), pa.int32()),
                                      pa.array(bands.ravel().view(np.int64)))],
            names=["chunk", "line", "id", "hash", "bands"])

    lines = stored(ch.each_chunk(chunks, sign, "chunk bigint, line bigint, id bigint, hash bigint, bands array<bigint>"),
                   "paragraphs")
    distinct = stored(lines.groupBy("hash").agg(F.min(F.struct("id", "chunk", "line")).alias("first"),
                                                F.any_value("bands").alias("bands")), "distinct-paragraphs")
    meeting = (distinct.select("hash", "first", F.posexplode("bands").alias("band", "value")))
    shared = meeting.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    wanted = stored(meeting.join(shared, ["band", "value"], "left_semi").select("hash", "first").distinct()
                    .groupBy("first.chunk").agg(F.collect_list(F.struct("first.line", "hash")).alias("wanted")),
                    "paragraphs-to-compare")

    def collect(row):
        words = Paragraphs(row)
        codes, first = words.shingles()
        last = np.r_[first[1:], codes.size]
        asked = row["wanted"]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w["hash"] for w in asked], pa.int64()),
             pa.array([np.unique(codes[first[w["line"]]:last[w["line"]]]).tobytes() for w in asked], pa.binary())],
            names=["hash", "shingles"])

    sets = stored(ch.each_chunk(chunks.join(wanted, "chunk"), collect, "hash bigint, shingles binary"), "shingles")
    near = distinct.join(sets.select("hash"), "hash", "left_semi")
    groups = components(_similar(near, sets), "a", "b")
    named = distinct.join(groups, F.col("hash") == F.col("node"), "left").select(
        "hash", "first", F.coalesce("component", "hash").alias("root"))
    first = named.groupBy("root").agg(F.min("first").alias("kept"))
    return (lines.join(named.join(first, "root").select("hash", F.col("kept.id").alias("kept")), "hash")
            .where("id > kept").groupBy("chunk")
            .agg(F.collect_list("line").alias("lines"), F.collect_list("kept").alias("sources")))


def _bits(chunks: DataFrame) -> int:
    return max(0, (chunks.count() * ch.CHUNK_BYTES // BUCKET_BYTES).bit_length())


def _leads_elsewhere(chunks: DataFrame, bits: int) -> DataFrame:
    """``chunk, elsewhere``: for each distinct lead of a chunk, whether another chunk has it."""
    def tell(row):
        leads = Runs(Paragraphs(row)).leads
        yield ch.questions(row["chunk"], {b: leads[s].tobytes() for b, s in ch.by_range(leads, bits).items()})

    def compare(blobs):
        arrays = [np.frombuffer(b, np.uint64) for b in blobs]
        _, which, count = np.unique(np.concatenate(arrays), return_inverse=True, return_counts=True)
        return [ch.packed_bits(x) for x in np.split(count[which] > 1, np.cumsum([a.size for a in arrays])[:-1])]

    return ch.answers(ch.each_chunk(chunks, tell, ch.ROWS), compare, "elsewhere")


def _by_byte(numbers: np.ndarray) -> np.ndarray:
    """64-bit numbers as all their first bytes, then all second ones and so on: near numbers pack better so."""
    return numbers.view(np.uint8).reshape(-1, 8).T


def _from_bytes(blob: bytes) -> np.ndarray:
    return np.ascontiguousarray(ch.unpacked(blob, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _first_owners(chunks: DataFrame, bits: int) -> DataFrame:
    """``chunk, owners``: for each distinct run of a chunk, the smallest id of a document that keeps it.

    ``chunks`` has the answers on leads and the paragraphs that go, too.
    """
    def tell(row):
        runs = Runs(Paragraphs(row))
        keys, least = runs.distinct(ch.unpacked_bits(row["elsewhere"], runs.leads.size), row["lines"])
        yield ch.questions(row["chunk"], {b: ch.packed(_by_byte(np.r_[keys[s].view(np.int64), least[s]]))
                                          for b, s in ch.by_range(keys, bits).items()})

    def compare(blobs):
        arrays = [_from_bytes(b).reshape(2, -1) for b in blobs]
        keys, ids = np.concatenate([a[0] for a in arrays]), np.concatenate([a[1] for a in arrays])
        distinct, which = np.unique(keys, return_inverse=True)
        least = np.full(distinct.size, NOBODY)
        np.minimum.at(least, which, ids)
        return [ch.packed(_by_byte(x)) for x in np.split(least[which], np.cumsum([a.shape[1] for a in arrays])[:-1])]

    return ch.answers(ch.each_chunk(chunks, tell, ch.ROWS), compare, "owners")


def remove_repeated_paragraphs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove paragraphs and passages of 20 words or more that a document with a smaller key has.

    A passage is any run of words, also over several lines of any length.

    Returns ``row`` (the input row as a struct, with what is left of the text),
    ``n_words``, ``n_removed`` (words) and ``repeats`` (the smallest keys of the
    groups that removed paragraphs belong to). Repeats within one document and
    shorter passages stay. Null and empty texts stay as they are, a null key counts
    as the smallest, rows with equal keys don't remove each other's text, and
    other columns may have any names.
    """
    names = docs.columns
    rows = docs.select(id_or_min(key).alias("id"), F.col(text).cast("string").alias("text"),
                       F.struct(*[F.col(c) if c != text else F.col(c).isNull().alias(c) for c in names]).alias("row"))
    chunks = stored(ch.chunk_rows(rows), "chunks")
    found = stored(_repeated_paragraphs(chunks), "repeated-paragraphs")
    bits = _bits(chunks)
    told = chunks.join(stored(_leads_elsewhere(chunks, bits), "leads-elsewhere"), "chunk", "left").join(
        found, "chunk", "left")
    owners = stored(_first_owners(told, bits), "first-owners")

    def remove(row):
        words = Paragraphs(row)
        runs = Runs(words)
        runs.distinct(ch.unpacked_bits(row["elsewhere"], runs.leads.size), row["lines"])
        least = np.concatenate([_from_bytes(b) for b in row["owners"] or []] or [np.zeros(0, np.int64)])
        removed = runs.covered(runs.owner() > least[runs.which]) | words.in_lines(row["lines"])
        sources: dict[int, set] = {}
        for number, source in zip(row["lines"] or [], row["sources"] or [], strict=True):
            sources.setdefault(int(words.doc[words.first[number]]), set()).add(source)
        texts, counts, cut = [], [], []
        marks = np.searchsorted(words.doc, np.arange(words.ends.size + 1))
        begin = 0
        for i, end in enumerate(words.ends.tolist()):
            own = removed[marks[i]:marks[i + 1]]
            counts.append(own.size)
            cut.append(int(own.sum()))
            texts.append(_without(words, marks[i], own, begin, end) if cut[-1] else words.data[begin:end])
            begin = end
        old = words.rows.column("row").combine_chunks()
        old = old.chunk(0) if isinstance(old, pa.ChunkedArray) else old
        kept = pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())
        columns = [_or_null(kept, old.field(c)) if c == text else old.field(c) for c in names]
        yield pa.RecordBatch.from_arrays(
            [pa.StructArray.from_arrays(columns, names), pa.array(counts, pa.int64()), pa.array(cut, pa.int64()),
             pa.array([sorted(sources.get(i, ())) for i in range(len(texts))], pa.list_(pa.int64()))],
            names=["row", "n_words", "n_removed", "repeats"])

    row_type = docs.withColumn(text, F.col(text).cast("string")).select(F.struct(*names).alias("row")).schema
    return (ch.each_chunk(told.join(owners, "chunk", "left"), remove,
                          f"row {row_type['row'].dataType.simpleString()}, n_words bigint, n_removed bigint, repeats array<bigint>")
            .withColumn("repeats", F.transform("repeats", lambda x: F.nullif(x, F.lit(-(2**63))))))


def _or_null(texts: pa.Array, null: pa.Array) -> pa.Array:
    import pyarrow.compute as pc

    return pc.if_else(null, pa.scalar(None, pa.string()), texts)


def _without(words: Paragraphs, first: int, removed: np.ndarray, begin: int, end: int) -> bytes:
    """A document's text without its removed words and the space after each run of them."""
    edges = np.nonzero(np.diff(removed.view(np.int8), prepend=0, append=0))[0].reshape(-1, 2) + first
    out, at = [], begin
    for a, b in edges.tolist():
        out.append(words.data[at:words.start[a]])
        at = int(words.start[b]) if b < first + removed.size else end
    out.append(words.data[at:end])
    return b"".join(out)
