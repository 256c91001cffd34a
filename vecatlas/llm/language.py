"""Language of every word in text that may switch languages, by a linear-chain random field.

A word's features are its first and last letters, its letter triples and the
word itself, which makes a lexicon of those seen in training. Learned
transitions tell how readily one language follows another. Forward-backward
gives each word's chances given all of its text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import row_slices
from .words import NO_LETTER, Words, joined, mixed

# Words that one step of forward-backward strings together; segments advance side by side.
SEGMENT = 512
BATCH_BYTES = 2 << 20
# Labelled documents that the field is fitted on, and parts that are fitted apart and averaged.
FIT_DOCUMENTS, PARTS = 4_000, 4
# Documents that each language has among them at least, or all of its own if it has fewer.
LANGUAGE_DOCUMENTS = 200
# Words of each training sequence, and how long its runs of one language are on average.
SEQUENCE, RUN = 60, 15
BITS = 15
AFFIXES = (1, 2, 3, 4)


class Field(NamedTuple):
    languages: list[str]
    triples: np.ndarray  # 2^BITS x languages
    spans: np.ndarray  # affixes and whole words, 2^(BITS + 2) x languages
    moves: np.ndarray  # languages x languages, log weights
    start: np.ndarray


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(place of the triple that starts at each byte, places of each word's affixes and of the word)."""
    codes = words.codes.astype(np.uint32)
    codes = np.where((codes >= 65) & (codes < 91), codes + 32, codes)
    codes = np.where(NO_LETTER[words.codes], 32, codes)
    padded = np.r_[np.uint32(32), codes, np.uint32(32), np.uint32(32)]
    triples = (padded[:-2] * np.uint32(0x9E3779B1) ^ padded[1:-1] * np.uint32(0x85EBCA6B)
               ^ padded[2:] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F) >> np.uint32(32 - BITS)
    spans = [words.hashes(words.start, words.end)]
    for n in AFFIXES:
        spans.append(mixed(words.hashes(words.start, np.minimum(words.start + n, words.end)) + np.uint64(n)))
        spans.append(mixed(words.hashes(np.maximum(words.end - n, words.start), words.end) + np.uint64(16 + n)))
    return triples[:-1], np.stack(spans, 1) >> np.uint64(64 - BITS - 2)


def word_scores(field: Field, words: Words) -> np.ndarray:
    """Log weight of each language for each word, by its features alone."""
    if not words.start.size:
        return np.zeros((0, len(field.languages)))
    triples, spans = _features(words)
    # From the byte before the word, where the first triple starts, to its last byte.
    edges = np.stack([words.start, words.end], 1).ravel()
    each = field.triples[np.r_[triples, triples[:1]]]
    total = np.add.reduceat(each, edges, axis=0)[::2]
    for i in range(spans.shape[1]):
        total = total + field.spans[spans[:, i]]
    return total.astype(np.float64)


def both_ways(scores: np.ndarray, first: np.ndarray, moves: np.ndarray, start: np.ndarray,
              segment: int = SEGMENT) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many texts that follow each other; ``first`` marks each text's first word.

    Returns, for each word and language, the weight of all that leads up to it,
    the word included, and of all that follows.

    The words are cut into segments that advance side by side: the product of a
    segment's steps tells what enters the next one, whatever came before.
    """
    n, k = scores.shape
    if not n:
        return scores, scores
    rows = -(-n // segment)
    weight = np.ones((rows * segment, k))
    weight[:n] = np.exp(scores - scores.max(1, keepdims=True))
    weight = weight.reshape(rows, segment, k)
    begins = np.ones(rows * segment, bool)  # what fills up the last segment says nothing about the rest
    begins[:n] = first
    begins = begins.reshape(rows, segment)
    moves, start = np.exp(moves), np.exp(start)

    def step(t):
        return np.where(begins[:, t, None, None], start, moves) * weight[:, t, None, :]

    product = np.broadcast_to(np.eye(k), (rows, k, k)).copy()
    for t in range(segment):
        product = product @ step(t)
        product /= product.max((1, 2), keepdims=True)
    entering, leaving = np.ones((rows, k)), np.ones((rows, k))
    for i in range(1, rows):
        entering[i] = entering[i - 1] @ product[i - 1]
        entering[i] /= entering[i].sum()
        j = rows - 1 - i
        leaving[j] = product[j + 1] @ leaving[j + 1]
        leaving[j] /= leaving[j].sum()
    before, after = np.empty((2, rows, segment, k))
    now = entering
    for t in range(segment):
        now = (now[:, None] @ step(t))[:, 0]
        now /= now.sum(1, keepdims=True)
        before[:, t] = now
    now = leaving
    for t in range(segment - 1, -1, -1):
        after[:, t] = now
        now = (step(t) @ now[:, :, None])[:, :, 0]
        now /= now.sum(1, keepdims=True)
    return before.reshape(-1, k)[:n], after.reshape(-1, k)[:n]


def _shares(values: np.ndarray, axes) -> np.ndarray:
    return values / values.sum(axes, keepdims=True)


def chances(scores: np.ndarray, first: np.ndarray, moves: np.ndarray, start: np.ndarray,
            segment: int = SEGMENT) -> np.ndarray:
    """The chance of each language for each word, over all ways to label the text."""
    before, after = both_ways(scores, first, moves, start, segment)
    return _shares(before * after, 1)


def pair_chances(before: np.ndarray, after: np.ndarray, scores: np.ndarray, first: np.ndarray,
                 moves: np.ndarray) -> np.ndarray:
    """The chance of each two languages for each word but the first of a text and the one before it."""
    right = np.nonzero(~first)[0]
    own = np.exp(scores[right] - scores[right].max(1, keepdims=True)) * after[right]
    return _shares(before[right - 1][:, :, None] * np.exp(moves) * own[:, None, :], (1, 2))


def fit(texts: pa.Array, labels: np.ndarray, languages: list[str], seed: int = 0, rounds: int = 4,
        rate: float = 0.3, batch: int = 64) -> Field:
    """Fit a field to texts that each have one language.

    Runs of words from different texts are strung together, so that the field
    also learns how it looks when the language changes.
    """
    rng = np.random.default_rng(seed)
    words = Words(*joined(texts), NO_LETTER)
    k = len(languages)
    field = Field(languages, np.zeros((1 << BITS, k)), np.zeros((1 << BITS + 2, k)), np.zeros((k, k)), np.zeros(k))
    has = np.unique(words.doc)
    if not has.size or k < 2:
        return field
    begin, stop = np.searchsorted(words.doc, has), np.searchsorted(words.doc, has, "right")
    triples, spans = _features(words)
    squares = [np.full(p.shape, 1e-6) for p in field[1:]]

    def adjust(i, rows, slope):
        """One AdaGrad step."""
        if rows is not None:
            total = np.stack([np.bincount(rows, slope[:, j], field[i].shape[0]) for j in range(k)], 1)
        else:
            total = slope
        squares[i - 1] += total**2
        field[i][...] += rate * total / np.sqrt(squares[i - 1])

    sequences = max(200, 3 * has.size)
    for _ in range(rounds * sequences // batch):
        picked = np.empty((batch, SEQUENCE), np.int64)
        for row in picked:
            filled = 0
            while filled < SEQUENCE:
                doc = rng.integers(has.size)
                first = rng.integers(begin[doc], stop[doc])
                n = min(SEQUENCE - filled, 1 + int(rng.exponential(RUN)), stop[doc] - first)
                row[filled:filled + n] = np.arange(first, first + n)
                filled += n
        flat = picked.ravel()
        truth = labels[words.doc[flat]]
        # Each distinct word once, with all its triples.
        distinct, which = np.unique(flat, return_inverse=True)
        size = words.end[distinct] - words.start[distinct]
        until = np.cumsum(size)
        at = np.arange(until[-1]) + np.repeat(words.start[distinct] - (until - size), size)
        hit = triples[at]
        scores = np.add.reduceat(field.triples[hit], until - size)[which] + field.spans[spans[flat]].sum(1)
        first = np.arange(flat.size) % SEQUENCE == 0
        before, after = both_ways(scores, first, field.moves, field.start, SEQUENCE)
        pairs = pair_chances(before, after, scores, first, field.moves)
        slope = (np.eye(k)[truth] - _shares(before * after, 1)) / batch
        of_word = np.stack([np.bincount(which, slope[:, j], distinct.size) for j in range(k)], 1)
        adjust(1, hit, np.repeat(of_word, size, axis=0))
        adjust(2, spans[flat].astype(np.int64).ravel(), np.repeat(slope, spans.shape[1], axis=0))
        adjust(4, None, slope[first].sum(0))
        # Pairs of neighbours: what was seen less what the field expects.
        a, b = np.nonzero(~first)[0] - 1, np.nonzero(~first)[0]
        seen = np.zeros((k, k))
        np.add.at(seen, (truth[a], truth[b]), 1 / batch)
        adjust(3, None, seen - pairs.sum(0) / batch)
    return field


def train(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
          most: int = FIT_DOCUMENTS, each: int = LANGUAGE_DOCUMENTS) -> Field:
    """Fit a field on about ``most`` documents with a label, or all if fewer, chosen by a hash of the key.

    A language that would have fewer than ``each`` of them gets about ``each``, or
    all it has, so that rare ones are learned from tables of any size. Tasks fit a
    part each and the weights are averaged. Rows with a null text or label don't
    count. Every distinct label is a language; without any, all text is ``und``.
    """
    known = (docs.select(F.xxhash64(F.lit(8), key).alias("order"), F.col(text).cast("string").alias("text"),
                         F.col(label).cast("string").alias("label"))
             .where("text is not null and label is not null"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    total = sum(counts.values())
    shares = docs.sparkSession.createDataFrame(
        [(x, max(most / total, each / n)) for x, n in counts.items()], "label string, share double")
    # A hash picks the documents, so no text is moved to choose them.
    place = F.shiftrightunsigned("order", 11) / F.lit(float(2**53))
    sample = known.join(F.broadcast(shares), "label").where(place < F.col("share")).drop("share")
    languages = sorted(counts) or ["und"]

    def learn(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        labels = np.array([languages.index(x) for x in table.column("label").to_pylist()])
        field = fit(pa.concat_arrays(table.column("text").chunks), labels, languages)
        return pa.table({"weights": pa.array([np.concatenate([p.ravel() for p in field[1:]]).tobytes()], pa.binary())})

    parts = (sample.withColumn("part", F.pmod(F.col("order"), F.lit(PARTS)).cast("int"))
             .repartitionById(PARTS, "part").groupBy("part")
             .applyInArrow(learn, "weights binary").collect())
    k = len(languages)
    shapes = [(1 << BITS, k), (1 << BITS + 2, k), (k, k), (k,)]
    mean = (np.mean([np.frombuffer(r["weights"]) for r in parts], axis=0) if parts
            else np.zeros(sum(int(np.prod(s)) for s in shapes)))
    cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
    weights = [w.reshape(s) for w, s in zip(np.split(mean, cuts), shapes, strict=True)]
    return Field(languages, weights[0].astype(np.float32), weights[1].astype(np.float32), *weights[2:])


def label_words(field: Field, texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of all texts and each one's chances for the languages."""
    words = Words(*joined(texts), NO_LETTER)
    first = np.diff(words.doc, prepend=-1) != 0
    return words, chances(word_scores(field, words), first, field.moves, field.start)


def predict(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """``row, lang, score, runs`` for every document; ``row`` is the input row as a struct.

    ``lang`` is the language with the largest mean chance over all words and
    ``score`` that mean; ``und`` and 0 if the text is null or has no letter.
    ``runs`` lists the stretches of one language: (language, words). Only the
    text has an influence.
    """
    def run(batches):
        for batch in row_slices(batches, text, BATCH_BYTES):
            texts = batch.column("row").field(text)
            words, found = label_words(field, texts)
            n, k = batch.num_rows, len(field.languages)
            count = np.bincount(words.doc, minlength=n)
            mean = np.stack([np.bincount(words.doc, found[:, i], n) for i in range(k)], 1) / np.maximum(count, 1)[:, None]
            best = mean.argmax(1)
            letters = (count > 0) & np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()])
            own = found.argmax(1)
            new = np.nonzero((np.diff(own, prepend=-1) != 0) | (np.diff(words.doc, prepend=-1) != 0))[0]
            runs = pa.StructArray.from_arrays(
                [pa.array(np.array(field.languages, object)[own[new]], pa.string()),
                 pa.array(np.diff(np.r_[new, own.size]), pa.int64())], ["lang", "words"])
            offsets = np.searchsorted(words.doc[new], np.arange(n + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"),
                 pa.array([field.languages[b] if ok else "und" for b, ok in zip(best, letters, strict=True)], pa.string()),
                 pa.array(np.where(letters, np.clip(mean.max(1), 0, 1), 0.0)),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs)], names=["row", "lang", "score", "runs"])

    rows = docs.withColumn(text, F.col(text).cast("string")).select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang string, score double, "
                                "runs array<struct<lang:string,words:bigint>>")
