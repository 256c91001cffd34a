"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Nobody has to confirm clean documents. The loss on negatives is estimated as
the loss on unlabelled text less the share that its toxic part causes, for
which the class prior is needed; the estimate is never let below zero, where
it would only reward memorising the positives.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import row_slices, slices
from .words import NO_LETTER, Words, joined, mixed

BATCH_BYTES = 2 << 20
# Documents with this score or more count as toxic.
THRESHOLD = 0.3
# Most toxic documents that the classifiers are fitted on.
FIT_POSITIVE = 8_000
# There is one classifier for so many toxic documents, up to MEMBERS; their scores are averaged.
MEMBER_POSITIVE, MEMBERS = 1_000, 6
# Unlabelled documents that each classifier is fitted on.
MEMBER_UNLABELLED = 3_000
PREFIXES = (4, 5)
FILTER_BITS = 20


class Classifier(NamedTuple):
    features: np.ndarray  # sorted hashes
    weights: np.ndarray  # members x features
    bias: np.ndarray


def features(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of all words and of the first letters of longer words, with repeats."""
    words = Words(data, ends, NO_LETTER)
    docs, codes = [words.doc], [words.hashes(words.start, words.end)]
    for n in PREFIXES:
        longer = words.end - words.start > n
        start = words.start[longer]
        docs.append(words.doc[longer])
        codes.append(mixed(words.hashes(start, start + n) + np.uint64(n)))
    return np.concatenate(docs), np.concatenate(codes)


def _distinct(docs: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((codes, docs))
    docs, codes = docs[order], codes[order]
    new = np.r_[True, (docs[1:] != docs[:-1]) | (codes[1:] != codes[:-1])] if docs.size else np.zeros(0, bool)
    return docs[new], codes[new]


def fit(docs: np.ndarray, codes: np.ndarray, positive: np.ndarray, prior: float,
        steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray, float]:
    """(features, weights, bias) of a linear classifier fitted by the non-negative risk.

    ``docs, codes`` are each document's distinct features, ``positive`` marks the
    toxic documents; all others are unlabelled, drawn from all text, so the toxic
    share among them is ``prior``. Features are those that at least two positives
    have and that, by their shares, toxic documents have more often than others.
    """
    n_positive, n_other = int(positive.sum()), int((~positive).sum())
    known, which = np.unique(codes, return_inverse=True)
    in_positive = np.bincount(which[positive[docs]], minlength=known.size)
    in_other = np.bincount(which[~positive[docs]], minlength=known.size)
    chosen = (in_positive >= 2) & (prior * in_positive / max(1, n_positive) > 0.5 * (in_other + 0.5) / max(1, n_other))
    number = np.cumsum(chosen) - 1
    kept = chosen[which]
    row, column = docs[kept], number[which[kept]]
    size = int(chosen.sum())
    weights, bias = np.zeros(size), -2.0
    momentum, scale, mean = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = bias + np.bincount(row, weights[column], positive.size)
        chance = 1 / (1 + np.exp(-score))
        # The loss of a document taken as negative is its chance, as positive the rest: bounded, so that
        # a prior that is slightly off can't outweigh everything.
        negative_risk = (chance[~positive].sum() / max(1, n_other)
                         - prior * chance[positive].sum() / max(1, n_positive))
        steep = chance * (1 - chance)
        slope = np.where(positive, -prior * steep / max(1, n_positive), 0)
        corrected = np.where(positive, -prior * steep / max(1, n_positive), steep / max(1, n_other))
        slope = slope + corrected if negative_risk >= 0 else -corrected
        gradient = np.r_[np.bincount(column, slope[row], size) + decay * weights, slope.sum()]
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        move = rate * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
        if step > steps // 2:
            mean += np.r_[weights, bias] / (steps - steps // 2)
    return known[chosen], mean[:-1], float(mean[-1])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic", most_positive: int = FIT_POSITIVE,
          unlabelled_each: int = MEMBER_UNLABELLED) -> Classifier:
    """Fit 1 to ``MEMBERS`` classifiers on up to ``most_positive`` toxic documents in all.

    Each also gets about ``unlabelled_each`` documents drawn from all text.

    The class prior is the share of toxic rows among all of ``labels``; beyond
    that, labels other than 1 are not used. The sample follows from hashes of the
    keys. Each task fits one classifier on its part; scores are their mean. With
    no toxic document at all, every score is near 0.
    """
    marked = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("id"), (F.col(label) == 1).alias("toxic"))
    prior, toxic = marked.agg(F.avg(F.col("toxic").cast("double")), F.count_if("toxic")).first()
    nothing = Classifier(np.zeros(0, np.uint64), np.zeros((1, 0)), np.array([-6.0]))
    if not toxic:
        return nothing
    members = int(min(MEMBERS, max(1, toxic // MEMBER_POSITIVE)))
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    order = F.xxhash64(F.lit(5), "id")
    positive = marked.where("toxic").select("id").distinct()
    chosen = (positive.orderBy(order).limit(most_positive).withColumn("positive", F.lit(True)).unionByName(
        texts.select("id").orderBy(order).limit(members * unlabelled_each).withColumn("positive", F.lit(False))))
    # The limits bound the chosen keys, so they travel to the texts and no other text is moved.
    sample = texts.join(F.broadcast(chosen), "id").withColumn("member", F.pmod(F.xxhash64(F.lit(6), "id"), F.lit(members)))

    def learn(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        positive = table.column("positive").to_numpy()
        found = []
        at = 0
        for batch in slices(table.to_batches(), "text", BATCH_BYTES):
            row, code = _distinct(*features(*joined(batch.column("text"))))
            found.append((row + at, code))
            at += batch.num_rows
        codes, weights, bias = fit(*map(np.concatenate, zip(*found, strict=True)), positive, prior)
        return pa.table({"features": pa.array([codes.tobytes()], pa.binary()),
                         "weights": pa.array([weights.tobytes()], pa.binary()), "bias": [float(bias)]})

    fitted = sample.groupBy("member").applyInArrow(learn, "features binary, weights binary, bias double").collect()
    if not fitted:  # labels without their documents
        return nothing
    parts = [(np.frombuffer(r["features"], np.uint64), np.frombuffer(r["weights"])) for r in fitted]
    known = np.unique(np.concatenate([f for f, _ in parts]))
    weights = np.zeros((len(parts), known.size))
    for i, (f, w) in enumerate(parts):
        weights[i, np.searchsorted(known, f)] = w
    return Classifier(known, weights, np.array([r["bias"] for r in fitted]))


def score_texts(model: Classifier, texts: pa.Array) -> np.ndarray:
    """A score from 0 to 1 for each text: the classifiers' mean chance that it is toxic."""
    docs, codes = features(*joined(texts))
    if model.features.size:
        low = np.zeros(1 << FILTER_BITS, bool)
        mask = np.uint64((1 << FILTER_BITS) - 1)
        low[model.features & mask] = True
        likely = low[codes & mask]
        docs, codes = docs[likely], codes[likely]
        at = np.minimum(np.searchsorted(model.features, codes), model.features.size - 1)
        hit = model.features[at] == codes
        docs, at = _distinct(docs[hit], at[hit])
    else:
        docs, at = docs[:0], docs[:0]
    total = np.stack([np.bincount(docs, w[at], len(texts)) for w in model.weights]) + model.bias[:, None]
    return (1 / (1 + np.exp(-total))).mean(0)


def score(docs: DataFrame, model: Classifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``row, score`` for every document; ``row`` is the input row as a struct.

    Whole texts are scored. Null and empty texts get the score of a text without
    any known feature. Keys and other columns have no influence.
    """
    def run(batches):
        for batch in row_slices(batches, text, BATCH_BYTES):
            row = batch.column("row")
            yield pa.RecordBatch.from_arrays([row, pa.array(score_texts(model, row.field(text)))], names=["row", "score"])

    rows = docs.withColumn(text, F.col(text).cast("string")).select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double")
