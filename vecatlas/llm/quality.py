"""Quality scores by compression: does a text shrink more with good or with bad text as dictionary?"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import row_slices

BATCH_BYTES = 2 << 20
# Documents with this score or more count as good.
THRESHOLD = 0.7
# Most labelled documents of each kind that the dictionaries and the calibration are fitted on.
FIT_DOCUMENTS = 4_000
DICTIONARY_BYTES = 112_640
# Dictionaries are made from pieces of the sample, at most this many times their size.
SAMPLE_SIZES = 60
# Long texts are compressed in pieces, or their own words would soon outweigh the dictionary.
PIECE_BYTES = 1024
LEVEL = 3


class Classifier(NamedTuple):
    dictionaries: tuple[bytes, bytes]  # from bad and from good text
    weights: np.ndarray  # bias, size difference, size


def dictionary(pieces: list[bytes]) -> bytes:
    """A zstandard dictionary of text pieces; of little or too uniform text, that text itself."""
    kept, size = [], 0
    for piece in pieces:
        kept.append(piece)
        size += len(piece)
        if size > SAMPLE_SIZES * DICTIONARY_BYTES:
            break
    if size > 4 * DICTIONARY_BYTES:
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, kept, level=LEVEL).as_bytes()
        except zstandard.ZstdError:
            pass  # hardly anything repeats between the pieces, or one piece is all there is
    return b"".join(kept)[:DICTIONARY_BYTES]


def compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    out = []
    for content in dictionaries:
        options = {}
        if len(content) >= 8:  # shorter ones can't be used
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(level=LEVEL)
            options["dict_data"] = known
        out.append(zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_dict_id=False,
                                            write_checksum=False, **options))
    return out


def pieces_of(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def size_features(texts: list[str | None], by: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """For each text: 1, the difference of its compressed sizes as a share of the larger, the smaller per byte.

    The difference is positive if the good dictionary helps more. The last value
    tells text that only repeats itself, which both dictionaries leave small.
    """
    out = np.zeros((len(texts), 3))
    out[:, 0] = 1
    for i, text in enumerate(texts):
        pieces = pieces_of(text)
        if pieces:
            bad, good = (sum(len(c.compress(p)) for p in pieces) for c in by)
            out[i, 1:] = (bad - good) / max(bad, good), min(bad, good) / sum(map(len, pieces))
    return out


def calibrate(features: np.ndarray, good: np.ndarray, steps: int = 30, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic curve through the features, by Newton's method; scores become chances."""
    weights = np.zeros(features.shape[1])
    scale = np.r_[1, features[:, 1:].std(0) + 1e-6]
    x = features / scale
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + ridge * np.eye(weights.size)
        weights += np.linalg.solve(curve, x.T @ (good - chance) - ridge * weights)
    return weights / scale


def fit(texts: list[str | None], good: np.ndarray) -> Classifier:
    """Dictionaries from every other text, the calibration from the rest."""
    first = np.arange(good.size) % 2 == 0
    known = tuple(dictionary([p for i in np.nonzero(first & (good == kind))[0] for p in pieces_of(texts[i])])
                  for kind in (False, True))
    rest = np.nonzero(~first)[0] if (~first).any() else np.arange(good.size)
    features = size_features([texts[i] for i in rest], compressors(known))
    return Classifier(known, calibrate(features, good[rest]))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "quality", most: int = FIT_DOCUMENTS) -> Classifier:
    """Fit on up to ``most`` good and ``most`` bad documents, chosen by a hash of their keys.

    The sample keeps the labels' proportion: both kinds are thinned alike, so a
    score is the chance that a document like those labelled is good. Rows
    without key, text or label are left out. Without any, every score is 0.5.
    """
    marked = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("id"), (F.col(label) == 1).alias("good"))
    larger = marked.groupBy("good").count().agg(F.max("count")).first()[0] or 0
    if larger > most:  # a hash below the share, and a limit that hardly ever cuts more
        share = int(2**31 * most / larger)
        marked = marked.where(F.pmod(F.xxhash64(F.lit(8), "id"), F.lit(2**31)) < share)
    chosen = marked.orderBy(F.xxhash64(F.lit(8), "id"), "id").limit(2 * most)
    texts = docs.where(F.col(text).isNotNull()).select(
        F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").withColumn("all", F.lit(0))

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        order = np.random.default_rng(3).permutation(table.num_rows)
        all_texts = table.column("text").to_pylist()
        model = fit([all_texts[i] for i in order], table.column("good").to_numpy()[order])
        return pa.table({"bad": [model.dictionaries[0]], "good": [model.dictionaries[1]],
                         "weights": [model.weights.tolist()]})

    fitted = sample.groupBy("all").applyInArrow(learn, "bad binary, good binary, weights array<double>").first()
    if fitted is None:
        return Classifier((b"", b""), np.zeros(3))
    return Classifier((bytes(fitted["bad"]), bytes(fitted["good"])), np.array(fitted["weights"]))


def score(docs: DataFrame, model: Classifier, text: str = "text") -> DataFrame:
    """``row, score`` for every document; ``row`` is the input row as a struct.

    Whole texts count. Null and empty texts get the score of a text of size 0.
    Keys and other columns have no influence.
    """
    def run(batches):
        by = compressors(model.dictionaries)
        for batch in row_slices(batches, text, BATCH_BYTES):
            row = batch.column("row")
            total = size_features(row.field(text).to_pylist(), by) @ model.weights
            yield pa.RecordBatch.from_arrays([row, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                                             names=["row", "score"])

    rows = docs.withColumn(text, F.col(text).cast("string")).select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double")
