"""Draw documents that resemble a target text collection, by importance weights of hashed features.

A document's weight is the mean, over its features, of how much more frequent
their hash buckets are in the target than in all documents. Adding Gumbel
noise to the weights and taking the highest sums draws without replacement.
"""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import row_slices, slices, stored
from .terms import find_terms, runs

BATCH_BYTES = 4 << 20
BUCKETS = 10_000
# Features of more bytes are so few that a matrix of them would hold about one row.
MATRIX_WIDTH = 96
CRC_POLYNOMIAL = 0xEDB88320


@cache
def _crc_steps() -> np.ndarray:
    """What each value of a byte adds to a CRC-32."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(CRC_POLYNOMIAL), steps >> 1)
    return steps


def crc32_of_each(values: pa.Array) -> np.ndarray:
    """CRC-32 of every value of a large_binary column without nulls.

    Values of equal length form a matrix, a row each, and one pass over its
    columns moves all their checksums on by a byte.
    """
    out = np.zeros(len(values), np.uint32)
    if not len(values):
        return out
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    length = np.diff(offsets)
    order = np.argsort(length, kind="stable")
    starts = np.r_[0, np.nonzero(np.diff(length[order]))[0] + 1, order.size]
    steps = _crc_steps()
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        rows, width = order[a:b], int(length[order[a]])
        if width > MATRIX_WIDTH:
            out[rows] = [zlib.crc32(data[offsets[r]:offsets[r + 1]]) for r in rows]
            continue
        matrix = data[offsets[rows] + np.arange(width)[:, None]]  # a line for each byte position
        crc = np.full(rows.size, 0xFFFFFFFF, np.uint32)
        for column in matrix:
            crc = steps[(crc ^ column) & 0xFF] ^ crc >> 8
        out[rows] = ~crc
    return out


def feature_buckets(texts: pa.Array, most_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text of each feature, bucket of each feature, number of words of each text)."""
    terms = find_terms(texts)
    docs, features = runs(terms, most_words)
    coded = features.dictionary_encode()
    bucket = (crc32_of_each(coded.dictionary) % buckets).astype(np.int64)
    return docs, bucket[coded.indices.to_numpy()], np.bincount(terms.doc, minlength=len(texts))


def bucket_counts(docs: DataFrame, text: str = "text", most_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all documents fall into each bucket; one number a bucket comes to the driver."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, "text", BATCH_BYTES):
            total += np.bincount(feature_buckets(batch.column("text"), most_words, buckets)[1], minlength=buckets)
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    parts = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, everything: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in all text, smoothed by one."""
    more = (target + 1.0) * (everything.sum() + float(everything.size))
    less = (everything + 1.0) * (target.sum() + float(target.size))
    return np.floor(1000 * np.log(more / less)).astype(np.int64)


def weigh(docs: DataFrame, target: DataFrame, text: str = "text", target_text: str = "text",
          most_words: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``row, n_words, n_features, weight`` of every document; ``row`` is the input row as a struct.

    Features are the runs of 1 to ``most_words`` neighbouring words of the whole
    text, repeats counted. ``weight`` is the floored mean of their buckets'
    gains: above 0 for text more like ``target`` than like all of ``docs``. Null
    texts and texts without words have no features and weight 0. Rows that
    repeat each count. With an empty target, frequent buckets weigh least.
    """
    gains = bucket_gains(bucket_counts(target, target_text, most_words, buckets),
                         bucket_counts(docs, text, most_words, buckets))

    def run(batches):
        for batch in row_slices(batches, text, BATCH_BYTES):
            row = batch.column("row")
            doc, bucket, words = feature_buckets(row.field(text), most_words, buckets)
            n = np.bincount(doc, minlength=len(row))
            ends = np.searchsorted(np.sort(doc), np.arange(len(row) + 1))
            total = np.r_[0, np.cumsum(gains[bucket[np.argsort(doc, kind="stable")]])]
            weight = (total[ends[1:]] - total[ends[:-1]]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([row, *map(pa.array, (words, n, weight))],
                                             names=["row", "n_words", "n_features", "weight"])

    rows = docs.withColumn(text, F.col(text).cast("string")).select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, "
                                "n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(key: str, seed: int):
    """1000 times a standard Gumbel draw, floored, that follows from the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw(weighed: DataFrame, key: str = "doc_id", percent: int = 10, min_words: int = 20,
         seed: int = 2024) -> DataFrame:
    """Add ``score`` and ``rank``: ``percent`` % of the documents with at least ``min_words`` words are drawn.

    ``weighed`` has ``n_words`` and ``weight`` from :func:`weigh` and a column
    ``key``. Drawn documents are those with the highest weight plus noise,
    ranked from 1, ties by smaller key, null last; the rank of all others is
    null. The table is stored on the way, so select only the columns you need.

    Scores are whole numbers in a range that doesn't depend on the number of
    documents, so one row for each value of the score gives every document its
    place, and only documents of equal score are sorted together.
    """
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(key, seed)), "importance")
    able = F.col("n_words") >= min_words
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = stored(scored.where(able).groupBy("score").count(), "importance-levels")
    taken = (levels.agg(F.sum("count")).first()[0] or 0) * percent // 100
    levels = (levels.withColumn("above", F.coalesce(F.sum("count").over(higher), F.lit(0)))
              .where(F.col("above") < taken).select("score", "above"))
    lowest = levels.agg(F.min("score")).first()[0]
    if lowest is None:
        return scored.withColumn("rank", F.lit(None).cast("bigint"))
    high = able & (F.col("score") >= lowest)
    ties = Window.partitionBy("score").orderBy(F.col(key).asc_nulls_last(), "n_words", "weight")
    place = F.col("above") + F.row_number().over(ties)
    ranked = (scored.where(high).join(F.broadcast(levels), "score")
              .withColumn("rank", F.when(place <= taken, place)).select(*scored.columns, "rank"))
    return ranked.unionByName(scored.where(~high).withColumn("rank", F.lit(None).cast("bigint")))
