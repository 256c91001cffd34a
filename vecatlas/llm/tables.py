"""Reading and storing the tables that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare, work_path
from ..sources.tables import table_path

# Stands for a null id inside NumPy code; smaller than every real id.
NULL_ID = -(2**63)
# Most ranges that a table is cut into by key.
MOST_RANGES = 4096


# Texts are much longer than table rows usually are, so fewer of them go to Python at once.
TEXT_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def prepare_for_text(spark: SparkSession) -> None:
    """Set up a session for jobs on long texts."""
    prepare(spark)
    for name, value in TEXT_CONF.items():
        spark.conf.set(name, value)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the checkpoint folder and read back.

    Later steps read the files, so they see one fixed result and none of the
    work before it is repeated.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_or_min(column: str):
    """A bigint id with null replaced by ``NULL_ID``."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(NULL_ID))


def null_if_min(column: str):
    return F.when(F.col(column) != F.lit(NULL_ID), F.col(column))


def ints(column: pa.Array) -> np.ndarray:
    """A non-null integer column as a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``most_bytes`` in each.

    A single longer value stays whole, in a batch of its own.
    """
    return _cut(batches, lambda batch: batch.column(column), most_bytes)


def row_slices(batches: Iterator[pa.RecordBatch], field: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """:func:`slices` by a field of the struct column ``row``."""
    return _cut(batches, lambda batch: batch.column("row").field(field), most_bytes)


def _cut(batches, column, most_bytes):
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(column(batch)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        cuts = np.r_[0, np.nonzero(np.diff(part))[0] + 1, batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, end - start)


def whole_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Regroup record batches that are sorted by ``key`` so that no key is in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = ints(batch.column(key))
        last = int(np.searchsorted(keys, keys[-1]))
        if last or held and held[0].column(key)[0].as_py() != keys[0]:
            yield _joined([*held, batch.slice(0, last)] if last else held)
            held = []
        held.append(batch.slice(last))
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def range_splits(df: DataFrame, key: str, rows: int, part_rows: int) -> np.ndarray:
    """Values of a bigint column that cut a table of ``rows`` rows into about equal ranges.

    A range has about ``part_rows`` rows; beyond ``MOST_RANGES`` ranges they grow
    instead. The cuts come from about 30 keys for each range, those with the
    smallest hashes, so the driver sees a bounded number of keys and equal data
    give equal ranges however they are stored.
    """
    parts = max(1, min(MOST_RANGES, -(-rows // part_rows)))
    low = F.pmod(F.xxhash64(key), F.lit(1 << 40)) < F.lit(int(min(1, 30 * parts / max(1, rows)) * (1 << 40)))
    taken = np.sort(np.array([r[0] for r in df.where(F.col(key).isNotNull() & low).select(key).distinct().collect()], np.int64))
    return np.unique(taken[np.arange(1, parts) * taken.size // parts]) if taken.size else taken


def range_of(splits: np.ndarray, key: str):
    """The number of the range that a key lies in; null lies in the first."""
    def place(keys):
        return keys.map(lambda k: int(np.searchsorted(splits, k, side="right")) if k == k else 0, na_action=None)

    return F.pandas_udf(place, "int")(key)
