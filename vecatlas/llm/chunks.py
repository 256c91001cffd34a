"""Documents in chunks, and questions that chunks ask about each other.

A chunk is a row with a few megabytes of text. Steps that look at every byte or
word read whole chunks and work in NumPy. What a chunk must learn about the
others it asks in compact arrays, one for each bucket of keys; a bucket answers
each array in place, and the answers go back to their chunk.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import slices

CHUNK_BYTES = 2 << 20
ROWS = "chunk bigint, bucket bigint, blob binary"


def packed(array: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(array).tobytes())


def unpacked(blob: bytes, dtype) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), dtype)


def chunk_rows(docs: DataFrame) -> DataFrame:
    """``chunk, rows, ends, text`` from rows of ``id, text`` and any other columns.

    ``text`` has the UTF-8 bytes of the chunk's documents, null as empty,
    ``ends`` where each ends, and ``rows`` the other columns as an Arrow stream.
    A longer text is a chunk of its own. Store the result before using it twice.
    """
    others = [c for c in docs.columns if c != "text"]

    def gather(batches):
        part, number = TaskContext.get().partitionId(), 0

        def chunk(rows):
            table = pa.Table.from_batches(rows)
            texts = table.column("text").to_pylist()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.select(others).schema) as out:
                out.write_table(table.select(others))
            return pa.RecordBatch.from_arrays(
                [pa.array([(part << 32) + number]), pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                 pa.array([np.cumsum([len(t) for t in texts]).astype(np.int64).tobytes()], pa.binary()),
                 pa.array([zstandard.ZstdCompressor(level=3).compress(b"".join(texts))], pa.binary())],
                names=["chunk", "rows", "ends", "text"])

        held, size = [], 0
        for batch in slices(batches, "text", CHUNK_BYTES):
            more = sum(len(t) for t in batch.column("text").to_pylist())
            if held and size + more > CHUNK_BYTES:
                yield chunk(held)
                held, size, number = [], 0, number + 1
            held.append(batch)
            size += more
        if held:
            yield chunk(held)

    rows = docs.select(*others, F.coalesce(F.encode(F.col("text"), "utf-8"), F.lit(b"")).alias("text"))
    return rows.mapInArrow(gather, "chunk bigint, rows binary, ends binary, text binary")


def opened(row: dict) -> tuple[pa.Table, np.ndarray, bytes]:
    """(other columns, ends, text with 64 more bytes) of a chunk's row."""
    return (pa.ipc.open_stream(row["rows"]).read_all(), np.frombuffer(row["ends"], np.int64),
            zstandard.ZstdDecompressor().decompress(row["text"]) + bytes(64))


def each_chunk(chunks: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Run ``work(row)``, which yields record batches, on one chunk at a time."""
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield from work(batch.slice(i, 1).to_pylist()[0])

    return chunks.mapInArrow(run, schema)


def questions(chunk: int, arrays: dict[int, bytes]) -> pa.RecordBatch:
    """A chunk's arrays for its buckets, as rows of ``ROWS``."""
    return pa.RecordBatch.from_arrays(
        [pa.array([chunk] * len(arrays), pa.int64()), pa.array(list(arrays), pa.int64()),
         pa.array(list(arrays.values()), pa.binary())], names=["chunk", "bucket", "blob"])


def answers(asked: DataFrame, answer: Callable, name: str) -> DataFrame:
    """``chunk, <name>``: for each chunk its answers, as an array in the order of the buckets.

    ``answer`` gets all arrays of a bucket and returns one for each.
    """
    def reply(table: pa.Table) -> pa.Table:
        return table.set_column(2, "blob", pa.array(answer(table.column("blob").to_pylist()), pa.binary()))

    return (asked.groupBy("bucket").applyInArrow(reply, ROWS)
            .groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", "blob"))).alias("found"))
            .select("chunk", F.col("found.blob").alias(name)))


def by_range(keys: np.ndarray, bits: int) -> dict[int, slice]:
    """Slices of sorted 64-bit keys by their first ``bits`` bits."""
    bucket = (keys >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
    cuts = np.r_[0, np.nonzero(np.diff(bucket))[0] + 1, bucket.size].tolist()
    return {int(bucket[a]): slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if a < b}


def packed_bits(flags: np.ndarray) -> bytes:
    return len(flags).to_bytes(4, "little") + np.packbits(flags).tobytes()


def unpacked_bits(blobs: list[bytes] | None, size: int) -> np.ndarray:
    """All flags of a chunk's answers; none set if there were no questions."""
    parts = [np.unpackbits(np.frombuffer(b[4:], np.uint8), count=int.from_bytes(b[:4], "little"))
             for b in blobs or []]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(size, bool)
