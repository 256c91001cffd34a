"""Write web pages as WARC archives, each payload once, and read them back."""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b32decode, b32encode

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import locate, new_file, qualified
from .tables import id_or_min, null_if_min, range_of, range_splits, slices, stored

SHARD_PAGES = 5_000
FILE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
MANIFEST = "manifest.parquet"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(key: int, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest}:{key}')}>"


def record(key: int, url: str | None, payload: bytes, refers_to: int | None, date: str, level: int = 6) -> bytes:
    """One gzipped WARC record: a response, or a revisit that points at the page with this payload.

    Headers and digests follow from the arguments alone, so equal input gives
    equal bytes. A revisit keeps the HTTP headers, with the full length, and
    leaves the payload out.
    """
    sha = hashlib.sha1(payload)
    digest = sha.hexdigest()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", _record_id(key, digest)), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{b32encode(sha.digest()).decode()}"), ("Page-Key", str(key))]
    if url:
        fields.append(("WARC-Target-URI", "".join(url.split())))
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _record_id(refers_to, digest)),
                   ("Refers-To-Page-Key", str(refers_to))]
    fields += [("WARC-Block-Digest", f"sha1:{b32encode(hashlib.sha1(block).digest()).decode()}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    # No name and no time in the gzip header.
    pack = zlib.compressobj(level, zlib.DEFLATED, 31)
    return pack.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n") + pack.flush()


def records(stream):
    """(headers, block) of every record of an opened, decompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``id, digest, refers_to`` for pages whose payload of at least ``min_bytes`` a later page repeats."""
    body = F.encode("payload", "utf-8")
    found = stored(pages.select("id", F.sha1(body).alias("digest"), F.octet_length("payload").alias("size"))
                   .where(F.col("size") >= min_bytes).drop("size"), "payload-digests")
    last = (found.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    return found.join(last, "digest").where("id < refers_to").select("id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   min_bytes: int = 1000, date: str = "2025-01-01T00:00:00Z", file_bytes: int = FILE_BYTES,
                   shard_pages: int = SHARD_PAGES) -> DataFrame:
    """Write one WARC record per page to ``folder`` and return the manifest of its files.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest key is a response and the others are revisits of it; all other
    pages are responses. Records are sorted by key in ranges; each range is a
    series of gzipped files, a new one starting once ``file_bytes`` are
    written. Ranges, records and so the files are the same in every run over
    the same pages.

    A task writes under a temporary name and renames a finished file. The
    manifest (file, records, bytes, first and last key) is written when all
    files are there, and readers open only what it lists: an attempt that was
    lost leaves nothing that they see. A null payload is empty, a null key is
    kept as the smallest, repeated rows make a record each.
    """
    spark = pages.sparkSession
    address = qualified(spark, folder)
    rows = pages.select(id_or_min(key).alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("payload"))
    splits = range_splits(rows, "id", rows.count(), shard_pages)
    # A page's revisit, if any, arrives just before the page itself.
    notes = revisits(rows, min_bytes).select("id", F.lit(None).cast("string").alias("url"),
                                             F.col("digest").alias("payload"), "refers_to")
    both = (notes.unionByName(rows.withColumn("refers_to", F.lit(None).cast("bigint")))
            .withColumn("shard", range_of(splits, "id"))
            .repartitionById(len(splits) + 1, "shard")
            .sortWithinPartitions("shard", "id", F.col("refers_to").isNull(), "url", "payload"))

    def write(batches):
        def lines():
            noted = (None, {})
            for batch in slices(batches, "payload", BATCH_BYTES):
                columns = [batch.column(c).to_pylist() for c in ("shard", "id", "url", "payload", "refers_to")]
                for shard, i, link, text, refers_to in zip(*columns, strict=True):
                    if noted[0] != i:
                        noted = (i, {})
                    if refers_to is not None:
                        noted[1][text] = refers_to
                        continue
                    body = text.encode("utf-8", "surrogatepass")
                    target = noted[1].get(hashlib.sha1(body).hexdigest()) if noted[1] else None
                    yield shard, i, record(i, link, body, target, date)

        todo = lines()
        ahead = next(todo, None)
        number, previous = 0, None
        while ahead:
            shard, first = ahead[0], ahead[1]
            number = number + 1 if shard == previous else 0
            previous, name = shard, f"part-{shard:06d}-{number:04d}.warc.gz"
            size = count = 0
            with new_file(f"{address}/{name}") as out:
                while ahead and ahead[0] == shard and (not count or size < file_bytes):
                    last = ahead[1]
                    size += out.write(ahead[2])
                    count += 1
                    ahead = next(todo, None)
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (name, count, size, first, last)],
                                             names=["file", "records", "bytes", "first_key", "last_key"])

    schema = "file string, records bigint, bytes bigint, first_key bigint, last_key bigint"
    both.mapInArrow(write, schema).write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.schema(schema).parquet(f"{folder}/{MANIFEST}")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives that the folder's manifest lists.

    ``key, url, record_type, refers_to, payload_bytes, payload_digest, payload``;
    sizes and bare hexadecimal SHA-1 digests are those of the full payload.
    ``payload`` is binary, null for revisits or if ``payloads`` is false. Files
    are read as streams. A payload that doesn't match its digest is an error.
    """
    address = qualified(spark, folder)
    files = spark.read.parquet(f"{folder}/{MANIFEST}").select("file")
    names = ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def rows(name):
        system, path = locate(f"{address}/{name}")
        with system.open_input_stream(path, compression=None) as raw, gzip.open(raw) as stream:
            for head, block in records(stream):
                http, _, body = block.partition(b"\r\n\r\n")
                size = int(http.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
                stated = head["warc-payload-digest"].removeprefix("sha1:")
                whole = head["warc-type"] == "response"
                if whole and b32encode(hashlib.sha1(body).digest()).decode() != stated:
                    raise ValueError(f"{name}: damaged payload of page {head['page-key']}")
                target = head.get("refers-to-page-key")
                yield (int(head["page-key"]), head.get("warc-target-uri"), head["warc-type"],
                       None if target is None else int(target), size, b32decode(stated).hex(),
                       body if whole and payloads else None)

    def read(batches):
        for batch in batches:
            for name in batch.column("file").to_pylist():
                held, size = [], 0
                for row in rows(name):
                    held.append(row)
                    size += len(row[-1] or b"") + 100
                    if size > BATCH_BYTES:
                        yield _batch(held, names, types)
                        held, size = [], 0
                if held:
                    yield _batch(held, names, types)

    schema = ("id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
              "payload_digest string, payload binary")
    return (files.repartition(max(1, files.count())).mapInArrow(read, schema)
            .withColumn("key", null_if_min("id")).withColumn("refers_to", null_if_min("refers_to"))
            .select("key", *names[1:]))


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
