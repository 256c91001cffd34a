"""Jobs over a folder of corpus tables: ``job(spark, folder)`` returns a DataFrame.

``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding, label) and ``benchmark`` (item_id, text).
Each job applies one operator to its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from . import (importance, language, mixing, packing, paragraphs, quality, ranking, simhash, substrings, toxicity,
               vectors, warc)
from .tables import prepare_for_text, read


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, equal payloads once, and list the records read back."""
    prepare_for_text(spark)
    archives = work_path(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives, payloads=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix by source weights takes of every document."""
    prepare_for_text(spark)
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs.select("doc_id", "source", mixing.word_count("text").alias("size")), F.col("size")).select(
        "row.doc_id", "size", "source_size", "target", "taken")


def held_out(key: str) -> Column:
    """A fixed quarter of the documents, by a checksum of the key, that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a field learned from three quarters of the labelled ones."""
    prepare_for_text(spark)
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    field = language.train(docs.where(~held_out("doc_id")))
    return language.predict(docs.select("doc_id", "text"), field).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Classifier:
    """Fitted on the folder's documents and labels but for the held-out quarter."""
    docs, labels = read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels")
    return toxicity.train(docs.where(~held_out("doc_id")), labels.where(~held_out("doc_id")))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document and whether it reaches 0.3."""
    prepare_for_text(spark)
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score(docs, toxicity_model(spark, folder)).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The links of every embedding to those of its label with a cosine of 0.98 or more."""
    prepare_for_text(spark)
    return vectors.near_duplicates(read(spark, folder, "embeddings")).select(
        "vec_id", "n_links", F.col("component").alias("component_id"), "kept")


def remove_repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the paragraphs and passages that an earlier one has."""
    prepare_for_text(spark)
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return paragraphs.remove_repeated_paragraphs(docs).select(
        "row.doc_id", "n_words", "n_removed", "repeats", "row.text")


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most 2048 tokens."""
    prepare_for_text(spark)
    cut = packing.pieces(read(spark, folder, "documents"), tokenizer or packing.default_tokenizer())
    return packing.pack(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of those within 2 bits."""
    prepare_for_text(spark)
    return simhash.near_duplicates(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that a smaller doc_id has."""
    prepare_for_text(spark)
    return substrings.remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", F.expr("aggregate(spans, 0L, (sum, s) -> sum + s.length)").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by rare terms."""
    prepare_for_text(spark)
    found = ranking.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, those like the benchmark's texts more often; all documents with their scores."""
    prepare_for_text(spark)
    weighed = importance.weigh(read(spark, folder, "documents").select("doc_id", "text"),
                               read(spark, folder, "benchmark"))
    return importance.draw(weighed.select("row.doc_id", "n_words", "n_features", "weight")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document and whether it reaches 0.7."""
    prepare_for_text(spark)
    docs, labels = read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels")
    model = quality.train(docs.where(~held_out("doc_id")), labels.where(~held_out("doc_id")))
    return quality.score(docs, model).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))
