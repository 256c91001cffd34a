"""From raw documents to packed training sequences, in stages that each write a table.

Every stage takes the documents that its predecessor kept and all but the last
return documents again, with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecatlas.llm import mixing, packing, paragraphs, simhash, toxicity
from vecatlas.llm.jobs import toxicity_model
from vecatlas.llm.tables import prepare_for_text, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic; learned from the folder's ``documents`` and ``labels``."""
    prepare_for_text(spark)
    scored = toxicity.score(docs, toxicity_model(spark, folder))
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of SimHash near duplicates."""
    prepare_for_text(spark)
    return simhash.one_per_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut paragraphs and passages that an earlier document has; drop documents of which nothing is left."""
    prepare_for_text(spark)
    left = paragraphs.remove_repeated_paragraphs(docs)
    return left.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents, repeated if needed, up to its share of the words."""
    prepare_for_text(spark)
    return mixing.mixed(docs, mixing.word_count("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of at most 2048 tokens."""
    prepare_for_text(spark)
    return packing.pack(packing.pieces(docs, packing.default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
