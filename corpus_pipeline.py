"""From raw documents to training sequences: filter, drop near copies and leaks, mask secrets, pack.

Each stage takes ``(spark, docs, folder)``, with the documents that the stage before it kept and the folder of tables, and
returns a DataFrame. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm import decontamination, packing, quality, queries, secret_scan, similarity_join
from effectlab.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop poor and toxic documents, as learned from those with labels."""
    labels = quality.ratings_from_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good(docs, quality.train(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words."""
    return similarity_join.drop_near_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    # ids may be null or repeated, so a row is known by its id and its text
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    leaks = decontamination.leaked_items(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaked = leaks.select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.text").alias("_text")).distinct()
    return docs.join(leaked, F.expr("doc_id <=> _id AND xxhash64(text) = _text"), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    return packing.pack(docs, queries.tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
