"""The operators of this package applied to a folder of ``<table>.parquet`` files: functions of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm import archives, decontamination, language_id, main_text, neighbours, packing, quality, secret_scan, similarity_join, token_files, url_filter

URL_RULES = (
    url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"), url_filter.Rule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer of the training sequences, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, to check how well an index serves."""
    rows = _table(spark, folder, "embeddings")
    return neighbours.search(rows, rows.filter("vec_id % 20 = 0"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, so that a model isn't tested on what it was trained on."""
    return decontamination.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file())


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets in all documents."""
    return secret_scan.scan_report(_table(spark, folder, "documents"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, a quarter of them held out from learning."""
    return language_id.held_out_languages(_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to crawl by rules and their hosts' reputation.

    A page's url ends in the id of the document made from it. It turned out bad if that is labelled as poor or toxic.
    """
    pages, labels = _table(spark, folder, "pages"), _table(spark, folder, "labels")
    document = F.expr(r"try_cast(regexp_extract(url, '^[^?#]*/([0-9]+)(?:[.]html|/)?(?:[?#]|$)', 1) as long)")
    bad = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    outcomes = pages.select("url", document.alias("doc_id")).join(bad, "doc_id", "left").select("url", "bad")
    return url_filter.judge_urls(pages, outcomes, URL_RULES)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The articles of all pages."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How good all documents are, learned from those with labels, and which to keep."""
    documents = _table(spark, folder, "documents")
    return quality.grade(documents, quality.train(documents, quality.ratings_from_labels(_table(spark, folder, "labels"))))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their runs of four words."""
    return similarity_join.near_copies(_table(spark, folder, "documents"), words=4, percent=85).select("doc_id", "n_shingles", "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back."""
    return archives.archive_round_trip(_table(spark, folder, "pages"))


def written_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files for a trainer that reads any token directly, and read back."""
    return token_files.token_round_trip(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
