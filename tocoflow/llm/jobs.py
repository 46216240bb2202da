"""Corpus jobs over the tables of a data folder: documents, pages, labels, embeddings and benchmark.

Each takes (spark, data_dir) and returns one table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocoflow.llm import (byte_bpe, host_quality, main_text, near_duplicates, nearest, passages, repeated_bytes, search,
                          secret_scan, source_mix, toxicity)
from tocoflow.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes the document and host rules."""
    return host_quality.assess_documents(documents(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates at similarity 0.85."""
    return near_duplicates.near_duplicates(documents(spark, data_dir))


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return source_mix.mix_sources(documents(spark, data_dir)).drop("copies")


def round_trip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding."""
    return byte_bpe.token_digests(documents(spark, data_dir), os.environ["TOKENIZER_DIR"])


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document."""
    return secret_scan.span_digests(secret_scan.find_secrets(documents(spark, data_dir)))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier, as counts and a digest."""
    left = repeated_bytes.remove_repeated_bytes(documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    return toxicity.score_toxicity(documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which earlier documents each document repeats passages of."""
    return passages.repeated_passages(documents(spark, data_dir))


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see where items leak into the corpus."""
    return search.search_documents(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
