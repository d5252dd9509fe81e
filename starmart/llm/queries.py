"""Runnable corpus jobs: each reads its tables from a folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bpe import bpe_round_trip
from starmart.llm.decontamination import contamination_report
from starmart.llm.line_dedup import line_dedup_report
from starmart.llm.line_quality import quality_scores
from starmart.llm.near_dedup import near_duplicates
from starmart.llm.ngram_trie import language_scores
from starmart.llm.passage_dedup import drop_repeated_passages
from starmart.llm.repetition import repetition_report
from starmart.llm.set_join import similar_documents
from starmart.llm.sharding import shard_by_bytes
from starmart.llm.toxicity import toxicity_scores
from starmart.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the lines that ten or more sources share from all documents."""
    return line_dedup_report(read_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by how much they repeat themselves."""
    return repetition_report(read_table(spark, folder, "documents"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 16 contiguous shards of nearly equal size in bytes."""
    return shard_by_bytes(read_table(spark, folder, "documents"), 16)


def bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents with a word-end BPE tokenizer and return digests of both."""
    return bpe_round_trip(read_table(spark, folder, "documents"), tokenizer_path()).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality, learning from the labelled ones."""
    return quality_scores(read_table(spark, folder, "documents"),
                          read_table(spark, folder, "labels"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, learning from the labelled ones."""
    return toxicity_scores(read_table(spark, folder, "documents"),
                           read_table(spark, folder, "labels"))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the passages of all documents that occur in the benchmark."""
    return contamination_report(read_table(spark, folder, "documents"),
                                read_table(spark, folder, "benchmark"))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that are near copies of one another."""
    return near_duplicates(read_table(spark, folder, "documents"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages from all documents and return digests of what is left."""
    left = drop_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a language model trained on six sevenths of them."""
    return language_scores(read_table(spark, folder, "documents"))


def set_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose sets of three-word shingles are nearly equal."""
    return similar_documents(read_table(spark, folder, "documents"))
