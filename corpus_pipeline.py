"""The corpus pipeline: from raw documents to the token ids of a clean training set.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept, and is written as Parquet before the next one reads it. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import bpe, decontamination, line_dedup, near_dedup, repetition
from starmart.llm.queries import tokenizer_path
from starmart.session import warehouse_dir
from starmart.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are too short or mostly repeat themselves."""
    return repetition.drop_repetitive(docs)


def line_dedup_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the lines that many sources share out of the texts."""
    return line_dedup.drop_shared_lines(docs)


def near_dedup_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return decontamination.remove_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; return each one's token ids and decoded text, with digests of both."""
    return bpe.bpe_round_trip(docs, tokenizer_path())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup_stage),
    ("near dedup", near_dedup_stage),
    ("decontamination", decontaminate),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes to a new folder of the warehouse."""
    target = f"{warehouse_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
