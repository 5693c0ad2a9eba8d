"""From raw documents to packed training sequences, one stage after the other.

Each stage takes all that the one before it kept and is stored before the next one starts,
so a run that breaks off loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacehouse.llm import decontamination, near_duplicates, packing, quality, secret_scan
from pacehouse.llm.common import read_table, stored
from pacehouse.llm.tokens import vocabulary_path


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repetitive or page furniture, and such lines in others."""
    return quality.well_formed(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal or similar ones."""
    return near_duplicates.one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def secret_scans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passwords, keys or tokens."""
    return secret_scan.without_secrets(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4096."""
    return packing.pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_scans", secret_scans),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
