"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, source_dir) and works on all that the stage before it kept. Its result
is written to the shared work folder and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import contamination, exact, languages, packing, simhash
from pitwall.session import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Name the language of every document, and drop those that have none, null and empty texts included."""
    return languages.with_known_language(docs, languages.fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id; a null text counts as empty."""
    return exact.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts, the one with the smallest id."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark; an empty benchmark drops none."""
    return contamination.without_contamination(
        docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences; equal rows are packed each on its own."""
    return packing.packed_digests(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = new_work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
