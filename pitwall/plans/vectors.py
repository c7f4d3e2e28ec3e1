"""Similar documents by their embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.neighbours import nearest_neighbours


def nearest_vectors_job(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most similar embeddings for every embedding."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_neighbours(embeddings, "vec_id", "embedding", k).select(
        F.col("id").alias("vec_id"), "rank", F.col("neighbour").alias("neighbour_id"), "similarity")
