"""Parts that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.itemsets import frequent_sets


def parts_bought_together_job(spark: SparkSession, source_dir: str, min_orders: int = 2) -> DataFrame:
    """Every set of two or more parts that at least ``min_orders`` orders hold completely."""
    lines = spark.read.parquet(f"{source_dir}/lineitem.parquet")
    sets = frequent_sets(lines.select("l_orderkey", "l_partkey"), "l_orderkey", "l_partkey", min_orders)
    return sets.select(F.col("items").alias("parts"), F.col("baskets").alias("orders"))
