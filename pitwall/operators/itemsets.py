"""Sets of items that occur together in many baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import new_work_dir


def frequent_sets(rows: DataFrame, basket: str, item: str, min_baskets: int) -> DataFrame:
    """(items, baskets): each set of two or more items that at least ``min_baskets`` baskets hold.

    ``items`` is in ascending order. Null items and repeated ones in a basket are ignored.

    Sets grow by one item at a time. Two sets of a basket that differ only in their last item give the
    next larger one, so sets are built along a prefix tree, and only from sets that are frequent
    themselves. Each size is written to the shared work folder before the next one starts. Work grows
    with the frequent sets held by baskets: baskets with very many common items are costly.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "frequent_sets")
    held = (rows.where(F.col(item).isNotNull()).select(F.col(basket).alias("basket"), F.col(item).alias("last"))
            .distinct().withColumn("prefix", F.array().cast(f"array<{rows.schema[item].dataType.simpleString()}>")))
    size = 1
    while True:
        held.write.parquet(f"{folder}/held/{size}")
        held = spark.read.parquet(f"{folder}/held/{size}")
        counts = (held.groupBy("prefix", "last").agg(F.count(F.lit(1)).alias("baskets"))
                  .where(F.col("baskets") >= min_baskets))
        counts.write.parquet(f"{folder}/frequent/size={size}")
        counts = spark.read.parquet(f"{folder}/frequent/size={size}")
        if counts.isEmpty():
            break
        held = held.join(counts, ["prefix", "last"], "left_semi")
        longer = held.select("basket", "prefix", F.col("last").alias("next"))
        held = (held.join(longer, ["basket", "prefix"]).where("last < next")
                .select("basket", F.col("next").alias("last"), F.concat("prefix", F.array("last")).alias("prefix")))
        size += 1
    return (spark.read.parquet(f"{folder}/frequent").where("size > 1")
            .select(F.concat("prefix", F.array("last")).alias("items"), "baskets"))
