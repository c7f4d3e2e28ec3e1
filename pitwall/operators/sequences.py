"""Ordered-sequence operators that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import checkpoint_root


def running_count(df: DataFrame, key: str, order: list[str], flag: Column, out: str,
                  blocks: int | None = None) -> DataFrame:
    """Add ``out``: how many earlier rows of the same ``key`` (by ``order``) have ``flag`` true.

    Rows are range-partitioned on (key, order) into ``blocks`` blocks (default: the session's
    shuffle partition count), so even a key holding a large share of all rows is split across
    many tasks. Each block counts its own flags; a block's offset is the sum over earlier blocks
    of the same key (one summary row per key and block); each row adds its offset to the count
    of earlier flagged rows in its block. The blocked rows are checkpointed so that both uses
    see the same block assignment.
    """
    spark = df.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = (df.withColumn("_flag", F.coalesce(flag, F.lit(False)).cast("long"))
              .repartitionByRange(n, key, *order)
              .withColumn("_block", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy(key, "_block").agg(F.sum("_flag").alias("_total"))
    earlier_blocks = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_block",
                            F.coalesce(F.sum("_total").over(earlier_blocks), F.lit(0)).alias("_offset"))
    earlier_rows = (Window.partitionBy(key, "_block").orderBy(*order)
                    .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local", F.coalesce(F.sum("_flag").over(earlier_rows), F.lit(0)))
    return (local.join(offsets, [key, "_block"])
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_flag", "_block", "_offset", "_local"))
