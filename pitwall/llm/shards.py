"""Contiguous shards of nearly equal byte size, from global prefix sums.

Every input partition is summed once. The prefix sums of those few totals place each partition in
the whole data set, a running sum inside the partition places each row, and the shard borders are
cut at equal byte targets. Rows stay in input order, and no task sees more than one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.session import new_work_dir


def balanced_shards(rows: DataFrame, size, shards: int = 16) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    ``size`` is a column expression for a row's bytes; null and negative sizes count as 0. A row
    belongs to the shard that holds its middle byte, so shards differ by at most the largest row.
    Input columns named ``shard`` or ``slot`` (in any case) are replaced. Repeated rows and rows
    with nulls are kept, each with a slot of its own; an empty input gives an empty result.
    """
    spark = rows.sparkSession
    # Partition numbers and places are fixed once, in a table that every later step reads.
    path = new_work_dir(spark, "shards")
    (rows.select(F.struct("*").alias("row"),
                 F.greatest(F.coalesce(size.cast("bigint"), F.lit(0)), F.lit(0)).alias("size"),
                 F.spark_partition_id().alias("part"),
                 F.monotonically_increasing_id().alias("place"))
     .write.parquet(path))
    placed = spark.read.parquet(path)

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding,
                                                    Window.unboundedFollowing)
    totals = (placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("part",
                      F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                      F.greatest(F.sum("bytes").over(everything), F.lit(1)).alias("all_bytes")))

    inside = Window.partitionBy("part").orderBy("place")
    start = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size")
    located = (placed.join(totals, "part")
               .select("row", "size", "all_bytes", start.alias("start"),
                       (F.col("rows_before") + F.row_number().over(inside) - 1).alias("index"))
               .withColumn("shard", F.least(
                   F.expr(f"(2 * start + size) * {int(shards)} div (2 * all_bytes)"),
                   F.lit(shards - 1)).cast("int")))
    first = located.groupBy("shard").agg(F.min("index").alias("first"))
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    return (located.join(F.broadcast(first), "shard")  # one row per shard
            .select(*[F.col("row")[c].alias(c) for c in kept], "shard",
                    (F.col("index") - F.col("first")).alias("slot")))


def document_shards(spark: SparkSession, source_dir: str, shards: int = 16) -> DataFrame:
    """Deal all documents into contiguous shards of nearly equal size (text bytes plus one)."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return balanced_shards(docs, F.col("size"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
