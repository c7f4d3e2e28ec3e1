"""Exact duplicates through an extendible-hash index on shared files.

Texts are hashed, and the leading bits of a hash name a slot of the directory. The directory doubles
until no bucket is overfull, and only overfull buckets are split, so sparse slots share one bucket.
Each bucket covers a range of keys and belongs to one task. The owner chains texts whose hashes
collide and tells them apart by their bytes. The finished index is a Parquet table in the shared
work folder.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.session import new_work_dir

BUCKET_KEYS = 8192


def _slot(depth: int):
    """The directory slot of a key: its leading ``depth`` bits."""
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("bigint")


def bucket_directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> tuple[int, DataFrame]:
    """The directory for distinct 64-bit ``key`` values: its depth, and (slot, bucket) rows.

    A bucket is named by its own depth and its leading bits. It is the largest range of keys that
    holds at most ``bucket_keys`` of them. The directory has about two slots for each bucket.
    """
    depth = max(0, math.ceil(math.log2(max(keys.count(), 1) / bucket_keys)))
    while depth < 63 and not keys.groupBy(_slot(depth)).count().where(
            F.col("count") > bucket_keys).isEmpty():
        depth += 1
    slots = keys.groupBy(_slot(depth).alias("slot")).agg(F.count("*").alias("held"))
    bucket = F.lit(None)
    for own in range(depth, -1, -1):  # the shallowest range that isn't overfull wins
        prefix = F.shiftrightunsigned("slot", depth - own)
        load = F.sum("held").over(Window.partitionBy(prefix))
        slots = slots.withColumn(f"load{own}", load)
        bucket = F.when(F.col(f"load{own}") <= bucket_keys,
                        F.struct(F.lit(own).alias("depth"), prefix.alias("prefix"))).otherwise(bucket)
    return depth, slots.select("slot", bucket.alias("bucket"))


def _combine(batches):
    """Fold the copies inside each batch into one row, so that a common text travels once."""
    for batch in batches:
        folded = pa.Table.from_batches([batch]).group_by(["key", "text"]).aggregate(
            [("doc_id", "max"), ("doc_id", "count", pc.CountOptions(mode="all"))])
        yield from folded.select(["key", "text", "doc_id_max", "doc_id_count"]).rename_columns(
            ["key", "text", "keep_id", "copies"]).to_batches()


def build_index(docs: DataFrame, path: str, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Write the index of all texts to ``path`` and return it.

    One row per distinct text: bucket, key, chain (place among texts whose keys collide),
    text_sha256, keep_id (largest doc_id) and group_size.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("text"))
    spark = docs.sparkSession
    keys = new_work_dir(spark, "exact-keys")
    rows.select("key").distinct().write.parquet(keys)  # read once for each doubling
    depth, directory = bucket_directory(spark.read.parquet(keys), bucket_keys)
    folded = rows.select("key", "text", "doc_id").mapInArrow(
        _combine, f"key bigint, text string, keep_id {docs.schema['doc_id'].dataType.simpleString()},"
                  " copies bigint")
    chained = Window.partitionBy("slot", "key").orderBy("text_sha256")
    # The join deals the texts to the tasks that own their slots; what follows stays there.
    (folded.withColumn("slot", _slot(depth)).join(directory, "slot")
     .groupBy("slot", "bucket", "key", "text")
     .agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
     .select("slot", "bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id",
             "group_size")
     .withColumn("chain", F.row_number().over(chained)).drop("slot")
     .write.parquet(path))
    return spark.read.parquet(path)


def exact_duplicates(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Documents are duplicates when their texts have the same bytes; a null text is an empty one. The
    largest doc_id of a group stays, and exactly one row stays if that doc_id is repeated. Null ids
    rank below all others. Columns other than doc_id and text are ignored. An empty table gives no
    rows.
    """
    index = build_index(docs, index_path or new_work_dir(docs.sparkSession, "exact"))
    text = F.coalesce("text", F.lit(""))
    rows = (docs.select("doc_id", F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
            .groupBy("doc_id", "key", "text_sha256").agg(F.count("*").alias("times")))
    groups = index.where("group_size > 1").select("key", "text_sha256", "keep_id", "group_size")
    return (rows.join(groups, ["key", "text_sha256"], "left")
            .withColumn("time", F.explode(F.sequence(F.lit(1).cast("bigint"), "times")))
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id"))
                    .otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    (F.col("group_size").isNull() | (F.col("doc_id").eqNullSafe(F.col("keep_id"))
                                                     & (F.col("time") == 1))).alias("kept"),
                    "text_sha256"))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    digest = "text digest of the row"
    kept = (exact_duplicates(docs).where("kept")
            .select(F.col("doc_id").alias("kept id"), F.col("text_sha256").alias("kept digest")))
    rows = docs.withColumn(digest, F.sha2(F.coalesce("text", F.lit("")), 256))
    rows = rows.join(kept, (rows[digest] == kept["kept digest"])
                     & rows["doc_id"].eqNullSafe(kept["kept id"]), "left_semi")
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    if not repeated.isEmpty():  # rows that repeat both id and text
        rows = rows.dropDuplicates([digest])
    return rows.drop(digest)


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
