"""Parquet writers with full-overwrite semantics."""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def overwrite_parquet(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace the dataset at ``path`` in full.

    With partition keys, rows are rebalanced on those keys first: a key value usually lands in one
    task and gets one file, and adaptive execution splits a value that is too large for one task.
    Overwrite is static: partitions absent from the new data are removed, whatever the session's
    partition-overwrite setting says.
    """
    partition_by = list(partition_by)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_small_partitions(df: DataFrame, path: str, key: str) -> None:
    """Replace the dataset at ``path`` in full, with one folder and file for each value of ``key``.

    For whole-number keys with very many values of few rows each. On a local disk or a mounted share,
    Hadoop starts programs to set the permissions of each new file and folder, which takes far longer than
    writing a few rows; there, tasks write their files with Arrow. Other stores get Spark's own writer.
    """
    spark = df.sparkSession
    root = _mounted_folder(spark, path)
    if root is None:
        overwrite_parquet(df, path, (key,))
        return
    # Spark removes what was stored before. The dataset is marked as complete once its rows are written.
    (df.limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(key).parquet(path))
    # Finished files are moved from this folder to their places. It goes with this run, so that tasks left over
    # from a stopped one can't add files any more.
    unfinished = f"{root}/_unfinished-{uuid.uuid4().hex}"
    os.makedirs(unfinished)

    def write_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write rows sorted by the key to a file in each value's folder."""
        part = f"{unfinished}/{uuid.uuid4().hex}"
        writer, current = None, None

        def finish() -> None:
            writer.close()
            folder = f"{root}/{key}={'__HIVE_DEFAULT_PARTITION__' if current is None else current}"
            os.makedirs(folder, exist_ok=True)
            os.replace(part, f"{folder}/part-0.parquet")

        for batch in batches:
            rows, start = batch.drop_columns([key]), 0
            runs = pc.run_end_encode(batch[key])
            for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if writer is None or value != current:
                    if writer is not None:
                        finish()
                    # A few rows need neither dictionaries nor statistics.
                    writer, current = pq.ParquetWriter(part, rows.schema, use_dictionary=False,
                                                       write_statistics=False, store_schema=False), value
                writer.write_batch(rows.slice(start, end - start))
                start = end
        if writer is not None:
            finish()
        yield from ()

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    # All rows of a value meet in one task, so a task that runs again replaces its files by the same rows.
    try:
        (df.repartition(tasks, key).sortWithinPartitions(key).mapInArrow(write_folders, f"{key} bigint")
         .write.format("noop").mode("overwrite").save())
    finally:
        shutil.rmtree(unfinished, ignore_errors=True)
    open(f"{root}/_SUCCESS", "w").close()


def _mounted_folder(spark: SparkSession, path: str) -> str | None:
    """The folder that ``path`` names in the machines' own file system, None if it is in another store."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = store.makeQualified(place).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def replace_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace the partitions that ``df`` has rows for; the others stay untouched."""
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
