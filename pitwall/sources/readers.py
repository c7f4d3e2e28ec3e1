"""Readers for raw deliveries, the source tables and the processed zone.

Raw files are always read with their declared schema, never inferred. CSV with a header is read
with ``enforceSchema=false`` so a header that disagrees with the declaration fails the read instead
of silently shifting values. Parquet deliveries bind by name; their stored column names are checked
against the declaration before reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.session import limit_listing_tasks
from pitwall.sources.datasets import DATASETS, Dataset, dataset


class SchemaMismatch(ValueError):
    """A delivered file's columns disagree with the dataset's declared schema."""


def _check_parquet_columns(spark: SparkSession, ds: Dataset, path: str) -> None:
    # Only the footer schema is read here; no data is scanned.
    stored = [f.name for f in spark.read.parquet(path).schema.fields]
    if sorted(stored) != sorted(ds.raw_columns):
        raise SchemaMismatch(
            f"{ds.name}: stored columns {stored} differ from declared {ds.raw_columns}")


def read_raw(spark: SparkSession, ds: Dataset | str, path: str, fmt: str | None = None) -> DataFrame:
    """Read one raw delivery (file or folder) with the dataset's declared schema.

    ``fmt`` defaults to the declared raw format; 'parquet' reads a Parquet delivery of the same
    columns. Bad values become NULL (Spark's permissive mode); nothing is filtered.
    """
    ds = dataset(ds) if isinstance(ds, str) else ds
    fmt = fmt or ds.raw_format
    reader = spark.read.schema(ds.struct)
    if fmt == "csv":
        # Text is kept byte for byte: no trimming of leading or trailing blanks.
        reader = (reader.option("header", ds.header).option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
        if ds.header:
            reader = reader.option("enforceSchema", False)
        return reader.csv(path)
    if fmt == "json":
        return reader.option("multiLine", ds.multiline).json(path)
    if fmt == "parquet":
        _check_parquet_columns(spark, ds, path)
        return reader.parquet(path)
    raise ValueError(f"unsupported raw format {fmt!r}")


def read_source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet delivery ``<source_dir>/<name>.parquet`` with its declared schema."""
    return read_raw(spark, name, f"{source_dir.rstrip('/')}/{name}.parquet", fmt="parquet")


def source_tables(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    """Read several Parquet deliveries at once, keyed by dataset name."""
    return {n: read_source_table(spark, source_dir, n) for n in (names or DATASETS)}


def read_processed(spark: SparkSession, processed_root: str, name: str) -> DataFrame:
    """Read a processed dataset with its declared schema.

    Partition columns are taken from directory names with their declared types (a race id
    stays BIGINT even when every value would fit an INT), and no footer is read for inference.
    Spark's own discovery of partitions takes a time that grows with the square of their number, so
    it is left out. Filters on a partition column thus read every file; the registered table skips
    folders.
    """
    ds = dataset(name)
    path = f"{processed_root.rstrip('/')}/{name}"
    if not ds.partition_by:
        return spark.read.schema(ds.processed_schema).parquet(path)
    limit_listing_tasks(spark)
    in_files = StructType([f for f in ds.processed_schema if f.name not in ds.partition_by])
    rows = spark.read.schema(in_files).option("recursiveFileLookup", True).parquet(path)
    # The folder of rows without a value has a name that is no number and becomes NULL.
    keys = {key: F.regexp_extract("_metadata.file_path", f".*/{key}=([^/]*)/", 1)
            .try_cast(ds.processed_schema[key].dataType) for key in ds.partition_by}
    return rows.select(*[keys.get(c, F.col(c)).alias(c) for c in ds.processed_columns])
