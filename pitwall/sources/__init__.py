"""Dataset declarations, raw readers and Parquet writers."""

from pitwall.sources.datasets import DATASETS, Dataset, dataset
from pitwall.sources.readers import read_raw, read_source_table, read_processed, source_tables
from pitwall.sources.writers import overwrite_parquet, overwrite_small_partitions

__all__ = ["DATASETS", "Dataset", "dataset", "read_raw", "read_source_table", "read_processed",
           "source_tables", "overwrite_parquet", "overwrite_small_partitions"]
