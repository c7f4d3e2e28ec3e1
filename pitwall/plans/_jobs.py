"""Turn a transform over delivered tables into a job that reads them from a folder."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources import read_source_table


def reads(*tables: str):
    """Decorate ``fn(df1, df2, ..., **params)`` and attach ``fn.job(spark, source_dir, **params)``.

    The job reads each named table as ``<source_dir>/<name>.parquet`` with its declared schema
    and passes the frames to the transform in the listed order.
    """
    def wrap(fn):
        @functools.wraps(fn)
        def job(spark: SparkSession, source_dir: str, **params) -> DataFrame:
            frames = [read_source_table(spark, source_dir, t) for t in tables]
            return fn(*frames, **params)

        job.__name__ = f"{fn.__name__}_job"
        job.__qualname__ = job.__name__
        fn.job = job
        fn.tables = tables
        return fn
    return wrap
