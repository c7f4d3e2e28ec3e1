"""Incremental loading of results: yearly batches merged by result id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.upsert import merge_batch, read_table
from pitwall.plans.quality import RESULT_COLUMNS, snake_results
from pitwall.session import new_work_dir
from pitwall.sources import overwrite_parquet, read_source_table

UNKNOWN_RACE_BATCH = "unknown_race"


def results_with_batch(results: DataFrame, races: DataFrame) -> DataFrame:
    """Snake-case results with ``batch_year``: the year of the race, NULL for unknown races."""
    years = races.select(F.col("raceId").alias("race_id"), F.col("year").alias("batch_year"))
    return snake_results(results).join(years, "race_id", "left")


def incremental_results_upsert(spark: SparkSession, source_dir: str, target: str | None = None,
                               years_per_batch: int = 1) -> DataFrame:
    """Load results in year batches (ascending; unknown races last), merging each by result id.

    The incoming rows are stored once, partitioned by year, so each merge reads its own years only.
    Returns the target table after all batches, one row per result id. The list of batch years
    is the only thing brought to the driver (one small value per season).
    """
    target = target or new_work_dir(spark, "results_upsert")
    incoming = new_work_dir(spark, "incoming_results")
    overwrite_parquet(results_with_batch(read_source_table(spark, source_dir, "results"),
                                         read_source_table(spark, source_dir, "races")),
                      incoming, ("batch_year",))
    rows = spark.read.parquet(incoming)
    years = sorted(r[0] for r in rows.select("batch_year").where(F.col("batch_year").isNotNull())
                   .distinct().collect())
    groups = [years[i:i + years_per_batch] for i in range(0, len(years), years_per_batch)]
    for group in groups:
        batch = rows.where(F.col("batch_year").isin(group))
        merge_batch(spark, batch, target, "result_id", "batch_year",
                    f"years {group[0]}-{group[-1]}")
    merge_batch(spark, rows.where(F.col("batch_year").isNull()), target, "result_id",
                "batch_year", UNKNOWN_RACE_BATCH)
    return read_table(spark, target).select(*[name for name, _ in RESULT_COLUMNS])
