"""Lap-time figures for any span of seasons, from one small stored summary per season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import unique_laps
from pitwall.session import new_work_dir
from pitwall.sources import read_source_table

DRIVER_SKETCH_BITS = 14  # under 1 % standard error
TIME_SKETCH_SIZE = 2000  # ranks to about a quarter of a percent


def store_season_summaries(lap_times: DataFrame, races: DataFrame, path: str) -> None:
    """Store a summary of each season that has laps here, in place of that season's former one.

    The laps must hold these seasons whole. Summaries of other seasons stay untouched. A summary holds
    the number of laps and two sketches of fixed size: of the drivers, and of the lap times.
    """
    laps = unique_laps(lap_times).where("milliseconds IS NOT NULL").join(races.select("raceId", "year"), "raceId")
    (laps.groupBy("year")
     .agg(F.count(F.lit(1)).alias("laps"),
          F.hll_sketch_agg("driverId", DRIVER_SKETCH_BITS).alias("drivers"),
          F.kll_sketch_agg_bigint(F.col("milliseconds").cast("bigint"), TIME_SKETCH_SIZE).alias("times"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path))


def season_spans(summaries: DataFrame) -> DataFrame:
    """Laps, drivers and lap-time quantiles of every span of seasons, merged from stored summaries.

    For each first season, later ones are merged one after the other, each span from the one before it.
    """
    years = summaries.agg(F.collect_set("year")).scalar()
    span = Window.partitionBy("first_year").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    merged = summaries.withColumn("first_year", F.explode(years)).where("first_year <= year").select(
        "first_year", F.col("year").alias("last_year"), F.sum("laps").over(span).alias("laps"),
        F.hll_union_agg("drivers").over(span).alias("drivers"),
        F.kll_merge_agg_bigint("times").over(span).alias("times"))
    return merged.select(
        "first_year", "last_year", "laps", F.hll_sketch_estimate("drivers").alias("drivers"),
        *[F.kll_sketch_get_quantile_bigint("times", F.lit(share)).cast("double").alias(name)
          for name, share in (("p50_ms", 0.5), ("p90_ms", 0.9))])


def season_span_summaries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise all delivered seasons, then answer every span from what was stored."""
    path = new_work_dir(spark, "season_summaries")
    store_season_summaries(read_source_table(spark, source_dir, "lap_times"),
                           read_source_table(spark, source_dir, "races"), path)
    return season_spans(spark.read.schema("laps bigint, drivers binary, times binary, year int").parquet(path))
