"""Approximate and sampled views of the largest tables, using Spark's mergeable sketches.

HyperLogLog++ (distinct counts) and the Greenwald-Khanna quantile summary are partial
aggregates: every task builds a fixed-size sketch and only sketches are shuffled, so memory and
shuffle volume do not grow with the group size, even for a circuit holding a large share of laps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.dedupe import unique_laps
from pitwall.plans._jobs import reads


@reads("results", "races")
def approx_distinct_drivers_per_circuit(results: DataFrame, races: DataFrame,
                                        rsd: float = 0.01) -> DataFrame:
    """Estimated distinct drivers per circuit (relative standard deviation ``rsd``) and the
    exact number of distinct races with results there."""
    rows = results.select("raceId", "driverId").join(races.select("raceId", "circuitId"), "raceId")
    return (rows.groupBy("circuitId")
            .agg(F.approx_count_distinct("driverId", rsd).cast("double").alias("drivers_est"),
                 F.count_distinct("raceId").alias("races"))
            .select(F.col("circuitId").alias("circuit_id"), "drivers_est", "races"))


@reads("lap_times", "races")
def approx_lap_time_quantiles(lap_times: DataFrame, races: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit (rank error 1/accuracy)."""
    timed = (unique_laps(lap_times).where(F.col("milliseconds").isNotNull())
             .select("raceId", "milliseconds")
             .join(races.select("raceId", "circuitId"), "raceId"))
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return (timed.groupBy("circuitId")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("laps"))
            .select(F.col("circuitId").alias("circuit_id"),
                    F.col("q")[0].cast("double").alias("p50_ms"),
                    F.col("q")[1].cast("double").alias("p90_ms"), "laps"))


@reads("lap_times")
def approx_heavy_hitter_drivers(lap_times: DataFrame, share: float = 0.01) -> DataFrame:
    """Drivers holding at least ``share`` of all lap rows, with their row counts.

    One pass with map-side partial counting: each task keeps one counter per driver it sees,
    and only (driver, count) pairs are shuffled. The counts are exact, so every driver at or
    above the threshold is reported and none below it.
    """
    counts = lap_times.groupBy("driverId").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return (counts.where(F.col("n") >= F.lit(share) * total)
            .select(F.col("driverId").alias("driver_id"), F.col("n").cast("double").alias("laps_est")))


@reads("lap_times")
def sampled_lap_times(lap_times: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: every lap row is kept independently with probability ``fraction``.

    A row is drawn by a hash of the seed, its file's name and its place in the file, so the same seed
    over the same files yields the same sample however the files are split among tasks.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return lap_times.where(F.pmod(draw, F.lit(1 << 53)) < F.lit(fraction) * (1 << 53))
