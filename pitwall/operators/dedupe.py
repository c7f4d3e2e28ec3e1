"""Removal of repeated deliveries.

Repeated rows in the sources are exact copies, so keeping any one row per natural key removes
them. Each is one hash aggregation with map-side partial deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

RESULT_KEY = ("resultId",)
LAP_KEY = ("raceId", "driverId", "lap")
STOP_KEY = ("raceId", "driverId", "stop")
ROWS_PER_TASK = 1_000_000


def unique_results(results: DataFrame) -> DataFrame:
    """One row per resultId."""
    return results.dropDuplicates(list(RESULT_KEY))


def unique_laps(lap_times: DataFrame) -> DataFrame:
    """One row per (raceId, driverId, lap)."""
    return lap_times.dropDuplicates(list(LAP_KEY))


def unique_stops(pit_stops: DataFrame) -> DataFrame:
    """One row per (raceId, driverId, stop)."""
    return pit_stops.dropDuplicates(list(STOP_KEY))


def deal_by_race(rows: DataFrame, largest: DataFrame | None = None) -> DataFrame:
    """Hash-partition rows by raceId, into more partitions the more rows there are.

    Sorts and windows then take about as much memory in each task for a large table as for a small one.
    Only the rows of ``largest`` are counted, if given: the stored table that most rows come from.
    """
    parts = -(-(rows if largest is None else largest).count() // ROWS_PER_TASK)
    if parts > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(parts, "raceId")
    return rows.repartition("raceId")


def unique_laps_by_race(lap_times: DataFrame) -> DataFrame:
    """Unique laps, hash-partitioned by raceId.

    Deduplication, per-driver windows and per-race windows all accept this partitioning, so a
    chain of them shuffles the lap rows once. A race's laps are bounded by the field size and
    race length, so no race key can grow hot.
    """
    return deal_by_race(lap_times).dropDuplicates(list(LAP_KEY))
