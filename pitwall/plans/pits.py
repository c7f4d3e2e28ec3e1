"""Pit-stop analytics: per-stop summaries, outliers, time lost and stint lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import deal_by_race, unique_stops
from pitwall.operators.ranking import top_k_with_ties
from pitwall.plans._jobs import reads

RACE_DRIVER = ["raceId", "driverId"]


@reads("pit_stops")
def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: number of stops, total and fastest stop time, and the stop laps."""
    return (unique_stops(pit_stops).groupBy(*RACE_DRIVER)
            .agg(F.count(F.lit(1)).alias("stops"), F.sum("milliseconds").alias("total_ms"),
                 F.min("milliseconds").alias("fastest_ms"),
                 F.array_sort(F.collect_set("lap")).alias("laps"))
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    "stops", "total_ms", "fastest_ms", "laps"))


@reads("pit_stops")
def top_fastest_pit_stops(pit_stops: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` quickest timed stops ever, with every stop tied at the cut."""
    timed = unique_stops(pit_stops).where(F.col("milliseconds").isNotNull())
    top = top_k_with_ties(timed, "milliseconds", k, "place")
    return top.select("place", F.col("raceId").alias("race_id"),
                      F.col("driverId").alias("driver_id"), "stop", "milliseconds", "duration")


@reads("pit_stops")
def pit_stop_anomalies(pit_stops: DataFrame, factor: float = 2.0) -> DataFrame:
    """Stops longer than ``factor`` times the median stop of the same race."""
    timed = unique_stops(pit_stops).where(F.col("milliseconds").isNotNull())
    with_median = timed.withColumn("median_ms",
                                   F.median("milliseconds").over(Window.partitionBy("raceId")))
    return (with_median.where(F.col("milliseconds") > F.lit(factor) * F.col("median_ms"))
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    "stop", "lap", "milliseconds", "median_ms"))


@reads("pit_stops", "lap_times")
def pit_stop_lap_loss(pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Time each stop cost: the pit lap against the driver's median lap in that race.

    Stops and laps are dealt by race together and meet in windows, so laps are shuffled once.
    """
    stops = unique_stops(pit_stops).select(*RACE_DRIVER, "lap", "stop", F.col("milliseconds").alias("stop_ms"),
                                           F.lit(True).alias("is_stop"))
    laps = lap_times.select(*RACE_DRIVER, "lap", F.col("milliseconds").alias("lap_ms"), F.lit(False).alias("is_stop"))
    rows = (deal_by_race(laps.unionByName(stops, allowMissingColumns=True), largest=lap_times)
            .dropDuplicates([*RACE_DRIVER, "lap", "stop", "is_stop"])
            .withColumn("median_ms", F.median("lap_ms").over(Window.partitionBy(*RACE_DRIVER)))
            .withColumn("lap_ms", F.max("lap_ms").over(Window.partitionBy(*RACE_DRIVER, "lap"))))
    return (rows.where("is_stop and lap_ms is not null and raceId is not null and driverId is not null and lap is not null")
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    "stop", "lap", "stop_ms", "lap_ms",
                    (F.col("lap_ms") - F.col("median_ms")).alias("loss_ms")))


@reads("lap_times", "pit_stops")
def stint_lengths(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Stints between pit stops per race and driver.

    Stint ends are the distinct pit laps up to the driver's last timed lap plus that last lap;
    each stint starts one lap after the previous end (lap 1 for the first).
    """
    last = lap_times.groupBy(*RACE_DRIVER).agg(F.max("lap").alias("last_timed"))
    pits = (pit_stops.select(*RACE_DRIVER, F.col("lap").alias("end_lap"))
            .join(last, RACE_DRIVER)
            .where(F.col("end_lap") <= F.col("last_timed"))
            .select(*RACE_DRIVER, "end_lap"))
    ends = pits.unionByName(last.select(*RACE_DRIVER, F.col("last_timed").alias("end_lap"))).distinct()
    order = Window.partitionBy(*RACE_DRIVER).orderBy("end_lap")
    stints = ends.select(*RACE_DRIVER, "end_lap",
                         F.row_number().over(order).cast("int").alias("stint"),
                         (F.coalesce(F.lag("end_lap").over(order), F.lit(0)) + 1).alias("first_lap"))
    return stints.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                         "stint", F.col("first_lap").cast("int").alias("first_lap"),
                         F.col("end_lap").cast("int").alias("last_lap"),
                         (F.col("end_lap") - F.col("first_lap") + 1).cast("int").alias("laps"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the delivered tables) stating what each job above returns.

PIT_STOP_SUMMARY_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM pit_stops)
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT stop) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, min(milliseconds) AS fastest_ms,
       list_sort(list_distinct(list(lap))) AS laps
FROM u GROUP BY raceId, driverId
"""

TOP_FASTEST_PIT_STOPS_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM pit_stops WHERE milliseconds IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY milliseconds) AS INTEGER) AS place FROM u)
SELECT place, raceId AS race_id, driverId AS driver_id, stop, milliseconds, duration
FROM r WHERE place <= 10
"""

PIT_STOP_ANOMALIES_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM pit_stops WHERE milliseconds IS NOT NULL),
m AS (SELECT raceId, median(milliseconds) AS median_ms FROM u GROUP BY raceId)
SELECT u.raceId AS race_id, u.driverId AS driver_id, u.stop, u.lap, u.milliseconds, m.median_ms
FROM u JOIN m ON u.raceId = m.raceId WHERE u.milliseconds > 2 * m.median_ms
"""

PIT_STOP_LAP_LOSS_SQL = r"""
WITH l AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times
           WHERE milliseconds IS NOT NULL),
m AS (SELECT raceId, driverId, median(milliseconds) AS median_ms FROM l GROUP BY raceId, driverId),
s AS (SELECT DISTINCT * FROM pit_stops)
SELECT s.raceId AS race_id, s.driverId AS driver_id, s.stop, s.lap, s.milliseconds AS stop_ms,
       l.milliseconds AS lap_ms, l.milliseconds - m.median_ms AS loss_ms
FROM s JOIN l ON s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap = l.lap
JOIN m ON s.raceId = m.raceId AND s.driverId = m.driverId
"""

STINT_LENGTHS_SQL = r"""
WITH fin AS (SELECT raceId, driverId, max(lap) AS last_lap FROM lap_times GROUP BY raceId, driverId),
ends AS (SELECT p.raceId, p.driverId, p.lap AS end_lap
         FROM pit_stops p JOIN fin f ON p.raceId = f.raceId AND p.driverId = f.driverId
         WHERE p.lap <= f.last_lap
         UNION
         SELECT raceId, driverId, last_lap FROM fin),
n AS (SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY end_lap) AS stint,
             coalesce(lag(end_lap) OVER (PARTITION BY raceId, driverId ORDER BY end_lap), 0) + 1
               AS first_lap
      FROM ends)
SELECT raceId AS race_id, driverId AS driver_id, CAST(stint AS INTEGER) AS stint,
       CAST(first_lap AS INTEGER) AS first_lap, CAST(end_lap AS INTEGER) AS last_lap,
       CAST(end_lap - first_lap + 1 AS INTEGER) AS laps
FROM n
"""
