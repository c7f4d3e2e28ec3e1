"""Qualifying analytics: gaps to pole, session progression, grid against result, hat tricks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import lap_text_ms
from pitwall.operators.dedupe import unique_results
from pitwall.plans._jobs import reads


def _set(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


@reads("qualifying")
def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Each qualifier's best session time and its gap to the race's pole time."""
    best = F.least(lap_text_ms(F.col("q1")), lap_text_ms(F.col("q2")), lap_text_ms(F.col("q3")))
    timed = qualifying.select("qualifyId", "raceId", "driverId", best.alias("best_ms"))
    pole = F.min("best_ms").over(Window.partitionBy("raceId"))
    gaps = timed.withColumn("gap_ms", F.col("best_ms") - pole)
    return gaps.select(F.col("qualifyId").alias("qualify_id"), F.col("raceId").alias("race_id"),
                       F.col("driverId").alias("driver_id"),
                       F.col("best_ms").cast("int").alias("best_ms"),
                       F.col("gap_ms").cast("int").alias("gap_ms"),
                       (F.lit(100.0) * F.col("gap_ms") / (F.col("best_ms") - F.col("gap_ms")))
                       .alias("gap_pct"))


@reads("qualifying")
def qualifying_progression(qualifying: DataFrame) -> DataFrame:
    """Per race: entrants, and how many set a time and reached the later sessions."""
    return (qualifying.groupBy("raceId")
            .agg(F.count(F.lit(1)).alias("entrants"), F.count_if(_set("q1")).alias("set_time"),
                 F.count_if(_set("q2")).alias("reached_q2"),
                 F.count_if(_set("q3")).alias("reached_q3"),
                 F.min(F.when(F.col("position") == 1, F.col("driverId"))).alias("pole_driver"))
            .select(F.col("raceId").alias("race_id"), "entrants", "set_time", "reached_q2",
                    "reached_q3", "pole_driver"))


@reads("qualifying", "results", "races")
def qualifying_vs_result(qualifying: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season: matched qualifying/result pairs, pole-to-win count and position correlation."""
    classified = (unique_results(results).where(F.col("position").isNotNull())
                  .select("raceId", "driverId", F.col("position").alias("finish")))
    quali = qualifying.select("raceId", "driverId", F.col("position").alias("grid_pos"))
    pairs = (quali.join(classified, ["raceId", "driverId"])
             .join(races.select("raceId", "year"), "raceId"))
    start, finish = F.col("grid_pos").cast("double"), F.col("finish").cast("double")
    corr = F.try_divide(F.covar_pop(start, finish),  # null without variance
                        F.stddev_pop(F.when(finish.isNotNull(), start))
                        * F.stddev_pop(F.when(start.isNotNull(), finish)))
    return (pairs.groupBy("year")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count_if((F.col("grid_pos") == 1) & (F.col("finish") == 1)).alias("pole_wins"),
                 corr.alias("corr"))
            .select("year", "pairs", "pole_wins",
                    F.when(F.col("pairs") >= 2, F.col("corr")).alias("corr")))


@reads("qualifying", "races")
def qualifying_teammate_gap(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and team: the median gap between teammates' best session times.

    Each pair of a team's drivers in one race gives a gap; a team enters a few cars only.
    """
    sessions = [lap_text_ms(F.col(q)) for q in ("q1", "q2", "q3")]
    best = (qualifying.groupBy("raceId", "constructorId", "driverId")
            .agg(F.min(F.least(*sessions)).alias("ms")).where("ms is not null"))
    other = best.select("raceId", "constructorId", F.col("driverId").alias("mate"),
                        F.col("ms").alias("mate_ms"))
    gaps = best.join(other, ["raceId", "constructorId"]).where("driverId < mate")
    return (gaps.join(races.select("raceId", "year"), "raceId")
            .groupBy("year", F.col("constructorId").alias("constructor_id"))
            .agg(F.count_distinct("raceId").alias("races"), F.count(F.lit(1)).alias("gaps"),
                 F.median(F.abs(F.col("ms") - F.col("mate_ms"))).alias("median_gap_ms")))


@reads("results", "qualifying", "races")
def hat_tricks(results: DataFrame, qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Races where one driver took pole, won and set the fastest lap."""
    key = ["raceId", "driverId"]
    pole = qualifying.where(F.col("position") == 1).select(*key)
    won = results.where(F.col("position") == 1).select(*key)
    fastest = results.where(F.col("rank") == 1).select(*key)
    trick = pole.join(won, key, "left_semi").join(fastest, key, "left_semi").distinct()
    return (trick.join(races.select("raceId", "year", "date"), "raceId", "left")
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    "year", "date"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the delivered tables) stating what each job above returns.

QUALIFYING_GAP_TO_POLE_SQL = r"""
WITH s AS (SELECT qualifyId, raceId, driverId, unnest([q1, q2, q3]) AS t FROM qualifying),
p AS (SELECT qualifyId, raceId, driverId,
             CASE WHEN regexp_full_match(t, '([0-9]+):([0-5][0-9])\.([0-9]{3})')
             THEN CAST(regexp_extract(t, '^([0-9]+):', 1) AS BIGINT) * 60000
                + CAST(regexp_extract(t, ':([0-9]{2})\.', 1) AS BIGINT) * 1000
                + CAST(regexp_extract(t, '\.([0-9]{3})$', 1) AS BIGINT) END AS ms
      FROM s),
b AS (SELECT qualifyId, any_value(raceId) AS raceId, any_value(driverId) AS driverId,
             min(ms) AS best_ms FROM p GROUP BY qualifyId),
g AS (SELECT *, min(best_ms) OVER (PARTITION BY raceId) AS pole_ms FROM b)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
       CAST(best_ms AS INTEGER) AS best_ms, CAST(best_ms - pole_ms AS INTEGER) AS gap_ms,
       100.0 * (best_ms - pole_ms) / pole_ms AS gap_pct
FROM g
"""

QUALIFYING_PROGRESSION_SQL = r"""
SELECT raceId AS race_id, count(*) AS entrants,
       count(*) FILTER (WHERE q1 IS NOT NULL AND q1 <> '') AS set_time,
       count(*) FILTER (WHERE q2 IS NOT NULL AND q2 <> '') AS reached_q2,
       count(*) FILTER (WHERE q3 IS NOT NULL AND q3 <> '') AS reached_q3,
       min(CASE WHEN "position" = 1 THEN driverId END) AS pole_driver
FROM qualifying GROUP BY raceId
"""

QUALIFYING_VS_RESULT_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM results WHERE "position" IS NOT NULL),
m AS (SELECT ra."year", q."position" AS qp, r."position" AS rp
      FROM qualifying q JOIN r ON q.raceId = r.raceId AND q.driverId = r.driverId
      JOIN races ra ON ra.raceId = q.raceId)
SELECT "year", count(*) AS pairs, count(*) FILTER (WHERE qp = 1 AND rp = 1) AS pole_wins,
       CASE WHEN count(*) >= 2 AND var_pop(qp) > 0 AND var_pop(rp) > 0 THEN corr(qp, rp) END AS corr
FROM m GROUP BY "year"
"""

HAT_TRICKS_SQL = r"""
WITH t AS (SELECT DISTINCT q.raceId, q.driverId FROM qualifying q
           WHERE q."position" = 1
             AND EXISTS (SELECT 1 FROM results r WHERE r.raceId = q.raceId
                         AND r.driverId = q.driverId AND r."position" = 1)
             AND EXISTS (SELECT 1 FROM results r WHERE r.raceId = q.raceId
                         AND r.driverId = q.driverId AND r."rank" = 1))
SELECT t.raceId AS race_id, t.driverId AS driver_id, ra."year" AS "year", ra."date" AS "date"
FROM t LEFT JOIN races ra ON ra.raceId = t.raceId
"""

QUALIFYING_TEAMMATE_GAP_SQL = r"""
WITH t AS (SELECT raceId, constructorId, driverId, unnest([q1, q2, q3]) AS txt FROM qualifying),
b AS (SELECT raceId, constructorId, driverId,
             min(CAST(split_part(txt, ':', 1) AS BIGINT) * 60000
                 + CAST(replace(split_part(txt, ':', 2), '.', '') AS BIGINT)) AS ms
      FROM t WHERE regexp_full_match(txt, '[0-9]+:[0-5][0-9]\.[0-9]{3}') GROUP BY ALL)
SELECT r.year, a.constructorId AS constructor_id, count(DISTINCT a.raceId) AS races,
       count(*) AS gaps, median(abs(a.ms - b.ms)) AS median_gap_ms
FROM b a JOIN b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
JOIN races r ON r.raceId = a.raceId
GROUP BY r.year, a.constructorId
"""
