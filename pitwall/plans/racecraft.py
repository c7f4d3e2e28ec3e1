"""How races are fought: long duels, undercuts and the pace lost over a stint."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import deal_by_race, unique_laps, unique_laps_by_race
from pitwall.plans._jobs import reads

RACE_DRIVER = ["raceId", "driverId"]


@reads("lap_times")
def close_battles(lap_times: DataFrame, gap_ms: int = 1000, min_laps: int = 5) -> DataFrame:
    """Runs of at least ``min_laps`` laps on which two drivers stay within ``gap_ms``.

    The gap is that of the total race times, which a driver has on a lap if all laps up to it are
    timed. A window over these times finds those up to ``gap_ms`` ahead of each driver. All windows
    stay within a race, so laps are shuffled once.
    """
    so_far = Window.partitionBy(*RACE_DRIVER).orderBy("lap")
    totals = (unique_laps_by_race(lap_times).where("lap >= 1")
              .select(*RACE_DRIVER, "lap", F.sum("milliseconds").over(so_far).alias("total"),
                      F.count("milliseconds").over(so_far).alias("timed"))
              .where("timed = lap"))
    just_ahead = Window.partitionBy("raceId", "lap").orderBy("total").rangeBetween(-gap_ms, 0)
    gap = F.col("total") - F.col("ahead.total")
    close = (totals.where("raceId is not null")
             .withColumn("ahead", F.collect_list(F.struct("driverId", "total")).over(just_ahead))
             .select("raceId", "lap", F.col("driverId").alias("chaser"), "total", F.explode("ahead").alias("ahead"))
             .withColumn("leader", F.col("ahead.driverId"))
             .where((gap > 0) | ((gap == 0) & (F.col("leader") < F.col("chaser"))))
             .select(F.col("raceId").alias("race_id"), F.least("leader", "chaser").alias("driver_a"),
                     F.greatest("leader", "chaser").alias("driver_b"), "lap", gap.alias("gap"),
                     F.when(gap > 0, F.col("leader")).alias("in_front")))
    pair = ["race_id", "driver_a", "driver_b"]
    runs = close.withColumn("run", F.col("lap") - F.row_number().over(
        Window.partitionBy(*pair).orderBy("lap")))
    earlier = (Window.partitionBy(*pair, "run").orderBy("lap")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = F.last("in_front", ignorenulls=True).over(earlier)
    return (runs.withColumn("swapped", F.coalesce(F.col("in_front") != before, F.lit(False)))
            .groupBy(*pair, "run")
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
                 F.count(F.lit(1)).cast("int").alias("laps"), F.min("gap").alias("closest_ms"),
                 F.count_if("swapped").cast("int").alias("lead_changes"))
            .where(F.col("laps") >= min_laps).drop("run"))


@reads("pit_stops", "lap_times")
def undercut_outcomes(pit_stops: DataFrame, lap_times: DataFrame, window: int = 5) -> DataFrame:
    """Stops made before the rival one place ahead, who answers within ``window`` laps.

    ``success`` tells whether the attacker is ahead on the lap after the answer; it is null if either
    has no position there.
    """
    places = unique_laps(lap_times).where("position is not null").select(*RACE_DRIVER, "lap", "position")
    stops = pit_stops.select(*RACE_DRIVER, "lap").distinct()

    def place_of(driver: str, lap, name: str) -> DataFrame:
        return places.select("raceId", F.col("driverId").alias(driver), lap, F.col("position").alias(name))

    before = (F.col("lap") + 1).alias("attack_lap")
    attackers = (stops.select("raceId", F.col("driverId").alias("attacker_id"),
                              F.col("lap").alias("attack_lap"))
                 .join(place_of("attacker_id", before, "place"), ["raceId", "attacker_id", "attack_lap"])
                 .withColumn("place", F.col("place") - 1))
    attempts = attackers.join(place_of("defender_id", before, "place"), ["raceId", "attack_lap", "place"])
    # The defender's stops from the attack on; the first of them is the answer.
    answers = stops.select("raceId", F.col("driverId").alias("defender_id"), "lap")
    answered = (attempts.join(answers, ["raceId", "defender_id"])
                .where(F.col("lap").between(F.col("attack_lap"), F.col("attack_lap") + window))
                .groupBy("raceId", "attacker_id", "attack_lap", "defender_id")
                .agg(F.min("lap").alias("answer_lap")).where("answer_lap > attack_lap"))
    after = (F.col("lap") - 1).alias("answer_lap")
    return (answered
            .join(place_of("attacker_id", after, "attacker_place"),
                  ["raceId", "attacker_id", "answer_lap"], "left")
            .join(place_of("defender_id", after, "defender_place"),
                  ["raceId", "defender_id", "answer_lap"], "left")
            .select(F.col("raceId").alias("race_id"), "attacker_id", "attack_lap", "defender_id",
                    "answer_lap", (F.col("attacker_place") < F.col("defender_place")).alias("success")))


@reads("lap_times", "pit_stops")
def stint_pace_trend(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Mean lap time of each stint and its drift in milliseconds a lap.

    A pit lap ends its stint. The first and last lap of a stint and laps over 1.5 times the driver's
    median of the race are left out, as are races without any recorded stop.
    """
    pits = pit_stops.select(*RACE_DRIVER, "lap", F.lit(1).alias("pit"))
    rows = (lap_times.select(*RACE_DRIVER, "lap", "milliseconds", F.lit(0).alias("pit"))
            .unionByName(pits, allowMissingColumns=True))
    rows = (deal_by_race(rows, largest=lap_times).dropDuplicates([*RACE_DRIVER, "lap", "pit"])
            .join(pit_stops.select("raceId").distinct(), "raceId", "left_semi"))
    earlier = (Window.partitionBy(*RACE_DRIVER).orderBy("lap")
               .rangeBetween(Window.unboundedPreceding, -1))
    stints = (rows.withColumn("stint", (F.coalesce(F.sum("pit").over(earlier), F.lit(0)) + 1).cast("int"))
              .where("pit = 0"))
    stint = Window.partitionBy(*RACE_DRIVER, "stint")
    return (stints.withColumn("typical", F.median("milliseconds").over(Window.partitionBy(*RACE_DRIVER)))
            .withColumn("first", F.min("lap").over(stint)).withColumn("last", F.max("lap").over(stint))
            .where("lap > first and lap < last and milliseconds <= 1.5 * typical")
            .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stint")
            .agg(F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms"),
                 F.regr_slope("milliseconds", "lap").alias("trend_ms"))
            .where("laps >= 3"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the delivered tables) stating what each job above returns.

CLOSE_BATTLES_SQL = r"""
WITH u AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times WHERE lap >= 1),
c AS (SELECT a.raceId, a.driverId, a.lap, CAST(sum(b.milliseconds) AS BIGINT) AS total
      FROM u a JOIN u b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap <= a.lap
      GROUP BY a.raceId, a.driverId, a.lap HAVING count(b.milliseconds) = a.lap),
p AS (SELECT a.raceId AS race_id, a.driverId AS driver_a, b.driverId AS driver_b, a.lap,
             a.total - b.total AS gap
      FROM c a JOIN c b ON a.raceId = b.raceId AND a.lap = b.lap AND a.driverId < b.driverId
      WHERE abs(a.total - b.total) <= 1000),
r AS (SELECT *, lap - row_number() OVER (PARTITION BY race_id, driver_a, driver_b ORDER BY lap) AS run
      FROM p),
s AS (SELECT race_id, driver_a, driver_b, run, lap, sign(gap) AS side,
             lag(sign(gap)) OVER (PARTITION BY race_id, driver_a, driver_b, run ORDER BY lap) AS before
      FROM r WHERE gap <> 0),
w AS (SELECT race_id, driver_a, driver_b, run, count(*) AS swaps FROM s WHERE side <> before
      GROUP BY ALL)
SELECT race_id, driver_a, driver_b, min(lap) AS first_lap, max(lap) AS last_lap,
       CAST(count(*) AS INTEGER) AS laps, min(abs(gap)) AS closest_ms,
       CAST(coalesce(any_value(swaps), 0) AS INTEGER) AS lead_changes
FROM r LEFT JOIN w USING (race_id, driver_a, driver_b, run)
GROUP BY race_id, driver_a, driver_b, run HAVING count(*) >= 5
"""

UNDERCUT_OUTCOMES_SQL = r"""
WITH u AS (SELECT DISTINCT raceId, driverId, lap, "position" AS place FROM lap_times),
s AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
t AS (SELECT s.raceId, s.driverId AS a, s.lap AS p, d.driverId AS b,
             (SELECT min(q.lap) FROM s q
              WHERE q.raceId = s.raceId AND q.driverId = d.driverId AND q.lap >= s.lap) AS q
      FROM s JOIN u o ON o.raceId = s.raceId AND o.driverId = s.driverId AND o.lap = s.lap - 1
      JOIN u d ON d.raceId = s.raceId AND d.lap = s.lap - 1 AND d.place = o.place - 1)
SELECT t.raceId AS race_id, a AS attacker_id, p AS attack_lap, b AS defender_id, q AS answer_lap,
       x.place < y.place AS success
FROM t LEFT JOIN u x ON x.raceId = t.raceId AND x.driverId = a AND x.lap = q + 1
LEFT JOIN u y ON y.raceId = t.raceId AND y.driverId = b AND y.lap = q + 1
WHERE q > p AND q <= p + 5
"""

STINT_PACE_TREND_SQL = r"""
WITH s AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
u AS (SELECT DISTINCT raceId, driverId, lap, milliseconds AS ms FROM lap_times
      WHERE raceId IN (SELECT raceId FROM pit_stops)),
m AS (SELECT raceId, driverId, median(ms) AS typical FROM u GROUP BY raceId, driverId),
n AS (SELECT u.raceId, u.driverId, u.lap, u.ms, 1 + count(s.lap) AS stint
      FROM u LEFT JOIN s ON s.raceId = u.raceId AND s.driverId = u.driverId AND s.lap < u.lap
      GROUP BY ALL),
e AS (SELECT raceId, driverId, stint, min(lap) AS low, max(lap) AS high FROM n GROUP BY ALL)
SELECT raceId AS race_id, driverId AS driver_id, CAST(stint AS INTEGER) AS stint, count(*) AS laps,
       avg(ms) AS mean_ms, regr_slope(ms, lap) AS trend_ms
FROM n JOIN e USING (raceId, driverId, stint) JOIN m USING (raceId, driverId)
WHERE lap > low AND lap < high AND ms <= 1.5 * typical
GROUP BY raceId, driverId, stint HAVING count(*) >= 3
"""
