"""How long cars keep running, and what ends their races."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import unique_results
from pitwall.plans._jobs import reads
from pitwall.sources import read_source_table


@reads("results", "races")
def retirement_curves(results: DataFrame, races: DataFrame) -> DataFrame:
    """The share of a team's cars still running after each lap on which one retired, per decade.

    Kaplan-Meier estimate: an entry that finishes, or leaves otherwise, counts as at risk until its last
    lap. Entries are first counted by lap, so the windows see at most a race's length of rows.
    """
    decade = (F.col("year") - F.col("year") % 10).alias("decade")
    by_lap = (unique_results(results).join(races.select("raceId", decade), "raceId")
              .groupBy(F.col("constructorId").alias("constructor_id"), "decade", "laps")
              .agg(F.count(F.lit(1)).alias("entries"), F.count_if(F.col("positionText") == "R").alias("retired")))
    team = Window.partitionBy("constructor_id", "decade")
    at_risk = F.sum("entries").over(team.orderBy(F.desc("laps")).rowsBetween(Window.unboundedPreceding, 0))
    share = 1 - F.col("retired") / F.col("at_risk")
    so_far = team.orderBy("laps").rowsBetween(Window.unboundedPreceding, 0)
    # A product by logarithms; once all have retired, it is 0 for good.
    running = F.when(F.min("share").over(so_far) > 0, F.exp(F.sum(F.log("share")).over(so_far))).otherwise(0.0)
    return (by_lap.withColumn("at_risk", at_risk).where("retired > 0").withColumn("share", share)
            .select("constructor_id", "decade", "laps", "at_risk", "retired", running.alias("running")))


# Reference SQL (DuckDB, over the delivered tables).
RETIREMENT_CURVES_SQL = r"""
WITH e AS (SELECT DISTINCT resultId, constructorId AS c, CAST("year" - "year" % 10 AS INTEGER) AS d, laps, positionText
           FROM results JOIN races USING (raceId)),
n AS (SELECT a.c, a.d, a.laps, (SELECT count(*) FROM e b WHERE b.c = a.c AND b.d = a.d AND b.laps >= a.laps) AS at_risk,
             count(*) AS retired
      FROM e a WHERE positionText = 'R' GROUP BY a.c, a.d, a.laps)
SELECT c AS constructor_id, d AS decade, laps, at_risk, retired,
       product(1 - retired / at_risk) OVER (PARTITION BY c, d ORDER BY laps) AS running FROM n
"""


def retirement_causes(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """Retirements of each season by cause, with the cause's share of them.

    Codes whose texts differ only in case or surrounding blanks are one cause. Retirements with an
    unknown code have a null cause. They are counted by code first, so the texts join a few rows only.
    """
    codes = (unique_results(results).where("positionText = 'R'").join(races.select("raceId", "year"), "raceId")
             .groupBy("year", "statusId").agg(F.count(F.lit(1)).alias("retirements")))
    texts = status.select(F.col("statusId").cast("string"), F.lower(F.trim("status")).alias("cause"))
    return (codes.join(texts, "statusId", "left").groupBy("year", "cause")
            .agg(F.sum("retirements").alias("retirements"))
            .withColumn("share", F.col("retirements") / F.sum("retirements").over(Window.partitionBy("year"))))


def retirement_causes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return retirement_causes(read_source_table(spark, source_dir, "results"),
                             read_source_table(spark, source_dir, "races"),
                             spark.read.parquet(f"{source_dir}/status.parquet"))


# Reference SQL (DuckDB, over the delivered tables and the status texts).
RETIREMENT_CAUSES_SQL = r"""
WITH r AS (SELECT DISTINCT resultId, "year", statusId FROM results JOIN races USING (raceId) WHERE positionText = 'R')
SELECT "year", lower(trim(status.status)) AS cause, count(*) AS retirements,
       count(*) / sum(count(*)) OVER (PARTITION BY "year") AS share
FROM r LEFT JOIN status ON CAST(status.statusId AS VARCHAR) = r.statusId GROUP BY 1, 2
"""
