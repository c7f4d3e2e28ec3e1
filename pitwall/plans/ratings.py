"""Ratings that separate drivers from their cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import unique_results
from pitwall.operators.regression import ridge_effects
from pitwall.plans._jobs import reads


def finishing_scores(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each result's share of the race's other results that finished behind it, ties counting half."""
    race = Window.partitionBy("raceId")
    behind = race.orderBy("positionOrder").rangeBetween(1, Window.unboundedFollowing)
    level = Window.partitionBy("raceId", "positionOrder")
    one = F.count(F.lit(1))
    return (unique_results(results).join(races.select("raceId", "year"), "raceId")
            .select("driverId", "constructorId", "year", (one.over(race) - 1).alias("others"),
                    (one.over(behind) + (one.over(level) - 1) / 2).alias("beaten"))
            .where("others > 0")
            .select("driverId", "constructorId", "year", (F.col("beaten") / F.col("others")).alias("score")))


@reads("results", "races")
def driver_car_ratings(results: DataFrame, races: DataFrame, penalty: float = 10.0) -> DataFrame:
    """What drivers and cars (a team in one season) each contribute to finishing positions.

    A result's score is 0.5 plus the driver's and the car's value, fitted by least squares with
    ``penalty`` on squared values, so that few results give a rating near 0.5. Returns kind
    ('driver' or 'car'), driver_id, constructor_id, year, results and rating.
    """
    driver = F.struct(F.lit("driver").alias("kind"), F.col("driverId").alias("id"), F.lit(0).alias("year"))
    car = F.struct(F.lit("car").alias("kind"), F.col("constructorId").alias("id"), F.col("year").alias("year"))
    cells = finishing_scores(results, races).groupBy(driver.alias("one"), car.alias("two")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("score") - 0.5).alias("total"))
    is_car = F.col("id.kind") == "car"
    return ridge_effects(cells, penalty).select(
        F.col("id.kind").alias("kind"), F.when(~is_car, F.col("id.id")).alias("driver_id"),
        F.when(is_car, F.col("id.id")).alias("constructor_id"), F.when(is_car, F.col("id.year")).alias("year"),
        F.col("n").alias("results"), (F.col("effect") + 0.5).alias("rating"))
