"""Nested documents of whole races, for race pages and web services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.dedupe import unique_results, unique_stops
from pitwall.session import new_work_dir
from pitwall.sources import read_source_table

TABLES = ("races", "circuits", "results", "drivers", "constructors", "pit_stops")


def race_documents(races: DataFrame, circuits: DataFrame, results: DataFrame, drivers: DataFrame,
                   constructors: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """One row per race with its circuit and its classification, pit stops inside each entry.

    A list holds one race's entries or one driver's stops in it, so no row grows with the data.
    """
    stops = (unique_stops(pit_stops).groupBy("raceId", "driverId")
             .agg(F.array_sort(F.collect_list(F.struct("lap", "stop", "milliseconds"))).alias("stops"))
             .select("raceId", "driverId", F.transform("stops", lambda s: F.struct(
                 s["stop"].alias("stop"), s["lap"].alias("lap"),
                 s["milliseconds"].alias("milliseconds"))).alias("stops")))
    no_stops = F.from_json(F.lit("[]"), stops.schema["stops"].dataType.simpleString())
    name = F.concat("name.forename", F.lit(" "), "name.surname")
    entries = (unique_results(results)
               .join(drivers.select("driverId", name.alias("driver")), "driverId", "left")
               .join(constructors.select("constructorId", F.col("name").alias("team")),
                     "constructorId", "left")
               .join(stops, ["raceId", "driverId"], "left"))
    entry = F.struct(F.col("positionText").alias("position_text"), F.col("driverId").alias("driver_id"),
                     "driver", "team", "grid", "laps", "points",
                     F.coalesce("stops", no_stops).alias("stops"))
    classified = (entries.groupBy("raceId")
                  .agg(F.array_sort(F.collect_list(F.struct("positionOrder", "resultId",
                                                            entry.alias("entry")))).alias("results"))
                  .select("raceId", F.transform("results", lambda r: r["entry"]).alias("results")))
    no_entries = F.from_json(F.lit("[]"), classified.schema["results"].dataType.simpleString())
    return (races.dropDuplicates(["raceId"])
            .join(circuits.select("circuitId", F.col("name").alias("circuit")), "circuitId", "left")
            .join(classified, "raceId", "left")
            .select(F.col("raceId").alias("race_id"), "year", "round", "name", "date", "circuit",
                    F.coalesce("results", no_entries).alias("results")))


def race_documents_job(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the documents as JSON Lines, one race a line, and return them as stored."""
    docs = race_documents(*(read_source_table(spark, source_dir, t) for t in TABLES))
    path = f"{out_root or new_work_dir(spark, 'documents')}/race_documents"
    docs.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(docs.schema).json(path)
