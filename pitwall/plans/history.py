"""The history of driver and team records over successive full deliveries.

The rows that are valid now and those that a delivery ended are stored apart, each in a folder named
after the delivery's date. A merge reads only what was valid before it, never the whole history, and
a delivery that is merged again writes the same rows into its own folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import full_name
from pitwall.streaming.jobs import complete_batches

KEY = ("entity", "id")
STATE = ("name", "nationality")
HISTORY_COLUMNS = (*KEY, *STATE, "valid_from", "valid_to")


def registered(drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """The records of one delivery of both tables: entity, id, name, nationality."""
    return (drivers.select(F.lit("driver").alias("entity"), F.col("driverId").alias("id"),
                           full_name(F.col("name")).alias("name"), "nationality")
            .unionByName(constructors.select(F.lit("constructor").alias("entity"),
                                             F.col("constructorId").alias("id"), "name", "nationality")))


def merge_delivery(records: DataFrame, root: str, date: dt.date) -> None:
    """Merge the full delivery of ``date`` into the history at ``root``.

    A record that changed or is gone is valid until this date; a new or changed one is valid from it.
    Deliveries are merged in order of their dates. Only the latest may be merged again.
    """
    spark, version = records.sparkSession, int(date.strftime("%Y%m%d"))
    known = complete_batches(spark, f"{root}/valid")
    if known and known[-1] > version:
        raise ValueError(f"a later delivery than that of {date} is in the history")
    earlier = [v for v in known if v < version]
    before = (spark.read.parquet(f"{root}/valid/{earlier[-1]}") if earlier else
              records.limit(0).withColumn("valid_from", F.lit(None).cast("date"))).alias("old")
    new = records.alias("new")
    same = F.lit(True)
    for column in (*KEY, *STATE):
        same = same & F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))
    (before.join(new, same, "left_anti").withColumn("valid_to", F.lit(date))
     .write.mode("overwrite").parquet(f"{root}/ended/{version}"))
    (new.join(before, same, "left").select("new.*", F.coalesce("old.valid_from", F.lit(date)).alias("valid_from"))
     .write.mode("overwrite").parquet(f"{root}/valid/{version}"))


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All validity intervals: one row for each run of deliveries in which a record stayed the same."""
    versions = complete_batches(spark, f"{root}/valid")
    ended = spark.read.parquet(*(f"{root}/ended/{v}" for v in versions))
    valid = spark.read.parquet(f"{root}/valid/{versions[-1]}").withColumn("valid_to", F.lit(None).cast("date"))
    return ended.unionByName(valid).select(*HISTORY_COLUMNS)


def records_on(history: DataFrame, date: dt.date) -> DataFrame:
    """The names and nationalities that were valid on ``date``."""
    return history.where((F.col("valid_from") <= F.lit(date)) & F.coalesce(
        F.col("valid_to") > F.lit(date), F.lit(True))).select(*KEY, *STATE)
