"""What users did before each of their events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.session import checkpoint_root

KEYS = ("event_id", "user_id", "ts", "event_type")


def _last_of_other_type(rows: DataFrame, window, last: str, other: str) -> Column:
    """The latest event up to each row whose type differs from that of the row's ``last``.

    ``other`` is such an event if the row itself has one, else null.
    """
    before = F.lag(last).over(window)
    changed = F.when(before["event_type"] != F.col(last)["event_type"], before)
    return F.coalesce(F.col(other), changed)


def previous_other_event(events: DataFrame, ranges: int | None = None) -> DataFrame:
    """Each event with the latest earlier one of the same user that has another type.

    Of several at the same time, the one with the largest id counts, then the last type. Events without
    user, time or type are left out, and repeated ones count once.

    Rows are merged in time order within ``ranges`` of (user, time), so the busiest user is spread over
    many tasks. Each range hands its last event, and the last one of another type, on to the next.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    ranged = (events.dropna(subset=["user_id", "ts", "event_type"]).select(*KEYS).distinct()
              .repartitionByRange(ranges or int(spark.conf.get("spark.sql.shuffle.partitions")), "user_id", "ts")
              .withColumn("part", F.spark_partition_id()).checkpoint(eager=True))

    # At each moment: the event that counts as last, and the last one of another type.
    event = F.struct("ts", "event_id", "event_type")
    by_type = ranged.groupBy("user_id", "part", "ts", "event_type").agg(F.max(event).alias("event"))
    moments = (by_type.groupBy("user_id", "part", "ts")
               .agg(F.sort_array(F.collect_list("event"), asc=False).alias("events"))  # one for each type
               .select("user_id", "part", "ts", F.col("events")[0].alias("last"), F.get("events", 1).alias("other")))
    in_part = Window.partitionBy("user_id", "part").orderBy("ts")
    so_far = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moments = (moments.withColumn("other", _last_of_other_type(moments, in_part, "last", "other"))
               .withColumn("other", F.last("other", ignorenulls=True).over(so_far)))

    # The same for whole ranges: what stands at the end of each, handed on to the next.
    ends = moments.groupBy("user_id", "part").agg(F.max_by(F.struct("last", "other"), "ts").alias("end")).select(
        "user_id", "part", "end.last", "end.other")
    by_part = Window.partitionBy("user_id").orderBy("part")
    ends = (ends.withColumn("other", _last_of_other_type(ends, by_part, "last", "other"))
            .withColumn("other", F.last("other", ignorenulls=True).over(
                by_part.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    handed_on = ends.select("user_id", "part", F.lag("last").over(by_part).alias("handed_last"),
                            F.lag("other").over(by_part).alias("handed_other"))

    last = F.lag("last").over(in_part)
    other = F.lag("other").over(in_part)
    before = (moments.select("user_id", "part", "ts", last.alias("last"), other.alias("other"))
              .join(handed_on, ["user_id", "part"])
              .select("user_id", "part", "ts", F.coalesce("last", "handed_last").alias("last"),
                      F.when(F.col("last").isNull(), F.col("handed_other")).otherwise(F.coalesce(
                          F.col("other"),
                          F.when(F.col("handed_last.event_type") != F.col("last.event_type"), F.col("handed_last")),
                          F.col("handed_other"))).alias("other")))
    previous = F.when(F.col("last.event_type") != F.col("event_type"), F.col("last")).otherwise(F.col("other"))
    return (ranged.join(before, ["user_id", "part", "ts"]).withColumn("previous", previous)
            .select(*KEYS, F.col("previous.event_id").alias("previous_id"),
                    F.col("previous.event_type").alias("previous_type"), F.col("previous.ts").alias("previous_ts")))


def previous_other_event_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return previous_other_event(spark.read.parquet(f"{source_dir}/events.parquet"))


# Reference SQL (DuckDB): the same by looking through all earlier events of the user.
PREVIOUS_OTHER_EVENT_SQL = r"""
WITH e AS (SELECT DISTINCT event_id, user_id, ts, event_type FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL),
p AS (SELECT e.*, max({'ts': b.ts, 'id': b.event_id, 'kind': b.event_type}) AS b
      FROM e LEFT JOIN e b ON b.user_id = e.user_id AND b.ts < e.ts AND b.event_type <> e.event_type
      GROUP BY ALL)
SELECT event_id, user_id, ts, event_type, b.id AS previous_id, b.kind AS previous_type, b.ts AS previous_ts FROM p
"""
