"""Visits of users, built while their events stream in.

Each micro-batch joins the events of visits that were still open. Visits whose last event lies further
back than the gap are stored and their events forgotten, so the state holds open visits only. Both are
written to folders named after the batch. A batch that runs again replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.session import new_work_dir
from pitwall.streaming.jobs import await_end, complete_batches, stream_parquet

EVENT_COLUMNS = "event_id bigint, ts timestamp_ntz, user_id bigint"


def with_session_start(events: DataFrame, gap: str) -> DataFrame:
    """Add the time of the first event of each event's visit.

    A visit is a run of a user's events that each follow at most ``gap`` after the one before.
    """
    in_order = Window.partitionBy("user_id").orderBy("ts")
    before = F.lag("ts").over(in_order)
    first = F.when(before.isNull() | (F.col("ts") > before + F.expr(f"INTERVAL {gap}")), F.col("ts"))
    return (events.withColumn("first", first)
            .withColumn("session_start", F.last("first", ignorenulls=True).over(
                in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow))).drop("first"))


def sessions(events: DataFrame) -> DataFrame:
    """One row for each visit of events that know its start."""
    return events.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count_distinct("event_id").alias("events"))


def stream_user_sessions(spark: SparkSession, source_dir: str, out_root: str | None = None, gap: str = "30 MINUTES",
                         lateness: str = "0 SECONDS", file_glob: str = "events*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume all events that have arrived and return every visit, open ones included.

    Events arrive in order of their time. One that comes so late that its visit is over, by ``lateness``
    too, is left out, so a repeated delivery changes nothing. Events without user or time are left out, and repeated ones count once. A restart
    with the same ``out_root`` goes on where the last run stood.
    """
    root = (out_root or new_work_dir(spark, "stream_user_sessions")).rstrip("/")

    def read(name: str, batches: list[int]) -> DataFrame:
        return spark.read.parquet(*(f"{root}/{name}/{b}" for b in batches))

    def ended(time: str, events: DataFrame) -> Column:
        """Whether a visit whose last event was at ``time`` is over when the latest of ``events`` happens."""
        latest = F.lit(str(events.agg(F.max("ts")).first()[0])).cast("timestamp_ntz")
        return F.expr(f"{time} + INTERVAL {gap} + INTERVAL {lateness}") < latest

    def write(batch: DataFrame, batch_id: int) -> None:
        events = batch.where("user_id is not null and ts is not null").select("event_id", "ts", "user_id")
        earlier = [b for b in complete_batches(spark, f"{root}/open") if b < batch_id]
        if earlier:
            known = read("open", earlier[-1:]).select(events.columns)
            events = events.where(~F.coalesce(ended("ts", known), F.lit(False))).unionByName(known)
        with_session_start(events.distinct(), gap).write.mode("overwrite").parquet(f"{root}/events/{batch_id}")
        events = read("events", [batch_id])
        visits = sessions(events).withColumn("ended", ended("session_end", events))
        visits.where("ended").drop("ended").write.mode("overwrite").parquet(f"{root}/closed/{batch_id}")
        (events.join(visits.where("not ended").select("user_id", "session_start"), ["user_id", "session_start"])
         .write.mode("overwrite").parquet(f"{root}/open/{batch_id}"))

    arrivals = stream_parquet(spark, EVENT_COLUMNS, source_dir, file_glob, max_files_per_trigger)
    await_end(arrivals.writeStream.foreachBatch(write)
              .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    done = complete_batches(spark, f"{root}/open")
    if not done:
        return spark.createDataFrame([], "user_id bigint, session_start timestamp_ntz, "
                                         "session_end timestamp_ntz, events bigint")
    return read("closed", done).unionByName(sessions(read("open", done[-1:])))


# Reference SQL (DuckDB): the visits of all events.
USER_SESSIONS_SQL = r"""
WITH e AS (SELECT DISTINCT event_id, user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTES
                     THEN 0 ELSE 1 END AS starts FROM e),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM m)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events
FROM s GROUP BY user_id, visit
"""
