"""Visits and previous events against reference SQL, with restarts and busy users."""

import shutil
import tempfile

import pytest

from pitwall.plans import events
from pitwall.streaming import sessions
from tests.support import assert_matches_sql, assert_same_rows, data_dir, duck_over


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_previous_events_match_sql(spark, scale):
    result = events.previous_other_event_job(spark, data_dir(scale))
    assert_matches_sql(result, duck_over(data_dir(scale), ["events"]), events.PREVIOUS_OTHER_EVENT_SQL)


def test_one_users_events_are_merged_over_many_ranges(spark):
    # Made-up events: long stretches of one type, and several at one time.
    rows = [(i, 1, i // 3, "ab"[(i // 40) % 2] if i % 50 else "c") for i in range(400)]
    frame = spark.createDataFrame(rows, "event_id bigint, user_id bigint, ts bigint, event_type string")
    got = {r["event_id"]: r["previous_id"] for r in events.previous_other_event(frame, ranges=13).collect()}
    for i, _, ts, kind in rows:
        assert got[i] == max(((t, j) for j, _, t, k in rows if t < ts and k != kind), default=(None, None))[1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_visits_match_sql(spark, scale):
    result = sessions.stream_user_sessions(spark, data_dir(scale))
    assert_matches_sql(result, duck_over(data_dir(scale), ["events"]), sessions.USER_SESSIONS_SQL)


def test_visits_after_a_restart_are_the_same_and_closed_ones_leave_no_events(spark):
    all_events = spark.read.parquet(f"{data_dir('sf0.01')}/events.parquet").orderBy("ts").collect()
    arrivals, root = tempfile.mkdtemp(prefix="pitwall-arrivals-"), tempfile.mkdtemp(prefix="pitwall-visits-")
    schema = spark.read.parquet(f"{data_dir('sf0.01')}/events.parquet").schema
    for part in range(3):
        rows = all_events[part * 3500:(part + 1) * 3500 + 20]  # the last twenty arrive twice
        folder = tempfile.mkdtemp(prefix="pitwall-part-")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)
        shutil.copy(spark.read.parquet(folder).inputFiles()[0].removeprefix("file://"),
                    f"{arrivals}/events-{part}.parquet")
        result = sessions.stream_user_sessions(spark, arrivals, root)
    whole = sessions.stream_user_sessions(spark, data_dir("sf0.01"))
    assert_same_rows(result.collect(), whole.collect())
    assert spark.read.parquet(f"{root}/open/2").count() < 500
