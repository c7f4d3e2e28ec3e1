"""Column expressions on small hand-built rows, including malformed values."""

import datetime as dt

from pyspark.sql import functions as F

from pitwall.functions import (as_of_timestamp, clock_is_valid, full_name, lap_text_ms,
                               race_start_timestamp, rescored_points)


def test_lap_text_ms(spark):
    cases = {"1:23.456": 83456, "12:01.000": 721000, "0:59.999": 59999, "123:00.001": 7380001,
             "1:60.000": None, "1:23.45": None, "": None, " 1:23.456": None, "1:23.456\n": None,
             "1:23.4567": None, "\\N": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ms for r in df.select("t", lap_text_ms(F.col("t")).alias("ms")).collect()}
    assert got == cases


def test_clock_is_valid(spark):
    cases = {"00:00:00": True, "23:59:59": True, "24:00:00": False, "9:10:00": False,
             "25:61:00": False, "12:60:00": False, "\\N": False, "10:10:00 ": False, None: False}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ok for r in df.select("t", clock_is_valid(F.col("t")).alias("ok")).collect()}
    assert got == cases


def test_race_start_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(dt.date(2019, 3, 17), "05:10:00"), (dt.date(2019, 3, 17), "\\N")],
                               "d date, t string")
    expr = F.unix_timestamp(race_start_timestamp(F.col("d"), F.col("t"))).alias("epoch")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = [r.epoch for r in df.select(expr).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    utc = [r.epoch for r in df.select(expr).collect()]
    expected = int(dt.datetime(2019, 3, 17, 5, 10, tzinfo=dt.timezone.utc).timestamp())
    assert ny == utc == [expected, None]


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(("Ada", "Arn "),), ((None, "Berg"),), (None,)],
                               "name struct<forename: string, surname: string>")
    assert [r.n for r in df.select(full_name(F.col("name")).alias("n")).collect()] == ["Ada Arn ", None, None]


def test_rescored_points_scale(spark):
    df = spark.createDataFrame([(p,) for p in (1, 2, 3, 10, 11, 0, -1, None)], "p int")
    got = [r.s for r in df.select(rescored_points(F.col("p")).alias("s")).collect()]
    assert got == [25, 18, 15, 1, 0, 0, 0, 0]


def test_as_of_accepts_text_and_naive_datetimes_as_utc(spark):
    row = spark.range(1).select(
        F.unix_timestamp(as_of_timestamp("2024-01-01T00:00:00")).alias("a"),
        F.unix_timestamp(as_of_timestamp(dt.datetime(2024, 1, 1))).alias("b")).first()
    assert row.a == row.b == 1704067200
