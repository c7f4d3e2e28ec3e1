"""Small hand-worked cases with the rows expected of them: deductions, nulls, empty tables, leftovers."""

import datetime as dt
import os
import uuid

import pytest
from pitwall.plans import approx, careers, qualifying, quality
from pitwall.sources import DATASETS, read_raw, read_source_table


def day(n):
    return dt.date(2020, 1, n)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def empty(spark, name):
    return spark.createDataFrame([], DATASETS[name].struct)


def filled(spark, name, rows, *columns):
    """A table with the given columns; all others are null."""
    schema = DATASETS[name].struct
    return spark.createDataFrame([tuple(dict(zip(columns, r)).get(f.name) for f in schema) for r in rows],
                                 schema)


def test_a_points_deduction_keeps_its_date_and_can_change_the_leader(spark):
    races = filled(spark, "races", [(1, 2020, day(1)), (2, 2020, day(2)), (3, 2020, day(3))],
                   "raceId", "year", "date")
    results = filled(spark, "results", [
        (1, 1, 7, 10.0), (2, 1, 8, 9.0), (3, 2, 7, -5.0), (4, 3, 8, None), (5, 3, 7, 4.0), (5, 3, 7, 4.0)],
        "resultId", "raceId", "driverId", "points")
    assert rows_of(careers.championship_leader_by_round(results, races)) == [
        (2020, day(1), 7, 10.0), (2020, day(2), 8, 9.0), (2020, day(3), 7, 9.0), (2020, day(3), 8, 9.0)]


def test_correlation_is_null_without_variance_or_pairs(spark):
    races = filled(spark, "races", [(1, 2020), (2, 2021), (3, 2022)], "raceId", "year")
    grid = filled(spark, "qualifying", [(1, 7, 1), (1, 8, 1), (2, 7, 1), (3, 7, 1), (3, 8, 2), (3, 9, 3)],
                  "raceId", "driverId", "position")
    finish = filled(spark, "results", [(1, 1, 7, 1), (2, 1, 8, 2), (3, 2, 7, 2), (4, 3, 7, 3), (5, 3, 8, 2),
                                       (6, 3, 9, 1)], "resultId", "raceId", "driverId", "position")
    got = {r["year"]: r for r in qualifying.qualifying_vs_result(grid, finish, races).collect()}
    assert [(got[y]["pairs"], got[y]["pole_wins"]) for y in (2020, 2021, 2022)] == [(2, 1), (1, 0), (3, 0)]
    assert got[2020]["corr"] is None and got[2021]["corr"] is None
    assert got[2022]["corr"] == pytest.approx(-1.0)


def test_empty_tables_still_have_their_rows_in_quality_reports(spark):
    tables = {name: empty(spark, name) for name in DATASETS}
    orphans = quality.orphan_references(tables)
    assert orphans.count() == len(quality.REFERENCES)
    assert {tuple(r)[1:] for r in orphans.collect()} == {(0, 0, 0)}
    tables["results"] = filled(spark, "results", [(1, 5), (2, None), (3, 5)], "resultId", "raceId")
    found = {r["reference"]: tuple(r)[1:] for r in quality.orphan_references(tables).collect()}
    assert found["results.raceId"] == (3, 3, 1)
    profile = quality.null_profile({"races": empty(spark, "races")}).collect()
    assert len(profile) == len(DATASETS["races"].struct)
    assert {(r["rows"], r["nulls"], r["null_rate"]) for r in profile} == {(0, 0, None)}


def test_a_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    def sample(seed=42):
        return rows_of(approx.sampled_lap_times(read_source_table(spark, sf001, "lap_times"), 0.02, seed))

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    first, other = sample(), sample(seed=1)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert sample() == first != other
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    total = read_source_table(spark, sf001, "lap_times").count()
    assert abs(len(first) / total - 0.02) < 0.004


def test_parquet_deliveries_bind_by_name(spark, tmp_path):
    races = filled(spark, "races", [(1, 2020)], "raceId", "year")
    races.select(*reversed(races.columns)).write.parquet(f"{tmp_path}/races.parquet")
    read = read_raw(spark, "races", f"{tmp_path}/races.parquet", fmt="parquet")
    assert read.columns == races.columns and rows_of(read.select("raceId", "year")) == [(1, 2020)]
