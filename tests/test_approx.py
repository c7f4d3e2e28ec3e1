"""Approximate and sampled jobs within their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from pitwall.plans import approx
from pitwall.sources import read_source_table


def test_distinct_drivers_within_five_percent(spark, sf001):
    got = {r.circuit_id: r for r in approx.approx_distinct_drivers_per_circuit.job(spark, sf001).collect()}
    rows = (read_source_table(spark, sf001, "results")
            .join(read_source_table(spark, sf001, "races"), "raceId")
            .groupBy("circuitId").agg(F.count_distinct("driverId").alias("d"),
                                      F.count_distinct("raceId").alias("r")).collect())
    assert set(got) == {r.circuitId for r in rows}
    for r in rows:
        assert abs(got[r.circuitId].drivers_est - r.d) <= 0.05 * r.d
        assert got[r.circuitId].races == r.r


def test_lap_quantiles_within_one_percent_rank(spark, sf001):
    got = {r.circuit_id: r for r in approx.approx_lap_time_quantiles.job(spark, sf001).collect()}
    laps = (read_source_table(spark, sf001, "lap_times").dropDuplicates(["raceId", "driverId", "lap"])
            .where("milliseconds IS NOT NULL")
            .join(read_source_table(spark, sf001, "races"), "raceId")
            .select("circuitId", "milliseconds").toPandas())
    for circuit, group in laps.groupby("circuitId"):
        values = sorted(group.milliseconds)
        n = len(values)
        row = got[circuit]
        assert row.laps == n
        for q, v in ((0.5, row.p50_ms), (0.9, row.p90_ms)):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= v <= hi


def test_heavy_hitters_report_every_large_driver(spark, sf001):
    share = 0.01
    got = {r.driver_id: r.laps_est for r in approx.approx_heavy_hitter_drivers.job(spark, sf001, share=share).collect()}
    laps = read_source_table(spark, sf001, "lap_times")
    n = laps.count()
    counts = {r.driverId: r["count"] for r in laps.groupBy("driverId").count().collect()}
    for driver, c in counts.items():
        if c >= share * n:
            assert driver in got and abs(got[driver] - c) <= share * n / 10
        if c < share * n / 2:
            assert driver not in got


def test_sample_is_repeatable_and_near_the_fraction(spark, sf001):
    first = approx.sampled_lap_times.job(spark, sf001, fraction=0.01, seed=3)
    again = approx.sampled_lap_times.job(spark, sf001, fraction=0.01, seed=3)
    n = read_source_table(spark, sf001, "lap_times").count()
    rows = first.collect()
    assert sorted(rows) == sorted(again.collect())
    sd = (n * 0.01 * 0.99) ** 0.5
    assert abs(len(rows) - 0.01 * n) <= 4 * sd
    source = read_source_table(spark, sf001, "lap_times")
    assert first.exceptAll(source).count() == 0
