"""Figures for spans of seasons against exact ones."""

import pytest
from pyspark.sql import functions as F

from pitwall.plans import spans
from pitwall.sources import read_source_table
from tests.support import data_dir, duck_over

EXACT = """
WITH l AS (SELECT DISTINCT raceId, driverId, lap, milliseconds AS ms, "year" AS y FROM lap_times JOIN races USING (raceId)
           WHERE milliseconds IS NOT NULL),
years AS (SELECT DISTINCT y FROM l)
SELECT a.y, b.y, count(*), count(DISTINCT driverId), quantile_disc(ms, [0.49, 0.51, 0.89, 0.91])
FROM years a JOIN years b ON a.y <= b.y JOIN l ON l.y BETWEEN a.y AND b.y GROUP BY ALL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_span_lies_within_its_error(spark, scale):
    folder = data_dir(scale)
    expected = {(a, b): rest for a, b, *rest in duck_over(folder).execute(EXACT).fetchall()}
    got = {(r["first_year"], r["last_year"]): r for r in spans.season_span_summaries_job(spark, folder).collect()}
    assert got.keys() == expected.keys() and len(got) > 100
    for span, (laps, drivers, (p49, p51, p89, p91)) in expected.items():
        row = got[span]
        assert row["laps"] == laps and abs(row["drivers"] - drivers) <= 0.05 * drivers
        assert p49 <= row["p50_ms"] <= p51 and p89 <= row["p90_ms"] <= p91, span


def test_a_season_loaded_again_replaces_only_its_own_summary(spark, tmp_path, sf001):
    path = str(tmp_path / "summaries")
    laps, races = (read_source_table(spark, sf001, t) for t in ("lap_times", "races"))
    spans.store_season_summaries(laps, races, path)

    def files():
        return {f: f.stat().st_mtime_ns for f in (tmp_path / "summaries").glob("year=*/*.parquet")}

    before = files()
    corrected = laps.where("lap > 1").join(races.where("year = 2010").select("raceId"), "raceId", "left_semi")
    spans.store_season_summaries(corrected, races, path)
    after = files()
    changed = {f.parent.name for f in before.keys() ^ after.keys()}
    assert changed == {"year=2010"} and all(after[f] == before[f] for f in before.keys() & after.keys())
    stored = {r["year"]: r["laps"] for r in spark.read.parquet(path).collect()}
    assert stored[2010] == corrected.where("milliseconds IS NOT NULL").select(
        F.count_distinct("raceId", "driverId", "lap")).first()[0]
