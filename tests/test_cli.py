"""The command line runs a named job into Parquet and lists the jobs it knows."""

import tempfile

from pyspark.sql import functions as F

from pitwall.__main__ import main
from pitwall.sources import DATASETS
from tests.support import data_dir


def test_race_day_adds_to_what_a_refresh_stored(spark):
    source, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="pitwall-cli-")
    races = spark.read.parquet(f"{source}/races.parquet")
    last = races.orderBy("date", ascending=False).first()["raceId"]
    for name in DATASETS:
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        day = F.col("raceId") == last if "raceId" in rows.columns else F.lit(False)
        rows.where(~day).write.parquet(f"{root}/raw/{name}.parquet")
        rows.where(day).write.parquet(f"{root}/day/{name}.parquet")
    zones = ["--processed-root", f"{root}/p", "--presentation-root", f"{root}/r", "--raw-format", "parquet"]
    assert main(["refresh", "--raw-root", f"{root}/raw", *zones]) == 0
    for _ in range(2):
        assert main(["race-day", "--delivery", "last", "--raw-root", f"{root}/day", *zones]) == 0
        assert spark.read.parquet(f"{root}/p/races").count() == races.count()
        assert spark.table("processed.lap_times").count() == spark.read.parquet(f"{source}/lap_times.parquet").count()
