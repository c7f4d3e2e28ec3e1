"""Ingest jobs: rows against SQL with a fixed load time, reruns, partition layout."""

import os
import tempfile

import pytest

from pitwall.plans import ingest
from pitwall.sources import DATASETS, overwrite_small_partitions
from tests.support import assert_matches_sql, assert_same_rows

AS_OF = "2024-03-01 12:30:00"


@pytest.mark.parametrize("name", list(DATASETS))
def test_ingest_matches_sql(spark, odd_dir, duck_odd, name):
    job = getattr(ingest, f"ingest_{name}")
    out = job(spark, odd_dir, processed_root=tempfile.mkdtemp(prefix="pitwall-ingest-"), as_of=AS_OF)
    assert_matches_sql(out, duck_odd, ingest.INGEST_SQL[name].format(as_of=AS_OF), name)


def test_rerun_replaces_rows(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="pitwall-ingest-")
    first = ingest.ingest_pit_stops(spark, odd_dir, processed_root=root, as_of=AS_OF).collect()
    second = ingest.ingest_pit_stops(spark, odd_dir, processed_root=root, as_of=AS_OF).collect()
    assert sorted(first) == sorted(second)


def test_results_partitioned_by_race_and_stale_partitions_removed(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="pitwall-ingest-")
    # A previous load that held a race id the new delivery lacks.
    stale = spark.createDataFrame([(999999999, 1)], "race_id long, result_id long")
    stale.write.partitionBy("race_id").parquet(f"{root}/results")
    out = ingest.ingest_results(spark, odd_dir, processed_root=root, as_of=AS_OF)
    folders = {d for d in os.listdir(f"{root}/results") if d.startswith("race_id=")}
    assert "race_id=999999999" not in folders
    races = {r.race_id for r in out.select("race_id").distinct().collect() if r.race_id is not None}
    assert {f"race_id={r}" for r in races} <= folders
    assert dict(out.dtypes)["race_id"] == "bigint"
    for folder in folders:
        files = [f for f in os.listdir(f"{root}/results/{folder}") if f.endswith(".parquet")]
        assert len(files) == 1


def test_real_clock_stamps_every_row_with_one_value(spark, odd_dir):
    out = ingest.ingest_circuits(spark, odd_dir, processed_root=tempfile.mkdtemp(prefix="pitwall-ingest-"))
    stamps = out.select("ingestion_date").distinct().collect()
    assert len(stamps) == 1 and stamps[0][0] is not None


def test_race_folders_hold_one_file_and_no_side_files(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="pitwall-ingest-")
    ingest.ingest_results(spark, odd_dir, processed_root=root, as_of=AS_OF)
    names = os.listdir(f"{root}/results")
    races = [n for n in names if n.startswith("race_id=")]
    assert races and [n for n in names if n not in races and not n.startswith(".")] == ["_SUCCESS"]
    assert all(len(os.listdir(f"{root}/results/{n}")) == 1 for n in races)


def test_small_partitions_keep_null_keys_and_runs_across_batches(spark):
    path = tempfile.mkdtemp(prefix="pitwall-ingest-") + "/rows"
    rows = spark.range(25_000).selectExpr("id", "CASE WHEN id % 7 > 0 THEN id % 3 END AS key",
                                          "timestamp_millis(id) AS at")
    overwrite_small_partitions(rows, path, "key")
    assert_same_rows(spark.read.parquet(path).select("id", "key", "at").collect(), rows.collect())
    overwrite_small_partitions(rows.where("key = 1"), path, "key")
    assert {d for d in os.listdir(path) if d.startswith("key=")} == {"key=1"}
