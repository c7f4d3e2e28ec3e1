"""Raw-format readers and ingestion through real CSV and JSON files built by the tests."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall.plans import ingest
from pitwall.sources import read_processed, read_raw, read_source_table
from pitwall.sources.readers import SchemaMismatch

AS_OF = "2024-03-01 12:30:00"


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="pitwall-raw-")


def test_circuits_csv_with_header(spark, scratch):
    # Made-up circuits; the second has an accented name, a trailing blank and no altitude.
    path = _write(f"{scratch}/circuits.csv",
                  "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
                  "1,albert,Albert Park,Melbourne,Australia,-37.8,144.9,10,http://x/1\n"
                  "2,sao,São Paulo ,Interlagos,Brazil,-23.7,-46.7,,http://x/2\n")
    rows = read_raw(spark, "circuits", path).collect()
    assert [r.circuitId for r in rows] == [1, 2]
    assert rows[1].name == "São Paulo " and rows[1].alt is None


def test_csv_header_that_disagrees_with_schema_fails(spark, scratch):
    # The header lacks circuitRef: values would shift if the header were not checked.
    path = _write(f"{scratch}/circuits.csv",
                  "circuitId,name,location,country,lat,lng,alt,url\n"
                  "1,Albert Park,Melbourne,Australia,-37.8,144.9,10,http://x/1\n")
    with pytest.raises(Exception):
        read_raw(spark, "circuits", path).collect()


def test_races_csv_keeps_marker_text_and_bad_clock_gives_null_timestamp(spark, scratch):
    path = _write(f"{scratch}/races.csv",
                  "raceId,year,round,circuitId,name,date,time,url\n"
                  "10,1999,1,1,Albert Grand Prix,1999-03-07,\\N,http://x\n"
                  "11,2010,2,1,Albert Grand Prix,2010-03-14,25:61:00,http://x\n"
                  "12,2019,3,2,Sao Grand Prix,2019-11-17,17:10:00,http://x\n")
    raw = read_raw(spark, "races", path)
    assert [r.time for r in raw.orderBy("raceId").collect()] == ["\\N", "25:61:00", "17:10:00"]
    out = ingest.to_processed(raw, "races", AS_OF).orderBy("race_id").collect()
    assert [r.race_timestamp is None for r in out] == [True, True, False]
    assert out[2].race_timestamp.isoformat() == "2019-11-17T17:10:00"


def test_drivers_nested_json_and_null_forename(spark, scratch):
    # Made-up drivers; the second has no forename, so the full name is NULL.
    lines = [
        {"driverId": 1, "driverRef": "ada", "number": 44, "code": "ADA",
         "name": {"forename": "Ada", "surname": "Arn"}, "dob": "1990-01-02",
         "nationality": "British", "url": "http://x"},
        {"driverId": 2, "driverRef": "bo", "number": None, "code": None,
         "name": {"forename": None, "surname": "Berg"}, "dob": None,
         "nationality": "swedish", "url": "http://x"},
    ]
    path = _write(f"{scratch}/drivers.json", "\n".join(json.dumps(x) for x in lines) + "\n")
    out = ingest.to_processed(read_raw(spark, "drivers", path), "drivers", AS_OF)
    rows = {r.driver_id: r for r in out.collect()}
    assert rows[1].name == "Ada Arn" and rows[2].name is None and rows[2].nationality == "swedish"


def test_json_bad_field_becomes_null_and_other_fields_survive(spark, scratch):
    # Made-up result rows: points as text and a position with a fraction are bad values.
    path = _write(f"{scratch}/results.json",
                  '{"resultId": 1, "raceId": 5, "driverId": 7, "constructorId": 3, '
                  '"position": 4.5, "positionText": "4", "positionOrder": 4, "points": "x", '
                  '"laps": 50, "statusId": "1"}\n')
    row = read_raw(spark, "results", path).first()
    assert row.resultId == 1 and row.position is None and row.points is None and row.laps == 50


def test_multiline_pit_stops_and_qualifying_folder(spark, scratch):
    stops = [{"raceId": 1, "driverId": 2, "stop": 1, "lap": 10, "time": "14:10:00",
              "duration": "22.250", "milliseconds": 22250},
             {"raceId": 1, "driverId": 2, "stop": "2", "lap": 30, "time": "14:50:00",
              "duration": "1:02.100", "milliseconds": None}]
    path = _write(f"{scratch}/pit_stops.json", json.dumps(stops, indent=2))
    rows = read_raw(spark, "pit_stops", path).orderBy("lap").collect()
    assert [r.stop for r in rows] == ["1", "2"] and rows[1].milliseconds is None
    for i in range(3):
        doc = [{"qualifyId": 10 * i + j, "raceId": i, "driverId": j, "constructorId": 1,
                "number": j, "position": j, "q1": "" if j == 2 else "1:30.100", "q2": None,
                "q3": None} for j in (1, 2)]
        _write(f"{scratch}/qualifying/part-{i}.json", json.dumps(doc, indent=1))
    q = read_raw(spark, "qualifying", f"{scratch}/qualifying")
    assert q.count() == 6
    assert q.where(F.col("q1") == "").count() == 3


def test_lap_times_folder_of_headerless_csv(spark, scratch):
    _write(f"{scratch}/lap_times/a.csv", "1,2,1,3,1:31.100,91100\n1,2,2,3,1:30.900,90900\n")
    _write(f"{scratch}/lap_times/b.csv", "1,2,2,3,1:30.900,90900\n1,3,1,1,12:01.000,721000\n")
    out = read_raw(spark, "lap_times", f"{scratch}/lap_times")
    assert out.count() == 4
    assert out.where("milliseconds = 721000").first().time == "12:01.000"


def test_parquet_delivery_with_wrong_columns_is_rejected(spark, scratch):
    spark.createDataFrame([(1, "a")], "id long, ref string").write.parquet(f"{scratch}/circuits.parquet")
    with pytest.raises(SchemaMismatch):
        read_source_table(spark, scratch, "circuits")


def _stage_raw_zone(spark, source, root):
    """Write the delivered tables in their native raw layouts (CSV, JSON Lines, multi-line)."""
    t = {n: read_source_table(spark, source, n) for n in
         ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times",
          "qualifying")}
    keep = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    t["circuits"].coalesce(1).write.options(**keep).csv(f"{root}/_c")
    t["races"].coalesce(1).write.options(**keep).csv(f"{root}/_r")
    for folder, name in (("_c", "circuits.csv"), ("_r", "races.csv")):
        part = [f for f in os.listdir(f"{root}/{folder}") if f.endswith(".csv")][0]
        os.replace(f"{root}/{folder}/{part}", f"{root}/{name}")
    for name in ("constructors", "drivers", "results"):
        rows = [r.asDict(recursive=True) for r in t[name].collect()]
        _write(f"{root}/{name}.json", "\n".join(json.dumps(r, default=str) for r in rows) + "\n")
    _write(f"{root}/pit_stops.json",
           json.dumps([r.asDict() for r in t["pit_stops"].collect()], indent=2, default=str))
    t["lap_times"].repartition(3).write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{root}/lap_times")
    rows = [r.asDict() for r in t["qualifying"].collect()]
    for i in range(3):
        _write(f"{root}/qualifying/part-{i}.json", json.dumps(rows[i::3], indent=2))


def test_results_are_read_without_discovery_of_partitions(spark):
    """Spark's discovery takes a time that grows with the square of the number of races."""
    root = tempfile.mkdtemp(prefix="pitwall-readers-")
    rows = spark.createDataFrame([(1, 7), (2, None), (3, 2**40)], "result_id long, race_id long")
    rows.write.partitionBy("race_id").parquet(f"{root}/race_id=5/results")  # only the last folder names the race
    got = read_processed(spark, f"{root}/race_id=5", "results")
    assert got._jdf.queryExecution().analyzed().collectLeaves().head().relation().location().partitionSchema().isEmpty()
    assert sorted(map(tuple, got.select("result_id", "race_id").collect())) == [(1, 7), (2, None), (3, 2**40)]
    assert dict(got.dtypes)["race_id"] == "bigint"
