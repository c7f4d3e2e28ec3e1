"""Ingestion: raw deliveries to the processed Parquet zone.

Every ingest job reads one raw delivery with its declared schema, renames columns to snake case,
derives the few computed columns, stamps the load time and replaces the processed dataset in
full. Nothing is filtered or deduplicated: the processed zone keeps every delivered row, and a
rerun with the same input and ``as_of`` yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions import as_of_timestamp, full_name, race_start_timestamp
from pitwall.session import new_work_dir
from pitwall.sources import (DATASETS, Dataset, dataset, overwrite_parquet, overwrite_small_partitions,
                             read_processed, read_raw, read_source_table)

# Columns computed from raw columns rather than copied.
_DERIVED = {
    "races": {"race_timestamp": lambda: race_start_timestamp(F.col("date"), F.col("time"))},
    "drivers": {"name": lambda: full_name(F.col("name"))},
}


def to_processed(raw: DataFrame, ds: Dataset | str, as_of=None) -> DataFrame:
    """Reshape a raw frame into the processed layout of its dataset (lazy; one projection)."""
    ds = dataset(ds) if isinstance(ds, str) else ds
    exprs = {out: F.col(src) for out, src in ds.renames}
    exprs.update({name: make() for name, make in _DERIVED.get(ds.name, {}).items()})
    exprs["ingestion_date"] = as_of_timestamp(as_of)
    return raw.select(*[exprs[c].alias(c) for c in ds.processed_columns])


def ingest(spark: SparkSession, name: str, raw_path: str, processed_root: str, as_of=None,
           fmt: str | None = None) -> DataFrame:
    """Read one raw delivery, write its processed dataset, and return the dataset as stored."""
    ds = dataset(name)
    processed = to_processed(read_raw(spark, ds, raw_path, fmt=fmt), ds, as_of)
    path = f"{processed_root.rstrip('/')}/{ds.name}"
    if ds.partition_by:
        overwrite_small_partitions(processed, path, *ds.partition_by)
    else:
        overwrite_parquet(processed, path)
    return read_processed(spark, processed_root, ds.name)


def ingest_all(spark: SparkSession, raw_root: str, processed_root: str, as_of=None,
               fmt: str | None = None) -> dict[str, DataFrame]:
    """Run all eight ingest jobs from a raw zone laid out as declared."""
    out = {}
    for ds in DATASETS.values():
        path = f"{raw_root.rstrip('/')}/{ds.raw_file}"
        if fmt == "parquet":
            path = f"{raw_root.rstrip('/')}/{ds.name}.parquet"
        out[ds.name] = ingest(spark, ds.name, path, processed_root, as_of, fmt)
    return out


def processed_from_sources(spark: SparkSession, source_dir: str, names, as_of=None) -> dict[str, DataFrame]:
    """Processed-layout frames straight from Parquet deliveries, without writing a zone.

    Reports built on these frames compile into one plan with the ingest projections, so column
    pruning and filters reach the source scans.
    """
    return {n: to_processed(read_source_table(spark, source_dir, n), n, as_of) for n in names}


def _ingest_source_job(name: str):
    def job(spark: SparkSession, source_dir: str, processed_root: str | None = None,
            as_of=None) -> DataFrame:
        root = processed_root or new_work_dir(spark, "processed")
        return ingest(spark, name, f"{source_dir.rstrip('/')}/{name}.parquet", root, as_of,
                      fmt="parquet")
    job.__name__ = f"ingest_{name}"
    job.__doc__ = (f"Ingest the {name} delivery found in ``source_dir`` into a processed zone "
                   f"(a fresh folder unless ``processed_root`` is given) and return it as stored.")
    return job


ingest_circuits = _ingest_source_job("circuits")
ingest_races = _ingest_source_job("races")
ingest_constructors = _ingest_source_job("constructors")
ingest_drivers = _ingest_source_job("drivers")
ingest_results = _ingest_source_job("results")
ingest_pit_stops = _ingest_source_job("pit_stops")
ingest_lap_times = _ingest_source_job("lap_times")
ingest_qualifying = _ingest_source_job("qualifying")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the delivered tables) for each ingest job's processed rows, with
# the load time fixed to ``{as_of}`` (fill in with str.format).

INGEST_SQL = {
    "circuits": r"""
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, "name", "location", country,
       lat AS latitude, lng AS longitude, alt AS altitude, TIMESTAMP '{as_of}' AS ingestion_date
FROM circuits""",
    "races": r"""
SELECT raceId AS race_id, "year" AS race_year, "round", circuitId AS circuit_id, "name",
       TIMESTAMP '{as_of}' AS ingestion_date,
       CASE WHEN regexp_full_match("time", '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN strptime(strftime("date", '%Y-%m-%d') || ' ' || "time", '%Y-%m-%d %H:%M:%S')
       END AS race_timestamp
FROM races""",
    "constructors": r"""
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, "name", nationality,
       TIMESTAMP '{as_of}' AS ingestion_date
FROM constructors""",
    "drivers": r"""
SELECT driverId AS driver_id, driverRef AS driver_ref, "number", code,
       struct_extract("name", 'forename') || ' ' || struct_extract("name", 'surname') AS "name",
       dob, nationality, TIMESTAMP '{as_of}' AS ingestion_date
FROM drivers""",
    "results": r"""
SELECT resultId AS result_id, driverId AS driver_id, constructorId AS constructor_id, "number",
       grid, "position", positionText AS position_text, positionOrder AS position_order, points,
       laps, "time", milliseconds, fastestLap AS fastest_lap, "rank",
       fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed,
       TIMESTAMP '{as_of}' AS ingestion_date, raceId AS race_id
FROM results""",
    "pit_stops": r"""
SELECT raceId AS race_id, driverId AS driver_id, stop, lap, "time", duration, milliseconds,
       TIMESTAMP '{as_of}' AS ingestion_date
FROM pit_stops""",
    "lap_times": r"""
SELECT raceId AS race_id, driverId AS driver_id, lap, "position", "time", milliseconds,
       TIMESTAMP '{as_of}' AS ingestion_date
FROM lap_times""",
    "qualifying": r"""
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, "number", "position", q1, q2, q3,
       TIMESTAMP '{as_of}' AS ingestion_date
FROM qualifying""",
}
