"""One declaration per racing dataset.

Each declaration holds the raw delivery layout (format, options, declared schema), the mapping to
processed column names and the partition keys. Readers, ingest jobs and catalog DDL are all
generated from these declarations, so the Python and SQL views of a dataset cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (DataType, DateType, DoubleType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

LONG, INT, STR, DBL, FLT, DATE, TS = (LongType(), IntegerType(), StringType(), DoubleType(),
                                      FloatType(), DateType(), TimestampType())
# The nested driver name of the raw drivers delivery.
NAME = StructType([StructField("forename", STR), StructField("surname", STR)])


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields])


def ddl(schema: StructType) -> str:
    """Column list DDL of a schema, as used in CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@dataclass(frozen=True)
class Dataset:
    name: str
    # How raw files arrive: 'csv' or 'json'.
    raw_format: str
    # Declared raw schema; CSV binds by position, JSON and Parquet by name.
    raw_schema: StructType
    # File or folder name of the raw delivery, relative to the raw root.
    raw_file: str
    header: bool = False
    multiline: bool = False
    # (processed column, raw column) pairs for columns that are copied or renamed.
    renames: tuple[tuple[str, str], ...] = ()
    # Processed columns in output order; derived columns are built by the ingest job.
    processed_columns: tuple[str, ...] = ()
    # Processed schema (used for catalog tables).
    processed_schema: StructType | None = None
    partition_by: tuple[str, ...] = field(default_factory=tuple)

    @property
    def struct(self) -> StructType:
        return self.raw_schema

    @property
    def raw_columns(self) -> list[str]:
        return [f.name for f in self.struct.fields]


CIRCUITS = Dataset(
    name="circuits",
    raw_format="csv",
    header=True,
    raw_file="circuits.csv",
    raw_schema=_schema(("circuitId", LONG), ("circuitRef", STR), ("name", STR), ("location", STR),
                       ("country", STR), ("lat", DBL), ("lng", DBL), ("alt", DBL), ("url", STR)),
    renames=(("circuit_id", "circuitId"), ("circuit_ref", "circuitRef"), ("name", "name"),
             ("location", "location"), ("country", "country"), ("latitude", "lat"),
             ("longitude", "lng"), ("altitude", "alt")),
    processed_columns=("circuit_id", "circuit_ref", "name", "location", "country", "latitude",
                       "longitude", "altitude", "ingestion_date"),
    processed_schema=_schema(("circuit_id", LONG), ("circuit_ref", STR), ("name", STR),
                             ("location", STR), ("country", STR), ("latitude", DBL),
                             ("longitude", DBL), ("altitude", DBL), ("ingestion_date", TS)),
)

RACES = Dataset(
    name="races",
    raw_format="csv",
    header=True,
    raw_file="races.csv",
    raw_schema=_schema(("raceId", LONG), ("year", INT), ("round", INT), ("circuitId", LONG),
                       ("name", STR), ("date", DATE), ("time", STR), ("url", STR)),
    renames=(("race_id", "raceId"), ("race_year", "year"), ("round", "round"),
             ("circuit_id", "circuitId"), ("name", "name")),
    processed_columns=("race_id", "race_year", "round", "circuit_id", "name", "ingestion_date",
                       "race_timestamp"),
    processed_schema=_schema(("race_id", LONG), ("race_year", INT), ("round", INT),
                             ("circuit_id", LONG), ("name", STR), ("ingestion_date", TS),
                             ("race_timestamp", TS)),
)

CONSTRUCTORS = Dataset(
    name="constructors",
    raw_format="json",
    raw_file="constructors.json",
    raw_schema=_schema(("constructorId", LONG), ("constructorRef", STR), ("name", STR),
                       ("nationality", STR), ("url", STR)),
    renames=(("constructor_id", "constructorId"), ("constructor_ref", "constructorRef"),
             ("name", "name"), ("nationality", "nationality")),
    processed_columns=("constructor_id", "constructor_ref", "name", "nationality", "ingestion_date"),
    processed_schema=_schema(("constructor_id", LONG), ("constructor_ref", STR), ("name", STR),
                             ("nationality", STR), ("ingestion_date", TS)),
)

DRIVERS = Dataset(
    name="drivers",
    raw_format="json",
    raw_file="drivers.json",
    raw_schema=_schema(("driverId", LONG), ("driverRef", STR), ("number", INT), ("code", STR),
                       ("name", NAME), ("dob", DATE), ("nationality", STR), ("url", STR)),
    renames=(("driver_id", "driverId"), ("driver_ref", "driverRef"), ("number", "number"),
             ("code", "code"), ("dob", "dob"), ("nationality", "nationality")),
    processed_columns=("driver_id", "driver_ref", "number", "code", "name", "dob", "nationality",
                       "ingestion_date"),
    processed_schema=_schema(("driver_id", LONG), ("driver_ref", STR), ("number", INT),
                             ("code", STR), ("name", STR), ("dob", DATE), ("nationality", STR),
                             ("ingestion_date", TS)),
)

RESULTS = Dataset(
    name="results",
    raw_format="json",
    raw_file="results.json",
    raw_schema=_schema(("resultId", LONG), ("raceId", LONG), ("driverId", LONG),
                       ("constructorId", LONG), ("number", INT), ("grid", INT), ("position", INT),
                       ("positionText", STR), ("positionOrder", INT), ("points", FLT),
                       ("laps", INT), ("time", STR), ("milliseconds", INT), ("fastestLap", INT),
                       ("rank", INT), ("fastestLapTime", STR), ("fastestLapSpeed", FLT),
                       ("statusId", STR)),
    renames=(("result_id", "resultId"), ("driver_id", "driverId"),
             ("constructor_id", "constructorId"), ("number", "number"), ("grid", "grid"),
             ("position", "position"), ("position_text", "positionText"),
             ("position_order", "positionOrder"), ("points", "points"), ("laps", "laps"),
             ("time", "time"), ("milliseconds", "milliseconds"), ("fastest_lap", "fastestLap"),
             ("rank", "rank"), ("fastest_lap_time", "fastestLapTime"),
             ("fastest_lap_speed", "fastestLapSpeed"), ("race_id", "raceId")),
    processed_columns=("result_id", "driver_id", "constructor_id", "number", "grid", "position",
                       "position_text", "position_order", "points", "laps", "time",
                       "milliseconds", "fastest_lap", "rank", "fastest_lap_time",
                       "fastest_lap_speed", "ingestion_date", "race_id"),
    processed_schema=_schema(("result_id", LONG), ("driver_id", LONG), ("constructor_id", LONG),
                             ("number", INT), ("grid", INT), ("position", INT),
                             ("position_text", STR), ("position_order", INT), ("points", FLT),
                             ("laps", INT), ("time", STR), ("milliseconds", INT),
                             ("fastest_lap", INT), ("rank", INT), ("fastest_lap_time", STR),
                             ("fastest_lap_speed", FLT), ("ingestion_date", TS), ("race_id", LONG)),
    partition_by=("race_id",),
)

PIT_STOPS = Dataset(
    name="pit_stops",
    raw_format="json",
    multiline=True,
    raw_file="pit_stops.json",
    raw_schema=_schema(("raceId", LONG), ("driverId", LONG), ("stop", STR), ("lap", INT),
                       ("time", STR), ("duration", STR), ("milliseconds", INT)),
    renames=(("race_id", "raceId"), ("driver_id", "driverId"), ("stop", "stop"), ("lap", "lap"),
             ("time", "time"), ("duration", "duration"), ("milliseconds", "milliseconds")),
    processed_columns=("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds",
                       "ingestion_date"),
    processed_schema=_schema(("race_id", LONG), ("driver_id", LONG), ("stop", STR), ("lap", INT),
                             ("time", STR), ("duration", STR), ("milliseconds", INT),
                             ("ingestion_date", TS)),
)

LAP_TIMES = Dataset(
    name="lap_times",
    raw_format="csv",
    header=False,
    raw_file="lap_times",
    raw_schema=_schema(("raceId", LONG), ("driverId", LONG), ("lap", INT), ("position", INT),
                       ("time", STR), ("milliseconds", INT)),
    renames=(("race_id", "raceId"), ("driver_id", "driverId"), ("lap", "lap"),
             ("position", "position"), ("time", "time"), ("milliseconds", "milliseconds")),
    processed_columns=("race_id", "driver_id", "lap", "position", "time", "milliseconds",
                       "ingestion_date"),
    processed_schema=_schema(("race_id", LONG), ("driver_id", LONG), ("lap", INT),
                             ("position", INT), ("time", STR), ("milliseconds", INT),
                             ("ingestion_date", TS)),
)

QUALIFYING = Dataset(
    name="qualifying",
    raw_format="json",
    multiline=True,
    raw_file="qualifying",
    raw_schema=_schema(("qualifyId", LONG), ("raceId", LONG), ("driverId", LONG),
                       ("constructorId", LONG), ("number", INT), ("position", INT), ("q1", STR),
                       ("q2", STR), ("q3", STR)),
    renames=(("qualify_id", "qualifyId"), ("race_id", "raceId"), ("driver_id", "driverId"),
             ("constructor_id", "constructorId"), ("number", "number"), ("position", "position"),
             ("q1", "q1"), ("q2", "q2"), ("q3", "q3")),
    processed_columns=("qualify_id", "race_id", "driver_id", "constructor_id", "number",
                       "position", "q1", "q2", "q3", "ingestion_date"),
    processed_schema=_schema(("qualify_id", LONG), ("race_id", LONG), ("driver_id", LONG),
                             ("constructor_id", LONG), ("number", INT), ("position", INT),
                             ("q1", STR), ("q2", STR), ("q3", STR), ("ingestion_date", TS)),
)

# Ingest order: dimensions first, then facts.
DATASETS: dict[str, Dataset] = {d.name: d for d in (
    CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)}


def dataset(name: str) -> Dataset:
    try:
        return DATASETS[name]
    except KeyError:
        raise KeyError(f"unknown dataset {name!r}; known: {sorted(DATASETS)}") from None
