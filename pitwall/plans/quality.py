"""Data-quality jobs: repeated deliveries, orphans, unreadable values, null profiles and the
validation split of incoming results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitwall.functions import clock_is_valid, full_name
from pitwall.operators.dedupe import unique_results
from pitwall.plans._jobs import reads
from pitwall.session import new_work_dir
from pitwall.sources import DATASETS, overwrite_parquet, overwrite_small_partitions, read_source_table

RESULT_COLUMNS = (("result_id", "resultId"), ("race_id", "raceId"), ("driver_id", "driverId"),
                  ("constructor_id", "constructorId"), ("number", "number"), ("grid", "grid"),
                  ("position", "position"), ("position_text", "positionText"),
                  ("position_order", "positionOrder"), ("points", "points"), ("laps", "laps"),
                  ("time", "time"), ("milliseconds", "milliseconds"),
                  ("fastest_lap", "fastestLap"), ("rank", "rank"),
                  ("fastest_lap_time", "fastestLapTime"),
                  ("fastest_lap_speed", "fastestLapSpeed"), ("status_id", "statusId"))


def snake_results(results: DataFrame) -> DataFrame:
    """Raw results renamed to snake case, status id kept."""
    return results.select(*[F.col(src).alias(dst) for dst, src in RESULT_COLUMNS])


@reads("results")
def duplicate_results(results: DataFrame) -> DataFrame:
    """Result ids delivered more than once, with copy counts and whether the copies agree."""
    whole_row = F.struct(*[F.col(c) for c in results.columns])
    return (results.groupBy("resultId")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole_row).alias("versions"))
            .where(F.col("copies") >= 2)
            .select(F.col("resultId").alias("result_id"), "copies",
                    (F.col("versions") == 1).alias("identical")))


@reads("results")
def results_deduplicated(results: DataFrame) -> DataFrame:
    """One row per result id (copies are identical, so any copy serves), in snake case."""
    return snake_results(unique_results(results))


# References checked by orphan_references: (name, child table, child column, parent table,
# parent key).
REFERENCES = (
    ("races.circuitId", "races", "circuitId", "circuits", "circuitId"),
    ("results.raceId", "results", "raceId", "races", "raceId"),
    ("results.driverId", "results", "driverId", "drivers", "driverId"),
    ("results.constructorId", "results", "constructorId", "constructors", "constructorId"),
    ("qualifying.raceId", "qualifying", "raceId", "races", "raceId"),
    ("qualifying.driverId", "qualifying", "driverId", "drivers", "driverId"),
    ("qualifying.constructorId", "qualifying", "constructorId", "constructors", "constructorId"),
    ("pit_stops.raceId", "pit_stops", "raceId", "races", "raceId"),
    ("pit_stops.driverId", "pit_stops", "driverId", "drivers", "driverId"),
    ("lap_times.raceId", "lap_times", "raceId", "races", "raceId"),
    ("lap_times.driverId", "lap_times", "driverId", "drivers", "driverId"),
)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign reference: rows, rows with a NULL or unmatched id, distinct unmatched ids.

    Each child table is reduced once to (its foreign-key columns, row count) with partial
    aggregation; every reference of that table is answered from this compact frame (the shuffle
    is shared), so only distinct id combinations meet the parent keys, however large the child.
    """
    compact = {}
    for _, child, _, _, _ in REFERENCES:
        if child not in compact:
            cols = sorted({c for _, ch, c, _, _ in REFERENCES if ch == child})
            compact[child] = tables[child].groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    parts = []
    for name, child, col, parent, key in REFERENCES:
        ids = compact[child].groupBy(F.col(col).alias("ref")).agg(F.sum("n").alias("n"))
        keys = tables[parent].select(F.col(key).alias("ref")).distinct().withColumn("hit", F.lit(True))
        checked = ids.join(keys, "ref", "left").select(F.lit(name).alias("reference"), "ref", "n", "hit")
        parts.append(checked)
    allrefs = reduce(DataFrame.unionByName, parts)
    # A reference whose child table is empty still has a row.
    names = tables[REFERENCES[0][1]].sparkSession.createDataFrame(
        [(name,) for name, *_ in REFERENCES], "reference string")
    missing = F.col("hit").isNull() & F.col("n").isNotNull()
    return (names.join(allrefs, "reference", "left").groupBy("reference")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                 F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("bigint").alias("orphans"),
                 F.count_if(missing & F.col("ref").isNotNull()).alias("distinct_orphans")))


def orphan_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`orphan_references` over the deliveries in ``source_dir``."""
    return orphan_references({n: read_source_table(spark, source_dir, n) for n in DATASETS})


@reads("races")
def race_time_parse_failures(races: DataFrame) -> DataFrame:
    """Races whose local start time is not a readable 'HH:mm:ss' clock, with the reason."""
    time = F.col("time")
    reason = (F.when(time.isNull(), "null").when(time == "\\N", "marker").otherwise("invalid"))
    return (races.where(~clock_is_valid(time))
            .select(F.col("raceId").alias("race_id"), "year", "time", reason.alias("reason")))


def delivery_changes(old: DataFrame, new: DataFrame, key: str = "resultId") -> DataFrame:
    """What a new full delivery changes against the old one: rows added, removed and changed.

    Repeated rows count once and null equals null. ``changed_columns`` names the unequal columns in
    alphabetical order. One join on the key compares all columns.
    """
    columns = sorted(c for c in old.columns if c != key)

    def rows(delivery: DataFrame, side: str) -> DataFrame:
        return delivery.dropDuplicates([key]).select(F.col(key).alias("result_id"),
                                                     F.struct(*columns).alias(side))

    unequal = F.array_compact(F.array(*[
        F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns]))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size(unequal) > 0, "changed"))
    return (rows(old, "old").join(rows(new, "new"), "result_id", "full")
            .select("result_id", change.alias("change"),
                    F.when(change == "changed", unequal)
                    .otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .where("change is not null"))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and empty-text counts per column of each table, in schema order.

    Each table is scanned once: one aggregate computes every column's counts, then a stack
    turns the single wide row into one row per column.
    """
    parts = []
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, field in enumerate(df.schema.fields):
            c = F.col(f"`{field.name}`")
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            empty = F.count_if(c == "") if isinstance(field.dataType, StringType) else F.lit(0).cast("bigint")
            aggs.append(empty.alias(f"e{i}"))
        wide = df.agg(*aggs)
        n = len(df.schema.fields)
        stack = "stack({n}, {rows}) AS (ord, column_name, nulls, empties)".format(
            n=n, rows=", ".join(f"{i}, '{f.name}', n{i}, e{i}" for i, f in enumerate(df.schema.fields)))
        long = wide.select("rows", F.expr(stack))
        parts.append(long.select(F.lit(table).alias("table_name"), "column_name", "rows",
                                 "nulls", "empties",
                                 F.try_divide("nulls", "rows").alias("null_rate")))
    return reduce(DataFrame.unionByName, parts)


def null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`null_profile` over the eight deliveries in ``source_dir``."""
    return null_profile({n: read_source_table(spark, source_dir, n) for n in DATASETS})


@reads("drivers")
def namesake_drivers(drivers: DataFrame) -> DataFrame:
    """Full names held by more than one driver id (name-based standings merge them)."""
    named = drivers.select("driverId", full_name(F.col("name")).alias("name")).where(
        F.col("name").isNotNull())
    return (named.groupBy("name")
            .agg(F.count_distinct("driverId").alias("ids"),
                 F.array_sort(F.collect_set("driverId")).alias("driver_ids"))
            .where(F.col("ids") >= 2))


REJECT_REASONS = ("missing_id", "unknown_race", "unknown_driver", "unknown_constructor",
                  "bad_order", "duplicate")


def classify_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                     constructors: DataFrame) -> DataFrame:
    """Every incoming result row with ``status`` and the first failing check as ``reason``.

    Checks, in order: an id is NULL; race, driver or team unknown; positionOrder NULL or below 1;
    a copy of the result id was already accepted (exactly one passing copy per id is valid).
    """
    def known(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.select(F.col(key).alias(f"_{flag}")).distinct().withColumn(flag, F.lit(True))

    checked = (results
               .join(known(races, "raceId", "race_ok"), F.col("raceId") == F.col("_race_ok"), "left")
               .join(known(drivers, "driverId", "driver_ok"),
                     F.col("driverId") == F.col("_driver_ok"), "left")
               .join(known(constructors, "constructorId", "team_ok"),
                     F.col("constructorId") == F.col("_team_ok"), "left"))
    ids = ["resultId", "raceId", "driverId", "constructorId"]
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ids])
    early = (F.when(missing, "missing_id")
             .when(F.col("race_ok").isNull(), "unknown_race")
             .when(F.col("driver_ok").isNull(), "unknown_driver")
             .when(F.col("team_ok").isNull(), "unknown_constructor")
             .when(F.col("positionOrder").isNull() | (F.col("positionOrder") < 1), "bad_order"))
    staged = checked.select(*results.columns, early.alias("early"))
    # Copies of one id are exact duplicates; number the passing copies per id.
    copy_no = F.row_number().over(Window.partitionBy("resultId", "early").orderBy(F.lit(1)))
    reason = F.when(F.col("early").isNotNull(), F.col("early")).when(copy_no > 1, "duplicate")
    out = staged.withColumn("reason", reason).drop("early")
    return out.withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("rejected"))


def validate_and_quarantine_results(spark: SparkSession, source_dir: str,
                                    out_root: str | None = None, as_of=None) -> DataFrame:
    """Split incoming results into the processed results dataset and a quarantine dataset.

    The classified rows are written once; the processed dataset and the
    quarantine are then derived from that stored copy, so the joins run a single time. Returns
    one row per input row: result id, status and reason.
    """
    from pitwall.plans.ingest import to_processed
    from pitwall.sources.datasets import RESULTS

    root = (out_root or new_work_dir(spark, "validated")).rstrip("/")
    tables = {n: read_source_table(spark, source_dir, n)
              for n in ("results", "races", "drivers", "constructors")}
    classified = classify_results(tables["results"], tables["races"], tables["drivers"],
                                  tables["constructors"])
    overwrite_parquet(classified, f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    valid = checked.where(F.col("status") == "valid").select(*tables["results"].columns)
    overwrite_small_partitions(to_processed(valid, RESULTS, as_of), f"{root}/processed/results",
                               *RESULTS.partition_by)
    overwrite_parquet(checked.where(F.col("status") == "rejected").drop("status"),
                      f"{root}/quarantine/results")
    return checked.select(F.col("resultId").alias("result_id"), "status", "reason")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the delivered tables) stating what each job above returns.

DUPLICATE_RESULTS_SQL = r"""
WITH g AS (SELECT resultId, count(*) AS copies FROM results GROUP BY resultId HAVING count(*) >= 2),
v AS (SELECT resultId, count(*) AS versions FROM (SELECT DISTINCT * FROM results) GROUP BY resultId)
SELECT g.resultId AS result_id, g.copies, v.versions = 1 AS identical
FROM g JOIN v ON g.resultId = v.resultId
"""

RESULTS_DEDUPLICATED_SQL = r"""
SELECT DISTINCT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, "number", grid, "position", positionText AS position_text,
       positionOrder AS position_order, points, laps, "time", milliseconds,
       fastestLap AS fastest_lap, "rank", fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, statusId AS status_id
FROM results
"""


def _orphan_sql(name: str, child: str, col: str, parent: str, key: str) -> str:
    return (f"SELECT '{name}' AS reference, count(*) AS \"rows\", "
            f"count(*) FILTER (WHERE p.k IS NULL) AS orphans, "
            f"count(DISTINCT CASE WHEN p.k IS NULL THEN c.{col} END) AS distinct_orphans "
            f"FROM {child} c LEFT JOIN (SELECT DISTINCT {key} AS k FROM {parent}) p "
            f"ON c.{col} = p.k")


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_orphan_sql(*ref) for ref in REFERENCES)

RACE_TIME_PARSE_FAILURES_SQL = r"""
SELECT raceId AS race_id, "year", "time",
       CASE WHEN "time" IS NULL THEN 'null' WHEN "time" = '\N' THEN 'marker' ELSE 'invalid' END
         AS reason
FROM races
WHERE "time" IS NULL
   OR NOT regexp_full_match("time", '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
"""


def _null_profile_sql() -> str:
    parts = []
    for ds in DATASETS.values():
        for field in ds.struct.fields:
            col = f'"{field.name}"'
            empties = (f"count(*) FILTER (WHERE {col} = '')"
                       if isinstance(field.dataType, StringType) else "CAST(0 AS BIGINT)")
            parts.append(
                f"SELECT '{ds.name}' AS table_name, '{field.name}' AS column_name, "
                f"count(*) AS \"rows\", count(*) FILTER (WHERE {col} IS NULL) AS nulls, "
                f"{empties} AS empties, "
                f"count(*) FILTER (WHERE {col} IS NULL) / count(*) AS null_rate FROM {ds.name}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

NAMESAKE_DRIVERS_SQL = r"""
WITH n AS (SELECT driverId,
                  struct_extract("name", 'forename') || ' ' || struct_extract("name", 'surname') AS full_name
           FROM drivers)
SELECT full_name AS "name", count(DISTINCT driverId) AS ids,
       list_sort(list_distinct(list(driverId))) AS driver_ids
FROM n WHERE full_name IS NOT NULL GROUP BY full_name HAVING count(DISTINCT driverId) >= 2
"""

VALIDATE_AND_QUARANTINE_RESULTS_SQL = r"""
WITH c AS (SELECT r.resultId,
  CASE WHEN r.resultId IS NULL OR r.raceId IS NULL OR r.driverId IS NULL OR r.constructorId IS NULL
         THEN 'missing_id'
       WHEN NOT EXISTS (SELECT 1 FROM races x WHERE x.raceId = r.raceId) THEN 'unknown_race'
       WHEN NOT EXISTS (SELECT 1 FROM drivers x WHERE x.driverId = r.driverId) THEN 'unknown_driver'
       WHEN NOT EXISTS (SELECT 1 FROM constructors x WHERE x.constructorId = r.constructorId)
         THEN 'unknown_constructor'
       WHEN r.positionOrder IS NULL OR r.positionOrder < 1 THEN 'bad_order' END AS early
  FROM results r),
d AS (SELECT resultId,
             CASE WHEN early IS NOT NULL THEN early
                  WHEN row_number() OVER (PARTITION BY resultId, early) > 1 THEN 'duplicate' END
               AS reason
      FROM c)
SELECT resultId AS result_id, CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status,
       reason
FROM d
"""
