"""Season and career analytics over results and races.

Results are deduplicated by resultId first; where a season or career figure needs race facts,
results meet races with an inner join (results of unknown races drop out) unless stated.
Aggregations per driver or team run with map-side partial aggregation, so a driver who enters
nearly every race adds one pre-aggregated row per task, not all of their rows, to a final task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import full_name, rescored_points
from pitwall.operators.dedupe import unique_results
from pitwall.operators.ranking import top_k_with_ties
from pitwall.operators.sequences import running_count
from pitwall.plans._jobs import reads



def _with_races(results: DataFrame, races: DataFrame, cols=("year", "date")) -> DataFrame:
    return unique_results(results).join(races.select("raceId", *cols), "raceId")


def _sum0(col) -> F.Column:
    """Sum of the non-NULL values, 0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0.0))


@reads("results", "races", "drivers")
def driver_career_summary(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """One career line per driver in the drivers table (zeros for drivers without results)."""
    career = (_with_races(results, races).groupBy("driverId")
              .agg(F.count_distinct("raceId").alias("starts"),
                   F.count_if(F.col("position") == 1).alias("wins"),
                   F.count_if(F.col("position").between(1, 3)).alias("podiums"),
                   _sum0(F.col("points").cast("double")).alias("total_points"),
                   F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    people = drivers.select("driverId", full_name(F.col("name")).alias("name"))
    zero = F.lit(0).cast("bigint")
    return (people.join(career, "driverId", "left")
            .select(F.col("driverId").alias("driver_id"), "name",
                    F.coalesce("starts", zero).alias("starts"),
                    F.coalesce("wins", zero).alias("wins"),
                    F.coalesce("podiums", zero).alias("podiums"),
                    F.coalesce("total_points", F.lit(0.0)).alias("total_points"),
                    "first_year", "last_year"))


@reads("results", "races", "constructors")
def constructor_career_summary(results: DataFrame, races: DataFrame,
                               constructors: DataFrame) -> DataFrame:
    """One line per team in the constructors table (zeros for teams without results)."""
    career = (_with_races(results, races).groupBy("constructorId")
              .agg(F.count(F.lit(1)).alias("entries"),
                   F.count_distinct("raceId").alias("races"),
                   F.count_if(F.col("position") == 1).alias("wins"),
                   F.count_if(F.col("position").between(1, 3)).alias("podiums"),
                   _sum0(F.col("points").cast("double")).alias("total_points"),
                   F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    zero = F.lit(0).cast("bigint")
    return (constructors.select("constructorId", "name").join(career, "constructorId", "left")
            .select(F.col("constructorId").alias("constructor_id"), "name",
                    F.coalesce("entries", zero).alias("entries"),
                    F.coalesce("races", zero).alias("races"),
                    F.coalesce("wins", zero).alias("wins"),
                    F.coalesce("podiums", zero).alias("podiums"),
                    F.coalesce("total_points", F.lit(0.0)).alias("total_points"),
                    "first_year", "last_year"))


def season_driver_totals(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per (year, driverId): points (NULLs ignored, 0 if none), wins and distinct races."""
    return (_with_races(results, races, ("year",)).groupBy("year", "driverId")
            .agg(_sum0(F.col("points").cast("double")).alias("total_points"),
                 F.count_if(F.col("position") == 1).alias("wins"),
                 F.count_distinct("raceId").alias("races")))


def rank_seasons(totals: DataFrame) -> DataFrame:
    """Rank drivers within each year by points, then wins (ties share, with gaps)."""
    order = Window.partitionBy("year").orderBy(F.desc("total_points"), F.desc("wins"))
    return totals.withColumn("rank", F.rank().over(order).cast("int"))


@reads("results", "races")
def driver_championship_by_id(results: DataFrame, races: DataFrame) -> DataFrame:
    """Season standings per driver id: sums across teams and never merges namesakes."""
    ranked = rank_seasons(season_driver_totals(results, races))
    return ranked.select("year", F.col("driverId").alias("driver_id"), "total_points", "wins",
                         "races", "rank")


@reads("results", "races")
def grid_to_finish_gain(results: DataFrame, races: DataFrame) -> DataFrame:
    """Places gained from grid to classified finish, per driver and season."""
    finishes = (_with_races(results, races, ("year",))
                .where(F.col("position").isNotNull() & (F.col("grid") > 0))
                .withColumn("gain", F.col("grid") - F.col("position")))
    return (finishes.groupBy("year", "driverId")
            .agg(F.count(F.lit(1)).alias("finishes"),
                 F.sum("gain").cast("bigint").alias("total_gain"),
                 F.avg("gain").alias("avg_gain"), F.max("gain").cast("int").alias("best_gain"))
            .select("year", F.col("driverId").alias("driver_id"), "finishes", "total_gain",
                    "avg_gain", "best_gain"))


@reads("results", "races")
def driver_team_spells(results: DataFrame, races: DataFrame) -> DataFrame:
    """Continuous runs of seasons with one team, per driver (gaps and islands on the year)."""
    seasons = (results.select("raceId", "driverId", "constructorId")
               .join(races.select("raceId", "year"), "raceId")
               .select("driverId", "constructorId", "year").distinct())
    order = Window.partitionBy("driverId", "constructorId").orderBy("year")
    islands = seasons.withColumn("island", F.col("year") - F.row_number().over(order))
    return (islands.groupBy("driverId", "constructorId", "island")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
            .select(F.col("driverId").alias("driver_id"),
                    F.col("constructorId").alias("constructor_id"), "first_year", "last_year",
                    (F.col("last_year") - F.col("first_year") + 1).cast("int").alias("seasons")))


@reads("results", "races")
def win_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Longest run of consecutive starts that were all wins, per winning driver.

    Starts are ordered per driver by race date then race id. Every win carries the number of
    non-winning starts before it; wins sharing that number form one streak. The count is a
    distributed running count, so a driver with a start in nearly every race is spread over
    many tasks, and the streaks themselves are plain aggregations.
    """
    starts = (_with_races(results, races, ("date",)).groupBy("driverId", "raceId", "date")
              .agg(F.max(F.coalesce(F.col("position") == 1, F.lit(False)).cast("int"))
                   .alias("won")))
    numbered = running_count(starts, "driverId", ["date", "raceId"], F.col("won") == 0, "streak")
    streaks = (numbered.where(F.col("won") == 1).groupBy("driverId", "streak")
               .agg(F.count(F.lit(1)).alias("length"), F.min("date").alias("streak_start"),
                    F.max("date").alias("streak_end")))
    best = F.max(F.struct(F.col("length"), -F.col("streak"), F.col("streak_start"),
                          F.col("streak_end")))
    per_driver = streaks.groupBy("driverId").agg(best.alias("best"),
                                                 F.sum("length").alias("wins"))
    return per_driver.select(F.col("driverId").alias("driver_id"),
                             F.col("best.length").alias("longest_streak"),
                             F.col("best.streak_start").alias("streak_start"),
                             F.col("best.streak_end").alias("streak_end"),
                             F.col("wins").cast("bigint").alias("wins"))


def _whole_years(start, end):
    """Whole years from ``start`` to a later ``end`` (anniversaries reached)."""
    before = (F.month(end) * 100 + F.dayofmonth(end)) < (F.month(start) * 100 + F.dayofmonth(start))
    return F.year(end) - F.year(start) - F.when(before, 1).otherwise(0)


@reads("results", "races", "drivers")
def driver_age_at_first_win(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Age of each winning driver at their first win (days and whole years)."""
    wins = (unique_results(results).where(F.col("position") == 1).select("raceId", "driverId")
            .join(races.select("raceId", "date"), "raceId")
            .join(drivers.select("driverId", "dob"), "driverId"))
    first = (wins.groupBy("driverId", "dob")
             .agg(F.min(F.struct("date", "raceId")).alias("first")))
    d = F.col("first.date")
    dob = F.col("dob")
    # Whole years completed, truncated toward zero when the birth date lies after the win.
    years = F.when(d >= dob, _whole_years(dob, d)).otherwise(-_whole_years(d, dob))
    return first.select(F.col("driverId").alias("driver_id"), d.alias("first_win_date"),
                        F.col("first.raceId").alias("first_win_race"),
                        F.datediff(d, dob).cast("int").alias("age_days"),
                        years.cast("int").alias("age_years"))


@reads("results", "races", "drivers")
def youngest_winners(results: DataFrame, races: DataFrame, drivers: DataFrame,
                     k: int = 10) -> DataFrame:
    """The ``k`` youngest race winners at their first win, with ties at the cut."""
    ages = driver_age_at_first_win(results, races, drivers).where(F.col("age_days").isNotNull())
    return top_k_with_ties(ages, "age_days", k, "place").select(
        "place", "driver_id", "age_days", "first_win_date")


@reads("results", "races")
def rescored_champions(results: DataFrame, races: DataFrame) -> DataFrame:
    """Season champions on the modern points scale, beside their actual place in that season."""
    totals = (_with_races(results, races, ("year",)).groupBy("year", "driverId")
              .agg(F.sum(rescored_points(F.col("position"))).cast("bigint").alias("rescored_points"),
                   _sum0(F.col("points").cast("double")).alias("original_points")))
    season = Window.partitionBy("year")
    ranked = (totals
              .withColumn("best", F.max("rescored_points").over(season))
              .withColumn("original_place", F.rank().over(
                  season.orderBy(F.desc("original_points"))).cast("int")))
    return (ranked.where(F.col("rescored_points") == F.col("best"))
            .select("year", F.col("driverId").alias("driver_id"), "rescored_points",
                    "original_points", "original_place"))


DECADES = tuple(range(1950, 2030, 10))


@reads("results", "races", "constructors")
def podium_counts_by_decade(results: DataFrame, races: DataFrame,
                            constructors: DataFrame) -> DataFrame:
    """Podiums per team with one column per decade (conditional aggregation, one pass)."""
    podiums = (_with_races(results, races, ("year",)).where(F.col("position").between(1, 3))
               .join(constructors.select("constructorId", "name"), "constructorId")
               .withColumn("decade", F.floor(F.col("year") / 10) * 10))
    cols = [F.count_if(F.col("decade") == d).alias(f"d{d}") for d in DECADES]
    counted = podiums.groupBy("constructorId", "name").agg(*cols)
    total = sum((F.col(f"d{d}") for d in DECADES), F.lit(0).cast("bigint"))
    return counted.select(F.col("constructorId").alias("constructor_id"), "name",
                          *[f"d{d}" for d in DECADES], total.alias("total"))


@reads("results", "races", "drivers")
def points_rollup_nationality_year(results: DataFrame, races: DataFrame,
                                   drivers: DataFrame) -> DataFrame:
    """Points by nationality and season with per-nationality subtotals and a grand total."""
    rows = (_with_races(results, races, ("year",))
            .join(drivers.select("driverId", "nationality"), "driverId"))
    rolled = rows.rollup("nationality", "year").agg(
        _sum0(F.col("points").cast("double")).alias("points"), F.count(F.lit(1)).alias("results"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "year").when(F.col("gid") == 1, "nationality")
             .otherwise("all"))
    return rolled.select("nationality", "year", level.alias("level"), "points", "results")


def _driver_dates(results: DataFrame, races: DataFrame) -> DataFrame:
    return (_with_races(results, races).groupBy("year", "driverId", "date")
            .agg(_sum0(F.col("points").cast("double")).alias("points_on_date"),
                 F.count_distinct("raceId").alias("races_on_date")))


@reads("results", "races")
def championship_running_totals(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's cumulative season points after every date they raced."""
    upto = (Window.partitionBy("year", "driverId").orderBy("date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_driver_dates(results, races)
            .select("year", F.col("driverId").alias("driver_id"), "date", "points_on_date",
                    F.sum("points_on_date").over(upto).alias("running_points"),
                    F.sum("races_on_date").over(upto).cast("bigint").alias("races_so_far")))


@reads("results", "races")
def championship_leader_by_round(results: DataFrame, races: DataFrame) -> DataFrame:
    """The championship leader(s) after each race date of every season.

    A driver's total stays current until their next race date, so it is spread over the season's race
    dates up to then, and the best total of each date leads. Deductions may lower a total. A season
    has a few dozen dates, which bounds the spread rows of one driver.
    """
    by_driver = Window.partitionBy("year", "driverId").orderBy("date")
    upto = by_driver.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on_dates = _driver_dates(results, races)
    dates = on_dates.groupBy("year").agg(F.collect_set("date").alias("dates"))
    totals = on_dates.select("year", "driverId", F.col("date").alias("since"),
                             F.sum("points_on_date").over(upto).alias("leader_points"),
                             F.lead("date").over(by_driver).alias("until"))
    current = totals.join(dates, "year").select(
        "year", "driverId", "leader_points", F.explode(F.filter("dates", lambda d: (
            (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until")))))).alias("date"))
    best = current.groupBy("year", "date").agg(F.max("leader_points").alias("leader_points"))
    return current.join(best, ["year", "date", "leader_points"]).select(
        "year", "date", F.col("driverId").alias("driver_id"), "leader_points")


@reads("results", "races")
def constructor_points_share(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each team's share of all points scored in a season."""
    team = (_with_races(results, races, ("year",)).groupBy("year", "constructorId")
            .agg(_sum0(F.col("points").cast("double")).alias("team_points")))
    season = F.sum("team_points").over(Window.partitionBy("year"))
    shared = team.withColumn("season_points", season)
    return shared.select("year", F.col("constructorId").alias("constructor_id"), "team_points",
                         "season_points",
                         F.when(F.col("season_points") != 0,
                                F.col("team_points") / F.col("season_points")).alias("share"))


@reads("results", "races")
def dnf_rate_by_constructor(results: DataFrame, races: DataFrame) -> DataFrame:
    """Share of each team's entries per season that were not classified."""
    return (_with_races(results, races, ("year",)).groupBy("year", "constructorId")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_if(F.col("position").isNull()).alias("not_classified"))
            .select("year", F.col("constructorId").alias("constructor_id"), "entries",
                    "not_classified", (F.col("not_classified") / F.col("entries")).alias("rate")))


@reads("results", "races")
def race_winning_margins(results: DataFrame, races: DataFrame) -> DataFrame:
    """Margin between winner and runner-up total race times, for races where both are unique."""
    def side(p: int):
        one = F.col("position") == p
        return [F.count_if(one).alias(f"n{p}"),
                F.count_if(one & F.col("milliseconds").isNotNull()).alias(f"t{p}"),
                F.max(F.when(one, F.col("milliseconds"))).alias(f"ms{p}"),
                F.max(F.when(one, F.col("driverId"))).alias(f"d{p}")]
    per_race = unique_results(results).groupBy("raceId").agg(*side(1), *side(2))
    ok = ((F.col("n1") == 1) & (F.col("t1") == 1) & (F.col("n2") == 1) & (F.col("t2") == 1))
    return (per_race.where(ok).join(races.select("raceId", "year"), "raceId", "left")
            .select(F.col("raceId").alias("race_id"), "year", F.col("d1").alias("winner_id"),
                    F.col("d2").alias("runner_up_id"),
                    (F.col("ms2") - F.col("ms1")).cast("int").alias("margin_ms")))


@reads("races")
def season_calendar(races: DataFrame) -> DataFrame:
    """Per season: races, distinct circuits, first and last race dates, highest round."""
    return (races.groupBy("year")
            .agg(F.count(F.lit(1)).alias("races"), F.count_distinct("circuitId").alias("circuits"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.max("round").alias("max_round")))


@reads("races", "circuits")
def circuit_usage(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """How often and over which years each circuit hosted races (circuits without races: 0)."""
    used = races.groupBy("circuitId").agg(F.count(F.lit(1)).alias("races"),
                                          F.min("year").alias("first_year"),
                                          F.max("year").alias("last_year"))
    return (circuits.select("circuitId", "name", "country").join(used, "circuitId", "left")
            .select(F.col("circuitId").alias("circuit_id"), "name", "country",
                    F.coalesce("races", F.lit(0).cast("bigint")).alias("races"),
                    "first_year", "last_year"))


@reads("results", "races")
def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Head-to-head finishing record of each teammate pair per season and team.

    The output grain is the teammate pair, so entries are paired within (race, team), whose size
    is the team's car count. Each driver's best entry per race and team is taken first.
    """
    entry = (unique_results(results).groupBy("raceId", "constructorId", "driverId")
             .agg(F.min("positionOrder").alias("order")))
    a = entry.select("raceId", "constructorId", F.col("driverId").alias("driver_a"),
                     F.col("order").alias("order_a"))
    b = entry.select("raceId", "constructorId", F.col("driverId").alias("driver_b"),
                     F.col("order").alias("order_b"))
    pairs = (a.join(b, ["raceId", "constructorId"]).where(F.col("driver_a") < F.col("driver_b"))
             .join(races.select("raceId", "year"), "raceId"))
    return (pairs.groupBy("year", "constructorId", "driver_a", "driver_b")
            .agg(F.count(F.lit(1)).alias("races_together"),
                 F.count_if(F.col("order_a") < F.col("order_b")).alias("a_ahead"),
                 F.count_if(F.col("order_b") < F.col("order_a")).alias("b_ahead"))
            .select("year", F.col("constructorId").alias("constructor_id"), "driver_a",
                    "driver_b", "races_together", "a_ahead", "b_ahead"))



@reads("results", "races")
def constructor_reliability_by_circuit(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per circuit and team over all seasons: entries, entries not classified and their share.

    Shows circuits that are hard on a team's cars. Results are deduplicated by result id and
    meet races for the circuit; results of unknown races drop out.
    """
    rows = _with_races(results, races, ("circuitId",))
    return (rows.groupBy("circuitId", "constructorId")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_if(F.col("position").isNull()).alias("not_classified"))
            .select(F.col("circuitId").alias("circuit_id"),
                    F.col("constructorId").alias("constructor_id"), "entries", "not_classified",
                    (F.col("not_classified") / F.col("entries")).alias("rate")))


@reads("results", "pit_stops")
def pit_strategy_outcomes(results: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Per race and number of pit stops: classified finishers, their mean and best places gained.

    A finisher's stop count is the number of distinct stops recorded for the driver in that race
    (0 when none). Only classified finishes with a grid slot (grid > 0) count; several results of
    one driver in a race each count.
    """
    stops = (pit_stops.groupBy("raceId", "driverId").agg(F.count_distinct("stop").alias("stops")))
    finishes = (unique_results(results)
                .where(F.col("position").isNotNull() & (F.col("grid") > 0))
                .join(stops, ["raceId", "driverId"], "left")
                .withColumn("stops", F.coalesce("stops", F.lit(0)).cast("int"))
                .withColumn("gain", F.col("grid") - F.col("position")))
    return (finishes.groupBy("raceId", "stops")
            .agg(F.count(F.lit(1)).alias("finishers"), F.avg("gain").alias("avg_gain"),
                 F.max("gain").cast("int").alias("best_gain"))
            .select(F.col("raceId").alias("race_id"), "stops", "finishers", "avg_gain",
                    "best_gain"))

# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the delivered tables) stating what each job above returns.
# RR: distinct results with their race's year and date (results of unknown races dropped).

_RR = r"""rr AS (SELECT DISTINCT r.*, ra."year" AS "year", ra."date" AS "date"
       FROM results r JOIN races ra ON r.raceId = ra.raceId)"""

_FULL_NAME = """struct_extract(d."name", 'forename') || ' ' || struct_extract(d."name", 'surname')"""

DRIVER_CAREER_SUMMARY_SQL = rf"""
WITH {_RR},
c AS (SELECT driverId, count(DISTINCT raceId) AS starts,
             count(*) FILTER (WHERE "position" = 1) AS wins,
             count(*) FILTER (WHERE "position" BETWEEN 1 AND 3) AS podiums,
             coalesce(sum(points), 0) AS total_points,
             min("year") AS first_year, max("year") AS last_year
      FROM rr GROUP BY driverId)
SELECT d.driverId AS driver_id, {_FULL_NAME} AS "name",
       coalesce(c.starts, 0) AS starts, coalesce(c.wins, 0) AS wins,
       coalesce(c.podiums, 0) AS podiums, CAST(coalesce(c.total_points, 0) AS DOUBLE) AS total_points,
       c.first_year, c.last_year
FROM drivers d LEFT JOIN c ON c.driverId = d.driverId
"""

CONSTRUCTOR_CAREER_SUMMARY_SQL = rf"""
WITH {_RR},
c AS (SELECT constructorId, count(*) AS entries, count(DISTINCT raceId) AS races,
             count(*) FILTER (WHERE "position" = 1) AS wins,
             count(*) FILTER (WHERE "position" BETWEEN 1 AND 3) AS podiums,
             coalesce(sum(points), 0) AS total_points,
             min("year") AS first_year, max("year") AS last_year
      FROM rr GROUP BY constructorId)
SELECT t.constructorId AS constructor_id, t."name", coalesce(c.entries, 0) AS entries,
       coalesce(c.races, 0) AS races, coalesce(c.wins, 0) AS wins,
       coalesce(c.podiums, 0) AS podiums, CAST(coalesce(c.total_points, 0) AS DOUBLE) AS total_points,
       c.first_year, c.last_year
FROM constructors t LEFT JOIN c ON c.constructorId = t.constructorId
"""

DRIVER_CHAMPIONSHIP_BY_ID_SQL = rf"""
WITH {_RR},
t AS (SELECT "year", driverId, CAST(coalesce(sum(points), 0) AS DOUBLE) AS total_points,
             count(*) FILTER (WHERE "position" = 1) AS wins, count(DISTINCT raceId) AS races
      FROM rr GROUP BY "year", driverId)
SELECT "year", driverId AS driver_id, total_points, wins, races,
       CAST(rank() OVER (PARTITION BY "year" ORDER BY total_points DESC, wins DESC) AS INTEGER) AS "rank"
FROM t
"""

GRID_TO_FINISH_GAIN_SQL = rf"""
WITH {_RR},
f AS (SELECT "year", driverId, grid - "position" AS gain FROM rr
      WHERE "position" IS NOT NULL AND grid > 0)
SELECT "year", driverId AS driver_id, count(*) AS finishes, CAST(sum(gain) AS BIGINT) AS total_gain,
       avg(gain) AS avg_gain, CAST(max(gain) AS INTEGER) AS best_gain
FROM f GROUP BY "year", driverId
"""

DRIVER_TEAM_SPELLS_SQL = r"""
WITH s AS (SELECT DISTINCT r.driverId, r.constructorId, ra."year"
           FROM results r JOIN races ra ON r.raceId = ra.raceId),
i AS (SELECT *, "year" - row_number() OVER (PARTITION BY driverId, constructorId ORDER BY "year") AS g
      FROM s)
SELECT driverId AS driver_id, constructorId AS constructor_id, min("year") AS first_year,
       max("year") AS last_year, CAST(max("year") - min("year") + 1 AS INTEGER) AS seasons
FROM i GROUP BY driverId, constructorId, g
"""

WIN_STREAKS_SQL = rf"""
WITH {_RR},
s AS (SELECT driverId, raceId, "date", max(CASE WHEN "position" = 1 THEN 1 ELSE 0 END) AS won
      FROM rr GROUP BY driverId, raceId, "date"),
g AS (SELECT *, sum(1 - won) OVER (PARTITION BY driverId ORDER BY "date", raceId
                                   ROWS UNBOUNDED PRECEDING) AS grp FROM s),
st AS (SELECT driverId, grp, count(*) AS len, min("date") AS sdate, max("date") AS edate
       FROM g WHERE won = 1 GROUP BY driverId, grp),
o AS (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY len DESC, grp) AS rn,
             sum(len) OVER (PARTITION BY driverId) AS total FROM st)
SELECT driverId AS driver_id, len AS longest_streak, sdate AS streak_start, edate AS streak_end,
       CAST(total AS BIGINT) AS wins
FROM o WHERE rn = 1
"""

DRIVER_AGE_AT_FIRST_WIN_SQL = r"""
WITH w AS (SELECT DISTINCT r.driverId, r.raceId, ra."date", d.dob
           FROM results r JOIN races ra ON r.raceId = ra.raceId
           JOIN drivers d ON d.driverId = r.driverId WHERE r."position" = 1),
f AS (SELECT driverId, any_value(dob) AS dob, min("date") AS first_win_date FROM w GROUP BY driverId)
SELECT f.driverId AS driver_id, f.first_win_date,
       (SELECT min(raceId) FROM w WHERE w.driverId = f.driverId AND w."date" = f.first_win_date)
         AS first_win_race,
       CAST(date_diff('day', f.dob, f.first_win_date) AS INTEGER) AS age_days,
       CAST(date_sub('year', f.dob, f.first_win_date) AS INTEGER) AS age_years
FROM f
"""

YOUNGEST_WINNERS_SQL = r"""
WITH w AS (SELECT DISTINCT r.driverId, ra."date", d.dob
           FROM results r JOIN races ra ON r.raceId = ra.raceId
           JOIN drivers d ON d.driverId = r.driverId WHERE r."position" = 1),
f AS (SELECT driverId, any_value(dob) AS dob, min("date") AS first_win_date FROM w GROUP BY driverId),
a AS (SELECT driverId, first_win_date, CAST(date_diff('day', dob, first_win_date) AS INTEGER) AS age_days
      FROM f WHERE dob IS NOT NULL),
k AS (SELECT *, CAST(rank() OVER (ORDER BY age_days) AS INTEGER) AS place FROM a)
SELECT place, driverId AS driver_id, age_days, first_win_date FROM k WHERE place <= 10
"""

RESCORED_CHAMPIONS_SQL = rf"""
WITH {_RR},
t AS (SELECT "year", driverId,
             CAST(sum(CASE "position" WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12
                      WHEN 5 THEN 10 WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2
                      WHEN 10 THEN 1 ELSE 0 END) AS BIGINT) AS rescored_points,
             CAST(coalesce(sum(points), 0) AS DOUBLE) AS original_points
      FROM rr GROUP BY "year", driverId),
k AS (SELECT *, max(rescored_points) OVER (PARTITION BY "year") AS best,
             CAST(rank() OVER (PARTITION BY "year" ORDER BY original_points DESC) AS INTEGER)
               AS original_place
      FROM t)
SELECT "year", driverId AS driver_id, rescored_points, original_points, original_place
FROM k WHERE rescored_points = best
"""

PODIUM_COUNTS_BY_DECADE_SQL = rf"""
WITH {_RR},
p AS (SELECT rr.constructorId, c."name", (rr."year" // 10) * 10 AS decade
      FROM rr JOIN constructors c ON c.constructorId = rr.constructorId
      WHERE rr."position" BETWEEN 1 AND 3)
SELECT constructorId AS constructor_id, "name",
       count(*) FILTER (WHERE decade = 1950) AS d1950, count(*) FILTER (WHERE decade = 1960) AS d1960,
       count(*) FILTER (WHERE decade = 1970) AS d1970, count(*) FILTER (WHERE decade = 1980) AS d1980,
       count(*) FILTER (WHERE decade = 1990) AS d1990, count(*) FILTER (WHERE decade = 2000) AS d2000,
       count(*) FILTER (WHERE decade = 2010) AS d2010, count(*) FILTER (WHERE decade = 2020) AS d2020,
       count(*) FILTER (WHERE decade BETWEEN 1950 AND 2020) AS total
FROM p GROUP BY constructorId, "name"
"""

POINTS_ROLLUP_NATIONALITY_YEAR_SQL = rf"""
WITH {_RR},
x AS (SELECT d.nationality, rr."year", rr.points FROM rr JOIN drivers d ON d.driverId = rr.driverId)
SELECT nationality, "year",
       CASE grouping(nationality, "year") WHEN 0 THEN 'year' WHEN 1 THEN 'nationality' ELSE 'all' END
         AS "level",
       CAST(coalesce(sum(points), 0) AS DOUBLE) AS points, count(*) AS results
FROM x GROUP BY ROLLUP (nationality, "year")
"""

CHAMPIONSHIP_RUNNING_TOTALS_SQL = rf"""
WITH {_RR},
dd AS (SELECT "year", driverId, "date", CAST(coalesce(sum(points), 0) AS DOUBLE) AS p,
              count(DISTINCT raceId) AS n
       FROM rr GROUP BY "year", driverId, "date")
SELECT a."year", a.driverId AS driver_id, a."date", a.p AS points_on_date,
       sum(b.p) AS running_points, CAST(sum(b.n) AS BIGINT) AS races_so_far
FROM dd a JOIN dd b ON a."year" = b."year" AND a.driverId = b.driverId AND b."date" <= a."date"
GROUP BY a."year", a.driverId, a."date", a.p
"""

CHAMPIONSHIP_LEADER_BY_ROUND_SQL = rf"""
WITH {_RR},
dates AS (SELECT DISTINCT "year", "date" FROM rr),
tot AS (SELECT d."year", d."date", r.driverId, CAST(coalesce(sum(r.points), 0) AS DOUBLE) AS total
        FROM dates d JOIN rr r ON r."year" = d."year" AND r."date" <= d."date"
        GROUP BY d."year", d."date", r.driverId),
m AS (SELECT *, max(total) OVER (PARTITION BY "year", "date") AS mx FROM tot)
SELECT "year", "date", driverId AS driver_id, total AS leader_points FROM m WHERE total = mx
"""

CONSTRUCTOR_POINTS_SHARE_SQL = rf"""
WITH {_RR},
t AS (SELECT "year", constructorId, CAST(coalesce(sum(points), 0) AS DOUBLE) AS team_points
      FROM rr GROUP BY "year", constructorId),
s AS (SELECT *, sum(team_points) OVER (PARTITION BY "year") AS season_points FROM t)
SELECT "year", constructorId AS constructor_id, team_points, season_points,
       CASE WHEN season_points <> 0 THEN team_points / season_points END AS share
FROM s
"""

DNF_RATE_BY_CONSTRUCTOR_SQL = rf"""
WITH {_RR}
SELECT "year", constructorId AS constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE "position" IS NULL) AS not_classified,
       count(*) FILTER (WHERE "position" IS NULL) / count(*) AS rate
FROM rr GROUP BY "year", constructorId
"""

RACE_WINNING_MARGINS_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM results),
w AS (SELECT raceId,
             count(*) FILTER (WHERE "position" = 1) AS n1,
             count(*) FILTER (WHERE "position" = 1 AND milliseconds IS NOT NULL) AS t1,
             max(CASE WHEN "position" = 1 THEN milliseconds END) AS ms1,
             max(CASE WHEN "position" = 1 THEN driverId END) AS d1,
             count(*) FILTER (WHERE "position" = 2) AS n2,
             count(*) FILTER (WHERE "position" = 2 AND milliseconds IS NOT NULL) AS t2,
             max(CASE WHEN "position" = 2 THEN milliseconds END) AS ms2,
             max(CASE WHEN "position" = 2 THEN driverId END) AS d2
      FROM u GROUP BY raceId)
SELECT w.raceId AS race_id, ra."year", d1 AS winner_id, d2 AS runner_up_id,
       CAST(ms2 - ms1 AS INTEGER) AS margin_ms
FROM w LEFT JOIN races ra ON ra.raceId = w.raceId
WHERE n1 = 1 AND t1 = 1 AND n2 = 1 AND t2 = 1
"""

SEASON_CALENDAR_SQL = r"""
SELECT "year", count(*) AS races, count(DISTINCT circuitId) AS circuits,
       min("date") AS first_date, max("date") AS last_date, max("round") AS max_round
FROM races GROUP BY "year"
"""

CIRCUIT_USAGE_SQL = r"""
SELECT c.circuitId AS circuit_id, c."name", c.country, count(r.raceId) AS races,
       min(r."year") AS first_year, max(r."year") AS last_year
FROM circuits c LEFT JOIN races r ON r.circuitId = c.circuitId
GROUP BY c.circuitId, c."name", c.country
"""

TEAMMATE_HEAD_TO_HEAD_SQL = r"""
WITH e AS (SELECT raceId, constructorId, driverId, min(positionOrder) AS o
           FROM (SELECT DISTINCT * FROM results) GROUP BY raceId, constructorId, driverId)
SELECT ra."year", a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(DISTINCT a.raceId) AS races_together,
       count(*) FILTER (WHERE a.o < b.o) AS a_ahead, count(*) FILTER (WHERE b.o < a.o) AS b_ahead
FROM e a JOIN e b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
                 AND a.driverId < b.driverId
JOIN races ra ON ra.raceId = a.raceId
GROUP BY ra."year", a.constructorId, a.driverId, b.driverId
"""

CONSTRUCTOR_RELIABILITY_BY_CIRCUIT_SQL = rf"""
WITH {_RR}
SELECT ra.circuitId AS circuit_id, rr.constructorId AS constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE rr."position" IS NULL) AS not_classified,
       count(*) FILTER (WHERE rr."position" IS NULL) / count(*) AS rate
FROM rr JOIN races ra ON ra.raceId = rr.raceId
GROUP BY ra.circuitId, rr.constructorId
"""

PIT_STRATEGY_OUTCOMES_SQL = r"""
WITH s AS (SELECT raceId, driverId, count(DISTINCT stop) AS stops FROM pit_stops
           GROUP BY raceId, driverId),
f AS (SELECT r.raceId, CAST(coalesce(s.stops, 0) AS INTEGER) AS stops, r.grid - r."position" AS gain
      FROM (SELECT DISTINCT * FROM results) r
      LEFT JOIN s ON s.raceId = r.raceId AND s.driverId = r.driverId
      WHERE r."position" IS NOT NULL AND r.grid > 0)
SELECT raceId AS race_id, stops, count(*) AS finishers, avg(gain) AS avg_gain,
       CAST(max(gain) AS INTEGER) AS best_gain
FROM f GROUP BY raceId, stops
"""
