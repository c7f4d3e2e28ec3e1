"""Driver networks: teammate components, teammate distances and a finishing-order ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.dedupe import unique_results
from pitwall.operators.graph import (bipartite_hops, connected_components, ordered_pagerank,
                                     star_edges, triangles)
from pitwall.plans._jobs import reads


def teammate_memberships(results: DataFrame) -> DataFrame:
    """(driverId, team_race): a driver's entries keyed by (raceId, constructorId)."""
    return (results.select("driverId", F.struct("raceId", "constructorId").alias("team_race"))
            .where(F.col("driverId").isNotNull()).distinct())


@reads("results")
def teammate_components(results: DataFrame) -> DataFrame:
    """Connected networks of drivers linked by ever sharing a team in a race."""
    members = teammate_memberships(results)
    nodes = members.select(F.col("driverId").alias("id")).distinct()
    edges = star_edges(members, "driverId", "team_race")
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "component")
            .select(F.col("id").alias("driver_id"), "component", "size"))


@reads("results")
def degrees_of_separation(results: DataFrame, source: int = 1) -> DataFrame:
    """Teammate links separating each reachable driver from ``source`` (0 for the source)."""
    hops = bipartite_hops(teammate_memberships(results), "driverId", "team_race", source)
    return hops.select(F.col("driverId").alias("driver_id"), F.col("hops").cast("int").alias("hops"))


@reads("results")
def teammate_trios(results: DataFrame) -> DataFrame:
    """Trios of drivers who were all teammates of each other, at any time and in any teams.

    ``circular`` marks those whose duels contradict: each of the three beats exactly one of the others.
    A duel is a race that two drivers entered for one team; more duels won than lost beat a teammate.
    Entries are paired within a team's cars of one race.
    """
    entries = (unique_results(results).groupBy("raceId", "constructorId", "driverId")
               .agg(F.min("positionOrder").alias("place")))
    mate = entries.toDF("raceId", "constructorId", "mate", "mate_place")
    ahead = F.signum(F.sum(F.signum(F.col("mate_place") - F.col("place"))))  # 1 if src wins more duels, -1 if dst does
    links = (entries.join(mate, ["raceId", "constructorId"]).where("driverId < mate")
             .groupBy(F.col("driverId").alias("src"), F.col("mate").alias("dst"))
             .agg(F.coalesce(ahead, F.lit(0.0)).alias("sign")))
    trio = F.array_sort(F.array("x", "y", "z"))
    return triangles(links).select(
        trio[0].alias("driver_a"), trio[1].alias("driver_b"), trio[2].alias("driver_c"),
        F.expr("xy != 0 AND xy = yz AND xz = -xy").alias("circular"))


# Reference SQL (DuckDB): the same by joining all pairs of teammates.
TEAMMATE_TRIOS_SQL = r"""
WITH e AS (SELECT raceId, constructorId, driverId, min(positionOrder) AS place
           FROM (SELECT DISTINCT resultId, raceId, constructorId, driverId, positionOrder FROM results) GROUP BY ALL),
duels AS (SELECT a.driverId AS a, b.driverId AS b, sign(sum(sign(b.place - a.place))) AS won
          FROM e a JOIN e b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
          GROUP BY ALL)
SELECT ab.a AS driver_a, ab.b AS driver_b, bc.b AS driver_c,
       ab.won <> 0 AND ab.won = bc.won AND ac.won = -ab.won AS circular
FROM duels ab JOIN duels bc ON bc.a = ab.b JOIN duels ac ON ac.a = ab.a AND ac.b = bc.b
"""


@reads("results")
def driver_beat_pagerank(results: DataFrame, damping: float = 0.85) -> DataFrame:
    """Stationary score on the 'finished behind' graph, with each driver's place by score.

    In every race each entry links to every entry with a lower positionOrder; the score is
    PageRank with damping 0.85 and even spreading of dangling score. Scores within 1e-12 count
    as equal when placing.
    """
    rows = unique_results(results).select("raceId", "positionOrder", "driverId")
    scores = ordered_pagerank(rows, "raceId", "positionOrder", "driverId", damping)
    # Drivers scoring more than 1e-12 above this one, over the one row per driver.
    higher = F.expr("count(1) OVER (ORDER BY score "
                    "RANGE BETWEEN CAST(1e-12 AS DOUBLE) FOLLOWING AND UNBOUNDED FOLLOWING)")
    return scores.select(F.col("driverId").alias("driver_id"), "score",
                         (higher + 1).cast("int").alias("place"))
