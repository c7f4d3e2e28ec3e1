"""Iterative graph operators on DataFrames: connected components, breadth-first distances and
PageRank-style scores.

Each round is a few joins and aggregations. The per-round state is checkpointed to the cluster's
shared checkpoint folder, which cuts the lineage: plans stay small and a lost executor
recomputes at most one round. Rounds go on until nothing changes, and adaptive execution chooses the joins.
"""

from __future__ import annotations

import itertools

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import checkpoint_root

LABEL_SALTS = 16
SENT_NODES = 1_000_000  # scores of so many nodes take about 30 MB in each executor


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize to the shared checkpoint folder (lineage cut)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class _RoundState:
    """Checkpoint each round's result, so the next round starts from stored rows."""

    def __init__(self) -> None:
        self.rounds = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.rounds += 1
        return cut_lineage(df)


def star_edges(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Undirected edges linking every member of a group to the group's smallest member.

    A star per group connects exactly the same nodes as all pairs within the group, with one
    edge per member instead of one per pair. Returns distinct (src, dst) in both directions.
    """
    hub = memberships.groupBy(group).agg(F.min(node).alias("hub"))
    spokes = (memberships.join(hub, group).where(F.col(node) != F.col("hub"))
              .select(F.col(node).alias("src"), F.col("hub").alias("dst")))
    return spokes.unionByName(spokes.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def triangles(edges: DataFrame) -> DataFrame:
    """Every three nodes of which each two are linked, once: (x, y, z) with signs xy, yz and xz.

    ``edges``: (src, dst, sign), each link once in either direction; turning one round negates its sign.

    Each link is directed from the node with fewer links to the one with more. No node then has more
    outgoing links than the root of twice their number, so a hub never gathers pairs of all its neighbours.
    """
    both = edges.unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), (-F.col("sign")).alias("sign")))
    degree = both.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    src_place = degree.select("src", F.struct("degree", "src").alias("src_place"))
    dst_place = degree.select(F.col("src").alias("dst"), F.struct("degree", "src").alias("dst_place"))
    out = cut_lineage(both.join(src_place, "src").join(dst_place, "dst").where("src_place < dst_place")
                      .select("src", "dst", "dst_place", "sign"))
    near, far = out.toDF("x", "y", "y_place", "xy"), out.toDF("x", "z", "z_place", "xz")
    closing = out.drop("dst_place").toDF("y", "z", "yz")
    return (near.join(far, "x").where("y_place < z_place").join(closing, ["y", "z"])
            .select("x", "y", "z", "xy", "yz", "xz"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes``: one column ``id``; ``edges``: undirected (src, dst) listed in both directions.
    Each round takes the minimum label over a node and its neighbours, then jumps each label to
    its own label's label, which shortens long chains geometrically. Rounds go on until no label
    changes. Returns (id, component).
    """
    edges = cut_lineage(edges.select("src", "dst"))
    labels = cut_lineage(nodes.select("id", F.col("id").alias("label")).distinct())
    while True:
        near = (edges.join(labels, edges["src"] == labels["id"])
                .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("near")))
        stepped = (labels.join(near, "id", "left")
                   .select("id", F.least("label", "near").alias("label"), F.col("label").alias("before")))
        # Most nodes soon share one label. Salts deal its rows to several tasks, and only nodes that
        # point elsewhere can move others.
        hops = (stepped.where("id != label")
                .select(F.col("id").alias("via"), F.col("label").alias("next"),
                        F.explode(F.sequence(F.lit(0), F.lit(LABEL_SALTS - 1))).alias("salt")))
        jumped = (stepped.join(hops, (stepped["label"] == hops["via"])
                               & (F.pmod(F.hash("id"), F.lit(LABEL_SALTS)) == hops["salt"]), "left")
                  .select("id", F.least("label", "next").alias("label"), "before"))
        jumped = cut_lineage(jumped)
        labels = jumped.drop("before")
        if jumped.where("label != before").isEmpty():
            return labels.select("id", F.col("label").alias("component"))


def bipartite_hops(memberships: DataFrame, node: str, group: str, source) -> DataFrame:
    """Shortest number of node-to-node links (shared groups) from ``source`` to every reachable
    node, by breadth-first expansion over the node-group membership table.

    Each round moves the frontier from nodes to their not yet visited groups and on to their not
    yet visited nodes; no node pairs are formed. Returns (node, hops), the source with 0.
    """
    members = cut_lineage(memberships.select(node, group).distinct())
    spark = memberships.sparkSession
    visited_state, groups_state = _RoundState(), _RoundState()
    visited = visited_state.keep(members.where(F.col(node) == F.lit(source)).select(node)
                                 .distinct().withColumn("hops", F.lit(0)))
    frontier = visited.select(node)
    seen_groups = spark.createDataFrame([], members.select(group).schema)
    for hop in itertools.count(1):
        groups = (members.join(frontier, node).select(group).distinct()
                  .join(seen_groups, group, "left_anti"))
        seen_groups = groups_state.keep(seen_groups.unionByName(groups))
        reached = (members.join(groups, group).select(node).distinct()
                   .join(visited.select(node), node, "left_anti"))
        visited = visited_state.keep(visited.unionByName(reached.withColumn("hops", F.lit(hop))))
        frontier = visited.where(F.col("hops") == hop).select(node)
        if frontier.limit(1).count() == 0:
            return visited


def _score_from_behind(base: DataFrame, share: DataFrame, group: str, order: str, node: str,
                       send: bool) -> DataFrame:
    """(node, inflow): for each node, the shares of all members behind it in its groups.

    With ``send``, every task gets all shares, and the rows of ``base`` stay where they are.
    """
    behind = Window.partitionBy(group).orderBy(order).rangeBetween(1, Window.unboundedFollowing)
    return (base.join(F.broadcast(share) if send else share, node)
            .withColumn("inflow", F.sum("share").over(behind)).groupBy(node).agg(F.sum("inflow").alias("inflow")))


def ordered_pagerank(rows: DataFrame, group: str, order: str, node: str, damping: float = 0.85,
                     tol: float = 2e-7, steps: int = 5) -> DataFrame:
    """Stationary scores on the graph where, within each group, every member links to every
    member with a lower ``order`` (one unit of weight per pair and group).

    The weighted links are never materialized. A node's out-weight is the number of members
    ahead of it in each of its groups, and the score flowing into a member is the sum of
    score/out-weight over the members behind it: both are window sums over the group ordered by
    ``order``. Dangling nodes (no one ahead anywhere) spread their score evenly. That adds the same
    amount to every node, as restarts do, so the steps leave it out and the scores are scaled instead.

    ``steps`` steps run between two checkpoints. Returns (node, score), with a sum of 1. Iteration
    stops when no score moves by more than ``tol`` of itself between checkpoints, which leaves each
    score within about that distance of the fixed point.
    """
    ahead = Window.partitionBy(group).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    # Rows stay hash-partitioned by group, so each round's window needs no shuffle of them.
    base = (rows.select(group, order, node).repartition(group)
            .withColumn("ahead", F.count(F.lit(1)).over(ahead))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        members = cut_lineage(base.groupBy(node).agg(F.sum("ahead").alias("out_weight")))
        nodes = members.count()
        restart = (1 - damping) / max(nodes, 1)
        scores = members.withColumn("score", F.lit(restart / (1 - damping)))
        while True:
            moved = scores
            for _ in range(steps):
                share = moved.select(node, F.coalesce(F.try_divide("score", "out_weight"), F.lit(0.0))
                                     .alias("share"))
                inflow = _score_from_behind(base, share, group, order, node, send=nodes <= SENT_NODES)
                moved = members.join(inflow, node, "left").select(
                    node, "out_weight", (F.coalesce("inflow", F.lit(0.0)) * damping + restart).alias("score"))
            moved = cut_lineage(moved.join(scores.select(node, F.col("score").alias("previous")), node))
            change = F.col("score") / F.col("previous")
            total, dangling, least, most = moved.agg(
                F.sum("score"), F.coalesce(F.sum(F.when(F.col("out_weight") == 0, F.col("score"))), F.lit(0.0)),
                F.min(change), F.max(change)).first()
            if total is None:
                return moved.select(node, "score")
            # At the fixed point, what restarts add equals what damping and dangling nodes lose.
            scale = (1 - damping) / ((1 - damping) * total + damping * dangling)
            scores = moved.select(node, "out_weight", (F.col("score") * scale).alias("score"))
            if max(abs(least * scale - 1), abs(most * scale - 1)) <= tol:
                return moved.select(node, (F.col("score") / total).alias("score"))
    finally:
        base.unpersist()
