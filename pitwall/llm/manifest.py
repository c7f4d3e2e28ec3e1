"""A Merkle manifest of a dataset, folded with lag and lead windows.

Every row is a leaf. The leaves of a group form a tree of their own, and the roots of the groups form
one more. On each level a node stands at its first leaf, so its siblings stand at fixed distances:
lag and lead columns fetch them, masked by the node's slot in its run and by the run's length, and the
first child of a run hashes the parent. Windows cover a block of leaves at a time. The roots of the
blocks are the leaves of the next tier, so no task sees a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import new_work_dir

FAN_OUT = 3  # children of a node
TIER_LEVELS = 7  # levels that one block covers
HASHED = ("doc_id", "source", "lang", "n_chars", "text")


def _joined(*parts: Column) -> Column:
    return F.concat(*(F.coalesce(p, F.lit("")) for p in parts))


def record_digest(*values: Column) -> Column:
    """SHA-256 of values, each written with its length in bytes; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts)), 256)


def with_places(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place`` (from 0, by ``order``) and ``size`` of each ``tree``.

    Rows are stored once in sorted ranges. Each range is counted, and the counts of earlier ranges
    tell where it starts, so a tree of any size is dealt over many tasks.
    """
    path = new_work_dir(rows.sparkSession, "manifest")
    (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id())
     .write.parquet(path))
    ranged = rows.sparkSession.read.parquet(path)
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
             .select("tree", "part", F.sum("rows").over(whole).alias("size"),
                     (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (ranged.join(parts, ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift"))


def _folded_blocks(nodes: DataFrame, levels: int, fan_out: int) -> DataFrame:
    """Fold each block of nodes; add ``block``, ``path`` (siblings by level) and ``top``.

    A step of the path holds the digests before and after the node in its run. Where a tree already
    has a single node, no step is added. The first node of a block ends with the block's root as its
    ``top``.
    """
    nodes = (nodes.withColumn("block", F.expr(f"place div {fan_out ** levels}"))
             .withColumn("top", F.col("digest")))
    inside = Window.partitionBy("tree", "block").orderBy("place")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for level in range(levels):
        step = fan_out ** level
        count = F.expr(f"(size + {step - 1}) div {step}")  # nodes of the tree on this level
        node = F.expr(f"place div {step}")
        slot = node % fan_out
        stands = (F.col("place") % step == 0) & (count > 1)
        before = [F.when(slot >= k, F.lag("top", k * step).over(inside)) for k in range(fan_out - 1, 0, -1)]
        after = [F.when((slot + k < fan_out) & (node + k < count), F.lead("top", k * step).over(inside))
                 for k in range(1, fan_out)]
        siblings = F.struct(_joined(*before).alias("before"), _joined(*after).alias("after"))
        parent = F.sha2(F.concat("siblings.before", "top", "siblings.after"), 256)
        # Leaves take the siblings of the node above them, which stands at or before them.
        nodes = nodes.withColumn("siblings", F.when(stands, siblings)).withColumns({
            f"step{level}": F.last("siblings", ignorenulls=True).over(so_far),
            "top": F.when(stands & (slot == 0), parent).when(count == 1, F.col("top"))})
    steps = [f"step{level}" for level in range(levels)]
    return nodes.withColumn("path", F.array_compact(F.array(*steps))).drop("siblings", *steps)


def _stored(rows: DataFrame) -> DataFrame:
    path = new_work_dir(rows.sparkSession, "manifest")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def tree_tiers(leaves: DataFrame, levels: int = TIER_LEVELS, fan_out: int = FAN_OUT) -> list[DataFrame]:
    """The leaves (tree, place, size, digest), then the roots of their blocks, and so on.

    The last tier has one row for each tree, with its root.
    """
    tiers, width = [leaves], fan_out ** levels
    while True:
        tiers.append(_stored(
            _folded_blocks(tiers[-1].select("tree", "place", "size", "digest"), levels, fan_out)
            .where(F.col("place") % width == 0)
            .select("tree", F.col("block").alias("place"), F.expr(f"(size + {width - 1}) div {width}").alias("size"),
                    F.col("top").alias("digest"))))
        if tiers[-1].where("size > 1").isEmpty():
            return tiers


def leaf_paths(tiers: list[DataFrame], above: DataFrame, levels: int = TIER_LEVELS,
               fan_out: int = FAN_OUT) -> DataFrame:
    """The first of the ``tiers`` with each leaf's ``path``.

    ``above`` has the tree, the ``path`` from its root on, and other columns that its leaves take over.
    """
    above = above.withColumn("place", F.lit(0).cast("bigint"))
    for nodes in reversed(tiers[:-1]):
        higher = above.withColumnsRenamed({"place": "block", "path": "higher"})
        if nodes is not tiers[0]:
            nodes = nodes.select("tree", "place", "size", "digest")
        above = (_folded_blocks(nodes, levels, fan_out).drop("top").join(higher, ["tree", "block"])
                 .withColumn("path", F.concat("path", "higher")).drop("block", "higher", "size"))
        if nodes is not tiers[0]:
            above = above.drop("digest")
    return above


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(
        F.concat(step["before"], below, step["after"]), 256))


def dataset_manifest(rows: DataFrame, columns: tuple[str, ...] = HASHED, key: str = "doc_id",
                     group: str = "source", received: str | None = None,
                     levels: int = TIER_LEVELS) -> DataFrame:
    """One row per row of ``rows``: key, leaf, path, subroot, root and folded_root.

    A leaf hashes the ``columns``. Leaves are ordered by ``key`` within their ``group``, and groups by
    name; nulls come first in both, and rows with equal keys follow their digests. ``path`` lists what
    stands before and after the leaf's ancestors, and leads from ``leaf`` to ``root``.

    ``received`` names a struct column with ``columns`` as some copy of the dataset holds them.
    ``folded_root`` is then what that copy of the row leads to, and differs from ``root`` if anything
    in it changed. Where the struct is null, and without ``received``, the row itself is folded.

    ``levels`` are folded in one block. Repeated rows are leaves of their own. Other columns are ignored. An empty table gives no rows.
    """
    own = record_digest(*(rows[c] for c in columns))
    copy = (F.when(rows[received].isNotNull(), record_digest(*(rows[received][c] for c in columns)))
            if received else F.lit(None).cast("string"))
    # The rows are read and hashed once; only digests are sorted, dealt and joined.
    leaves = _stored(rows.select(
        F.coalesce(F.concat(F.lit("="), rows[group].cast("string")), F.lit("")).alias("tree"),
        rows[key].alias("key"), own.alias("digest"), F.nullif(copy, own).alias("copy")))
    tiers = tree_tiers(with_places(leaves, "key", "digest"), levels, FAN_OUT)
    groups = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top_tiers = tree_tiers(with_places(groups, "name"), levels, FAN_OUT)
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    top = top_tiers[-1].select("tree", no_steps.alias("path"), F.col("digest").alias("root"))
    subroots = leaf_paths(top_tiers, top, levels, FAN_OUT).select(
        F.col("name").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return leaf_paths(tiers, subroots, levels, FAN_OUT).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "path", "subroot", "root",
        fold(F.coalesce("copy", "digest"), F.col("path")).alias("folded_root"))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)
