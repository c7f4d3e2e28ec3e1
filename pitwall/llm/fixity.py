"""Fixity audits of web archives with Merkle trees.

The records of an archive are hashed, records in one range of offsets make a leaf, and neighbouring
ranges are hashed together up to one root for each archive. Two replicas are compared from the roots
down: only branches whose hashes differ are followed, so an intact archive costs one comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import new_work_dir

LEAF_BYTES = 1 << 16
FANOUT = 16


def _records(records: DataFrame) -> DataFrame:
    """Digests of the records; a record stored twice at one place is one row with two copies."""
    return (records.select(F.coalesce("archive", F.lit("")).alias("archive"),
                           F.coalesce("offset", F.lit(-1)).cast("bigint").alias("offset"), "record_id",
                           F.sha2(F.coalesce(F.col("payload").cast("binary"), F.lit(b"")), 256)
                           .alias("digest"))
            .groupBy("archive", "offset", "record_id", "digest").agg(F.count("*").alias("copies"))
            .withColumn("node", F.floor(F.col("offset") / LEAF_BYTES)))


def _leaves(records: DataFrame) -> DataFrame:
    """One hash for each range of offsets.

    Records without a usable offset may all lie in one range, so their hashes are combined by
    exclusive or, which starts before the shuffle and needs no list. Each hash covers the offset.
    """
    parts = [F.bit_xor(F.xxhash64("offset", "record_id", "digest", "copies", F.lit(lane)))
             for lane in range(4)]
    return records.groupBy("archive", "node").agg(
        F.sha2(F.concat_ws(",", F.count("*"), *parts), 256).alias("hash"))


def _parents(nodes: DataFrame) -> DataFrame:
    """One hash for each ``FANOUT`` neighbouring nodes, over their hashes in order."""
    children = F.sort_array(F.collect_list(F.struct("node", "hash")))
    return (nodes.groupBy("archive", F.floor(F.col("node") / FANOUT).alias("parent"))
            .agg(F.sha2(F.to_json(children), 256).alias("hash"))
            .withColumnRenamed("parent", "node"))


def build_tree(records: DataFrame, levels: int, path: str) -> list[DataFrame]:
    """Write the tree of each archive under ``path``; returns the levels from leaves to root."""
    spark = records.sparkSession
    tree = []
    for level in range(levels):
        nodes = _parents(tree[-1]) if level else _leaves(records)
        nodes.write.parquet(f"{path}/level-{level}")
        tree.append(spark.read.parquet(f"{path}/level-{level}"))
    return tree


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas of the same archives.

    Both have archive (text), offset, record_id and payload. Returns archive, offset, record_id and
    status: ``changed`` (other content at the same place), ``missing`` (only in ``primary``) or
    ``extra`` (only in ``replica``).

    Null archives, offsets and payloads count as an empty name, as -1 and as an empty payload, and
    null record ids are equal. Copies of a record at one place must be equally many on both sides. Rows in another order make no
    difference, other columns are ignored, and two empty replicas agree.
    """
    spark = primary.sparkSession
    path = new_work_dir(spark, "fixity")
    sides = []
    for name, records in (("primary", primary), ("replica", replica)):
        _records(records).write.parquet(f"{path}/{name}/records")
        sides.append(spark.read.parquet(f"{path}/{name}/records"))
    last = max(side.agg(F.coalesce(F.max("node"), F.lit(0))).first()[0] for side in sides)
    levels = 1
    while last > 0:  # until one node covers the longest archive
        last, levels = last // FANOUT, levels + 1
    ours, theirs = (build_tree(side, levels, f"{path}/{name}")
                    for name, side in zip(("primary", "replica"), sides))

    def differing(a: DataFrame, b: DataFrame) -> DataFrame:
        """(archive, node) whose hashes differ or which only one side has."""
        b = b.withColumnRenamed("hash", "other")
        return (a.join(b, ["archive", "node"], "full")
                .where(~F.col("hash").eqNullSafe(F.col("other"))).select("archive", "node"))

    wrong = differing(ours[-1], theirs[-1])
    for level in range(levels - 2, -1, -1):
        children = [side[level].withColumn("parent", F.floor(F.col("node") / FANOUT))
                    .join(wrong.withColumnRenamed("node", "parent"), ["archive", "parent"], "left_semi")
                    .drop("parent") for side in (ours, theirs)]
        wrong = differing(*children)

    a, b = (side.join(wrong, ["archive", "node"], "left_semi") for side in sides)
    same = [a[c].eqNullSafe(b[c]) for c in ("archive", "offset", "record_id", "digest", "copies")]
    only_a, only_b = a.join(b, same, "left_anti"), b.join(a, same, "left_anti")
    place = ("archive", "offset", "record_id")
    return (only_a.select(*place, F.lit(1).alias("ours"), F.lit(0).alias("theirs"))
            .unionByName(only_b.select(*place, F.lit(0).alias("ours"), F.lit(1).alias("theirs")))
            .groupBy(*place).agg(F.max("ours").alias("ours"), F.max("theirs").alias("theirs"))
            .select(*place, F.when(F.col("theirs") == 0, "missing").when(F.col("ours") == 0, "extra")
                    .otherwise("changed").alias("status")))


def archive_records(pages: DataFrame, pages_per_archive: int = 1000) -> DataFrame:
    """The response records of crawled pages as they follow each other in archives.

    Each archive holds the pages of one range of page_id. Pages without an id lie in the archive
    ``crawl-none``.
    """
    from pyspark.sql import Window

    payload = F.concat(F.lit("WARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\n\r\n"),
                       F.coalesce("html", F.lit("")), F.lit("\r\n\r\n"))
    rows = pages.select(
        F.concat(F.lit("crawl-"), F.coalesce(F.floor(F.col("page_id") / pages_per_archive)
                                             .cast("string"), F.lit("none"))).alias("archive"),
        F.col("page_id").alias("record_id"), payload.alias("payload"))
    so_far = Window.partitionBy("archive").orderBy("record_id", "payload").rowsBetween(
        Window.unboundedPreceding, -1)
    return rows.withColumn("offset", F.coalesce(F.sum(F.octet_length("payload")).over(so_far), F.lit(0)))
