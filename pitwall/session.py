"""Session settings and the shared working folder for job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every pitwall job expects; the cluster's own values win where already set.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Small shuffles still use every core, which matters when each row group becomes a file.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Datasets with thousands of partition folders are listed by this many tasks, not one for each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "pitwall",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings and the web UI off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def limit_listing_tasks(spark: SparkSession) -> None:
    """Have the session list datasets with thousands of partition folders in the recommended number of tasks.

    With Spark's own limit there are nearly as many tasks as folders, and starting them takes longer than
    the listing. A lower limit of the session stays.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if int(spark.conf.get(key)) > int(RECOMMENDED_CONF[key]):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is set,
    a folder under the SQL warehouse is used and registered as the checkpoint folder, so that
    ``DataFrame.checkpoint`` works in every job.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/pitwall/{job}-{uuid.uuid4().hex[:12]}"

