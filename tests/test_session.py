"""Working folders live inside the session's shared checkpoint folder and never collide."""

from pitwall.session import checkpoint_root, limit_listing_tasks, new_work_dir


def test_work_dirs_are_unique_and_inside_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second
    assert first.startswith(root + "/pitwall/job-") and second.startswith(root + "/pitwall/job-")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_many_folders_are_listed_by_few_tasks(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    try:
        for given, expected in (("10000", "200"), ("50", "50")):
            spark.conf.set(key, given)
            limit_listing_tasks(spark)
            assert spark.conf.get(key) == expected
    finally:
        spark.conf.set(key, before)
