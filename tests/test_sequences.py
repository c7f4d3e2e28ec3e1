"""The blocked running count against a plain Python scan, with one very hot key."""

import random

from pyspark.sql import functions as F

from pitwall.operators.sequences import running_count


def test_running_count_matches_python_scan_with_hot_key(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 else rng.randint(2, 40)  # key 1 holds two thirds of the rows
        rows.append((key, rng.randint(0, 500), i, rng.random() < 0.3))
    df = spark.createDataFrame(rows, "k long, d int, id long, f boolean")
    got = {r.id: r.c for r in running_count(df, "k", ["d", "id"], F.col("f"), "c", blocks=7).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        seen = 0
        for _, _, rid, flag in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            expected[rid] = seen
            seen += flag
    assert got == expected


def test_running_count_treats_null_flags_as_false(spark):
    df = spark.createDataFrame([(1, 1, True), (1, 2, None), (1, 3, True), (1, 4, False)],
                               "k long, d int, f boolean")
    got = [r.c for r in running_count(df, "k", ["d"], F.col("f"), "c", blocks=2).orderBy("d").collect()]
    assert got == [0, 1, 1, 2]
