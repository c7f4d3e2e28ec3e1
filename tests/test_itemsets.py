"""Sets of items against counting every subset of every basket."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from pitwall.operators.itemsets import frequent_sets
from pitwall.plans.baskets import parts_bought_together_job
from tests.support import data_dir


def all_subsets(rows, min_baskets):
    baskets = defaultdict(set)
    for basket, item in rows:
        if item is not None:
            baskets[basket].add(item)
    counts = Counter(subset for items in baskets.values() for size in range(2, len(items) + 1)
                     for subset in combinations(sorted(items), size))
    return {subset: n for subset, n in counts.items() if n >= min_baskets}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parts_bought_together(spark, scale):
    folder = data_dir(scale)
    rows = spark.read.parquet(f"{folder}/lineitem.parquet").select("l_orderkey", "l_partkey").collect()
    found = parts_bought_together_job(spark, folder).collect()
    assert len(found) == len({tuple(r["parts"]) for r in found}) > 0
    assert {tuple(r["parts"]): r["orders"] for r in found} == all_subsets(rows, 2)


def test_sets_of_any_size_and_odd_baskets(spark):
    rows = [(b, i) for b, items in enumerate(["abcde", "abcde", "bcdef", "a", "", "ff"]) for i in items] + [(0, None), (7, None)]
    frame = spark.createDataFrame(rows, "basket int, item string")
    for least in (2, 3):
        found = {tuple(r["items"]): r["baskets"] for r in frequent_sets(frame, "basket", "item", least).collect()}
        assert found == all_subsets(rows, least)
    assert frequent_sets(frame.limit(0), "basket", "item", 2).count() == 0
