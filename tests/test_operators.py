"""Reusable operators on small hand-built frames."""

from pyspark.sql import functions as F

from pitwall.operators.graph import star_edges
from pitwall.operators.ranking import top_k_with_ties


def test_top_k_keeps_ties_at_the_cut(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5, 3, 3, 9, 1, 3, None])], "id int, v int")
    got = sorted((r.v, r.place) for r in top_k_with_ties(df, "v", 2, "place").collect())
    assert got == [(1, 1), (3, 2), (3, 2), (3, 2)]


def test_top_k_with_fewer_rows_than_k_and_descending(spark):
    df = spark.createDataFrame([(1, 4), (2, 8), (3, 8)], "id int, v int")
    assert sorted(r.place for r in top_k_with_ties(df, "v", 10, "place").collect()) == [1, 2, 2]
    got = sorted((r.v, r.place) for r in top_k_with_ties(df, "v", 1, "place", descending=True).collect())
    assert got == [(8, 1), (8, 1)]


def test_top_k_on_empty_input(spark):
    df = spark.createDataFrame([], "id int, v int")
    assert top_k_with_ties(df, "v", 3, "place").count() == 0


def test_star_edges_connect_groups_without_pairs(spark):
    members = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "a"), (3, "b"), (5, "b"), (6, "c")],
                                    "node long, grp string")
    edges = {(r.src, r.dst) for r in star_edges(members, "node", "grp").collect()}
    # One spoke per non-hub member, in both directions: 3 for group a, 1 for b, none for c.
    assert edges == {(2, 1), (3, 1), (4, 1), (1, 2), (1, 3), (1, 4), (5, 3), (3, 5)}
