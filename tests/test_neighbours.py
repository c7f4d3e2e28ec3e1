"""Nearest vectors against comparing all with all."""

import math

import numpy as np
import pytest

from pitwall.operators import neighbours
from pitwall.plans.vectors import nearest_vectors_job
from tests.support import data_dir


def check(found, ids, vectors, k, recall):
    unit = np.array(vectors, dtype=float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    exact = unit @ unit.T
    place = {key: i for i, key in enumerate(ids)}
    others = exact.copy()
    np.fill_diagonal(others, -np.inf)
    least = np.sort(others, axis=1)[:, -min(k, len(ids) - 1)]
    good, rows = 0, {}
    for key, rank, neighbour, similarity in found:
        assert key != neighbour and abs(similarity - exact[place[key], place[neighbour]]) < 1e-5
        good += similarity >= least[place[key]] - 1e-5
        rows.setdefault(key, []).append((rank, -similarity, neighbour))
    assert rows.keys() == set(ids) and good >= recall * len(found)
    for of_key in rows.values():
        of_key.sort()
        assert [r[0] for r in of_key] == list(range(1, min(k, len(ids) - 1) + 1))
        assert [r[1] for r in of_key] == sorted(r[1] for r in of_key) and len({r[2] for r in of_key}) == len(of_key)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_ten_nearest_embeddings(spark, scale):
    folder = data_dir(scale)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])]
    check(nearest_vectors_job(spark, folder).collect(), [r[0] for r in rows], [r[1] for r in rows], 10, 0.95)


def test_blocks_copies_lengths_and_vectors_without_direction(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 7)
    draw = np.random.default_rng(3)
    long = [[float(x) for x in v] for v in draw.normal(size=(90, 5)) + 4 * np.eye(5)[draw.integers(0, 5, 90)]]
    long += [long[0]] * 30 + [[1e300, 1e300, 0.0, 0.0, 0.0]]
    short = [[1.0, 2.0], [2.0, 1.0], [-1.0, 0.5]]
    odd = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    frame = spark.createDataFrame(list(enumerate(long + short + odd)), "key bigint, v array<double>")
    found = neighbours.nearest_neighbours(frame, "key", "v", 4).collect()
    of_long = [r for r in found if r["id"] < len(long)]
    # Scaled down here, as its length is beyond what a double holds.
    check(of_long, range(len(long)), long[:-1] + [[1.0, 1.0, 0.0, 0.0, 0.0]], 4, 0.9)
    check([r for r in found if r["id"] >= len(long)], range(len(long), len(long) + 3), short, 4, 1.0)
    assert neighbours.nearest_neighbours(frame.limit(0), "key", "v").count() == 0


def test_a_vector_is_sent_once_to_each_group_of_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 7)
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 5 * 40)
    sent = []
    monkeypatch.setattr(neighbours, "_rows_by", lambda column, rows, numbers, count=neighbours._rows_by: (
        sent.append((column, numbers, count(column, rows, numbers))) or sent[-1][2]))
    vectors = np.random.default_rng(3).normal(size=(300, 5)).tolist()
    frame = spark.createDataFrame(list(enumerate(vectors)), "key bigint, v array<double>")
    check(neighbours.nearest_neighbours(frame, "key", "v", 4).collect(), range(300), vectors, 4, 0.9)
    groups = [(numbers, counts) for column, numbers, counts in sent if column == "group"]
    assert groups[0][0] > 1 and all(counts.max() <= 300 for _, counts in groups)
