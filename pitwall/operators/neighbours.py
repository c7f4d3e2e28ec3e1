"""Nearest neighbours by cosine similarity, with an inverted file of centroids.

Vectors are grouped into lists around centroids. Each vector is compared only with the vectors of the
lists whose centroids are nearest to it. How many lists that takes is measured: a sample of vectors is
compared with all others, and enough lists are searched to hold the wanted share of its true neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.graph import cut_lineage

MAX_LISTS = 4096
TRAINING_ROWS_PER_LIST = 50
MEASURED_ROWS = 200
BLOCK_ROWS = 2048  # vectors that are compared with a list at once
BLOCK_VALUES = 4_000_000  # numbers in the vectors that one task holds, on either side


def unit_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, unit) with vectors of length one; those without a direction are left out.

    These are null, empty and zero vectors, and any that hold a null, NaN or infinite value.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    # Scaled by the largest value first, so that no square overflows.
    scaled = F.transform("values", lambda x: x / F.col("largest"))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    return (rows.select(F.col(key).alias("id"), values.alias("values")).where(finite)
            .withColumn("largest", F.array_max(F.transform("values", F.abs))).where("largest > 0")
            .select("id", scaled.alias("scaled")).withColumn("norm", norm)
            .select("id", F.transform("scaled", lambda x: x / F.col("norm")).alias("unit")))


def _top(similarity: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the k largest values of each row."""
    k = min(k, similarity.shape[1])
    columns = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
    return np.repeat(np.arange(len(similarity)), k), columns.ravel()


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The k most similar neighbours of each id, with their rank."""
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _compare(queries: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best pairs of each query with vectors other than itself."""
    if queries.empty or others.empty:
        return pd.DataFrame({"id": [], "neighbour": [], "similarity": []})
    similarity = np.stack(queries["unit"]) @ np.stack(others["unit"]).T
    similarity[queries["id"].to_numpy()[:, None] == others["id"].to_numpy()[None, :]] = -np.inf
    row, column = _top(similarity, k)
    pairs = pd.DataFrame({"id": queries["id"].to_numpy()[row], "neighbour": others["id"].to_numpy()[column],
                          "similarity": similarity[row, column]})
    return pairs[pairs["similarity"] > -np.inf]


def _compare_lists(queries: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best pairs of each query with vectors of the lists that it asks for."""
    lists = dict(list(others.groupby("list")))
    best = [_compare(queries[:0], others, k)]
    for start in range(0, len(queries), BLOCK_ROWS):
        block = queries[start:start + BLOCK_ROWS]
        row = np.repeat(np.arange(len(block)), block["lists"].map(len))
        asked = np.concatenate(block["lists"].to_list())
        pairs = pd.concat([_compare(block.iloc[row[asked == number]], held, k) for number, held in lists.items()]
                          or best)
        best.append(pairs.sort_values("similarity", ascending=False).groupby("id").head(k))
    return pd.concat(best).astype({"id": "int64", "neighbour": "int64", "similarity": "float64"})


def _groups_of_lists(centroids: np.ndarray, sizes: np.ndarray, rows: int) -> np.ndarray:
    """The group of each list: lists that lie in one direction, with about ``rows`` vectors in all."""
    direction = np.linalg.svd(centroids - centroids.mean(axis=0), full_matrices=False)[2][0]
    order = np.argsort(centroids @ direction, kind="stable")
    groups = np.empty(len(centroids), dtype=np.int64)
    groups[order] = (np.cumsum(sizes[order]) - sizes[order]) // rows
    return np.unique(groups, return_inverse=True)[1]


def _lists_by_distance(units: pd.Series, centroids: np.ndarray) -> np.ndarray:
    """The numbers of all lists for each vector, the nearest first."""
    return np.argsort(-(np.stack(units) @ centroids.T), axis=1, kind="stable")


def _centroids(units: DataFrame, rows: int) -> np.ndarray:
    """Centres of a number of lists that grows with the root of the rows, learned from a bounded sample."""
    lists = min(MAX_LISTS, max(1, math.isqrt(rows) // 2))
    if lists == 1:
        return np.ones((1, len(units.first()["unit"])))
    sample = units.where(F.pmod(F.xxhash64("id"), F.lit(rows)) < lists * TRAINING_ROWS_PER_LIST)
    means = KMeans(k=lists, maxIter=10, seed=1, distanceMeasure="cosine", featuresCol="features")
    return np.stack(means.fit(sample.select(array_to_vector("unit").alias("features"))).clusterCenters())


def _lists_to_search(listed: DataFrame, centroids: np.ndarray, k: int, recall: float) -> int:
    """How many lists hold the wanted share of true neighbours, measured on a bounded sample."""
    sample = listed.orderBy(F.xxhash64("id")).limit(MEASURED_ROWS).toPandas()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = _compare(sample, batch, k)
            yield pairs.assign(list=batch.set_index("id")["list"].reindex(pairs["neighbour"]).to_numpy())

    found = listed.mapInPandas(search, "id bigint, neighbour bigint, similarity double, list int")
    places = dict(zip(sample["id"], np.argsort(_lists_by_distance(sample["unit"], centroids), axis=1)))
    needed = sorted(int(places[row["id"]][row["list"]]) + 1 for row in _best(found, k).collect())
    return needed[math.ceil(recall * len(needed)) - 1] if needed else 1


def _rows_by(column: str, rows: DataFrame, numbers: int) -> np.ndarray:
    counts = np.zeros(numbers, dtype=np.int64)
    for number, count in rows.groupBy(column).count().collect():
        counts[number] = count
    return counts


def _neighbours_of_one_length(units: DataFrame, rows: int, k: int, recall: float) -> DataFrame:
    centroids = _centroids(units, rows)

    def own_list(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(list=_lists_by_distance(batch["unit"], centroids)[:, 0])

    listed = cut_lineage(units.mapInPandas(own_list, "id bigint, unit array<double>, list int"))
    sizes = _rows_by("list", listed, len(centroids))
    searched = _lists_to_search(listed, centroids, k, recall)

    # A vector is sent once to each group of lists that it asks, not to each list.
    block_rows = max(BLOCK_ROWS, BLOCK_VALUES // centroids.shape[1])
    groups = _groups_of_lists(centroids, sizes, block_rows)

    def lists_to_ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = _lists_by_distance(batch["unit"], centroids)
                # Where the nearest lists hold too few vectors, more are searched.
                enough = 1 + (np.cumsum(sizes[near], axis=1) <= k).sum(axis=1)
                asked = [of_row[:max(searched, least)] for of_row, least in zip(near, enough)]
                for group in range(groups.max() + 1):
                    lists = [of_row[groups[of_row] == group] for of_row in asked]
                    rows = batch[["id", "unit"]].assign(group=group, lists=lists)
                    yield rows[[len(of_row) > 0 for of_row in lists]]

    queries = listed.mapInPandas(lists_to_ask, "id bigint, unit array<double>, group int, lists array<int>")
    listed = listed.withColumn("group", F.lit(groups.tolist())[F.col("list")].cast("int"))

    # Both sides of a group are cut into blocks, and each two blocks meet in one task.
    def blocks(rows: DataFrame):
        counts = _rows_by("group", rows, groups.max() + 1)
        return F.lit(np.maximum(1, -(-counts // block_rows)).tolist())[F.col("group")].cast("bigint")

    def one(count):
        return F.pmod(F.xxhash64("id"), count)

    def every(count):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1))

    own_blocks, query_blocks = blocks(listed), blocks(queries)
    own = listed.withColumn("block", one(own_blocks)).withColumn("asking", every(query_blocks))
    queries = queries.withColumn("asking", one(query_blocks)).withColumn("block", every(own_blocks))
    key = ["group", "block", "asking"]
    pairs = queries.groupBy(*key).cogroup(own.groupBy(*key)).applyInPandas(
        lambda asking, held: _compare_lists(asking, held, k), "id bigint, neighbour bigint, similarity double")
    return _best(pairs, k)


def nearest_neighbours(rows: DataFrame, key: str, vector: str, k: int = 10, recall: float = 0.98) -> DataFrame:
    """(id, rank, neighbour, similarity): the k most similar vectors of equal length for each vector.

    Keys are unique bigints. About ``recall`` of the true neighbours are found. Each length has lists of
    its own, so there should be few different lengths.
    """
    units = cut_lineage(unit_vectors(rows, key, vector))
    found = units.sparkSession.createDataFrame([], "id bigint, rank int, neighbour bigint, similarity double")
    for length, count in units.groupBy(F.size("unit")).count().collect():
        of_length = units.where(F.size("unit") == length)
        found = found.unionByName(_neighbours_of_one_length(of_length, count, k, recall))
    return found
