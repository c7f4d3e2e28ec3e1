"""Least squares with one value for each member of two groups, solved by conjugate gradients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.graph import cut_lineage


def ridge_effects(cells: DataFrame, penalty: float, precision: float = 1e-6) -> DataFrame:
    """The values that minimise the squared errors of ``value(one) + value(two)`` plus ``penalty``
    times the sum of squared values.

    ``cells`` has one row for each pair (one, two) with ``n`` observations that add up to ``total``.
    The ids of both groups have one type and no value in common. Returns (id, n, effect), each
    effect within ``precision`` of its exact value.

    The work of a round depends on the number of pairs, not of observations. Vectors stay distributed
    with one row for each id, and each round brings back four sums.
    """
    cells = cut_lineage(cells)
    links = cells.select(F.col("one").alias("id"), F.col("two").alias("other"), "n", "total").unionByName(
        cells.select(F.col("two").alias("id"), F.col("one").alias("other"), "n", "total"))
    # residual and direction start at the right-hand side, as all effects start at 0
    state = cut_lineage(links.groupBy("id").agg(F.sum("n").alias("n"), F.sum("total").alias("residual"))
                        .select("id", "n", F.lit(0.0).alias("effect"), "residual",
                                (F.col("residual") / (F.col("n") + penalty)).alias("direction")))
    diagonal = F.col("n") + penalty
    largest = state.agg(F.max(diagonal)).first()[0]
    while largest is not None:
        pull = (links.select("id", "other", F.col("n").alias("weight"))
                .join(state.select(F.col("id").alias("other"), "direction"), "other")
                .groupBy("id").agg(F.sum(F.col("weight") * F.col("direction")).alias("pull")))
        # Not a join: Spark takes a join to be as large as both sides multiplied. Stored states keep that
        # estimate, and joined with what is made from them, its digits would double in every round.
        step = cut_lineage(state.unionByName(pull, allowMissingColumns=True).groupBy("id")
                           .agg(*[F.sum(c).alias(c) for c in ("n", "effect", "residual", "direction", "pull")])
                           .withColumn("image", diagonal * F.col("direction") + F.col("pull")))
        residual, image = F.col("residual"), F.col("image")
        error, energy, mixed, square = step.agg(
            F.sum(residual * residual / diagonal), F.sum(F.col("direction") * image),
            F.sum(residual * image / diagonal), F.sum(image * image / diagonal)).first()
        # No effect is further off than sqrt(error * largest) / penalty.
        if error * largest <= (precision * penalty) ** 2:
            break
        length = error / energy
        left = max(0.0, error - 2 * length * mixed + length * length * square)
        after = residual - length * image
        state = step.select("id", "n", (F.col("effect") + length * F.col("direction")).alias("effect"),
                            after.alias("residual"),
                            (after / diagonal + left / error * F.col("direction")).alias("direction"))
    return state.select("id", "n", "effect")
