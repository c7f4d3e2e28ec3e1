"""Ranking operators: top-k with ties, without a global sort of the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value_col: str, k: int, place_col: str = "place",
                    descending: bool = False) -> DataFrame:
    """Rows whose value ranks within the first ``k``, with all rows tied at the cut.

    The cut value is found with a distributed top-k (each partition keeps its own k best rows),
    so the input is never sorted or gathered as a whole. ``place`` = 1 + number of rows with a
    strictly better value; it is computed over the kept rows only, which include every row that
    beats the cut.
    """
    value = F.col(value_col)
    order = value.desc() if descending else value.asc()
    best_k = df.where(value.isNotNull()).orderBy(order).limit(k)
    cut = (best_k.agg(F.min(value) if descending else F.max(value))).scalar()
    kept = df.where(value >= cut) if descending else df.where(value <= cut)
    return kept.withColumn(place_col, F.rank().over(Window.orderBy(order)).cast("int"))
