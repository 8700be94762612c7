"""Deterministic one-row-per-key selection.

``row_number() == 1`` directly above the window lets Spark plan a
WindowGroupLimit: each map task keeps only its best row per key before the
shuffle, so a key holding a large share of the rows moves one row per task
rather than all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  rank_col: str = "_rn") -> DataFrame:
    """Keep the first row of each key under a total order ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) == 1).drop(rank_col))


def all_columns_order(df: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    """A total order over the remaining columns, used as the last tie-break
    so that exact copies collapse and the kept row never depends on input
    order."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in exclude]
