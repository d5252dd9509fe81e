"""Top-k selections: over a whole table, and within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
    only its own best ``k`` rows, so at most ``k`` rows per task are merged.
    """
    return df.orderBy(*order).limit(k)


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                  rank_column: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_column``.

    A ``row_number`` filtered to ``<= k`` is planned with a partial window group
    limit before the shuffle, so a group holding many rows sends at most ``k``
    rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_column, F.row_number().over(w))
            .where(F.col(rank_column) <= k))
