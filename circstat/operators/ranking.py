"""Top-k selections that never sort a whole table or a whole group.

A global top-k becomes Spark's ``TakeOrderedAndProject``: every task keeps its
own k best rows and only those meet on one task. A per-group top-k is a rank
filter, which Spark turns into a per-partition group limit before the
shuffle, so at most k rows per group and task move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in column ``rank``."""
    best = df.orderBy(*order).limit(k)
    # At most k rows remain, so one window partition is fine.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 1..k in ``rank``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
