"""Top-k and arg-max reports.

``orderBy(...).limit(k)`` plans as a distributed top-k: each partition keeps its best k
rows and only those meet in the final task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in ``rank_col``."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_group(df: DataFrame, key: str, measure: str, largest: bool = True,
              tie_break: Sequence[Column] | None = None) -> DataFrame:
    """The row with the largest (or smallest) ``measure``; ties go to the smallest key."""
    m = F.col(measure).desc() if largest else F.col(measure).asc()
    ties = list(tie_break) if tie_break else [F.col(key).asc()]
    return df.where(F.col(measure).isNotNull()).orderBy(m, *ties).limit(1)
