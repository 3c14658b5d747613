"""Top-k by total: n descending, then key ascending by code points, nulls last.

Per-group ranking uses `row_number` over a window, which Spark turns into a per-task
group limit before the shuffle. A global top-k first takes the k rows with
`orderBy().limit()` (a bounded per-task heap) and numbers only those k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_order(key: str, total: str = "n") -> list[Column]:
    return [F.col(total).desc_nulls_last(), F.col(key).asc_nulls_last()]


def top_k_per_group(df: DataFrame, groups: list[str], key: str, k: int, total: str = "n") -> DataFrame:
    """Rows ranked 1..k within each group, with an int `rank` column."""
    w = Window.partitionBy(*groups).orderBy(*rank_order(key, total))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_k(df: DataFrame, key: str, k: int, total: str = "n") -> DataFrame:
    """The k largest rows overall, with `rank` 1..k."""
    best = df.orderBy(*rank_order(key, total)).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order(key, total))))
