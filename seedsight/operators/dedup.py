"""Keep one row per key: the earliest delivery or the latest snapshot.

Both use ``row_number() = 1`` over a window partitioned by the key.  Spark
plans that as a partial per-partition group limit before the shuffle, so a
key with many repeated copies is cut to one row on the map side and never
piles up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def earliest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``.  Rows equal
    in key and ``order_col`` must be copies, so the choice is unique."""
    return _first_per_key(df, keys, [F.col(order_col).asc_nulls_last()])


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the largest ``order_col``."""
    return _first_per_key(df, keys, [F.col(order_col).desc_nulls_last()])
