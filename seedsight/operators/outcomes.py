"""Seed gaps, upset flags and outcome rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedsight.functions.numeric import ratio

MIN_GAP = 1


def flag_upsets(df: DataFrame, w_seed: str = "WSeed", l_seed: str = "LSeed", gap: int = MIN_GAP) -> DataFrame:
    """``SeedDiff = |WSeed - LSeed|``; ``Upset = 1`` when the winner had the
    larger seed number and the gap exceeds ``gap``, else 0 (also when a seed
    is missing, where SeedDiff is null)."""
    seed_diff = F.abs(F.col(w_seed) - F.col(l_seed))
    upset = F.when((F.col(w_seed) > F.col(l_seed)) & (seed_diff > gap), F.lit(1)).otherwise(F.lit(0))
    return df.withColumn("SeedDiff", seed_diff).withColumn("Upset", upset.cast("bigint"))


def eligible(seed_diff: Column, gap: int = MIN_GAP) -> Column:
    """Games in which an upset is possible: |SeedDiff| > gap (null excluded)."""
    return F.coalesce(F.abs(seed_diff) > gap, F.lit(False))


def outcome_aggs(upset: Column | None = None) -> list[Column]:
    """Games, upsets, non-upsets and upset rate of a group."""
    upset = F.col("Upset") if upset is None else upset
    n = F.count(F.lit(1))
    ups = F.count_if(upset == 1)
    return [n.alias("n_games"), ups.alias("n_upsets"),
            F.count_if(upset == 0).alias("n_non_upsets"),
            ratio(ups, n).alias("upset_rate")]
