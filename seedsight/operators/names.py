"""Team-name reconciliation between the results source and the statistics
source.  Matching is exact and whole-value: case, spaces and Unicode form
all matter, and a resolved name is never looked up again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_names(team_names: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per results-source team: ``TeamID, source_name, resolved_name,
    mapped``.  The mapping's ``results_name`` must be unique, so the left
    join never multiplies teams; both sides are dimension-sized and the
    join strategy is left to adaptive execution."""
    m = mapping.select(F.col("results_name"), F.col("stats_name"))
    return (team_names.select("TeamID", F.col("TeamName").alias("source_name"))
            .join(m, F.col("source_name") == F.col("results_name"), "left")
            .select("TeamID", "source_name",
                    F.coalesce("stats_name", "source_name").alias("resolved_name"),
                    F.col("results_name").isNotNull().alias("mapped")))


def canonicalize(df: DataFrame, columns: list[str], mapping: DataFrame) -> DataFrame:
    """Replace each value of ``columns`` that equals a ``results_name`` with
    its ``stats_name``; other values and nulls pass through."""
    out = df
    for c in columns:
        m = mapping.select(F.col("results_name").alias(f"_from_{c}"),
                           F.col("stats_name").alias(f"_to_{c}"))
        out = (out.join(m, F.col(c) == F.col(f"_from_{c}"), "left")
               .withColumn(c, F.coalesce(F.col(f"_to_{c}"), F.col(c)))
               .drop(f"_from_{c}", f"_to_{c}"))
    return out


def distinct_values(df: DataFrame, columns: list[str], name: str = "value") -> DataFrame:
    """Distinct non-null values over whichever of ``columns`` exist."""
    present = [c for c in columns if c in df.columns]
    if not present:
        raise ValueError(f"none of {columns} in the frame")
    return (df.select(F.explode(F.array(*[F.col(c) for c in present])).alias(name))
            .where(F.col(name).isNotNull()).distinct())


def unmatched_values(values: DataFrame, known: DataFrame, column: str = "value") -> DataFrame:
    """Values absent from ``known`` (an anti join, exact comparison)."""
    return values.join(known.select(F.col(column).alias("_known")).distinct(),
                       F.col(column) == F.col("_known"), "left_anti")
