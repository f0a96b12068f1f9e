"""Display labels, polarity, direction arrows and importance tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seedsight.features import LABELS

PRIMARY_AT = 0.8
SECONDARY_AT = 0.4


def feature_label(feature: Column) -> Column:
    """The display label of a feature column name, falling back to the name."""
    mapping = F.create_map(*[x for k, v in LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(mapping[feature], feature)


def is_strength(feature: Column, z: Column) -> Column:
    """Polarity of a standardised centre: win share is a strength when above
    average, the seed gap when at or below average, a rank difference when
    below average (lower ranks are better)."""
    return (F.when(feature == "Diff_WinPct", z > 0)
            .when(feature == "SeedDiff", z <= 0)
            .otherwise(z < 0))


def polarity_label(feature: Column, z: Column) -> Column:
    """Label used in descriptions: the seed gap reads 'Large Seed Gap' as a
    weakness and 'Small Seed Gap' as a strength."""
    return (F.when((feature == "SeedDiff") & (z > 0), F.lit("Large Seed Gap"))
            .when(feature == "SeedDiff", F.lit("Small Seed Gap"))
            .otherwise(feature_label(feature)))


def direction(z: Column) -> Column:
    """An up arrow above zero, a down arrow otherwise."""
    return F.when(z > 0, F.lit("↑")).otherwise(F.lit("↓"))


def importance_tier(variance: Column) -> Column:
    """primary at >= 0.8, secondary at >= 0.4, else minor (also for null)."""
    return (F.when(variance >= PRIMARY_AT, F.lit("primary"))
            .when(variance >= SECONDARY_AT, F.lit("secondary"))
            .otherwise(F.lit("minor")))
