"""Numeric helpers that agree with the analysis' reporting conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; null when the denominator is 0
    or null, instead of an error or NaN."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_even(c: Column, digits: int) -> Column:
    """Round to ``digits`` places, halves to even (``rint(x * 10^d) / 10^d``)."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def nan_to_null(c: Column) -> Column:
    """Treat NaN as missing."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def is_missing(c: Column) -> Column:
    """Null or NaN."""
    return c.isNull() | F.isnan(c)


def normal_tails(z: Column) -> Column:
    """The probability that a standard normal value lies at least as far from 0
    as ``z``, on either side; off by less than 0.000001."""
    x = F.abs(z) / F.lit(2 ** 0.5)
    t = 1 / (1 + F.lit(0.3275911) * x)
    # coefficients of the rational approximation of the complementary error function
    total = F.lit(0.0)
    for a in (1.061405429, -1.453152027, 1.421413741, -0.284496736, 0.254829592):
        total = (total + F.lit(a)) * t
    return total * F.exp(-x * x)
