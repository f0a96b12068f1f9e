"""Feature profiles: means, missing counts, histograms, correlations and
cohort comparisons.

Per-feature statistics are computed as one wide aggregate over the frame
(a partial aggregate on every partition, merged in one small final step)
and then turned into one row per feature, so the data is scanned once no
matter how many features there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedsight.functions.numeric import is_missing, nan_to_null
from seedsight.session import cut_lineage


def _rows(stats: DataFrame, per_feature: list[Column], keep: list[str] | None = None) -> DataFrame:
    """Explode an array of per-feature structs into one row per feature."""
    keep = keep or []
    return stats.select(*keep, F.explode(F.array(*per_feature)).alias("_f")).select(*keep, "_f.*")


def _value(c: str) -> Column:
    return nan_to_null(F.col(c).cast("double"))


def feature_means(df: DataFrame, features: list[str], by: list[str] | None = None) -> DataFrame:
    """Mean and count of the non-null values of each feature, optionally per
    group ``by``; ``position`` is the feature's 1-based place in ``features``."""
    by = by or []
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.avg(_value(c)).alias(f"m{i}"), F.count(_value(c)).alias(f"n{i}")]
    stats = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    per = [F.struct(F.lit(c).alias("feature"), F.lit(i + 1).cast("bigint").alias("position"),
                    F.col(f"m{i}").alias("mean"), F.col(f"n{i}").alias("n"))
           for i, c in enumerate(features)]
    return _rows(stats, per, by)


def missing_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows and rows where the column is null or NaN, per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(F.col(c).cast("double"))).alias(f"x{i}") for i, c in enumerate(columns)]
    per = [F.struct(F.lit(c).alias("feature"), F.col("_rows").alias("n_rows"),
                    F.col(f"x{i}").alias("n_missing")) for i, c in enumerate(columns)]
    return _rows(df.agg(*aggs), per)


def compare_cohorts(df: DataFrame, features: list[str], label: str = "Upset") -> DataFrame:
    """Per feature: mean, exact median and sample standard deviation of the
    rows with ``label`` = 1 and with ``label`` = 0, and the difference of
    the means.  Exact medians keep each feature's distinct values per cohort;
    rank differences have few, see ``approx_quantiles`` for continuous data."""
    aggs = []
    for i, c in enumerate(features):
        for tag, flag in (("u", 1), ("o", 0)):
            v = F.when(F.col(label) == flag, _value(c))
            aggs += [F.avg(v).alias(f"{tag}m{i}"), F.median(v).alias(f"{tag}d{i}"),
                     F.stddev_samp(v).alias(f"{tag}s{i}")]
    per = [F.struct(
        F.lit(c).alias("feature"), F.lit(i + 1).cast("bigint").alias("position"),
        F.col(f"um{i}").alias("Upset_Mean"), F.col(f"ud{i}").cast("double").alias("Upset_Median"),
        F.col(f"us{i}").alias("Upset_Std"), F.col(f"om{i}").alias("NonUpset_Mean"),
        F.col(f"od{i}").cast("double").alias("NonUpset_Median"), F.col(f"os{i}").alias("NonUpset_Std"),
        (F.col(f"um{i}") - F.col(f"om{i}")).alias("Mean_Diff")) for i, c in enumerate(features)]
    return _rows(df.agg(*aggs), per)


def approx_quantiles(df: DataFrame, features: list[str], label: str = "Upset",
                     probabilities: tuple[float, ...] = (0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per feature and cohort from mergeable sketches
    (rank error about 1/accuracy of the count); each result is one of the
    values.  Cohorts without a value give no row."""
    probs = F.array(*[F.lit(p) for p in probabilities])
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.percentile_approx(_value(c), probs, accuracy).alias(f"q{i}"),
                 F.count(_value(c)).alias(f"n{i}")]
    stats = df.where(F.col(label).isNotNull()).groupBy(label).agg(*aggs)
    per = [F.struct(F.lit(c).alias("feature"), F.col(f"q{i}").alias("_qs"), F.col(f"n{i}").alias("_n"))
           for i, c in enumerate(features)]
    rows = _rows(stats, per, [label]).where(F.col("_n") > 0)
    pairs = F.arrays_zip(probs.alias("q"), F.col("_qs").alias("value"))
    return (rows.select("feature", F.col(label).cast("bigint").alias(label), F.explode(pairs).alias("_p"))
            .select("feature", label, F.col("_p.q").alias("q"), F.col("_p.value").alias("value")))


def histograms(df: DataFrame, columns: list[str], bins: int = 20) -> DataFrame:
    """Equal-width histogram of each column's non-null values between its
    minimum a and maximum b: bin i holds lo <= v < hi, the last bin also b;
    a constant column spans a - 0.5 to a + 0.5.  Empty bins are kept; a
    column without values has no rows.

    The columns are stored once, for two passes.  The per-column ranges are one
    tiny table (one row per column) joined to the values by broadcast; bin
    counts are a partial aggregate."""
    df = cut_lineage(df.select(*columns))
    ranges_wide = df.agg(*[x for i, c in enumerate(columns)
                           for x in (F.min(_value(c)).alias(f"a{i}"), F.max(_value(c)).alias(f"b{i}"))])
    per = [F.struct(F.lit(c).alias("feature"), F.col(f"a{i}").alias("a"), F.col(f"b{i}").alias("b"))
           for i, c in enumerate(columns)]
    ranges = (_rows(ranges_wide, per).where(F.col("a").isNotNull())
              .withColumn("_lo", F.when(F.col("a") == F.col("b"), F.col("a") - 0.5).otherwise(F.col("a")))
              .withColumn("_hi", F.when(F.col("a") == F.col("b"), F.col("b") + 0.5).otherwise(F.col("b")))
              .withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
              .select("feature", "_lo", "_hi", "_w"))
    values = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), _value(c).alias("v"))
                                             for c in columns])).alias("_x"))
              .select("_x.*").where(F.col("v").isNotNull()))

    def edge(i: Column) -> Column:
        return F.col("_lo") + (i - 1) * F.col("_w")

    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("_lo")) / F.col("_w")) + 1, F.lit(1)),
                    F.lit(bins)).cast("bigint")
    # correct the floating-point guess so the bin obeys its own edges exactly
    binned = (values.join(F.broadcast(ranges), "feature")
              .withColumn("_g", guess)
              .withColumn("bin", F.when((F.col("_g") > 1) & (F.col("v") < edge(F.col("_g"))), F.col("_g") - 1)
                          .when((F.col("_g") < bins) & (F.col("v") >= edge(F.col("_g") + 1)), F.col("_g") + 1)
                          .otherwise(F.col("_g"))))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = (ranges.select("feature", "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
            .withColumn("bin", F.col("bin").cast("bigint"))
            .withColumn("lo", edge(F.col("bin"))).withColumn("hi", edge(F.col("bin") + 1)))
    return (grid.join(counts, ["feature", "bin"], "left")
            .select("feature", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns over the rows where both
    are present (NaN counts as missing).  r is null below two rows or when
    either column is constant over them; r(a, a) is exactly 1 otherwise.

    The columns are stored once.  Each batch then multiplies the matrix of its
    values, less the columns' means for accuracy, with itself, and only one
    small row per pair and batch leaves a task."""
    k = len(columns)
    vals = cut_lineage(df.select(*[_value(c).alias(f"c{i}") for i, c in enumerate(columns)]))
    means = np.array([m or 0.0 for m in vals.agg(*[F.avg(f"c{i}") for i in range(k)]).first()])
    i, j = (side.ravel() for side in np.indices((k, k)))
    measures = ["n", "sx", "sy", "sxx", "syy", "sxy", "low", "high"]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = b.to_numpy(float)
            here = ~np.isnan(x)
            x, held = np.where(here, x - means, 0.0), here.astype(float)
            n, first, squares, both = held.T @ held, x.T @ held, (x * x).T @ held, x.T @ x
            # the extremes of a column where another is present tell whether it is constant there
            low, high = (np.array([pick(np.where(here & here[:, [c]], x[:, [c]], worst), axis=0, initial=worst) for c in range(k)])
                         for pick, worst in ((np.min, np.inf), (np.max, -np.inf)))
            yield pd.DataFrame({"i": i, "j": j} | dict(zip(measures, (
                m.ravel() for m in (n, first, first.T, squares, squares.T, both, low, high)))))

    total = {m: F.sum(m) for m in measures} | {"low": F.min("low"), "high": F.max("high")}
    stats = vals.mapInPandas(products, "i int, j int, " + ", ".join(f"{m} double" for m in measures)).groupBy("i", "j").agg(
        *(t.alias(m) for m, t in total.items()))
    other = stats.select(F.col("i").alias("j"), F.col("j").alias("i"), (F.col("low") < F.col("high")).alias("other_varies"))
    less = lambda square, a, b: F.col(square) - F.col(a) * F.col(b) / F.col("n")
    r = less("sxy", "sx", "sy") / F.sqrt(less("sxx", "sx", "sx") * less("syy", "sy", "sy"))
    r = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
    ok = (F.col("n") >= 2) & (F.col("low") < F.col("high")) & F.col("other_varies")
    names = F.array(*[F.lit(c) for c in columns])
    return stats.join(other, ["i", "j"]).select(F.element_at(names, F.col("i") + 1).alias("a"), F.element_at(names, F.col("j") + 1).alias("b"),
                                                    F.col("n").cast("bigint").alias("n"), F.when(ok, r).alias("r"))
