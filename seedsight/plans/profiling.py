"""Profiles of the matchup features: outcome rates, feature means, missing
values, type checks, histograms, correlations and the comparison of the
underdogs that won with those that lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seedsight.features import CLUSTER_FEATURES, DIFF_COLUMNS
from seedsight.functions.numeric import is_missing
from seedsight.operators import profile
from seedsight.operators.outcomes import eligible
from seedsight.plans.matchups import (UNDERDOG_CTES, eligible_underdogs, matchups_from,
                                      underdogs_from, without_both_16)
from seedsight.plans.sql import with_ctes
from seedsight.sources.tables import RawTables

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def outcome_rates(frame: DataFrame) -> DataFrame:
    """Games, upsets and rate over all reframed games and over the eligible
    ones; the two denominators differ on purpose."""
    scoped = frame.select(F.col("Upset"), eligible(F.col("SeedDiff")).alias("_eligible"))
    stats = scoped.agg(
        F.count(F.lit(1)).alias("n_all"), F.count_if(F.col("Upset") == 1).alias("u_all"),
        F.count_if(F.col("Upset") == 0).alias("o_all"),
        F.count_if(F.col("_eligible")).alias("n_el"),
        F.count_if(F.col("_eligible") & (F.col("Upset") == 1)).alias("u_el"),
        F.count_if(F.col("_eligible") & (F.col("Upset") == 0)).alias("o_el"))
    per = [F.struct(F.lit(scope).alias("scope"), F.col(f"n_{t}").alias("n_games"),
                    F.col(f"u_{t}").alias("n_upsets"), F.col(f"o_{t}").alias("n_non_upsets"),
                    F.try_divide(F.col(f"u_{t}").cast("double"), F.col(f"n_{t}").cast("double"))
                    .alias("upset_rate"))
           for scope, t in (("all", "all"), ("eligible", "el"))]
    return stats.select(F.explode(F.array(*per)).alias("_s")).select("_s.*")


def feature_checks(frame: DataFrame, features: list[str] = DIFF_COLUMNS, label: str = "Upset") -> DataFrame:
    """Four checks that report and never fail: numeric features, complete
    features, an integer label and a 0/1 label."""
    types = {f.name: f.dataType for f in frame.schema.fields}
    non_numeric = sum(1 for c in features if not isinstance(types.get(c), _NUMERIC))
    label_int = isinstance(types.get(label), T.LongType)
    numeric = [c for c in features if isinstance(types.get(c), _NUMERIC)]
    incomplete = F.lit(False)
    for c in numeric:
        incomplete = incomplete | is_missing(F.col(c).cast("double"))
    for c in features:
        if c not in numeric:
            incomplete = incomplete | F.col(c).isNull()
    stats = frame.agg(F.count_if(incomplete).alias("incomplete"),
                      F.count_if(~F.coalesce(F.col(label).isin(0, 1), F.lit(False))).alias("bad_label"))
    rows = [("features_numeric", F.lit(non_numeric).cast("bigint")),
            ("features_complete", F.col("incomplete")),
            ("label_integer", F.lit(0 if label_int else 1).cast("bigint")),
            ("label_binary", F.col("bad_label"))]
    per = [F.struct(F.lit(name).alias("check"), (n == 0).alias("passed"), n.cast("bigint").alias("n_bad"))
           for name, n in rows]
    return stats.select(F.explode(F.array(*per)).alias("_c")).select("_c.*")


# ---------------------------------------------------------------- queries over a raw folder

def outcome_rates_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return outcome_rates(underdogs_from(RawTables(spark, raw_dir)))


def feature_means_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profile.feature_means(underdogs_from(RawTables(spark, raw_dir)), CLUSTER_FEATURES)


def feature_means_by_season_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    means = profile.feature_means(underdogs_from(RawTables(spark, raw_dir)), CLUSTER_FEATURES, ["Season"])
    return means.select("Season", "feature", "mean", "n")


def feature_null_counts_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profile.missing_counts(without_both_16(matchups_from(RawTables(spark, raw_dir))), DIFF_COLUMNS)


def feature_checks_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return feature_checks(without_both_16(matchups_from(RawTables(spark, raw_dir))))


def feature_histograms_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profile.histograms(without_both_16(matchups_from(RawTables(spark, raw_dir))), DIFF_COLUMNS)


def feature_correlations_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profile.correlations(without_both_16(matchups_from(RawTables(spark, raw_dir))), DIFF_COLUMNS)


def underdog_comparison_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How underdogs that won differ from those that lost, per feature, over
    the games where an upset is possible."""
    frame = eligible_underdogs(underdogs_from(RawTables(spark, raw_dir)))
    return profile.compare_cohorts(frame, CLUSTER_FEATURES)


def approx_cohort_quantiles_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    frame = eligible_underdogs(underdogs_from(RawTables(spark, raw_dir)))
    return profile.approx_quantiles(frame, CLUSTER_FEATURES)


# ---------------------------------------------------------------- SQL statements

def _feature_list(features: list[str]) -> str:
    return ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(features))


def _long(source: str, features: list[str], extra: str = "") -> str:
    parts = [f"SELECT {extra}'{c}' AS feature, {i + 1} AS position, CAST({c} AS DOUBLE) AS v FROM {source}"
             for i, c in enumerate(features)]
    return "\nUNION ALL\n".join(parts)


OUTCOME_RATES_SQL = with_ctes(UNDERDOG_CTES, """
SELECT 'all' AS scope, count(*) AS n_games, CAST(count_if(Upset = 1) AS BIGINT) AS n_upsets,
       CAST(count_if(Upset = 0) AS BIGINT) AS n_non_upsets,
       CAST(count_if(Upset = 1) AS DOUBLE) / nullif(count(*), 0) AS upset_rate
FROM underdogs
UNION ALL
SELECT 'eligible', count(*), CAST(count_if(Upset = 1) AS BIGINT), CAST(count_if(Upset = 0) AS BIGINT),
       CAST(count_if(Upset = 1) AS DOUBLE) / nullif(count(*), 0)
FROM underdogs WHERE abs(SeedDiff) > 1""")

FEATURE_MEANS_SQL = with_ctes(UNDERDOG_CTES + [("long", _long("underdogs", CLUSTER_FEATURES))], """
SELECT feature, CAST(position AS BIGINT) AS position, avg(v) AS mean, count(v) AS n
FROM long GROUP BY feature, position""")

FEATURE_MEANS_BY_SEASON_SQL = with_ctes(
    UNDERDOG_CTES + [("long", _long("underdogs", CLUSTER_FEATURES, "Season, "))], """
SELECT Season, feature, avg(v) AS mean, count(v) AS n
FROM long GROUP BY Season, feature""")

_MATCHUPS_NO_16 = ("matchups_no16", "SELECT * FROM matchups WHERE NOT (coalesce(WSeed = 16, false) "
                   "AND coalesce(LSeed = 16, false))")

FEATURE_NULL_COUNTS_SQL = with_ctes(
    UNDERDOG_CTES + [_MATCHUPS_NO_16, ("long", _long("matchups_no16", DIFF_COLUMNS))], """
SELECT feature, count(*) AS n_rows, CAST(count_if(v IS NULL OR isnan(v)) AS BIGINT) AS n_missing
FROM long GROUP BY feature""")

FEATURE_CHECKS_SQL = with_ctes(UNDERDOG_CTES + [_MATCHUPS_NO_16], f"""
SELECT * FROM (
  SELECT 'features_numeric' AS "check", true AS passed, CAST(0 AS BIGINT) AS n_bad
  UNION ALL
  SELECT 'features_complete', count_if({' OR '.join(f'{c} IS NULL OR isnan(CAST({c} AS DOUBLE))' for c in DIFF_COLUMNS)}) = 0,
         CAST(count_if({' OR '.join(f'{c} IS NULL OR isnan(CAST({c} AS DOUBLE))' for c in DIFF_COLUMNS)}) AS BIGINT)
  FROM matchups_no16
  UNION ALL
  SELECT 'label_integer', true, CAST(0 AS BIGINT)
  UNION ALL
  SELECT 'label_binary', count_if(NOT coalesce(Upset IN (0, 1), false)) = 0,
         CAST(count_if(NOT coalesce(Upset IN (0, 1), false)) AS BIGINT)
  FROM matchups_no16)""")

FEATURE_HISTOGRAMS_SQL = with_ctes(
    UNDERDOG_CTES + [_MATCHUPS_NO_16, ("long", _long("matchups_no16", DIFF_COLUMNS)),
                     ("ranges", """
SELECT feature, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo0,
       CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi0
FROM long WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY feature"""),
                     ("grid", """
SELECT feature, CAST(b AS BIGINT) AS bin, lo0 + (b - 1) * ((hi0 - lo0) / 20) AS lo,
       lo0 + b * ((hi0 - lo0) / 20) AS hi
FROM ranges, range(1, 21) t(b)""")], """
SELECT g.feature, g.bin, g.lo, g.hi,
       CAST(count(l.v) AS BIGINT) AS count
FROM grid g LEFT JOIN long l
  ON l.feature = g.feature AND l.v >= g.lo AND (l.v < g.hi OR g.bin = 20)
GROUP BY g.feature, g.bin, g.lo, g.hi""")

FEATURE_CORRELATIONS_SQL = with_ctes(UNDERDOG_CTES + [_MATCHUPS_NO_16], "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS a, '{b}' AS b, CAST(regr_count({b}, {a}) AS BIGINT) AS n,
       CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
            THEN {'1.0' if a == b else f'greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))))'}
       END AS r
FROM matchups_no16""" for a in DIFF_COLUMNS for b in DIFF_COLUMNS))

UNDERDOG_COMPARISON_SQL = with_ctes(
    UNDERDOG_CTES + [("el", "SELECT * FROM underdogs WHERE abs(SeedDiff) > 1"),
                     ("long", _long("el", CLUSTER_FEATURES, "Upset, "))], """
SELECT feature, CAST(position AS BIGINT) AS position,
       avg(v) FILTER (WHERE Upset = 1) AS Upset_Mean,
       CAST(median(v) FILTER (WHERE Upset = 1) AS DOUBLE) AS Upset_Median,
       stddev_samp(v) FILTER (WHERE Upset = 1) AS Upset_Std,
       avg(v) FILTER (WHERE Upset = 0) AS NonUpset_Mean,
       CAST(median(v) FILTER (WHERE Upset = 0) AS DOUBLE) AS NonUpset_Median,
       stddev_samp(v) FILTER (WHERE Upset = 0) AS NonUpset_Std,
       avg(v) FILTER (WHERE Upset = 1) - avg(v) FILTER (WHERE Upset = 0) AS Mean_Diff
FROM long GROUP BY feature, position""")
