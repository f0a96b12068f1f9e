"""Whether season statistics predict upsets, and which of them do."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsight.features import CLUSTER_FEATURES
from seedsight.operators import kmeans, logistic
from seedsight.plans.archetypes import clustering_rows
from seedsight.plans.matchups import underdogs_from
from seedsight.session import cut_lineage
from seedsight.sources.tables import RawTables

FIRST_SCORED, LAST_SCORED = 2015, 2024
#: holds coefficients back: early windows have few games for sixteen features
CAUTION = 10.0


def _games(frame: DataFrame) -> DataFrame:
    return cut_lineage(clustering_rows(frame).select("GameID", "Season", "Upset", *CLUSTER_FEATURES))


def upset_backtest(frame: DataFrame, first: int = FIRST_SCORED, last: int = LAST_SCORED) -> DataFrame:
    """Every game of the seasons ``first`` to ``last``, scored by a model of the seasons before its own.

    ``baseline`` is the share of upsets in those seasons.  Where they had only
    one outcome it is the prediction, too; without earlier games the prediction
    is 0.5 and the baseline null."""
    games = _games(frame)
    past = logistic.histories(games, CLUSTER_FEATURES, "Upset", "Season", list(range(first, last + 1)))
    mixed = {season: h.scaling for season, h in past.items() if 0 < h.hits < h.n}
    models = logistic.fit(games, CLUSTER_FEATURES, "Upset", mixed, "Season", CAUTION)
    shares = games.sparkSession.createDataFrame([(s, h.share) for s, h in past.items()], "Season long, baseline double")
    scored = logistic.score(games.where(F.col("Season").between(first, last)), CLUSTER_FEATURES, "Season", models,
                            ["GameID", "Season", "Upset"], "p_upset")
    return scored.join(F.broadcast(shares), "Season").select(  # one row a season
        "GameID", "Season", "Upset", F.coalesce("p_upset", "baseline", F.lit(0.5)).alias("p_upset"), "baseline")


def upset_drivers(frame: DataFrame) -> DataFrame:
    """The pull of each feature on the odds of an upset, all others being equal, with a 95 % interval.

    Without both outcomes there is nothing to explain and no row."""
    games = _games(frame)
    outcomes = games.agg(F.min("Upset"), F.max("Upset")).first()
    rows = []
    if tuple(outcomes) == (0, 1):
        scaling = kmeans.fit_scaling(games, CLUSTER_FEATURES)
        model = logistic.fit(games, CLUSTER_FEATURES, "Upset", {None: scaling}, "Season")[None]
        for i, feature in enumerate(CLUSTER_FEATURES, 1):
            b, error = float(model.coefficients[i]), math.sqrt(model.covariance[i, i])
            rows.append((feature, i, b, error, math.exp(b), math.exp(b - 1.96 * error), math.exp(b + 1.96 * error)))
    return frame.sparkSession.createDataFrame(rows, "feature string, position long, coefficient double, std_error double, "
                                                    "odds_ratio double, ci_low double, ci_high double")


def upset_backtest_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return upset_backtest(underdogs_from(RawTables(spark, raw_dir)))


def upset_drivers_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return upset_drivers(underdogs_from(RawTables(spark, raw_dir)))
