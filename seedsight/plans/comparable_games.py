"""Past games like those of the newest season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsight.features import CLUSTER_FEATURES
from seedsight.operators import kmeans
from seedsight.operators.neighbours import most_similar
from seedsight.plans.archetypes import ZCOLS, clustering_rows
from seedsight.plans.matchups import underdogs_from
from seedsight.session import cut_lineage
from seedsight.sources.tables import RawTables


def similar_underdogs(frame: DataFrame, season: int = 2024, k: int = 5) -> DataFrame:
    """The ``k`` past underdog games of the same competition that are most like
    each one of ``season``, in the cosine of their standardised features, and
    whether those underdogs won."""
    games = cut_lineage(clustering_rows(frame).select("GameID", "Season", "CompID", "Upset", *CLUSTER_FEATURES))
    scaling = kmeans.fit_scaling(games, CLUSTER_FEATURES)
    points = kmeans.standardize(games, scaling, ["GameID", "Season", "CompID"])
    found = most_similar(points.where(F.col("Season") == season), points.where(F.col("Season") < season), ZCOLS, "CompID", "GameID", k)
    past = games.where(F.col("Season") < season).select(F.col("GameID").alias("similar"), F.col("Upset").alias("similar_upset"))
    return found.join(past, "similar").select("GameID", "rank", F.col("similar").alias("similar_game"), "similarity", "similar_upset")


def similar_underdogs_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return similar_underdogs(underdogs_from(RawTables(spark, raw_dir)))
