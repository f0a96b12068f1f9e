"""Next season's bracket, rated before play."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsight.features import CLUSTER_FEATURES, REFRAMED
from seedsight.functions.numeric import is_missing
from seedsight.operators import kmeans
from seedsight.plans import clean
from seedsight.plans.archetypes import ZCOLS, Clustering, cluster_outcomes, fit_fixed_start
from seedsight.plans.matchups import build_matchups, clean_stats_from, team_season_stats, underdog_frame
from seedsight.session import cut_lineage
from seedsight.sources.tables import RawTables

FIELD = 16
#: 8 against 9 cannot be an upset
LAST_FAVOURITE = 7


def first_round(seeds: DataFrame, season: int) -> DataFrame:
    """The pairings of the clean ``seeds`` of a season in which an upset is
    possible, by region.  Both teams of a play-in slot have theirs."""
    field = seeds.where(F.col("Season") == season)
    side = lambda name, slot: field.select("CompID", "Region", slot.alias("slot"), F.col("SeedNum").alias(f"{name}_Seed"),
                                           *(F.col(c).alias(f"{name}_{c}") for c in ("TeamID", "TeamName", "TeamSeason")))
    favourites = side("Fav", F.col("SeedNum")).where(F.col("slot") <= LAST_FAVOURITE)
    others = side("Dog", FIELD + 1 - F.col("SeedNum"))
    return (favourites.join(others, ["CompID", "Region", "slot"]).where("Fav_TeamID <> Dog_TeamID").drop("slot")
            .withColumn("SeedDiff", F.col("Dog_Seed") - F.col("Fav_Seed"))
            .withColumnsRenamed({"Fav_TeamName": "Fav_Team", "Dog_TeamName": "Dog_Team"}))


def bracket_upset_board(pairs: DataFrame, stats: DataFrame, c: Clustering) -> DataFrame:
    """Each pairing with the archetype of its underdog and how often that one has won.

    ``stats`` has one row per team-season.  A pairing that lacks one, or a
    feature, stays without an archetype."""
    for side in ("Fav", "Dog"):
        pairs = pairs.join(stats.select(F.col("TeamSeason").alias(f"{side}_TeamSeason"),
                                        *(F.col(f.stem).alias(f"{side}_{f.stem}") for f in REFRAMED)), f"{side}_TeamSeason", "left")
    pairs = pairs.withColumns({f.name: F.col(f"Dog_{f.stem}") - F.col(f"Fav_{f.stem}") for f in REFRAMED})
    shown = ["CompID", "Region", "Fav_Seed", "Fav_TeamID", "Dog_TeamID", "Dog_Seed", "Fav_Team", "Dog_Team", "SeedDiff"]
    points = kmeans.standardize(pairs, c.scaling, shown)
    centres = c.run.means if c.run is not None else c.centres
    missing = F.greatest(*(is_missing(F.col(z)) for z in ZCOLS))
    cluster = F.when(~missing, kmeans.nearest(ZCOLS, centres)[0]) if centres else F.lit(None).cast("long")
    past = cluster_outcomes(c).select("Cluster", F.col("n_games").alias("past_games"), F.col("upset_rate").alias("past_upset_rate"))
    return points.withColumn("Cluster", cluster).join(past, "Cluster", "left").select(*shown, "Cluster", "past_games", "past_upset_rate")


def bracket_upset_board_query(spark: SparkSession, raw_dir: str, season: int = 2025) -> DataFrame:
    """The board of ``season`` by archetypes of the seasons analysed before it."""
    raw = RawTables(spark, raw_dir)
    tables = clean_stats_from(raw)
    fitted = fit_fixed_start(underdog_frame(build_matchups(clean.games_from(raw), *tables)))
    stats = cut_lineage(team_season_stats(*tables, season, season + 1))
    return bracket_upset_board(first_round(clean.seeds_from(raw), season), stats, fitted)
