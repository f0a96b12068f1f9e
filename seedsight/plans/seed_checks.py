"""What seeds tell about other data: whether a team got the right statistics,
and in which round two teams must have met."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsight.plans import clean
from seedsight.plans.sql import with_ctes
from seedsight.session import cut_lineage, scratch_dir
from seedsight.sources.files import write_table
from seedsight.sources.tables import RawTables

log = logging.getLogger("seedsight")

#: better seed of each first game of a region; winners of neighbouring games meet
FIRST_GAMES = [1, 8, 5, 4, 6, 3, 7, 2]
#: neighbours meet in the semi-finals
REGIONS = "WXYZ"


# ---------------------------------------------------------------- names

def verify_name_matches(seeds: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each team of the clean ``seeds``, the seasons in which the clean
    ``ratings`` of the name it was given state the same seed, another or none,
    or are missing.  Suspects disagree at least as often as they agree."""
    stated = ratings.select("TeamSeason", F.col("Seed").alias("stated"), F.lit(True).alias("found"))
    season = (seeds.groupBy("TeamID", "Season")
              .agg(F.min("TeamName").alias("TeamName"), F.min("TeamSeason").alias("TeamSeason"), F.min("SeedNum").alias("SeedNum"))
              .join(stated, "TeamSeason", "left"))
    found, equal = F.col("found").isNotNull(), F.col("SeedNum") == F.col("stated")
    counts = season.groupBy("TeamID").agg(
        F.min("TeamName").alias("TeamName"), F.count(F.lit(1)).alias("n_seasons"), F.count_if(found & equal).alias("n_equal"),
        F.count_if(found & ~equal).alias("n_different"), F.count_if(found & F.col("stated").isNull()).alias("n_unseeded"),
        F.count_if(~found).alias("n_missing"))
    against = F.col("n_different") + F.col("n_unseeded")
    return counts.withColumn("suspect", F.when(F.col("n_equal") + against > 0, against >= F.col("n_equal")))


def warn_suspects(matches: DataFrame) -> None:
    """Log a warning for each suspect team.  The rows come to the driver one partition at a time."""
    for row in matches.where("suspect").orderBy("TeamID").toLocalIterator():
        log.warning("team %s may have the statistics of another team: seeds of %r agree in %s of %s seasons",
                    row.TeamID, row.TeamName, row.n_equal, row.n_seasons)


def verify_name_matches_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Teams whose name leads to statistics that state other seeds."""
    raw = RawTables(spark, raw_dir)
    matches = cut_lineage(verify_name_matches(clean.seeds_from(raw), clean.clean_ratings(raw.ratings)))
    warn_suspects(matches)
    return matches


# ---------------------------------------------------------------- rounds

def team_places(seeds: DataFrame) -> DataFrame:
    """Region and seed of each team of a tournament that has just one such
    place, with ``sharing``, the tournament's number of places with several teams."""
    tournament, place = ["Season", "CompID"], ["Region", "SeedNum"]
    teams = (seeds.groupBy(*tournament, "TeamID").agg(F.min(F.struct(*place)).alias("place"), F.max(F.struct(*place)).alias("last"))
             .where(F.col("place") == F.col("last")).select(*tournament, "TeamID", "place.*"))
    sharing = (teams.groupBy(*tournament, *place).count().groupBy(*tournament).agg(F.count_if(F.col("count") > 1).alias("sharing")))
    return teams.join(sharing, tournament)


def meeting_round(region: Column, seed: Column, other_region: Column, other_seed: Column, sharing: Column) -> Column:
    """The only round in which teams of two places can meet; null if one is unknown."""
    game = lambda s: F.array_position(F.lit(FIRST_GAMES), F.least(s, 17 - s).cast("int")) - 1
    half = lambda r: F.floor((F.instr(F.lit(REGIONS), r) - 1) / 2)
    apart = lambda games: F.floor(game(seed) / games) != F.floor(game(other_seed) / games)
    return (F.when(region.isNull() | other_region.isNull(), None)
            .when(region != other_region, F.when(half(region) == half(other_region), "F4").otherwise("Championship"))
            .when(seed == other_seed, F.when(sharing == 1, "Play-In").otherwise("First Four"))
            .when(apart(4), "E8").when(apart(2), "S16").when(apart(1), "R32").otherwise("R64"))


def with_fixed_rounds(games: DataFrame, seeds: DataFrame) -> DataFrame:
    """The clean ``games`` with ``fixed_round``: by the places of both teams, or else ``Round``."""
    places = team_places(seeds)
    for side in ("W", "L"):
        games = games.join(places.select("Season", "CompID", F.col("TeamID").alias(f"{side}TeamID"), F.col("Region").alias(f"{side}_region"),
                                         F.col("SeedNum").alias(f"{side}_place"), F.col("sharing").alias(f"{side}_sharing")),
                           ["Season", "CompID", f"{side}TeamID"], "left")
    told = meeting_round(*(F.col(c) for c in ("W_region", "W_place", "L_region", "L_place", "W_sharing")))
    return games.select(*clean.GAME_COLUMNS, F.coalesce(told, "Round").alias("fixed_round"))


def repair_tournament_rounds_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean game table with rounds told by the bracket, and return each game's round before and after."""
    raw = RawTables(spark, raw_dir)
    games = cut_lineage(with_fixed_rounds(clean.games_from(raw), clean.seeds_from(raw)))
    fixed = games.select(*(F.col("fixed_round").alias(c) if c == "Round" else F.col(c) for c in clean.GAME_COLUMNS))
    write_table(fixed, out_dir or scratch_dir(spark, "repaired_games"), "tournament_games")
    return games.select("GameID", "Season", "CompID", "Round", "fixed_round")


# ---------------------------------------------------------------- SQL statements

VERIFY_NAME_MATCHES_SQL = with_ctes([("clean_seeds", clean.CLEAN_SEEDS_SQL), ("clean_ratings", clean.CLEAN_RATINGS_SQL)], """
SELECT TeamID, TeamName, count(*) AS n_seasons, count(*) FILTER (verdict = 'equal') AS n_equal,
       count(*) FILTER (verdict = 'different') AS n_different, count(*) FILTER (verdict = 'unseeded') AS n_unseeded,
       count(*) FILTER (verdict = 'missing') AS n_missing,
       CASE WHEN count(*) FILTER (verdict <> 'missing') > 0
            THEN 2 * count(*) FILTER (verdict = 'equal') <= count(*) FILTER (verdict <> 'missing') END AS suspect
FROM (SELECT s.TeamID, s.TeamName, CASE WHEN r.TeamSeason IS NULL THEN 'missing' WHEN r.Seed IS NULL THEN 'unseeded'
                                        WHEN r.Seed = s.SeedNum THEN 'equal' ELSE 'different' END AS verdict
      FROM (SELECT TeamID, TeamName, Season, TeamSeason, min(SeedNum) AS SeedNum FROM clean_seeds GROUP BY ALL) s
      LEFT JOIN clean_ratings r ON r.TeamSeason = s.TeamSeason)
GROUP BY TeamID, TeamName""")
