"""Cleaning: raw game results, seeds and statistics snapshots become the
clean tables the analysis joins.

* games: one row per game (the earliest delivery of each ``SourceOrder``),
  with seeds, resolved names, round, seed gap, upset flag, team-season keys
  and a gapless ``GameID``;
* seeds: one row per valid seeded team and season;
* statistics: one row per team-season from its latest snapshot, with the
  analysis columns only.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsight.functions.keys import team_season_key
from seedsight.functions.seeds import is_valid_seed_code, seed_number, seed_region
from seedsight.operators.dedup import earliest_per_key, latest_per_key
from seedsight.operators.names import resolve_names
from seedsight.operators.outcomes import flag_upsets
from seedsight.operators.schema_checks import drop_columns, require_columns
from seedsight.operators.sequencing import KNOWN_FORMATS, gapless_sequence, label_rounds
from seedsight.session import cut_lineage, scratch_dir
from seedsight.sources.files import read_stored, write_table
from seedsight.sources.tables import RawTables

log = logging.getLogger("seedsight")

FIRST_SEASON = 2002

GAME_COLUMNS = ["GameID", "Season", "CompID", "WTeamID", "WScore", "LTeamID", "LScore",
                "WSeed", "WTeamName", "LSeed", "LTeamName", "Round", "SeedDiff", "Upset",
                "WTeamSeason", "LTeamSeason"]
SEED_COLUMNS = ["Season", "CompID", "TeamID", "TeamName", "SeedNum", "Region", "TeamSeason"]

# Columns each statistics table loses in cleaning: raw measures, snapshot
# metadata and the six efficiency and tempo ranks ratings shares with
# four_factors.
RATINGS_DROPPED = ["DataThrough", "AdjEM", "Pythag", "AdjOE", "OE", "AdjDE", "DE", "Tempo",
                   "AdjTempo", "Luck", "SOS", "SOSO", "SOSD", "NCSOS", "APL_Off", "APL_Def",
                   "ConfAPL_Off", "ConfAPL_Def", "year", "RankOE", "RankDE", "RankTempo",
                   "RankAdjOE", "RankAdjDE", "RankAdjTempo"]
FOUR_FACTORS_DROPPED = ["DataThrough", "ConfOnly", "eFG_Pct", "TO_Pct", "OR_Pct", "FT_Rate",
                        "DeFG_Pct", "DTO_Pct", "DOR_Pct", "DFT_Rate", "OE", "DE", "Tempo",
                        "AdjOE", "AdjDE", "AdjTempo", "year"]
HEIGHT_DROPPED = ["DataThrough", "AvgHgt", "HgtEff", "Hgt5", "Hgt4", "Hgt3", "Hgt2", "Hgt1",
                  "Exp", "Bench", "Continuity", "year"]
TEAMS_DROPPED = ["Coach", "Arena", "ArenaCity", "ArenaState"]

RATINGS_COLUMNS = ["TeamSeason", "TeamName", "Season", "Seed", "ConfShort", "Coach", "Wins",
                   "Losses", "RankAdjEM", "RankPythag", "RankLuck", "RankSOS", "RankSOSO",
                   "RankSOSD", "RankNCSOS", "Event", "RankAPL_Off", "RankAPL_Def",
                   "RankConfAPL_Off", "RankConfAPL_Def"]
FOUR_FACTORS_COLUMNS = ["TeamSeason", "TeamName", "Season", "RankeFG_Pct", "RankTO_Pct",
                        "RankOR_Pct", "RankFT_Rate", "RankDeFG_Pct", "RankDTO_Pct",
                        "RankDOR_Pct", "RankDFT_Rate", "RankOE", "RankDE", "RankTempo",
                        "RankAdjOE", "RankAdjDE", "RankAdjTempo"]
HEIGHT_COLUMNS = ["TeamSeason", "TeamName", "Season", "ConfShort", "AvgHgtRank", "HgtEffRank",
                  "Hgt5Rank", "Hgt4Rank", "Hgt3Rank", "Hgt2Rank", "Hgt1Rank", "ExpRank",
                  "BenchRank", "RankContinuity"]
TEAMS_COLUMNS = ["TeamSeason", "Season", "TeamName", "TeamID", "ConfShort"]


# ---------------------------------------------------------------- seeds

def quarantine_seed_codes(seeds: DataFrame) -> DataFrame:
    """Seed rows whose code is null or not a valid code, repeats kept, with
    the reason ('null' or 'format').  These rows never reach cleaning."""
    return (seeds.where(~is_valid_seed_code("Seed"))
            .select("Season", "CompID", "TeamID", "Seed",
                    F.when(F.col("Seed").isNull(), F.lit("null")).otherwise(F.lit("format"))
                    .alias("reason")))


def valid_seeds(seeds: DataFrame, first_season: int = FIRST_SEASON) -> DataFrame:
    """Distinct valid seed rows with their seed number and region."""
    return (seeds.where((F.col("Season") >= first_season) & is_valid_seed_code("Seed"))
            .select("Season", "CompID", "TeamID",
                    seed_number("Seed").alias("SeedNum"), seed_region("Seed").alias("Region"))
            .distinct())


def seed_lookup(seeds: DataFrame, first_season: int = FIRST_SEASON) -> DataFrame:
    """One seed number per (Season, TeamID).  Repeated rows count once; a
    team listed with two different numbers in a season keeps the smaller,
    so the game joins can never multiply games."""
    return (seeds.where((F.col("Season") >= first_season) & is_valid_seed_code("Seed"))
            .groupBy("Season", "TeamID").agg(F.min(seed_number("Seed")).alias("Seed")))


def clean_tournament_seeds(seeds: DataFrame, team_names: DataFrame, mapping: DataFrame,
                           first_season: int = FIRST_SEASON) -> DataFrame:
    names = resolve_names(team_names, mapping).select("TeamID", F.col("resolved_name").alias("TeamName"))
    return (valid_seeds(seeds, first_season)
            .join(names, "TeamID", "left")
            .withColumn("TeamSeason", team_season_key("TeamName"))
            .select(*SEED_COLUMNS))


# ---------------------------------------------------------------- games

def first_deliveries(results: DataFrame) -> DataFrame:
    """One row per game: the earliest delivery of each ``SourceOrder``."""
    return earliest_per_key(results, ["SourceOrder"], "LoadedAt")


def clean_tournament_games(results: DataFrame, seeds: DataFrame, team_names: DataFrame,
                           mapping: DataFrame, first_season: int = FIRST_SEASON,
                           numbered: bool = True) -> DataFrame:
    """The clean game table (``GAME_COLUMNS``).

    Seeds are looked up by (Season, TeamID) and names by TeamID, each once
    per side, with left joins whose strategy adaptive execution picks from
    the runtime sizes.  Numbering games sorts and checkpoints the frame;
    reports that need no ``GameID`` leave it out with ``numbered=False``.
    """
    games = first_deliveries(
        results.where(F.col("Season") >= first_season)
        .select("Season", "CompID", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore",
                "SourceOrder", "LoadedAt")
    ).drop("LoadedAt")
    games = label_rounds(games, ["CompID", "Season"], ["DayNum", "SourceOrder"])
    lookup = seed_lookup(seeds, first_season)
    names = resolve_names(team_names, mapping).select("TeamID", "resolved_name")
    for side in ("W", "L"):
        games = (games
                 .join(lookup.select("Season", F.col("TeamID").alias(f"{side}TeamID"),
                                     F.col("Seed").alias(f"{side}Seed")),
                       ["Season", f"{side}TeamID"], "left")
                 .join(names.select(F.col("TeamID").alias(f"{side}TeamID"),
                                    F.col("resolved_name").alias(f"{side}TeamName")),
                       f"{side}TeamID", "left")
                 .withColumn(f"{side}TeamSeason", team_season_key(f"{side}TeamName")))
    games = flag_upsets(games)
    if not numbered:
        return games.select(*(c for c in GAME_COLUMNS if c != "GameID"))
    games = gapless_sequence(games, ["Season", "DayNum", "SourceOrder"], "GameID")
    return games.select(*GAME_COLUMNS)


def tournament_formats(games: DataFrame) -> DataFrame:
    """Game count per tournament and whether it is a known bracket format."""
    return (games.groupBy("CompID", "Season").agg(F.count(F.lit(1)).alias("n_games"))
            .withColumn("known_format", F.col("n_games").isin(*KNOWN_FORMATS)))


def warn_unknown_formats(games: DataFrame) -> int:
    """Log a warning for each tournament of unknown format and return how
    many there are.  The rows come to the driver one partition at a time."""
    unknown = cut_lineage(tournament_formats(games).where(~F.col("known_format")).orderBy("CompID", "Season"))
    n = 0
    for n, row in enumerate(unknown.toLocalIterator(), 1):
        log.warning("tournament CompID=%s Season=%s has %s games, a format of unknown "
                    "rounds; its games are labelled Unknown", row.CompID, row.Season, row.n_games)
    return n


# ---------------------------------------------------------------- statistics

def _latest_snapshot(df: DataFrame, table: str, dropped: list[str], columns: list[str]) -> DataFrame:
    require_columns(df, ["TeamName", "Season", "DataThrough"] + dropped, table)
    latest = latest_per_key(df, ["TeamName", "Season"], "DataThrough")
    return (drop_columns(latest, dropped, table)
            .withColumn("TeamSeason", team_season_key("TeamName"))
            .select(*columns))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    return _latest_snapshot(ratings, "ratings", RATINGS_DROPPED, RATINGS_COLUMNS)


def clean_four_factors(four_factors: DataFrame) -> DataFrame:
    return _latest_snapshot(four_factors, "four_factors", FOUR_FACTORS_DROPPED, FOUR_FACTORS_COLUMNS)


def clean_height(height: DataFrame) -> DataFrame:
    return _latest_snapshot(height, "height", HEIGHT_DROPPED, HEIGHT_COLUMNS)


def clean_stat_teams(teams: DataFrame) -> DataFrame:
    """One row per (TeamName, Season) of the statistics directory; rows equal
    in those two columns are copies, so a hash distinct suffices."""
    require_columns(teams, ["TeamName", "Season", "TeamID", "ConfShort"] + TEAMS_DROPPED, "teams")
    return (drop_columns(teams, TEAMS_DROPPED, "teams").distinct()
            .withColumn("TeamSeason", team_season_key("TeamName"))
            .select(*TEAMS_COLUMNS))


CLEAN_STATS = {
    "ratings": clean_ratings,
    "four_factors": clean_four_factors,
    "height": clean_height,
    "teams": clean_stat_teams,
}


# ---------------------------------------------------------------- from a raw folder

def games_from(raw: RawTables, numbered: bool = True) -> DataFrame:
    return clean_tournament_games(raw.tourney_results, raw.tourney_seeds, raw.team_names,
                                  raw.name_mapping, numbered=numbered)


def seeds_from(raw: RawTables) -> DataFrame:
    return clean_tournament_seeds(raw.tourney_seeds, raw.team_names, raw.name_mapping)


def resolve_team_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every results-source team name resolved to the statistics spelling."""
    raw = RawTables(spark, raw_dir)
    return resolve_names(raw.team_names, raw.name_mapping)


def validate_seed_codes(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the seed rows with invalid codes to a quarantine table and
    return it; valid rows are what ``valid_seeds`` passes on."""
    raw = RawTables(spark, raw_dir)
    out = out_dir or scratch_dir(spark, "seed_quarantine")
    bad = quarantine_seed_codes(raw.tourney_seeds)
    if write_table(bad, out, "seed_quarantine"):
        return read_stored(spark, out, "seed_quarantine")
    return bad


def _clean_job(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    out = out_dir or scratch_dir(spark, name)
    if write_table(df, out, name):
        return read_stored(spark, out, name)
    return df


def tournament_games_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean games: quarantine bad seed codes, write the game table
    (replacing it), warn on tournaments of unknown format; return the table."""
    raw = RawTables(spark, raw_dir)
    out = out_dir or scratch_dir(spark, "tournament_games")
    write_table(quarantine_seed_codes(raw.tourney_seeds), out, "seed_quarantine")
    games = _clean_job(spark, games_from(raw), out, "tournament_games")
    warn_unknown_formats(games)
    return games


def tournament_seeds_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    out = out_dir or scratch_dir(spark, "tournament_seeds")
    write_table(quarantine_seed_codes(raw.tourney_seeds), out, "seed_quarantine")
    return _clean_job(spark, seeds_from(raw), out, "tournament_seeds")


def ratings_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    return _clean_job(spark, clean_ratings(RawTables(spark, raw_dir).ratings), out_dir, "ratings")


def four_factors_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    return _clean_job(spark, clean_four_factors(RawTables(spark, raw_dir).four_factors), out_dir,
                      "four_factors")


def height_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    return _clean_job(spark, clean_height(RawTables(spark, raw_dir).height), out_dir, "height")


def stat_teams_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    return _clean_job(spark, clean_stat_teams(RawTables(spark, raw_dir).teams), out_dir, "teams")


# ---------------------------------------------------------------- SQL statements

SEED_CODE_RE2 = "[WXYZ](0[1-9]|1[0-6])[ab]?"

RESOLVED_NAMES_SQL = """
SELECT t.TeamID, t.TeamName AS source_name,
       coalesce(m.stats_name, t.TeamName) AS resolved_name,
       m.results_name IS NOT NULL AS mapped
FROM team_names t LEFT JOIN name_mapping m ON t.TeamName = m.results_name"""

SEED_QUARANTINE_SQL = f"""
SELECT Season, CompID, TeamID, Seed,
       CASE WHEN Seed IS NULL THEN 'null' ELSE 'format' END AS reason
FROM tourney_seeds
WHERE Seed IS NULL OR NOT regexp_full_match(Seed, '{SEED_CODE_RE2}')"""

CLEAN_SEEDS_SQL = f"""
SELECT s.Season, s.CompID, s.TeamID, n.resolved_name AS TeamName, s.SeedNum, s.Region,
       n.resolved_name || '_' || CAST(s.Season AS VARCHAR) AS TeamSeason
FROM (SELECT DISTINCT Season, CompID, TeamID, CAST(substr(Seed, 2, 2) AS BIGINT) AS SeedNum,
             substr(Seed, 1, 1) AS Region
      FROM tourney_seeds
      WHERE Season >= {FIRST_SEASON} AND regexp_full_match(Seed, '{SEED_CODE_RE2}')) s
LEFT JOIN ({RESOLVED_NAMES_SQL}) n ON n.TeamID = s.TeamID"""

CLEAN_GAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Season, DayNum, SourceOrder) AS BIGINT) AS GameID,
       Season, CompID, WTeamID, WScore, LTeamID, LScore, WSeed, WTeamName, LSeed, LTeamName,
       CASE WHEN n NOT IN (63, 64, 66, 67) THEN 'Unknown'
            WHEN n - pos + 1 = 1 THEN 'Championship'
            WHEN n - pos + 1 <= 3 THEN 'F4'
            WHEN n - pos + 1 <= 7 THEN 'E8'
            WHEN n - pos + 1 <= 15 THEN 'S16'
            WHEN n - pos + 1 <= 31 THEN 'R32'
            WHEN n - pos + 1 <= 63 THEN 'R64'
            WHEN n = 64 THEN 'Play-In'
            ELSE 'First Four' END AS Round,
       abs(WSeed - LSeed) AS SeedDiff,
       CAST(CASE WHEN WSeed > LSeed AND abs(WSeed - LSeed) > 1 THEN 1 ELSE 0 END AS BIGINT) AS Upset,
       WTeamName || '_' || CAST(Season AS VARCHAR) AS WTeamSeason,
       LTeamName || '_' || CAST(Season AS VARCHAR) AS LTeamSeason
FROM (
  SELECT g.*, ws.Seed AS WSeed, wn.resolved_name AS WTeamName,
         ls.Seed AS LSeed, ln.resolved_name AS LTeamName,
         count(*) OVER (PARTITION BY g.CompID, g.Season) AS n,
         row_number() OVER (PARTITION BY g.CompID, g.Season ORDER BY g.DayNum, g.SourceOrder) AS pos
  FROM (SELECT Season, CompID, DayNum, WTeamID, WScore, LTeamID, LScore, SourceOrder
        FROM (SELECT *, row_number() OVER (PARTITION BY SourceOrder ORDER BY LoadedAt) AS rn
              FROM tourney_results WHERE Season >= {FIRST_SEASON})
        WHERE rn = 1) g
  LEFT JOIN (SELECT Season, TeamID, min(CAST(substr(Seed, 2, 2) AS BIGINT)) AS Seed
             FROM tourney_seeds
             WHERE Season >= {FIRST_SEASON} AND regexp_full_match(Seed, '{SEED_CODE_RE2}')
             GROUP BY Season, TeamID) ws ON ws.Season = g.Season AND ws.TeamID = g.WTeamID
  LEFT JOIN (SELECT Season, TeamID, min(CAST(substr(Seed, 2, 2) AS BIGINT)) AS Seed
             FROM tourney_seeds
             WHERE Season >= {FIRST_SEASON} AND regexp_full_match(Seed, '{SEED_CODE_RE2}')
             GROUP BY Season, TeamID) ls ON ls.Season = g.Season AND ls.TeamID = g.LTeamID
  LEFT JOIN ({RESOLVED_NAMES_SQL}) wn ON wn.TeamID = g.WTeamID
  LEFT JOIN ({RESOLVED_NAMES_SQL}) ln ON ln.TeamID = g.LTeamID
)"""


def _latest_snapshot_sql(table: str, columns: list[str]) -> str:
    cols = ", ".join("TeamName || '_' || CAST(Season AS VARCHAR) AS TeamSeason" if c == "TeamSeason"
                     else c for c in columns)
    return f"""
SELECT {cols}
FROM (SELECT *, row_number() OVER (PARTITION BY TeamName, Season ORDER BY DataThrough DESC) AS rn
      FROM {table})
WHERE rn = 1"""


CLEAN_RATINGS_SQL = _latest_snapshot_sql("ratings", RATINGS_COLUMNS)
CLEAN_FOUR_FACTORS_SQL = _latest_snapshot_sql("four_factors", FOUR_FACTORS_COLUMNS)
CLEAN_HEIGHT_SQL = _latest_snapshot_sql("height", HEIGHT_COLUMNS)
CLEAN_STAT_TEAMS_SQL = """
SELECT DISTINCT TeamName || '_' || CAST(Season AS VARCHAR) AS TeamSeason, Season, TeamName,
       TeamID, ConfShort
FROM teams"""
