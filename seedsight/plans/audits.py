"""Audits of the raw and clean tables: inventories, coverage, key
uniqueness, tournament formats, seed fields and name reconciliation.

Audits report; they never fail a job.  Where an audit warns, every finding
has a line in the log.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsight.functions.keys import team_season_key
from seedsight.functions.seeds import is_play_in_code, is_valid_seed_code, seed_number, seed_region
from seedsight.operators.names import distinct_values, unmatched_values
from seedsight.plans import clean
from seedsight.plans.clean import (CLEAN_GAMES_SQL, CLEAN_SEEDS_SQL, SEED_CODE_RE2,
                                   tournament_formats, warn_unknown_formats)
from seedsight.plans.sql import with_ctes
from seedsight.schemas import RAW_SCHEMAS, STAT_TABLES
from seedsight.session import cut_lineage
from seedsight.sources.tables import RawTables

log = logging.getLogger("seedsight")

RAW_ORDER = ["team_names", "name_mapping", "tourney_seeds", "tourney_results", "ratings",
             "four_factors", "height", "teams"]
NATURAL_KEYS = {
    "team_names": ["TeamID"],
    "name_mapping": ["results_name"],
    "tourney_seeds": ["Season", "TeamID"],
    "tourney_results": ["SourceOrder"],
    "ratings": ["TeamName", "Season"],
    "four_factors": ["TeamName", "Season"],
    "height": ["TeamName", "Season"],
    "teams": ["TeamName", "Season"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of each table, in one job over all scans."""
    return _union([df.agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(name).alias("table"), "n_rows",
                           F.lit(len(df.columns)).cast("bigint").alias("n_columns"))
                   for name, df in tables.items()])


def season_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([df.agg(F.count(F.lit(1)).alias("n_rows"), F.min("Season").alias("first_season"),
                          F.max("Season").alias("last_season"),
                          F.count_distinct("Season").alias("n_seasons"))
                   .select(F.lit(name).alias("dataset"), "n_rows", "first_season", "last_season", "n_seasons")
                   for name, df in tables.items()])


def key_uniqueness(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Rows, distinct keys (nulls are values), keys held by several rows,
    and rows that repeat another row exactly."""
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))  # distinct rows, with copies
    per_key = rows.groupBy(*keys).agg(F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_d"))
    return per_key.agg(
        F.lit(table).alias("table"), F.lit(",".join(keys)).alias("key_columns"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"), F.count_if(F.col("_n") > 1).alias("n_dup_keys"),
        F.coalesce(F.sum("_n") - F.sum("_d"), F.lit(0)).cast("bigint").alias("n_repeat_rows"))


def seed_field_audit(seeds: DataFrame) -> DataFrame:
    """Per tournament field of valid seed rows: teams, regions, play-in
    teams and the seed range."""
    valid = seeds.where(is_valid_seed_code("Seed")).distinct()
    return (valid.groupBy("CompID", "Season")
            .agg(F.count_distinct("TeamID").alias("n_teams"),
                 F.count_distinct(seed_region("Seed")).alias("n_regions"),
                 F.count_distinct(F.when(is_play_in_code("Seed"), F.col("TeamID"))).alias("n_playin"),
                 F.min(seed_number("Seed")).alias("min_seed"), F.max(seed_number("Seed")).alias("max_seed")))


def name_distinct_counts(games: DataFrame, team_names: DataFrame) -> DataFrame:
    """Per side: distinct names before mapping, after mapping, and distinct
    team-season keys.  A fall from before to after shows merged names."""
    out = []
    for side in ("W", "L"):
        before = team_names.select(F.col("TeamID").alias(f"{side}TeamID"), F.col("TeamName").alias("_before"))
        g = games.join(before, f"{side}TeamID", "left")
        out.append(g.agg(F.count_distinct("_before").alias("n_before"),
                         F.count_distinct(f"{side}TeamName").alias("n_after"),
                         F.count_distinct(f"{side}TeamSeason").alias("n_keys"))
                   .select(F.lit(f"{side}TeamName").alias("column"), "n_before", "n_after", "n_keys"))
    return _union(out)


def name_audit(games: DataFrame, seeds: DataFrame, four_factors: DataFrame) -> DataFrame:
    """Names and team-season keys of the clean tournament tables that the
    statistics source lacks (exact comparison)."""
    names = distinct_values(games, ["WTeamName", "LTeamName"]).unionByName(
        distinct_values(seeds, ["TeamName"])).distinct()
    keys = distinct_values(games, ["WTeamSeason", "LTeamSeason"]).unionByName(
        distinct_values(seeds, ["TeamSeason"])).distinct()
    known_names = four_factors.select(F.col("TeamName").alias("value"))
    known_keys = four_factors.select(team_season_key("TeamName").alias("value"))
    return (unmatched_values(names, known_names).select(F.lit("name").alias("level"), "value")
            .unionByName(unmatched_values(keys, known_keys).select(F.lit("team_season").alias("level"), "value")))


def warn_unmatched(audit: DataFrame) -> int:
    """Log a warning per unmatched value and return how many there are; never
    fails.  The rows come to the driver one partition at a time."""
    n = 0
    for n, row in enumerate(cut_lineage(audit.orderBy("level", "value")).toLocalIterator(), 1):
        log.warning("statistics source lacks %s %r", row.level, row.value)
    return n


def approx_name_cardinality(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct names and team-seasons per table."""
    return _union([df.agg(F.approx_count_distinct("TeamName", rsd).alias("approx_names"),
                          F.approx_count_distinct(F.struct("TeamName", "Season"), rsd).alias("approx_team_seasons"))
                   .select(F.lit(name).alias("dataset"), "approx_names", "approx_team_seasons")
                   for name, df in tables.items()])


# ---------------------------------------------------------------- queries over a raw folder

def table_inventory_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return table_inventory({t: raw[t] for t in RAW_ORDER})


def season_coverage_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return season_coverage({t: raw[t] for t in STAT_TABLES})


def key_uniqueness_audit_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return _union([key_uniqueness(raw[t], t, NATURAL_KEYS[t]) for t in RAW_ORDER])


def seed_field_audit_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return seed_field_audit(RawTables(spark, raw_dir).tourney_seeds)


def season_formats_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    games = clean.games_from(RawTables(spark, raw_dir), numbered=False)
    warn_unknown_formats(games)
    return tournament_formats(games)


def name_distinct_counts_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return name_distinct_counts(clean.games_from(raw, numbered=False), raw.team_names)


def name_audit_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    audit = name_audit(clean.games_from(raw, numbered=False), clean.seeds_from(raw), raw.four_factors)
    warn_unmatched(audit)
    return audit


def approx_name_cardinality_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return approx_name_cardinality({t: raw[t] for t in STAT_TABLES})


# ---------------------------------------------------------------- SQL statements

TABLE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", count(*) AS n_rows, CAST({len(RAW_SCHEMAS[t])} AS BIGINT) AS n_columns FROM {t}"
    for t in RAW_ORDER)

SEASON_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, count(*) AS n_rows, min(Season) AS first_season, max(Season) AS last_season, "
    f"count(DISTINCT Season) AS n_seasons FROM {t}" for t in STAT_TABLES)

KEY_UNIQUENESS_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", '{",".join(k)}' AS key_columns,
       (SELECT count(*) FROM {t}) AS n_rows,
       (SELECT count(*) FROM (SELECT 1 FROM {t} GROUP BY {", ".join(k)})) AS n_keys,
       (SELECT count(*) FROM (SELECT 1 FROM {t} GROUP BY {", ".join(k)} HAVING count(*) > 1)) AS n_dup_keys,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeat_rows"""
    for t, k in NATURAL_KEYS.items())

SEED_FIELD_AUDIT_SQL = f"""
SELECT CompID, Season, count(DISTINCT TeamID) AS n_teams, count(DISTINCT substr(Seed, 1, 1)) AS n_regions,
       count(DISTINCT CASE WHEN right(Seed, 1) IN ('a', 'b') THEN TeamID END) AS n_playin,
       min(CAST(substr(Seed, 2, 2) AS BIGINT)) AS min_seed, max(CAST(substr(Seed, 2, 2) AS BIGINT)) AS max_seed
FROM (SELECT DISTINCT * FROM tourney_seeds WHERE regexp_full_match(Seed, '{SEED_CODE_RE2}'))
GROUP BY CompID, Season"""

SEASON_FORMATS_SQL = with_ctes([("clean_games", CLEAN_GAMES_SQL)], """
SELECT CompID, Season, count(*) AS n_games, count(*) IN (63, 64, 66, 67) AS known_format
FROM clean_games GROUP BY CompID, Season""")

NAME_DISTINCT_COUNTS_SQL = with_ctes([("clean_games", CLEAN_GAMES_SQL)], """
SELECT 'WTeamName' AS "column", count(DISTINCT t.TeamName) AS n_before, count(DISTINCT g.WTeamName) AS n_after,
       count(DISTINCT g.WTeamSeason) AS n_keys
FROM clean_games g LEFT JOIN team_names t ON t.TeamID = g.WTeamID
UNION ALL
SELECT 'LTeamName', count(DISTINCT t.TeamName), count(DISTINCT g.LTeamName), count(DISTINCT g.LTeamSeason)
FROM clean_games g LEFT JOIN team_names t ON t.TeamID = g.LTeamID""")

NAME_AUDIT_SQL = with_ctes([("clean_games", CLEAN_GAMES_SQL), ("clean_seeds", CLEAN_SEEDS_SQL)], """
SELECT DISTINCT 'name' AS level, v AS value
FROM (SELECT WTeamName AS v FROM clean_games UNION ALL SELECT LTeamName FROM clean_games
      UNION ALL SELECT TeamName FROM clean_seeds)
WHERE v IS NOT NULL AND v NOT IN (SELECT TeamName FROM four_factors)
UNION ALL
SELECT DISTINCT 'team_season', v
FROM (SELECT WTeamSeason AS v FROM clean_games UNION ALL SELECT LTeamSeason FROM clean_games
      UNION ALL SELECT TeamSeason FROM clean_seeds)
WHERE v IS NOT NULL AND v NOT IN (SELECT TeamName || '_' || CAST(Season AS VARCHAR) FROM four_factors)""")

