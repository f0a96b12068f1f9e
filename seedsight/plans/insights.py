"""Outcome reports over the clean games: upset rates by round, seed pair
and season, seed win rates, team histories, winning margins, and over the
reframed games: rates by underdog conference and by efficiency-rank gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsight.functions.keys import team_season_key
from seedsight.functions.numeric import ratio
from seedsight.operators.sequencing import ROUND_ORDER, round_depth
from seedsight.plans import clean
from seedsight.plans.clean import CLEAN_GAMES_SQL
from seedsight.plans.matchups import UNDERDOG_CTES, eligible_underdogs, matchups_from, underdog_frame
from seedsight.plans.sql import with_ctes
from seedsight.sources.tables import RawTables

GAP_BUCKET = 25


def _rates(df: DataFrame, keys: list[str], extra: list | None = None) -> DataFrame:
    n_el = F.count_if(F.col("SeedDiff") > 1)
    n_up = F.count_if(F.col("Upset") == 1)
    out = (df.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n_games"), n_el.alias("n_eligible"), n_up.alias("n_upsets"),
                *(extra or []))
           .withColumn("upset_rate", ratio(F.col("n_upsets"), F.col("n_eligible"))))
    return out.select(*keys, "n_games", "n_eligible", "n_upsets", "upset_rate",
                      *_extra_names(extra))


def _extra_names(extra: list | None) -> list[str]:
    return ["n_competitions"] if extra else []


def upset_rate_by_round(games: DataFrame) -> DataFrame:
    return _rates(games, ["Round"])


def upset_rate_by_season(games: DataFrame) -> DataFrame:
    return _rates(games, ["Season"], [F.count_distinct("CompID").alias("n_competitions")])


def upset_rate_by_seed_pair(games: DataFrame) -> DataFrame:
    seeded = games.where(F.col("WSeed").isNotNull() & F.col("LSeed").isNotNull())
    return (seeded.groupBy(F.least("WSeed", "LSeed").alias("fav_seed"),
                           F.greatest("WSeed", "LSeed").alias("dog_seed"))
            .agg(F.count(F.lit(1)).alias("n_games"),
                 F.count_if(F.col("WSeed") > F.col("LSeed")).alias("n_dog_wins"),
                 F.count_if(F.col("Upset") == 1).alias("n_upsets"))
            .withColumn("dog_win_rate", ratio(F.col("n_dog_wins"), F.col("n_games"))))


def upset_rate_by_seed_gap(games: DataFrame) -> DataFrame:
    """How often the worse seed wins, by the size of the seed gap, over
    games where both seeds are known; the curve behind the choice of a
    minimum gap for calling a win an upset."""
    seeded = games.where(F.col("SeedDiff").isNotNull())
    return (seeded.groupBy("SeedDiff")
            .agg(F.count(F.lit(1)).alias("n_games"),
                 F.count_if(F.col("WSeed") > F.col("LSeed")).alias("n_dog_wins"),
                 F.count_if(F.col("Upset") == 1).alias("n_upsets"))
            .withColumn("dog_win_rate", ratio(F.col("n_dog_wins"), F.col("n_games"))))


def seed_win_rates(games: DataFrame) -> DataFrame:
    """Each game is a win for seed WSeed and a loss for seed LSeed."""
    sides = games.select(F.explode(F.array(
        F.struct(F.col("WSeed").alias("seed"), F.lit(1).alias("win")),
        F.struct(F.col("LSeed").alias("seed"), F.lit(0).alias("win")))).alias("s")).select("s.*")
    return (sides.where(F.col("seed").isNotNull()).groupBy("seed")
            .agg(F.count_if(F.col("win") == 1).alias("n_wins"), F.count_if(F.col("win") == 0).alias("n_losses"))
            .withColumn("n_games", F.col("n_wins") + F.col("n_losses"))
            .withColumn("win_rate", ratio(F.col("n_wins"), F.col("n_games"))))


def team_tournament_history(games: DataFrame) -> DataFrame:
    """Per results-source team: seasons, games, wins, titles and the deepest
    round reached (Unknown ignored)."""
    sides = games.select("Season", "Round", F.explode(F.array(
        F.struct(F.col("WTeamID").alias("TeamID"), F.lit(1).alias("win")),
        F.struct(F.col("LTeamID").alias("TeamID"), F.lit(0).alias("win")))).alias("s")) \
        .select("Season", "Round", "s.*")
    depth = F.max(round_depth(F.col("Round")))
    names = F.array(*[F.lit(r) for r in ROUND_ORDER])
    return (sides.groupBy("TeamID")
            .agg(F.count_distinct("Season").alias("n_seasons"), F.count(F.lit(1)).alias("n_games"),
                 F.count_if(F.col("win") == 1).alias("n_wins"),
                 F.count_if((F.col("win") == 1) & (F.col("Round") == "Championship")).alias("n_titles"),
                 depth.alias("_depth"))
            .withColumn("best_round", F.when(F.col("_depth").isNotNull(),
                                             F.element_at(names, F.col("_depth").cast("int"))))
            .drop("_depth"))


def margin_by_round(games: DataFrame) -> DataFrame:
    margin = F.col("WScore") - F.col("LScore")
    return (games.groupBy("Round", "Upset")
            .agg(F.count(F.lit(1)).alias("n_games"), F.avg(margin).alias("mean_margin"),
                 F.max(margin).alias("max_margin"), F.count_if(margin == 1).alias("n_one_point")))


def conference_upset_rates(frame: DataFrame, ratings: DataFrame) -> DataFrame:
    """Eligible underdog games grouped by the underdog's conference (null
    when the underdog has no clean ratings row)."""
    conf = ratings.select(F.col("TeamSeason").alias("_key"), "ConfShort")
    games = eligible_underdogs(frame).withColumn("_key", team_season_key("Dog_Team"))
    return (games.join(conf, "_key", "left").groupBy("ConfShort")
            .agg(F.count(F.lit(1)).alias("n_games"), F.count_if(F.col("Upset") == 1).alias("n_upsets"))
            .withColumn("upset_rate", ratio(F.col("n_upsets"), F.col("n_games"))))


def rank_gap_upset_curve(matchups: DataFrame, width: int = GAP_BUCKET) -> DataFrame:
    """Eligible games by the underdog's minus the favourite's efficiency
    margin rank, in buckets of ``width`` ranks (the bucket's lower bound)."""
    frame = eligible_underdogs(underdog_frame(matchups, {"_gap": "RankAdjEM"}))
    return (frame.where(F.col("_gap").isNotNull())
            .groupBy((F.floor(F.col("_gap") / width) * width).cast("bigint").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_games"), F.count_if(F.col("Upset") == 1).alias("n_upsets"))
            .withColumn("upset_rate", ratio(F.col("n_upsets"), F.col("n_games"))))


# ---------------------------------------------------------------- queries over a raw folder

def _games(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean.games_from(RawTables(spark, raw_dir), numbered=False)


def upset_rate_by_round_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return upset_rate_by_round(_games(spark, raw_dir))


def upset_rate_by_season_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return upset_rate_by_season(_games(spark, raw_dir))


def upset_rate_by_seed_pair_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return upset_rate_by_seed_pair(_games(spark, raw_dir))


def upset_rate_by_seed_gap_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return upset_rate_by_seed_gap(_games(spark, raw_dir))


def seed_win_rates_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return seed_win_rates(_games(spark, raw_dir))


def team_tournament_history_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return team_tournament_history(_games(spark, raw_dir))


def margin_by_round_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return margin_by_round(_games(spark, raw_dir))


def conference_upset_rates_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    ratings = clean.clean_ratings(raw.ratings)
    return conference_upset_rates(underdog_frame(matchups_from(raw)), ratings)


def rank_gap_upset_curve_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rank_gap_upset_curve(matchups_from(RawTables(spark, raw_dir)))


# ---------------------------------------------------------------- SQL statements

_GAMES = [("clean_games", CLEAN_GAMES_SQL)]

UPSET_RATE_BY_ROUND_SQL = with_ctes(_GAMES, """
SELECT Round, count(*) AS n_games, CAST(count_if(SeedDiff > 1) AS BIGINT) AS n_eligible,
       CAST(count_if(Upset = 1) AS BIGINT) AS n_upsets,
       CAST(count_if(Upset = 1) AS DOUBLE) / nullif(count_if(SeedDiff > 1), 0) AS upset_rate
FROM clean_games GROUP BY Round""")

UPSET_RATE_BY_SEASON_SQL = with_ctes(_GAMES, """
SELECT Season, count(*) AS n_games, CAST(count_if(SeedDiff > 1) AS BIGINT) AS n_eligible,
       CAST(count_if(Upset = 1) AS BIGINT) AS n_upsets,
       CAST(count_if(Upset = 1) AS DOUBLE) / nullif(count_if(SeedDiff > 1), 0) AS upset_rate,
       count(DISTINCT CompID) AS n_competitions
FROM clean_games GROUP BY Season""")

UPSET_RATE_BY_SEED_PAIR_SQL = with_ctes(_GAMES, """
SELECT least(WSeed, LSeed) AS fav_seed, greatest(WSeed, LSeed) AS dog_seed, count(*) AS n_games,
       CAST(count_if(WSeed > LSeed) AS BIGINT) AS n_dog_wins, CAST(count_if(Upset = 1) AS BIGINT) AS n_upsets,
       CAST(count_if(WSeed > LSeed) AS DOUBLE) / count(*) AS dog_win_rate
FROM clean_games WHERE WSeed IS NOT NULL AND LSeed IS NOT NULL
GROUP BY least(WSeed, LSeed), greatest(WSeed, LSeed)""")

UPSET_RATE_BY_SEED_GAP_SQL = with_ctes(_GAMES, """
SELECT SeedDiff, count(*) AS n_games, CAST(count_if(WSeed > LSeed) AS BIGINT) AS n_dog_wins,
       CAST(count_if(Upset = 1) AS BIGINT) AS n_upsets,
       CAST(count_if(WSeed > LSeed) AS DOUBLE) / count(*) AS dog_win_rate
FROM clean_games WHERE SeedDiff IS NOT NULL GROUP BY SeedDiff""")

SEED_WIN_RATES_SQL = with_ctes(_GAMES, """
SELECT seed, CAST(sum(win) AS BIGINT) AS n_wins, CAST(count(*) - sum(win) AS BIGINT) AS n_losses,
       count(*) AS n_games, CAST(sum(win) AS DOUBLE) / count(*) AS win_rate
FROM (SELECT WSeed AS seed, 1 AS win FROM clean_games UNION ALL SELECT LSeed, 0 FROM clean_games)
WHERE seed IS NOT NULL GROUP BY seed""")

TEAM_TOURNAMENT_HISTORY_SQL = with_ctes(_GAMES, """
SELECT TeamID, count(DISTINCT Season) AS n_seasons, count(*) AS n_games,
       CAST(sum(win) AS BIGINT) AS n_wins,
       CAST(count_if(win = 1 AND Round = 'Championship') AS BIGINT) AS n_titles,
       CASE max(CASE Round WHEN 'Play-In' THEN 1 WHEN 'First Four' THEN 2 WHEN 'R64' THEN 3
                           WHEN 'R32' THEN 4 WHEN 'S16' THEN 5 WHEN 'E8' THEN 6 WHEN 'F4' THEN 7
                           WHEN 'Championship' THEN 8 END)
         WHEN 1 THEN 'Play-In' WHEN 2 THEN 'First Four' WHEN 3 THEN 'R64' WHEN 4 THEN 'R32'
         WHEN 5 THEN 'S16' WHEN 6 THEN 'E8' WHEN 7 THEN 'F4' WHEN 8 THEN 'Championship' END AS best_round
FROM (SELECT Season, Round, WTeamID AS TeamID, 1 AS win FROM clean_games
      UNION ALL SELECT Season, Round, LTeamID, 0 FROM clean_games)
GROUP BY TeamID""")

MARGIN_BY_ROUND_SQL = with_ctes(_GAMES, """
SELECT Round, Upset, count(*) AS n_games, avg(WScore - LScore) AS mean_margin,
       max(WScore - LScore) AS max_margin, CAST(count_if(WScore - LScore = 1) AS BIGINT) AS n_one_point
FROM clean_games GROUP BY Round, Upset""")

CONFERENCE_UPSET_RATES_SQL = with_ctes(UNDERDOG_CTES, """
SELECT r.ConfShort, count(*) AS n_games, CAST(count_if(u.Upset = 1) AS BIGINT) AS n_upsets,
       CAST(count_if(u.Upset = 1) AS DOUBLE) / count(*) AS upset_rate
FROM underdogs u LEFT JOIN clean_ratings r ON r.TeamSeason = u.Dog_Team || '_' || CAST(u.Season AS VARCHAR)
WHERE abs(u.SeedDiff) > 1
GROUP BY r.ConfShort""")

RANK_GAP_UPSET_CURVE_SQL = with_ctes(UNDERDOG_CTES, f"""
SELECT CAST(floor(gap / {GAP_BUCKET}) * {GAP_BUCKET} AS BIGINT) AS bucket, count(*) AS n_games,
       CAST(count_if(Upset = 1) AS BIGINT) AS n_upsets, CAST(count_if(Upset = 1) AS DOUBLE) / count(*) AS upset_rate
FROM (SELECT u.Upset, CASE WHEN coalesce(m.WSeed <= m.LSeed, false) THEN m.L_RankAdjEM - m.W_RankAdjEM
                           ELSE m.W_RankAdjEM - m.L_RankAdjEM END AS gap
      FROM underdogs u JOIN matchups m ON m.GameID = u.GameID
      WHERE abs(u.SeedDiff) > 1)
WHERE gap IS NOT NULL
GROUP BY 1""")
