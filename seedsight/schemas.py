"""Declared schemas of the raw input tables.

Reading with a declared schema keeps types stable across sources and years
(no inference pass over the data) and lets a missing column fail loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DoubleType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Box-score columns of one side of a game, in delivered order.
BOX_SCORE = ["FGM", "FGA", "FGM3", "FGA3", "FTM", "FTA", "OR", "DR", "Ast", "TO", "Stl", "Blk", "PF"]

TEAM_NAMES = _struct([("TeamID", L), ("TeamName", S), ("FirstD1Season", L), ("LastD1Season", L)])

NAME_MAPPING = _struct([("results_name", S), ("stats_name", S)])

TOURNEY_SEEDS = _struct([("Season", L), ("CompID", L), ("Seed", S), ("TeamID", L)])

TOURNEY_RESULTS = _struct(
    [("Season", L), ("CompID", L), ("DayNum", L), ("WTeamID", L), ("WScore", L),
     ("LTeamID", L), ("LScore", L), ("WLoc", S), ("NumOT", L)]
    + [("W" + c, L) for c in BOX_SCORE]
    + [("L" + c, L) for c in BOX_SCORE]
    + [("SourceOrder", L), ("LoadedAt", T.TimestampType())]
)

RATINGS = _struct(
    [("TeamName", S), ("Season", L), ("DataThrough", S), ("Seed", L), ("ConfShort", S),
     ("Coach", S), ("Wins", L), ("Losses", L), ("Event", S)]
    + [(c, D) for c in ["AdjEM", "Pythag", "AdjOE", "OE", "AdjDE", "DE", "Tempo", "AdjTempo",
                        "Luck", "SOS", "SOSO", "SOSD", "NCSOS", "APL_Off", "APL_Def",
                        "ConfAPL_Off", "ConfAPL_Def"]]
    + [("year", L)]
    + [(c, L) for c in ["RankAdjEM", "RankPythag", "RankLuck", "RankSOS", "RankSOSO",
                        "RankSOSD", "RankNCSOS", "RankAPL_Off", "RankAPL_Def",
                        "RankConfAPL_Off", "RankConfAPL_Def", "RankOE", "RankDE",
                        "RankTempo", "RankAdjOE", "RankAdjDE", "RankAdjTempo"]]
)

FOUR_FACTORS = _struct(
    [("TeamName", S), ("Season", L), ("DataThrough", S), ("ConfOnly", S)]
    + [(c, D) for c in ["eFG_Pct", "TO_Pct", "OR_Pct", "FT_Rate", "DeFG_Pct", "DTO_Pct",
                        "DOR_Pct", "DFT_Rate", "OE", "DE", "Tempo", "AdjOE", "AdjDE",
                        "AdjTempo"]]
    + [("year", L)]
    + [(c, L) for c in ["RankeFG_Pct", "RankTO_Pct", "RankOR_Pct", "RankFT_Rate",
                        "RankDeFG_Pct", "RankDTO_Pct", "RankDOR_Pct", "RankDFT_Rate",
                        "RankOE", "RankDE", "RankTempo", "RankAdjOE", "RankAdjDE",
                        "RankAdjTempo"]]
)

HEIGHT = _struct(
    [("TeamName", S), ("Season", L), ("DataThrough", S), ("ConfShort", S)]
    + [(c, D) for c in ["AvgHgt", "HgtEff", "Hgt5", "Hgt4", "Hgt3", "Hgt2", "Hgt1", "Exp",
                        "Bench", "Continuity"]]
    + [("year", L)]
    + [(c, L) for c in ["AvgHgtRank", "HgtEffRank", "Hgt5Rank", "Hgt4Rank", "Hgt3Rank",
                        "Hgt2Rank", "Hgt1Rank", "ExpRank", "BenchRank", "RankContinuity"]]
)

TEAMS = _struct(
    [("TeamName", S), ("Season", L), ("TeamID", L), ("ConfShort", S), ("Coach", S),
     ("Arena", S), ("ArenaCity", S), ("ArenaState", S)]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "team_names": TEAM_NAMES,
    "name_mapping": NAME_MAPPING,
    "tourney_seeds": TOURNEY_SEEDS,
    "tourney_results": TOURNEY_RESULTS,
    "ratings": RATINGS,
    "four_factors": FOUR_FACTORS,
    "height": HEIGHT,
    "teams": TEAMS,
}

# The statistics-source tables, keyed by (TeamName, Season).
STAT_TABLES = ["ratings", "four_factors", "height", "teams"]
