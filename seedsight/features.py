"""Feature metadata: one table drives the matchup join, the differences,
the reorientation, the labels and the polarity of every feature.

A matchup feature is the winner's value minus the loser's value of one
statistics column.  Lower ranks are better, so for a rank feature a negative
underdog-minus-favourite value is a strength of the underdog; win share is
the one feature where higher is better.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feature:
    name: str            # column name of the difference, e.g. Diff_Luck
    table: str | None    # clean statistics table the value comes from
    column: str | None   # column of that table
    stem: str            # suffix of the per-side columns W_<stem>, L_<stem>
    position: int | None  # place in the clustering vector, None when excluded
    label: str | None    # display label
    higher_is_better: bool = False


# Feature definitions: difference name, source table, source column, per-side
# stem, clustering position and display label.  Ranks count from 1 (best).
FEATURES: list[Feature] = [
    Feature("Diff_AdjEM", "ratings", "RankAdjEM", "RankAdjEM", None, None),
    Feature("Diff_Luck", "ratings", "RankLuck", "RankLuck", 1, "Luck"),
    Feature("Diff_SOS", "ratings", "RankSOS", "RankSOS", 2, "Strength of Schedule"),
    Feature("Diff_Pythag", "ratings", "RankPythag", "RankPythag", None, None),
    Feature("Diff_APL_Off", "ratings", "RankAPL_Off", "RankAPL_Off", None, None),
    Feature("Diff_eFG", "four_factors", "RankeFG_Pct", "RankeFG", 3, "Effective FG%"),
    Feature("Diff_TO", "four_factors", "RankTO_Pct", "RankTO", 4, "Turnover Rate"),
    Feature("Diff_OR", "four_factors", "RankOR_Pct", "RankOR", 5, "Off. Rebounding"),
    Feature("Diff_FT_Rate", "four_factors", "RankFT_Rate", "RankFT_Rate", 6, "FT Rate"),
    Feature("Diff_DeFG", "four_factors", "RankDeFG_Pct", "RankDeFG", 7, "Def. eFG%"),
    Feature("Diff_AdjOE", "four_factors", "RankAdjOE", "RankAdjOE", 8, "Adj. Off. Efficiency"),
    Feature("Diff_AdjDE", "four_factors", "RankAdjDE", "RankAdjDE", 9, "Adj. Def. Efficiency"),
    Feature("Diff_AdjTempo", "four_factors", "RankAdjTempo", "RankAdjTempo", 10, "Tempo"),
    Feature("Diff_Hgt", "height", "AvgHgtRank", "AvgHgtRank", None, None),
    Feature("Diff_Exp", "height", "ExpRank", "ExpRank", 11, "Experience"),
    Feature("Diff_HgtEff", "height", "HgtEffRank", "HgtEffRank", 12, "Height Efficiency"),
    Feature("Diff_Bench", "height", "BenchRank", "BenchRank", 13, "Bench Depth"),
    Feature("Diff_Continuity", "height", "RankContinuity", "RankContinuity", 14, "Continuity"),
    Feature("Diff_WinPct", "ratings", None, "WinPct", 15, "Win %", higher_is_better=True),
    Feature("SeedDiff", None, None, "Seed", 16, "Seed Gap"),
]

BY_NAME = {f.name: f for f in FEATURES}

# The 18 rank differences, in matchup column order.
RANK_FEATURES = [f for f in FEATURES if f.column is not None]
# The 19 difference columns of the matchup table (rank differences, then win share).
DIFF_COLUMNS = [f.name for f in RANK_FEATURES] + ["Diff_WinPct"]
# The 15 differences that are reoriented to underdog minus favourite.
REFRAMED = sorted((f for f in FEATURES if f.position is not None and f.name != "SeedDiff"),
                  key=lambda f: f.position)
REFRAMED_COLUMNS = [f.name for f in REFRAMED]
# The 16 clustering features, in vector order.
CLUSTER_FEATURES = REFRAMED_COLUMNS + ["SeedDiff"]
LABELS = {f.name: f.label for f in FEATURES if f.label is not None}

# Per-side columns that each statistics table contributes, in matchup order.
SIDE_COLUMNS: dict[str, list[tuple[str, str]]] = {}
for _f in RANK_FEATURES:
    SIDE_COLUMNS.setdefault(_f.table, []).append((_f.column, _f.stem))

STAT_ORDER = ["ratings", "four_factors", "height"]
