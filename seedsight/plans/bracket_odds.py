"""Each team's way through a bracket before play, and the picks to enter in a pool.

A tournament's places are numbered so that in round r the two halves of every
block of 2^r places meet.  A tournament has 128 teams at most, two to a place,
so that one task can take all of it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsight.operators.dedup import latest_per_key
from seedsight.plans import clean
from seedsight.plans.seed_checks import FIRST_GAMES, REGIONS
from seedsight.sources.tables import RawTables

ROUNDS = ["R64", "R32", "S16", "E8", "F4", "Championship"]
#: picks whose expected scores differ by less are equally good
TIE = 1e-6
TEAM = "CompID long, TeamID long, TeamName string, Region string, SeedNum long, strength double"


def field(seeds: DataFrame, ratings: DataFrame, season: int) -> DataFrame:
    """The teams of a season's brackets with their place and strength.

    Strength is the expected win share (``Pythag``) in the last raw ``ratings``
    before April; without one between 0 and 1 it is the mean of the teams of
    equal seed, or a half.  Tournaments with over two teams in a place are left out."""
    teams = (seeds.where(F.col("Season") == season).groupBy("CompID", "TeamID")
             .agg(F.min("TeamName").alias("TeamName"), F.min(F.struct("SeedNum", "Region")).alias("place"))
             .select("CompID", "TeamID", "TeamName", "place.*"))
    last = latest_per_key(ratings.where((F.col("Season") == season) & (F.col("DataThrough") < f"{season}-04"))
                          .select("TeamName", "Season", "DataThrough", "Pythag"), ["TeamName", "Season"], "DataThrough")
    rated = teams.join(last.where("Pythag > 0 and Pythag < 1").select("TeamName", "Pythag"), "TeamName", "left")
    usual = rated.groupBy("SeedNum").agg(F.avg("Pythag").alias("usual"))
    crowded = teams.groupBy("CompID", "Region", "SeedNum").count().where("count > 2").select("CompID").distinct()
    return (rated.join(usual, "SeedNum").join(crowded, "CompID", "left_anti")
            .select("CompID", "TeamID", "TeamName", "Region", "SeedNum", F.coalesce("Pythag", "usual", F.lit(0.5)).alias("strength")))


def places(teams: pd.DataFrame) -> np.ndarray:
    """The number of each team's place in its bracket, from 0 to 63."""
    return np.array([REGIONS.index(region) * 16 + FIRST_GAMES.index(min(seed, 17 - seed)) * 2 + (seed > 8)
                     for region, seed in zip(teams["Region"], teams["SeedNum"])], np.int64)


def survival(teams: pd.DataFrame) -> pd.DataFrame:
    """One tournament's ``teams`` with the probability of surviving each round."""
    place, a = places(teams), teams["strength"].to_numpy()[:, None]
    beats = a * (1 - a.T) / (a * (1 - a.T) + a.T * (1 - a))
    rivals = (place[:, None] == place) & ~np.eye(len(place), dtype=bool)
    alive = np.where(rivals.any(1), (beats * rivals).sum(1), 1.0)
    result = teams.copy()
    for r, name in enumerate(ROUNDS):
        rivals = (place[:, None] >> r ^ 1) == place >> r
        alive = alive * np.where(rivals.any(1), (beats * rivals) @ alive, 1.0)
        result[name] = alive
    return result


def best_picks(odds: pd.DataFrame) -> pd.DataFrame:
    """The bracket of one tournament with the highest expected score, of all
    in which a team named for a round is named for those before it."""
    odds = odds.sort_values("TeamID", ignore_index=True)
    place = places(odds)
    # scores[r][i]: the best score within team i's block of 2^r places if i is named for it
    scores = [np.zeros(len(odds))]

    def best(r: int, block: int) -> int | None:
        inside = np.flatnonzero(place >> r == block)
        good = inside[scores[r][inside] > scores[r][inside].max(initial=-np.inf) - TIE]
        return int(good[0]) if len(good) else None

    for r, name in enumerate(ROUNDS):
        other = {block: best(r, block) for block in {*(place >> r ^ 1).tolist()}}
        gained = [0.0 if other[b] is None else scores[r][other[b]] for b in (place >> r ^ 1).tolist()]
        scores.append(scores[r] + gained + odds[name].to_numpy() * 2 ** r)
    picks, open_ = [], [(len(ROUNDS), best(len(ROUNDS), 0))]
    while open_:
        r, team = open_.pop()
        if r and team is not None:
            picks.append((ROUNDS[r - 1], team, odds[ROUNDS[r - 1]][team], odds[ROUNDS[r - 1]][team] * 2 ** (r - 1)))
            open_ += [(r - 1, team), (r - 1, best(r - 1, int(place[team] >> (r - 1) ^ 1)))]
    rounds, named, p, points = zip(*picks)
    chosen = odds.loc[list(named), ["CompID", "TeamID", "TeamName", "SeedNum"]].reset_index(drop=True)
    chosen.insert(1, "Round", rounds)
    return chosen.assign(p=p, points=points)


def advance_odds(teams: DataFrame) -> DataFrame:
    """Every team of ``field`` with its chance of surviving each round."""
    return teams.groupBy("CompID").applyInPandas(survival, f"{TEAM}, {', '.join(f'{r} double' for r in ROUNDS)}")


def filled_brackets(teams: DataFrame) -> DataFrame:
    """The best pick for each game of each tournament of ``field``."""
    return teams.groupBy("CompID").applyInPandas(
        lambda one: best_picks(survival(one)), "CompID long, Round string, TeamID long, TeamName string, SeedNum long, p double, points double")


def bracket_advance_odds_query(spark: SparkSession, raw_dir: str, season: int = 2025) -> DataFrame:
    """The chances of all teams of ``season`` before play."""
    raw = RawTables(spark, raw_dir)
    return advance_odds(field(clean.seeds_from(raw), raw.ratings, season))


def fill_bracket_query(spark: SparkSession, raw_dir: str, season: int = 2025) -> DataFrame:
    """The picks for ``season`` with the highest expected score."""
    raw = RawTables(spark, raw_dir)
    return filled_brackets(field(clean.seeds_from(raw), raw.ratings, season))
