"""Bracket odds and picks against every possible course of small tournaments."""

import itertools

import pandas as pd
import pytest

from seedsight.plans import bracket_odds
from seedsight.plans.bracket_odds import ROUNDS

# made-up teams: byes, a shared place, two regions that meet in the semi-final and one that meets them in the final
TEAMS = pd.DataFrame([(1, 11, "A", "W", 1, 0.9), (1, 12, "B", "W", 16, 0.2), (1, 13, "C", "W", 16, 0.3), (1, 14, "D", "W", 8, 0.6),
                      (1, 15, "E", "X", 2, 0.8), (1, 16, "F", "X", 3, 0.7), (1, 17, "G", "Z", 5, 0.5)],
                     columns=["CompID", "TeamID", "TeamName", "Region", "SeedNum", "strength"])
# the same tournament as nested games, each with its round
GAMES = ("Championship", ("F4", ("R32", ("R64", 11, ("Play-In", 12, 13)), 14), ("S16", 15, 16)), 17)
# rounds in which a lone team goes on without a game
BYES = {11: [], 12: [], 13: [], 14: ["R64"], 15: ["R64", "R32"], 16: ["R64", "R32"], 17: ["R64", "R32", "S16", "E8", "F4"]}
LATER = {"R32": ["S16", "E8"], "S16": ["E8"]}  # the winners of these games have none in those


def courses(game):
    """All courses of a game: probability, winner, and the teams that survive each round."""
    if isinstance(game, int):
        return [(1.0, game, [(r, game) for r in BYES[game]])]
    name, left, right = game
    strength, found = dict(zip(TEAMS["TeamID"], TEAMS["strength"])), []
    for (p, a, x), (q, b, y) in itertools.product(courses(left), courses(right)):
        s, t = strength[a], strength[b]
        for winner, chance in ((a, s * (1 - t)), (b, t * (1 - s))):
            found.append((p * q * chance / (s * (1 - t) + t * (1 - s)), winner, x + y + [(r, winner) for r in [name, *LATER.get(name, [])]]))
    return found


def test_odds_equal_enumeration():
    odds = bracket_odds.survival(TEAMS).set_index("TeamID")
    for name, team in itertools.product(ROUNDS, TEAMS["TeamID"]):
        assert odds.loc[team, name] == pytest.approx(sum(p for p, _, passed in courses(GAMES) if (name, team) in passed))


def test_picks_equal_the_best_of_all_brackets():
    odds = bracket_odds.survival(TEAMS).set_index("TeamID")
    score = lambda passed: sum(odds.loc[team, r] * 2 ** ROUNDS.index(r) for r, team in passed if r in ROUNDS)
    best = max((passed for _, _, passed in courses(GAMES)), key=score)
    picks = bracket_odds.best_picks(bracket_odds.survival(TEAMS))
    assert {*zip(picks["Round"], picks["TeamID"])} == {x for x in best if x[0] in ROUNDS}
    assert picks["points"].sum() == pytest.approx(score(best))


def test_equal_teams_go_by_id():
    even = TEAMS.assign(strength=0.5).iloc[[4, 5]].assign(SeedNum=[7, 10])
    assert {*bracket_odds.best_picks(bracket_odds.survival(even[::-1]))["TeamID"]} == {15}


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_laws_on_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    odds = bracket_odds.bracket_advance_odds_query(spark, folder).toPandas()
    picks = bracket_odds.fill_bracket_query(spark, folder).toPandas()
    assert len(odds) and not odds.duplicated(["CompID", "TeamID"]).any()
    assert odds.groupby("CompID")["Championship"].sum().to_numpy() == pytest.approx(1)
    assert (odds[ROUNDS].diff(axis=1).iloc[:, 1:] <= 1e-12).all(axis=None)
    full = odds.groupby("CompID").apply(lambda t: len({*zip(t["Region"], t["SeedNum"])}) == 64, include_groups=False)
    assert (picks.groupby("CompID").size()[full[full].index] == 63).all()
    assert {*picks["CompID"]} == {*odds["CompID"]}


def test_unrated_teams_and_crowded_places(spark):
    seeds = spark.createDataFrame([(2025, 1, 1, "A", 1, "W"), (2025, 1, 2, "B", 1, "X"), (2025, 1, 3, None, 2, "W"), (2025, 1, 1, "A", 4, "W"),
                                   *((2025, 2, i, "A", 3, "W") for i in (4, 5, 6))], "Season long, CompID long, TeamID long, TeamName string, SeedNum long, Region string")
    ratings = spark.createDataFrame([("A", 2025, "2025-03-10", 0.5), ("A", 2025, "2025-03-16", 0.8), ("A", 2025, "2025-04-08", 0.9), ("B", 2025, "2025-03-16", 1.0)],
                                    "TeamName string, Season long, DataThrough string, Pythag double")
    got = {r.TeamID: (r.SeedNum, r.strength) for r in bracket_odds.field(seeds, ratings, 2025).collect()}
    assert got == {1: (1, 0.8), 2: (1, 0.8), 3: (2, 0.5)}
    assert bracket_odds.advance_odds(bracket_odds.field(seeds.limit(0), ratings, 2025)).count() == 0
