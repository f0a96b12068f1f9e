"""Proposed name pairs against the known ones."""

import pytest

from seedsight.operators.name_matching import name_likeness, one_to_one
from seedsight.plans import name_mapping
from seedsight.plans.name_mapping import suggest_name_mapping
from seedsight.sources.tables import RawTables


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "sf01", "odd"])
def test_known_pairs_are_found(spark, request, folder):
    raw = RawTables(spark, request.getfixturevalue(folder))
    got = {r.results_name: (r.stats_name, r.score) for r in suggest_name_mapping(raw.team_names, raw.tourney_seeds, raw.ratings).collect()}
    results = {r[0] for r in raw.team_names.select("TeamName").distinct().collect()}
    stats = {r[0] for r in raw.ratings.select("TeamName").distinct().collect()}
    known = {r.results_name: r.stats_name for r in raw.name_mapping.collect()
             if r.results_name in results - stats and r.stats_name in stats}
    wrong = [n for n, s in known.items() if got.get(n, (None,))[0] != s]
    assert len(wrong) <= max(1, 0.05 * len(known))
    assert set(got) <= results - stats and {s for s, _ in got.values()} <= stats
    assert len({s for s, _ in got.values()}) == len(got) and all(0 <= p <= 1 for _, p in got.values())


def test_likeness_knows_short_forms():
    # names made up for the test: the first is closer to the second than to the third
    for name, right, wrong in [("N Wevumon", "North Wevumon", "North Vewumon Tech"), ("St Bidanon", "Saint Bidanon", "Bidanon St."),
                               ("Bidanon St", "Bidanon St.", "Saint Bidanon"), ("Bafídan", "Bafídan", "Bafodan"),
                               ("Nizinan Tech Institute o", "Nizinan Tech Institute of Letters and Arts", "Nizinan Tech"),
                               ("Deneler College", "Deneler Col.", "Deneler Valley")]:
        assert name_likeness(name, right) > max(0.85, name_likeness(name, wrong))
    assert name_likeness("", "x") == name_likeness("Abc", "Xyz") == 0


def test_one_to_one_gives_the_rest_their_next_choice(spark):
    pairs = [("a", "x", 0.9), ("b", "x", 0.8), ("b", "y", 0.7), ("c", "y", 0.6), ("d", "z", 0.5), ("e", "z", 0.5)]
    got = one_to_one(spark.createDataFrame(pairs, "left string, right string, score double")).collect()
    assert sorted((r.left, r.right) for r in got) == [("a", "x"), ("b", "y"), ("d", "z")]


def test_a_common_word_does_not_pair_all_names(spark, monkeypatch):
    # names made up for the test: all share a word, and one differs by a letter at the end of its own
    own = [a + b + "ven" for a in ("ba", "ce", "di", "fo", "gu", "ha") for b in ("lor", "mit", "nas", "pek", "rud")]
    teams = spark.createDataFrame([(i, f"St {w.title()}") for i, w in enumerate(own)], "TeamID long, TeamName string")
    seeds = spark.createDataFrame([], "Season long, CompID long, Seed string, TeamID long")
    stats = [f"Saint {w.title()}" for w in own[:-1]] + [f"Saint {own[-1].title()[:-1]}r"]
    ratings = spark.createDataFrame([(n, 2020, None) for n in stats], "TeamName string, Season long, Seed double")
    compared, candidates = [], name_mapping.candidates

    def counted(*args):
        pairs = candidates(*args)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(name_mapping, "candidates", counted)
    got = {r.results_name: r.stats_name for r in suggest_name_mapping(teams, seeds, ratings).collect()}
    assert got == {f"St {w.title()}": n for w, n in zip(own, stats)}
    assert sum(compared) <= 2 * len(own)
