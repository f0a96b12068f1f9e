"""Names and rounds checked by seeds."""

import pytest
from pyspark.sql import functions as F

from seedsight.plans import seed_checks
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_name_matches_equal_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(seed_checks.verify_name_matches_query(spark, folder), seed_checks.VERIFY_NAME_MATCHES_SQL, folder)


def test_name_matches_by_hand(spark, caplog):
    seeds = spark.createDataFrame([
        (1, "A", 2010, "A_2010", 3), (1, "A", 2010, "A_2010", 3), (1, "A", 2011, "A_2011", 4), (1, "A", 2012, "A_2012", 5),
        (2, "B", 2010, "B_2010", 1), (2, "B", 2011, "B_2011", 2), (3, None, 2010, None, 9)],
        "TeamID long, TeamName string, Season long, TeamSeason string, SeedNum long")
    ratings = spark.createDataFrame([("A_2010", 3), ("A_2011", 4), ("A_2012", 6), ("B_2010", None), ("B_2011", 2)], "TeamSeason string, Seed long")
    matches = seed_checks.verify_name_matches(seeds, ratings)
    assert sorted(map(tuple, matches.collect())) == [
        (1, "A", 3, 2, 1, 0, 0, False), (2, "B", 2, 1, 0, 1, 0, True), (3, None, 1, 0, 0, 0, 1, None)]
    with caplog.at_level("WARNING", "seedsight"):
        seed_checks.warn_suspects(matches)
    assert len(caplog.records) == 1 and "'B'" in caplog.text


def played_bracket() -> dict[frozenset, str]:
    """The round in which each two places meet, by playing out every bracket path."""
    order = [(1, 16), (8, 9), (5, 12), (4, 13), (6, 11), (3, 14), (7, 10), (2, 15)]
    sides = [[(region, seed)] for region in "WXYZ" for pair in order for seed in pair]
    met = {}
    for name in ("R64", "R32", "S16", "E8", "F4", "Championship"):
        met |= {frozenset([a, b]): name for x, y in zip(sides[::2], sides[1::2]) for a in x for b in y}
        sides = [x + y for x, y in zip(sides[::2], sides[1::2])]
    return met


def test_all_places_meet_once(spark):
    rows = [(*sorted(pair)[0], *sorted(pair)[1], name) for pair, name in played_bracket().items()]
    told = seed_checks.meeting_round(*map(F.col, ("region", "seed", "other_region", "other_seed")), F.lit(0))
    pairs = spark.createDataFrame(rows, "region string, seed long, other_region string, other_seed long, name string")
    assert pairs.count() == 64 * 63 // 2 and pairs.where(told != pairs["name"]).count() == 0
