
from seedsight.plans import clean
from seedsight.sources.tables import RawTables
from tests.oracle import assert_same


def test_clean_games_match_sql(spark, sf001):
    raw = RawTables(spark, sf001)
    assert_same(clean.games_from(raw), clean.CLEAN_GAMES_SQL, sf001)


def test_clean_games_on_odd_rows(spark, odd):
    raw = RawTables(spark, odd)
    games = clean.games_from(raw)
    assert_same(games, clean.CLEAN_GAMES_SQL, odd)
    ids = [r.GameID for r in games.select("GameID").orderBy("GameID").collect()]
    assert ids == list(range(1, len(ids) + 1))


def test_clean_seeds_match_sql(spark, odd):
    raw = RawTables(spark, odd)
    assert_same(clean.seeds_from(raw), clean.CLEAN_SEEDS_SQL, odd)


def test_quarantine_match_sql(spark, odd):
    raw = RawTables(spark, odd)
    assert_same(clean.quarantine_seed_codes(raw.tourney_seeds), clean.SEED_QUARANTINE_SQL, odd)


def test_resolved_names_match_sql(spark, odd):
    assert_same(clean.resolve_team_names(spark, odd), clean.RESOLVED_NAMES_SQL, odd)


def test_clean_stats_match_sql(spark, odd):
    raw = RawTables(spark, odd)
    assert_same(clean.clean_ratings(raw.ratings), clean.CLEAN_RATINGS_SQL, odd)
    assert_same(clean.clean_four_factors(raw.four_factors), clean.CLEAN_FOUR_FACTORS_SQL, odd)
    assert_same(clean.clean_height(raw.height), clean.CLEAN_HEIGHT_SQL, odd)
    assert_same(clean.clean_stat_teams(raw.teams), clean.CLEAN_STAT_TEAMS_SQL, odd)


def test_warnings_for_unknown_formats_and_unmatched_names(spark, odd, caplog):
    import logging
    from seedsight.plans import audits
    caplog.set_level(logging.WARNING, logger="seedsight")
    raw = RawTables(spark, odd)
    games = clean.games_from(raw)
    n_unknown = clean.warn_unknown_formats(games)
    n_unmatched = audits.warn_unmatched(audits.name_audit(games, clean.seeds_from(raw), raw.four_factors))
    text = caplog.text
    assert n_unknown > 0 and "format of unknown rounds" in text
    assert n_unmatched > 0 and "statistics source lacks" in text
