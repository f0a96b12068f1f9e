import pytest

from seedsight.plans import audits, insights
from tests.oracle import assert_same

CASES = [
    ("upset_rate_by_round", insights.upset_rate_by_round_query, insights.UPSET_RATE_BY_ROUND_SQL),
    ("upset_rate_by_season", insights.upset_rate_by_season_query, insights.UPSET_RATE_BY_SEASON_SQL),
    ("upset_rate_by_seed_pair", insights.upset_rate_by_seed_pair_query, insights.UPSET_RATE_BY_SEED_PAIR_SQL),
    ("seed_win_rates", insights.seed_win_rates_query, insights.SEED_WIN_RATES_SQL),
    ("upset_rate_by_seed_gap", insights.upset_rate_by_seed_gap_query, insights.UPSET_RATE_BY_SEED_GAP_SQL),
    ("team_tournament_history", insights.team_tournament_history_query, insights.TEAM_TOURNAMENT_HISTORY_SQL),
    ("margin_by_round", insights.margin_by_round_query, insights.MARGIN_BY_ROUND_SQL),
    ("conference_upset_rates", insights.conference_upset_rates_query, insights.CONFERENCE_UPSET_RATES_SQL),
    ("rank_gap_upset_curve", insights.rank_gap_upset_curve_query, insights.RANK_GAP_UPSET_CURVE_SQL),
    ("table_inventory", audits.table_inventory_query, audits.TABLE_INVENTORY_SQL),
    ("season_coverage", audits.season_coverage_query, audits.SEASON_COVERAGE_SQL),
    ("key_uniqueness_audit", audits.key_uniqueness_audit_query, audits.KEY_UNIQUENESS_AUDIT_SQL),
    ("seed_field_audit", audits.seed_field_audit_query, audits.SEED_FIELD_AUDIT_SQL),
    ("season_formats", audits.season_formats_query, audits.SEASON_FORMATS_SQL),
    ("name_distinct_counts", audits.name_distinct_counts_query, audits.NAME_DISTINCT_COUNTS_SQL),
    ("name_audit", audits.name_audit_query, audits.NAME_AUDIT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, query, sql):
    assert_same(query(spark, odd), sql, odd)


def test_approx_name_cardinality_within_bounds(spark, odd):
    got = {r.dataset: r for r in audits.approx_name_cardinality_query(spark, odd).collect()}
    for t in ("ratings", "four_factors", "height", "teams"):
        _, rows = __import__("tests.oracle", fromlist=["run_sql"]).run_sql(
            f"SELECT count(DISTINCT TeamName), count(DISTINCT (TeamName, Season)) FROM {t}", odd)
        names, pairs = rows[0]
        assert abs(got[t].approx_names - names) <= 0.05 * names
        assert abs(got[t].approx_team_seasons - pairs) <= 0.05 * pairs


def test_format_and_round_laws(spark, odd):
    from seedsight.plans import clean
    from seedsight.sources.tables import RawTables
    games = clean.games_from(RawTables(spark, odd))
    n = games.count()
    formats = audits.tournament_formats(games).collect()
    assert sum(r.n_games for r in formats) == n
    by_round = insights.upset_rate_by_round(games).collect()
    assert sum(r.n_games for r in by_round) == n
    assert all(r.n_upsets <= r.n_eligible <= r.n_games for r in by_round)
    history = insights.team_tournament_history(games).collect()
    assert all(r.n_wins <= r.n_games for r in history)
    assert sum(r.n_wins for r in history) == n
