"""Standings jobs against their reference SQL, on generated-scale and deliberately odd tables."""

import pytest

from terrace.plans import standings
from terrace.plans import standings_sql as sql
from tests.oracle import assert_matches_sql

CASES = [
    (standings.match_file_status, sql.MATCH_FILE_STATUS_SQL),
    (standings.completed_matches, sql.COMPLETED_MATCHES_SQL),
    (standings.team_match_results, sql.TEAM_MATCH_RESULTS_SQL),
    (standings.football_standings, sql.FOOTBALL_STANDINGS_SQL),
    (standings.standings_history_append, sql.STANDINGS_HISTORY_APPEND_SQL),
    (standings.football_league_balance, sql.FOOTBALL_LEAGUE_BALANCE_SQL),
    (standings.football_league_points, sql.FOOTBALL_LEAGUE_POINTS_SQL),
    (standings.load_counts, sql.LOAD_COUNTS_SQL),
    (standings.basketball_standings, sql.BASKETBALL_STANDINGS_SQL),
    (standings.scoring_profile, sql.SCORING_PROFILE_SQL),
    (standings.venue_splits, sql.VENUE_SPLITS_SQL),
    (standings.playoff_splits, sql.PLAYOFF_SPLITS_SQL),
    (standings.basketball_team_season_detail, sql.BASKETBALL_TEAM_SEASON_DETAIL_SQL),
    (standings.franchise_history, sql.FRANCHISE_HISTORY_SQL),
    (standings.best_seasons, sql.BEST_SEASONS_SQL),
    (standings.repair_game_log, sql.REPAIR_GAME_LOG_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_standings_match_reference_sql(spark, request, tables, job, reference):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, tables_dir), tables_dir, reference)
