"""Signal and report jobs against their reference SQL, on generated-scale and deliberately odd tables."""

import pytest

from terrace.plans import reports
from terrace.plans import reports_sql as sql
from tests.oracle import assert_matches_sql

CASES = [
    (reports.team_sentiment_shares, sql.TEAM_SENTIMENT_SHARES_SQL),
    (reports.team_signals, sql.TEAM_SIGNALS_SQL),
    (reports.weekly_mentions, sql.WEEKLY_MENTIONS_SQL),
    (reports.team_engagement_trend, sql.TEAM_ENGAGEMENT_TREND_SQL),
    (reports.football_top_teams, sql.FOOTBALL_TOP_TEAMS_SQL),
    (reports.basketball_top_teams, sql.BASKETBALL_TOP_TEAMS_SQL),
    (reports.football_team_mentions, sql.FOOTBALL_TEAM_MENTIONS_SQL),
    (reports.basketball_team_mentions, sql.BASKETBALL_TEAM_MENTIONS_SQL),
    (reports.football_team_profiles, sql.FOOTBALL_TEAM_PROFILES_SQL),
    (reports.basketball_team_profiles, sql.BASKETBALL_TEAM_PROFILES_SQL),
    (reports.football_team_search, sql.FOOTBALL_TEAM_SEARCH_SQL),
    (reports.basketball_team_search, sql.BASKETBALL_TEAM_SEARCH_SQL),
    (reports.investment_grades, sql.INVESTMENT_GRADES_SQL),
    (reports.sponsorship_ranking, sql.SPONSORSHIP_RANKING_SQL),
    (reports.team_overview, sql.TEAM_OVERVIEW_SQL),
    (reports.matchday_sentiment, sql.MATCHDAY_SENTIMENT_SQL),
    (reports.fan_overlap, sql.FAN_OVERLAP_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reports_match_reference_sql(spark, request, tables, job, reference):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, tables_dir), tables_dir, reference)
