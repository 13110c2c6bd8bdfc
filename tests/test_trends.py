"""Long-term trends against plain Python, on made-up teams and on the tables."""

import math
import random
from collections import defaultdict
from statistics import median

import pytest

from terrace.operators.trends import yearly_trends
from terrace.plans import standings


def plain_trend(years: dict) -> tuple:
    rates = sorted((year, 100 * wins / games) for year, (wins, games) in years.items() if games)
    pairs = [(a, b) for k, a in enumerate(rates) for b in rates[k + 1:]]
    s = sum((b[1] > a[1]) - (b[1] < a[1]) for a, b in pairs)
    values, n = [rate for _, rate in rates], len(rates)
    ties = sum(t * (t - 1) * (2 * t + 5) for t in map(values.count, set(values)))
    spread = math.sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18)
    p = 1.0 if s == 0 else math.erfc((abs(s) - 1) / spread / math.sqrt(2))
    return (n, rates[0][0], rates[-1][0], median((b[1] - a[1]) / (b[0] - a[0]) for a, b in pairs), s, p,
            "stable" if p >= 0.05 else "up" if s > 0 else "down")


def check(found, teams):
    assert set(found) == {team for team, years in teams.items() if sum(g > 0 for _, g in years.values()) > 1}
    for team, row in found.items():
        expected = plain_trend(teams[team])
        assert (row.years, row.first_year, row.last_year, row.s, row.trend) == (*expected[:3], expected[4], expected[6])
        assert row.slope == pytest.approx(expected[3], abs=6e-7) and row.p_value == pytest.approx(expected[5], abs=6e-5)


def test_trends_with_gaps_ties_and_single_years(spark):
    rng, rows = random.Random(4), []
    for team in range(30):
        for year in rng.sample(range(1960, 2020), rng.randint(1, 25)):
            wins = min(10, max(0, rng.randint(0, 6) + (year - 1990) // 12 * (team % 3 - 1)))
            rows += [(f"t{team}", year, wins, 10), (f"t{team}", year, 0, rng.choice([0, 10]))]
    rows += [("level", year, 1, 2) for year in range(2000, 2006)] + [("idle", 2000, 0, 0), ("idle", 2001, 1, 2)]
    teams = defaultdict(lambda: defaultdict(lambda: (0, 0)))
    for team, year, wins, games in rows:
        before = teams[team][year]
        teams[team][year] = (before[0] + wins, before[1] + games)
    frame = spark.createDataFrame(rows, "team string, year int, wins long, games_played long")
    found = {r.team: r for r in yearly_trends(frame, ["team"]).collect()}
    check(found, teams)
    assert found["level"].p_value == 1 and {r.trend for r in found.values()} == {"up", "down", "stable"}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_trends_of_both_sports(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    teams = defaultdict(lambda: defaultdict(lambda: (0, 0)))
    logs = standings.game_log(spark, tables_dir).unionByName(standings.game_log(spark, tables_dir, "game_log_archive"))
    rows = [("basketball", "NBA", r.fran_id, r.year_id, r.game_result == "W", 1) for r in logs.collect() if r.fran_id is not None]
    rows += [("football", r.league, r.team, int(r.season[:4]), r.wins, r.games_played)
             for r in standings.build_football_standings(spark, tables_dir).collect() if r.season[:4].isdigit()]
    for *team, year, wins, games in rows:
        before = teams[tuple(team)][year]
        teams[tuple(team)][year] = (before[0] + wins, before[1] + games)
    check({(r.sport, r.league, r.team): r for r in standings.long_term_team_trends(spark, tables_dir).collect()}, teams)
