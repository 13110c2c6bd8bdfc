"""Strength ratings against the equations that define them, and against a plain repeated solution."""

from collections import defaultdict

import pytest

from terrace.operators.ratings import strength_ratings
from terrace.plans import standings

POINTS = {"win": 1.0, "draw": 0.5, "loss": 0.0}
SIDES = "season string, league string, team string, opponent string, result string"


def expected(a: float, b: float) -> float:
    return 1 / (1 + 10 ** ((b - a) / 400))


def check(rows, sides):
    leagues = defaultdict(list)
    for side in sides:
        if side.team is not None and side.opponent is not None:
            leagues[side.season, side.league, side.team].append((side.opponent, POINTS[side.result]))
    found = {(r.season, r.league, r.team): r for r in rows}
    assert len(rows) == len(found) and set(found) == set(leagues)
    for (season, league, team), games in leagues.items():
        row = found[season, league, team]
        others = [found[season, league, opponent].strength for opponent, _ in games]
        scores = sum(expected(row.strength, other) for other in others) + expected(row.strength, 1500)
        assert scores == pytest.approx(sum(points for _, points in games) + 0.5, abs=1e-8)
        assert row.matches == len(games) and row.opponent_strength == pytest.approx(sum(others) / len(others))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_expected_scores_equal_actual_scores(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    check(standings.team_strength_ratings(spark, tables_dir).collect(), standings.team_match_results(spark, tables_dir).collect())


def both(season, league, a, b, result):
    other = {"win": "loss", "loss": "win", "draw": "draw"}[result]
    return [(season, league, a, b, result), (season, league, b, a, other)]


def test_unbeaten_winless_and_nameless_teams(spark):
    games = [side for _ in range(300) for side in both("s", "x", "best", "middle", "win") + both("s", "x", "middle", "worst", "win")]
    games += both("s", "y", "best", "worst", "loss") + both("t", "x", "one", None, "win") + both(None, "x", "self", "self", "draw")
    frame = spark.createDataFrame(games, SIDES)
    rows = strength_ratings(frame).collect()
    check(rows, frame.collect())
    strength = {(r.league, r.team): r.strength for r in rows}
    assert strength["x", "best"] > strength["x", "middle"] + 400 > strength["x", "worst"] + 800
    assert strength["y", "best"] < 1500 < strength["y", "worst"] and strength["x", "self"] == pytest.approx(1500)


def test_equals_small_repeated_solution(spark):
    games = both("s", "x", "a", "b", "win") + both("s", "x", "b", "c", "win") + both("s", "x", "c", "a", "draw") + both("s", "x", "a", "b", "draw")
    odds = {"a": 1.0, "b": 1.0, "c": 1.0}
    for _ in range(5000):
        odds = {team: (0.5 + sum(POINTS[r] for _, _, t, _, r in games if t == team))
                / (1 / (own + 1) + sum(1 / (own + odds[o]) for _, _, t, o, _ in games if t == team)) for team, own in odds.items()}
    for row in strength_ratings(spark.createDataFrame(games, SIDES)).collect():
        assert 10 ** ((row.strength - 1500) / 400) == pytest.approx(odds[row.team], rel=1e-9)


def test_no_matches(spark):
    assert strength_ratings(spark.createDataFrame([], SIDES)).collect() == []
