"""Franchises that changed their team code, on rows worked out by hand and on the game logs."""

from collections import defaultdict

from terrace.operators.basketball import franchise_code_changes
from terrace.plans import standings


def expected(rows):
    seasons = defaultdict(lambda: defaultdict(set))
    for fran, team, year in rows:
        if None not in (fran, team, year):
            seasons[fran][team].add(year)
    return sorted((fran, team, min(years), max(years), sorted(years))
                  for fran, codes in seasons.items() if len(codes) > 1 and len(set().union(*codes.values())) > 1
                  for team, years in codes.items())


def test_code_changes_by_hand(spark):
    rows = [("A", "AAA", 2000), ("A", "AAB", 2001), ("A", "AAA", 2002), ("A", "AAA", 2002),  # returns to a code
            ("B", "BBB", 2000), ("B", "BBC", 2000), ("C", "AAB", 2001), ("C", "AAB", 2002), (None, "X", 1), (None, "Y", 2)]
    found = franchise_code_changes(spark.createDataFrame(rows, "fran_id string, team_id string, year_id int"))
    assert sorted(map(tuple, found.collect())) == [("A", "AAA", 2000, 2002, [2000, 2002]), ("A", "AAB", 2001, 2001, [2001])]
    assert expected(rows) == sorted(map(tuple, found.collect()))


def test_code_changes_over_both_logs(spark, sf001):
    found = standings.franchise_code_changes(spark, sf001).collect()
    logs = [standings.game_log(spark, sf001, name).select("fran_id", "team_id", "year_id").collect()
            for name in ("game_log", "game_log_archive")]
    assert found and sorted(map(tuple, found)) == expected(map(tuple, logs[0] + logs[1]))
