"""Season records by day, seen offsets, the running sentiment mix and single JSON values on small, made-up rows."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from terrace.functions.json import object_fields, parse_json
from terrace.operators import football as fb
from terrace.operators import posts as ops
from terrace.operators import records
from terrace.operators.basketball import basketball_standings
from terrace.plans import standings
from terrace.plans.posts import team_feed_rows
from terrace.sources.match_files import read_match_folder
from terrace.streaming.records import live_posts_with_record


@pytest.mark.parametrize("text,accepted", [
    ('{"text": "a"}', True), (' {"text": "a]}"}\n', True), ('{"text": "a"}]', False), ('{"text": "a"}] x [', False),
    ('{"text": "a"}],[{"text": "b"}', False), ('{"text": "a"}}', False), ('{"text": "a"},', False), ("", False), (None, False)])
def test_exactly_one_json_object(spark, text, accepted):
    row = spark.createDataFrame([(text,)], "t string").select(
        object_fields(F.col("t"), ["text"]).isNotNull(), parse_json(F.col("t")).isNotNull()).first()
    assert tuple(row) == (accepted, accepted)


def test_mix_after_each_post_equals_a_loop(spark):
    start = datetime(2026, 9, 1, tzinfo=timezone.utc)
    rows = [("big" if k % 5 else "small", k % 3, k, start + timedelta(seconds=k * 7 % 400), (k * 37 % 11 - 5) / 10) for k in range(900)]
    feed = spark.createDataFrame(rows + rows[:50], "team string, partition int, offset long, timestamp timestamp, polarity double")
    expected, teams = {}, defaultdict(list)
    for team, partition, offset, at, polarity in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        teams[team].append("positive" if polarity > 0.2 else "negative" if polarity < -0.2 else "neutral")
        last = Counter(teams[team][-50:])
        share = lambda name: int(100 * last[name] / last.total() + 0.5)
        expected[team, partition, offset] = (last.total(), share("positive"), share("neutral"), share("negative"))
    for span in (60, 100_000):
        found = {tuple(r)[:3]: tuple(r)[3:] for r in ops.mix_after_each_post(feed, 50, span).collect()}
        assert found == expected


def test_standings_from_folders_of_match_files(spark, odd, tmp_path):
    made = {"round": "1", "date": "2020-08-01", "team1": "A", "team2": "B", "score": {"ft": [2, 1]}}
    for season, doc in (("2020-21", {"name": "x", "matches": [made]}), ("2021-22", {"name": "x", "matches": [made, made]})):
        (tmp_path / season).mkdir()
        (tmp_path / season / "mini.1.json").write_text(json.dumps(doc, indent=1))
    folders = [read_match_folder(spark, str(tmp_path / season)) for season in ("2020-21", "2021-22")]
    table = standings.football_standings(spark, str(tmp_path), files=folders)
    assert [(r.season, r.team, r.wins, r.games_played) for r in table.coalesce(1).collect()] == [
        ("2020-21", "A", 1, 1), ("2020-21", "B", 0, 1), ("2021-22", "A", 2, 2), ("2021-22", "B", 0, 2)]


def test_tables_by_day_equal_standings_of_the_matches_so_far(spark, odd):
    matches, games = standings.completed_matches(spark, odd), standings.game_log(spark, odd)
    football = records.football_tables_by_day(fb.team_match_results(matches)).cache()
    basketball = records.basketball_tables_by_day(games).cache()
    columns = ["season", "league", "team", "franchise", "games_played", "wins", "draws", "losses", "win_percentage", "season_rank"]
    for day in (date(2019, 3, 3), date(2026, 11, 15)):
        so_far = {
            football: fb.standings_of_matches(matches.filter(F.col("date").try_cast("date") <= F.lit(day))),
            basketball: basketball_standings(games.filter(F.try_to_timestamp("date_game", F.lit("M/d/yyyy")) <= F.lit(day)))
            .withColumnRenamed("team_id", "team")}
        for tables, expected in so_far.items():
            latest = tables.filter(F.col("day") <= F.lit(day)).groupBy("season", "league", "league_name", "team", "franchise").agg(
                F.max_by(F.struct(*columns), "day").alias("r")).select("r.*")
            assert Counter(map(tuple, latest.collect())) == Counter(map(tuple, expected.select(*columns).collect()))


def test_a_post_sees_only_what_was_played_before_its_day(spark):
    """Made-up teams: A plays in two leagues and two seasons."""
    results = [("2019-20", "x.1", "A", "B", "2020-05-01", 1, 0), ("2020-21", "x.2", "A", "B", "2020-09-01", 0, 1),
               ("2020-21", "x.1", "A", "C", "2020-09-05", 3, 0), ("2019-20", "x.1", "A", "B", "2020-09-07", 1, 0), ("2020-21", "x.1", "A", "C", "soon", 3, 0)]
    matches = spark.createDataFrame([(s, lg, lg, d, a, b, x, y) for s, lg, a, b, d, x, y in results],
                                    "season string, league string, league_name string, date string, team1 string, team2 string, team1_goals long, team2_goals long")
    teams = spark.createDataFrame([("A", "football"), ("C", "basketball")], "team string, sport string")
    none = records.tables_by_day(records.football_results(fb.team_match_results(matches)).limit(0), F.lit(1))
    spans = records.records_by_span(records.football_tables_by_day(fb.team_match_results(matches)), none,
                                    spark.createDataFrame([("aa", "A")], "alias string, canonical_team string"), teams)
    days = ["2020-05-01", "2020-05-02", "2020-09-01", "2020-09-02", "2020-09-05", "2020-09-06", "2021-01-01"]
    posts = spark.createDataFrame([(t, date.fromisoformat(d)) for d in days for t in ("A", "C")], "canonical_team string, day date")
    found = {(r.canonical_team, str(r.day)): (r.season, r.league, r.wins, r.losses) for r in records.with_record(posts, spans).collect()}
    none = (None,) * 4
    assert [found["A", d] for d in days] == [none, ("2019-20", "x.1", 1, 0), ("2019-20", "x.1", 1, 0), ("2020-21", "x.2", 0, 1),
                                             ("2020-21", "x.2", 0, 1), ("2020-21", "x.1", 1, 0), ("2020-21", "x.1", 1, 0)]
    assert all(found["C", d] == none for d in days)


def test_tables_by_day_equal_a_loop_and_read_the_results_once(spark):
    """Made-up results, also of a season, a league and a team without a name."""
    seasons = [("s1", "x"), ("s1", "y"), ("s2", "x"), (None, "x"), ("s1", None)]
    rows = [(season, league, "L", team, team, None if k % 17 == 0 else date(2020, 1, 1) + timedelta(days=k * k % 23), 1, k % 3 // 2, 0, 1 - k % 3 // 2)
            for k in range(160) for season, league in [seasons[k % 5]] for team in [("A", "B", "C", None)[k * 7 % 11 % 4]]]
    columns = ["season", "league", "league_name", "team", "franchise", "day", "games_played", "wins", "draws", "losses"]
    results = spark.createDataFrame(rows, "season string, league string, league_name string, team string, franchise string, day date, "
                                          "games_played int, wins int, draws int, losses int")
    expected = {}
    for season, league in seasons:
        own = [r for r in rows if r[:2] == (season, league) and r[5]]
        for day in {r[5] for r in own}:
            played = {r[3] for r in own if (r[5] <= day if season and league else r[5] == day)}
            table = {team: [sum(r[k] for r in own if r[3] == team and r[5] <= day) for k in range(6, 10)] for team in played}
            for team, sums in table.items():
                expected[season, league, team, day] = (*sums, 1 + sum(other[1] > sums[1] for other in table.values()))
    by_wins = F.rank().over(Window.partitionBy("season", "league", "day_number").orderBy(F.desc("wins")))
    tables = records.tables_by_day(results, by_wins)
    found = [tuple(r) for r in tables.select("season", "league", "team", "day", *columns[6:], "season_rank").collect()]
    assert len(found) == len(expected) and {r[:4]: r[4:] for r in found} == expected
    assert tables._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_records_are_found_without_decoding_the_posts_first(spark):
    """The day of a post can't be computed here, so looking at the posts for their days would fail."""
    spans = spark.createDataFrame([("A", date(2020, 1, 1), None, "s", "x", 1, 1, 0, 0, 100.0, 1)],
                                  "canonical_team string, after date, until date, season string, league string, games_played long, "
                                  "wins long, draws long, losses long, win_percentage double, season_rank int")
    days = spark.createDataFrame([(date(2020, 1, 1),), (date(2020, 1, 3),), (date(2020, 1, 3),), (None,)], "day date")
    posts = days.distinct().withColumn("canonical_team", F.lit("A"))
    undecoded = spark.range(5).select(F.lit("A").alias("canonical_team"), F.raise_error(F.col("id").cast("string")).cast("date").alias("day"))
    plan = records.with_record(undecoded, spans, days)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (0, 5") == 1
    found = {r.day: r.wins for r in records.with_record(posts, spans, days).collect()}
    assert found == {date(2020, 1, 1): None, date(2020, 1, 3): 1, None: None}
