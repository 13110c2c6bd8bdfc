"""Hand-worked cases on small rows built here, one per rule that matters."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from terrace.functions.metrics import report_round
from terrace.functions.text import clean_text
from terrace.functions.time import iso_utc, relative_age
from terrace.operators import basketball as bb
from terrace.operators import football as fb
from terrace.operators import posts as ops
from terrace.operators import reports as rp
from terrace.operators.aliases import resolve_names
from terrace.operators.social import retweets, week_change
from terrace.schemas import GAME_LOG_SCHEMA, MATCH_FILE_SCHEMA, RECORD_SCHEMA

UTC = timezone.utc


def match(team1, team2, score):
    entry = {"round": "R1", "date": "2020-01-01", "team1": team1, "team2": team2}
    if score is not None:
        entry["score"] = score
    return entry


def files_frame(spark, docs):
    rows = [(path, body if isinstance(body, str) else json.dumps(body), datetime(2020, 1, 1, tzinfo=UTC))
            for path, body in docs]
    return spark.createDataFrame(rows, MATCH_FILE_SCHEMA)


@pytest.fixture()
def mini_league(spark):
    doc = {"name": "Mini League", "matches": [
        match("A", "B", {"ft": [2, 0]}),
        match("B", "C", {"ft": [1, 1], "p": [5, 3]}),
        match("C", "A", {"ft": [1, 0]}),
        match("D", "B", {"ft": [3, 1]}),
        match("A", "D", {"ft": [0, 0]}),
        match("A", "C", {}),
        match("B", "D", {"ft": [1]}),
        match("C", "D", {"ft": [None, 2]}),
    ]}
    return files_frame(spark, [
        ("football/2019-20/mini.1.json", doc),
        ("football/2019-20/broken.json", '{"name": "x", "matches": ['),
        ("football/2019-20/empty.json", {"name": "no matches"}),
        ("football/2019-20/page.json", "<html>503</html>"),
        ("football/2019-20/notes.txt", "plain text"),
    ])


def test_mini_league_table(mini_league):
    table = {r.team: r for r in fb.football_standings(mini_league).collect()}
    expected = {  # games, wins, draws, losses, win %, for, against, differential, rank
        "C": (2, 1, 1, 0, 50.0, 2, 1, 1, 1),
        "D": (2, 1, 1, 0, 50.0, 3, 1, 2, 1),
        "A": (3, 1, 1, 1, 33.33, 2, 1, 1, 3),
        "B": (3, 0, 1, 2, 0.0, 2, 6, -4, 4),
    }
    assert set(table) == set(expected)
    for team, values in expected.items():
        r = table[team]
        assert (r.games_played, r.wins, r.draws, r.losses, r.win_percentage, r.goals_scored,
                r.goals_conceded, r.point_differential, r.season_rank) == values, team
        assert r.season == "2019-20" and r.league == "mini.1" and r.league_name == "Mini League"
    points = {r.team: r.points for r in fb.football_league_points(fb.football_standings(mini_league)).collect()}
    assert points == {"C": 4, "D": 4, "A": 4, "B": 1}
    assert all(r.balanced for r in fb.football_league_balance(fb.football_standings(mini_league)).collect())


def test_file_statuses(mini_league):
    status = {r.path.rsplit("/", 1)[-1]: (r.status, r.n_matches, r.n_completed)
              for r in fb.match_file_status(mini_league).collect()}
    assert status == {"mini.1.json": ("ok", 8, 5), "broken.json": ("corrupt", None, None),
                      "empty.json": ("no_matches", None, None), "page.json": ("corrupt", None, None),
                      "notes.txt": ("ignored", None, None)}


def test_no_loadable_file_gives_typed_empty_table(spark):
    files = files_frame(spark, [("football/2020-21/x.json", "not json")])
    standings = fb.football_standings(files)
    assert standings.count() == 0
    assert [f.name for f in standings.schema.fields][:4] == ["season", "league", "league_name", "team"]


def test_results_do_not_depend_on_partitioning(mini_league):
    one = sorted(fb.football_standings(mini_league.coalesce(1)).collect())
    many = sorted(fb.football_standings(mini_league.repartition(7)).collect())
    assert one == many


def game(spark_row_values):
    base = {f.name: None for f in GAME_LOG_SCHEMA.fields}
    base.update(spark_row_values)
    return tuple(base[f.name] for f in GAME_LOG_SCHEMA.fields)


def test_one_basketball_season(spark):
    rows = [
        game(dict(game_id="g1", team_id="AAA", fran_id="Alpha", year_id=2020, pts=100, opp_pts=90,
                  game_location="H", game_result="W", is_playoffs=0, elo_n=1500.0)),
        game(dict(game_id="g2", team_id="AAA", fran_id="Alpha", year_id=2020, pts=95, opp_pts=99,
                  game_location="A", game_result="L", is_playoffs=0, elo_n=1490.0)),
        game(dict(game_id="g3", team_id="AAA", fran_id="Alpha", year_id=2020, pts=110, opp_pts=100,
                  game_location="N", game_result="W", is_playoffs=1, elo_n=1510.0)),
    ]
    games = spark.createDataFrame(rows, GAME_LOG_SCHEMA)
    r = bb.team_season_detail(games).collect()[0]
    assert (r.games_played, r.wins, r.win_percentage, r.total_points_scored, r.total_points_conceded,
            r.point_differential, r.highest_score, r.lowest_score) == (3, 2, 66.67, 305, 289, 5.33, 110, 95)
    assert (r.home_win_percentage, r.away_win_percentage, r.playoff_win_percentage) == (100.0, 0.0, 100.0)
    s = bb.basketball_standings(games).collect()[0]
    assert (s.season, s.league, s.draws, s.season_rank, s.sport) == ("2020", "NBA", 0, 1, "NBA")


CLEANING = [
    ("GOAL!!! @fan_1 #Derby https://example.com/x", "goal  derby"),
    ("Café 3-1", "caf 31"),
    ("mail a@b.com", "mail acom"),
    ("http", "http"),
    (" ok\n", "ok\n"),
    ("!!!", ""),
    (None, None),
]


def test_text_cleaning(spark):
    df = spark.createDataFrame([(t,) for t, _ in CLEANING], "text string")
    got = [r[0] for r in df.select(clean_text(F.col("text"))).collect()]
    assert got == [c for _, c in CLEANING]


def test_aliases_take_each_step(spark):
    # Made-up names for the test.
    aliases = spark.createDataFrame([("spurs", "Tottenham"), ("psv", "PSV")], "alias string, canonical_team string")
    teams = spark.createDataFrame([("Tottenham",), ("PSV",), ("Birmingham",), ("Leicester City",)], "team string")
    names = spark.createDataFrame([("Spurs",), ("P_S_V",), ("BIRMINGHAM",), ("leicester-city",)], "name string")
    got = {r.name: (r.canonical_team, r.resolved)
           for r in resolve_names(names, "name", aliases, teams, resolved="resolved").collect()}
    assert got == {"Spurs": ("Tottenham", True), "P_S_V": ("PSV", True), "BIRMINGHAM": ("Birmingham", True),
                   "leicester-city": ("leicester-city", False)}


def record(topic, offset, value, ts=datetime(2026, 12, 1, tzinfo=UTC), key=None):
    return (topic, 0, offset, ts, key, value if isinstance(value, (bytes, type(None))) else value.encode())


def test_post_values_decode_as_specified(spark):
    rows = [
        record("Team_A", 1, json.dumps({"text": "hi", "retweet_count": 12, "location": None, "extra": 1})),
        record("Team_A", 2, "[1, 2]"),
        record("Team_A", 3, '{"text": "cut'),
        record("Team_A", 4, b'{"text": "bad \xff byte"}'),
        record("Team_A", 1, json.dumps({"text": "hi", "retweet_count": 12, "location": None, "extra": 1})),
        record("cleaned_Team_A", 5, json.dumps({"text": "scored"})),
    ]
    posts = {r.offset: r for r in ops.parse_post_records(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()}
    assert sorted(posts) == [1, 2, 3, 4]
    assert (posts[1].text, posts[1].retweet_count, posts[1].location, posts[1].is_object) == ("hi", "12", None, True)
    assert posts[2].text is None and not posts[2].is_object
    assert posts[3].text is None and not posts[3].is_object
    assert posts[4].text == "bad � byte"


def test_feed_rows_shape_messages(spark):
    as_of = datetime(2026, 12, 21, tzinfo=UTC)
    rows = [
        record("cleaned_Team_A", 1, json.dumps({"text": "a", "screenname": "", "user": "u1",
                                                "sentiment_label": "positive", "sentiment_score": 0.9}),
               ts=datetime(2026, 12, 20, 23, 59, 30, tzinfo=UTC)),
        record("cleaned_Team_A", 2, json.dumps({"text": "b", "sentiment": -0.5, "sentiment_label": "positive",
                                                "sentiment_score": 0.9}),
               ts=datetime(2026, 12, 20, 23, 15, 0, tzinfo=UTC)),
        record("cleaned_Team_A", 3, json.dumps({"text": "", "screenname": "x"})),
        record("cleaned_Team_A", 4, json.dumps({"text": 5})),
        record("cleaned_Team_A", 5, json.dumps({"text": "  ", "sentiment_label": "negative", "sentiment_score": 0.4}),
               ts=datetime(2026, 12, 1, 8, tzinfo=UTC)),
    ]
    envelopes = ops.envelopes(spark.createDataFrame(rows, RECORD_SCHEMA))
    feed = {r.offset: r for r in ops.feed_rows(envelopes, as_of).collect()}
    assert sorted(feed) == [1, 2, 5]
    assert (feed[1].user, feed[1].location, feed[1].polarity, feed[1].age) == ("u1", "", 0.9, "Just now")
    assert (feed[2].user, feed[2].polarity, feed[2].age) == ("Anonymous", -0.5, "45m ago")
    assert (feed[5].polarity, feed[5].age, feed[5].team) == (-0.4, "2026-12-01", "Team_A")


def test_polarity_bands_and_shares(spark):
    rows = [Row(team="t", polarity=p) for p in (0.2, -0.2, 0.21, -0.21, None)]
    r = ops.band_shares(spark.createDataFrame(rows)).collect()[0]
    assert (r.total, r.positive_share, r.neutral_share, r.negative_share) == (5, 20, 60, 20)
    thirds = ops.band_shares(spark.createDataFrame([Row(team="t", polarity=p) for p in (0.5, 0.0, -0.5)]))
    assert [tuple(x)[2:] for x in thirds.collect()] == [(33, 33, 33)]


def test_first_copy_wins_dedupe(spark):
    t0 = datetime(2026, 12, 1, tzinfo=UTC)
    later = datetime(2026, 12, 2, tzinfo=UTC)
    feed = spark.createDataFrame([
        Row(team="t", partition=1, offset=9, timestamp=later, text="Great", user="u", location="",
            sentiment_label="", sentiment_score=0.0, polarity=0.0, age="x"),
        Row(team="t", partition=0, offset=5, timestamp=t0, text="Great", user="u", location="",
            sentiment_label="", sentiment_score=0.0, polarity=0.0, age="y"),
        Row(team="t", partition=0, offset=6, timestamp=t0, text="great ", user="u", location="",
            sentiment_label="", sentiment_score=0.0, polarity=0.0, age="z"),
    ])
    kept = {r.text: (r.partition, r.offset) for r in ops.dedupe_feed(feed).collect()}
    assert kept == {"Great": (0, 5), "great ": (0, 6)}


def test_backfill_rejects_headers_and_missing_file_names(spark):
    fields = ["file_name", "location", "screenname", "search_query", "text", "retweet_count"]
    rows = spark.createDataFrame([
        ("f.csv", 2, "Harbor City", None, "fan1", "q", "Line\nbreak ⚽", "3"),
        ("f.csv", 3, *fields),
        ("f.csv", 4, None, "x", "fan2", "q", "t", "1"),
    ], "source_file string, line_number bigint, " + ", ".join(f"{c} string" for c in fields))
    out = ops.backfill_records(rows).collect()
    assert [r.rejected for r in out] == [False, True, True]
    assert out[0].topic == "Harbor_City"
    assert json.loads(out[0].value) == {"file_name": "Harbor City", "location": None, "screenname": "fan1",
                                        "search_query": "q", "text": "Line\nbreak ⚽", "retweet_count": "3"}


def test_provenance_time_format():
    assert iso_utc("2026-12-21T00:00:00Z") == "2026-12-21T00:00:00+00:00"
    assert iso_utc(datetime(2026, 12, 21, 0, 0, 0, 500000, tzinfo=UTC)) == "2026-12-21T00:00:00.500000+00:00"


def test_retweets_and_week_change(spark):
    df = spark.createDataFrame([(" 12 ",), ("12.9",), ("1.2K",), ("1,204",), ("n/a",), ("",), (None,), ("-3.5",)],
                               "c string")
    assert [r[0] for r in df.select(retweets(F.col("c"))).collect()] == [12, 12, 0, 0, 0, 0, 0, -3]
    changes = spark.createDataFrame([(3, 2), (1, 2), (5, 0), (2, 8)], "c1 bigint, c0 bigint")
    assert [r[0] for r in changes.select(week_change(F.col("c1"), F.col("c0"))).collect()] == [50, -50, None, -75]


def test_relative_age_boundaries(spark):
    as_of = datetime(2026, 12, 21, tzinfo=UTC)
    times = [datetime(2026, 12, 20, 23, 59, 1, tzinfo=UTC), datetime(2026, 12, 20, 23, 59, 0, tzinfo=UTC),
             datetime(2026, 12, 20, 23, 0, 1, tzinfo=UTC), datetime(2026, 12, 20, 23, 0, 0, tzinfo=UTC),
             datetime(2026, 12, 22, tzinfo=UTC)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    assert [r[0] for r in df.select(relative_age(F.col("ts"), as_of)).collect()] == [
        "Just now", "1m ago", "59m ago", "2026-12-20", "Just now"]


def report_row(spark, wins, draws, games, base_engagement=0, positive=0, neutral=0, negative=0, mentions=0):
    standings = spark.createDataFrame(
        [Row(season="2020-21", league="l1", team="Alpha", wins=wins, draws=draws, losses=games - wins - draws,
             games_played=games)])
    signals = spark.createDataFrame(
        [Row(canonical_team="Alpha", base_mentions=mentions, base_engagement=base_engagement, positive=positive,
             neutral=neutral, negative=negative,
             sentiment_offset=10.0 * (positive - negative) / max(positive + neutral + negative, 1),
             sentiment="Positive", weekly_change=4)])
    aliases = spark.createDataFrame([], "alias string, canonical_team string")
    teams = spark.createDataFrame([("Alpha",)], "team string")
    return standings, signals, aliases, teams


def test_football_top_team_figures(spark):
    standings, signals, aliases, teams = report_row(spark, 30, 5, 40, base_engagement=8000)
    r = rp.top_teams(standings, signals, rp.FOOTBALL, aliases, teams).collect()[0]
    assert (r.points, r.fan_engagement, r.sentiment_score, r.sponsorship_value_score, r.growth_trend) == (
        95, 14000.0, 81.2, 84.4, "up")


@pytest.mark.parametrize("wins,trend", [(7, "stable"), (4, "stable"), (8, "up"), (3, "down")])
def test_trend_thresholds_are_strict(spark, wins, trend):
    standings, signals, aliases, teams = report_row(spark, wins, 0, 10)
    assert rp.team_profiles(standings, signals, rp.FOOTBALL, aliases, teams).collect()[0].growth_trend == trend


# With w = 0.5 the football mention count is floor(1.3 * base): 7693 -> 10000, 7694 -> 10002,
# 4616 -> 6000, 4617 -> 6002.
@pytest.mark.parametrize("mentions,level", [(7693, "Medium"), (7694, "High"), (4616, "Low"), (4617, "Medium")])
def test_engagement_levels_are_strict(spark, mentions, level):
    standings, signals, aliases, teams = report_row(spark, 5, 0, 10, mentions=mentions)
    r = rp.team_mentions(standings, signals, rp.FOOTBALL, aliases, teams).collect()[0]
    assert (r.engagement_level, r.weekly_change) == (level, "+4%")


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from terrace.plans import posts as post_jobs
    from terrace.plans import reports as report_jobs

    def snapshot():
        feed = sorted(map(repr, post_jobs.team_feed_rows(spark, sf001).select("team", "offset", "age").collect()))
        weeks = sorted(map(repr, report_jobs.weekly_mentions(spark, sf001).collect()))
        signals = sorted(map(repr, report_jobs.team_signals(spark, sf001).collect()))
        return feed, weeks, signals

    utc = snapshot()
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_report_figures_round_half_to_even_on_the_exact_value(spark):
    values = [31.650000000000002, 81.25, 81.35, 0.35, 0.1625, 0.0625, 2.5, 3.5, -1.5, -0.35, 0.0, 107119.5, 1e15 + 0.5]
    values += [won / games for games in (16, 48, 80, 82) for won in range(games + 1)]
    values += [55 + 35 * won / 40 + k / 7 for won in range(41) for k in range(5)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(
        "v", *[report_round(F.col("v"), places).alias(str(places)) for places in (0, 1, 3)]).collect()
    for row in rows:
        assert [row["0"], row["1"], row["3"]] == [round(row["v"], places) for places in (0, 1, 3)], row["v"]


def test_report_figures_without_a_value_stay_null(spark):
    assert spark.range(1).select(report_round(F.lit(None).cast("double"), 1)).first()[0] is None
