"""Physical plans have the shape the jobs are designed for."""

import contextlib
import io
import re

import pytest

from terrace.operators import social
from terrace.operators.posts import envelopes
from terrace.plans import posts, reports, standings
from terrace.plans.posts import records
from terrace.sources.tables import read_table


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_post_scan_prunes_columns_and_pushes_topic_filter(spark, sf001):
    text = formatted(posts.parse_post_records(spark, sf001))
    assert "StringContains(topic,cleaned)" in text
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp,value:binary>" in text


def test_redeliveries_removed_by_hash_aggregate(spark, sf001):
    text = formatted(posts.parse_post_records(spark, sf001))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_alias_lookups_are_broadcast(spark, sf001):
    text = formatted(reports.team_signals(spark, sf001))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_newest_posts_limit_before_the_shuffle(spark, sf001):
    text = formatted(posts.latest_team_posts(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def nodes(text: str, name: str) -> int:
    """How many plan nodes are called ``name`` (each node has one numbered details entry)."""
    return len(re.findall(rf"^\(\d+\) {name}", text, re.M))


def test_football_files_are_scanned_once(spark, sf001):
    text = formatted(standings.build_football_standings(spark, sf001))
    assert nodes(text, "Scan parquet") == 1


@pytest.mark.parametrize("job", [standings.build_football_standings, standings.basketball_team_season_detail,
                                 posts.team_feed_rows, posts.dedupe_team_posts, reports.team_signals,
                                 reports.football_team_profiles])
def test_no_python_outside_the_scorer(spark, sf001, job):
    text = formatted(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("job", [reports.weekly_mentions, reports.team_engagement_trend])
def test_weekly_series_read_the_written_counts(spark, sf001, job):
    # The counts are written once; the grid, week bounds and join must not rescan the post log.
    text = formatted(job(spark, sf001))
    assert nodes(text, "Scan parquet") == 0
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_weekly_counts_stay_in_the_jvm(spark, sf001):
    counts = social.weekly_counts(envelopes(records(spark, sf001), dedupe=False),
                                  read_table(spark, sf001, "team_aliases"), read_table(spark, sf001, "teams"))
    text = formatted(counts)
    assert nodes(text, "Scan parquet") >= 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_basketball_aggregates_once(spark, sf001):
    text = formatted(standings.basketball_team_season_detail(spark, sf001))
    assert nodes(text, "Exchange") == 1
