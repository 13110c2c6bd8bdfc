"""Stream jobs: the final result equals the batch job's, in one run and when resumed."""

from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from terrace.operators import posts as ops
from terrace.plans import posts, reports
from terrace.streaming import counts, feeds
from terrace.plans.reports_sql import SENTIMENT_SPIKES_SQL
from tests.oracle import assert_matches_sql, spark_rows


def same_rows(left, right):
    l_cols, l_rows = spark_rows(left)
    r_cols, r_rows = spark_rows(right.select(*left.columns))
    assert sorted(l_cols) == sorted(r_cols)
    extra, missing = Counter(l_rows) - Counter(r_rows), Counter(r_rows) - Counter(l_rows)
    assert not extra and not missing, f"only in stream: {list(extra)[:3]}; only in batch: {list(missing)[:3]}"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_live_sentiment_counts_equal_batch_shares(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    same_rows(counts.live_sentiment_counts(spark, tables_dir), reports.team_sentiment_shares(spark, tables_dir))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_weekly_stream_equals_batch_weeks(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    same_rows(counts.stream_weekly_mentions(spark, tables_dir), reports.weekly_mentions(spark, tables_dir))


def test_weeks_close_by_the_progress_of_their_own_partition(spark):
    def add(kept, *records):
        rows = [("cleaned_A", part, "A", offset, datetime(2026, 9, day, tzinfo=timezone.utc)) for part, offset, day in records]
        arrived = spark.createDataFrame(rows, "original_topic string, partition int, topic string, offset bigint, log_time timestamp")
        return counts.add_to_weeks(kept, arrived, "3 days")

    def weeks(kept):
        return sorted((r.partition, r.week - 20696, r.posts, r.n) for r in kept.select(
            "partition", "week", "posts", F.bitmap_count("seen").alias("n")).collect())

    # 7 September 2026 is a Monday, day 20703. Offset 1 comes twice, once in a later batch.
    first = add(spark.createDataFrame([], counts.WEEK_PROGRESS), (0, 1, 1), (0, 2, 2), (0, 3, 9))
    assert weeks(first) == [(0, 0, None, 2), (0, 7, None, 1)]
    second = add(first, (0, 1, 1), (0, 4, 6), (0, 5, 10))
    assert weeks(second) == [(0, 0, 3, None), (0, 7, None, 2)]
    third = add(second, (0, 6, 1), (1, 1, 1))
    assert weeks(third) == [(0, 0, 3, None), (0, 7, None, 2), (1, 0, None, 1)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_latest_stream_buffers_equal_batch_top20(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    batch = ops.newest_per_team(posts.team_feed_rows(spark, tables_dir), 20)
    same_rows(feeds.stream_latest_posts(spark, tables_dir), batch)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_sentiment_spikes_match_reference_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(counts.stream_sentiment_spikes(spark, tables_dir), tables_dir, SENTIMENT_SPIKES_SQL)


def test_a_team_without_posts_has_an_empty_feed(spark, sf0001):
    assert feeds.live_team_feed(spark, sf0001, teams=["Nobody"]).count() == 0


def test_recent_mix_stream_equals_batch(spark, sf001):
    same_rows(feeds.stream_recent_sentiment_mix(spark, sf001), posts.recent_sentiment_mix(spark, sf001))


def test_all_teams_stream_is_tracked_feed(spark, sf001):
    stream = feeds.stream_all_teams_feed(spark, sf001)
    tracked = posts.tracked_team_posts(spark, sf001).filter(F.col("stream_type") == "all")
    same_rows(stream.select("team", "partition", "offset", "canonical_team"), tracked.drop("stream_type"))


def test_stream_dedupe_keeps_each_post_once(spark, sf001):
    stream = feeds.stream_dedupe_posts(spark, sf001)
    keys = stream.select("team", "user", "text")
    assert keys.count() == keys.distinct().count()
    same_rows(keys, posts.dedupe_team_posts(spark, sf001).select("team", "user", "text"))
    feed = posts.team_feed_rows(spark, sf001).select("team", "user", "text", "partition", "offset", "timestamp")
    assert stream.join(feed, stream.columns, "left_anti").count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_live_team_feed_equals_latest_team_posts(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    same_rows(feeds.live_team_feed(spark, tables_dir), posts.latest_team_posts(spark, tables_dir))


def write_posts(spark, tables_dir, topic):
    """A log of 40 posts and their labels, made up for the test; the log is a folder of several files."""
    spark.range(40).selectExpr(
        f"'{topic}' AS topic", "0 AS partition", "id AS offset", "timestamp'2026-09-01 12:00:00' AS timestamp",
        "CAST(NULL AS binary) AS key",
        "encode(to_json(struct(concat(IF(id % 2 = 0, 'great', 'awful'), ' match ', id) AS text)), 'UTF-8') AS value",
    ).repartition(3).write.parquet(f"{tables_dir}/post_records.parquet")
    spark.range(40).selectExpr(
        f"'{topic}' AS topic", "0 AS partition", "id AS offset", "'ann' AS annotator", "IF(id % 2 = 0, 'positive', 'negative') AS label",
        "timestamp'2026-09-02 12:00:00' AS labelled_at").write.parquet(f"{tables_dir}/post_labels.parquet")
