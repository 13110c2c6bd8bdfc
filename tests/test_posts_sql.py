"""Post jobs against their reference SQL, on generated-scale and deliberately odd tables."""

import pytest

from terrace.plans import posts
from terrace.plans import posts_sql as sql
from terrace.streaming import feeds
from tests.oracle import assert_matches_sql

CASES = [
    (posts.parse_post_records, sql.PARSE_POST_RECORDS_SQL),
    (posts.clean_post_text, sql.CLEAN_POST_TEXT_SQL),
    (posts.stamp_post_provenance, sql.STAMP_POST_PROVENANCE_SQL),
    (posts.active_topics, sql.ACTIVE_TOPICS_SQL),
    (posts.resolve_team_aliases, sql.RESOLVE_TEAM_ALIASES_SQL),
    (posts.publish_post_backfill, sql.PUBLISH_POST_BACKFILL_SQL),
    (posts.team_feed_rows, sql.TEAM_FEED_ROWS_SQL),
    (posts.tracked_team_posts, sql.TRACKED_TEAM_POSTS_SQL),
    (posts.dedupe_team_posts, sql.DEDUPE_TEAM_POSTS_SQL),
    (posts.latest_team_posts, sql.LATEST_TEAM_POSTS_SQL),
    (posts.recent_sentiment_mix, sql.RECENT_SENTIMENT_MIX_SQL),
    (posts.sentiment_mix_after_each_post, sql.SENTIMENT_MIX_AFTER_EACH_POST_SQL),
    (feeds.stream_latest_posts, sql.STREAM_LATEST_POSTS_SQL),
    (feeds.stream_all_teams_feed, sql.STREAM_ALL_TEAMS_FEED_SQL),
    (feeds.live_team_feed, sql.LATEST_TEAM_POSTS_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_posts_match_reference_sql(spark, request, tables, job, reference):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, tables_dir), tables_dir, reference)
