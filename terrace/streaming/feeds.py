"""Live feed streams over the scored topics: the requested teams' feed, de-duplication within a
horizon, bounded newest-N buffers per team, the sentiment mix of those buffers and the tracked
teams' merged feed.

Per-team buffers are a table of at most N rows per team that every micro-batch merges its own newest
rows into and writes anew. Each input partition hands on only its newest N rows of a team, so a busy
team is no burden on one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from terrace.operators import posts as ops
from terrace.operators.social import tracked_team_posts
from terrace.plans.posts import REPORT_AS_OF
from terrace.sources.tables import read_table, read_written
from terrace.streaming.common import (Snapshots, SeenRecords, StreamJob, StreamSettings, finish,
                                      prepare, record_stream)


def feed_stream(spark: SparkSession, source: str, settings: StreamSettings, as_of: datetime | str,
                teams: list[str] | None = None) -> DataFrame:
    """Live-feed rows of the scored topics (all, or those of ``teams``) as a stream."""
    topics = None if teams is None else [f"cleaned_{team}" for team in teams]
    records = record_stream(spark, source, settings, topics, pattern="cleaned_.*" if teams is None else None)
    return ops.feed_rows(ops.envelopes(records, dedupe=False), as_of)


def _batch_table_sink(path: str):
    """A foreachBatch function writing each micro-batch's rows under its batch_id, replacing that
    batch's partition so a replayed batch is written again in place."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
    return write


def _newest_rows_job(spark: SparkSession, feed: DataFrame, n: int, settings: StreamSettings, finish_rows) -> StreamJob:
    """Keep each team's n newest feed rows: those of a micro-batch are merged with those kept before it."""
    buffers = Snapshots(spark, f"{settings.output}/newest", StructType([*feed.schema, StructField("position", IntegerType())]))

    def merge(batch: DataFrame, batch_id: int) -> None:
        kept = buffers.before(batch_id).drop("position")
        buffers.write(ops.newest_per_team(batch.unionByName(kept), n), batch_id)

    return StreamJob(feed.writeStream.foreachBatch(merge), settings, lambda: finish_rows(buffers.latest()))


def build_stream_latest_posts(spark: SparkSession, tables_dir: str, settings: StreamSettings, n: int = 20,
                              as_of: datetime | str = REPORT_AS_OF) -> StreamJob:
    """Each team's n newest feed rows, kept up to date over the stream."""
    def columns(rows: DataFrame) -> DataFrame:
        return rows.select("team", "position", "partition", "offset", "timestamp", "text", "user",
                           "sentiment_label", "polarity")
    return _newest_rows_job(spark, feed_stream(spark, tables_dir, settings, as_of), n, settings, columns)


def stream_latest_posts(spark: SparkSession, tables_dir: str, n: int = 20, as_of: datetime | str = REPORT_AS_OF,
                        settings: StreamSettings | None = None) -> DataFrame:
    """Run the newest-rows stream to the end of the log; each team's final buffer."""
    settings = prepare(spark, tables_dir, "stream_latest_posts", settings)
    return finish(build_stream_latest_posts(spark, tables_dir, settings, n, as_of))


def build_stream_recent_sentiment_mix(spark: SparkSession, tables_dir: str, settings: StreamSettings,
                                      n: int = 50, as_of: datetime | str = REPORT_AS_OF) -> StreamJob:
    """Per team, the polarity-band mix of its n newest feed rows, maintained over the stream."""
    feed = feed_stream(spark, tables_dir, settings, as_of).select("team", "partition", "offset", "timestamp", "polarity")
    return _newest_rows_job(spark, feed, n, settings, ops.band_shares)


def stream_recent_sentiment_mix(spark: SparkSession, tables_dir: str, n: int = 50,
                                as_of: datetime | str = REPORT_AS_OF,
                                settings: StreamSettings | None = None) -> DataFrame:
    """Run the sentiment-mix stream to the end of the log; each team's final mix."""
    settings = prepare(spark, tables_dir, "stream_recent_sentiment_mix", settings)
    return finish(build_stream_recent_sentiment_mix(spark, tables_dir, settings, n, as_of))


def deduped_feed(feed: DataFrame, horizon: str) -> DataFrame:
    """Feed rows without repeats of (team, user, text) seen within ``horizon`` of log time."""
    return feed.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(["team", "user", "text"])


def build_stream_dedupe_posts(spark: SparkSession, tables_dir: str, settings: StreamSettings,
                              horizon: str = "200 days", as_of: datetime | str = REPORT_AS_OF) -> StreamJob:
    """The feed stream without repeated (team, user, text) within the horizon, appended to a table."""
    feed = deduped_feed(feed_stream(spark, tables_dir, settings, as_of), horizon)
    path = f"{settings.output}/rows"

    def result() -> DataFrame:
        return read_written(spark, path, feed.schema).select("team", "user", "text", "partition", "offset", "timestamp")

    return StreamJob(feed.writeStream.format("parquet").option("path", path), settings, result)


def stream_dedupe_posts(spark: SparkSession, tables_dir: str, horizon: str = "200 days",
                        as_of: datetime | str = REPORT_AS_OF, settings: StreamSettings | None = None) -> DataFrame:
    """One row per distinct (team, user, text) of the feed stream, within the horizon."""
    settings = prepare(spark, tables_dir, "stream_dedupe_posts", settings)
    return finish(build_stream_dedupe_posts(spark, tables_dir, settings, horizon, as_of))


FIRST_COPY_REST = ["location", "sentiment_label", "sentiment_score", "polarity", "age"]


def first_copies(feed: DataFrame) -> DataFrame:
    """Per (team, user, text), the copy first in log position: earliest timestamp, then lowest
    partition and offset. As a streaming aggregate in update mode, it emits a post whenever its
    first copy changes, so a copy that arrives late but is older still wins. The state holds one
    row per distinct post."""
    first = F.min(F.struct("timestamp", "partition", "offset", *FIRST_COPY_REST)).alias("first")
    return feed.groupBy("team", "user", "text").agg(first)


def build_live_team_feed(spark: SparkSession, tables_dir: str, settings: StreamSettings,
                         teams: list[str] | None = None, n: int = 20,
                         as_of: datetime | str = REPORT_AS_OF) -> StreamJob:
    """The requested teams' live feed: their scored topics only, decoded, shaped, de-duplicated and
    capped at the n newest posts per team. Without ``teams``, every team with a scored topic.

    The stream keeps each distinct post's first copy; every micro-batch appends the posts whose
    first copy changed, and the feed is the n newest first copies of each team.
    """
    firsts = first_copies(feed_stream(spark, tables_dir, settings, as_of, teams))
    path = f"{settings.output}/first_copies"

    def result() -> DataFrame:
        changes = read_written(spark, path, firsts.schema)
        current = changes.groupBy("team", "user", "text").agg(F.min("first").alias("first"))
        return ops.latest_posts(current.select("team", "user", "text", "first.*"), n)

    return StreamJob(firsts.writeStream.outputMode("update").foreachBatch(_batch_table_sink(path)), settings, result)


def live_team_feed(spark: SparkSession, tables_dir: str, teams: list[str] | None = None, n: int = 20,
                   as_of: datetime | str = REPORT_AS_OF, settings: StreamSettings | None = None) -> DataFrame:
    """Run the live feed to the end of the log; the n newest distinct posts of each requested team."""
    settings = prepare(spark, tables_dir, "live_team_feed", settings)
    return finish(build_live_team_feed(spark, tables_dir, settings, teams, n, as_of))


ALL_TEAMS_COLUMNS = {"team": "string", "partition": "int", "offset": "bigint", "canonical_team": "string", "timestamp": "timestamp",
                     "text": "string", "user": "string", "sentiment_label": "string", "sentiment_score": "double"}


def build_stream_all_teams_feed(spark: SparkSession, tables_dir: str, settings: StreamSettings,
                                as_of: datetime | str = REPORT_AS_OF) -> StreamJob:
    """The all-teams feed: feed rows of tracked teams, merged into one stream, each with its
    canonical team."""
    aliases, teams = read_table(spark, tables_dir, "team_aliases"), read_table(spark, tables_dir, "teams")
    path = f"{settings.output}/rows"
    write_rows = _batch_table_sink(path)

    def write(fresh: DataFrame, batch_id: int) -> None:
        marked = tracked_team_posts(ops.feed_rows(ops.envelopes(fresh, dedupe=False), as_of), aliases, teams)
        write_rows(marked.filter(F.col("stream_type") == "all").select(*ALL_TEAMS_COLUMNS), batch_id)

    records = ops.scored_topics(record_stream(spark, tables_dir, settings))
    return StreamJob(records.writeStream.foreachBatch(SeenRecords(spark, settings).once(write)), settings,
                     lambda: read_written(spark, path, ", ".join(f"`{name}` {kind}" for name, kind in ALL_TEAMS_COLUMNS.items())).select(*ALL_TEAMS_COLUMNS))


def stream_all_teams_feed(spark: SparkSession, tables_dir: str, as_of: datetime | str = REPORT_AS_OF,
                          settings: StreamSettings | None = None) -> DataFrame:
    """Run the all-teams feed to the end of the log; every tracked team's feed row."""
    settings = prepare(spark, tables_dir, "stream_all_teams_feed", settings)
    return finish(build_stream_all_teams_feed(spark, tables_dir, settings, as_of))
