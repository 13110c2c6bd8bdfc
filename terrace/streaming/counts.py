"""Counting streams over the scored topics: running sentiment counts per team and weekly volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.operators import posts as ops
from terrace.operators.aliases import resolve_names
from terrace.operators.social import (LABEL_COUNTS, _label_counts, _sum_counts, _with_shares, envelope_facts, negative_spikes,
                                      weekly_mentions_from_counts)
from terrace.functions.time import day_start, utc_day, week_start_day
from terrace.sources.tables import read_table
from terrace.streaming.common import (Snapshots, SeenRecords, StreamJob, StreamSettings, finish, prepare, record_stream)

def _dims(spark, tables_dir):
    return read_table(spark, tables_dir, "team_aliases"), read_table(spark, tables_dir, "teams")


def build_live_sentiment_counts(spark: SparkSession, tables_dir: str, settings: StreamSettings) -> StreamJob:
    """Running per-team label counts and shares over the scored-post stream.

    Counts start at zero and never expire; a redelivered record counts once. Every micro-batch adds its own counts
    to those before it, a row per team.
    """
    aliases, teams = _dims(spark, tables_dir)
    totals = Snapshots(spark, f"{settings.output}/totals", ", ".join(["canonical_team string", *[f"{n} bigint" for n in LABEL_COUNTS]]))

    def write(fresh: DataFrame, batch_id: int) -> None:
        facts = envelope_facts(ops.envelopes(fresh, dedupe=False), once=False)
        counts = resolve_names(facts.groupBy("topic").agg(*_label_counts(F.col("sentiment_label"))), "topic", aliases, teams)
        both = counts.select("canonical_team", *LABEL_COUNTS).unionByName(totals.before(batch_id))
        totals.write(both.groupBy("canonical_team").agg(*_sum_counts(LABEL_COUNTS)), batch_id)

    def result() -> DataFrame:
        return _with_shares(totals.latest()).select("canonical_team", *LABEL_COUNTS, "total",
                                                    *[f"{n}_share" for n in LABEL_COUNTS])

    records = ops.scored_topics(record_stream(spark, tables_dir, settings))
    return StreamJob(records.writeStream.foreachBatch(SeenRecords(spark, settings).once(write)), settings, result)


def live_sentiment_counts(spark: SparkSession, tables_dir: str, settings: StreamSettings | None = None) -> DataFrame:
    """Run the running-counts stream over the log until it has read everything; the final counts
    and shares per canonical team (see :func:`build_live_sentiment_counts`)."""
    settings = prepare(spark, tables_dir, "live_sentiment_counts", settings)
    return finish(build_live_sentiment_counts(spark, tables_dir, settings))


def build_stream_sentiment_spikes(spark: SparkSession, tables_dir: str, settings: StreamSettings,
                                  min_posts: int = 10, factor: float = 2) -> StreamJob:
    """Alerts on days when a team's share of negative posts jumps (see
    :func:`terrace.operators.social.negative_spikes`).

    The state holds a few counts per team and day. Every micro-batch writes the alerts as they stand, so a late
    record counts on its own day and may raise or withdraw an alert.
    """
    aliases, teams = _dims(spark, tables_dir)
    days = Snapshots(spark, f"{settings.output}/days", "canonical_team string, day int, negative bigint, total bigint")
    alerts = Snapshots(spark, f"{settings.output}/alerts", "canonical_team string, day date, negative bigint, "
                       "total bigint, base_negative bigint, base_total bigint")

    def write(fresh: DataFrame, batch_id: int) -> None:
        label = F.col("sentiment_label")
        facts = envelope_facts(ops.envelopes(fresh, dedupe=False), once=False).groupBy("topic", "day").agg(
            F.count_if(label == "negative").alias("negative"), F.count_if(label.isin(LABEL_COUNTS)).alias("total"))
        daily = resolve_names(facts, "topic", aliases, teams).select("canonical_team", "day", "negative", "total")
        days.write(daily.unionByName(days.before(batch_id)).groupBy("canonical_team", "day").agg(
            *_sum_counts(["negative", "total"])), batch_id)
        alerts.write(negative_spikes(days.latest(), min_posts, factor), batch_id)

    records = ops.scored_topics(record_stream(spark, tables_dir, settings))
    return StreamJob(records.writeStream.foreachBatch(SeenRecords(spark, settings).once(write)), settings, alerts.latest)


def stream_sentiment_spikes(spark: SparkSession, tables_dir: str, min_posts: int = 10, factor: float = 2,
                            settings: StreamSettings | None = None) -> DataFrame:
    """Run the alert stream over the log until it has read everything; the alerts that stand then."""
    settings = prepare(spark, tables_dir, "stream_sentiment_spikes", settings)
    return finish(build_stream_sentiment_spikes(spark, tables_dir, settings, min_posts, factor))


# Weekly counts as a stream keeps them: one row per topic, log partition and week once that week is closed
# (``posts``), and one per range of offsets before (``seen``, a bit for each record). ``newest`` is a log time.
WEEK_PROGRESS = ("original_topic string, partition int, topic string, week int, offsets bigint, seen binary, "
                 "posts bigint, newest timestamp")
PARTITION_WEEK = ["original_topic", "partition", "topic", "week"]


def add_to_weeks(kept: DataFrame, arrived: DataFrame, lateness: str) -> DataFrame:
    """``kept`` (columns WEEK_PROGRESS) with the envelopes ``arrived`` counted.

    Each partition of a topic has its own progress: its newest log time. One that is read long after the others
    loses nothing. A week closes for a partition that is ``lateness`` past the week's end; what comes for it later
    is dropped. In weeks that are open a record counts once, however often it is delivered.
    """
    closed, still_open = kept.filter("seen is null"), kept.filter("seen is not null").drop("posts")
    fresh = (arrived.withColumns({"week": week_start_day(utc_day(F.col("log_time"))),
                                  "offsets": F.bitmap_bucket_number("offset")})
             .groupBy(*PARTITION_WEEK, "offsets")
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("seen"), F.max("log_time").alias("newest"))
             .join(closed.select(*PARTITION_WEEK), PARTITION_WEEK, "left_anti"))
    merged = (fresh.unionByName(still_open).groupBy(*PARTITION_WEEK, "offsets")
              .agg(F.bitmap_or_agg("seen").alias("seen"), F.max("newest").alias("newest")))
    progress = F.max("newest").over(Window.partitionBy("original_topic", "partition"))
    closes = day_start(F.col("week") + F.lit(7)) + F.expr(f"INTERVAL {lateness}") <= F.col("progress")
    merged = merged.withColumn("progress", progress).withColumn("closes", closes)
    closing = (merged.filter("closes").groupBy(*PARTITION_WEEK)
               .agg(F.sum(F.bitmap_count("seen")).alias("posts"), F.max("newest").alias("newest")))
    return (closed.unionByName(closing, allowMissingColumns=True)
            .unionByName(merged.filter("not closes").drop("progress", "closes"), allowMissingColumns=True))


def build_stream_weekly_mentions(spark: SparkSession, tables_dir: str, settings: StreamSettings,
                                 lateness: str = "3 days") -> StreamJob:
    """Weekly scored-post counts per canonical team from the stream, with week-on-week change.

    Every micro-batch writes the counts as they stand (see :func:`add_to_weeks`). A week that is closed keeps
    only its count; the result also holds the weeks that are still open.
    """
    aliases, teams = _dims(spark, tables_dir)
    records = ops.envelopes(record_stream(spark, tables_dir, settings), dedupe=False)
    weeks = Snapshots(spark, f"{settings.output}/weeks", WEEK_PROGRESS)

    def write(batch: DataFrame, batch_id: int) -> None:
        weeks.write(add_to_weeks(weeks.before(batch_id), batch, lateness), batch_id)

    def result() -> DataFrame:
        posts = F.sum(F.coalesce("posts", F.bitmap_count("seen"))).alias("posts")
        resolved = resolve_names(weeks.latest().groupBy("topic", "week").agg(posts), "topic", aliases, teams)
        return weekly_mentions_from_counts(resolved.groupBy("canonical_team", "week").agg(F.sum("posts").alias("posts")))

    stream = records.select("original_topic", "partition", "topic", "offset", "log_time")
    return StreamJob(stream.writeStream.foreachBatch(write), settings, result)


def stream_weekly_mentions(spark: SparkSession, tables_dir: str, lateness: str = "3 days",
                           settings: StreamSettings | None = None) -> DataFrame:
    """Run the weekly-volume stream over the log until it has read everything; the weekly series
    with week-on-week change (see :func:`build_stream_weekly_mentions`)."""
    settings = prepare(spark, tables_dir, "stream_weekly_mentions", settings)
    return finish(build_stream_weekly_mentions(spark, tables_dir, settings, lateness))
