"""The live feed beside the league tables: every post with its team's record as it stood on that day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.time import utc_date
from terrace.operators import posts as ops
from terrace.operators.aliases import resolve_names
from terrace.operators.football import completed_matches, team_match_results
from terrace.operators.records import (basketball_tables_by_day, football_tables_by_day, records_by_span, with_record)
from terrace.plans.posts import REPORT_AS_OF
from terrace.plans.standings import game_log, match_files
from terrace.session import checkpoint_root
from terrace.sources.sinks import replace_partitions
from terrace.sources.tables import read_table, read_written
from terrace.streaming.common import (SeenRecords, StreamJob, StreamSettings, finish, prepare, record_stream)

COLUMNS = {"team": "string", "partition": "int", "offset": "bigint", "day": "date", "user": "string", "text": "string",
           "sentiment_label": "string", "canonical_team": "string", "sport": "string", "season": "string", "league": "string",
           "games_played": "bigint", "wins": "bigint", "draws": "bigint", "losses": "bigint", "win_percentage": "double",
           "season_rank": "int"}


def build_live_posts_with_record(spark: SparkSession, tables_dir: str, settings: StreamSettings) -> StreamJob:
    """Every feed post beside its team's season record before the day of the post.

    The league tables are computed once, when the stream starts. A record that is delivered again gives no second
    row, and results from the post's day or later never change its row.
    """
    aliases, teams = read_table(spark, tables_dir, "team_aliases"), read_table(spark, tables_dir, "teams")
    checkpoint_root(spark)
    spans = records_by_span(football_tables_by_day(team_match_results(completed_matches(match_files(spark, tables_dir)))),
                            basketball_tables_by_day(game_log(spark, tables_dir)), aliases, teams).checkpoint()
    sports = teams.select(F.col("team").alias("sports_team"), "sport")
    path = f"{settings.output}/rows"

    def write(fresh: DataFrame, batch_id: int) -> None:
        feed = ops.feed_rows(ops.envelopes(fresh, dedupe=False), REPORT_AS_OF).withColumn("day", utc_date(F.col("timestamp")))
        named = resolve_names(feed, "team", aliases, teams).join(sports, F.col("canonical_team") == F.col("sports_team"), "left")
        days = fresh.select(utc_date(F.timestamp_millis(F.unix_millis("timestamp"))).alias("day"))  # as feed rows have it
        rows = with_record(named, spans, days).select(*COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        replace_partitions(rows, path, ["batch_id"])

    records = ops.scored_topics(record_stream(spark, tables_dir, settings))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in COLUMNS.items())
    return StreamJob(records.writeStream.foreachBatch(SeenRecords(spark, settings).once(write)), settings,
                     lambda: read_written(spark, path, schema).select(*COLUMNS))


def live_posts_with_record(spark: SparkSession, tables_dir: str, settings: StreamSettings | None = None) -> DataFrame:
    """Run the stream over the log until it has read everything; all posts with their team's record."""
    settings = prepare(spark, tables_dir, "live_posts_with_record", settings)
    return finish(build_live_posts_with_record(spark, tables_dir, settings))
