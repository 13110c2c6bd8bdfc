"""Post jobs over the message log: parsing, cleaning, scoring, topic bookkeeping, publishing and
the live-feed tables built from scored topics."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators import annotators
from terrace.operators import posts as ops
from terrace.operators.aliases import resolve_team_aliases as resolve_topic_names
from terrace.operators.calibration import Calibration
from terrace.operators.sentiment import (SCORED_TEXT, SentimentScorer, fit_clean_text_scorer, fit_raw_text_scorer,
                                         held_out, majority_labels, raw_text_input, training_rows)
from terrace.operators.social import tracked_team_posts as mark_tracked
from terrace.schemas import POST_FIELDS
from terrace.session import checkpoint_root, table_location
from terrace.sources.posts import read_post_csv, read_records
from terrace.sources.sinks import publish_records, write_version
from terrace.sources.tables import latest_version, read_table

# The reporting time the live-feed and signal jobs measure ages and weeks against, unless given.
REPORT_AS_OF = "2026-12-21T00:00:00Z"

KEY = ops.RECORD_KEY
CLEAN_TEXT_SCORER, RAW_TEXT_SCORER = "clean_text_scorer", "raw_text_scorer"
CALIBRATION = "clean_text_scorer_calibration"
log = logging.getLogger(__name__)


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, f"{tables_dir.rstrip('/')}/post_records.parquet")


def parsed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed post rows of the raw topics, with ``is_object``."""
    return ops.parse_post_records(records(spark, tables_dir))


def parse_post_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed post rows from all raw topics, one per record; undecodable values give null fields.

    :func:`rejected_post_records` lists those. Filters on the result reach the scan.
    """
    return parsed_posts(spark, tables_dir).drop("is_object")


def rejected_post_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw-topic records set aside because their value is not a JSON object."""
    return parsed_posts(spark, tables_dir).filter(~F.col("is_object")).select(*KEY, "timestamp")


def clean_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw post's text beside its cleaned form."""
    return ops.clean_posts(parse_post_records(spark, tables_dir)).select(*KEY, "text", "clean_text")


def _labelled_posts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Majority labels, and the parsed posts of just the labelled records (for training)."""
    labels = read_table(spark, tables_dir, "post_labels")
    majority = majority_labels(labels, KEY)
    labelled_records = records(spark, tables_dir).join(majority.select(*KEY), KEY, "left_semi")
    return labels, ops.parse_post_records(labelled_records)


def _save_scorer(spark: SparkSession, tables_dir: str, name: str, scorer: SentimentScorer) -> SentimentScorer:
    """Save a scorer as the newest of its name and load it again.

    The model gets a folder of its own; a table of one row then names it, so a scorer that was only partly
    written is never found.
    """
    location = table_location(spark, tables_dir, name)
    folder = f"{location}-models/{uuid.uuid4().hex}"
    scorer.save(folder)
    write_version(spark.range(1).select(F.lit(folder).alias("folder")), location)
    return _saved_scorer(spark, tables_dir, name)


def _scorer_folder(spark: SparkSession, tables_dir: str, name: str) -> str | None:
    saved = latest_version(spark, table_location(spark, tables_dir, name))
    return spark.read.parquet(saved).first()["folder"] if saved else None


def _saved_scorer(spark: SparkSession, tables_dir: str, name: str) -> SentimentScorer | None:
    """The scorer saved last under a name, or None."""
    folder = _scorer_folder(spark, tables_dir, name)
    return SentimentScorer.load(folder, SCORED_TEXT) if folder else None


def _train_clean_text_scorer(spark: SparkSession, tables_dir: str) -> tuple[SentimentScorer, DataFrame]:
    """Train and save the cleaned-text scorer; returns it with the labelled rows."""
    labels, labelled = _labelled_posts(spark, tables_dir)
    checkpoint_root(spark)
    rows = training_rows(ops.clean_posts(labelled), labels, KEY, F.col("clean_text"), SCORED_TEXT).checkpoint()
    return _save_scorer(spark, tables_dir, CLEAN_TEXT_SCORER, fit_clean_text_scorer(rows)), rows


def clean_text_scorer(spark: SparkSession, tables_dir: str) -> SentimentScorer:
    """The cleaned-text sentiment scorer saved last; trained on the log's human labels only if there is none."""
    return (_saved_scorer(spark, tables_dir, CLEAN_TEXT_SCORER)
            or _train_clean_text_scorer(spark, tables_dir)[0])


def train_sentiment_scorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the cleaned-text scorer anew and save it for the scoring jobs and streams.

    Returns every labelled post with its majority label, whether its text was held out of training, and what
    the saved scorer makes of it.
    """
    scorer, rows = _train_clean_text_scorer(spark, tables_dir)
    texts = rows.filter(F.col(SCORED_TEXT).isNotNull()).withColumnRenamed(SCORED_TEXT, "clean_text")
    scored = scorer.score(texts, F.col("clean_text"), "predicted_label", "confidence")
    return scored.select(*KEY, "clean_text", "label", held_out(F.col("clean_text")).alias("held_out"),
                         "predicted_label", "confidence")


def saved_calibration(spark: SparkSession, tables_dir: str) -> Calibration | None:
    """The calibration of the cleaned-text scorer saved last, or None if that scorer has none."""
    saved = latest_version(spark, table_location(spark, tables_dir, CALIBRATION))
    found = spark.read.parquet(saved).first() if saved else None
    current = found and found["scorer"] == _scorer_folder(spark, tables_dir, CLEAN_TEXT_SCORER)
    return Calibration.load(found["folder"]) if current else None


def calibrate_sentiment_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the cleaned-text scorer anew and learn what its confidence is worth; save both.

    Half of the held-out texts ('fit') teach the calibration, the other half ('test') shows how well it does.
    """
    half = F.when(F.pmod(F.xxhash64(F.lit(CALIBRATION), "clean_text"), F.lit(2)) == 0, "fit").otherwise("test")
    rows = train_sentiment_scorer(spark, tables_dir).withColumn("used_for", F.when(F.col("held_out"), half).otherwise("train"))
    calibration = Calibration.fit(rows.filter("used_for = 'fit'"), "confidence", F.col("predicted_label") == F.col("label"))
    location = table_location(spark, tables_dir, CALIBRATION)
    folder = f"{location}-models/{uuid.uuid4().hex}"
    calibration.save(folder)
    scorer = _scorer_folder(spark, tables_dir, CLEAN_TEXT_SCORER)
    write_version(spark.range(1).select(F.lit(folder).alias("folder"), F.lit(scorer).alias("scorer")), location)
    return saved_calibration(spark, tables_dir).apply(rows, "confidence", "calibrated_confidence").select(
        *KEY, "label", "used_for", "predicted_label", "confidence", "calibrated_confidence")


def annotator_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each human annotator's labels are right, judged by where annotators agree and disagree."""
    return annotators.annotator_reliability(read_table(spark, tables_dir, "post_labels"), KEY)


def consensus_post_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most likely true label of every labelled post, weighing its annotators by their reliability."""
    return annotators.consensus_labels(read_table(spark, tables_dir, "post_labels"), KEY)


def score_posts_sentiment(spark: SparkSession, tables_dir: str, calibrated: bool = False) -> DataFrame:
    """Every raw post's cleaned text with a learned sentiment label and its confidence.

    With ``calibrated`` the confidence is the chance that the label is right, as learned by
    :func:`calibrate_sentiment_confidence`, which runs first if the scorer has no calibration yet.
    """
    if calibrated and saved_calibration(spark, tables_dir) is None:
        calibrate_sentiment_confidence(spark, tables_dir)
    scorer = clean_text_scorer(spark, tables_dir)
    posts = ops.clean_posts(parse_post_records(spark, tables_dir)).select(*KEY, "text", "clean_text")
    scored = scorer.score(posts, F.col("clean_text"), "sentiment_label", "sentiment_score")
    return saved_calibration(spark, tables_dir).apply(scored, "sentiment_score", "sentiment_score") if calibrated else scored


def score_raw_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw post's first 512 characters, uncleaned, with a learned label and confidence."""
    scorer = _saved_scorer(spark, tables_dir, RAW_TEXT_SCORER)
    if scorer is None:
        labels, labelled = _labelled_posts(spark, tables_dir)
        scorer = _save_scorer(spark, tables_dir, RAW_TEXT_SCORER, fit_raw_text_scorer(labelled, labels, KEY))
    posts = parse_post_records(spark, tables_dir).select(*KEY, "text")
    empty = F.col("text").isNull() | (F.col("text") == "")
    return scorer.score(posts, raw_text_input(F.col("text")), "label", "score", null_when=empty)


def resolve_team_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team name seen on the topics with its canonical team."""
    return resolve_topic_names(records(spark, tables_dir), read_table(spark, tables_dir, "team_aliases"),
                               read_table(spark, tables_dir, "teams"))


def active_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topics with record counts, first and last log times and their scored topic."""
    return ops.active_topics(records(spark, tables_dir))


def publish_post_backfill(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                          kafka_options: dict | None = None, exports: list[str] | str | None = None) -> DataFrame:
    """Publish post CSV rows as topic records, one topic per team, rejecting unusable rows.

    The rows are those of the CSV files or folders ``exports``, by default the table of rows already read.

    Records are written to their topics (a broker with ``kafka_options``, else a folder per topic
    at ``out_path``, by default a table location of the job); the number of rejected rows is
    logged. Returns the published rows.
    """
    source = read_post_csv(spark, exports) if exports else read_table(spark, tables_dir, "post_rows")
    rows = ops.backfill_records(source)
    rejected = rows.filter(F.col("rejected")).count()
    published = rows.filter(~F.col("rejected")).drop("rejected")
    target = out_path or table_location(spark, tables_dir, "post_topics")
    publish_records(published.select("topic", F.lit(None).cast("binary").alias("key"),
                                     F.encode(F.col("value"), "UTF-8").alias("value")),
                    None if kafka_options else target, kafka_options)
    if rejected:
        log.warning("backfill rejected %s rows", rejected)
    return rows.filter(~F.col("rejected")).select("source_file", "line_number", "topic", "value")


def stamp_post_provenance(spark: SparkSession, tables_dir: str, producer_id: str = "sentiment-api",
                          at: datetime | str = REPORT_AS_OF) -> DataFrame:
    """Parsed posts stamped with a production time and producer id for republishing."""
    stamped = ops.stamp_provenance(parse_post_records(spark, tables_dir), producer_id, at)
    return stamped.select(*KEY, *POST_FIELDS, "produced_at", "producer_id")


def decode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery envelopes of the scored topics."""
    return ops.decode_envelopes(records(spark, tables_dir))


def team_feed_rows(spark: SparkSession, tables_dir: str, as_of: datetime | str = REPORT_AS_OF) -> DataFrame:
    """Scored posts shaped into live-feed rows per team."""
    return ops.feed_rows(ops.envelopes(records(spark, tables_dir)), as_of)


def tracked_team_posts(spark: SparkSession, tables_dir: str, as_of: datetime | str = REPORT_AS_OF) -> DataFrame:
    """Feed rows marked as part of the all-teams feed ('all') or only their own ('team').

    Redeliveries are removed among the rows' keys, so no message is shuffled.
    """
    feed = ops.feed_rows(ops.envelopes(records(spark, tables_dir), dedupe=False), as_of)
    keys = feed.select("team", "partition", "offset").distinct()
    marked = mark_tracked(keys, read_table(spark, tables_dir, "team_aliases"),
                          read_table(spark, tables_dir, "teams"))
    return marked.select("team", "partition", "offset", "canonical_team", "stream_type")


def dedupe_team_posts(spark: SparkSession, tables_dir: str, as_of: datetime | str = REPORT_AS_OF) -> DataFrame:
    """Each team's feed without repeated posts, keeping the first by log position.

    Redelivered records are repeated posts too, so they need no removal of their own.
    """
    return ops.dedupe_feed(ops.feed_rows(ops.envelopes(records(spark, tables_dir), dedupe=False), as_of))


def latest_team_posts(spark: SparkSession, tables_dir: str, as_of: datetime | str = REPORT_AS_OF,
                      n: int = 20) -> DataFrame:
    """The newest n distinct posts of each team's feed, newest first."""
    return ops.latest_posts(dedupe_team_posts(spark, tables_dir, as_of), n)


def recent_sentiment_mix(spark: SparkSession, tables_dir: str, as_of: datetime | str = REPORT_AS_OF,
                         n: int = 50) -> DataFrame:
    """Per team, the polarity-band mix of its n newest feed rows."""
    feed = ops.feed_rows(ops.envelopes(records(spark, tables_dir), dedupe=False), as_of)
    return ops.recent_sentiment_mix(feed.select("team", "partition", "offset", "timestamp", "polarity"), n)


def sentiment_mix_after_each_post(spark: SparkSession, tables_dir: str, as_of: datetime | str = REPORT_AS_OF,
                                  n: int = 50) -> DataFrame:
    """How each team's recent sentiment mix stood after every feed post: that post and the n - 1 before it."""
    feed = ops.feed_rows(ops.envelopes(records(spark, tables_dir), dedupe=False), as_of)
    return ops.mix_after_each_post(feed, n)


def sentiment_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per canonical team, how often the learned scorer's label equals the majority human label.

    Only records with a majority label count (ties are left out); summing ``agreed`` and
    ``labelled`` over the teams gives the overall agreement.
    """
    from terrace.operators.aliases import resolve_names

    labels = majority_labels(read_table(spark, tables_dir, "post_labels"), KEY)
    scored = score_posts_sentiment(spark, tables_dir).join(labels, KEY)
    resolved = resolve_names(scored, "topic", read_table(spark, tables_dir, "team_aliases"),
                             read_table(spark, tables_dir, "teams"))
    per_team = resolved.groupBy("canonical_team").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.col("sentiment_label") == F.col("label")).alias("agreed"))
    return per_team.withColumn("agreement", F.round(F.col("agreed") / F.col("labelled"), 4))
