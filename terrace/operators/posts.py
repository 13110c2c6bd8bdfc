"""Post records: parsing the log, decoding scored envelopes and shaping the live feed.

Raw topics carry one JSON post per record; ``cleaned_<team>`` topics carry posts scored by the
scoring stream. A record is named by (topic, partition, offset); a redelivered record is an exact
copy and counts once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.json import (is_json_object, is_object, json_number, json_string, json_string_only,
                                    object_fields, parse_json)
from terrace.functions.metrics import first_non_empty, whole_share
from terrace.functions.text import clean_text, scored_topic, strip_scored_prefix, topic_name, utf8_text
from terrace.functions.time import iso_utc, relative_age
from terrace.operators.ordering import numbered
from terrace.schemas import POST_FIELDS

RECORD_KEY = ["topic", "partition", "offset"]
FEED_COLUMNS = ["team", "partition", "offset", "timestamp", "text", "user", "location",
                "sentiment_label", "sentiment_score", "polarity", "age"]


def raw_topics(records: DataFrame) -> DataFrame:
    """Records of raw topics: topics whose name contains 'cleaned' (case-sensitive) are the
    scoring stream's own output and are left out, which prevents a feedback loop."""
    return records.filter(~F.col("topic").contains("cleaned"))


def scored_topics(records: DataFrame) -> DataFrame:
    """Records of scored topics: names starting with 'cleaned_'."""
    return records.filter(F.col("topic").startswith("cleaned_"))


def drop_redeliveries(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset), keeping ``columns`` (by default all).

    A redelivered record is an exact copy, so this is a ``distinct``: a hash aggregate that drops
    copies inside each map task first, then shuffles on every column of the record, which spreads
    a topic holding a large share of the log evenly over tasks.
    """
    return (records.select(*columns) if columns else records).distinct()


def decode_posts(records: DataFrame) -> DataFrame:
    """Decode record values into the six post fields, plus ``is_object``.

    Values are read as UTF-8 with invalid bytes replaced. A value that is not a JSON object gives
    six nulls and ``is_object = false``. A JSON-null field is null; a non-string scalar gives its
    JSON text; other fields are ignored.
    """
    with_doc = records.withColumn("_doc", object_fields(utf8_text(F.col("value")), POST_FIELDS))
    obj = is_object(F.col("_doc"))
    fields = [F.when(obj, F.col("_doc")[name]).alias(name) for name in POST_FIELDS]
    keep = [c for c in records.columns if c not in ("key", "value")]
    return with_doc.select(*keep, *fields, obj.alias("is_object"))


DECODE_METRICS = "post_value_decoding"


def count_undecodable(posts: DataFrame, name: str = DECODE_METRICS) -> DataFrame:
    """Attach metric ``name``: records seen and values that are not JSON objects.

    It is computed by whatever job runs over the rows (batch execution metrics, or each
    micro-batch's progress in a stream), without a job of its own. One query cannot hold two
    different metrics of the same name, so a job attaches it once, at its top.
    """
    return posts.observe(name, F.count(F.lit(1)).alias("records"),
                         F.count_if(~F.col("is_object")).alias("not_json_objects"))


def parse_post_records(records: DataFrame) -> DataFrame:
    """Typed post rows from every raw topic, one per record; ``is_object`` marks decodable values."""
    parsed = decode_posts(drop_redeliveries(raw_topics(records), [*RECORD_KEY, "timestamp", "value"]))
    return parsed.select(*RECORD_KEY, "timestamp", *POST_FIELDS, "is_object")


def clean_posts(posts: DataFrame) -> DataFrame:
    """Add ``clean_text``, the normalised text the scorer reads."""
    return posts.withColumn("clean_text", clean_text(F.col("text")))


def active_topics(records: DataFrame) -> DataFrame:
    """Raw topics with their record counts (redeliveries once), first and last log time and the
    topic their scored posts go to."""
    return (raw_topics(records).groupBy("topic").agg(
        F.count_distinct("partition", "offset").alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ).withColumn("out_topic", scored_topic(F.col("topic"))))


def stamp_provenance(posts: DataFrame, producer_id: str = "sentiment-api",
                     at: datetime | str | None = None) -> DataFrame:
    """Add ``produced_at`` (ISO-8601 UTC with offset) and ``producer_id``, replacing any such fields.

    ``at`` defaults to the time the plan is built.
    """
    stamp = iso_utc(at) if at is not None else None
    produced = F.lit(stamp) if stamp else F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return posts.withColumns({"produced_at": produced, "producer_id": F.lit(producer_id)})


ENVELOPE_COLUMNS = ["topic", "original_topic", "partition", "offset", "message", "key", "timestamp",
                    "received_at"]


def envelopes(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Delivery envelopes of scored-topic records, plus ``log_time``, the log timestamp at full
    precision (the envelope's own ``timestamp`` is in epoch milliseconds), and ``doc``, the message
    parsed once into a variant for the steps that read its fields.

    With ``dedupe`` off, redeliveries are kept (a stream removes them with its own state).
    """
    scored = scored_topics(records)
    if dedupe:
        scored = drop_redeliveries(scored, [*RECORD_KEY, "timestamp", "key", "value"])
    decoded = (scored.withColumn("message", utf8_text(F.col("value")))
               .withColumn("doc", parse_json(F.col("message")))
               .filter(is_json_object(F.col("message"), F.col("doc"))))
    return decoded.select(
        strip_scored_prefix(F.col("topic")).alias("topic"),
        F.col("topic").alias("original_topic"),
        "partition", "offset", "message",
        utf8_text(F.col("key")).alias("key"),
        F.unix_millis("timestamp").alias("timestamp"),
        F.current_timestamp().alias("received_at"),
        F.col("timestamp").alias("log_time"),
        "doc",
    )


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Delivery envelopes from scored topics.

    topic is the team topic (one leading 'cleaned_' removed), original_topic the topic as read,
    message the value text (values that are not JSON objects are dropped), key the record key as
    text, timestamp the log time in epoch milliseconds and received_at the processing time.
    """
    return envelopes(records).select(*ENVELOPE_COLUMNS)


def _polarity(doc: Column, label: Column, score: Column) -> Column:
    signed = (F.when(label == "positive", score).when(label == "negative", -score).otherwise(F.lit(0.0)))
    return F.coalesce(json_number(doc, "$.sentiment"), signed)


def feed_rows(envelopes: DataFrame, as_of: datetime | str) -> DataFrame:
    """Live-feed rows: envelopes whose message has a non-empty string ``text``.

    timestamp is the envelope's time (epoch milliseconds) as a timestamp. user is the first
    non-empty string of screenname, user and username, else 'Anonymous'.
    location and sentiment_label default to '', sentiment_score to 0. polarity is the message's
    numeric ``sentiment`` when present, else +score for 'positive', -score for 'negative', else 0.
    age is relative to ``as_of``.
    """
    doc = F.col("_doc")
    with_doc = envelopes.withColumn("_doc", F.col("doc") if "doc" in envelopes.columns else parse_json(F.col("message")))
    text = json_string_only(doc, "$.text")
    label = first_non_empty(json_string(doc, "$.sentiment_label"), default="")
    score = F.coalesce(json_number(doc, "$.sentiment_score"), F.lit(0.0))
    rows = with_doc.select(
        F.col("topic").alias("team"), "partition", "offset",
        F.timestamp_millis(F.col("timestamp")).alias("timestamp"),
        text.alias("text"),
        first_non_empty(json_string_only(doc, "$.screenname"), json_string_only(doc, "$.user"),
                        json_string_only(doc, "$.username"), default="Anonymous").alias("user"),
        first_non_empty(json_string(doc, "$.location"), default="").alias("location"),
        label.alias("sentiment_label"),
        score.alias("sentiment_score"),
        _polarity(doc, label, score).alias("polarity"),
    ).filter(F.col("text").isNotNull() & (F.length("text") > 0))
    return rows.withColumn("age", relative_age(F.col("timestamp"), as_of)).select(*FEED_COLUMNS)


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """Keep, per (team, user, text), the row first in log position: earliest timestamp, then lowest
    partition, then offset.

    Written as a grouped ``min`` over a struct led by the ordering columns, so partial aggregation
    collapses copies inside each map task before the shuffle: a post repeated a million times moves
    one row per task, not a million.
    """
    rest = [c for c in feed.columns if c not in ("team", "user", "text", "timestamp", "partition", "offset")]
    first = F.min(F.struct("timestamp", "partition", "offset", *rest)).alias("_first")
    kept = feed.groupBy("team", "user", "text").agg(first)
    return kept.select("team", "user", "text", "_first.*").select(*feed.columns)


def newest_per_team(feed: DataFrame, n: int) -> DataFrame:
    """Each team's n newest rows, numbered from 1 for the newest (timestamp, then partition, then
    offset, all descending). Copies of a redelivered record share a number and count once.

    The filtered rank lets Spark insert a per-partition group limit before the shuffle, so only about n
    rows of a team leave each input partition, and copies are removed among the rows that are left.
    """
    newest_first = Window.partitionBy("team").orderBy(F.desc("timestamp"), F.desc("partition"), F.desc("offset"))
    ranked = feed.withColumn("position", F.dense_rank().over(newest_first)).filter(F.col("position") <= n)
    return ranked.distinct()


def latest_posts(distinct_feed: DataFrame, n: int = 20) -> DataFrame:
    """The newest n posts of each team, newest first."""
    return newest_per_team(distinct_feed, n).select(
        "team", "position", "partition", "offset", "timestamp", "text", "user", "location",
        "sentiment_label", "sentiment_score", "age")


def polarity_band(polarity: Column) -> Column:
    """'positive' above 0.2, 'negative' below -0.2, otherwise 'neutral' (so ±0.2 is neutral)."""
    p = F.coalesce(polarity, F.lit(0.0))
    return F.when(p > 0.2, "positive").when(p < -0.2, "negative").otherwise("neutral")


def band_shares(rows: DataFrame, group: str = "team") -> DataFrame:
    """Per group: number of rows and the whole-number share in each polarity band."""
    band = polarity_band(F.col("polarity"))
    counts = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(band == "positive").alias("_pos"),
        F.count_if(band == "neutral").alias("_neu"),
        F.count_if(band == "negative").alias("_neg"),
    )
    return counts.select(
        group, "total",
        whole_share(F.col("_pos"), F.col("total")).alias("positive_share"),
        whole_share(F.col("_neu"), F.col("total")).alias("neutral_share"),
        whole_share(F.col("_neg"), F.col("total")).alias("negative_share"),
    )


def recent_sentiment_mix(feed: DataFrame, n: int = 50) -> DataFrame:
    """Per team, the polarity-band mix of its n newest feed rows."""
    return band_shares(newest_per_team(feed, n))


# Rows of the ordered feed that one task takes at a time.
MIX_SPAN = 100_000


def mix_after_each_post(feed: DataFrame, n: int = 50, span: int = MIX_SPAN) -> DataFrame:
    """For every feed row, the polarity-band mix of that row and the n - 1 before it in its team.

    The feed is numbered by team and time and cut into spans. Each span also gets the last n - 1 rows of the one
    before, so that all rows find their predecessors there, and no task ever holds a whole team.
    """
    key = ["team", "partition", "offset"]
    band = polarity_band(F.col("polarity"))
    rows = feed.select(*key, "timestamp", band.alias("band")).distinct()
    ordered = numbered(rows, "place", F.col("team"), F.col("timestamp"), F.col("partition"), F.col("offset"))
    own = F.floor(F.col("place") / span)
    spans = F.when(F.col("place") % span > span - n, F.array(own, own + 1)).otherwise(F.array(own))
    recent = Window.partitionBy("span", "team").orderBy("place").rowsBetween(1 - n, 0)
    counted = ordered.withColumn("span", F.explode(spans)).withColumns({
        "total": F.count(F.lit(1)).over(recent),
        **{name: F.count_if(F.col("band") == name).over(recent) for name in ("positive", "neutral", "negative")}})
    return counted.filter(F.col("span") == own).select(*key, "total", *[
        whole_share(F.col(name), F.col("total")).alias(f"{name}_share") for name in ("positive", "neutral", "negative")])


def _is_header_line(c: str) -> Column:
    return F.col(c) == F.lit(c)


def backfill_records(rows: DataFrame) -> DataFrame:
    """Post CSV rows as topic records, plus ``rejected`` for rows that cannot be published.

    Repeated header lines (each of the six fields equal to its column name) and rows without a
    file_name are rejected. topic is file_name with spaces as '_'; value is a JSON object of the six
    fields with nulls written as JSON null and non-ASCII characters kept.
    """
    header = F.lit(True)
    for name in POST_FIELDS:
        header = header & F.coalesce(_is_header_line(name), F.lit(False))
    value = F.to_json(F.struct(*POST_FIELDS), {"ignoreNullFields": "false"})
    return rows.select(
        "source_file", "line_number",
        topic_name(F.col("file_name")).alias("topic"),
        value.alias("value"),
        (header | F.col("file_name").isNull()).alias("rejected"),
    )
