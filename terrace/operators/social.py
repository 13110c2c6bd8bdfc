"""Fan signals from scored posts: label counts and shares, weekly volume, measured report inputs,
distinct fans and the tracked-team feed.

Counting jobs aggregate per topic first and resolve names afterwards: the per-topic partial
aggregate is tiny, so the alias joins touch a handful of rows, and partial aggregation absorbs a
topic that holds a large share of all posts.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.json import json_string, parse_json
from terrace.functions.metrics import whole_share
from terrace.functions.text import clean_text
from terrace.functions.time import at_literal, calendar_date, day_start, utc_day, week_start_day
from terrace.operators.aliases import resolve_names
from terrace.session import checkpoint_root

LABEL_COUNTS = ["positive", "neutral", "negative"]

# A retweet count that is a plain decimal number, such as '12' or '12.0', after trimming.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def retweets(count_text: Column) -> Column:
    """Retweets of a post: its count text, trimmed, truncated toward zero; 0 unless a decimal number."""
    trimmed = F.regexp_replace(count_text, r"^\s+|\s+$", "")
    whole = F.regexp_extract(trimmed, r"^([+-]?[0-9]*)", 1)
    number = F.when(trimmed.rlike(DECIMAL_NUMBER), whole.try_cast("bigint"))
    return F.coalesce(number, F.lit(0)).cast("bigint")


def envelope_facts(envelopes: DataFrame, once: bool = True) -> DataFrame:
    """Per scored record: topic, sentiment_label, retweets and the UTC day of the log time.

    With ``once``, ``envelopes`` may still hold redelivered copies. Copies are exact, so their facts
    are equal, and the de-duplication runs on these few small columns after parsing rather than on
    whole record values: the shuffle moves a few bytes per record however long the message is.
    Streams remove copies with their own bounded state and pass ``once=False``.
    """
    doc = F.col("doc") if "doc" in envelopes.columns else parse_json(F.col("message"))
    facts = envelopes.select(
        "original_topic", "partition", "offset", "topic",
        json_string(doc, "$.sentiment_label").alias("sentiment_label"),
        retweets(json_string(doc, "$.retweet_count")).alias("retweets"),
        utc_day(F.timestamp_millis(F.col("timestamp"))).alias("day"),
    )
    return (facts.distinct() if once else facts).drop("original_topic", "partition", "offset")


def _label_counts(label: Column) -> list[Column]:
    return [F.count_if(label == name).alias(name) for name in LABEL_COUNTS]


def _sum_counts(columns: list[str]) -> list[Column]:
    return [F.sum(c).alias(c) for c in columns]


def _with_shares(counts: DataFrame) -> DataFrame:
    total = F.col("positive") + F.col("neutral") + F.col("negative")
    with_total = counts.withColumn("total", total)
    return with_total.withColumns({
        f"{name}_share": whole_share(F.col(name), F.col("total")) for name in LABEL_COUNTS})


def team_sentiment_shares(envelopes: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Per canonical team: exact-label counts of positive, neutral and negative posts, their
    total and each label's whole-number share. Other labels count in none of them."""
    per_topic = envelope_facts(envelopes).groupBy("topic").agg(*_label_counts(F.col("sentiment_label")))
    resolved = resolve_names(per_topic, "topic", aliases, teams)
    per_team = resolved.groupBy("canonical_team").agg(*_sum_counts(LABEL_COUNTS))
    return _with_shares(per_team).select(
        "canonical_team", *LABEL_COUNTS, "total", *[f"{n}_share" for n in LABEL_COUNTS])


def last_full_week(as_of: datetime | str) -> tuple[Column, Column]:
    """First days (days since 1970-01-01) of the last full Monday-based UTC week ending at or
    before ``as_of``, and of the week before it."""
    monday = week_start_day(utc_day(at_literal(as_of)))
    return monday - F.lit(7), monday - F.lit(14)


def dominant_sentiment(positive: Column, neutral: Column, negative: Column) -> Column:
    """'Positive', 'Neutral' or 'Negative', whichever count is largest; ties in that order; null
    when all are 0."""
    top = F.greatest(positive, neutral, negative)
    return (F.when(top <= 0, F.lit(None).cast("string"))
            .when(positive == top, "Positive").when(neutral == top, "Neutral").otherwise("Negative"))


def week_change(current: Column, previous: Column) -> Column:
    """round(100 * (current - previous) / previous), half away from zero; null when previous is 0."""
    return F.round(F.try_divide((current - previous) * F.lit(100.0), F.nullif(previous, F.lit(0))), 0).cast("int")


def team_signals(envelopes: DataFrame, aliases: DataFrame, teams: DataFrame, as_of: datetime | str) -> DataFrame:
    """Measured fan signals per canonical team.

    base_mentions counts posts; base_engagement adds their retweets; sentiment_offset is
    10 * (positive - negative) / total (0 with no labels); sentiment is the dominant label; and
    weekly_change compares the last full week before ``as_of`` with the week before it.
    """
    last_week, week_before = last_full_week(as_of)
    facts = envelope_facts(envelopes)
    week = week_start_day(F.col("day"))
    per_topic = facts.groupBy("topic").agg(
        F.count(F.lit(1)).alias("base_mentions"),
        F.sum("retweets").alias("retweets"),
        *_label_counts(F.col("sentiment_label")),
        F.count_if(week == last_week).alias("c1"),
        F.count_if(week == week_before).alias("c0"),
    )
    resolved = resolve_names(per_topic, "topic", aliases, teams)
    per_team = resolved.groupBy("canonical_team").agg(
        *_sum_counts(["base_mentions", "retweets", *LABEL_COUNTS, "c1", "c0"]))
    total = F.col("positive") + F.col("neutral") + F.col("negative")
    return per_team.select(
        "canonical_team",
        F.col("base_mentions").cast("bigint").alias("base_mentions"),
        (F.col("base_mentions") + F.col("retweets")).cast("bigint").alias("base_engagement"),
        *[F.col(n).cast("bigint").alias(n) for n in LABEL_COUNTS],
        F.coalesce(F.try_divide((F.col("positive") - F.col("negative")) * F.lit(10.0), total), F.lit(0.0))
        .alias("sentiment_offset"),
        dominant_sentiment(F.col("positive"), F.col("neutral"), F.col("negative")).alias("sentiment"),
        week_change(F.col("c1"), F.col("c0")).alias("weekly_change"),
    )


def weekly_counts(envelopes: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Posts per canonical team and week (week as its Monday, days since 1970-01-01)."""
    facts = envelope_facts(envelopes).withColumn("week", week_start_day(F.col("day")))
    per_topic = facts.groupBy("topic", "week").agg(F.count(F.lit(1)).alias("posts"))
    resolved = resolve_names(per_topic, "topic", aliases, teams)
    return resolved.groupBy("canonical_team", "week").agg(F.sum("posts").alias("posts"))


def _dense_weeks(counts: DataFrame, measures: list[str]) -> DataFrame:
    """Every team of ``counts`` (canonical_team, week, *measures) for every week from the earliest
    to the latest week of any team, with 0 for the measures of weeks it has none.

    The counts are written once to the shared checkpoint folder: the team list, the week bounds and
    the join each read them again, and without the write each would rescan the post log. They hold
    one row per team and week, so the write is small however many posts there are. The bounds are
    scalar subqueries over them, so no join is needed to attach them.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint()
    first_week = counts.select(F.min("week")).scalar()
    last_week = counts.select(F.max("week")).scalar()
    grid = (counts.select("canonical_team").distinct()
            .select("canonical_team", F.explode(F.sequence(first_week, last_week, F.lit(7))).alias("week")))
    return grid.join(counts, ["canonical_team", "week"], "left").withColumns(
        {m: F.coalesce(F.col(m), F.lit(0)).cast("bigint") for m in measures})


def weekly_mentions_from_counts(counts: DataFrame) -> DataFrame:
    """A dense weekly series per team, from (canonical_team, week, posts) counts.

    Every team gets every week from the earliest to the latest week of any team, with 0 posts where
    it has none; change is the week-on-week percentage, null for the first week and after a week of
    0 posts.
    """
    series = _dense_weeks(counts, ["posts"])
    by_team = Window.partitionBy("canonical_team").orderBy("week")
    return series.select(
        "canonical_team",
        day_start(F.col("week")).alias("week_start"),
        "posts",
        week_change(F.col("posts"), F.lag("posts").over(by_team)).alias("change"),
    )


def weekly_mentions(envelopes: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Weekly scored-post counts per canonical team with week-on-week percentage change."""
    return weekly_mentions_from_counts(weekly_counts(envelopes, aliases, teams))


def team_engagement_trend(envelopes: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Weekly engagement per canonical team: posts, their retweets, engagement (posts plus
    retweets, the engagement measure of the investor reports) and engagement's week-on-week
    percentage change.

    The series is dense like ``weekly_mentions``: every team has every week between the first and
    last week of any team, with zeros where it has no posts; change is null for the first week and
    after a week of zero engagement.
    """
    facts = envelope_facts(envelopes).withColumn("week", week_start_day(F.col("day")))
    per_topic = facts.groupBy("topic", "week").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("retweets").alias("retweets"))
    resolved = resolve_names(per_topic, "topic", aliases, teams)
    counts = resolved.groupBy("canonical_team", "week").agg(
        F.sum("posts").alias("posts"), F.sum("retweets").alias("retweets"))
    series = _dense_weeks(counts, ["posts", "retweets"]).withColumn(
        "engagement", F.col("posts") + F.col("retweets"))
    by_team = Window.partitionBy("canonical_team").orderBy("week")
    return series.select(
        "canonical_team",
        day_start(F.col("week")).alias("week_start"),
        "posts", "retweets", "engagement",
        week_change(F.col("engagement"), F.lag("engagement").over(by_team)).alias("change"),
    )


def daily_counts(envelopes: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Posts and label counts per canonical team and UTC day (days since 1970-01-01)."""
    per_topic = envelope_facts(envelopes).groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("posts"), *_label_counts(F.col("sentiment_label")))
    resolved = resolve_names(per_topic, "topic", aliases, teams)
    return resolved.groupBy("canonical_team", "day").agg(*_sum_counts(["posts", *LABEL_COUNTS]))


MATCH_KEY = ["season", "league", "date", "team", "opponent", "goals_scored", "goals_conceded"]
# The days around a match, and how many days after a post of that day the match is.
MATCH_DAYS = {"before": 1, "on": 0, "after": -1}


def matchday_sentiment(sides: DataFrame, envelopes: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Posts about each club and their sentiment on the day before, of and after each of its matches.

    ``sides`` are both sides' views of the completed matches; one that is listed twice counts once, and one
    without a team or a calendar date is left out. Sentiment is 10 * (positive - negative) / labelled posts,
    null without labelled posts. Daily counts are turned to the match days they bear on before a single join,
    so that the join carries a row per team and day rather than posts.
    """
    days = daily_counts(envelopes, aliases, teams)
    offset = F.try_divide((F.col("positive") - F.col("negative")) * F.lit(10.0),
                          F.col("positive") + F.col("neutral") + F.col("negative"))
    bearing = F.array(*[F.struct(F.lit(name).alias("_when"), (F.col("day") + F.lit(shift)).alias("_day"))
                        for name, shift in MATCH_DAYS.items()])
    by_match_day = days.select("canonical_team", "posts", offset.alias("offset"), F.inline(bearing)).groupBy(
        F.col("canonical_team").alias("_team"), "_day").agg(
        *[F.max(F.when(F.col("_when") == name, F.col(value))).alias(f"{value}_{name}")
          for value in ("posts", "offset") for name in MATCH_DAYS])
    matches = (sides.withColumn("date", calendar_date(F.col("date")))
               .filter(F.col("team").isNotNull() & F.col("date").isNotNull())
               .select(*MATCH_KEY, "result").distinct())
    joined = resolve_names(matches, "team", aliases, teams).join(
        by_match_day, (F.col("canonical_team") == F.col("_team")) & (F.unix_date("date") == F.col("_day")), "left")
    return joined.select(
        *MATCH_KEY, "result", *[F.coalesce(F.col(f"posts_{name}"), F.lit(0)).alias(f"posts_{name}") for name in MATCH_DAYS],
        *[f"offset_{name}" for name in MATCH_DAYS])


def negative_spikes(daily: DataFrame, min_posts: int = 10, factor: float = 2) -> DataFrame:
    """Days on which a team's share of negative posts is at least ``factor`` times that of the week before.

    ``daily`` holds canonical_team, day (days since 1970-01-01), negative and total (labelled posts). A day
    counts from ``min_posts`` labelled posts, and only if the seven days before it have any. Shares are compared
    by products of whole numbers, so a share of exactly ``factor`` times the earlier one is a spike.
    """
    week_before = Window.partitionBy("canonical_team").orderBy("day").rangeBetween(-7, -1)
    based = daily.withColumns({f"base_{name}": F.coalesce(F.sum(name).over(week_before), F.lit(0))
                               for name in ("negative", "total")})
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    jump = exact("negative") * exact("base_total") >= F.lit(Decimal(str(factor))) * exact("base_negative") * exact("total")
    return based.filter((F.col("total") >= min_posts) & (F.col("negative") > 0) & (F.col("base_total") > 0) & jump) \
        .select("canonical_team", F.date_from_unix_date("day").alias("day"), "negative", "total", "base_negative",
                "base_total")


def spike_words(spikes: DataFrame, envelopes: DataFrame, aliases: DataFrame, teams: DataFrame, n: int = 5) -> DataFrame:
    """For each of the ``spikes`` (see :func:`negative_spikes`), the ``n`` words that set its negative posts apart.

    A word counts once per post. Its rise is its share of the day's negative posts less its share of those of the week
    before; words without a rise are left out, and of equal ones those in more posts, then the smaller ones come first.
    ``envelopes`` may hold redelivered copies.
    """
    days = spikes.select("canonical_team", "day", "negative", "base_negative", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("before"))
    doc = F.col("doc")
    words = F.array_distinct(F.filter(F.split(clean_text(json_string(doc, "$.text")), r"\s+"), lambda word: word != ""))
    negative = envelopes.filter(json_string(doc, "$.sentiment_label") == "negative").select(
        "topic", "original_topic", "partition", "offset", words.alias("words"),
        F.date_from_unix_date(utc_day(F.timestamp_millis(F.col("timestamp")))).alias("posted"))
    counted = (resolve_names(negative, "topic", aliases, teams)
               .join(days.withColumn("posted", F.date_sub("day", F.col("before"))), ["canonical_team", "posted"])
               .select("canonical_team", "day", "negative", "base_negative", "before", "original_topic", "partition", "offset", "words").distinct()
               .select("canonical_team", "day", "negative", "base_negative", "before", F.explode("words").alias("word"))
               .groupBy("canonical_team", "day", "negative", "base_negative", "word")
               .agg(F.count_if(F.col("before") == 0).alias("posts"), F.count_if(F.col("before") > 0).alias("base_posts")))
    # Within a spike the shares have the same denominators, so whole numbers put the words in their exact order.
    exact = F.when(F.col("base_negative") == 0, F.col("posts")).otherwise(
        F.col("posts") * F.col("base_negative") - F.col("base_posts") * F.col("negative"))
    greatest_first = Window.partitionBy("canonical_team", "day").orderBy(F.desc("exact"), F.desc("posts"), "word")
    ranked = counted.withColumn("exact", exact).filter("exact > 0").withColumn("position", F.row_number().over(greatest_first))
    base_share = F.coalesce(F.try_divide("base_posts", "base_negative"), F.lit(0.0))
    return ranked.filter(F.col("position") <= n).select(
        "canonical_team", "day", "position", "word", "posts", "base_posts", (F.col("posts") / F.col("negative") - base_share).alias("rise"))


def approx_distinct_fans(posts: DataFrame, aliases: DataFrame, teams: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-empty screennames per canonical team.

    Each topic gets a HyperLogLog sketch (2^lg_config_k buckets; about 0.8 % standard error at the
    default), built map-side so only one small sketch per topic and task crosses the shuffle. Names
    are resolved on the per-topic table, and each team's sketches are merged and estimated.
    """
    fans = F.hll_sketch_agg(F.nullif(F.col("screenname"), F.lit("")), lg_config_k).alias("sketch")
    per_topic = posts.groupBy("topic").agg(fans)
    resolved = resolve_names(per_topic, "topic", aliases, teams)
    merged = resolved.groupBy("canonical_team").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("canonical_team", F.hll_sketch_estimate("sketch").cast("double").alias("fans_estimate"))


def fan_overlap(posts: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """For every two teams with fans in common, in both orders: how many they share, and the share of the first's fans.

    A fan is a distinct non-empty screenname. The teams of a fan are gathered first, so pairs are made within one fan's
    teams only and summed up before they are shuffled.
    """
    fan = F.nullif(F.col("screenname"), F.lit(""))
    names = resolve_names(posts.select("topic").distinct(), "topic", aliases, teams).select(
        F.col("topic").alias("its_topic"), "canonical_team")
    followed = (posts.select("topic", fan.alias("fan")).filter("fan is not null").distinct()
                .join(names, F.col("topic") == F.col("its_topic"))
                .groupBy("fan").agg(F.collect_set("canonical_team").alias("teams")))
    pairs = (followed.select("teams", F.explode("teams").alias("canonical_team"))
             .select("canonical_team", F.explode("teams").alias("other_team"))
             .groupBy("canonical_team", "other_team").agg(F.count(F.lit(1)).alias("shared_fans")))
    fans = pairs.filter("canonical_team = other_team").select(F.col("canonical_team").alias("team"), F.col("shared_fans").alias("fans"))
    return (pairs.filter("canonical_team != other_team").join(fans, F.col("canonical_team") == F.col("team"))
            .select("canonical_team", "other_team", "fans", "shared_fans", (F.col("shared_fans") / F.col("fans")).alias("share")))


def tracked_team_posts(feed: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Feed rows with their canonical team and stream_type: 'all' for tracked teams, else 'team'."""
    tracked = teams.filter(F.col("tracked")).select(F.col("team").alias("_tracked_team")).distinct()
    resolved = resolve_names(feed, "team", aliases, teams)
    marked = resolved.join(tracked, F.col("canonical_team") == F.col("_tracked_team"), "left")
    return marked.withColumn(
        "stream_type", F.when(F.col("_tracked_team").isNotNull(), "all").otherwise("team")).drop("_tracked_team")
