"""Report jobs: fan signals from scored topics, and investor reports over stored standings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators import alias_suggestions
from terrace.operators import reports as rp
from terrace.operators import social
from terrace.operators.aliases import topic_team_names
from terrace.operators.posts import decode_posts, raw_topics
from terrace.operators.posts import envelopes
from terrace.plans.posts import REPORT_AS_OF, records
from terrace.plans.standings import stored_basketball_standings as basketball_standings
from terrace.plans.standings import stored_football_standings as football_standings
from terrace.plans.standings import game_log, team_match_results
from terrace.sources.tables import read_table


def _dims(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "team_aliases"), read_table(spark, tables_dir, "teams")


def team_sentiment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored-post label counts and whole-number shares per canonical team."""
    return social.team_sentiment_shares(envelopes(records(spark, tables_dir), dedupe=False), *_dims(spark, tables_dir))


def team_signals(spark: SparkSession, tables_dir: str, as_of: datetime | str = REPORT_AS_OF) -> DataFrame:
    """Measured fan signals per canonical team."""
    return social.team_signals(envelopes(records(spark, tables_dir), dedupe=False), *_dims(spark, tables_dir), as_of)


def weekly_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly scored-post counts per canonical team with week-on-week change."""
    return social.weekly_mentions(envelopes(records(spark, tables_dir), dedupe=False), *_dims(spark, tables_dir))


def team_engagement_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly posts, retweets and engagement per canonical team, with week-on-week change."""
    return social.team_engagement_trend(envelopes(records(spark, tables_dir), dedupe=False), *_dims(spark, tables_dir))


def matchday_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fans of each football club felt the day before, the day of and the day after its matches."""
    return social.matchday_sentiment(team_match_results(spark, tables_dir),
                                     envelopes(records(spark, tables_dir), dedupe=False), *_dims(spark, tables_dir))


def approx_distinct_fans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct posting users per canonical team.

    Values are decoded before redeliveries are removed, so the de-duplicating shuffle carries
    only each record's key and screenname.
    """
    decoded = decode_posts(raw_topics(records(spark, tables_dir)))
    once = decoded.select("topic", "partition", "offset", "screenname").distinct()
    return social.approx_distinct_fans(once, *_dims(spark, tables_dir))


def _report_inputs(spark, tables_dir, as_of):
    aliases, teams = _dims(spark, tables_dir)
    return team_signals(spark, tables_dir, as_of), aliases, teams


def football_top_teams(spark: SparkSession, tables_dir: str, as_of: datetime | str = REPORT_AS_OF,
                       k: int = 3) -> DataFrame:
    """Top football team-seasons by wins with investor metrics from measured fan signals."""
    signals, aliases, teams = _report_inputs(spark, tables_dir, as_of)
    return rp.top_teams(football_standings(spark, tables_dir), signals, rp.FOOTBALL, aliases, teams, k)


def basketball_top_teams(spark: SparkSession, tables_dir: str, as_of: datetime | str = REPORT_AS_OF,
                         k: int = 3) -> DataFrame:
    """Top basketball team-seasons by wins with investor metrics from measured fan signals."""
    signals, aliases, teams = _report_inputs(spark, tables_dir, as_of)
    return rp.top_teams(basketball_standings(spark, tables_dir), signals, rp.BASKETBALL, aliases, teams, k)


def football_team_mentions(spark: SparkSession, tables_dir: str, as_of: datetime | str = REPORT_AS_OF,
                           k: int = 10) -> DataFrame:
    """Mentions table for the football team-seasons with most wins."""
    signals, aliases, teams = _report_inputs(spark, tables_dir, as_of)
    return rp.team_mentions(football_standings(spark, tables_dir), signals, rp.FOOTBALL, aliases, teams, k)


def basketball_team_mentions(spark: SparkSession, tables_dir: str, as_of: datetime | str = REPORT_AS_OF,
                             k: int = 10) -> DataFrame:
    """Mentions table for the basketball team-seasons with most wins."""
    signals, aliases, teams = _report_inputs(spark, tables_dir, as_of)
    return rp.team_mentions(basketball_standings(spark, tables_dir), signals, rp.BASKETBALL, aliases, teams, k)


def football_team_profiles(spark: SparkSession, tables_dir: str,
                           as_of: datetime | str = REPORT_AS_OF) -> DataFrame:
    """Investor profile of every football team-season."""
    signals, aliases, teams = _report_inputs(spark, tables_dir, as_of)
    return rp.team_profiles(football_standings(spark, tables_dir), signals, rp.FOOTBALL, aliases, teams)


def basketball_team_profiles(spark: SparkSession, tables_dir: str,
                             as_of: datetime | str = REPORT_AS_OF) -> DataFrame:
    """Investor profile of every basketball team-season."""
    signals, aliases, teams = _report_inputs(spark, tables_dir, as_of)
    return rp.team_profiles(basketball_standings(spark, tables_dir), signals, rp.BASKETBALL, aliases, teams)


def football_team_search(spark: SparkSession, tables_dir: str, q: str = "harbor",
                         as_of: datetime | str = REPORT_AS_OF) -> DataFrame:
    """The investor profile of the football team-season found by search text ``q``."""
    signals, aliases, teams = _report_inputs(spark, tables_dir, as_of)
    return rp.team_search(football_standings(spark, tables_dir), signals, rp.FOOTBALL, aliases, teams, q)


def basketball_team_search(spark: SparkSession, tables_dir: str, q: str = "wolves",
                           as_of: datetime | str = REPORT_AS_OF) -> DataFrame:
    """The investor profile of the basketball team-season found by search text ``q``."""
    signals, aliases, teams = _report_inputs(spark, tables_dir, as_of)
    return rp.team_search(basketball_standings(spark, tables_dir), signals, rp.BASKETBALL, aliases, teams, q)


def investment_grades(spark: SparkSession, tables_dir: str, as_of: datetime | str = REPORT_AS_OF) -> DataFrame:
    """Investment tier, badge and sentiment band of every team-season of both sports."""
    return rp.investment_grades(football_team_profiles(spark, tables_dir, as_of),
                                basketball_team_profiles(spark, tables_dir, as_of))


def sponsorship_ranking(spark: SparkSession, tables_dir: str, as_of: datetime | str = REPORT_AS_OF,
                        k: int = 10) -> DataFrame:
    """Per sport, the team-seasons with the highest sponsorship value score."""
    return rp.sponsorship_ranking(investment_grades(spark, tables_dir, as_of), k)


def team_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's latest stored season record beside its live sentiment counts."""
    aliases, teams = _dims(spark, tables_dir)
    return rp.team_overview(teams, football_standings(spark, tables_dir), basketball_standings(spark, tables_dir),
                            team_sentiment_shares(spark, tables_dir), aliases)


def fan_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each team's audience also follows another team."""
    posts = decode_posts(raw_topics(records(spark, tables_dir))).select("topic", "screenname")
    return social.fan_overlap(posts, *_dims(spark, tables_dir))


def explain_sentiment_spikes(spark: SparkSession, tables_dir: str, min_posts: int = 10, factor: float = 2) -> DataFrame:
    """The words that set the negative posts of each sentiment spike apart from those of the week before.

    The spikes are those that :func:`terrace.streaming.counts.stream_sentiment_spikes` ends with.
    """
    posts, dims = envelopes(records(spark, tables_dir), dedupe=False), _dims(spark, tables_dir)
    total = sum(F.col(label) for label in social.LABEL_COUNTS)
    spikes = social.negative_spikes(social.daily_counts(posts, *dims).withColumn("total", total), min_posts, factor)
    return social.spike_words(spikes, posts, *dims)


def suggest_team_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical teams that the unresolved names of topics, football teams and basketball franchises may stand for."""
    log = records(spark, tables_dir)
    names = (topic_team_names(log).union(team_match_results(spark, tables_dir).select("team"))
             .union(game_log(spark, tables_dir).select("fran_id")))
    return alias_suggestions.suggest_team_aliases(names, log, *_dims(spark, tables_dir))
