"""Investor reports over stored standings and measured fan signals.

Every report reads a standings table (one row per team-season) and the per-team ``team_signals``
table; the two are joined on the canonical team name. Both sides are aggregates whose size is
the number of team-seasons and teams, so the joins are between small tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.metrics import (first_non_empty, league_points, report_round, signed_percent,
                                       thousands, win_ratio)
from terrace.operators.aliases import resolve_names


@dataclass(frozen=True)
class SportRules:
    """The constants of one sport's reports."""
    sport: str
    key: tuple[str, ...]                 # the standings table's key, in tie-break order
    resolve_column: str                  # the standings column resolved to a canonical team
    points_per_win: int
    sentiment_intercept: float
    sentiment_slope: float
    top_engagement_cap: float            # engagement that earns the full 30 points, in top teams
    profile_engagement_cap: float        # the same, in profiles
    trend_up: float                      # w above this is 'up'
    trend_down: float                    # w below this is 'down'
    mention_uplift: float
    level_high: int                      # mentions above this are 'High'
    level_medium: int                    # mentions above this are 'Medium'
    reach_factor: float


FOOTBALL = SportRules(
    sport="football", key=("season", "league", "team"), resolve_column="team",
    points_per_win=3, sentiment_intercept=55.0, sentiment_slope=35.0,
    top_engagement_cap=12000.0, profile_engagement_cap=16000.0,
    trend_up=0.70, trend_down=0.40, mention_uplift=0.6, level_high=10000, level_medium=6000,
    reach_factor=4.0,
)

BASKETBALL = SportRules(
    sport="basketball", key=("season", "team_id", "franchise"), resolve_column="franchise",
    points_per_win=2, sentiment_intercept=60.0, sentiment_slope=30.0,
    top_engagement_cap=15000.0, profile_engagement_cap=20000.0,
    trend_up=0.65, trend_down=0.45, mention_uplift=0.5, level_high=12000, level_medium=8000,
    reach_factor=3.25,
)

UNKNOWN_TEAM = "Unknown Team"


def display_name(rules: SportRules, default: Column | str = UNKNOWN_TEAM) -> Column:
    """The team's shown name: team (football) or franchise then team_id (basketball)."""
    if rules.sport == "football":
        return first_non_empty(F.col("team"), default=default)
    return first_non_empty(F.col("franchise"), F.col("team_id"), default=default)


def _order(rules: SportRules) -> list[Column]:
    return [F.asc_nulls_first(c) for c in rules.key]


def with_signals(standings: DataFrame, signals: DataFrame, rules: SportRules,
                 aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """Standings rows with w and their team's signals; a team without posts gets zero inputs."""
    resolved = resolve_names(standings, rules.resolve_column, aliases, teams, out="_canonical")
    joined = resolved.join(signals.withColumnRenamed("canonical_team", "_canonical"), "_canonical", "left")
    return joined.withColumns({
        "_w": win_ratio(F.col("wins"), F.col("games_played")),
        "_wins": F.coalesce(F.col("wins"), F.lit(0)),
        "_games": F.coalesce(F.nullif(F.col("games_played"), F.lit(0)), F.lit(1)),
        "_base_engagement": F.coalesce(F.col("base_engagement"), F.lit(0)).cast("double"),
        "_offset": F.coalesce(F.col("sentiment_offset"), F.lit(0.0)),
        "_base_mentions": F.coalesce(F.col("base_mentions"), F.lit(0)),
    })


def _whole_product(base: Column, constant: float, per_win_ratio: float) -> Column:
    """floor(base * (constant + per_win_ratio * wins / games)), divided once at the end: an inexact win ratio
    would put some whole results one too low."""
    hundredths = F.lit(round(constant * 100)) * F.col("_games") + F.lit(round(per_win_ratio * 100)) * F.col("_wins")
    return F.floor(base.cast("double") * hundredths / (F.col("_games") * 100))


def _engagement(rules: SportRules) -> Column:
    return F.col("_base_engagement") * (F.lit(1.0) + F.col("_w"))


def _index(rules: SportRules) -> Column:
    return F.lit(rules.sentiment_intercept) + F.lit(rules.sentiment_slope) * F.col("_w") + F.col("_offset")


def _sponsorship(rules: SportRules, cap: float) -> Column:
    return (F.col("_w") * F.lit(40.0) + _index(rules) / F.lit(100.0) * F.lit(30.0)
            + F.least(_engagement(rules) / F.lit(cap), F.lit(1.0)) * F.lit(30.0))


def growth_trend(rules: SportRules) -> Column:
    """'up', 'down' or 'stable' by strict thresholds on w."""
    w = F.col("_w")
    return F.when(w > rules.trend_up, "up").when(w < rules.trend_down, "down").otherwise("stable")


def top_by_wins(standings: DataFrame, k: int, rules: SportRules) -> DataFrame:
    """The k team-seasons with most wins over all seasons, ties to the smaller key, with position."""
    order = [F.desc_nulls_last("wins"), *_order(rules)]
    top = standings.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_teams(standings: DataFrame, signals: DataFrame, rules: SportRules, aliases: DataFrame,
              teams: DataFrame, k: int = 3) -> DataFrame:
    """Top k team-seasons by wins with points and investor metrics."""
    rows = with_signals(top_by_wins(standings, k, rules), signals, rules, aliases, teams)
    return rows.select(
        "position",
        display_name(rules).alias("name"),
        league_points(F.col("wins"), F.col("draws"), rules.points_per_win).alias("points"),
        report_round(_sponsorship(rules, rules.top_engagement_cap), 1).alias("sponsorship_value_score"),
        growth_trend(rules).alias("growth_trend"),
        report_round(_engagement(rules), 0).alias("fan_engagement"),
        report_round(_index(rules), 1).alias("sentiment_score"),
    )


def team_mentions(standings: DataFrame, signals: DataFrame, rules: SportRules, aliases: DataFrame,
                  teams: DataFrame, k: int = 10) -> DataFrame:
    """The mentions table for the k team-seasons with most wins."""
    rows = with_signals(top_by_wins(standings, k, rules), signals, rules, aliases, teams)
    mentions = _whole_product(F.col("_base_mentions"), 1.0, rules.mention_uplift)
    level = (F.when(F.col("_m") > rules.level_high, "High")
             .when(F.col("_m") > rules.level_medium, "Medium").otherwise("Low"))
    return rows.withColumn("_m", mentions.cast("bigint")).select(
        "position",
        display_name(rules).alias("team"),
        thousands(F.col("_m")).alias("mentions"),
        F.col("sentiment").alias("sentiment"),
        signed_percent(F.col("weekly_change")).alias("weekly_change"),
        level.alias("engagement_level"),
    )


def team_profiles(standings: DataFrame, signals: DataFrame, rules: SportRules, aliases: DataFrame,
                  teams: DataFrame, default_name: Column | str = UNKNOWN_TEAM) -> DataFrame:
    """The investor profile of every team-season."""
    rows = with_signals(standings, signals, rules, aliases, teams)
    engagement = _engagement(rules)
    return rows.select(
        *rules.key,
        display_name(rules, default_name).alias("team_name"),
        "games_played",
        F.coalesce(F.col("wins"), F.lit(0)).cast("bigint").alias("wins"),
        F.coalesce(F.col("losses"), F.lit(0)).cast("bigint").alias("losses"),
        league_points(F.col("wins"), F.col("draws"), rules.points_per_win).alias("points"),
        report_round(F.col("_w"), 3).alias("win_percentage"),
        report_round(_sponsorship(rules, rules.profile_engagement_cap), 1).alias("sponsorship_value_score"),
        report_round(engagement, 0).alias("fan_engagement"),
        report_round(_index(rules), 1).alias("sentiment_score"),
        growth_trend(rules).alias("growth_trend"),
        _whole_product(F.col("_base_engagement"), rules.reach_factor, rules.reach_factor).cast("bigint").alias("market_reach"),
    )


def _search_hit(name: Column, q: str) -> Column:
    return F.ilike(name, F.lit(f"%{q}%"))


def team_search(standings: DataFrame, signals: DataFrame, rules: SportRules, aliases: DataFrame,
                teams: DataFrame, q: str) -> DataFrame:
    """The profile of one team-season whose name contains ``q`` (case-insensitive; '%' and '_' in q
    are wildcards): the greatest season, ties to the smaller rest of the key. Empty if none."""
    if rules.sport == "football":
        hit = _search_hit(F.col("team"), q)
    else:
        hit = _search_hit(F.col("franchise"), q) | _search_hit(F.col("team_id"), q)
    candidates = standings.filter(F.coalesce(hit, F.lit(False)))
    order = [F.desc_nulls_last("season"), *_order(rules)[1:]]
    best = candidates.orderBy(*order).limit(1)
    return team_profiles(best, signals, rules, aliases, teams, default_name=F.lit(q))


def investment_grades(football_profiles: DataFrame, basketball_profiles: DataFrame) -> DataFrame:
    """Every team-season of both sports with investment tier, badge and sentiment band."""
    football = football_profiles.select(
        F.lit("football").alias("sport"), "season", "league", "team",
        F.lit(None).cast("string").alias("franchise"), "team_name", "sponsorship_value_score", "sentiment_score")
    basketball = basketball_profiles.select(
        F.lit("basketball").alias("sport"), "season", F.lit("NBA").alias("league"),
        F.col("team_id").alias("team"), "franchise", "team_name", "sponsorship_value_score", "sentiment_score")
    score, index = F.col("sponsorship_value_score"), F.col("sentiment_score")
    return football.unionByName(basketball).withColumns({
        "tier": F.when(score >= 80, "Excellent Investment").when(score >= 60, "Good Opportunity")
        .otherwise("High Risk"),
        "badge": F.when(score >= 75, "Prime Investment").when(score >= 60, "Good Potential"),
        "sentiment_band": F.when(index >= 80, "high").when(index >= 60, "medium").otherwise("low"),
    })


def sponsorship_ranking(grades: DataFrame, k: int = 10) -> DataFrame:
    """Per sport, the k team-seasons with the highest sponsorship value score."""
    order = Window.partitionBy("sport").orderBy(
        F.desc_nulls_last("sponsorship_value_score"), *[F.asc_nulls_first(c) for c in
                                                         ("season", "league", "team", "franchise")])
    ranked = grades.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k)
    return ranked.select("sport", "position", "season", "league", "team", "franchise", "team_name",
                         "sponsorship_value_score", "tier")


def latest_season_record(standings: DataFrame, rules: SportRules, aliases: DataFrame,
                         teams: DataFrame) -> DataFrame:
    """Per canonical team, the standings row of its greatest season (ties to the smaller league or
    team_id)."""
    resolved = resolve_names(standings, rules.resolve_column, aliases, teams)
    tie_break = "league" if rules.sport == "football" else "team_id"
    newest = Window.partitionBy("canonical_team").orderBy(
        F.desc_nulls_last("season"), F.asc_nulls_first(tie_break), *_order(rules)[1:])
    return (resolved.withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") == 1)
            .select("canonical_team", "season", "games_played", "wins", "losses", "win_percentage"))


def team_overview(teams: DataFrame, football_standings: DataFrame, basketball_standings: DataFrame,
                  shares: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each team's latest stored season record beside its live sentiment counts and shares."""
    records = (latest_season_record(football_standings, FOOTBALL, aliases, teams)
               .withColumn("_sport", F.lit("football"))
               .unionByName(latest_season_record(basketball_standings, BASKETBALL, aliases, teams)
                            .withColumn("_sport", F.lit("basketball"))))
    base = teams.select("team", "sport")
    with_record = base.join(records, (base.team == records.canonical_team) & (base.sport == records._sport), "left")
    with_record = with_record.drop("canonical_team", "_sport")
    counts = shares.withColumnRenamed("canonical_team", "team").select(
        "team", "positive", "neutral", "negative", "positive_share", "neutral_share", "negative_share")
    return with_record.join(counts, "team", "left").select(
        "team", "sport", "season", "games_played", "wins", "losses", "win_percentage",
        "positive", "neutral", "negative", "positive_share", "neutral_share", "negative_share")
