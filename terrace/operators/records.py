"""Season records as the league tables stood on any day.

A league table changes on the days its teams play. For each of those days every team gets its record so far and its
rank, and of all tables that know a team the one of the newest season speaks for it. What follows is one record per
team and span of days, so a post finds the record of its day by an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.metrics import percentage
from terrace.functions.time import calendar_date
from terrace.operators.aliases import resolve_names

RECORD_COLUMNS = ["season", "league", "games_played", "wins", "draws", "losses", "win_percentage", "season_rank"]
TEAM_SEASON = ["season", "league", "league_name", "team", "franchise"]
RESULTS = ["games_played", "wins", "draws", "losses"]


def football_results(sides: DataFrame) -> DataFrame:
    """Each side's result in each completed match, by day; matches without a valid date are left out."""
    result = F.col("result")
    return sides.select(
        "season", "league", "league_name", "team", F.col("team").alias("franchise"), calendar_date(F.col("date")).alias("day"),
        F.lit(1).alias("games_played"), *[(result == name).cast("int").alias(column)
                                          for name, column in (("win", "wins"), ("draw", "draws"), ("loss", "losses"))])


def basketball_results(games: DataFrame) -> DataFrame:
    """Each row of the game log as a result, by day; rows without a valid date (M/D/YYYY) are left out."""
    day = F.when(F.col("date_game").rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"),
                 F.try_to_timestamp("date_game", F.lit("M/d/yyyy")).cast("date"))
    won = lambda letter: F.coalesce(F.col("game_result") == letter, F.lit(False)).cast("int")
    return games.select(
        F.col("year_id").cast("string").alias("season"), F.lit("NBA").alias("league"), F.lit("NBA").alias("league_name"),
        F.col("team_id").alias("team"), F.col("fran_id").alias("franchise"), day.alias("day"),
        F.lit(1).alias("games_played"), won("W").alias("wins"), F.lit(0).alias("draws"), won("L").alias("losses"))


def tables_by_day(results: DataFrame, rank: Column) -> DataFrame:
    """Every team's record and rank after each day on which its league played, from the team's first match on.

    ``rank`` is an expression over a league's table of one day: rows of the same ``season``, ``league`` and ``day_number``,
    with ``win_percentage`` and the columns of the results. Days are numbered back from the league's last one, so a record
    holds from its own day's number down to just above that of the team's next match. Where the season or the league has no
    name, it holds on the day of the match only.
    """
    daily = results.filter("day is not null").groupBy(*TEAM_SEASON, "day").agg(*[F.sum(c).cast("bigint").alias(c) for c in RESULTS])
    so_far = Window.partitionBy(*TEAM_SEASON).orderBy("day")
    records = (daily.withColumn("played", F.dense_rank().over(Window.partitionBy("season", "league").orderBy(F.desc("day"))))
               .withColumns({c: F.sum(c).over(so_far) for c in RESULTS} | {"next": F.lead("played", 1, 0).over(so_far)})
               .withColumn("win_percentage", percentage(F.col("wins"), F.col("games_played"))))
    named = F.col("season").isNotNull() & F.col("league").isNotNull()
    holds = F.when(named, F.sequence(F.col("next") + 1, F.col("played"))).otherwise(F.array("played"))
    # A table of one day is small, however many teams and days a season has.
    tables = records.withColumn("day_number", F.explode(holds)).repartition("season", "day_number")
    own_day = F.when(F.col("day_number") == F.col("played"), F.col("day"))
    return (tables.withColumn("season_rank", rank)
            .withColumn("day", F.max(own_day).over(Window.partitionBy("season", "league", "day_number")))
            .select(*TEAM_SEASON, "day", *RESULTS, "win_percentage", "season_rank"))


def football_tables_by_day(sides: DataFrame) -> DataFrame:
    table = Window.partitionBy("season", "league", "day_number").orderBy(F.desc("wins"), F.desc("win_percentage"))
    return tables_by_day(football_results(sides), F.rank().over(table))


def basketball_tables_by_day(games: DataFrame) -> DataFrame:
    table = Window.partitionBy("season", "league", "day_number").orderBy(
        F.desc_nulls_last("win_percentage"), F.asc_nulls_first("team"), F.asc_nulls_first("franchise"))
    return tables_by_day(basketball_results(games), F.row_number().over(table))


def records_by_span(football: DataFrame, basketball: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """The record that speaks for each canonical team, with the span of days (``after`` < day <= ``until``) it holds for.

    Of several tables that know a team the greatest season counts, then the smaller league and the smaller name.
    ``until`` is null for a team's last record. Teams count in their own sport only.
    """
    tables = football.withColumns({"table_sport": F.lit("football"), "known_as": F.col("team")}).unionByName(
        basketball.withColumns({"table_sport": F.lit("basketball"), "known_as": F.col("franchise")}))
    named = resolve_names(tables, "known_as", aliases, teams)
    known = named.join(teams.select(F.col("team").alias("known_team"), F.col("sport").alias("known_sport")),
                       (F.col("canonical_team") == F.col("known_team")) & (F.col("table_sport") == F.col("known_sport")))
    in_time = Window.partitionBy("canonical_team").orderBy("day")
    in_season = Window.partitionBy("canonical_team", "season").orderBy("day")
    choice = F.struct("league", "team", "franchise", "league_name")
    newest = known.withColumn("newest", F.max("season").over(in_time)).filter("season = newest")
    chosen = newest.withColumn("chosen", F.min(choice).over(in_season)).filter(choice.eqNullSafe(F.col("chosen")))
    return chosen.select("canonical_team", F.col("day").alias("after"), F.lead("day").over(in_time).alias("until"), *RECORD_COLUMNS)


def with_record(posts: DataFrame, spans: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """``posts`` (with ``canonical_team`` and ``day``) beside the record their team had before that day; null if none.

    Records are first spread over the days that the posts take, so that the join is one on team and day. ``days`` (column
    ``day``, repeats allowed) has all of these days; where they are known from the log, posts are not decoded to find them.
    """
    days = (posts if days is None else days).select(F.col("day").alias("on")).distinct()
    first, last = days.agg(F.min("on"), F.max("on")).first()
    near = spans.filter((F.col("after") < F.lit(last)) & (F.col("until").isNull() | (F.col("until") >= F.lit(first))))
    start = F.greatest(F.date_add("after", 1), F.lit(first))
    spread = near.select(F.col("canonical_team").alias("its_team"), *RECORD_COLUMNS,
                         F.explode(F.sequence(start, F.least(F.coalesce("until", F.lit(last)), F.lit(last)))).alias("on"))
    return (posts.join(spread.join(days, "on", "left_semi"), (F.col("canonical_team") == F.col("its_team")) & (F.col("day") == F.col("on")), "left")
            .drop("its_team", "on"))
