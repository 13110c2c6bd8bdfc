"""Football season tables from competition files.

Pipeline: screen each file (``match_file_status``), flatten the documents of loadable files into one
row per completed match (``completed_matches``), give each side its own row
(``team_match_results``), then aggregate and rank (``football_standings``).

One parse per file: bodies are read once into Spark's variant type, which classifies the file and
yields the typed matches array, so a dirty file never fails the job and a file whose matches lack
``time`` or ``score`` still loads under the fixed nested schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.json import is_json_object, parse_json
from terrace.functions.metrics import match_result, percentage
from terrace.schemas import FOOTBALL_STANDINGS_COLUMNS, MATCHES_TYPE

STATUS_OK = "ok"
STATUS_IGNORED = "ignored"
STATUS_CORRUPT = "corrupt"
STATUS_NO_MATCHES = "no_matches"

TOTALS_KEY = ["season", "league", "league_name", "team"]
TOTALS = ["games_played", "wins", "draws", "losses", "goals_scored", "goals_conceded"]

# What names one state of a file.
FILE_STATE = ["path", "modified_at"]


def _file_name(path):
    return F.regexp_extract(path, r"([^/]+)$", 1)


def path_columns(files: DataFrame) -> DataFrame:
    """Add season (the parent folder) and league (the file name less '.json').

    A league code keeps its inner dots ('qx.cup'); a non-JSON file keeps its whole file name.
    """
    name = _file_name(F.col("path"))
    return files.withColumns({
        "season": F.regexp_extract(F.col("path"), r"([^/]+)/[^/]+$", 1),
        "league": F.when(name.endswith(".json"), F.regexp_replace(name, r"\.json$", "")).otherwise(name),
    })


def _completed(match):
    ft = match["score"]["ft"]
    return (F.size(ft) == 2) & F.get(ft, 0).isNotNull() & F.get(ft, 1).isNotNull()


def screen_match_files(files: DataFrame) -> DataFrame:
    """Classify each file and decode its document.

    Adds season, league, status ('ignored', 'corrupt', 'no_matches' or 'ok'), league_name and the
    typed ``matches`` array (null unless status is 'ok').
    """
    parsed = parse_json(F.col("body"))
    raw_matches = F.variant_get(F.col("_doc"), "$.matches", "variant")
    status = (F.when(~F.col("path").endswith(".json"), F.lit(STATUS_IGNORED))
              .when(~is_json_object(F.col("body"), F.col("_doc")), F.lit(STATUS_CORRUPT))
              .when(raw_matches.isNull() | F.is_variant_null(raw_matches), F.lit(STATUS_NO_MATCHES))
              .otherwise(F.lit(STATUS_OK)))
    screened = (path_columns(files)
                .withColumn("_doc", F.when(F.col("path").endswith(".json"), parsed))
                .withColumn("status", status))
    ok = F.col("status") == STATUS_OK
    return (screened
            .withColumn("league_name", F.when(ok, F.try_variant_get(F.col("_doc"), "$.name", "string")))
            .withColumn("matches", F.when(ok, F.try_variant_get(F.col("_doc"), "$.matches", MATCHES_TYPE)))
            .drop("_doc"))


def match_file_status(files: DataFrame) -> DataFrame:
    """One row per file: path, season, league, status, n_matches and n_completed.

    The counts include repeated entries and are null unless the file loads ('ok').
    """
    screened = screen_match_files(files)
    ok = F.col("status") == STATUS_OK
    return screened.select(
        "path", "season", "league", "status",
        F.when(ok, F.coalesce(F.size("matches"), F.lit(0))).cast("bigint").alias("n_matches"),
        F.when(ok, F.coalesce(F.size(F.filter("matches", _completed)), F.lit(0))).cast("bigint")
        .alias("n_completed"),
    )


def completed_matches(files: DataFrame, *keep: str) -> DataFrame:
    """One row per completed match entry of every loadable file, with its full-time goals.

    A match counts when ``score.ft`` has exactly two non-null elements; extra time and penalties are
    ignored, so a cup tie level after 90 minutes is a draw. Entries listed twice give two rows.
    ``keep`` names columns of ``files`` to carry along.
    """
    screened = screen_match_files(files).filter(F.col("status") == STATUS_OK)
    matches = screened.select(*keep, "season", "league", "league_name",
                              F.explode(F.filter("matches", _completed)).alias("m"))
    return matches.select(
        *keep, "season", "league", "league_name",
        F.col("m.round").alias("round"), F.col("m.date").alias("date"), F.col("m.time").alias("time"),
        F.col("m.team1").alias("team1"), F.col("m.team2").alias("team2"),
        F.get(F.col("m.score.ft"), 0).alias("team1_goals"),
        F.get(F.col("m.score.ft"), 1).alias("team2_goals"),
    )


def team_match_results(matches: DataFrame, *keep: str) -> DataFrame:
    """Both sides' view of every completed match: team, opponent, goals and result, with the columns ``keep``.

    Generated in one pass with ``inline`` over a two-element array, rather than a union that would
    read the matches twice.
    """
    home = F.struct(F.col("team1").alias("team"), F.col("team2").alias("opponent"),
                    F.col("team1_goals").alias("goals_scored"), F.col("team2_goals").alias("goals_conceded"))
    away = F.struct(F.col("team2").alias("team"), F.col("team1").alias("opponent"),
                    F.col("team2_goals").alias("goals_scored"), F.col("team1_goals").alias("goals_conceded"))
    sides = matches.select(*keep, "season", "league", "league_name", "date", F.inline(F.array(home, away)))
    return sides.withColumn("result", match_result(F.col("goals_scored"), F.col("goals_conceded")))


def football_season_totals(sides: DataFrame, *keep: str) -> DataFrame:
    """Per (season, league, league_name, team) and ``keep``: games, wins, draws, losses and goal sums."""
    return sides.groupBy(*keep, *TOTALS_KEY).agg(
        F.count(F.lit(1)).alias("games_played"),
        F.count_if(F.col("result") == "win").alias("wins"),
        F.count_if(F.col("result") == "draw").alias("draws"),
        F.count_if(F.col("result") == "loss").alias("losses"),
        F.sum("goals_scored").alias("goals_scored"),
        F.sum("goals_conceded").alias("goals_conceded"),
    )


def standings_of_matches(matches: DataFrame) -> DataFrame:
    """The football season table per league from completed matches (see :func:`standings_of_totals`)."""
    return standings_of_totals(football_season_totals(team_match_results(matches)))


def standings_of_totals(totals: DataFrame) -> DataFrame:
    """The football season table per league from season totals, in the stored column order.

    win_percentage = round(100 * wins / games, 2); point_differential is total goals for minus
    against. season_rank ranks within (season, league) by wins, then win_percentage, both
    descending; ties share a rank and leave gaps. League points and goal difference do not rank.
    Without matches the result is empty but keeps its columns and types.
    """
    by_league = Window.partitionBy("season", "league").orderBy(F.desc("wins"), F.desc("win_percentage"))
    standings = (totals
                 .withColumn("win_percentage", percentage(F.col("wins"), F.col("games_played")))
                 .withColumn("point_differential", F.col("goals_scored") - F.col("goals_conceded"))
                 .withColumn("season_rank", F.rank().over(by_league))
                 .withColumn("franchise", F.col("team"))
                 .withColumn("sport", F.lit("Football")))
    return standings.select(*FOOTBALL_STANDINGS_COLUMNS)


def football_standings(files: DataFrame) -> DataFrame:
    """The season table of the completed matches in ``files``."""
    return standings_of_matches(completed_matches(files))


def file_totals(files: DataFrame) -> DataFrame:
    """What each file adds to the season totals: a row per file and team.

    A file without completed matches gives one row without totals, so that it is known to have been read.
    """
    totals = football_season_totals(team_match_results(completed_matches(files, *FILE_STATE), *FILE_STATE), *FILE_STATE)
    return files.select(*FILE_STATE).join(totals, FILE_STATE, "left")


def refreshed_file_totals(known: DataFrame, files: DataFrame) -> DataFrame:
    """``known`` file totals brought up to date with ``files``: only new and changed files are parsed.

    What removed files and earlier states of changed files added is taken out.
    """
    unread = files.join(known.select(*FILE_STATE).distinct(), FILE_STATE, "left_anti")
    return known.join(files.select(*FILE_STATE), FILE_STATE, "left_semi").unionByName(file_totals(unread))


def standings_of_files(totals: DataFrame) -> DataFrame:
    """The football season table per league from the totals of all files."""
    sums = totals.filter("games_played is not null").groupBy(*TOTALS_KEY).agg(*[F.sum(name).alias(name) for name in TOTALS])
    return standings_of_totals(sums)


def union_matches(*frames: DataFrame) -> DataFrame:
    """All rows of frames made from separate sources, by column name; repeated rows stay."""
    return reduce(DataFrame.unionByName, frames)


def sort_standings(standings: DataFrame) -> DataFrame:
    """Standings in presentation order: season, league, team ascending."""
    return standings.orderBy("season", "league", "team")


def football_league_balance(standings: DataFrame) -> DataFrame:
    """Per (season, league): team count, summed results and goals, and whether they balance."""
    sums = standings.groupBy("season", "league").agg(
        F.count(F.lit(1)).alias("teams"),
        F.sum("games_played").alias("games"),
        F.sum("wins").alias("wins"),
        F.sum("draws").alias("draws"),
        F.sum("losses").alias("losses"),
        F.sum("goals_scored").alias("goals_scored"),
        F.sum("goals_conceded").alias("goals_conceded"),
    )
    balanced = ((F.col("wins") == F.col("losses")) & (F.col("goals_scored") == F.col("goals_conceded"))
                & (F.pmod(F.col("draws"), F.lit(2)) == 0)
                & (F.col("games") == F.col("wins") + F.col("draws") + F.col("losses")))
    return sums.withColumn("balanced", F.coalesce(balanced, F.lit(False)))


def football_league_points(standings: DataFrame) -> DataFrame:
    """League points (3 per win, 1 per draw) and goal difference per team-season; rank unchanged."""
    return standings.select(
        "season", "league", "team", "games_played", "wins", "draws", "losses",
        (F.lit(3) * F.coalesce(F.col("wins"), F.lit(0)) + F.coalesce(F.col("draws"), F.lit(0)))
        .cast("bigint").alias("points"),
        (F.col("goals_scored") - F.col("goals_conceded")).alias("goal_difference"),
        "season_rank",
    )
