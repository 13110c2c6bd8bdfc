"""Basketball team-season statistics from the game log.

Every per team-season figure (totals, means, extremes, rating, venue and playoff splits) comes from
one grouped aggregate, :func:`team_season_aggregates`; each query selects its columns from it and
Catalyst prunes the aggregates it does not need. Partial aggregation runs before the shuffle, so a
franchise holding a large share of the log does not load one task. Every row counts: repeated rows,
playoff games and both ``_iscopy`` views alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.metrics import percentage, percentage_or_zero
from terrace.schemas import BASKETBALL_STANDINGS_COLUMNS, GAME_LOG_SCHEMA

TEAM_SEASON_KEY = ["team_id", "fran_id", "year_id"]

# Columns of the game log that hold one fact as the two teams see it.
MIRRORED = {"pts": "opp_pts", "elo_i": "opp_elo_i", "elo_n": "opp_elo_n", "fran_id": "opp_fran"}

def _win():
    return F.col("game_result") == "W"


def _loss():
    return F.col("game_result") == "L"


def _home():
    return F.col("game_location") == "H"


def _away():
    return F.col("game_location") == "A"


def _playoff():
    return F.col("is_playoffs") == 1


def _mirrored_values(other) -> dict:
    """What a row's missing values are, going by the opponent's row ``other`` of the same game."""
    values = {mine: other[theirs] for mine, theirs in MIRRORED.items()}
    values |= {theirs: other[mine] for mine, theirs in MIRRORED.items()}
    result, place = other["game_result"], other["game_location"]
    return values | {
        "is_playoffs": other["is_playoffs"],
        "game_result": F.when(result == "W", "L").when(result == "L", "W"),
        "game_location": F.when(place == "H", "A").when(place == "A", "H").when(place == "N", "N"),
        "forecast": 1 - other["forecast"],
    }


def repair_game_log(games: DataFrame) -> DataFrame:
    """The game log with each view of a game once, and nulls filled from the opponent's view.

    The opponent's view is the row of the same game with the other ``_iscopy`` whose team and opponent are
    swapped. Values that are present stay, also where the views disagree, so a second repair changes nothing.
    Repeated rows are exact copies. A game has two views, so gathering them takes one shuffle on the game.
    """
    columns = GAME_LOG_SCHEMA.names
    by_game = games.groupBy("game_id").agg(F.collect_set(F.struct(*columns)).alias("_views"))
    rows = by_game.select("_views", F.inline("_views"))
    opposite = F.filter("_views", lambda view: (view["_iscopy"] == 1 - F.col("_iscopy"))
                        & (view["team_id"] == F.col("opp_id")) & (view["opp_id"] == F.col("team_id")))
    paired = rows.withColumn("_other", F.get(opposite, F.lit(0)))
    filled = {name: F.coalesce(F.col(name), value) for name, value in _mirrored_values(F.col("_other")).items()}
    return paired.withColumns(filled).select(*columns)


def team_season_aggregates(games: DataFrame) -> DataFrame:
    """All per (team_id, fran_id, year_id) aggregates; a null fran_id is its own group."""
    return games.groupBy(*TEAM_SEASON_KEY).agg(
        F.count("game_id").alias("games_played"),
        F.count_if(_win()).alias("wins"),
        F.count_if(_loss()).alias("losses"),
        F.sum("pts").alias("total_points_scored"),
        F.sum("opp_pts").alias("total_points_conceded"),
        F.avg("pts").alias("avg_points_scored"),
        F.avg("opp_pts").alias("avg_points_conceded"),
        F.max("pts").alias("highest_score"),
        F.min("pts").alias("lowest_score"),
        F.avg("elo_n").alias("avg_elo_rating"),
        F.count_if(_home()).alias("home_games"),
        F.count_if(_home() & _win()).alias("home_wins"),
        F.count_if(_away()).alias("away_games"),
        F.count_if(_away() & _win()).alias("away_wins"),
        F.count_if(_playoff()).alias("playoff_games"),
        F.count_if(_playoff() & _win()).alias("playoff_wins"),
    )


def _rates(aggs: DataFrame) -> DataFrame:
    return aggs.withColumns({
        "win_percentage": percentage(F.col("wins"), F.col("games_played")),
        "point_differential": F.round(F.col("avg_points_scored") - F.col("avg_points_conceded"), 2),
        "home_win_percentage": percentage_or_zero(F.col("home_wins"), F.col("home_games")),
        "away_win_percentage": percentage_or_zero(F.col("away_wins"), F.col("away_games")),
        "playoff_win_percentage": percentage_or_zero(F.col("playoff_wins"), F.col("playoff_games")),
    })


def basketball_standings(games: DataFrame) -> DataFrame:
    """The basketball team-season table, in the stored column order.

    Points stand in for goals; point_differential is the difference of mean points, to 2 places.
    season_rank numbers teams within a season by win_percentage descending, then team_id, then
    franchise (null first), so ranks are unique.
    """
    aggs = _rates(team_season_aggregates(games))
    in_season = Window.partitionBy("year_id").orderBy(
        F.desc_nulls_last("win_percentage"), F.asc_nulls_first("team_id"), F.asc_nulls_first("fran_id"))
    standings = aggs.select(
        F.col("year_id").cast("string").alias("season"),
        F.lit("NBA").alias("league"),
        F.lit("NBA").alias("league_name"),
        "team_id",
        F.col("fran_id").alias("franchise"),
        "games_played", "wins", "losses",
        F.lit(0).cast("int").alias("draws"),
        "win_percentage",
        F.col("total_points_scored").alias("goals_scored"),
        F.col("total_points_conceded").alias("goals_conceded"),
        "point_differential",
        F.lit("NBA").alias("sport"),
        F.row_number().over(in_season).alias("season_rank"),
    )
    return standings.select(*BASKETBALL_STANDINGS_COLUMNS)


def scoring_profile(games: DataFrame) -> DataFrame:
    """Highest and lowest points and mean closing rating per team-season."""
    return team_season_aggregates(games).select(
        *TEAM_SEASON_KEY, "highest_score", "lowest_score", "avg_elo_rating")


def venue_splits(games: DataFrame) -> DataFrame:
    """Home and away games, wins and win percentage per team-season (neutral sites count in neither)."""
    return _rates(team_season_aggregates(games)).select(
        *TEAM_SEASON_KEY, "home_games", "home_wins", "home_win_percentage",
        "away_games", "away_wins", "away_win_percentage")


def playoff_splits(games: DataFrame) -> DataFrame:
    """Playoff games, wins and win percentage per team-season, including teams without playoffs."""
    return _rates(team_season_aggregates(games)).select(
        *TEAM_SEASON_KEY, "playoff_games", "playoff_wins", "playoff_win_percentage")


def team_season_detail(games: DataFrame) -> DataFrame:
    """Every per team-season statistic in one row."""
    return _rates(team_season_aggregates(games)).select(
        *TEAM_SEASON_KEY, "games_played", "wins", "losses", "win_percentage",
        "avg_points_scored", "avg_points_conceded", "total_points_scored", "total_points_conceded",
        "point_differential", "highest_score", "lowest_score", "avg_elo_rating",
        "home_games", "home_wins", "home_win_percentage", "away_games", "away_wins", "away_win_percentage",
        "playoff_games", "playoff_wins", "playoff_win_percentage")


def franchise_history(games: DataFrame) -> DataFrame:
    """Each franchise over all seasons and team codes.

    total_playoff_appearances counts playoff games, not seasons.
    """
    history = games.groupBy("fran_id").agg(
        F.count_distinct("year_id").alias("seasons_played"),
        F.avg("win_equiv").alias("avg_win_equivalent"),
        F.count_if(_win()).alias("total_wins"),
        F.count_if(_loss()).alias("total_losses"),
        F.count("game_id").alias("total_games"),
        F.count_if(_playoff()).alias("total_playoff_appearances"),
    )
    return history.withColumn("overall_win_percentage",
                              percentage(F.col("total_wins"), F.col("total_games")))


def franchise_code_changes(games: DataFrame) -> DataFrame:
    """The codes of every franchise that played under different ones in different seasons.

    One row per franchise and code with the seasons played under it, ascending; a season played under two
    codes counts for both. Rows without a franchise, code or season are left out.
    """
    codes = (games.filter(F.col("fran_id").isNotNull() & F.col("team_id").isNotNull() & F.col("year_id").isNotNull())
             .groupBy("fran_id", "team_id").agg(F.sort_array(F.collect_set("year_id")).alias("seasons"))
             .withColumns({"first_season": F.array_min("seasons"), "last_season": F.array_max("seasons")}))
    franchise = Window.partitionBy("fran_id")
    return (codes.withColumns({"_codes": F.count(F.lit(1)).over(franchise),
                               "_several": F.min("first_season").over(franchise) < F.max("last_season").over(franchise)})
            .filter((F.col("_codes") > 1) & F.col("_several"))
            .select("fran_id", "team_id", "first_season", "last_season", "seasons"))


def best_seasons(standings: DataFrame, k: int = 20) -> DataFrame:
    """The k team-seasons with the highest win percentage, numbered by position.

    Ties go to the smaller season, then team_id, then franchise (null first).
    """
    order = [F.desc_nulls_last("win_percentage"), F.asc_nulls_first("season"),
             F.asc_nulls_first("team_id"), F.asc_nulls_first("franchise")]
    top = standings.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "team_id", "franchise", "season", "games_played", "wins", "losses", "win_percentage",
        "point_differential", "season_rank",
    )
