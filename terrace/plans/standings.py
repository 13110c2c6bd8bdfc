"""Standings jobs: football tables from competition files, basketball tables from the game log,
their stored tables, and the checks and splits built on them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators import basketball as bb
from terrace.operators import football as fb
from terrace.operators.ratings import strength_ratings
from terrace.operators.trends import yearly_trends
from terrace.schemas import GAME_LOG_SCHEMA
from terrace.session import table_location
from terrace.sources.sinks import replace_partition, write_version
from terrace.sources.tables import latest_version, read_table

FOOTBALL_TABLE = "football_stats"
FILE_TOTALS_TABLE = "football_file_totals"
BASKETBALL_TABLE = "nba_stats"
HISTORY_TABLE = "football_stats_history"
REPAIRED_LOG = "repaired_game_log"

log = logging.getLogger(__name__)


def match_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "match_files")


def game_log(spark: SparkSession, tables_dir: str, name: str = "game_log") -> DataFrame:
    """The game log (or its archive) with the names and types of its fixed schema, applied by position."""
    table = read_table(spark, tables_dir, name)
    return table.toDF(*GAME_LOG_SCHEMA.names).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in GAME_LOG_SCHEMA])


def match_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each file under the football folder loads, and how many matches it holds."""
    return fb.match_file_status(match_files(spark, tables_dir))


def completed_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per completed match with its full-time goals."""
    return fb.completed_matches(match_files(spark, tables_dir))


def team_match_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sides of every completed match, with goals and result."""
    return fb.team_match_results(completed_matches(spark, tables_dir))


def build_football_standings(spark: SparkSession, tables_dir: str, files: list[DataFrame] | None = None) -> DataFrame:
    """The football standings, computed (not stored), over the matches of all ``files`` (default: the folder's)."""
    sources = [match_files(spark, tables_dir)] if files is None else files
    return fb.standings_of_matches(fb.union_matches(*[fb.completed_matches(source) for source in sources]))


def store_football_standings(spark: SparkSession, tables_dir: str, files: list[DataFrame] | None = None) -> str:
    """Build the football standings and store them, sorted, as the table's newest version; returns its location.

    Skipped files (corrupt, without matches, not JSON) are counted in the log; :func:`skipped_files`
    lists them by path.
    """
    sources = [match_files(spark, tables_dir)] if files is None else files
    status = fb.union_matches(*[fb.match_file_status(source) for source in sources])
    skipped = {row["status"]: row["count"] for row in
               status.filter(F.col("status") != fb.STATUS_OK).groupBy("status").count().collect()}
    if skipped:
        log.warning("football files skipped: %s", skipped)
    return write_version(fb.sort_standings(build_football_standings(spark, tables_dir, sources)),
                         table_location(spark, tables_dir, FOOTBALL_TABLE))


def skipped_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that could not be loaded: corrupt, without matches, or not JSON."""
    return match_file_status(spark, tables_dir).filter(F.col("status") != fb.STATUS_OK)


def football_standings(spark: SparkSession, tables_dir: str, files: list[DataFrame] | None = None) -> DataFrame:
    """Build and store the football season table as its newest version; read it back.

    ``files`` replaces the folder's match files, for example by folders read with
    :func:`terrace.sources.match_files.read_match_folder`.
    """
    return spark.read.parquet(store_football_standings(spark, tables_dir, files))


def refresh_football_standings(spark: SparkSession, tables_dir: str, files: DataFrame | None = None) -> DataFrame:
    """Bring the stored football standings up to date with the match files, parsing only those that changed.

    Each file's share of the season totals is stored with the file's ``modified_at``. The next refresh reuses it
    unless that time differs, and drops it when the file is gone. The result equals :func:`football_standings`.
    """
    files = match_files(spark, tables_dir) if files is None else files
    location = table_location(spark, tables_dir, FILE_TOTALS_TABLE)
    stored = latest_version(spark, location)
    totals = fb.refreshed_file_totals(spark.read.parquet(stored), files) if stored else fb.file_totals(files)
    totals = spark.read.parquet(write_version(totals, location))
    standings = fb.sort_standings(fb.standings_of_files(totals))
    return spark.read.parquet(write_version(standings, table_location(spark, tables_dir, FOOTBALL_TABLE)))


def team_strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every football team's strength in its league season, by results and by how strong its opponents were."""
    return strength_ratings(team_match_results(spark, tables_dir))


def stored_football_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored football standings; built and stored only if there are none."""
    stored = latest_version(spark, table_location(spark, tables_dir, FOOTBALL_TABLE))
    return spark.read.parquet(stored) if stored else football_standings(spark, tables_dir)


def repair_game_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the game log (see :func:`terrace.operators.basketball.repair_game_log`) and store it.

    The result can be given to :func:`basketball_standings` in place of the log as delivered.
    """
    return spark.read.parquet(write_version(bb.repair_game_log(game_log(spark, tables_dir)),
                                            table_location(spark, tables_dir, REPAIRED_LOG)))


def store_basketball_standings(spark: SparkSession, tables_dir: str, games: DataFrame | None = None) -> str:
    """Build the basketball standings and store them as the table's newest version; returns its location."""
    games = game_log(spark, tables_dir) if games is None else games
    return write_version(bb.basketball_standings(games), table_location(spark, tables_dir, BASKETBALL_TABLE))


def basketball_standings(spark: SparkSession, tables_dir: str, games: DataFrame | None = None) -> DataFrame:
    """Build and store the basketball team-season table as its newest version; read it back.

    ``games`` replaces the folder's game log, for example by the repaired log or by CSV exports read with
    :func:`terrace.sources.game_log.read_game_log_csv`.
    """
    return spark.read.parquet(store_basketball_standings(spark, tables_dir, games))


def stored_basketball_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored basketball standings; built and stored only if there are none."""
    stored = latest_version(spark, table_location(spark, tables_dir, BASKETBALL_TABLE))
    return spark.read.parquet(stored) if stored else basketball_standings(spark, tables_dir)


def football_league_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consistency check per league-season of the football standings."""
    return fb.football_league_balance(build_football_standings(spark, tables_dir))


def football_league_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League points and goal difference per football team-season."""
    return fb.football_league_points(build_football_standings(spark, tables_dir))


def standings_history_append(spark: SparkSession, tables_dir: str, run_id: str = "run-1") -> DataFrame:
    """Add this run's football standings, tagged ``run_id``, to the history table.

    The history is partitioned by run_id. A rerun of the same run_id replaces its own rows, also by none,
    and other runs stay unchanged. Returns this run's rows.
    """
    location = table_location(spark, tables_dir, HISTORY_TABLE)
    rows = build_football_standings(spark, tables_dir)
    replace_partition(rows, location, "run_id", run_id)
    stored = spark.read.schema(rows.withColumn("run_id", F.lit(run_id)).schema).parquet(location)
    return stored.filter(F.col("run_id") == run_id).select("run_id", *rows.columns)


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows produced by each batch load: game-log rows and completed football matches."""
    games = game_log(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("game_log").alias("source"), "n_rows")
    matches = completed_matches(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("completed_matches").alias("source"), "n_rows")
    return games.unionByName(matches)


def scoring_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bb.scoring_profile(game_log(spark, tables_dir))


def venue_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bb.venue_splits(game_log(spark, tables_dir))


def playoff_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bb.playoff_splits(game_log(spark, tables_dir))


def franchise_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bb.franchise_history(game_log(spark, tables_dir))


def franchise_code_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Franchises whose team code changed between seasons, over the game log and its archive."""
    games = game_log(spark, tables_dir).unionByName(game_log(spark, tables_dir, "game_log_archive"))
    return bb.franchise_code_changes(games)


def long_term_team_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which teams of both sports became better or worse over all their seasons, and by how many points of the win
    rate a year. The basketball archive counts with the game log."""
    start = F.regexp_extract("season", r"^([0-9]{4})", 1)
    football = build_football_standings(spark, tables_dir).filter(start != "").select(
        F.lit("football").alias("sport"), "league", "team", start.cast("int").alias("year"), "wins", "games_played")
    games = game_log(spark, tables_dir).unionByName(game_log(spark, tables_dir, "game_log_archive"))
    basketball = bb.team_season_aggregates(games.filter("fran_id is not null")).select(
        F.lit("basketball").alias("sport"), F.lit("NBA").alias("league"), F.col("fran_id").alias("team"),
        F.col("year_id").alias("year"), "wins", "games_played")
    return yearly_trends(football.unionByName(basketball), ["sport", "league", "team"])


def basketball_team_season_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bb.team_season_detail(game_log(spark, tables_dir))


def best_seasons(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return bb.best_seasons(bb.basketball_standings(game_log(spark, tables_dir)), k)
