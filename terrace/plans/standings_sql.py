"""Reference SQL (DuckDB dialect) for the standings jobs, over tables registered as views under
their names. Tests run it beside the Spark jobs and compare results."""

# Files with season, league and status, and the matches of loadable files.
MATCH_FILE_STATUS_CTE = r"""
files AS (
  SELECT path, body,
         regexp_extract(path, '([^/]+)/[^/]+$', 1) AS season,
         regexp_extract(path, '([^/]+)$', 1) AS file_name,
         CASE WHEN NOT ends_with(path, '.json') THEN 'ignored'
              WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'corrupt'
              WHEN json_type(body, '$.matches') IS NULL OR json_type(body, '$.matches') = 'NULL' THEN 'no_matches'
              ELSE 'ok' END AS status
  FROM match_files
),
screened AS (
  SELECT *, CASE WHEN ends_with(file_name, '.json') THEN regexp_replace(file_name, '\.json$', '')
                 ELSE file_name END AS league
  FROM files
),
entries AS (
  SELECT season, league, json_extract_string(body, '$.name') AS league_name,
         unnest(CAST(json_extract(body, '$.matches') AS JSON[])) AS m
  FROM screened WHERE status = 'ok'
),
completed AS (
  SELECT season, league, league_name,
         json_extract_string(m, '$.round') AS round, json_extract_string(m, '$.date') AS date,
         json_extract_string(m, '$.time') AS time, json_extract_string(m, '$.team1') AS team1,
         json_extract_string(m, '$.team2') AS team2,
         CAST(json_extract_string(m, '$.score.ft[0]') AS BIGINT) AS team1_goals,
         CAST(json_extract_string(m, '$.score.ft[1]') AS BIGINT) AS team2_goals
  FROM entries
  WHERE json_type(m, '$.score.ft') = 'ARRAY' AND json_array_length(m, '$.score.ft') = 2
    AND json_extract_string(m, '$.score.ft[0]') IS NOT NULL
    AND json_extract_string(m, '$.score.ft[1]') IS NOT NULL
)"""

MATCH_FILE_STATUS_SQL = f"""
WITH {MATCH_FILE_STATUS_CTE},
counts AS (
  SELECT season, league, count(*) AS n_matches FROM entries GROUP BY ALL
)
SELECT s.path, s.season, s.league, s.status,
       CASE WHEN s.status = 'ok' THEN coalesce(json_array_length(s.body, '$.matches'), 0) END AS n_matches,
       CASE WHEN s.status = 'ok' THEN (SELECT count(*) FROM completed c
                                       WHERE c.season = s.season AND c.league = s.league) END AS n_completed
FROM screened s
"""

COMPLETED_MATCHES_SQL = f"WITH {MATCH_FILE_STATUS_CTE} SELECT * FROM completed"

TEAM_SIDES_CTE = r"""
sides AS (
  SELECT season, league, league_name, date, team1 AS team, team2 AS opponent,
         team1_goals AS goals_scored, team2_goals AS goals_conceded FROM completed
  UNION ALL
  SELECT season, league, league_name, date, team2, team1, team2_goals, team1_goals FROM completed
),
results AS (
  SELECT *, CASE WHEN goals_scored > goals_conceded THEN 'win'
                 WHEN goals_scored < goals_conceded THEN 'loss' ELSE 'draw' END AS result
  FROM sides
)"""

TEAM_MATCH_RESULTS_SQL = f"WITH {MATCH_FILE_STATUS_CTE}, {TEAM_SIDES_CTE} SELECT * FROM results"

FOOTBALL_STANDINGS_CTE = f"""{MATCH_FILE_STATUS_CTE}, {TEAM_SIDES_CTE},
totals AS (
  SELECT season, league, league_name, team, count(*) AS games_played,
         count(*) FILTER (WHERE result = 'win') AS wins,
         count(*) FILTER (WHERE result = 'loss') AS losses,
         count(*) FILTER (WHERE result = 'draw') AS draws,
         sum(goals_scored) AS goals_scored, sum(goals_conceded) AS goals_conceded
  FROM results GROUP BY season, league, league_name, team
),
football_standings AS (
  SELECT season, league, league_name, team, team AS franchise, games_played, wins, losses, draws,
         round(100.0 * wins / games_played, 2) AS win_percentage, goals_scored, goals_conceded,
         goals_scored - goals_conceded AS point_differential,
         CAST(rank() OVER (PARTITION BY season, league ORDER BY wins DESC,
                           round(100.0 * wins / games_played, 2) DESC) AS INTEGER) AS season_rank,
         'Football' AS sport
  FROM totals
)"""

FOOTBALL_STANDINGS_SQL = f"WITH {FOOTBALL_STANDINGS_CTE} SELECT * FROM football_standings"

STANDINGS_HISTORY_APPEND_SQL = f"WITH {FOOTBALL_STANDINGS_CTE} SELECT 'run-1' AS run_id, * FROM football_standings"

FOOTBALL_LEAGUE_BALANCE_SQL = f"""
WITH {FOOTBALL_STANDINGS_CTE}
SELECT season, league, count(*) AS teams, sum(games_played) AS games, sum(wins) AS wins,
       sum(draws) AS draws, sum(losses) AS losses, sum(goals_scored) AS goals_scored,
       sum(goals_conceded) AS goals_conceded,
       (sum(wins) = sum(losses) AND sum(goals_scored) = sum(goals_conceded) AND sum(draws) % 2 = 0
        AND sum(games_played) = sum(wins) + sum(draws) + sum(losses)) AS balanced
FROM football_standings GROUP BY season, league
"""

FOOTBALL_LEAGUE_POINTS_SQL = f"""
WITH {FOOTBALL_STANDINGS_CTE}
SELECT season, league, team, games_played, wins, draws, losses,
       3 * coalesce(wins, 0) + coalesce(draws, 0) AS points,
       goals_scored - goals_conceded AS goal_difference, season_rank
FROM football_standings
"""

LOAD_COUNTS_SQL = f"""
WITH {MATCH_FILE_STATUS_CTE}
SELECT 'game_log' AS source, count(*) AS n_rows FROM game_log
UNION ALL
SELECT 'completed_matches', count(*) FROM completed
"""

TEAM_SEASON_CTE = r"""
team_seasons AS (
  SELECT team_id, fran_id, year_id,
         count(game_id) AS games_played,
         count(*) FILTER (WHERE game_result = 'W') AS wins,
         count(*) FILTER (WHERE game_result = 'L') AS losses,
         sum(pts) AS total_points_scored, sum(opp_pts) AS total_points_conceded,
         avg(pts) AS avg_points_scored, avg(opp_pts) AS avg_points_conceded,
         max(pts) AS highest_score, min(pts) AS lowest_score, avg(elo_n) AS avg_elo_rating,
         count(*) FILTER (WHERE game_location = 'H') AS home_games,
         count(*) FILTER (WHERE game_location = 'H' AND game_result = 'W') AS home_wins,
         count(*) FILTER (WHERE game_location = 'A') AS away_games,
         count(*) FILTER (WHERE game_location = 'A' AND game_result = 'W') AS away_wins,
         count(*) FILTER (WHERE is_playoffs = 1) AS playoff_games,
         count(*) FILTER (WHERE is_playoffs = 1 AND game_result = 'W') AS playoff_wins
  FROM game_log GROUP BY team_id, fran_id, year_id
),
team_season_rates AS (
  SELECT *, round(100.0 * wins / nullif(games_played, 0), 2) AS win_percentage,
         round(avg_points_scored - avg_points_conceded, 2) AS point_differential,
         coalesce(round(100.0 * home_wins / nullif(home_games, 0), 2), 0.0) AS home_win_percentage,
         coalesce(round(100.0 * away_wins / nullif(away_games, 0), 2), 0.0) AS away_win_percentage,
         coalesce(round(100.0 * playoff_wins / nullif(playoff_games, 0), 2), 0.0) AS playoff_win_percentage
  FROM team_seasons
),
basketball_standings AS (
  SELECT CAST(year_id AS VARCHAR) AS season, 'NBA' AS league, 'NBA' AS league_name, team_id,
         fran_id AS franchise, games_played, wins, losses, CAST(0 AS INTEGER) AS draws, win_percentage,
         total_points_scored AS goals_scored, total_points_conceded AS goals_conceded, point_differential,
         'NBA' AS sport,
         CAST(row_number() OVER (PARTITION BY year_id ORDER BY win_percentage DESC NULLS LAST,
                                 team_id ASC NULLS FIRST, fran_id ASC NULLS FIRST) AS INTEGER) AS season_rank
  FROM team_season_rates
)"""

BASKETBALL_STANDINGS_SQL = f"WITH {TEAM_SEASON_CTE} SELECT * FROM basketball_standings"

SCORING_PROFILE_SQL = f"""
WITH {TEAM_SEASON_CTE}
SELECT team_id, fran_id, year_id, highest_score, lowest_score, avg_elo_rating FROM team_season_rates
"""

VENUE_SPLITS_SQL = f"""
WITH {TEAM_SEASON_CTE}
SELECT team_id, fran_id, year_id, home_games, home_wins, home_win_percentage,
       away_games, away_wins, away_win_percentage FROM team_season_rates
"""

PLAYOFF_SPLITS_SQL = f"""
WITH {TEAM_SEASON_CTE}
SELECT team_id, fran_id, year_id, playoff_games, playoff_wins, playoff_win_percentage FROM team_season_rates
"""

BASKETBALL_TEAM_SEASON_DETAIL_SQL = f"""
WITH {TEAM_SEASON_CTE}
SELECT team_id, fran_id, year_id, games_played, wins, losses, win_percentage, avg_points_scored,
       avg_points_conceded, total_points_scored, total_points_conceded, point_differential, highest_score,
       lowest_score, avg_elo_rating, home_games, home_wins, home_win_percentage, away_games, away_wins,
       away_win_percentage, playoff_games, playoff_wins, playoff_win_percentage
FROM team_season_rates
"""

FRANCHISE_HISTORY_SQL = r"""
SELECT fran_id, count(DISTINCT year_id) AS seasons_played, avg(win_equiv) AS avg_win_equivalent,
       count(*) FILTER (WHERE game_result = 'W') AS total_wins,
       count(*) FILTER (WHERE game_result = 'L') AS total_losses,
       count(game_id) AS total_games,
       count(*) FILTER (WHERE is_playoffs = 1) AS total_playoff_appearances,
       round(100.0 * count(*) FILTER (WHERE game_result = 'W') / nullif(count(game_id), 0), 2)
         AS overall_win_percentage
FROM game_log GROUP BY fran_id
"""

BEST_SEASONS_SQL = f"""
WITH {TEAM_SEASON_CTE}
SELECT CAST(row_number() OVER (ORDER BY win_percentage DESC NULLS LAST, season, team_id,
                               franchise NULLS FIRST) AS INTEGER) AS position,
       team_id, franchise, season, games_played, wins, losses, win_percentage, point_differential, season_rank
FROM basketball_standings
ORDER BY position LIMIT 20
"""

# The game log with each view of a game once and nulls filled from the opponent's view.
REPAIR_GAME_LOG_SQL = r"""
WITH views AS (SELECT DISTINCT ON (game_id, _iscopy) * FROM game_log)
SELECT a.gameorder, a.game_id, a.lg_id, a._iscopy, a.year_id, a.date_game, a.seasongame,
       coalesce(a.is_playoffs, b.is_playoffs) AS is_playoffs, a.team_id, coalesce(a.fran_id, b.opp_fran) AS fran_id,
       coalesce(a.pts, b.opp_pts) AS pts, coalesce(a.elo_i, b.opp_elo_i) AS elo_i,
       coalesce(a.elo_n, b.opp_elo_n) AS elo_n, a.win_equiv, a.opp_id, coalesce(a.opp_fran, b.fran_id) AS opp_fran,
       coalesce(a.opp_pts, b.pts) AS opp_pts, coalesce(a.opp_elo_i, b.elo_i) AS opp_elo_i,
       coalesce(a.opp_elo_n, b.elo_n) AS opp_elo_n,
       coalesce(a.game_location, CASE b.game_location WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' WHEN 'N' THEN 'N' END)
         AS game_location,
       coalesce(a.game_result, CASE b.game_result WHEN 'W' THEN 'L' WHEN 'L' THEN 'W' END) AS game_result,
       coalesce(a.forecast, 1 - b.forecast) AS forecast, a.notes
FROM views a LEFT JOIN views b
  ON b.game_id = a.game_id AND b._iscopy = 1 - a._iscopy AND b.team_id = a.opp_id AND b.opp_id = a.team_id
"""
