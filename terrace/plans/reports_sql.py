"""Reference SQL (DuckDB dialect) for the signal and report jobs, over tables registered as views
under their names. Report figures round half to even on the exact value of the double, as number
formatting does."""

from terrace.plans.posts_sql import RAW_POSTS_CTE, RECORD_TEXT, resolve_sql
from terrace.plans.standings_sql import (FOOTBALL_STANDINGS_CTE, MATCH_FILE_STATUS_CTE, TEAM_SEASON_CTE,
                                         TEAM_SIDES_CTE)

# Scored envelopes: topic without 'cleaned_', log time, label, retweets and Monday week start.
ENVELOPE_FACTS_CTE = f"""
env AS (
  SELECT DISTINCT ON (topic, "partition", "offset") regexp_replace(topic, '^cleaned_', '') AS topic,
         "timestamp", {RECORD_TEXT} AS msg
  FROM post_records WHERE starts_with(topic, 'cleaned_')
),
obj AS (
  SELECT topic, "timestamp", try_cast(msg AS JSON) AS j FROM env
  WHERE coalesce(json_type(try_cast(msg AS JSON)) = 'OBJECT', false)
),
facts AS (
  SELECT topic, json_extract_string(j, '$.sentiment_label') AS label,
         regexp_replace(json_extract_string(j, '$.retweet_count'),
                        '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS rc,
         CAST(date_trunc('week', "timestamp" AT TIME ZONE 'UTC') AS DATE) AS week,
         CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day
  FROM obj
),
facts2 AS (
  SELECT topic, label, week, day,
         CASE WHEN regexp_full_match(rc, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN coalesce(TRY_CAST(regexp_extract(rc, '^[+-]?[0-9]*') AS BIGINT), 0) ELSE 0 END AS retweets
  FROM facts
)"""

SHARES_CTE = f"""{ENVELOPE_FACTS_CTE},
resolved_facts AS ({resolve_sql('facts2', 'topic')}),
shares AS (
  SELECT canonical_team,
         count(*) FILTER (WHERE label = 'positive') AS positive,
         count(*) FILTER (WHERE label = 'neutral') AS neutral,
         count(*) FILTER (WHERE label = 'negative') AS negative
  FROM resolved_facts GROUP BY canonical_team
),
shares2 AS (
  SELECT canonical_team, positive, neutral, negative, positive + neutral + negative AS total,
         CAST(coalesce(floor(100.0 * positive / nullif(positive + neutral + negative, 0) + 0.5), 0) AS INTEGER)
           AS positive_share,
         CAST(coalesce(floor(100.0 * neutral / nullif(positive + neutral + negative, 0) + 0.5), 0) AS INTEGER)
           AS neutral_share,
         CAST(coalesce(floor(100.0 * negative / nullif(positive + neutral + negative, 0) + 0.5), 0) AS INTEGER)
           AS negative_share
  FROM shares
)"""

TEAM_SENTIMENT_SHARES_SQL = f"WITH {SHARES_CTE} SELECT * FROM shares2"

SIGNALS_CTE = f"""{SHARES_CTE},
signals AS (
  SELECT canonical_team,
         count(*) AS base_mentions,
         count(*) + sum(retweets) AS base_engagement,
         count(*) FILTER (WHERE label = 'positive') AS positive,
         count(*) FILTER (WHERE label = 'neutral') AS neutral,
         count(*) FILTER (WHERE label = 'negative') AS negative,
         coalesce(10.0 * (count(*) FILTER (WHERE label = 'positive') - count(*) FILTER (WHERE label = 'negative'))
                  / nullif(count(*) FILTER (WHERE label IN ('positive', 'neutral', 'negative')), 0), 0.0)
           AS sentiment_offset,
         count(*) FILTER (WHERE week = DATE '2026-12-14') AS c1,
         count(*) FILTER (WHERE week = DATE '2026-12-07') AS c0
  FROM resolved_facts GROUP BY canonical_team
),
team_signals AS (
  SELECT canonical_team, base_mentions, CAST(base_engagement AS BIGINT) AS base_engagement,
         positive, neutral, negative, sentiment_offset,
         CASE WHEN greatest(positive, neutral, negative) = 0 THEN NULL
              WHEN positive = greatest(positive, neutral, negative) THEN 'Positive'
              WHEN neutral = greatest(positive, neutral, negative) THEN 'Neutral' ELSE 'Negative' END AS sentiment,
         CAST(round(100.0 * (c1 - c0) / nullif(c0, 0)) AS INTEGER) AS weekly_change
  FROM signals
)"""

TEAM_SIGNALS_SQL = f"WITH {SIGNALS_CTE} SELECT * FROM team_signals"

WEEKLY_MENTIONS_SQL = f"""
WITH {ENVELOPE_FACTS_CTE},
resolved_facts AS ({resolve_sql('facts2', 'topic')}),
counts AS (SELECT canonical_team, week, count(*) AS posts FROM resolved_facts GROUP BY ALL),
weeks AS (
  SELECT CAST(unnest(range(min(week), max(week) + INTERVAL 1 DAY, INTERVAL 7 DAY)) AS DATE) AS week FROM counts
),
grid AS (SELECT t.canonical_team, w.week FROM (SELECT DISTINCT canonical_team FROM counts) t, weeks w),
series AS (
  SELECT g.canonical_team, g.week, coalesce(c.posts, 0) AS posts
  FROM grid g LEFT JOIN counts c ON c.canonical_team = g.canonical_team AND c.week = g.week
)
SELECT canonical_team, CAST(week AS TIMESTAMP) AT TIME ZONE 'UTC' AS week_start, posts,
       CAST(round(100.0 * (posts - lag(posts) OVER w) / nullif(lag(posts) OVER w, 0)) AS INTEGER) AS change
FROM series WINDOW w AS (PARTITION BY canonical_team ORDER BY week)
"""

# Posts and sentiment of each football club's fans around its completed matches.
MATCHDAY_SENTIMENT_SQL = f"""
WITH {MATCH_FILE_STATUS_CTE}, {TEAM_SIDES_CTE}, {ENVELOPE_FACTS_CTE},
posts AS ({resolve_sql('facts2', 'topic')}),
matches AS (
  SELECT DISTINCT season, league, TRY_CAST(date AS DATE) AS date, team, opponent, goals_scored, goals_conceded, result
  FROM results WHERE team IS NOT NULL AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND TRY_CAST(date AS DATE) IS NOT NULL
),
clubs AS ({resolve_sql('matches', 'team')})
SELECT c.season, c.league, c.date, c.team, c.opponent, c.goals_scored, c.goals_conceded, c.result,
       {", ".join(f"count(*) FILTER (WHERE p.day = c.date + {shift}) AS posts_{name}"
                  for name, shift in [("before", -1), ("on", 0), ("after", 1)])},
       {", ".join(f"""10.0 * (count(*) FILTER (WHERE p.day = c.date + {shift} AND p.label = 'positive')
                  - count(*) FILTER (WHERE p.day = c.date + {shift} AND p.label = 'negative'))
            / nullif(count(*) FILTER (WHERE p.day = c.date + {shift} AND p.label IN ('positive', 'neutral', 'negative')), 0)
            AS offset_{name}""" for name, shift in [("before", -1), ("on", 0), ("after", 1)])}
FROM clubs c LEFT JOIN posts p ON p.canonical_team = c.canonical_team AND p.day BETWEEN c.date - 1 AND c.date + 1
GROUP BY ALL
"""

# Days on which a team's share of negative posts is at least twice that of the seven days before.
SENTIMENT_SPIKES_SQL = f"""
WITH {ENVELOPE_FACTS_CTE},
posts AS ({resolve_sql('facts2', 'topic')}),
days AS (
  SELECT canonical_team, day, count(*) FILTER (WHERE label = 'negative') AS negative,
         count(*) FILTER (WHERE label IN ('positive', 'neutral', 'negative')) AS total
  FROM posts GROUP BY ALL
),
based AS (
  SELECT d.canonical_team, d.day, d.negative, d.total, CAST(coalesce(sum(b.negative), 0) AS BIGINT) AS base_negative,
         CAST(coalesce(sum(b.total), 0) AS BIGINT) AS base_total
  FROM days d LEFT JOIN days b ON b.canonical_team = d.canonical_team AND b.day BETWEEN d.day - 7 AND d.day - 1
  GROUP BY ALL
)
SELECT * FROM based
WHERE total >= 10 AND negative > 0 AND base_total > 0 AND negative * base_total >= 2 * base_negative * total
"""

# Weekly posts, retweets and engagement (posts plus retweets) per canonical team, dense over the
# weeks of all teams, with engagement's week-on-week percentage change.
TEAM_ENGAGEMENT_TREND_SQL = f"""
WITH {ENVELOPE_FACTS_CTE},
resolved_facts AS ({resolve_sql('facts2', 'topic')}),
counts AS (SELECT canonical_team, week, count(*) AS posts, sum(retweets) AS retweets FROM resolved_facts GROUP BY ALL),
weeks AS (
  SELECT CAST(unnest(range(min(week), max(week) + INTERVAL 1 DAY, INTERVAL 7 DAY)) AS DATE) AS week FROM counts
),
grid AS (SELECT t.canonical_team, w.week FROM (SELECT DISTINCT canonical_team FROM counts) t, weeks w),
series AS (
  SELECT g.canonical_team, g.week, coalesce(c.posts, 0) AS posts, CAST(coalesce(c.retweets, 0) AS BIGINT) AS retweets
  FROM grid g LEFT JOIN counts c ON c.canonical_team = g.canonical_team AND c.week = g.week
),
series2 AS (SELECT *, posts + retweets AS engagement FROM series)
SELECT canonical_team, CAST(week AS TIMESTAMP) AT TIME ZONE 'UTC' AS week_start, posts, retweets, engagement,
       CAST(round(100.0 * (engagement - lag(engagement) OVER w) / nullif(lag(engagement) OVER w, 0)) AS INTEGER)
         AS change
FROM series2 WINDOW w AS (PARTITION BY canonical_team ORDER BY week)
"""


def _with_signals(standings: str, resolve_col: str) -> str:
    return f"""
SELECT r.*, coalesce(r.wins, 0) * 1.0 / coalesce(nullif(r.games_played, 0), 1) AS w,
       coalesce(s.base_engagement, 0) * 1.0 AS be, coalesce(s.sentiment_offset, 0.0) AS so,
       coalesce(s.base_mentions, 0) AS bm, s.sentiment, s.weekly_change
FROM ({resolve_sql(standings, resolve_col)}) r LEFT JOIN team_signals s ON s.canonical_team = r.canonical_team
"""


# Sport constants: points per win, sentiment intercept and slope, engagement caps (top teams,
# profiles), trend thresholds (up, down), mention uplift, engagement levels (high, medium), reach.
FOOTBALL = dict(ppw=3, a=55, b=35, top_cap=12000, prof_cap=16000, up=0.70, down=0.40, uplift=0.6,
                high=10000, medium=6000, reach=4.0, name="coalesce(nullif(team, ''), '{d}')",
                order="season, league, team", resolve="team", key="season, league, team")
BASKETBALL = dict(ppw=2, a=60, b=30, top_cap=15000, prof_cap=20000, up=0.65, down=0.45, uplift=0.5,
                  high=12000, medium=8000, reach=3.25,
                  name="coalesce(nullif(franchise, ''), nullif(team_id, ''), '{d}')",
                  order="season, team_id, franchise NULLS FIRST", resolve="franchise",
                  key="season, team_id, franchise")


def _standings_cte(sport: dict) -> str:
    if sport is FOOTBALL:
        return FOOTBALL_STANDINGS_CTE + ", standings AS (SELECT * FROM football_standings)"
    return TEAM_SEASON_CTE + ", standings AS (SELECT * FROM basketball_standings)"


def _whole_product(base: str, constant: float, per_win_ratio: float) -> str:
    """base * (constant + per_win_ratio * wins / games), with a single division."""
    games = "coalesce(nullif(games_played, 0), 1)"
    hundredths = f"({round(constant * 100)} * {games} + {round(per_win_ratio * 100)} * coalesce(wins, 0))"
    return f"CAST({base} AS DOUBLE) * {hundredths} / ({games} * 100)"


def _rounded(value: str, places: int) -> str:
    return f"CAST(format('{{:.{places}f}}', CAST({value} AS DOUBLE)) AS DOUBLE)"


def _metrics(sport: dict, cap: int) -> str:
    index = f"({sport['a']} + {sport['b']} * w + so)"
    engagement = "(be * (1 + w))"
    return f"""
       {_rounded(engagement, 0)} AS fan_engagement,
       {_rounded(index, 1)} AS sentiment_score,
       {_rounded(f'w * 40 + {index} / 100 * 30 + least({engagement} / {cap}, 1) * 30', 1)} AS sponsorship_value_score,
       CASE WHEN w > {sport['up']} THEN 'up' WHEN w < {sport['down']} THEN 'down' ELSE 'stable' END AS growth_trend,
       CAST(floor({_whole_product('be', sport['reach'], sport['reach'])}) AS BIGINT) AS market_reach,
       CAST({sport['ppw']} * coalesce(wins, 0) + coalesce(draws, 0) AS BIGINT) AS points"""


def top_teams_sql(sport: dict, k: int = 3) -> str:
    return f"""
WITH {_standings_cte(sport)}, {SIGNALS_CTE},
top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY wins DESC, {sport['order']}) AS INTEGER) AS position
  FROM standings ORDER BY position LIMIT {k}
),
rows AS ({_with_signals('top', sport['resolve'])}),
m AS (SELECT position, {sport['name'].format(d='Unknown Team')} AS name, {_metrics(sport, sport['top_cap'])} FROM rows)
SELECT position, name, points, sponsorship_value_score, growth_trend, fan_engagement, sentiment_score FROM m
"""


def team_mentions_sql(sport: dict, k: int = 10) -> str:
    return f"""
WITH {_standings_cte(sport)}, {SIGNALS_CTE},
top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY wins DESC, {sport['order']}) AS INTEGER) AS position
  FROM standings ORDER BY position LIMIT {k}
),
rows AS ({_with_signals('top', sport['resolve'])}),
m AS (SELECT *, CAST(floor({_whole_product('bm', 1, sport['uplift'])}) AS BIGINT) AS mm FROM rows)
SELECT position, {sport['name'].format(d='Unknown Team')} AS team, format('{{:,}}', mm) AS mentions, sentiment,
       CASE WHEN weekly_change IS NULL THEN NULL WHEN weekly_change >= 0 THEN '+' || weekly_change || '%'
            ELSE weekly_change || '%' END AS weekly_change,
       CASE WHEN mm > {sport['high']} THEN 'High' WHEN mm > {sport['medium']} THEN 'Medium' ELSE 'Low' END
         AS engagement_level
FROM m
"""


def _profile_select(sport: dict, default: str) -> str:
    return f"""SELECT {sport['key']}, {sport['name'].format(d=default)} AS team_name, games_played,
       CAST(coalesce(wins, 0) AS BIGINT) AS wins, CAST(coalesce(losses, 0) AS BIGINT) AS losses, points,
       {_rounded('w', 3)} AS win_percentage, sponsorship_value_score, fan_engagement, sentiment_score,
       growth_trend, market_reach
FROM (SELECT *, {_metrics(sport, sport['prof_cap'])} FROM rows)"""


def team_profiles_sql(sport: dict) -> str:
    return f"""
WITH {_standings_cte(sport)}, {SIGNALS_CTE},
rows AS ({_with_signals('standings', sport['resolve'])})
{_profile_select(sport, 'Unknown Team')}
"""


def team_search_sql(sport: dict, q: str) -> str:
    if sport is FOOTBALL:
        hit, order = f"team ILIKE '%{q}%'", "season DESC, league, team"
    else:
        hit, order = (f"(coalesce(franchise ILIKE '%{q}%', false) OR coalesce(team_id ILIKE '%{q}%', false))",
                      "season DESC, team_id, franchise NULLS FIRST")
    return f"""
WITH {_standings_cte(sport)}, {SIGNALS_CTE},
best AS (SELECT * FROM standings WHERE {hit} ORDER BY {order} LIMIT 1),
rows AS ({_with_signals('best', sport['resolve'])})
{_profile_select(sport, q)}
"""


FOOTBALL_TOP_TEAMS_SQL = top_teams_sql(FOOTBALL)
BASKETBALL_TOP_TEAMS_SQL = top_teams_sql(BASKETBALL)
FOOTBALL_TEAM_MENTIONS_SQL = team_mentions_sql(FOOTBALL)
BASKETBALL_TEAM_MENTIONS_SQL = team_mentions_sql(BASKETBALL)
FOOTBALL_TEAM_PROFILES_SQL = team_profiles_sql(FOOTBALL)
BASKETBALL_TEAM_PROFILES_SQL = team_profiles_sql(BASKETBALL)
FOOTBALL_TEAM_SEARCH_SQL = team_search_sql(FOOTBALL, "harbor")
BASKETBALL_TEAM_SEARCH_SQL = team_search_sql(BASKETBALL, "wolves")

_GRADES_CTE = f"""
fp AS ({FOOTBALL_TEAM_PROFILES_SQL}),
bp AS ({BASKETBALL_TEAM_PROFILES_SQL}),
united AS (
  SELECT 'football' AS sport, season, league, team, CAST(NULL AS VARCHAR) AS franchise, team_name,
         sponsorship_value_score, sentiment_score FROM fp
  UNION ALL
  SELECT 'basketball', season, 'NBA', team_id, franchise, team_name, sponsorship_value_score, sentiment_score FROM bp
),
grades AS (
  SELECT *, CASE WHEN sponsorship_value_score >= 80 THEN 'Excellent Investment'
                 WHEN sponsorship_value_score >= 60 THEN 'Good Opportunity' ELSE 'High Risk' END AS tier,
         CASE WHEN sponsorship_value_score >= 75 THEN 'Prime Investment'
              WHEN sponsorship_value_score >= 60 THEN 'Good Potential' END AS badge,
         CASE WHEN sentiment_score >= 80 THEN 'high' WHEN sentiment_score >= 60 THEN 'medium' ELSE 'low' END
           AS sentiment_band
  FROM united
)"""

INVESTMENT_GRADES_SQL = f"WITH {_GRADES_CTE} SELECT * FROM grades"

SPONSORSHIP_RANKING_SQL = f"""
WITH {_GRADES_CTE},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY sport ORDER BY sponsorship_value_score DESC, season, league, team,
                                    franchise NULLS FIRST) AS INTEGER) AS position FROM grades
)
SELECT sport, position, season, league, team, franchise, team_name, sponsorship_value_score, tier
FROM ranked WHERE position <= 10
"""

TEAM_OVERVIEW_SQL = f"""
WITH {FOOTBALL_STANDINGS_CTE}, {TEAM_SEASON_CTE}, {SHARES_CTE},
fr AS ({resolve_sql('football_standings', 'team')}),
br AS ({resolve_sql('basketball_standings', 'franchise')}),
f_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY canonical_team ORDER BY season DESC, league, team) AS n
                 FROM fr) WHERE n = 1
),
b_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY canonical_team
                                              ORDER BY season DESC, team_id, franchise NULLS FIRST) AS n
                 FROM br) WHERE n = 1
),
latest AS (
  SELECT 'football' AS sport, canonical_team, season, games_played, wins, losses, win_percentage FROM f_latest
  UNION ALL
  SELECT 'basketball', canonical_team, season, games_played, wins, losses, win_percentage FROM b_latest
)
SELECT t.team, t.sport, l.season, l.games_played, l.wins, l.losses, l.win_percentage,
       s.positive, s.neutral, s.negative, s.positive_share, s.neutral_share, s.negative_share
FROM teams t
LEFT JOIN latest l ON l.canonical_team = t.team AND l.sport = t.sport
LEFT JOIN shares2 s ON s.canonical_team = t.team
"""

FAN_OVERLAP_SQL = f"""
WITH {RAW_POSTS_CTE}, resolved AS ({resolve_sql('posts', 'topic')}),
follows AS (SELECT DISTINCT canonical_team AS team, screenname AS fan FROM resolved WHERE screenname <> ''),
sizes AS (SELECT team, count(*) AS fans FROM follows GROUP BY team)
SELECT a.team AS canonical_team, b.team AS other_team, any_value(s.fans) AS fans, count(*) AS shared_fans,
       count(*) / any_value(s.fans) AS share
FROM follows a JOIN follows b ON a.fan = b.fan AND a.team <> b.team JOIN sizes s ON s.team = a.team
GROUP BY a.team, b.team
"""
