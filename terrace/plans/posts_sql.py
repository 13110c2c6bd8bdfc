"""Reference SQL (DuckDB dialect) for the post jobs, over tables registered as views under their
names. Whitespace classes are spelled out because DuckDB's \\s lacks the vertical tab."""

# Record values as text: UTF-8, with bytes that can never occur in UTF-8 replaced by U+FFFD.
RECORD_TEXT = r"""coalesce(try(decode(value)),
     try(decode(unhex(replace(regexp_replace(regexp_replace(hex(value), '(..)', '\1 ', 'g'),
                                             '(F[5-9A-F]|C[01]) ', 'EFBFBD ', 'g'), ' ', '')))))"""

RAW_POSTS_CTE = f"""
raw AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
         {RECORD_TEXT} AS txt
  FROM post_records WHERE NOT contains(topic, 'cleaned')
),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp",
         coalesce(json_type(try_cast(txt AS JSON)) = 'OBJECT', false) AS is_object, try_cast(txt AS JSON) AS txt
  FROM raw
),
posts AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN is_object THEN json_extract_string(txt, '$.file_name') END AS file_name,
         CASE WHEN is_object THEN json_extract_string(txt, '$.location') END AS location,
         CASE WHEN is_object THEN json_extract_string(txt, '$.screenname') END AS screenname,
         CASE WHEN is_object THEN json_extract_string(txt, '$.search_query') END AS search_query,
         CASE WHEN is_object THEN json_extract_string(txt, '$.text') END AS text,
         CASE WHEN is_object THEN json_extract_string(txt, '$.retweet_count') END AS retweet_count
  FROM parsed
)"""

PARSE_POST_RECORDS_SQL = f"WITH {RAW_POSTS_CTE} SELECT * FROM posts"

CLEAN_TEXT = r"""regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(text),
    'http[^ \t\n\x0B\f\r]+', '', 'g'), '@[A-Za-z0-9_]+', '', 'g'), '#', '', 'g'),
    '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g'), '^ +| +$', '', 'g')"""

CLEAN_POST_TEXT_SQL = f"""
WITH {RAW_POSTS_CTE}
SELECT topic, "partition", "offset", text, {CLEAN_TEXT} AS clean_text FROM posts
"""

STAMP_POST_PROVENANCE_SQL = f"""
WITH {RAW_POSTS_CTE}
SELECT topic, "partition", "offset", file_name, location, screenname, search_query, text, retweet_count,
       '2026-12-21T00:00:00+00:00' AS produced_at, 'sentiment-api' AS producer_id
FROM posts
"""

ACTIVE_TOPICS_SQL = r"""
SELECT topic, count(DISTINCT ("partition", "offset")) AS records, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen, 'cleaned_' || replace(topic, ' ', '_') AS out_topic
FROM post_records WHERE NOT contains(topic, 'cleaned') GROUP BY topic
"""


def resolve_sql(names: str, name_col: str) -> str:
    """SQL resolving column ``name_col`` of relation ``names`` to canonical teams."""
    n = f"replace(lower({name_col}), '_', '-')"
    m = f"regexp_replace({n}, '[- \\t\\n\\x0B\\f\\r]', '', 'g')"
    return f"""
SELECT x.*, coalesce(a1.canonical_team, a2.canonical_team, t3.team, t4.team, x.{name_col}) AS canonical_team,
       coalesce(a1.canonical_team, a2.canonical_team, t3.team, t4.team) IS NOT NULL AS resolved
FROM {names} x
LEFT JOIN team_aliases a1 ON a1.alias = {n.replace(name_col, 'x.' + name_col)}
LEFT JOIN team_aliases a2 ON a2.alias = {m.replace(name_col, 'x.' + name_col)}
LEFT JOIN teams t3 ON lower(t3.team) = {n.replace(name_col, 'x.' + name_col)}
LEFT JOIN teams t4 ON regexp_replace(lower(t4.team), '[-_]', '', 'g') = {m.replace(name_col, 'x.' + name_col)}
"""


RESOLVE_TEAM_ALIASES_SQL = f"""
WITH names AS (SELECT DISTINCT regexp_replace(topic, '^cleaned_', '') AS name FROM post_records)
SELECT name, canonical_team, resolved FROM ({resolve_sql('names', 'name')})
"""

PUBLISH_POST_BACKFILL_SQL = r"""
SELECT source_file, line_number, replace(file_name, ' ', '_') AS topic,
       CAST(json_object('file_name', file_name, 'location', location, 'screenname', screenname,
                        'search_query', search_query, 'text', text, 'retweet_count', retweet_count) AS VARCHAR)
         AS value
FROM post_rows
WHERE file_name IS NOT NULL
  AND NOT (coalesce(file_name = 'file_name', false) AND coalesce(location = 'location', false)
           AND coalesce(screenname = 'screenname', false) AND coalesce(search_query = 'search_query', false)
           AND coalesce(text = 'text', false) AND coalesce(retweet_count = 'retweet_count', false))
"""

_NUMBER = "json_type(msg, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

FEED_ROWS_CTE = f"""
envelopes AS (
  SELECT DISTINCT ON (topic, "partition", "offset") regexp_replace(topic, '^cleaned_', '') AS team,
         "partition", "offset", make_timestamp(epoch_us("timestamp") // 1000 * 1000) AS "timestamp", {RECORD_TEXT} AS msg
  FROM post_records WHERE starts_with(topic, 'cleaned_')
),
objects AS (
  SELECT * REPLACE (try_cast(msg AS JSON) AS msg) FROM envelopes
  WHERE coalesce(json_type(try_cast(msg AS JSON)) = 'OBJECT', false)
),
fields AS (
  SELECT team, "partition", "offset", "timestamp",
         CASE WHEN json_type(msg, '$.text') = 'VARCHAR' THEN json_extract_string(msg, '$.text') END AS text,
         coalesce(nullif(CASE WHEN json_type(msg, '$.screenname') = 'VARCHAR'
                              THEN json_extract_string(msg, '$.screenname') END, ''),
                  nullif(CASE WHEN json_type(msg, '$.user') = 'VARCHAR' THEN json_extract_string(msg, '$.user') END, ''),
                  nullif(CASE WHEN json_type(msg, '$.username') = 'VARCHAR'
                              THEN json_extract_string(msg, '$.username') END, ''),
                  'Anonymous') AS "user",
         coalesce(nullif(json_extract_string(msg, '$.location'), ''), '') AS location,
         coalesce(nullif(json_extract_string(msg, '$.sentiment_label'), ''), '') AS sentiment_label,
         coalesce(CASE WHEN {_NUMBER.format(path='$.sentiment_score')}
                       THEN CAST(json_extract(msg, '$.sentiment_score') AS DOUBLE) END, 0.0) AS sentiment_score,
         CASE WHEN {_NUMBER.format(path='$.sentiment')} THEN CAST(json_extract(msg, '$.sentiment') AS DOUBLE) END
           AS sentiment
  FROM objects
),
feed AS (
  SELECT team, "partition", "offset", "timestamp", text, "user", location, sentiment_label, sentiment_score,
         coalesce(sentiment, CASE WHEN sentiment_label = 'positive' THEN sentiment_score
                                  WHEN sentiment_label = 'negative' THEN -sentiment_score ELSE 0.0 END) AS polarity,
         CASE WHEN (epoch_us(TIMESTAMP '2026-12-21 00:00:00') - epoch_us("timestamp")) < 60000000 THEN 'Just now'
              WHEN (epoch_us(TIMESTAMP '2026-12-21 00:00:00') - epoch_us("timestamp")) < 3600000000
                THEN CAST(floor((epoch_us(TIMESTAMP '2026-12-21 00:00:00') - epoch_us("timestamp")) / 60000000)
                          AS BIGINT) || 'm ago'
              ELSE strftime("timestamp", '%Y-%m-%d') END AS age
  FROM fields WHERE text IS NOT NULL AND length(text) > 0
)"""

TEAM_FEED_ROWS_SQL = f"WITH {FEED_ROWS_CTE} SELECT * FROM feed"

TRACKED_TEAM_POSTS_SQL = f"""
WITH {FEED_ROWS_CTE}, resolved AS ({resolve_sql('feed', 'team')})
SELECT r.team, r."partition", r."offset", r.canonical_team,
       CASE WHEN EXISTS (SELECT 1 FROM teams t WHERE t.team = r.canonical_team AND t.tracked) THEN 'all'
            ELSE 'team' END AS stream_type
FROM resolved r
"""

DEDUPE_CTE = """
distinct_feed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY team, "user", text
                                 ORDER BY "timestamp", "partition", "offset") AS rn FROM feed)
  WHERE rn = 1
)"""

DEDUPE_TEAM_POSTS_SQL = f"WITH {FEED_ROWS_CTE}, {DEDUPE_CTE} SELECT * FROM distinct_feed"

LATEST_TEAM_POSTS_SQL = f"""
WITH {FEED_ROWS_CTE}, {DEDUPE_CTE},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY team ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC)
                 AS INTEGER) AS position
  FROM distinct_feed
)
SELECT team, position, "partition", "offset", "timestamp", text, "user", location, sentiment_label,
       sentiment_score, age
FROM ranked WHERE position <= 20
"""

RECENT_SENTIMENT_MIX_SQL = f"""
WITH {FEED_ROWS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM feed
),
banded AS (
  SELECT team, CASE WHEN polarity > 0.2 THEN 'positive' WHEN polarity < -0.2 THEN 'negative'
                    ELSE 'neutral' END AS band
  FROM ranked WHERE rn <= 50
)
SELECT team, count(*) AS total,
       CAST(floor(100.0 * count(*) FILTER (WHERE band = 'positive') / count(*) + 0.5) AS INTEGER) AS positive_share,
       CAST(floor(100.0 * count(*) FILTER (WHERE band = 'neutral') / count(*) + 0.5) AS INTEGER) AS neutral_share,
       CAST(floor(100.0 * count(*) FILTER (WHERE band = 'negative') / count(*) + 0.5) AS INTEGER) AS negative_share
FROM banded GROUP BY team
"""

SENTIMENT_MIX_AFTER_EACH_POST_SQL = f"""
WITH {FEED_ROWS_CTE},
counted AS (
  SELECT team, "partition", "offset", count(*) OVER recent AS total,
         count(*) FILTER (WHERE polarity > 0.2) OVER recent AS positive,
         count(*) FILTER (WHERE polarity < -0.2) OVER recent AS negative
  FROM feed
  WINDOW recent AS (PARTITION BY team ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT team, "partition", "offset", total,
       CAST(floor(100.0 * positive / total + 0.5) AS INTEGER) AS positive_share,
       CAST(floor(100.0 * (total - positive - negative) / total + 0.5) AS INTEGER) AS neutral_share,
       CAST(floor(100.0 * negative / total + 0.5) AS INTEGER) AS negative_share
FROM counted
"""

# The stream buffers keep each team's 20 newest feed rows, repeats included.
STREAM_LATEST_POSTS_SQL = f"""
WITH {FEED_ROWS_CTE},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY team ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC)
                 AS INTEGER) AS position
  FROM feed
)
SELECT team, position, "partition", "offset", "timestamp", text, "user", sentiment_label, polarity
FROM ranked WHERE position <= 20
"""

STREAM_ALL_TEAMS_FEED_SQL = f"""
WITH {FEED_ROWS_CTE}, resolved AS ({resolve_sql('feed', 'team')})
SELECT r.team, r."partition", r."offset", r.canonical_team, r."timestamp", r.text, r."user", r.sentiment_label,
       r.sentiment_score
FROM resolved r
WHERE EXISTS (SELECT 1 FROM teams t WHERE t.team = r.canonical_team AND t.tracked)
"""
