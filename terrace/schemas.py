"""Fixed schemas of the inputs and stored tables."""

from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

# The basketball game log: 23 nullable columns, bound by position when read from CSV.
GAME_LOG_SCHEMA = StructType([
    StructField("gameorder", IntegerType()),
    StructField("game_id", StringType()),
    StructField("lg_id", StringType()),
    StructField("_iscopy", IntegerType()),
    StructField("year_id", IntegerType()),
    StructField("date_game", StringType()),
    StructField("seasongame", IntegerType()),
    StructField("is_playoffs", IntegerType()),
    StructField("team_id", StringType()),
    StructField("fran_id", StringType()),
    StructField("pts", IntegerType()),
    StructField("elo_i", DoubleType()),
    StructField("elo_n", DoubleType()),
    StructField("win_equiv", DoubleType()),
    StructField("opp_id", StringType()),
    StructField("opp_fran", StringType()),
    StructField("opp_pts", IntegerType()),
    StructField("opp_elo_i", DoubleType()),
    StructField("opp_elo_n", DoubleType()),
    StructField("game_location", StringType()),
    StructField("game_result", StringType()),
    StructField("forecast", DoubleType()),
    StructField("notes", StringType()),
])

# One competition document: a name and its matches, with scores as [team1, team2] goal pairs.
MATCHES_TYPE = (
    "array<struct<round:string,date:string,time:string,team1:string,team2:string,"
    "score:struct<ht:array<bigint>,ft:array<bigint>,et:array<bigint>,p:array<bigint>>>>"
)

# A file found under the football folder, as the match_files table holds it.
MATCH_FILE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("body", StringType()),
    StructField("modified_at", TimestampType()),
])

# A message-log record, with the columns a Kafka source gives.
RECORD_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

# The six string fields of a raw post.
POST_FIELDS = ["file_name", "location", "screenname", "search_query", "text", "retweet_count"]

POST_SCHEMA = StructType([StructField(name, StringType()) for name in POST_FIELDS])

FOOTBALL_STANDINGS_COLUMNS = [
    "season", "league", "league_name", "team", "franchise", "games_played", "wins", "losses", "draws",
    "win_percentage", "goals_scored", "goals_conceded", "point_differential", "season_rank", "sport",
]

BASKETBALL_STANDINGS_COLUMNS = [
    "season", "league", "league_name", "team_id", "franchise", "games_played", "wins", "losses", "draws",
    "win_percentage", "goals_scored", "goals_conceded", "point_differential", "sport", "season_rank",
]

SENTIMENT_LABELS = ["positive", "neutral", "negative"]
