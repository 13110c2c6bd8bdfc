"""Sources and sinks: write to a fresh folder, read back, compare."""

import json
import os

from pyspark.sql import functions as F

from terrace.operators import football as fb
from terrace.operators.basketball import repair_game_log
from terrace.plans import standings
from terrace.plans.posts import publish_post_backfill
from terrace.session import table_location
from terrace.schemas import GAME_LOG_SCHEMA
from terrace.sources.game_log import read_game_log_csv
from terrace.sources.match_files import read_match_folder
from terrace.sources.posts import read_post_csv
from terrace.sources.sinks import publish_records
from terrace.sources.tables import read_table


def test_game_log_csv_binds_columns_by_position(spark, odd, tmp_path):
    games = read_table(spark, odd, "game_log")
    renamed = games.toDF(*[f"col{i}" for i in range(len(games.columns))])
    renamed.write.option("header", True).csv(str(tmp_path / "games"))
    back = read_game_log_csv(spark, str(tmp_path / "games"))
    assert back.schema == GAME_LOG_SCHEMA
    assert sorted(map(repr, back.collect())) == sorted(map(repr, games.select(*GAME_LOG_SCHEMA.fieldNames()).collect()))


def test_match_folder_reads_like_the_table(spark, odd, tmp_path):
    rows = read_table(spark, odd, "match_files").select("path", "body").collect()
    for row in rows:
        target = tmp_path / row.path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(row.body, encoding="utf-8")
    from_folder = read_match_folder(spark, str(tmp_path / "football"))
    by_name = {r.path.rsplit("/", 2)[-2] + "/" + r.path.rsplit("/", 1)[-1]: (r.status, r.n_matches, r.n_completed)
               for r in fb.match_file_status(from_folder).collect()}
    expected = {r.path.split("/", 1)[1]: (r.status, r.n_matches, r.n_completed)
                for r in standings.match_file_status(spark, odd).collect()}
    assert by_name == expected
    assert fb.completed_matches(from_folder).count() == standings.completed_matches(spark, odd).count()


def test_post_csv_exports_with_quotes_newlines_and_other_headers(spark, tmp_path):
    # Made-up export files for the test.
    (tmp_path / "a.csv").write_text(
        'file_name,location,screenname,search_query,text,retweet_count\n'
        'Harbor City,"Port, West",fan1,q,"said ""hi""\nthen left ⚽",3\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("file_name,text\nAshdown City,short\n", encoding="utf-8")
    rows = {r.file_name: r for r in read_post_csv(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]).collect()}
    assert rows["Harbor City"].text == 'said "hi"\nthen left ⚽'
    assert rows["Harbor City"].location == "Port, West"
    assert rows["Ashdown City"].retweet_count is None and rows["Ashdown City"].text == "short"


def test_backfill_from_csv_exports(spark, tmp_path):
    # Made-up export file for the test, with a repeated header line and a row without a file name.
    (tmp_path / "a.csv").write_text(
        "file_name,location,screenname,search_query,text,retweet_count\nHarbor City,,fan1,q,\"one\ntwo\",3\n"
        "file_name,location,screenname,search_query,text,retweet_count\n,,fan2,q,lost,1\nHarbor City,,fan3,q,last,2\n",
        encoding="utf-8")
    rows = publish_post_backfill(spark, str(tmp_path), f"{tmp_path}/topics", exports=str(tmp_path / "a.csv")).collect()
    assert sorted((r.line_number, r.topic, json.loads(r.value)["text"]) for r in rows) == [
        (1, "Harbor_City", "one\ntwo"), (4, "Harbor_City", "last")]
    assert spark.read.parquet(f"{tmp_path}/topics").count() == 2


def test_standings_from_csv_and_repaired_logs(spark, odd, tmp_path):
    # Standings are stored per tables folder; this one is the test's own, so no other test reads them.
    tables = str(tmp_path / "own-tables")
    read_table(spark, odd, "game_log").write.parquet(f"{tables}/game_log.parquet")
    read_table(spark, odd, "game_log").write.option("header", True).csv(str(tmp_path / "games"))
    from_csv = standings.basketball_standings(spark, tables, read_game_log_csv(spark, str(tmp_path / "games")))
    assert sorted(map(repr, from_csv.collect())) == sorted(map(repr, standings.basketball_standings(spark, tables).collect()))
    repaired = standings.repair_game_log(spark, tables)
    again = repair_game_log(repaired)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, repaired.collect()))
    assert standings.basketball_standings(spark, tables, repaired).count() > 0


def test_history_append_replaces_a_rerun_only(spark, odd):
    first = standings.standings_history_append(spark, odd, "run-a").count()
    standings.standings_history_append(spark, odd, "run-b")
    again = standings.standings_history_append(spark, odd, "run-a").count()
    assert first == again
    location = table_location(spark, odd, standings.HISTORY_TABLE)
    runs = {r.run_id: r["count"] for r in spark.read.parquet(location).groupBy("run_id").count().collect()}
    assert runs["run-a"] == runs["run-b"] == first


def test_publish_to_topic_folders(spark, tmp_path):
    records = spark.createDataFrame([("cleaned_A", b"A", b'{"x": 1}'), ("cleaned_B", None, b"{}")],
                                    "topic string, key binary, value binary")
    publish_records(records, str(tmp_path / "topics"))
    assert sorted(n for n in os.listdir(tmp_path / "topics") if n.startswith("topic=")) == [
        "topic=cleaned_A", "topic=cleaned_B"]
    back = spark.read.parquet(str(tmp_path / "topics"))
    assert {r.topic: json.loads(r.value) for r in back.collect()} == {"cleaned_A": {"x": 1}, "cleaned_B": {}}
