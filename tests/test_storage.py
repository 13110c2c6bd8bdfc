"""Stored standings, JSON screening and report arithmetic on rows worked out by hand."""

import pytest
from pyspark.sql import functions as F

from terrace.functions.json import is_json_object, is_object, object_fields, parse_json
from terrace.operators.social import retweets
from terrace.plans import posts, standings

MATCH = ('{"name": "Test League", "matches": [{"round": "1", "date": "2026-08-01", "team1": "A", "team2": "B", '
         '"score": {"ft": [2, 1]}}]}')


@pytest.fixture
def tables(spark, tmp_path):
    """A function that writes match files with the given bodies and returns their folder."""
    def write(name, *bodies):
        rows = [(f"football/2026-27/qx.{k}.json", body) for k, body in enumerate(bodies)]
        spark.createDataFrame(rows, "path string, body string").withColumn(
            "modified_at", F.current_timestamp()).write.mode("overwrite").parquet(f"{tmp_path}/{name}/match_files.parquet")
        return f"{tmp_path}/{name}"
    return write


@pytest.mark.parametrize("bodies", [[], ['{"name": "cut off'], ['{"name": "x", "matches": []}']])
def test_no_loadable_file_gives_an_empty_typed_table(spark, tables, bodies):
    full = standings.football_standings(spark, tables("full", MATCH))
    folder = tables("none", *bodies)
    empty = standings.football_standings(spark, folder)
    assert empty.count() == 0 and empty.dtypes == full.dtypes
    assert standings.standings_history_append(spark, folder).count() == 0


def test_reports_read_the_stored_table_and_earlier_results_stay(spark, tables):
    folder = tables("own", MATCH)
    first = standings.football_standings(spark, folder)
    tables("own", MATCH, MATCH)
    assert standings.stored_football_standings(spark, folder).count() == 2
    assert standings.football_standings(spark, folder).count() == 4
    assert standings.stored_football_standings(spark, folder).count() == 4
    assert first.count() == 2


def test_history_keeps_run_ids_as_text_and_replaces_a_run(spark, tables):
    folder = tables("history", MATCH)
    rows = standings.standings_history_append(spark, folder, run_id="007")
    assert dict(rows.dtypes)["run_id"] == "string" and {r["run_id"] for r in rows.collect()} == {"007"}
    assert standings.standings_history_append(spark, folder, run_id="8").count() == 2
    tables("history")
    assert standings.standings_history_append(spark, folder, run_id="007").count() == 0
    tables("history", MATCH)
    assert standings.standings_history_append(spark, folder, run_id="9").count() == 2


@pytest.mark.parametrize("text, good", [
    ('{"text": "a"}', True), (' {"text": "a"} \n', True), ('{"text": "a"} junk', False), ('{"a": 1}{"a": 2}', False),
    ('{"a": 1}, {"a": 2}', False), ("{'text': 'a'}", False), ("[]", False), ("5", False), ("", False), ("null", False),
    (None, False)])
def test_exactly_one_json_object(spark, text, good):
    row = spark.createDataFrame([(text,)], "t string").select(
        is_object(object_fields(F.col("t"), ["text"])).alias("typed"),
        F.coalesce(is_json_object(F.col("t"), parse_json(F.col("t"))), F.lit(False)).alias("variant")).first()
    assert (row["typed"], row["variant"]) == (good, good)


def test_retweets_are_truncated(spark):
    texts = ["12", "12.9999999", "-3.7", ".5", "1.2K", "", None, " 7 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(retweets(F.col("t"))).collect()
    assert [r[0] for r in rows] == [12, 12, -3, 0, 0, 0, 0, 7]


def test_topic_filter_reaches_the_scan_of_cleaned_posts(spark, sf0001):
    plan = posts.clean_post_text(spark, sf0001).filter("topic = 'Harbor_City'")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,Harbor_City)" in plan
