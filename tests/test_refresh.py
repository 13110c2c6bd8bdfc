"""Football standings refreshed by changed files, against full builds of the same files."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from terrace.operators import football as fb
from terrace.plans import standings


def same(found, files):
    expected = fb.football_standings(files)
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_refresh_after_files_are_added_changed_and_removed(spark, sf001, tmp_path, monkeypatch):
    tables_dir = str(tmp_path)  # names the stored tables of this test only
    files = standings.match_files(spark, sf001).cache()
    bucket = F.pmod(F.crc32("path"), F.lit(4))
    first = files.filter(bucket != 0)
    same(standings.refresh_football_standings(spark, tables_dir, first), first)

    # One quarter is new, one is gone, and one now holds what another file held.
    body = files.filter("path like '%.json'").orderBy(F.length("body").desc()).first()["body"]
    later = F.lit(datetime(2030, 1, 1)) + F.lit(timedelta(days=1))
    second = files.filter(bucket != 1).withColumns({
        "body": F.when(bucket == 2, F.lit(body)).otherwise(F.col("body")),
        "modified_at": F.when(bucket == 2, later).otherwise(F.col("modified_at"))}).cache()
    parsed = []
    whole = fb.file_totals
    monkeypatch.setattr(fb, "file_totals", lambda unread: parsed.append(unread) or whole(unread))
    refreshed = standings.refresh_football_standings(spark, tables_dir, second)
    same(refreshed, second)
    same(standings.stored_football_standings(spark, tables_dir), second)

    same(standings.refresh_football_standings(spark, tables_dir, second), second)
    assert parsed[-1].count() == 0  # nothing changed, nothing is parsed
    none = second.limit(0)
    assert standings.refresh_football_standings(spark, tables_dir, none).count() == 0
    same(standings.refresh_football_standings(spark, tables_dir, second), second)
