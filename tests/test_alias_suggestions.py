"""Alias suggestions against a comparison of all names with all teams in plain Python."""

import random
import unicodedata
from collections import defaultdict

import pytest

from terrace.operators.alias_suggestions import suggest_team_aliases
from terrace.operators.aliases import resolve_names
from terrace.plans import posts, reports, standings
from terrace.sources.tables import read_table


def plain(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if c.isalpha() or c.isdigit())


def differences(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def expected(unknown, aliases, teams, keys_of) -> set:
    forms = {(t, plain(t)) for t in teams} | {(t, plain(a)) for a, t in aliases}
    rows = set()
    for name in unknown:
        best, own = defaultdict(lambda: 99), plain(name)
        for team, form in forms:
            if differences(own, form) <= min(len(own), len(form)) // 5:
                best[team] = min(best[team], differences(own, form))
        ranked = sorted(best.items(), key=lambda item: (item[1], item[0]))
        rows |= {(name, team, distance, k, len(keys_of.get(name, ()))) for k, (team, distance) in enumerate(ranked, 1)}
    return rows


def check(found, names, records, aliases, teams):
    rows = [tuple(r) for r in found.collect()]
    unresolved = resolve_names(names, "name", aliases, teams, resolved="known").filter("not known and name is not null")
    keys_of = defaultdict(set)
    for r in records.select("topic", "partition", "offset").collect():
        keys_of[r.topic.removeprefix("cleaned_")].add(tuple(r))
    wanted = expected({r.name for r in unresolved.collect()}, aliases.select("alias", "canonical_team").collect(),
                      [r.team for r in teams.collect()], keys_of)
    assert len(rows) == len(set(rows)) and set(rows) == wanted
    return rows


def test_planted_misspellings(spark):
    rng = random.Random(8)
    names = ["Harbor City", "Atlético Miraluz", "FC Ølbrekke", "Ox", "Granite Rovers United", "Granite Rangers United", "한국 팀 서울"]
    spelled = [(name,) for name in names] + [(None,), ("",), ("--",), ("Nobody Knows",)]
    for name in names * 40:
        letters = list(name)
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(len(letters))
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "e", "É"])
            letters = letters or ["a"]
        spelled.append(("".join(letters),))
    teams = spark.createDataFrame([(name,) for name in names], "team string")
    aliases = spark.createDataFrame([("granite", names[4]), ("harbour", names[0]), ("!", names[3])], "alias string, canonical_team string")
    log = spark.createDataFrame([("Harbr City", 0, 1), ("cleaned_Harbr City", 0, 1), ("Harbr City", 0, 1)], "topic string, partition int, offset long")
    frame = spark.createDataFrame(spelled + [("Harbr City",)], "name string")
    rows = check(suggest_team_aliases(frame, log, aliases, teams), frame, log, aliases, teams)
    assert ("Harbr City", "Harbor City", 1, 1, 2) in rows and len(rows) > 50


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_unresolved_names_of_the_tables(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    log = posts.records(spark, tables_dir)
    names = (log.selectExpr("regexp_replace(topic, '^cleaned_', '') name").union(standings.build_football_standings(spark, tables_dir).select("team"))
             .union(standings.game_log(spark, tables_dir).select("fran_id")).distinct())
    check(reports.suggest_team_aliases(spark, tables_dir), names, log, read_table(spark, tables_dir, "team_aliases"),
          read_table(spark, tables_dir, "teams"))
