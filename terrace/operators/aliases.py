"""Resolving team names seen on topics and in standings to canonical team names.

For a name, let n be the name lowercased with every '_' turned into '-', and m be n without '-'
and whitespace. The first of these that finds a team wins:

1. the alias dictionary entry equal to n;
2. the alias dictionary entry equal to m;
3. a canonical team t with lower(t) = n, or lower(t) without '-' and '_' equal to m;
4. otherwise the name itself, unresolved.

The steps become two equi-joins against small lookup tables (one keyed by n, one by m), each
holding a priority; the lower priority wins. Both lookups are built from the fixed-size alias and
team dimensions, so the joins broadcast and the large side is never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.text import strip_scored_prefix


def n_form(name: Column) -> Column:
    """The name lowercased with '_' as '-'."""
    return F.replace(F.lower(name), F.lit("_"), F.lit("-"))


def m_form(name: Column) -> Column:
    """The n form without '-' and whitespace."""
    return F.regexp_replace(n_form(name), r"[-\s]", "")


def _lookup(entries: list[DataFrame]) -> DataFrame:
    union = entries[0]
    for other in entries[1:]:
        union = union.unionByName(other)
    best = union.groupBy("key").agg(F.min(F.struct("priority", "team")).alias("hit"))
    return best.select("key", F.col("hit.priority").alias("priority"), F.col("hit.team").alias("team"))


def alias_lookups(aliases: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The n-keyed and m-keyed lookup tables (key, priority, team)."""
    by_alias = aliases.select(F.col("alias").alias("key"), F.col("canonical_team").alias("team"))
    team_names = teams.select(F.col("team"))
    n_lookup = _lookup([
        by_alias.withColumn("priority", F.lit(1)),
        team_names.select(F.lower("team").alias("key"), "team").withColumn("priority", F.lit(3)),
    ])
    m_lookup = _lookup([
        by_alias.withColumn("priority", F.lit(2)),
        team_names.select(F.regexp_replace(F.lower("team"), r"[-_]", "").alias("key"), "team")
        .withColumn("priority", F.lit(4)),
    ])
    return n_lookup, m_lookup


def resolve_names(df: DataFrame, name: str, aliases: DataFrame, teams: DataFrame,
                  out: str = "canonical_team", resolved: str | None = None) -> DataFrame:
    """Add ``out``, the canonical team of column ``name`` (or the name itself when unresolved).

    With ``resolved`` set, also add a boolean column of that name telling whether a team was found.
    """
    n_lookup, m_lookup = alias_lookups(aliases, teams)
    n_hit = n_lookup.select(F.col("key").alias("_nk"), F.col("priority").alias("_np"), F.col("team").alias("_nt"))
    m_hit = m_lookup.select(F.col("key").alias("_mk"), F.col("priority").alias("_mp"), F.col("team").alias("_mt"))
    keyed = df.withColumns({"_n": n_form(F.col(name)), "_m": m_form(F.col(name))})
    joined = (keyed.join(n_hit, F.col("_n") == F.col("_nk"), "left")
              .join(m_hit, F.col("_m") == F.col("_mk"), "left"))
    n_wins = F.col("_nt").isNotNull() & (F.col("_mt").isNull() | (F.col("_np") < F.col("_mp")))
    canonical = F.when(n_wins, F.col("_nt")).when(F.col("_mt").isNotNull(), F.col("_mt")).otherwise(F.col(name))
    out_df = joined.withColumn(out, canonical)
    if resolved:
        out_df = out_df.withColumn(resolved, F.col("_nt").isNotNull() | F.col("_mt").isNotNull())
    return out_df.drop("_n", "_m", "_nk", "_np", "_nt", "_mk", "_mp", "_mt")


def topic_team_names(records: DataFrame) -> DataFrame:
    """Distinct team names on the topics: each topic with one leading 'cleaned_' removed."""
    return records.select(strip_scored_prefix(F.col("topic")).alias("name")).distinct()


def resolve_team_aliases(records: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per team name seen on the topics: name, canonical_team and resolved."""
    return resolve_names(topic_team_names(records), "name", aliases, teams, resolved="resolved") \
        .select("name", "canonical_team", "resolved")
