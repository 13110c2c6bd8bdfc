"""Suggesting canonical teams for names that the alias dictionary misses, by how few characters differ.

Two texts with at most k differences share a piece: cut one of them into k + 1 pieces, and at least one is untouched.
So only texts that share a piece at nearly the same place are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from terrace.functions.text import strip_scored_prefix
from terrace.operators.aliases import resolve_names

# One difference is allowed for this many characters of the shorter text. No piece is then longer than this.
CHARS_PER_DIFFERENCE = 5


def plain_text(text: str) -> str:
    """Lower case without accents: decomposed, and only letters and digits kept."""
    return "".join(ch for ch in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(ch)[0] == "L" or ch.isdecimal())


@F.pandas_udf(StringType())
def plain_form(texts: pd.Series) -> pd.Series:
    return texts.map(plain_text, na_action="ignore")


def _limit(length: Column) -> Column:
    return F.floor(length / CHARS_PER_DIFFERENCE).cast("int")


def _pieces(text: Column) -> Column:
    """``text`` cut into one more piece than differences are allowed, each with its start."""
    length, pieces = F.length(text), _limit(F.length(text)) + 1
    edge = lambda i: F.floor(i * length / pieces).cast("int")
    return F.transform(F.sequence(F.lit(0), pieces - 1), lambda i: F.struct(
        edge(i).alias("start"), F.substring(text, edge(i) + 1, edge(i + 1) - edge(i)).alias("piece")))


def _parts(text: Column) -> Column:
    """Every part of ``text`` that could be such a piece, with its start; of an empty text the empty part."""
    starts = F.sequence(F.lit(0), F.greatest(F.length(text) - 1, F.lit(0)))
    parts = F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.length(text) - i, F.lit(CHARS_PER_DIFFERENCE))),
        lambda n: F.struct(i.alias("start"), F.substring(text, i + 1, n).alias("piece")))))
    return F.when(F.length(text) > 0, parts).otherwise(F.array(F.struct(F.lit(0).alias("start"), F.lit("").alias("piece"))))


def suggest_team_aliases(names: DataFrame, records: DataFrame, aliases: DataFrame, teams: DataFrame) -> DataFrame:
    """For every unresolved name of ``names``, the canonical teams that it may be a misspelling of, best first.

    A name is compared with the team's own name and all its aliases. ``records`` is the message log; the result tells
    how many of its records the name's topics hold. The alias dictionary is only read.
    """
    unknown = (resolve_names(names.select("name").filter("name is not null").distinct(), "name", aliases, teams, resolved="resolved")
               .filter("not resolved").select("name", plain_form("name").alias("plain")))
    forms = (teams.select(F.col("team").alias("canonical_team"), F.col("team").alias("form"))
             .unionByName(aliases.select("canonical_team", F.col("alias").alias("form"))).dropna()
             .select("canonical_team", plain_form("form").alias("form")).distinct())
    allowed = _limit(F.length("form"))
    near = ((F.abs(F.col("start") - F.col("form_start")) <= allowed) & (F.abs(F.length("plain") - F.length("form")) <= allowed))
    pairs = (unknown.select("name", "plain", F.inline(_parts(F.col("plain"))))
             .join(forms.select("canonical_team", "form", F.inline(_pieces(F.col("form")))).withColumnRenamed("start", "form_start"), "piece")
             .filter(near).select("name", "plain", "canonical_team", "form").distinct())
    found = (pairs.withColumn("distance", F.levenshtein("plain", "form"))
             .filter(F.col("distance") <= _limit(F.least(F.length("plain"), F.length("form"))))
             .groupBy("name", "canonical_team").agg(F.min("distance").alias("distance")))
    best_first = Window.partitionBy("name").orderBy("distance", "canonical_team")
    suggestions = found.withColumn("position", F.row_number().over(best_first))
    # A bit for each offset: copies count once, and a busy topic is summed up before it is shuffled.
    seen = (records.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("offsets"))
            .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("offset"))).alias("records")))
    counts = seen.groupBy(strip_scored_prefix(F.col("topic")).alias("name")).agg(F.sum("records").alias("records"))
    return suggestions.join(counts, "name", "left").select(
        "name", "canonical_team", "distance", "position", F.coalesce("records", F.lit(0).cast("bigint")).alias("records"))
