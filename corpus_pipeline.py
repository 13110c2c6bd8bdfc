"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of tables. `run` writes what
a stage returns to the shared checkpoint folder and hands it to the next from there, so that a lost executor
costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm import exact_dedup, language, mixing, near_dedup, packing
from terrace.llm.queries import SOURCE_WEIGHTS
from terrace.session import fresh_state_location
from terrace.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that the labelled ones among them teach; others go."""
    return language.keep_languages(docs, language.fit_languages(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document for each text, white space aside."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document for each class of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences of at most 1024 ids, a row per piece of a document."""
    return packing.pack(docs).withColumn("ids_crc32", F.crc32("tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed sequences."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        folder = fresh_state_location(spark, f"corpus-{name}")
        stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
