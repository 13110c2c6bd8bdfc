"""Jobs over a folder of corpus tables; each is a function of the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm import (exact_dedup, language, licenses, manifest, mixing, near_dedup, packing, quality, resampling,
                         sharding, url_filter, vector_search, warc)
from terrace.session import fresh_state_location
from terrace.sources.tables import read_table

SOURCE_WEIGHTS = [5, 2, 1]
URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def declared_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Every license declaration in every document, with the passage it takes."""
    return licenses.find_licenses(read_table(spark, tables, "documents")).withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is of good quality, by its text, its source and its section of that source
    (the documents in one language)."""
    docs = read_table(spark, tables, "documents")
    model = quality.fit_quality(docs.select("doc_id", "text"), read_table(spark, tables, "labels"))
    judged = quality.judge_quality(docs, model, F.col("source"), F.col("lang"))
    return judged.withColumnRenamed("id", "doc_id")


def held_out(doc_id) -> F.Column:
    """Whether a document is set aside for testing what was learned: a third of all, by a hash of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables, "documents")
    model = language.fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    return language.add_language(docs, model, keep=[F.col("doc_id"), held_out(F.col("doc_id")).alias("held_out")])


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens: where each piece lies, and a checksum of its ids."""
    pieces = packing.pack(read_table(spark, tables, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """A verdict for the url of every page, by host rules and learned path templates."""
    return url_filter.judge_urls(read_table(spark, tables, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the class of near-duplicates it belongs to and whether it is the one to keep."""
    classes = near_dedup.near_duplicate_classes(read_table(spark, tables, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id", "kept")


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, which one stays of those with the same text."""
    report = exact_dedup.duplicate_report(read_table(spark, tables, "documents"))
    return report.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as it is read back from WARC archives with an index."""
    written, indexed = fresh_state_location(spark, "archives"), fresh_state_location(spark, "indexed-archives")
    warc.write_archives(read_table(spark, tables, "pages"), written)
    warc.normalise_archives(spark, written, indexed)
    page = lambda record_id: F.regexp_extract(record_id, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return warc.read_records(spark, indexed).select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(warc.payload_digest(F.col("payload")), "payload_digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return vector_search.nearest(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by weight."""
    report = mixing.mixture_report(read_table(spark, tables, "documents"), SOURCE_WEIGHTS)
    return report.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                         (F.col("size") * F.col("times")).alias("taken"))


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and its rank if it is drawn for that."""
    ranks = resampling.importance_ranks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return ranks.withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """A shard and a slot for every document: 16 shards of even row counts, with equal texts together."""
    shards = sharding.assign_shards(read_table(spark, tables, "documents"), shards=16)
    return shards.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def verified_documents(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Whether ``copies`` hold every document of ``docs`` unchanged, by a manifest of ``docs``."""
    checked = manifest.check_copies(manifest.build_manifest(docs), copies)
    return checked.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"),
                          "folded_root", "verified")
