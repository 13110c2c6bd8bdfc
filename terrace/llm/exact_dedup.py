"""Exact de-duplication that keeps very frequent texts out of the shuffle.

Texts are compared by the SHA-256 of the text without white space. A Misra-Gries summary per task,
merged by a grouped sum, finds every digest that may make up a noticeable share of all rows. There are
fewer of these than counters in a summary, so the row that stays for each of them is found by an
ordinary aggregate and broadcast, and their other copies are settled where they were read. All
remaining digests are rare enough for a shuffle by digest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.common import free_names, saved

# Characters left out of the comparison: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Counters in a Misra-Gries summary: digests with more than 2 / COUNTERS of all rows are always found.
COUNTERS = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of the text without white space; null counts as an empty text."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256))


def misra_gries(counts: Counter, batch: Counter, counters: int) -> Counter:
    """Merge the counts of a batch into a summary of at most ``counters`` values.

    Each value's count falls short of its true one by at most the total divided by ``counters`` + 1.
    """
    merged = counts + batch
    if len(merged) > counters:
        least = sorted(merged.values(), reverse=True)[counters]
        merged = Counter({value: n - least for value, n in merged.items() if n > least})
    return merged


def frequent_values(rows: DataFrame, column: str, counters: int = COUNTERS) -> DataFrame:
    """Every value held by more than 2 / ``counters`` of the rows, and fewer than ``counters`` in all."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, total = Counter(), 0
        for batch in batches:
            values = batch.column(0).value_counts()
            total += batch.num_rows
            summary = misra_gries(summary, Counter(dict(zip(
                values.field(0).to_pylist(), values.field(1).to_pylist()))), counters)
        yield pa.RecordBatch.from_pydict(
            {"value": [None, *summary], "n": [total, *summary.values()]},
            schema=pa.schema([("value", pa.binary()), ("n", pa.int64())]))

    merged = saved(rows.select(column).mapInArrow(summarise, "value binary, n long")
                   .groupBy("value").agg(F.sum("n").alias("n")))
    total = merged.filter("value is null").agg(F.sum("n")).first()[0] or 0
    return merged.filter(F.col("value").isNotNull() & (F.col("n") * counters > total)).select(
        F.col("value").alias(column))


def _winner() -> Column:
    """Orders rows of equal texts: most characters first, then the smallest id; ids may be null."""
    return F.struct("chars", F.bitwise_not("id").alias("id_rank"), F.bitwise_not("row_no").alias("row_rank"))


def duplicate_report(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     counters: int = COUNTERS) -> DataFrame:
    """For every row of ``docs``: which row stays for its text.

    Returns ``id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. Of equal texts the longest as
    written stays, then the smallest id; a null id comes last. Of repeated rows exactly one is kept.
    """
    rows = saved(docs.select(F.col(doc_id).cast("long").alias("id"), text_digest(F.col(text)).alias("digest"),
                             F.coalesce(F.length(text), F.lit(0)).alias("chars"))
                 .withColumn("row_no", F.monotonically_increasing_id()))
    frequent = F.broadcast(frequent_values(rows, "digest", counters))
    best = F.max(_winner())
    winners = (rows.join(frequent, "digest", "left_semi").groupBy("digest")
               .agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")))
    common = rows.join(F.broadcast(saved(winners)), "digest")
    same = Window.partitionBy("digest")
    rare = (rows.join(frequent, "digest", "left_anti")
            .withColumns({"best": best.over(same), "group_size": F.count(F.lit(1)).over(same)}))
    return common.unionByName(rare).select(
        "id", F.bitwise_not("best.id_rank").alias("keep_id"), "group_size",
        (F.col("row_no") == F.bitwise_not("best.row_rank")).alias("kept"), "digest")


def drop_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    counters: int = COUNTERS) -> DataFrame:
    """``docs`` with one row for each distinct text (white space aside), chosen as in `duplicate_report`.

    Copies of frequent texts are dropped before the shuffle; the rest meet by digest.
    """
    digest, chars, best, place = free_names(docs, "_digest", "_chars", "_best", "_place")
    rows = docs.withColumns({digest: text_digest(F.col(text)), chars: F.coalesce(F.length(text), F.lit(0))})
    key = F.struct(F.col(chars), F.bitwise_not(F.col(doc_id).cast("long")).alias("id_rank"))
    keys = saved(rows.select(digest, key.alias(best)))
    winners = F.broadcast(saved(keys.join(F.broadcast(frequent_values(keys, digest, counters)), digest, "left_semi")
                                .groupBy(digest).agg(F.max(best).alias(best))))
    order = Window.partitionBy(digest).orderBy(F.col(chars).desc(), F.col(doc_id).asc_nulls_last())
    return (rows.join(winners, digest, "left")
            .filter(F.col(best).isNull() | F.col(best).eqNullSafe(key))
            .withColumn(place, F.row_number().over(order)).filter(F.col(place) == 1)
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
