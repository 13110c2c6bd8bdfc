"""Drawing documents that resemble a target corpus.

Runs of one and two words are counted in hashed buckets, over all documents and over the target texts. A bucket
that is more common in the target has a positive gain, and a document's weight is the mean gain of its runs.
Random noise from a hash of the id is added to the weight (the Gumbel trick), so that taking the highest sums is
a draw without replacement in which likelier documents come more often. Reruns agree.

The tokenizers library splits the texts. A run is the passage from the start of its first word to the end of
its last, so it is cut out by two offsets, and its bucket is a checksum of that passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from terrace.llm.common import free_names, saved
from terrace.operators.ordering import numbered
from terrace.llm.words import in_parts

# What stands between words: all of ASCII but digits and small letters (texts are in lower case).
BETWEEN_WORDS = r"[\x00-/:-`{-\x7F]+"

# Characters split at a time: the splitter's time per character grows with the length of what it is given.
PASSAGE = 1000


@dataclass(frozen=True)
class ResamplingSettings:
    """longest: words in a run, at most. buckets: hashed runs that are told apart (up to 65,536). least_words:
    shorter documents are never drawn. percent: share of the others that is drawn. seed: of the noise."""
    longest: int = 2
    buckets: int = 10_000
    least_words: int = 20
    percent: int = 25
    seed: int = 7


def word_offsets(text: str, splitter: pre_tokenizers.PreTokenizer) -> list[tuple[int, int]]:
    """Start and end of each word of a text in which single spaces separate words."""
    offsets, at = [], 0
    while at < len(text):
        end = text.find(" ", at + PASSAGE)
        end = len(text) if end < 0 else end
        offsets += [(at + first, at + last) for _, (first, last) in splitter.pre_tokenize_str(text[at:end])]
        at = end
    return offsets


def run_buckets(text: str, splitter: pre_tokenizers.PreTokenizer, settings: ResamplingSettings) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each of its runs, repeats included."""
    offsets, data = word_offsets(text, splitter), text.encode("utf-8", "surrogatepass")
    if len(data) == len(text):  # characters are bytes
        checksums = [crc32(data[first:last]) for n in range(settings.longest)
                     for (first, _), (_, last) in zip(offsets, offsets[n:])]
    else:
        checksums = [crc32(text[first:last].encode("utf-8", "surrogatepass")) for n in range(settings.longest)
                     for (first, _), (_, last) in zip(offsets, offsets[n:])]
    return len(offsets), (np.array(checksums, np.uint32) % settings.buckets).astype(np.uint16)


def hashed_runs(texts: DataFrame, settings: ResamplingSettings) -> DataFrame:
    """``id``, ``words`` and ``runs`` (the buckets, two bytes each) of a table of ids and texts."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = pre_tokenizers.Split(Regex(BETWEEN_WORDS), "removed")
        for batch in in_parts(batches):
            spaced = pc.replace_substring_regex(pc.ascii_lower(batch.column(1).fill_null("")), BETWEEN_WORDS, " ")
            found = [run_buckets(text.as_py(), splitter, settings) for text in spaced]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([runs.tobytes() for _, runs in found], pa.binary())], ["id", "words", "runs"])

    return texts.mapInArrow(split, "id long, words long, runs binary")


def bucket_counts(runs: DataFrame, settings: ResamplingSettings) -> np.ndarray:
    """How many runs each bucket holds: a histogram per task, summed by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(settings.buckets, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_py(), np.uint16), minlength=settings.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(settings.buckets, np.int64)
    for row in runs.select("runs").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    all_corpus, all_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(runs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``id``, ``words``, ``n_features`` and ``weight``, the floored mean gain of a document's runs."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(row.as_py(), np.uint16) for row in batch.column(2)]
            weights = [int(gains[row].sum()) // len(row) if len(row) else 0 for row in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(row) for row in found], pa.int64()),
                 pa.array(weights, pa.int64())], ["id", "words", "n_features", "weight"])

    return runs.mapInArrow(score, "id long, words long, n_features long, weight long")


def importance_ranks(docs: DataFrame, target: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     target_text: str = "text", settings: ResamplingSettings = ResamplingSettings()) -> DataFrame:
    """Every row of ``docs`` with its likeness to the texts of ``target`` and its rank in the draw.

    Returns ``id``, ``n_features``, ``weight``, ``score`` and ``rank``, which counts from 1 and is null for rows
    that are not drawn. Equal scores are drawn in the order of ids, null last; repeated rows are drawn each for
    itself. Null and empty texts have no runs and the weight 0. With an empty target all weights follow from the
    corpus alone.
    """
    runs = saved(hashed_runs(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")), settings))
    wanted = hashed_runs(target.select(F.lit(0).cast("long").alias("id"), F.col(target_text).alias("text")), settings)
    weighed = weigh(runs, bucket_gains(bucket_counts(runs, settings), bucket_counts(wanted, settings)))
    key = F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))
    scored = weighed.select("id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                            (F.col("words") >= settings.least_words).alias("eligible"))
    ranked = numbered(scored, "place", F.desc("eligible"), F.desc("score"), F.asc_nulls_last("id"))
    drawn = runs.filter(F.col("words") >= settings.least_words).count() * settings.percent // 100
    return ranked.select("id", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that are drawn, with their own columns; rows with equal ids go together."""
    drawn, = free_names(docs, "_drawn")
    ranks = importance_ranks(docs, target, text, doc_id, **options).filter("rank is not null")
    return docs.join(ranks.select(F.col("id").alias(drawn)), F.col(doc_id).cast("long").eqNullSafe(F.col(drawn)), "left_semi")
