"""Judging document quality by hierarchical empirical Bayes.

A classifier reads each text and gives evidence for good quality, as a log odds ratio that leaves out how
common good documents are. That comes from where the document was found: the share of good documents of its
host and of the path within it. Shares are estimated from the documents' own evidence by grouped sums. A
place with few documents is drawn towards the one above it, as strongly as places of its kind differ little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.common import lookup, saved
from terrace.llm.words import hash_words, in_parts

# Kinds of bytes that are counted: 0 letters, 1 capitals, 2 digits, 3 white space, 4 sentence marks,
# 5 other symbols, 6 bytes of characters beyond ASCII.
KIND = np.array([6 if k >= 128 else 0 if chr(k).islower() else 1 if chr(k).isupper() else 2 if chr(k).isdigit()
                 else 3 if chr(k).isspace() else 4 if chr(k) in ".,;:?'\"-()" else 5 for k in range(256)])
FEATURES = 10


@dataclass(frozen=True)
class QualitySettings:
    """sample: labelled documents of each class to learn from, at most about. ridge: regularisation of the
    classifier. rounds: times the shares are estimated anew. keep_from: probability from which to keep."""
    sample: int = 5000
    ridge: float = 1e-3
    rounds: int = 2
    keep_from: float = 0.5


def text_features(texts: pa.Array) -> np.ndarray:
    """Surface features of each text: shares of kinds of bytes, and how long and how varied its words are."""
    words, rows = hash_words(texts), []
    for text, low, high in zip(texts, words.bounds[:-1], words.bounds[1:]):
        data = np.frombuffer(text.as_buffer() or b"" if text.is_valid else b"", np.uint8)
        shares = np.bincount(KIND[data], minlength=7) / max(1, len(data))
        n = high - low
        length = (words.ends[low:high] - words.starts[low:high]).sum() / max(1, n)
        varied = len(np.unique(words.hashes[low:high])) / max(1, n) ** 0.9
        rows.append([*np.sqrt(shares), np.log1p(n), np.log1p(length), np.log(varied + 0.01)])
    return np.array(rows).reshape(-1, FEATURES)


def _expanded(features: np.ndarray) -> np.ndarray:
    """A constant, the features, their squares and products."""
    i, j = np.triu_indices(features.shape[1])
    return np.hstack([np.ones((len(features), 1)), features, features[:, i] * features[:, j]])


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression over standardised features; its scores leave out how common good texts are."""
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, good: np.ndarray, ridge: float) -> QualityModel:
        if not len(good) or good.min() == good.max():  # nothing to tell apart: no evidence either way
            return cls(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(1 + FEATURES + FEATURES * (FEATURES + 1) // 2))
        centre, scale = features.mean(0), features.std(0) + 1e-6
        x = _expanded(np.clip((features - centre) / scale, -8, 8))
        # Both classes weigh the same, so the score is the evidence of the text alone.
        share = np.where(good, 0.5 / good.sum(), 0.5 / (~good).sum())
        weights = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            gradient = x.T @ (share * (p - good)) + ridge * weights
            curve = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
            weights = weights - np.linalg.solve(curve, gradient)
        return cls(centre, scale, weights)

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return np.clip(_expanded(np.clip((features - self.centre) / self.scale, -8, 8)) @ self.weights, -8, 8)


def _features(rows: DataFrame, schema: str, finish) -> DataFrame:
    """Hand each batch (its last column the text) with its features to ``finish``, which returns the columns."""
    names = [f.split()[0] for f in schema.split(", ")]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = finish(text_features(batch.column(batch.num_columns - 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names)

    return rows.mapInArrow(task, schema)


def fit_quality(docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()) -> QualityModel:
    """Learn from a sample of the labelled documents.

    ``docs``: ``doc_id`` and ``text``; ``labels``: ``doc_id`` and ``quality`` (1 good, 0 not). Contradicting
    labels of one document, missing ones and null texts are left out. The sample is drawn by a hash of the id.
    """
    clear = (labels.filter("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).filter("quality = most"))
    counts = {r["quality"]: r["count"] for r in clear.groupBy("quality").count().collect()}
    rate = F.coalesce(*[F.when(F.col("quality") == q, settings.sample / n) for q, n in counts.items()], F.lit(0.0))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = saved(clear.filter(draw < rate).select("doc_id", (F.col("quality") > 0).alias("good")))
    rows = docs.filter("text is not null").join(lookup(sample), "doc_id").select("doc_id", "good", "text")
    found = _features(rows, "doc_id long, good boolean, features array<double>",
                      lambda x: pa.array(list(x), pa.list_(pa.float64()))).toPandas().sort_values("doc_id")
    features = np.array(found["features"].tolist()).reshape(-1, FEATURES)
    return QualityModel.fit(features, found["good"].to_numpy(bool), settings.ridge)


def _logit(share: Column) -> Column:
    share = F.least(F.greatest(share, F.lit(0.001)), F.lit(0.999))
    return F.log(share / (1 - share))


def _shares(documents: DataFrame, levels: list[str], overall: float) -> tuple[DataFrame, float]:
    """One round: the share of good documents of every place of the lowest level, and overall.

    ``documents`` has ``evidence``, the levels' columns and ``share``, the present estimate of its place.
    """
    good = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("share")))))
    places = saved(documents.groupBy(*levels).agg(F.count(F.lit(1)).alias("n"), F.sum(good).alias("good")))
    overall = places.agg((F.sum("good") + overall) / (F.sum("n") + 1)).first()[0]
    above = None
    for depth in range(1, len(levels) + 1):
        key = levels[:depth]
        here = places.groupBy(*key).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if above is None:
            here = here.withColumn("prior", F.lit(overall))
        else:
            same = [F.col(c).eqNullSafe(F.col(f"above_{c}")) for c in key[:-1]]
            here = here.join(above, same).drop(*[f"above_{c}" for c in key[:-1]])
        here = saved(here)
        # Variance between places beyond that of the counts; the less, the more documents the prior is worth.
        rate, spread = F.col("good") / F.col("n"), F.col("prior") * (1 - F.col("prior"))
        spare = here.agg(F.sum(F.col("n") * (rate - F.col("prior")) ** 2 - spread).alias("between"),
                         F.sum("n").alias("n"), F.avg(spread).alias("within")).first()
        between = max((spare["between"] or 0.0) / max(spare["n"] or 0, 1), 1e-6)
        worth = min(max((spare["within"] or 0.0) / between - 1, 1.0), 1000.0)
        share = (F.col("good") + worth * F.col("prior")) / (F.col("n") + worth)
        above = here.select(*[F.col(c).alias(f"above_{c}") for c in key], share.alias("prior"))
    return saved(above.withColumnRenamed("prior", "share")), overall


def judge_quality(docs: DataFrame, model: QualityModel, host: Column, path: Column,
                  settings: QualitySettings = QualitySettings(), text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """For every row: ``id``, ``evidence`` (of the text), ``site_share`` (good documents where it was found),
    ``probability`` of good quality and ``kept``. A null or empty text is never kept; null places are one place."""
    levels = ["host", "path"]
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), host.cast("string").alias("host"),
                       path.cast("string").alias("path"), (F.length(F.trim(F.coalesce(F.col(text), F.lit("")))) > 0).alias("written"),
                       F.col(text).alias("text"))
    scored = saved(_features(rows, "id long, host string, path string, written boolean, evidence double",
                             lambda x: pa.array(model.evidence(x), pa.float64())))
    overall, placed = 0.5, scored.withColumn("share", F.lit(0.5))
    for _ in range(settings.rounds):
        places, overall = _shares(placed.filter("written"), levels, overall)
        same = [F.col(c).eqNullSafe(F.col(f"above_{c}")) for c in levels]
        placed = (scored.join(lookup(places), same, "left").drop(*[f"above_{c}" for c in levels])
                  .withColumn("share", F.coalesce("share", F.lit(overall))))
    probability = F.when(F.col("written"), 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("share")))))).otherwise(0.0)
    return (placed.withColumn("probability", probability)
            .select("id", "evidence", F.col("share").alias("site_share"), "probability",
                    (F.col("probability") >= settings.keep_from).alias("kept")))
