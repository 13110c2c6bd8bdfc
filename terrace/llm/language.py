"""Language identification with a string kernel.

A text is the set of letter n-grams it holds, of several lengths at once. The kernel of two texts is the
number of n-grams they share, divided by the geometric mean of their set sizes. Each text is compared with
a few landmark texts only (Nystroem's approximation), and one kernel ridge regression per language turns
these similarities into scores. For a batch of texts both steps are matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.words import in_parts

UNKNOWN = "und"


@dataclass(frozen=True)
class KernelSettings:
    """orders: n-gram lengths. slots: hashed n-grams that are told apart. per_language: labelled texts to
    learn from, at most, for each language. landmarks: texts among them that others are compared with, for
    each language. most: landmarks of all languages together, which bounds the memory; with many languages each
    has fewer landmarks and, in proportion, fewer texts. ridge: strength of the regularisation. sharpness: scales scores to probabilities."""
    orders: tuple[int, ...] = (1, 2, 3)
    slots: int = 1 << 14
    per_language: int = 400
    landmarks: int = 32
    most: int = 2048
    ridge: float = 1e-3
    sharpness: float = 5.0


    def shared_by(self, languages: int) -> KernelSettings:
        """These settings with the numbers that each of so many languages gets."""
        landmarks = max(1, min(self.landmarks, self.most // max(languages, 1)))
        return replace(self, landmarks=landmarks, per_language=max(1, self.per_language * landmarks // self.landmarks))


# Texts whose n-gram sets are held as numbers at a time; a set takes four bytes for each slot then.
SLICE = 128


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else 0."""
    return np.array([k if chr(k).isalpha() else 0 for k in range(0x110000)], np.uint32)


def ngram_slots(text: str, settings: KernelSettings) -> np.ndarray:
    """The slot of each n-gram of a text, with repeats. Case does not count, and what stands between words
    counts as one space."""
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not codes.any():
        return np.empty(0, np.int64)
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
    slots, gram = [], np.zeros(len(codes), np.uint32)
    shift = np.uint32(32 - int(settings.slots).bit_length() + 1)
    for n in range(1, max(settings.orders) + 1):
        gram = gram[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:]
        if n in settings.orders:
            mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x9E3779B1) + np.uint32(n * 0x85EBCA6B & 0xFFFFFFFF)
            slots.append((mixed * np.uint32(0xC2B2AE35)) >> shift)
    return np.concatenate(slots)


def presence(texts: list[str | None], settings: KernelSettings) -> np.ndarray:
    """A row per text with 1 for every n-gram that occurs in it."""
    matrix = np.zeros((len(texts), settings.slots), np.float32)
    for row, text in zip(matrix, texts):
        if text:
            row[ngram_slots(text, settings)] = 1
    return matrix


def kernel(sets: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams of each pair, divided by the geometric mean of their numbers."""
    sizes = np.maximum(sets.sum(1), 1)[:, None] * np.maximum(landmarks.sum(1), 1)[None, :]
    return (sets @ landmarks.T) / np.sqrt(sizes)


@dataclass(frozen=True)
class LanguageModel:
    """Landmark texts as n-gram sets and the weight of each for every language."""
    settings: KernelSettings
    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, sets: np.ndarray, labels: list[str], settings: KernelSettings) -> LanguageModel:
        """Learn from n-gram sets, a row of 0 and 1 each, and their languages."""
        return cls.fit_packed(np.packbits(sets.astype(bool), axis=1), labels, settings)

    @classmethod
    def fit_packed(cls, sets: np.ndarray, labels: list[str], settings: KernelSettings) -> LanguageModel:
        """`fit` for sets whose numbers are packed into bits; they are unpacked a slice at a time."""
        languages, labels = tuple(sorted(set(labels))), np.array(labels)
        chosen = np.concatenate([np.flatnonzero(labels == name)[:settings.landmarks] for name in languages])
        unpacked = lambda rows: np.unpackbits(rows, axis=1).astype(np.float32)
        landmarks = unpacked(sets[chosen])
        similar = np.concatenate([kernel(unpacked(sets[k:k + SLICE]), landmarks) for k in range(0, len(sets), SLICE)]).astype(float)
        among = kernel(landmarks, landmarks).astype(float)
        target = np.where(labels[:, None] == np.array(languages)[None, :], 1.0, -1.0)
        # Languages count alike, however many texts each of them has.
        share = 1 / np.array([(labels == name).sum() for name in labels])
        gram = (similar * share[:, None]).T @ similar + settings.ridge * among
        weights = np.linalg.solve(gram + 1e-9 * np.eye(len(gram)), (similar * share[:, None]).T @ target)
        return cls(settings, languages, landmarks, weights.astype(np.float32))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The most likely language of each text and its probability; ``und`` and 0 without a letter."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        sets = presence(texts, self.settings)
        scores = np.exp(self.settings.sharpness * np.clip(kernel(sets, self.landmarks) @ self.weights, -2, 2))
        best, known = scores.argmax(1), sets.any(1)
        share = np.where(known, scores.max(1) / scores.sum(1), 0.0)
        return [self.languages[k] if is_text else UNKNOWN for k, is_text in zip(best, known)], share.tolist()


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  settings: KernelSettings = KernelSettings()) -> LanguageModel:
    """Learn from a sample of the labelled rows; rows without a label or a letter are left out.

    Of each language about ``per_language`` different texts are drawn by a hash of the text, so reruns agree;
    a text counts once, however many copies it has. Only the n-gram sets, of a fixed size each, come to the
    driver. Without any labelled row every text will be ``und``.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter(
        "lang is not null and text is not null")
    different = F.approx_count_distinct(F.xxhash64("text")).alias("n")
    counts = {r["lang"]: max(r["n"], 1) for r in rows.groupBy("lang").agg(different).collect()}
    if not counts:
        return LanguageModel(settings, (), np.empty((0, settings.slots), np.float32), np.empty((0, 0), np.float32))
    settings = settings.shared_by(len(counts))
    rate = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, settings.per_language / n)])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, SLICE):
            found = np.packbits(presence(batch.column(1).to_pylist(), settings).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row.tobytes() for row in found], pa.binary())], ["lang", "grams"])

    drawn = rows.filter(draw < F.element_at(rate, F.col("lang")))
    sample = (drawn.groupBy("lang", F.xxhash64("text")).agg(F.first("text").alias("text")).select("lang", "text").mapInArrow(sets, "lang string, grams binary")
              .distinct().toPandas().sort_values(["lang", "grams"]))
    found = np.frombuffer(b"".join(sample["grams"]), np.uint8).reshape(len(sample), settings.slots // 8)
    some = found.any(1)
    return LanguageModel.fit_packed(found[some], sample["lang"][some].tolist(), settings)


def keep_languages(docs: DataFrame, model: LanguageModel, text: str = "text", least_score: float = 0.3,
                   least_lift: float = 1.2, batch: int = SLICE) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the learned languages, with at least the given score.

    A score is a share among all learned languages and falls with their number, so ``least_lift`` times an even
    share is enough. Null texts and those without a letter go. A model that learned no language tells nothing against
    a text, so all others stay then.
    """
    if not model.languages:
        return docs.filter(F.col(text).rlike(r"\p{L}"))
    bar = min(least_score, least_lift / max(len(model.languages), 1))
    place, shipped = docs.columns.index(text), docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, rows.num_rows, batch):
                part = rows.slice(start, batch)
                languages, scores = shipped.value.predict(part.column(place).to_pylist())
                yield part.filter(pa.array([name != UNKNOWN and s >= bar for name, s in zip(languages, scores)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def add_language(docs: DataFrame, model: LanguageModel, keep: list[Column], text: str = "text",
                 batch: int = SLICE) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score``, the probability of the language.

    Whole texts are read; ``und`` with score 0 stands for a null text or one without a letter.
    """
    kept = docs.select(*keep, F.col(text).alias("_scored_text"))
    fields = kept.schema.fields[:-1]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["lang_pred string", "score double"])
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, rows.num_rows, batch):
                part = rows.slice(start, batch)
                languages, scores = shipped.value.predict(part.column(part.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                    names=[f.name for f in fields] + ["lang_pred", "score"])

    return kept.mapInArrow(score, schema)
