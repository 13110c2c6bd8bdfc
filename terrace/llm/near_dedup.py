"""Near-duplicate documents by DartMinHash signatures.

A document is the set of its runs of five words, each with a weight. For every such element, darts fall at
random, hashed places of the strip above it; a dart counts if it hits below the element's weight. Each dart
has a rank and belongs to one coordinate of the signature, which keeps its earliest dart. Two documents agree
in a coordinate with a probability equal to their weighted Jaccard similarity, and the work hardly grows with
the length of the signature.

Documents that agree in a whole band of coordinates meet in a bucket. Buckets are not expanded into pairs:
every member is compared with the bucket's hub, by their full sets, and linked documents form classes. Only
buckets that still hold several classes are compared in full, in blocks, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.common import free_names, lookup, saved
from terrace.llm.components import connected_components
from terrace.llm.words import hash_words, in_parts, mix, shingle_hashes

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
FRACTION = 1 << 24
# Members of a bucket that are compared with each other at a time, on average.
BLOCK = 256
# Distribution of the number of darts in a cell: Poisson with mean 1.
DARTS = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))


@dataclass(frozen=True)
class NearSettings:
    """words: length of the runs compared. similarity: least Jaccard similarity of near-duplicates.
    bands, rows: shape of the signature. A pair of similarity s shares a bucket with probability
    1 - (1 - s ** rows) ** bands, here 0.999 at 0.8."""
    words: int = 5
    similarity: float = 0.8
    bands: int = 24
    rows: int = 6


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates for distinct ``elements`` with positive weights."""
    signature = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    units = np.ceil(weights).astype(np.int64)
    which = np.repeat(np.arange(len(elements)), units)
    unit = np.arange(len(which)) - np.repeat(np.cumsum(units) - units, units)
    cells = mix(elements[which] + unit.astype(np.uint64) * GOLDEN)
    room = weights[which] - unit
    # So many darts leave each coordinate empty with a probability of about e ** -2 / size.
    reach = (np.log(size) + 2) * size / weights.sum()
    while True:
        slabs = np.arange(int(np.ceil(reach)), dtype=np.uint64)
        cell = mix((cells[None, :] ^ mix(slabs + np.uint64(1))[:, None]).ravel())
        count = np.searchsorted(DARTS, (cell >> np.uint64(11)) / float(1 << 53))
        thrown = np.repeat(np.arange(len(cell)), count)
        turn = np.arange(len(thrown)) - np.repeat(np.cumsum(count) - count, count)
        dart = mix(cell[thrown] + (turn + 1).astype(np.uint64) * GOLDEN)
        slab, moment = thrown // len(cells), (dart >> np.uint64(40))
        place = mix(dart)
        hit = ((place >> np.uint64(40)) / FRACTION < room[thrown % len(cells)]) & (slab + moment / FRACTION < reach)
        dart, place = dart[hit], place[hit]
        # Rank first, then bits that tell darts of one rank apart.
        rank = (slab[hit].astype(np.uint64) << np.uint64(44)) | (moment[hit] << np.uint64(20)) | (dart & np.uint64(0xFFFFF))
        np.minimum.at(signature, ((place & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64), rank)
        if signature.max() != np.iinfo(np.uint64).max:
            return signature
        reach *= 2


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """One hash for the coordinates of each band."""
    total = np.arange(bands, dtype=np.uint64)
    for column in signature.reshape(bands, -1).T:
        total = mix(total * GOLDEN + column)
    return total


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of runs, the same in any order."""
    return int(mix(np.array([np.sum(shingles * GOLDEN, dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _sketches(docs: DataFrame, settings: NearSettings) -> DataFrame:
    """``id``, ``text_key``, ``node`` (the document's set of runs), ``runs`` (its size) and ``buckets``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            words, nodes, runs, buckets = hash_words(batch.column("text")), [], [], []
            for low, high in zip(words.bounds[:-1], words.bounds[1:]):
                shingles = shingle_hashes(words.hashes[low:high], settings.words)
                runs.append(len(shingles))
                nodes.append(_set_id(shingles) if len(shingles) else None)
                signature = dart_signature(shingles, np.ones(len(shingles)), settings.bands * settings.rows) if len(shingles) else None
                buckets.append([] if signature is None else band_hashes(signature, settings.bands).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(nodes, pa.int64()), pa.array(runs, pa.int32()),
                 pa.array(buckets, pa.list_(pa.int64()))], ["id", "text_key", "node", "runs", "buckets"])

    return saved(docs.mapInArrow(sketch, "id long, text_key long, node long, runs int, buckets array<long>"))


def _full_sets(docs: DataFrame, sketches: DataFrame, nodes: DataFrame, settings: NearSettings) -> DataFrame:
    """``node`` and ``grams``, its runs as 32-bit hashes, read from one document for each of ``nodes``."""
    first = F.min(F.struct("id", "text_key"))
    one = saved(sketches.join(nodes, "node", "left_semi").groupBy("node").agg(first.alias("one")).select(
        F.col("one.id").alias("one_id"), F.col("one.text_key").alias("one_key")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            words, nodes, grams = hash_words(batch.column(0)), [], []
            for low, high in zip(words.bounds[:-1], words.bounds[1:]):
                shingles = shingle_hashes(words.hashes[low:high], settings.words)
                nodes.append(_set_id(shingles))
                grams.append(np.unique(shingles.astype(np.uint32)).view(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(grams, pa.list_(pa.int32()))],
                                             ["node", "grams"])

    chosen = docs.join(lookup(one), F.col("id").eqNullSafe(F.col("one_id")) & (F.col("text_key") == F.col("one_key")))
    return saved(chosen.select("text").mapInArrow(sets, "node long, grams array<int>"))


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those pairs (``high``, ``low``) whose sets have at least the given Jaccard similarity."""
    shared = F.size(F.array_intersect("grams", "other_grams"))
    union = F.size("grams") + F.size("other_grams") - shared
    return (pairs.join(sets.withColumnRenamed("node", "high"), "high")
            .join(sets.select(F.col("node").alias("low"), F.col("grams").alias("other_grams")), "low")
            .filter(shared >= F.lit(similarity) * union).select("high", "low").distinct())


def similar_in_block(block: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of a block that lie in different components and are similar enough.

    Shared runs are counted by products of presence matrices, a slice of runs at a time; runs that only one
    document has are left out.
    """
    grams = block["grams"].combine_chunks()
    sizes = np.diff(grams.offsets.to_numpy())
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, run, times = np.unique(grams.flatten().to_numpy(), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    common = times[run] > 1
    owner, run = owner[common], number[run[common]]
    order = np.argsort(run, kind="stable")
    owner, run = owner[order], run[order]
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    for low in range(0, int(run[-1]) + 1 if len(run) else 0, 4096):
        part = slice(*np.searchsorted(run, [low, low + 4096]))
        present = np.zeros((len(sizes), 4096), np.float32)
        present[owner[part], run[part] - low] = 1
        shared += present @ present.T
    component = block["component"].to_numpy()
    alike = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared)
    return np.nonzero(np.triu(alike & (component[:, None] != component[None, :])))


def _remaining_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """All links between different components of a bucket (``bucket``, ``node``, ``component``).

    A bucket is cut into parts of about BLOCK members, and each two parts meet in a task of their own.
    """
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).withColumnRenamed("bucket", "its_bucket")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    dealt = (members.join(sizes, F.col("bucket") == F.col("its_bucket")).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("bucket", F.least("own", "other").alias("part"), F.greatest("own", "other").alias("part_too"),
                     "node", "component"))

    def compare(block: pa.Table) -> pa.Table:
        node = block["node"].to_numpy()
        first, second = similar_in_block(block, similarity)
        return pa.table({"high": np.maximum(node[first], node[second]), "low": np.minimum(node[first], node[second])})

    return (dealt.join(sets, "node").groupBy("bucket", "part", "part_too")
            .applyInArrow(compare, "high long, low long").distinct())


def _named(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members with their ``component``, of those buckets that hold more than one."""
    named = members.join(lookup(components), "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = (named.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
               .filter("least != most").select("bucket"))
    return named.join(several, "bucket", "left_semi")


def _classes(docs: DataFrame, sketches: DataFrame, settings: NearSettings) -> DataFrame:
    """``node`` and ``component`` for all nodes that have a near-duplicate."""
    placed = sketches.select("node", "runs", F.explode("buckets").alias("bucket"))
    shared = (placed.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most"))
              .filter("least != most").select("bucket"))
    members = saved(placed.join(lookup(saved(shared)), "bucket", "left_semi").distinct())
    sets = _full_sets(docs, sketches, members.select("node").distinct(), settings)

    # The hub of a bucket is the member that shares most buckets with others: the centre of its copies.
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    weight = members.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = saved(members.join(weight, "node").groupBy("bucket")
                 .agg(F.max(F.struct("weight", "node", "runs")).alias("hub")).select("bucket", "hub.node", "hub.runs")
                 .toDF("bucket", "hub", "hub_runs"))
    near_size = F.least("runs", "hub_runs") >= settings.similarity * F.greatest("runs", "hub_runs")
    pairs = (members.join(hubs, "bucket").filter((F.col("node") != F.col("hub")) & near_size)
             .select(F.greatest("node", "hub").alias("high"), F.least("node", "hub").alias("low")).distinct())
    links = saved(_similar(pairs, sets, settings.similarity))
    components = saved(connected_components(links))

    # Hubs have met all others. What is left of buckets with several components is compared in full.
    others = members.join(hubs.select("bucket", F.col("hub").alias("node")), ["bucket", "node"], "left_anti")
    rest = saved(_named(others, components))
    if rest.isEmpty():
        return components
    more = saved(_remaining_links(rest, sets, settings.similarity))
    return components if more.isEmpty() else saved(connected_components(links.unionByName(more)))


def _rows(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    text = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def near_duplicate_classes(docs: DataFrame, settings: NearSettings = NearSettings(), text: str = "text",
                           doc_id: str = "doc_id") -> DataFrame:
    """For every row: ``id``, ``text_key`` (a hash of the text), ``class_id`` and ``kept``.

    A class holds all documents linked by a similarity of at least ``settings.similarity``, directly or
    through others; its id is its smallest document id, and that document is kept. A text without a word,
    or null, is like no other and forms a class of its own.
    """
    rows = _rows(docs, text, doc_id)
    sketches = _sketches(rows, settings)
    components = _classes(rows, sketches, settings)
    named = (sketches.select("id", "text_key", "node").join(lookup(components), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")).alias("first")
    least = saved(named.filter("component is not null").groupBy("component").agg(first, F.count(F.lit(1)).alias("n"))
                  .filter("n > 1").select("component", "first"))
    joined = named.join(lookup(least), "component", "left")
    alone = F.col("first").isNull()
    return joined.select("id", "text_key", F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("class_id"),
                         (alone | (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_key") == F.col("first.text_key")))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, settings: NearSettings = NearSettings(), text: str = "text",
                         doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each class. Rows that repeat both id and text stay or go together."""
    dropped = near_duplicate_classes(docs, settings, text, doc_id).filter("not kept")
    its_id, its_key = free_names(docs, "_dropped_id", "_dropped_key")
    dropped = saved(dropped.select(F.col("id").alias(its_id), F.col("text_key").alias(its_key)).distinct())
    same = (F.xxhash64(F.coalesce(F.col(text), F.lit(""))) == F.col(its_key)) & F.col(doc_id).cast("long").eqNullSafe(F.col(its_id))
    return docs.join(lookup(dropped), same, "left_anti")
