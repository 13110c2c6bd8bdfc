"""A manifest that proves what a set of documents holds, down to each document.

Every document has a hash over its fields, its leaf. The leaves of a source, in the order of ids, form a tree in
which three neighbours hash to one parent, and the roots of the sources form one more such tree. Its root names the
whole set. Whoever has a document and the hashes of its neighbours on the way up, its proof, can compute the root
again: it comes out the same only if the document is unchanged.

A tree is built in blocks of SPAN neighbours. A block keeps each of its levels as one string of hashes, so
parents are hashes of its fixed-width parts, and a node's neighbours stand right before and after it. The roots of
the blocks are the leaves of the next, much smaller table, until one block holds what is left of a source. No task
ever holds more of a source than some blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.common import lookup, saved
from terrace.operators.ordering import numbered

FAN, DEPTH = 3, 4          # children of a node; levels that a block spans
SPAN = FAN ** DEPTH
WIDTH = 64                 # characters of a hash

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def hashed(*parts: Column) -> Column:
    """SHA-256 of the joined parts, as lower-case hex digits."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(fields: list[str]) -> Column:
    """A document's hash: each field with its length in bytes before it, or ``-`` for null."""
    texts = [F.col(f"`{name}`").cast("string") for name in fields]
    return hashed(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts])


def _part(level: Column, start: Column, length: Column) -> Column:
    """Hashes of a level, from number ``start`` on."""
    return F.substr(level, (start * WIDTH + 1).cast("int"), (length * WIDTH).cast("int"))


def _parents(level: Column) -> Column:
    """The next level: the hashes of each FAN neighbours, of which the last may be fewer."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (FAN * WIDTH)).cast("int"))
    return F.array_join(F.transform(runs, lambda run: F.sha2(_part(level, run * FAN, F.lit(FAN)), 256)), "")


def _steps(place: Column) -> Column:
    """What stands before and after a node of a block on each level, bottom up."""
    steps = []
    for depth in range(DEPTH):
        node = F.floor(place % SPAN / FAN ** depth)
        within = node % FAN
        level = F.col("levels")[depth]
        steps.append(F.when(F.col("height") > depth, F.struct(
            _part(level, node - within, within).alias("left"), _part(level, node + 1, FAN - 1 - within).alias("right"))))
    return F.array_compact(F.array(*steps))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of the nodes (``tree``, ``place``, ``of``: how many the tree has, ``hash``): their levels and their root."""
    blocks = (nodes.groupBy("tree", "of", F.floor(F.col("place") / SPAN).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("place", "hash"))).alias("members")))
    height = F.lit(DEPTH)
    for depth in reversed(range(DEPTH)):
        height = F.when(F.col("of") <= FAN ** depth, depth).otherwise(height)
    blocks = blocks.withColumn("height", height).withColumn("level_0", F.array_join("members.hash", ""))
    for depth in range(DEPTH):
        below = F.col(f"level_{depth}")
        blocks = blocks.withColumn(f"level_{depth + 1}", F.when(F.col("height") > depth, _parents(below)).otherwise(below))
    return blocks.select("tree", "of", "block", "height", F.array(*[F.col(f"level_{d}") for d in range(DEPTH)]).alias("levels"),
                         F.col(f"level_{DEPTH}").alias("root"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, a table for each time that blocks become nodes again."""
    stages = []
    while True:
        stages.append(saved(_blocks(nodes)))
        taller = stages[-1].filter(F.col("of") > SPAN)
        if taller.isEmpty():
            return stages
        nodes = taller.select("tree", F.col("block").alias("place"), F.ceil(F.col("of") / SPAN).alias("of"), F.col("root").alias("hash"))


def _tops(stages: list[DataFrame]) -> DataFrame:
    """``tree`` and ``top``, its root."""
    roots = [blocks.filter(F.col("of") <= SPAN).select("tree", F.col("root").alias("top")) for blocks in stages]
    tops = roots[0]
    for more in roots[1:]:
        tops = tops.unionByName(more)
    return tops


def _with_paths(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks with the steps from their root up (``path``). ``above`` has those of each tree's root, and
    other columns to hand down."""
    extra = [F.col(c) for c in above.columns if c not in ("tree", "path")]
    paths = None
    for blocks in reversed(stages):
        done = blocks.filter(F.col("of") <= SPAN).join(above, "tree")
        if paths is not None:
            done = done.unionByName(blocks.filter(F.col("of") > SPAN).join(paths, ["tree", "block"]))
        nodes = F.sequence(F.col("block") * SPAN, F.least((F.col("block") + 1) * SPAN, "of") - 1)
        paths = (done.select("tree", "levels", "height", "path", *extra, F.explode(nodes).alias("place"))
                 .select("tree", F.col("place").alias("block"), F.concat(_steps(F.col("place")), "path").alias("path"), *extra))
    return done


@dataclass(frozen=True)
class Manifest:
    """``entries``: a row per document with ``id``, ``leaf`` and its place (``tree``, ``place``, ``of``).
    ``blocks``: the lowest blocks with their levels, the path to the root and the ``subroot`` of their source.
    ``root``: the hash that names the whole set, None if it is empty."""
    entries: DataFrame
    blocks: DataFrame
    root: str | None


def build_manifest(docs: DataFrame, fields: list[str] | None = None, doc_id: str = "doc_id", source: str = "source") -> Manifest:
    """The manifest of ``docs`` over ``fields`` (by default FIELDS, in this order).

    Null ids come before all others, null sources before all other sources. Rows with the same id are ordered by
    their hash; a repeated row has a leaf of its own. Other columns don't count.
    """
    leaves = docs.select(F.col(source).cast("string").alias("source"), F.col(doc_id).cast("long").alias("id"),
                         leaf_hash(fields or FIELDS).alias("leaf"))
    ordered = numbered(leaves, "number", F.col("source"), F.col("id"), F.col("leaf"))
    # A tree is named by the number of its first document, which also puts the trees in the order of sources.
    trees = saved(ordered.groupBy("source").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("of")))
    named = lookup(trees.withColumnRenamed("source", "its_source"))
    entries = saved(ordered.join(named, F.col("source").eqNullSafe(F.col("its_source")))
                    .select("id", "leaf", "tree", (F.col("number") - F.col("tree")).alias("place"), "of"))
    stages = _climb(entries.select("tree", "place", "of", F.col("leaf").alias("hash")))

    sources = saved(numbered(_tops(stages), "place", F.col("tree")))
    upper = _climb(sources.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(sources.count()).cast("long").alias("of"),
                                  F.col("top").alias("hash")))
    top = _tops(upper).first()
    start = docs.sparkSession.range(1).select(F.col("id").alias("tree"), F.expr("CAST(array() AS array<struct<left:string,right:string>>)").alias("path"))
    nodes = F.sequence(F.col("block") * SPAN, F.least((F.col("block") + 1) * SPAN, "of") - 1)
    above = (_with_paths(upper, start).select("levels", "height", "path", F.explode(nodes).alias("place"))
             .select("place", F.concat(_steps(F.col("place")), "path").alias("path"))
             .join(sources, "place").select("tree", "path", F.col("top").alias("subroot")))
    return Manifest(entries, saved(_with_paths(stages, above)), top and top["top"])


def check_copies(manifest: Manifest, copies: DataFrame, fields: list[str] | None = None, doc_id: str = "doc_id") -> DataFrame:
    """Whether the documents of a manifest are unchanged in ``copies``.

    Returns a row per document of the manifest: ``id``, ``leaf``, ``subroot``, ``root``, ``proof`` (the neighbours'
    hashes on the way up, joined), ``folded_root`` (computed from the copy and the proof) and ``verified``. A missing
    copy is not verified; neither is a document whose id has copies that differ. Copies that the manifest doesn't
    know are left out.
    """
    found = (copies.select(F.col(doc_id).cast("long").alias("copy_id"), leaf_hash(fields or FIELDS).alias("copy"))
             .groupBy("copy_id").agg(F.min("copy").alias("copy"), F.max("copy").alias("other"))
             .select("copy_id", F.when(F.col("copy") == F.col("other"), F.col("copy")).alias("copy")))
    block = F.floor(F.col("place") / SPAN).alias("block")
    compared = (manifest.entries.join(found, F.col("id").eqNullSafe(F.col("copy_id")), "left")
                .groupBy("tree", block).agg(F.collect_list(F.struct("place", "id", "leaf", "copy")).alias("members")))
    proof = F.concat(_steps(F.col("member.place")), F.col("path"))
    rows = (compared.join(manifest.blocks, ["tree", "block"])
            .select("levels", "height", "path", "subroot", F.explode("members").alias("member"))
            .select("member.*", "subroot", proof.alias("steps")))
    folded = F.aggregate("steps", F.col("copy"), lambda node, step: hashed(step["left"], node, step["right"]))
    root = F.lit(manifest.root).cast("string")
    return (rows.select("id", "leaf", "subroot", root.alias("root"),
                        F.array_join(F.transform("steps", lambda step: F.concat(step["left"], step["right"])), "").alias("proof"),
                        folded.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
