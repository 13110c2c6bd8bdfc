"""Dealing documents to shards of even size that keep linked documents together.

Balanced label propagation: documents start evenly spread, and in every round those that have linked documents
in other shards move to where most of these are, as far as the shards have room. Linked documents share a key,
such as their text. Documents with the same key and the same first shard always want the same, so a round works
on their numbers instead of on the documents: a key has one row for each shard, however many documents hold it.

What the rounds leave uneven is settled at the end, when the documents of each shard are numbered. Those beyond a
shard's quota fill the places that others have left; documents without links come last in a shard and go first.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.common import lookup, saved
from terrace.operators.ordering import numbered

# While documents move, a shard has room for at least this many times its even share of the linked ones. Without
# spare room none could move in a corpus where every document has links.
ROOM = 1.1

# A key with more than this share of all rows is joined by broadcast: there are fewer than 1 / COMMON of them,
# with one row for each shard.
COMMON = 1e-3


def _pick(values: list[int], place: Column) -> Column:
    """The value at a place of a short list."""
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), place.cast("int"))


def _passed(ends: list[int], number: Column) -> Column:
    """How many of the ascending ``ends`` are at most ``number``."""
    return F.size(F.filter(F.array(*[F.lit(v).cast("long") for v in ends]), lambda end: end <= number))


def propagate(cells: DataFrame, shards: int, capacity: float, seed: int) -> tuple[DataFrame, int]:
    """One round: move cells to the shard in which most documents of their key are, where there is room.

    ``cells`` has ``link``, ``first`` and ``shard`` (where its documents started and are now) and ``n`` (their
    number). Returns the new cells and how many documents moved. The cells that want to enter a shard do so in the
    order of their size, small ones first, until the shard is full; the others may try again in the next round.
    """
    load = dict(cells.groupBy("shard").agg(F.sum("n")).collect())
    room = [max(0, int(capacity) - load.get(shard, 0)) for shard in range(shards)]
    merit = F.struct("votes", F.xxhash64("link", "shard").alias("tie"), F.col("shard").alias("to"))
    offers = (cells.groupBy("link", "shard").agg(F.sum("n").alias("votes"))
              .select("link", merit.alias("merit"), _pick(room, F.col("shard")).alias("room")))
    turn = F.floor(F.log2("n")) * 64 + F.pmod(F.xxhash64("link", "first", F.lit(seed)), F.lit(64))
    wishes = saved(cells.join(offers, "link").filter((F.col("room") >= F.col("n")) | (F.col("merit.to") == F.col("shard")))
                   .groupBy("link", "first", "shard", "n").agg(F.max("merit").alias("best"))
                   .select("link", "first", "shard", "n", F.col("best.to").alias("to"), turn.alias("turn")))
    entering = F.sum("n").over(Window.partitionBy("to").orderBy("turn"))
    admitted = (wishes.filter("to != shard").groupBy("to", "turn").agg(F.sum("n").alias("n")).withColumn("entering", entering)
                .filter(F.col("entering") <= _pick(room, F.col("to"))).groupBy("to").agg(F.max("turn"), F.max("entering")).collect())
    last = {to: turn for to, turn, _ in admitted}
    moves = (F.col("to") != F.col("shard")) & (F.col("turn") <= _pick([last.get(shard, -1) for shard in range(shards)], F.col("to")))
    return (wishes.select("link", "first", F.when(moves, F.col("to")).otherwise(F.col("shard")).alias("shard"), "n"),
            sum(n for _, _, n in admitted))


def assign_shards(docs: DataFrame, shards: int = 16, text: str = "text", doc_id: str = "doc_id",
                  link: Column | None = None, rounds: int = 20) -> DataFrame:
    """A shard and a place in it for every row of ``docs``; the shards' row counts differ by one at most.

    Documents are linked if ``link`` is equal, by default their text; rows with a null ``link`` have no links. Keys
    with more documents than a shard takes are split. Returns ``id``, ``size`` (bytes of the text and one more),
    ``text_crc32``, ``shard`` and ``slot``, which counts from 0 in each shard. A null text is like an empty one.
    Repeated rows get places of their own.
    """
    data = F.coalesce(F.encode(F.col(text), "UTF-8"), F.lit(b""))
    key = F.sha2(data, 256) if link is None else F.sha2(link.cast("string"), 256)
    row = F.monotonically_increasing_id()
    # Partitions start with different shards, so that small ones don't all favour the first.
    first = F.pmod(row.bitwiseAND((1 << 33) - 1) + F.shiftright(row, 33), F.lit(shards)).cast("int")
    facts = saved(docs.select(F.col(doc_id).cast("long").alias("id"), (F.octet_length(data) + 1).cast("long").alias("size"),
                              F.crc32(data).alias("text_crc32"), F.unhex(key).alias("link"), row.alias("row"), first.alias("first")))
    total = facts.count()
    counts = facts.filter("link is not null").groupBy("link", "first").agg(F.count(F.lit(1)).alias("n"))
    linked = saved(counts.groupBy("link").agg(F.sum("n").alias("total"), F.collect_list(F.struct("first", "n")).alias("cells"))
                   .filter("total > 1"))
    cells = linked.select("link", F.inline("cells")).select("link", "first", F.col("first").alias("shard"), "n")
    capacity = max(total, ROOM * (linked.agg(F.sum("total")).first()[0] or 0)) / shards
    for seed in range(rounds):
        cells, moved = propagate(cells, shards, capacity, seed)
        if not moved:
            break

    common = F.broadcast(linked.filter(F.col("total") > F.lit(COMMON * total)).select("link"))
    here = facts.join(common, "link", "left_semi").join(F.broadcast(cells.join(common, "link", "left_semi")), ["link", "first"])
    others = facts.join(common, "link", "left_anti").join(lookup(cells.join(common, "link", "left_anti")), ["link", "first"], "left")
    placed = here.unionByName(others).select("id", "size", "text_crc32", "link", "row", F.col("n").isNull().alias("alone"),
                                             F.coalesce("shard", "first").alias("home"))
    ordered = numbered(placed, "place", F.col("home"), F.col("alone"), F.col("link"), F.col("row"))
    return level(ordered, shards, total)


def level(ordered: DataFrame, shards: int, total: int) -> DataFrame:
    """Even out the shards of ``ordered``, whose ``place`` numbers all rows by ``home``, and number their slots."""
    held = dict(ordered.groupBy("home").count().collect())
    counts = [held.get(shard, 0) for shard in range(shards)]
    quotas = [total // shards + (shard < total % shards) for shard in range(shards)]
    starts = [0, *accumulate(counts)]
    over = [0, *accumulate(max(n - quota, 0) for n, quota in zip(counts, quotas))]
    free = [0, *accumulate(max(quota - n, 0) for n, quota in zip(counts, quotas))]
    home = F.col("home")
    slot = F.col("place") - _pick(starts, home)
    stays = slot < _pick(quotas, home)
    number = slot - _pick(quotas, home) + _pick(over, home)
    target = _passed(free[1:], number)
    return ordered.select("id", "size", "text_crc32", F.when(stays, home).otherwise(target).alias("shard"),
                          F.when(stays, slot).otherwise(_pick(counts, target) + number - _pick(free, target)).alias("slot"))
