"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole epochs of the source come first; the rest of the budget is a
part of one more epoch, drawn by the rule of Efraimidis and Spirakis: every document gets an
exponential key, -ln(u) / weight, and documents are taken in the order of their keys until their words
fill the budget. Better documents so tend to come first, and u is a hash of the id, so reruns agree.

The key at which a source's budget is full is found by narrowing an interval of keys: each step sums
words per source and slice of the interval, and only the slice in which the running total passes the
budget is looked at again. The few words then missing come from the document that fits them best. No source
is ever sorted as a whole, so one may hold most of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm.common import free_names, lookup, saved

WORD = r"[^\x20\x09-\x0D]+"

# Runs of characters that prose rarely holds; their share lowers a document's weight.
SYMBOLS = r"[#$%&*|<>{}\[\]\\^~_=+@!]+"
DIGITS = r"[0-9]+"
SPACES = r"[ \n\t\r]+"
LEAST_WEIGHT = 0.25

# An interval of keys is cut into SLICES parts, STEPS times: a slice of the last step spans 2 ** -32
# of all keys.
SLICES, STEPS = 256, 4


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null. A text split at its words has one part more than words."""
    return F.coalesce(F.size(F.split(text, WORD, -1)) - 1, F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """A weight from 0.25 to 1 for how much a text looks like prose.

    It falls with the share of symbols, with that of digits beyond a tenth, and with mean word lengths
    below 3 or above 12 characters. A text of up to 20 words weighs less the shorter it is. Words are counted by
    the white space between them, which is cheaper than a pattern and near enough here.
    """
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda runs: 1 - F.length(F.regexp_replace(text, runs, "")) / size
    words = share(SPACES) * size + 1
    mean = size / words
    odd_words = F.greatest(3 - mean, (mean - 12) / 12, F.lit(0.0))
    short = F.greatest(1 - words / 20, F.lit(0.0)) / 2
    return F.greatest(F.lit(LEAST_WEIGHT), 1 - 5 * share(SYMBOLS) - F.greatest(share(DIGITS) - 0.1, F.lit(0.0)) - odd_words - short)


def _weight(quality: Column | None, text: str) -> Column:
    """The caller's weight within its bounds, or that of the text."""
    return quality_weight(F.col(text)) if quality is None else F.least(F.greatest(quality, F.lit(LEAST_WEIGHT)), F.lit(1.0))


def sampling_key(doc_id: Column, weight: Column, seed: int = 0) -> Column:
    """-ln(u) / weight with u in (0, 1) from a hash of the id, as a share of the largest possible key."""
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 12) + 0.5) / float(1 << 52)
    return -F.log(u) * LEAST_WEIGHT / weight / 38.0


def source_targets(sizes: DataFrame, weights: list[float], total_share: float, most_epochs: float) -> DataFrame:
    """Add ``target``: each source's words in the mix. ``sizes`` has ``source`` and ``source_size``.

    Sources in code-point order (null last) take the weights in turn and divide ``total_share`` times all
    words by weight, none more than ``most_epochs`` times its own; what is over goes to the others by
    weight. Filling the sources in the order of limit per weight gives the same result in one pass.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights) + 1)
    by_need = Window.orderBy("need", F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sizes.withColumns({"weight": weight, "limit": F.col("source_size") * float(most_epochs)})
            .withColumn("need", F.col("limit") / F.col("weight"))
            .withColumn("left", total_share * F.sum("source_size").over(everything)
                        - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(after))
            # From the first source that keeps below its limit on, all share one level.
            .withColumn("level", F.max(F.when(F.col("level") < F.col("need"), F.col("level"))).over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
            .select("source", "source_size", "target"))


def _last_document(facts: DataFrame, ends: DataFrame) -> DataFrame:
    """Per source the document beyond its cut whose size comes nearest to the words still wanted, if taking it
    leaves the total nearer to the budget; of equal ones the first drawn."""
    gap = F.abs(F.col("size") - F.col("wanted"))
    return (facts.join(lookup(ends), F.col("source").eqNullSafe(F.col("cut_source")))
            .filter((F.col("key") >= F.col("cut")) & (gap < F.col("wanted")))
            .groupBy("source").agg(F.min(F.struct(gap.alias("gap"), "key", "id")).alias("last"))
            .select(F.col("source").alias("last_source"), F.col("last.id").alias("last_id")))


def _times(epochs: Column, key: Column, cut: Column, doc_id: Column, last_id: Column) -> Column:
    """How often a document is taken."""
    return epochs + ((key < cut) | F.coalesce(doc_id == last_id, F.lit(False))).cast("long")


def _narrowed(facts: DataFrame, cuts: DataFrame) -> DataFrame:
    """One step of the search: per source the slice of its interval in which the budget is full."""
    place = F.floor((F.col("key") - F.col("low")) / F.col("width"))
    inside = (facts.join(lookup(cuts), F.col("source").eqNullSafe(F.col("cut_source")))
              .filter((F.col("key") >= F.col("low")) & (F.col("key") < F.col("low") + SLICES * F.col("width")))
              .groupBy("cut_source", "low", "width", "budget", F.least(place, F.lit(SLICES - 1)).alias("slice"))
              .agg(F.sum("size").alias("words")))
    running = F.sum("words").over(Window.partitionBy("cut_source").orderBy("slice"))
    passed = (inside.withColumn("running", running)
              .filter(F.col("running") > F.col("budget"))
              .groupBy("cut_source", "low", "width", "budget")
              .agg(F.min(F.struct("slice", "running", "words")).alias("at")))
    return saved(passed.select(
        "cut_source", (F.col("low") + F.col("at.slice") * F.col("width")).alias("low"),
        (F.col("width") / SLICES).alias("width"),
        (F.col("budget") - F.col("at.running") + F.col("at.words")).alias("budget")))


def mixing_plan(docs: DataFrame, weights: list[float], total_share: float = 1.5, most_epochs: float = 2.0,
                text: str = "text", doc_id: str = "doc_id", source: str = "source",
                seed: int = 0, quality: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The documents' facts and the decision for each source.

    Facts: ``id``, ``source``, ``size`` (words) and ``key``, one row per document. Decisions, one row per
    source: ``source_size``, ``target`` (words), ``epochs`` (times every document is taken), ``cut`` (documents
    with a smaller key are taken once more) and ``last_id`` (so is this one, whose size fills the budget best;
    rows that repeat its id go with it). ``quality`` is each document's weight in the draw, from 0.25 to 1, by default
    `quality_weight`; null counts as the least. Empty input gives empty tables.
    """
    facts = saved(docs.select(
        F.col(doc_id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        sampling_key(F.col(doc_id), _weight(quality, text), seed).alias("key")))
    sizes = facts.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = saved(source_targets(sizes, weights, total_share, most_epochs).withColumn("epochs", epochs))
    cuts = targets.select(F.col("source").alias("cut_source"), F.lit(0.0).alias("low"),
                          F.lit(1.0 / SLICES).alias("width"),
                          (F.col("target") - F.col("epochs") * F.col("source_size")).alias("budget")
                          ).filter("budget > 0")
    for _ in range(STEPS):
        cuts = _narrowed(facts, cuts)
    ends = cuts.select("cut_source", F.col("low").alias("cut"), F.col("budget").alias("wanted"))
    decisions = (targets.join(ends, F.col("source").eqNullSafe(F.col("cut_source")), "left")
                 .join(_last_document(facts, ends), F.col("source").eqNullSafe(F.col("last_source")), "left")
                 .select("source", "source_size", "target", "epochs", F.coalesce("cut", F.lit(0.0)).alias("cut"), "last_id"))
    return facts, saved(decisions)


def mixture_report(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """How often each document is in the mix: ``id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``times``. Every row of ``docs`` is there once; options as in `mixing_plan`."""
    facts, decisions = mixing_plan(docs, weights, **options)
    decisions = lookup(decisions.withColumnRenamed("source", "its_source"))
    times = _times(F.col("epochs"), F.col("key"), F.col("cut"), F.col("id"), F.col("last_id"))
    return (facts.join(decisions, F.col("source").eqNullSafe(F.col("its_source")))
            .select("id", "source", "size", "source_size", "target", times.alias("times")))


def mixed(docs: DataFrame, weights: list[float], text: str = "text", doc_id: str = "doc_id",
          source: str = "source", seed: int = 0, quality: Column | None = None, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with their own columns.

    The decision for a source is broadcast and applied where documents are read: texts are not shuffled.
    """
    _, decisions = mixing_plan(docs, weights, text=text, doc_id=doc_id, source=source, seed=seed, quality=quality, **options)
    its_source, epochs, cut, last_id, copy = free_names(docs, "_source", "_epochs", "_cut", "_last_id", "_copy")
    decisions = lookup(decisions.select(F.col("source").alias(its_source), F.col("epochs").alias(epochs),
                                        F.col("cut").alias(cut), F.col("last_id").alias(last_id)))
    key = sampling_key(F.col(doc_id), _weight(quality, text), seed)
    times = _times(F.col(epochs), key, F.col(cut), F.col(doc_id), F.col(last_id))
    return (docs.join(decisions, F.col(source).eqNullSafe(F.col(its_source)))
            .withColumn(copy, F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
