"""How reliable human annotators are, and what their labels say together.

Nobody knows the true labels, so two things are estimated in turn (Dawid and Skene): each post's true label from the
annotators' reliability, and their reliability from the likely true labels. Only posts that several annotators labelled
tell anything about reliability; what they teach is then applied to all posts.

Posts with the same labels by the same annotators are alike here. They are counted once, and the rounds work on this
table of patterns, which grows with the number of annotators and hardly with that of posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.operators.sentiment import MODEL_LABELS
from terrace.session import checkpoint_root

# Every annotator has this many imagined labels per true label, spread like those of all annotators together. They
# decide for annotators who share hardly any post with others.
IMAGINED = 4.0

# Imagined labels of all annotators together: right ones and wrong ones, per true label.
RIGHT, WRONG = 8.0, 1.0


def _post_patterns(labels: DataFrame, key: list[str]) -> DataFrame:
    """Each post's labels as one sorted array ``votes``. Repeated rows count once; unknown labels and rows without an
    annotator are left out."""
    known = labels.filter(F.col("label").isin(MODEL_LABELS) & F.col("annotator").isNotNull())
    return (known.select(*key, "annotator", "label").distinct().groupBy(*key)
            .agg(F.array_sort(F.collect_list(F.struct("annotator", "label"))).alias("votes")))


def _rates(judged: DataFrame) -> DataFrame:
    """How often each annotator gives a label to posts of each true label, and the share of that true label.

    ``judged`` has the annotators' labels beside the ``chance`` of every true label.
    """
    spark = judged.sparkSession
    counts = judged.groupBy("annotator", "truth", "label").agg(
        F.sum(F.when(F.col("shared"), F.col("posts") * F.col("chance")).otherwise(0.0)).alias("n"))
    start = spark.createDataFrame([(t, l, RIGHT if t == l else WRONG) for t in MODEL_LABELS for l in MODEL_LABELS],
                                  "truth string, label string, n double")
    of_truth = F.sum("n").over(Window.partitionBy("truth"))
    everyone = (counts.select("truth", "label", "n").unionByName(start).groupBy("truth", "label").agg(F.sum("n").alias("n"))
                .select("truth", "label", (F.col("n") / of_truth).alias("usual"), (of_truth / F.sum("n").over(Window.partitionBy())).alias("share")))
    own = F.sum("n").over(Window.partitionBy("annotator", "truth"))
    return (counts.withColumn("own", own).join(F.broadcast(everyone), ["truth", "label"])
            .select("annotator", "truth", "label", "share", ((F.col("n") + IMAGINED * F.col("usual")) / (F.col("own") + IMAGINED)).alias("rate")))


def _judged_patterns(posts: DataFrame, rounds: int) -> DataFrame:
    """Every label of every pattern beside each possible true label and its chance."""
    checkpoint_root(posts.sparkSession)
    patterns = (posts.groupBy("votes").agg(F.count(F.lit(1)).alias("posts"))
                .withColumn("shared", F.size("votes") > 1).withColumn("pattern", F.monotonically_increasing_id()).checkpoint())
    votes = (patterns.select("pattern", "posts", "shared", "votes", F.explode("votes").alias("vote"))
             .select("pattern", "posts", "shared", "votes", "vote.*",
                     F.explode(F.array(*[F.lit(label) for label in MODEL_LABELS])).alias("truth")))
    one = Window.partitionBy("pattern", "truth")
    judged = votes.withColumn("chance", F.avg((F.col("label") == F.col("truth")).cast("double")).over(one)).checkpoint()
    for _ in range(rounds):
        likely = (votes.join(_rates(judged), ["annotator", "truth", "label"]).groupBy("pattern", "truth")
                  .agg((F.sum(F.log("rate")) + F.log(F.first("share"))).alias("log")))
        every = Window.partitionBy("pattern")
        odds = likely.withColumn("odds", F.exp(F.col("log") - F.max("log").over(every)))
        chances = odds.select("pattern", "truth", (F.col("odds") / F.sum("odds").over(every)).alias("chance"))
        judged = votes.join(chances, ["pattern", "truth"]).checkpoint()
    return judged


def annotator_reliability(labels: DataFrame, key: list[str], rounds: int = 15) -> DataFrame:
    """One row per annotator: posts labelled, how many of them others labelled too, and the share of right labels.

    ``labels`` has ``key`` (which names a post), ``annotator`` and ``label``.
    """
    own = _judged_patterns(_post_patterns(labels, key), rounds).filter("truth = label")
    return own.groupBy("annotator").agg(
        F.sum("posts").alias("labels"), F.sum(F.when(F.col("shared"), F.col("posts")).otherwise(0)).alias("shared_labels"),
        F.round(F.sum(F.col("posts") * F.col("chance")) / F.sum("posts"), 6).alias("reliability"))


def consensus_labels(labels: DataFrame, key: list[str], rounds: int = 15) -> DataFrame:
    """One row per labelled post: its most likely true label, the chance that this is right, and its number of labels.

    Of equally likely labels the alphabetically last one is given.
    """
    posts = _post_patterns(labels, key)
    best = (_judged_patterns(posts, rounds).groupBy("votes")
            .agg(F.max(F.struct(F.round("chance", 6).alias("chance"), "truth")).alias("best")))
    return posts.join(best, "votes").select(*key, F.col("best.truth").alias("label"), "best.chance", F.size("votes").alias("labels"))
