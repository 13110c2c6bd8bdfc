"""Estimated reliability of annotators on made-up labels with known truth, and on the tables."""

import random
from collections import Counter, defaultdict

import pytest

from terrace.operators.annotators import annotator_reliability, consensus_labels
from terrace.plans import posts

LABELS = ["negative", "neutral", "positive"]
SCHEMA = "post int, annotator string, label string"


def made_up_labels(posts_count=3000, each=3):
    """Labels by annotators who err in a known share of cases; nobody else's labels are like these."""
    rng = random.Random(3)
    accuracy = {f"a{k}": share for k, share in enumerate([0.95, 0.9, 0.9, 0.6, 0.55, 0.5, 0.5, 0.45])}
    truth = {post: rng.choices(LABELS, [3, 2, 5])[0] for post in range(posts_count)}
    rows = []
    for post, label in truth.items():
        for who in rng.sample(sorted(accuracy), each):
            right = rng.random() < accuracy[who]
            rows.append((post, who, label if right else rng.choice([other for other in LABELS if other != label])))
    return accuracy, truth, rows


def test_finds_error_rates_and_beats_the_majority(spark):
    accuracy, truth, rows = made_up_labels()
    odd_rows = rows[:200] + [(1, None, "neutral"), (2, "a1", None), (3, "a1", "angry")]
    frame = spark.createDataFrame(rows + odd_rows, SCHEMA).cache()
    found = {r.annotator: r for r in annotator_reliability(frame, ["post"]).collect()}
    assert set(found) == set(accuracy)
    for who, share in accuracy.items():
        assert found[who].reliability == pytest.approx(share, abs=0.06)
        assert found[who].labels == found[who].shared_labels == sum(row[1] == who for row in rows)
    consensus = consensus_labels(frame, ["post"]).collect()
    assert {r.post for r in consensus} == set(truth) and {r.labels for r in consensus} == {3}
    votes = defaultdict(Counter)
    for post, _, label in rows:
        votes[post][label] += 1
    majority = sum(count[truth[post]] == max(count.values()) and 1 / list(count.values()).count(max(count.values()))
                   for post, count in votes.items())
    right = sum(r.label == truth[r.post] for r in consensus)
    assert right > majority + 0.03 * len(truth)
    assert sum(r.chance for r in consensus) == pytest.approx(right, rel=0.05)


def test_labels_that_nobody_shares_and_no_labels(spark):
    alone = spark.createDataFrame([(1, "a", "neutral"), (2, "b", "positive")], SCHEMA)
    assert {(r.post, r.label) for r in consensus_labels(alone, ["post"], 2).collect()} == {(1, "neutral"), (2, "positive")}
    assert all(0.5 < r.reliability < 1 and r.shared_labels == 0 for r in annotator_reliability(alone, ["post"], 2).collect())
    assert annotator_reliability(alone.limit(0), ["post"], 1).count() == consensus_labels(alone.limit(0), ["post"], 1).count() == 0


def test_every_labelled_post_has_a_consensus(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/post_labels.parquet")
    consensus = posts.consensus_post_labels(spark, sf001)
    assert consensus.count() == labels.select(*posts.KEY).distinct().count()
    assert consensus.filter("label is null or not chance between 0 and 1").count() == 0
    assert posts.annotator_reliability(spark, sf001).count() == labels.select("annotator").distinct().count()
