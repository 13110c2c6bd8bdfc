"""The learned scorer: held-out agreement with human labels, determinism and null handling."""

import pytest
from pyspark.sql import functions as F
from terrace.plans import posts

KEY = ["topic", "partition", "offset"]


def test_same_text_same_label_and_null_text(spark, sf001):
    scored = posts.score_posts_sentiment(spark, sf001)
    per_text = scored.groupBy("clean_text").agg(F.count_distinct("sentiment_label", "sentiment_score").alias("n"))
    assert per_text.filter(F.col("n") > 1).count() == 0
    nulls = scored.filter(F.col("clean_text").isNull())
    assert nulls.filter(F.col("sentiment_label").isNotNull() | F.col("sentiment_score").isNotNull()).count() == 0
    assert scored.filter((F.col("sentiment_score") < 0) | (F.col("sentiment_score") > 1)).count() == 0
    labels = {r[0] for r in scored.select("sentiment_label").distinct().collect()}
    assert labels <= {"positive", "neutral", "negative", None}


def test_raw_text_scores_first_512_characters(spark, sf001):
    scored = posts.score_raw_post_text(spark, sf001)
    empty = scored.filter(F.col("text").isNull() | (F.col("text") == ""))
    assert empty.filter(F.col("label").isNotNull()).count() == 0
    prefix = scored.filter(F.length("text") > 0).groupBy(F.substring("text", 1, 512)).agg(
        F.count_distinct("label", "score").alias("n"))
    assert prefix.filter(F.col("n") > 1).count() == 0


def test_trained_scorer_is_saved_and_used(spark, sf01):
    rows = posts.train_sentiment_scorer(spark, sf01).cache()
    held_out = rows.filter("held_out")
    assert 0.1 <= held_out.count() / rows.count() <= 0.4
    assert held_out.agg(F.avg((F.col("predicted_label") == F.col("label")).cast("double"))).first()[0] >= 0.7
    per_text = rows.groupBy("clean_text").agg(F.count_distinct("held_out", "predicted_label", "confidence").alias("n"))
    assert per_text.filter("n > 1").count() == 0
    scored = posts.score_posts_sentiment(spark, sf01).select(*KEY, "sentiment_label")
    joined = rows.join(scored, KEY)
    assert joined.count() == rows.count() and joined.filter("predicted_label != sentiment_label").count() == 0


def test_scoring_loads_the_saved_scorer(spark, sf001, monkeypatch):
    posts.clean_text_scorer(spark, sf001)
    monkeypatch.setattr(posts, "_train_clean_text_scorer", lambda *_: pytest.fail("trained again"))
    assert posts.score_posts_sentiment(spark, sf001).count() > 0
