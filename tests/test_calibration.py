"""Calibrated confidence on made-up outcomes with known chances, and of the sentiment scorer."""

import random

import pytest
from pyspark.sql import functions as F
from terrace.plans import posts


def test_scorer_confidence_is_the_chance_of_a_right_label(spark, sf01):
    rows = posts.calibrate_sentiment_confidence(spark, sf01).cache()
    parts = {r.used_for: r["count"] for r in rows.groupBy("used_for").count().collect()}
    assert set(parts) == {"train", "fit", "test"} and 0.3 < parts["test"] / (parts["fit"] + parts["test"]) < 0.7
    assert rows.filter("calibrated_confidence is null or not calibrated_confidence between 0 and 1").count() == 0
    right = (F.col("predicted_label") == F.col("label")).cast("double")
    error = lambda name: F.avg((F.col(name) - right) ** 2)
    test = rows.filter("used_for = 'test'").agg(
        F.avg("calibrated_confidence").alias("mean"), F.avg(right).alias("right"),
        error("calibrated_confidence").alias("new"), error("confidence").alias("old")).first()
    assert test["mean"] == pytest.approx(test["right"], abs=0.1) and test["new"] <= test["old"] + 0.01
    scored = posts.score_posts_sentiment(spark, sf01, calibrated=True).join(rows, posts.KEY)
    assert scored.count() >= rows.count()
    assert scored.filter("abs(sentiment_score - calibrated_confidence) > 1e-9").count() == 0
