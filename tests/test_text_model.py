"""Difficulty predicted from recipe texts; the recipes are made up for the test."""

from __future__ import annotations

from prepflow.plans.model import predict_difficulty, train_difficulty_model


def test_rows_of_unknown_difficulty_are_predicted(spark):
    texts = {"easy": "toast butter", "medium": "simmer lentils", "hard": "proof sourdough"}
    known = spark.createDataFrame([(label, text) for label, text in texts.items() for _ in range(4)], "difficulty string, text string")
    asked = spark.createDataFrame([("unknown", "sourdough proof"), (None, "butter toast")], "difficulty string, text string")
    found = predict_difficulty(train_difficulty_model(known), asked).collect()
    assert [(r.difficulty, r.predicted_difficulty) for r in found] == [("unknown", "hard"), (None, "easy")]
