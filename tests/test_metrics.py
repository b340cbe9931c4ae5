"""Scores read predictions that may be costly to make."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyfold.operators.metrics import accuracy_and_weighted_f1, fold_summary


def test_scores_make_each_prediction_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def predict(x):
        made.add(1)
        return x % 2

    preds = spark.range(40).select((F.col("id") % 4).alias("fold"), (F.col("id") % 3 % 2).alias("label"), predict("id").alias("pred"))
    scores = accuracy_and_weighted_f1(preds, "label", "pred", ["fold"]).orderBy("fold")
    assert fold_summary(scores, "fold", ["accuracy", "weighted_f1"]).count() == 6
    assert made.value == 40
