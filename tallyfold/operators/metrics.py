"""Evaluation scores as aggregates over (label, prediction) tables.

Every function takes a ``group`` list so one pass scores many models or folds; the
confusion counts are a small aggregate (groups x classes x classes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio
from ..session import cut_lineage


def _pairs(df: DataFrame, label: str, pred: str, group: list[str]) -> DataFrame:
    return df.groupBy(*group, F.col(label).alias("_t"), F.col(pred).alias("_p")).agg(F.count(F.lit(1)).alias("_n"))


def class_report(df: DataFrame, label: str, pred: str, group: list[str] | None = None, class_name: str = "class") -> DataFrame:
    """Per class: support, precision, recall, f1 (0/0 is 0) and the overall accuracy.

    Classes are the values that occur as a label or a prediction in the group.
    """
    group = list(group or [])
    if not group:
        rep = class_report(df.withColumn("_g", F.lit(0)), label, pred, ["_g"], class_name)
        return rep.drop("_g")
    # Few rows, read by every score below: stored, so that the predictions are made only once.
    pairs = cut_lineage(_pairs(df, label, pred, group))
    truth = pairs.groupBy(*group, F.col("_t").alias("_c")).agg(F.sum("_n").alias("support"))
    predicted = pairs.groupBy(*group, F.col("_p").alias("_c")).agg(F.sum("_n").alias("n_pred"))
    hits = pairs.filter(F.col("_t") == F.col("_p")).select(*group, F.col("_t").alias("_c"), F.col("_n").alias("tp"))
    totals = pairs.groupBy(*group).agg(
        F.sum("_n").alias("_total"), F.sum(F.when(F.col("_t") == F.col("_p"), F.col("_n")).otherwise(0)).alias("_hits")
    )
    per = (
        truth.join(predicted, on=[*group, "_c"], how="full")
        .join(hits, on=[*group, "_c"], how="left")
        .join(totals, on=group, how="inner")
    )
    support = F.coalesce(F.col("support"), F.lit(0)).cast("long")
    tp = F.coalesce(F.col("tp"), F.lit(0))
    precision = safe_ratio(tp, F.coalesce(F.col("n_pred"), F.lit(0)))
    recall = safe_ratio(tp, support)
    out = per.select(
        *group,
        F.col("_c").alias(class_name),
        support.alias("support"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.col("_hits"),
        F.col("_total"),
    ).withColumn(
        "f1", safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    ).withColumn("accuracy", safe_ratio(F.col("_hits"), F.col("_total")))
    return out.select(*group, class_name, "support", "precision", "recall", "f1", "accuracy")


def accuracy_and_weighted_f1(df: DataFrame, label: str, pred: str, group: list[str] | None = None) -> DataFrame:
    """(group..., accuracy, weighted_f1): F1 per true class weighted by class size."""
    group = list(group or [])
    rep = class_report(df, label, pred, group)
    return rep.groupBy(*group).agg(
        F.first("accuracy").alias("accuracy"),
        safe_ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1"),
    )


def balanced_accuracy(df: DataFrame, label: str, pred: str) -> float:
    """Mean over the true classes of the share predicted right; 0 without rows."""
    per = df.groupBy(label).agg(F.avg((F.col(label) == F.col(pred)).cast("double")).alias("recall"))
    return per.agg(F.avg("recall")).first()[0] or 0.0


def detection_counts(df: DataFrame, truth: str, pred: str, group: list[str] | None = None, positive: int = -1) -> DataFrame:
    """Correct, missed and false positives with -1 as the positive class, plus recall,
    precision and F1 (0/0 is 0)."""
    group = list(group or [])
    t = F.col(truth)
    p = F.col(pred)
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if((p == positive) & (t == positive)).alias("correct"),
        F.count_if((t == positive) & (p != positive)).alias("missed"),
        F.count_if((p == positive) & (t != positive)).alias("false_pos"),
    )
    recall = safe_ratio(F.col("correct"), F.col("correct") + F.col("missed"))
    precision = safe_ratio(F.col("correct"), F.col("correct") + F.col("false_pos"))
    return agg.withColumn("recall", recall).withColumn("precision", precision).withColumn(
        "f1", safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def fold_summary(scores: DataFrame, fold: str, metrics: list[str]) -> DataFrame:
    """Per-fold rows (fold as a string) followed by 'mean' and 'std' (sample) rows."""
    per = scores.select(F.col(fold).cast("string").alias(fold), *metrics)
    mean = per.agg(*[F.avg(m).alias(m) for m in metrics]).select(F.lit("mean").alias(fold), *metrics)
    std = per.agg(*[F.stddev_samp(m).alias(m) for m in metrics]).select(F.lit("std").alias(fold), *metrics)
    return per.unionByName(mean).unionByName(std)


def confusion_shares(df: DataFrame, label: str, pred: str, true_name: str = "true_category", pred_name: str = "predicted_category") -> DataFrame:
    """Counts per (true, predicted) over every class pair, zero cells included, with
    the share of each true class."""
    pairs = _pairs(df, label, pred, [])
    classes = pairs.select(F.col("_t").alias("_c")).union(pairs.select(F.col("_p").alias("_c"))).distinct()
    # The grid is classes x classes, expanded from the (small) set of class names.
    grid = (
        classes.agg(F.collect_set("_c").alias("_cs"))
        .select(F.explode("_cs").alias(true_name), "_cs")
        .select(true_name, F.explode("_cs").alias(pred_name))
    )
    counted = grid.join(
        pairs.select(F.col("_t").alias(true_name), F.col("_p").alias(pred_name), "_n"), on=[true_name, pred_name], how="left"
    ).select(true_name, pred_name, F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n"))
    w = Window.partitionBy(true_name)
    return counted.withColumn("share", F.try_divide(F.col("n").cast("double"), F.sum("n").over(w).cast("double")))
