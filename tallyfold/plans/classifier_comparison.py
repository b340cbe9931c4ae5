"""Which classifier suits the clinical records: a whole job from raw records to scores.

Everything that is fitted, filling of gaps, scaling, selection and projection included, sees
only the training records of its run; a run is the hold-out split or one fold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import fold_fits, prepare
from ..operators.metrics import accuracy_and_weighted_f1, class_report
from ..operators.pivot_neighbors import pruned_knn
from ..operators.sampling import fold_assign, test_mask
from ..session import cut_lineage
from .clinical import LABEL, ZERO_MISSING, records
from .clinical_comparison import FEATURES


def run_predictions(rows: DataFrame, keep: int = 8, components: int = 4, depth: int = 5, neighbours: int = 5) -> DataFrame:
    """(classifier, run, record_id, label, pred) for every row in every run that tests it.

    ``rows`` are as in ``fold_fits``, with a ``record_id``. The classifiers are an entropy
    tree, naive Bayes, a radial-kernel SVM, the nearest neighbours' majority, and, to compare
    with, the most frequent label."""
    moments = fold_fits.class_moments(rows)
    if moments is None:
        return rows.select(F.lit("").alias("classifier"), F.lit(0).alias("run"), "record_id", "label", F.col("label").alias("pred"))
    maps = [fold_fits.reduction(m, keep, components) for m in moments]
    sizes = moments[:, :, 0, 0]
    feature, threshold, leaf = fold_fits.fit_trees(rows, maps, depth)
    weights = fold_fits.fit_kernel_machines(rows, maps, sizes)
    waves = fold_fits.fourier(maps[0][0].shape[1], weights.shape[1] - 1)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) == 0:
                continue
            terms, labels, tested = fold_fits.row_arrays(batch)
            for r, (steps, spread) in enumerate(maps):
                points = terms @ steps
                tree = leaf[r][fold_fits.leaves(fold_fits.bins_of(points, spread), feature[r], threshold[r], depth)]
                yield pd.DataFrame({
                    "run": np.full(len(points), r, dtype="int32"), "record_id": batch["record_id"], "label": labels, "tested": tested[:, r], "v": list(points),
                    "tree": tree, "naive_bayes": (fold_fits.bayes_scores(moments[r], steps)(points) > 0).astype(int),
                    "kernel_svm": (fold_fits.lift(points, spread, waves) @ weights[r] > 0).astype(int),
                    "most_frequent": np.full(len(points), int(sizes[r, 1] > sizes[r, 0])),
                })

    fitted = ["tree", "naive_bayes", "kernel_svm", "most_frequent"]
    id_type = rows.schema["record_id"].dataType.simpleString()
    schema = f"run int, record_id {id_type}, label int, tested boolean, v array<double>, " + ", ".join(f"{c} int" for c in fitted)
    placed = cut_lineage(rows.select("record_id", "x", "label", "tested").mapInPandas(predict, schema))
    asked, known = placed.where("tested"), placed.where("not tested")
    near = pruned_knn(asked, known, neighbours, "record_id", "v", "record_id", "v", group="run")
    labelled = near.join(known.select("run", F.col("record_id").alias("neighbour_id"), "label"), ["run", "neighbour_id"])
    votes = labelled.groupBy("run", F.col("query_id").alias("record_id")).agg((F.avg("label") > 0.5).cast("int").alias("pred"))
    by_neighbours = asked.select("run", "record_id", "label").join(votes, ["run", "record_id"]).select(F.lit("nearest_neighbours").alias("classifier"), "run", "record_id", "label", "pred")
    return asked.unpivot(["run", "record_id", "label"], fitted, "classifier", "pred").select(by_neighbours.columns).unionByName(by_neighbours)


def tabular_classifier_comparison(spark: SparkSession, root: str, folds: int = 10) -> DataFrame:
    """One row for each classifier with its scores on a hold-out of 30% and their mean and
    standard deviation over ten stratified folds.

    Gaps are filled with the mean, and the eight features that correlate most with the label
    are reduced to four principal components."""
    raw = records(spark, root).where(F.col(LABEL).isNotNull() & F.col("record_id").isNotNull())
    typed = prepare.missing_to_null(raw.select("record_id", F.col(LABEL).cast("int").alias("label"), *[F.col(f).cast("double") for f in FEATURES]), ZERO_MISSING)
    # Only for the accuracy of sums: every run standardises on its own training records.
    df = prepare.apply_standard(typed, prepare.fit_standard(typed, FEATURES))
    df = fold_assign(test_mask(df, "record_id"), "record_id", folds, label="label")
    tested = F.array(*[F.col("fold") == f for f in range(folds)], F.col("is_test"))
    x = F.array(*[F.coalesce(F.col(f), F.lit(float("nan"))) for f in FEATURES])
    rows = cut_lineage(df.select("record_id", "label", x.alias("x"), tested.alias("tested")))
    found = cut_lineage(run_predictions(rows))
    key = ["classifier", "run"]
    balanced = class_report(found, "label", "pred", key).where("support > 0").groupBy(key).agg(F.avg("recall").alias("balanced_accuracy"))
    scores = accuracy_and_weighted_f1(found, "label", "pred", key).join(balanced, key)
    holdout = F.col("run") == folds
    columns = []
    for prefix, here in (("holdout", holdout), ("fold", ~holdout)):
        for score in ("accuracy", "balanced_accuracy", "weighted_f1"):
            value = F.when(here, F.col(score))
            columns.append(F.avg(value).alias(f"{prefix}_{score}"))
            if prefix == "fold":
                columns.append(F.stddev_samp(value).alias(f"{prefix}_{score}_sd"))
    return scores.groupBy("classifier").agg(*columns)
