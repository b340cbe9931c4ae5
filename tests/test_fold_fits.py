"""Classifiers fitted for many training parts at once, against direct fits on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from tallyfold.operators import fold_fits as ff
from tallyfold.plans.classifier_comparison import run_predictions

SCHEMA = "record_id long, x array<double>, label int, tested array<boolean>"


@pytest.fixture(scope="module")
def made():
    """Three runs on 300 rows with gaps, a constant column and a label that leans on two columns."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 5)) * [1, 2, 1, 3, 0] + [0, 1, 0, 5, 2]
    label = (x[:, 0] + x[:, 1] / 2 + rng.normal(size=300) / 2 > 0.8).astype(int)
    x[rng.random(x.shape) < 0.1] = np.nan
    return x, label, np.arange(300)[:, None] % 3 == np.arange(3)


@pytest.fixture(scope="module")
def rows(spark, made):
    x, label, tested = made
    return spark.createDataFrame([(i, x[i].tolist(), int(label[i]), tested[i].tolist()) for i in range(300)], SCHEMA).repartition(5).cache()


def reduced(made, run, keep=2, components=2):
    """Training mean, standardising, selection and projection, step by step."""
    x, label, tested = made
    train = ~tested[:, run]
    filled = np.where(np.isnan(x), np.nanmean(x[train], 0), x)
    deviation = filled[train].std(0)
    scaled = np.where(deviation > 1e-9, (filled - filled[train].mean(0)) / np.maximum(deviation, 1e-9), 0)
    strength = [abs(np.corrcoef(c[train], label[train])[0, 1]) if c.any() else 0 for c in scaled.T]
    chosen = np.sort(np.argsort(-np.array(strength))[:keep])
    _, _, axes = np.linalg.svd(scaled[train][:, chosen], full_matrices=False)
    return scaled[:, chosen] @ axes[:components].T


def test_every_run_is_prepared_on_its_own_training_rows(rows, made):
    moments = ff.class_moments(rows)
    terms = np.hstack([np.ones((300, 1)), np.isnan(made[0]), np.nan_to_num(made[0])])
    for run in range(3):
        steps, spread = ff.reduction(moments[run], 2, 2)
        want = reduced(made, run)
        assert np.allclose(np.abs(terms @ steps), np.abs(want))
        train, label = ~made[2][:, run], made[1]
        assert np.allclose(spread, want[train].std(0))
        points, score = terms @ steps, np.zeros((2, 300))
        for c in (0, 1):
            own = points[train & (label == c)]
            score[c] = np.log(len(own)) - (np.log(own.var(0) + 1e-9) / 2 + (points - own.mean(0)) ** 2 / (own.var(0) + 1e-9) / 2).sum(1)
        assert np.allclose(ff.bayes_scores(moments[run], steps)(points), score[1] - score[0])


def grow(bins, label, least, depth):
    """Direct recursive entropy tree; returns a function from a row's bins to a label."""
    majority = int(label.sum() * 2 > len(label))

    def bits(y):
        return float(ff.entropy_of(np.bincount(y, minlength=2).astype(float)))

    found = [(round(bits(label) - bits(label[bins[:, j] <= t]) - bits(label[bins[:, j] > t]), 9), -j, -t) for j in range(bins.shape[1]) for t in range(ff.BINS)]
    gain, j, t = max(found)
    if depth == 0 or gain <= least:
        return lambda row: majority
    low = bins[:, -j] <= -t
    left, right = grow(bins[low], label[low], least, depth - 1), grow(bins[~low], label[~low], least, depth - 1)
    return lambda row: left(row) if row[-j] <= -t else right(row)


def test_trees_and_kernel_machines_equal_direct_fits(rows, made):
    moments = ff.class_moments(rows)
    maps = [ff.reduction(m, 3, 2) for m in moments]
    feature, threshold, leaf = ff.fit_trees(rows, maps, 3)
    weights = ff.fit_kernel_machines(rows, maps, moments[:, :, 0, 0], features=40)
    terms = np.hstack([np.ones((300, 1)), np.isnan(made[0]), np.nan_to_num(made[0])])
    for run, (steps, spread) in enumerate(maps):
        train, label = ~made[2][:, run], made[1]
        bins = ff.bins_of(terms @ steps, spread)
        tree = grow(bins[train], label[train], 1e-4 * train.sum(), 3)
        assert leaf[run][ff.leaves(bins, feature[run], threshold[run], 3)].tolist() == [tree(b) for b in bins]
        # The loss is convex, so a gradient of zero marks its only minimum.
        lifted, sign = ff.lift(terms @ steps, spread, ff.fourier(2, 40))[train], 2.0 * label[train] - 1
        weight = np.where(sign > 0, train.sum() / (2 * (sign > 0).sum()), train.sum() / (2 * (sign < 0).sum()))
        slack = np.maximum(1 - sign * (lifted @ weights[run]), 0)
        assert np.abs(weights[run] - 2 * lifted.T @ (weight * sign * slack)).max() < 0.05
        assert ((lifted @ weights[run] > 0) == (sign > 0)).mean() > 0.8


def test_each_row_is_judged_in_the_runs_that_test_it(spark, rows, made):
    found = run_predictions(rows, keep=3, components=2, depth=3).toPandas()
    assert len(found) == 5 * 300 and not found.duplicated(["classifier", "record_id"]).any()
    assert (found.run == found.record_id % 3).all() and (found.label == made[1][found.record_id]).all()
    right = (found.pred == found.label).groupby(found.classifier).mean()
    assert right.drop("most_frequent").min() > 0.75 > right["most_frequent"]
    assert run_predictions(spark.createDataFrame([], SCHEMA)).count() == 0
    one_class = run_predictions(rows.where("label = 1")).toPandas()
    assert (one_class.pred == 1).all() and len(one_class) == 5 * made[1].sum()
