"""Classifiers for two classes, fitted on many training parts at once.

A cross-validation fits the same models on nearly the same rows again and again. Here a row
says in which runs it is ``tested``, and every pass over the rows adds up what all runs need:
second moments for preparation and naive Bayes, histograms for the trees of a level, the
normal equations of a Newton step for the kernel machines. Sums of fixed size reach the
driver, and their number of passes depends neither on the rows nor on the number of runs.

Rows hold ``x`` (array<double>, NaN where missing), ``label`` (0 or 1) and ``tested``
(array<boolean>, one value for each run).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

#: Thresholds of a tree lie an eighth of a standard deviation apart, up to four from the mean.
BINS, BINS_EACH = 64, 8


def row_arrays(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(terms, labels, tested) of a batch. The terms of a row are 1, a mark for each missing
    value, and the values with 0 where missing: imputation is linear in these."""
    x = np.stack(batch["x"].to_numpy()).astype(float)
    missing = np.isnan(x)
    terms = np.hstack([np.ones((len(x), 1)), missing, np.where(missing, 0.0, x)])
    return terms, batch["label"].to_numpy().astype(int), np.stack(batch["tested"].to_numpy()).astype(bool)


def sum_by_run(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum over all rows of ``part(terms, labels, tested)``, an array with one row for each
    run; None without rows. Tasks add up their own batches, Spark merges the tasks."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(*row_arrays(batch))
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"run": np.arange(len(total), dtype="int32"), "v": list(total)})

    sums = rows.select("x", "label", "tested").mapInPandas(partial, "run int, v array<double>")
    found = sums.groupBy("run").agg(Summarizer.sum(array_to_vector("v")).alias("v")).collect()
    return np.stack([r["v"].toArray() for r in sorted(found, key=lambda r: r["run"])]) if found else None


def class_moments(rows: DataFrame) -> np.ndarray | None:
    """Second moments of the terms of training rows, by run and label."""

    def part(terms: np.ndarray, labels: np.ndarray, tested: np.ndarray) -> np.ndarray:
        of = [[terms[~out & (labels == c)] for c in (0, 1)] for out in tested.T]
        return np.array([np.concatenate([(t.T @ t).ravel() for t in pair]) for pair in of])

    found = sum_by_run(rows, part)
    if found is None:
        return None
    size = int(np.sqrt(found.shape[1] // 2))
    return found.reshape(len(found), 2, size, size)


def reduction(moments: np.ndarray, keep: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """(map, spread) of one run: terms @ map fills gaps with the training mean, standardises,
    selects the ``keep`` features that correlate most with the label, and projects these on
    their first principal components, whose standard deviations are ``spread``."""
    total = moments.sum(0)
    n, width = max(total[0, 0], 1.0), (len(total) - 1) // 2
    mean = total[0, width + 1 :] / np.maximum(total[0, 0] - total[0, 1 : width + 1], 1.0)
    steps = np.vstack([-mean, np.diag(mean), np.eye(width)])
    deviation = np.sqrt(np.maximum(np.diag(steps.T @ total @ steps) / n, 0.0))
    steps = steps * np.where(deviation > 1e-9, 1 / np.maximum(deviation, 1e-9), 0.0)
    chosen = np.sort(np.argsort(-np.abs(moments[1, 0] @ steps).round(9), kind="stable")[:keep])
    steps = steps[:, chosen]
    values, vectors = np.linalg.eigh(steps.T @ total @ steps / n)
    first = np.argsort(-values, kind="stable")[:components]
    vectors = vectors[:, first] * np.sign(vectors[np.abs(vectors[:, first]).argmax(0), first])
    return steps @ vectors, np.sqrt(np.maximum(values[first], 1e-12))


def bayes_scores(moments: np.ndarray, steps: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Gaussian naive Bayes of one run on the reduced features: a function from these to the
    log score of label 1 less that of label 0. It needs no pass of its own."""
    sizes = moments[:, 0, 0]
    if sizes.min() == 0:
        return lambda points: np.full(len(points), 1.0 if sizes[1] else -1.0)
    means = np.array([m[0] @ steps / n for m, n in zip(moments, sizes, strict=True)])
    squares = np.array([np.diag(steps.T @ m @ steps) / n for m, n in zip(moments, sizes, strict=True)])
    variances = np.maximum(squares - means**2, 0.0) + 1e-9

    def score(points: np.ndarray) -> np.ndarray:
        fit = [np.log(n) - 0.5 * (np.log(v) + (points - m) ** 2 / v).sum(1) for n, m, v in zip(sizes, means, variances, strict=True)]
        return fit[1] - fit[0]

    return score


def bins_of(points: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(points / spread * BINS_EACH) + BINS // 2, 0, BINS - 1).astype(int)


def leaves(bins: np.ndarray, feature: np.ndarray, threshold: np.ndarray, depth: int) -> np.ndarray:
    """Node that each row ends in. The root is node 1, the children of i are 2i and 2i + 1."""
    node = np.ones(len(bins), dtype=int)
    for _ in range(depth):
        split = feature[node]
        right = bins[np.arange(len(bins)), np.maximum(split, 0)] > threshold[node]
        node = np.where(split >= 0, 2 * node + right, node)
    return node


def entropy_of(counts: np.ndarray) -> np.ndarray:
    """Bits times rows, for class counts on the last axis."""
    total = counts.sum(-1, keepdims=True)
    return -(counts * np.log2(np.maximum(counts, 1e-300) / np.maximum(total, 1e-300))).sum(-1)


def fit_trees(rows: DataFrame, maps: list[tuple[np.ndarray, np.ndarray]], depth: int, least_gain: float = 1e-4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature, threshold, label) of every node, by run: entropy trees on the reduced
    features, all grown one level with each pass. A leaf has feature -1; ``least_gain`` is in
    bits for each training row of the run."""
    runs, width = len(maps), maps[0][0].shape[1]
    feature = np.full((runs, 2 << depth), -1)
    threshold, label = np.zeros_like(feature), np.zeros_like(feature)
    for level in range(depth):
        first = 1 << level

        def part(terms: np.ndarray, labels: np.ndarray, tested: np.ndarray, first: int = first, level: int = level) -> np.ndarray:
            out = np.zeros((runs, first * width * BINS * 2))
            for r, (steps, spread) in enumerate(maps):
                use = ~tested[:, r]
                bins = bins_of(terms[use] @ steps, spread)
                node = leaves(bins, feature[r], threshold[r], level) - first
                open_ = node >= 0
                slot = ((node[open_, None] * width + np.arange(width)) * BINS + bins[open_]) * 2 + labels[use][open_, None]
                out[r] = np.bincount(slot.ravel(), minlength=out.shape[1])
            return out

        counts = sum_by_run(rows, part).round().reshape(runs, first, width, BINS, 2)
        left = counts.cumsum(3)
        whole = left[:, :, :, -1:]
        gain = entropy_of(whole) - entropy_of(left) - entropy_of(whole - left)
        size = np.maximum(whole[:, :, 0, 0].sum((1, 2)), 1.0) if level == 0 else size
        for r in range(runs):
            for i in range(first):
                here = whole[r, i, 0, 0]
                if level == 0:
                    label[r, 1] = here[1] > here[0]
                j, t = np.unravel_index(gain[r, i].round(9).argmax(), (width, BINS))
                if gain[r, i, j, t] > least_gain * size[r]:
                    node, small = first + i, left[r, i, j, t]
                    feature[r, node], threshold[r, node] = j, t
                    label[r, 2 * node], label[r, 2 * node + 1] = small[1] > small[0], (here - small)[1] > (here - small)[0]
    return feature, threshold, label


def fourier(width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(221)
    return rng.normal(size=(width, count)), 2 * np.pi * rng.random(count)


def lift(points: np.ndarray, spread: np.ndarray, waves: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Features whose inner products are near exp(-gamma |a - b|^2), and a constant; gamma is
    1 over the total variance of the points."""
    scale = np.sqrt(2 / (spread**2).sum())
    cosines = np.cos(points * scale @ waves[0] + waves[1]) * np.sqrt(2 / len(waves[1]))
    return np.hstack([cosines, np.ones((len(points), 1))])


def fit_kernel_machines(rows: DataFrame, maps: list[tuple[np.ndarray, np.ndarray]], sizes: np.ndarray, features: int = 100, cost: float = 1.0, passes: int = 20) -> np.ndarray:
    """Weights by run of radial-kernel SVMs with squared hinge loss, in which both labels
    weigh the same. ``sizes`` holds the training rows by run and label.

    Each pass sums the normal equations of the rows inside the margin, whose solution is a
    Newton step; a step that raises a run's loss is halved."""
    runs, waves, width = len(maps), fourier(maps[0][0].shape[1], features), features + 1
    balance = sizes.sum(1, keepdims=True) / (2 * np.maximum(sizes, 1.0))
    tried, kept, lowest = np.zeros((runs, width)), np.zeros((runs, width)), np.full(runs, np.inf)
    for _ in range(passes):

        def part(terms: np.ndarray, labels: np.ndarray, tested: np.ndarray, tried: np.ndarray = tried) -> np.ndarray:
            out = np.zeros((runs, width * width + width + 1))
            for r, (steps, spread) in enumerate(maps):
                use = ~tested[:, r]
                lifted, sign = lift(terms[use] @ steps, spread, waves), 2.0 * labels[use] - 1
                slack = 1 - sign * (lifted @ tried[r])
                inside = slack > 0
                weight = balance[r][labels[use]][inside]
                rows_in = lifted[inside]
                weighted = rows_in * weight[:, None]
                out[r] = np.concatenate([(weighted.T @ rows_in).ravel(), weighted.T @ sign[inside], [weight @ slack[inside] ** 2]])
            return out

        found, step, target = sum_by_run(rows, part), 0.0, np.empty_like(tried)
        for r in range(runs):
            loss = 0.5 * tried[r] @ tried[r] + cost * found[r, -1]
            if loss <= lowest[r]:
                step = max(step, (lowest[r] - loss) / max(loss, 1e-12))
                kept[r], lowest[r] = tried[r], loss
                square = found[r, : width * width].reshape(width, width)
                target[r] = np.linalg.solve(np.eye(width) + 2 * cost * square, 2 * cost * found[r, width * width : -1])
            else:
                step = max(step, (loss - lowest[r]) / max(loss, 1e-12))
                target[r] = (tried[r] + kept[r]) / 2
        tried = target
        if step < 1e-6:
            break
    return kept
