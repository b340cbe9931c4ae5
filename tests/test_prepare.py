"""Imputation, scaling and bins on small tables, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from tallyfold.operators import prepare


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    columns = {
        "even": rng.normal(size=400),
        "heavy": np.exp(rng.normal(size=400) * 20),
        "ties": rng.integers(0, 3, 400).astype(float),
        "flat": np.full(400, 2.5),
    }
    rows = [tuple(float(v[i]) for v in columns.values()) + (None,) for i in range(400)]
    rows += [(None, float("nan"), None, None, None)] * 3
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*columns, "none"]))
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = prepare.exact_quantiles(df, [*columns, "none"], probs, bins=4)
    for c, v in columns.items():
        np.testing.assert_allclose(got[c], np.quantile(v, probs), rtol=1e-12)
    assert got["none"] == [None] * 5


def test_fill_and_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (None, 5.0), (9.0, 5.0)], "x double, c double")
    assert prepare.fit_fill(df, ["x"], "mean") == {"x": 4.0}
    assert prepare.fit_fill(df, ["x"], "median") == {"x": 2.0}
    filled = prepare.apply_fill(df, {"x": 4.0, "c": 0.0})
    scaled = [tuple(r) for r in prepare.apply_standard(filled, prepare.fit_standard(filled, ["x", "c"])).collect()]
    sd = np.std([1, 2, 4, 9])
    assert [x for x, _ in scaled] == pytest.approx([-3 / sd, -2 / sd, 0, 5 / sd]) and all(c == 0 for _, c in scaled)
    spread = [tuple(r) for r in prepare.apply_minmax(df, prepare.fit_minmax(df, ["x", "c"])).collect()]
    assert spread == [(0.0, 0.0), (0.125, 0.0), (None, 0.0), (1.0, 0.0)]


def test_bins(spark):
    df = spark.createDataFrame([(float(x),) for x in (0, 1, 2, 5, 10)], "x double")
    bins = df.select(prepare.equal_width_bin(df.x, 0.0, 10.0, 5), prepare.bins_from_edges(df.x, [1.0, 4.0])).collect()
    assert [tuple(r) for r in bins] == [(0, 0), (0, 0), (0, 1), (2, 2), (4, 2)]
