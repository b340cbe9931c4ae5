"""Least squares, ridge and lasso from moments, against direct NumPy solutions."""

from __future__ import annotations

import numpy as np

from tallyfold.operators import regression as rg


def _data(n=200, p=6, seed=3):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, p)) * rng.uniform(0.5, 5, size=p) + rng.uniform(-3, 3, size=p)
    X[:, -1] = X[:, 0] + X[:, 1]  # an exactly collinear column
    y = X @ rng.normal(size=p) + rng.normal(scale=0.5, size=n) + 4.0
    return X, y


def _moments(X, y):
    return rg.Moments(float(len(y)), X.sum(0), float(y.sum()), X.T @ X, X.T @ y, float(y @ y))


def test_moments_from_spark_match_numpy(spark):
    X, y = _data()
    rows = [(i % 3, *map(float, X[i]), float(y[i])) for i in range(len(y))]
    names = [f"x{j}" for j in range(X.shape[1])]
    df = spark.createDataFrame(rows, ["g", *names, "y"])
    mom = rg.grouped_moments(df, "g", names, "y")
    total = rg.Moments.zeros(len(names))
    for m in mom.values():
        total = total + m
    ref = _moments(X, y)
    assert total.n == ref.n
    np.testing.assert_allclose(total.sxx, ref.sxx, rtol=1e-9)
    np.testing.assert_allclose(total.sxy, ref.sxy, rtol=1e-9)


def test_ols_fitted_values_match_lstsq():
    X, y = _data()
    a, beta = rg.ols_fit(_moments(X, y))
    A = np.column_stack([np.ones(len(y)), X])
    coef, *_ = np.linalg.lstsq(A, y, rcond=None)
    np.testing.assert_allclose(a + X @ beta, A @ coef, rtol=1e-7, atol=1e-7)
    assert abs(rg.sse(_moments(X, y), a, beta) - float(((y - A @ coef) ** 2).sum())) < 1e-6 * float(y @ y)


def test_ridge_matches_closed_form():
    X, y = _data()
    st = rg.standardise(_moments(X, y))
    Z = (X - X.mean(0)) / X.std(0)
    n = len(y)
    for lam, coef in zip([0.1, 1.0, 10.0], rg.ridge_path(st, [0.1, 1.0, 10.0])):
        want = np.linalg.solve(Z.T @ Z / n + lam * np.eye(Z.shape[1]), Z.T @ (y - y.mean()) / n)
        np.testing.assert_allclose(coef, want, rtol=1e-8, atol=1e-10)


def test_lasso_meets_optimality_conditions():
    X, y = _data()
    st = rg.standardise(_moments(X, y))
    lams = [5.0, 1.0, 0.2, 0.01]
    for lam, coef in zip(lams, rg.lasso_path(st, lams)):
        grad = st.b - st.c @ coef
        on = coef != 0
        np.testing.assert_allclose(grad[on], lam * np.sign(coef[on]), atol=1e-5 * max(1.0, lam))
        assert np.all(np.abs(grad[~on]) <= lam * (1 + 1e-6) + 1e-9)


def test_ols_is_exact_for_columns_of_very_different_scale():
    X, y = _data()
    X = X[:, :-1] * np.array([1.0, 1e7, 1e-4, 1.0, 1e3])
    a, beta = rg.ols_fit(_moments(X, y))
    A = np.column_stack([np.ones(len(y)), X])
    coef, *_ = np.linalg.lstsq(A / np.abs(A).max(0), y, rcond=None)
    np.testing.assert_allclose(a + X @ beta, A / np.abs(A).max(0) @ coef, rtol=1e-6, atol=1e-6)


def test_every_lasso_fit_is_within_its_tolerance_for_collinear_predictors():
    X, y = _data(n=300, p=8)
    X = np.column_stack([X, *[X[:, i] * X[:, j] for i in range(8) for j in range(i)], X[:, 0] * 1e7])
    st = rg.standardise(_moments(X - X.mean(0), y - y.mean()))
    lambdas = [10 ** (2 - 5 * i / 49) for i in range(50)]
    path = rg.lasso_path(st, lambdas)
    assert not path[0].any() and np.count_nonzero(path[-1]) > 5
    for lam, coef in zip(lambdas, path):
        assert 0 <= rg.duality_gap(st, coef, lam) + 1e-12 and rg.duality_gap(st, coef, lam) <= 1e-9 * rg.lasso_objective(st, coef, lam)
    assert rg.duality_gap(st, path[-1] * 1.01, lambdas[-1]) > 1e-9
