"""DBSCAN on made-up points against a direct Python implementation of the same
rules (closed neighbourhoods, clusters named by their smallest core, border points
to the smallest adjacent cluster)."""

from __future__ import annotations

import numpy as np

from tallyfold.operators import density, density_sweep


def _brute(X, ids, eps, m):
    d = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    near = d <= eps
    core = near.sum(1) >= m
    label = {}
    for i in np.argsort(ids):
        if not core[i] or i in label:
            continue
        stack, comp = [i], []
        seen = {i}
        while stack:
            j = stack.pop()
            comp.append(j)
            for k in np.nonzero(near[j] & core)[0]:
                if k not in seen:
                    seen.add(k)
                    stack.append(k)
        name = min(ids[c] for c in comp)
        for c in comp:
            label[c] = name
    out = {}
    for i in range(len(X)):
        if core[i]:
            out[ids[i]] = (label[i], True)
        else:
            cand = [label[k] for k in np.nonzero(near[i] & core)[0]]
            out[ids[i]] = (min(cand) if cand else -1, False)
    return out


def test_dbscan_matches_direct_rules(spark):
    rng = np.random.default_rng(5)
    chain = np.column_stack([np.linspace(0, 6, 40), np.zeros(40)])  # a long thin cluster
    blob = rng.normal(loc=(10, 10), scale=0.3, size=(30, 2))
    noise = rng.uniform(-5, 20, size=(15, 2))
    X = np.vstack([chain, blob, noise])
    ids = np.arange(1000, 1000 + len(X))[::-1].copy()
    df = spark.createDataFrame([(int(ids[i]), X[i].tolist()) for i in range(len(X))], "pid long, vec array<double>")
    got = {r["pid"]: (r["cluster_id"], r["is_core"]) for r in density.dbscan(df, "pid", "vec", 0.4, 4).collect()}
    assert got == _brute(X, ids, 0.4, 4)


def test_dbscan_of_many_points_within_eps(spark):
    """30,000 points have 450 million pairs within eps, which no table should hold."""
    df = spark.range(1, 30_001, numPartitions=8).selectExpr("id as pid", "array(id / 1e5, id % 100 / 1e3) as vec")
    found = density.dbscan(df, "pid", "vec", 1.0, 50).groupBy("cluster_id", "is_core").count().collect()
    assert [tuple(r) for r in found] == [(1, True, 30_000)]


def test_dbscan_links_cells_by_their_points(spark):
    """A dense cell, and cells that only touch by points in their middle; in the plane and
    in space."""
    rng = np.random.default_rng(11)
    bow = np.column_stack([np.r_[np.linspace(0, 0.2, 6), np.linspace(0.2, 0, 6)], np.linspace(0, 0.65, 12)])
    flat = np.vstack([rng.uniform(2.9, 3.4, (1500, 2)), bow, bow * (-1, 1) + (1.36, 0), rng.uniform(-3, 6, (60, 2))])
    for X in (flat, np.vstack([rng.normal(0, 0.4, (250, 3)), rng.uniform(-2, 3, (80, 3))])):
        ids = rng.permutation(len(X)) + 5
        df = spark.createDataFrame([(int(i), x.tolist()) for i, x in zip(ids, X, strict=True)], "pid long, vec array<double>")
        got = {r["pid"]: (r["cluster_id"], r["is_core"]) for r in density.dbscan(df, "pid", "vec", 1.0, 6).collect()}
        assert got == _brute(X, ids, 1.0, 6)


def test_sweep_equals_each_setting_on_its_own(spark):
    rng = np.random.default_rng(8)
    X = np.vstack([rng.normal((0, 0), 0.25, (90, 2)), rng.normal((3, 1), 0.5, (60, 2)), rng.uniform(-4, 6, (50, 2)), np.column_stack([np.arange(12) * 0.5 - 3, np.full(12, -5.0)])])
    X = np.vstack([X.round(1), X[:5].round(1)])  # many equal points, and pairs at exactly eps
    ids = np.arange(len(X)) + 7
    df = spark.createDataFrame([(int(i), *map(float, x)) for i, x in zip(ids, X, strict=True)] + [(999, None, 1.0)], "id long, x double, y double")
    eps = [0.1, 0.25, 0.5, 1.3, 9.0]
    got = {(r.eps, r.min_points): (r.n_clusters, r.n_noise) for r in density_sweep.sweep(df, eps, 3, 12).collect()}
    assert len(got) == len(eps) * 10
    for (e, m), found in got.items():
        names = [c for c, _ in _brute(X, ids, e, m).values()]
        assert found == (len(set(names) - {-1}), names.count(-1)), (e, m)


def test_links_between_large_cells():
    rng = np.random.default_rng(2)
    a, b = rng.uniform(0, 1, (800, 2)), rng.uniform(0, 1, (700, 2)) + (1.3, 0.4)
    closest = np.sqrt(((a[:, None] - b[None]) ** 2).sum(-1)).min()
    assert density_sweep.any_within(a, b, closest) and not density_sweep.any_within(a, b, closest * (1 - 1e-6))
