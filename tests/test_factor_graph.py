"""Posterior marginals on a made-up three-variable network against enumeration in
NumPy, with soft evidence, unknown variables, repeated rows and impossible cases."""

from __future__ import annotations

import itertools

import numpy as np

from tallyfold.operators import factor_graph as fg

FACTORS = [
    ("pa", ["a"], [2], [0.6, 0.4]),
    ("pb", ["a", "b"], [2, 3], [0.5, 0.3, 0.2, 0.1, 0.1, 0.8]),
    ("pc", ["b", "c"], [3, 2], [0.9, 0.1, 0.5, 0.5, 0.0, 1.0]),
]
EVIDENCE = [
    (1, "b", 2, 1.0),
    (2, " A ", 1, 0.3),
    (2, "a", 0, 0.7),
    (2, "a", 0, 0.7),  # exact repeat counts once
    (3, "c", 0, 1.0),
    (3, "b", 2, 1.0),  # impossible: P(c=0 | b=2) = 0
    (4, "zz", 0, 1.0),  # unknown variable only: no case
    (5, "c", 5, 1.0),  # state out of range
    (5, "c", 1, 2.0),
]


def _brute(case_rows):
    sizes = {"a": 2, "b": 3, "c": 2}
    phi = {f: np.array(p).reshape(s) for f, _, s, p in FACTORS}
    w = {}
    for v, s, x in case_rows:
        w.setdefault(v, np.zeros(sizes[v]))[s] += x
    out = {v: np.zeros(k) for v, k in sizes.items()}
    for a, b, c in itertools.product(range(2), range(3), range(2)):
        m = phi["pa"][a] * phi["pb"][a, b] * phi["pc"][b, c]
        for v, s in (("a", a), ("b", b), ("c", c)):
            if v in w:
                m *= w[v][s]
        for v, s in (("a", a), ("b", b), ("c", c)):
            out[v][s] += m
    return out


def test_marginals_match_enumeration(spark):
    factors = spark.createDataFrame(FACTORS, "factor_id string, vars array<string>, states array<int>, phi array<double>")
    ev = spark.createDataFrame(EVIDENCE, "case_id long, var string, state int, weight double")
    kept, rejected = fg.clean_evidence(ev, factors)
    assert sorted((r["case_id"], r["reason"]) for r in rejected.collect()) == [(4, "unknown_variable"), (5, "state_out_of_range")]
    got = {(r["case_id"], r["var"], r["state"]): r["prob"] for r in fg.posterior_marginals(spark, factors, kept).collect()}
    assert {c for c, _, _ in got} == {1, 2, 3, 5}
    clean = {1: [("b", 2, 1.0)], 2: [("a", 1, 0.3), ("a", 0, 0.7)], 5: [("c", 1, 2.0)]}
    for case, rows in clean.items():
        marg = _brute(rows)
        for v, arr in marg.items():
            for s, m in enumerate(arr):
                assert abs(got[(case, v, s)] - m / arr.sum()) < 1e-12
    assert all(got[k] is None for k in got if k[0] == 3)
