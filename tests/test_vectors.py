"""Word-vector parsing on made-up lines, exact neighbours against brute force, and
the recall of the approximate search against the exact one."""

from __future__ import annotations

import os

import numpy as np

from tallyfold.operators import neighbors, text
from tallyfold.plans import vectors


def test_parse_rejects_malformed_lines_and_keeps_latest(spark):
    good = " ".join(["0.5"] * 3)
    lines = [
        (1, f"cat {good}"),
        (2, f"cat {' '.join(['1'] * 3)}"),
        (3, ""),
        (4, f" {good}"),
        (5, "dog 1 2"),
        (6, "eel 1 x 3"),
        (7, "fox tail 1e-3 -2 .5"),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    words, bad = text.parse_word_vectors(df, 3)
    got = {r["word"]: (r["line_no"], list(r["vector"])) for r in words.collect()}
    assert got == {"cat": (2, [1.0, 1.0, 1.0]), "fox tail": (7, [np.float32(1e-3), -2.0, 0.5])}
    assert dict((r["line_no"], r["reason"]) for r in bad.collect()) == {3: "empty_line", 4: "empty_word", 5: "wrong_count", 6: "bad_number"}


def test_knn_join_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    X = np.round(rng.normal(size=(60, 4)), 1)
    X[10] = X[11]  # a repeated point gives tied distances
    rows = [(f"w{i:02d}", X[i].tolist()) for i in range(len(X))]
    df = spark.createDataFrame(rows, "word string, vector array<double>")
    got = {(r["query_id"], r["rank"]): r["neighbour_id"] for r in neighbors.knn_join(df, df, 3, "word", "vector", "word", "vector", exclude_self=True, block_rows=16).collect()}
    names = [w for w, _ in rows]
    for i, w in enumerate(names):
        d = np.sqrt(((X - X[i]) ** 2).sum(1))
        order = sorted((d[j], names[j]) for j in range(len(X)) if j != i)[:3]
        for r, (_, nb) in enumerate(order, start=1):
            assert got[(w, r)] == nb


def test_approximate_search_reaches_stated_recall(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = vectors.nearest_words(spark, root).select("word", "neighbour")
    approx = vectors.approximate_nearest_words(spark, root)
    assert approx.filter("word = neighbour").count() == 0
    hits = exact.join(approx.select("word", "neighbour"), ["word", "neighbour"]).count()
    assert hits / exact.count() >= 0.9
