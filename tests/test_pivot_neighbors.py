"""Pruned nearest neighbours against brute force, on made-up points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tallyfold.operators.pivot_neighbors import pivot_visits, pruned_knn


def table(spark, points, groups):
    return spark.createDataFrame([(i, int(g), p.tolist()) for i, (p, g) in enumerate(zip(points, groups, strict=True))], "id long, g int, v array<double>")


def test_neighbours_equal_brute_force_with_ties_and_small_groups(spark):
    rng = np.random.default_rng(2)
    # Rounding makes ties, a third of the rows share one place, and group 2 has two rows.
    points = rng.normal(size=(400, 3)).round(1)
    points[::3] = 0.5
    groups = np.where(np.arange(400) < 2, 2, np.arange(400) % 2)
    asked = rng.normal(size=(60, 3)).round(1)
    of = np.arange(60) % 4
    found = pruned_knn(table(spark, asked, of), table(spark, points, groups), 4, "id", "v", "id", "v", group="g").collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.neighbour_id)
    for i, p in enumerate(asked):
        own = np.flatnonzero(groups == of[i])
        away = np.sqrt(((points[own] - p) ** 2).sum(1))
        assert got.get(i, []) == own[np.lexsort((own, away))[:4]].tolist()


def test_most_cells_are_skipped(spark):
    points = np.random.default_rng(4).random((4000, 2))
    df = table(spark, points, np.zeros(4000))
    asked, cells = pivot_visits(df, df, 3, "v", "id", "v", "g")
    sizes = cells.groupBy("_cell").agg(F.count("*").alias("n"))
    compared = asked.join(sizes, "_cell").agg(F.sum("n")).first()[0]
    assert cells.count() == 4000 and compared < 0.15 * 4000 * 4000


def test_queries_visit_few_cells_in_more_dimensions(spark):
    points = np.random.default_rng(4).normal(size=(4000, 6))
    df = table(spark, points, np.zeros(4000))
    asked, _ = pivot_visits(df, df, 5, "v", "id", "v", "g")
    # Of 64 cells; nearly all of them if only distances to pivots bound the neighbours.
    assert asked.count() < 0.5 * 64 * 4000
