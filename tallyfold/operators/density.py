"""Density-based clustering (DBSCAN) as Spark joins and aggregates.

Points lie in a grid of cells, all of whose points are within eps of each other. A cell
with at least ``min_points`` points thus holds core points only, and all core points of a
cell share a cluster. Distances are computed for the points of thinner cells, of which a cell
has fewer than ``min_points``, and between cells whose outermost points do not settle
whether they touch: no table of all pairs within eps is built.

Clusters are the connected components of the touching cells, found by min-label
propagation: each round every vertex takes the smallest label among itself and its
neighbours, then the label of its label (pointer jumping), until no label changes. Each
round's labels are written as a reliable checkpoint: the plan stays one round
deep (nested plans would grow without bound), and a long chain of rounds survives
executor loss without recomputation from the start.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .density_sweep import any_within


def connected_labels(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(v, label): smallest vertex id of each vertex's component. ``edges`` hold
    (a, b) pairs, both directions are used."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).cache()
    labels = cut_lineage(vertices.select("v", F.col("v").alias("label")))
    while True:
        offers = both.join(labels.withColumnRenamed("v", "a"), on="a").select(F.col("b").alias("v"), "label")
        agg = labels.unionByName(offers).groupBy("v").agg(F.min("label").alias("label")).cache()
        # Pointer jumping: a label is a vertex of the same component, so its own
        # label may be taken too; chains then shorten geometrically.
        target = agg.select(F.col("v").alias("_jv"), F.col("label").alias("_j"))
        jump = agg.join(target, F.col("label") == F.col("_jv"), how="left")
        new = jump.select("v", F.least(F.col("label"), F.coalesce(F.col("_j"), F.col("label"))).alias("label"))
        new = cut_lineage(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), on="v").filter(F.col("label") < F.col("old")).count()
        agg.unpersist()
        labels = new
        if changed == 0:
            return labels


def touching_cells(cores: DataFrame, steps: list[tuple[int, ...]], eps: float) -> DataFrame:
    """(v, label) of cells, given by their smallest core point: the smallest of all cells
    that are joined by pairs of core points within ``eps``. ``cores``: v, cell, at."""
    dims = range(len(steps[0]))
    outer = [f("at", F.col("at")[i]) for i in dims for f in (F.min_by, F.max_by)]
    cells = cut_lineage(cores.groupBy("cell").agg(F.min("v").alias("v"), F.array(*outer).alias("outer")))
    ahead = cells.select(F.col("v").alias("a"), F.col("outer").alias("outer_a"), _around("cell", [s for s in steps if s > (0,) * len(s)]).alias("cell"))
    pairs = ahead.join(cells.select("cell", F.col("v").alias("b"), F.col("outer").alias("outer_b")), "cell")
    near = F.exists("outer_a", lambda p: F.exists("outer_b", lambda q: _distance(p, q, len(dims)) <= eps))
    pairs = cut_lineage(pairs.select("a", "b", "outer_a", "outer_b", near.alias("near")))
    labels = connected_labels(cells.select("v"), pairs.where("near"))

    # Cells that are not joined yet, but whose boxes are near enough
    def beyond(at: Column, outer: str) -> Column:
        sides = [F.greatest(F.col(outer)[2 * i][i] - at[i], at[i] - F.col(outer)[2 * i + 1][i], F.lit(0.0)) for i in dims]
        return F.sqrt(sum((s * s for s in sides[1:]), sides[0] * sides[0]))

    of = [labels.select(F.col("v").alias(c), F.col("label").alias(f"label_{c}")) for c in "ab"]
    apart = cut_lineage(pairs.where("not near").join(of[0], "a").join(of[1], "b").where("label_a <> label_b").select("a", "b", "outer_a", "outer_b"))
    points = cores.join(cells.select("cell", F.col("v").alias("c")), "cell").select("c", "at")
    ends = [
        apart.join(points, F.col("c") == F.col(own)).where(beyond(F.col("at"), f"outer_{other}") <= eps * (1 + 1e-9)).select("a", "b", "at", F.lit(own).alias("side"))
        for own, other in ("ab", "ba")
    ]

    def meet(pair: pd.DataFrame) -> pd.DataFrame:
        left, right = (pair.loc[pair["side"] == c, "at"] for c in "ab")
        found = len(left) and len(right) and any_within(np.stack(left), np.stack(right), eps)
        return pair[["a", "b"]].head(1 if found else 0)

    kind = cells.schema["v"].dataType.simpleString()
    more = cut_lineage(ends[0].union(ends[1]).groupBy("a", "b").applyInPandas(meet, f"a {kind}, b {kind}"))
    return labels if more.isEmpty() else connected_labels(cells.select("v"), pairs.where("near").select("a", "b").union(more))


def _distance(p: Column, q: Column, dims: int) -> Column:
    return F.sqrt(sum(((p[i] - q[i]) * (p[i] - q[i]) for i in range(1, dims)), (p[0] - q[0]) * (p[0] - q[0])))


def _around(cell: str, steps: list[tuple[int, ...]]) -> Column:
    """One row for each cell that lies a step from ``cell``."""
    return F.explode(F.array(*[F.array(*[F.col(cell)[i] + d for i, d in enumerate(s)]) for s in steps]))


def dbscan(points: DataFrame, pid: str, vec: str, eps: float, min_points: int) -> DataFrame:
    """(pid, cluster_id, is_core). A point is core when at least ``min_points`` points,
    itself included, lie within ``eps``. Clusters are named by their smallest core id; a
    border point joins the adjacent core cluster with the smallest name; noise is
    -1. Meant for points of few dimensions, as each adds to the cells around a cell."""
    dims = points.agg(F.max(F.size(vec))).first()[0] or 1
    side = eps / (dims**0.5 * (1 + 1e-9))
    reach = range(-int(np.ceil(dims**0.5)), int(np.ceil(dims**0.5)) + 1)
    steps = [s for s in product(reach, repeat=dims) if sum(max(abs(d) - 1, 0) ** 2 for d in s) <= dims]
    at = F.col(vec).cast("array<double>")
    rows = cut_lineage(points.select(F.col(pid).alias("v"), at.alias("at"), F.transform(at, lambda x: F.floor(x / side)).alias("cell")))
    full = rows.groupBy("cell").agg((F.count("*") >= min_points).alias("full"))
    rows = cut_lineage(rows.join(full, "cell"))
    thin = rows.where("not full")

    def within(others: DataFrame) -> DataFrame:
        """Thin points (v) with each of the ``others`` (cell, there, ...) in reach."""
        visits = thin.select("v", "at", _around("cell", steps).alias("cell"))
        return visits.join(others, "cell").where(_distance(F.col("at"), F.col("there"), dims) <= eps)

    places = rows.groupBy("cell", F.col("at").alias("there")).agg(F.count("*").alias("n"))
    dense = within(places).groupBy("v").agg(F.sum("n").alias("n")).where(F.col("n") >= min_points).select("v")
    cores = cut_lineage(rows.where("full").select("v", "cell", "at").union(thin.join(dense, "v", "left_semi").select("v", "cell", "at")))
    names = touching_cells(cores, steps, eps)
    clusters = cut_lineage(cores.groupBy("cell").agg(F.min("v").alias("v")).join(names, "v").select("cell", "label"))
    near = within(cores.select("cell", F.col("at").alias("there")).distinct().join(clusters, "cell")).groupBy("v").agg(F.min("label").alias("near"))
    found = cores.join(clusters, "cell").select("v", F.col("label").cast("long").alias("cluster_id"), F.lit(True).alias("is_core"))
    rest = thin.join(cores, "v", "left_anti").join(near, "v", "left").select("v", F.coalesce("near", F.lit(-1)).cast("long"), F.lit(False))
    return found.union(rest).withColumnRenamed("v", pid)
