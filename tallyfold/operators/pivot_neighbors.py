"""Exact nearest neighbours in which most rows are never compared.

Some corpus rows serve as pivots, and every row belongs to the cell of its nearest pivot. A
query first searches its own cell, which tells how far its k-th neighbour can be at most. No
row of another cell is nearer than the plane half way between the two pivots, nor than the
cell's outermost row allows, so a query only visits the few cells that may hold one of its
neighbours, and takes from them only rows within the distance known so far.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from .neighbors import empty_frame

#: Pivots at most; every task holds them all.
MOST_PIVOTS = 1000
#: Query rows that meet a cell in one task, about, even if all of them visit it.
QUERY_ROWS = 200_000
#: Distances that a task computes at once.
CHUNK = 2_000_000
#: Allowance for rounding in the bounds, as a share of the largest distance.
SLACK = 1e-6


def squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances, but for rounding in the order of 1e-15 of the squared norms."""
    return np.maximum((points * points).sum(1)[:, None] + (others * others).sum(1) - 2 * points @ others.T, 0)


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    middle = pivots.mean(0)
    return np.sqrt(squares(points - middle, pivots - middle))


def cells_to_visit(away: np.ndarray, between: np.ndarray, radius: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Which cells may hold a row within ``bound`` of each query, for rows of distances to the
    pivots. ``between`` are the distances of the pivots, ``radius`` those of the cells'
    outermost rows, negative for empty cells."""
    home = away.argmin(1)
    own = away[np.arange(len(away)), home][:, None]
    apart = between[home]
    plane = np.divide(away**2 - own**2, 2 * apart, out=np.zeros_like(away), where=apart > 0)
    nearest = np.maximum(away - radius, plane)
    return (nearest <= bound[:, None] + SLACK * (1 + away.max(1, keepdims=True))) & (radius >= 0)


def meet_in_cells(query: DataFrame, cells: DataFrame, parts: int, group: str, search: Callable, shape: T.StructType) -> DataFrame:
    """``search(queries, rows)`` for the query rows and the corpus rows of each ``_cell``, the
    queries in ``parts`` blocks. Names of the rows' columns begin with ``row_``."""
    asked = query.withColumn("_part", F.pmod(F.xxhash64(*[c for c in query.columns if c != "_cell"]), F.lit(parts)).cast("int"))
    # Both sides may come from one table, so the rows' columns get names of their own.
    rows = cells.select(*[F.col(c).alias(f"row_{c}") for c in cells.columns], F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("row__part"))
    key = [group, "_cell", "_part"]
    return asked.groupBy(*key).cogroup(rows.groupBy(*[f"row_{c}" for c in key])).applyInPandas(search, shape)


def pivot_visits(query: DataFrame, corpus: DataFrame, k: int, qvec: str, cid: str, cvec: str, group: str) -> tuple[DataFrame, DataFrame]:
    """(query rows with each ``_cell`` they have to visit and the ``_bound`` on the distance of
    their k-th neighbour, corpus rows with their ``_cell``)."""
    largest = corpus.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    count = min(MOST_PIVOTS, math.ceil(math.sqrt(largest)))
    drawn = Window.partitionBy(group).orderBy(F.xxhash64(cid), cid)
    first = corpus.withColumn("_at", F.row_number().over(drawn)).where(F.col("_at") <= count).select(group, cvec).collect()
    pivots = {g: np.unique([r[1] for r in first if r[0] == g], axis=0).astype(float) for g in {r[0] for r in first}}

    def by_group(groups: pd.Series, vectors: pd.Series):
        """(group, positions, distances to the pivots) for at most 1,000 rows of one group."""
        for g, at in groups.reset_index(drop=True).groupby(groups.to_numpy()).groups.items():
            for lo in range(0, len(at) if g in pivots else 0, 1000):
                part = np.asarray(at[lo : lo + 1000])
                yield g, part, distances(np.stack(vectors.to_numpy()[part]).astype(float), pivots[g])

    @F.pandas_udf("cell int, away double")
    def home(groups: pd.Series, vectors: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"cell": np.zeros(len(groups), dtype="int32"), "away": np.zeros(len(groups))})
        for _, part, away in by_group(groups, vectors):
            out.loc[part, "cell"], out.loc[part, "away"] = away.argmin(1).astype("int32"), away.min(1)
        return out

    # Of rows at one place, only the k with the smallest ids can be neighbours.
    same = Window.partitionBy(group, cvec).orderBy(cid)
    distinct = corpus.withColumn("_same", F.row_number().over(same)).where(F.col("_same") <= k).drop("_same")
    placed = cut_lineage(distinct.withColumn("_home", home(group, cvec)).select("*", F.col("_home.cell").alias("_cell"), F.col("_home.away").alias("_away")).drop("_home"))
    near = Window.partitionBy(group, "_cell").orderBy("_away")
    kth_rows = placed.select(group, "_cell", "_away", F.row_number().over(near).alias("_at")).where(F.col("_at") == k)
    reach = placed.groupBy(group, "_cell").agg(F.max("_away").alias("_away"), F.lit(0).alias("_at"))
    radius = {g: np.full(len(p), -1.0) for g, p in pivots.items()}
    kth = {g: np.full(len(p), np.inf) for g, p in pivots.items()}
    for g, cell, away, at in reach.union(kth_rows).collect():
        (kth if at else radius)[g][cell] = away
    between = {g: distances(p, p) for g, p in pivots.items()}
    columns = query.columns

    def search_home(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        bound = np.full(len(asked), np.inf)
        if len(asked) and len(rows) >= k:
            points, others = np.stack(asked[qvec]).astype(float), np.stack(rows[f"row_{cvec}"]).astype(float)
            middle = others.mean(0)
            step = max(1, CHUNK // len(others))
            for lo in range(0, len(points), step):
                away = squares(points[lo : lo + step] - middle, others - middle)
                bound[lo : lo + step] = np.sqrt(np.partition(away, k - 1, axis=1)[:, k - 1])
        return asked[columns].assign(_bound=bound)

    @F.pandas_udf("cells array<int>, bound double")
    def visits(groups: pd.Series, vectors: pd.Series, found: pd.Series) -> pd.DataFrame:
        cells, bound = [np.zeros(0, dtype="int32")] * len(groups), found.to_numpy(float, copy=True)
        for g, part, away in by_group(groups, vectors):
            # The k-th row of any cell is no farther than its pivot and that row's distance from it.
            bound[part] = np.minimum(bound[part], (away + kth[g]).min(1))
            for i, row in zip(part, cells_to_visit(away, between[g], radius[g], bound[part]), strict=True):
                cells[i] = np.flatnonzero(row).astype("int32")
        return pd.DataFrame({"cells": pd.Series(cells, dtype=object), "bound": bound})

    parts = math.ceil((query.count() or 1) / QUERY_ROWS)
    own = query.withColumn("_cell", home(group, qvec)["cell"])
    shape = T.StructType([*query.schema.fields, T.StructField("_bound", T.DoubleType())])
    bounded = meet_in_cells(own, placed.select(group, cvec, "_cell"), parts, group, search_home, shape)
    found = bounded.withColumn("_visits", visits(group, qvec, "_bound"))
    return found.select(*query.columns, F.col("_visits.bound").alias("_bound"), F.explode("_visits.cells").alias("_cell")), placed


def pruned_knn(query: DataFrame, corpus: DataFrame, k: int, qid: str, qvec: str, cid: str, cvec: str, group: str | None = None) -> DataFrame:
    """(group, query_id, rank, neighbour_id, distance): the k nearest corpus rows of each query
    row by Euclidean distance, ties to the smaller id; with a ``group`` column, among the
    corpus rows of the same group. The result is that of ``knn_join``."""
    name = group or "_all"
    if group is None:
        query, corpus = query.withColumn(name, F.lit(0)), corpus.withColumn(name, F.lit(0))
    query, corpus = query.select(name, qid, qvec), corpus.select(name, cid, cvec)
    asked, cells = pivot_visits(query, corpus, k, qvec, cid, cvec, name)
    shape = T.StructType([
        T.StructField(name, query.schema[name].dataType), T.StructField("query_id", query.schema[qid].dataType),
        T.StructField("neighbour_id", corpus.schema[cid].dataType), T.StructField("distance", T.DoubleType()),
    ])

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The rows of a cell within each query's bound."""
        if not len(asked) or not len(rows):
            return empty_frame(shape)
        points, others = np.stack(asked[qvec]).astype(float), np.stack(rows[f"row_{cvec}"]).astype(float)
        middle, bound = others.mean(0), asked["_bound"].to_numpy(float)
        step, found = max(1, CHUNK // len(others)), []
        for lo in range(0, len(points), step):
            some = points[lo : lo + step]
            away = squares(some - middle, others - middle)
            limit = bound[lo : lo + step]
            i, j = np.nonzero(away <= (limit**2 + SLACK * (limit**2 + away.max(1) * SLACK))[:, None])
            found.append((lo + i, j, np.sqrt(((others[j] - some[i]) ** 2).sum(1))))
        i, j, distance = map(np.concatenate, zip(*found, strict=True))
        # No more than k of one cell can be among the nearest.
        ids = rows[f"row_{cid}"].to_numpy()[j]
        order = np.lexsort((ids, distance, i))
        i, j, distance, ids = i[order], j[order], distance[order], ids[order]
        kept = np.arange(len(i)) - np.searchsorted(i, i) < k
        return pd.DataFrame({name: asked[name].iloc[0], "query_id": asked[qid].to_numpy()[i[kept]], "neighbour_id": ids[kept], "distance": distance[kept]})

    parts = math.ceil((query.count() or 1) / QUERY_ROWS)
    found = meet_in_cells(asked, cells.drop("_away"), parts, name, search, shape)
    best = Window.partitionBy(name, "query_id").orderBy("distance", "neighbour_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    # Scores read their votes several times; the search shall run once.
    return cut_lineage(ranked.select(*([group] if group else []), "query_id", "rank", "neighbour_id", "distance"))
