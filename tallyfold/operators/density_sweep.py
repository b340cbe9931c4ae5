"""DBSCAN for many settings at once, on points in the plane.

For one ``eps``, a point is core for every ``min_points`` up to the size of its
neighbourhood. Give each point that size (capped at the largest ``min_points``) and each
pair within ``eps`` the smaller of its two sizes: the clusters of a setting are then the
components of a maximum spanning forest without the points and links below ``min_points``,
so one forest per ``eps`` answers all settings by counting.

Points lie in a grid of cells, all of whose points are within ``eps`` of each other. A cell
with enough points for every setting is one node, whatever its size. Tiles of cells, with
the rim of cells that their points can reach, are handled on their own; each returns only
its own forest, and the forests of an ``eps`` are merged. Their size grows with the occupied
area, not with the number of points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells along the side of a tile, and those beyond it that its points' neighbours reach.
TILE, RIM = 32, 4
REACH = [(i, j) for i in range(-2, 3) for j in range(-2, 3)]


def any_within(a: np.ndarray, b: np.ndarray, eps: float) -> bool:
    """Whether a point of ``a`` lies within ``eps`` of one of ``b``. Boxes around the
    points settle most cases; the larger set is halved where they do not."""
    low, high = np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)), np.maximum(a.max(0) - b.min(0), b.max(0) - a.min(0))
    if np.linalg.norm(np.maximum(low, 0)) > eps * (1 + 1e-9):
        return False
    if np.linalg.norm(high) <= eps * (1 - 1e-9):
        return True
    if len(a) * len(b) <= 4096:
        return bool((np.sqrt(((a[:, None] - b[None]) ** 2).sum(-1)) <= eps).any())
    if len(a) < len(b):
        a, b = b, a
    side = int(np.argmax(np.ptp(a, axis=0)))
    order = np.argpartition(a[:, side], len(a) // 2)
    return any_within(a[order[: len(a) // 2]], b, eps) or any_within(a[order[len(a) // 2 :]], b, eps)


def spanning_forest(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Places of the links that form a maximum spanning forest."""
    ends, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = list(range(len(ends)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    kept = []
    left, right = codes[: len(a)].tolist(), codes[len(a) :].tolist()
    for k in np.argsort(-weight, kind="stable").tolist():
        i, j = root(left[k]), root(right[k])
        if i != j:
            parent[i] = j
            kept.append(k)
    return np.array(kept, np.int64)


def tile_parts(tile: pd.DataFrame, most: int) -> pd.DataFrame:
    """What a tile adds for its ``eps``, as rows (kind, a, b, size, n): its ``node``s and
    ``reach``ed points by size, and the ``link``s of its forest."""
    eps = float(tile["eps"].iloc[0])
    tile = tile.sort_values(["cx", "cy", "id"], ignore_index=True)
    at, ids, n, own = tile[["x", "y"]].to_numpy(), tile["id"].to_numpy(), tile["n"].to_numpy(), tile["own"].to_numpy()
    cell = tile[["cx", "cy"]].to_numpy()
    first = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]).any(1)])
    spans = {tuple(cell[i]): slice(i, j) for i, j in zip(first.tolist(), [*first[1:].tolist(), len(cell)], strict=True)}
    full = {c: n[s].sum() >= most for c, s in spans.items()}

    def near(c: tuple) -> np.ndarray:
        found = [spans[q] for i, j in REACH if (q := (c[0] + i, c[1] + j)) in spans]
        return np.concatenate([np.arange(s.start, s.stop) for s in found])

    # Sizes of neighbourhoods; beyond two cells from the tile they miss points and are not used
    size = np.full(len(at), most)
    met = {}
    for c, s in spans.items():
        if not full[c]:
            others = near(c)
            within = np.sqrt(((at[s][:, None] - at[others][None]) ** 2).sum(-1)) <= eps
            size[s] = np.minimum(within @ n[others], most)
            if own[s.start]:
                met[c] = others, within
    node = ids.copy()
    for c, s in spans.items():
        if full[c]:
            node[s] = ids[s.start]

    reached = size.copy()
    a, b, weight = [], [], []
    for c, (others, within) in met.items():
        s = spans[c]
        reached[s] = np.where(within, size[others][None], 0).max(1)
        i, j = np.nonzero(within)
        pairs = np.unique(np.stack([ids[s][i], node[others][j], np.minimum(size[s][i], size[others][j])], 1), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        for out, column in zip((a, b, weight), pairs.T, strict=True):
            out.append(column)
    for c, s in spans.items():
        if full[c] and own[s.start]:
            for q in ((c[0] + i, c[1] + j) for i, j in REACH if (i, j) > (0, 0)):
                if full.get(q) and any_within(at[s], at[spans[q]], eps):
                    for out, value in zip((a, b, weight), (ids[s.start], ids[spans[q].start], most), strict=True):
                        out.append(np.array([value]))
    links = np.stack([np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b, weight)], 1)
    links = links[spanning_forest(*links.T)]
    single = own & (node == ids)
    counts = [("node", np.bincount(size[single], minlength=most + 1)), ("reach", np.bincount(reached[own], weights=n[own], minlength=most + 1))]
    parts = [pd.DataFrame({"kind": kind, "a": 0, "b": 0, "size": np.arange(most + 1), "n": c.astype(np.int64)}) for kind, c in counts]
    parts.append(pd.DataFrame({"kind": "link", "a": links[:, 0], "b": links[:, 1], "size": links[:, 2], "n": 1}))
    return pd.concat(parts).assign(eps=eps)[["eps", "kind", "a", "b", "size", "n"]]


def sweep(points: DataFrame, eps: list[float], least: int, most: int) -> DataFrame:
    """Clusters and noise of the ``points`` (id, x, y) for each ``eps`` and each
    ``min_points`` from ``least`` to ``most``: (eps, min_points, n_clusters, n_noise).

    Neighbourhoods include their point and pairs at exactly ``eps``. Equal points are
    counted together before anything else; points without both coordinates are left out."""
    places = points.where("x is not null and y is not null").groupBy("x", "y").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    side = F.col("eps") / (2**0.5 * (1 + 1e-9))
    cells = places.withColumn("eps", F.explode(F.array(*map(F.lit, eps)))).withColumns({"cx": F.floor(F.col("x") / side), "cy": F.floor(F.col("y") / side)})
    for c in ("cx", "cy"):  # the tile of a cell, and those whose rim it is in
        tiles = F.sequence(F.floor((F.col(c) - RIM) / TILE), F.floor((F.col(c) + RIM) / TILE))
        cells = cells.withColumn(f"t{c}", F.explode(tiles))
    own = (F.floor(F.col("cx") / TILE) == F.col("tcx")) & (F.floor(F.col("cy") / TILE) == F.col("tcy"))
    shape = "eps double, kind string, a long, b long, size long, n long"
    parts = cells.withColumn("own", own).groupBy("eps", "tcx", "tcy").applyInPandas(lambda tile: tile_parts(tile, most), shape).cache()

    def merged(links: pd.DataFrame) -> pd.DataFrame:
        return links.iloc[spanning_forest(*(links[c].to_numpy() for c in ("a", "b", "size")))]

    forest = parts.where("kind = 'link'").groupBy("eps").applyInPandas(merged, shape)
    counts = parts.where("kind <> 'link'").unionByName(forest).groupBy("eps", "kind", "size").agg(F.sum("n").alias("n"))
    core = F.col("size") >= F.col("min_points")
    signed = F.when(core & (F.col("kind") == "node"), F.col("n")).when(core & (F.col("kind") == "link"), -F.col("n")).otherwise(0)
    noise = F.when(~core & (F.col("kind") == "reach"), F.col("n")).otherwise(0)
    settings = counts.withColumn("min_points", F.explode(F.sequence(F.lit(least), F.lit(most))))
    return settings.groupBy("eps", "min_points").agg(F.sum(signed).alias("n_clusters"), F.sum(noise).alias("n_noise"))
