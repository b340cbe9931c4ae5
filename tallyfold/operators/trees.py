"""Binary decision trees grown level by level.

Rows with equal features and label always stay together, so a tree is grown on these
patterns and their counts. While nodes hold many patterns, each level is one aggregation
of counts per (node, feature, value); that histogram, not the rows, comes to the driver,
where the best threshold of each node is chosen. Nodes with fewer patterns are finished by
one task each, in the same way. The node table is the model: (path, depth, feature,
threshold, n, n_pos, entropy, gain, ratio, prediction).
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, field, fields

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stats import entropy_bits

#: A node with at most this many patterns is finished in one task.
TASK_PATTERNS = 50_000
NODE_SCHEMA = "path string, depth int, n long, n_pos long, feature string, threshold double, gain double, ratio double"


@dataclass
class Node:
    path: str
    depth: int
    n: int
    n_pos: int
    feature: str | None = None
    threshold: float | None = None
    gain: float | None = None
    ratio: float | None = None

    @property
    def entropy(self) -> float:
        return entropy_bits([self.n - self.n_pos, self.n_pos])

    @property
    def prediction(self) -> int:
        return 1 if self.n_pos > self.n - self.n_pos else 0


@dataclass
class Tree:
    features: list[str]
    nodes: dict[str, Node] = field(default_factory=dict)

    def rows(self) -> list[Node]:
        return sorted(self.nodes.values(), key=lambda nd: (nd.depth, nd.path))


def level_histogram(patterns: DataFrame, tree: Tree, open_paths: list[str], label: str) -> pd.DataFrame:
    """Rows (c), positive rows (w1) and patterns (k) per node, feature and value, for the
    open nodes. ``patterns``: features, label and ``_n``, their number of rows.

    One Spark aggregation per tree level; like MLlib's tree learner, the small
    per-node histogram is what reaches the driver, never the rows. Its size is
    bounded by open nodes x features x distinct values.
    """
    path = _case(tree, "root", None, lambda nd: F.lit(nd.path))
    stack = F.explode(
        F.array(*[F.struct(F.lit(i).alias("idx"), F.col(f).cast("double").alias("value")) for i, f in enumerate(tree.features)])
    )
    rows = patterns.select(path.alias("_path"), F.col(label).cast("int").alias("_y"), "_n", stack.alias("_f"))
    rows = rows.filter(F.col("_path").isin(open_paths) & F.col("_f.value").isNotNull())
    agg = rows.groupBy("_path", F.col("_f.idx").alias("idx"), F.col("_f.value").alias("value")).agg(
        F.sum("_n").alias("c"), F.sum(F.when(F.col("_y") == 1, F.col("_n")).otherwise(0)).alias("w1"), F.count(F.lit(1)).alias("k")
    )
    return agg.toPandas()


def _h(n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
    n = n0 + n1
    with np.errstate(divide="ignore", invalid="ignore"):
        p0 = np.where(n > 0, n0 / n, 0.0)
        p1 = np.where(n > 0, n1 / n, 0.0)
        t0 = np.where(p0 > 0, -p0 * np.log2(np.where(p0 > 0, p0, 1.0)), 0.0)
        t1 = np.where(p1 > 0, -p1 * np.log2(np.where(p1 > 0, p1, 1.0)), 0.0)
    return t0 + t1


def best_splits(hist: pd.DataFrame, min_child: int, min_gain: float, criterion: str) -> dict[str, dict]:
    """Best threshold per node from a level histogram: left is value <= t; each child
    needs ``min_child`` rows and the gain must exceed ``min_gain``. The highest
    score (rounded to 9 places) wins; ties go to the lowest feature index, then the
    lowest threshold."""
    if hist.empty:
        return {}
    hist = hist.sort_values(["_path", "idx", "value"], kind="mergesort")
    own = hist.groupby(["_path", "idx"], sort=False)[["c", "w1", "k"]]
    n_l, p_l, k_l = own.cumsum().to_numpy(dtype="float64").T
    n, n_pos, k = own.transform("sum").to_numpy(dtype="float64").T
    n_r, p_r = n - n_l, n_pos - p_l
    gain = _h(n - n_pos, n_pos) - (n_l / n) * _h(n_l - p_l, p_l) - (n_r / n) * _h(n_r - p_r, p_r)
    split_info = _h(n_l, n_r)
    ok = (n_l >= min_child) & (n_r >= min_child) & (gain > min_gain)
    score = gain
    if criterion == "ratio":
        ok &= split_info > 0
        score = gain / np.where(split_info > 0, split_info, 1.0)
    found = pd.DataFrame({
        "path": hist["_path"].to_numpy(), "score": np.round(score, 9), "idx": hist["idx"].to_numpy(), "t": hist["value"].to_numpy(),
        "gain": gain, "split_info": split_info, "n_l": n_l, "pos_l": p_l, "k_l": k_l, "n_r": n_r, "pos_r": p_r, "k_r": k - k_l,
    })[ok]
    best = found.sort_values(["path", "score", "idx", "t"], ascending=[True, False, True, True]).drop_duplicates("path")
    return {r["path"]: r for r in best.to_dict("records")}


def split_nodes(tree: Tree, chosen: dict[str, dict]) -> dict[str, int]:
    """Split the nodes in ``chosen``; returns the new nodes with both labels and their
    number of patterns."""
    mixed = {}
    for path, r in sorted(chosen.items()):
        node = tree.nodes[path]
        node.feature, node.threshold, node.gain = tree.features[int(r["idx"])], float(r["t"]), float(r["gain"])
        node.ratio = float(r["gain"] / r["split_info"]) if r["split_info"] else None
        for side in "lr":
            child = Node(f"{path}.{side}", node.depth + 1, int(r[f"n_{side}"]), int(r[f"pos_{side}"]))
            tree.nodes[child.path] = child
            if 0 < child.n_pos < child.n:
                mixed[child.path] = int(r[f"k_{side}"])
    return mixed


def finish_node(pdf: pd.DataFrame, features: list[str], label: str, max_depth: int | None, **rules) -> list[Node]:
    """The subtree below one node, given by its patterns (``_path``, features, label, ``_n``)."""
    values, count = pdf[features].to_numpy(dtype="float64"), pdf["_n"].to_numpy()
    positive = np.where(pdf[label] == 1, count, 0)
    top = pdf["_path"].iloc[0]
    tree = Tree(features, {top: Node(top, top.count("."), int(count.sum()), int(positive.sum()))})
    at, depth, todo = pdf["_path"].to_numpy(dtype=object), top.count("."), [top]
    while todo and (max_depth is None or depth < max_depth):
        open_rows = np.flatnonzero(pd.Series(at).isin(todo))
        stacked = pd.DataFrame({
            "_path": np.repeat(at[open_rows], len(features)), "idx": np.tile(np.arange(len(features)), len(open_rows)), "value": values[open_rows].ravel(),
            "c": np.repeat(count[open_rows], len(features)), "w1": np.repeat(positive[open_rows], len(features)), "k": 1,
        })
        chosen = best_splits(stacked.groupby(["_path", "idx", "value"], as_index=False).sum(), **rules)
        todo = list(split_nodes(tree, chosen))
        for i in open_rows:
            if r := chosen.get(at[i]):
                at[i] += ".l" if values[i, int(r["idx"])] <= r["t"] else ".r"
        depth += 1
    return list(tree.nodes.values())


def grow_tree(
    df: DataFrame,
    features: list[str],
    label: str,
    max_depth: int | None = 2,
    min_child: int = 2,
    min_gain: float = 1e-5,
    criterion: str = "gain",
) -> Tree:
    """Grow a tree on rows of ``df`` (features and label non-null), level by level.

    criterion 'gain' picks the highest information gain; 'ratio' the highest gain
    ratio among candidates with gain > min_gain (C4.5 style, no pruning).
    """
    tree = Tree(list(features))
    rules = {"min_child": min_child, "min_gain": min_gain, "criterion": criterion}
    patterns = df.groupBy(*features, label).agg(F.count(F.lit(1)).alias("_n")).cache()
    stats = patterns.agg(F.sum("_n").alias("n"), F.sum(F.col(label).cast("long") * F.col("_n")).alias("p"), F.count(F.lit(1)).alias("k")).first()
    root = tree.nodes["root"] = Node("root", 0, int(stats["n"] or 0), int(stats["p"] or 0))
    todo = {"root": stats["k"]} if 0 < root.n_pos < root.n else {}
    small: list[str] = []
    depth = 0
    while todo and (max_depth is None or depth < max_depth):
        small += [path for path, k in todo.items() if k <= TASK_PATTERNS]
        large = [path for path, k in todo.items() if k > TASK_PATTERNS]
        todo = split_nodes(tree, best_splits(level_histogram(patterns, tree, large, label), **rules)) if large else {}
        depth += 1
    if small:

        def finish(pdf: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame([astuple(nd) for nd in finish_node(pdf, features, label, max_depth, **rules)], columns=[f.name for f in fields(Node)])

        path = _case(tree, "root", None, lambda nd: F.lit(nd.path))
        below = patterns.withColumn("_path", path).where(F.col("_path").isin(small)).groupBy("_path").applyInPandas(finish, NODE_SCHEMA)
        tree.nodes |= {r["path"]: Node(**r.asDict()) for r in below.collect()}
    patterns.unpersist()
    return tree


def _case(tree: Tree, path: str, max_depth: int | None, value) -> Column:
    """Nested CASE expression of the subtree at ``path``: linear in its node count."""
    nd = tree.nodes[path]
    if nd.feature is None or (max_depth is not None and nd.depth >= max_depth):
        return value(nd)
    go_left = F.col(nd.feature).cast("double") <= F.lit(float(nd.threshold))
    return F.when(go_left, _case(tree, path + ".l", max_depth, value)).otherwise(_case(tree, path + ".r", max_depth, value))


def predict(df: DataFrame, tree: Tree, out: str = "pred", max_depth: int | None = None) -> DataFrame:
    """Add the majority label of the reached node."""
    return df.withColumn(out, _case(tree, "root", max_depth, lambda nd: F.lit(nd.prediction)).cast("int"))


def leaves(tree: Tree, max_depth: int | None = None) -> list[Node]:
    out = []
    for nd in tree.nodes.values():
        if max_depth is not None and nd.depth > max_depth:
            continue
        is_leaf = nd.feature is None or (max_depth is not None and nd.depth == max_depth)
        if is_leaf:
            out.append(nd)
    return out
