"""Distributed statistics: Pearson correlations, entropies, class histograms and the
best threshold split of many features at once.

Correlations are one aggregation pass with population moments over pairwise
non-null rows. Split search turns rows into (feature, value, label) counts, so the
shuffled data is bounded by distinct values, not rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pair_exprs(a: str, b: str, key: str) -> list[Column]:
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    return [
        F.count_if(both).alias(f"n{key}"),
        F.covar_pop(x, y).alias(f"c{key}"),
        F.stddev_pop(x).alias(f"sx{key}"),
        F.stddev_pop(y).alias(f"sy{key}"),
    ]


def _r(row, key: str):
    n, c, sx, sy = row[f"n{key}"], row[f"c{key}"], row[f"sx{key}"], row[f"sy{key}"]
    if n is None or n < 2 or c is None or not sx or not sy:
        return n, None
    r = c / (sx * sy)
    return n, max(-1.0, min(1.0, r))


def pairwise_correlations(df: DataFrame, pairs: list[tuple[str, str]]) -> list[tuple[str, str, int, float | None]]:
    """Pearson r of each (a, b) over rows where both are non-null, population moments;
    None when a side is constant or n < 2. One aggregation pass for all pairs."""
    exprs = []
    for i, (a, b) in enumerate(pairs):
        exprs += _pair_exprs(a, b, str(i))
    row = df.agg(*exprs).first()
    out = []
    for i, (a, b) in enumerate(pairs):
        n, r = _r(row, str(i))
        out.append((a, b, int(n or 0), r))
    return out


def entropy_bits(counts: list[float]) -> float:
    total = sum(counts)
    if total <= 0:
        return 0.0
    return -sum((c / total) * math.log2(c / total) for c in counts if c > 0)


def _h2(n0: Column, n1: Column) -> Column:
    """Entropy in bits of two counts, as a column."""
    n = n0 + n1
    p0 = F.try_divide(n0, n)
    p1 = F.try_divide(n1, n)
    t0 = F.when(p0 > 0, -p0 * F.log2(p0)).otherwise(F.lit(0.0))
    t1 = F.when(p1 > 0, -p1 * F.log2(p1)).otherwise(F.lit(0.0))
    return F.coalesce(t0 + t1, F.lit(0.0))


def long_features(df: DataFrame, keys: list[str], features: list[str], label: str, weight: Column | None = None) -> DataFrame:
    """Unpivot to (keys..., feature, idx, value, label, w) keeping non-null values."""
    stack = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("idx"), F.col(f).cast("double").alias("value")) for i, f in enumerate(features)])
    ).alias("_f")
    w = weight if weight is not None else F.lit(1.0)
    return (
        df.select(*keys, F.col(label).alias("_y"), w.alias("_w"), stack)
        .select(*keys, "_f.feature", "_f.idx", "_f.value", "_y", "_w")
        .filter(F.col("value").isNotNull() & F.col("_y").isNotNull())
    )


def threshold_candidates(df: DataFrame, keys: list[str], features: list[str], label: str, min_child: int = 2) -> DataFrame:
    """Binary-label split statistics of every observed threshold of every feature,
    per node key: (keys, feature, idx, t, n, n_pos, n_l, pos_l, n_r, pos_r,
    parent_entropy, gain, split_info). Left is value <= t; both children need
    ``min_child`` rows."""
    long = long_features(df, keys, features, label)
    counts = long.groupBy(*keys, "feature", "idx", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).alias("_p")
    )
    w_cum = Window.partitionBy(*keys, "feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*keys, "feature")
    cum = counts.select(
        *keys,
        "feature",
        "idx",
        F.col("value").alias("t"),
        F.sum("_n").over(w_cum).alias("n_l"),
        F.sum("_p").over(w_cum).alias("pos_l"),
        F.sum("_n").over(w_all).alias("n"),
        F.sum("_p").over(w_all).alias("n_pos"),
    )
    n_l = F.col("n_l").cast("double")
    n_r = (F.col("n") - F.col("n_l")).cast("double")
    pos_r = (F.col("n_pos") - F.col("pos_l")).cast("double")
    parent = _h2((F.col("n") - F.col("n_pos")).cast("double"), F.col("n_pos").cast("double"))
    left = _h2(n_l - F.col("pos_l"), F.col("pos_l").cast("double"))
    right = _h2(n_r - pos_r, pos_r)
    n = F.col("n").cast("double")
    gain = parent - (n_l / n) * left - (n_r / n) * right
    split_info = _h2(n_l, n_r)
    return (
        cum.withColumn("n_r", F.col("n") - F.col("n_l"))
        .withColumn("pos_r", F.col("n_pos") - F.col("pos_l"))
        .withColumn("parent_entropy", parent)
        .withColumn("gain", gain)
        .withColumn("split_info", split_info)
        .filter((F.col("n_l") >= min_child) & (F.col("n_r") >= min_child))
    )


def best_per_key(cands: DataFrame, keys: list[str], score: Column) -> DataFrame:
    """The candidate with the highest score (rounded to 9 places) per key; ties to
    the lowest feature index, then the lowest threshold."""
    ordered = cands.withColumn("_score", F.round(score, 9))
    w = Window.partitionBy(*keys).orderBy(F.desc("_score"), F.asc("idx"), F.asc("t"))
    return ordered.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") == 1).drop("_rk", "_score")
