"""Feature preparation fitted on training rows and applied to any rows.

Fitting is one aggregation that returns a few numbers per column to the driver;
applying is a projection, so a fitted transform also works on a stream.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_to_null(df: DataFrame, sentinels: dict[str, float]) -> DataFrame:
    """Replace a sentinel value meaning 'missing' by null, per column."""
    return df.withColumns({c: F.when(F.col(c) == F.lit(v), F.lit(None)).otherwise(F.col(c)) for c, v in sentinels.items()})


def fit_fill(train: DataFrame, cols: list[str], how: str = "mean") -> dict[str, float | None]:
    """Mean, or exact median (middle pair averaged), of each column's non-null values."""
    if how == "mean":
        row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
        return {c: row[c] for c in cols}
    if how == "median":
        return {c: q[0] for c, q in exact_quantiles(train, cols, [0.5]).items()}
    raise ValueError(f"unknown fill {how!r}")


def apply_fill(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(v).cast("double")) for c, v in fills.items()})


def fit_standard(train: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column's non-null values."""
    row = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols],
    ).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def apply_standard(df: DataFrame, params: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """(x - mean) / sd; a column with sd 0 gives 0; null stays null."""
    out = {}
    for c, (m, s) in params.items():
        x = F.col(c).cast("double")
        if not s:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(m)) / F.lit(s)
    return df.withColumns(out)


def fit_minmax(train: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    row = train.agg(
        *[F.min(F.col(c).cast("double")).alias(f"a_{c}") for c in cols],
        *[F.max(F.col(c).cast("double")).alias(f"b_{c}") for c in cols],
    ).first()
    return {c: (row[f"a_{c}"], row[f"b_{c}"]) for c in cols}


def apply_minmax(df: DataFrame, params: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """(x - min) / (max - min), not clipped; a constant column gives 0; null stays null."""
    out = {}
    for c, (lo, hi) in params.items():
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(out)


def equal_width_bin(x: Column, lo: float | None, hi: float | None, bins: int = 10) -> Column:
    """Zero-based equal-width bins closed on the right: ceil((x - min) / w) - 1, clamped."""
    if lo is None or hi is None or hi == lo:
        return F.when(x.isNotNull(), F.lit(0))
    w = (hi - lo) / bins
    raw = F.ceil((x - F.lit(lo)) / F.lit(w)) - 1
    return F.when(x.isNotNull(), F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int"))


def bins_from_edges(x: Column, edges: list[float]) -> Column:
    """Number of edges strictly below x."""
    total = F.lit(0)
    for e in edges:
        total = total + F.when(x > F.lit(e), 1).otherwise(0)
    return F.when(x.isNotNull(), total.cast("int"))


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float], bins: int = 500) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles of each column at 0-based position (n - 1) p; None
    for a column without values. Nulls, NaN and infinities are left out.

    No task holds a column's values. The range around each wanted rank is cut into
    ``bins``, whose counts and smallest and largest values tell which of them holds the
    rank, until a bin has a single value."""
    finite = [F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)]
    values = df.select(*finite).persist()
    ends = values.agg(*[f(f"v{i}").alias(f"{n}{i}") for i in range(len(cols)) for n, f in (("n", F.count), ("lo", F.min), ("hi", F.max))]).first()
    # (column, rank) -> smallest and largest value of its range, and values below that.
    ranges, found = {}, {}
    for i in range(len(cols)):
        for p in probs if ends[f"n{i}"] else []:
            at = (ends[f"n{i}"] - 1) * p
            ranges |= {(i, k): (ends[f"lo{i}"], ends[f"hi{i}"], 0) for k in (math.floor(at), math.ceil(at))}
    while True:
        found |= {key: lo for key, (lo, hi, _) in ranges.items() if lo == hi}
        ranges = {key: r for key, r in ranges.items() if key not in found}
        if not ranges:
            break
        open_ranges = sorted({(i, *r) for (i, _), r in ranges.items()})
        parts = []
        for j, (i, lo, hi, _) in enumerate(open_ranges):
            v = F.col(f"v{i}")
            share = (v / bins - lo / bins) / (hi / bins - lo / bins)
            parts.append(F.when(v.between(lo, hi), F.struct(F.lit(j).alias("j"), F.least(F.floor(share * bins), F.lit(bins - 1)).alias("bin"), v.alias("v"))))
        inside = values.select(F.explode(F.array_compact(F.array(*parts))).alias("s")).select("s.*")
        rows = inside.groupBy("j", "bin").agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
        rows.sort(key=lambda r: (r.j, r.bin))
        for (i, rank), r in ranges.items():
            below = r[2]
            for row in (x for x in rows if x.j == open_ranges.index((i, *r))):
                if rank < below + row.n:
                    ranges[i, rank] = (row.lo, row.hi, below)
                    break
                below += row.n
    values.unpersist()

    def between(i: int, at: float) -> float:
        low, high = math.floor(at), math.ceil(at)
        return found[i, low] if low == high else (high - at) * found[i, low] + (at - low) * found[i, high]

    return {c: [between(i, (ends[f"n{i}"] - 1) * p) if ends[f"n{i}"] else None for p in probs] for i, c in enumerate(cols)}


def cyclic_pair(x: Column, period: Column | float) -> tuple[Column, Column]:
    p = period if isinstance(period, Column) else F.lit(float(period))
    angle = F.lit(2.0) * F.pi() * x.cast("double") / p
    return F.sin(angle), F.cos(angle)
