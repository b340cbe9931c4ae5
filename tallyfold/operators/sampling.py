"""Exact, repeatable ranks, splits, folds and over-sampling.

A global ``row_number`` window moves every row to one task. Here an exact rank is
built in two steps instead: rows are bucketed by the leading bits of their seeded
hash, bucket sizes are counted (a small aggregate), and each row's rank is the
running count of earlier buckets plus its position inside its own bucket. The
window is partitioned by bucket, so no task holds more than one bucket, and the
result depends only on the ids, not on partitioning or on other columns. A split needs
only the last row of a part, so it is a filter and ranks nothing.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import hash_unit

HASH_BITS = 52  # hash_unit holds 13 hex digits


def ceil_share(share: float, n: int) -> int:
    """ceil(share * n) computed exactly for a decimal share such as 0.3."""
    return math.ceil(Fraction(str(share)) * n)


def _bucket_bits(n: int) -> int:
    # Aim for about 50k rows per bucket, between 2^4 and 2^20 buckets.
    if n <= 0:
        return 4
    return max(4, min(20, math.ceil(math.log2(max(n, 1) / 50_000.0)) if n > 50_000 else 4))


def exact_rank(
    df: DataFrame,
    unit: str,
    tiebreak: str,
    by: list[str] | tuple[str, ...] = (),
    out: str = "rank",
    n_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based rank of rows ordered by (unit, tiebreak) within groups ``by``.

    ``unit`` must be a non-negative 52-bit integer spread evenly (``hash_unit``);
    ``(unit, tiebreak)`` must be unique within a group.
    """
    by = list(by)
    if n_rows is None:
        n_rows = df.count()
    bits = _bucket_bits(n_rows)
    bucketed = df.withColumn("_bucket", F.shiftright(F.col(unit), HASH_BITS - bits))
    counts = bucketed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    w_off = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket", F.coalesce(F.sum("_bn").over(w_off), F.lit(0)).alias("_off"))
    # Offsets hold one row per (group, bucket): at most 2^20 rows per group, so broadcast.
    joined = bucketed.join(F.broadcast(offsets), on=[*by, "_bucket"], how="inner")
    w_in = Window.partitionBy(*by, "_bucket").orderBy(F.col(unit), F.col(tiebreak))
    return joined.withColumn(out, (F.col("_off") + F.row_number().over(w_in)).cast("long")).drop("_bucket", "_off")


def with_unit(df: DataFrame, id_col: str, seed: int = 221, out: str = "_u") -> DataFrame:
    return df.withColumn(out, hash_unit(id_col, seed))


def split_bound(df: DataFrame, unit: str, tiebreak: str, share: float, few: int = 10_000) -> Column:
    """Condition that holds for the ceil(share * n) rows of ``df`` with the smallest
    (unit, tiebreak).

    Counts per range of hashes narrow down where the last such row lies, until ``few``
    rows are left to order. Each pass reads only the two columns, and splitting is then a
    filter that moves no rows."""
    keys = df.select(unit, tiebreak)
    rank, low, bits = None, 0, HASH_BITS
    while True:
        step = min(13, bits)
        part = F.shiftright(F.col(unit) - low, bits - step)
        sizes = {r[0]: r[1] for r in keys.groupBy(part).count().collect()}
        if rank is None:
            rank = ceil_share(share, sum(sizes.values()))
            if rank == 0:
                return F.lit(False)
        for at in sorted(sizes):
            if rank <= sizes[at]:
                break
            rank -= sizes[at]
        bits -= step
        low += at << bits
        keys = keys.filter(F.col(unit).between(low, low + (1 << bits) - 1))
        if sizes[at] <= few or bits == 0:
            break
    last = keys.orderBy(unit, tiebreak).limit(rank).agg(F.max(F.struct(unit, tiebreak))).first()[0]
    return (F.col(unit) < last[0]) | ((F.col(unit) == last[0]) & (F.col(tiebreak) <= F.lit(last[1])))


def holdout_split(
    df: DataFrame, id_col: str, test_share: float = 0.3, seed: int = 221, out: str = "part"
) -> DataFrame:
    """Seeded, unstratified split of exact size: the ceil(test_share * n) rows with the
    smallest (hash, id) are 'test', the rest 'train'. ``df`` must be distinct by id."""
    hashed = with_unit(df, id_col, seed)
    test = split_bound(hashed, "_u", id_col, test_share)
    return hashed.withColumn(out, F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop("_u")


def test_mask(df: DataFrame, id_col: str, test_share: float = 0.3, seed: int = 221) -> DataFrame:
    """``holdout_split`` with a boolean ``is_test`` column instead of a part name."""
    return holdout_split(df, id_col, test_share, seed, out="_part").withColumn(
        "is_test", F.col("_part") == "test"
    ).drop("_part")


def three_way_split(
    df: DataFrame,
    id_col: str,
    test_share: float = 0.3,
    validation_share: float = 0.2,
    seed: int = 221,
    out: str = "part",
) -> DataFrame:
    """Test part first, then ``validation_share`` of the rest for validation (56/14/30)."""
    first = with_unit(holdout_split(df, id_col, test_share, seed, out=out), id_col, seed + 1)
    rest = F.col(out) == "train"
    validation = split_bound(first.filter(rest), "_u", id_col, validation_share)
    return first.withColumn(out, F.when(rest & validation, F.lit("validation")).otherwise(F.col(out))).drop("_u")


def fold_assign(
    df: DataFrame,
    id_col: str,
    k: int,
    label: str | None = None,
    seed: int = 221,
    out: str = "fold",
) -> DataFrame:
    """fold = (rank - 1) mod k, ranking by (hash, id) within each label when given.

    Within a label, fold sizes differ by at most one.
    """
    by = [label] if label else []
    ranked = exact_rank(with_unit(df, id_col, seed), "_u", id_col, by=by, out="_r")
    return ranked.withColumn(out, ((F.col("_r") - 1) % k).cast("int")).drop("_u", "_r")


def oversample(df: DataFrame, id_col: str, label: str, seed: int = 221) -> DataFrame:
    """Keep every row once (copy 0) and draw extra rows with replacement within each
    class until every class has as many rows as the largest.

    Draw j of class c picks the row whose within-class rank is hash(seed, c, j) mod n_c
    + 1, so the draws are repeatable and spread over the class. Draws are generated
    by ``sequence``/``explode`` per class and joined back on (label, rank).
    """
    ranked = exact_rank(with_unit(df, id_col, seed), "_u", id_col, by=[label], out="_r")
    sizes = ranked.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    largest = sizes.agg(F.max("_n")).first()[0]
    if largest is None:
        return ranked.select(id_col, F.lit(0).alias("copy"), label).limit(0)
    # Draw numbers come from a distributed range per class, so a large deficit is not
    # generated inside one task. The class list itself is small (one row per label).
    spark = df.sparkSession
    need = None
    for row in sizes.filter(F.col("_n") < largest).collect():
        part = spark.range(1, largest - row["_n"] + 1).select(
            F.lit(row[label]).cast(df.schema[label].dataType).alias(label),
            F.lit(row["_n"]).cast("long").alias("_n"),
            F.col("id").alias("_j"),
        )
        need = part if need is None else need.unionByName(part)
    if need is None:
        return ranked.select(id_col, F.lit(0).alias("copy"), label)
    draw_hash = F.conv(
        F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(label).cast("string"), F.col("_j").cast("string"))), 1, 13),
        16,
        10,
    ).cast("long")
    draws = need.select(label, F.col("_j").alias("copy"), ((draw_hash % F.col("_n")) + 1).alias("_r"))
    extra = draws.join(ranked.select(label, "_r", id_col), on=[label, "_r"], how="inner").select(
        id_col, F.col("copy").cast("int"), label
    )
    base = ranked.select(id_col, F.lit(0).alias("copy"), label)
    # The copy number is the draw number within the class, so a record drawn twice
    # gets two distinct copy numbers without a per-record window (a small class may
    # send most draws to one record).
    return base.unionByName(extra)
