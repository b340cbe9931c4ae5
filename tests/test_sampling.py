"""Hash splits, stratified folds and oversampling on small made-up tables."""

from __future__ import annotations

import math
from collections import Counter

from tallyfold.operators import sampling


def _table(spark, n=103):
    return spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, n + 1)], ["id", "label"])


def test_holdout_has_exact_size_and_is_stable(spark):
    df = _table(spark)
    parts = dict(sampling.holdout_split(df, "id", 0.3).select("id", "part").collect())
    again = dict(sampling.holdout_split(df.repartition(5), "id", 0.3).select("id", "part").collect())
    assert sum(p == "test" for p in parts.values()) == math.ceil(0.3 * 103)
    assert parts == again


def test_three_way_split_sizes(spark):
    parts = Counter(r["part"] for r in sampling.three_way_split(_table(spark), "id").collect())
    n_test = math.ceil(0.3 * 103)
    assert parts["test"] == n_test
    assert parts["validation"] == math.ceil(0.2 * (103 - n_test))
    assert sum(parts.values()) == 103


def test_stratified_folds_balance_each_class(spark):
    rows = sampling.fold_assign(_table(spark), "id", 10, label="label").collect()
    for lab in (0, 1):
        sizes = Counter(r["fold"] for r in rows if r["label"] == lab)
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_oversample_equalises_classes_and_keeps_originals(spark):
    df = _table(spark)
    out = sampling.oversample(df, "id", "label").collect()
    counts = Counter(r["label"] for r in out)
    assert counts[0] == counts[1] == 78  # 78 ids of 103 are not multiples of 4
    originals = {r["id"] for r in out if r["copy"] == 0}
    assert originals == set(range(1, 104))


def test_split_bound_is_the_same_however_far_it_narrows(spark):
    df = sampling.with_unit(_table(spark, 1000), "id")
    ordered = [r["id"] for r in df.orderBy("_u", "id").collect()]
    for share, few in ((0.0, 5), (0.001, 5), (0.37, 1), (0.37, 10_000), (1.0, 5)):
        below = {r["id"] for r in df.filter(sampling.split_bound(df, "_u", "id", share, few)).collect()}
        assert below == set(ordered[: sampling.ceil_share(share, 1000)])
    assert sampling.holdout_split(_table(spark).limit(0), "id").count() == 0


def test_a_split_moves_no_rows(spark):
    plan = sampling.holdout_split(spark.range(1000), "id")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
