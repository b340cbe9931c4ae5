"""Trees on flags and grades: small nodes are finished in tasks, without a pass per level."""

from __future__ import annotations

import random

from tallyfold.operators import trees


def test_small_nodes_need_no_pass_per_level(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(a := rng.randint(0, 4), b := rng.randint(0, 3), rng.randint(0, 5), int(rng.random() < (a + b) / 7)) for _ in range(400)]
    df = spark.createDataFrame(rows, "a int, b int, c int, y int")
    passes = []
    count = trees.level_histogram
    monkeypatch.setattr(trees, "level_histogram", lambda *args: passes.append(1) or count(*args))
    whole = trees.grow_tree(df, ["a", "b", "c"], "y", max_depth=None, criterion="ratio")
    assert not passes and max(nd.depth for nd in whole.rows()) > 4
    for most in (0, 30):
        monkeypatch.setattr(trees, "TASK_PATTERNS", most)
        assert trees.grow_tree(df, ["a", "b", "c"], "y", max_depth=None, criterion="ratio").rows() == whole.rows()
    assert passes
    assert trees.grow_tree(df, ["a", "b", "c"], "y", max_depth=2).rows()[-1].depth == 2
