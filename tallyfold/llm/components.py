"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.common import stored


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("src").agg(F.min("dst").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of the links
    (src, dst); nodes without a link have no row.

    Each pass hangs the larger neighbours of a node, then its smaller ones, under its
    smallest neighbour. The links end as one star per component, after a number of
    passes that grows with the logarithm of the longest chain."""
    links = stored(links.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "components")
    state = None
    while True:
        both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = (
            both.join(_least(both), "src").where("dst > src")
            .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct()
        )
        joined = large.join(_least(large), "src")
        small = joined.select(F.col("dst").alias("src"), F.col("least").alias("dst")).union(joined.select("src", F.col("least").alias("dst")))
        links = stored(small.where("src <> dst").distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        state = now
