"""Pretrained word vectors: parsing with quarantine, exact and approximate nearest
words, and all pairs within a radius.

Exact neighbour searches compare vectors block against block in vectorised tasks
(no pair table is materialised). The approximate search is an inverted-file index:
k-means cells fitted by MLlib, each word stored in its nearest cell and searched in
its few nearest cells, so the work per word grows with the cell size rather than
with the whole vocabulary.

Each public function takes (spark, root), ``root`` being a folder of Parquet
tables, and returns a DataFrame.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import neighbors, text
from ..session import read_table, work_dir

VECTOR_DIMS = 50
NEIGHBOURS = 5
CLOSE_RADIUS = 3.0


def parsed_vectors(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return text.parse_word_vectors(read_table(spark, root, "word_vector_lines"), VECTOR_DIMS)


def word_vector_ingest(spark: SparkSession, root: str) -> DataFrame:
    """(word, vector, line_no) per word. Malformed lines go with their reason to
    ``quarantine`` and words seen on several valid lines to ``repeated_words``, both
    in a fresh folder below the checkpoint root."""
    words, bad = parsed_vectors(spark, root)
    words = words.cache()
    out = work_dir(spark, "word-vectors")
    bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    words.filter(F.col("n_lines") > 1).select("word", "n_lines", "line_no").write.mode("overwrite").parquet(os.path.join(out, "repeated_words"))
    return words.select("word", "vector", "line_no")


def words(spark: SparkSession, root: str) -> DataFrame:
    w, _ = parsed_vectors(spark, root)
    return w.select("word", "vector")


def _ranked(nn: DataFrame) -> DataFrame:
    return nn.select(
        F.col("query_id").alias("word"),
        F.col("rank").cast("int").alias("rank"),
        F.col("neighbour_id").alias("neighbour"),
        F.col("distance").cast("double").alias("distance"),
    )


def nearest_words(spark: SparkSession, root: str, k: int = NEIGHBOURS) -> DataFrame:
    w = words(spark, root).cache()
    return _ranked(neighbors.knn_join(w, w, k, "word", "vector", "word", "vector", exclude_self=True))


def close_word_pairs(spark: SparkSession, root: str, eps: float = CLOSE_RADIUS) -> DataFrame:
    w = words(spark, root).cache()
    pairs = neighbors.radius_pairs(w, eps, "word", "vector")
    return pairs.select(F.col("a").alias("word_a"), F.col("b").alias("word_b"), F.col("distance").cast("double").alias("distance"))


# Approximate nearest words ---------------------------------------------------


def _probe_cells(centres: np.ndarray, n_probe: int):
    """mapInPandas function: each word's ``n_probe`` nearest cell centres."""

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.stack(pdf["vector"].to_numpy()).astype("float64")
            d = (X * X).sum(1)[:, None] - 2 * X @ centres.T + (centres * centres).sum(1)[None, :]
            near = np.argsort(d, axis=1, kind="stable")[:, :n_probe]
            yield pd.DataFrame(
                {
                    "word": np.repeat(pdf["word"].to_numpy(), near.shape[1]),
                    "cell": near.ravel().astype("int32"),
                }
            )

    return run


def approximate_knn(w: DataFrame, k: int, n_cells: int, n_probe: int, seed: int = 7) -> DataFrame:
    """(word, rank, neighbour, distance): k nearest words found by searching each
    word's ``n_probe`` nearest of ``n_cells`` k-means cells. Distances are exact;
    only the candidate set is approximate. The centres (n_cells x dims numbers) are
    the only data shipped to every task."""
    features = w.select("word", "vector", array_to_vector(F.col("vector").cast("array<double>")).alias("features"))
    model = KMeans(k=n_cells, seed=seed, maxIter=20, featuresCol="features", predictionCol="cell").fit(features)
    centres = np.array([c for c in model.clusterCenters()], dtype="float64")
    corpus = model.transform(features).select("word", "vector", F.col("cell").cast("int").alias("cell"))
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("cell", T.IntegerType())])
    cells = w.select("word", "vector").mapInPandas(_probe_cells(centres, min(n_probe, len(centres))), schema)
    probes = cells.join(w.select("word", "vector"), on="word")
    nn = neighbors.knn_join(probes, corpus, k, "word", "vector", "word", "vector", group=["cell"], exclude_self=True)
    best = nn.groupBy("query_id", "neighbour_id").agg(F.min("distance").alias("distance"))
    order = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return _ranked(ranked)


def approximate_nearest_words(spark: SparkSession, root: str, k: int = NEIGHBOURS, probe_share: float = 0.5) -> DataFrame:
    """Approximate k nearest words with sqrt(n) cells, each word searching the
    ``probe_share`` of cells nearest to it. Vectors with little cluster structure
    need about half the cells for 90% recall; strongly clustered vectors reach it
    with far fewer, so the share is a parameter."""
    w = words(spark, root).cache()
    n = w.count()
    n_cells = max(1, math.isqrt(max(n, 1)))
    n_probe = max(1, math.ceil(n_cells * probe_share))
    return approximate_knn(w, k, n_cells, n_probe)
