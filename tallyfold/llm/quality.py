"""Document quality as a graded rating, by ordinal cumulative-link regression.

Ratings are ordered: 0 harmful, 1 poor, 2 good. One weight per hashed text feature is
shared by all grades, and one threshold per step between grades turns the weighted sum
into P(grade > k) = sigmoid(sum - threshold_k), with ordered thresholds. The expected
grade ranks documents; the tail probability of the top grade selects them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.common import bounded_sample
from tallyfold.session import read_table

BUCKETS = 1 << 18
TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")


@dataclass
class GradeModel:
    """``weights`` by feature bucket; ``thresholds`` ascend, one fewer than grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def _buckets(token: str) -> list[int]:
    """Buckets of a token and of its first five and three letters."""
    digest = xxhash.xxh3_64_intdigest
    return [digest(token) % BUCKETS, digest(token[:5] + "-") % BUCKETS, digest(token[:3] + "-") % BUCKETS]


def kinds(text: str | None) -> set[str]:
    """The distinct words and symbol runs of a text, and its style: the share (in tenths)
    of capitals, of symbols and of repeated tokens."""
    tokens = TOKEN.findall(text or "")
    found = {t.lower() for t in tokens}
    total = max(len(tokens), 1)
    loud = sum(map(str.isupper, tokens))
    marks = total - sum(map(str.isalpha, tokens))
    return found | {f"\0c{10 * loud // total}", f"\0m{10 * marks // total}", f"\0r{10 * (len(tokens) - len(found)) // total}"}


def features(text: str | None) -> np.ndarray:
    """Buckets of all distinct tokens of a text; those that share a beginning repeat it."""
    return np.array([b for token in kinds(text) for b in _buckets(token)], np.int64)


class TokenWeights(dict):
    """The summed weight of a token, kept once computed; emptied when it grows large."""

    def __init__(self, weights: np.ndarray, limit: int = 1 << 19):
        super().__init__()
        self.weights, self.limit = weights.tolist(), limit

    def __missing__(self, token: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        a, b, c = _buckets(token)
        self[token] = value = self.weights[a] + self.weights[b] + self.weights[c]
        return value


def train(bags: list[np.ndarray], grades: np.ndarray, steps: int, epochs: int = 12, rate: float = 0.5, decay: float = 1e-4, least_documents: int = 4, seed: int = 11) -> GradeModel:
    """Fit weights and ``steps`` thresholds by adaptive stochastic gradient descent.

    Features of fewer than ``least_documents`` texts keep the weight 0, so that rare
    words of long texts add no noise."""
    counted = [np.unique(b, return_counts=True) for b in bags]
    seen = np.bincount(np.concatenate([*(b for b, _ in counted), np.zeros(0, np.int64)]), minlength=BUCKETS)
    counted = [(b[seen[b] >= least_documents], n[seen[b] >= least_documents]) for b, n in counted]
    weights, squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-3)
    cuts, cut_squares = np.arange(steps, dtype=float) - (steps - 1) / 2, np.full(steps, 1e-3)
    rng = np.random.default_rng(seed)
    above = grades[:, None] > np.arange(steps)[None, :]
    for _ in range(epochs):
        for i in rng.permutation(len(counted)):
            bag, n = counted[i]
            error = 1 / (1 + np.exp(-np.clip(n @ weights[bag] - cuts, -30, 30))) - above[i]
            slope = error.sum() * n + decay * weights[bag]
            squares[bag] += slope**2
            weights[bag] -= rate * slope / np.sqrt(squares[bag]) / max(len(bag), 1) ** 0.5
            cut_squares += error**2
            cuts = np.maximum.accumulate(cuts + rate * error / np.sqrt(cut_squares))
    return GradeModel(weights.astype(np.float32), cuts)


def chances(model: GradeModel, table: TokenWeights, texts: list[str | None]) -> np.ndarray:
    """P(grade > k) of each text, one column per threshold."""
    sums = np.array([sum(map(table.__getitem__, kinds(t))) for t in texts], float)
    return 1 / (1 + np.exp(-np.clip(sums[:, None] - model.thresholds[None, :], -30, 30)))


def learn_grades(docs: DataFrame, ratings: DataFrame, sample: int = 8000, grades: int = 3) -> GradeModel:
    """Fit on the texts of about ``sample`` of the ratings (doc_id, grade)."""
    chosen = bounded_sample(ratings.where("grade is not null and doc_id is not null").dropDuplicates(["doc_id"]), F.col("doc_id"), sample)

    @F.arrow_udf("array<bigint>")
    def bag(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.int64()))

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(bag("text").alias("bag"), "grade").toArrow()
    bags = [b.values.to_numpy() for b in rows["bag"]]
    return train(bags, np.asarray(rows["grade"].to_pylist(), np.int64), grades - 1)


def grade_documents(docs: DataFrame, ratings: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """``docs`` with ``expected_grade``, ``top_chance`` and ``kept``, which holds if the
    chance of the top grade is at least ``least_chance``; columns of these names are
    replaced.

    Every row is returned once, repeated rows included; null and empty texts are graded
    by their lack of words. Without ratings, every document gets chances near a half."""
    docs = docs.drop("expected_grade", "top_chance", "kept")
    shared = docs.sparkSession.sparkContext.broadcast(vars(learn_grades(docs, ratings)))

    @F.arrow_udf("struct<expected: double, top: double>")
    def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = GradeModel(**shared.value)
        table = TokenWeights(model.weights)
        for texts in batches:
            tail = chances(model, table, texts.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(tail.sum(axis=1)), pa.array(tail[:, -1])], names=["expected", "top"])

    return docs.withColumn("_grade", grade("text")).select(
        *docs.columns,
        F.col("_grade.expected").alias("expected_grade"),
        F.col("_grade.top").alias("top_chance"),
        (F.col("_grade.top") >= least_chance).alias("kept"),
    )


def rating(quality: Column, toxic: Column) -> Column:
    """Grade of a labelled document: 0 if harmful, else 1 if poor and 2 if good."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when(quality == 1, 2)


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, learnt from the labelled ones."""
    labels = read_table(spark, root, "labels")
    ratings = labels.select("doc_id", rating(F.col("quality"), F.col("toxic")).alias("grade"))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return grade_documents(docs, ratings).select("doc_id", "expected_grade", "top_chance", "kept")
