"""Language identification from averaged embeddings of hashed subwords.

A text is the average of the embeddings of its byte 3- and 4-grams, followed by a
linear softmax over the languages. The model is trained by stochastic gradient
descent on a bounded sample. Because averaging and the softmax layer are linear,
the fitted model folds into one table of logits per subword bucket, so a text costs
one table look-up per byte.

The temperature of the softmax and the score below which a document is rejected are
calibrated on sample documents that the training did not see.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.common import bounded_sample
from tallyfold.session import read_table

UNDETERMINED = "und"
BUCKET_BITS = 16
#: Everything in ASCII that is not a letter counts as a space.
TO_SPACE = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@dataclass
class LanguageModel:
    """``logits`` has a row per subword bucket and a column per language."""

    languages: list[str]
    logits: np.ndarray
    temperature: float
    reject_below: float


def subwords(text: str) -> np.ndarray:
    """Buckets of the byte 3- and 4-grams of a text that begin or end with a letter."""
    data = np.frombuffer((" " + text.lower() + " ").encode("utf-8").translate(TO_SPACE), np.uint8).astype(np.uint32)
    three = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    worded = (data[1:-1] != 32) & ((data[:-2] != 32) | (data[2:] != 32))
    four = (three[:-1] | data[3:] << np.uint32(24))[worded[:-1] & worded[1:]]
    codes = np.concatenate([three[worded], four ^ np.uint32(0x9E3779B9)])
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], size: int = 12, epochs: int = 6, rate: float = 2.0, false_rejects: float = 0.001, seed: int = 7) -> LanguageModel:
    """Fit on labelled texts. A fifth of them is set aside to calibrate the temperature
    and the rejection score, which rejects at most ``false_rejects`` of right answers."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (1 << BUCKET_BITS, size))
    softmax = np.zeros((size, len(languages)))
    target = np.array([languages.index(x) for x in labels])
    bags = [np.unique(subwords(t), return_counts=True) for t in texts]
    filled = [i for i in range(len(bags)) if len(bags[i][0])]
    order = rng.permutation(np.array(filled, np.int64))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(used):
            at, count = bags[i]
            share = count / count.sum()
            mean = share @ table[at]
            error = _softmax(mean @ softmax)
            error[target[i]] -= 1
            back = softmax @ error
            softmax -= step * np.outer(mean, error)
            table[at] -= step * share[:, None] * len(at) ** 0.5 * back
    logits = table @ softmax
    held = held if len(held) else used
    if not len(held):
        return LanguageModel(languages, logits.astype(np.float32), 1.0, 0.0)
    z = np.stack([(c / c.sum()) @ logits[b] for b, c in (bags[i] for i in held)])
    truth = target[held]
    losses = {t: -np.log(_softmax(z / t)[np.arange(len(z)), truth] + 1e-12).mean() for t in np.geomspace(0.05, 5, 40)}
    temperature = min(losses, key=losses.get)
    score = _softmax(z / temperature)
    right = score.argmax(1) == truth
    reject = np.quantile(score.max(1)[right], false_rejects, method="lower") if right.any() else 0.0
    return LanguageModel(languages, logits.astype(np.float32), float(temperature), float(min(reject, 0.5)))


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and calibrated score of each text; ``und`` and 0 without a letter."""
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if not model.languages:
        return names, scores
    for i, text in enumerate(texts):
        if text is None or not any(map(str.isalpha, text)):
            continue
        total, n = np.zeros(len(model.languages)), 0
        for lo, hi in ((a, min(a + (1 << 20), len(text))) for a in range(0, len(text), 1 << 20)):
            buckets = subwords(text[lo:hi])
            total += model.logits[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        chance = _softmax(total / max(n, 1) / model.temperature)
        names[i], scores[i] = model.languages[int(chance.argmax())], chance.max()
    return names, scores


def learn_languages(docs: DataFrame, sample: int = 4000) -> LanguageModel:
    """Fit the model on about ``sample`` of the labelled documents (doc_id, text, lang)."""
    labelled = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    rows = bounded_sample(labelled, F.col("doc_id"), sample).select("text", "lang").toArrow()
    if not rows.num_rows:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), 1.0, 0.0)
    return train(rows["text"].to_pylist(), rows["lang"].to_pylist())


def language_column(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``rejected`` for a text column.

    A text is rejected if it has no letter, or a score below the calibrated one."""
    shared = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        fitted = LanguageModel(**shared.value)
        names, scores = predict(fitted, texts.to_pylist())
        rejected = (np.array(names, object) == UNDETERMINED) | (scores < fitted.reject_below)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores), pa.array(rejected.astype(bool))], names=["lang_pred", "score", "rejected"])

    return identify(text)


def is_held_out(key: Column) -> Column:
    """A quarter of all documents, by the checksum of their id, is never trained on."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``held_out``, ``lang_pred``, ``score`` and ``rejected``;
    columns of these names are replaced.

    Every row of ``docs`` is returned once, repeated rows included. Null texts and texts
    without a letter get ``und``. Without any labelled document every text does."""
    docs = docs.drop("held_out", "lang_pred", "score", "rejected")
    marked = docs.withColumn("held_out", is_held_out(F.col("doc_id")))
    model = learn_languages(marked.where("not held_out"))
    return marked.withColumn("_language", language_column(F.col("text"), model, docs.sparkSession)).select(
        *marked.columns, "_language.lang_pred", "_language.score", "_language.rejected"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return identify_languages(docs).select("doc_id", "held_out", "lang_pred", "score", "rejected")
