"""Topic classification of news articles: ingest, terms, TF-IDF, vocabulary,
sequences, multinomial naive Bayes and its evaluation.

Each public function takes (spark, root) where ``root`` is a folder of Parquet
tables, and returns a DataFrame. The split, the vocabulary and every fitted
statistic use training articles only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import naive_bayes as nb
from ..operators import text
from ..operators.metrics import accuracy_and_weighted_f1, class_report, confusion_shares, fold_summary
from ..operators.sampling import fold_assign, holdout_split
from ..sources.tables import merge_latest, read_snapshot, snapshots
from ..streaming import latest
from ..session import path_exists, read_table, stored, work_dir
from ..sources.files import read_csv, write_csv

CORPUS_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)
SEQUENCE_LENGTH = 70
MAX_SEQUENCE = 512
VECTOR_DIMS = 50


def articles(spark: SparkSession, root: str) -> DataFrame:
    """(article_id, category, text) of valid article files."""
    return text.select_articles(read_table(spark, root, "news_articles"))


def convert_corpus(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Convert article files to a normalised CSV corpus with a header and read it
    back with its schema; the rest of the text job starts from this corpus."""
    write_csv(text.select_articles(raw), out_path)
    return read_csv(spark, out_path, CORPUS_SCHEMA)


def article_corpus_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = os.path.join(work_dir(spark, "article-corpus"), "corpus_csv")
    return convert_corpus(spark, read_table(spark, root, "news_articles"), out)


def _split_articles(docs: DataFrame) -> DataFrame:
    return holdout_split(docs, "article_id", 0.3, 221)


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    return text.term_counts(articles(spark, root))


class _Holdout:
    """Articles with their part, and term counts, shared by the hold-out jobs."""

    def __init__(self, docs: DataFrame):
        self.docs = stored(_split_articles(docs), "articles")
        counts = text.term_counts(self.docs)
        self.counts = stored(counts.join(self.docs.select("article_id", "category", "part"), on="article_id"), "article-terms")
        self.train_docs = self.docs.filter(F.col("part") == "train")
        self.test_docs = self.docs.filter(F.col("part") == "test")
        self.train_terms = self.counts.filter(F.col("part") == "train")
        self.test_terms = self.counts.filter(F.col("part") == "test")


def _holdout(spark: SparkSession, root: str) -> _Holdout:
    return _Holdout(articles(spark, root))


def _nb_predict(h: _Holdout, alphas: list[float] | None = None, weight_terms: tuple[DataFrame, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Scores and predictions of test articles, one model per smoothing value."""
    alphas = alphas or [1.0]
    group = ["alpha"]
    alpha_col = F.explode(F.array(*[F.lit(float(a)) for a in alphas])).alias("alpha")
    train_terms, test_terms = weight_terms or (h.train_terms, h.test_terms)
    # Counts do not depend on the smoothing, so they are made once for all values.
    class_term, class_docs = (stats.select(alpha_col, "*") for stats in nb.multinomial_stats(train_terms, h.train_docs, [], "category"))
    model, priors = nb.multinomial_model(class_term, class_docs, group, "category", F.col("alpha"))
    te = test_terms.select(alpha_col, "article_id", "term", "n")
    ted = h.test_docs.select(alpha_col, "article_id")
    scores = nb.multinomial_scores(te, ted, model, priors, group, "article_id", "category")
    preds = nb.argmax_label(scores, ["alpha", "article_id"], "category").join(
        h.test_docs.select("article_id", F.col("category").alias("label")), on="article_id"
    )
    return scores, preds


def news_topic_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Whole text job: convert the article files to a CSV corpus, split 70/30 by seeded
    hash, count terms, fit multinomial naive Bayes on training articles and report
    per-category precision, recall and F1 on the test part."""
    corpus = article_corpus_ingest(spark, root)
    h = _Holdout(corpus)
    _, preds = _nb_predict(h)
    return class_report(preds, "label", "pred", class_name="category").select(
        "category", "support", "precision", "recall", "f1", "accuracy"
    )


def naive_bayes_alpha_sweep(spark: SparkSession, root: str) -> DataFrame:
    h = _holdout(spark, root)
    _, preds = _nb_predict(h, [0.01, 0.1, 0.5, 1.0, 2.0])
    return accuracy_and_weighted_f1(preds, "label", "pred", ["alpha"]).select("alpha", "accuracy", "weighted_f1")


def news_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    h = _holdout(spark, root)
    _, preds = _nb_predict(h)
    return confusion_shares(preds, "label", "pred")


def naive_bayes_log_loss(spark: SparkSession, root: str) -> DataFrame:
    h = _holdout(spark, root)
    scores, _ = _nb_predict(h)
    probs = nb.softmax_probs(scores, ["alpha", "article_id"])
    truth = h.test_docs.select("article_id", F.col("category").alias("label"))
    p_true = probs.join(truth, on="article_id").filter(F.col("category") == F.col("label")).select("article_id", "prob")
    per = truth.join(p_true, on="article_id", how="left").select(
        (-F.log(F.greatest(F.coalesce(F.col("prob"), F.lit(0.0)), F.lit(1e-7)))).alias("loss")
    )
    return per.agg(F.count(F.lit(1)).alias("n_test"), F.avg("loss").alias("log_loss"))


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    h = _holdout(spark, root)
    return text.tfidf(h.counts.select("article_id", "term", "n"), h.train_docs, "article_id")


def tf_vs_tfidf_comparison(spark: SparkSession, root: str) -> DataFrame:
    h = _holdout(spark, root)
    _, tf_preds = _nb_predict(h)
    weights = text.tfidf(h.counts.select("article_id", "term", "n"), h.train_docs, "article_id")
    w = stored(weights.withColumnRenamed("weight", "n").join(h.docs.select("article_id", "category", "part"), on="article_id"), "article-weights")
    _, idf_preds = _nb_predict(h, weight_terms=(w.filter(F.col("part") == "train"), w.filter(F.col("part") == "test")))
    tf = accuracy_and_weighted_f1(tf_preds, "label", "pred").select(F.lit("tf").alias("variant"), "accuracy", "weighted_f1")
    idf = accuracy_and_weighted_f1(idf_preds, "label", "pred").select(F.lit("tfidf").alias("variant"), "accuracy", "weighted_f1")
    return tf.unionByName(idf)


def news_naive_bayes_cv(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five-fold stratified cross-validation of multinomial naive Bayes.

    Training statistics of fold f are the statistics of all articles minus those of
    fold f, so the counts are aggregated once instead of once per fold.
    """
    docs = fold_assign(articles(spark, root), "article_id", k, label="category").cache()
    counts = text.term_counts(docs).join(docs.select("article_id", "category", "fold"), on="article_id").cache()
    folds = F.explode(F.array(*[F.lit(i) for i in range(k)])).alias("grp")
    per_fold = counts.groupBy("fold", "category", "term").agg(F.sum(F.col("n").cast("double")).alias("fold_cnt"))
    total = per_fold.groupBy("category", "term").agg(F.sum("fold_cnt").alias("all_cnt"))
    class_term = (
        total.select(folds, "category", "term", "all_cnt")
        .join(per_fold.withColumnRenamed("fold", "grp"), on=["grp", "category", "term"], how="left")
        .select("grp", "category", "term", (F.col("all_cnt") - F.coalesce(F.col("fold_cnt"), F.lit(0.0))).alias("cnt"))
    )
    docs_fold = docs.groupBy("fold", "category").agg(F.count(F.lit(1)).alias("fold_docs"))
    docs_all = docs_fold.groupBy("category").agg(F.sum("fold_docs").alias("all_docs"))
    class_docs = (
        docs_all.select(folds, "category", "all_docs")
        .join(docs_fold.withColumnRenamed("fold", "grp"), on=["grp", "category"], how="left")
        .select("grp", "category", (F.col("all_docs") - F.coalesce(F.col("fold_docs"), F.lit(0))).alias("ndocs"))
        .filter(F.col("ndocs") > 0)
    )
    model, priors = nb.multinomial_model(class_term, class_docs, ["grp"], "category", 1.0)
    test_terms = counts.select(F.col("fold").alias("grp"), "article_id", "term", "n")
    test_docs = docs.select(F.col("fold").alias("grp"), "article_id")
    scores = nb.multinomial_scores(test_terms, test_docs, model, priors, ["grp"], "article_id", "category")
    preds = nb.argmax_label(scores, ["grp", "article_id"], "category").join(
        docs.select("article_id", F.col("category").alias("label")), on="article_id"
    )
    per = accuracy_and_weighted_f1(preds, "label", "pred", ["grp"]).orderBy("grp")
    return fold_summary(per.withColumnRenamed("grp", "fold"), "fold", ["accuracy", "weighted_f1"])


def category_ordinal_codes(spark: SparkSession, root: str) -> DataFrame:
    docs = _split_articles(articles(spark, root))
    levels = docs.filter(F.col("part") == "train").select("category").distinct()
    # Levels are the handful of training categories: numbered in one small window.
    from pyspark.sql import Window

    codes = levels.select("category", (F.row_number().over(Window.orderBy("category")) - 1).cast("int").alias("code"))
    return docs.join(F.broadcast(codes), on="category", how="left").select("article_id", "category", "code")


def vocabulary_index(spark: SparkSession, root: str) -> DataFrame:
    h = _holdout(spark, root)
    return text.build_vocabulary(h.train_terms.select("term", "n"))


def _positions_and_vocab(spark: SparkSession, root: str):
    h = _holdout(spark, root)
    vocab = text.build_vocabulary(h.train_terms.select("term", "n")).cache()
    positions = text.term_positions(h.docs)
    return h, vocab, positions


def sequence_encode(spark: SparkSession, root: str) -> DataFrame:
    h, vocab, positions = _positions_and_vocab(spark, root)
    enc = text.encode_positions(positions.filter(F.col("pos") < SEQUENCE_LENGTH), vocab)
    seqs = text.ordered_ids(enc, h.docs)
    return seqs.select("article_id", text.pad_right(F.col("ids"), SEQUENCE_LENGTH).alias("ids"))


def pad_and_mask(spark: SparkSession, root: str) -> DataFrame:
    h, vocab, positions = _positions_and_vocab(spark, root)
    enc = text.encode_positions(positions.filter(F.col("pos") < MAX_SEQUENCE), vocab)
    seqs = text.ordered_ids(enc, h.docs).cache()
    longest = seqs.agg(F.max(F.size("ids"))).first()[0] or 0
    return seqs.select(
        "article_id",
        text.pad_right(F.col("ids"), longest).alias("ids"),
        F.concat(F.array_repeat(F.lit(1), F.size("ids")), F.array_repeat(F.lit(0), F.lit(longest) - F.size("ids"))).alias("mask"),
    )


def word_vectors(spark: SparkSession, root: str) -> DataFrame:
    words, _ = text.parse_word_vectors(read_table(spark, root, "word_vector_lines"), VECTOR_DIMS)
    return words


def vocabulary_vectors(spark: SparkSession, root: str) -> DataFrame:
    h, vocab, _ = _positions_and_vocab(spark, root)
    words = word_vectors(spark, root).select(F.col("word").alias("term"), "vector")
    return vocab.join(words, on="term", how="left").select(
        "term",
        "id",
        F.coalesce(F.col("vector"), text.zero_vector(VECTOR_DIMS)).alias("vector"),
        F.col("vector").isNotNull().alias("known"),
    )


def mean_vectors(docs: DataFrame, words: DataFrame, first_terms: int | None = None) -> DataFrame:
    """(article_id, vector, n_terms): mean of the vectors that ``words`` (term, vector)
    has for an article's terms, of all or the first ``first_terms``. Unknown terms count
    as zero vectors; articles without terms have a null vector."""
    positions = text.term_positions(docs)
    if first_terms is not None:
        positions = positions.filter(F.col("pos") < first_terms)
    n_terms = positions.groupBy("article_id").agg(F.count(F.lit(1)).cast("int").alias("n_terms"))
    sums = F.array(*[F.sum(F.col("vector")[d].cast("double")) for d in range(VECTOR_DIMS)])
    vec = positions.join(words, on="term", how="inner").groupBy("article_id").agg(sums.alias("_s"))
    out = docs.select("article_id").join(n_terms, on="article_id", how="left").join(vec, on="article_id", how="left")
    n = F.coalesce(F.col("n_terms"), F.lit(0))
    total = F.coalesce(F.col("_s"), F.array_repeat(F.lit(0.0), VECTOR_DIMS))
    return out.select("article_id", F.when(n > 0, F.transform(total, lambda s: s / n)).alias("vector"), n.alias("n_terms"))


def document_mean_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Mean pretrained vector of each article's first 70 terms; terms outside the
    vocabulary or without a vector count as zero vectors."""
    h, vocab, _ = _positions_and_vocab(spark, root)
    words = word_vectors(spark, root).select(F.col("word").alias("term"), "vector")
    return mean_vectors(h.docs, vocab.join(words, on="term", how="inner").select("term", "vector"), SEQUENCE_LENGTH)


# Streaming scoring ---------------------------------------------------------------


def fit_topic_model(spark: SparkSession, root: str, out_dir: str) -> tuple[str, str]:
    """Fit the hold-out multinomial naive Bayes model (smoothing 1) on the training
    articles and store its term log-probabilities and log priors under ``out_dir``.

    A model that is already there is left as it is, so a restarted stream goes on with
    the model that it began with. The priors are written last and complete it."""
    model_path, priors_path = os.path.join(out_dir, "terms"), os.path.join(out_dir, "priors")
    if path_exists(spark, os.path.join(priors_path, "_SUCCESS")):
        return model_path, priors_path
    h = _holdout(spark, root)
    one = F.lit(1.0).alias("alpha")
    tr = h.train_terms.select(one, "article_id", "category", "term", "n")
    td = h.train_docs.select(one, "article_id", "category")
    class_term, class_docs = nb.multinomial_stats(tr, td, ["alpha"], "category")
    model, priors = nb.multinomial_model(class_term, class_docs, ["alpha"], "category", 1.0)
    model.write.mode("overwrite").parquet(model_path)
    priors.write.mode("overwrite").parquet(priors_path)
    return model_path, priors_path


def start_article_scoring(spark: SparkSession, root: str, base: str, available_now: bool = True):
    """Score news_articles read as a stream with the model fitted once before the
    stream starts. Articles already in the predictions table are skipped, so a
    repeated delivery or a replayed batch never scores an article twice."""
    model_path, priors_path = fit_topic_model(spark, root, os.path.join(base, "model"))
    model = spark.read.parquet(model_path).cache()
    priors = spark.read.parquet(priors_path).cache()
    model.count()
    source = os.path.join(root, "news_articles.parquet")
    stream = latest.parquet_stream(spark, source, spark.read.parquet(source).schema)
    table = os.path.join(base, "predictions")

    def score(batch: DataFrame, batch_id: int) -> None:
        docs = text.select_articles(batch)
        if snapshots(spark, table):
            docs = docs.join(read_snapshot(spark, table).select("article_id"), on="article_id", how="left_anti")
        docs = docs.cache()
        one = F.lit(1.0).alias("alpha")
        counts = text.term_counts(docs).select(one, "article_id", "term", "n")
        scores = nb.multinomial_scores(counts, docs.select(one, "article_id"), model, priors, ["alpha"], "article_id", "category")
        preds = nb.argmax_label(scores, ["alpha", "article_id"], "category").select("article_id", F.col("pred").alias("predicted_category"))
        merge_latest(spark, table, preds, ["article_id"], ["predicted_category"])
        docs.unpersist()

    writer = stream.writeStream.foreachBatch(score).option("checkpointLocation", os.path.join(base, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def article_stream_topic_scoring(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "article-stream")
    start_article_scoring(spark, root, base).awaitTermination()
    return read_snapshot(spark, os.path.join(base, "predictions")).select("article_id", "predicted_category")
