"""Text operators: article selection, terms, document frequencies, TF-IDF,
vocabulary, id sequences, padding masks and pretrained word vectors.

Documents are long tables: ``(doc, term, n)`` for bags of words and
``(doc, pos, term)`` for sequences. Nothing collects a document or a term list to
the driver; a vocabulary is capped by its own definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import normalize_text, terms

ARTICLE_PATH = r"^corpus/([^/]+)/[^/]+\.txt$"
PAD_ID = 0
UNKNOWN_ID = 1


def select_articles(raw: DataFrame, id_col: str = "article_id") -> DataFrame:
    """(article_id, category, text) from crawled files.

    Keeps paths ``corpus/<folder>/<name>.txt`` (backups, README files and deeper paths
    are skipped) with a non-null body, one row per id. category is the folder,
    lower-cased; text is normalised.
    """
    kept = raw.filter(F.col("source_path").rlike(ARTICLE_PATH) & F.col("body").isNotNull())
    return kept.dropDuplicates([id_col]).select(
        F.col(id_col),
        F.lower(F.regexp_extract("source_path", ARTICLE_PATH, 1)).alias("category"),
        normalize_text("body").alias("text"),
    )


def term_positions(docs: DataFrame, id_col: str = "article_id", text_col: str = "text") -> DataFrame:
    """(id, pos, term): every term occurrence with its 0-based position."""
    return docs.select(id_col, F.posexplode(terms(text_col)).alias("pos", "term"))


def term_counts(docs: DataFrame, id_col: str = "article_id", text_col: str = "text") -> DataFrame:
    """(id, term, n): occurrences of each distinct term in each document."""
    return (
        docs.select(id_col, F.explode(terms(text_col)).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def document_frequency(counts: DataFrame) -> DataFrame:
    """(term, df): number of documents holding each term; ``counts`` has one row per
    document and term."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def tfidf(counts: DataFrame, train_ids: DataFrame, id_col: str = "article_id") -> DataFrame:
    """(id, term, weight) with smooth IDF fitted on training documents only.

    raw = n * (ln((1 + N) / (1 + df)) + 1); weights are L2-normalised per document;
    terms absent from training are dropped.
    """
    train_counts = counts.join(train_ids.select(id_col), on=id_col, how="left_semi")
    n_train = train_ids.select(id_col).distinct().count()
    dfs = document_frequency(train_counts)
    idf = dfs.select("term", (F.log((1.0 + n_train) / (1.0 + F.col("df"))) + 1.0).alias("idf"))
    raw = counts.join(idf, on="term", how="inner").select(id_col, "term", (F.col("n") * F.col("idf")).alias("raw"))
    w = Window.partitionBy(id_col)
    return raw.select(id_col, "term", (F.col("raw") / F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(w))).alias("weight"))


def build_vocabulary(train_counts: DataFrame, max_tokens: int = 50_000) -> DataFrame:
    """(term, id, n): terms ranked by training frequency (ties by term); ids 0 and 1
    are padding and unknown and count toward the cap."""
    freq = train_counts.groupBy("term").agg(F.sum("n").cast("long").alias("n"))
    top = freq.orderBy(F.desc("n"), F.asc("term")).limit(max(0, max_tokens - 2))
    # The capped list is bounded by max_tokens, so numbering it in one window is safe.
    w = Window.orderBy(F.desc("n"), F.asc("term"))
    return top.select("term", (F.row_number().over(w) + 1).cast("int").alias("id"), "n")


def encode_positions(positions: DataFrame, vocab: DataFrame, id_col: str = "article_id") -> DataFrame:
    """(id, pos, term_id) with unknown terms mapped to id 1."""
    return positions.join(vocab.select("term", "id"), on="term", how="left").select(
        id_col, "pos", F.coalesce(F.col("id"), F.lit(UNKNOWN_ID)).alias("term_id")
    )


def ordered_ids(encoded: DataFrame, docs: DataFrame, id_col: str = "article_id", limit: int | None = None) -> DataFrame:
    """(id, ids): each document's term ids in text order, cut to ``limit``; documents
    without terms get an empty array."""
    if limit is not None:
        encoded = encoded.filter(F.col("pos") < limit)
    seqs = encoded.groupBy(id_col).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "term_id"))), lambda s: s["term_id"]).alias("ids")
    )
    return docs.select(id_col).join(seqs, on=id_col, how="left").select(
        id_col, F.coalesce(F.col("ids"), F.array().cast("array<int>")).alias("ids")
    )


def pad_right(ids, length: int):
    """Column: ids cut or zero-padded on the right to ``length``."""
    cut = F.slice(ids, 1, length)
    return F.concat(cut, F.array_repeat(F.lit(PAD_ID), F.lit(length) - F.size(cut)))


def parse_word_vectors(lines: DataFrame, dims: int = 50) -> tuple[DataFrame, DataFrame]:
    """Parse ``word v1 ... vd`` lines into (word, vector, line_no) plus a quarantine
    table (line_no, line, reason).

    The word is the text before the first U+0020; values are split on single U+0020
    and must be exactly ``dims`` decimal numbers. Among valid lines with the same
    word the one with the largest line_no wins.
    """
    number = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
    pos = F.instr(F.col("line"), " ")
    word = F.when(pos > 0, F.substring_index(F.col("line"), " ", 1)).otherwise(F.col("line"))
    rest = F.when(pos > 0, F.expr("substring(line, instr(line, ' ') + 1)"))
    parts = F.split(rest, " ", -1)
    parsed = lines.select(
        "line_no",
        "line",
        word.alias("word"),
        parts.alias("parts"),
    ).withColumn(
        "n_bad", F.size(F.filter(F.col("parts"), lambda x: ~x.rlike(number)))
    )
    reason = (
        F.when(F.col("line").isNull() | (F.length("line") == 0), F.lit("empty_line"))
        .when(F.length("word") == 0, F.lit("empty_word"))
        .when(F.col("parts").isNull() | (F.size("parts") != dims), F.lit("wrong_count"))
        .when(F.col("n_bad") > 0, F.lit("bad_number"))
    )
    checked = parsed.withColumn("reason", reason)
    bad = checked.filter(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    good = checked.filter(F.col("reason").isNull()).select(
        "word", F.transform("parts", lambda x: x.cast("float")).alias("vector"), "line_no"
    )
    latest = good.groupBy("word").agg(F.max_by(F.struct("vector", "line_no"), "line_no").alias("w"), F.count(F.lit(1)).alias("n_lines"))
    words = latest.select("word", F.col("w.vector").alias("vector"), F.col("w.line_no").alias("line_no"), "n_lines")
    return words, bad


def zero_vector(dims: int):
    return F.array_repeat(F.lit(0.0).cast("float"), dims)
