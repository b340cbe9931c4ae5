"""Quality rules that clean line by line before judging a document.

Every line is held against rules on punctuation, navigation and boilerplate. Lines that
fail are removed, and a document that loses too much of its text this way is rejected.
Counts over the whole text catch documents that are too short or repeat themselves.
Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.session import read_table

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Phrases of notices, forms and footers.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|privacy policy|terms of (use|service)|cookie (policy|settings)|(accept|use) cookies"
    r"|enable javascript|licensed under|subscribe to|sign (up|in)|log ?in|click here|read more|share this|powered by)\b"
)
#: Bits of a packed window that hold its position; the others hold its hash.
POSITION_BITS = 26


def line_fails(line: Column, symbol_share: float = 0.03) -> Column:
    """Whether a line is shouted or full of symbols, a menu, or a stock phrase."""
    noisy = F.regexp_count(line, F.lit(SYMBOLS)) > symbol_share * F.char_length(line)
    shouted = line.rlike(r"!!") | ((line == F.upper(line)) & line.rlike(r"\p{Lu}{2}.*\p{Lu}{2}"))
    menu = line.rlike(r"[|»›•·].*[|»›•·]")
    return noisy | shouted | menu | line.rlike(BOILERPLATE)


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of three words found twice or more.

    Each window is one integer, hash above position. After sorting, equal windows are
    neighbours; they are compared word by word before they count."""
    mask = (1 << POSITION_BITS) - 1

    def packed(word: Column, i: Column) -> Column:
        return F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.lit(~mask)).bitwiseOR(i.cast("long"))

    def at(window: Column) -> Column:
        return window.bitwiseAND(F.lit(mask)).cast("int")

    def same(a: Column, b: Column) -> Column:
        alike = F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS)
        for k in range(3):
            alike &= F.get(words, at(a) + k) == F.get(words, at(b) + k)
        return F.coalesce(alike, F.lit(False))

    def covered(windows: Column) -> Column:
        found = F.filter(windows, lambda w, i: same(w, F.get(windows, i + 1)) | same(w, F.get(windows, i - 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(found, lambda w: F.array(at(w), at(w) + 1, at(w) + 2)))))

    # A one-element array binds the sorted windows to a name, so that they are built once.
    windows = F.sort_array(F.slice(F.transform(words, packed), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))))
    return F.get(F.transform(F.array(windows), covered), F.lit(0))


def apply_line_rules(docs: DataFrame, most_lost: float = 0.5, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``lost_chars``, ``clean_text`` and ``kept``;
    columns of these names are replaced.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` of
    them in repeated three-word windows. ``kept`` also needs that the removed lines hold at
    most ``most_lost`` of the characters. ``clean_text`` has the lines that pass. Null texts
    count as empty, and every row is returned once."""
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost_chars", "clean_text", "kept"]
    docs = docs.drop(*added)
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = r"[^\x20\x09-\x0D]"
    read = docs.select(
        "*",
        F.array_remove(F.split(text, BLANKS), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(has_word)).alias("_lines"),
    )
    judged = read.select("*", F.filter("_lines", lambda line: ~line_fails(line)).alias("_passed"))

    def chars(lines: str) -> Column:
        return F.coalesce(F.char_length(F.array_join(lines, "")), F.lit(0)).cast("long")

    counted = judged.select(
        *docs.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        (chars("_lines") - chars("_passed")).alias("lost_chars"),
        chars("_lines").alias("_chars"),
        F.array_join("_passed", "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") <= most_lost * F.col("_chars"))).select(*docs.columns, *added)


def document_line_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return apply_line_rules(docs).drop("text", "clean_text")
