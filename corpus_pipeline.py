"""From raw documents to a mixed training corpus.

Each stage takes what the one before it kept, as a table on disk, and returns documents
with the same columns. The last one adds each document's place in the mixture.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.benchmark_leaks import without_leaks
from tallyfold.llm.common import free_names, stored
from tallyfold.llm.language import identify_languages
from tallyfold.llm.mixing import mix_sources
from tallyfold.llm.repeated_passages import remove_repeats, sharing_rows
from tallyfold.llm.simhash import near_duplicates
from tallyfold.session import read_table

#: What replaces a character that was cut in two.
BROKEN = "�"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or without a language that the model is sure of."""
    return identify_languages(docs).where("not rejected").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id,
    then the smallest hash of its text. Ids may be missing or shared by different texts."""
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.md5("text").alias("digest"))
    marked = docs.withColumn("own", own)
    first = near_duplicates(marked, words=3, max_bits=2, key="own").select(F.col("component_id").alias("own")).distinct()
    # A merge join on columns of one type leaves the texts placed by ``own``, so dropping repeats does not move them again.
    marked = marked.withColumn("own", F.col("own").cast(first.schema["own"].dataType))
    return marked.join(first.hint("merge"), "own", "left_semi").dropDuplicates(["own"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur again; every document stays, with the rest
    of its text. Characters that a cut splits go as well. Passages are found by their strings
    of 250 bytes, which 50 words rarely fall below. A document that only repeats itself, as
    with a refrain, is left as it is."""
    row, shared = free_names(docs.columns, "row", "shared")
    found = remove_repeats(docs, length=250, least_words=50).withColumn(row, F.monotonically_increasing_id())
    left = stored(found.withColumn("kept_bytes", F.when(F.col("n_removed") > 0, F.col("kept_bytes"))), "corpus-cut")
    sharing = sharing_rows(left.where("n_removed > 0").select(F.col(row).alias("row"), "text"), 50)
    rest = F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit(BROKEN), F.lit(""))
    cut = F.col(shared).isNotNull()
    return (
        left.join(sharing.select(F.col("row").alias(row), F.lit(True).alias(shared)), row, "left")
        .withColumns({"text": F.when(cut, rest).otherwise(F.col("text")), "n_chars": F.when(cut, F.char_length(rest).cast("long")).otherwise(F.col("n_chars"))})
        .select(docs.columns)
    )


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold questions of the benchmark."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in a mixture with flattened source weights."""
    return mix_sources(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixture", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
