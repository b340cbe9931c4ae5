"""Ranked lexical search of a query set in all documents, by pipelined term partitioning.

Terms have owners, the rarest terms first and the most common ones last. Bundles of queries
travel from owner to owner: at each stage they meet the owner's postings (``cogroup``), add
the contributions of its terms to their accumulators and go on. An accumulator is the score
so far of one document for one query; it is dropped once even the best remaining terms could
not bring it among the top documents, so most never leave the first stages. All sums are
integers, so the result does not depend on any order.

Documents are dealt into blocks, and every bundle visits each block on its own. No task
therefore holds all postings of a common term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.llm.common import stored
from tallyfold.session import read_table

#: Bytes that part terms become spaces, capitals A-Z small letters; all else is kept.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Hashed terms of the queries are marked in a table of this size, which tells most of the
#: other terms of a document apart without knowing the queries.
MARKS = 1 << 20
#: Owner k has the terms in up to this share of the documents, the last owner all others.
OWNERS = (1 / 64, 1 / 16, 1 / 4)
#: Documents in a block, and queries in a bundle, on average.
BLOCK, BUNDLE = 4096, 128
#: Of a document's length, this many hundredths count against its terms.
LENGTH_SHARE = 75
BAG = "struct<size: bigint, terms: array<bigint>, times: array<int>>"
BUNDLES = "block long, terms array<struct<item: bigint, owner: int, term: bigint, times: bigint, most: bigint>>, item array<bigint>, row array<bigint>, score array<bigint>"
TERMS = pa.list_(pa.struct([("item", pa.int64()), ("owner", pa.int32()), ("term", pa.int64()), ("times", pa.int64()), ("most", pa.int64())]))
FOUND = pa.schema([(c, pa.int64()) for c in ("item", "doc_id", "row", "score")])


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII."""
    return text.encode().translate(LETTERS).split()


class TermKeys(dict):
    """64-bit hash of each term, None for unmarked ones; emptied when it grows large."""

    def __init__(self, marks: np.ndarray | None, limit: int = 300_000):
        super().__init__()
        self.marks, self.limit = marks, limit

    def __missing__(self, term: bytes) -> int | None:
        if len(self) >= self.limit:
            self.clear()
        key = xxhash.xxh64_intdigest(term)
        self[term] = value = key - (key >> 63 << 64) if self.marks is None or self.marks[key % MARKS] else None
        return value


def bag_of_terms(text: Column, marks: np.ndarray | None = None) -> Column:
    """Number of terms of a text, and how often it has each different one, by hash; only
    the marked ones if ``marks`` are given."""

    @F.arrow_udf(BAG)
    def bag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = TermKeys(marks)
        for texts in batches:
            sizes, ends, keys, times = [], [0], [], []
            for text in texts:
                found = terms_of(text.as_py() or "")
                for term, n in Counter(found).items():
                    if (key := table[term]) is not None:
                        keys.append(key)
                        times.append(n)
                sizes.append(len(found))
                ends.append(len(keys))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, kind)) for x, kind in ((keys, pa.int64()), (times, pa.int32()))]
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], names=["size", "terms", "times"])

    return bag(text)


class Bundle:
    """The terms of some items, and their accumulators (item, row, score)."""

    def __init__(self, table: pa.Table, place: int):
        inner = [table[c].chunk(0)[place].values for c in ("terms", "item", "row", "score")]
        self.terms = {k: inner[0].field(k).to_numpy(zero_copy_only=False) for k in ("item", "owner", "term", "times", "most")}
        self.item, self.row, self.score = (x.to_numpy() for x in inner[1:])

    def visit(self, stage: int, rows: np.ndarray, keys: np.ndarray, parts: np.ndarray, top: int) -> None:
        """Add an owner's postings of one block, sorted by key. Only accumulators stay that
        can still be among the ``top`` of their item."""
        terms = self.terms
        docs = np.unique(np.concatenate([rows, self.row]))
        column = np.searchsorted(docs, rows)
        items, line = np.unique(terms["item"], return_inverse=True)
        scores = np.zeros((len(items), len(docs)), np.int64)
        scores[np.searchsorted(items, self.item), np.searchsorted(docs, self.row)] = self.score
        here = np.flatnonzero(terms["owner"] == stage)
        starts, ends = (np.searchsorted(keys, terms["term"][here], side=side).tolist() for side in ("left", "right"))
        for i, n, lo, hi in zip(line[here].tolist(), terms["times"][here].tolist(), starts, ends, strict=True):
            scores[i, column[lo:hi]] += n * parts[lo:hi]
        later = terms["owner"] > stage
        rest = np.zeros(len(items), np.int64)
        np.add.at(rest, line[later], (terms["times"] * terms["most"])[later])
        least = np.partition(scores, -top, axis=1)[:, -top] if len(docs) >= top else rest * 0
        i, j = np.nonzero((scores > 0) & (scores + rest[:, None] >= least[:, None]))
        self.item, self.row, self.score = items[i], docs[j], scores[i, j]


def by_key(postings: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, keys, parts = (postings[c].to_numpy() for c in ("row", "term", "part"))
    order = np.argsort(keys, kind="stable")
    return rows[order], keys[order], parts[order]


def through_owner(bundles: DataFrame, postings: DataFrame, stage: int, top: int) -> DataFrame:
    """Send the bundles past one owner, block by block."""

    def visit(left: pa.Table, right: pa.Table) -> pa.Table:
        left, owned = left.combine_chunks(), by_key(right)
        met = [Bundle(left, i) for i in range(len(left))]
        for bundle in met:
            bundle.visit(stage, *owned, top)
        carried = [pa.array([getattr(b, c) for b in met], pa.list_(pa.int64())) for c in ("item", "row", "score")]
        return pa.table([left["block"], left["terms"].cast(TERMS), *carried], names=["block", "terms", "item", "row", "score"])

    return bundles.groupBy("block").cogroup(postings.groupBy("block")).applyInArrow(visit, BUNDLES)


def past_last_owner(bundles: DataFrame, postings: DataFrame, stage: int, top: int) -> DataFrame:
    """The ``top`` documents of each item in each block. Here the postings also hold a row
    without a term for every document, which brings its id."""

    def visit(left: pa.Table, right: pa.Table) -> pa.Table:
        left, owned = left.combine_chunks(), by_key(right.filter(pc.is_valid(right["term"])))
        named = right.filter(pc.is_null(right["term"])).sort_by("row").combine_chunks()
        rows, ids = named["row"].to_numpy(), named["doc_id"].combine_chunks()
        ranks = pc.rank(ids, sort_keys="ascending", null_placement="at_end", tiebreaker="dense").to_numpy()
        found = [FOUND.empty_table()]
        for i in range(len(left)):
            bundle = Bundle(left, i)
            bundle.visit(stage, *owned, top)
            place = np.searchsorted(rows, bundle.row)
            order = np.lexsort((bundle.row, ranks[place], -bundle.score, bundle.item))
            item = bundle.item[order]
            best = order[np.arange(len(order)) - np.searchsorted(item, item) < top]
            found.append(pa.table([pa.array(bundle.item[best]), ids.take(pa.array(place[best])), pa.array(bundle.row[best]), pa.array(bundle.score[best])], schema=FOUND))
        return pa.concat_tables(found)

    return bundles.groupBy("block").cogroup(postings.groupBy("block")).applyInArrow(visit, "item long, doc_id long, row long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each of the ``items`` (item_id,
    text): item_id, rank from 1, doc_id and score.

    Ids of documents are integers; equal scores rank by ascending id, missing ids last. Each
    row of ``docs`` is a document of its own, repeated rows and ids included. Equal rows of
    ``items`` are one item. Null and empty texts have no terms: such documents are never
    found, such items find nothing. Other columns are ignored."""
    own = items.select("item_id", "text").distinct().select("item_id", bag_of_terms(F.col("text")).alias("bag"))
    queries = stored(own.withColumn("item", F.monotonically_increasing_id()), "queries")
    asked = queries.select("item", F.explode(F.arrays_zip(F.col("bag.terms").alias("term"), F.col("bag.times").alias("times"))).alias("t")).select("item", "t.*")
    marks = np.zeros(MARKS, bool)
    marks[[r[0] for r in asked.select(F.pmod("term", F.lit(MARKS))).distinct().collect()]] = True

    bags = docs.select(F.col("doc_id").cast("long").alias("doc_id"), bag_of_terms(F.col("text"), marks).alias("bag")).where("bag.size > 0")
    bags = stored(bags.withColumn("row", F.monotonically_increasing_id()), "bags")
    held = bags.select("row", F.col("bag.size").alias("size"), F.explode(F.arrays_zip(F.col("bag.terms").alias("term"), F.col("bag.times").alias("times"))).alias("t")).select("row", "size", "t.*")
    total, length = bags.agg(F.count("*"), F.coalesce(F.sum("bag.size"), F.lit(0))).first()
    blocks = -(-total // BLOCK) or 1
    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("long").alias("block")

    counts = held.groupBy("term").agg(F.count("*").alias("df"), F.max("times").cast("long").alias("often")).join(asked.select("term").distinct(), "term")
    owner = sum(((F.col("df") > share * total).cast("int") for share in OWNERS), F.lit(0))
    shortest = 100 - LENGTH_SHARE

    def saturated(times: Column, size: Column) -> Column:
        return F.call_function("div", 1_000_000_000 * times, 1000 * times + 8 * size)

    weights = stored(
        counts.withColumn("weight", F.floor(1000 * F.log((2 * total + 2) / (2 * F.col("df") + 1))).cast("long"))
        .select("term", "weight", owner.alias("owner"), (F.col("weight") * saturated(F.col("often"), F.lit(shortest))).alias("most")),
        "term-weights",
    )
    size = shortest + F.call_function("div", LENGTH_SHARE * F.col("size") * total, F.lit(max(length, 1)))
    part = F.col("weight") * saturated(F.col("times").cast("long"), size)

    few = -(-queries.count() // BUNDLE) or 1
    nothing = F.array().cast("array<bigint>")
    bundles = (
        asked.join(weights, "term")
        .groupBy(F.pmod(F.xxhash64("item"), F.lit(few)))
        .agg(F.collect_list(F.struct("item", "owner", "term", F.col("times").cast("long").alias("times"), "most")).alias("terms"))
        .select(F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, blocks - 1)))).alias("block"), "terms", *(nothing.alias(c) for c in ("item", "row", "score")))
    )
    for stage in range(len(OWNERS) + 1):
        owned = held.join(weights.where(F.col("owner") == stage), "term").select(block, "row", "term", part.alias("part"))
        if stage < len(OWNERS):
            bundles = through_owner(bundles, owned, stage, top)
    names = bags.select(block, "row", F.lit(None).cast("long").alias("term"), F.lit(None).cast("long").alias("part"), "doc_id")
    found = past_last_owner(bundles, owned.withColumn("doc_id", F.lit(None).cast("long")).unionByName(names), stage, top)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(queries.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
