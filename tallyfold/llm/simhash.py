"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Equal fingerprints are one node of the graph from the start, so copies cost
nothing. Two fingerprints within ``max_bits`` differing bits agree in at least one
of ``max_bits + 1`` blocks of bits. Each block in turn is rotated to the top of a
trie; fingerprints that share that top node are joined by walking pairs of trie
nodes downwards, adding up the differing bits and leaving a pair of subtrees as
soon as the sum exceeds ``max_bits``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfold.llm.common import stored
from tallyfold.llm.components import connected_components
from tallyfold.session import read_table

HASH_SEED = 42
#: A trie node with more fingerprints than this is not walked in one task.
NODE_LIMIT = 1 << 20


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the word shingles of one text; 0 if it has no word."""
    tokens = (text or "").encode("utf-8").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[: len(tokens) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)],
        np.uint64,
    )
    counts = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), 1 << 16):
        part = hashes[lo : lo + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, words: int) -> Column:
    """The fingerprint of a text column as a 64-bit integer (bits as they are)."""

    @F.arrow_udf(T.LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.uint64)
        for i, value in enumerate(texts):
            out[i] = fingerprint(value.as_py(), words)
        return pa.array(out.view(np.int64))

    return simhash(text)


def trie_links(values: np.ndarray, node: np.ndarray, depth: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs of ``values`` with equal ``node`` and at most
    ``max_bits`` differing bits below the first ``depth`` ones.

    ``values`` are distinct within a node and sorted by (node, value), so a trie node
    is a range. All pairs of ranges of one depth are walked together."""
    found_i, found_j = [], []
    edge = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1], [True]))) if len(node) else np.zeros(1, np.int64)
    lo, hi = edge[:-1], edge[1:]
    many = hi - lo > 1
    pairs = np.stack([lo[many], hi[many], lo[many], hi[many], np.zeros(many.sum(), np.int64)])
    for level in range(depth, 64):
        if not pairs.shape[1]:
            break
        bit = np.uint64(63 - level)
        ones = np.concatenate(([0], np.cumsum(((values >> bit) & np.uint64(1)).astype(np.int64))))
        a_lo, a_hi, b_lo, b_hi, spent = pairs
        a_mid, b_mid = a_hi - (ones[a_hi] - ones[a_lo]), b_hi - (ones[b_hi] - ones[b_lo])
        same = (a_lo == b_lo) & (a_hi == b_hi)
        step = [
            np.stack([a_lo, a_mid, b_lo, b_mid, spent]),
            np.stack([a_mid, a_hi, b_mid, b_hi, spent]),
            np.stack([a_lo, a_mid, b_mid, b_hi, spent + 1]),
            np.stack([a_mid, a_hi, b_lo, b_mid, spent + 1])[:, ~same],
        ]
        pairs = np.concatenate(step, axis=1)
        a_lo, a_hi, b_lo, b_hi, spent = pairs
        alone = (a_lo == b_lo) & (a_hi - a_lo == 1)
        pairs = pairs[:, (a_hi > a_lo) & (b_hi > b_lo) & (spent <= max_bits) & ~alone]
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        i, j = pairs[0][single], pairs[2][single]
        below = np.uint64((1 << (63 - level)) - 1)
        near = pairs[4][single] + np.bitwise_count((values[i] ^ values[j]) & below) <= max_bits
        found_i.append(i[near])
        found_j.append(j[near])
        pairs = pairs[:, ~single]
    return np.concatenate([*found_i, np.zeros(0, np.int64)]), np.concatenate([*found_j, np.zeros(0, np.int64)])


def _spanning(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``n`` positions reaches over links (i, j)."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            return label


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each of ``max_bits + 1`` blocks of the 64 bits."""
    edges = [round(64 * k / (max_bits + 1)) for k in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def linked_fingerprints(fingerprints: DataFrame, max_bits: int, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Links (src, dst) that join all distinct values of the column ``fingerprint``
    lying within ``max_bits`` differing bits; within one trie node only as many links
    as its components need.

    A top node with more than ``node_limit`` values is not gathered. There, each value
    is sent to all values that differ from it in up to half of ``max_bits`` bits, and
    values that meet are linked; with an even ``max_bits`` this finds the same links."""
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    blocks = _blocks(max_bits)
    depth = min(width for _, width in blocks)
    turned = [
        F.struct(
            F.lit(first).alias("turn"),
            (F.shiftleft("fingerprint", first).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - first)) if first else F.col("fingerprint")).alias("value"),
        )
        for first, _ in blocks
    ]
    rows = fingerprints.select(F.explode(F.array(*turned)).alias("t")).select("t.turn", "t.value", F.shiftrightunsigned("t.value", 64 - depth).alias("top"))
    crowded = rows.groupBy("turn", "top").count().where(F.col("count") > node_limit).select("turn", "top")
    crowded = stored(crowded, "simhash-crowded")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("turn").to_numpy(), b.column("value").to_numpy().view(np.uint64)) for b in batches]
        if not parts:
            return
        turn, value = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((value, turn))
        turn, value = turn[order].astype(np.uint64), value[order]
        node = (value >> np.uint64(64 - depth)) * np.uint64(64) + turn
        i, j = trie_links(value, node, depth, max_bits)
        root = _spanning(len(value), i, j)
        at = np.flatnonzero(root != np.arange(len(value)))

        def back(k: np.ndarray) -> np.ndarray:
            v, t = value[k], turn[k]
            return np.where(t == 0, v, (v >> t) | (v << ((np.uint64(64) - t) % np.uint64(64)))).view(np.int64)

        yield pa.RecordBatch.from_arrays([pa.array(back(at)), pa.array(back(root[at]))], names=["src", "dst"])

    links = (
        rows.join(crowded, ["turn", "top"], "left_anti")
        .repartition("turn", "top")
        .select("turn", "value")
        .mapInArrow(walk, "src long, dst long")
    )
    if not crowded.isEmpty():
        flips = [np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0] for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
        dense = rows.join(crowded, ["turn", "top"], "left_semi")
        turned_back = F.expr("CASE WHEN turn = 0 THEN value ELSE shiftrightunsigned(value, turn) | shiftleft(value, 64 - turn) END")
        own = dense.select(turned_back.alias("src")).distinct()
        met = own.select("src", F.explode(F.transform(F.array(*[F.lit(int(m)).cast("long") for m in flips]), lambda m: m.bitwiseXOR(F.col("src")))).alias("at"))
        least = met.groupBy("at").agg(F.min("src").alias("dst"), F.count("*").alias("n")).where("n > 1").select("at", "dst")
        links = links.union(met.join(least, "at").where("src <> dst").select("src", "dst"))
    return links.distinct()


def near_duplicates(docs: DataFrame, words: int, max_bits: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (64-bit integer) and
    ``component_id``, the smallest key that is reachable over links of at most
    ``max_bits`` differing bits.

    Texts without a word (null, empty, blank) have fingerprint 0 and are linked like
    any other. Repeated rows get equal results, one row each. A null key is returned,
    but never names a component unless all its keys are null. An empty table gives an
    empty result."""
    marked = stored(docs.select(F.col(key), fingerprint_column(F.col(text), words).alias("fingerprint")), "simhash-prints")
    nodes = marked.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected_components(linked_fingerprints(nodes.select("fingerprint"), max_bits))
    named = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = stored(named, "simhash-roots")
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(named.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(key, "fingerprint", "component_id")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two bits."""
    groups = near_duplicates(read_table(spark, root, "documents"), words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
