"""Removal of passages that occur more than once, found with suffix arrays.

A string of ``length`` bytes that starts in two places must be removed in both. Corpora
do not fit into one suffix array, so texts are cut into *runs*, such that equal strings
always meet in one shard:

1. Every string of ``length`` bytes has an anchor, the smallest hash among its shorter
   substrings. Neighbouring strings mostly share one and form a run. Equal strings have
   equal anchors, so an anchor found once has nothing to remove.
2. Runs with the same anchor and the same bytes are copies of each other: all their
   strings are repeated, and one of them stands for all from here on.
3. Runs that share an anchor but differ are gathered in shards. Each shard gets a suffix
   array by induced sorting, and the common prefixes of neighbours show which strings
   occur again.
4. An anchor with very many different runs, as where a common passage begins in many
   texts, would overfill its shard. Its runs are cut into blocks of strings. All strings of
   a block share a core, so a block whose core occurs once is done; the strings of the
   others are told apart by their hash.

Everything is judged on the input, to the byte, whatever the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.llm.common import slices, stored
from tallyfold.llm.suffix_array import common_prefixes, suffix_array
from tallyfold.session import read_table

FACTOR = np.uint64(0x5851F42D4C957F2D)
POSITION_BITS = 28
#: Bytes of text that share one suffix array.
SHARD_BYTES = 1 << 20
#: An anchor with more different runs than this is not gathered in one shard.
SHARD_RUNS = 1000
#: Strings in a block of a run of such an anchor.
BLOCK_STARTS = 16


class _Powers:
    """Powers of a factor and of its inverse modulo 2**64, computed once and extended."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(FACTOR), -1, 1 << 64))
            self.up, self.down = (np.cumprod(np.concatenate(([np.uint64(1)], np.full(n - 1, f)))) for f in (FACTOR, inverse))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on."""
    up, down = _powers.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(0x1F3D5B79)) * up[:-1], out=sums[1:])
    out = (sums[size:] - sums[:-size]) * down[: len(data) - size + 1]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def anchored_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with a common anchor: index of the text, first start, number of
    starts, anchor, and how far after the first start the anchor lies. Texts below
    ``length`` bytes have none."""
    width = 1 << max(0, (length * 2 // 3).bit_length() - 1)  # substrings per string, a power of two
    size = length - width + 1
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = substring_hashes(data, size)
    least = (hashes >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | np.arange(len(hashes), dtype=np.uint64)
    step = 1
    while step < width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    where = (least & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    change = np.concatenate(([True], where[1:] != where[:-1]))
    change[begins[begins < len(change)]] = True
    start = np.flatnonzero(change)
    text = np.searchsorted(ends, start, side="right")
    stop = np.minimum(np.append(start[1:], len(where)), ends[text] - length + 1)
    full = stop > start
    start, text, stop = start[full], text[full], stop[full]
    return text, start - begins[text], stop - start, hashes[where[start]].view(np.int64), where[start] - start


def _runs_of(docs: DataFrame, length: int) -> DataFrame:
    """All runs: document key (``id``, ``sum``), ``anchor``, ``bytes`` (hash of the run's
    text), ``start``, ``n`` and ``lead`` (distance from there to the anchor)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py().encode("utf-8") for t in batch.column("text")]
            for lo, hi in slices(texts):
                text, start, n, anchor, lead = anchored_runs(texts[lo:hi], length)
                views = [memoryview(t) for t in texts[lo:hi]]
                digest = xxhash.xxh3_64_intdigest
                own = [digest(views[t][a : a + m + length - 1]) for t, a, m in zip(text.tolist(), start.tolist(), n.tolist(), strict=True)]
                keys = batch.select(["id", "sum"]).take(pa.array(text + lo))
                columns = [*keys.columns, pa.array(anchor), pa.array(np.array(own, np.uint64).view(np.int64)), *(pa.array(x.astype(np.int32)) for x in (start, n, lead))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "sum", "anchor", "bytes", "start", "n", "lead"])

    long_texts = docs.where(F.octet_length("text") >= length)
    return long_texts.mapInArrow(cut, "id long, sum int, anchor long, bytes long, start int, n int, lead int")


def repeated_starts(texts: list[bytes], starts: np.ndarray, copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes in a shard, by one suffix array over all ``texts``.

    Only the first ``starts[i]`` positions of text i begin a string. ``copies[i]`` tells
    whether text i has copies elsewhere. Returns, for each string: its text, its position
    and whether it has more than one occurrence."""
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    order = suffix_array(data, 256)
    group = np.cumsum(common_prefixes(data, order) < length) - 1
    text = np.searchsorted(begins, order, side="right") - 1
    at = order - begins[text]
    own = at < starts[text]
    text, at, group = text[own], at[own], group[own]
    often = np.bincount(group, weights=1 + copies[text]) > 1
    return text, at, often[group]


def _spans(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring positions: text, first position, number."""
    order = np.lexsort((at, text))
    text, at = text[order], at[order]
    first = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (at[1:] != at[:-1] + 1)))) if len(at) else np.zeros(0, np.int64)
    return text[first], at[first], np.diff(np.append(first, len(at)))


def _search_shards(runs: DataFrame, length: int) -> DataFrame:
    """Repeated strings among runs that share an anchor: ``n`` starts from ``start`` on."""

    def solve(rows: list[dict]) -> pa.RecordBatch:
        copies = np.array([r["copies"] > 1 for r in rows])
        keys = np.array([(r["id"], r["sum"], r["start"]) for r in rows], np.int64).reshape(-1, 3)
        text, at, often = repeated_starts([r["text"] for r in rows], np.array([r["n"] for r in rows]), copies, length)
        mine = often & ~copies[text]
        owner, begin, n = _spans(text[mine], at[mine])
        columns = [keys[owner, 0], *(x.astype(np.int32) for x in (keys[owner, 1], begin + keys[owner, 2], n))]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["id", "sum", "start", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["anchor"] != last and size >= SHARD_BYTES:
                    yield solve(held)
                    held, size = [], 0
                last = row["anchor"]
                held.append(row)
                size += len(row["text"])
        if held:
            yield solve(held)

    return runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "id long, sum int, start int, n int")


def _search_blocks(runs: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many runs, without gathering those of one anchor."""
    size = BLOCK_STARTS
    numbers = F.sequence(*(F.floor(x / size).cast("int") for x in (F.col("lead") - F.col("n") + 1, F.col("lead"))))
    blocks = runs.select("*", F.explode(numbers).alias("block"))
    core = F.substring("text", F.col("lead") - F.col("block") * size + 1, F.lit(length - size + 1))
    blocks = blocks.withColumn("core", F.xxhash64(core))
    met = blocks.groupBy("anchor", "block", "core").agg(F.count("*").alias("all")).where("all > 1").drop("all")
    last = F.least(F.col("n") - 1, F.col("lead") - F.col("block") * size)
    first = F.greatest(F.lit(0), F.col("lead") - F.col("block") * size - (size - 1))
    strings = blocks.join(met, ["anchor", "block", "core"]).select("*", F.explode(F.sequence(first, last)).alias("at"))
    strings = strings.select(
        "id", "sum", "anchor", "copies", (F.col("start") + F.col("at")).alias("start"), F.xxhash64(F.substring("text", F.col("at") + 1, F.lit(length))).alias("string")
    )
    often = strings.groupBy("anchor", "string").agg(F.count("*").alias("all")).where("all > 1").drop("all")
    return strings.where("copies = 1").join(often, ["anchor", "string"], "left_semi").select("id", "sum", "start", F.lit(1).alias("n"))


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """Where repeated strings start: document key, ``start`` and ``n`` starts from there,
    for ``docs`` (id, sum, text)."""
    runs = stored(_runs_of(docs, length), "passage-runs")
    met = runs.groupBy("anchor").agg(F.count("*").alias("all"), (F.min("bytes") != F.max("bytes")).alias("differ")).where("all > 1").select("anchor", "differ")
    shared = stored(runs.join(met, "anchor"), "passage-shared")
    copied = shared.where("not differ").select("id", "sum", "start", "n")

    place = F.struct("id", "sum", "start", "n", "lead")
    kinds = stored(shared.where("differ").groupBy("anchor", "bytes").agg(F.count("*").alias("copies"), F.min(place).alias("one")), "passage-kinds")
    crowded = kinds.groupBy("anchor").agg(F.count("*").alias("all")).where(F.col("all") > SHARD_RUNS).select("anchor", F.lit(True).alias("crowded"))
    many = kinds.where("copies > 1").select("anchor", "bytes")
    copied = copied.union(shared.where("differ").join(many, ["anchor", "bytes"], "left_semi").select("id", "sum", "start", "n"))

    wanted = kinds.join(crowded, "anchor", "left").select("one.id", "one.sum", F.struct("anchor", "crowded", "copies", "one.start", "one.n", "one.lead").alias("run"))
    lists = wanted.groupBy("id", "sum").agg(F.collect_list("run").alias("runs"))
    texts = docs.select("id", "sum", F.col("text").cast("binary").alias("text")).join(lists, ["id", "sum"]).dropDuplicates(["id", "sum"])
    pieces = texts.select("id", "sum", "text", F.explode("runs").alias("run")).select(
        "id", "sum", "run.*", F.substring("text", F.col("run.start") + 1, F.col("run.n") + (length - 1)).alias("text")
    )
    pieces = stored(pieces, "passage-pieces")
    found = _search_shards(pieces.where("crowded is null"), length).union(_search_blocks(pieces.where("crowded"), length))
    return copied.union(found)


def cut_spans(text: bytes, starts: list[tuple[int, int]], length: int, least_words: int = 0) -> tuple[bytes, int]:
    """``text`` without the bytes that the strings at ``starts`` cover, and the number of
    separate pieces that were cut out. Pieces of fewer than ``least_words`` words stay."""
    pieces: list[list[int]] = []
    for start, n in sorted(starts):
        end = start + n - 1 + length
        if pieces and start <= pieces[-1][1]:
            pieces[-1][1] = max(pieces[-1][1], end)
        else:
            pieces.append([start, end])
    pieces = [p for p in pieces if not least_words or len(text[slice(*p)].split()) >= least_words]
    kept = [text[a:b] for a, b in zip([0, *(end for _, end in pieces)], [*(start for start, _ in pieces), len(text)], strict=True)]
    return b"".join(kept), len(pieces)


def remove_repeats(docs: DataFrame, length: int = 400, least_words: int = 0) -> DataFrame:
    """``docs`` with ``kept_bytes`` (what is left of the UTF-8 text), ``n_bytes``,
    ``n_removed`` and ``n_spans``; columns of these names are replaced.

    A byte is removed if any string of ``length`` bytes that covers it also starts
    anywhere else in ``docs``, unless the whole removed piece has fewer than
    ``least_words`` words. Null texts are empty. Repeated rows are occurrences of their
    own, so both lose what they share. Every row is returned once."""
    docs = docs.drop("kept_bytes", "n_bytes", "n_removed", "n_spans")
    text = F.coalesce(F.col("text"), F.lit(""))
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"), F.hash(text).alias("sum")]
    starts = repeated_strings(docs.select(*key, text.alias("text")), length)
    lists = starts.groupBy("id", "sum").agg(F.collect_set(F.struct("start", "n")).alias("_starts")).withColumnsRenamed({"id": "_id", "sum": "_sum"})
    # The bytes are made after the join, so that it moves every text only once.
    marked = docs.withColumns({"_id": key[0], "_sum": key[1]}).join(lists, ["_id", "_sum"], "left").withColumn("_bytes", text.cast("binary"))

    @F.arrow_udf("struct<kept: binary, spans: bigint>")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = [cut_spans(t.as_py(), [(p["start"], p["n"]) for p in s.as_py()], length, least_words) if s.is_valid else (None, 0) for t, s in zip(texts, places, strict=True)]
        return pa.StructArray.from_arrays([pa.array([k for k, _ in rows], pa.binary()), pa.array([n for _, n in rows], pa.int64())], names=["kept", "spans"])

    touched = F.when(F.col("_starts").isNotNull(), F.col("_bytes"))
    size = F.octet_length("_bytes").cast("long")
    return (
        marked.withColumn("_cut", cut(F.coalesce(touched, F.lit(b"")), "_starts"))
        .withColumn("kept_bytes", F.coalesce("_cut.kept", "_bytes"))
        .select(*docs.columns, "kept_bytes", size.alias("n_bytes"), (size - F.octet_length("kept_bytes")).alias("n_removed"), F.col("_cut.spans").alias("n_spans"))
    )


def sharing_rows(texts: DataFrame, words: int) -> DataFrame:
    """The ``row``s of ``texts`` (row, text) that have at least ``words`` words in a row in
    common with another row. Texts are compared by the hashes of all such stretches."""

    @F.arrow_udf("array<bigint>")
    def stretches(batch: pa.Array) -> pa.Array:
        out = []
        for text in batch:
            codes = np.array([xxhash.xxh3_64_intdigest(w) for w in (text.as_py() or "").split()], np.uint64)
            total = np.zeros(max(len(codes) - words + 1, 0), np.uint64)
            for i in range(words):
                total = total * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(total)]
            out.append(np.unique(total).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    # Stretches take more room than the texts, so they are shuffled once and never stored.
    same = Window.partitionBy("stretch")
    found = texts.select("row", F.explode(stretches("text")).alias("stretch"))
    return found.select("row", F.min("row").over(same).alias("first"), F.max("row").over(same).alias("last")).where("first < last").select("row").distinct()


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once all passages of 400 bytes or more that occur
    again are gone."""
    left = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
