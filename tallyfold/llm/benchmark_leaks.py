"""Benchmark questions that leaked into documents, re-parameterised ones included.

Words are canonicalised into a template: numbers, names and units become typed
placeholders, everything else its lower-case form. Windows of template words of all
documents are hash-joined with those of the benchmark, and so are windows of the literal
words, which also find copies that are mostly numbers and names, or short. Windows that
continue each other form a passage, and its slots are then compared: the same value of
the benchmark must always stand for the same value in the document and the reverse. A
passage is split at a slot that breaks this, and stretches with identical values always
count. A question whose numbers were exchanged passes; unrelated text that only has numbers in the same places
does not.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.session import read_table

#: Words that are units of measure when they follow a number.
UNITS = frozenset(
    "% percent cent cents dollar dollars euro euros pound pounds usd eur mm cm m km meter meters metre metres "
    "kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles mg g kg gram grams "
    "kilogram kilograms ton tons ounce ounces ml l liter liters litre litres gallon gallons second seconds "
    "minute minutes min hour hours h day days week weeks month months year years mph km/h degree degrees".split()
)
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?|zero|one|two|three|four|five|six|seven|eight|nine|ten|eleven|twelve|twenty|thirty|fifty|hundred|thousand|million")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
# Marks in the low bits of a word's code, below its hash.
IS_NUMBER, IS_UNIT, IS_TITLE, ENDS_SENTENCE = 1, 2, 4, 8
NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = 1, 2, 3
#: Items of fewer words say too little to be told from ordinary text.
TELLING_WORDS = 4


class WordCodes(dict):
    """Hash and marks of each word, kept once computed; emptied when it grows large.
    Words without a letter or digit have the code 0."""

    def __init__(self, limit: int = 1 << 19):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        core = EDGES.sub("", word)
        low = core.lower()
        code = 0
        if core:
            code = (xxhash.xxh3_64_intdigest(low) >> 5 << 4) | (IS_NUMBER if NUMBER.fullmatch(low) else IS_UNIT if low in UNITS else 0)
            code |= (IS_TITLE if core[0].isupper() and core[1:].islower() else 0) | (ENDS_SENTENCE if word[-1] in ".!?:" else 0)
        self[word] = code
        return code


def template(text: str, codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """Template words and the values they stand for, one each per word of ``text``.

    A capitalised word is a name unless it begins a line or sentence."""
    parts = []
    for line in text.split("\n"):
        words = line.split()
        row = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
        row = row[row != 0]
        if len(row):
            row[-1] |= ENDS_SENTENCE
            parts.append(row)
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = np.concatenate(parts)
    value = code >> 4
    before = np.concatenate(([ENDS_SENTENCE], code[:-1]))
    out = np.where((code & IS_TITLE > 0) & (before & ENDS_SENTENCE == 0), NAME_SLOT, value)
    out = np.where((code & IS_UNIT > 0) & (before & IS_NUMBER > 0), UNIT_SLOT, out)
    return np.where(code & IS_NUMBER > 0, NUMBER_SLOT, out), value


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each window of ``length`` words."""
    n = max(len(words) - length + 1, 0)
    mixed = words.astype(np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = (out ^ mixed[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def windows(words: np.ndarray, values: np.ndarray, length: int, shorter: Iterable[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of the windows of a text: by template words unless over half
    are slots, and by the literal words, these also for the lengths in ``shorter``."""
    by_template, literal = window_hashes(words, length), window_hashes(values, length)
    literal[literal == by_template] = 0
    slots = np.concatenate(([0], np.cumsum(words <= UNIT_SLOT)))
    if len(by_template):
        by_template[2 * (slots[length:] - slots[: len(by_template)]) > length] = 0
    rows = [by_template, literal, *(window_hashes(values, n) for n in shorter)]
    hashes, at = np.concatenate(rows), np.concatenate([np.arange(len(r)) for r in rows])
    return hashes[hashes != 0], at[hashes != 0]


@dataclass
class BenchmarkIndex:
    """All windows of some benchmark items, sorted by hash, and the items themselves.
    An item with fewer words than a window is one window; ``shorter`` has these lengths."""

    hashes: np.ndarray
    item: np.ndarray
    at: np.ndarray
    ids: list[int]
    words: list[np.ndarray]
    values: list[np.ndarray]
    maybe: np.ndarray
    shorter: list[int]


def index_items(items: list[tuple[int, str]], length: int) -> BenchmarkIndex:
    codes = WordCodes()
    templates = [template(text or "", codes) for _, text in items]
    found = [windows(w, v, min(length, len(w))) for w, v in templates]
    hashes = np.concatenate([*(h for h, _ in found), np.zeros(0, np.uint64)])
    item = np.repeat(np.arange(len(items)), np.array([len(h) for h, _ in found], np.int64))
    at = np.concatenate([*(a for _, a in found), np.zeros(0, np.int64)]).astype(np.int64)
    order = np.argsort(hashes, kind="stable")
    maybe = np.zeros(1 << 20, bool)
    maybe[hashes & np.uint64((1 << 20) - 1)] = True
    shorter = sorted({len(w) for w, _ in templates if 0 < len(w) < length})
    return BenchmarkIndex(hashes[order], item[order], at[order], [i for i, _ in items], [w for w, _ in templates], [v for _, v in templates], maybe, shorter)


def _parts(slot: np.ndarray, ours: np.ndarray, theirs: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of a passage (first word, end) that count: those with identical values,
    and those between slots whose values contradict an earlier slot of the stretch."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], ours == theirs, [False]))))
    parts = [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2], strict=True)]
    start, there, back = 0, {}, {}
    for i in np.flatnonzero(slot).tolist():
        a, b = int(ours[i]), int(theirs[i])
        if there.setdefault(a, b) != b or back.setdefault(b, a) != a:
            parts.append((start, i))
            start, there, back = i + 1, {}, {}
    return [*parts, (start, len(slot))]


def find_leaks(words: np.ndarray, values: np.ndarray, index: BenchmarkIndex, length: int) -> dict[int, tuple[int, int, bool]]:
    """For each item with a passage in a document: words of the item that the document's
    passages cover, the longest passage and whether values were exchanged in it. A passage
    is split where its slots disagree; its parts count if they hold a whole window."""
    hashes, here = windows(words, values, length, index.shorter)
    maybe = index.maybe[hashes & np.uint64((1 << 20) - 1)]
    hashes, here = hashes[maybe], here[maybe]
    lo, hi = (np.searchsorted(index.hashes, hashes, side) for side in ("left", "right"))
    here, lo, n = here[hi > lo], lo[hi > lo], (hi - lo)[hi > lo]
    if not len(here):
        return {}
    hit = np.repeat(lo - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
    doc_at, item, item_at = np.repeat(here, n), index.item[hit], index.at[hit]
    order = np.lexsort((doc_at, doc_at - item_at, item))
    doc_at, item, item_at = doc_at[order], item[order], item_at[order]
    joined = (item[1:] == item[:-1]) & (doc_at[1:] - item_at[1:] == doc_at[:-1] - item_at[:-1]) & (doc_at[1:] - doc_at[:-1] <= length)
    first = np.flatnonzero(np.concatenate(([True], ~joined)))
    last = np.append(first[1:], len(doc_at)) - 1
    covered: dict[int, np.ndarray] = {}
    best: dict[int, tuple[int, bool]] = {}
    for a, b in zip(first, last, strict=True):
        k, q, p = int(item[a]), item_at[a], doc_at[a]
        width = min(length, len(index.words[k]))
        size = item_at[b] - q + width
        ours, theirs, begins = index.values[k][q : q + size], values[p : p + size], doc_at[a : b + 1] - p
        for start, end in _parts(words[p : p + size] <= UNIT_SLOT, ours, theirs):
            at = np.searchsorted(begins, start)
            if at < len(begins) and begins[at] + width <= end:
                covered.setdefault(k, np.zeros(len(index.words[k]), bool))[q + start : q + end] = True
                best[k] = max(best.get(k, (0, False)), (end - start, bool((ours[start:end] != theirs[start:end]).any())))
    return {k: (int(covered[k].sum()), *best[k]) for k in covered}


def indexes(spark: SparkSession, benchmark: DataFrame, length: int, block_chars: int = 1 << 25) -> Iterator[Broadcast]:
    """The benchmark (item_id, text) as broadcast indexes of at most about ``block_chars``
    characters each."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // block_chars) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield spark.sparkContext.broadcast(vars(index_items([(r.item_id, r.text) for r in rows], length)))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, length: int = 8, least_words: int = 13, least_share: float = 0.5) -> DataFrame:
    """One row per document and benchmark item that leaked into it: ``doc_id``,
    ``item_id``, ``matched_words``, ``item_share``, ``longest_passage``, ``exchanged``.

    An item counts as leaked if consistent passages cover ``least_words`` of its words or
    ``least_share`` of them. Items with fewer words than a window (``length``) match where
    all their words stand in a row, those below ``TELLING_WORDS`` words, such as "yes", only
    where they are the whole text; signs between words, as in 7 + 5, are not compared. A
    large benchmark is searched for in blocks, with one pass over the documents for each.
    Null and empty texts match nothing; repeated rows of either table give the same row
    once."""
    parts = [
        docs.select("doc_id", F.explode(leak_column(F.col("text"), index, length, least_words, least_share)).alias("leak")).select("doc_id", "leak.*")
        for index in indexes(docs.sparkSession, benchmark, length)
    ]
    return reduce(DataFrame.union, parts).distinct()


def without_leaks(docs: DataFrame, benchmark: DataFrame, length: int = 8, least_words: int = 13, least_share: float = 0.5) -> DataFrame:
    """``docs`` without those that ``benchmark_leaks`` would list, all columns kept."""
    for index in indexes(docs.sparkSession, benchmark, length):
        docs = docs.where(F.size(leak_column(F.col("text"), index, length, least_words, least_share)) == 0)
    return docs


def leak_column(text: Column, shared: Broadcast, length: int, least_words: int, least_share: float) -> Column:
    """Array of the leaks in a text, for the broadcast fields of a ``BenchmarkIndex``."""
    fields = [("item_id", pa.int64()), ("matched_words", pa.int64()), ("item_share", pa.float64()), ("longest_passage", pa.int64()), ("exchanged", pa.bool_())]
    kind = pa.list_(pa.struct(fields))

    @F.arrow_udf("array<struct<item_id: bigint, matched_words: bigint, item_share: double, longest_passage: bigint, exchanged: boolean>>")
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, codes = BenchmarkIndex(**shared.value), WordCodes()
        for texts in batches:
            out = []
            for value in texts:
                words, values = template(value.as_py() or "", codes)
                row = []
                for k, (covered, longest, exchanged) in find_leaks(words, values, index, length).items():
                    share = covered / len(index.words[k])
                    told = len(index.words[k]) >= TELLING_WORDS or len(words) == len(index.words[k])
                    if told and (covered >= least_words or share >= least_share):
                        row.append({"item_id": index.ids[k], "matched_words": covered, "item_share": share, "longest_passage": longest, "exchanged": exchanged})
                out.append(row)
            yield pa.array(out, kind)

    return leaks(text)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the evidence."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
