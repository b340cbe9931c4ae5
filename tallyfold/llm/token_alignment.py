"""Alignment of two tokenizers' tokens on the same texts.

Tokenizer A is a byte-level vocabulary, tokenizer B a sentencepiece model; both see the
text with one space in front. Every batch becomes two tables of tokens, keyed by document
and sorted by byte offset. An as-of merge finds for each token start the token of the
other side that covers it, in both directions; together they are all overlaps. Where a
token starts exactly with the one that covers it, both sides have ended there: such places
cut the tokens into groups, and each A token of a group is linked to each of its B tokens.

Over the whole corpus, the number of documents that link two ids says how well they match.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.common import free_names, slices, stored
from tallyfold.session import read_table

#: Ids of B take this many bits of a pair's code, those of A the rest.
B_BITS = 24
#: White space before a space: only where there is none does each word start with its space.
BLANK_SPACE = re.compile(r"\s ")
#: Spaces and what follows them, up to a space after a character that is not white space.
SEGMENT = re.compile(r" +[^ ]*(?:(?<=\s) +[^ ]*)*")
COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
ALIGNED = "struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string, pairs: array<bigint>, times: array<int>>"


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    Latin-1 characters for themselves, the others in order from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    """Text bytes of a sentencepiece piece."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Side:
    """One tokenizer: its tokens' bytes, and the ids of all segments learnt so far, in one
    array with a start for each segment."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], token_bytes: list[bytes], marks: str):
        self.encode, self.bytes = encode, token_bytes
        self.sizes = np.array(list(map(len, token_bytes)), np.int64)
        # An id with the mark that follows it in a list of groups: [last of its side, id]
        self.marked = np.array([[f"{i}{mark}".encode() for i in range(len(token_bytes))] for mark in marks], object)
        self.forget()

    def forget(self) -> None:
        self.ids, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def learn(self, segments: list[str], raw: list[bytes]) -> np.ndarray:
        """Add the segments; tells which of them the tokens do not give back as they are."""
        lists = self.encode(segments)
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = list(chain.from_iterable(lists))
        self.ids = np.concatenate([self.ids, np.array(flat, np.int64)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        sizes = np.add.reduceat(np.append(self.sizes[flat], 0), np.cumsum(counts) - counts) * (counts > 0)
        if sizes.tolist() == list(map(len, raw)) and b"".join(map(self.bytes.__getitem__, flat)) == b"".join(raw):
            return np.zeros(len(raw), bool)
        token_bytes = map(self.bytes.__getitem__, flat)
        return np.array([b"".join(islice(token_bytes, n)) != text for n, text in zip(counts.tolist(), raw, strict=True)], bool)

    def tokens(self, codes: np.ndarray, owner: np.ndarray) -> pd.DataFrame:
        """Tokens (doc, at, id) of the segments ``codes``, one after the other."""
        first, n = self.starts[codes], self.starts[codes + 1] - self.starts[codes]
        ids = self.ids[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
        width = self.sizes[ids]
        return pd.DataFrame({"doc": np.repeat(owner, n), "at": np.cumsum(width) - width, "id": ids})


class TokenizerPair:
    """Both tokenizers, and the tokens of segments seen before, ``limit`` of them at most.

    Where neither vocabulary has a token that runs from a word into the space after it,
    texts are cut before such spaces and every distinct segment is tokenized once."""

    def __init__(self, a_file: str, b_file: str, limit: int = 300_000):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        a, b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
        a.no_truncation()
        a.no_padding()
        a.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        a_bytes = [b""] * a.get_vocab_size()
        for token, i in a.get_vocab(with_added_tokens=False).items():
            a_bytes[i] = bytes(map(alphabet.get, token)) if all(c in alphabet for c in token) else token.encode()
        pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        self.whole_texts = any("▁" in p.lstrip("▁") for p in pieces)
        space = [b.piece_to_id("▁")]  # B puts its space before all texts but the empty one
        self.a = Side(lambda part: [e.ids for e in a.encode_batch_fast(part, add_special_tokens=False)], a_bytes, ",|")
        self.b = Side(lambda part: [ids or space for ids in b.encode([s[1:] for s in part], num_threads=1)], list(map(piece_bytes, pieces)), ",;")
        self.known: dict[str, int] = {}
        self.broken, self.limit = np.zeros(0, bool), limit

    def segments(self, text: str) -> list[str]:
        """The text with a space in front, cut before the spaces that follow a word."""
        if self.whole_texts:
            return [" " + text]
        if BLANK_SPACE.search(text) or text[0] == " ":
            return SEGMENT.findall(" " + text)
        return [" " + word for word in text.split(" ")]

    def codes(self, segments: list[str]) -> np.ndarray:
        """Places of the segments in the arrays of both sides."""
        if len(self.known) > self.limit:
            self.known, self.broken = {}, np.zeros(0, bool)
            self.a.forget()
            self.b.forget()
        new = list({s: None for s in segments if s not in self.known})
        for lo, hi in slices(new, 1 << 16):
            raw = [s.encode() for s in new[lo:hi]]
            self.broken = np.concatenate([self.broken, self.a.learn(new[lo:hi], raw) | self.b.learn(new[lo:hi], raw)])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        return np.fromiter(map(self.known.__getitem__, segments), np.int64, len(segments))


@lru_cache(maxsize=1)
def pair_of_worker(a_file: str, b_file: str) -> TokenizerPair:
    """The tokenizers of this Python worker, which its tasks use one after the other: they
    take long to load, and the segments known so far stay known."""
    return TokenizerPair(a_file, b_file)


def tokens_of(texts: list[str | None], pair: TokenizerPair) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Tokens of A and of B (doc, at, id), with byte offsets that run on from text to text.
    Texts that either side does not give back byte for byte have no tokens."""
    cuts = [pair.segments(text) if text else [] for text in texts]
    owner = np.repeat(np.arange(len(texts)), list(map(len, cuts)))
    codes = pair.codes(list(chain.from_iterable(cuts)))
    if pair.broken[codes].any():
        whole = ~np.isin(owner, owner[pair.broken[codes]])
        owner, codes = owner[whole], codes[whole]
    return pair.a.tokens(codes, owner), pair.b.tokens(codes, owner)


def covering(tokens: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """For each token start, the place ``other`` of the other side's token that covers it,
    and whether both start there."""
    right = pd.DataFrame({"doc": others["doc"], "at": others["at"], "other": np.arange(len(others)), "began": others["at"]})
    found = pd.merge_asof(tokens[["doc", "at"]], right, on="at", by="doc")
    return pd.DataFrame({"other": found["other"], "both": found["began"] == found["at"]})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """All (place in a, place in b) whose bytes overlap, in order."""
    ab, ba = covering(a, b)["other"].to_numpy(), covering(b, a)["other"].to_numpy()
    return np.unique(np.concatenate([np.stack([np.arange(len(a)), ab], 1), np.stack([ba, np.arange(len(b))], 1)]), axis=0)


def linked_pairs(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, doc: np.ndarray, block: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc, pair code, times) of all links, given the ids in order and the sizes of each
    group. A long group first counts its equal ids, so that a run of one character makes
    few pairs."""
    start_a, start_b, product = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b, n_a * n_b
    small = np.flatnonzero(product <= 1 << 12)
    ends = np.searchsorted(np.cumsum(product[small]), np.arange(block, product[small].sum() + block, block), side="right")
    for part in np.split(small, np.unique(ends)):
        size = product[part]
        which = np.repeat(part, size)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        i, j = np.divmod(place, n_b[which])
        yield doc[which], a[start_a[which] + i] << B_BITS | b[start_b[which] + j], np.ones(len(which), np.int64)
    for g in np.flatnonzero(product > 1 << 12):
        ids_a, times_a = np.unique(a[start_a[g] : start_a[g] + n_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[start_b[g] : start_b[g] + n_b[g]], return_counts=True)
        codes = (ids_a[:, None] << B_BITS | ids_b[None, :]).ravel()
        yield np.full(len(codes), doc[g]), codes, np.outer(times_a, times_b).ravel()


def align(texts: list[str | None], pair: TokenizerPair) -> pa.StructArray:
    """Groups and links of each text; ``pairs`` are the distinct linked ids, ``times`` how
    often each is linked."""
    a, b = tokens_of(texts, pair)
    n = len(texts)
    new_a, new_b = covering(a, b)["both"].to_numpy(), covering(b, a)["both"].to_numpy()
    group_a, group_b = np.cumsum(new_a) - 1, np.cumsum(new_b) - 1
    doc = a["doc"].to_numpy()[new_a]
    size_a, size_b = np.bincount(group_a, minlength=len(doc)), np.bincount(group_b, minlength=len(doc))

    id_a, id_b = a["id"].to_numpy(), b["id"].to_numpy()
    parts = []
    for of, code, times in linked_pairs(id_a, id_b, size_a, size_b, doc):
        order = np.lexsort((code, of))
        of, code, times = of[order], code[order], times[order]
        first = np.flatnonzero(np.r_[True, (code[1:] != code[:-1]) | (of[1:] != of[:-1])][: len(of)])
        parts.append(pd.DataFrame({"doc": of[first], "pair": code[first], "times": np.add.reduceat(times, first) if len(first) else times}))
    links = pd.concat(parts) if parts else pd.DataFrame({"doc": [], "pair": [], "times": []}, dtype=np.int64)
    if len(parts) > 1:
        links = links.groupby(["doc", "pair"], as_index=False)["times"].sum()
    bounds = np.searchsorted(links["doc"].to_numpy(), np.arange(n + 1)).astype(np.int32)

    # A's tokens of a group stand before B's; the last token of each side closes it
    last_a, last_b = np.r_[new_a[1:], True][: len(a)], np.r_[new_b[1:], True][: len(b)]
    written = np.empty(len(a) + len(b), object)
    written[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = pair.a.marked[last_a.astype(int), id_a]
    written[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = pair.b.marked[last_b.astype(int), id_b]
    tokens_a, tokens_b = (np.bincount(t["doc"].to_numpy(), minlength=n) for t in (a, b))
    stops = np.cumsum(tokens_a + tokens_b)
    digests = [hashlib.sha256(b"".join(written[stop - size : stop])[:-1]).hexdigest() if size else "" for stop, size in zip(stops.tolist(), (tokens_a + tokens_b).tolist(), strict=True)]
    return pa.StructArray.from_arrays(
        [
            pa.array(tokens_a, pa.int64()),
            pa.array(tokens_b, pa.int64()),
            pa.array(np.bincount(doc, minlength=n), pa.int64()),
            pa.array(np.bincount(doc, weights=size_a * size_b, minlength=n).astype(np.int64)),
            pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(bounds, pa.array(links["pair"].to_numpy(), pa.int64())),
            pa.ListArray.from_arrays(bounds, pa.array(links["times"].to_numpy(), pa.int32())),
        ],
        names=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
    )


def pair_counts(links: DataFrame) -> DataFrame:
    """Documents that hold each pair (pair, n), and whether no pair of the same A id is in
    more (best). ``links`` has one row per document and pair."""
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    side = F.shiftright("pair", B_BITS).alias("a")
    most = counts.groupBy(side).agg(F.max("n").alias("most"))
    return counts.withColumn("a", side).join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str, frequent_limit: int = 1_000_000) -> DataFrame:
    """``docs`` without ``text``, and with the alignment of its tokens: how many tokens
    (``n_a``, ``n_b``), groups and links, the links that are the best of their A id
    (``n_best``), the sum of their document counts and a digest of the groups. Columns of
    these names are replaced.

    Every row is returned once and counts as a document, repeated rows and ids included.
    Null and empty texts, and texts that a tokenizer alters, have zeros and an empty digest.

    A pair's count is looked up by a broadcast join if it is frequent: with the least count
    below, at most ``frequent_limit`` pairs can be. No other pair is in more documents than
    that least count, so the rest is joined by shuffle without a hot key."""
    docs = docs.drop(*COLUMNS)
    row, found = free_names(docs.columns, "row", "found")

    @F.arrow_udf(ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair = pair_of_worker(a_file, b_file)
        for batch in batches:
            texts = batch.to_pylist()
            parts = [align(texts[lo:hi], pair) for lo, hi in slices([t or "" for t in texts], 1 << 19)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

    kept = [c for c in docs.columns if c != "text"]
    base = stored(docs.select(*kept, F.monotonically_increasing_id().alias(row), aligned("text").alias(found)), "aligned")
    links = base.select(F.col(row).alias("row"), F.explode(F.arrays_zip(F.col(f"{found}.pairs").alias("pair"), F.col(f"{found}.times").alias("times"))).alias("link")).select("row", "link.pair", "link.times")
    counts = stored(pair_counts(links), "pair-bests")
    least = (counts.agg(F.sum("n")).first()[0] or 0) // frequent_limit + 1
    looked = links.join(F.broadcast(counts.where(F.col("n") >= least)), "pair", "left")
    rare = looked.where("n is null").select("row", "pair", "times").join(counts.where(F.col("n") < least), "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("best"), F.sum(F.col("times") * F.col("n")).alias("total")]
    each = [x.groupBy("row").agg(*sums) for x in (looked.where("n is not null"), rare)]
    totals = each[0].unionByName(each[1]).groupBy(F.col("row").alias(row)).agg(F.sum("best").alias("n_best"), F.sum("total").alias("count_sum"))
    return base.join(totals, row, "left").select(
        *kept,
        *(F.col(f"{found}.{c}").alias(c) for c in COLUMNS[:4]),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COLUMNS[4:6]),
        F.col(f"{found}.groups_sha256").alias("groups_sha256"),
    )


def document_token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of the byte-level and of the sentencepiece vocabulary in
    ``tokenizer_dir`` (default: the folder that TOKENIZER_DIR names) match in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).select("doc_id", *COLUMNS)
