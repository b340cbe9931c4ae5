"""Token counts of whole texts, by a finite-state transducer.

A byte-level tokenizer first cuts a text into pieces (words with their leading space,
numbers, symbol runs, white space) and then merges bytes inside each piece. The cutting
rule is compiled here into a deterministic transducer: its transitions are annotated
with the piece starts that they emit. A long run of characters is cut into chunks; each
chunk is first run from all states at once, which gives its state map, the maps are
composed by a parallel prefix scan, and every chunk is then run once from its true
first state. The merges inside a piece do not depend on its neighbours, so each piece
carries the number of tokens that the tokenizer itself gives for it.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.common import SLICE_CHARS, slices
from tallyfold.session import read_table

# Classes of characters. The single letters are those of the contractions 's 't 'm 'd
# 're 've 'll; END stands between texts.
SPACE, BLANK, LETTER, NUMBER, SYMBOL, QUOTE, STMD, R, V, L, E, END = range(12)
LETTERS = (LETTER, STMD, R, V, L, E)

# States: what the characters just read belong to. Q* have read a quote and perhaps the
# first letter of a contraction; W* have read white space, one or more characters, the
# last one a space or not.
STATES = ("begin", "letters", "number", "symbols", "contraction", "Q", "Qr", "Qv", "Ql", "Wspace", "Wblank", "WWspace", "WWblank")
#: Emissions: a piece starts at this character, or at the one before it.
HERE, BEFORE = 1, 2


def _plain(kind: int) -> str:
    """State after a character that starts or continues an ordinary piece."""
    if kind in LETTERS:
        return "letters"
    return {SPACE: "Wspace", BLANK: "Wblank", NUMBER: "number", SYMBOL: "symbols", QUOTE: "Q", END: "begin"}[kind]


def _step(state: str, kind: int) -> tuple[str, int]:
    """Next state and emission for one character."""
    after = "symbols" if kind == QUOTE else _plain(kind)
    if state in ("Qr", "Qv", "Ql"):
        if kind == (L if state == "Ql" else E):
            return "contraction", 0
        return ("letters", BEFORE) if kind in LETTERS else (_plain(kind), BEFORE | (HERE if kind != END else 0))
    if kind == END:
        return "begin", 0
    if kind in (SPACE, BLANK):
        if state[0] == "W":
            return "WW" + ("space" if kind == SPACE else "blank"), 0
        return _plain(kind), HERE
    if state == "Wspace":
        return after, 0
    if state == "WWspace":
        return after, BEFORE
    if state == "WWblank":
        return _plain(kind), BEFORE | HERE
    if state == "Q":
        if kind in (STMD, R, V, L):
            return {STMD: "contraction", R: "Qr", V: "Qv", L: "Ql"}[kind], 0
        if kind in (SYMBOL, QUOTE):
            return "symbols", 0
        return _plain(kind), HERE
    if (state, _plain(kind)) in (("letters", "letters"), ("number", "number")) or state == "symbols" and kind in (SYMBOL, QUOTE):
        return state, 0
    return _plain(kind), HERE


def transducer() -> tuple[np.ndarray, np.ndarray]:
    """Tables [class, state] of the next state and of the emission."""
    table = [[_step(state, kind) for state in STATES] for kind in range(END + 1)]
    return (np.array([[STATES.index(s) for s, _ in row] for row in table], np.uint8), np.array([[e for _, e in row] for row in table], np.uint8))


def character_classes() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], SYMBOL) for c in range(0x110000)], np.uint8)
    out[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = BLANK
    for c, kind in {" ": SPACE, "'": QUOTE, "s": STMD, "t": STMD, "m": STMD, "d": STMD, "r": R, "v": V, "l": L, "e": E}.items():
        out[ord(c)] = kind
    return out


def piece_starts(classes: np.ndarray, tables: tuple[np.ndarray, np.ndarray], chunk: int = 256) -> np.ndarray:
    """Positions at which a piece starts, for a run of character classes whose texts
    each end in END. ``tables`` are those of the ``transducer``."""
    follow, emit = tables
    n = len(classes)
    rows = -(-n // chunk)
    grid = np.full(rows * chunk, END, np.uint8)
    grid[:n] = classes
    grid = np.ascontiguousarray(grid.reshape(rows, chunk).T)
    maps = np.tile(np.arange(len(STATES), dtype=np.uint8), (rows, 1))
    for column in grid:
        maps = follow[column[:, None], maps]
    shift = 1
    while shift < rows:  # afterwards maps[i] leads through the chunks 0 to i
        maps[shift:] = np.take_along_axis(maps[shift:], maps[:-shift].copy(), axis=1)
        shift *= 2
    state = np.concatenate(([0], maps[:-1, 0])).astype(np.uint8)
    out = np.empty_like(grid)
    for k, column in enumerate(grid):
        out[k] = emit[column, state]
        state = follow[column, state]
    flat = out.T.reshape(-1)
    start = (flat & HERE).astype(bool)
    start[:-1] |= (flat[1:] & BEFORE).astype(bool)
    return np.flatnonzero(start[:n])


class PieceTokens(dict):
    """Number of tokens of each piece, kept once asked for; emptied when it grows large.
    It also holds the tables that cut a text into pieces."""

    def __init__(self, tokenizer_file: str, limit: int = 3 << 17):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_file(tokenizer_file), limit
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.classes, self.cutter = character_classes(), transducer()
        self.special = sorted(t.content for t in self.tokenizer.get_added_tokens_decoder().values())

    @classmethod
    def of_worker(cls, tokenizer_file: str) -> PieceTokens:
        """The table of this Python worker, which all of its tasks share.

        A tokenizer takes long to load and does not give all of its memory back. Task code
        arrives by value, with new globals each time, so the table is kept on the
        tokenizer library's own module, which stays loaded."""
        import tokenizers

        kept = vars(tokenizers).setdefault("_tables_of_worker", {})
        if tokenizer_file not in kept:
            kept[tokenizer_file] = cls(tokenizer_file)
        return kept[tokenizer_file]

    def learn(self, pieces: list[str]) -> None:
        if len(self) > self.limit:
            self.clear()
        new = list(set(pieces) - self.keys())
        for lo in range(0, len(new), 4096):  # the encodings of a piece take far more room than its count
            part = new[lo : lo + 4096]
            self.update(zip(part, map(len, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)), strict=True))


def count_tokens(texts: list[str | None], table: PieceTokens) -> np.ndarray:
    """Tokens of each text. A special token inside a text is one token, as the tokenizer
    takes it by default, and the parts around it are texts of their own."""
    totals = np.zeros(len(texts), np.int64)
    special = re.compile("|".join(map(re.escape, table.special))) if table.special else None
    parts, owner = [], []
    for i, text in enumerate(texts):
        if text and special and special.search(text):
            totals[i] += len(special.findall(text))
            cut = [p for p in special.split(text) if p]
            parts += cut
            owner += [i] * len(cut)
        elif text:
            parts.append(text)
            owner.append(i)
    for lo, hi in slices(parts, SLICE_CHARS // 4):
        joined = "\n".join(parts[lo:hi]) + "\n"
        kinds = table.classes[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        ends = np.cumsum([len(p) + 1 for p in parts[lo:hi]]) - 1
        kinds[ends] = END
        starts = piece_starts(kinds, table.cutter)
        text_of = np.searchsorted(ends, starts)
        stops = np.minimum(np.append(starts[1:], len(joined)), ends[text_of])
        pieces = [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
        table.learn(pieces)
        counts = np.fromiter(map(table.__getitem__, pieces), np.int64, len(pieces))
        np.add.at(totals, np.asarray(owner[lo:hi])[text_of], counts)
    return totals


def token_count_column(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of a text column; 0 for null and empty texts."""

    @F.arrow_udf("bigint")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PieceTokens.of_worker(tokenizer_file)
        for texts in batches:
            yield pa.array(count_tokens(texts.to_pylist(), table))

    return tokens(text)


def count_document_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens); columns of these names are replaced. Every row is returned once; null and
    empty texts count as no bytes and no tokens."""
    docs = docs.drop("n_bytes", "n_tokens", "over_limit")
    return (
        docs.withColumn("n_tokens", token_count_column(F.col("text"), tokenizer_file))
        .withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document under the byte-level vocabulary in
    ``tokenizer_dir`` (default: the folder that TOKENIZER_DIR names)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return count_document_tokens(docs, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")
