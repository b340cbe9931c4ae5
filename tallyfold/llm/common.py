"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.session import stored as stored

#: Texts are handled in slices of about this many characters, so that a batch of
#: long texts never needs many times its own size in arrays.
SLICE_CHARS = 1 << 20


def slices(texts: Sequence[str | bytes], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of at most ``limit`` characters, or one text if longer."""
    lo, size = 0, 0
    for i, text in enumerate(texts):
        if i > lo and size + len(text) > limit:
            yield lo, i
            lo, size = i, 0
        size += len(text)
    if lo < len(texts):
        yield lo, len(texts)


def bounded_sample(df: DataFrame, key: Column, limit: int) -> DataFrame:
    """About ``limit`` rows of ``df`` at most, chosen by the hash of ``key``: the same
    rows every time, whatever the partitions. Smaller inputs are taken whole."""
    total = df.count()
    if total <= limit:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(limit / total * (1 << 30))).limit(2 * limit)


def free_names(columns: Sequence[str], *wanted: str) -> list[str]:
    """Names like ``wanted`` that none of ``columns`` bears, whatever its case: helper
    columns under such names leave the input's own columns alone."""
    taken = {c.lower() for c in columns}
    out = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out
