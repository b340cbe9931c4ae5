"""Column expressions used across jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation and work on streaming DataFrames too."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation characters (the POSIX [:punct:] class), spelled out.
ASCII_PUNCT_CLASS = r"[!-/:-@\[-`{-~]"
# A term: a maximal run of two or more Unicode letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Season names and their numeric codes.
SEASON_CODES = {"summer": 0, "autumn": 1, "winter": 2, "spring": 3}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_unit(id_col: str | Column, seed: int = 221) -> Column:
    """Seeded pseudo-random integer of an id: the first 13 hex digits of md5('<seed>:<id>').

    Depends only on the id, so a split or fold built from it is the same on every run,
    under any partitioning and whatever other columns the table has.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


def normalize_text(text: str | Column) -> Column:
    """Lower-case; ASCII punctuation and \\n \\r \\t \\v \\f to spaces; squeeze spaces;
    drop leading spaces (trailing spaces stay)."""
    t = F.lower(col_of(text))
    t = F.regexp_replace(t, ASCII_PUNCT_CLASS, " ")
    t = F.regexp_replace(t, "[\n\r\t\u000b\f]", " ")
    t = F.regexp_replace(t, " +", " ")
    return F.regexp_replace(t, "^ +", "")


def terms(text: str | Column) -> Column:
    """Array of terms of a normalised text, in text order."""
    return F.regexp_extract_all(col_of(text), F.lit(TERM_PATTERN), 0)


def ordinal_date(year: str | Column, day_of_year: str | Column) -> Column:
    """The date that is ``day_of_year - 1`` days after January 1 of ``year``."""
    return F.date_add(F.make_date(col_of(year), F.lit(1), F.lit(1)), col_of(day_of_year) - 1)


def iso_weekday(date: str | Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return (F.weekday(col_of(date)) + 1).cast("int")


def iso_week(date: str | Column) -> Column:
    """ISO 8601 week number."""
    return F.weekofyear(col_of(date)).cast("int")


def days_in_year(year: str | Column) -> Column:
    y = col_of(year)
    return F.dayofyear(F.make_date(y, F.lit(12), F.lit(31)))


def season_code(season: str | Column) -> Column:
    """Season name (any case, padded) to its code; other values give null."""
    mapping = F.create_map(*[x for k, v in SEASON_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, F.lower(F.trim(col_of(season)))).cast("int")


def expected_answer(answer: str | Column) -> Column:
    """Text after the last run of three or more '#', trimmed, thousands commas dropped.

    Null when the answer is null, has no such run, or nothing follows it.
    """
    a = col_of(answer)
    tail = F.regexp_extract(a, r"(?s)^.*#{3,}(.*)$", 1)
    stripped = F.regexp_replace(tail, r"^\s+|\s+$", "")
    value = F.regexp_replace(stripped, r"(?<=\d),(?=\d{3}(?:\D|$))", "")
    has = a.rlike("#{3,}")
    return F.when(has & (F.length(stripped) > 0), value)


def has_delimiter(answer: str | Column) -> Column:
    return F.coalesce(col_of(answer).rlike("#{3,}"), F.lit(False))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, with 0 when the denominator is 0 (the 0/0-is-0 rule of scores)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
