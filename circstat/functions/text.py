"""Text predicates and list splitting used by the title and catalog analyses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from circstat import presets


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_literal(text: Column | str, phrase: str | Column) -> Column:
    """Case-sensitive literal substring test; ``%``, ``_`` and ``\\`` are plain."""
    needle = phrase if isinstance(phrase, Column) else F.lit(phrase)
    return F.contains(_col(text), needle)


def is_placeholder(
    title: Column | str,
    exact: Iterable[str] = presets.PLACEHOLDER_EXACT,
    prefixes: Iterable[str] = presets.PLACEHOLDER_PREFIXES,
) -> Column:
    """True for placeholder titles: an exact value or a prefix, case-sensitive.

    Null titles are not placeholders (the result is false, never null).
    """
    title = _col(title)
    cond = title.isin(list(exact))
    for p in prefixes:
        cond = cond | title.startswith(p)
    return F.coalesce(cond, F.lit(False))


def split_list(text: Column | str) -> Column:
    """Split a comma-separated list, trim the pieces, drop empty ones, dedupe.

    Null text gives an empty array, so ``explode`` yields no rows for it.
    """
    pieces = F.split(F.coalesce(_col(text), F.lit("")), ",")
    trimmed = F.transform(pieces, lambda p: F.trim(p))
    return F.array_distinct(F.filter(trimmed, lambda p: p != F.lit("")))


# First run of exactly four digits, not part of a longer run of digits.
FOUR_DIGIT_YEAR = r"(?<![0-9])([0-9]{4})(?![0-9])"


def publication_year(text: Column | str) -> Column:
    """Year read from catalog text such as ``c2011.``, ``[2011]`` or ``2011, c2010.``."""
    found = F.regexp_extract(_col(text), FOUR_DIGIT_YEAR, 1)
    return F.when(found != F.lit(""), found.cast("int"))


def work_key(title: Column | str) -> Column:
    """A title reduced to what names the work, for grouping spellings and editions.

    Lower-cases, drops the statement of responsibility (`` / Author``),
    bracketed or parenthesised notes (``(Deluxe)``, ``[DVD]``) and a
    subtitle after `` : ``, drops apostrophes, turns other punctuation into
    spaces, collapses blanks
    and drops a leading article. Empty results become null.
    """
    t = F.lower(_col(title))
    t = F.regexp_replace(t, r" / .*$", "")
    t = F.regexp_replace(t, r"[(\[][^)\]]*[)\]]", " ")
    t = F.regexp_replace(t, r" : .*$", "")
    t = F.regexp_replace(t, r"['\u2019]", "")
    t = F.regexp_replace(t, r"[^\p{L}\p{N}]+", " ")
    t = F.trim(F.regexp_replace(t, r" +", " "))
    t = F.regexp_replace(t, r"^(the|a|an) ", "")
    return F.when(t != F.lit(""), t)
