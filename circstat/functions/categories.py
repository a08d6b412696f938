"""Format buckets, display labels and month names as column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from circstat import presets


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket(code: Column | str, keep: Iterable[str], other: str) -> Column:
    """The code itself when it is exactly one of ``keep``, else ``other``.

    Null codes and case or blank variants fall into ``other``; a plain
    ``~isin`` would drop the nulls instead.
    """
    code = _col(code)
    return F.when(code.isin(list(keep)), code).otherwise(F.lit(other))


def _literal_map(mapping: Mapping) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def label(code: Column | str, labels: Mapping[str, str] = presets.LABELS) -> Column:
    """Display label of a format code, falling back to the code."""
    code = _col(code)
    return F.coalesce(F.try_element_at(_literal_map(labels), code), code)


def month_name(month: Column | str) -> Column:
    """English month name for 1..12, null otherwise."""
    names = {i + 1: n for i, n in enumerate(presets.MONTH_NAMES)}
    return F.try_element_at(_literal_map(names), _col(month))


def pct_label(pct: Column | str) -> Column:
    """A percentage with one decimal and a percent sign, e.g. ``64.3%``."""
    return F.format_string("%.1f%%", _col(pct))


def thousands_label(total: Column | str) -> Column:
    """A whole number with comma thousands separators, e.g. ``1,234,567``."""
    return F.format_number(_col(total), 0)
