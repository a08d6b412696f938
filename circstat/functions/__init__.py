"""Column expressions shared by the analyses; all are built-in Spark functions."""

from circstat.functions.categories import bucket, label, month_name, pct_label, thousands_label
from circstat.functions.counts import (
    counted,
    is_bad_count,
    parse_counts,
    parsed_count,
    raw_count_column,
    strict_parsed_count,
)
from circstat.functions.text import contains_literal, is_placeholder, publication_year, split_list

__all__ = [
    "bucket", "label", "month_name", "pct_label", "thousands_label",
    "counted", "raw_count_column", "is_bad_count", "parse_counts", "parsed_count", "strict_parsed_count",
    
    
    "contains_literal", "is_placeholder", "publication_year", "split_list",
]
