"""Reading the export's formatted count text as a number.

The export writes counts with thousands separators (``1,234``) and carries
some junk (``n/a``, ``12.5``, ``1 200``, values beyond 32 bits). The parsed
count is the text with every comma removed and outer spaces trimmed, read as
an optionally signed base-10 integer that fits 32 bits; anything else, and
null, gives null. Everything stays a JVM expression so it runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def count_text(raw: Column | str) -> Column:
    """The count text with commas removed and outer spaces trimmed."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.trim(F.replace(raw, F.lit(","), F.lit("")))


def parsed_count(raw: Column | str = "checkouts") -> Column:
    """Lenient parse: the integer value, or null for null and unreadable text.

    The regular expression guard keeps forms that Spark's cast would accept
    (tabs, a decimal point in non-ANSI sessions) out; ``try_cast`` turns
    values beyond the 32-bit range into null.
    """
    text = count_text(raw)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def is_bad_count(raw: Column | str = "checkouts") -> Column:
    """True when the count text is present but does not parse."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return raw.isNotNull() & parsed_count(raw).isNull()


def strict_parsed_count(raw: Column | str = "checkouts") -> Column:
    """Strict parse: fails the job on any non-null text that does not parse."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    value = parsed_count(raw)
    return F.when(raw.isNull(), F.lit(None).cast("int")).when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit("unparseable checkouts text: "), raw)).cast("int")
    )


def parse_counts(df, strict: bool = False, source: str = "checkouts", target: str = "checkouts_n"):
    """Add the parsed count as ``target``; every input row is kept."""
    expr = strict_parsed_count(source) if strict else parsed_count(source)
    return df.withColumn(target, expr)


def counted(df, target: str = "checkouts_n"):
    """The export with its parsed count in ``target``.

    An ingested table already carries ``checkouts_n`` and is passed through;
    a raw export gets the lenient parse of its ``checkouts`` text.
    """
    if target in df.columns:
        return df
    return df.withColumn(target, parsed_count("checkouts"))


def raw_count_column(df) -> str:
    """Name of the column holding the unparsed count text."""
    return "checkouts" if "checkouts" in df.columns else "checkouts_raw"
