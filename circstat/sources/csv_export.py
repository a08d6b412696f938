"""Reading the checkouts export delivered as CSV parts.

Exports arrive as several CSV files, often cut from one big file so that
only the first part carries the header line. Reading them safely means:

* a declared schema, so no pass over the data is spent on type inference;
* column names taken from the first part's header line;
* doubled-quote escaping (``"Weekly ""News"", Digest"``), so a quote before a
  comma does not shift columns;
* every line read without a header option and header lines repeated in
  later parts dropped, so no part loses its first data row;
* malformed lines (too few or too many fields, unreadable typed values) kept
  and flagged in ``_corrupt_record`` instead of being lost or shifted.

``multiline`` is opt-in: it allows quoted line breaks but makes each file
unsplittable, which limits parallelism on large parts.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from circstat.sources.tables import EXPORT_COLUMNS

CORRUPT = "_corrupt_record"

# Declared types of the export's columns; any other column is read as text.
EXPORT_TYPES = {
    "checkout_year": IntegerType(),
    "checkout_month": IntegerType(),
    "published_at": TimestampNTZType(),
}

EXPORT_SCHEMA = StructType([StructField(c, EXPORT_TYPES.get(c, StringType()), True) for c in EXPORT_COLUMNS])

CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "nullValue": "",
}


def header_line(spark: SparkSession, first_part: str) -> str:
    """The first line of the first part (reads one split, not the file)."""
    rows = spark.read.text(first_part).limit(1).collect()
    if not rows:
        raise ValueError(f"no header line in {first_part}")
    return rows[0][0]


def header_names(line: str) -> list[str]:
    return next(csv.reader([line], quotechar='"', doublequote=True))


def read_checkout_exports(
    spark: SparkSession,
    paths: Sequence[str],
    types: dict | None = None,
    multiline: bool = False,
) -> DataFrame:
    """All data lines of the CSV parts as one table, plus ``_corrupt_record``.

    Good lines have a null ``_corrupt_record``; each malformed line gives one
    row holding its text there. All columns are selected so that the CSV
    parser checks every field of every line.
    """
    paths = list(paths)
    line = header_line(spark, paths[0])
    names = header_names(line)
    declared = dict(EXPORT_TYPES if types is None else types)
    schema = StructType(
        [StructField(n, declared.get(n, StringType()), True) for n in names]
        + [StructField(CORRUPT, StringType(), True)]
    )
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", str(bool(multiline)).lower())
    rows = reader.csv(paths)
    # A repeated header either fails the typed columns (and is flagged with
    # its own text) or, with all-text columns, equals the names field by field.
    as_flagged = F.coalesce(F.col(CORRUPT) == F.lit(line), F.lit(False))
    as_names = F.lit(True)
    for n in names:
        as_names = as_names & F.coalesce(F.col(n).cast("string") == F.lit(n), F.lit(False))
    return rows.where(~(as_flagged | as_names)).select(*names, CORRUPT)


def infer_export_schema(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Each column's inferred type as rows: ordinal, name, data_type.

    Inference is a distributed pass over the parts (each with a header). A
    column gets the narrowest of int, bigint, double, timestamp and string
    that all its non-empty values fit: dates are read as timestamps, and
    columns Spark would call boolean are reported as text.
    """
    inferred = (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("preferDate", "false")
        .option("quote", '"')
        .option("escape", '"')
        .csv(list(paths))
        .schema
    )
    rows = [(i, f.name, _reported_type(f.dataType)) for i, f in enumerate(inferred.fields, start=1)]
    return spark.createDataFrame(rows, "ordinal int, name string, data_type string")


def _reported_type(data_type) -> str:
    name = data_type.simpleString()
    if name.startswith("decimal"):
        return "double"
    if name == "boolean":
        return "string"
    return name
