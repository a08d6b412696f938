"""Checking a delivery: count parsing, quarantine, rule violations, repeats, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circstat.functions.counts import counted, is_bad_count, parse_counts
from circstat.functions.periods import micros_between, next_month_start, valid_month
from circstat.functions.text import is_placeholder
from circstat.plans._sql import PARSED_EXPORT, PLACEHOLDER
from circstat.sources.store import job_folder, read_latest_run, write_run
from circstat.sources.tables import EXPORT_COLUMNS, monthly_checkouts

MICROS_PER_DAY = 86_400_000_000


def parse_checkout_counts(export: DataFrame, strict: bool = False) -> DataFrame:
    """Every row with its parsed count in ``checkouts_n``; ``strict`` fails on bad text."""
    return parse_counts(export.select(*EXPORT_COLUMNS), strict=strict)


def quarantine_bad_counts(export: DataFrame) -> DataFrame:
    """Rows whose count text is present but cannot be read as a whole number."""
    return export.select(*EXPORT_COLUMNS).where(is_bad_count("checkouts"))


def store_with_quarantine(spark: SparkSession, export: DataFrame, out_dir: str) -> DataFrame:
    """Store the export as clean and quarantined rows side by side; return the quarantined ones.

    One pass writes a new run under ``out_dir`` partitioned by ``status``
    (``clean`` or ``quarantine``); readers see the latest run only, and
    earlier runs are left untouched.
    """
    status = F.when(is_bad_count("checkouts"), F.lit("quarantine")).otherwise(F.lit("clean"))
    write_run(spark, export.select(*EXPORT_COLUMNS).withColumn("status", status), out_dir, ["status"])
    stored = read_latest_run(spark, out_dir)
    return stored.where(F.col("status") == "quarantine").select(*EXPORT_COLUMNS)


# Validation rules in report order, each a predicate over one export row.
def _rules():
    n = F.col("checkouts_n")
    mt = F.col("material_type")
    year, month = F.col("checkout_year"), F.col("checkout_month")
    return [
        ("null_title", F.col("title").isNull()),
        ("placeholder_title", is_placeholder("title")),
        ("null_material", mt.isNull()),
        ("noncanonical_material", mt.isNotNull() & (mt != F.upper(F.trim(mt)))),
        ("null_year", year.isNull()),
        ("year_out_of_range", year.isNotNull() & ~year.between(2005, 2025)),
        ("null_month", month.isNull()),
        ("month_out_of_range", month.isNotNull() & ~month.between(1, 12)),
        ("null_count", F.col("checkouts").isNull()),
        ("bad_count", is_bad_count("checkouts")),
        ("negative_count", n < 0),
    ]


def validate_checkout_export(export: DataFrame) -> DataFrame:
    """Rows breaking each load rule, one row per rule, all rules always present.

    Rows are first grouped by all columns: every rule is a function of the
    columns, so its count is the sum of group sizes where it holds, and the
    exact repeats are the group sizes beyond one. One shuffle serves all.
    """
    copies = export.select(*EXPORT_COLUMNS).groupBy(*EXPORT_COLUMNS).agg(F.count("*").alias("n"))
    rows = counted(copies)
    cells = [
        F.struct(F.lit(name).alias("rule"), F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).alias("n_rows"))
        for name, cond in _rules()
    ]
    cells.append(
        F.struct(F.lit("exact_repeat").alias("rule"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("n_rows"))
    )
    return rows.agg(F.array(*cells).alias("cells")).select(F.inline("cells")).select(
        "rule", F.col("n_rows").cast("bigint").alias("n_rows")
    )


def duplicate_export_rows(export: DataFrame) -> DataFrame:
    """Sets of rows identical in all 13 columns (nulls equal), with their size."""
    return (
        export.groupBy(*EXPORT_COLUMNS)
        .agg(F.count("*").alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def late_rows_by_month(export: DataFrame, late_days: int = 60) -> DataFrame:
    """Rows of each month released late, and the checkouts they carry.

    A row is late when it was published ``late_days`` days or more after the
    first instant of the following month. Delays are exact microsecond
    differences on time-zone free timestamps, floored to whole days.
    """
    rows = counted(export).where(valid_month())
    due = next_month_start("checkout_year", "checkout_month")
    delay_us = micros_between(due, "published_at")
    late = delay_us >= F.lit(late_days * MICROS_PER_DAY)
    return rows.groupBy("checkout_year", "checkout_month").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.coalesce(F.sum(F.when(late, F.col("checkouts_n"))), F.lit(0)).cast("bigint").alias("late_checkouts"),
        F.max(F.floor(delay_us / F.lit(float(MICROS_PER_DAY)))).cast("int").alias("max_delay_days"),
    )


# --- jobs over a data folder -------------------------------------------------


def parse_checkout_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_checkout_counts(monthly_checkouts(spark, tables_dir))


def quarantine_bad_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = job_folder(spark, "quarantine", tables_dir)
    return store_with_quarantine(spark, monthly_checkouts(spark, tables_dir), store)


def validate_checkout_export_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_checkout_export(monthly_checkouts(spark, tables_dir))


def duplicate_export_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_export_rows(monthly_checkouts(spark, tables_dir))


def late_rows_by_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_rows_by_month(monthly_checkouts(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------

_COLS = ", ".join(EXPORT_COLUMNS)

PARSE_CHECKOUT_COUNTS_SQL = f"""
WITH {PARSED_EXPORT}
SELECT {_COLS}, n AS checkouts_n FROM parsed
"""

QUARANTINE_BAD_COUNTS_SQL = f"""
WITH {PARSED_EXPORT}
SELECT {_COLS} FROM parsed WHERE checkouts IS NOT NULL AND n IS NULL
"""

VALIDATE_CHECKOUT_EXPORT_SQL = f"""
WITH {PARSED_EXPORT}, r AS (
  SELECT
    COUNT(*) FILTER (WHERE title IS NULL) AS null_title,
    COUNT(*) FILTER (WHERE {PLACEHOLDER}) AS placeholder_title,
    COUNT(*) FILTER (WHERE material_type IS NULL) AS null_material,
    COUNT(*) FILTER (WHERE material_type <> upper(trim(material_type, ' '))) AS noncanonical_material,
    COUNT(*) FILTER (WHERE checkout_year IS NULL) AS null_year,
    COUNT(*) FILTER (WHERE checkout_year NOT BETWEEN 2005 AND 2025) AS year_out_of_range,
    COUNT(*) FILTER (WHERE checkout_month IS NULL) AS null_month,
    COUNT(*) FILTER (WHERE checkout_month NOT BETWEEN 1 AND 12) AS month_out_of_range,
    COUNT(*) FILTER (WHERE checkouts IS NULL) AS null_count,
    COUNT(*) FILTER (WHERE checkouts IS NOT NULL AND n IS NULL) AS bad_count,
    COUNT(*) FILTER (WHERE n < 0) AS negative_count,
    COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM monthly_checkouts)) AS exact_repeat
  FROM parsed
)
SELECT rule, CAST(n_rows AS BIGINT) AS n_rows FROM r
UNPIVOT (n_rows FOR rule IN (null_title, placeholder_title, null_material, noncanonical_material, null_year,
                             year_out_of_range, null_month, month_out_of_range, null_count, bad_count,
                             negative_count, exact_repeat))
"""

DUPLICATE_EXPORT_ROWS_SQL = f"""
SELECT {_COLS}, COUNT(*) AS n_copies FROM monthly_checkouts GROUP BY ALL HAVING COUNT(*) > 1
"""

LATE_ROWS_BY_MONTH_SQL = f"""
WITH {PARSED_EXPORT}, v AS (
  SELECT checkout_year, checkout_month, n,
         date_diff('microsecond', CAST(make_date(checkout_year, checkout_month, 1) + INTERVAL 1 MONTH AS TIMESTAMP),
                   published_at) AS d
  FROM parsed WHERE checkout_year IS NOT NULL AND checkout_month BETWEEN 1 AND 12
)
SELECT checkout_year, checkout_month, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE d >= 60 * 86400000000) AS n_late,
       CAST(COALESCE(SUM(n) FILTER (WHERE d >= 60 * 86400000000), 0) AS BIGINT) AS late_checkouts,
       CAST(MAX(floor(d / 86400000000.0)) AS INTEGER) AS max_delay_days
FROM v GROUP BY 1, 2
"""
