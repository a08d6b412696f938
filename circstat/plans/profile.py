"""Sizing up an export: row count, year span, count ranges, formats, columns.

All measures are global aggregates, so each profile is one pass with
map-side partial aggregation and a single tiny final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from circstat import presets
from circstat.functions.counts import counted, raw_count_column
from circstat.functions.text import is_placeholder
from circstat.plans import totals as totals_plans
from circstat.plans._sql import PARSED_EXPORT, PLACEHOLDER
from circstat.sources.store import job_folder, publish_tables, written
from circstat.sources.tables import EXPORT_COLUMNS, monthly_checkouts


def row_count(export: DataFrame) -> DataFrame:
    """Rows in the export, repeats and null-bearing rows included."""
    return export.agg(F.count("*").alias("n_rows"))


def year_range(export: DataFrame) -> DataFrame:
    """First and last non-null checkout year, with no year filter."""
    return export.agg(F.min("checkout_year").alias("min_year"), F.max("checkout_year").alias("max_year"))


def checkout_range(export: DataFrame, material: str = presets.PROFILE_MATERIAL) -> DataFrame:
    """Smallest and largest count of one format, numerically and in raw text order.

    Text order is code-point order of the untouched text, so ``1,200`` sorts
    below ``9``; both views are returned side by side.
    """
    raw = raw_count_column(export)
    rows = counted(export).where(F.col("material_type") == F.lit(material))
    return rows.agg(
        F.min("checkouts_n").alias("min_checkouts"),
        F.max("checkouts_n").alias("max_checkouts"),
        F.min(raw).alias("min_text"),
        F.max(raw).alias("max_text"),
    )


def material_type_count(export: DataFrame) -> DataFrame:
    """Distinct material type values, exact text, with null counting as one."""
    return export.select("material_type").distinct().agg(F.count("*").alias("n_types"))


def column_profile(export: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Nulls, distinct values and text lengths for every column, one row each.

    The export is read once: its columns are unpivoted into (ordinal, value)
    pairs, equal ones counted before they are shuffled, and everything else
    follows from one row per value. That spreads every column's values over
    all reducers. With ``approximate=True`` the distinct counts are HyperLogLog
    estimates (relative error ``rsd``) computed in one global aggregate, so
    no column values are shuffled at all: the choice for very large
    deliveries when exact counts are not needed.
    """
    fields = export.schema.fields
    if approximate:
        return _column_profile_approximate(export, rsd)
    names = export.sparkSession.range(1).select(
        F.inline(F.array(*[
            F.struct(F.lit(i).alias("ordinal"), F.lit(f.name).alias("column_name"), F.lit(isinstance(f.dataType, StringType)).alias("is_text"))
            for i, f in enumerate(fields, start=1)
        ]))
    )
    cells = [F.struct(F.lit(i).alias("ordinal"), F.col(f.name).cast("string").alias("value")) for i, f in enumerate(fields, start=1)]
    # One row per value from here on; repeats are counted before they leave their task.
    values = export.select(F.inline(F.array(*cells))).groupBy("ordinal", "value").agg(F.count("*").alias("n"))
    stats = values.groupBy("ordinal").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"),
    )
    none = F.lit(0).cast("bigint")
    return names.join(stats, "ordinal", "left").select(
        "ordinal",
        "column_name",
        *[F.coalesce(c, none).alias(c) for c in ("n_rows", "n_null", "n_distinct")],
        *[F.when(F.col("is_text"), F.col(c)).alias(c) for c in ("min_length", "max_length")],
    )


def _column_profile_approximate(export: DataFrame, rsd: float) -> DataFrame:
    cells = []
    for i, f in enumerate(export.schema.fields, start=1):
        is_text = isinstance(f.dataType, StringType)
        length = F.char_length(F.col(f.name)) if is_text else F.lit(None).cast("int")
        cells.append(
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.count(F.when(F.col(f.name).isNull(), 1)).alias("n_null"),
                F.approx_count_distinct(F.col(f.name), rsd).alias("n_distinct"),
                F.min(length).cast("int").alias("min_length"),
                F.max(length).cast("int").alias("max_length"),
            )
        )
    out = export.agg(F.count("*").alias("n_rows"), F.array(*cells).alias("cols")).select("n_rows", F.inline("cols"))
    return out.select(
        F.col("ordinal").cast("int").alias("ordinal"), "column_name", "n_rows", "n_null",
        F.col("n_distinct").cast("bigint").alias("n_distinct"), "min_length", "max_length",
    )


def monthly_sums(export: DataFrame) -> DataFrame:
    """The export reduced to a row per format and month, placeholder titles apart: what the standard reports add up.

    It stands in for the export wherever only checkouts are summed: ``title``
    is kept for placeholders alone. The ranges of the counts, as numbers and
    as text, and the number of rows come along.
    """
    raw = raw_count_column(export)
    title = F.when(is_placeholder("title"), F.lit(presets.PLACEHOLDER_EXACT[0])).alias("title")
    return counted(export).groupBy("material_type", "checkout_year", "checkout_month", title).agg(
        F.sum("checkouts_n").alias("checkouts_n"), F.count("*").alias("n_rows"),
        F.min("checkouts_n").alias("least"), F.max("checkouts_n").alias("most"), F.min(raw).alias("first_text"), F.max(raw).alias("last_text"),
    )


def basic_statistics(
    export: DataFrame,
    material: str = presets.PROFILE_MATERIAL,
    keep=presets.MAIN_TYPES,
    other: str = presets.MAIN_OTHER,
    k: int = presets.TOP_K,
    sums: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The whole first look at an export, sharing one aggregate.

    ``summary`` is one row: size, year span, count range of one format, the
    number of formats and the share under placeholder titles. The side tables
    are the top titles of that format, totals for every format, the main
    formats with a catch-all bucket, and the raw-text count range. Every
    table except the top titles derives from ``sums``, the monthly sums of
    the export; pass them stored to have the export read only once for them.
    """
    is_material = F.col("material_type") == F.lit(material)
    per_format = (monthly_sums(export) if sums is None else sums).groupBy("material_type").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("checkout_year").alias("min_year"),
        F.max("checkout_year").alias("max_year"),
        F.min(F.when(is_material, F.col("least"))).alias("fmt_min"),
        F.max(F.when(is_material, F.col("most"))).alias("fmt_max"),
        F.min(F.when(is_material, F.col("first_text"))).alias("fmt_min_text"),
        F.max(F.when(is_material, F.col("last_text"))).alias("fmt_max_text"),
        F.sum("checkouts_n").alias("total_checkouts"),
        F.sum(F.when(is_placeholder("title"), F.col("checkouts_n"))).alias("placeholder_checkouts"),
    )
    unc = F.coalesce(F.sum("placeholder_checkouts"), F.lit(0)).cast("bigint")
    total = F.sum("total_checkouts")
    summary = per_format.agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.min("min_year").alias("min_year"),
        F.max("max_year").alias("max_year"),
        F.min("fmt_min").alias("book_min"),
        F.max("fmt_max").alias("book_max"),
        F.count("*").alias("n_material_types"),
        total.cast("bigint").alias("total_checkouts"),
        unc.alias("uncataloged_checkouts"),
        F.bround(F.try_divide(unc * F.lit(100.0), total), 2).alias("uncataloged_percent"),
    )
    by_format = per_format.select("material_type", "total_checkouts")
    return {
        "summary": summary,
        "top_titles": totals_plans.top_titles(export, material, k),
        "totals_by_material": by_format,
        "main_material_totals": totals_plans.catch_all_totals(by_format, keep, other),
        "text_range": per_format.agg(
            F.min("fmt_min_text").alias("min_text"), F.max("fmt_max_text").alias("max_text")
        ),
    }


def basic_statistics_report(export: DataFrame, **params) -> DataFrame:
    """The one-row summary of :func:`basic_statistics`."""
    return basic_statistics(export, **params)["summary"]


# --- jobs over a data folder -------------------------------------------------


def row_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_count(monthly_checkouts(spark, tables_dir))


def year_range_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_range(monthly_checkouts(spark, tables_dir))


def checkout_range_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkout_range(monthly_checkouts(spark, tables_dir))


def material_type_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return material_type_count(monthly_checkouts(spark, tables_dir))


def column_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile(monthly_checkouts(spark, tables_dir))


def basic_statistics_report_from_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the summary and its side tables under ``out_dir`` and return the summary."""
    export = monthly_checkouts(spark, tables_dir)
    tables = basic_statistics(export, sums=written(monthly_sums(export), "monthly_sums"))
    return publish_tables(tables, out_dir or job_folder(spark, "basic_statistics", tables_dir))["summary"]


# --- reference SQL (DuckDB) ---------------------------------------------------

ROW_COUNT_SQL = "SELECT COUNT(*) AS n_rows FROM monthly_checkouts"

YEAR_RANGE_SQL = "SELECT MIN(checkout_year) AS min_year, MAX(checkout_year) AS max_year FROM monthly_checkouts"

CHECKOUT_RANGE_SQL = f"""
WITH {PARSED_EXPORT}
SELECT MIN(n) AS min_checkouts, MAX(n) AS max_checkouts,
       MIN(checkouts COLLATE "binary") AS min_text, MAX(checkouts COLLATE "binary") AS max_text
FROM parsed WHERE material_type = 'BOOK'
"""

MATERIAL_TYPE_COUNT_SQL = "SELECT COUNT(*) AS n_types FROM (SELECT DISTINCT material_type FROM monthly_checkouts)"

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT CAST({i} AS INTEGER) AS ordinal, '{c}' AS column_name, COUNT(*) AS n_rows,
       COUNT(*) - COUNT({c}) AS n_null, COUNT(DISTINCT {c}) AS n_distinct,
       {"CAST(MIN(length(" + c + ")) AS INTEGER)" if c not in ("checkout_year", "checkout_month", "published_at") else "CAST(NULL AS INTEGER)"} AS min_length,
       {"CAST(MAX(length(" + c + ")) AS INTEGER)" if c not in ("checkout_year", "checkout_month", "published_at") else "CAST(NULL AS INTEGER)"} AS max_length
FROM monthly_checkouts"""
    for i, c in enumerate(EXPORT_COLUMNS, start=1)
)

BASIC_STATISTICS_REPORT_SQL = f"""
WITH {PARSED_EXPORT}
SELECT COUNT(*) AS n_rows, MIN(checkout_year) AS min_year, MAX(checkout_year) AS max_year,
       MIN(n) FILTER (WHERE material_type = 'BOOK') AS book_min,
       MAX(n) FILTER (WHERE material_type = 'BOOK') AS book_max,
       (SELECT COUNT(*) FROM (SELECT DISTINCT material_type FROM monthly_checkouts)) AS n_material_types,
       CAST(SUM(n) AS BIGINT) AS total_checkouts,
       CAST(COALESCE(SUM(n) FILTER (WHERE {PLACEHOLDER}), 0) AS BIGINT) AS uncataloged_checkouts,
       CASE WHEN SUM(n) <> 0 THEN round_even(100.0 * COALESCE(SUM(n) FILTER (WHERE {PLACEHOLDER}), 0) / SUM(n), 2) END
         AS uncataloged_percent
FROM parsed
"""
