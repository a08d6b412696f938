"""Totals and rankings of checkouts by format, title, creator, channel and year.

Every total is a sum of parsed counts with Spark's null rules: nulls are
skipped and a group whose counts are all null has a null total. Grouping
keys are compared exactly, and a null key is a group of its own. Rankings
aggregate first and rank the small aggregate, so a hot title or format is
absorbed by map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circstat import presets
from circstat.functions.categories import bucket, thousands_label
from circstat.functions.counts import counted
from circstat.functions.text import is_placeholder
from circstat.operators.ranking import top_k, top_k_per_group
from circstat.plans._sql import PARSED_EXPORT, PLACEHOLDER
from circstat.sources.tables import material_codes, monthly_checkouts


def totals_by_material(export: DataFrame) -> DataFrame:
    """Total checkouts for every material type value present, null included."""
    return counted(export).groupBy("material_type").agg(F.sum("checkouts_n").alias("total_checkouts"))


def catch_all_totals(by_format: DataFrame, keep: Iterable[str], other: str) -> DataFrame:
    """Listed formats that occur, plus one catch-all row that is always present.

    ``by_format`` has one row per format with its total. The catch-all sums
    every unlisted value (null and case variants included) and is 0 when
    there are none; a zero row is appended before regrouping so it always
    exists and the grand total is conserved.
    """
    grouped = by_format.select(
        bucket("material_type", keep, other).alias("material_group"), F.col("total_checkouts")
    )
    zero = by_format.sparkSession.range(1).select(
        F.lit(other).alias("material_group"), F.lit(0).cast("bigint").alias("total_checkouts")
    )
    out = grouped.unionByName(zero).groupBy("material_group").agg(F.sum("total_checkouts").alias("total_checkouts"))
    return out.withColumn("total_label", thousands_label("total_checkouts"))


def main_material_totals(export: DataFrame, keep=presets.MAIN_TYPES, other: str = presets.MAIN_OTHER) -> DataFrame:
    """Main formats that occur plus the catch-all bucket, with a formatted label."""
    return catch_all_totals(totals_by_material(export), keep, other)


def uncataloged_share(
    export: DataFrame,
    exact: Iterable[str] = presets.PLACEHOLDER_EXACT,
    prefixes: Iterable[str] = presets.PLACEHOLDER_PREFIXES,
) -> DataFrame:
    """Checkouts under placeholder titles and their percent of all checkouts, in one pass."""
    rows = counted(export)
    unc = F.coalesce(F.sum(F.when(is_placeholder("title", exact, prefixes), F.col("checkouts_n"))), F.lit(0))
    total = F.sum("checkouts_n")
    return rows.agg(
        unc.cast("bigint").alias("uncataloged_checkouts"),
        total.alias("total_checkouts"),
        F.bround(F.try_divide(unc * F.lit(100.0), total), 2).alias("percent"),
    )


def placeholder_share_by_year(export: DataFrame) -> DataFrame:
    """Per year, checkouts under placeholder titles and their percent of the year."""
    rows = counted(export).where(F.col("checkout_year").isNotNull())
    ph = F.coalesce(F.sum(F.when(is_placeholder("title"), F.col("checkouts_n"))), F.lit(0))
    total = F.sum("checkouts_n")
    return rows.groupBy("checkout_year").agg(
        ph.cast("bigint").alias("placeholder_checkouts"),
        total.alias("total_checkouts"),
        F.bround(F.try_divide(ph * F.lit(100.0), total), 2).alias("percent"),
    )


def _rank_order(total: str, key: str):
    return [F.col(total).desc_nulls_last(), F.col(key).asc_nulls_last()]


def top_titles(export: DataFrame, material: str = presets.PROFILE_MATERIAL, k: int = presets.TOP_K) -> DataFrame:
    """The k most borrowed exact titles within one format, placeholders included.

    Ties go to the title in code-point order, null last. The limit is a
    top-k (TakeOrderedAndProject), so no full sort of all titles happens.
    """
    totals = (
        counted(export)
        .where(F.col("material_type") == F.lit(material))
        .groupBy("title")
        .agg(F.sum("checkouts_n").alias("total_checkouts"))
    )
    return top_k(totals, _rank_order("total_checkouts", "title"), k).select("rank", "title", "total_checkouts")


def top_titles_by_year(export: DataFrame, k: int = 10) -> DataFrame:
    """The k most borrowed titles for each (year, format), for year-end lists.

    The per-group top-k limits candidates before the shuffle (see
    :mod:`circstat.operators.ranking`).
    """
    totals = counted(export).groupBy("checkout_year", "material_type", "title").agg(
        F.sum("checkouts_n").alias("total_checkouts")
    )
    ranked = top_k_per_group(totals, ["checkout_year", "material_type"], _rank_order("total_checkouts", "title"), k)
    return ranked.select("checkout_year", "material_type", "rank", "title", "total_checkouts")


def top_creators(export: DataFrame, k: int = 20) -> DataFrame:
    """The k most borrowed creators with the number of distinct titles each has."""
    per_title = (
        counted(export)
        .where(F.col("creator").isNotNull())
        .groupBy("creator", "title")
        .agg(F.sum("checkouts_n").alias("t"))
    )
    per_creator = per_title.groupBy("creator").agg(
        F.sum("t").alias("total_checkouts"), F.count("title").alias("n_titles")
    )
    ranked = top_k(per_creator, _rank_order("total_checkouts", "creator"), k)
    return ranked.select("rank", "creator", "total_checkouts", "n_titles")


def grouping_sets_totals(export: DataFrame) -> DataFrame:
    """Totals over usage class > format > year with every subtotal and the grand total.

    ``level`` counts the rolled-up columns, so a real null value in the data
    stays distinguishable from a subtotal's null.
    """
    rows = counted(export)
    out = rows.rollup("usage_class", "material_type", "checkout_year").agg(
        F.grouping_id().alias("gid"),
        F.sum("checkouts_n").alias("total_checkouts"),
        F.count("*").alias("n_rows"),
    )
    return out.select(
        F.bit_count("gid").cast("int").alias("level"),
        "usage_class", "material_type", "checkout_year", "total_checkouts", "n_rows",
    )


# Histogram buckets of the parsed count, in order, with their lower bounds.
HISTOGRAM_BUCKETS: tuple[str, ...] = ("null", "<=0", "1", "2-9", "10-99", "100-999", "1000-9999", ">=10000")


def _histogram_conditions():
    n = F.col("checkouts_n")
    return [
        n.isNull(),
        n <= 0,
        n == 1,
        n.between(2, 9),
        n.between(10, 99),
        n.between(100, 999),
        n.between(1000, 9999),
        n >= 10000,
    ]


def checkout_count_histogram(export: DataFrame) -> DataFrame:
    """Rows and checkouts per power-of-ten bucket of the count; all buckets present."""
    rows = counted(export)
    cells = [
        F.struct(
            F.lit(name).alias("bucket"),
            F.count(F.when(cond, 1)).alias("n_rows"),
            F.coalesce(F.sum(F.when(cond, F.col("checkouts_n"))), F.lit(0)).cast("bigint").alias("total_checkouts"),
        )
        for name, cond in zip(HISTOGRAM_BUCKETS, _histogram_conditions())
    ]
    return rows.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def _format_totals(export: DataFrame) -> DataFrame:
    return counted(export).groupBy("material_type").agg(
        F.sum("checkouts_n").alias("total_checkouts"), F.count("*").alias("n_rows")
    )


def format_group_totals(export: DataFrame, codes: DataFrame) -> DataFrame:
    """Checkouts by broad format group from the code dictionary; unknown codes are Unmapped.

    The export is aggregated by format before the lookup, so the join sees
    one row per format value and never the fact table.
    """
    groups = codes.where(F.col("code_type") == F.lit("MaterialType")).select(
        F.col("code").alias("material_type"), "format_group"
    )
    per_format = _format_totals(export).join(groups, "material_type", "left")
    return per_format.groupBy(F.coalesce("format_group", F.lit("Unmapped")).alias("format_group")).agg(
        F.sum("total_checkouts").alias("total_checkouts"), F.sum("n_rows").cast("bigint").alias("n_rows")
    )


def unknown_material_codes(export: DataFrame, codes: DataFrame) -> DataFrame:
    """Material type values that the code dictionary does not define, null included."""
    known = codes.select(F.col("code").alias("material_type"))
    return _format_totals(export).join(known, "material_type", "left_anti").select(
        "material_type", "n_rows", "total_checkouts"
    )


def digital_share_by_year(export: DataFrame) -> DataFrame:
    """Per year, the share of checkouts that went through digital lending."""
    rows = counted(export).where(F.col("checkout_year").isNotNull())
    digital = F.coalesce(F.sum(F.when(F.col("usage_class") == F.lit("Digital"), F.col("checkouts_n"))), F.lit(0))
    total = F.sum("checkouts_n")
    return rows.groupBy("checkout_year").agg(
        total.alias("total_checkouts"),
        digital.cast("bigint").alias("digital_checkouts"),
        F.try_divide(digital.cast("double"), total).alias("digital_share"),
    )


def checkouts_by_channel_year(export: DataFrame) -> DataFrame:
    """Checkouts per lending channel and year with each channel's share of the year."""
    per = counted(export).groupBy("checkout_year", "checkout_type").agg(
        F.sum("checkouts_n").alias("total_checkouts"), F.count("*").alias("n_rows")
    )
    year_sum = F.sum("total_checkouts").over(Window.partitionBy("checkout_year"))
    return per.withColumn("year_share", F.try_divide(F.col("total_checkouts").cast("double"), year_sum))


# --- jobs over a data folder -------------------------------------------------


def totals_by_material_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals_by_material(monthly_checkouts(spark, tables_dir))


def main_material_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return main_material_totals(monthly_checkouts(spark, tables_dir))


def uncataloged_share_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uncataloged_share(monthly_checkouts(spark, tables_dir))


def placeholder_share_by_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return placeholder_share_by_year(monthly_checkouts(spark, tables_dir))


def top_titles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_titles(monthly_checkouts(spark, tables_dir))


def top_titles_by_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_titles_by_year(monthly_checkouts(spark, tables_dir))


def top_creators_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_creators(monthly_checkouts(spark, tables_dir))


def grouping_sets_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grouping_sets_totals(monthly_checkouts(spark, tables_dir))


def checkout_count_histogram_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkout_count_histogram(monthly_checkouts(spark, tables_dir))


def format_group_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return format_group_totals(monthly_checkouts(spark, tables_dir), material_codes(spark, tables_dir))


def unknown_material_codes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_material_codes(monthly_checkouts(spark, tables_dir), material_codes(spark, tables_dir))


def digital_share_by_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return digital_share_by_year(monthly_checkouts(spark, tables_dir))


def checkouts_by_channel_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkouts_by_channel_year(monthly_checkouts(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------

TOTALS_BY_MATERIAL_SQL = f"""
WITH {PARSED_EXPORT}
SELECT material_type, CAST(SUM(n) AS BIGINT) AS total_checkouts FROM parsed GROUP BY 1
"""

MAIN_MATERIAL_TOTALS_SQL = f"""
WITH {PARSED_EXPORT}, per AS (
  SELECT material_type, SUM(n) AS t FROM parsed GROUP BY 1
), g AS (
  SELECT CASE WHEN material_type IN ('BOOK', 'AUDIOBOOK', 'SOUNDDISC', 'SONG', 'VIDEODISC', 'EBOOK',
                                     'VIDEOCASS', 'MAGAZINE') THEN material_type ELSE 'OTHER' END AS material_group, t
  FROM per UNION ALL SELECT 'OTHER', 0
)
SELECT material_group, CAST(SUM(t) AS BIGINT) AS total_checkouts,
       CASE WHEN SUM(t) IS NOT NULL THEN format('{{:,}}', CAST(SUM(t) AS BIGINT)) END AS total_label
FROM g GROUP BY 1
"""

UNCATALOGED_SHARE_SQL = f"""
WITH {PARSED_EXPORT}
SELECT CAST(COALESCE(SUM(n) FILTER (WHERE {PLACEHOLDER}), 0) AS BIGINT) AS uncataloged_checkouts,
       CAST(SUM(n) AS BIGINT) AS total_checkouts,
       CASE WHEN SUM(n) <> 0 THEN round_even(100.0 * COALESCE(SUM(n) FILTER (WHERE {PLACEHOLDER}), 0) / SUM(n), 2) END
         AS percent
FROM parsed
"""

PLACEHOLDER_SHARE_BY_YEAR_SQL = f"""
WITH {PARSED_EXPORT}
SELECT checkout_year,
       CAST(COALESCE(SUM(n) FILTER (WHERE {PLACEHOLDER}), 0) AS BIGINT) AS placeholder_checkouts,
       CAST(SUM(n) AS BIGINT) AS total_checkouts,
       CASE WHEN SUM(n) <> 0 THEN round_even(100.0 * COALESCE(SUM(n) FILTER (WHERE {PLACEHOLDER}), 0) / SUM(n), 2) END
         AS percent
FROM parsed WHERE checkout_year IS NOT NULL GROUP BY 1
"""

TOP_TITLES_SQL = f"""
WITH {PARSED_EXPORT}, t AS (
  SELECT title, CAST(SUM(n) AS BIGINT) AS total_checkouts FROM parsed WHERE material_type = 'BOOK' GROUP BY 1
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_checkouts DESC NULLS LAST, title ASC NULLS LAST) AS INTEGER) AS rank,
       title, total_checkouts
FROM t ORDER BY total_checkouts DESC NULLS LAST, title ASC NULLS LAST LIMIT 5
"""

TOP_TITLES_BY_YEAR_SQL = f"""
WITH {PARSED_EXPORT}, t AS (
  SELECT checkout_year, material_type, title, CAST(SUM(n) AS BIGINT) AS total_checkouts FROM parsed GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY checkout_year, material_type
                                    ORDER BY total_checkouts DESC NULLS LAST, title ASC NULLS LAST) AS INTEGER) AS rank
  FROM t
)
SELECT checkout_year, material_type, rank, title, total_checkouts FROM r WHERE rank <= 10
"""

TOP_CREATORS_SQL = f"""
WITH {PARSED_EXPORT}, t AS (
  SELECT creator, CAST(SUM(n) AS BIGINT) AS total_checkouts, COUNT(DISTINCT title) AS n_titles
  FROM parsed WHERE creator IS NOT NULL GROUP BY 1
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_checkouts DESC NULLS LAST, creator ASC) AS INTEGER) AS rank,
       creator, total_checkouts, n_titles
FROM t ORDER BY total_checkouts DESC NULLS LAST, creator ASC LIMIT 20
"""

GROUPING_SETS_TOTALS_SQL = f"""
WITH {PARSED_EXPORT}
SELECT CAST(GROUPING(usage_class) + GROUPING(material_type) + GROUPING(checkout_year) AS INTEGER) AS level,
       usage_class, material_type, checkout_year, CAST(SUM(n) AS BIGINT) AS total_checkouts, COUNT(*) AS n_rows
FROM parsed GROUP BY ROLLUP (usage_class, material_type, checkout_year)
"""

CHECKOUT_COUNT_HISTOGRAM_SQL = f"""
WITH {PARSED_EXPORT}, b AS (
  SELECT CASE WHEN n IS NULL THEN 'null' WHEN n <= 0 THEN '<=0' WHEN n = 1 THEN '1' WHEN n <= 9 THEN '2-9'
              WHEN n <= 99 THEN '10-99' WHEN n <= 999 THEN '100-999' WHEN n <= 9999 THEN '1000-9999'
              ELSE '>=10000' END AS bucket, n
  FROM parsed
), names AS (
  SELECT * FROM (VALUES ('null'), ('<=0'), ('1'), ('2-9'), ('10-99'), ('100-999'), ('1000-9999'), ('>=10000')) v(bucket)
)
SELECT names.bucket, COUNT(b.bucket) AS n_rows, CAST(COALESCE(SUM(b.n), 0) AS BIGINT) AS total_checkouts
FROM names LEFT JOIN b USING (bucket) GROUP BY 1
"""

FORMAT_GROUP_TOTALS_SQL = f"""
WITH {PARSED_EXPORT}
SELECT COALESCE(c.format_group, 'Unmapped') AS format_group, CAST(SUM(p.n) AS BIGINT) AS total_checkouts,
       COUNT(*) AS n_rows
FROM parsed p LEFT JOIN material_codes c ON c.code = p.material_type AND c.code_type = 'MaterialType'
GROUP BY 1
"""

UNKNOWN_MATERIAL_CODES_SQL = f"""
WITH {PARSED_EXPORT}
SELECT material_type, COUNT(*) AS n_rows, CAST(SUM(n) AS BIGINT) AS total_checkouts
FROM parsed p WHERE NOT EXISTS (SELECT 1 FROM material_codes c WHERE c.code = p.material_type)
GROUP BY 1
"""

DIGITAL_SHARE_BY_YEAR_SQL = f"""
WITH {PARSED_EXPORT}
SELECT checkout_year, CAST(SUM(n) AS BIGINT) AS total_checkouts,
       CAST(COALESCE(SUM(n) FILTER (WHERE usage_class = 'Digital'), 0) AS BIGINT) AS digital_checkouts,
       CASE WHEN SUM(n) <> 0 THEN COALESCE(SUM(n) FILTER (WHERE usage_class = 'Digital'), 0) / SUM(n) END
         AS digital_share
FROM parsed WHERE checkout_year IS NOT NULL GROUP BY 1
"""

CHECKOUTS_BY_CHANNEL_YEAR_SQL = f"""
WITH {PARSED_EXPORT}, t AS (
  SELECT checkout_year, checkout_type, CAST(SUM(n) AS BIGINT) AS total_checkouts, COUNT(*) AS n_rows
  FROM parsed GROUP BY 1, 2
)
SELECT *, CASE WHEN SUM(total_checkouts) OVER (PARTITION BY checkout_year) <> 0
               THEN total_checkouts / SUM(total_checkouts) OVER (PARTITION BY checkout_year) END AS year_share
FROM t
"""
