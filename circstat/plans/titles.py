"""Title-level analyses: running totals, spans, arrivals, sketches and samples.

Titles are compared exactly. Every per-title window runs after a monthly
aggregation, so a partition holds one title's months (bounded by the
calendar), never its raw rows; a hot title costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circstat.functions.counts import counted
from circstat.functions.periods import valid_month
from circstat.plans._sql import PARSED_EXPORT
from circstat.sources.tables import EXPORT_COLUMNS, monthly_checkouts


def title_running_totals(export: DataFrame) -> DataFrame:
    """Cumulative checkouts of each title, month by month in calendar order."""
    rows = counted(export).where(valid_month() & F.col("title").isNotNull())
    monthly = rows.groupBy("title", "checkout_year", "checkout_month").agg(
        F.coalesce(F.sum("checkouts_n"), F.lit(0)).cast("bigint").alias("total_checkouts")
    )
    w = (
        Window.partitionBy("title")
        .orderBy("checkout_year", "checkout_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("running_total", F.sum("total_checkouts").over(w))


def title_active_span(export: DataFrame) -> DataFrame:
    """First and last month borrowed, months with checkouts and the total, per title."""
    rows = counted(export).where(valid_month() & F.col("title").isNotNull() & (F.col("checkouts_n") > 0))
    per_month = rows.groupBy(
        "title", (F.col("checkout_year") * 100 + F.col("checkout_month")).alias("period")
    ).agg(F.sum("checkouts_n").alias("t"))
    return per_month.groupBy("title").agg(
        F.min("period").cast("int").alias("first_period"),
        F.max("period").cast("int").alias("last_period"),
        F.count("*").alias("n_periods"),
        F.sum("t").cast("bigint").alias("total_checkouts"),
    )


def new_titles_by_year(export: DataFrame) -> DataFrame:
    """How many titles appear for the first time in each year."""
    firsts = (
        export.where(F.col("title").isNotNull() & F.col("checkout_year").isNotNull())
        .groupBy("title")
        .agg(F.min("checkout_year").alias("checkout_year"))
    )
    return firsts.groupBy("checkout_year").agg(F.count("*").alias("n_new_titles"))


def yearly_title_sketches(export: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch of distinct titles per year.

    Sketches of disjoint parts of the data merge with ``hll_union_agg`` into
    the sketch of the whole, so yearly counts can be kept incrementally.
    """
    rows = export.where(F.col("checkout_year").isNotNull())
    return rows.groupBy("checkout_year").agg(F.hll_sketch_agg("title", lg_config_k).alias("sketch"))


def approx_distinct_titles_by_year(export: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct titles per year (relative standard error about 0.8%)."""
    return yearly_title_sketches(export, lg_config_k).select(
        "checkout_year", F.hll_sketch_estimate("sketch").alias("approx_titles")
    )


def heavy_hitter_titles(export: DataFrame, phi: float = 0.01) -> DataFrame:
    """Titles holding at least ``phi`` of all positive checkouts, with exact totals.

    One scan: the per-title totals come from a partially aggregated
    group-by (memory per task stays bounded because Spark spills), and the
    grand total is summed from that same aggregate in a scalar subquery
    whose shuffle Spark reuses. Exact totals meet any error bound a
    streaming sketch would be held to.
    """
    rows = counted(export).where(F.col("title").isNotNull() & (F.col("checkouts_n") > 0))
    per_title = rows.groupBy("title").agg(F.sum("checkouts_n").alias("est_checkouts"))
    grand = per_title.agg(F.sum("est_checkouts")).scalar()
    return per_title.where(F.col("est_checkouts") >= F.lit(phi) * grand)


def stratified_sample_by_material(export: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """About ``fraction`` of the rows of every material type, small types included.

    ``export`` is read from Parquet files. A row draws a number by hashing
    the seed with its file and its place in it, so neither its values nor
    the way Spark splits the files matter. A file is known by its name and
    its partition folders, so a copy of the table elsewhere gives the same
    sample. Rows below a type's cut are taken.
    The cut lies near ``fraction``, where the count comes closest to the
    wanted one, so no type gets an unlucky sample. Counting for a few
    possible cuts takes one pass and no sort.
    """
    file = F.regexp_extract("_metadata.file_path", r"((?:/[^/=]+=[^/]*)*/[^/]+)$", 1)
    place = F.xxhash64(F.lit(seed), file, "_metadata.row_index")
    draw = F.shiftrightunsigned(place, 11) / float(1 << 53)
    rows = export.select(*EXPORT_COLUMNS, draw.alias("draw"))
    cuts = [fraction] + [fraction * (1 + side * 2.0**-j) for j in range(24) for side in (1, -1)]
    # Ties go to the cut listed first, the plain fraction.
    misses = [
        F.struct(F.abs(F.count_if(F.col("draw") < c) - F.count("*") * fraction), F.lit(i), F.lit(c).alias("cut"))
        for i, c in enumerate(cuts)
    ]
    chosen = rows.groupBy("material_type").agg(F.array_min(F.array(*misses))["cut"].alias("cut"))
    near = rows.where(F.col("draw") < max(cuts)).alias("r")
    same = F.col("r.material_type").eqNullSafe(F.col("c.material_type")) & (F.col("draw") < F.col("cut"))
    return near.join(chosen.alias("c"), same, "left_semi").select(*EXPORT_COLUMNS)


def approx_checkout_quantiles_by_material(export: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the count per material type.

    ``percentile_approx`` keeps a mergeable summary per group; with the given
    accuracy its rank error is at most 1/accuracy of the group's size.
    """
    rows = counted(export).where(F.col("checkouts_n").isNotNull())
    q = F.percentile_approx("checkouts_n", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("material_type").agg(F.count("*").alias("n_counts"), q.alias("q")).select(
        "material_type",
        "n_counts",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# --- jobs over a data folder -------------------------------------------------


def title_running_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_running_totals(monthly_checkouts(spark, tables_dir))


def title_active_span_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_active_span(monthly_checkouts(spark, tables_dir))


def new_titles_by_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_titles_by_year(monthly_checkouts(spark, tables_dir))


def approx_distinct_titles_by_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_titles_by_year(monthly_checkouts(spark, tables_dir))


def heavy_hitter_titles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_titles(monthly_checkouts(spark, tables_dir))


def stratified_sample_by_material_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_sample_by_material(monthly_checkouts(spark, tables_dir))


def approx_checkout_quantiles_by_material_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_checkout_quantiles_by_material(monthly_checkouts(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------

TITLE_RUNNING_TOTALS_SQL = f"""
WITH {PARSED_EXPORT}, m AS (
  SELECT title, checkout_year, checkout_month, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS total_checkouts
  FROM parsed WHERE title IS NOT NULL AND checkout_year IS NOT NULL AND checkout_month BETWEEN 1 AND 12
  GROUP BY 1, 2, 3
)
SELECT *, CAST(SUM(total_checkouts) OVER (PARTITION BY title ORDER BY checkout_year, checkout_month
                                          ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM m
"""

TITLE_ACTIVE_SPAN_SQL = f"""
WITH {PARSED_EXPORT}
SELECT title, CAST(MIN(checkout_year * 100 + checkout_month) AS INTEGER) AS first_period,
       CAST(MAX(checkout_year * 100 + checkout_month) AS INTEGER) AS last_period,
       COUNT(DISTINCT checkout_year * 100 + checkout_month) AS n_periods, CAST(SUM(n) AS BIGINT) AS total_checkouts
FROM parsed WHERE title IS NOT NULL AND checkout_year IS NOT NULL AND checkout_month BETWEEN 1 AND 12 AND n > 0
GROUP BY 1
"""

NEW_TITLES_BY_YEAR_SQL = """
SELECT checkout_year, COUNT(*) AS n_new_titles
FROM (SELECT title, MIN(checkout_year) AS checkout_year FROM monthly_checkouts
      WHERE title IS NOT NULL AND checkout_year IS NOT NULL GROUP BY 1)
GROUP BY 1
"""

# Exact counts; the estimate must lie within 5% of them.
EXACT_DISTINCT_TITLES_BY_YEAR_SQL = """
SELECT checkout_year, COUNT(DISTINCT title) AS approx_titles FROM monthly_checkouts
WHERE checkout_year IS NOT NULL GROUP BY 1
"""

# Exact totals of the heavy hitters; the output must contain exactly these
# titles when no title falls between (phi - eps) N and phi N.
HEAVY_HITTER_TITLES_SQL = f"""
WITH {PARSED_EXPORT}, p AS (SELECT title, n FROM parsed WHERE title IS NOT NULL AND n > 0)
SELECT title, CAST(SUM(n) AS BIGINT) AS est_checkouts FROM p GROUP BY 1
HAVING SUM(n) >= 0.01 * (SELECT SUM(n) FROM p)
"""
