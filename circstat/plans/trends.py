"""How the format mix of circulation moves over years and months.

The base step buckets each export row's format (followed formats keep their
code, everything else becomes ``Other``), keeps the rows of a year range and
sums parsed counts per period and bucket. That aggregate has at most
periods x buckets rows, so every later window, pivot or fit runs on a tiny
table; the only pass over the fact table is the first partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circstat import presets
from circstat.functions.categories import bucket, month_name
from circstat.functions.counts import counted
from circstat.functions.periods import index_month, index_year, month_index, valid_month
from circstat.operators.calendar import every_month_per_group
from circstat.operators.shares import kept_mix
from circstat.plans._sql import PARSED_EXPORT, TREND_BUCKET, TREND_LABEL
from circstat.sources.store import job_folder, publish_tables
from circstat.sources.tables import monthly_checkouts


def _in_years(df: DataFrame, years: tuple[int, int]) -> DataFrame:
    lo, hi = years
    return df.where(F.col("checkout_year").between(lo, hi))


def material_by_period(
    export: DataFrame,
    period: str,
    keep: Iterable[str] = presets.TREND_TYPES,
    other: str = presets.TREND_OTHER,
    years: tuple[int, int] = presets.YEARS,
) -> DataFrame:
    """Sum of parsed counts per ``period`` column and format bucket, years in range."""
    rows = _in_years(counted(export), years)
    return rows.groupBy(
        F.col(period), bucket("material_type", keep, other).alias("material_group")
    ).agg(F.sum("checkouts_n").alias("total_checkouts"))


def material_by_year(export, keep=presets.TREND_TYPES, other=presets.TREND_OTHER, years=presets.YEARS):
    """Total checkouts per year and bucketed format over a year range."""
    return material_by_period(export, "checkout_year", keep, other, years)


def material_by_month(export, keep=presets.TREND_TYPES, other=presets.TREND_OTHER, years=presets.YEARS):
    """Total checkouts per month of year and bucketed format, years pooled.

    A null or out-of-range month stays its own group here.
    """
    return material_by_period(export, "checkout_month", keep, other, years)


def material_share_by_year(
    export: DataFrame,
    keep: Iterable[str] = presets.TREND_TYPES,
    years: tuple[int, int] = presets.YEARS,
    min_share: float = presets.MIN_SHARE,
    labels: Mapping[str, str] = presets.LABELS,
    other: str = presets.TREND_OTHER,
) -> DataFrame:
    """Format mix per year without tiny formats, with both share denominators."""
    mix = kept_mix(material_by_year(export, keep, other, years), "checkout_year", min_share, labels)
    return mix.select(
        "checkout_year", "material_group", "total_checkouts", "label", "share", "kept_pct", "pct_label"
    )


def material_share_by_month(
    export: DataFrame,
    keep: Iterable[str] = presets.TREND_TYPES,
    years: tuple[int, int] = presets.YEARS,
    min_share: float = presets.MIN_SHARE,
    labels: Mapping[str, str] = presets.LABELS,
    other: str = presets.TREND_OTHER,
) -> DataFrame:
    """Format mix per month of year (1-12 only), years pooled, with month names."""
    totals = material_by_month(export, keep, other, years).where(F.col("checkout_month").between(1, 12))
    mix = kept_mix(totals, "checkout_month", min_share, labels)
    return mix.select(
        "checkout_month",
        month_name("checkout_month").alias("month_name"),
        "material_group", "total_checkouts", "label", "share", "kept_pct", "pct_label",
    )


def years_covered(export: DataFrame, years: tuple[int, int] = presets.YEARS) -> DataFrame:
    """Years inside the range that have any rows, each row carrying how many there are."""
    present = _in_years(export.select("checkout_year"), years).distinct()
    # The distinct years are bounded by the range, so one window partition is fine.
    return present.withColumn("n_years", F.count("*").over(Window.partitionBy()))


def material_mix_trends(
    export: DataFrame,
    keep: Iterable[str] = presets.TREND_TYPES,
    years: tuple[int, int] = presets.YEARS,
    min_share: float = presets.MIN_SHARE,
    labels: Mapping[str, str] = presets.LABELS,
) -> DataFrame:
    """Format mix per year and per month of year in one table.

    One grouping-sets aggregation computes both the (year, bucket) and the
    (month, bucket) totals from a single scan of the fact table; months
    outside 1-12 are dropped from the month view after aggregating. Both
    views then flow through the same share windows, partitioned by
    (period kind, period), so the plan never branches back to the scan.
    """
    group = bucket("material_type", keep, presets.TREND_OTHER).alias("material_group")
    rows = _in_years(counted(export), years).select("checkout_year", "checkout_month", group, "checkouts_n")
    both = rows.groupingSets(
        [["checkout_year", "material_group"], ["checkout_month", "material_group"]],
        "checkout_year", "checkout_month", "material_group",
    ).agg(F.grouping_id().alias("gid"), F.sum("checkouts_n").alias("total_checkouts"))
    is_year = F.col("gid") == 2
    periods = both.where(is_year | F.col("checkout_month").between(1, 12)).select(
        F.when(is_year, F.lit("year")).otherwise(F.lit("month")).alias("period_kind"),
        F.when(is_year, F.col("checkout_year")).otherwise(F.col("checkout_month")).alias("period"),
        "material_group",
        "total_checkouts",
    )
    return kept_mix(periods, ["period_kind", "period"], min_share, labels).select(
        "period_kind", "period", "material_group", "label", "total_checkouts", "share", "kept_pct"
    )


def material_mix_report(export: DataFrame, **params) -> dict[str, DataFrame]:
    """The mix trends with their side table of the years covered."""
    years = params.get("years", presets.YEARS)
    return {"mix": material_mix_trends(export, **params), "years_covered": years_covered(export, years)}


def material_year_pivot(
    export: DataFrame,
    keep: Iterable[str] = presets.TREND_TYPES,
    years: tuple[int, int] = presets.YEARS,
) -> DataFrame:
    """Wide year-by-format table: one bigint column per bucket, lower-case names.

    The pivot values are given, so Spark needs no extra pass to find them.
    """
    groups = list(keep) + [presets.TREND_OTHER]
    wide = (
        material_by_year(export, keep, presets.TREND_OTHER, years)
        .groupBy("checkout_year")
        .pivot("material_group", groups)
        .agg(F.first("total_checkouts"))
    )
    return wide.select("checkout_year", *[F.col(g).alias(g.lower()) for g in groups])


def material_yoy_change(export: DataFrame, keep=presets.TREND_TYPES, years=presets.YEARS) -> DataFrame:
    """Year-over-year change per bucket; the previous year must be exactly year - 1."""
    totals = material_by_year(export, keep, presets.TREND_OTHER, years)
    w = Window.partitionBy("material_group").orderBy("checkout_year")
    prev_year = F.lag("checkout_year").over(w)
    prev_total = F.when(prev_year == F.col("checkout_year") - 1, F.lag("total_checkouts").over(w))
    out = totals.withColumn("prev_total", prev_total).withColumn(
        "change", F.col("total_checkouts") - F.col("prev_total")
    )
    return out.withColumn(
        "pct_change", F.try_divide(F.col("change") * F.lit(100.0), F.col("prev_total"))
    ).select("checkout_year", "material_group", "total_checkouts", "prev_total", "change", "pct_change")


def material_rank_by_year(export: DataFrame, keep=presets.TREND_TYPES, years=presets.YEARS) -> DataFrame:
    """Dense rank of buckets within each year by total, null totals last."""
    totals = material_by_year(export, keep, presets.TREND_OTHER, years)
    w = Window.partitionBy("checkout_year").orderBy(F.col("total_checkouts").desc_nulls_last())
    return totals.withColumn("rank", F.dense_rank().over(w))


def _valid_rows(export: DataFrame) -> DataFrame:
    return counted(export).where(valid_month())


def monthly_total_series(export: DataFrame) -> DataFrame:
    """Gap-free monthly totals from the first to the last valid month.

    Months without rows appear with zero totals: a month also stands for the
    empty ones up to the next. The window sees one row per month.
    """
    per_month = _valid_rows(export).groupBy(
        month_index("checkout_year", "checkout_month").alias("idx")
    ).agg(
        F.coalesce(F.sum("checkouts_n"), F.lit(0)).cast("bigint").alias("total_checkouts"),
        F.count("*").alias("n_rows"),
    )
    until = F.coalesce(F.lead("idx").over(Window.orderBy("idx")) - 1, F.col("idx"))
    filled = per_month.withColumn("until", until).withColumn("at", F.explode(F.sequence("idx", "until")))
    own = F.col("at") == F.col("idx")
    return filled.select(
        index_year("at").alias("checkout_year"),
        index_month("at").alias("checkout_month"),
        F.when(own, F.col("total_checkouts")).otherwise(0).alias("total_checkouts"),
        F.when(own, F.col("n_rows")).otherwise(0).alias("n_rows"),
    )


def material_moving_average(export: DataFrame, keep=presets.TREND_TYPES) -> DataFrame:
    """Monthly totals per bucket on a gap-free calendar with a trailing 3-month mean."""
    per_month = _valid_rows(export).groupBy(
        bucket("material_type", keep, presets.TREND_OTHER).alias("material_group"),
        month_index("checkout_year", "checkout_month").alias("idx"),
    ).agg(F.coalesce(F.sum("checkouts_n"), F.lit(0)).cast("bigint").alias("total_checkouts"))
    filled = every_month_per_group(per_month, "material_group", "total_checkouts")
    w = Window.partitionBy("material_group").orderBy("idx").rowsBetween(-2, 0)
    return filled.select(
        "material_group",
        index_year("idx").alias("checkout_year"),
        index_month("idx").alias("checkout_month"),
        "total_checkouts",
        F.avg("total_checkouts").over(w).alias("avg_3m"),
    )


def monthly_pattern_strength(export: DataFrame, keep=presets.TREND_TYPES, years=presets.YEARS) -> DataFrame:
    """How unevenly each bucket's checkouts spread over the twelve months.

    The twelve pooled month totals of a bucket form an array (missing months
    are 0); mean, population deviation and peak are array expressions.
    """
    rows = _in_years(counted(export), years).where(F.col("checkout_month").between(1, 12))
    per_month = rows.groupBy(
        bucket("material_type", keep, presets.TREND_OTHER).alias("material_group"), "checkout_month"
    ).agg(F.coalesce(F.sum("checkouts_n"), F.lit(0)).cast("double").alias("t"))
    months = per_month.groupBy("material_group").agg(
        F.map_from_entries(F.collect_list(F.struct("checkout_month", "t"))).alias("by_month")
    )
    arr = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda m: F.coalesce(F.col("by_month")[m], F.lit(0.0)))
    with_arr = months.select("material_group", arr.alias("t12"))
    mean = F.aggregate("t12", F.lit(0.0), lambda acc, x: acc + x) / F.lit(12.0)
    with_mean = with_arr.withColumn("mean_month", mean)
    var = F.aggregate(
        "t12", F.lit(0.0), lambda acc, x: acc + (x - F.col("mean_month")) * (x - F.col("mean_month"))
    ) / F.lit(12.0)
    peak = F.array_max("t12")
    return with_mean.select(
        "material_group",
        "mean_month",
        F.when(F.col("mean_month") != 0, F.sqrt(var) / F.col("mean_month")).alias("cv"),
        F.array_position("t12", peak).cast("int").alias("peak_month"),
        F.when(F.col("mean_month") != 0, peak / F.col("mean_month")).alias("peak_ratio"),
    )


def material_share_trend_fit(
    export: DataFrame, keep=presets.TREND_TYPES, years=presets.YEARS, base_year: int | None = None
) -> DataFrame:
    """Least-squares line through each bucket's yearly share, projected one year on.

    Years with a positive total take part; a bucket absent in such a year
    counts as share 0 there. x is the year minus the first year of the range.
    """
    lo, hi = years
    base = lo if base_year is None else base_year
    totals = material_by_year(export, keep, presets.TREND_OTHER, years)
    year_total = F.sum("total_checkouts").over(Window.partitionBy("checkout_year"))
    shares = totals.withColumn("year_total", year_total)
    everything = Window.partitionBy()
    fit_years = F.array_sort(
        F.collect_set(F.when(F.col("year_total") > 0, F.col("checkout_year"))).over(everything)
    )
    per_group = (
        shares.withColumn("fit_years", fit_years)
        .groupBy("material_group")
        .agg(
            F.first("fit_years").alias("fit_years"),
            F.map_from_entries(
                F.collect_list(
                    F.when(
                        F.col("year_total") > 0,
                        F.struct(
                            "checkout_year",
                            F.coalesce(F.col("total_checkouts") / F.col("year_total"), F.lit(0.0)),
                        ),
                    )
                )
            ).alias("share_by_year"),
        )
    )
    points = per_group.select(
        "material_group",
        F.explode("fit_years").alias("checkout_year"),
        "share_by_year",
    ).select(
        "material_group",
        (F.col("checkout_year") - F.lit(base)).cast("double").alias("x"),
        F.coalesce(F.col("share_by_year")[F.col("checkout_year")], F.lit(0.0)).alias("y"),
    )
    fit = points.groupBy("material_group").agg(
        F.count("*").cast("int").alias("n_years"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    horizon = hi + 1 - base
    return fit.select(
        "material_group",
        "n_years",
        "slope",
        "intercept",
        F.when(F.col("syy") != 0, F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
        (F.col("intercept") + F.lit(float(horizon)) * F.col("slope")).alias(f"forecast_{hi + 1}"),
    )


# --- jobs over a data folder -------------------------------------------------


def material_by_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return material_by_year(monthly_checkouts(spark, tables_dir))


def material_by_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return material_by_month(monthly_checkouts(spark, tables_dir))


def material_share_by_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return material_share_by_year(monthly_checkouts(spark, tables_dir))


def material_share_by_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return material_share_by_month(monthly_checkouts(spark, tables_dir))


def years_covered_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return years_covered(monthly_checkouts(spark, tables_dir))


def material_mix_trends_from_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the mix and the years covered under ``out_dir`` and return the mix."""
    tables = material_mix_report(monthly_checkouts(spark, tables_dir))
    return publish_tables(tables, out_dir or job_folder(spark, "format_mix", tables_dir))["mix"]


def material_year_pivot_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return material_year_pivot(monthly_checkouts(spark, tables_dir))


def material_yoy_change_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return material_yoy_change(monthly_checkouts(spark, tables_dir))


def material_rank_by_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return material_rank_by_year(monthly_checkouts(spark, tables_dir))


def monthly_total_series_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_total_series(monthly_checkouts(spark, tables_dir))


def material_moving_average_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return material_moving_average(monthly_checkouts(spark, tables_dir))


def monthly_pattern_strength_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_pattern_strength(monthly_checkouts(spark, tables_dir))


def material_share_trend_fit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return material_share_trend_fit(monthly_checkouts(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------

MATERIAL_BY_YEAR_SQL = f"""
WITH {PARSED_EXPORT}
SELECT checkout_year, {TREND_BUCKET} AS material_group, CAST(SUM(n) AS BIGINT) AS total_checkouts
FROM parsed WHERE checkout_year BETWEEN 2005 AND 2025
GROUP BY 1, 2
"""

MATERIAL_BY_MONTH_SQL = f"""
WITH {PARSED_EXPORT}
SELECT checkout_month, {TREND_BUCKET} AS material_group, CAST(SUM(n) AS BIGINT) AS total_checkouts
FROM parsed WHERE checkout_year BETWEEN 2005 AND 2025
GROUP BY 1, 2
"""

_MIX = """
  SELECT *, total_checkouts / SUM(total_checkouts) OVER (PARTITION BY {p}) AS share
  FROM {src}
), kept AS (
  SELECT *, round_even(100.0 * total_checkouts / SUM(total_checkouts) OVER (PARTITION BY {p}), 1) AS kept_pct
  FROM shared WHERE total_checkouts > 0 AND share >= 0.001
)"""

MATERIAL_SHARE_BY_YEAR_SQL = f"""
WITH {PARSED_EXPORT}, totals AS (
  SELECT checkout_year, {TREND_BUCKET} AS material_group, CAST(SUM(n) AS BIGINT) AS total_checkouts
  FROM parsed WHERE checkout_year BETWEEN 2005 AND 2025 GROUP BY 1, 2
), shared AS ({_MIX.format(p="checkout_year", src="totals")}
SELECT checkout_year, material_group, total_checkouts, {TREND_LABEL} AS label, share, kept_pct,
       printf('%.1f%%', kept_pct) AS pct_label
FROM kept
"""

MATERIAL_SHARE_BY_MONTH_SQL = f"""
WITH {PARSED_EXPORT}, totals AS (
  SELECT checkout_month, {TREND_BUCKET} AS material_group, CAST(SUM(n) AS BIGINT) AS total_checkouts
  FROM parsed WHERE checkout_year BETWEEN 2005 AND 2025 AND checkout_month BETWEEN 1 AND 12 GROUP BY 1, 2
), shared AS ({_MIX.format(p="checkout_month", src="totals")}
SELECT checkout_month, monthname(make_date(2000, checkout_month, 1)) AS month_name, material_group,
       total_checkouts, {TREND_LABEL} AS label, share, kept_pct, printf('%.1f%%', kept_pct) AS pct_label
FROM kept
"""

YEARS_COVERED_SQL = """
SELECT checkout_year, COUNT(*) OVER () AS n_years
FROM (SELECT DISTINCT checkout_year FROM monthly_checkouts WHERE checkout_year BETWEEN 2005 AND 2025)
"""

MATERIAL_MIX_TRENDS_SQL = f"""
WITH {PARSED_EXPORT}, by_year AS (
  SELECT 'year' AS period_kind, checkout_year AS period, {TREND_BUCKET} AS material_group,
         CAST(SUM(n) AS BIGINT) AS total_checkouts
  FROM parsed WHERE checkout_year BETWEEN 2005 AND 2025 GROUP BY 1, 2, 3
), by_month AS (
  SELECT 'month' AS period_kind, checkout_month AS period, {TREND_BUCKET} AS material_group,
         CAST(SUM(n) AS BIGINT) AS total_checkouts
  FROM parsed WHERE checkout_year BETWEEN 2005 AND 2025 AND checkout_month BETWEEN 1 AND 12 GROUP BY 1, 2, 3
), totals AS (SELECT * FROM by_year UNION ALL SELECT * FROM by_month
), shared AS ({_MIX.format(p="period_kind, period", src="totals")}
SELECT period_kind, period, material_group, {TREND_LABEL} AS label, total_checkouts, share, kept_pct
FROM kept
"""

MATERIAL_YEAR_PIVOT_SQL = f"""
WITH {PARSED_EXPORT}, t AS (
  SELECT checkout_year, {TREND_BUCKET} AS g, n FROM parsed WHERE checkout_year BETWEEN 2005 AND 2025
)
SELECT checkout_year,
  CAST(SUM(n) FILTER (WHERE g = 'BOOK') AS BIGINT) AS book,
  CAST(SUM(n) FILTER (WHERE g = 'VIDEODISC') AS BIGINT) AS videodisc,
  CAST(SUM(n) FILTER (WHERE g = 'EBOOK') AS BIGINT) AS ebook,
  CAST(SUM(n) FILTER (WHERE g = 'AUDIOBOOK') AS BIGINT) AS audiobook,
  CAST(SUM(n) FILTER (WHERE g = 'SOUNDDISC') AS BIGINT) AS sounddisc,
  CAST(SUM(n) FILTER (WHERE g = 'VIDEOCASS') AS BIGINT) AS videocass,
  CAST(SUM(n) FILTER (WHERE g = 'SONG') AS BIGINT) AS song,
  CAST(SUM(n) FILTER (WHERE g = 'Other') AS BIGINT) AS other
FROM t GROUP BY 1
"""

MATERIAL_YOY_CHANGE_SQL = f"""
WITH {PARSED_EXPORT}, t AS (
  SELECT checkout_year, {TREND_BUCKET} AS material_group, CAST(SUM(n) AS BIGINT) AS total_checkouts
  FROM parsed WHERE checkout_year BETWEEN 2005 AND 2025 GROUP BY 1, 2
)
SELECT a.checkout_year, a.material_group, a.total_checkouts, b.total_checkouts AS prev_total,
       a.total_checkouts - b.total_checkouts AS change,
       CASE WHEN b.total_checkouts <> 0
            THEN 100.0 * (a.total_checkouts - b.total_checkouts) / b.total_checkouts END AS pct_change
FROM t a LEFT JOIN t b ON a.material_group = b.material_group AND b.checkout_year = a.checkout_year - 1
"""

MATERIAL_RANK_BY_YEAR_SQL = f"""
WITH {PARSED_EXPORT}, t AS (
  SELECT checkout_year, {TREND_BUCKET} AS material_group, CAST(SUM(n) AS BIGINT) AS total_checkouts
  FROM parsed WHERE checkout_year BETWEEN 2005 AND 2025 GROUP BY 1, 2
)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY checkout_year ORDER BY total_checkouts DESC NULLS LAST) AS INTEGER)
       AS rank
FROM t
"""

MONTHLY_TOTAL_SERIES_SQL = f"""
WITH {PARSED_EXPORT}, v AS (
  SELECT checkout_year * 12 + checkout_month - 1 AS idx, n FROM parsed
  WHERE checkout_year IS NOT NULL AND checkout_month BETWEEN 1 AND 12
), agg AS (
  SELECT idx, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS total_checkouts, COUNT(*) AS n_rows FROM v GROUP BY idx
), cal AS (
  SELECT UNNEST(range((SELECT MIN(idx) FROM v), (SELECT MAX(idx) FROM v) + 1)) AS idx
)
SELECT CAST(floor(cal.idx / 12) AS INTEGER) AS checkout_year, CAST(cal.idx % 12 + 1 AS INTEGER) AS checkout_month,
       COALESCE(total_checkouts, 0) AS total_checkouts, COALESCE(n_rows, 0) AS n_rows
FROM cal LEFT JOIN agg USING (idx)
"""

MATERIAL_MOVING_AVERAGE_SQL = f"""
WITH {PARSED_EXPORT}, v AS (
  SELECT {TREND_BUCKET} AS material_group, checkout_year * 12 + checkout_month - 1 AS idx, n FROM parsed
  WHERE checkout_year IS NOT NULL AND checkout_month BETWEEN 1 AND 12
), agg AS (
  SELECT material_group, idx, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS total_checkouts FROM v GROUP BY 1, 2
), cal AS (
  SELECT g.material_group, r.idx FROM (SELECT DISTINCT material_group FROM v) g,
    (SELECT UNNEST(range((SELECT MIN(idx) FROM v), (SELECT MAX(idx) FROM v) + 1)) AS idx) r
), filled AS (
  SELECT cal.material_group, cal.idx, COALESCE(agg.total_checkouts, 0) AS total_checkouts
  FROM cal LEFT JOIN agg USING (material_group, idx)
)
SELECT material_group, CAST(floor(idx / 12) AS INTEGER) AS checkout_year, CAST(idx % 12 + 1 AS INTEGER) AS checkout_month,
       total_checkouts,
       AVG(total_checkouts) OVER (PARTITION BY material_group ORDER BY idx ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS avg_3m
FROM filled
"""

MONTHLY_PATTERN_STRENGTH_SQL = f"""
WITH {PARSED_EXPORT}, v AS (
  SELECT {TREND_BUCKET} AS material_group, checkout_month, n FROM parsed
  WHERE checkout_year BETWEEN 2005 AND 2025 AND checkout_month BETWEEN 1 AND 12
), agg AS (
  SELECT material_group, checkout_month, CAST(COALESCE(SUM(n), 0) AS DOUBLE) AS t FROM v GROUP BY 1, 2
), grid AS (
  SELECT g.material_group, m.checkout_month, COALESCE(agg.t, 0.0) AS t
  FROM (SELECT DISTINCT material_group FROM v) g
  CROSS JOIN (SELECT UNNEST(range(1, 13)) AS checkout_month) m
  LEFT JOIN agg USING (material_group, checkout_month)
), s AS (
  SELECT material_group, AVG(t) AS mean_month, STDDEV_POP(t) AS sd, MAX(t) AS mx,
         MIN(checkout_month) FILTER (WHERE t = (SELECT MAX(t) FROM grid g2 WHERE g2.material_group = grid.material_group))
           AS peak_month
  FROM grid GROUP BY 1
)
SELECT material_group, mean_month, CASE WHEN mean_month <> 0 THEN sd / mean_month END AS cv,
       CAST(peak_month AS INTEGER) AS peak_month, CASE WHEN mean_month <> 0 THEN mx / mean_month END AS peak_ratio
FROM s
"""

MATERIAL_SHARE_TREND_FIT_SQL = f"""
WITH {PARSED_EXPORT}, t AS (
  SELECT checkout_year, {TREND_BUCKET} AS material_group, SUM(n) AS total FROM parsed
  WHERE checkout_year BETWEEN 2005 AND 2025 GROUP BY 1, 2
), yrs AS (
  SELECT checkout_year, SUM(total) AS year_total FROM t GROUP BY 1 HAVING SUM(total) > 0
), grid AS (
  SELECT g.material_group, y.checkout_year, y.year_total
  FROM (SELECT DISTINCT material_group FROM t) g CROSS JOIN yrs y
), pts AS (
  SELECT grid.material_group, CAST(grid.checkout_year - 2005 AS DOUBLE) AS x,
         COALESCE(CAST(t.total AS DOUBLE) / grid.year_total, 0.0) AS y
  FROM grid LEFT JOIN t USING (material_group, checkout_year)
)
SELECT material_group, CAST(COUNT(*) AS INTEGER) AS n_years, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept,
       CASE WHEN regr_syy(y, x) <> 0 THEN regr_sxy(y, x) * regr_sxy(y, x) / (regr_sxx(y, x) * regr_syy(y, x)) END AS r2,
       regr_intercept(y, x) + 21 * regr_slope(y, x) AS forecast_2026
FROM pts GROUP BY 1
"""
