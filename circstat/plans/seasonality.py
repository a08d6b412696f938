"""When titles are borrowed: phrase matches, month-of-year profiles, peaks.

Phrases are literal, case-sensitive substrings (``%``, ``_`` and ``\\`` are
ordinary characters) and are passed as values, never spliced into SQL text
or used as column names, so quotes, commas and dots in them are safe. The
format filter is an ``IN`` list that reaches the Parquet scan; the substring
tests reach it as pushed ``StringContains`` filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circstat import presets
from circstat.functions.counts import counted
from circstat.functions.text import contains_literal
from circstat.plans._sql import PARSED_EXPORT
from circstat.sources.store import job_folder, publish_tables
from circstat.sources.tables import monthly_checkouts


def _distinct(values: Iterable[str]) -> list[str]:
    seen: list[str] = []
    for v in values:
        if v not in seen:
            seen.append(v)
    return seen


def _any_phrase(phrases: Sequence[str]):
    cond = F.lit(False)
    for p in phrases:
        cond = cond | contains_literal("title", p)
    return cond


def title_match_counts(
    export: DataFrame,
    phrases: Iterable[str] = presets.HOLIDAY_PHRASES,
    materials: Iterable[str] = presets.TITLE_TYPES,
) -> DataFrame:
    """Rows matching each phrase within the formats, 0 for phrases without a match.

    All phrases are counted in one aggregate pass; the per-phrase counts are
    cells of an array of structs that ``inline`` turns into rows.
    """
    phrases = _distinct(phrases)
    rows = export.where(F.col("material_type").isin(list(materials)))
    cells = [
        F.struct(F.lit(p).alias("phrase"), F.count(F.when(contains_literal("title", p), 1)).alias("n_rows"))
        for p in phrases
    ]
    if not cells:
        return export.sparkSession.createDataFrame([], "phrase string, n_rows bigint")
    return rows.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def title_seasonality(
    export: DataFrame,
    phrases: Iterable[str] = presets.HOLIDAY_PHRASES,
    materials: Iterable[str] = presets.TITLE_TYPES,
) -> DataFrame:
    """Checkouts per month of year for titles matching each phrase, years pooled.

    A row matching two phrases counts for both; a null month is its own
    group; months without matches are absent.
    """
    phrases = _distinct(phrases)
    rows = counted(export).where(F.col("material_type").isin(list(materials)) & _any_phrase(phrases))
    matched = F.filter(F.array(*[F.lit(p) for p in phrases]), lambda p: F.contains(F.col("title"), p))
    return (
        rows.select(F.explode(matched).alias("phrase"), "checkout_month", "checkouts_n")
        .groupBy("phrase", "checkout_month")
        .agg(F.sum("checkouts_n").alias("total_checkouts"))
    )


# The seasonality as one statement. Phrases and formats are bound values, a
# marker for each, so that both conditions reach the scan.
SEASONALITY_STATEMENT = """
SELECT phrase, checkout_month, SUM(n) AS total_checkouts
FROM (
  SELECT explode(filter(array({phrases}), p -> contains(title, p))) AS phrase,
         checkout_month,
         CASE WHEN trim(replace(checkouts, ',', '')) RLIKE '^[+-]?[0-9]+$'
              THEN try_cast(trim(replace(checkouts, ',', '')) AS INT) END AS n
  FROM IDENTIFIER(:view)
  WHERE material_type IN ({materials}) AND ({matches})
)
GROUP BY phrase, checkout_month
"""


def title_seasonality_sql(
    spark: SparkSession,
    export: DataFrame,
    phrases: Iterable[str] = presets.HOLIDAY_PHRASES,
    materials: Iterable[str] = presets.TITLE_TYPES,
    view: str = "library_checkouts",
) -> DataFrame:
    """The same seasonality through Spark SQL over a named temporary view."""
    export.createOrReplaceTempView(view)
    by_phrase = {f"phrase_{i}": p for i, p in enumerate(_distinct(phrases))}
    by_material = {f"material_{i}": m for i, m in enumerate(materials)}
    statement = SEASONALITY_STATEMENT.replace("{phrases}", ", ".join(f":{k}" for k in by_phrase))
    statement = statement.replace("{materials}", ", ".join(f":{k}" for k in by_material))
    statement = statement.replace("{matches}", " OR ".join(f"contains(title, :{k})" for k in by_phrase) or "false")
    return spark.sql(statement, args={"view": view, **by_phrase, **by_material})


def holiday_title_seasonality(
    spark: SparkSession,
    export: DataFrame,
    phrases: Iterable[str] = presets.HOLIDAY_PHRASES,
    materials: Iterable[str] = presets.TITLE_TYPES,
) -> dict[str, DataFrame]:
    """The holiday study: match counts, seasonality, and the same in SQL."""
    return {
        "seasonality": title_seasonality(export, phrases, materials),
        "match_counts": title_match_counts(export, phrases, materials),
        "seasonality_sql": title_seasonality_sql(spark, export, phrases, materials),
    }


def title_peak_month(export: DataFrame) -> DataFrame:
    """For every title, the month of year it is borrowed most (ties to the earliest)."""
    rows = counted(export).where(F.col("title").isNotNull() & F.col("checkout_month").between(1, 12))
    per_month = rows.groupBy("title", "checkout_month").agg(F.sum("checkouts_n").alias("s"))
    per_title = per_month.groupBy("title").agg(
        F.sum("s").alias("title_total"),
        F.max(F.struct(F.col("s"), (-F.col("checkout_month")).alias("neg_month"))).alias("peak"),
        F.count(F.when(F.col("s") > 0, 1)).cast("int").alias("n_months"),
    )
    return per_title.where(F.col("title_total") > 0).select(
        "title",
        (-F.col("peak.neg_month")).cast("int").alias("peak_month"),
        F.col("peak.s").cast("bigint").alias("peak_total"),
        F.col("title_total").cast("bigint").alias("title_total"),
        (F.col("peak.s") / F.col("title_total")).alias("peak_share"),
        "n_months",
    )


# --- jobs over a data folder -------------------------------------------------


def title_match_counts_from_tables(spark: SparkSession, tables_dir: str, phrases=presets.HOLIDAY_PHRASES):
    return title_match_counts(monthly_checkouts(spark, tables_dir), phrases)


def title_seasonality_from_tables(spark: SparkSession, tables_dir: str, phrases=presets.HOLIDAY_PHRASES):
    return title_seasonality(monthly_checkouts(spark, tables_dir), phrases)


def title_seasonality_sql_from_tables(spark: SparkSession, tables_dir: str, phrases=presets.HOLIDAY_PHRASES):
    return title_seasonality_sql(spark, monthly_checkouts(spark, tables_dir), phrases)


def holiday_title_seasonality_from_tables(
    spark: SparkSession, tables_dir: str, phrases=presets.HOLIDAY_PHRASES, out_dir: str | None = None
) -> DataFrame:
    """Store every table of the study under ``out_dir`` and return the seasonality."""
    tables = holiday_title_seasonality(spark, monthly_checkouts(spark, tables_dir), phrases)
    return publish_tables(tables, out_dir or job_folder(spark, "holiday_titles", tables_dir))["seasonality"]


def title_peak_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_peak_month(monthly_checkouts(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------


def title_match_counts_sql(phrases: Sequence[str]) -> str:
    """Reference statement for the match counts of the given phrases."""
    values = ", ".join("(" + _quote(p) + ")" for p in _distinct(phrases))
    return f"""
WITH phrases(phrase) AS (VALUES {values})
SELECT phrase, COUNT(m.title) AS n_rows
FROM phrases LEFT JOIN monthly_checkouts m
  ON m.material_type IN ('BOOK', 'VIDEODISC') AND contains(m.title, phrases.phrase)
GROUP BY phrase
"""


def title_seasonality_reference_sql(phrases: Sequence[str]) -> str:
    """Reference statement for the seasonality of the given phrases."""
    values = ", ".join("(" + _quote(p) + ")" for p in _distinct(phrases))
    return f"""
WITH {PARSED_EXPORT}, phrases(phrase) AS (VALUES {values})
SELECT phrase, checkout_month, CAST(SUM(n) AS BIGINT) AS total_checkouts
FROM phrases JOIN parsed ON parsed.material_type IN ('BOOK', 'VIDEODISC') AND contains(parsed.title, phrases.phrase)
GROUP BY 1, 2
"""


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


TITLE_PEAK_MONTH_SQL = f"""
WITH {PARSED_EXPORT}, pm AS (
  SELECT title, checkout_month, SUM(n) AS s FROM parsed
  WHERE title IS NOT NULL AND checkout_month BETWEEN 1 AND 12 GROUP BY 1, 2
), pt AS (
  SELECT title, SUM(s) AS title_total, COUNT(*) FILTER (WHERE s > 0) AS n_months,
         arg_max(checkout_month, s * 100 - checkout_month) AS peak_month, MAX(s) AS peak_total
  FROM pm GROUP BY 1
)
SELECT title, CAST(peak_month AS INTEGER) AS peak_month, CAST(peak_total AS BIGINT) AS peak_total,
       CAST(title_total AS BIGINT) AS title_total, peak_total / title_total AS peak_share,
       CAST(n_months AS INTEGER) AS n_months
FROM pt WHERE title_total > 0
"""
