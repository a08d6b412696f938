"""Works behind title spellings, and events reconciled against the export.

A work gathers the spellings, editions and formats of one title: the titles
that reduce to the same work key (see :func:`circstat.functions.text.work_key`),
which ignores case, author statements, edition notes, subtitles,
punctuation and leading articles. Chaining spellings through shared ISBNs
(see ``title_isbn_components``) is not used here: shared or mistyped ISBNs
link unrelated titles into very large groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circstat.functions.counts import counted
from circstat.functions.periods import valid_month
from circstat.functions.text import is_placeholder, work_key
from circstat.plans._sql import PARSED_EXPORT
from circstat.plans.corrections import current_versions
from circstat.plans.events import dedupe_item_events
from circstat.sources.tables import RECORD_COLUMNS, catalog_titles, item_checkouts, monthly_checkouts


def work_level_totals(export: DataFrame, catalog: DataFrame) -> DataFrame:
    """Checkouts per work with its spellings, formats, catalog records and top spelling.

    Spellings, editions and formats whose titles reduce to the same work key
    form one work. ``n_records`` counts catalog records whose title reduces
    to that key. Rows are first aggregated per (spelling, format), so the
    title normalization runs once per distinct spelling, and everything
    after is grouped by the key: a hot work is one partially aggregated
    group, and the catalog join sees one row per work.
    """
    rows = counted(export).where(F.col("title").isNotNull() & ~is_placeholder("title"))
    per_spelling = (
        rows.groupBy("title", "material_type")
        .agg(F.count("*").alias("n_rows"), F.sum("checkouts_n").alias("t"))
        .withColumn("work", work_key("title"))
        .where(F.col("work").isNotNull())
    )
    by_title = per_spelling.groupBy("work", "title").agg(F.sum("t").alias("t"))
    top = by_title.groupBy("work").agg(
        F.max(F.struct(F.coalesce("t", F.lit(0)).alias("t"), F.col("title"))).alias("top"),
        F.count("*").alias("n_spellings"),
    )
    totals = per_spelling.groupBy("work").agg(
        F.sum("t").alias("total_checkouts"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count_distinct("material_type").alias("n_formats"),
    )
    records = (
        catalog.select(work_key("title").alias("work"))
        .where(F.col("work").isNotNull())
        .groupBy("work")
        .agg(F.count("*").alias("n_records"))
    )
    return (
        totals.join(top, "work")
        .join(records, "work", "left")
        .select(
            "work",
            F.col("top.title").alias("top_title"),
            "total_checkouts",
            "n_rows",
            "n_spellings",
            "n_formats",
            F.coalesce("n_records", F.lit(0)).alias("n_records"),
        )
    )


def reconcile_events_with_export(events: DataFrame, export: DataFrame, catalog: DataFrame) -> DataFrame:
    """Physical checkout events against the export's physical counts, per work key and month.

    Of the export, the current version of every record counts, so a
    correction replaces what it corrects. Events are counted per record and
    month before they take the work key of the record's title; export rows
    take the key of theirs. Rows where the two counts differ are listed with
    the side that has them. Events without a catalog title and export rows
    without a title have a null key; the two are never set against each
    other.
    """
    titled = catalog.select("bib_id", work_key("title").alias("key"))
    months = [F.year("checkout_at").alias("checkout_year"), F.month("checkout_at").alias("checkout_month")]
    ev = (
        dedupe_item_events(events, "bib_id", "checkout_at")
        .groupBy("bib_id", *months)
        .agg(F.count("*").alias("n"))
        .join(titled, "bib_id", "left")
        .groupBy("key", "checkout_year", "checkout_month")
        .agg(F.sum("n").alias("event_checkouts"))
    )
    physical = export.where((F.col("usage_class") == F.lit("Physical")) & valid_month())
    per_title = (
        counted(current_versions(physical))
        .groupBy("title", "checkout_year", "checkout_month")
        .agg(F.sum("checkouts_n").alias("t"))
    )
    ex = (
        per_title.groupBy(work_key("title").alias("key"), "checkout_year", "checkout_month")
        .agg(F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("export_checkouts"))
    )
    keys = ["key", "checkout_year", "checkout_month"]
    out = ev.join(ex, keys, "full").select(
        F.col("key").alias("work_key"),
        "checkout_year",
        "checkout_month",
        F.coalesce("event_checkouts", F.lit(0)).alias("event_checkouts"),
        F.coalesce("export_checkouts", F.lit(0)).alias("export_checkouts"),
        F.when(F.col("export_checkouts").isNull(), "events_only")
        .when(F.col("event_checkouts").isNull(), "export_only")
        .otherwise("both")
        .alias("present_in"),
    )
    return out.withColumn("difference", F.col("event_checkouts") - F.col("export_checkouts")).where(
        F.col("difference") != 0
    )


# --- jobs over a data folder -------------------------------------------------


def work_level_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return work_level_totals(monthly_checkouts(spark, tables_dir), catalog_titles(spark, tables_dir))


def reconcile_events_with_export_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_events_with_export(
        item_checkouts(spark, tables_dir), monthly_checkouts(spark, tables_dir), catalog_titles(spark, tables_dir)
    )


# --- reference SQL (DuckDB) ---------------------------------------------------


def work_key_sql(col: str) -> str:
    """The work key of a text column, as a DuckDB expression."""
    t = f"lower({col})"
    t = f"regexp_replace({t}, ' / .*$', '')"
    t = f"regexp_replace({t}, '[(\\[][^)\\]]*[)\\]]', ' ', 'g')"
    t = f"regexp_replace({t}, ' : .*$', '')"
    t = f"regexp_replace({t}, '[''’]', '', 'g')"
    t = f"regexp_replace({t}, '[^\\pL\\pN]+', ' ', 'g')"
    t = f"trim(regexp_replace({t}, ' +', ' ', 'g'))"
    t = f"regexp_replace({t}, '^(the|a|an) ', '')"
    return f"NULLIF({t}, '')"


WORK_LEVEL_TOTALS_SQL = f"""
WITH {PARSED_EXPORT}, w AS (
  SELECT {work_key_sql("title")} AS work, title, material_type, n FROM parsed
  WHERE title IS NOT NULL AND title <> '<Unknown Title>' AND NOT starts_with(title, 'Uncataloged')
), t AS (SELECT work, title, COALESCE(SUM(n), 0) AS t FROM w WHERE work IS NOT NULL GROUP BY 1, 2),
top AS (SELECT work, arg_max(title, (t, title)) AS top_title, COUNT(*) AS n_spellings FROM t GROUP BY 1),
rec AS (SELECT {work_key_sql("title")} AS work, COUNT(*) AS n_records FROM catalog_titles GROUP BY 1)
SELECT w.work, top.top_title, CAST(SUM(n) AS BIGINT) AS total_checkouts, COUNT(*) AS n_rows,
       top.n_spellings, COUNT(DISTINCT material_type) AS n_formats, COALESCE(rec.n_records, 0) AS n_records
FROM w JOIN top USING (work) LEFT JOIN rec USING (work)
WHERE w.work IS NOT NULL
GROUP BY w.work, top.top_title, top.n_spellings, rec.n_records
"""

RECONCILE_EVENTS_WITH_EXPORT_SQL = f"""
WITH {PARSED_EXPORT},
current_rows AS (
  SELECT * FROM parsed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY {", ".join(RECORD_COLUMNS)}
                             ORDER BY published_at DESC, n DESC NULLS LAST, checkouts DESC NULLS LAST) = 1
),
ev AS (
  SELECT {work_key_sql("c.title")} AS work_key, CAST(year(e.checkout_at) AS INTEGER) AS checkout_year,
         CAST(month(e.checkout_at) AS INTEGER) AS checkout_month, COUNT(*) AS event_checkouts
  FROM (SELECT DISTINCT * FROM item_checkouts) e LEFT JOIN catalog_titles c USING (bib_id)
  GROUP BY 1, 2, 3
), ex AS (
  SELECT {work_key_sql("title")} AS work_key, checkout_year, checkout_month,
         CAST(COALESCE(SUM(n), 0) AS BIGINT) AS export_checkouts
  FROM current_rows WHERE usage_class = 'Physical' AND checkout_year IS NOT NULL AND checkout_month BETWEEN 1 AND 12
  GROUP BY 1, 2, 3
), j AS (
  SELECT COALESCE(ev.work_key, ex.work_key) AS work_key, COALESCE(ev.checkout_year, ex.checkout_year) AS checkout_year,
         COALESCE(ev.checkout_month, ex.checkout_month) AS checkout_month,
         COALESCE(ev.event_checkouts, 0) AS event_checkouts, COALESCE(ex.export_checkouts, 0) AS export_checkouts,
         CASE WHEN ex.checkout_year IS NULL THEN 'events_only' WHEN ev.checkout_year IS NULL THEN 'export_only'
              ELSE 'both' END AS present_in
  FROM ev FULL OUTER JOIN ex ON ev.work_key = ex.work_key
    AND ev.checkout_year = ex.checkout_year AND ev.checkout_month = ex.checkout_month
)
SELECT *, event_checkouts - export_checkouts AS difference FROM j WHERE event_checkouts <> export_checkouts
"""
