"""How formats rise and fade, when works go digital, how releases revise
earlier months, and where branch stock meets demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circstat.functions.counts import counted, parsed_count
from circstat.functions.periods import month_start
from circstat.functions.text import is_placeholder, work_key
from circstat.plans._sql import PARSED_EXPORT
from circstat.plans.events import dedupe_item_events
from circstat.plans.holdings import dedupe_inventory
from circstat.plans.works import work_key_sql
from circstat.sources.tables import RECORD_COLUMNS, collection_inventory, item_checkouts, monthly_checkouts


def format_lifecycle(export: DataFrame) -> DataFrame:
    """Per material type: first, peak and last year with checkouts, and what is left of the peak.

    ``latest_full_year`` is the last year in which all twelve months appear
    in the export; ``pct_of_peak`` is that year's total as a percent of the
    peak year's total. Material types are compared exactly. Everything runs
    on the (type, year) aggregate.
    """
    rows = counted(export).where(F.col("checkout_year").isNotNull())
    month = F.when(F.col("checkout_month").between(1, 12), F.col("checkout_month"))
    yearly = rows.groupBy("material_type", "checkout_year").agg(
        F.coalesce(F.sum("checkouts_n"), F.lit(0)).cast("bigint").alias("t"), F.collect_set(month).alias("months")
    )
    # Both windows see one row per format and year.
    seen = F.size(F.array_distinct(F.flatten(F.collect_list("months").over(Window.partitionBy("checkout_year")))))
    latest = F.max(F.when(F.col("n_months") == 12, F.col("checkout_year"))).over(Window.partitionBy())
    yearly = yearly.withColumn("n_months", seen).withColumn("full_year", latest)
    full_year = F.col("full_year")
    life = yearly.groupBy("material_type", "full_year").agg(
        F.min(F.when(F.col("t") > 0, F.col("checkout_year"))).alias("first_year"),
        F.max(F.struct(F.col("t"), (-F.col("checkout_year")).alias("neg_year"))).alias("peak"),
        F.max(F.when(F.col("t") > 0, F.col("checkout_year"))).alias("last_year"),
        F.coalesce(F.sum(F.when(F.col("checkout_year") == full_year, F.col("t"))), F.lit(0))
        .cast("bigint")
        .alias("latest_total"),
    )
    return life.select(
        "material_type",
        "first_year",
        (-F.col("peak.neg_year")).cast("int").alias("peak_year"),
        F.col("peak.t").alias("peak_total"),
        "last_year",
        full_year.cast("int").alias("latest_full_year"),
        "latest_total",
        F.try_divide(F.col("latest_total") * F.lit(100.0), F.col("peak.t")).alias("pct_of_peak"),
    )


def branch_collection_balance(inventory: DataFrame, events: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Copies held on the latest report date versus checkouts in the year before, per branch and item type.

    Both sides are aggregated to (branch, item_type) before they are joined,
    so the join is small whatever the event volume.
    """
    held = dedupe_inventory(inventory, "item_type", "item_count")
    report_day = inventory.agg(F.max("report_date")).scalar()
    report_at = report_day.cast("timestamp_ntz")
    start = F.timestamp_add("DAY", F.lit(-lookback_days), report_at)
    copies = (
        held.where(F.col("report_date") == report_day)
        .groupBy("branch", "item_type")
        .agg(F.coalesce(F.sum("item_count"), F.lit(0)).cast("bigint").alias("copies"))
    )
    in_window = (F.col("checkout_at") >= start) & (F.col("checkout_at") < report_at) & F.col("item_type").isNotNull()
    recent = (
        dedupe_item_events(events.where(in_window), "branch", "item_type")
        .groupBy("branch", "item_type")
        .agg(F.count("*").alias("checkouts"))
    )
    joined = copies.join(recent, ["branch", "item_type"], "full")
    return joined.select(
        "branch",
        "item_type",
        F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
        F.coalesce("checkouts", F.lit(0)).cast("bigint").alias("checkouts"),
        F.try_divide(F.coalesce("checkouts", F.lit(0)).cast("double"), F.col("copies")).alias("checkouts_per_copy"),
    )


def release_revisions_by_month(export: DataFrame) -> DataFrame:
    """Per release month, how many released rows revise an earlier version and by how much.

    Versions of a record (all columns but the count and release time) are
    ordered by release time, then parsed count, then count text. A version
    whose count text differs from the previous one is a revision; its change
    is the parsed difference. Exact repeats are collapsed first, so the
    per-record window holds distinct versions only.
    ``n_late_rows`` counts rows released after the month following their
    checkout month.
    """
    lead = F.xxhash64(*[F.col(c) for c in RECORD_COLUMNS]).alias("_key_hash")
    versions = export.groupBy(lead, *RECORD_COLUMNS, "published_at", "checkouts").agg(F.count("*").alias("copies"))
    order = [F.col("published_at"), parsed_count("checkouts"), F.col("checkouts")]
    w = Window.partitionBy("_key_hash", *RECORD_COLUMNS).orderBy(*order)
    prev_text = F.lag("checkouts").over(w)
    seq = F.row_number().over(w)
    marked = versions.select(
        "published_at",
        "checkout_year",
        "checkout_month",
        "copies",
        (seq > 1).alias("later"),
        ((seq > 1) & ~F.col("checkouts").eqNullSafe(prev_text)).alias("revised"),
        (parsed_count("checkouts") - parsed_count(prev_text)).alias("delta"),
    )
    release = (F.year("published_at") * 100 + F.month("published_at")).cast("int")
    valid = F.col("checkout_year").isNotNull() & F.col("checkout_month").between(1, 12)
    due = F.when(valid, F.add_months(month_start("checkout_year", "checkout_month"), 2))
    late = F.coalesce(F.col("published_at") >= due, F.lit(False))
    return marked.groupBy(release.alias("release_period")).agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.when(F.col("revised"), 1)).alias("n_revisions"),
        F.coalesce(F.sum(F.when(F.col("revised"), F.col("delta"))), F.lit(0)).cast("bigint").alias("net_change"),
        F.coalesce(F.sum(F.when(late, F.col("copies"))), F.lit(0)).cast("bigint").alias("n_late_rows"),
    )


def digital_takeover_by_work(export: DataFrame) -> DataFrame:
    """Per work, physical and digital checkouts and the first year digital exceeded physical.

    Works are title spellings sharing a work key. Rows are aggregated per
    (spelling, year), each spelling's years are gathered into one row so the
    key is computed once per spelling, then totals are summed per (work, year).
    """
    rows = counted(export).where(F.col("title").isNotNull() & ~is_placeholder("title"))
    digital = F.col("usage_class") == F.lit("Digital")
    physical = F.col("usage_class") == F.lit("Physical")
    per_title_year = rows.groupBy("title", "checkout_year").agg(
        F.coalesce(F.sum(F.when(digital, F.col("checkouts_n"))), F.lit(0)).cast("bigint").alias("d"),
        F.coalesce(F.sum(F.when(physical, F.col("checkouts_n"))), F.lit(0)).cast("bigint").alias("p"),
    )
    # One row per title with its years (bounded by the calendar): the work key
    # is computed once per title, before the years are exploded again.
    per_title = per_title_year.groupBy("title").agg(F.collect_list(F.struct("checkout_year", "d", "p")).alias("ys"))
    per_year = (
        per_title.withColumn("work", work_key("title"))
        .where(F.col("work").isNotNull())
        .select("work", F.explode("ys").alias("y"))
        .groupBy("work", F.col("y.checkout_year").alias("checkout_year"))
        .agg(F.sum("y.d").alias("d"), F.sum("y.p").alias("p"))
    )
    return per_year.groupBy("work").agg(
        F.min("checkout_year").alias("first_year"),
        F.min(F.when(F.col("d") > F.col("p"), F.col("checkout_year"))).alias("digital_lead_year"),
        F.sum("p").cast("bigint").alias("physical_checkouts"),
        F.sum("d").cast("bigint").alias("digital_checkouts"),
    )


# --- jobs over a data folder -------------------------------------------------


def format_lifecycle_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return format_lifecycle(monthly_checkouts(spark, tables_dir))


def release_revisions_by_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release_revisions_by_month(monthly_checkouts(spark, tables_dir))


def digital_takeover_by_work_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return digital_takeover_by_work(monthly_checkouts(spark, tables_dir))


def branch_collection_balance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return branch_collection_balance(collection_inventory(spark, tables_dir), item_checkouts(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------

FORMAT_LIFECYCLE_SQL = f"""
WITH {PARSED_EXPORT}, y AS (
  SELECT material_type, checkout_year, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS t
  FROM parsed WHERE checkout_year IS NOT NULL GROUP BY 1, 2
), full_year AS (
  SELECT MAX(checkout_year) AS fy FROM (
    SELECT checkout_year FROM parsed WHERE checkout_year IS NOT NULL AND checkout_month BETWEEN 1 AND 12
    GROUP BY 1 HAVING COUNT(DISTINCT checkout_month) = 12)
)
SELECT material_type, MIN(checkout_year) FILTER (WHERE t > 0) AS first_year,
       CAST(arg_max(checkout_year, (t, -checkout_year)) AS INTEGER) AS peak_year, MAX(t) AS peak_total,
       MAX(checkout_year) FILTER (WHERE t > 0) AS last_year, (SELECT fy FROM full_year) AS latest_full_year,
       CAST(COALESCE(SUM(t) FILTER (WHERE checkout_year = (SELECT fy FROM full_year)), 0) AS BIGINT) AS latest_total,
       CASE WHEN MAX(t) <> 0 THEN 100.0 * COALESCE(SUM(t) FILTER (WHERE checkout_year = (SELECT fy FROM full_year)), 0)
            / MAX(t) END AS pct_of_peak
FROM y GROUP BY 1
"""

BRANCH_COLLECTION_BALANCE_SQL = """
WITH inv AS (SELECT DISTINCT * FROM collection_inventory), ev AS (SELECT DISTINCT * FROM item_checkouts),
r AS (SELECT MAX(report_date) AS d FROM inv),
c AS (SELECT branch, item_type, CAST(COALESCE(SUM(item_count), 0) AS BIGINT) AS copies FROM inv
      WHERE report_date = (SELECT d FROM r) GROUP BY 1, 2),
e AS (SELECT branch, item_type, COUNT(*) AS checkouts FROM ev
      WHERE item_type IS NOT NULL AND checkout_at < CAST((SELECT d FROM r) AS TIMESTAMP)
        AND checkout_at >= CAST((SELECT d FROM r) AS TIMESTAMP) - INTERVAL 365 DAY GROUP BY 1, 2)
SELECT COALESCE(c.branch, e.branch) AS branch, COALESCE(c.item_type, e.item_type) AS item_type,
       COALESCE(c.copies, 0) AS copies, CAST(COALESCE(e.checkouts, 0) AS BIGINT) AS checkouts,
       CASE WHEN c.copies <> 0 THEN COALESCE(e.checkouts, 0) / c.copies END AS checkouts_per_copy
FROM c FULL OUTER JOIN e ON c.branch = e.branch AND c.item_type = e.item_type
"""

_RECORD = ", ".join(RECORD_COLUMNS)

RELEASE_REVISIONS_BY_MONTH_SQL = f"""
WITH v AS (
  SELECT {_RECORD}, published_at, checkouts, COUNT(*) AS copies FROM monthly_checkouts
  GROUP BY ALL
), p AS (
  SELECT *, CASE WHEN regexp_full_match(trim(replace(checkouts, ',', ''), ' '), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(replace(checkouts, ',', ''), ' ') AS INTEGER) END AS n
  FROM v
), o AS (
  SELECT *, ROW_NUMBER() OVER w AS seq, LAG(checkouts) OVER w AS prev_text, LAG(n) OVER w AS prev_n
  FROM p
  WINDOW w AS (PARTITION BY {_RECORD} ORDER BY published_at, n NULLS FIRST, checkouts NULLS FIRST)
)
SELECT CAST(year(published_at) * 100 + month(published_at) AS INTEGER) AS release_period,
       CAST(SUM(copies) AS BIGINT) AS n_rows,
       COUNT(*) FILTER (WHERE seq > 1 AND checkouts IS DISTINCT FROM prev_text) AS n_revisions,
       CAST(COALESCE(SUM(n - prev_n) FILTER (WHERE seq > 1 AND checkouts IS DISTINCT FROM prev_text), 0) AS BIGINT)
         AS net_change,
       CAST(COALESCE(SUM(copies) FILTER (WHERE published_at >= CASE WHEN checkout_month BETWEEN 1 AND 12
            THEN make_date(checkout_year, checkout_month, 1) + INTERVAL 2 MONTH END), 0) AS BIGINT) AS n_late_rows
FROM o GROUP BY 1
"""

DIGITAL_TAKEOVER_BY_WORK_SQL = f"""
WITH {PARSED_EXPORT}, w AS (
  SELECT {work_key_sql("title")} AS work, checkout_year,
         COALESCE(SUM(n) FILTER (WHERE usage_class = 'Digital'), 0) AS d,
         COALESCE(SUM(n) FILTER (WHERE usage_class = 'Physical'), 0) AS p
  FROM parsed WHERE title IS NOT NULL AND title <> '<Unknown Title>' AND NOT starts_with(title, 'Uncataloged')
  GROUP BY 1, 2
)
SELECT work, MIN(checkout_year) AS first_year, MIN(checkout_year) FILTER (WHERE d > p) AS digital_lead_year,
       CAST(SUM(p) AS BIGINT) AS physical_checkouts, CAST(SUM(d) AS BIGINT) AS digital_checkouts
FROM w WHERE work IS NOT NULL GROUP BY 1
"""
