"""Physical checkout events: redelivery-free counts, timing, lateness, orphans, turnover.

Events may be delivered twice; copies share ``event_id`` and are identical,
so one row per ``event_id`` is the event. Timestamps carry no time zone and
are used as stored. A single bibliographic record can hold a large share of
all events, so every per-record step aggregates before it joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circstat.functions.periods import micros_between
from circstat.plans.holdings import dedupe_inventory
from circstat.sources.tables import EVENT_COLUMNS, catalog_titles, collection_inventory, item_checkouts

MICROS_PER_HOUR = 3_600_000_000


def dedupe_item_events(events: DataFrame, *columns: str) -> DataFrame:
    """One row per ``event_id`` with the given columns (default: all ten), unchanged.

    Copies of an event are identical, so a plain distinct finds them. It
    hashes rows instead of sorting them, and the fewer columns the cheaper.
    """
    return events.select(*(("event_id", *columns) if columns else EVENT_COLUMNS)).distinct()


def events_by_branch_month(events: DataFrame) -> DataFrame:
    """Checkouts, distinct copies and distinct records per branch and month."""
    unique = dedupe_item_events(events, "branch", "checkout_at", "item_barcode", "bib_id")
    return unique.groupBy(
        "branch",
        F.year("checkout_at").alias("checkout_year"),
        F.month("checkout_at").alias("checkout_month"),
    ).agg(
        F.count("*").alias("n_checkouts"),
        F.count_distinct("item_barcode").alias("n_items"),
        F.count_distinct("bib_id").alias("n_records"),
    )


def event_hour_weekday_profile(events: DataFrame) -> DataFrame:
    """Checkouts by day of week (1 = Monday) and hour, with each cell's share."""
    unique = dedupe_item_events(events, "checkout_at")
    cells = unique.groupBy(
        (F.weekday("checkout_at") + 1).cast("int").alias("weekday"),
        F.hour("checkout_at").cast("int").alias("hour"),
    ).agg(F.count("*").alias("n_checkouts"))
    # At most 7 x 24 cells, so a window over all of them is tiny.
    total = F.sum("n_checkouts").over(Window.partitionBy())
    return cells.withColumn("share", F.col("n_checkouts") / total)


def late_event_report(events: DataFrame, late_hours: int = 24) -> DataFrame:
    """Events per checkout month, how many arrived late, and the longest delay in hours."""
    unique = dedupe_item_events(events, "checkout_at", "received_at")
    delay = micros_between("checkout_at", "received_at")
    return unique.groupBy(
        F.year("checkout_at").alias("checkout_year"), F.month("checkout_at").alias("checkout_month")
    ).agg(
        F.count("*").alias("n_events"),
        F.count(F.when(delay > F.lit(late_hours * MICROS_PER_HOUR), 1)).alias("n_late"),
        (F.max(delay) / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


def orphan_event_records(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records named by events but missing from the catalog, with their events.

    Events are reduced to one row per record before the anti-join, so the
    join never sees the event volume of a hot record.
    """
    per_record = dedupe_item_events(events, "bib_id", "checkout_at").groupBy("bib_id").agg(
        F.count("*").alias("n_events"),
        F.min("checkout_at").alias("first_checkout_at"),
        F.max("checkout_at").alias("last_checkout_at"),
    )
    return per_record.join(catalog.select("bib_id"), "bib_id", "left_anti")


def item_turnover_by_type(events: DataFrame, inventory: DataFrame) -> DataFrame:
    """Yearly checkouts per copy held, by item type.

    Copies held are the year's summed counts of a type divided by the
    number of report dates in that year across the whole inventory.
    """
    held = dedupe_inventory(inventory, "item_type", "item_count").withColumn("year", F.year("report_date"))
    dates = held.groupBy("year").agg(F.count_distinct("report_date").alias("n_dates"))
    copies = held.groupBy("year", "item_type").agg(F.sum("item_count").alias("copies"))
    borrowed = (
        dedupe_item_events(events.where(F.col("item_type").isNotNull()), "item_type", "checkout_at")
        .groupBy(F.year("checkout_at").alias("year"), "item_type")
        .agg(F.count("*").alias("n_checkouts"))
    )
    joined = copies.join(dates, "year").join(borrowed, ["year", "item_type"], "left")
    avg = F.coalesce(F.col("copies"), F.lit(0)) / F.col("n_dates")
    return joined.select(
        F.col("year").cast("int").alias("year"),
        "item_type",
        F.coalesce("n_checkouts", F.lit(0)).cast("bigint").alias("n_checkouts"),
        avg.alias("avg_copies"),
        F.try_divide(F.coalesce("n_checkouts", F.lit(0)).cast("double"), avg).alias("turnover"),
    )


def idle_holdings(inventory: DataFrame, events: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Holdings on the latest report date that nobody at that branch borrowed in the year before.

    Events are first reduced to one row per (record, branch) with the last
    checkout before the report date; only then are they joined to the
    holdings. A redelivered event does not change a maximum.
    """
    held = dedupe_inventory(inventory, "item_count")
    report_day = inventory.agg(F.max("report_date")).scalar()
    report_at = report_day.cast("timestamp_ntz")
    window_start = F.timestamp_add("DAY", F.lit(-lookback_days), report_at)
    on_shelf = held.where((F.col("report_date") == report_day) & (F.col("item_count") > 0)).select(
        "bib_id", "branch", "item_count"
    )
    usage = events.where(F.col("checkout_at") < report_at).groupBy("bib_id", "branch").agg(
        F.max("checkout_at").alias("last_checkout_at")
    )
    joined = on_shelf.join(usage, ["bib_id", "branch"], "left")
    unused = F.col("last_checkout_at").isNull() | (F.col("last_checkout_at") < window_start)
    return joined.where(unused).select("bib_id", "branch", "item_count", "last_checkout_at")


# --- jobs over a data folder -------------------------------------------------


def dedupe_item_events_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_item_events(item_checkouts(spark, tables_dir))


def events_by_branch_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events_by_branch_month(item_checkouts(spark, tables_dir))


def event_hour_weekday_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_hour_weekday_profile(item_checkouts(spark, tables_dir))


def late_event_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_event_report(item_checkouts(spark, tables_dir))


def orphan_event_records_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_event_records(item_checkouts(spark, tables_dir), catalog_titles(spark, tables_dir))


def item_turnover_by_type_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_turnover_by_type(item_checkouts(spark, tables_dir), collection_inventory(spark, tables_dir))


def idle_holdings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return idle_holdings(collection_inventory(spark, tables_dir), item_checkouts(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------

_UNIQUE_EVENTS = "ev AS (SELECT DISTINCT * FROM item_checkouts)"
_UNIQUE_INVENTORY = "inv AS (SELECT DISTINCT * FROM collection_inventory)"

DEDUPE_ITEM_EVENTS_SQL = "SELECT DISTINCT * FROM item_checkouts"

EVENTS_BY_BRANCH_MONTH_SQL = f"""
WITH {_UNIQUE_EVENTS}
SELECT branch, CAST(year(checkout_at) AS INTEGER) AS checkout_year, CAST(month(checkout_at) AS INTEGER) AS checkout_month,
       COUNT(*) AS n_checkouts, COUNT(DISTINCT item_barcode) AS n_items, COUNT(DISTINCT bib_id) AS n_records
FROM ev GROUP BY 1, 2, 3
"""

EVENT_HOUR_WEEKDAY_PROFILE_SQL = f"""
WITH {_UNIQUE_EVENTS}
SELECT CAST(isodow(checkout_at) AS INTEGER) AS weekday, CAST(hour(checkout_at) AS INTEGER) AS hour,
       COUNT(*) AS n_checkouts, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM ev GROUP BY 1, 2
"""

LATE_EVENT_REPORT_SQL = f"""
WITH {_UNIQUE_EVENTS}
SELECT CAST(year(checkout_at) AS INTEGER) AS checkout_year, CAST(month(checkout_at) AS INTEGER) AS checkout_month,
       COUNT(*) AS n_events,
       COUNT(*) FILTER (WHERE date_diff('microsecond', checkout_at, received_at) > 24 * 3600000000) AS n_late,
       MAX(date_diff('microsecond', checkout_at, received_at)) / 3600000000.0 AS max_delay_hours
FROM ev GROUP BY 1, 2
"""

ORPHAN_EVENT_RECORDS_SQL = f"""
WITH {_UNIQUE_EVENTS}
SELECT bib_id, COUNT(*) AS n_events, MIN(checkout_at) AS first_checkout_at, MAX(checkout_at) AS last_checkout_at
FROM ev WHERE bib_id NOT IN (SELECT bib_id FROM catalog_titles) GROUP BY 1
"""

ITEM_TURNOVER_BY_TYPE_SQL = f"""
WITH {_UNIQUE_EVENTS}, {_UNIQUE_INVENTORY},
dates AS (SELECT year(report_date) AS year, COUNT(DISTINCT report_date) AS n_dates FROM inv GROUP BY 1),
copies AS (SELECT year(report_date) AS year, item_type, SUM(item_count) AS copies FROM inv GROUP BY 1, 2),
borrowed AS (SELECT year(checkout_at) AS year, item_type, COUNT(*) AS n FROM ev WHERE item_type IS NOT NULL GROUP BY 1, 2)
SELECT CAST(c.year AS INTEGER) AS year, c.item_type, COALESCE(b.n, 0) AS n_checkouts,
       COALESCE(c.copies, 0) / d.n_dates AS avg_copies,
       CASE WHEN COALESCE(c.copies, 0) <> 0 THEN COALESCE(b.n, 0) / (COALESCE(c.copies, 0) / d.n_dates) END AS turnover
FROM copies c JOIN dates d USING (year) LEFT JOIN borrowed b ON b.year = c.year AND b.item_type = c.item_type
"""

IDLE_HOLDINGS_SQL = f"""
WITH {_UNIQUE_EVENTS}, {_UNIQUE_INVENTORY},
r AS (SELECT CAST(MAX(report_date) AS TIMESTAMP) AS r FROM inv),
shelf AS (SELECT bib_id, branch, item_count FROM inv WHERE report_date = (SELECT CAST(r AS DATE) FROM r) AND item_count > 0)
SELECT s.bib_id, s.branch, s.item_count,
       (SELECT MAX(checkout_at) FROM ev WHERE ev.bib_id = s.bib_id AND ev.branch = s.branch
          AND checkout_at < (SELECT r FROM r)) AS last_checkout_at
FROM shelf s
WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.bib_id = s.bib_id AND ev.branch = s.branch
                    AND checkout_at >= (SELECT r FROM r) - INTERVAL 365 DAY AND checkout_at < (SELECT r FROM r))
"""
