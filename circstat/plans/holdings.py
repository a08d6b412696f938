"""Holdings snapshots: current holdings, changes, collection size, stored load.

A snapshot row says how many copies of a record a branch held on a report
date. Exact repeats occur; (report_date, bib_id, branch) identifies a row and
its copies are identical. A (record, branch) pair spans at most one row per
report month, so per-pair windows stay small whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circstat.sources.store import job_folder, keep_latest, merge_into, publish_tables
from circstat.sources.tables import INVENTORY_COLUMNS, collection_inventory

INVENTORY_KEY = ("report_date", "bib_id", "branch")


def dedupe_inventory(inventory: DataFrame, *columns: str) -> DataFrame:
    """One row per (report_date, bib_id, branch) with the given other columns; copies of a key are identical."""
    return inventory.select(*INVENTORY_KEY, *columns).distinct()


def latest_holdings(inventory: DataFrame) -> DataFrame:
    """For each (record, branch) the most recent snapshot row, zero counts included."""
    cols = ["report_date", "item_type", "collection", "floating_item", "item_count"]
    latest = inventory.groupBy("bib_id", "branch").agg(
        F.max(F.struct(*cols)).alias("last")
    )
    return latest.select(
        F.col("last.report_date").alias("report_date"),
        "bib_id",
        F.col("last.item_type").alias("item_type"),
        F.col("last.collection").alias("collection"),
        "branch",
        F.col("last.floating_item").alias("floating_item"),
        F.col("last.item_count").alias("item_count"),
    )


def holdings_changes(inventory: DataFrame) -> DataFrame:
    """Every change in copies held between consecutive snapshots of a (record, branch)."""
    w = Window.partitionBy("bib_id", "branch").orderBy("report_date")
    rows = dedupe_inventory(inventory, "item_count").select(
        "report_date", "bib_id", "branch", "item_count",
        F.lag("item_count").over(w).alias("prev_count"),
        F.row_number().over(w).alias("seq"),
    )
    changed = (F.col("seq") > 1) & ~F.col("item_count").eqNullSafe(F.col("prev_count"))
    return rows.where(changed).select(
        "report_date", "bib_id", "branch", "prev_count", "item_count",
        (F.col("item_count") - F.col("prev_count")).alias("delta"),
    )


def holdings_by_branch_month(inventory: DataFrame) -> DataFrame:
    """Copies, records and floating rows per branch and report date."""
    return dedupe_inventory(inventory, "item_count", "floating_item").groupBy("branch", "report_date").agg(
        F.coalesce(F.sum("item_count"), F.lit(0)).cast("bigint").alias("n_copies"),
        F.count("*").alias("n_records"),
        F.count(F.when(F.col("floating_item") == F.lit("Floating"), 1)).alias("n_floating"),
    )


def holdings_periods(inventory: DataFrame) -> DataFrame:
    """Periods of successive report dates on which a branch reported a record with the same values.

    Report dates are numbered over the whole inventory; within a period, the
    number less the row's place among equal rows stays the same. A date on
    which the pair is missing therefore ends its period.
    """
    values = ["bib_id", "branch", "item_type", "collection", "floating_item", "item_count"]
    # One row per report date, however large the inventory.
    dates = inventory.select("report_date").distinct().withColumn("nth", F.row_number().over(Window.orderBy("report_date")))
    rows = inventory.select(*INVENTORY_COLUMNS).distinct().join(dates, "report_date")
    place = F.row_number().over(Window.partitionBy(*values).orderBy("nth"))
    periods = rows.withColumn("run", F.col("nth") - place).groupBy(*values, "run").agg(
        F.min("report_date").alias("valid_from"), F.max("report_date").alias("valid_to"), F.count("*").alias("n_reports")
    )
    return periods.select(
        "bib_id", "branch", "valid_from", "valid_to", "item_type", "collection", "floating_item", "item_count", "n_reports"
    )


def inventory_snapshot_load(spark: SparkSession, inventory: DataFrame, store_path: str) -> DataFrame:
    """Upsert snapshots into the stored table keyed by (report_date, bib_id, branch).

    The table is partitioned by report date; loading the same snapshot again
    rewrites identical rows, so the stored content does not change.
    """
    return merge_into(
        spark,
        inventory.select(*INVENTORY_COLUMNS),
        store_path,
        "report_date",
        keep_latest(list(INVENTORY_KEY), []),
    ).select(*INVENTORY_COLUMNS)


# --- jobs over a data folder -------------------------------------------------


def latest_holdings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_holdings(collection_inventory(spark, tables_dir))


def holdings_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings_changes(collection_inventory(spark, tables_dir))


def holdings_by_branch_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings_by_branch_month(collection_inventory(spark, tables_dir))


def holdings_periods_from_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the periods under ``out_dir`` and return them; the same snapshots give the same table again."""
    tables = {"periods": holdings_periods(collection_inventory(spark, tables_dir))}
    return publish_tables(tables, out_dir or job_folder(spark, "holdings_periods", tables_dir))["periods"]


def inventory_snapshot_load_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = job_folder(spark, "holdings_snapshots", tables_dir)
    return inventory_snapshot_load(spark, collection_inventory(spark, tables_dir), store)


# --- reference SQL (DuckDB) ---------------------------------------------------

_UNIQUE_INVENTORY = "inv AS (SELECT DISTINCT * FROM collection_inventory)"

LATEST_HOLDINGS_SQL = f"""
WITH {_UNIQUE_INVENTORY}
SELECT report_date, bib_id, item_type, collection, branch, floating_item, item_count FROM inv
QUALIFY ROW_NUMBER() OVER (PARTITION BY bib_id, branch ORDER BY report_date DESC) = 1
"""

HOLDINGS_CHANGES_SQL = f"""
WITH {_UNIQUE_INVENTORY}, s AS (
  SELECT report_date, bib_id, branch, item_count,
         LAG(item_count) OVER (PARTITION BY bib_id, branch ORDER BY report_date) AS prev_count,
         ROW_NUMBER() OVER (PARTITION BY bib_id, branch ORDER BY report_date) AS seq
  FROM inv
)
SELECT report_date, bib_id, branch, prev_count, item_count, item_count - prev_count AS delta
FROM s WHERE seq > 1 AND item_count IS DISTINCT FROM prev_count
"""

HOLDINGS_BY_BRANCH_MONTH_SQL = f"""
WITH {_UNIQUE_INVENTORY}
SELECT branch, report_date, CAST(COALESCE(SUM(item_count), 0) AS BIGINT) AS n_copies,
       COUNT(DISTINCT bib_id) AS n_records, COUNT(*) FILTER (WHERE floating_item = 'Floating') AS n_floating
FROM inv GROUP BY 1, 2
"""

INVENTORY_SNAPSHOT_LOAD_SQL = "SELECT DISTINCT * FROM collection_inventory"

HOLDINGS_PERIODS_SQL = f"""
WITH {_UNIQUE_INVENTORY}, d AS (
  SELECT report_date, ROW_NUMBER() OVER (ORDER BY report_date) AS nth FROM (SELECT DISTINCT report_date FROM inv)
), s AS (
  SELECT *, LAG(nth) OVER w AS before, LAG((item_type, collection, floating_item, item_count)) OVER w AS old
  FROM inv JOIN d USING (report_date) WINDOW w AS (PARTITION BY bib_id, branch ORDER BY report_date)
), p AS (
  SELECT *, SUM(CASE WHEN before = nth - 1 AND old IS NOT DISTINCT FROM (item_type, collection, floating_item, item_count) THEN 0 ELSE 1 END)
            OVER (PARTITION BY bib_id, branch ORDER BY report_date) AS period FROM s
)
SELECT bib_id, branch, MIN(report_date) AS valid_from, MAX(report_date) AS valid_to, ANY_VALUE(item_type) AS item_type,
       ANY_VALUE(collection) AS collection, ANY_VALUE(floating_item) AS floating_item, ANY_VALUE(item_count) AS item_count,
       COUNT(*) AS n_reports
FROM p GROUP BY bib_id, branch, period
"""
