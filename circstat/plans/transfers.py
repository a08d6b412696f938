"""Moving idle copies to the branches that lend the record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circstat.sources.tables import collection_inventory, item_checkouts


def copy_transfer_plan(inventory: DataFrame, events: DataFrame, lookback_days: int = 365) -> DataFrame:
    """One row per copy to move from a branch where it idles to one that lends the record but holds none.

    A copy idles if its branch had no checkout of the record in the
    ``lookback_days`` before the latest report date. Wanting branches are
    served by their checkouts, most first, one copy each, while idle copies
    last. Events and holdings are summed per record and branch before they
    meet, so a record's lists are as long as the number of branches.
    """
    report_day = inventory.agg(F.max("report_date")).scalar()
    report_at = report_day.cast("timestamp_ntz")
    start = F.timestamp_add("DAY", F.lit(-lookback_days), report_at)
    lent = (
        events.where((F.col("checkout_at") >= start) & (F.col("checkout_at") < report_at))
        .select("event_id", "bib_id", "branch")
        .distinct()
        .groupBy("bib_id", "branch")
        .agg(F.count("*").alias("lent"))
    )
    held = inventory.where((F.col("report_date") == report_day) & (F.col("item_count") > 0))
    both = (
        lent.withColumn("copies", F.lit(0))
        .unionByName(held.select("bib_id", "branch", F.lit(0).cast("bigint").alias("lent"), F.col("item_count").alias("copies")))
        .groupBy("bib_id", "branch")
        .agg(F.sum("lent").alias("lent"), F.max("copies").alias("copies"))
    )
    wanting = F.when(F.col("copies") == 0, F.struct((-F.col("lent")).alias("rank"), F.col("branch")))
    idle = F.when(F.col("lent") == 0, F.struct("branch", "copies"))
    records = both.groupBy("bib_id").agg(
        F.sort_array(F.collect_list(wanting)).alias("wanting"), F.sort_array(F.collect_list(idle)).alias("idle")
    )
    # No branch needs to be named more often than there are branches that want a copy.
    givers = F.flatten(
        F.transform("idle", lambda b: F.array_repeat(b["branch"], F.least(b["copies"], F.size("wanting")).cast("int")))
    )
    moves = records.where((F.size("wanting") > 0) & (F.size("idle") > 0)).select(
        "bib_id", givers.alias("givers"), F.posexplode("wanting").alias("place", "to")
    )
    return moves.where(F.col("place") < F.size("givers")).select(
        "bib_id",
        F.col("to.branch").alias("to_branch"),
        F.get("givers", F.col("place")).alias("from_branch"),
        (-F.col("to.rank")).alias("n_checkouts"),
    )


def copy_transfer_plan_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copy_transfer_plan(collection_inventory(spark, tables_dir), item_checkouts(spark, tables_dir))


# --- reference SQL (DuckDB): every move but the giving branch, which is open --------

TRANSFERS_RECEIVED_SQL = """
WITH d AS (SELECT MAX(report_date) AS d FROM collection_inventory),
held AS (SELECT DISTINCT bib_id, branch, item_count FROM collection_inventory WHERE report_date = (SELECT d FROM d) AND item_count > 0),
lent AS (
  SELECT bib_id, branch, COUNT(DISTINCT event_id) AS n FROM item_checkouts
  WHERE checkout_at < (SELECT d FROM d) AND checkout_at >= (SELECT d FROM d) - INTERVAL 365 DAY GROUP BY 1, 2
),
idle AS (SELECT bib_id, SUM(item_count) AS copies FROM held ANTI JOIN lent USING (bib_id, branch) GROUP BY 1),
wanting AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY bib_id ORDER BY n DESC, branch) AS r FROM lent ANTI JOIN held USING (bib_id, branch)
)
SELECT bib_id, branch AS to_branch, n AS n_checkouts FROM wanting JOIN idle USING (bib_id) WHERE r <= copies
"""
