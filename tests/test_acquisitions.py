"""Purchase plans, demand of new titles, doubly licensed titles, holdings periods and restored titles against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from circstat.plans import holdings
from circstat.plans.holdings import holdings_periods
from circstat.sources.tables import collection_inventory


def test_periods_give_the_inventory_again(spark, odd_dir):
    inventory = collection_inventory(spark, odd_dir).distinct()
    dates = inventory.select("report_date").distinct()
    periods = holdings_periods(inventory)
    listed = periods.join(dates, F.col("report_date").between(F.col("valid_from"), F.col("valid_to"))).select(inventory.columns)
    assert listed.exceptAll(inventory).count() == 0 and inventory.exceptAll(listed).count() == 0


def made_up_export(spark, first_year):
    """Made-up titles of one format that start one after the other, a third of them in the last eleven months.

    ``first_year`` is a column of the checkouts in a title's first twelve
    months, all of them in its first month. A quarter has the heading Comets.
    """
    titles = spark.range(3000).select(
        F.concat(F.lit("Title "), "id").alias("title"),
        F.when(F.col("id") % 3 == 0, 121 + F.col("id") % 11).otherwise(F.col("id") % 120).alias("at"),
        F.when(F.xxhash64("id") % 4 == 0, "Comets, Stars").otherwise("Stars").alias("subjects"),
        F.concat(F.lit("Creator "), F.pmod(F.xxhash64("id"), F.lit(700))).alias("creator"),
    )
    return titles.select(
        F.lit("Digital").alias("usage_class"), F.lit("VENDOR").alias("checkout_type"), F.lit("EBOOK").alias("material_type"),
        (2010 + F.floor(F.col("at") / 12)).cast("int").alias("checkout_year"), (F.col("at") % 12 + 1).cast("int").alias("checkout_month"),
        first_year.cast("int").cast("string").alias("checkouts"), "title", F.lit(None).cast("string").alias("isbn"), "creator", "subjects",
        F.lit("A Press").alias("publisher"), F.lit("2012.").alias("publication_year"), F.to_timestamp_ntz(F.lit("2022-01-01 00:00:00")).alias("published_at"),
    )
