"""A hot record holding about a third of all rows keeps every answer exact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from circstat.plans import titles, totals
from circstat.sources.tables import EXPORT_COLUMNS, monthly_checkouts

HOT_TITLE = "Hot Title For Skew"


@pytest.fixture(scope="module")
def skewed(spark, sf001):
    base = monthly_checkouts(spark, sf001).select(*EXPORT_COLUMNS)
    n = 30_000
    # Made-up releases of one record: the same month re-released n times with rising counts.
    hot = spark.range(n).select(
        F.lit("Physical").alias("usage_class"), F.lit("CIRC").alias("checkout_type"),
        F.lit("BOOK").alias("material_type"), F.lit(2015).alias("checkout_year"), F.lit(3).alias("checkout_month"),
        F.format_number(F.col("id"), 0).alias("checkouts"), F.lit(HOT_TITLE).alias("title"),
        F.lit(None).cast("string").alias("isbn"), F.lit(None).cast("string").alias("creator"),
        F.lit(None).cast("string").alias("subjects"), F.lit(None).cast("string").alias("publisher"),
        F.lit(None).cast("string").alias("publication_year"),
        F.timestamp_add("SECOND", F.col("id"), F.lit("2015-04-01 00:00:00").cast("timestamp_ntz")).alias("published_at"),
    )
    return base.unionByName(hot).repartition(8), n


def test_totals_with_a_hot_title(skewed):
    df, n = skewed
    top = totals.top_titles(df, "BOOK", 1).first()
    assert (top.title, top.total_checkouts) == (HOT_TITLE, n * (n - 1) // 2)
    running = titles.title_running_totals(df).where(F.col("title") == HOT_TITLE).collect()
    assert [(r.total_checkouts, r.running_total) for r in running] == [(n * (n - 1) // 2, n * (n - 1) // 2)]
