"""Demand by title, copy transfers, the split export and the stored reports."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from circstat.plans import  reports, title_store, transfers, works
from circstat.sources.tables import EXPORT_COLUMNS, collection_inventory, monthly_checkouts
from tests.compare import assert_same, duck

# Seasonal titles that the test tables are known to contain.
PHRASES = ("A Snowfall for Pip", "It's Lantern Night, Little Owl")


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_transfers(spark, request, folder):
    tables = request.getfixturevalue(folder)
    plan = transfers.copy_transfer_plan_from_tables(spark, tables)
    assert_same(plan.drop("from_branch"), duck(tables, transfers.TRANSFERS_RECEIVED_SQL))
    inventory = collection_inventory(spark, tables).distinct()
    last = inventory.agg(F.max("report_date")).first()[0]
    held = {(r.bib_id, r.branch): r.item_count or 0 for r in inventory.where(F.col("report_date") == last).collect()}
    given = Counter((r.bib_id, r.from_branch) for r in plan.collect())
    assert all(n <= held[branch] for branch, n in given.items())


@pytest.mark.parametrize("hash_bits", [63, 5])
def test_split_export_joins_back(spark, odd_dir, hash_bits):
    export = monthly_checkouts(spark, odd_dir)
    titles, facts = title_store.split_titles_and_facts(export, hash_bits)
    assert_same(titles.drop("title_id"), duck(odd_dir, title_store.SPLIT_EXPORT_TITLES_SQL))
    ids = [r.title_id for r in titles.collect()]
    assert len(set(ids)) == len(ids) and None not in ids
    whole = facts.join(titles, "title_id").select(*EXPORT_COLUMNS)
    assert whole.exceptAll(export).count() == 0 and export.exceptAll(whole).count() == 0


SIDE_TABLES = {
    "basic_statistics_report": {"summary", "top_titles", "totals_by_material", "main_material_totals", "text_range"},
    "holiday_title_seasonality": {"seasonality", "match_counts", "seasonality_sql"},
    "material_mix_trends": {"mix", "years_covered"},
}


def test_reconciliation_lists_true_mismatches_only(spark):
    # Made up: one corrected count, one event without a catalog record, one export row without a title.
    at = datetime(2020, 5, 3, 10)
    export = spark.createDataFrame(
        [("Physical", "H", "BOOK", 2020, 5, n, title, None, None, None, None, None, datetime(2020, month, 1))
         for n, title, month in [("9", "Right", 6), ("2", "Right", 7), ("1", None, 6)]],
        ", ".join(f"{c} {'int' if c in ('checkout_year', 'checkout_month') else 'timestamp_ntz' if c == 'published_at' else 'string'}"
                  for c in EXPORT_COLUMNS),
    )
    events = spark.createDataFrame([("a", 1, at), ("b", 1, at), ("b", 1, at), ("c", 7, at)],
                                   "event_id string, bib_id bigint, checkout_at timestamp_ntz")
    catalog = spark.createDataFrame([(1, "Right / Somebody.")], "bib_id bigint, title string")
    found = works.reconcile_events_with_export(events, export, catalog).collect()
    assert {(r.work_key, r.event_checkouts, r.export_checkouts, r.present_in) for r in found} == {
        (None, 0, 1, "export_only"), (None, 1, 0, "events_only")
    }
