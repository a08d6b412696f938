"""Event stream and holdings analyses against their reference SQL."""

from __future__ import annotations

import pytest

from circstat.plans import events, holdings
from circstat.sources.tables import collection_inventory
from tests.compare import assert_same, duck

CASES = [
    ("dedupe_item_events", events.dedupe_item_events_from_tables, events.DEDUPE_ITEM_EVENTS_SQL),
    ("events_by_branch_month", events.events_by_branch_month_from_tables, events.EVENTS_BY_BRANCH_MONTH_SQL),
    ("event_hour_weekday_profile", events.event_hour_weekday_profile_from_tables,
     events.EVENT_HOUR_WEEKDAY_PROFILE_SQL),
    ("late_event_report", events.late_event_report_from_tables, events.LATE_EVENT_REPORT_SQL),
    ("orphan_event_records", events.orphan_event_records_from_tables, events.ORPHAN_EVENT_RECORDS_SQL),
    ("item_turnover_by_type", events.item_turnover_by_type_from_tables, events.ITEM_TURNOVER_BY_TYPE_SQL),
    ("idle_holdings", events.idle_holdings_from_tables, events.IDLE_HOLDINGS_SQL),
    ("latest_holdings", holdings.latest_holdings_from_tables, holdings.LATEST_HOLDINGS_SQL),
    ("holdings_changes", holdings.holdings_changes_from_tables, holdings.HOLDINGS_CHANGES_SQL),
    ("holdings_by_branch_month", holdings.holdings_by_branch_month_from_tables, holdings.HOLDINGS_BY_BRANCH_MONTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables, sql), rel=1e-9)


def test_snapshot_load_is_idempotent(spark, odd_dir, scratch):
    inventory = collection_inventory(spark, odd_dir)
    store = f"{scratch}/holdings"
    first = holdings.inventory_snapshot_load(spark, inventory, store)
    assert_same(first, duck(odd_dir, holdings.INVENTORY_SNAPSHOT_LOAD_SQL))
    again = holdings.inventory_snapshot_load(spark, inventory.where("report_date >= '2020-01-01'"), store)
    assert_same(again, duck(odd_dir, holdings.INVENTORY_SNAPSHOT_LOAD_SQL))
