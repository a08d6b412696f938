"""Forecast, seasonal profiles, work totals and reconciliation."""

from __future__ import annotations

import pytest
from circstat.plans import works
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_work_totals(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(works.work_level_totals_from_tables(spark, tables), duck(tables, works.WORK_LEVEL_TOTALS_SQL))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_reconcile(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(works.reconcile_events_with_export_from_tables(spark, tables),
                duck(tables, works.RECONCILE_EVENTS_WITH_EXPORT_SQL))
