"""Physical plans: one scan of the fact table where promised, no Python in the plan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from circstat.plans import events, holdings, lifecycle, seasonality, totals, trends
from circstat.sources.tables import collection_inventory, item_checkouts, monthly_checkouts

# Seasonal titles that the test tables are known to contain.
PHRASES = ["A Snowfall for Pip", "It's Lantern Night, Little Owl"]


def _final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    final = text.split("== Initial Plan ==")[0]
    return final


def _formatted(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _formatted(trends.material_by_year(monthly_checkouts(spark, sf001)))
    assert "GreaterThanOrEqual(checkout_year,2005)" in plan and "LessThanOrEqual(checkout_year,2025)" in plan
    assert "ReadSchema: struct<material_type:string,checkout_year:int,checkouts:string>" in plan
    seasonal = _formatted(seasonality.title_seasonality(monthly_checkouts(spark, sf001), PHRASES))
    assert "In(material_type, [BOOK,VIDEODISC])" in seasonal
    assert "StringContains(title,A Snowfall for Pip)" in seasonal
    statement = _formatted(seasonality.title_seasonality_sql(spark, monthly_checkouts(spark, sf001), PHRASES))
    assert "In(material_type, [BOOK,VIDEODISC])" in statement
    assert "StringContains(title,A Snowfall for Pip)" in statement


def test_events_are_filtered_first_and_never_sorted(spark, sf001):
    stock, lent = collection_inventory(spark, sf001), item_checkouts(spark, sf001)
    balance = _formatted(lifecycle.branch_collection_balance(stock, lent))
    assert re.search(r"PushedFilters: \[[^\]]*(IsNotNull\(checkout_at\)|checkout_at)", balance), balance
    for frame in (events.dedupe_item_events(lent), events.events_by_branch_month(lent), holdings.holdings_changes(stock)):
        assert "SortAggregate" not in _final_plan(frame)


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    plan = _final_plan(totals.top_titles_by_year(monthly_checkouts(spark, sf001)))
    assert "WindowGroupLimit" in plan


def test_global_top_k_is_not_a_full_sort(spark, sf001):
    df = totals.top_titles(monthly_checkouts(spark, sf001))
    df.collect()
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().executedPlan().toString()
