"""Phrase matching and seasonality against reference SQL; DataFrame equals SQL."""

from __future__ import annotations

import pytest

from circstat.plans import seasonality
from circstat.sources.tables import monthly_checkouts
from tests.compare import assert_same, duck

# Seasonal titles that the test tables are known to contain.
PHRASES = ["A Snowfall for Pip", "It's Lantern Night, Little Owl"]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_match_counts(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = seasonality.title_match_counts_from_tables(spark, tables, PHRASES)
    assert_same(got, duck(tables, seasonality.title_match_counts_sql(PHRASES)))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_seasonality_both_ways(spark, request, folder):
    tables = request.getfixturevalue(folder)
    expected = duck(tables, seasonality.title_seasonality_reference_sql(PHRASES))
    assert_same(seasonality.title_seasonality_from_tables(spark, tables, PHRASES), expected)
    assert_same(seasonality.title_seasonality_sql_from_tables(spark, tables, PHRASES), expected)


def test_phrases_with_wildcards_and_quotes(spark):
    # Made-up titles: wildcard characters and quotes must match literally.
    rows = [("100% Pure_Fun", "BOOK", 2010, 1, "3"), ("100X PureYFun", "BOOK", 2010, 1, "4"),
            ('Say "Hi", Bob.', "VIDEODISC", 2010, 2, "1,000"), ("a\\b", "BOOK", 2011, 3, "2")]
    df = spark.createDataFrame(rows, "title string, material_type string, checkout_year int, "
                                     "checkout_month int, checkouts string")
    phrases = ["100% Pure_", 'Say "Hi", Bob.', "a\\b", "nothing"]
    counts = {r.phrase: r.n_rows for r in seasonality.title_match_counts(df, phrases).collect()}
    assert counts == {"100% Pure_": 1, 'Say "Hi", Bob.': 1, "a\\b": 1, "nothing": 0}
    a = sorted(seasonality.title_seasonality(df, phrases).collect())
    b = sorted(seasonality.title_seasonality_sql(spark, df, phrases).collect())
    assert a == b == sorted([("100% Pure_", 1, 3), ('Say "Hi", Bob.', 2, 1000), ("a\\b", 3, 2)])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_peak_month(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(seasonality.title_peak_month_from_tables(spark, tables), duck(tables, seasonality.TITLE_PEAK_MONTH_SQL))


def test_holiday_report_parts_agree(spark, sf001):
    report = seasonality.holiday_title_seasonality(spark, monthly_checkouts(spark, sf001), PHRASES)
    assert sorted(report["seasonality"].collect()) == sorted(report["seasonality_sql"].collect())
    assert report["match_counts"].count() == 2
