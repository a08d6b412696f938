"""Trend analyses against their reference SQL, plus the laws between them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from circstat.plans import trends
from tests.compare import assert_same, duck

CASES = [
    ("material_by_year", trends.material_by_year_from_tables, trends.MATERIAL_BY_YEAR_SQL),
    ("material_by_month", trends.material_by_month_from_tables, trends.MATERIAL_BY_MONTH_SQL),
    ("material_share_by_year", trends.material_share_by_year_from_tables, trends.MATERIAL_SHARE_BY_YEAR_SQL),
    ("material_share_by_month", trends.material_share_by_month_from_tables, trends.MATERIAL_SHARE_BY_MONTH_SQL),
    ("years_covered", trends.years_covered_from_tables, trends.YEARS_COVERED_SQL),
    ("material_mix_trends", trends.material_mix_trends_from_tables, trends.MATERIAL_MIX_TRENDS_SQL),
    ("material_year_pivot", trends.material_year_pivot_from_tables, trends.MATERIAL_YEAR_PIVOT_SQL),
    ("material_yoy_change", trends.material_yoy_change_from_tables, trends.MATERIAL_YOY_CHANGE_SQL),
    ("material_rank_by_year", trends.material_rank_by_year_from_tables, trends.MATERIAL_RANK_BY_YEAR_SQL),
    ("monthly_total_series", trends.monthly_total_series_from_tables, trends.MONTHLY_TOTAL_SERIES_SQL),
    ("material_moving_average", trends.material_moving_average_from_tables, trends.MATERIAL_MOVING_AVERAGE_SQL),
    ("monthly_pattern_strength", trends.monthly_pattern_strength_from_tables, trends.MONTHLY_PATTERN_STRENGTH_SQL),
    ("material_share_trend_fit", trends.material_share_trend_fit_from_tables, trends.MATERIAL_SHARE_TREND_FIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables, sql), rel=1e-6)


def test_year_and_month_totals_agree(spark, odd_dir):
    by_year = trends.material_by_year_from_tables(spark, odd_dir).agg(F.sum("total_checkouts")).first()[0]
    by_month = trends.material_by_month_from_tables(spark, odd_dir).agg(F.sum("total_checkouts")).first()[0]
    assert by_year == by_month


def test_kept_pct_sums_to_about_100(spark, sf001):
    mix = trends.material_share_by_year_from_tables(spark, sf001)
    for row in mix.groupBy("checkout_year").agg(F.sum("kept_pct").alias("s")).collect():
        assert abs(row.s - 100.0) < 0.5
