"""Profiles, totals and rankings against their reference SQL, plus laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from circstat.plans import profile, totals
from tests.compare import assert_same, duck

CASES = [
    ("row_count", profile.row_count_from_tables, profile.ROW_COUNT_SQL),
    ("year_range", profile.year_range_from_tables, profile.YEAR_RANGE_SQL),
    ("checkout_range", profile.checkout_range_from_tables, profile.CHECKOUT_RANGE_SQL),
    ("material_type_count", profile.material_type_count_from_tables, profile.MATERIAL_TYPE_COUNT_SQL),
    ("column_profile", profile.column_profile_from_tables, profile.COLUMN_PROFILE_SQL),
    ("basic_statistics_report", profile.basic_statistics_report_from_tables, profile.BASIC_STATISTICS_REPORT_SQL),
    ("totals_by_material", totals.totals_by_material_from_tables, totals.TOTALS_BY_MATERIAL_SQL),
    ("main_material_totals", totals.main_material_totals_from_tables, totals.MAIN_MATERIAL_TOTALS_SQL),
    ("uncataloged_share", totals.uncataloged_share_from_tables, totals.UNCATALOGED_SHARE_SQL),
    ("placeholder_share_by_year", totals.placeholder_share_by_year_from_tables, totals.PLACEHOLDER_SHARE_BY_YEAR_SQL),
    ("top_titles", totals.top_titles_from_tables, totals.TOP_TITLES_SQL),
    ("top_titles_by_year", totals.top_titles_by_year_from_tables, totals.TOP_TITLES_BY_YEAR_SQL),
    ("top_creators", totals.top_creators_from_tables, totals.TOP_CREATORS_SQL),
    ("grouping_sets_totals", totals.grouping_sets_totals_from_tables, totals.GROUPING_SETS_TOTALS_SQL),
    ("checkout_count_histogram", totals.checkout_count_histogram_from_tables, totals.CHECKOUT_COUNT_HISTOGRAM_SQL),
    ("format_group_totals", totals.format_group_totals_from_tables, totals.FORMAT_GROUP_TOTALS_SQL),
    ("unknown_material_codes", totals.unknown_material_codes_from_tables, totals.UNKNOWN_MATERIAL_CODES_SQL),
    ("digital_share_by_year", totals.digital_share_by_year_from_tables, totals.DIGITAL_SHARE_BY_YEAR_SQL),
    ("checkouts_by_channel_year", totals.checkouts_by_channel_year_from_tables, totals.CHECKOUTS_BY_CHANNEL_YEAR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables, sql), rel=1e-9)


def test_main_totals_conserve_the_grand_total(spark, odd_dir):
    grand = totals.uncataloged_share_from_tables(spark, odd_dir).first().total_checkouts
    main = totals.main_material_totals_from_tables(spark, odd_dir).agg(F.sum("total_checkouts")).first()[0]
    by_format = totals.totals_by_material_from_tables(spark, odd_dir).agg(F.sum("total_checkouts")).first()[0]
    assert grand == main == by_format


def test_report_side_tables(spark, sf001):
    from circstat.sources.tables import monthly_checkouts

    report = profile.basic_statistics(monthly_checkouts(spark, sf001))
    assert set(report) == {"summary", "top_titles", "totals_by_material", "main_material_totals", "text_range"}
    assert report["top_titles"].count() == 5
    rng = profile.checkout_range_from_tables(spark, sf001).first()
    assert report["text_range"].first().asDict() == {"min_text": rng.min_text, "max_text": rng.max_text}


def test_approximate_column_profile_is_close(spark, sf001):
    from circstat.sources.tables import monthly_checkouts

    export = monthly_checkouts(spark, sf001)
    exact = {r.column_name: r for r in profile.column_profile(export).collect()}
    approx = {r.column_name: r for r in profile.column_profile(export, approximate=True).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert (a.n_rows, a.n_null, a.min_length, a.max_length) == (e.n_rows, e.n_null, e.min_length, e.max_length)
        assert abs(a.n_distinct - e.n_distinct) <= max(2, 0.05 * e.n_distinct)
