"""Title and catalog analyses: reference SQL, brute force and tolerance checks."""

from __future__ import annotations

import math
import shutil

import pytest
from pyspark.sql import functions as F

from circstat.functions.counts import counted
from circstat.plans import catalog, titles
from circstat.sources.tables import monthly_checkouts
from tests.compare import assert_same, duck

CASES = [
    ("title_running_totals", titles.title_running_totals_from_tables, titles.TITLE_RUNNING_TOTALS_SQL),
    ("title_active_span", titles.title_active_span_from_tables, titles.TITLE_ACTIVE_SPAN_SQL),
    ("new_titles_by_year", titles.new_titles_by_year_from_tables, titles.NEW_TITLES_BY_YEAR_SQL),
    ("heavy_hitter_titles", titles.heavy_hitter_titles_from_tables, titles.HEAVY_HITTER_TITLES_SQL),
    ("isbn_totals", catalog.isbn_totals_from_tables, catalog.ISBN_TOTALS_SQL),
    ("subject_totals", catalog.subject_totals_from_tables, catalog.SUBJECT_TOTALS_SQL),
    ("catalog_match_rate", catalog.catalog_match_rate_from_tables, catalog.CATALOG_MATCH_RATE_SQL),
    ("catalog_record_checkouts", catalog.catalog_record_checkouts_from_tables, catalog.CATALOG_RECORD_CHECKOUTS_SQL),
    ("checkouts_by_publication_decade", catalog.checkouts_by_publication_decade_from_tables,
     catalog.CHECKOUTS_BY_PUBLICATION_DECADE_SQL),
    ("subject_trend_by_year", catalog.subject_trend_by_year_from_tables, catalog.SUBJECT_TREND_BY_YEAR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables, sql), rel=1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_approx_distinct_within_5_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    est = {r.checkout_year: r.approx_titles for r in titles.approx_distinct_titles_by_year_from_tables(spark, tables).collect()}
    exact = duck(tables, titles.EXACT_DISTINCT_TITLES_BY_YEAR_SQL)
    assert set(est) == {None if (isinstance(y, float) and math.isnan(y)) else int(y) for y in exact.checkout_year}
    for y, n in zip(exact.checkout_year, exact.approx_titles):
        assert abs(est[int(y)] - n) <= 0.05 * n


def test_sketches_merge_across_parts(spark, sf001):
    export = monthly_checkouts(spark, sf001)
    a = titles.yearly_title_sketches(export.where(F.col("checkout_month") <= 6))
    b = titles.yearly_title_sketches(export.where(~(F.col("checkout_month") <= 6) | F.col("checkout_month").isNull()))
    merged = a.unionByName(b).groupBy("checkout_year").agg(F.hll_union_agg("sketch").alias("s"))
    got = {r.checkout_year: r.n for r in merged.select("checkout_year", F.hll_sketch_estimate("s").alias("n")).collect()}
    exact = {r.checkout_year: r.n for r in export.where(F.col("checkout_year").isNotNull())
             .groupBy("checkout_year").agg(F.count_distinct("title").alias("n")).collect()}
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_quantiles_meet_rank_bounds(spark, request, folder):
    tables = request.getfixturevalue(folder)
    export = monthly_checkouts(spark, tables)
    got = {r.material_type: r for r in titles.approx_checkout_quantiles_by_material(export).collect()}
    values = {}
    for r in counted(export).where(F.col("checkouts_n").isNotNull()).select("material_type", "checkouts_n").collect():
        values.setdefault(r.material_type, []).append(r.checkouts_n)
    assert set(got) == set(values)
    for mt, vs in values.items():
        row = got[mt]
        assert row.n_counts == len(vs)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            at_most = sum(1 for x in vs if x <= v)
            below = sum(1 for x in vs if x < v)
            assert at_most >= (q - 0.01) * len(vs) and below <= (q + 0.01) * len(vs), (mt, q, v)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_stratified_sample_bounds(spark, request, folder):
    tables = request.getfixturevalue(folder)
    export = monthly_checkouts(spark, tables)
    sample = titles.stratified_sample_by_material(export, 0.01, seed=5)
    n = {r.material_type: r["count"] for r in export.groupBy("material_type").count().collect()}
    k = {r.material_type: r["count"] for r in sample.groupBy("material_type").count().collect()}
    for mt, size in n.items():
        got = k.get(mt, 0)
        assert abs(got - size * 0.01) <= 3 * math.sqrt(size * 0.01 * 0.99) + 1, (mt, size, got)
    again = titles.stratified_sample_by_material(export, 0.01, seed=5)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    assert sample.exceptAll(export).count() == 0


def test_stratified_sample_is_never_unlucky_and_ignores_file_splits(spark, sf001):
    export = monthly_checkouts(spark, sf001)
    n = {r.material_type: r["count"] for r in export.groupBy("material_type").count().collect()}
    for seed in range(20):
        sample = titles.stratified_sample_by_material(export, 0.01, seed)
        k = {r.material_type: r["count"] for r in sample.groupBy("material_type").count().collect()}
        for material, size in n.items():
            assert abs(k.get(material, 0) - size * 0.01) <= 3 * math.sqrt(size * 0.01 * 0.99) + 1, (seed, material)
    whole = sorted(map(str, sample.collect()))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
        again = titles.stratified_sample_by_material(monthly_checkouts(spark, sf001), 0.01, seed)
        assert sorted(map(str, again.collect())) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_stratified_sample_of_a_copied_table(spark, sf0001, scratch):
    export = monthly_checkouts(spark, sf0001).repartition(3)
    export.write.parquet(f"{scratch}/one/monthly_checkouts.parquet")
    shutil.copytree(f"{scratch}/one", f"{scratch}/two")
    first, second = (
        titles.stratified_sample_by_material(monthly_checkouts(spark, f"{scratch}/{name}"), 0.2, seed=3).collect() for name in ("one", "two")
    )
    assert first and sorted(map(str, first)) == sorted(map(str, second))


def test_isbn_components_against_brute_force(spark, odd_dir):
    export = monthly_checkouts(spark, odd_dir)
    got = {r.title: (r.component, r.component_size) for r in catalog.title_isbn_components(export).collect()}
    # Plain union-find over the collected test rows.
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_isbn = {}
    for r in export.select("title", "isbn").where(F.col("title").isNotNull()).collect():
        t = r.title.strip(" ")
        parent.setdefault(t, t)
        for piece in (r.isbn or "").split(","):
            piece = piece.strip(" ")
            if piece:
                by_isbn.setdefault(piece, []).append(t)
    for members in by_isbn.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    want = {}
    for members in groups.values():
        low = min(members)
        for t in members:
            want[t] = (low, len(members))
    assert got == want


def test_an_isbn_shared_by_many_rows_and_records_is_not_multiplied(spark):
    # Made-up lists: the same two ISBNs, written in a thousand ways.
    many = spark.range(1000).select("id", F.concat(F.lit("978, 979"), F.repeat(F.lit(" "), F.col("id").cast("int"))).alias("isbn"))
    export = many.select("isbn", F.lit("2").alias("checkouts"), F.lit(2020).alias("checkout_year"))
    found = catalog.catalog_record_checkouts(export, many.withColumnRenamed("id", "bib_id"))
    assert found.agg(F.count("*"), F.min("n_rows"), F.max("total_checkouts")).first() == (1000, 1000, 2000)
