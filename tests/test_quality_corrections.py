"""Delivery checks and corrections against their reference SQL, plus laws."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from circstat.plans import quality
from circstat.sources.tables import  monthly_checkouts
from tests.compare import assert_same, duck


def test_parse_examples(spark):
    from circstat.functions.counts import parsed_count

    # Made-up count texts covering the accepted and refused forms.
    texts = ["1,234", " 12 ", "+7", "-3", "1,2,3", "2,147,483,647", "12.5", "1 200", "n/a", "",
             "99,999,999,999", "\t5", "1e3", "1_000", None]
    want = [1234, 12, 7, -3, 123, 2147483647, None, None, None, None, None, None, None, None, None]
    df = spark.createDataFrame([(t,) for t in texts], "checkouts string")
    got = [r[0] for r in df.select(parsed_count("checkouts")).collect()]
    assert got == want


def test_strict_parse_fails_on_bad_text(spark):
    from circstat.functions.counts import parse_counts

    df = spark.createDataFrame([("1,200",), (None,), ("n/a",)], "checkouts string")
    with pytest.raises(PySparkException):
        parse_counts(df, strict=True).collect()
    ok = spark.createDataFrame([("1,200",), (None,)], "checkouts string")
    assert [r.checkouts_n for r in parse_counts(ok, strict=True).collect()] == [1200, None]


def test_quarantine_is_stored_beside_clean_rows(spark, odd_dir, scratch):
    from circstat.sources.store import read_latest_run

    export = monthly_checkouts(spark, odd_dir)
    out = f"{scratch}/split"
    got = quality.store_with_quarantine(spark, export, out)
    assert_same(got, duck(odd_dir, quality.QUARANTINE_BAD_COUNTS_SQL))
    stored = read_latest_run(spark, out)
    assert stored.count() == export.count()
    assert stored.where(F.col("status") == "clean").count() == export.count() - got.count()
