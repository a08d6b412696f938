"""Stored tables: versions become visible only through the manifest."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from circstat.sources.store import keep_latest, merge_into, new_version, read_current, read_latest_run, write_run


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k string, part int, v int")


def test_half_written_merge_stays_invisible(spark, scratch):
    path = f"{scratch}/table"
    resolve = keep_latest(["k"], [F.col("v")])
    first = merge_into(spark, _rows(spark, [("a", 1, 1), ("b", 2, 5)]), path, "part", resolve)
    assert sorted(map(tuple, first.collect())) == [("a", 1, 1), ("b", 2, 5)]
    # Made-up crash: data of a newer version lands, but its manifest row never does.
    stray = _rows(spark, [("a", 1, 99)]).withColumn("store_version", F.lit(new_version()))
    stray.write.mode("append").partitionBy("part", "store_version").parquet(path)
    schema = _rows(spark, []).schema
    assert sorted(map(tuple, read_current(spark, path, "part", schema).collect())) == [("a", 1, 1), ("b", 2, 5)]
    # The next merge builds on the last committed version, not the stray files.
    after = merge_into(spark, _rows(spark, [("a", 1, 3)]), path, "part", resolve)
    assert sorted(map(tuple, after.collect())) == [("a", 1, 3), ("b", 2, 5)]


def test_merge_is_idempotent_and_touches_only_its_partitions(spark, scratch):
    path = f"{scratch}/table"
    resolve = keep_latest(["k"], [F.col("v")])
    merge_into(spark, _rows(spark, [("a", 1, 1), ("b", 2, 5), ("c", None, 7)]), path, "part", resolve)
    once = merge_into(spark, _rows(spark, [("b", 2, 6)]), path, "part", resolve)
    twice = merge_into(spark, _rows(spark, [("b", 2, 6)]), path, "part", resolve)
    want = [("a", 1, 1), ("b", 2, 6), ("c", None, 7)]
    key = lambda r: (r[0],)
    assert sorted(map(tuple, once.collect()), key=key) == want
    assert sorted(map(tuple, twice.collect()), key=key) == want


def test_runs_replace_for_readers(spark, scratch):
    out = f"{scratch}/runs"
    write_run(spark, _rows(spark, [("a", 1, 1)]), out, [])
    write_run(spark, _rows(spark, [("b", 2, 2)]), out, [])
    assert [tuple(r) for r in read_latest_run(spark, out).select("k", "part", "v").collect()] == [("b", 2, 2)]


def test_merge_of_a_streamed_batch_writes_few_files(spark, scratch):
    """Streamed batches come in a session without adaptive execution; each partition is still written once."""
    path = f"{scratch}/table"
    streamed = spark.newSession()
    streamed.conf.set("spark.sql.adaptive.enabled", "false")
    rows = streamed.range(4000).selectExpr("string(id) AS k", "int(id % 2) AS part", "1 AS v")
    table = merge_into(spark, rows, path, "part", keep_latest(["k"], [F.col("v")]))
    assert (table.count(), table.select("k").distinct().count()) == (4000, 4000)
    assert len(glob.glob(f"{path}/part=*/*/part-*.parquet")) == 2
