"""Streaming jobs share their work among tasks."""

from __future__ import annotations

from circstat.sources.tables import export_schema
from circstat.streaming import jobs


def test_running_totals_are_kept_by_several_tasks(spark, scratch):
    columns = {"material_type": "'BOOK'", "checkout_year": "int(2005 + id % 20)", "checkouts": "'3'"}
    rows = spark.range(0, 400, 1, 1).selectExpr(
        *[f"CAST({columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in export_schema()]
    )
    rows.write.parquet(f"{scratch}/arrivals")
    query = jobs.streaming_material_year_totals(
        spark, f"{scratch}/arrivals", f"{scratch}/totals", f"{scratch}/progress"
    )
    totals = jobs.material_year_totals_table(spark, f"{scratch}/totals").collect()
    assert sorted(tuple(r) for r in totals) == [(year, "BOOK", 60) for year in range(2005, 2025)]
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages) == int(spark.conf.get("spark.sql.shuffle.partitions"))
