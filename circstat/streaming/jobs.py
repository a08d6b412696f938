"""Structured Streaming jobs that keep stored tables current as data arrives.

Each job reads a folder of arriving Parquet files as a stream, keeps its
progress in a Spark checkpoint folder, and updates a stored table (see
:mod:`circstat.sources.store`). A stopped job restarted with the same
checkpoint resumes after the last committed batch. Every per-batch update is
idempotent, so the batch Spark replays after a failure changes nothing it
already changed: no row is lost or counted twice.

``max_files_per_trigger`` bounds a micro-batch; ``available_now`` runs until
the files present at start are consumed and then stops, which suits
scheduled runs; otherwise the query keeps running until stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from circstat import presets
from circstat.functions.categories import bucket
from circstat.functions.counts import parsed_count
from circstat.functions.periods import as_instant, as_wall_clock
from circstat.plans.corrections import merge_current_versions
from circstat.sources.store import (
    keep_latest,
    merge_into,
    read_current,
    read_latest_run,
    replace_partitions,
    write_run,
)
from circstat.sources.tables import EVENT_COLUMNS, EXPORT_COLUMNS, event_schema, export_schema


def _file_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def _held(merge: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``merge`` over a batch that is computed once, however often it is read."""

    def once(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merge(batch, batch_id)
        finally:
            batch.unpersist()

    return once


def _run(writer, available_now: bool) -> StreamingQuery:
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- incremental load of the export -------------------------------------------


def incremental_export_load(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    buckets: int = 1,
) -> StreamingQuery:
    """Merge each arriving batch of export releases into the current table.

    The current version of a record is the latest release (ties: larger
    count, then greater text), which is also what a replayed batch keeps,
    so the final table does not depend on batch sizes or restart points.
    A batch rewrites only the storage slots of the records it carries (see
    :func:`circstat.plans.corrections.record_slot`).
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_current_versions(spark, batch, table, buckets, return_table=False)

    stream = _file_stream(spark, source, export_schema(), max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_held(merge)).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def current_export_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored current table of export records."""
    schema = export_schema().add("slot", IntegerType())
    current = read_current(spark, table, "slot", schema)
    frame = current if current is not None else spark.createDataFrame([], schema)
    return frame.select(*EXPORT_COLUMNS)


# --- live year-by-format totals -------------------------------------------------


def streaming_material_year_totals(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    keep: Iterable[str] = presets.TREND_TYPES,
    years: tuple[int, int] = presets.YEARS,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep checkouts per (year, bucketed format) current as export rows arrive.

    The running sums live in Spark's state store (exactly-once across
    restarts); each batch writes the complete small result as a new run of
    the stored table, so a replayed batch rewrites the same totals.
    """
    lo, hi = years
    stream = _file_stream(spark, source, export_schema(), max_files_per_trigger)
    totals = (
        stream.where(F.col("checkout_year").between(lo, hi))
        .groupBy("checkout_year", bucket("material_type", keep, presets.TREND_OTHER).alias("material_group"))
        .agg(F.sum(parsed_count("checkouts")).alias("total_checkouts"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_run(spark, batch.repartition(1), table, [])

    writer = (
        totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def material_year_totals_table(spark: SparkSession, table: str) -> DataFrame:
    latest = read_latest_run(spark, table)
    if latest is None:
        return spark.createDataFrame([], "checkout_year int, material_group string, total_checkouts bigint")
    return latest.select("checkout_year", "material_group", "total_checkouts")


# --- monthly rollup of the event stream ------------------------------------------


def _period(ts: str):
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def event_stream_monthly_rollup(
    spark: SparkSession,
    source: str,
    events_table: str,
    rollup_table: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Roll arriving checkout events up to monthly counts per record.

    Each batch is merged into a stored table of distinct events partitioned
    by checkout month (a redelivered event lands on its first copy), then
    the rollup of every touched month is recomputed from that month's
    events and replaces it. Late events simply touch an older month.
    """
    resolve = keep_latest(["event_id"], [])

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*EVENT_COLUMNS).withColumn("period", _period("checkout_at"))
        merge_into(spark, rows, events_table, "period", resolve, return_table=False)
        touched = [r[0] for r in rows.select("period").distinct().collect()]
        stored = read_current(spark, events_table, "period", rows.schema)
        month_events = stored.where(F.col("period").isin(touched))
        rollup = month_events.groupBy(
            "period",
            "bib_id",
            F.year("checkout_at").alias("checkout_year"),
            F.month("checkout_at").alias("checkout_month"),
        ).agg(
            F.count("*").alias("n_checkouts"),
            F.count_distinct("item_barcode").alias("n_items"),
            F.count_distinct("branch").alias("n_branches"),
        )
        replace_partitions(spark, rollup, rollup_table, "period", return_table=False)

    stream = _file_stream(spark, source, event_schema(), max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_held(merge)).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


ROLLUP_SCHEMA = (
    "period int, bib_id bigint, checkout_year int, checkout_month int, "
    "n_checkouts bigint, n_items bigint, n_branches bigint"
)


def monthly_rollup_table(spark: SparkSession, rollup_table: str) -> DataFrame:
    schema = spark.createDataFrame([], ROLLUP_SCHEMA).schema
    current = read_current(spark, rollup_table, "period", schema)
    frame = current if current is not None else spark.createDataFrame([], schema)
    return frame.drop("period")


# --- hourly branch counts with bounded lateness ------------------------------------


def streaming_branch_hourly_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    lateness: str = "48 hours",
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Count distinct checkouts per branch and hour of checkout, in event time.

    The watermark trails the latest checkout time seen by ``lateness``;
    duplicates are dropped while within it and later events may be dropped.
    Windows emit updated counts every batch (update mode) and the stored
    table keeps the latest count per (branch, window), so the final table
    holds every window, including the most recent ones.
    """
    stream = _file_stream(spark, source, event_schema(), max_files_per_trigger)
    counts = (
        stream.withColumn("event_time", as_instant("checkout_at"))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
        .groupBy(F.window("event_time", "1 hour").alias("w"), "branch")
        .agg(F.count("*").alias("n_checkouts"))
        .select("branch", as_wall_clock("w.start").alias("window_start"), "n_checkouts")
    )
    resolve = keep_latest(["branch", "window_start"], [F.col("batch")])

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch", F.lit(batch_id).cast("bigint")).withColumn(
            "period", _period("window_start")
        )
        merge_into(spark, rows, table, "period", resolve, return_table=False)

    writer = counts.writeStream.outputMode("update").foreachBatch(_held(merge)).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


HOURLY_SCHEMA = "branch string, window_start timestamp_ntz, n_checkouts bigint, batch bigint, period int"


def branch_hourly_table(spark: SparkSession, table: str) -> DataFrame:
    schema = spark.createDataFrame([], HOURLY_SCHEMA).schema
    current = read_current(spark, table, "period", schema)
    frame = current if current is not None else spark.createDataFrame([], schema)
    return frame.select("branch", "window_start", "n_checkouts")
