"""Gap-free month calendars built from the data's own span."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def every_month_per_group(per_month: DataFrame, group: str, value: str, idx: str = "idx") -> DataFrame:
    """For every group, one row per month of the overall span; months without a value get 0.

    ``per_month`` has one row per group and month. The span comes from a
    window over these rows and a group's months become one map, so the data
    behind them is read once and nothing is joined.
    """
    everything = Window.partitionBy()
    groups = (
        per_month.withColumn("lo", F.min(idx).over(everything))
        .withColumn("hi", F.max(idx).over(everything))
        .groupBy(group, "lo", "hi")
        .agg(F.map_from_entries(F.collect_list(F.struct(idx, value))).alias("by_month"))
    )
    months = groups.select(group, "by_month", F.explode(F.sequence("lo", "hi")).alias(idx))
    return months.select(group, idx, F.coalesce(F.col("by_month")[F.col(idx)], F.lit(0)).alias(value))
