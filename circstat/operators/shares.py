"""Per-period shares over already aggregated totals.

Both windows run on aggregated rows (periods x groups), so they stay small
whatever the size of the fact table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circstat import presets
from circstat.functions.categories import label, pct_label


def _periods(period: str | Sequence[str]) -> list[str]:
    return [period] if isinstance(period, str) else list(period)


def share_of_period(totals: DataFrame, period: str | Sequence[str], total: str = "total_checkouts") -> DataFrame:
    """Add ``share``: the group's total over the sum of all totals of its period."""
    w = Window.partitionBy(*_periods(period))
    return totals.withColumn("share", F.try_divide(F.col(total), F.sum(total).over(w)))


def kept_mix(
    totals: DataFrame,
    period: str | Sequence[str],
    min_share: float = presets.MIN_SHARE,
    labels: Mapping[str, str] = presets.LABELS,
    total: str = "total_checkouts",
    group: str = "material_group",
) -> DataFrame:
    """Drop tiny groups per period and add both share denominators.

    ``share`` uses the full period total, measured before any group is
    dropped; groups with a positive total and ``share >= min_share`` stay,
    and dropped groups are not moved to another bucket. ``kept_pct`` is the
    percent among the kept groups, rounded half to even to one place.
    ``period`` names the column (or columns) that identify a period.
    """
    w = Window.partitionBy(*_periods(period))
    kept = share_of_period(totals, period, total).where(
        (F.col(total) > 0) & (F.col("share") >= F.lit(min_share))
    )
    kept_pct = F.bround(F.try_divide(F.col(total) * F.lit(100.0), F.sum(total).over(w)), 1)
    return (
        kept.withColumn("kept_pct", kept_pct)
        .withColumn("pct_label", pct_label("kept_pct"))
        .withColumn("label", label(group, labels))
    )
