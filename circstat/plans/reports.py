"""The three standard reports, refreshed together, with every side table stored."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circstat import presets
from circstat.functions.counts import counted
from circstat.plans import profile, seasonality, totals, trends
from circstat.sources.store import job_folder, publish_tables, written
from circstat.sources.tables import monthly_checkouts


def report_tables(export: DataFrame, phrases: Iterable[str] = presets.HOLIDAY_PHRASES) -> dict[str, DataFrame]:
    """Every table behind the reports on basic statistics, holiday titles and the format mix, by name.

    The monthly sums are stored first; all tables that need no title derive
    from them, so the export itself is read four times, not once per table.
    """
    rows = counted(export)
    sums = written(profile.monthly_sums(export), "monthly_sums")
    books = sums.where(F.col("material_type") == presets.PROFILE_MATERIAL)
    return {
        "row_count": sums.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows")),
        "year_range": profile.year_range(sums),
        "checkout_range": books.agg(
            F.min("least").alias("min_checkouts"), F.max("most").alias("max_checkouts"), F.min("first_text").alias("min_text"), F.max("last_text").alias("max_text")
        ),
        "top_titles": totals.top_titles(rows),
        "totals_by_material": totals.totals_by_material(sums),
        "material_type_count": profile.material_type_count(sums),
        "main_material_totals": totals.main_material_totals(sums),
        "uncataloged_share": totals.uncataloged_share(sums),
        "title_match_counts": seasonality.title_match_counts(export, phrases),
        "title_seasonality": seasonality.title_seasonality(rows, phrases),
        "material_share_by_year": trends.material_share_by_year(sums),
        "material_share_by_month": trends.material_share_by_month(sums),
        "years_covered": trends.years_covered(sums),
    }


def publish_report_tables(export: DataFrame, out_dir: str, phrases: Iterable[str] = presets.HOLIDAY_PHRASES) -> DataFrame:
    """Store the report tables under ``out_dir`` and list them: rows, and the checkouts they add up to.

    Readers see the new tables only once all of them are stored; a later run
    takes their place.
    """
    stored = publish_tables(report_tables(export, phrases), out_dir)
    lines = [
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            (F.sum("total_checkouts") if "total_checkouts" in table.columns else F.lit(None)).cast("bigint").alias("total_checkouts"),
        )
        for name, table in stored.items()
    ]
    listed = lines[0]
    for line in lines[1:]:
        listed = listed.unionByName(line)
    return listed


def publish_report_tables_from_tables(
    spark: SparkSession, tables_dir: str, phrases=presets.HOLIDAY_PHRASES, out_dir: str | None = None
) -> DataFrame:
    folder = out_dir or job_folder(spark, "report_tables", tables_dir)
    return publish_report_tables(monthly_checkouts(spark, tables_dir), folder, phrases)
