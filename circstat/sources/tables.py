"""Reading the named Parquet tables of a circulation data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; column pruning and filter pushdown reach the scan because
every analysis selects what it needs declaratively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MONTHLY_CHECKOUTS = "monthly_checkouts"
ITEM_CHECKOUTS = "item_checkouts"
CATALOG_TITLES = "catalog_titles"
COLLECTION_INVENTORY = "collection_inventory"
MATERIAL_CODES = "material_codes"

# The 13 columns of the checkouts-by-title export, in file order.
EXPORT_COLUMNS: tuple[str, ...] = (
    "usage_class", "checkout_type", "material_type", "checkout_year", "checkout_month",
    "checkouts", "title", "isbn", "creator", "subjects", "publisher", "publication_year",
    "published_at",
)

# Columns that identify a record of the export: all but the count and release time.
RECORD_COLUMNS: tuple[str, ...] = tuple(c for c in EXPORT_COLUMNS if c not in ("checkouts", "published_at"))

# The ten columns of the physical checkout event stream.
EVENT_COLUMNS: tuple[str, ...] = (
    "event_id", "bib_id", "item_barcode", "item_type", "collection", "branch",
    "call_number", "item_title", "checkout_at", "received_at",
)

# The seven columns of a holdings snapshot row.
INVENTORY_COLUMNS: tuple[str, ...] = (
    "report_date", "bib_id", "item_type", "collection", "branch", "floating_item", "item_count",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def monthly_checkouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MONTHLY_CHECKOUTS)


def item_checkouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ITEM_CHECKOUTS)


def catalog_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG_TITLES)


def collection_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COLLECTION_INVENTORY)


def material_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MATERIAL_CODES)


def export_schema():
    """Declared schema of the export as stored in Parquet."""
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

    typed = {"checkout_year": IntegerType(), "checkout_month": IntegerType(), "published_at": TimestampNTZType()}
    return StructType([StructField(c, typed.get(c, StringType()), True) for c in EXPORT_COLUMNS])


def event_schema():
    """Declared schema of the physical checkout event stream."""
    from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

    typed = {
        "event_id": LongType(),
        "bib_id": LongType(),
        "checkout_at": TimestampNTZType(),
        "received_at": TimestampNTZType(),
    }
    return StructType([StructField(c, typed.get(c, StringType()), True) for c in EVENT_COLUMNS])
