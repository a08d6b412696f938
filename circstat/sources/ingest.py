"""Loading CSV export parts into a clean, partitioned Parquet table.

One pass over the CSV parts sorts every line into one of three outcomes and
writes them in a single job, partitioned by outcome and checkout year:

* ``clean``: count text null or readable; ``checkouts`` is kept as
  ``checkouts_raw`` beside the parsed ``checkouts_n``;
* ``quarantine``: count text present but unreadable, kept with its raw text;
* ``malformed``: lines the CSV parser could not fit to the schema.

Later analyses read the clean part: vectorized Parquet scans, pruning on
``checkout_year`` and no count parsing. A rerun writes a new run that
replaces the previous one for readers; earlier runs are left untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circstat.functions.counts import parsed_count
from circstat.sources.csv_export import CORRUPT, read_checkout_exports
from circstat.sources.store import read_latest_run, write_run
from circstat.sources.tables import EXPORT_COLUMNS


def ingest_checkout_exports(
    spark: SparkSession,
    paths: Sequence[str],
    out_dir: str,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Write the parts to ``out_dir`` and return the clean, quarantine and malformed tables.

    Spark splits each outcome and year by size when writing, so no single
    task writes a whole large year.
    """
    rows = read_checkout_exports(spark, paths, multiline=multiline)
    parsed = rows.withColumn("checkouts_n", parsed_count("checkouts")).withColumnRenamed(
        "checkouts", "checkouts_raw"
    )
    status = (
        F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed"))
        .when(F.col("checkouts_raw").isNotNull() & F.col("checkouts_n").isNull(), F.lit("quarantine"))
        .otherwise(F.lit("clean"))
    )
    staged = parsed.withColumn("status", status).hint("rebalance", "status", "checkout_year")
    write_run(spark, staged, out_dir, ["status", "checkout_year"])
    return stored_outcomes(spark, out_dir)


def stored_outcomes(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The three outcome tables of an ingested folder."""
    stored = read_latest_run(spark, out_dir)
    if stored is None:
        raise FileNotFoundError(f"no ingested run under {out_dir}")
    data = [c for c in stored.columns if c not in ("status", CORRUPT, "checkouts_raw", "checkouts_n")]
    ordered = [c for c in EXPORT_COLUMNS if c in data] + [c for c in data if c not in EXPORT_COLUMNS]
    columns = ordered + ["checkouts_raw", "checkouts_n"]
    clean = stored.where(F.col("status") == "clean").select(*columns)
    quarantine = stored.where(F.col("status") == "quarantine").select(*columns)
    malformed = stored.where(F.col("status") == "malformed").select(CORRUPT)
    return {"clean": clean, "quarantine": quarantine, "malformed": malformed}
