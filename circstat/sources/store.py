"""Stored tables that jobs keep current without ever deleting files.

A stored table is a Parquet folder laid out as
``<col>=<value>/store_version=<version>/``.
A merge reads the current version of only the partitions that the new rows
touch, combines old and new rows, keeps one row per key with a caller-given
rule, and appends the result as a new version of those partitions. A small
append-only manifest (``_manifest``) records which version of each partition
is current; readers resolve it and scan exactly those folders.

Nothing is overwritten or removed, so a job that dies half-way leaves the
previous state readable: versions only become current when the manifest row
naming them is committed, after their data is written. A merge reads old
version folders and writes new ones, never the same files, so its lineage
is short (the new rows plus the files read) and lost tasks are recomputed
from it. Every resolve rule used here is idempotent, so replaying a merge
with the same rows changes nothing.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Name of the version level in a stored table's folders; a stored table must
# not have a column of this name.
VERSION = "store_version"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The SparkContext is pointed at it when it has no checkpoint folder yet.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job's stored state, distinct per job and input."""
    digest = hashlib.sha1("\0".join(inputs).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/circstat/{job}/{digest}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` stored once as Parquet in the cluster's shared folder and read back.

    Cuts the lineage of a costly intermediate table that several later steps
    read: a lost executor then costs a re-read, not a recomputation. Every
    call writes a folder of its own.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/circstat/{job}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_version() -> int:
    """A version id that grows with time (nanoseconds since the epoch)."""
    return time.time_ns()


def _try_read(spark: SparkSession, reader: Callable[[], DataFrame]) -> DataFrame | None:
    try:
        return reader()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def _manifest(spark: SparkSession, path: str) -> DataFrame | None:
    return _try_read(spark, lambda: spark.read.parquet(f"{path}/_manifest"))


def current_versions(spark: SparkSession, path: str) -> dict[str | None, int]:
    """Current version per partition value (as text; None for null).

    The manifest has one row per (partition, version) written, so it grows
    with the number of merges, not with the data.
    """
    manifest = _manifest(spark, path)
    if manifest is None:
        return {}
    rows = manifest.groupBy("part").agg(F.max("version").alias("version")).collect()
    return {r.part: r.version for r in rows}


def _folder(path: str, col: str, part: str | None, version: int) -> str:
    return f"{path}/{col}={NULL_PARTITION if part is None else part}/{VERSION}={version}"


def read_current(spark: SparkSession, path: str, partition_col: str, schema) -> DataFrame | None:
    """The current rows of a stored table, or None if it was never written."""
    versions = current_versions(spark, path)
    if not versions:
        return None
    folders = [_folder(path, partition_col, p, v) for p, v in sorted(versions.items(), key=lambda kv: str(kv[0]))]
    df = spark.read.option("basePath", path).parquet(*folders)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _as_text(value) -> str | None:
    return None if value is None else str(value)


def merge_into(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    partition_col: str,
    resolve: Callable[[DataFrame], DataFrame] | None,
    return_table: bool = True,
) -> DataFrame | None:
    """Merge ``updates`` into the stored table at ``path`` and return its current rows.

    ``resolve`` turns old-plus-new rows into the rows to keep (one per key);
    ``None`` makes the updates the whole new content of their partitions.
    ``return_table=False`` skips building the returned view (for batch loops).
    Only partitions named by the updates are read and written; the list of
    touched partition values is bounded by the partitioning, not the data.
    The partition column should hold integers, dates or plain codes. Spark
    splits partitions by size when writing (``rebalance``), so a large one,
    the null one included, is written by several tasks.
    """
    checkpoint_root(spark)
    schema = updates.schema
    if VERSION in schema.names:
        raise ValueError(f"a stored table cannot have a column named {VERSION}")
    touched = [_as_text(r[0]) for r in updates.select(partition_col).distinct().collect()]
    versions = current_versions(spark, path)
    if touched:
        old_folders = [_folder(path, partition_col, p, versions[p]) for p in touched if p in versions]
        # The empty table puts the merge in the caller's session: that of a streamed
        # batch runs without adaptive execution, which drops the rebalance below.
        combined = spark.createDataFrame([], schema).unionByName(updates)
        if old_folders and resolve is not None:
            old = spark.read.option("basePath", path).parquet(*old_folders).select(
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
            )
            combined = old.unionByName(updates)
        kept = combined if resolve is None else resolve(combined)
        merged = kept.select(*schema.names)
        version = new_version()
        (
            merged.withColumn(VERSION, F.lit(version))
            .hint("rebalance", partition_col)
            .write.mode("append")
            .partitionBy(partition_col, VERSION)
            .parquet(path)
        )
        entries = spark.createDataFrame([(p, version) for p in touched], "part string, version bigint")
        entries.coalesce(1).write.mode("append").parquet(f"{path}/_manifest")
    if not return_table:
        return None
    current = read_current(spark, path, partition_col, schema)
    return current if current is not None else updates.limit(0)


def replace_partitions(
    spark: SparkSession, rows: DataFrame, path: str, partition_col: str, return_table: bool = True
) -> DataFrame | None:
    """Make ``rows`` the whole content of the partitions they touch, and return the table.

    Used for derived tables whose touched partitions are recomputed in full.
    """
    return merge_into(spark, rows, path, partition_col, None, return_table=return_table)


def keep_latest(keys: Sequence[str], order: Sequence[Column]) -> Callable[[DataFrame], DataFrame]:
    """A resolve rule: per key, the row with the greatest ``order`` struct.

    Expressed as a max over a struct, so Spark aggregates partially on the
    map side and a hot key never gathers its rows in one task. A 64-bit hash
    of the key leads the grouping, so the sort behind the aggregate compares
    longs first and wide text keys only on hash ties.
    """

    def resolve(df: DataFrame) -> DataFrame:
        others = [c for c in df.columns if c not in keys]
        best = F.max(F.struct(*order, *[F.col(c).alias(f"v_{c}") for c in others])).alias("best")
        lead = F.xxhash64(*[F.col(k) for k in keys]).alias("_key_hash")
        out = df.groupBy(lead, *keys).agg(best)
        return out.select(*keys, *[F.col(f"best.v_{c}").alias(c) for c in others])

    return resolve


def distinct_rows(df: DataFrame) -> DataFrame:
    """A resolve rule for tables whose copies of a key are identical."""
    return df.distinct()


def publish_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Store a set of tables that belong together as a new run under ``out_dir``, and return them as stored.

    The run becomes current when all its tables are written, so readers
    never see tables of two runs side by side.
    """
    run = new_version()
    stored = {}
    for name, table in tables.items():
        path = f"{out_dir}/tables/run={run}/{name}"
        table.write.parquet(path)
        spark = table.sparkSession
        stored[name] = spark.read.schema(table.schema).parquet(path)
    spark.createDataFrame([(run,)], "run bigint").coalesce(1).write.mode("append").parquet(f"{out_dir}/_runs")
    return stored


def read_published(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table of the latest complete run that :func:`publish_tables` stored under ``out_dir``."""
    run = spark.read.parquet(f"{out_dir}/_runs").agg(F.max("run")).collect()[0][0]
    return spark.read.parquet(f"{out_dir}/tables/run={run}/{name}")


def write_run(spark: SparkSession, df: DataFrame, out_dir: str, partition_cols: Sequence[str]) -> int:
    """Write ``df`` as a new run under ``out_dir`` and make it the current run.

    Earlier runs stay on disk untouched; readers see only the latest one.
    """
    run = new_version()
    df.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run", *partition_cols).parquet(out_dir)
    spark.createDataFrame([(run,)], "run bigint").coalesce(1).write.mode("append").parquet(f"{out_dir}/_runs")
    return run


def read_latest_run(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The rows of the latest completed run under ``out_dir``."""
    runs = _try_read(spark, lambda: spark.read.parquet(f"{out_dir}/_runs"))
    if runs is None:
        return None
    latest = runs.agg(F.max("run")).collect()[0][0]
    if latest is None:
        return None
    return spark.read.option("basePath", out_dir).parquet(f"{out_dir}/run={latest}").drop("run")
