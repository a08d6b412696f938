"""Dealing a corpus into shards of near equal size by sampled splitters.

Rows are ordered by a key that keeps equal texts together and is otherwise
arbitrary. A sample of keys, drawn in proportion to the rows' sizes, gives
quantile boundaries that cut the order into ranges of about equal bytes; a
range that turns out too large for one task is cut again by a sample of its
own, as often as needed, also inside a crowd of equal texts. Each range is
then ordered by itself, and the bytes of the ranges before it, summed from
one row per range, tell where in the whole order each row lies. The shards
are equal stretches of that order, so their sizes differ by little more than
one document, and a shard's rows are numbered without gaps. A border inside
a group of equal texts moves to the group's nearer edge if that is no
further than half the largest document, as far as a border may lie off
anyway; only larger groups are split.

Only ids, sizes and hashes are moved; the texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circstat.sources.store import written

SHARDS = 8
# Ranges made by one sample, sampled keys per range, and the rows that one task may order.
RANGES = 64
SAMPLED = 100
RANGE_ROWS = 1_000_000
KEY_BITS = 52


def _order_key(text: Column, own: Column) -> Column:
    """Equal texts share the upper half; the lower half tells their rows apart. Exact as a double, too."""
    half = KEY_BITS // 2
    upper, lower = (F.shiftrightunsigned(F.xxhash64(F.lit(salt), c), 64 - half) for salt, c in ((1, text), (2, own)))
    return F.shiftleft(upper, half) + lower


def _cut(rows: DataFrame, too_many: int) -> tuple[DataFrame, bool]:
    """``rows`` with the ranges of over ``too_many`` rows cut at sampled quantiles; whether there was any."""
    sizes = rows.groupBy("range").agg(F.count("*").alias("n"), F.sum("size").alias("held"), F.min("key") == F.max("key"))
    sizes = sizes.toDF("range", "n", "held", "single")
    large = sizes.where((F.col("n") > too_many) & ~F.col("single")).select("range", "held")
    # The chance to be drawn follows the size; a row larger than the gap between draws counts as several.
    draws = F.col("size") * (RANGES * SAMPLED) / F.col("held")
    chance = F.shiftrightunsigned(F.xxhash64("key", "id", F.col("range")), 11) / float(1 << 53)
    drawn = rows.join(large, "range").select("range", "key", F.floor(draws + chance).cast("bigint").alias("weight"))
    quantiles = F.array(*[F.lit(k / RANGES) for k in range(1, RANGES)])
    splitters = drawn.where("weight > 0").groupBy("range").agg(F.percentile("key", quantiles, F.col("weight")).alias("cuts"))
    splitters = splitters.select("range", F.array_distinct("cuts").alias("cuts"))
    if splitters.isEmpty():
        return rows, False
    below = F.coalesce(F.size(F.filter("cuts", lambda cut: cut < F.col("key"))), F.lit(0))
    cut = rows.join(splitters, "range", "left").withColumn("range", F.concat("range", F.array(below))).drop("cuts")
    return written(cut, "shard_ranges"), True


def _whole_groups(placed: DataFrame, shards: int) -> dict[int, int]:
    """The shard of each group of equal texts that a border cuts and that can be kept whole; at most one per border."""
    ends = placed.groupBy("shard").agg(F.min("group").alias("first"), F.max("group").alias("last"), F.max("size").alias("largest"), F.first("total").alias("total"))
    held = sorted(ends.collect())
    cut = {right["first"]: right for left, right in zip(held, held[1:], strict=False) if left["last"] == right["first"]}
    largest = max((row.largest for row in held), default=0)
    found = {}
    groups = placed.where(F.col("group").isin(list(cut))).groupBy("group").agg(F.min("begin").alias("begin"), F.max("end").alias("end"), F.count_distinct("shard").alias("shards"))
    for row in groups.where("shards = 2").collect() if cut else ():
        shard, total = cut[row.group].shard, cut[row.group].total
        before, after = shard * total / shards - row.begin, row.end - shard * total / shards
        if min(before, after) <= largest / 2:
            found[row.group] = shard if before < after else shard - 1
    return found


def assign_shards(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Per row its id, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard`` and ``slot`` in the shard.

    A null text counts as empty. Rows may repeat; each gets its own slot.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), _order_key(text, F.col(id_col)).alias("key"),
        F.array().cast("array<int>").alias("range"),
    )
    rows, more = written(rows, "shard_rows"), True
    first = True
    while more:
        rows, more = _cut(rows, 0 if first else range_rows)
        first = False
    ranges = rows.groupBy("range").agg(F.sum("size").alias("held"), F.count("*").alias("n"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "range", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"), F.sum("held").over(Window.partitionBy()).alias("total"),
    )
    order = Window.partitionBy("range").orderBy("key", "id")
    placed = (
        rows.withColumn("nth", F.row_number().over(order))
        .withColumn("upto", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .join(ranges, "range")
    )
    end = F.col("bytes_before") + F.col("upto")
    placed = written(placed.select(
        "id", "size", "text_crc32", F.shiftright("key", KEY_BITS // 2).alias("group"), (end - F.col("size")).alias("begin"), end.alias("end"),
        "total", (F.col("rows_before") + F.col("nth")).alias("place"),
    ), "shard_places")
    # A row belongs to the shard in which its middle byte lies.
    middle = F.floor((F.col("begin") + F.col("end")) * shards / (F.col("total") * 2)).cast("int")
    whole = _whole_groups(placed.withColumn("shard", middle), shards)
    kept = F.element_at(F.create_map(*[F.lit(x) for pair in whole.items() for x in pair]), F.col("group")) if whole else F.lit(None)
    placed = placed.withColumn("shard", F.coalesce(kept.cast("int"), middle))
    starts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """Write ``docs`` to ``path`` as Parquet, a folder per shard, in files of the size Spark advises; ids must be unique."""
    found = assign_shards(docs, id_col, text_col, shards).select(id_col, "shard")
    docs.drop("shard").join(found, id_col).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.parquet(path)


def document_shards_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document; the sizes in bytes of the shards are near equal."""
    found = assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
