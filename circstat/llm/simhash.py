"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has 64 bits; a bit is set if more than half of the
hashes of its word shingles have it set. Two documents are linked if their
fingerprints differ in few bits.

No close pair is missed: cut into one more word than bits may differ, two
close fingerprints agree in at least one word. So every fingerprint is dealt
into one tile per word, by that word's value, and only tile mates are
compared, in numpy by exclusive-or and bit counts. Close fingerprints also
have nearly the same number of ones, so parts of a tile whose counts are
further apart than the radius are skipped unseen. The number of tiles grows
with the table, which keeps a tile's size, and so the work per fingerprint,
the same. A tile that is too large all the same is split into blocks, and
each pair of blocks is a group of its own. Equal fingerprints are merged
before, and a crowd of mutually close ones leaves a tile as links to one of
them, not as all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from circstat.llm.batches import text_slices
from circstat.operators.graph import linked_components
from circstat.sources.store import written

SHINGLE_WORDS = 3
MAX_BITS = 3
TILE = 256
BLOCK = 4096
SEED = 42


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, repeats included; of the whole text if it has fewer.

    A-Z count as a-z, and words end at blanks and ASCII control spaces only.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    runs = zip(*(found[k:] for k in range(words)), strict=False) if len(found) >= words else [found]
    return np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose ones are the bits set in over half of ``hashes`` (none: 0), as a signed long."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little")
    return int(ones.view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and ``fingerprint`` (long) of every row; a null text or one without words has fingerprint 0."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                prints = [majority_bits(shingle_hashes(t.as_py(), words)) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints, pa.int64())], [id_col, "fingerprint"])

    given = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return given.mapInArrow(of_batches, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, fingerprint bigint")


def _stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same values as the pairs (left, right) do, at most one per value."""
    values, flat = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = flat[: len(left)], flat[len(left) :]
    low = np.arange(len(values))
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if np.array_equal(new, low):
            moved = low != np.arange(len(values))
            return values[moved], values[low[moved]]
        low = new


def close_pairs(left: np.ndarray, right: np.ndarray, bits: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between the fingerprints (unsigned) of two blocks that differ in at most ``bits`` bits.

    ``same`` says that both blocks are the same one. Strips bound the memory;
    each meets only those of the other block with about as many ones.
    """
    left, right = (side[np.argsort(np.bitwise_count(side), kind="stable")] for side in (left, right))
    left_ones, right_ones = (np.bitwise_count(side).astype(np.int64) for side in (left, right))
    for at in range(0, len(left), 256):
        strip, ones = left[at : at + 256], left_ones[at : at + 256]
        first, end = np.searchsorted(right_ones, [ones[0] - bits, ones[-1] + bits + 1])
        others = right[first:end]
        near = np.bitwise_count(strip[:, None] ^ others[None, :]) <= bits
        if same:  # each pair once; the two sides may hold the block in different orders
            near &= strip[:, None] < others[None, :]
        i, j = np.nonzero(near)
        if len(i):
            yield _stars(strip[i], others[j])


def tile_pairs(prints: DataFrame, bits: int = MAX_BITS, tile: int = TILE, block: int = BLOCK) -> DataFrame:
    """Blocks of fingerprints to compare (``left``, ``right``, ``same``): every pair within ``bits`` bits meets in one.

    Tiles hold about ``tile`` fingerprints. One with more than ``block`` is
    split by the number of ones, then by hash, and its blocks meet in pairs.
    """
    edges = [64 * k // (bits + 1) for k in range(bits + 2)]
    slots = max(1, prints.count() // tile)
    words = [
        F.struct(
            F.lit(k).alias("word"),
            F.pmod(F.xxhash64(F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - end), 64 - end + start)), F.lit(slots)).alias("slot"),
        )
        for k, (start, end) in enumerate(zip(edges, edges[1:], strict=False))
    ]
    ones = F.bit_count("fingerprint").alias("ones")
    tiled = prints.select("fingerprint", ones, F.inline(F.array(*words)))
    counts = tiled.groupBy("word", "slot", "ones").agg(F.count("*").alias("n"))
    part = F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / block).cast("int") - 1)).alias("part")
    crowded = counts.groupBy("word", "slot").agg(F.sum("n").alias("held")).where(F.col("held") > block).select("word", "slot")
    blocks = (
        counts.join(crowded, ["word", "slot"])
        .select("word", "slot", "ones", part)
        .groupBy("word", "slot")
        .agg(F.collect_list(F.struct("ones", "part")).alias("blocks"))
    )
    parts = F.size(F.filter("blocks", lambda b: b["ones"] == F.col("ones")))
    block_type = "struct<ones:int,part:int>"
    own = F.struct("ones", F.pmod(F.xxhash64("fingerprint"), parts)).cast(block_type)
    whole = F.struct(F.lit(0), F.lit(0)).cast(block_type)  # a tile that is not split is one block
    near = F.filter("blocks", lambda b: F.abs(b["ones"] - F.col("ones")) <= bits)
    dealt = tiled.join(blocks, ["word", "slot"], "left").select(
        "fingerprint", "word", "slot",
        F.when(F.col("blocks").isNull(), whole).otherwise(own).alias("own"),
        F.explode(F.when(F.col("blocks").isNull(), F.array(whole)).otherwise(near)).alias("other"),
    )
    met = dealt.groupBy("word", "slot", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("fingerprint"))).alias("left"),
        F.collect_list(F.when(F.col("own") >= F.col("other"), F.col("fingerprint"))).alias("right"),
    )
    return met.select("left", "right", (F.col("low") == F.col("high")).alias("same"))


def close_fingerprints(prints: DataFrame, bits: int = MAX_BITS, tile: int = TILE, block: int = BLOCK) -> DataFrame:
    """Links (``src``, ``dst``) that connect distinct fingerprints just as all pairs within ``bits`` bits do.

    A link may come once for every word that its ends have in common.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, one in zip(*batch.columns, strict=True):
                held = [x.values.to_numpy(zero_copy_only=False).view(np.uint64) for x in (a, b)]
                for links in close_pairs(*held, bits, one.as_py()):
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links], ["src", "dst"])

    return tile_pairs(prints, bits, tile, block).mapInArrow(compared, "src bigint, dst bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, bits: int = MAX_BITS
) -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is named by the smallest id that links of at most ``bits``
    differing bits reach, the row's own included. Null and wordless texts
    share fingerprint 0 and link like any other. Ids may repeat: such rows
    each get a result. Rows without an id take part, but name no component.
    """
    given = written(fingerprints(docs, id_col, text_col, words).withColumnRenamed(id_col, "id"), "fingerprints")
    prints = written(given.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct_fingerprints")
    links = written(close_fingerprints(prints, bits).distinct(), "fingerprint_links")
    ends = [prints.select(F.col("fingerprint").alias(end), F.col("first").alias(f"{end}_id")) for end in ("src", "dst")]
    by_id = links.join(ends[0], "src").join(ends[1], "dst").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    labels = linked_components(by_id)
    groups = prints.join(labels, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("label", "first").alias("component_id")
    )
    return given.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id, of equal ids any one.

    Rows are told apart by a number of their own, so ids may repeat or be
    missing; a row without id only stays if its whole group has none.
    """
    number = max(docs.columns, key=len) + "_number"  # longer than every name in use
    numbered = written(docs.withColumn(number, F.monotonically_increasing_id()), "numbered_documents")
    groups = near_duplicates(numbered, number, text_col, words, bits).select(F.col(number).alias("row"), "component_id")
    rows = numbered.select(F.col(number).alias("row"), F.col(id_col).alias("id")).join(groups, "row")
    # Only row numbers are joined, so a large group is no key of its own.
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    kept = rows.groupBy("component_id").agg(first).select("first.row")
    others = rows.select("row").join(kept, "row", "left_anti").select(F.col("row").alias(number))
    return numbered.join(others, number, "left_anti").select(docs.columns)


def near_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
