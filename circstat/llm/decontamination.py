"""Finding benchmark passages inside documents, small changes included.

Texts are compared as lower-case letters and digits with single blanks
between. A passage of m characters copied with at most k edits still shares
m - q + 1 - k*q of its runs of q characters with the copy (the q-gram lemma),
and all of them lie on diagonals (position in the document minus position in
the passage) no further than k from one another. So the shared runs are
counted in overlapping bands of diagonals; only bands that reach the bound
are aligned, character by character within the band, to count the edits.

Passages too short for that are looked up as they are, from one word border
to another.

The passages are shared with all tasks in blocks of bounded size; documents
are read as a stream, whole, once per block. What a block finds is stored
before the next one is shared, so memory doesn't grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from circstat.llm.batches import spare_name, text_slices
from circstat.sources.store import written

RUN = 10
# Edits allowed, as a share of a passage's length; RUN times this must stay under 1.
EDITS = 0.08
# Passage characters that are shared with the tasks at a time.
BLOCK_CHARS = 8_000_000
SLOT_BITS = 22
MIX = np.uint64(0x9E3779B97F4A7C15)
UNMIX = np.uint64(pow(int(MIX), -1, 1 << 64))

FOUND = "array<struct<item_id: bigint, start_at: int, end_at: int, edits: int>>"


@cache
def _folded() -> np.ndarray:
    """Lower-case form of each code point that is a letter or digit, else 0."""
    lowered = ((chr(c), chr(c).lower()) for c in range(0x110000))
    return np.fromiter((ord(low) if len(low) == 1 and c.isalnum() else ord(c) * c.isalnum() for c, low in lowered), np.uint32, 0x110000)


def simplified(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the compared form of ``text`` (0 for a blank), and the place of each in ``text``."""
    points = _folded()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    kept = points > 0
    kept[1:] |= kept[:-1] & (points[1:] == 0)
    places = np.flatnonzero(kept)
    return points[places], places


def run_hashes(points: np.ndarray, run: int) -> np.ndarray:
    """A 64-bit hash of every run of ``run`` code points."""
    if len(points) < run:
        return np.empty(0, np.uint64)
    # Runs of 1, 2, 4, ... points are joined to longer ones, so the work grows with the logarithm of the length.
    size, part, done, hashes = 1, points.astype(np.uint64), 0, None
    while True:
        if run & size:
            hashes = part if hashes is None else hashes[: len(part) - done] * MIX + part[done:]
            done += size
        size *= 2
        if size > run:
            return hashes[: len(points) - run + 1] * MIX
        part = part[: -size // 2] * MIX + part[size // 2 :]
        part ^= part >> np.uint64(29)


@dataclass(frozen=True)
class Passages:
    """Indexed passages: compared forms, edit budgets, which slots of hashes are taken, and where each hash occurs.

    ``short`` has the passages under two runs: for each length, by hash.
    """

    ids: list[int]
    texts: list[np.ndarray]
    budgets: np.ndarray
    bounds: np.ndarray
    taken: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    run: int
    short: dict[int, dict[int, list[tuple[int, np.ndarray]]]]


def index_passages(rows: list[tuple[int, str]], run: int = RUN, edits: float = EDITS) -> Passages:
    """Passages ready for searching. Those without a letter or digit are left out."""
    given = [(item, simplified(text)[0]) for item, text in rows]
    given = [(item, points[int(points[0] == 0) : len(points) - int(points[-1] == 0)]) for item, points in given if points.any()]
    short: dict[int, dict[int, list[tuple[int, np.ndarray]]]] = {}
    for item, points in given:
        if len(points) < 2 * run:
            short.setdefault(len(points), {}).setdefault(int(_sums(points)[0][-1]), []).append((item, points))
    held = [(item, points) for item, points in given if len(points) >= 2 * run]
    lengths = np.array([len(points) for _, points in held], int)
    # A short passage gets fewer edits, so that at least one run stays shared.
    budgets = np.minimum((lengths * edits).astype(int), np.maximum(0, (lengths - run) // run))
    hashes = [run_hashes(points, run) for _, points in held]
    items = np.repeat(np.arange(len(held)), [len(h) for h in hashes])
    places = np.concatenate([np.arange(len(h)) for h in hashes] or [np.empty(0, int)])
    flat = np.concatenate(hashes or [np.empty(0, np.uint64)])
    order = np.argsort(flat, kind="stable")
    taken = np.zeros(1 << SLOT_BITS, bool)
    taken[flat >> np.uint64(64 - SLOT_BITS)] = True
    return Passages(
        [item for item, _ in held], [points for _, points in held], budgets, lengths - run + 1 - budgets * run,
        taken, flat[order], items[order], places[order], run, short,
    )


def _sums(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums that give the hash of any stretch of ``points``, and what a stretch's start multiplies it by."""
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(points), MIX)]))
    back = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(points), UNMIX)]))
    return np.concatenate([[np.uint64(0)], np.add.accumulate(points.astype(np.uint64) * powers[:-1])]), back


def find_short(passages: Passages, points: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Item, start and end of the first exact copy of every short passage that stands between word borders."""
    if not passages.short or not len(points):
        return
    sums, back = _sums(points)
    blank = np.concatenate([[True], points == 0, [True]])
    starts = np.flatnonzero(blank[:-2] & ~blank[1:-1])
    for length, known in passages.short.items():
        at = starts[starts + length <= len(points)]
        at = at[blank[at + length + 1]]
        hashes = (sums[at + length] - sums[at]) * back[at]
        seen = set()
        for k in np.flatnonzero(np.isin(hashes, np.fromiter(known, np.uint64, len(known)))):
            start, found = int(at[k]), int(hashes[k])
            if found not in seen:
                copies = [item for item, held in known[found] if np.array_equal(held, points[start : start + length])]
                seen |= {found} if copies else set()
                yield from ((item, start, start + length) for item in copies)


def banded_edits(passage: np.ndarray, points: np.ndarray, low: int, width: int, most: int) -> tuple[int, int] | None:
    """Fewest edits from ``passage`` to any stretch of ``points`` on the diagonals low to low + width, and its end.

    None if that takes more than ``most`` edits.
    """
    row = np.full(len(passage) + width, -1, np.int64)
    start, stop = max(0, low), min(len(points), low + len(row))
    if stop <= start:
        return None
    row[start - low : stop - low] = points[start:stop]
    steps, cost = np.arange(width), np.zeros(width, np.int64)
    for k, point in enumerate(passage):
        new = cost + (row[k : k + width] != point)
        new[:-1] = np.minimum(new[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(new - steps) + steps
        if cost.min() > most:
            return None
    best = int(cost.argmin())
    return int(cost[best]), min(len(points), low + len(passage) + best)


def find_passages(passages: Passages, text: str | None) -> list[dict]:
    """The passages that ``text`` holds: id, stretch of ``text`` and edits of each one's best copy, the first if equal."""
    points, origin = simplified(text or "")
    short = [(item, start, end, 0) for item, start, end in find_short(passages, points)]
    near = [(passages.ids[k], max(0, start), end, edits) for k, (edits, start, end) in sorted(_find_long(passages, points).items())]
    return [
        {"item_id": item, "start_at": int(origin[start]), "end_at": int(origin[end - 1]) + 1, "edits": edits}
        for item, start, end, edits in [*short, *near]
    ]


def _find_long(passages: Passages, points: np.ndarray) -> dict[int, tuple[int, int, int]]:
    """Per passage of two runs or more that ``points`` hold: edits, start and end of its best copy."""
    hashes = run_hashes(points, passages.run)
    at = np.flatnonzero(passages.taken[(hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)])
    starts = np.searchsorted(passages.hashes, hashes[at], "left")
    held = np.searchsorted(passages.hashes, hashes[at], "right") - starts
    if not held.any():
        return {}
    posted = np.repeat(starts - np.cumsum(held) + held, held) + np.arange(held.sum())
    at = np.repeat(at, held)
    item, diagonal = passages.items[posted], at - passages.places[posted] + len(points) + 1_000_000
    span = 2 * passages.budgets[item] + 1
    # Bands are two spans wide and start at every span, so one of them holds all runs of a copy.
    band = diagonal // span
    keys = item * (1 << 40) + band
    bands, counts = np.unique(np.concatenate([keys, keys - 1]), return_counts=True)
    full = counts >= passages.bounds[bands >> 40]
    found: dict[int, tuple[int, int, int]] = {}
    for key in bands[full][np.argsort(-counts[full], kind="stable")]:
        k, number = int(key >> 40), int(key & ((1 << 40) - 1))
        passage, budget = passages.texts[k], int(passages.budgets[k])
        if k in found and found[k][0] == 0:
            continue
        own = diagonal[(keys == key) | (keys - 1 == key)]
        start = int(own.min() + np.bincount(own - own.min()).argmax()) - len(points) - 1_000_000
        if start >= 0 and np.array_equal(points[start : start + len(passage)], passage):
            found[k] = 0, start, start + len(passage)
            continue
        low = number * (2 * budget + 1) - len(points) - 1_000_000
        width = 2 * (2 * budget + 1) + 2 * budget
        done = banded_edits(passage, points, low - budget, width, budget)
        if done and (k not in found or (done[0], done[1]) < (found[k][0], found[k][2])):
            back = banded_edits(passage[::-1], points[: done[1]][::-1], -budget, 2 * budget + 1, budget)
            found[k] = done[0], done[1] - (back[1] if back else len(passage)), done[1]
    return found


def mark_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    run: int = RUN, edits: float = EDITS, block_chars: int = BLOCK_CHARS, found_col: str = "passages",
) -> DataFrame:
    """``docs`` with ``found_col``: the benchmark passages each text holds, none being an empty list.

    Each entry has the item's id, the stretch of the text (code points, end
    exclusive) and the edits. Null or empty texts hold nothing, null items
    are held by nothing; a repeated item is listed once per repeat. A column
    already named ``found_col`` is replaced.
    """
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(F.col(item_col).cast("bigint"), item_text_col)
    chars = items.agg(F.sum(F.char_length(item_text_col))).first()[0] or 0
    blocks = chars // block_chars + 1
    given = docs.drop(found_col)

    def searched(rows: DataFrame, block: int, every: bool) -> DataFrame:
        """``rows`` with the passages of one block in their texts; those without any only if ``every`` row is wanted."""
        part = items.where(F.pmod(F.xxhash64(item_text_col, item_col), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast(index_passages([tuple(r) for r in part.collect()], run, edits))
        shape = StructType([*rows.schema.fields, *rows.sparkSession.createDataFrame([], f"`{found_col}` {FOUND}").schema.fields])
        at, kind = rows.columns.index(text_col), to_arrow_type(shape[found_col].dataType)

        def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, at):
                    found = [find_passages(shared.value, text) for text in part.column(at).to_pylist()]
                    out = pa.RecordBatch.from_arrays([*part.columns, pa.array(found, kind)], shape.names)
                    yield out if every else out.filter(pa.array(list(map(bool, found)), pa.bool_()))

        return rows.mapInArrow(marked, shape)

    if blocks == 1:
        return searched(given, 0, True)
    number = spare_name(given, "row_number")
    numbered = written(given.withColumn(number, F.monotonically_increasing_id()), "searched_documents")
    texts = numbered.select(number, text_col)
    found = [written(searched(texts, block, False).select(number, found_col), "found_passages") for block in range(blocks)]
    together = reduce(DataFrame.unionAll, found).groupBy(number).agg(F.flatten(F.collect_list(found_col)).alias(found_col))
    return numbered.join(together, number, "left").select(*given.columns, F.coalesce(found_col, F.array().cast(FOUND)).alias(found_col))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage of two words or more; a single word tells no copy."""
    found = spare_name(docs, "passages")
    passages = benchmark.where(F.col("text").rlike(r"[\p{L}\p{N}][^\p{L}\p{N}]+[\p{L}\p{N}]"))
    return mark_passages(docs, passages, found_col=found).where(F.size(found) == 0).select(docs.columns)


def benchmark_passages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in every document: doc_id, item_id, stretch of the text and edits."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return marked.select("doc_id", F.inline("passages"))
