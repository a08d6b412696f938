"""Near-duplicate vectors by product quantisation, exact to the last link.

Vectors of a label are dealt into inverted lists by their nearest coarse
centre. What is left after subtracting the centre is stored as one code per
subspace. A vector looks into every list that can hold a neighbour within
the radius: geometry bounds how far behind the border between two centres
that can be, so no list is left out. There, distances to all codes come from
tables by lookup. A code is looked at closer if its distance, less its own
known coding error, is within the radius; the exact cosine decides.

Centres and codes are fitted on a bounded sample, and their number grows
with the vectors'. They only steer the search; the links do not depend on
them. Vectors of a rarer length are steered by as many components as the
common ones have. Equal vectors are merged first.
Links are counted where they are found, and a crowd of close vectors leaves
a task as counts and links to one of them, not as all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circstat.llm.simhash import _stars
from circstat.operators.graph import linked_components
from circstat.sources.store import written

COSINE = 0.98
SAMPLE = 20_000
# There is a list for about so many vectors, up to a number that the driver can fit.
LIST_ROWS, MOST_LISTS = 2048, 4096
SUBSPACES, CODES = 8, 128
BLOCK = 2048


@dataclass(frozen=True)
class Quantiser:
    """Coarse centres, and per subspace the codes of what is left."""

    centres: np.ndarray
    codes: list[np.ndarray]

    def split(self, left: np.ndarray) -> list[np.ndarray]:
        return np.array_split(left, len(self.codes), axis=-1)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a * a).sum(-1)[:, None] + (b * b).sum(-1)[None, :] - 2 * a @ b.T)


def _means(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """``count`` centres of ``points`` (fewer if there are fewer points)."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        near = _squared(points, centres).argmin(1)
        held = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, column, len(centres)) for column in points.T], 1)
        centres[held > 0] = sums[held > 0] / held[held > 0, None]
    return centres


def fit(sample: np.ndarray, lists: int) -> Quantiser:
    centres = _means(sample, lists)
    left = sample - centres[_squared(sample, centres).argmin(1)]
    return Quantiser(centres, [_means(part, CODES) for part in np.array_split(left, min(SUBSPACES, sample.shape[1]), axis=1)])


def unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def probes(quantiser: Quantiser, points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every point's own list, and (point, list) for each list not before it that may hold a neighbour."""
    far = _squared(points, quantiser.centres)
    own = far.argmin(1)
    apart = np.sqrt(_squared(quantiser.centres, quantiser.centres))[own]
    # A neighbour in another list lies behind the plane between the centres, at most the radius away.
    reach = far - far[np.arange(len(points)), own][:, None] <= 2 * (radius + 1e-6) * apart + 1e-9
    who, where = np.nonzero(reach & (np.arange(len(quantiser.centres)) >= own[:, None]))
    return own, who, where


def encode(quantiser: Quantiser, place: int, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of vectors in list ``place``, a column per subspace, and how far the codes are from the vectors."""
    far = [_squared(left, codes) for codes, left in zip(quantiser.codes, quantiser.split(held - quantiser.centres[place]), strict=True)]
    return np.stack([f.argmin(1) for f in far], 1), np.sqrt(sum(f.min(1) for f in far))


def linked(
    quantiser: Quantiser, place: int, asked: tuple[np.ndarray, np.ndarray], held: np.ndarray, coded: tuple[np.ndarray, np.ndarray], cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asked, held) with at least ``cosine``; all ``held`` are in list ``place`` and ``coded`` there.

    ``asked`` has the vectors twice: as they steer the search, and whole.
    """
    codes, error = coded
    steer, whole = asked
    distance = np.zeros((len(steer), len(held)))
    for k, question in enumerate(quantiser.split(steer - quantiser.centres[place])):
        distance += _squared(question, quantiser.codes[k])[:, codes[:, k]]
    i, j = np.nonzero(np.sqrt(distance) <= np.sqrt(max(0.0, 2 - 2 * cosine)) + error + 1e-6)
    close = np.concatenate([np.einsum("ij,ij->i", whole[i[k : k + 8192]], held[j[k : k + 8192]]) for k in range(0, max(1, len(i)), 8192)])
    return i[close >= cosine], j[close >= cosine]


def _found(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> pa.RecordBatch:
    """Linked pairs as a row per vector: how many rows it links to, and a vector of its crowd."""
    ends, which = np.unique(np.concatenate([left, right]), return_inverse=True)
    links = np.bincount(which, np.concatenate([n_right, n_left]), len(ends)).astype(np.int64)
    into = ends.copy()
    a, b = _stars(left, right)
    into[np.searchsorted(ends, a)] = b
    return pa.RecordBatch.from_arrays([pa.array(ends), pa.array(links), pa.array(into)], ["src", "links", "dst"])


def steered(vectors: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` components of ``vectors``, zeros where there are fewer: never further apart than the vectors."""
    return np.pad(vectors[:, :size], ((0, 0), (0, max(0, size - vectors.shape[1]))))


def _rows(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(float)


def _runs(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Stretches of rows (from, to) with vectors of one length and bounded number."""
    start = 0
    for row in range(1, len(sizes) + 1):
        if row == len(sizes) or sizes[row] != sizes[start] or row - start == 4096:
            yield start, row
            start = row


def _paired(dealt: DataFrame, sizes: DataFrame, block: int) -> DataFrame:
    """``dealt`` once for every pair of blocks (``held_part``, ``asking_part``) of its list that it takes part in.

    A list with few rows is one pair; in larger ones every pair of blocks is
    a group of its own, so no list is too large for a task.
    """
    parts = sizes.select("label", "size", "place", F.ceil(F.col("own") / block).alias("held_parts"), F.ceil(F.col("rows") / block).alias("asking_parts"))
    given = dealt.join(parts.where("asking_parts > 1"), ["label", "size", "place"], "left")
    held, asking = (F.greatest(F.coalesce(c, F.lit(1)), F.lit(1)) for c in ("held_parts", "asking_parts"))
    given = given.withColumns({
        "held_parts": held, "own_held": F.when(F.col("own"), F.pmod(F.xxhash64("number"), held)),
        "own_asking": F.pmod(F.xxhash64("number", F.lit(1)), asking),
        "asking_parts": asking,
    })
    asks = F.transform(F.sequence(F.lit(0), F.col("held_parts") - 1), lambda part: F.struct(part.cast("bigint").alias("held_part"), F.col("own_asking").alias("asking_part")))
    holds = F.transform(F.sequence(F.lit(0), F.col("asking_parts") - 1), lambda part: F.struct(F.col("own_held").alias("held_part"), part.cast("bigint").alias("asking_part")))
    pairs = given.withColumn("pair", F.explode(F.when(F.col("own"), F.array_union(asks, holds)).otherwise(asks)))
    return pairs.select(
        "label", "size", "place", "pair.*", "number", "n", "own", "vector",
        F.coalesce(F.col("own_held") == F.col("pair.held_part"), F.lit(False)).alias("holds"), (F.col("own_asking") == F.col("pair.asking_part")).alias("asks"),
    )


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = COSINE, block: int = BLOCK
) -> DataFrame:
    """Per row: its id, ``n_links``, ``component_id`` and ``kept`` (whether it is its component's smallest id).

    Rows link if their labels are equal and their vectors, of one length,
    have at least this ``cosine``. Rows with a null label or vector, null or
    non-finite components, or only zeros link with nothing. Ids may be of any
    type and may repeat.
    """
    spark = vectors.sparkSession
    kind = "float" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "double"
    vector = F.col(vector_col).cast(f"array<{kind}>")
    # Equal vectors share their digests; only these are joined later, not the vectors.
    same = ["label", "size", "digest", "digest2"]
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    given = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"))
    given = written(given.select(
        "*", F.size("vector").alias("size"), F.xxhash64("vector").alias("digest"), F.xxhash64(F.lit(1), "vector").alias("digest2"),
        (F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).alias("valid"),
    ), "vectors")
    merged = given.where("valid").groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("n"), F.first("vector").alias("vector"))
    merged = written(merged.withColumn("number", F.monotonically_increasing_id()), "distinct_vectors")
    count = merged.count()
    if count == 0:
        return given.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    size = merged.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()["size"]
    drawn = merged.where(F.pmod(F.xxhash64("digest"), F.lit(1 << 30)) < min(1.0, SAMPLE / count) * (1 << 30) + 1)
    sample = [r.vector for r in drawn.where(F.col("size") == size).select("vector").limit(2 * SAMPLE).collect()] or [[1.0] * size]
    shared = spark.sparkContext.broadcast(fit(unit(np.array(sample, float)), min(MOST_LISTS, max(1, count // LIST_ROWS))))
    radius = float(np.sqrt(max(0.0, 2 - 2 * cosine)))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every row in its own list, and in all others that may hold a neighbour."""
        for batch in batches:
            for start, stop in _runs(batch["size"].to_pylist()):
                part = batch.slice(start, stop - start)
                own, who, where = probes(shared.value, steered(unit(_rows(part["vector"])), size), radius)
                columns = [part[c].take(pa.array(who)) for c in part.schema.names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(where.astype(np.int32)), pa.array(where == own[who])], [*part.schema.names, "place", "own"])

    shape = f"label string, size int, number bigint, n bigint, vector array<{kind}>, place int, own boolean"
    lists = merged.select("label", "size", "number", "n", "vector").mapInArrow(dealt, shape)
    sizes = written(lists.groupBy("label", "size", "place").agg(F.count_if("own").alias("own"), F.count("*").alias("rows")), "vector_lists")
    cells = _paired(lists, sizes, block).groupBy("label", "size", "place", "held_part", "asking_part").agg(
        F.collect_list(F.struct("number", "n", "own", "holds", "asks", "vector")).alias("rows")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, cell in zip(batch["place"].to_pylist(), batch["rows"], strict=True):
                number, n, own, holds, asks = (cell.values.field(k).to_numpy(zero_copy_only=False) for k in range(5))
                if len(number) < 2 or not holds.any():
                    continue
                points = unit(_rows(cell.values.field(5)))
                steer = steered(points, size)
                held, asking = np.flatnonzero(holds), np.flatnonzero(asks)
                coded = encode(shared.value, place, steer[held])
                for at in range(0, len(asking), 256):
                    part = asking[at : at + 256]
                    i, j = linked(shared.value, place, (steer[part], points[part]), points[held], coded, cosine)
                    i, j = part[i], held[j]
                    # Rows of one list ask for each other: each pair counts once.
                    once = (number[i] < number[j]) | ~own[i]
                    if once.any():
                        yield _found(number[i[once]], number[j[once]], n[i[once]], n[j[once]])

    links = written(cells.select("place", "rows").mapInArrow(compared, "src bigint, links bigint, dst bigint"), "vector_links")
    degrees = links.groupBy(F.col("src").alias("number")).agg(F.sum("links").alias("links"))
    labels = linked_components(links).select(F.col("node").alias("number"), F.col("label").alias("component"))
    firsts = merged.select("number", "first").join(labels, "number").groupBy("component").agg(F.min("first").alias("component_id"))
    groups = merged.drop("vector").join(degrees, "number", "left").join(labels, "number", "left").join(firsts, "component", "left").select(
        *same, F.lit(True).alias("valid"), (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first").alias("component_id"),
    )
    found = given.drop("vector").join(groups, [*same, "valid"], "left")
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def near_vectors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding among those of its label."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
