"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit, a binary classifier
tells the languages whose bit is one from the others by a text's letter
pairs and triples. A text gets the language whose codeword costs the least:
each bit's cost is the logistic loss of its classifier's verdict, so a sure
classifier weighs more than a doubtful one, and a few wrong bits do not
change the answer. If the next codeword costs about as little, the text is
flagged as ambiguous.

Fitting counts n-grams on the cluster over a bounded sample of labelled
documents; the driver only receives one count per language and n-gram slot.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from circstat.llm.batches import spare_name, text_slices

UNDETERMINED = "und"
FOUND = ("lang_pred", "score", "ambiguous")
SLOTS = 1 << 16
# At most about this many documents of each language are fitted on.
DOCS_PER_LANGUAGE = 2000
# Longer texts are counted in pieces of about this many characters, which bounds the memory.
PIECE = 1 << 18
GAP = re.compile(r"[\W\d_]")
# A best codeword whose share of the belief is smaller is flagged.
SURE = 0.6


@dataclass(frozen=True)
class Model:
    """Languages, their codewords (-1 or 1 per bit) and the n-gram weights of each bit's classifier."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 per language: every possible split of few languages, well separated random ones of many."""
    if languages <= 5:
        splits = np.arange(1, 1 << max(0, languages - 1))
        return np.array([(splits << 1 >> k & 1) * 2 - 1 for k in range(languages)]).reshape(languages, -1)
    rng, best = np.random.default_rng(0), None
    for _ in range(200):
        codes = rng.choice([-1, 1], (languages, math.ceil(10 * math.log2(languages))))
        agree = codes @ codes.T - 2 * codes.shape[1] * np.eye(languages)
        if best is None or agree.max() < best[0]:
            best = agree.max(), codes
    return best[1]


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_slots(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all letter pairs and triples, and for each the number of its text. What is no letter counts as a space."""
    lowered = [f" {t.lower()} " if t else "  " for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    letter = _letters()[points]
    points = np.where(letter, points, 0).astype(np.uint64)
    pairs = points[:-1] * np.uint64(0x110000) + points[1:]
    triples = points[:-2] * np.uint64(0x1000003) + pairs[1:] * np.uint64(0x9E3779B1)
    slots, owners = [], []
    for grams, width, there in (
        (pairs, 2, letter[:-1] | letter[1:]), (triples, 3, letter[1:-1] & (owner[:-2] == owner[2:])),
    ):
        grams, owned = grams[there], owner[: len(owner) - width + 1][there]
        slots.append((grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64) ^ (width == 2))
        owners.append(owned)
    return np.concatenate(slots), np.concatenate(owners)


def pieces(text: str | None, size: int) -> Iterator[str | None]:
    """``text`` in stretches of about ``size`` characters, cut between words, so their n-grams are those of the text.

    Only a word longer than ``size`` is cut inside.
    """
    start = 0
    while text and len(text) - start > 2 * size:
        gap = GAP.search(text, start + size, start + 2 * size)
        end = gap.start() if gap else start + 2 * size
        yield text[start:end]
        start = end
    yield text[start:] if start else text


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per (language, slot) of each slice of (language, text)."""
    for batch in batches:
        for part in text_slices(batch, 1):
            names, which = np.unique(np.array(part.column(0).to_pylist(), dtype=object), return_inverse=True)
            for held, slots, owners in _slots_by_piece(part.column(1).to_pylist()):
                keys, counts = np.unique(which[held][owners] * SLOTS + slots, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[keys // SLOTS], pa.string()), pa.array(keys % SLOTS), pa.array(counts)], ["lang", "slot", "n"]
                )


def _slots_by_piece(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Numbers of texts, the slots of their n-grams and the place of each one's text among the numbers; long texts come in pieces."""
    short = np.array([k for k, text in enumerate(texts) if len(text or "") <= 2 * PIECE], int)
    yield short, *ngram_slots([texts[k] for k in short])
    for k in sorted(set(range(len(texts))) - set(short.tolist())):
        for piece in pieces(texts[k], PIECE):
            yield np.array([k]), *ngram_slots([piece])


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", docs_per_language: int = DOCS_PER_LANGUAGE) -> Model:
    """A model of the languages of ``labelled``; rows with a null text or language teach nothing.

    Of a language with more than ``docs_per_language`` rows, about that many
    are used, picked by a hash of the text, so the same rows give the same
    model however they are split into files.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return Model((), np.empty((0, 0)), np.empty((SLOTS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / sizes[k]))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    counts = rows.where(drawn).mapInArrow(_counted, "lang string, slot bigint, n bigint")
    table = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros((len(languages), SLOTS))
    seen[table["lang"].map(languages.index).to_numpy(int), table["slot"].to_numpy(int)] = table["n"]
    rates = (seen + 0.5) / (seen + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [np.log((codes == bit).T / np.maximum(1, (codes == bit).sum(axis=0))[:, None] @ rates) for bit in (1, -1)]
    return Model(languages, codes, np.ascontiguousarray((sides[0] - sides[1]).T, np.float32))


def decode(model: Model, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and ambiguity of every text."""
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
    found, sums = np.zeros(len(texts), np.int64), np.zeros((len(texts), model.codes.shape[1]))
    for held, slots, owners in _slots_by_piece(texts):
        found[held] += np.bincount(owners, minlength=len(held))
        for bit, weights in enumerate(model.weights.T):
            sums[held, bit] += np.bincount(owners, weights[slots], len(held))
    # N-grams of one text overlap: the evidence of many counts as that of up to 40 separate ones.
    verdicts = sums / np.maximum(found, 1)[:, None] * np.minimum(found, 120)[:, None] / 3
    costs = np.logaddexp(0, -verdicts[:, None, :] * model.codes[None]).sum(axis=2)
    belief = np.exp(costs.min(axis=1, keepdims=True) - costs)
    belief /= belief.sum(axis=1, keepdims=True)
    best = belief.argmax(axis=1)
    score = np.where(found > 0, belief[np.arange(len(texts)), best], 0.0)
    named = [model.languages[k] if n else UNDETERMINED for k, n in zip(best, found, strict=True)]
    return named, score, score < SURE


def identify(docs: DataFrame, model: Model, text_col: str = "text", found_cols: tuple[str, str, str] = FOUND) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, or as ``found_cols`` names them.

    Columns that have these names are replaced.
    A null text, or one without a letter, is ``und`` with score 0; so is
    every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    given = docs.drop(*found_cols)
    at = given.columns.index(text_col)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, at):
                found = decode(shared.value, part.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, found)], names)

    names = [*given.columns, *found_cols]
    added = StructType([StructField(name, kind) for name, kind in zip(found_cols, (StringType(), DoubleType(), BooleanType()), strict=True)])
    return given.mapInArrow(predicted, StructType([*given.schema.fields, *added.fields]))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from fitting, to measure accuracy: a third of all ids, chosen by their CRC-32."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def keep_known_languages(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` without the rows that have no language (``und``); the model is fitted on ``labelled`` (default: ``docs``).

    If there are no labels to learn from, every text with a letter stays.
    """
    model = fit((docs if labelled is None else labelled).where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = tuple(spare_name(docs, name) for name in FOUND)
    return identify(docs, model, found_cols=found).where(F.col(found[0]) != UNDETERMINED).select(docs.columns)


def document_languages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
