"""SentencePiece encoding and decoding of whole documents.

Encoding chooses, among all ways to cut a text into pieces of the
vocabulary, the one with the highest sum of log scores (unigram Viterbi).
The pieces are found with a double-array trie over bytes. Blanks belong to
the piece after them, so texts are cut before blanks first and each distinct
chunk is solved once; numpy solves all new chunks of a batch together.
Characters that no piece covers fall back to one piece per byte.

A vocabulary made by pair merging has merge ranks instead of scores; their
logarithm under Zipf's law (minus the log of the rank) then serves as score.
Decoding gives back exactly the encoded text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circstat.llm.batches import text_slices

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Chunks remembered by a task before it starts afresh.
MOST_CHUNKS = 300_000
CHUNK = re.compile(r" *[^ \n]+|\n| +")
# Cost of falling back to bytes, below the lowest score of all pieces.
FALLBACK = 10.0


@dataclass(frozen=True)
class Trie:
    """Double-array trie: node ``n`` has a child by byte ``b`` at ``base[n] + b`` if ``check`` there is ``n``."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def build_trie(pieces: list[tuple[bytes, int]]) -> Trie:
    """The trie of ``pieces`` (bytes, id); the root is node 0."""
    children: list[dict[int, int]] = [{}]
    ids = [-1]
    for text, number in pieces:
        node = 0
        for byte in text:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ids.append(-1)
            node = children[node][byte]
        ids[node] = number
    size = 2 * len(children) + 512
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free = bytearray(b"\1") * size
    free[0], first, work = 0, 1, [(0, 0)]
    while work:
        node, cell = work.pop()
        piece[cell] = ids[node]
        if not children[node]:
            continue
        codes = sorted(children[node])
        first = free.index(1, first)
        start = max(first, codes[0] + 1)
        while True:
            start = free.index(1, start)
            at = start - codes[0]
            if all(free[at + code] for code in codes):
                break
            start += 1
        base[cell] = at
        for code in codes:
            free[at + code] = 0
            check[at + code] = cell
            work.append((children[node][code], at + code))
    return Trie(base, check, piece)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes (blanks for the marker), their log scores, and the id of the piece of each single byte."""

    pieces: list[bytes]
    scores: np.ndarray
    trie: Trie
    byte_ids: np.ndarray

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.pieces))


def vocabulary(pieces: list[tuple[str, float, str]]) -> Vocabulary:
    """A vocabulary from (piece, score, kind) by id; kinds are ``normal``, ``byte`` and ``control``.

    Texts are solved chunk by chunk, so pieces must hold blanks only in
    front, and no newline next to other characters.
    """
    held = [text.replace(MARKER, " ").encode() if kind == "normal" else b"" for text, _, kind in pieces]
    if any(CHUNK.fullmatch(h.decode()) is None for h in held if h):
        raise ValueError("a piece runs across a blank or a newline")
    byte_ids = np.full(256, -1, np.int32)
    for number, (text, _, kind) in enumerate(pieces):
        if kind == "byte":
            byte_ids[int(text[3:5], 16)] = number
    if (byte_ids < 0).any():
        raise ValueError("the vocabulary has no piece for some bytes")
    scores = np.array([score for _, score, _ in pieces], float)
    normal = np.array([bool(h) for h in held])
    # Merge ranks are whole numbers, log scores aren't; pieces that never come from a merge have a very low rank.
    if np.array_equal(scores[normal], np.round(scores[normal])):
        scores[normal] = -np.log1p(-scores[normal])
    return Vocabulary(held, scores, build_trie([(h, k) for k, h in enumerate(held) if h]), byte_ids)


def read_vocabulary(model_file: str) -> Vocabulary:
    """The pieces of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    kinds = ["byte" if model.is_byte(k) else "control" if model.is_control(k) or model.is_unknown(k) else "normal" for k in range(len(model))]
    return vocabulary([(model.id_to_piece(k), model.get_score(k), kind) for k, kind in enumerate(kinds)])


def _matches(words: Vocabulary, flat: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and id of every piece that occurs in ``flat`` without passing its chunk's end."""
    trie, at = words.trie, np.arange(len(flat))
    node = np.zeros(len(flat), np.int64)
    found = []
    for length in range(1, words.longest + 1):
        cell = trie.base[node] + flat[at + length - 1]
        there = trie.check[cell] == node
        at, node = at[there], cell[there]
        number = trie.piece[node]
        full = number >= 0
        found.append((at[full], np.full(full.sum(), length), number[full]))
        on = at + length < ends[at]
        at, node = at[on], node[on]
        if not len(at):
            break
    starts, lengths, numbers = (np.concatenate(x) for x in zip(*found, strict=True))
    return starts, lengths, numbers


def solve(words: Vocabulary, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of all ``chunks`` in one array, and how many each chunk has."""
    flat = np.frombuffer(b"".join(chunks), np.uint8).astype(np.int64)
    sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
    offsets = np.cumsum(sizes) - sizes
    starts, lengths, numbers = _matches(words, flat, np.repeat(offsets + sizes, sizes))
    # A character that isn't a piece itself may be spelled in bytes.
    heads = np.flatnonzero((flat & 0xC0) != 0x80)
    wide = np.diff(np.append(heads, len(flat)))
    single = np.zeros(len(flat) + 1, bool)
    width_at = np.zeros(len(flat), np.int64)
    width_at[heads] = wide
    single[starts[lengths == width_at[starts]]] = True
    spelled = ~single[heads]
    lowest = words.scores.min() - FALLBACK
    starts = np.concatenate([starts, heads[spelled]])
    lengths = np.concatenate([lengths, wide[spelled]])
    scores = np.concatenate([words.scores[numbers], np.full(spelled.sum(), lowest)])
    numbers = np.concatenate([numbers, np.full(spelled.sum(), -1)])
    # Every path passes the places that no link runs across, so the parts between them are solved side by side.
    across = np.cumsum(np.bincount(starts + 1, minlength=len(flat) + 1) - np.bincount(starts + lengths, minlength=len(flat) + 1)[: len(flat) + 1])
    chunk_starts, offsets = offsets, np.flatnonzero(across[: len(flat)] == 0)
    sizes = np.diff(np.append(offsets, len(flat)))
    chunk = np.searchsorted(chunk_starts, offsets, "right") - 1
    # Steps go by position within the part, then length: no two links of a step end at the same place.
    place = starts - np.repeat(offsets, sizes)[starts]
    step = place * (words.longest + 4) + lengths
    # Parts are mostly short, and numpy sorts 16-bit numbers several times faster.
    order = np.argsort(step.astype(np.uint16) if step.max() < 1 << 16 else step, kind="stable")
    starts, lengths, numbers, scores, step = starts[order], lengths[order], numbers[order], scores[order], step[order]
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1), len(step)]
    # Each part has a node before its first byte, so part k's nodes are shifted by k.
    shift = np.repeat(np.arange(len(offsets)), sizes)[starts]
    tail, head = starts + shift, starts + shift + lengths
    best = np.full(len(flat) + len(offsets), -np.inf)
    best[offsets + np.arange(len(offsets))] = 0.0
    link = np.full(len(best), -1)
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        reached = best[tail[a:b]] + scores[a:b]
        better = np.flatnonzero(reached > best[head[a:b]])
        best[head[a:b][better]] = reached[better]
        link[head[a:b][better]] = better + a
    # Walk back from all ends at once; bytes of a spelled character go in backwards as well.
    node, owner, laid, owners = offsets + sizes + np.arange(len(offsets)), np.arange(len(offsets)), [], []
    while len(node):
        used = link[node]
        spell = numbers[used] < 0
        laid.append(np.where(spell, -1 - starts[used], numbers[used]))
        owners.append(owner)
        node = tail[used]
        on = link[node] >= 0
        node, owner = node[on], owner[on]
    laid, owners = np.concatenate(laid)[::-1], np.concatenate(owners)[::-1]
    order = np.argsort(owners, kind="stable")
    laid, owners = laid[order], owners[order]
    spell = laid < 0
    repeats = np.ones(len(laid), np.int64)
    repeats[spell] = width_at[-1 - laid[spell]]
    ids = np.repeat(laid, repeats)
    within = np.arange(len(ids)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    spelled = ids < 0
    ids[spelled] = words.byte_ids[flat[-1 - ids[spelled] + within[spelled]]]
    return ids, np.bincount(chunk[np.repeat(owners, repeats)], minlength=len(chunks))


class _Numbered(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts, remembering the chunks it has solved."""

    def __init__(self, words: Vocabulary):
        self.words = words
        self.known = _Numbered()
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Lists of piece ids; a text gets one blank in front, null stays null and empty stays empty."""
        if len(self.known) > MOST_CHUNKS:
            self.__init__(self.words)
        solved = len(self.known)
        cut = [CHUNK.findall(" " + text) if text else [] for text in texts]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        used = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, sizes.sum())
        if len(self.known) > solved:
            ids, counts = solve(self.words, [c.encode("utf-8", "surrogatepass") for c in islice(self.known, solved, None)])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        counts = self.ends[used + 1] - self.ends[used]
        laid = np.repeat(self.ends[used] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        offsets = np.concatenate([[0], np.concatenate([[0], np.cumsum(counts)])[np.cumsum(sizes)]]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(self.ids[laid]), mask=pa.array([t is None for t in texts]))


def decode(words: Vocabulary, ids: list[int] | None) -> str | None:
    """The text of a list of piece ids: markers become blanks, byte pieces characters, and the first blank goes."""
    if ids is None:
        return None
    spelled = {int(number): bytes([byte]) for byte, number in enumerate(words.byte_ids)}
    return b"".join([words.pieces[k] or spelled.get(k, b"") for k in ids]).decode("utf-8", "replace")[1:]


def encode_documents(docs: DataFrame, words: Vocabulary, text_col: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids`` (null for a null text); a column already named so is replaced."""
    given = docs.drop("piece_ids")
    at, names = given.columns.index(text_col), [*given.columns, "piece_ids"]
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for part in text_slices(batch, at):
                yield pa.RecordBatch.from_arrays([*part.columns, encoder.encode(part.column(at).to_pylist())], names)

    return given.mapInArrow(encoded, given.withColumn("piece_ids", F.lit(None).cast("array<int>")).schema)


def decode_documents(docs: DataFrame, words: Vocabulary, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """``docs`` with ``text_col`` read back from the piece ids, replacing a column of that name."""
    given = docs.drop(text_col)
    at, names = given.columns.index(ids_col), [*given.columns, text_col]
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(shared.value.pieces, dtype=object)
        table[shared.value.byte_ids] = [bytes([byte]) for byte in range(256)]
        for batch in batches:
            texts = [
                None if ids is None else b"".join(table[ids]).decode("utf-8", "replace")[1:]
                for ids in (x.values.to_numpy() if x.is_valid else None for x in batch.column(at))
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return given.mapInArrow(decoded, given.withColumn(text_col, F.lit(None).cast("string")).schema)


def encoded_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Per document its piece ids, their number, and whether decoding them gives the very text back."""
    words = read_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids = encode_documents(docs.select("doc_id", "text", F.xxhash64("text").alias("before")), words).drop("text")
    return decode_documents(ids, words).select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), (F.xxhash64("text") == F.col("before")).alias("round_trip")
    )


def encoded_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of every document, with the model file in the folder named by TOKENIZER_DIR."""
    return encoded_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
