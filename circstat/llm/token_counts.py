"""Counting the tokens of whole documents without encoding most of their words.

A pair-merging vocabulary never joins characters across the blank before a
word or across a line break, so a text's tokens are those of its words, one
after the other. Before any text is read, every string of the vocabulary is
encoded by itself: those that come back as one token are known to be whole.
A word of a text that is such a string counts one without further work; only
the other words go through the merging, and a task remembers their counts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from circstat.llm.batches import text_slices

MODEL_FILE = "piece_bpe_32k.model"
# Documents with more tokens than this do not fit into one training sequence.
MOST_TOKENS = 4096
MARKER = "▁"
# Line breaks stand alone; every other word takes the blanks before it along.
WORD = re.compile(r" *[^ \n]+|\n| +")
# Merged words that a task remembers, and the longest of them.
MOST_WORDS, LONGEST_WORD = 500_000, 64


class Counter:
    """Counts tokens as the model's own library does, without begin or end tokens."""

    def __init__(self, model: bytes, whole: frozenset[str]):
        self.model, self.whole = model, whole
        self.merged: dict[str, int] = {}

    def __reduce__(self):
        return Counter, (self.model, self.whole)

    @cached_property
    def tool(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def merge(self, words: list[str]) -> Iterator[int]:
        """The number of tokens of each word, as it stands inside a text."""
        # The library puts a blank before every text; a line break keeps it off the word.
        before = len(self.tool.encode("\n"))
        return (len(ids) - before for ids in self.tool.encode(["\n" + word for word in words], num_threads=1))

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; null and empty texts have none."""
        # The library reads the marker as a blank and puts one blank in front.
        cut = [WORD.findall(" " + text.replace(MARKER, " ")) if text else [] for text in texts]
        rest = [[word for word in words if word not in self.whole] for words in cut]
        if len(self.merged) > MOST_WORDS:
            self.merged.clear()
        new = list({word for word in chain.from_iterable(rest) if word not in self.merged})
        here = dict(zip(new, self.merge(new), strict=True))
        self.merged.update((word, n) for word, n in here.items() if len(word) <= LONGEST_WORD)
        return [
            len(words) - len(others) + sum(here[word] if word in here else self.merged[word] for word in others)
            for words, others in zip(cut, rest, strict=True)
        ]


def whole_tokens(model: bytes, strings: Iterable[str] | None = None) -> frozenset[str]:
    """Those of ``strings`` (default: the whole vocabulary) that are words and encode to one token by themselves."""
    counter = Counter(model, frozenset())
    if strings is None:
        tool = counter.tool
        strings = (tool.id_to_piece(k) for k in range(len(tool)) if not (tool.is_byte(k) or tool.is_control(k) or tool.is_unknown(k)))
    words = [word for text in strings if WORD.fullmatch(word := text.replace(MARKER, " "))]
    return frozenset(word for word, n in zip(words, counter.merge(words), strict=True) if n == 1)


def read_counter(model_file: str) -> Counter:
    """The counter of a pair-merging SentencePiece model.

    Fails if a string of the vocabulary runs across a blank or a line break,
    as words could not be counted one by one then.
    """
    with open(model_file, "rb") as file:
        counter = Counter(file.read(), frozenset())
    pieces = (counter.tool.id_to_piece(k).replace(MARKER, " ") for k in range(len(counter.tool)))
    if any(WORD.fullmatch(piece) is None for piece in pieces):
        raise ValueError("a piece runs across a blank or a line break")
    return Counter(counter.model, whole_tokens(counter.model))


def token_counts(
    docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", most_tokens: int = MOST_TOKENS
) -> DataFrame:
    """Per row its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, whether it has more than ``most_tokens``.

    A null text counts as empty; repeated rows each get a result. The model
    file (default: the one in the folder named by TOKENIZER_DIR) is read here
    and sent to the tasks, at a size that does not depend on the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_counter(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                sizes = pa.compute.binary_length(part.column(1)).cast(pa.int64())
                tokens = pa.array(shared.value.count(part.column(1).to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), sizes, tokens], [id_col, "n_bytes", "n_tokens"])

    given = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = given.mapInArrow(counted, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
    return found.withColumn("over_limit", F.col("n_tokens") > most_tokens)


def document_token_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one training sequence."""
    return token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
