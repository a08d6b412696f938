"""Formatting conversations as token ids for training, and reading them back.

A turn becomes ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and
a newline. The two control strings are reserved ids that no text can
produce: role and text are encoded by themselves and the reserved ids are
spliced in between. Control strings that occur in a text are escaped with a
backslash, so that the decoded form can be taken apart again as well. The
loss mask covers the tokens of assistant texts; it is the running sum of +1
where such a text begins and -1 where it ends.

Turns are encoded one by one. Only digests need a conversation's turns in
order; they are updated turn by turn, so a task never holds a whole
conversation, however long it is.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circstat.llm.batches import text_slices

START, END = "<|im_start|>", "<|im_end|>"
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the rank files' texts are cut before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TRAINED_ROLE = "assistant"

TURNS = "conv_id bigint, turn bigint, ids array<int>, loss array<boolean>"
READ = "conv_id bigint, turn bigint, role string, text string, loss_text string, formatted_chars bigint"


@cache
def tokenizer(ranks_file: str) -> tuple[tiktoken.Encoding, int, int]:
    """The encoding of a rank file, and the reserved ids of START and END behind its own and one spare id."""
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    first = max(ranks.values()) + 2
    special = {START: first, END: first + 1}
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special), first, first + 1


def escape(text: str) -> str:
    """``text`` without a control string: a backslash goes into every ``<|``, one more where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def encode_turns(ranks_file: str, roles: list[str], texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Token ids and loss mask of every turn."""
    tool, start, end = tokenizer(ranks_file)
    newline = tool.encode_ordinary("\n")
    heads = {role: tool.encode_ordinary(_escape_role(role)) + newline for role in set(roles)}
    bodies = tool.encode_ordinary_batch([escape(text) for text in texts], num_threads=1)
    turns = [[start, *heads[role], *body, end, *newline] for role, body in zip(roles, bodies, strict=True)]
    stops = np.cumsum([len(turn) for turn in turns])
    steps = np.zeros(stops[-1] + 1 if len(stops) else 1, np.int64)
    for stop, role, body in zip(stops, roles, bodies, strict=True):
        if role == TRAINED_ROLE:
            last = stop - len(newline) - 1
            steps[last - len(body)] += 1
            steps[last] -= 1
    mask = np.cumsum(steps)[:-1] > 0
    return [np.array(turn, np.int32) for turn in turns], np.split(mask, stops[:-1]) if len(stops) else []


def format_chats(chats: DataFrame, ranks_file: str) -> DataFrame:
    """Per turn of ``chats`` (conv_id, turn, role, text): its token ids and which of them are trained on.

    Null roles and texts count as empty.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 3):
                ids, loss = encode_turns(ranks_file, part.column(2).to_pylist(), part.column(3).to_pylist())
                columns = [pa.array(ids, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.bool_()))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], ["conv_id", "turn", "ids", "loss"])

    words = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return chats.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *words).mapInArrow(encoded, TURNS)


def read_turn(ranks_file: str, ids: np.ndarray, loss: np.ndarray) -> tuple[str, str, str, int]:
    """Role, text, trained text and formatted length, from a turn's ids and mask alone."""
    tool, start, end = tokenizer(ranks_file)
    if ids[0] != start or np.count_nonzero(ids >= start) != 2:
        raise ValueError("a turn must hold one start and one end mark")
    stop = int(np.flatnonzero(ids == end)[0])
    role, _, text = tool.decode(ids[1:stop].tolist()).partition("\n")
    trained = tool.decode(ids[loss].tolist())
    return _unescape_role(role), unescape(text), unescape(trained), len(tool.decode(ids.tolist()))


def read_chats(turns: DataFrame, ranks_file: str) -> DataFrame:
    """Formatted turns taken apart again: role, text, the text under the loss mask, and the formatted length."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name) for name in ("ids", "loss")), strict=True)
            found = [read_turn(ranks_file, ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False)) for ids, loss in rows]
            columns = [pa.array(column) for column in zip(*found, strict=True)] if found else [pa.array([], kind) for kind in (*[pa.string()] * 3, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], [c.split()[0] for c in READ.split(", ")])

    return turns.select("conv_id", "turn", "ids", "loss").mapInArrow(decoded, READ)


def digest_chats(turns: DataFrame) -> DataFrame:
    """Per conversation: number of turns, digests of its texts and of its trained text, and lengths.

    Turns go by number, equal numbers by role, then text; a null number
    comes first. Rows without ``conv_id`` are one conversation.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for conv, _, role, text, trained, chars in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                if state is None or conv != now:
                    done += [] if state is None else [closed(now, state)]
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += chars
            if done:
                yield pa.RecordBatch.from_pylist(done, closed_shape)
        if state is not None:
            yield pa.RecordBatch.from_pylist([closed(now, state)], closed_shape)

    def closed(conv: int | None, state: list) -> dict:
        return dict(zip(names, [conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]], strict=True))

    closed_shape = pa.schema(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()], strict=True))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(
        summed, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )


def chat_digests(chats: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Format ``chats``, read the result back and sum it up by conversation."""
    file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return digest_chats(read_chats(format_chats(chats, file), file))
