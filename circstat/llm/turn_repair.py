"""Repairing the structure of conversations with the fewest and mildest edits.

Whole conversations are a system turn or none, then user and assistant in
turns, the assistant last. Each turn may be kept, given another role or
deleted, and empty turns may be inserted. The cheapest edits are found by
dynamic programming over the role that must come next (Viterbi).

A conversation is read once, turn by turn. The best edits so far for each
expected role form a tree of back pointers with reference counts. As soon as
all of them share an ancestor, the edits up to there are settled, whatever
follows: they are given out and forgotten. So memory follows the unsettled
end of a conversation, not its length. Only where the last turn decides about
the first edit, as among turns of one role, is all of it unsettled.
Of two ways that cost the same, the one whose whole edits come first wins.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

BLANKS = r"\x20\x09-\x0D"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
# Cost of each edit, and of a truncated turn that stays.
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3

# Rows that leave a task together.
BATCH = 2000

# What a conversation is at: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = (EMPTY, SYSTEM, USER, ASSISTANT)
NEXT_ROLE = {EMPTY: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# How much more the rest of any conversation can cost from the first state than from the second. A state that is
# dearer than another by more than this can't win any more.
LEAD = {(ASSISTANT, EMPTY): 4, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): 3, (USER, ASSISTANT): 3, (USER, EMPTY): 7, (USER, SYSTEM): 3}

EDITS = (
    ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()), ("turn", pa.int64()),
    ("fault", pa.string()), ("illegal", pa.bool_()), ("cost", pa.int64()),
)
SUMMARY = (
    *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("repaired_sha256", pa.string()),
)


class _Node:
    """The edits for one turn, inserted turns before it included, behind those for the turn before."""

    __slots__ = ("edits", "kids", "parent", "turn")

    def __init__(self, parent: _Node | None, edits: str, turn: tuple | None):
        self.parent, self.edits, self.turn, self.kids = parent, edits, turn, []
        if parent:
            parent.kids.append(self)


def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """Cheapest edits for one turn from each state to each other: from, to, cost and edits."""
    best = {}
    for start, inserted in product(STATES, range(3)):
        at = start
        for _ in range(inserted):
            at = AFTER[at]
        stays = TRUNCATED if fault == "truncated" else 0
        ways = [(DELETE, at, 0)]
        if fault not in ("blank", "duplicate"):
            ways.append((REROLE, AFTER[at], stays))
            if initial == "s" and at == EMPTY:
                ways.append((KEEP, SYSTEM, stays))
            if initial == NEXT_ROLE[at][0]:
                ways.append((KEEP, AFTER[at], stays))
        for edit, end, more in ways:
            found = inserted * COSTS[INSERT] + COSTS[edit] + more, INSERT * inserted + edit
            best[start, end] = min(best.get((start, end), found), found)
    return [(start, end, *found) for (start, end), found in best.items()]


MOVES = {key: _moves(*key) for key in product("sua-", ("blank", "duplicate", "truncated", None))}
# Inserted turns that complete a conversation.
CLOSING = {EMPTY: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}


class Repair:
    """The cheapest edits of one conversation, given out as they are settled."""

    def __init__(self):
        self.root = _Node(None, "", None)
        # Per state: cost, rank among all survivors by their whole edits in ASCII order, and the last node.
        self.best = {EMPTY: (0, 0, self.root)}

    def _survive(self, chosen: dict[int, tuple[int, int, str, _Node]], turn: tuple | None) -> Iterator[tuple[str, tuple | None]]:
        """Make ``chosen`` the survivors, drop what leads to none, and give out what they all share."""
        before = [node for *_, node in self.best.values()]
        # All survivors have an edit for each turn and end with it, so none begins another: their order never changes later.
        order = sorted({(rank, edits) for _, rank, edits, _ in chosen.values()})
        self.best = {
            state: (cost, order.index((rank, edits)), _Node(node, edits, turn)) for state, (cost, rank, edits, node) in chosen.items()
        }
        for node in before:
            while not node.kids and node.parent:
                node.parent.kids.remove(node)
                node = node.parent
        while len(self.root.kids) == 1:
            self.root = self.root.kids[0]
            self.root.parent = None
            yield self.root.edits, self.root.turn

    def add(self, turn: tuple, initial: str, fault: str | None) -> Iterator[tuple[str, tuple | None]]:
        """Take the next turn; gives the edits that are settled by it."""
        chosen: dict[int, tuple[int, int, str, _Node]] = {}
        for start, end, more, edits in MOVES[initial if initial in ("s", "u", "a") else "-", fault]:
            if start in self.best:
                cost, rank, node = self.best[start]
                found = cost + more, rank, edits, node
                if end not in chosen or found[:3] < chosen[end][:3]:
                    chosen[end] = found
        lost = {b for (a, b), lead in LEAD.items() if a in chosen and b in chosen and chosen[a][0] + lead < chosen[b][0]}
        yield from self._survive({state: found for state, found in chosen.items() if state not in lost}, turn)

    def close(self) -> Iterator[tuple[str, tuple | None]]:
        """The edits that were still open, inserted last turns included."""
        ends = [(cost + COSTS[INSERT] * len(CLOSING[s]), rank, CLOSING[s], node) for s, (cost, rank, node) in self.best.items()]
        yield from self._survive({EMPTY: min(ends, key=lambda end: end[:3])}, None)


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``fault`` and ``nth``, which orders equal turns.

    The first that applies: ``blank`` without a visible character,
    ``duplicate`` if role and text occurred before in the conversation,
    ``truncated`` if the text doesn't end in ``.``, ``!`` or ``?``.
    """
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    numbered = turns.withColumn("nth", F.row_number().over(earlier))
    fault = (
        F.when(~F.col("text").rlike(f"[^{BLANKS}]"), "blank")
        .when(F.col("nth") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{BLANKS}]*\z"), "truncated")
    )
    return numbered.withColumn("fault", fault)


def _edited(edits: str, turn: tuple | None, state: int) -> Iterator[tuple[tuple, int]]:
    """The rows of settled ``edits`` without their place, and the state after each."""
    for edit in edits:
        role, text, number, fault, illegal = turn if edit != INSERT else (None, "", None, None, False)
        cost = COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != DELETE else 0)
        if edit in (INSERT, REROLE):
            role, state = NEXT_ROLE[state], AFTER[state]
        elif edit == KEEP:
            state = SYSTEM if role.startswith("s") else AFTER[state]
        yield (edit, role, text, number, fault, illegal, cost), state


def _repaired(conv: object, turns: Iterator[tuple]) -> Iterator[tuple]:
    """The rows of :func:`repair_turns` for one conversation, from its turns' role, text, number and fault."""
    repair, place, state, before = Repair(), 0, EMPTY, None

    def settled() -> Iterator[tuple[str, tuple | None]]:
        nonlocal before
        for role, text, number, fault in turns:
            illegal = before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            yield from repair.add((role, text, number, fault, illegal), before, fault)
        yield from repair.close()

    for edits, turn in settled():
        for row, state in _edited(edits, turn, state):
            yield conv, place, *row
            place += 1


def _by_conversation(batches: Iterator[pa.RecordBatch], made: Callable[[object, Iterator[tuple]], Iterator[tuple]], fields: tuple) -> Iterator[pa.RecordBatch]:
    """The rows that ``made`` gives for each conversation; those of one follow each other in ``batches``."""
    kind = pa.null()

    def rows() -> Iterator[tuple]:
        nonlocal kind
        for batch in batches:
            kind = batch.column(0).type
            yield from zip(*map(pa.Array.to_pylist, batch.columns), strict=True)

    found = chain.from_iterable(made(conv, (row[1:] for row in held)) for conv, held in groupby(rows(), itemgetter(0)))
    while part := list(islice(found, BATCH)):
        names = ["conv_id", *(name for name, _ in fields)]
        columns = zip(zip(*part, strict=True), [kind, *(kind for _, kind in fields)], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in columns], names)


def _shape(conversations: DataFrame, fields: tuple) -> StructType:
    return StructType([conversations.schema["conv_id"], *(StructField(name, from_arrow_type(kind)) for name, kind in fields)])


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns`` (conv_id, turn, role, text) whole, in order.

    One row per edit: ``place`` from 0 on, ``edit`` (K, R, D or I), the
    ``role`` and ``text`` afterwards (of deleted turns: as they were), the
    original ``turn`` number, the turn's ``fault``, whether its role was
    ``illegal`` after the one before, and the ``cost``. Of equally cheap ways
    the first in ASCII order is taken. Turns go by number, null first, equal
    ones by role, then text. Null roles and texts count as empty; rows
    without ``conv_id`` are one conversation. The rows of a conversation
    leave one after the other from one task, which reads them as a stream.
    """
    words = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    given = find_faults(turns.select("conv_id", F.col("turn").cast("bigint"), *words))
    ordered = given.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "nth")
    return ordered.select("conv_id", "role", "text", "turn", "fault").mapInArrow(
        lambda batches: _by_conversation(batches, _repaired, EDITS), _shape(turns, EDITS)
    )


def _summed(conv: object, edits: Iterator[tuple]) -> Iterator[tuple]:
    """One conversation's row of :func:`repair_summaries`."""
    faults, audit, digest = Counter(), [], hashlib.sha256()
    first = last = None
    numbers = illegal = cost = kept = 0
    for _, edit, role, text, number, fault, wrong, price in edits:
        if number is not None:
            numbers += number != last
            first, last = number if first is None else first, number
        if edit != DELETE:
            digest.update(f"{chr(10) if kept else ''}{role}:{text}".encode())
            kept += 1
        faults[fault] += 1
        illegal += wrong
        cost += price
        audit.append(edit)
    gaps = 0 if first is None else last - first + 1 - numbers
    yield conv, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest()


def repair_summaries(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per ``conv_id`` of ``conversations``: the faults among its ``turns``, the cost, and what the repair did.

    ``gaps`` are turn numbers missing between the first and the last one,
    ``audit`` has the edits in order and ``repaired_sha256`` digests the
    repaired turns as lines ``role:text``. Conversations without any turn
    left have zeros and empty texts.
    """
    edits = repair_turns(turns)
    found = edits.mapInArrow(lambda batches: _by_conversation(batches, _summed, SUMMARY), _shape(turns, SUMMARY))
    listed = conversations.select(F.col("conv_id").alias("listed")).distinct()
    none = {name: F.lit("") if name == "audit" else F.sha2(F.lit(b""), 256) if name == "repaired_sha256" else F.lit(0) for name, _ in SUMMARY}
    return listed.join(found, F.col("listed").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("listed").alias("conv_id"), *[F.coalesce(name, empty).alias(name) for name, empty in none.items()]
    )
