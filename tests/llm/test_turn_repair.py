"""Repaired conversations against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from circstat.llm import turn_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    seen, found = set(), []
    for role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def search(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, edits and repaired lines of the best of all ways to edit ``turns``, with up to two insertions at a place."""
    wrong = faults(turns)
    gaps = [(("I" * len(new), 3 * len(new), new, [f"{'user' if r == 'u' else 'assistant'}:" for r in new])) for new in ("", "u", "a", "ua", "au")]
    steps = []
    for (role, text), fault in zip(turns, wrong, strict=True):
        more = 3 * (fault == "truncated")
        ways = [("D", 4, "", [])]
        if fault not in ("blank", "duplicate"):
            ways += [("K", more, role[:1] or "?", [f"{role}:{text}"])]
            ways += [("R", 3 + more, new[0], [f"{new}:{text}"]) for new in ("user", "assistant")]
        steps += [gaps, ways]
    best = None
    for way in product(*steps, gaps):
        found = sum(x[1] for x in way), "".join(x[0] for x in way)
        if (best is None or found < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(x[2] for x in way)):
            best = *found, [line for x in way for line in x[3]]
    return best


def solve(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    rows = [(*turn, k, fault) for k, (turn, fault) in enumerate(zip(turns, faults(turns), strict=True))]
    edits = list(turn_repair._repaired(0, iter(rows)))
    return sum(r[-1] for r in edits), "".join(r[2] for r in edits), [f"{r[3]}:{r[4]}" for r in edits if r[2] != "D"]


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(4)
    for n, times in ((0, 1), (1, 60), (2, 250), (3, 60)):
        for _ in range(times):
            turns = [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(["", " ", "One.", "Two?", "open", "open end"])) for _ in range(n)]
            assert solve(turns) == search(turns), turns


def forward(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits by keeping the whole best text for every state."""
    best = {turn_repair.EMPTY: (0, "")}
    for (role, _), fault in zip(turns, faults(turns), strict=True):
        new = {}
        for start, end, cost, edits in turn_repair._moves(role[:1], fault):
            if start in best:
                found = best[start][0] + cost, best[start][1] + edits
                new[end] = min(new.get(end, found), found)
        best = new
    return min((cost + 3 * len(turn_repair.CLOSING[s]), edits + turn_repair.CLOSING[s]) for s, (cost, edits) in best.items())


def test_long_conversations_are_settled_on_the_way():
    rng = random.Random(5)
    for roles in (["user", "assistant"], ["user"], ["system"], ["user", "assistant", "system", "tool"]):
        turns = [(rng.choice(roles), rng.choice(["open", f"Said {k}.", "", "Twice."])) for k in range(400)]
        assert solve(turns)[:2] == forward(turns)
        if len(roles) == 1:
            continue  # whether the first turns are kept depends on the last one
        repair, open_turns, most = turn_repair.Repair(), 0, 0
        for role, text in turns * 5:
            open_turns += 1 - sum(turn is not None for _, turn in repair.add((role, text), role[0], None))
            most = max(most, open_turns)
        assert most < 150


def test_summaries(spark):
    rng = random.Random(6)
    rows = []
    for conv in [*range(60), None]:
        for turn in rng.sample([None, *range(12)], rng.randrange(1, 5)):
            row = (conv, turn, rng.choice(["user", "assistant", "system", None]), rng.choice([None, "", "Yes.", "No", "é!\n"]), "clash")
            rows += [row] * rng.choice([1, 1, 2])
    rows += [(-7, k, ("user", "assistant")[k % 2], f"Line {k}. " * 50, "") for k in range(5000)]
    ids = spark.createDataFrame([(conv,) for conv in [*range(63), None, -7]], "conv_id bigint")
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
    found = {r.conv_id: r for r in turn_repair.repair_summaries(turns, ids).collect()}
    assert set(found) == {*range(63), None, -7}
    for conv, got in found.items():
        held = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        said = [(r[2] or "", r[3] or "") for r in held]
        cost, audit, lines = solve(said)
        numbers = {r[1] for r in held} - {None}
        wrong = faults(said)
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(wrong.count, ("blank", "duplicate", "truncated")))
        assert got.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:], strict=False))
        assert (got.cost, got.audit, got.repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    assert turn_repair.repair_summaries(turns.limit(0), ids.limit(0)).count() == 0
