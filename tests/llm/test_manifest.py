"""Dataset manifests against a plain tree built in memory."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from circstat.llm.manifest import folded_root, leaf_digest, manifest, proof_digest

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, tree int, at string"


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    texts = [None if v is None else str(v) for v in (row[0], row[1], row[2], row[3], row[4])]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def climb(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root over ``nodes``, and for each of them its siblings on the way."""
    proofs = [[] for _ in nodes]
    held = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for member in held[k]:
                    proofs[member] += [nodes[j] for j in run if j != k]
        held = [[member for k in run for member in held[k]] for run in runs]
        nodes = [digest(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], proofs


def expected(rows: list[tuple], fanout: int) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([x[1] for x in sorted(((r[0] is not None, r[0] or 0), leaf(r)) for r in groups[s])], fanout) for s in order}
    root, above = climb([trees[s][0] for s in order], fanout)
    found = []
    for s, more in zip(order, above, strict=True):
        ids = sorted(((r[0] is not None, r[0] or 0), leaf(r), r[0]) for r in groups[s])
        found += [(own[2], own[1], trees[s][0], root, digest(*proof, *more)) for own, proof in zip(ids, trees[s][1], strict=True)]
    return sorted(found, key=repr)


@pytest.mark.parametrize(("fanout", "levels"), [(3, 6), (3, 1), (2, 2), (5, 1)])
def test_manifest_equals_a_plain_tree(spark, fanout, levels):
    rng = random.Random(fanout + levels)
    sources = [None, "", "b", "a", "Z", "é", "😀", "hot", "hot", "hot"]
    ids = rng.sample(range(-500, 5000), 300)
    rows = [(k, rng.choice(sources), rng.choice([None, "en"]), rng.choice([None, 3]), rng.choice([None, "", "a\nb\né"]), 7, "x") for k in ids]
    rows += rows[:20] + rows[:5] + [(None, "hot", None, None, "no id", 1, ""), (9000, "alone", "en", 1, "t", 1, "")]
    found = manifest(spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA), kept=["tree", "at"], fanout=fanout, levels=levels)
    got = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")), folded_root(F.col("leaf"), F.col("proof")), "tree", "at").collect()
    assert sorted((tuple(r[:5]) for r in got), key=repr) == expected(rows, fanout)
    assert {r[5] for r in got} == {got[0].root}
    assert {(r.tree, r["at"]) for r in got} == {(7, "x"), (1, "")}


def test_small_tables(spark):
    one = spark.createDataFrame([(1, None, None, None, None, 0, "")], SCHEMA)
    row = manifest(one).select("*", F.size("proof").alias("levels")).first()
    assert row.leaf == row.subroot == row.root == leaf((1, None, None, None, None))
    assert row.levels == 0
    assert manifest(one.limit(0)).count() == 0


def test_changed_rows_lead_elsewhere(spark):
    rows = [(k, "s", "en", 1, f"line {k}\nline", 0, "") for k in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") == 7, F.lit("line 7 line")).otherwise(F.col("text"))
    now = docs.withColumn("now", leaf_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], changed))
    found = manifest(now, kept=["now"]).where(folded_root(F.col("now"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in found.collect()] == [7]
