"""Vector links against all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from circstat.llm import vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, kept string"


def slow(rows):
    ok = [v is not None and lab is not None and None not in v and np.isfinite(v).all() and any(v) for _, v, lab, _ in rows]
    near = np.zeros((len(rows), len(rows)), bool)
    for i, (_, v, lab, _) in enumerate(rows):
        for j, (_, w, other, _) in enumerate(rows[:i]):
            if ok[i] and ok[j] and lab == other:
                if len(v) != len(w):
                    continue
                a, b = np.array(v, np.float32).astype(float), np.array(w, np.float32).astype(float)
                near[i, j] = near[j, i] = a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98
    label = np.arange(len(rows))
    while True:
        new = np.array([min([label[i], *label[near[i]]]) for i in range(len(rows))])
        if (new == label).all():
            return {k: (int(near[k].sum()), int(label[k])) for k in range(len(rows))}
        label = new


@pytest.mark.parametrize(("block", "list_rows"), [(50, 20), (2048, 2048), (7, 200)])
def test_links_match_all_pairs(spark, monkeypatch, block, list_rows):
    monkeypatch.setattr(vectors, "LIST_ROWS", list_rows)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    points = centres[rng.integers(0, 12, 500)] + rng.normal(size=(500, 16)) * rng.choice([0.02, 0.15, 0.6], 500)[:, None]
    points[:40] = points[0]
    points[40:50] = points[0] * 3
    rows = [(k, [float(x) for x in p], k % 2 if k > 60 else 1, "clash") for k, p in enumerate(points)]
    # Made-up odd vectors: null, zero, with null or non-finite parts, without a label.
    odd = [None, [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 16]
    rows += [(500 + k, v, None if k == 5 else 1, None) for k, v in enumerate(odd)]
    # Other lengths: longer and shorter ones, some equal to others in all that they share.
    for k, p in enumerate(points[:60:4]):
        rows += [(600 + 3 * k, [float(x) for x in [*p, *p]], 1, ""), (601 + 3 * k, [float(x) for x in p[:3]], 1, ""), (602 + 3 * k, [1.0], 0, "")]
    rows = [(k, *row[1:]) for k, row in enumerate(rows)]
    found = vectors.near_vectors(spark.createDataFrame(rows, SCHEMA), block=block).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == slow(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_without_vectors(spark):
    rows = spark.createDataFrame([(1, None, 1, ""), (2, [0.0, 0.0], 1, "")], SCHEMA)
    assert [tuple(r) for r in vectors.near_vectors(rows).orderBy("vec_id").collect()] == [(1, 0, 1, True), (2, 0, 2, True)]
    assert vectors.near_vectors(rows.limit(0)).count() == 0


def test_text_ids_and_repeated_ids(spark):
    rows = [("b", [1.0, 0.0], 1, ""), ("a", [1.0, 0.01], 1, ""), ("a", [0.0, 1.0], 1, ""), ("c", [0.0, 1.0], 1, ""), (None, [0.0, -1.0], 1, "")]
    docs = spark.createDataFrame(rows, "vec_id string, embedding array<double>, label int, kept string")
    found = sorted((tuple(r) for r in vectors.near_vectors(docs).collect()), key=str)
    assert found == sorted([("b", 1, "a", False), ("a", 1, "a", True), ("a", 1, "a", True), ("c", 1, "a", False), (None, 0, None, None)], key=str)
