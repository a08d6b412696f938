"""Operators on small made-up rows: ties, nulls, gaps and groups."""

from __future__ import annotations

import random
from itertools import pairwise

from pyspark.sql import functions as F

from circstat.operators import graph
from circstat.operators.calendar import every_month_per_group
from circstat.operators.graph import connected_components, star_edges
from circstat.operators.ranking import top_k, top_k_per_group
from circstat.operators.shares import kept_mix


def test_top_k_breaks_ties_and_puts_nulls_last(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), (None, 9), ("c", None), ("d", 1)], "key string, v bigint")
    order = [F.col("v").desc_nulls_last(), F.col("key").asc_nulls_last()]
    got = [(r["rank"], r.key, r.v) for r in top_k(df, order, 4).collect()]
    assert got == [(1, None, 9), (2, "a", 5), (3, "b", 5), (4, "d", 1)]


def test_top_k_per_group_keeps_every_group(spark):
    rows = [("x", "t1", 3), ("x", "t2", 2), ("x", "t3", 1), ("y", "t1", 7), (None, "t9", 1)]
    df = spark.createDataFrame(rows, "g string, key string, v bigint")
    got = sorted((r.g or "", r["rank"], r.key) for r in top_k_per_group(df, ["g"], [F.col("v").desc()], 2).collect())
    assert got == [("", 1, "t9"), ("x", 1, "t1"), ("x", 2, "t2"), ("y", 1, "t1")]


def test_month_span_fills_gaps(spark):
    per_group = spark.createDataFrame([("a", 24000, 5), ("b", 24002, 7), ("b", 24003, 1)], "g string, idx int, n int")
    got = {(r.g, r.idx): r.n for r in every_month_per_group(per_group, "g", "n").collect()}
    filled = {(g, i): 0 for g in ("a", "b") for i in range(24000, 24004)}
    assert got == filled | {("a", 24000): 5, ("b", 24002): 7, ("b", 24003): 1}


def test_kept_mix_uses_both_denominators(spark):
    df = spark.createDataFrame(
        [(1, "BOOK", 70), (1, "EBOOK", 20), (1, "SONG", 10), (2, "BOOK", 0), (2, "VIDEOCASS", None)],
        "p int, material_group string, total_checkouts bigint",
    )
    got = {(r.p, r.material_group): (r.share, r.kept_pct, r.label) for r in kept_mix(df, "p", 0.15).collect()}
    assert got == {(1, "BOOK"): (0.7, 77.8, "Book"), (1, "EBOOK"): (0.2, 22.2, "E-Book")}


def test_star_edges_link_groups_without_pairs(spark):
    members = spark.createDataFrame([("b", "g1"), ("a", "g1"), ("c", "g1"), ("c", "g2"), ("d", "g2")],
                                    "node string, grp string")
    edges = sorted(tuple(r) for r in star_edges(members, "node", "grp").collect())
    assert edges == [("b", "a"), ("c", "a"), ("d", "c")]
    nodes = spark.createDataFrame([(n,) for n in "abcde"], "node string")
    labels = {r.node: r.label for r in connected_components(nodes, star_edges(members, "node", "grp")).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e"}


def test_long_shuffled_chain_settles_in_few_rounds(spark, monkeypatch):
    order = list(range(1000))
    random.Random(5).shuffle(order)
    edges = spark.createDataFrame([(f"t{a:04d}", f"t{b:04d}") for a, b in pairwise(order)], "src string, dst string")
    turns = []
    partners = graph._merge_partners
    monkeypatch.setattr(graph, "_merge_partners", lambda links, turn: turns.append(turn) or partners(links, turn))
    labels = graph.linked_components(edges, one_task_links=0)
    assert labels.count() == 1000
    assert [r.label for r in labels.select("label").distinct().collect()] == ["t0000"]
    assert len(turns) < 30


def test_components_ignore_loops_repeats_and_nulls(spark):
    edges = spark.createDataFrame([(1, 1), (2, 3), (3, 2), (2, 3), (None, 4), (5, None)], "src bigint, dst bigint")
    nodes = spark.createDataFrame([(n,) for n in range(1, 6)], "node bigint")
    labels = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert labels == {1: 1, 2: 2, 3: 2, 4: 4, 5: 5}
    assert connected_components(nodes, edges.limit(0)).count() == 5


def test_components_finished_by_rounds_or_one_task_agree(spark):
    rng = random.Random(8)
    edges = spark.createDataFrame([(rng.randrange(300), rng.randrange(300)) for _ in range(160)], "src bigint, dst bigint")
    by_rounds = {tuple(r) for r in graph.linked_components(edges, one_task_links=20).collect()}
    assert by_rounds == {tuple(r) for r in graph.linked_components(edges).collect()}
