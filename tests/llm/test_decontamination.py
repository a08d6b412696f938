"""Benchmark passages found in made-up documents, against a plain edit distance over all stretches."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from circstat.llm import decontamination as dec


def fewest_edits(passage: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def plain(text: str) -> str:
    return " ".join("".join(c.lower() if c.isalnum() else " " for c in text).split())


@pytest.mark.parametrize("block_chars", [200, 16, 100_000])
def test_every_copy_within_the_budget_is_found(spark, block_chars):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeionrst") for _ in range(rng.randrange(2, 8)))
    passages = [" ".join(word() for _ in range(n)) for n in (6, 12, 25, 40, 60)]
    texts = []
    for k in range(60):
        copy = list(rng.choice(passages))
        for _ in range(rng.randrange(0, len(copy) // 8)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = rng.choice(["", "x", " q"])
        around = [" ".join(word() for _ in range(rng.randrange(80))) for _ in range(2)]
        texts.append(f"{around[0]}. {''.join(copy).upper() if k % 2 else ''.join(copy)}! {around[1]}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame(list(enumerate(passages)), "item_id bigint, text string")
    rows = dec.mark_passages(docs, items, block_chars=block_chars).collect()
    for row in rows:
        got = {p.item_id: p.edits for p in row.passages}
        for item, passage in enumerate(passages):
            best = fewest_edits(plain(passage), plain(row.text))
            budget = min(int(len(passage) * dec.EDITS), (len(passage) - dec.RUN) // dec.RUN)
            assert got.get(item) == (best if best <= budget else None)
        for p in row.passages:
            quoted = plain(row.text[p.start_at : p.end_at])
            assert abs(len(quoted) - len(passages[p.item_id])) <= 2 * p.edits
    assert sum(len(r.passages) > 0 for r in rows) > 30


def test_odd_rows(spark):
    passage = "Seven grey herons waited quietly beside the frozen mill pond"
    items = spark.createDataFrame([(1, passage), (2, None), (3, ""), (4, "too short"), (1, passage), (5, "clean"), (6, "?!")], "item_id bigint, text string")
    long = "lorem " * 50_000 + passage.replace(" ", "\n\n")
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (None, long, 3), (3, "clean text", None)], "doc_id bigint, text string, passages int")
    marked = {r.doc_id: [p.item_id for p in r.passages] for r in dec.mark_passages(docs, items).collect()}
    assert marked == {1: [], 2: [], None: [1, 1], 3: [5]}
    kept = dec.drop_contaminated(docs.withColumn("score", F.lit(0.5)), items).collect()
    assert {(r.doc_id, r.passages, r.score) for r in kept} == {(1, 1, 0.5), (2, 2, 0.5), (3, None, 0.5)}
    assert dec.drop_contaminated(docs.limit(0), items).count() == 0
    assert dec.mark_passages(docs, items.limit(0)).where("size(passages) = 0").count() == 4


def test_short_items_are_found_between_word_borders(spark):
    rng = random.Random(9)
    words = ["ab", "abc", "a", "9", "é", "Bcd", "cab"]
    short = [" ".join(rng.choices(words, k=rng.randrange(1, 5))) for _ in range(40)]
    texts = ["".join(rng.choice([*words, " ", ", ", "-", ""]) for _ in range(rng.randrange(40))) for _ in range(300)]
    items = spark.createDataFrame(list(enumerate(short)), "item_id int, text string")
    for row in dec.mark_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), items).collect():
        assert {p.item_id for p in row.passages} == {k for k, item in enumerate(short) if f" {plain(item)} " in f" {plain(row.text)} "}
        for p in row.passages:
            assert plain(row.text[p.start_at : p.end_at]) == plain(short[p.item_id])
