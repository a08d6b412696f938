"""Laws of the shards on made-up rows: all rows once, near equal bytes, gapless slots."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from circstat.llm import shards


def check(rows, texts, count):
    held = defaultdict(list)
    for row in rows:
        text = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        held[row.shard].append(row)
    sizes = [sum(r.size for r in held[k]) for k in range(count)]
    assert len(rows) == len(texts) and sum(sizes) == sum(r.size for r in rows)
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    for own in held.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))


@pytest.mark.parametrize("range_rows", [40, 1_000_000])
def test_bytes_are_near_equal_with_a_crowd_of_equal_texts(spark, range_rows):
    rng = random.Random(9)
    texts = ["the same text"] * 1500 + ["é" * rng.randrange(200) for _ in range(2500)] + [None, ""]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id bigint, text string, size int")
    check(shards.assign_shards(docs, range_rows=range_rows).collect(), texts, 8)


def test_small_groups_of_equal_texts_stay_together(spark):
    rng = random.Random(5)
    texts = [f"text {k} " * rng.randrange(1, 30) for k in range(60) for _ in range(20)] + ["a long one " * 2000]
    docs = spark.createDataFrame(rng.sample(list(enumerate(texts)), len(texts)), "doc_id bigint, text string")
    rows = shards.assign_shards(docs).collect()
    check(rows, texts, 8)
    held = defaultdict(set)
    for row in rows:
        held[texts[row.doc_id]].add(row.shard)
    assert all(len(own) == 1 for own in held.values())


def test_few_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")] * 30 + [(None, None)], "doc_id bigint, text string")
    found = shards.assign_shards(docs, shards=2).collect()
    assert sorted(r.shard for r in found).count(0) in (15, 16)
    assert {(r.shard, r.slot) for r in found} == {(s, k) for s in (0, 1) for k in range([r.shard for r in found].count(s))}
    assert shards.assign_shards(docs.limit(0)).count() == 0


def test_written_shards_hold_the_rows(spark, tmp_path):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(50)], "doc_id bigint, text string")
    stored = shards.write_shards(docs, f"{tmp_path}/out", shards=3)
    assert stored.groupBy("shard").count().count() == 3
    assert sorted(r.doc_id for r in stored.collect()) == list(range(50))
