"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from circstat.llm import simhash

SCHEMA = "doc_id bigint, text string, component_id string"


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    runs = [words[k : k + 3] for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(" ".join(r).encode(), seed=42).intdigest() for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    label = dict(enumerate(range(len(prints))))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefghijkl") for _ in range(rng.randrange(1, 90))) for _ in range(60)]
    longer = [" ".join(str(rng.randrange(10**6)) for _ in range(900)) for _ in range(4)]
    texts += longer + [f"{t} tail {k}" for k, t in enumerate(longer * 5)]
    # Made-up odd texts: null, empty, blanks only, upper case, non-breaking space, one long word.
    texts += [None, "", " \n\t", "A B C", "a  b\x0bc", "a b c", "x" * 200_000, "Ünï Cödé ÄB"]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    groups = slow_groups(prints)
    assert got == {k: (f"{p:016x}", groups[k]) for k, p in enumerate(prints)}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


@pytest.mark.parametrize("tile", [20, 10**6])
def test_tiles_and_blocks_miss_no_pair(spark, tile):
    rng = np.random.default_rng(1)
    seeds = rng.integers(-(2**63), 2**63, 300)
    flips = np.bitwise_xor.reduce(np.left_shift(np.int64(1), rng.integers(0, 64, (300, 3))), axis=1)
    prints = np.unique(np.concatenate([seeds, seeds ^ flips, [0, -1, 1, -2]]))
    frame = spark.createDataFrame([(int(p),) for p in prints], "fingerprint bigint")
    links = {tuple(sorted(r)) for r in simhash.close_fingerprints(frame, tile=tile, block=2).collect()}
    near = np.argwhere(np.triu(np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= 3, 1))
    assert links == {(int(prints[i]), int(prints[j])) for i, j in near}


def test_work_grows_with_the_table_not_its_square(spark):
    compared = {}
    for n in (20_000, 80_000):
        prints = spark.range(n).select(F.xxhash64("id").alias("fingerprint"))
        pairs = F.sum(F.size("left").cast("bigint") * F.size("right"))
        compared[n] = simhash.tile_pairs(prints).agg(pairs).first()[0]
    assert compared[80_000] < 5 * compared[20_000]
    assert compared[80_000] < 80_000**2 / 50


def test_one_block_in_two_orders_keeps_its_pairs():
    block = np.array([1, 1 << 20, 3, 1 << 40, 7], np.uint64)
    links = [link for found in simhash.close_pairs(block, block[::-1], 1, True) for link in zip(*found, strict=True)]
    assert {value for link in links for value in map(int, link)} == {1, 3, 7}


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(5, "same words here", None), (5, "same words here", None), (None, "x", None)], SCHEMA)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert sorted(r.component_id or -1 for r in simhash.near_duplicates(docs).collect()) == [-1, 5, 5]
    assert sorted(r.text for r in simhash.drop_near_duplicates(docs).collect()) == ["same words here", "x"]


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    # Made-up ids that repeat or are missing: id 2 has a copy of another text and a text of its own.
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "quite another text"), (None, "no id at all"), (None, "no id at all"), (None, "a b c d"), (3, "last one"), (3, "last one")]
    docs = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    kept = sorted((r.doc_id or 0, r.text) for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == [(0, "no id at all"), (1, "a b c d"), (2, "quite another text"), (3, "last one")]
