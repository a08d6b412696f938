"""Piece encoding against brute force over all cuts, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest

from circstat.llm import pieces

BYTES = [(f"<0x{b:02X}>", 0.0, "byte") for b in range(256)]


@pytest.fixture(scope="module")
def words():
    return pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


def best_score(scores: dict[str, float], text: str, fallback: float) -> float:
    best = [0.0] + [float("-inf")] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(end):
            part = text[start:end]
            score = scores.get(part, fallback if end - start == 1 else float("-inf"))
            best[end] = max(best[end], best[start] + score)
    return best[-1]


def test_cuts_have_the_highest_score():
    rng = random.Random(6)
    normal = {"".join(rng.choice("abcé") for _ in range(rng.randrange(1, 5))): -rng.random() * 9 for _ in range(60)}
    normal |= {" " + text: score - 1 for text, score in list(normal.items())[:30]} | {" ": -5.0, "  ": -6.0}
    words = pieces.vocabulary(BYTES + [(t.replace(" ", pieces.MARKER), s, "normal") for t, s in normal.items()])
    fallback = min([0.0, *normal.values()]) - pieces.FALLBACK
    for _ in range(300):
        text = "".join(rng.choice("aabbccé  x\n") for _ in range(rng.randrange(1, 14)))
        ids = pieces.Encoder(words).encode([text])[0].as_py()
        assert pieces.decode(words, ids) == text
        spelled = sum(fallback for c in text if c not in normal and c not in " ")
        got = sum(words.scores[k] for k in ids if k >= 256) + spelled
        assert got == pytest.approx(best_score(normal, " " + text, fallback))


def test_long_chunks_have_the_highest_score(words):
    rng = random.Random(8)
    scores = {piece.decode(): words.scores[k] for k, piece in enumerate(words.pieces) if piece}
    longest = max(map(len, scores))
    for letters in ("etaoinshr", "的一是不了é", "xy", "ab1"):
        text = "".join(rng.choices(letters, k=1500))
        best = [0.0]
        for end in range(1, len(text) + 2):
            parts = [(start, scores.get((" " + text)[start:end])) for start in range(max(0, end - longest), end)]
            best.append(max(best[start] + score for start, score in parts if score is not None))
        ids = pieces.Encoder(words).encode([text])[0].as_py()
        assert sum(words.scores[k] for k in ids) == pytest.approx(best[-1])


def test_merge_ranks_become_log_scores(words):
    own = words.scores[[bool(piece) for piece in words.pieces]]
    assert -22 < own.min() < own.max() <= 0


def test_round_trip_of_odd_texts(spark, words):
    texts = [None, "", " ", "   lead and trail  ", "a▁b", "\t\r\n\n", "日本語 😀 ñ", "x" * 70_000, "\u0000", "word " * 40_000]
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id bigint, text string, piece_ids int")
    encoded = pieces.encode_documents(docs, words)
    assert {r.doc_id: r.piece_ids for r in encoded.where("doc_id < 2").collect()} == {0: None, 1: []}
    assert {r.doc_id: r.text for r in pieces.decode_documents(encoded, words).collect()} == dict(enumerate(texts))
    assert pieces.encode_documents(docs.limit(0), words).count() == 0


def test_remembered_chunks_start_afresh(words, monkeypatch):
    texts = [f"number {k} and {k * 7919}" for k in range(200)]
    whole = pieces.Encoder(words).encode(texts).to_pylist()
    monkeypatch.setattr(pieces, "MOST_CHUNKS", 20)
    small = pieces.Encoder(words)
    assert [small.encode([t])[0].as_py() for t in texts] == whole
