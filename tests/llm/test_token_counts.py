"""Token counts against the tokenizer library's own encoding of whole texts."""

from __future__ import annotations

import os
import random

from sentencepiece import SentencePieceProcessor

from circstat.llm import token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
BITS = [
    "a", "b", " ", "   ", "\n", "▁", "é", "\t", "\r", "\0", "中", "文字", "😀", "́", "the", " the", "ing", "<s>", "</s>", "　", "½", "﻿", "...", "<0x0A>", "Xyzzy",
]


def test_counts_equal_the_library(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(BITS, k=rng.randrange(14))) for _ in range(20_000)]
    tool = SentencePieceProcessor(model_file=FILE)
    assert token_counts.read_counter(FILE).count(texts) == [len(ids) for ids in tool.encode(texts)]


def test_remembered_words_are_bounded(monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_WORDS", 3)
    counter, tool = token_counts.read_counter(FILE), SentencePieceProcessor(model_file=FILE)
    for k in range(50):
        text = f"word{k} qxz{k} word{k - 1} {'x' * 500}"
        assert counter.count([text, text]) == [len(tool.encode(text))] * 2
        assert len(counter.merged) < 12


def test_strings_of_several_tokens_are_not_whole():
    with open(FILE, "rb") as file:
        assert token_counts.whole_tokens(file.read(), ["▁the", "the", "▁qxzv", "\n", "a b"]) == {" the", "the", "\n"}


def test_documents(spark):
    tool = SentencePieceProcessor(model_file=FILE)
    texts = [None, "", " ", "one two", "one two", "é" * 30_000, "no end " * 5000, "tok " * 4096, "tok " * 4095 + "tok"]
    rows = [(k if k else None, text, "clash", k) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, tokens string, n_tokens int")
    found = {r.doc_id: r for r in token_counts.token_counts(docs).collect()}
    assert len(found) == len(texts)
    for doc, text, *_ in rows:
        n = len(tool.encode(text or ""))
        assert tuple(found[doc])[1:] == (len((text or "").encode()), n, n > 4096)
    assert {r.over_limit for r in found.values()} == {True, False}
    assert token_counts.token_counts(docs.limit(0)).count() == 0
