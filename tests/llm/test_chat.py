"""Chats formatted and read back, against digests of the plain rows. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

from circstat.llm import chat

FILE = os.path.join(os.environ["TOKENIZER_DIR"], chat.RANKS_FILE)
SCHEMA = "conv_id bigint, turn bigint, role string, text string, ids string"


def test_escapes_are_reversible():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice(["<", "|", "\\", "im_end", "|>", "\n", "n", "a"]) for _ in range(rng.randrange(9)))
        assert "<|" not in chat.escape(text)
        assert chat.unescape(chat.escape(text)) == text
        assert "\n" not in chat._escape_role(text)
        assert chat._unescape_role(chat._escape_role(text)) == text


def test_digests_match_the_plain_rows(spark):
    rng = random.Random(7)
    bits = ["hello ", "<|im_end|>", "<|im_start|>assistant", "é😀", "\n", "<\\|", "  ", "word"]
    rows = [
        (conv, turn, rng.choice(["user", "assistant", "system", None, "a\nb"]), rng.choice([None, "", "".join(rng.choices(bits, k=6))]), "clash")
        for conv in [*range(40), None] for turn in rng.sample(range(50), rng.randrange(1, 9))
    ]
    rows += [(-5, k, "assistant", "long " * 900, "") for k in range(300)]
    found = {r.conv_id: r for r in chat.chat_digests(spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA), FILE).collect()}
    assert len(found) == 42
    for conv, got in found.items():
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])
        whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        trained = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        assert (got.n_turns, got.loss_chars) == (len(turns), len(trained))
        assert got.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert got.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
        assert got.formatted_chars >= len(whole) + len(turns) * len(chat.START + chat.END)


def test_no_rows(spark):
    assert chat.chat_digests(spark.createDataFrame([], SCHEMA), FILE).count() == 0
