"""Language identification: held-out accuracy on the test tables, codes, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from circstat.llm import language_id as lang


@pytest.mark.parametrize("count", [2, 4, 5, 6, 20])
def test_codewords_stay_apart(count):
    codes = lang.codewords(count)
    apart = [(codes[a] != codes[b]).sum() for a in range(count) for b in range(a)]
    assert min(apart) >= max(1, codes.shape[1] // 4)
    assert (np.abs(codes.sum(axis=0)) < count).all() or count > 5


def test_held_out_accuracy(spark, sf001):
    found = lang.document_languages_from_tables(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_odd_rows(spark):
    # Made-up documents, among them null, empty, letterless and very long ones.
    rows = [(1, "the cat and the dog", "en", "x"), (2, "der Hund und die Katze", "de", "x"), (3, None, "en", None), (4, "", None, None),
            (5, "12 + 7 = 19", "de", None), (6, "und der " * 60_000, None, None), (None, "the dog", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in lang.identify(docs, lang.fit(docs)).collect()}
    assert {k: v[0] for k, v in found.items()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "de", None: "en"}
    assert all(0 <= v[1] <= 1 for v in found.values())
    assert sorted(r.doc_id or 0 for r in lang.keep_known_languages(docs, docs).collect()) == [0, 1, 2, 6]
    unlabelled = lang.identify(docs, lang.fit(docs.limit(0)))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}


def test_without_labels_every_text_with_letters_stays(spark):
    rows = [(0, "some words", None), (1, None, "en"), (2, "12 - 3!", None), (3, "", None), (4, "слово", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in lang.keep_known_languages(docs).collect()) == [0, 4]


def test_long_texts_count_like_their_pieces(monkeypatch):
    text = "Zwölf Boxkämpfer jagen 3 Vögel, über den Deich. " * 40 + "x" * 300
    whole = np.bincount(lang.ngram_slots([text])[0], minlength=lang.SLOTS)
    monkeypatch.setattr(lang, "PIECE", 60)
    pieces = list(lang.pieces(text, 60))
    assert "".join(pieces) == text and max(map(len, pieces)) <= 120
    counted = sum(np.bincount(slots, minlength=lang.SLOTS) for _, slots, _ in lang._slots_by_piece([text]))
    assert np.abs(counted - whole).sum() <= 5 * 300 / 60
