"""The corpus stages on made-up documents with odd rows and columns named like the stages' own."""

from __future__ import annotations

import corpus_pipeline

ENGLISH = "the dog and the cat went to the house where the other dog was and then they all slept near the fire number {}"
GERMAN = "der Hund und die Katze gingen zu dem Haus in dem der andere Hund war und dann schliefen sie alle am Feuer Nummer {}"
PASSAGE = "Seven grey herons waited quietly beside the frozen mill pond until morning"
SECRET = "password=hunter2xyz"
OWN = ("score", "lang_pred", "ambiguous", "passages", "secrets", "piece_ids", "component_id")


def test_stages_keep_rows_and_columns_of_the_user(spark, tmp_path):
    far = ["alpha beta gamma delta", "one two three four five", "red green blue white", "north south east west", "iron gold tin lead"]
    rows = [(k, f"{(ENGLISH, GERMAN)[k % 2].format(k)} {' '.join(far[(k + j) % 5] for j in range(k % 5 + 1)) * (k + 1)}", ("en", "de")[k % 2]) for k in range(12)]
    rows += [(100, None, "en"), (101, "", None), (102, "12 + 7", "en"), (103, PASSAGE + " of the year", "en"), (104, f"the key is {SECRET} and the dog", "en")]
    rows += [rows[0], rows[0], (None, "the dog and the cat are somewhere else entirely now", "en")]
    docs = spark.createDataFrame([(*row, *[f"{name} {k}" for name in OWN]) for k, row in enumerate(rows)], ["doc_id", "text", "lang", *OWN])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, "dog")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    given = {row[len(rows[0]):] for row in map(tuple, docs.collect())}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", *OWN], name
        assert {row[3:] for row in map(tuple, docs.collect())} <= given, name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert len(kept) == docs.count() and not {100, 101, 102, 103} & set(kept)
    assert SECRET not in kept[104] and None in kept
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in out.where("round_trip").collect()} == set(kept)


def test_no_documents(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sf0001}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
