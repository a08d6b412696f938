"""Archives of made-up pages: exact round trips, revisits, and files damaged on purpose."""

from __future__ import annotations

import io
from pathlib import Path

import pytest
import zstandard

from circstat.llm import warc

SCHEMA = "page_id bigint, url string, html string, fault string"


def test_pages_come_back(spark, tmp_path):
    texts = ["same page " * 30] * 9 + [f"<p>page {k} é</p>" * (k % 50) for k in range(700)] + [None, "", "x" * 2_000_000]
    rows = [(k, f"http://made.up/{k} a\n", t, "clash") for k, t in enumerate(texts)] + [(None, None, "no id", None)]
    files = warc.write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    found = warc.read_archives(files).collect()
    assert len(found) == len(rows) and all(r.fault is None for r in found)
    last = {t or "": k for k, t in enumerate(texts)}
    for r in found:
        if r.page_id is None:
            assert r.payload == b"no id"
            continue
        text = texts[r.page_id] or ""
        assert (r.payload_bytes, r.payload_digest) == (len(text.encode()), warc.sha1_base32(text.encode()))
        first = last[text]
        expected = ("response", None, text.encode()) if r.page_id == first else ("revisit", first, None)
        assert (r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) == expected
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))).count() == 0


def test_small_payloads_are_all_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abc", ""), (4, "u", "abc", "")], SCHEMA)
    found = warc.read_archives(warc.write_archives(pages, str(tmp_path), least_bytes=3)).collect()
    assert {r.page_id: r.refers_to for r in found} == {1: None, 2: None, 3: 4, 4: None}


@pytest.mark.parametrize(("old", "new", "fault"), [
    (b"WARC/1.1", b"HTTP/1.1", "no WARC header"),
    (b"WARC-Date", b"WARC-Dote", "missing warc-date"),
    (b"payload", b"payloads", "content length"),
    (b"payload", b"paylaod", "digest"),
])
def test_damaged_records_are_named(old, new, fault):
    good = warc.record(7, "http://made.up", b"payload", None, "2020-01-01T00:00:00Z")
    assert warc.parse_record(good)["fault"] is None
    assert fault in warc.parse_record(good.replace(old, new))["fault"]


def test_cut_off_file_keeps_whole_records(spark, tmp_path):
    # Without a dictionary frame, and broken off inside the second record.
    packed = [zstandard.compress(warc.record(k, None, b"text" * 99, None, "2020-01-01T00:00:00Z")) for k in (1, 2)]
    assert len(list(warc.frames(io.BytesIO(b"".join(packed))))) == 2
    (Path(tmp_path) / "cut.warc.zst").write_bytes(packed[0] + packed[1][:-9])
    files = spark.createDataFrame([(f"{tmp_path}/cut.warc.zst",)], "file string")
    first, last = warc.read_archives(files).collect()
    assert first.page_id == 1 and first.fault is None and "cut off" in last.fault
