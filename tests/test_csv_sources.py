"""CSV layouts of a delivery: headers, quoting, malformed lines, multiline, empty."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from circstat.plans import totals
from circstat.sources.csv_export import infer_export_schema, read_checkout_exports
from circstat.sources.ingest import ingest_checkout_exports, stored_outcomes

HEADER = "title,material_type,checkout_year,checkout_month,checkouts"

# A made-up golden table: 17 rows covering commas, quotes, placeholders and nulls.
GOLDEN = [
    'Atlas of Rivers,BOOK,2005,1,"1,200"',
    "Atlas of Rivers,BOOK,2025,1,9",
    "Winter Tale / A. Author,BOOK,2005,12,85",
    "The Winter Tale (Deluxe),VIDEODISC,2025,12,40",
    "Winter Tale,EBOOK,2025,12,700",
    "winter tale,BOOK,2025,11,85",
    '"It\'s Autumn, Friend",VIDEODISC,2004,10,30',
    '"It\'s Autumn, Friend",BOOK,2026,10,12',
    "<Unknown Title>,VIDEOCASS,2005,1,600",
    "Uncataloged Folder,KIT,2005,1,50",
    "Uncatalogued Bag,,2005,1,25",
    '"Weekly ""News"", Digest",MAGAZINE,2005,6,37',
    "Short Song,SONG,2005,6,2",
    "Rare Record,SOUNDDISC,2005,6,1",
    "Silent,AUDIOBOOK,2025,6,0",
    ",BOOK,2025,6,3",
    "Missing Count,SONG,2025,6,",
]


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_header_in_every_part(spark, scratch):
    parts = [
        _write(scratch, "part_aa", [HEADER] + GOLDEN[:5]),
        _write(scratch, "part_ab", [HEADER] + GOLDEN[5:12]),
        _write(scratch, "part_ac", [HEADER] + GOLDEN[12:]),
    ]
    df = read_checkout_exports(spark, parts)
    assert df.count() == 17
    assert df.where(F.col("_corrupt_record").isNotNull()).count() == 0


def test_header_in_first_part_only(spark, scratch):
    parts = [
        _write(scratch, "part_aa", [HEADER] + GOLDEN[:3]),
        _write(scratch, "part_ab", GOLDEN[3:13]),
        _write(scratch, "part_ac", GOLDEN[13:]),
    ]
    df = read_checkout_exports(spark, parts)
    assert df.columns[:5] == HEADER.split(",")
    assert df.count() == 17
    weekly = df.where(F.col("material_type") == "MAGAZINE").first()
    assert weekly.title == 'Weekly "News", Digest'
    assert weekly.checkouts == "37"
    assert weekly.checkout_month == 6


def test_golden_totals(spark, scratch):
    parts = [_write(scratch, "part_aa", [HEADER] + GOLDEN)]
    df = read_checkout_exports(spark, parts).drop("_corrupt_record")
    got = {r.material_group: r.total_checkouts for r in totals.main_material_totals(df).collect()}
    assert got == {"BOOK": 1394, "EBOOK": 700, "VIDEOCASS": 600, "VIDEODISC": 70, "MAGAZINE": 37,
                   "SONG": 2, "SOUNDDISC": 1, "AUDIOBOOK": 0, "OTHER": 75}
    share = totals.uncataloged_share(df).first()
    assert (share.uncataloged_checkouts, share.total_checkouts, share.percent) == (650, 2879, 22.58)


def test_quoted_newline_needs_multiline(spark, scratch):
    parts = [_write(scratch, "part_aa", [HEADER] + GOLDEN + ['"Two\nLines",BOOK,2010,3,4'])]
    assert read_checkout_exports(spark, parts, multiline=True).count() == 18


def test_short_and_long_lines_are_flagged(spark, scratch):
    parts = [_write(scratch, "part_aa", [HEADER] + GOLDEN + ["Too Short,BOOK", "Too,Long,2010,3,4,5,6"])]
    df = read_checkout_exports(spark, parts)
    flagged = df.where(F.col("_corrupt_record").isNotNull())
    assert sorted(r._corrupt_record for r in flagged.collect()) == ["Too Short,BOOK", "Too,Long,2010,3,4,5,6"]
    assert df.where(F.col("_corrupt_record").isNull()).count() == 17


def test_header_only(spark, scratch):
    df = read_checkout_exports(spark, [_write(scratch, "part_aa", [HEADER])]).drop("_corrupt_record")
    assert df.count() == 0
    share = totals.uncataloged_share(df).first()
    assert (share.uncataloged_checkouts, share.total_checkouts, share.percent) == (0, None, None)
    assert [(r.material_group, r.total_checkouts) for r in totals.main_material_totals(df).collect()] == [("OTHER", 0)]


def test_infer_schema(spark, scratch):
    parts = [_write(scratch, "part_aa", [HEADER] + GOLDEN)]
    got = [(r.name, r.data_type) for r in infer_export_schema(spark, parts).orderBy("ordinal").collect()]
    assert got == [("title", "string"), ("material_type", "string"), ("checkout_year", "int"),
                   ("checkout_month", "int"), ("checkouts", "string")]


@pytest.mark.parametrize("reruns", [1, 2])
def test_ingest_splits_and_reruns_replace(spark, scratch, reruns):
    bad = ['Bad Count,BOOK,2010,3,n/a', 'Half Count,BOOK,2010,3,12.5']
    parts = [_write(os.path.join(scratch, "in"), "part_aa", [HEADER] + GOLDEN + bad)]
    out = os.path.join(scratch, "out")
    for _ in range(reruns):
        result = ingest_checkout_exports(spark, parts, out)
    assert result["clean"].count() == 17
    assert sorted(r.checkouts_raw for r in result["quarantine"].collect()) == ["12.5", "n/a"]
    assert stored_outcomes(spark, out)["clean"].count() == 17


def test_analyses_accept_the_ingested_table(spark, scratch):
    from circstat.plans import trends

    parts = [_write(os.path.join(scratch, "in"), "part_aa", [HEADER] + GOLDEN)]
    out = ingest_checkout_exports(spark, parts, os.path.join(scratch, "out"))
    clean = out["clean"]
    assert "checkouts_n" in clean.columns and "checkouts" not in clean.columns
    got = {(r.checkout_year, r.material_group): r.total_checkouts for r in trends.material_by_year(clean).collect()}
    raw = read_checkout_exports(spark, parts).drop("_corrupt_record")
    want = {(r.checkout_year, r.material_group): r.total_checkouts for r in trends.material_by_year(raw).collect()}
    assert got == want
    assert got[(2005, "BOOK")] == 1285 and got[(2025, "EBOOK")] == 700


def test_infer_schema_type_set(spark, scratch):
    # Made-up columns: whole numbers, large numbers, decimals, dates, flags and text.
    lines = ["a,b,c,d,e,f", "1,3000000000,1.5,2020-01-02,true,x", "2,4,2,2021-03-04,false,y"]
    got = [r.data_type for r in infer_export_schema(spark, [_write(scratch, "p", lines)]).orderBy("ordinal").collect()]
    assert got[:3] == ["int", "bigint", "double"]
    assert got[3].startswith("timestamp")
    assert got[4:] == ["string", "string"]
