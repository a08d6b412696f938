"""A made-up 17-row table whose answers are known, across the core analyses."""

from __future__ import annotations

import csv

import pytest

from circstat.plans import profile, seasonality, totals, trends

# Made-up rows: commas in counts and titles, quotes, placeholders, nulls, years outside 2005-2025.
GOLDEN_CSV = """Atlas of Rivers,BOOK,2005,1,"1,200"
Atlas of Rivers,BOOK,2025,1,9
Winter Tale / A. Author,BOOK,2005,12,85
The Winter Tale (Deluxe),VIDEODISC,2025,12,40
Winter Tale,EBOOK,2025,12,700
winter tale,BOOK,2025,11,85
"It's Autumn, Friend",VIDEODISC,2004,10,30
"It's Autumn, Friend",BOOK,2026,10,12
<Unknown Title>,VIDEOCASS,2005,1,600
Uncataloged Folder,KIT,2005,1,50
Uncatalogued Bag,,2005,1,25
"Weekly ""News"", Digest",MAGAZINE,2005,6,37
Short Song,SONG,2005,6,2
Rare Record,SOUNDDISC,2005,6,1
Silent,AUDIOBOOK,2025,6,0
,BOOK,2025,6,3
Missing Count,SONG,2025,6,
"""

PHRASES = ["Winter Tale", "It's Autumn, Friend"]


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for title, mt, year, month, n in csv.reader(GOLDEN_CSV.splitlines()):
        rows.append((title or None, mt or None, int(year), int(month), n or None))
    return spark.createDataFrame(
        rows, "title string, material_type string, checkout_year int, checkout_month int, checkouts string"
    )


def _pairs(df, *cols):
    return {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in df.collect()}


def test_profile(golden):
    assert profile.row_count(golden).first().n_rows == 17
    assert tuple(profile.year_range(golden).first()) == (2004, 2026)
    assert tuple(profile.checkout_range(golden).first()) == (3, 1200, "1,200", "9")
    assert profile.material_type_count(golden).first().n_types == 10


def test_top_titles(golden):
    got = [(r["rank"], r.title, r.total_checkouts) for r in totals.top_titles(golden).collect()]
    assert got == [(1, "Atlas of Rivers", 1209), (2, "Winter Tale / A. Author", 85), (3, "winter tale", 85),
                   (4, "It's Autumn, Friend", 12), (5, None, 3)]


def test_totals_and_catch_all(golden):
    assert _pairs(totals.totals_by_material(golden), "material_type", "total_checkouts") == {
        ("BOOK",): 1394, ("EBOOK",): 700, ("VIDEOCASS",): 600, ("VIDEODISC",): 70, ("KIT",): 50,
        ("MAGAZINE",): 37, (None,): 25, ("SONG",): 2, ("SOUNDDISC",): 1, ("AUDIOBOOK",): 0}
    main = totals.main_material_totals(golden)
    assert _pairs(main, "material_group", "total_checkouts")[("OTHER",)] == 75
    assert main.count() == 9 and sum(r.total_checkouts for r in main.collect()) == 2879
    assert _pairs(main, "material_group", "total_label")[("BOOK",)] == "1,394"
    assert tuple(totals.uncataloged_share(golden).first()) == (650, 2879, 22.58)


def test_phrases(golden, spark):
    assert _pairs(seasonality.title_match_counts(golden, PHRASES), "phrase", "n_rows") == {
        ("Winter Tale",): 2, ("It's Autumn, Friend",): 2}
    want = {("Winter Tale", 12): 125, ("It's Autumn, Friend", 10): 42}
    assert _pairs(seasonality.title_seasonality(golden, PHRASES), "phrase", "checkout_month", "total_checkouts") == want
    assert _pairs(seasonality.title_seasonality_sql(spark, golden, PHRASES),
                  "phrase", "checkout_month", "total_checkouts") == want


def test_by_year_and_month(golden):
    assert _pairs(trends.material_by_year(golden), "checkout_year", "material_group", "total_checkouts") == {
        (2005, "BOOK"): 1285, (2005, "Other"): 112, (2005, "SONG"): 2, (2005, "SOUNDDISC"): 1,
        (2005, "VIDEOCASS"): 600, (2025, "AUDIOBOOK"): 0, (2025, "BOOK"): 97, (2025, "EBOOK"): 700,
        (2025, "SONG"): None, (2025, "VIDEODISC"): 40}
    assert _pairs(trends.material_by_month(golden), "checkout_month", "material_group", "total_checkouts") == {
        (1, "BOOK"): 1209, (1, "Other"): 75, (1, "VIDEOCASS"): 600, (6, "AUDIOBOOK"): 0, (6, "BOOK"): 3,
        (6, "Other"): 37, (6, "SONG"): 2, (6, "SOUNDDISC"): 1, (11, "BOOK"): 85, (12, "BOOK"): 85,
        (12, "EBOOK"): 700, (12, "VIDEODISC"): 40}


def test_shares(golden):
    by_year = _pairs(trends.material_share_by_year(golden), "checkout_year", "label", "kept_pct")
    assert by_year == {(2005, "Book"): 64.3, (2005, "Other"): 5.6, (2005, "Song"): 0.1, (2005, "VHS"): 30.0,
                       (2025, "Book"): 11.6, (2025, "E-Book"): 83.6, (2025, "DVD"): 4.8}
    by_month = _pairs(trends.material_share_by_month(golden), "checkout_month", "label", "kept_pct")
    assert by_month == {(1, "Book"): 64.2, (1, "Other"): 4.0, (1, "VHS"): 31.8, (6, "Book"): 7.0, (6, "Other"): 86.0,
                        (6, "Song"): 4.7, (6, "CD"): 2.3, (11, "Book"): 100.0, (12, "Book"): 10.3,
                        (12, "E-Book"): 84.8, (12, "DVD"): 4.8}
    labels = _pairs(trends.material_share_by_year(golden), "checkout_year", "material_group", "pct_label")
    assert labels[(2005, "BOOK")] == "64.3%"
    assert {(r.checkout_year, r.n_years) for r in trends.years_covered(golden).collect()} == {(2005, 2), (2025, 2)}


def test_two_denominators(spark):
    # Made-up period: the threshold uses the whole period, the percent only the kept groups.
    rows = [("A", "BOOK", 2010, 1, "70"), ("B", "EBOOK", 2010, 1, "20"), ("C", "SONG", 2010, 1, "10")]
    df = spark.createDataFrame(rows, "title string, material_type string, checkout_year int, checkout_month int, "
                                     "checkouts string")
    got = {r.material_group: (r.share, r.kept_pct) for r in trends.material_share_by_year(df, min_share=0.15).collect()}
    assert got == {"BOOK": (0.7, 77.8), "EBOOK": (0.2, 22.2)}
