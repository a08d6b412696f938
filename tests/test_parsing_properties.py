"""Count parsing against a plain-Python statement of the rule, on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from circstat.functions.counts import parsed_count

_INT = re.compile(r"[+-]?[0-9]+")


def expected(text):
    if text is None:
        return None
    t = text.replace(",", "").strip(" ")
    if not _INT.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


ALPHABET = st.sampled_from(list("0123456789,+- .\tae_") + ["1,234", "2,147,483,647", "99999999999"])
TEXTS = st.one_of(st.none(), st.lists(ALPHABET, max_size=8).map("".join))


@settings(max_examples=1, deadline=None)
@given(st.lists(TEXTS, min_size=200, max_size=200))
def test_parse_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "checkouts string")
    got = [r[0] for r in df.select(parsed_count("checkouts")).collect()]
    assert got == [expected(t) for t in texts]


def test_repartitioning_changes_nothing(spark, sf001):
    from circstat.plans import trends
    from circstat.sources.tables import monthly_checkouts

    export = monthly_checkouts(spark, sf001)
    a = sorted(trends.material_share_by_year(export).collect())
    b = sorted(trends.material_share_by_year(export.repartition(7, "title")).collect())
    assert a == b


FORMATS = st.sampled_from(["BOOK", "EBOOK", "SONG", "KIT", "Book", "BOOK ", None])
ROWS = st.lists(
    st.tuples(FORMATS, st.integers(2003, 2027), st.integers(0, 13),
              st.one_of(st.none(), st.integers(-5, 3000).map(lambda v: f"{v:,}"), st.just("n/a"))),
    min_size=1, max_size=60,
)


@settings(max_examples=5, deadline=None)
@given(ROWS)
def test_catch_all_conserves_the_total_and_shares_add_up(spark, rows):
    from circstat.plans import totals, trends

    df = spark.createDataFrame(
        [("t", m, y, mo, c) for m, y, mo, c in rows],
        "title string, material_type string, checkout_year int, checkout_month int, checkouts string",
    )
    grand = totals.uncataloged_share(df).first().total_checkouts or 0
    main = totals.main_material_totals(df).collect()
    assert sum(r.total_checkouts or 0 for r in main) == grand
    assert [r.total_checkouts for r in main if r.material_group == "OTHER"] != []
    for r in trends.material_share_by_year(df).groupBy("checkout_year").agg({"kept_pct": "sum"}).collect():
        assert abs(r[1] - 100.0) <= 0.05 * 8
