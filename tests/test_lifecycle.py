"""Format lifecycle and branch collection balance against their reference SQL."""

from __future__ import annotations

import pytest

from circstat.plans import lifecycle
from tests.compare import assert_same, duck

CASES = [
    ("format_lifecycle", lifecycle.format_lifecycle_from_tables, lifecycle.FORMAT_LIFECYCLE_SQL),
    ("branch_collection_balance", lifecycle.branch_collection_balance_from_tables,
     lifecycle.BRANCH_COLLECTION_BALANCE_SQL),
    ("release_revisions_by_month", lifecycle.release_revisions_by_month_from_tables,
     lifecycle.RELEASE_REVISIONS_BY_MONTH_SQL),
    ("digital_takeover_by_work", lifecycle.digital_takeover_by_work_from_tables,
     lifecycle.DIGITAL_TAKEOVER_BY_WORK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables, sql), rel=1e-9)


def test_digital_takeover_on_made_up_rows(spark):
    # Made-up rows: one work going digital in 2015, one staying physical.
    rows = [
        ("Harbor Lights", "Physical", 2010, 1, "50"), ("Harbor Lights", "Digital", 2010, 1, "5"),
        ("harbor lights / A. Writer", "Physical", 2015, 1, "10"), ("Harbor Lights", "Digital", 2015, 2, "1,200"),
        ("Stone Garden", "Physical", 2012, 3, "7"), ("Stone Garden", None, 2013, 3, "9"),
        ("<Unknown Title>", "Digital", 2012, 3, "99"),
    ]
    df = spark.createDataFrame(rows, "title string, usage_class string, checkout_year int, checkout_month int, "
                                     "checkouts string")
    got = {r.work: (r.first_year, r.digital_lead_year, r.physical_checkouts, r.digital_checkouts)
           for r in lifecycle.digital_takeover_by_work(df).collect()}
    assert got == {"harbor lights": (2010, 2015, 60, 1205), "stone garden": (2012, None, 7, 0)}
