"""circstat: Spark analyses of library circulation exports.

The package turns the monthly checkouts-by-title export, the physical
checkout event stream, the catalog and the holdings snapshots into tables
of answers: counts, totals, shares, rankings, seasonality and trends.

Layout:

* ``functions``  column expressions (count parsing, format buckets, labels)
* ``sources``    readers and writers (CSV parts, Parquet tables, stored tables)
* ``operators``  reusable DataFrame steps (shares, top-k, series, graphs)
* ``plans``      the analyses, one function per question
* ``streaming``  incremental versions that keep stored tables current

Every analysis is a lazy ``DataFrame -> DataFrame`` function; nothing is
collected to the driver unless a caller asks for it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "presets"]
