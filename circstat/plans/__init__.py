"""The analyses, one module per family.

Each function takes DataFrames and returns a lazy DataFrame; each also has
a ``<name>_from_tables(spark, tables_dir)`` job that reads the tables it
needs from a data folder (see :mod:`circstat.jobs`). Modules also carry the
DuckDB statements the test suite checks them against.
"""
