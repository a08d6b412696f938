"""Reading and writing: the named Parquet tables, CSV export parts, the
ingest job, and stored tables kept current by merges that never delete."""
