"""Pieces shared by the reference SQL statements of the analyses.

The statements are written for DuckDB over the same Parquet tables,
registered as views under their table names, and serve as independent
checks of the DataFrame plans in the test suite.
"""

# The export with its parsed count in column ``n``: commas removed, outer
# spaces trimmed, an optionally signed integer that fits 32 bits, else null.
PARSED_EXPORT = """parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(replace(checkouts, ',', ''), ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(replace(checkouts, ',', ''), ' ') AS INTEGER) END AS n
  FROM monthly_checkouts
)"""

# The trend bucket of a row: a followed format, else Other (null included).
TREND_BUCKET = (
    "CASE WHEN material_type IN ('BOOK', 'VIDEODISC', 'EBOOK', 'AUDIOBOOK', 'SOUNDDISC', "
    "'VIDEOCASS', 'SONG') THEN material_type ELSE 'Other' END"
)

# Display label of a trend bucket.
TREND_LABEL = (
    "CASE material_group WHEN 'BOOK' THEN 'Book' WHEN 'EBOOK' THEN 'E-Book' "
    "WHEN 'AUDIOBOOK' THEN 'Audiobook' WHEN 'VIDEODISC' THEN 'DVD' WHEN 'SOUNDDISC' THEN 'CD' "
    "WHEN 'VIDEOCASS' THEN 'VHS' WHEN 'SONG' THEN 'Song' WHEN 'MAGAZINE' THEN 'Magazine' "
    "WHEN 'Other' THEN 'Other' ELSE material_group END"
)

# Placeholder title test.
PLACEHOLDER = "(title = '<Unknown Title>' OR starts_with(title, 'Uncataloged'))"
