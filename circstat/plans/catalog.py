"""Lists inside rows (ISBNs, subject headings) and links to the catalog.

The export carries ISBNs and subject headings as comma-separated text. Each
analysis first aggregates rows by that text, so repeated lists (and hot
titles) collapse before anything is exploded or joined; the explode then
works on distinct lists, and the joins see one row per list, not per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circstat.functions.counts import counted
from circstat.functions.text import is_placeholder, publication_year, split_list
from circstat.operators.graph import connected_components, star_edges
from circstat.operators.ranking import top_k
from circstat.plans._sql import PARSED_EXPORT, PLACEHOLDER
from circstat.sources.tables import EXPORT_COLUMNS, catalog_titles, monthly_checkouts


def isbn_totals(export: DataFrame) -> DataFrame:
    """Checkouts, distinct titles and rows per ISBN, splitting multi-ISBN rows."""
    per_list = counted(export).where(F.col("isbn").isNotNull()).groupBy("isbn", "title").agg(
        F.count("*").alias("n"), F.sum("checkouts_n").alias("t")
    )
    pieces = per_list.select(F.explode(split_list("isbn")).alias("piece"), "title", "n", "t")
    per_title = pieces.groupBy("piece", "title").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    return per_title.groupBy(F.col("piece").alias("isbn")).agg(
        F.sum("t").alias("total_checkouts"),
        F.count("title").alias("n_titles"),
        F.sum("n").cast("bigint").alias("n_rows"),
    )


def subject_totals(export: DataFrame) -> DataFrame:
    """Checkouts and rows per subject heading; a row counts once per heading."""
    per_list = counted(export).where(F.col("subjects").isNotNull()).groupBy("subjects").agg(
        F.count("*").alias("n"), F.sum("checkouts_n").alias("t")
    )
    pieces = per_list.select(F.explode(split_list("subjects")).alias("subject"), "n", "t")
    return pieces.groupBy("subject").agg(
        F.sum("t").alias("total_checkouts"), F.sum("n").cast("bigint").alias("n_rows")
    )


def subject_trend_by_year(export: DataFrame, k: int = 20) -> DataFrame:
    """Yearly checkouts of the ``k`` most borrowed subject headings, with their share of each year.

    Headings are ranked by their total over all years (ties by heading);
    ``year_share`` is the heading's checkouts in a year over all checkouts
    of that year, so shares of different headings can overlap. Rows are
    aggregated per (heading list, year) before the lists are split.
    """
    rows = counted(export).where(F.col("checkout_year").isNotNull())
    year_totals = rows.groupBy("checkout_year").agg(F.sum("checkouts_n").alias("year_total"))
    per_list = rows.where(F.col("subjects").isNotNull()).groupBy("subjects", "checkout_year").agg(
        F.sum("checkouts_n").alias("t")
    )
    per_subject_year = (
        per_list.select(F.explode(split_list("subjects")).alias("subject"), "checkout_year", "t")
        .groupBy("subject", "checkout_year")
        .agg(F.sum("t").alias("total_checkouts"))
    )
    overall = per_subject_year.groupBy("subject").agg(F.sum("total_checkouts").alias("overall"))
    top = top_k(overall, [F.col("overall").desc_nulls_last(), F.col("subject").asc()], k).select("subject")
    return (
        per_subject_year.join(top, "subject", "left_semi")
        .join(year_totals, "checkout_year")
        .select(
            "subject",
            "checkout_year",
            "total_checkouts",
            F.try_divide(F.col("total_checkouts").cast("double"), F.col("year_total")).alias("year_share"),
        )
    )


def _catalog_pieces(catalog: DataFrame) -> DataFrame:
    return catalog.select("bib_id", F.explode(split_list("isbn")).alias("piece")).distinct()


def catalog_match_rate(export: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per year, the share of rows with an ISBN that match a catalog record by any ISBN."""
    per_list = export.where(F.col("checkout_year").isNotNull()).groupBy("checkout_year", "isbn").agg(
        F.count("*").alias("n")
    )
    lists = per_list.select("isbn").where(F.col("isbn").isNotNull()).distinct()
    known = _catalog_pieces(catalog).select("piece").distinct()
    matched = (
        lists.select("isbn", F.explode(split_list("isbn")).alias("piece"))
        .join(known, "piece", "left_semi")
        .select("isbn")
        .distinct()
        .withColumn("matched", F.lit(True))
    )
    flagged = per_list.join(matched, "isbn", "left")
    has_isbn = F.size(split_list("isbn")) > 0
    n_with = F.coalesce(F.sum(F.when(has_isbn, F.col("n"))), F.lit(0)).cast("bigint")
    n_matched = F.coalesce(F.sum(F.when(has_isbn & F.col("matched"), F.col("n"))), F.lit(0)).cast("bigint")
    return flagged.groupBy("checkout_year").agg(
        n_with.alias("n_with_isbn"),
        n_matched.alias("n_matched"),
        F.try_divide(n_matched.cast("double"), n_with).alias("match_rate"),
    )


def restore_placeholder_titles(export: DataFrame, catalog: DataFrame) -> DataFrame:
    """The export with ``restored_title``: the catalog's title for rows under a placeholder, else the row's own.

    A record fits a row if they list a common ISBN, or agree in creator,
    subjects, publisher and publication year, all given. The title is taken
    if all fitting records carry the same. The catalog is first reduced to
    the lowest and highest title per ISBN and per description, and the rows
    to their distinct descriptions, so nothing is multiplied by shared ISBNs.
    """
    described = ["creator", "subjects", "publisher", "publication_year"]
    ends = [F.min("title").alias("low"), F.max("title").alias("high")]
    records = catalog.where(F.col("title").isNotNull() & ~is_placeholder("title")).select("title", "isbn", *described)
    by_isbn = records.select("title", F.explode(split_list("isbn")).alias("piece")).groupBy("piece").agg(*ends)
    by_description = records.dropna(subset=described).groupBy(*described).agg(*ends)

    # Rows without an ISBN and with an incomplete description can fit nothing and stay out of the joins.
    whole = F.lit(True)
    for column in described:
        whole = whole & F.col(column).isNotNull()
    can_fit = is_placeholder("title") & (whole | (F.size(split_list("isbn")) > 0))
    rows = export.select(*EXPORT_COLUMNS)
    key = F.xxhash64("isbn", *described).alias("key")
    wanted = rows.where(can_fit).select("isbn", *described).distinct()
    found = wanted.join(by_description, described).select("isbn", *described, "low", "high").unionByName(
        wanted.withColumn("piece", F.explode(split_list("isbn"))).join(by_isbn, "piece").select("isbn", *described, "low", "high")
    )
    titles = found.groupBy("isbn", *described).agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low = high")
    titles = titles.select(key, F.struct("isbn", *described).alias("description"), F.col("low").alias("found_title"))
    same = (F.col("r.key") == F.col("t.key")) & F.struct("isbn", *described).eqNullSafe(F.col("t.description"))
    restored = rows.where(can_fit).select("*", key).alias("r").join(titles.alias("t"), same, "left").select(
        *EXPORT_COLUMNS, F.coalesce("found_title", "title").alias("restored_title")
    )
    return restored.unionByName(rows.where(~can_fit).withColumn("restored_title", F.col("title")))


def catalog_record_checkouts(export: DataFrame, catalog: DataFrame) -> DataFrame:
    """Usage per catalog record: export rows sharing an ISBN with it, once per record.

    Rows and records are first grouped by the set of their ISBNs, however it
    is written. Only different sets meet, so an ISBN that many rows and many
    records list alike isn't multiplied.
    """
    def isbn_set(pieces):
        return F.array_sort(F.array_distinct(pieces))

    per_list = counted(export).where(F.col("isbn").isNotNull()).groupBy("isbn", "checkout_year").agg(
        F.count("*").alias("n"), F.sum("checkouts_n").alias("t")
    )
    per_set = per_list.groupBy(isbn_set(split_list("isbn")).alias("listed"), "checkout_year").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    records = catalog.where(F.col("isbn").isNotNull()).groupBy("bib_id").agg(
        isbn_set(F.flatten(F.collect_list(split_list("isbn")))).alias("held")
    )
    held = records.select("held").distinct().select("held", F.explode("held").alias("piece"))
    pairs = per_set.select("listed", F.explode("listed").alias("piece")).distinct().join(held, "piece").select("held", "listed").distinct()
    usage = pairs.join(per_set, "listed").groupBy("held").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum("t").alias("total_checkouts"),
        F.min("checkout_year").alias("first_year"),
        F.max("checkout_year").alias("last_year"),
    )
    return records.join(usage, "held").drop("held")


def checkouts_by_publication_decade(export: DataFrame) -> DataFrame:
    """Checkouts by publication decade, with the count-weighted age at borrowing."""
    rows = counted(export).withColumn("pub_year", publication_year("publication_year"))
    age = F.col("checkout_year") - F.col("pub_year")
    usable = age.isNotNull() & F.col("checkouts_n").isNotNull()
    weighted = F.sum(F.when(usable, age.cast("bigint") * F.col("checkouts_n")))
    weights = F.sum(F.when(usable, F.col("checkouts_n").cast("bigint")))
    return rows.groupBy((F.floor(F.col("pub_year") / 10) * 10).cast("int").alias("decade")).agg(
        F.sum("checkouts_n").alias("total_checkouts"),
        F.count("*").alias("n_rows"),
        F.try_divide(weighted.cast("double"), weights).alias("avg_age"),
    )


def title_isbn_components(export: DataFrame) -> DataFrame:
    """Groups of title spellings linked by shared ISBNs, directly or through chains.

    Titles are trimmed of outer blanks. Each ISBN links its titles as a star
    around its smallest title, and the components follow from contracting the
    links until none is left (see :mod:`circstat.operators.graph`), however
    long a chain of titles is.
    """
    titled = export.where(F.col("title").isNotNull()).select(F.trim(F.col("title")).alias("node"), "isbn")
    nodes = titled.select("node").distinct()
    memberships = titled.where(F.col("isbn").isNotNull()).select("node", F.explode(split_list("isbn")).alias("grp"))
    labels = connected_components(nodes, star_edges(memberships, "node", "grp"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("title"), F.col("label").alias("component"), "component_size"
    )


# --- jobs over a data folder -------------------------------------------------


def isbn_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return isbn_totals(monthly_checkouts(spark, tables_dir))


def subject_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subject_totals(monthly_checkouts(spark, tables_dir))


def subject_trend_by_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subject_trend_by_year(monthly_checkouts(spark, tables_dir))


def catalog_match_rate_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_match_rate(monthly_checkouts(spark, tables_dir), catalog_titles(spark, tables_dir))


def restore_placeholder_titles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restore_placeholder_titles(monthly_checkouts(spark, tables_dir), catalog_titles(spark, tables_dir))


def catalog_record_checkouts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_record_checkouts(monthly_checkouts(spark, tables_dir), catalog_titles(spark, tables_dir))


def checkouts_by_publication_decade_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkouts_by_publication_decade(monthly_checkouts(spark, tables_dir))


def title_isbn_components_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_isbn_components(monthly_checkouts(spark, tables_dir))


# --- reference SQL (DuckDB) ---------------------------------------------------

# Distinct trimmed, non-empty pieces of a comma-separated list column.
_PIECES = "list_distinct(list_filter(list_transform(string_split({c}, ','), lambda x: trim(x, ' ')), lambda x: x <> ''))"

ISBN_TOTALS_SQL = f"""
WITH {PARSED_EXPORT}, e AS (
  SELECT title, n, UNNEST({_PIECES.format(c="isbn")}) AS isbn FROM parsed WHERE isbn IS NOT NULL
)
SELECT isbn, CAST(SUM(n) AS BIGINT) AS total_checkouts, COUNT(DISTINCT title) AS n_titles, COUNT(*) AS n_rows
FROM e GROUP BY 1
"""

SUBJECT_TOTALS_SQL = f"""
WITH {PARSED_EXPORT}, e AS (
  SELECT n, UNNEST({_PIECES.format(c="subjects")}) AS subject FROM parsed WHERE subjects IS NOT NULL
)
SELECT subject, CAST(SUM(n) AS BIGINT) AS total_checkouts, COUNT(*) AS n_rows FROM e GROUP BY 1
"""

CATALOG_MATCH_RATE_SQL = f"""
WITH cat AS (SELECT DISTINCT UNNEST({_PIECES.format(c="isbn")}) AS piece FROM catalog_titles),
r AS (
  SELECT row_number() OVER () AS rid, checkout_year, {_PIECES.format(c="isbn")} AS pieces
  FROM monthly_checkouts WHERE checkout_year IS NOT NULL
), hit AS (
  SELECT DISTINCT rid FROM (SELECT rid, UNNEST(pieces) AS piece FROM r) JOIN cat USING (piece)
), f AS (
  SELECT checkout_year, len(COALESCE(pieces, [])) > 0 AS has_isbn, hit.rid IS NOT NULL AS matched
  FROM r LEFT JOIN hit USING (rid)
)
SELECT checkout_year, COUNT(*) FILTER (WHERE has_isbn) AS n_with_isbn, COUNT(*) FILTER (WHERE matched) AS n_matched,
       CASE WHEN COUNT(*) FILTER (WHERE has_isbn) > 0
            THEN (COUNT(*) FILTER (WHERE matched)) / (COUNT(*) FILTER (WHERE has_isbn)) END AS match_rate
FROM f GROUP BY 1
"""

CATALOG_RECORD_CHECKOUTS_SQL = f"""
WITH {PARSED_EXPORT}, rows AS (
  SELECT row_number() OVER () AS rid, checkout_year, n, isbn FROM parsed WHERE isbn IS NOT NULL
), rp AS (SELECT rid, UNNEST({_PIECES.format(c="isbn")}) AS piece FROM rows),
cp AS (SELECT DISTINCT bib_id, UNNEST({_PIECES.format(c="isbn")}) AS piece FROM catalog_titles),
link AS (SELECT DISTINCT rp.rid, cp.bib_id FROM rp JOIN cp USING (piece))
SELECT bib_id, COUNT(*) AS n_rows, CAST(SUM(rows.n) AS BIGINT) AS total_checkouts,
       MIN(checkout_year) AS first_year, MAX(checkout_year) AS last_year
FROM link JOIN rows USING (rid) GROUP BY 1
"""

CHECKOUTS_BY_PUBLICATION_DECADE_SQL = f"""
WITH {PARSED_EXPORT}, y AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(publication_year, '(^|[^0-9])([0-9]{{4}})([^0-9]|$)', 2), '') AS INTEGER)
            AS py
  FROM parsed
)
SELECT CAST(floor(py / 10) * 10 AS INTEGER) AS decade, CAST(SUM(n) AS BIGINT) AS total_checkouts, COUNT(*) AS n_rows,
       CASE WHEN SUM(n) FILTER (WHERE checkout_year IS NOT NULL AND py IS NOT NULL) <> 0
            THEN SUM((checkout_year - py) * n) FILTER (WHERE checkout_year IS NOT NULL AND py IS NOT NULL)
                 / SUM(n) FILTER (WHERE checkout_year IS NOT NULL AND py IS NOT NULL) END AS avg_age
FROM y GROUP BY 1
"""

SUBJECT_TREND_BY_YEAR_SQL = f"""
WITH {PARSED_EXPORT}, y AS (
  SELECT checkout_year, SUM(n) AS year_total FROM parsed WHERE checkout_year IS NOT NULL GROUP BY 1
), e AS (
  SELECT checkout_year, n, UNNEST({_PIECES.format(c="subjects")}) AS subject
  FROM parsed WHERE checkout_year IS NOT NULL AND subjects IS NOT NULL
), sy AS (SELECT subject, checkout_year, SUM(n) AS total FROM e GROUP BY 1, 2),
top AS (
  SELECT subject FROM sy GROUP BY 1 ORDER BY SUM(total) DESC NULLS LAST, subject ASC LIMIT 20
)
SELECT sy.subject, sy.checkout_year, CAST(sy.total AS BIGINT) AS total_checkouts,
       CASE WHEN y.year_total <> 0 THEN sy.total / y.year_total END AS year_share
FROM sy JOIN top USING (subject) JOIN y USING (checkout_year)
"""

RESTORE_PLACEHOLDER_TITLES_SQL = f"""
WITH rows AS (SELECT ROW_NUMBER() OVER () AS rid, *, {_PIECES.format(c="isbn")} AS pieces FROM monthly_checkouts),
cat AS (
  SELECT *, {_PIECES.format(c="isbn")} AS pieces FROM catalog_titles WHERE title IS NOT NULL AND NOT ({PLACEHOLDER})
),
hidden AS (SELECT * FROM rows WHERE {PLACEHOLDER}),
fits AS (
  SELECT h.rid, c.title FROM (SELECT rid, UNNEST(pieces) AS piece FROM hidden) h
  JOIN (SELECT title, UNNEST(pieces) AS piece FROM cat) c USING (piece)
  UNION ALL
  SELECT h.rid, c.title FROM hidden h JOIN cat c USING (creator, subjects, publisher, publication_year)
),
one AS (SELECT rid, MIN(title) AS found FROM fits GROUP BY rid HAVING COUNT(DISTINCT title) = 1)
SELECT {", ".join(EXPORT_COLUMNS)}, COALESCE(found, title) AS restored_title FROM rows LEFT JOIN one USING (rid)
"""
