"""The export stored as a table of titles and a narrow table of facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circstat.sources.store import job_folder, publish_tables, written
from circstat.sources.tables import EXPORT_COLUMNS, monthly_checkouts

# The columns that describe a title; they repeat in every month of the export.
TITLE_COLUMNS = ("title", "isbn", "creator", "subjects", "publisher", "publication_year")
FACT_COLUMNS = tuple(c for c in EXPORT_COLUMNS if c not in TITLE_COLUMNS)


def _hashed(bits: int) -> Column:
    # Nulls are marked, as hashing skips them: (null, "a") and ("a", null) are different titles.
    marks = [F.col(c).isNull() for c in TITLE_COLUMNS]
    return F.shiftrightunsigned(F.xxhash64(*TITLE_COLUMNS, *marks), 64 - bits)


def split_titles_and_facts(export: DataFrame, hash_bits: int = 63) -> tuple[DataFrame, DataFrame]:
    """The title table (``title_id``, six columns, ``n_rows``) and the fact table (``title_id``, seven columns).

    A title's id is a hash of its columns, so facts get theirs without a join
    on long texts, and the same title keeps its id in later exports. Of
    titles that share a hash, all but the first get negative ids of their
    own; with 63 bits a billion titles have about a tenth of such a pair.
    """
    titles = export.groupBy(_hashed(hash_bits).alias("hash"), *TITLE_COLUMNS).agg(F.count("*").alias("n_rows"))
    titles = written(titles, "title_records")
    shared = titles.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("hash")
    place = F.row_number().over(Window.partitionBy("hash").orderBy(*TITLE_COLUMNS))
    later = titles.join(shared, "hash").withColumn("place", place).where(F.col("place") > 1)
    own = written(
        later.select(
            "hash", *TITLE_COLUMNS, (-F.row_number().over(Window.orderBy("hash", "place"))).cast("bigint").alias("own_id")
        ),
        "titles_sharing_a_hash",
    )

    def with_ids(rows: DataFrame) -> DataFrame:
        same = F.col("r.hash") == F.col("o.hash")
        for c in TITLE_COLUMNS:
            same = same & F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}"))
        title_id = F.coalesce("o.own_id", "r.hash").alias("title_id")
        return rows.alias("r").join(own.alias("o"), same, "left").select(title_id, "r.*")

    facts = with_ids(export.select(*EXPORT_COLUMNS, _hashed(hash_bits).alias("hash")))
    return with_ids(titles).drop("hash"), facts.select("title_id", *FACT_COLUMNS)


def split_export_into_titles_and_facts_from_tables(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store both tables under ``out_dir`` and return the title table."""
    titles, facts = split_titles_and_facts(monthly_checkouts(spark, tables_dir))
    folder = out_dir or job_folder(spark, "titles_and_facts", tables_dir)
    return publish_tables({"titles": titles, "facts": facts}, folder)["titles"]


SPLIT_EXPORT_TITLES_SQL = """
SELECT title, isbn, creator, subjects, publisher, publication_year, COUNT(*) AS n_rows FROM monthly_checkouts GROUP BY ALL
"""
