"""Typed readers for the rating log and the movie catalog.

Schemas are declared, never inferred, so a wrongly typed file fails at read
time instead of producing silently different results downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATING_LOG_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT, ingested_at TIMESTAMP"
MOVIES_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"
TEXT_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
USERS_SCHEMA = "user_id BIGINT, signup_date DATE, country STRING"
ARCHIVES_SCHEMA = "archive_name STRING, content BINARY"

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_rating_log(spark: SparkSession, path: str) -> DataFrame:
    """The rating log: one row per delivered rating record."""
    return spark.read.schema(RATING_LOG_SCHEMA).parquet(path)


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """The movie catalog: one row per movie."""
    return spark.read.schema(MOVIES_SCHEMA).parquet(path)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """The user register: one row per registered user."""
    return spark.read.schema(USERS_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines with their file name and 1-based line number."""
    return spark.read.schema(TEXT_LINES_SCHEMA).parquet(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Zip archives as (archive_name, content) rows."""
    return spark.read.schema(ARCHIVES_SCHEMA).parquet(path)


def usable_ratings(rating_log: DataFrame) -> DataFrame:
    """Rows that can be modelled: rating and time both known.

    Repeated records stay: each delivered copy counts, as in the study.
    """
    return (rating_log
            .where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
            .select(*RATING_COLUMNS))


def too_few_pieces(df: DataFrame) -> bool:
    """True when ``df`` arrives in fewer partitions than the session has cores.

    A large input comes in many files and splits. A single file with one row
    group, or one unsplittable compressed file, is read by one task. The
    check reads only the plan's partition count; it runs no job.
    """
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread round-robin over the session's cores when it arrives in
    fewer pieces (see ``too_few_pieces``); otherwise ``df`` as it is."""
    if not too_few_pieces(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def clustered(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the rows of a ``key`` next to each other, for tables that are
    grouped by it again and again: each task then has few keys and adds up their rows
    before a shuffle. A very frequent key is spread over several tasks."""
    return df.hint("rebalance", key).sortWithinPartitions(key)


def read_ratings_dat(spark: SparkSession, path: str) -> DataFrame:
    """A headerless ``userId::movieId::rating::timestamp`` text file.

    Spark's CSV reader splits on the two-character separator in parallel
    across file splits; fields that do not parse become null.
    """
    return (spark.read
            .schema("user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT")
            .option("sep", "::")
            .option("header", "false")
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_movies_dat(spark: SparkSession, path: str) -> DataFrame:
    """A headerless ``movieId::title::genres`` text file, parsed line by line.

    Lines whose id does not parse are left out; quotes, commas and colons in
    titles are kept as text, and genres may themselves contain ``::``.
    """
    from ratelab.sources.text_lines import movie_fields

    fields = movie_fields(F.col("value"))
    return (spark.read.text(path)
            .select(fields["movie_id"].alias("movie_id"), fields["title"].alias("title"),
                    F.coalesce(fields["genres"], F.lit("")).alias("genres"))
            .where(F.col("movie_id").isNotNull()))
