"""Attach the catalog to ratings and derive the time and release columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelab.functions import columns as C
from ratelab.operators.joins import lookup

ENRICHED_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres",
                    "review_date", "review_year", "review_week", "release_year"]

# Rough width of one catalog row (id, title, genres) for the broadcast check.
MOVIE_ROW_BYTES = 160
# The same without the title.
MODEL_MOVIE_ROW_BYTES = 96


def movie_release_years(movies: DataFrame) -> DataFrame:
    """The catalog with each title's release year."""
    return movies.select("movie_id", "title", C.release_year("title").alias("release_year"))


def with_release_year(movies: DataFrame) -> DataFrame:
    """``movies`` with ``release_year``: a title is searched once per movie, not per rating."""
    return movies.withColumn("release_year", C.release_year("title"))


def attach_movies(ratings: DataFrame, movies: DataFrame, columns: list[str] | None = None,
                  movie_rows: int | None = None) -> DataFrame:
    """Left join ratings to catalog columns; unknown movies keep null fields.

    The catalog is a many-to-one lookup. It is broadcast when its checked size
    allows; otherwise the sort-merge join relies on adaptive skew splitting for
    the few very popular movies.
    """
    cols = columns or ["title", "genres"]
    side = movies.select("movie_id", *cols)
    return lookup(ratings, side, "movie_id", how="left", table_rows=movie_rows,
                  row_bytes=MOVIE_ROW_BYTES if "title" in cols else MODEL_MOVIE_ROW_BYTES)


def add_time_columns(df: DataFrame) -> DataFrame:
    """Add review_date, review_year and review_week from ``ts``."""
    return df.withColumns({
        "review_date": C.review_date("ts"),
        "review_year": C.review_year("ts"),
        "review_week": C.review_week("ts"),
    })


def enrich(ratings: DataFrame, movies: DataFrame, movie_rows: int | None = None) -> DataFrame:
    """Ratings with title, genres, review date, year and week, and release year.

    One row per input row, repeats and nulls included.
    """
    joined = attach_movies(ratings, with_release_year(movies), ["title", "genres", "release_year"], movie_rows)
    return add_time_columns(joined).select(*ENRICHED_COLUMNS)


def model_columns(ratings: DataFrame, movies: DataFrame, movie_rows: int | None = None) -> DataFrame:
    """The narrow form the models need: keys of all five effects and the rating."""
    side = movies.select("movie_id", "genres", C.release_year("title").alias("release_year"))
    joined = lookup(ratings, side, "movie_id", how="left", table_rows=movie_rows,
                    row_bytes=MODEL_MOVIE_ROW_BYTES)
    return joined.select("user_id", "movie_id", "rating", "ts", "genres",
                         C.review_year("ts").alias("review_year"), "release_year")
