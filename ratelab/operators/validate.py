"""Record checks for the rating log.

Each record gets the first problem that applies, in a fixed order, or none.
Repeats are found with a grouped count over all five columns (combined
map-side, so a record delivered many times costs one counter), after the
earlier checks: of k equal clean records one is accepted and k - 1 are
labelled 'repeat'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelab.functions.columns import is_star
from ratelab.operators.joins import fits_broadcast, lookup, settled

RECORD_COLUMNS = ["user_id", "movie_id", "rating", "ts", "ingested_at"]
PROBLEMS = ["null_rating", "off_scale", "null_ts", "unknown_movie", "repeat"]


def first_problem(known_movie: Column) -> Column:
    """The first problem among the per-record checks (repeats are separate)."""
    return (F.when(F.col("rating").isNull(), "null_rating")
            .when(~is_star("rating"), "off_scale")
            .when(F.col("ts").isNull(), "null_ts")
            .when(known_movie.isNull(), "unknown_movie"))


def with_known_movies(records: DataFrame, movies: DataFrame, movie_rows: int | None = None) -> DataFrame:
    """Add ``_known``: true if the catalog lists the record's movie, else null."""
    rows = movies.count() if movie_rows is None else movie_rows
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    if not fits_broadcast(rows, 16):
        known = settled(known)
    return lookup(records, known, "movie_id", table_rows=rows, row_bytes=16)


def validate(records: DataFrame, movies: DataFrame, movie_rows: int | None = None) -> DataFrame:
    """Every record with ``problem`` (null when accepted); repeats included.

    One scan and one shuffle: records are grouped by all five columns and
    their per-record problem, and each group is emitted again as its copies,
    the first clean copy accepted and the others labelled 'repeat'.
    """
    joined = with_known_movies(records.select(*RECORD_COLUMNS), movies, movie_rows)
    tagged = joined.withColumn("problem", first_problem(F.col("_known"))).drop("_known")
    groups = tagged.groupBy(*RECORD_COLUMNS, "problem").agg(F.count(F.lit(1)).alias("_k"))
    k = F.col("_k").cast("int")
    copies = F.when(F.col("problem").isNotNull(), F.array_repeat(F.col("problem"), k)).otherwise(
        F.concat(F.array(F.lit(None).cast("string")), F.array_repeat(F.lit("repeat"), k - 1)))
    return groups.select(*RECORD_COLUMNS, F.explode(copies).alias("problem"))


def problem_counts(validated: DataFrame) -> DataFrame:
    """Rows per problem ('accepted' for none)."""
    return (validated.groupBy(F.coalesce(F.col("problem"), F.lit("accepted")).alias("problem"))
            .agg(F.count(F.lit(1)).alias("n")))
