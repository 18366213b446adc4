"""Streaming jobs over the rating tables, run to completion.

Each ``(spark, data_dir)`` function reads its table as a file stream, runs
the streaming query until every available file is processed (a restart
continues from its checkpoint) and returns the job's current output table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from ratelab.plans.ingest import PARSE_RATING_LINES_SQL
from ratelab.plans.prepare import VALIDATE_RATING_LOG_SQL
from ratelab.plans.study import input_fingerprint
from ratelab.session import work_root
from ratelab.sources.tables import (RATING_LOG_SCHEMA, TEXT_LINES_SCHEMA, read_movies,
                                    table_path)
from ratelab.streaming import jobs as J


# --- reference SQL (DuckDB) --------------------------------------------------
# Once every record has arrived, each stream's output equals a batch query.

STREAM_PARSE_RATINGS_SQL = PARSE_RATING_LINES_SQL

STREAM_VALIDATE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts, ingested_at FROM (""" + VALIDATE_RATING_LOG_SQL + """
) WHERE problem IS NULL"""

STREAM_QUARANTINE_COUNTS_SQL = """
SELECT problem, count(*) AS n FROM (""" + VALIDATE_RATING_LOG_SQL + """
) WHERE problem IS NOT NULL GROUP BY problem"""

STREAM_MOVIE_COUNTS_SQL = """
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating
FROM rating_log WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY movie_id"""

STREAM_WEEKLY_MEANS_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(floor((ts + 43200) / 604800) * 7 + 3 AS INTEGER) AS DATE) AS review_week,
       count(*) AS n, avg(rating) AS mean_rating
FROM rating_log WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY 1"""

RATING_SESSIONS_SQL = """
WITH r AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= 1800, true) AS apart
           FROM rating_log WHERE rating IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, sum(CAST(apart AS INTEGER)) OVER (
             PARTITION BY user_id ORDER BY ts, apart DESC ROWS UNBOUNDED PRECEDING) AS session FROM r)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating
FROM s GROUP BY user_id, session"""


def _out(spark: SparkSession, job: str, source: str, *lookups: str) -> str:
    """The job's output folder, which also holds its progress and state.

    A folder of files keeps one output however many files arrive, so a later
    run goes on where the last one stopped. A source that is a single file can
    only be replaced, which starts anew.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = input_fingerprint(spark, [source]) if fs.getFileStatus(path).isFile() else ""
    key = hashlib.sha1("|".join([source, *lookups, content]).encode()).hexdigest()[:16]
    return os.path.join(work_root(spark), "stream", job, key)


def stream_parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rating lines, produced by a restartable streaming job."""
    src = table_path(data_dir, "rating_lines")
    out = _out(spark, "parse_ratings", src)
    J.run(J.start_parse_ratings(J.read_stream(spark, src, TEXT_LINES_SCHEMA), out))
    return J.parsed_ratings(spark, out)


def stream_validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rating records (each distinct one once) from a streaming validator."""
    src, movies = table_path(data_dir, "rating_log"), table_path(data_dir, "movies")
    out = _out(spark, "checked_ratings", src, movies)
    stream = J.read_stream(spark, src, RATING_LOG_SCHEMA)
    J.run(J.start_validate_ratings(stream, read_movies(spark, movies), out))
    return J.accepted_records(spark, out)


def stream_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records per problem from the streaming validator.

    Shares the validator's output folder with ``stream_validate_ratings``, so
    running both processes each record once; 'repeat' counts every copy of a
    clean record after its first, whatever batch it arrived in.
    """
    src, movies = table_path(data_dir, "rating_log"), table_path(data_dir, "movies")
    out = _out(spark, "checked_ratings", src, movies)
    stream = J.read_stream(spark, src, RATING_LOG_SCHEMA)
    J.run(J.start_validate_ratings(stream, read_movies(spark, movies), out))
    return J.quarantine_counts(spark, out)


def stream_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie running count and mean rating, kept by a streaming aggregate."""
    src = table_path(data_dir, "rating_log")
    out = _out(spark, "movie_counts", src)
    J.run(J.start_movie_counts(J.read_stream(spark, src, RATING_LOG_SCHEMA), out))
    return J.current_totals(spark, out, "movie_id", "bigint")


def stream_weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-week running count and mean rating, late records included."""
    src = table_path(data_dir, "rating_log")
    out = _out(spark, "weekly_means", src)
    J.run(J.start_weekly_means(J.read_stream(spark, src, RATING_LOG_SCHEMA), out))
    return J.current_totals(spark, out, "review_week", "date")


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user the sittings in which they rated, half an hour or more apart."""
    src = table_path(data_dir, "rating_log")
    out = _out(spark, "rating_sessions", src)
    J.run(J.start_sessions(J.read_stream(spark, src, RATING_LOG_SCHEMA), out))
    return J.rating_sessions(spark, out)
