"""Preparation jobs: enrichment, the two splits, data checks and reports.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds the
``rating_log`` and ``movies`` Parquet tables, and returns a DataFrame. The
splits and subsets come from the shared ``RatingStudy``, so they are
computed and written once per input.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelab.functions import columns as C
from ratelab.operators import enrich as EN
from ratelab.operators import history as H
from ratelab.operators import splits as S
from ratelab.operators import validate as V
from ratelab.operators.dense_core import dense_core as enough_ratings
from ratelab.plans.study import study_for
from ratelab.sources import store
from ratelab.sources.tables import read_movies, table_path

# --- reference SQL (DuckDB) --------------------------------------------------

# The stratified split, for a source relation ``{src}``: bands at the distinct
# quantiles, the first ceil(p n) rows per band by md5 order held, then the
# unseen-user and unseen-movie flags of held rows.
_SPLIT_CTES = """
{name}_q AS (SELECT DISTINCT unnest(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0])) AS e FROM {src}),
{name}_e AS (SELECT e, row_number() OVER (ORDER BY e) - 1 AS i FROM {name}_q),
{name}_b AS (SELECT s.*, coalesce((SELECT min(i) FROM {name}_e WHERE i >= 1 AND s.rating <= e), 1) AS band
             FROM {src} s),
{name}_k AS (SELECT *, row_number() OVER (PARTITION BY band ORDER BY
                 md5('{seed}:' || user_id || ':' || movie_id || ':' || ts), rating) AS rn,
             count(*) OVER (PARTITION BY band) AS nb FROM {name}_b),
{name}_l AS (SELECT *, rn <= (nb * {num} + {den} - 1) // {den} AS held FROM {name}_k),
{name}_fu AS (SELECT DISTINCT user_id FROM {name}_l WHERE NOT held),
{name}_fm AS (SELECT DISTINCT movie_id FROM {name}_l WHERE NOT held),
{name} AS (SELECT user_id, movie_id, rating, ts, band, held,
             held AND user_id NOT IN (SELECT user_id FROM {name}_fu) AS unseen_user,
             held AND movie_id NOT IN (SELECT movie_id FROM {name}_fm) AS unseen_movie
           FROM {name}_l)"""

STUDY_CTES = ("WITH usable AS (SELECT user_id, movie_id, rating, ts FROM rating_log "
              "WHERE rating IS NOT NULL AND ts IS NOT NULL),"
              + _SPLIT_CTES.format(name="hsplit", src="usable", seed=1, num=1, den=10) + """,
holdout AS (SELECT user_id, movie_id, rating, ts,
              CASE WHEN held AND NOT unseen_user AND NOT unseen_movie THEN 'validation' ELSE 'dev' END AS subset
            FROM hsplit),
dev AS (SELECT user_id, movie_id, rating, ts FROM holdout WHERE subset = 'dev'),
validation AS (SELECT user_id, movie_id, rating, ts FROM holdout WHERE subset = 'validation'),"""
              + _SPLIT_CTES.format(name="tsplit", src="dev", seed=755, num=1, den=5) + """,
tuning AS (SELECT user_id, movie_id, rating, ts, CASE WHEN held THEN 'test' ELSE 'train' END AS subset
           FROM tsplit WHERE NOT (held AND (unseen_user OR unseen_movie))),
train AS (SELECT user_id, movie_id, rating, ts FROM tuning WHERE subset = 'train'),
test AS (SELECT user_id, movie_id, rating, ts FROM tuning WHERE subset = 'test'),
catalog AS (SELECT movie_id, title, genres,
              TRY_CAST(regexp_extract(title, '\\(([0-9]{4})\\)', 1) AS INTEGER) AS release_year FROM movies),
dev_e AS (SELECT d.*, c.title, c.genres, c.release_year,
            CAST(year(make_timestamp(d.ts * 1000000)) AS INTEGER) AS review_year,
            CAST(DATE '1970-01-01' + CAST(floor((d.ts + 43200) / 604800) * 7 + 3 AS INTEGER) AS DATE) AS review_week
          FROM dev d LEFT JOIN catalog c USING (movie_id))
""")

HOLDOUT_SPLIT_SQL = STUDY_CTES + "SELECT user_id, movie_id, rating, ts, subset FROM holdout"
TUNING_SPLIT_SQL = STUDY_CTES + "SELECT user_id, movie_id, rating, ts, subset FROM tuning"

MOVIE_RELEASE_YEARS_SQL = """
SELECT movie_id, title, TRY_CAST(regexp_extract(title, '\\(([0-9]{4})\\)', 1) AS INTEGER) AS release_year
FROM movies"""

ENRICH_RATINGS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres,
       make_timestamp(r.ts * 1000000) AS review_date,
       CAST(year(make_timestamp(r.ts * 1000000)) AS INTEGER) AS review_year,
       CAST(DATE '1970-01-01' + CAST(floor((r.ts + 43200) / 604800) * 7 + 3 AS INTEGER) AS DATE) AS review_week,
       TRY_CAST(regexp_extract(m.title, '\\(([0-9]{4})\\)', 1) AS INTEGER) AS release_year
FROM rating_log r LEFT JOIN movies m USING (movie_id)"""

BUILD_RATING_SUBSETS_SQL = STUDY_CTES + """,
sub AS (SELECT 'dev' AS subset, * FROM dev UNION ALL SELECT 'validation', * FROM validation
        UNION ALL SELECT 'train', * FROM train UNION ALL SELECT 'test', * FROM test)
SELECT s.subset, s.user_id, s.movie_id, s.rating, s.ts, m.title, m.genres,
       make_timestamp(s.ts * 1000000) AS review_date,
       CAST(year(make_timestamp(s.ts * 1000000)) AS INTEGER) AS review_year,
       CAST(DATE '1970-01-01' + CAST(floor((s.ts + 43200) / 604800) * 7 + 3 AS INTEGER) AS DATE) AS review_week,
       TRY_CAST(regexp_extract(m.title, '\\(([0-9]{4})\\)', 1) AS INTEGER) AS release_year
FROM sub s LEFT JOIN movies m USING (movie_id)"""

COLD_START_REPORT_SQL = STUDY_CTES + """
SELECT 'holdout' AS stage, count(*) AS n_input, count(*) FILTER (WHERE held) AS n_held,
       count(*) FILTER (WHERE held AND NOT unseen_user AND NOT unseen_movie) AS n_kept,
       count(*) FILTER (WHERE held AND (unseen_user OR unseen_movie)) AS n_cold FROM hsplit
UNION ALL
SELECT 'tuning', count(*), count(*) FILTER (WHERE held),
       count(*) FILTER (WHERE held AND NOT unseen_user AND NOT unseen_movie),
       count(*) FILTER (WHERE held AND (unseen_user OR unseen_movie)) FROM tsplit"""

COLD_ROWS_SQL = STUDY_CTES + """
SELECT 'holdout' AS stage, user_id, movie_id, rating, ts, unseen_user, unseen_movie
FROM hsplit WHERE held AND (unseen_user OR unseen_movie)
UNION ALL
SELECT 'tuning', user_id, movie_id, rating, ts, unseen_user, unseen_movie
FROM tsplit WHERE held AND (unseen_user OR unseen_movie)"""

SPLIT_BAND_SIZES_SQL = STUDY_CTES + """,
bands AS (
  SELECT 'holdout' AS stage, e.i AS band, lo.e AS lower, e.e AS upper FROM hsplit_e e JOIN hsplit_e lo ON lo.i = e.i - 1
  UNION ALL SELECT 'holdout', 1, e, e FROM hsplit_e WHERE (SELECT count(*) FROM hsplit_e) = 1
  UNION ALL
  SELECT 'tuning', e.i, lo.e, e.e FROM tsplit_e e JOIN tsplit_e lo ON lo.i = e.i - 1
  UNION ALL SELECT 'tuning', 1, e, e FROM tsplit_e WHERE (SELECT count(*) FROM tsplit_e) = 1),
sizes AS (
  SELECT 'holdout' AS stage, band, count(*) AS n, count(*) FILTER (WHERE held) AS n_held FROM hsplit GROUP BY band
  UNION ALL
  SELECT 'tuning', band, count(*), count(*) FILTER (WHERE held) FROM tsplit GROUP BY band)
SELECT b.stage, CAST(b.band AS INTEGER) AS band, b.lower, b.upper, s.n, s.n_held
FROM bands b JOIN sizes s USING (stage, band)"""

UNKNOWN_MOVIE_RATINGS_SQL = """
SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS n_users, min(ts) AS first_ts, max(ts) AS last_ts
FROM rating_log WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""

VALIDATE_RATING_LOG_SQL = """
WITH t AS (
  SELECT r.*, CASE
      WHEN rating IS NULL THEN 'null_rating'
      WHEN rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'off_scale'
      WHEN ts IS NULL THEN 'null_ts'
      WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie' END AS p
  FROM rating_log r),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, rating, ts, ingested_at) AS c
      FROM t WHERE p IS NULL)
SELECT user_id, movie_id, rating, ts, ingested_at, p AS problem FROM t WHERE p IS NOT NULL
UNION ALL
SELECT user_id, movie_id, rating, ts, ingested_at, CASE WHEN c > 1 THEN 'repeat' END FROM k"""

PREVIEW_RATINGS_SQL = """
WITH e AS (""" + ENRICH_RATINGS_SQL + """ WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id, ts, rating) AS INTEGER) AS position,
       user_id, movie_id, rating, ts, title, genres, review_date, review_year, review_week, release_year
FROM e ORDER BY user_id, movie_id, ts, rating LIMIT 10"""

MISSING_CELLS_SQL = STUDY_CTES + """,
e AS (SELECT h.subset, h.user_id, h.movie_id, h.rating, h.ts, c.title, c.genres, h.ts AS review_date, c.release_year
      FROM holdout h LEFT JOIN catalog c USING (movie_id))
SELECT subset, column_name, sum(CASE WHEN v THEN 1 ELSE 0 END) AS n_missing FROM (
  SELECT subset, unnest(['user_id', 'movie_id', 'rating', 'ts', 'title', 'genres', 'review_date', 'release_year']) AS column_name,
         unnest([user_id IS NULL, movie_id IS NULL, rating IS NULL OR isnan(rating), ts IS NULL, title IS NULL,
                 genres IS NULL, review_date IS NULL, release_year IS NULL]) AS v
  FROM e) GROUP BY subset, column_name"""


# --- queries -----------------------------------------------------------------

def movie_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year of every catalog movie, from the first "(dddd)" in its title."""
    return EN.movie_release_years(read_movies(spark, table_path(data_dir, "movies")))


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating record with catalog fields and derived time columns."""
    st = study_for(spark, data_dir)
    ratings = st.rating_log().select("user_id", "movie_id", "rating", "ts")
    return EN.enrich(ratings, st.movies(), st.movie_rows)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings labelled 'dev' or 'validation' (10%, cold rows back to dev)."""
    return study_for(spark, data_dir).holdout()


def tuning_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev ratings labelled 'train' or 'test' (20%, cold test rows dropped)."""
    return study_for(spark, data_dir).tuning()


def write_subsets(st, out_dir: str) -> DataFrame:
    """Write dev, validation, train and test (enriched) as four tables.

    Also writes ``report``: rows left out for a null rating or time and the
    cold rows returned to dev or dropped from test. Finished tables are kept,
    so a rerun after a stop only writes what is missing. Returns the four
    subsets as one labelled frame.
    """
    spark = st.spark
    parts = []
    for subset in ("dev", "validation", "train", "test"):
        path = os.path.join(out_dir, subset)
        written = store.table(spark, path, lambda s=subset: st.enriched(s))
        parts.append(written.select(F.lit(subset).alias("subset"), *EN.ENRICHED_COLUMNS))

    def report() -> DataFrame:
        log = st.rating_log().agg(
            F.count(F.lit(1)).alias("n_rating_log"),
            F.count(F.when(F.col("rating").isNull() | F.col("ts").isNull(), 1)).alias("n_left_out")).first()
        hold = st.holdout_labelled().where(S.is_cold()).count()
        tune = st.tuning_labelled().where(S.is_cold()).count()
        return spark.createDataFrame(
            [(log["n_rating_log"], log["n_left_out"], hold, tune)],
            "n_rating_log bigint, n_left_out bigint, n_cold_returned bigint, n_cold_dropped bigint")

    store.table(spark, os.path.join(out_dir, "report"), report)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_rating_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end preparation: the four enriched subsets, written and labelled."""
    st = study_for(spark, data_dir)
    return write_subsets(st, st.path("subsets"))


def _stage_counts(labelled: DataFrame, stage: str) -> DataFrame:
    return labelled.agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count(F.when(F.col("held"), 1)).alias("n_held"),
        F.count(F.when(F.col("held") & ~S.is_cold(), 1)).alias("n_kept"),
        F.count(F.when(S.is_cold(), 1)).alias("n_cold"),
    ).select(F.lit(stage).alias("stage"), "n_input", "n_held", "n_kept", "n_cold")


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input, held, kept and cold row counts of both splits."""
    st = study_for(spark, data_dir)
    return _stage_counts(st.holdout_labelled(), "holdout").unionByName(
        _stage_counts(st.tuning_labelled(), "tuning"))


def split_band_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band edges, row counts and held counts of both splits."""
    st = study_for(spark, data_dir)
    return st.bands("holdout").select(F.lit("holdout").alias("stage"), "*").unionByName(
        st.bands("tuning").select(F.lit("tuning").alias("stage"), "*"))


def cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held rows returned to dev (holdout) or dropped (tuning), with the reason."""
    st = study_for(spark, data_dir)
    cols = ["user_id", "movie_id", "rating", "ts", "unseen_user", "unseen_movie"]
    hold = st.holdout_labelled().where(S.is_cold()).select(F.lit("holdout").alias("stage"), *cols)
    tune = st.tuning_labelled().where(S.is_cold()).select(F.lit("tuning").alias("stage"), *cols)
    return hold.unionByName(tune)


def validate_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating record with its first problem, or null when accepted. The
    accepted and quarantined records and the counts per problem stay as tables."""
    st = study_for(spark, data_dir)
    return quarantine_rating_log(st, st.path("validation_log"))["validated"]


def quarantine_rating_log(st, out_dir: str) -> dict[str, DataFrame]:
    """Write the records, in a folder per problem, and the counts per problem.

    Records are written once; reading the accepted or the quarantined ones
    touches only their folders.
    """
    spark, path = st.spark, os.path.join(out_dir, "validated")
    checked = V.validate(st.rating_log(), st.movies(), st.movie_rows)
    if not store.is_written(spark, path):
        checked.write.mode("overwrite").partitionBy("problem").parquet(path)
    validated = spark.read.schema(checked.schema).parquet(path)
    counts = store.table(spark, os.path.join(out_dir, "problem_counts"), lambda: V.problem_counts(validated))
    return {"validated": validated, "accepted": validated.where("problem IS NULL").drop("problem"),
            "quarantine": validated.where("problem IS NOT NULL"), "counts": counts}


def unknown_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies rated in the log but missing from the catalog."""
    st = study_for(spark, data_dir)
    unknown = st.rating_log().join(st.movies().select("movie_id"), "movie_id", "left_anti")
    return unknown.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("n_users"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten enriched usable ratings by user, movie, time and rating.

    The ten rows are chosen by a distributed top-k on the narrow rating rows
    and only they are joined to the catalog.
    """
    st = study_for(spark, data_dir)
    order = ["user_id", "movie_id", "ts", "rating"]
    first = st.usable().orderBy(*order).limit(10)
    enriched = EN.enrich(first, st.movies(), st.movie_rows)
    ranked = enriched.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("position", *EN.ENRICHED_COLUMNS)


MISSING_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres", "review_date", "release_year"]


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null (or NaN) cells per column in the dev and validation sets."""
    st = study_for(spark, data_dir)
    labelled = st.holdout().select(*S.SPLIT_COLUMNS, "subset")
    rows = EN.add_time_columns(EN.attach_movies(
        labelled, EN.with_release_year(st.movies()), ["title", "genres", "release_year"], st.movie_rows))
    checks = {}
    for c in MISSING_COLUMNS:
        test = F.col(c).isNull()
        if c == "rating":
            test = test | F.isnan(F.col(c))
        checks[c] = F.count(F.when(test, 1)).alias(c)
    wide = rows.groupBy("subset").agg(*checks.values())
    wide = wide.join(F.broadcast(spark.createDataFrame([("dev",), ("validation",)], "subset string")),
                     "subset", "right").fillna(0)
    stack = ", ".join(f"'{c}', `{c}`" for c in MISSING_COLUMNS)
    return wide.selectExpr("subset", f"stack({len(MISSING_COLUMNS)}, {stack}) AS (column_name, n_missing)") \
        .withColumn("n_missing", F.col("n_missing").cast("long"))


# Window frames over ts leave out rows of the same time.
PRIOR_AVERAGES_SQL = """
SELECT user_id, movie_id, rating, ts, count(*) OVER u AS n_user, avg(rating) OVER u AS mean_user,
       count(*) OVER m AS n_movie, avg(rating) OVER m AS mean_movie
FROM rating_log WHERE rating IS NOT NULL AND ts IS NOT NULL
WINDOW u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def prior_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable rating with the number and mean of its user's and its movie's
    earlier ratings: model inputs that never look into the future."""
    rows = H.with_prior_average(study_for(spark, data_dir).usable(), "user_id", "n_user", "mean_user")
    rows = H.with_prior_average(rows, "movie_id", "n_movie", "mean_movie")
    return rows.select("user_id", "movie_id", "rating", "ts", "n_user", "mean_user", "n_movie", "mean_movie")


def dense_core(spark: SparkSession, data_dir: str, min_movies: int = 20, min_users: int = 20) -> DataFrame:
    """Ratings for factor models: each user's latest rating of a movie, of equally late
    ones the highest, without users and movies that have too few of them."""
    latest = (study_for(spark, data_dir).usable().groupBy("user_id", "movie_id").agg(F.max(F.struct("ts", "rating")).alias("_last"))
              .select("user_id", "movie_id", "_last.rating", "_last.ts"))
    return enough_ratings(latest, min_movies, min_users).select("user_id", "movie_id", "rating", "ts")
