"""Exploratory profiles of the development set.

Each function takes ``(spark, data_dir)`` and returns a DataFrame computed
from the 'dev' rows of the hold-out split (written once by the study). They
are grouped aggregates, so a very popular movie or a bulk rater costs no
more than any other key; titles and release years are attached after the
aggregation, to one row per movie rather than to every rating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.functions import columns as C
from ratelab.operators import enrich as EN
from ratelab.operators import profile as P
from ratelab.operators import smoothing as SM
from ratelab.plans.prepare import STUDY_CTES
from ratelab.plans.study import study_for

GENRE_MIN_N = 30_000
YEAR_MIN_N = 1_000
RATE_AS_OF, RATE_SINCE = 2019, 1993


def _dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev rows with genres, review_year and release_year (written once)."""
    return study_for(spark, data_dir).model_rows("dev")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    st = study_for(spark, data_dir)
    return st.movies().select("movie_id", "title", C.release_year("title").alias("release_year"))


def _attach(spark: SparkSession, data_dir: str, per_movie: DataFrame, cols: list[str]) -> DataFrame:
    st = study_for(spark, data_dir)
    return EN.lookup(per_movie, _catalog(spark, data_dir).select("movie_id", *cols), "movie_id",
                     how="left", table_rows=st.movie_rows, row_bytes=EN.MOVIE_ROW_BYTES)


# --- reference SQL (DuckDB) --------------------------------------------------

ZERO_RATING_COUNT_SQL = STUDY_CTES + "SELECT count(*) FILTER (WHERE rating = 0.0) AS n_zero, count(*) AS n_rows FROM dev"
DISTINCT_COUNTS_SQL = STUDY_CTES + """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS n_genres FROM dev_e"""
GLOBAL_MEAN_RATING_SQL = STUDY_CTES + "SELECT count(*) AS n, avg(rating) AS mean_rating FROM dev"
RATING_DISTRIBUTION_SQL = STUDY_CTES + """
SELECT rating, count(*) AS n, rating = floor(rating) AS whole FROM dev GROUP BY rating"""
TOP_RATING_VALUES_SQL = STUDY_CTES + """
SELECT * FROM (SELECT rating, count(*) AS n, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS position
               FROM dev GROUP BY rating) WHERE position <= 5"""
HALF_STAR_SHARE_SQL = STUDY_CTES + """
SELECT review_year, count(*) AS n, count(*) FILTER (WHERE rating <> floor(rating)) AS n_half,
       count(*) FILTER (WHERE rating <> floor(rating)) / count(*) AS share FROM dev_e GROUP BY review_year"""
MOST_RATED_MOVIES_SQL = STUDY_CTES + """
SELECT movie_id, any_value(title) AS title, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, movie_id) AS INTEGER) AS position
FROM dev_e GROUP BY movie_id"""
RATINGS_PER_USER_SQL = STUDY_CTES + "SELECT user_id, count(*) AS n FROM dev GROUP BY user_id"
RATINGS_PER_GENRES_SQL = STUDY_CTES + "SELECT genres, count(*) AS n FROM dev_e GROUP BY genres"
RATINGS_PER_REVIEW_YEAR_SQL = STUDY_CTES + "SELECT review_year, count(*) AS n FROM dev_e GROUP BY review_year"
GENRE_MEANS_SQL = STUDY_CTES + f"""
SELECT genres, n, mean_rating,
       CAST(row_number() OVER (ORDER BY mean_rating, genres NULLS FIRST) AS INTEGER) AS position
FROM (SELECT genres, count(*) AS n, avg(rating) AS mean_rating FROM dev_e GROUP BY genres) WHERE n >= {GENRE_MIN_N}"""
WEEKLY_MEANS_SQL = STUDY_CTES + "SELECT review_week, count(*) AS n, avg(rating) AS mean_rating FROM dev_e GROUP BY review_week"
YEARLY_MEAN_SE_SQL = STUDY_CTES + f"""
SELECT review_year, n, mean_rating, se, mean_rating - 2 * se AS lower, mean_rating + 2 * se AS upper,
       CAST(row_number() OVER (ORDER BY mean_rating, review_year) AS INTEGER) AS position
FROM (SELECT review_year, count(*) AS n, avg(rating) AS mean_rating,
             CASE WHEN count(*) > 1 THEN stddev_samp(rating) / sqrt(count(*)) END AS se
      FROM dev_e GROUP BY review_year) WHERE n >= {YEAR_MIN_N}"""
MOVIE_PROFILE_SQL = STUDY_CTES + """
SELECT movie_id, count(*) AS n, any_value(release_year) AS release_year FROM dev_e GROUP BY movie_id"""
RELEASE_YEAR_RANGE_SQL = STUDY_CTES + """
SELECT min(release_year) AS min_year, max(release_year) AS max_year,
       count(*) FILTER (WHERE release_year IS NULL) AS n_unknown
FROM (SELECT movie_id, any_value(release_year) AS release_year FROM dev_e GROUP BY movie_id)"""
MOVIE_RATING_RATE_SQL = STUDY_CTES + f"""
SELECT movie_id, any_value(title) AS title, any_value(release_year) AS release_year, count(*) AS n,
       {RATE_AS_OF} - any_value(release_year) AS years, avg(rating) AS mean_rating,
       CASE WHEN {RATE_AS_OF} - any_value(release_year) > 0
            THEN count(*) / ({RATE_AS_OF} - any_value(release_year)) END AS rate
FROM dev_e WHERE release_year >= {RATE_SINCE} GROUP BY movie_id"""
TOP_MOVIES_BY_RATE_SQL = STUDY_CTES + f""",
r AS ({MOVIE_RATING_RATE_SQL.split(STUDY_CTES)[1]})
SELECT * FROM (SELECT movie_id, title, n, rate, CAST(rank() OVER (ORDER BY rate DESC) AS INTEGER) AS position
               FROM r WHERE rate IS NOT NULL) WHERE position <= 25"""


def _histogram_sql(key: str) -> str:
    return STUDY_CTES + f""",
c AS (SELECT log10(count(*)) AS x FROM dev_e GROUP BY {key}),
s AS (SELECT min(x) AS lo, max(x) AS hi, CASE WHEN max(x) > min(x) THEN (max(x) - min(x)) / 29 ELSE 0.1 END AS w FROM c),
b AS (SELECT CAST(ceil(x / w - 0.5) AS INTEGER) AS bin FROM c, s),
g AS (SELECT CAST(unnest(range(CAST(ceil(lo / w - 0.5) AS BIGINT), CAST(ceil(hi / w - 0.5) AS BIGINT) + 1)) AS INTEGER) AS bin FROM s)
SELECT g.bin, g.bin * (SELECT w FROM s) AS center, count(b.bin) AS n_keys
FROM g LEFT JOIN b USING (bin) GROUP BY g.bin"""


MOVIE_ACTIVITY_HISTOGRAM_SQL = _histogram_sql("movie_id")
USER_ACTIVITY_HISTOGRAM_SQL = _histogram_sql("user_id")
GENRE_ACTIVITY_HISTOGRAM_SQL = _histogram_sql("genres")
YEAR_ACTIVITY_HISTOGRAM_SQL = _histogram_sql("review_year")

RELEASE_YEAR_BOXPLOT_SQL = STUDY_CTES + """,
m AS (SELECT movie_id, count(*) AS n, any_value(release_year) AS release_year FROM dev_e GROUP BY movie_id),
q AS (SELECT release_year, count(*) AS n_movies, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median,
             quantile_cont(n, 0.75) AS q3 FROM m WHERE release_year IS NOT NULL GROUP BY release_year)
SELECT q.release_year, q.n_movies, q.q1, q.median, q.q3,
       min(m.n) FILTER (WHERE m.n >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(m.n) FILTER (WHERE m.n <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE m.n < q.q1 - 1.5 * (q.q3 - q.q1) OR m.n > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN m USING (release_year) GROUP BY ALL"""


# --- queries -----------------------------------------------------------------

def zero_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev ratings equal to zero stars, and all dev rows."""
    return _dev(spark, data_dir).agg(F.count(F.when(F.col("rating") == 0.0, 1)).alias("n_zero"),
                                     F.count(F.lit(1)).alias("n_rows"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users, movies and genre strings (a null genre counts once)."""
    return _dev(spark, data_dir).agg(
        F.count_distinct("user_id").alias("n_users"), F.count_distinct("movie_id").alias("n_movies"),
        C.null_safe_count_distinct("genres").cast("long").alias("n_genres"))


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean rating of the dev set."""
    return _dev(spark, data_dir).agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev rows per star value, with whether the value is a whole star."""
    return P.count_by(_dev(spark, data_dir), "rating").withColumn("whole", C.is_whole("rating"))


def top_rating_values(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent star values, ties at the cut kept."""
    return P.top_with_ties(P.count_by(_dev(spark, data_dir), "rating"), "n", k) \
        .select("rating", "n", "position")


def half_star_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review year: rows, half-star rows and their share."""
    half = F.col("rating") != F.floor("rating")
    return (_dev(spark, data_dir).groupBy("review_year")
            .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(half, 1)).alias("n_half"))
            .withColumn("share", F.col("n_half") / F.col("n")))


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dev movie with title and count, positioned by count then id."""
    counts = P.count_by(_dev(spark, data_dir), "movie_id")
    ranked = P.global_positions(counts, "n", "movie_id")
    return _attach(spark, data_dir, ranked, ["title"]).select("movie_id", "title", "n", "position")


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev rows per user."""
    return P.count_by(_dev(spark, data_dir), "user_id")


def ratings_per_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev rows per whole genre string (null for movies not in the catalog)."""
    return P.count_by(_dev(spark, data_dir), "genres")


def ratings_per_review_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev rows per UTC review year."""
    return P.count_by(_dev(spark, data_dir), "review_year")


def genre_means(spark: SparkSession, data_dir: str, min_n: int = GENRE_MIN_N) -> DataFrame:
    """Count and mean per genre string with at least ``min_n`` rows, by mean."""
    agg = (_dev(spark, data_dir).groupBy("genres")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
           .where(F.col("n") >= min_n))
    return P.position_by(agg, [F.col("mean_rating"), F.col("genres").asc_nulls_first()])


def weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean dev rating per week rounded to the nearest Sunday."""
    return (_dev(spark, data_dir).groupBy(C.review_week("ts").alias("review_week"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")))


def yearly_mean_se(spark: SparkSession, data_dir: str, min_n: int = YEAR_MIN_N) -> DataFrame:
    """Per review year with enough rows: mean, standard error and 2-se band."""
    agg = P.mean_se(_dev(spark, data_dir), "review_year").where(F.col("n") >= min_n)
    return P.position_by(agg, [F.col("mean_rating"), F.col("review_year")]) \
        .select("review_year", "n", "mean_rating", "se", "lower", "upper", "position")


def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dev movie: rating count and release year."""
    counts = P.count_by(_dev(spark, data_dir), "movie_id")
    return _attach(spark, data_dir, counts, ["release_year"]).select("movie_id", "n", "release_year")


def release_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest known release year of dev movies, and unknown count."""
    return movie_profile(spark, data_dir).agg(
        F.min("release_year").alias("min_year"), F.max("release_year").alias("max_year"),
        F.count(F.when(F.col("release_year").isNull(), 1)).alias("n_unknown"))


def movie_rating_rate(spark: SparkSession, data_dir: str, as_of: int = RATE_AS_OF,
                      since: int = RATE_SINCE) -> DataFrame:
    """Per movie released since ``since``: count, age, mean and ratings per year."""
    per_movie = (_dev(spark, data_dir).where(F.col("release_year") >= since)
                 .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating")))
    out = _attach(spark, data_dir, per_movie, ["title", "release_year"])
    years = (F.lit(as_of) - F.col("release_year")).cast("int")
    return out.select("movie_id", "title", "release_year", "n", years.alias("years"), "mean_rating",
                      F.when(years > 0, F.col("n") / years).alias("rate"))


def top_movies_by_rate(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The k movies with the most ratings per year since release, ties kept."""
    rates = movie_rating_rate(spark, data_dir).where(F.col("rate").isNotNull())
    return P.top_with_ties(rates, "rate", k).select("movie_id", "title", "n", "rate", "position")


def _activity(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return P.log_histogram(P.count_by(_dev(spark, data_dir), key))


def movie_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin log10 histogram of dev ratings per movie."""
    return _activity(spark, data_dir, "movie_id")


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin log10 histogram of dev ratings per user."""
    return _activity(spark, data_dir, "user_id")


def genre_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin log10 histogram of dev ratings per genre string."""
    return _activity(spark, data_dir, "genres")


def year_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin log10 histogram of dev ratings per review year."""
    return _activity(spark, data_dir, "review_year")


def release_year_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year: box-plot statistics of ratings per movie."""
    profile = movie_profile(spark, data_dir).where(F.col("release_year").isNotNull())
    stats = P.boxplot_stats(profile, "release_year", "n")
    return stats.select("release_year", F.col("n_values").alias("n_movies"), "q1", "median", "q3",
                        F.col("lower_whisker").cast("long"), F.col("upper_whisker").cast("long"),
                        F.col("n_outliers").cast("long"))


def weekly_trend(spark: SparkSession, data_dir: str, span: float = 0.15) -> DataFrame:
    """Local linear smooth of weekly means at 80 points, with standard errors.

    Points are weeks (one per calendar week, whatever the data volume), so
    the smoother's inputs stay bounded.
    """
    weeks = weekly_means(spark, data_dir).select(
        F.unix_date("review_week").cast("double").alias("x"), F.col("mean_rating").alias("y"))
    return SM.loess_grid(weeks, n_grid=80, span=span, degree=1)


def rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth of mean movie rating against ratings per year since release.

    A penalised cubic spline at every size; Spark aggregates its Gram matrix.
    """
    rates = movie_rating_rate(spark, data_dir).where(F.col("rate").isNotNull()) \
        .select(F.col("rate").alias("x"), F.col("mean_rating").alias("y"))
    return SM.spline_trend(rates, n_grid=80).withColumns(
        {"method": F.lit("spline"), "n_points": F.lit(rates.count()).cast("long")})


# --- sketches over all usable ratings ------------------------------------------

def _usable_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    st = study_for(spark, data_dir)
    return EN.attach_movies(st.usable(), st.movies(), ["genres"], st.movie_rows)


def approx_distinct_counts(spark: SparkSession, data_dir: str, bits: int = 16) -> DataFrame:
    """HyperLogLog estimates of distinct users, movies and genre strings.

    Each task keeps one buffer of at most ``2**bits`` bytes per column, however
    many keys there are, and buffers merge. With 16 bits the standard error is
    about 0.3%. A null genre adds one value.
    """
    def estimate(column: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(bits))), F.lit(0))

    null_genre = F.max(F.when(F.col("genres").isNull(), 1).otherwise(0))
    return _usable_with_genres(spark, data_dir).agg(
        estimate("user_id").alias("n_users"), estimate("movie_id").alias("n_movies"),
        (estimate("genres") + F.coalesce(null_genre, F.lit(0))).cast("long").alias("n_genres"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Rating quartiles from a mergeable quantile sketch; exact min and max."""
    df = study_for(spark, data_dir).usable()
    row = df.agg(F.min("rating").alias("lo"), F.max("rating").alias("hi"),
                 F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return row.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(p) for p in (0.0, 0.25, 0.5, 0.75, 1.0)]).alias("p"),
        F.concat(F.array("lo"), F.col("q"), F.array("hi")).alias("value"))).alias("z")) \
        .select(F.col("z.p").alias("p"), F.col("z.value").alias("value"))


# Exact counts, ties at the cut broken by the smaller movie id.
APPROX_TOP_MOVIES_SQL = """
SELECT movie_id, count(*) AS n_est FROM rating_log WHERE rating IS NOT NULL AND ts IS NOT NULL
GROUP BY movie_id ORDER BY n_est DESC, movie_id LIMIT 25"""


def approx_top_movies(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The k most rated movies with their counts.

    Counts come from a map-side combined grouped count (one counter per movie
    per task), and the k largest from a distributed top-k, so the estimates
    are in fact exact.
    """
    counts = P.count_by(study_for(spark, data_dir).usable(), "movie_id")
    return counts.orderBy(F.desc("n"), "movie_id").limit(k).select("movie_id", F.col("n").alias("n_est"))
