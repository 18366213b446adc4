"""How good the model and its recommendations are: replayed by year, against the
movies that users went on to like, and per group of users.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.operators import splits as S
from ratelab.operators.joins import lookup, settled
from ratelab.operators.replay import yearly_errors
from ratelab.plans.models import MODEL_LEVELS, VALIDATION_CTES, fit_ctes, model_rows_cte, model_sql, predict_validation_ratings
from ratelab.plans.recommend import movie_values, top_unrated
from ratelab.plans.study import method_setting, study_for
from ratelab.sources.tables import read_users, table_path


def _replay_ctes() -> list[str]:
    """``past_x5``: every rating up to each year, with that year's model's prediction."""
    out = [model_rows_cte("all_m", "usable"),
           "past_mu AS (SELECT y, avg(rating) AS mu, count(*) AS n_train FROM (SELECT DISTINCT review_year AS y FROM all_m) "
           "JOIN all_m ON review_year < y GROUP BY y)",
           "past_x0 AS (SELECT p.*, r.*, r.review_year < y AS past, mu AS pred0 FROM past_mu p JOIN all_m r ON r.review_year <= y)"]
    for d, key in enumerate(MODEL_LEVELS, start=1):
        out.append(f"past_f{d} AS (SELECT y, {key} AS level, sum(rating - pred{d - 1}) / (count(*) + (SELECT l1 FROM fx_s)) AS b "
                   f"FROM past_x{d - 1} WHERE past GROUP BY y, {key})")
        out.append(f"past_x{d} AS (SELECT x.*, pred{d - 1} + coalesce(f.b, 0) AS pred{d}, f.b IS NULL AS new{d} "
                   f"FROM past_x{d - 1} x LEFT JOIN past_f{d} f ON f.y = x.y AND f.level IS NOT DISTINCT FROM x.{key})")
    return out


YEARLY_BACKTEST_SQL = model_sql(*_replay_ctes()) + """
SELECT review_year, any_value(n_train) AS n_train, count(*) AS n, count(*) FILTER (WHERE new2) AS n_new_user,
       count(*) FILTER (WHERE new1) AS n_new_movie, sqrt(avg((rating - mu) ** 2)) AS rmse_mean,
       sqrt(avg((rating - pred5) ** 2)) AS rmse, sqrt(avg((rating - pred5) ** 2) FILTER (WHERE new2)) AS rmse_new_user
FROM past_x5 WHERE NOT past GROUP BY review_year"""

RECOMMENDATION_QUALITY_SQL = model_sql(*fit_ctes("vf", "dev_m", "final_s")) + """,
m AS (SELECT c.movie_id, f1.n, round(f1.b + f3.b + f5.b, 9) AS value
      FROM catalog c JOIN vf_f1 f1 ON f1.level = c.movie_id
      JOIN vf_f3 f3 ON f3.level IS NOT DISTINCT FROM c.genres JOIN vf_f5 f5 ON f5.level IS NOT DISTINCT FROM c.release_year),
liked AS (SELECT DISTINCT user_id, movie_id FROM validation v WHERE rating >= 4 AND movie_id IN (SELECT movie_id FROM m)
          AND NOT EXISTS (SELECT 1 FROM dev d WHERE d.user_id = v.user_id AND d.movie_id = v.movie_id)),
r AS (SELECT u.user_id, m.movie_id, row_number() OVER (PARTITION BY u.user_id ORDER BY value DESC, m.movie_id) AS final_model,
             row_number() OVER (PARTITION BY u.user_id ORDER BY n DESC, m.movie_id) AS most_rated
      FROM (SELECT DISTINCT user_id FROM liked) u, m
      WHERE NOT EXISTS (SELECT 1 FROM dev d WHERE d.user_id = u.user_id AND d.movie_id = m.movie_id)),
h AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE final_model <= 10) AS final_model,
             count(*) FILTER (WHERE most_rated <= 10) AS most_rated FROM liked JOIN r USING (user_id, movie_id) GROUP BY user_id)
SELECT 'final_model' AS ranking, count(*) AS n_users, avg(final_model / 10) AS precision, avg(final_model / n) AS recall,
       avg(CAST(final_model > 0 AS INTEGER)) AS hit_rate FROM h
UNION ALL SELECT 'most_rated', count(*), avg(most_rated / 10), avg(most_rated / n), avg(CAST(most_rated > 0 AS INTEGER)) FROM h"""

COLD_START_COHORTS_SQL = model_sql(*VALIDATION_CTES) + """,
u AS (SELECT user_id, CAST(year(signup_date) AS INTEGER) AS signup_year, country
      FROM (SELECT user_id FROM users UNION SELECT user_id FROM rating_log) LEFT JOIN users USING (user_id)),
r AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE held) AS n_held,
             count(*) FILTER (WHERE held AND (unseen_user OR unseen_movie)) AS n_cold FROM hsplit GROUP BY user_id),
v AS (SELECT v.user_id, count(*) AS n, count(pred) AS n_pred, sum((v.rating - pred) ** 2) AS sse
      FROM validation v LEFT JOIN (SELECT DISTINCT user_id, movie_id, ts, rating, pred FROM vs_p) p
        ON (p.user_id, p.movie_id, p.ts, p.rating) = (v.user_id, v.movie_id, v.ts, v.rating) GROUP BY v.user_id)
SELECT signup_year, country, count(*) AS n_users, count(r.n) AS n_started, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_ratings,
       CAST(coalesce(sum(n_held), 0) AS BIGINT) AS n_held, CAST(coalesce(sum(n_cold), 0) AS BIGINT) AS n_cold,
       CASE WHEN sum(v.n) = sum(n_pred) THEN sqrt(sum(sse) / sum(v.n)) END AS rmse
FROM u LEFT JOIN r USING (user_id) LEFT JOIN v USING (user_id) GROUP BY signup_year, country"""


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year, how well the model would have predicted its ratings from those
    of earlier years."""
    st = study_for(spark, data_dir)
    return yearly_errors(st.model_rows("usable"), st.final_lam() or 0.0).select(
        "review_year", "n_train", "n", "n_new_user", "n_new_movie", "rmse_mean", "rmse", "rmse_new_user")


def list_quality(movies: DataFrame, rated: DataFrame, liked: DataFrame, k: int = 10) -> DataFrame:
    """How many of the movies in ``liked`` (user_id, movie_id) are among their user's
    first ``k`` of ``movies`` (movie_id, title, value) without a row in ``rated``.

    Returns the number of users, and means over them: the share of the list that was
    liked, the share of liked movies in the list, and whether there is any.
    """
    users = settled(liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.lit(0.0).alias("base")))
    lists = top_unrated(movies, lookup(rated, users.select("user_id"), "user_id", how="left_semi"), users.select("user_id", "base"), k)
    hits = lists.join(liked, ["user_id", "movie_id"], "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("h"))
    found = users.join(hits, "user_id", "left").select("n", F.coalesce("h", F.lit(0)).alias("h"))
    return found.agg(F.count(F.lit(1)).alias("n_users"), F.avg(F.col("h") / k).alias("precision"),
                     F.avg(F.col("h") / F.col("n")).alias("recall"), F.avg((F.col("h") > 0).cast("int")).alias("hit_rate"))


def recommendation_quality(spark: SparkSession, data_dir: str, liked_from: float = 4.0) -> DataFrame:
    """How often ten recommendations hold movies that the user later gave
    ``liked_from`` stars or more: by the final model, and simply by the number of
    ratings. Without a tuned model its measures are null."""
    st = study_for(spark, data_dir)
    rated = st.dev().select("user_id", "movie_id")
    popular = lookup(st.movies().select("movie_id", "title"), rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("value")), "movie_id", how="inner")
    liked = (lookup(st.validation().where(F.col("rating") >= liked_from).select("user_id", "movie_id").distinct(),
                    popular.select("movie_id"), "movie_id", how="left_semi")
             .join(rated, ["user_id", "movie_id"], "left_anti"))
    liked, lam = settled(liked), st.final_lam()
    by_count = list_quality(popular, rated, liked)
    if lam is None:
        by_model = by_count.select("n_users", *(F.lit(None).cast("double").alias(c) for c in ("precision", "recall", "hit_rate")))
    else:
        by_model = list_quality(movie_values(st.movies(), st.final_fit, method_setting("fully_reg", lam)), rated, liked)
    return by_model.select(F.lit("final_model").alias("ranking"), "*").unionByName(by_count.select(F.lit("most_rated").alias("ranking"), "*"))


def cold_start_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sign-up year and country: users, those who rate, their ratings, how many of
    the held ones were cold, and the final model's error on the others.

    Everything is added up per user first, so the register meets one row per user.
    Users without a register entry form the cohort without year and country.
    """
    st = study_for(spark, data_dir)
    sums = ["n_ratings", "n_held", "n_cold", "n_scored", "n_pred", "sse"]

    def per_user(rows: DataFrame, **values) -> DataFrame:
        return rows.groupBy("user_id").agg(*((F.sum(values[c]) if c in values else F.lit(0)).cast("double" if c == "sse" else "bigint").alias(c)
                                             for c in sums))

    error = F.col("rating") - F.col("pred")
    parts = [per_user(st.rating_log()),
             per_user(st.holdout_labelled(), n_ratings=F.lit(1), n_held=F.col("held").cast("int"), n_cold=S.is_cold().cast("int")),
             per_user(predict_validation_ratings(spark, data_dir), n_scored=F.lit(1), n_pred=error.isNotNull().cast("int"),
                      sse=F.coalesce(error * error, F.lit(0.0)))]
    raters = reduce(DataFrame.unionByName, parts).groupBy("user_id").agg(*(F.sum(c).alias(c) for c in sums))
    users = read_users(spark, table_path(data_dir, "users"))
    cohorts = (users.join(raters, "user_id", "full").groupBy(F.year("signup_date").alias("signup_year"), "country")
               .agg(F.count(F.lit(1)).alias("n_users"), F.count_if(F.col("n_ratings") > 0).alias("n_started"),
                    *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums)))
    rmse = F.when((F.col("n_scored") > 0) & (F.col("n_pred") == F.col("n_scored")), F.sqrt(F.col("sse") / F.col("n_scored")))
    return cohorts.select("signup_year", "country", "n_users", "n_started", "n_ratings", "n_held", "n_cold", rmse.alias("rmse"))
