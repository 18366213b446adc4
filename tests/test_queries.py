"""Queries against their DuckDB statements, and laws of the model queries."""

import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from ratelab.plans import evaluate, explore, live, models, prepare
from tests.conftest import data_root
from tests.test_smoothing import brute_loess

TABLES = ["rating_log", "movies", "rating_lines", "movie_lines", "rating_archives", "users"]

WITH_SQL = {
    "movie_release_years": (prepare.movie_release_years, prepare.MOVIE_RELEASE_YEARS_SQL),
    "enrich_ratings": (prepare.enrich_ratings, prepare.ENRICH_RATINGS_SQL),
    "holdout_split": (prepare.holdout_split, prepare.HOLDOUT_SPLIT_SQL),
    "tuning_split": (prepare.tuning_split, prepare.TUNING_SPLIT_SQL),
    "cold_start_report": (prepare.cold_start_report, prepare.COLD_START_REPORT_SQL),
    "cold_rows": (prepare.cold_rows, prepare.COLD_ROWS_SQL),
    "split_band_sizes": (prepare.split_band_sizes, prepare.SPLIT_BAND_SIZES_SQL),
    "unknown_movie_ratings": (prepare.unknown_movie_ratings, prepare.UNKNOWN_MOVIE_RATINGS_SQL),
    "validate_rating_log": (prepare.validate_rating_log, prepare.VALIDATE_RATING_LOG_SQL),
    "preview_ratings": (prepare.preview_ratings, prepare.PREVIEW_RATINGS_SQL),
    "missing_cells": (prepare.missing_cells, prepare.MISSING_CELLS_SQL),
    "zero_rating_count": (explore.zero_rating_count, explore.ZERO_RATING_COUNT_SQL),
    "distinct_counts": (explore.distinct_counts, explore.DISTINCT_COUNTS_SQL),
    "global_mean_rating": (explore.global_mean_rating, explore.GLOBAL_MEAN_RATING_SQL),
    "rating_distribution": (explore.rating_distribution, explore.RATING_DISTRIBUTION_SQL),
    "top_rating_values": (explore.top_rating_values, explore.TOP_RATING_VALUES_SQL),
    "half_star_share": (explore.half_star_share, explore.HALF_STAR_SHARE_SQL),
    "most_rated_movies": (explore.most_rated_movies, explore.MOST_RATED_MOVIES_SQL),
    "ratings_per_user": (explore.ratings_per_user, explore.RATINGS_PER_USER_SQL),
    "ratings_per_genres": (explore.ratings_per_genres, explore.RATINGS_PER_GENRES_SQL),
    "ratings_per_review_year": (explore.ratings_per_review_year, explore.RATINGS_PER_REVIEW_YEAR_SQL),
    "genre_means": (explore.genre_means, explore.GENRE_MEANS_SQL),
    "weekly_means": (explore.weekly_means, explore.WEEKLY_MEANS_SQL),
    "yearly_mean_se": (explore.yearly_mean_se, explore.YEARLY_MEAN_SE_SQL),
    "movie_profile": (explore.movie_profile, explore.MOVIE_PROFILE_SQL),
    "release_year_range": (explore.release_year_range, explore.RELEASE_YEAR_RANGE_SQL),
    "movie_rating_rate": (explore.movie_rating_rate, explore.MOVIE_RATING_RATE_SQL),
    "top_movies_by_rate": (explore.top_movies_by_rate, explore.TOP_MOVIES_BY_RATE_SQL),
    "movie_activity_histogram": (explore.movie_activity_histogram, explore.MOVIE_ACTIVITY_HISTOGRAM_SQL),
    "user_activity_histogram": (explore.user_activity_histogram, explore.USER_ACTIVITY_HISTOGRAM_SQL),
    "genre_activity_histogram": (explore.genre_activity_histogram, explore.GENRE_ACTIVITY_HISTOGRAM_SQL),
    "year_activity_histogram": (explore.year_activity_histogram, explore.YEAR_ACTIVITY_HISTOGRAM_SQL),
    "release_year_boxplot": (explore.release_year_boxplot, explore.RELEASE_YEAR_BOXPLOT_SQL),
    "model_mean_baseline": (models.model_mean_baseline, models.MODEL_MEAN_BASELINE_SQL),
    "model_movie_effect": (models.model_movie_effect, models.MODEL_MOVIE_EFFECT_SQL),
    "model_movie_user": (models.model_movie_user, models.MODEL_MOVIE_USER_SQL),
    "model_reg_movie_user": (models.model_reg_movie_user, models.MODEL_REG_MOVIE_USER_SQL),
    "model_partly_reg": (models.model_partly_reg, models.MODEL_PARTLY_REG_SQL),
    "model_fully_reg": (models.model_fully_reg, models.MODEL_FULLY_REG_SQL),
    "lambda_sweep": (models.lambda_sweep, models.LAMBDA_SWEEP_SQL),
    "best_lambda": (models.best_lambda, models.BEST_LAMBDA_SQL),
    "movie_effect_table": (models.movie_effect_table, models.MOVIE_EFFECT_TABLE_SQL),
    "fit_effects": (models.fit_effects, models.FIT_EFFECTS_SQL),
    "predict_test_ratings": (models.predict_test_ratings, models.PREDICT_TEST_RATINGS_SQL),
    "shrinkage_table_genres": (models.shrinkage_table_genres, models.SHRINKAGE_TABLE_GENRES_SQL),
    "shrinkage_table_review_year": (models.shrinkage_table_review_year, models.SHRINKAGE_TABLE_REVIEW_YEAR_SQL),
    "shrinkage_table_release_year": (models.shrinkage_table_release_year, models.SHRINKAGE_TABLE_RELEASE_YEAR_SQL),
    "regularization_ablation": (models.regularization_ablation, models.REGULARIZATION_ABLATION_SQL),
    "final_effects": (models.final_effects, models.FINAL_EFFECTS_SQL),
    "predict_validation_ratings": (models.predict_validation_ratings, models.PREDICT_VALIDATION_RATINGS_SQL),
    "final_model_validation": (models.final_model_validation, models.FINAL_MODEL_VALIDATION_SQL),
    "model_leaderboard": (models.model_leaderboard, models.MODEL_LEADERBOARD_SQL),
    "build_rating_subsets": (prepare.build_rating_subsets, prepare.BUILD_RATING_SUBSETS_SQL),
    "stream_parse_ratings": (live.stream_parse_ratings, live.STREAM_PARSE_RATINGS_SQL),
    "stream_validate_ratings": (live.stream_validate_ratings, live.STREAM_VALIDATE_RATINGS_SQL),
    "stream_movie_counts": (live.stream_movie_counts, live.STREAM_MOVIE_COUNTS_SQL),
    "stream_weekly_means": (live.stream_weekly_means, live.STREAM_WEEKLY_MEANS_SQL),
    "user_effect_table": (models.user_effect_table, models.USER_EFFECT_TABLE_SQL),
    "validation_error_by_band": (models.validation_error_by_band, models.VALIDATION_ERROR_BY_BAND_SQL),
    "stream_quarantine_counts": (live.stream_quarantine_counts, live.STREAM_QUARANTINE_COUNTS_SQL),
    "prior_averages": (prepare.prior_averages, prepare.PRIOR_AVERAGES_SQL),
    "rating_sessions": (live.rating_sessions, live.RATING_SESSIONS_SQL),
    "yearly_backtest": (evaluate.yearly_backtest, evaluate.YEARLY_BACKTEST_SQL),
    "recommendation_quality": (evaluate.recommendation_quality, evaluate.RECOMMENDATION_QUALITY_SQL),
    "cold_start_cohorts": (evaluate.cold_start_cohorts, evaluate.COLD_START_COHORTS_SQL),
    "approx_top_movies": (explore.approx_top_movies, explore.APPROX_TOP_MOVIES_SQL),
}


def folders():
    out = [os.path.join(data_root(), "sf0.01")]
    odd = os.path.join(data_root(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.fixture(scope="module")
def duck():
    cons = {}
    for folder in folders():
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_query_matches_sql(spark, duck, folder, name):
    fn, sql = WITH_SQL[name]
    df = fn(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    res = duck[folder].execute(sql)
    assert df.columns == [d[0] for d in res.description]
    want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)
    assert got == want


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.01")


def test_split_laws(spark, sf):
    st = prepare.study_for(spark, sf)
    usable = st.usable()
    hold = prepare.holdout_split(spark, sf)
    assert hold.drop("subset").exceptAll(usable).count() == 0
    assert usable.exceptAll(hold.drop("subset")).count() == 0
    val = hold.where("subset = 'validation'")
    dev = hold.where("subset = 'dev'")
    assert val.join(dev.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert val.join(dev.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0
    tune = prepare.tuning_split(spark, sf)
    report = {r.stage: r for r in prepare.cold_start_report(spark, sf).collect()}
    assert tune.count() + report["tuning"].n_cold == dev.count()
    for r in report.values():
        assert r.n_kept + r.n_cold == r.n_held


def test_model_laws(spark, sf):
    sweep = {(r.method, r.lam): r.rmse for r in models.lambda_sweep(spark, sf).collect()}
    assert len(sweep) == 63
    assert sweep[("partly_reg", 0.0)] == pytest.approx(sweep[("fully_reg", 0.0)], abs=1e-12)
    m3 = models.model_movie_user(spark, sf).first().rmse
    assert sweep[("reg_movie_user", 0.0)] == pytest.approx(m3, abs=1e-12)
    best = {r.method: r for r in models.best_lambda(spark, sf).collect()}
    for method, row in best.items():
        curve = [(round(v, 12), lam) for (m, lam), v in sweep.items() if m == method and v is not None]
        assert row.lam == min(curve)[1]
    board = models.model_leaderboard(spark, sf).orderBy("step").collect()
    assert [r.step for r in board] == list(range(1, 8))
    assert board[3].value == best["reg_movie_user"].lam and board[6].test_on == "validation set"
    final = models.final_model_validation(spark, sf).first()
    assert final.rmse == pytest.approx(board[6].rmse)


def test_shrinkage_law(spark, sf):
    for fn in (models.shrinkage_table_genres, models.shrinkage_table_review_year,
               models.shrinkage_table_release_year):
        lam = models.study_for(spark, sf).best_lam("partly_reg")
        for r in fn(spark, sf).collect():
            assert r.regularized == pytest.approx(r.original * r.n / (r.n + lam))


def test_predictions_match_effect_tables(spark, sf):
    effects = models.fit_effects(spark, sf).collect()
    table = {(r.effect, r.level): r.value for r in effects}
    st = prepare.study_for(spark, sf)
    path = models.effects_path(st, models.method_setting("fully_reg", st.final_lam()))
    users = spark.read.parquet(f"{path}/effect=user").collect()  # one effect's own table
    assert {(r.level, r.n, r.value) for r in users} == {(r.level, r.n, r.value) for r in effects if r.effect == "user"}
    mu = table[("mu", None)]
    preds = models.predict_test_ratings(spark, sf).limit(50).collect()
    enriched = {(r.user_id, r.movie_id, r.ts): r for r in
                prepare.study_for(spark, sf).model_rows("test").collect()}
    for p in preds:
        e = enriched[(p.user_id, p.movie_id, p.ts)]
        levels = [("movie", str(e.movie_id)), ("user", str(e.user_id)), ("genres", e.genres),
                  ("review_year", str(e.review_year)),
                  ("release_year", None if e.release_year is None else str(e.release_year))]
        want = mu + sum(table.get(k, float("nan")) for k in levels)
        assert p.pred == pytest.approx(want)


def test_sketches_are_within_bounds(spark, sf):
    exact = prepare.study_for(spark, sf).usable()
    with_genres = exact.join(prepare.study_for(spark, sf).movies(), "movie_id", "left")
    est = explore.approx_distinct_counts(spark, sf).first()
    for column, estimate in (("user_id", est.n_users), ("movie_id", est.n_movies), ("genres", est.n_genres)):
        n = with_genres.select(column).distinct().count()
        assert abs(estimate - n) <= max(1, 0.02 * n)
    counts = exact.groupBy("movie_id").count().orderBy(F.desc("count")).collect()
    top = explore.approx_top_movies(spark, sf).collect()
    assert len(top) == min(25, len(counts))
    c25 = counts[min(25, len(counts)) - 1]["count"]
    exact_by_id = {r.movie_id: r["count"] for r in counts}
    assert all(exact_by_id[r.movie_id] >= 0.98 * c25 for r in top)
    n = exact.count()
    for r in explore.approx_rating_quantiles(spark, sf).collect():
        if 0 < r.p < 1:
            assert exact.where(F.col("rating") <= r.value).count() >= (r.p - 0.01) * n
            assert exact.where(F.col("rating") < r.value).count() <= (r.p + 0.01) * n


def test_weekly_trend_equals_direct_solution(spark, sf):
    weeks = explore.weekly_means(spark, sf).select(F.unix_date("review_week").alias("x"), "mean_rating").orderBy("x").collect()
    x, y = (np.array(v, dtype=float) for v in zip(*weeks, strict=True))
    found = explore.weekly_trend(spark, sf).orderBy("point").collect()
    grid = np.linspace(x.min(), x.max(), 80)
    assert np.allclose([r.x for r in found], grid) and np.allclose([r.fit for r in found], brute_loess(x, y, grid, 0.15, 1), atol=1e-9)
