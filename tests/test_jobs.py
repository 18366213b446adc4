"""Jobs without a SQL statement, checked by brute force or by their laws."""

import io
import math
import os
import re
import shutil
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratelab.operators import enrich as EN
from ratelab.operators.smoothing import spline_trend
from ratelab.plans import live, models, prepare
from ratelab.plans.study import RatingStudy
from ratelab.sources.tables import table_path
from tests.conftest import data_root

STARS = {x / 2 for x in range(1, 11)}


def _int(text):
    text = text.strip(" ")
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) and -2**63 <= int(text) < 2**63 else None


def parse_rating(line):
    line = line[:-1] if line.endswith("\r") else line
    parts = line.split("::")
    if len(parts) != 4:
        return None
    u, m, r, t = (p.strip(" ") for p in parts)
    if _int(u) is None or _int(m) is None:
        return None
    if not re.fullmatch(r"([0-9]+(\.[0-9]*)?|\.[0-9]+)", r) or float(r) not in STARS:
        return None
    if not re.fullmatch(r"[0-9]+", t) or int(t) > 2147483647:
        return None
    return int(u), int(m), float(r), int(t)


def parse_movie(line):
    line = line[1:] if line.startswith("﻿") else line
    line = line[:-1] if line.endswith("\r") else line
    if "::" not in line:
        return None
    head, rest = line.split("::", 1)
    if _int(head) is None:
        return None
    title, _, genres = rest.partition("::") if "::" in rest else (rest, "", "")
    return _int(head), title, genres


@pytest.fixture(scope="module")
def sf():
    return os.path.join(data_root(), "sf0.01")


def test_build_rating_subsets_law_and_rerun(spark, sf):
    out = prepare.build_rating_subsets(spark, sf)
    hold = prepare.holdout_split(spark, sf)
    tune = prepare.tuning_split(spark, sf)
    st = prepare.study_for(spark, sf)
    for name, part in (("dev", hold), ("validation", hold), ("train", tune), ("test", tune)):
        rows = part.where(F.col("subset") == name).drop("subset")
        expected = prepare.EN.enrich(rows, st.movies())
        got = out.where(F.col("subset") == name).drop("subset")
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    again = prepare.build_rating_subsets(spark, sf)
    assert again.count() == out.count()
    report = spark.read.parquet(st.path("subsets", "report")).first()
    cold = {r.stage: r.n_cold for r in prepare.cold_start_report(spark, sf).collect()}
    assert report.n_cold_returned == cold["holdout"] and report.n_cold_dropped == cold["tuning"]


def test_final_model_predictions_match_its_rmse(spark, sf):
    preds = models.predict_validation_ratings(spark, sf)
    agg = preds.agg(F.count(F.lit(1)).alias("n"), F.count("pred").alias("np"),
                    F.avg((F.col("rating") - F.col("pred")) ** 2).alias("mse")).first()
    final = models.final_model_validation(spark, sf).first()
    assert final.n_validation == agg.n and final.n_missing == agg.n - agg.np
    if final.n_missing == 0:
        assert final.rmse == pytest.approx(math.sqrt(agg.mse))
    effects = models.final_effects(spark, sf).collect()
    mu = [r for r in effects if r.effect == "mu"][0]
    dev = prepare.holdout_split(spark, sf).where("subset = 'dev'")
    assert mu.n == dev.count()
    assert mu.value == pytest.approx(dev.agg(F.avg("rating")).first()[0])
    assert final.lam == models.best_lambda(spark, sf).where("method = 'fully_reg'").first().lam


def test_regularization_ablation_rows(spark, sf):
    rows = {r.method: r for r in models.regularization_ablation(spark, sf).collect()}
    assert len(rows) == 6
    partly = models.model_partly_reg(spark, sf).first()
    assert rows["Genres average effect"].rmse == partly.rmse
    assert rows["Regularized Genres effect"].lam == partly.lam


@pytest.fixture()
def growing_log(spark, tmp_dir):
    """A folder with the smallest tables, its rating log a folder of files."""
    source = os.path.join(data_root(), "sf0.001")
    shutil.copy(os.path.join(source, "movies.parquet"), tmp_dir)
    log = os.path.join(tmp_dir, "rating_log.parquet")
    rows = spark.read.parquet(os.path.join(source, "rating_log.parquet"))
    rows.where("user_id % 2 = 0").coalesce(1).write.parquet(log)
    return tmp_dir, log, rows.where("user_id % 2 = 1").coalesce(1)


def _usable(rows):
    return rows.where("rating IS NOT NULL AND ts IS NOT NULL").count()


def test_new_files_reach_the_split_and_the_stream(spark, growing_log):
    folder, log, later = growing_log
    first = _usable(spark.read.parquet(log))
    assert prepare.holdout_split(spark, folder).count() == first
    assert live.stream_movie_counts(spark, folder).agg(F.sum("n")).first()[0] == first
    places = live._out(spark, "movie_counts", log)
    later.write.mode("append").parquet(log)
    both = _usable(spark.read.parquet(log))
    assert both > first
    assert prepare.holdout_split(spark, folder).count() == both
    assert live._out(spark, "movie_counts", log) == places
    assert live.stream_movie_counts(spark, folder).agg(F.sum("n")).first()[0] == both


def test_validated_log_is_kept_by_problem(spark, sf):
    everything = prepare.validate_rating_log(spark, sf)
    st = prepare.study_for(spark, sf)
    kept = prepare.quarantine_rating_log(st, st.path("validation_log"))
    assert kept["accepted"].count() + kept["quarantine"].count() == everything.count() == st.rating_log().count()
    counts = {r.problem: r.n for r in kept["counts"].collect()}
    assert counts.pop("accepted") == kept["accepted"].count()
    assert counts == {r.problem: r["count"] for r in kept["quarantine"].groupBy("problem").count().collect()}


def test_genre_members_add_up_to_their_combinations(spark):
    folder = os.path.join(data_root(), "sf0.001")
    want = {}
    for row in models.shrinkage_table_genres(spark, folder).collect():
        for genre in {None} if row["genres"] is None else set(row["genres"].split("|")):
            n, total = want.get(genre, (0, 0.0))
            want[genre] = n + row["n"], total + row["n"] * row["original"]
    got = {r["genre"]: (r["n"], r["mean_residual"]) for r in models.genre_member_effects(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[g][0] == n and abs(got[g][1] - total / n) < 1e-9 for g, (n, total) in want.items())


@pytest.mark.parametrize("points", [1, 2, 3, 5, 40])
def test_trend_copes_with_few_points(spark, points):
    rows = spark.createDataFrame([(float(i), 2.0 * i + 1) for i in range(points)] * 2, "x double, y double")
    trend = spline_trend(rows, n_grid=5).collect()
    assert all(abs(r[2] - (2 * r[1] + 1)) < 1e-3 for r in trend)


def test_missing_cells_searches_titles_before_the_join(spark):
    # Once per movie, not once per rating.
    import os

    from ratelab.plans import prepare
    from tests.conftest import data_root

    plan = prepare.missing_cells(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.rindex("Join LeftOuter") < plan.index("regexp_extract")


def test_texts_reach_python_in_small_batches(spark):
    import pyarrow as pa

    from ratelab.session import text_batches

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    with text_batches(spark, 100):
        found = spark.range(0, 250, 1, 1).mapInArrow(sizes, "n bigint").collect()
    assert [r.n for r in found] == [100, 100, 50]


def test_untuned_methods_fit_no_penalties(spark, tmp_dir):
    folder = os.path.join(data_root(), "sf0.001")
    st = RatingStudy(spark, table_path(folder, "rating_log"), table_path(folder, "movies"), tmp_dir)
    alone = {r.method: r for r in st.untuned_scores().collect()}
    assert list(sorted(alone)) == ["mean", "movie", "movie_user"] and not os.path.exists(st.path("fits", "tuning"))
    for r in st.curve().where("lam IS NULL").collect():
        assert (r.n_test, r.n_missing) == (alone[r.method].n_test, alone[r.method].n_missing)
        assert (r.mu, r.rmse) == pytest.approx((alone[r.method].mu, alone[r.method].rmse))


def test_a_catalog_without_titles_is_sent_to_the_ratings(spark):
    ratings = spark.createDataFrame([(1, 1)], "user_id bigint, movie_id bigint")
    movies = spark.createDataFrame([(1, "a", "b", 1990)], "movie_id bigint, title string, genres string, release_year int")
    for columns, sent in ((["genres", "release_year"], True), (["title", "genres"], False)):
        plan = EN.attach_movies(ratings, movies, columns, movie_rows=600_000)._jdf.queryExecution().optimizedPlan().toString()
        assert ("strategy=broadcast" in plan) == sent
