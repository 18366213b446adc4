import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from ratelab.operators import validate as V
from ratelab.sources.tables import RATING_LOG_SCHEMA
from ratelab.streaming import jobs as J


def _drop(spark, folder, name, rows, schema):
    """Write one new Parquet file into the folder a stream watches."""
    os.makedirs(folder, exist_ok=True)
    names = [f.split()[0] for f in schema.split(",")]
    pdf = pd.DataFrame(rows, columns=names)
    for col, kind in (("user_id", "Int64"), ("movie_id", "Int64"), ("ts", "Int64"), ("line_no", "Int64")):
        if col in pdf:
            pdf[col] = pdf[col].astype(kind)
    if "ingested_at" in pdf:
        pdf["ingested_at"] = pd.to_datetime(pdf["ingested_at"]).dt.tz_localize("UTC")
    if "rating" in pdf:
        pdf["rating"] = pdf["rating"].astype("float64")
    pdf.to_parquet(os.path.join(folder, name + ".parquet"), index=False, coerce_timestamps="us")


def test_validate_stream_finds_repeats_across_batches(spark, tmp_dir):
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    ts = dt.datetime(2005, 1, 1)
    movies = spark.createDataFrame([(1, "One (1990)", "A"), (2, "Two (1991)", "B")], "movie_id bigint, title string, genres string")
    first = [(1, 1, 4.0, 100, ts), (2, 2, 3.5, 200, ts), (3, 9, 4.0, 300, ts), (4, 1, None, 400, ts)]
    second = [(1, 1, 4.0, 100, ts), (1, 1, 4.5, 150, ts), (5, 2, 0.0, 500, ts), (1, 1, 4.0, 100, ts)]
    _drop(spark, src, "b0", first, RATING_LOG_SCHEMA)
    J.run(J.start_validate_ratings(J.read_stream(spark, src, RATING_LOG_SCHEMA, files_per_batch=1), movies, out))
    _drop(spark, src, "b1", second, RATING_LOG_SCHEMA)
    J.run(J.start_validate_ratings(J.read_stream(spark, src, RATING_LOG_SCHEMA, files_per_batch=1), movies, out))
    batch = V.validate(spark.createDataFrame(first + second, RATING_LOG_SCHEMA), movies)
    accepted = J.accepted_records(spark, out)
    want = batch.where(F.col("problem").isNull()).drop("problem")
    assert accepted.count() == 3
    assert accepted.exceptAll(want).count() == 0 and want.exceptAll(accepted).count() == 0
    quarantined = J.quarantined_records(spark, out)
    assert sorted(r.problem for r in quarantined.collect()) == sorted(
        r.problem for r in batch.where(F.col("problem").isNotNull()).collect())


def test_running_counts_and_weeks(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    ts = dt.datetime(2005, 1, 1)
    early = [(1, 1, 4.0, 999993600, ts), (2, 1, 2.0, 1000296000, ts), (3, 2, None, 5, ts)]
    late = [(4, 1, 3.0, 999993600, ts), (5, 2, 5.0, None, ts)]  # arrives long after its week
    _drop(spark, src, "b0", early, RATING_LOG_SCHEMA)
    J.run(J.start_movie_counts(J.read_stream(spark, src, RATING_LOG_SCHEMA, 1), os.path.join(tmp_dir, "m")))
    J.run(J.start_weekly_means(J.read_stream(spark, src, RATING_LOG_SCHEMA, 1), os.path.join(tmp_dir, "w")))
    _drop(spark, src, "b1", late, RATING_LOG_SCHEMA)
    J.run(J.start_movie_counts(J.read_stream(spark, src, RATING_LOG_SCHEMA, 1), os.path.join(tmp_dir, "m")))
    J.run(J.start_weekly_means(J.read_stream(spark, src, RATING_LOG_SCHEMA, 1), os.path.join(tmp_dir, "w")))
    movies = {r.movie_id: (r.n, r.mean_rating) for r in J.current_totals(spark, os.path.join(tmp_dir, "m"), "movie_id", "bigint").collect()}
    assert movies == {1: (3, 3.0)}
    weeks = {str(r.review_week): (r.n, r.mean_rating) for r in J.current_totals(spark, os.path.join(tmp_dir, "w"), "review_week", "date").collect()}
    assert weeks == {"2001-09-09": (2, 3.5), "2001-09-16": (1, 2.0)}


def test_quarantine_counts_across_restarts(spark, tmp_dir):
    # Made-up records: a clean record delivered three times over two runs,
    # an unknown movie twice, a null rating, an off-scale rating and a null time.
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    ts = dt.datetime(2006, 3, 1)
    movies = spark.createDataFrame([(1, "One (1990)", "A")], "movie_id bigint, title string, genres string")
    first = [(1, 1, 4.0, 100, ts), (1, 1, 4.0, 100, ts), (2, 7, 3.0, 200, ts), (3, 1, None, 300, ts)]
    second = [(1, 1, 4.0, 100, ts), (2, 7, 3.0, 200, ts), (4, 1, 5.5, 400, ts), (5, 1, 2.0, None, ts)]
    for k, rows in enumerate((first, second)):
        _drop(spark, src, f"b{k}", rows, RATING_LOG_SCHEMA)
        J.run(J.start_validate_ratings(J.read_stream(spark, src, RATING_LOG_SCHEMA, files_per_batch=1),
                                       movies, out))
    got = {r.problem: r.n for r in J.quarantine_counts(spark, out).collect()}
    assert got == {"repeat": 2, "unknown_movie": 2, "null_rating": 1, "off_scale": 1, "null_ts": 1}
    batch = V.problem_counts(V.validate(spark.createDataFrame(first + second, RATING_LOG_SCHEMA), movies))
    want = {r.problem: r.n for r in batch.collect() if r.problem != "accepted"}
    assert got == want


def test_validator_remembers_records_in_its_output_only(spark, tmp_dir):
    # Made-up records, one of them without an arrival time, delivered in three batches.
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    ts = dt.datetime(2006, 3, 1)
    movies = spark.createDataFrame([(1, "One (1990)", "A")], "movie_id bigint, title string, genres string")
    clean, undated, unknown = (1, 1, 4.0, 100, ts), (2, 1, 3.0, 200, None), (3, 7, 3.0, 300, ts)
    for k, rows in enumerate(([clean, clean, unknown], [undated, unknown, unknown], [clean, undated, undated, unknown])):
        _drop(spark, src, f"b{k}", rows, RATING_LOG_SCHEMA)
        J.run(J.start_validate_ratings(J.read_stream(spark, src, RATING_LOG_SCHEMA, files_per_batch=1), movies, out))
    assert sorted(r.user_id for r in J.accepted_records(spark, out).collect()) == [1, 2]
    assert {r.problem: r.n for r in J.quarantine_counts(spark, out).collect()} == {"repeat": 4, "unknown_movie": 4}
    assert J.quarantined_records(spark, out).count() == 8
    assert not os.path.exists(os.path.join(out, "_checkpoint", "state"))
