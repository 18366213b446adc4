import hashlib
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from ratelab.operators import splits as S

SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"


def brute_force(rows, p, seed):
    """The split rule written directly: bands, md5 order, first ceil(p n)."""
    ratings = sorted(r[2] for r in rows)
    n = len(ratings)

    def q(prob):
        h = (n - 1) * prob
        lo = math.floor(h)
        hi = min(lo + 1, n - 1)
        return ratings[lo] + (h - lo) * (ratings[hi] - ratings[lo])

    edges = sorted({q(x) for x in (0, 0.25, 0.5, 0.75, 1)})

    def band(v):
        for i in range(1, len(edges)):
            if v <= edges[i]:
                return i
        return 1

    by_band = {}
    for r in rows:
        by_band.setdefault(band(r[2]), []).append(r)
    held = Counter()
    free = Counter()
    num, den = p
    for b, members in by_band.items():
        key = lambda r: (hashlib.md5(f"{seed}:{r[0]}:{r[1]}:{r[3]}".encode()).hexdigest(), r[2])
        members.sort(key=key)
        k = (len(members) * num + den - 1) // den
        held.update(members[:k])
        free.update(members[k:])
    return held, free


def run(spark, rows, p, seed, digits=None):
    df = spark.createDataFrame(rows, SCHEMA)
    out, bands = S.stratified_hold(df, p, seed, prefix_digits=digits)
    got = out.collect()
    held = Counter((r.user_id, r.movie_id, r.rating, r.ts) for r in got if r.held)
    free = Counter((r.user_id, r.movie_id, r.rating, r.ts) for r in got if not r.held)
    return held, free, bands


def make_rows(n, seed=3):
    rnd = random.Random(seed)
    rows = [(rnd.randint(1, 40), rnd.randint(1, 30), rnd.choice([0.5, 1.0, 2.5, 3.0, 3.5, 4.0, 5.0]),
             rnd.randint(800_000_000, 1_200_000_000)) for _ in range(n)]
    rows += rows[:25]          # exact repeats
    rows += [(1, 1, 4.0, 5)] * 7  # one record delivered many times
    return rows


def test_matches_plain_ranking_for_any_bucket_width(spark):
    rows = make_rows(600)
    want_held, want_free = brute_force(rows, (1, 10), 1)
    for digits in (1, 2, 3):
        held, free, _ = run(spark, rows, 0.1, 1, digits)
        assert held == want_held
        assert free == want_free


def test_tuning_fraction_and_seed(spark):
    rows = make_rows(500, seed=11)
    want_held, _ = brute_force(rows, (1, 5), 755)
    held, _, bands = run(spark, rows, 0.2, 755)
    assert held == want_held
    assert sum(b.n for b in bands) == len(rows)
    assert all(b.n_held == -(-b.n // 5) for b in bands)


def test_band_of_eleven_holds_two(spark):
    rows = [(i, i, 3.0, 1000 + i) for i in range(11)]
    held, free, bands = run(spark, rows, 0.1, 1)
    assert sum(held.values()) == 2 and sum(free.values()) == 9
    assert [(b.lower, b.upper, b.n, b.n_held) for b in bands] == [(3.0, 3.0, 11, 2)]


def test_thirty_rows_hold_exactly_three(spark):
    rows = [(i, i, 4.0, 1000 + i) for i in range(30)]
    held, _, _ = run(spark, rows, 0.1, 1)
    assert sum(held.values()) == 3


def test_unseen_flags(spark):
    # user 9 and movie 8 occur only in rows that may be held
    rows = [(1, 1, 4.0, 1), (1, 2, 3.0, 2), (2, 1, 5.0, 3), (2, 2, 2.0, 4), (9, 8, 4.0, 5)]
    df = spark.createDataFrame([r + (True,) if r[0] == 9 else r + (False,) for r in rows],
                               SCHEMA + ", held boolean")
    out = {(r.user_id, r.movie_id): (r.unseen_user, r.unseen_movie) for r in S.mark_unseen(df).collect()}
    assert out[(9, 8)] == (True, True)
    assert out[(1, 1)] == (False, False)


def test_unseen_joins_have_no_aggregate_below_them(spark):
    # A popular movie's partition can only be split if the join reads both
    # sides as they are.
    df = spark.createDataFrame([(i, i % 3, 4.0, i, i % 5 == 0) for i in range(60)], SCHEMA + ", held boolean")
    marked = S.mark_unseen(df)
    assert "Aggregate" not in _plan(marked)
    assert marked.where("unseen_user").count() == 12 and marked.where("unseen_movie").count() == 0


def test_result_does_not_depend_on_partitioning(spark):
    rows = make_rows(300, seed=5)
    df = spark.createDataFrame(rows, SCHEMA)
    a, _ = S.stratified_hold(df.repartition(7), 0.1, 1)
    b, _ = S.stratified_hold(df.coalesce(1), 0.1, 1)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plans_never_gather_rows_into_one_partition(spark):
    # Only bounded tables (band counts, the k rows of a top-k) may be ranked
    # in one task; the labelled rows and the model cells must stay spread.
    from ratelab.operators import effects as E

    rows = [(u, m, float(1 + (u * m) % 5), 1_000_000_000 + u * 1000 + m)
            for u in range(1, 40) for m in range(1, 9)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint")
    held, _ = S.stratified_hold(df, 0.2, 7)
    assert "SinglePartition" not in _plan(held)
    assert "SinglePartition" not in _plan(S.mark_unseen(held))
    facts = df.withColumns({"genres": F.lit("A"), "review_year": F.lit(2001), "release_year": F.lit(1995)})
    fitted = E.fit(facts, [(1.0,) * 5], lambda d, name: d.checkpoint())
    assert "SinglePartition" not in _plan(E._cells(fitted, facts, E.CELL_FROM, "rating"))


def test_order_key_is_computed_once_per_row(spark):
    # The key costs more than the rest of a row's label.
    held, _ = S.stratified_hold(spark.createDataFrame(make_rows(300), SCHEMA), 0.1, 1)
    assert _plan(held).count("md5(") == 1


def test_a_record_delivered_often_is_cut_through(spark):
    held, free, _ = run(spark, [(1, 1, 4.0, 5)] * 40, 0.1, 1)
    assert held == {(1, 1, 4.0, 5): 4} and free == {(1, 1, 4.0, 5): 36}


def test_a_user_s_ratings_stay_together_in_the_written_tables(spark, tmp_dir):
    # Otherwise sums per user leave each task as nearly one row per rating.
    from ratelab.plans.study import RatingStudy

    ratings = [(u, m, float(1 + (u * m) % 5), 1_000_000_000 + u * 1000 + m) for m in range(1, 9) for u in range(1, 200)]
    log = spark.createDataFrame(ratings, "user_id bigint, movie_id bigint, rating double, ts bigint")
    log.withColumn("ingested_at", F.timestamp_seconds("ts")).repartition(6).write.parquet(f"{tmp_dir}/log")
    spark.createDataFrame([(m, f"Film {m} (1995)", "A") for m in range(1, 9)], "movie_id bigint, title string, genres string").write.parquet(f"{tmp_dir}/movies")
    st = RatingStudy(spark, f"{tmp_dir}/log", f"{tmp_dir}/movies", f"{tmp_dir}/study")
    st.usable(), st.holdout_labelled()
    for name in ("usable", "holdout"):
        rows = spark.read.parquet(st.path(name)).withColumn("file", F.input_file_name())
        per_user = rows.groupBy("user_id").agg(F.count_distinct("file").alias("files"), F.count("*").alias("n"))
        assert per_user.where("files > 1 OR n <> 8").count() == 0 and per_user.count() == 199


def test_a_catalog_of_half_a_million_movies_is_sent_to_the_ratings(spark):
    # Without titles it is small; a join by movie would gather a popular movie's ratings.
    from ratelab.operators.enrich import model_columns

    ratings = spark.createDataFrame(make_rows(10), SCHEMA)
    movies = spark.createDataFrame([(1, "Film (1995)", "A")], "movie_id bigint, title string, genres string")
    assert "ResolvedHint (strategy=broadcast)" in model_columns(ratings, movies, 500_000)._jdf.queryExecution().analyzed().toString()
