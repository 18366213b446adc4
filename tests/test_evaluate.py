"""Dense core and yearly errors against plain versions. Ratings are made up."""

import random
from collections import Counter

import pytest

from ratelab.operators.dense_core import dense_core
from ratelab.operators.replay import yearly_errors


def plain_core(pairs, min_movies, min_users):
    while True:
        users, movies = Counter(u for u, _ in pairs), Counter(m for _, m in pairs)
        left = {(u, m) for u, m in pairs if users[u] >= min_movies and movies[m] >= min_users}
        if left == pairs:
            return left
        pairs = left


@pytest.mark.parametrize("limits", [(2, 2), (4, 3), (50, 1)])
def test_dense_core_equals_repeated_filtering(spark, limits):
    rng = random.Random(1)
    pairs = {(rng.randrange(60), rng.randrange(40)) for _ in range(260)}
    chain = {(100 + i, 100 + i + j) for i in range(12) for j in (0, 1)}  # falls apart from its ends, one by one
    df = spark.createDataFrame([(u, m, 3.0) for u, m in pairs | chain], "user_id bigint, movie_id bigint, rating double")
    core = dense_core(df, *limits)
    found = {(r.user_id, r.movie_id) for r in core.collect()}
    assert found == plain_core(pairs | chain, *limits)
    assert dense_core(core, *limits).count() == len(found)
    assert dense_core(df.limit(0), *limits).count() == 0


def test_years_handled_in_parts_give_the_same_errors(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(30), rng.randrange(20), rng.randrange(1, 11) / 2, rng.choice(["A", "B|C", None]), rng.choice([2000, 2001, 2003, 2004]),
             rng.choice([1990, None])) for _ in range(400)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, genres string, review_year int, release_year int")
    together, apart = (yearly_errors(df, 2.5, n).orderBy("review_year").collect() for n in (20, 1))
    assert [r.review_year for r in together] == [2001, 2003, 2004]
    assert [tuple(r) for r in apart] == [tuple(pytest.approx(v) for v in r) for r in together]
    assert yearly_errors(df.limit(0), 2.5).count() == 0


def test_yearly_rows_meet_users_while_narrow(spark, monkeypatch):
    # The join to users shuffles all rows, which must not carry a column per year yet.
    from ratelab.operators import replay

    met, lookup = [], replay.lookup

    def watched(facts, table, *args, **kw):
        if any(c.startswith("user_id_") for c in table.columns):
            met.append(facts.columns)
        return lookup(facts, table, *args, **kw)

    monkeypatch.setattr(replay, "lookup", watched)
    rows = spark.createDataFrame([(u, u % 3, 3.0 + u % 2, "A", 2000 + u % 4, 1995) for u in range(40)],
                                 "user_id bigint, movie_id bigint, rating double, genres string, review_year int, release_year int")
    assert replay.yearly_errors(rows, 1.0).count() == 3
    assert met == [rows.columns]
