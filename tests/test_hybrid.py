"""Personal terms, blending weights, bootstrap intervals and sessions. Ratings are made up."""

import os
import random

import numpy as np
import pytest

from ratelab.operators import history
from ratelab.operators.resampling import error_intervals
from ratelab.sources.tables import RATING_LOG_SCHEMA
from ratelab.streaming import jobs as J
from tests.test_streaming import _drop


@pytest.mark.parametrize("groups", [500, 20_000])
def test_intervals_equal_plain_resampling(spark, groups):
    rng = np.random.default_rng(2)
    a = rng.normal(size=2000)
    b = a * 0.9 + rng.normal(size=2000) * 0.1
    df = spark.createDataFrame([(float(x), float(y), float(y), None) for x, y in zip(a, b, strict=True)], "a double, b double, same double, unknown double")
    found = error_intervals(df, groups=groups)
    draws = rng.integers(0, 2000, (4000, 2000))
    ra, rb = (np.sqrt((x[draws] ** 2).mean(axis=1)) for x in (a, b))
    for got, want in ((found[0][1:3], ra), (found[1][1:3], rb), (found[1][3:], ra - rb)):
        low, high = np.quantile(want, [0.025, 0.975])
        assert got == pytest.approx((low, high), abs=(high - low) / 10)
    assert found[1][0] == pytest.approx(np.sqrt((b ** 2).mean())) and found[2][3:] == (0.0, 0.0)
    assert found[0][3:] == (None, None) and found[3] == (None,) * 5
    assert error_intervals(df.limit(0)) == [(None,) * 5] * 4


def test_late_ratings_join_sessions_across_restarts(spark, tmp_dir):
    rng = random.Random(3)
    rows = [(rng.randrange(4), rng.randrange(5), rng.choice([1.0, 4.5, None]), rng.choice([None, *range(0, 200_000, 600)]), None) for _ in range(400)]
    source, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    for k in range(4):  # in no order of time; the job stops and starts again after each
        _drop(spark, source, f"part{k}", rows[k::4], RATING_LOG_SCHEMA)
        J.run(J.start_sessions(J.read_stream(spark, source, RATING_LOG_SCHEMA), out))
    found = sorted(tuple(r) for r in J.rating_sessions(spark, out).collect())
    want = []
    for user in range(4):
        session = []
        for ts, movie, rating in [*sorted((r[3], r[1], r[2]) for r in rows if r[0] == user and r[2] and r[3] is not None), (10**9, 0, 0)]:
            if session and ts - session[-1][0] >= 1800:
                want.append((user, session[0][0], session[-1][0], len(session), len({m for _, m, _ in session}), pytest.approx(sum(r for *_, r in session) / len(session))))
                session = []
            session.append((ts, movie, rating))
    assert found == want
    once = history.session_report(history.merge_sessions(history.single_ratings(spark.createDataFrame(rows, RATING_LOG_SCHEMA))))
    assert sorted(tuple(r) for r in once.collect()) == want
