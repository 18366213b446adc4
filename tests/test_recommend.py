"""Recommendations and similar movies against plain versions. Ratings are made up."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from ratelab.operators import co_ratings as CR


def plain_similar(ratings, min_common, k):
    latest = {}
    for u, m, r, ts in ratings:
        if r in {x / 2 for x in range(1, 11)} and ts is not None:
            latest[u, m] = max(latest.get((u, m), (-1, 0)), (ts, r))
    by_movie = defaultdict(dict)
    for (u, m), (_, r) in latest.items():
        by_movie[m][u] = r
    found = []
    for a in by_movie:
        pairs = []
        for b in by_movie:
            common = by_movie[a].keys() & by_movie[b].keys()
            x, y = [by_movie[a][u] for u in common], [by_movie[b][u] for u in common]
            if a != b and len(common) >= min_common and len(set(x)) > 1 and len(set(y)) > 1:
                mx, my = sum(x) / len(x), sum(y) / len(y)
                top = sum((p - mx) * (q - my) for p, q in zip(x, y, strict=True))
                pairs.append((-round(top / math.sqrt(sum((p - mx) ** 2 for p in x) * sum((q - my) ** 2 for q in y)), 9), b, len(common)))
        found += [(a, i, b, n, -s) for i, (s, b, n) in enumerate(sorted(pairs)[:k], start=1)]
    return sorted(found)


def test_pairs_of_movies_are_not_shuffled(spark):
    ratings = spark.createDataFrame([(u, m, 3.0) for u in range(3) for m in range(10 * u)], "user_id bigint, movie_id bigint, rating double")
    pairs, _ = CR.co_rated(ratings, 1, block=4)
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
    found = {(r.a, r.b): (r.n, r.sx) for r in pairs.collect()}
    assert found == {(a, b): (2, 12) if b < 10 else (1, 6) for b in range(20) for a in range(b)}


def test_pairs_are_added_up_in_portions(monkeypatch):
    monkeypatch.setattr(CR, "PAIRS", 5)
    rng = np.random.default_rng(4)
    one, other = ((np.sort(rng.integers(0, 9, n)), rng.integers(0, 6, n), rng.integers(1, 11, n)) for n in (40, 30))
    sums, want = np.zeros((6, 36), np.int64), np.zeros((6, 36), np.int64)
    CR._add_pairs(sums, 6, one, other)
    for u, a, x in zip(*one, strict=True):
        for v, b, y in zip(*other, strict=True):
            if u == v:
                want[:, a * 6 + b] += (1, x, y, x * x, y * y, x * y)
    assert (sums == want).all()
