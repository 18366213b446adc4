import numpy as np
import pytest

from ratelab.operators import smoothing as SM


def brute_loess(x, y, grid, span, degree):
    q = int(np.floor(span * len(x)))
    out = []
    for g in grid:
        d = np.abs(x - g)
        D = np.sort(d)[q - 1]
        w = np.where(d < D, (1 - (d / D) ** 3) ** 3, 0.0)
        X = np.vander(x - g, degree + 1, increasing=True)
        out.append(np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * y))[0])
    return np.array(out)


@pytest.mark.parametrize("degree", [1, 2])
def test_loess_matches_direct_solution(spark, degree):
    x = np.arange(0, 150, 1.0) * 7
    y = np.sin(x / 90) + 0.05 * np.cos(x)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = sorted((r.point, r.fit) for r in SM.loess_grid(df, n_grid=9, span=0.3, degree=degree).collect())
    want = brute_loess(x, y, np.linspace(x.min(), x.max(), 9), 0.3, degree)
    assert np.allclose([f for _, f in got], want, atol=1e-9)


def test_loess_reproduces_a_straight_line(spark):
    x = np.arange(0, 300, 1.0)
    df = spark.createDataFrame([(float(a), float(3 + 0.25 * a)) for a in x], "x double, y double")
    for r in SM.loess_grid(df, n_grid=80, span=0.15).collect():
        assert r.fit == pytest.approx(3 + 0.25 * r.x, abs=1e-9)


def test_spline_follows_a_smooth_curve(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 10, 3000)
    y = np.sin(x) + rng.normal(0, 0.1, x.size)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    out = SM.spline_trend(df, n_grid=40).collect()
    errs = [abs(r.fit - np.sin(r.x)) for r in out]
    assert max(errs) < 0.1
    assert all(r.se is not None and r.se > 0 for r in out)
