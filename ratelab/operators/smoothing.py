"""Smoothers behind the trend reports.

``loess_grid`` evaluates a local polynomial fit (tricube weights on the
``floor(span * n)`` nearest points) at evenly spaced grid points. It is meant
for point sets that are bounded by construction, such as one point per
calendar week. The nearest points of a grid value are found without pairing
every grid value with every point: points are ranked by x once, each grid
value learns how many points lie at or below it, and only the ``2q`` ranks
around that position are joined back (an equi-join on rank). The weighted
sums per grid value are one grouped aggregate and the local fit is solved in
closed form in column expressions.

``spline_trend`` handles point sets that grow with the data (one point per
movie): a cubic spline basis is computed per point in Spark, the Gram matrix
``X'X`` and ``X'y`` come from one aggregate, and only that small matrix is
solved on the driver, with the ridge penalty chosen by generalised
cross-validation.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRID_SCHEMA = "point int, x double, fit double, se double"


def _grid(lo: float, hi: float, n_grid: int) -> list[tuple[int, float]]:
    if n_grid == 1 or hi == lo:
        return [(k + 1, lo + (hi - lo) * k / max(n_grid - 1, 1)) for k in range(n_grid)]
    return [(k + 1, lo + (hi - lo) * k / (n_grid - 1)) for k in range(n_grid)]


def _det3(m: list[list[Column]]) -> Column:
    return (m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
            - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
            + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0]))


def loess_grid(points: DataFrame, x: str = "x", y: str = "y", n_grid: int = 80,
               span: float = 0.15, degree: int = 1) -> DataFrame:
    """Local fit of ``y`` on ``x`` at ``n_grid`` evenly spaced values.

    Returns (point, x, fit, se). ``fit`` is the weighted least-squares
    polynomial of ``degree`` (1 or 2) at the grid value; ``se`` is its
    standard error from the local weighted residual variance.
    """
    spark = points.sparkSession
    pts = points.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")) \
        .where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    stats = pts.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    n = int(stats["n"])
    if n == 0:
        return spark.createDataFrame([], GRID_SCHEMA)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    q = int(math.floor(span * n))
    grid = spark.createDataFrame(_grid(lo, hi, n_grid), "point int, _g double")
    return _local_fits(pts, grid, n, q, degree)


def loess_at(points: DataFrame, at: DataFrame, x: str = "x", y: str = "y", span: float = 0.15) -> DataFrame:
    """The local straight line of ``loess_grid`` at each value of ``at`` (x), a
    small table of different values: (point, x, fit, se). ``fit`` is null where
    fewer than two points have weight."""
    pts = points.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")) \
        .where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    n = pts.count()
    grid = at.select(F.col(x).cast("double").alias("_g")).withColumn("point", F.row_number().over(Window.orderBy("_g")))
    return _local_fits(pts, grid, n, int(math.floor(span * n)), 1)


def _local_fits(pts: DataFrame, grid: DataFrame, n: int, q: int, degree: int) -> DataFrame:
    """Fits at the values ``_g`` of ``grid`` from the ``q`` nearest of ``n`` points."""
    if q < degree + 1:
        return grid.select("point", F.col("_g").alias("x"), F.lit(None).cast("double").alias("fit"),
                           F.lit(None).cast("double").alias("se"))

    # Rank points by x; for each grid value count the points at or below it.
    ranked = pts.withColumn("_r", F.row_number().over(Window.orderBy("_x", "_y")))
    merged = (ranked.select(F.col("_x").alias("_v"), F.lit(0).alias("_is_grid"), F.lit(None).cast("int").alias("point"))
              .unionByName(grid.select(F.col("_g").alias("_v"), F.lit(1).alias("_is_grid"), "point")))
    below = (merged.withColumn("_below", F.sum(1 - F.col("_is_grid")).over(
        Window.orderBy("_v", "_is_grid").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where(F.col("_is_grid") == 1).select("point", "_below"))
    cand = (grid.join(below, "point")
            .withColumn("_r", F.explode(F.sequence(
                F.greatest(F.lit(1), F.col("_below") - F.lit(q - 1)).cast("long"),
                F.least(F.lit(n), F.col("_below") + F.lit(q)).cast("long"))))
            .join(ranked, "_r"))
    cand = cand.withColumn("_d", F.abs(F.col("_x") - F.col("_g")))
    by_point = Window.partitionBy("point")
    cand = (cand.withColumn("_rank", F.row_number().over(by_point.orderBy("_d", "_r")))
            .withColumn("_dmax", F.max(F.when(F.col("_rank") == q, F.col("_d"))).over(by_point)))
    ratio = F.try_divide(F.col("_d"), F.col("_dmax"))
    w = F.when(F.col("_d") < F.col("_dmax"), F.pow(1 - F.pow(ratio, 3), 3)).otherwise(F.lit(0.0))
    cand = cand.withColumn("_w", w).withColumn("_u", F.col("_x") - F.col("_g"))
    u, wy, yy = F.col("_u"), F.col("_w") * F.col("_y"), F.col("_y")
    wc = F.col("_w")
    sums = {f"s{k}": F.sum(wc * F.pow(u, k)) for k in range(2 * degree + 1)}
    sums.update({f"t{k}": F.sum(wy * F.pow(u, k)) for k in range(degree + 1)})
    sums.update({f"v{k}": F.sum(wc * wc * F.pow(u, k)) for k in range(2 * degree + 1)})
    sums["yy"] = F.sum(wc * yy * yy)
    sums["m"] = F.count(F.when(wc > 0, 1))
    agg = cand.groupBy("point", "_g").agg(*[e.alias(k) for k, e in sums.items()])
    s = {k: F.col(k) for k in sums}
    if degree == 1:
        det = s["s0"] * s["s2"] - s["s1"] * s["s1"]
        a = F.try_divide(s["s2"] * s["t0"] - s["s1"] * s["t1"], det)
        b = F.try_divide(s["s0"] * s["t1"] - s["s1"] * s["t0"], det)
        rss = s["yy"] - 2 * a * s["t0"] - 2 * b * s["t1"] + a * a * s["s0"] + 2 * a * b * s["s1"] + b * b * s["s2"]
        # Equivalent kernel l_j = w_j (s2 - s1 u_j) / det; var(fit) = sigma^2 sum l_j^2.
        sum_l2 = (s["s2"] * s["s2"] * s["v0"] - 2 * s["s2"] * s["s1"] * s["v1"]
                  + s["s1"] * s["s1"] * s["v2"]) * F.try_divide(F.lit(1.0), det * det)
    else:
        mat = [[s["s0"], s["s1"], s["s2"]], [s["s1"], s["s2"], s["s3"]], [s["s2"], s["s3"], s["s4"]]]
        det = _det3(mat)
        rhs = [s["t0"], s["t1"], s["t2"]]
        coef = []
        for j in range(3):
            mj = [[rhs[i] if c == j else mat[i][c] for c in range(3)] for i in range(3)]
            coef.append(F.try_divide(_det3(mj), det))
        a = coef[0]
        rss = (s["yy"] - 2 * (coef[0] * s["t0"] + coef[1] * s["t1"] + coef[2] * s["t2"])
               + sum(coef[i] * coef[j] * mat[i][j] for i in range(3) for j in range(3)))
        # First row of the inverse gives the kernel: l_j = w_j (c0 + c1 u_j + c2 u_j^2).
        c0 = F.try_divide(mat[1][1] * mat[2][2] - mat[1][2] * mat[2][1], det)
        c1 = F.try_divide(-(mat[1][0] * mat[2][2] - mat[1][2] * mat[2][0]), det)
        c2 = F.try_divide(mat[1][0] * mat[2][1] - mat[1][1] * mat[2][0], det)
        v = [s["v0"], s["v1"], s["v2"], s["v3"], s["v4"]]
        sum_l2 = (c0 * c0 * v[0] + 2 * c0 * c1 * v[1] + (c1 * c1 + 2 * c0 * c2) * v[2]
                  + 2 * c1 * c2 * v[3] + c2 * c2 * v[4])
    dof = s["m"] - F.lit(degree + 1)
    sigma2 = F.when(dof > 0, F.try_divide(F.greatest(rss, F.lit(0.0)) * s["m"], s["s0"] * dof))
    return agg.select("point", F.col("_g").alias("x"), F.when(s["m"] > degree, a).alias("fit"),
                      F.sqrt(sigma2 * sum_l2).alias("se"))


def spline_trend(points: DataFrame, x: str = "x", y: str = "y", n_grid: int = 80,
                 n_knots: int = 10) -> DataFrame:
    """Penalised cubic regression spline of ``y`` on ``x`` at grid values.

    Basis: 1, t, t^2, t^3 and (t - k_j)^3_+ for interior quantile knots k_j,
    with t = x rescaled to [0, 1]. The penalty is a ridge on the knot terms,
    chosen by generalised cross-validation over a log grid.
    """
    spark = points.sparkSession
    pts = points.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")) \
        .where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    probs = [(j + 1) / (n_knots + 1) for j in range(n_knots)]
    stats = pts.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"), F.count(F.lit(1)).alias("n"),
                    F.percentile_approx("_x", probs, 10000).alias("knots")).first()
    n = int(stats["n"])
    if n == 0:
        return spark.createDataFrame([], GRID_SCHEMA)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    scale = hi - lo if hi > lo else 1.0
    knots = sorted({(float(k) - lo) / scale for k in stats["knots"]} - {0.0, 1.0})
    t = (F.col("_x") - F.lit(lo)) / F.lit(scale)
    basis = [F.lit(1.0), t, t * t, t * t * t] + [F.pow(F.greatest(t - F.lit(k), F.lit(0.0)), 3) for k in knots]
    p = len(basis)
    with_basis = pts.select(*[b.alias(f"_b{i}") for i, b in enumerate(basis)], "_y")
    aggs = [F.sum(F.col(f"_b{i}") * F.col(f"_b{j}")).alias(f"g{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(F.col(f"_b{i}") * F.col("_y")).alias(f"r{i}") for i in range(p)]
    aggs.append(F.sum(F.col("_y") * F.col("_y")).alias("yy"))
    row = with_basis.agg(*aggs).first()
    gram = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            gram[i, j] = gram[j, i] = row[f"g{i}_{j}"]
    xty = np.array([row[f"r{i}"] for i in range(p)])
    yy = float(row["yy"])
    pen = np.diag([0.0] * 4 + [1.0] * (p - 4))
    # Too weak to matter, unless few distinct x values leave the curve open:
    # then it is as straight as can be.
    straight = np.diag([0.0, 0.0, 1.0, 1.0] + [0.0] * (p - 4)) * 1e-7 * n
    best = None
    for log_lam in np.linspace(-8, 4, 49):
        lam = 10.0 ** log_lam
        a = gram + lam * pen + straight
        # With few distinct x values several curves fit; take the smallest.
        ainv = np.linalg.pinv(a, rcond=1e-12, hermitian=True)
        beta = ainv @ xty
        rss = yy - 2 * beta @ xty + beta @ gram @ beta
        edf = float(np.trace(ainv @ gram))
        spare = n - edf
        gcv = n * max(rss, 0.0) / spare ** 2 if spare > 1e-6 else math.inf
        if best is None or gcv < best[0]:
            best = (gcv, lam, ainv, beta, rss, edf)
    grid = _grid(lo, hi, n_grid)
    _, lam, ainv, beta, rss, edf = best
    sigma2 = max(rss, 0.0) / (n - edf) if n - edf > 1e-6 else 0.0
    cov = sigma2 * ainv @ gram @ ainv
    rows = []
    for k, g in grid:
        tg = (g - lo) / scale
        b = np.array([1.0, tg, tg * tg, tg ** 3] + [max(tg - kn, 0.0) ** 3 for kn in knots])
        rows.append((k, float(g), float(b @ beta), float(math.sqrt(max(b @ cov @ b, 0.0)))))
    return spark.createDataFrame(rows, GRID_SCHEMA)
