import math
import random

import numpy as np

from ratelab.operators import profile as P


def test_top_with_ties_keeps_ties_at_the_cut(spark):
    df = spark.createDataFrame([("a", 9), ("b", 7), ("c", 7), ("d", 3)], "k string, n bigint")
    got = sorted((r.k, r.position) for r in P.top_with_ties(df, "n", 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2)]


def test_global_positions_equal_row_number(spark):
    rnd = random.Random(4)
    rows = [(i * 37 % 1000 + 1, rnd.choice([1, 1, 1, 2, 3, 5, 8, 40])) for i in range(700)]
    df = spark.createDataFrame(rows, "movie_id bigint, n bigint")
    got = {r.movie_id: r.position for r in P.global_positions(df, "n", "movie_id", id_bucket=64).collect()}
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {m: i + 1 for i, (m, _) in enumerate(want)}


def test_log_histogram_against_direct_binning(spark):
    counts = [1, 1, 2, 3, 7, 10, 55, 400, 401, 9000]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "k int, n bigint")
    out = {r.bin: (r.center, r.n_keys) for r in P.log_histogram(df).collect()}
    x = np.log10(counts)
    w = (x.max() - x.min()) / 29
    bins = np.ceil(x / w - 0.5).astype(int)
    assert sorted(out) == list(range(bins.min(), bins.max() + 1))
    for b in out:
        assert out[b][1] == int((bins == b).sum())
        assert math.isclose(out[b][0], b * w)
    assert sum(v[1] for v in out.values()) == len(counts)


def test_log_histogram_single_value_uses_fixed_width(spark):
    df = spark.createDataFrame([(1, 100), (2, 100)], "k int, n bigint")
    out = P.log_histogram(df).collect()
    assert [(r.bin, r.n_keys) for r in out] == [(20, 2)]


def test_boxplot_statistics(spark):
    df = spark.createDataFrame([(1, v) for v in (1, 2, 3, 4, 100)], "g int, v bigint")
    r = P.boxplot_stats(df, "g", "v").first()
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert (r.lower_whisker, r.upper_whisker, r.n_outliers) == (1, 4, 1)


def test_mean_se_single_row_has_null_se(spark):
    df = spark.createDataFrame([(2001, 4.0), (2002, 3.0), (2002, 5.0)], "y int, rating double")
    got = {r.y: r for r in P.mean_se(df, "y").collect()}
    assert got[2001].se is None and got[2001].lower is None
    assert math.isclose(got[2002].se, math.sqrt(2) / math.sqrt(2))
