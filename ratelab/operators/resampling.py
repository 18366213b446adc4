"""Bootstrap intervals for the errors of several models on the same rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelab.operators.joins import settled

# Rows are dealt at random into at most this many groups, which are then drawn. The
# groups' sums vary as those of single rows do; with so many groups the width of an
# interval is off by about 1%.
GROUPS = 20_000
RESAMPLES = 4_000


def error_intervals(errors: DataFrame, level: float = 0.95, groups: int = GROUPS, resamples: int = RESAMPLES,
                    seed: int = 1) -> list[tuple]:
    """Per column of ``errors`` (one model's error per row): its RMSE, the interval of
    that over resamples, and the interval of the previous column's RMSE minus its own.

    A resample draws as many rows as there are, with replacement, for all columns at
    once. Up to ``groups`` rows are drawn one by one. What involves a column with a
    null is null, as is everything without rows.
    """
    names = errors.columns
    rows = settled(errors.withColumn("_row", F.monotonically_increasing_id()))
    total = rows.agg(F.count(F.lit(1)).alias("n"), *(F.count(c).alias(c) for c in names)).first()
    known = [total[c] == total["n"] > 0 for c in names]
    if total["n"] == 0:
        return [(None,) * 5 for _ in names]
    group = F.col("_row") if total["n"] <= groups else F.pmod(F.xxhash64("_row"), F.lit(groups))
    sums = (rows.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_n"), *(F.coalesce(F.sum(F.col(c) * F.col(c)), F.lit(0.0)).alias(c) for c in names))
            .orderBy("_group").drop("_group").collect())
    sums = np.array([tuple(r) for r in sums], dtype=float)
    rng = np.random.default_rng(seed)
    k = len(sums)
    drawn = np.array([np.bincount(rng.integers(0, k, k), minlength=k) @ sums for _ in range(resamples)])
    rmse = np.sqrt(drawn[:, 1:] / drawn[:, :1])
    tails = [(1 - level) / 2, (1 + level) / 2]
    found = []
    for i in range(len(names)):
        own = [float(np.sqrt(sums[:, i + 1].sum() / total["n"])), *np.quantile(rmse[:, i], tails).tolist()] if known[i] else [None] * 3
        gain = np.quantile(rmse[:, i - 1] - rmse[:, i], tails).tolist() if i and known[i - 1] and known[i] else [None] * 2
        found.append((*own, *gain))
    return found
