"""Grouped profiles, ranks and distribution summaries.

Everything here starts from a grouped aggregate, which Spark combines
map-side, so a very popular movie or a bulk rater costs no more than any other
key. Ranks over the aggregated rows avoid single-task windows where the number
of rows grows with the data (one row per movie or user); small, bounded tables
(genre strings, calendar years, star values) are ranked directly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelab.operators.joins import lookup, settled


def count_by(df: DataFrame, key: str | Column, name: str | None = None) -> DataFrame:
    """Rows per key (repeats counted); ``key`` may be an expression."""
    col = F.col(key) if isinstance(key, str) else key
    if name is not None:
        col = col.alias(name)
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def position_by(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``row_number`` over a small, bounded table (one task)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_with_ties(df: DataFrame, by: str, k: int, name: str = "position") -> DataFrame:
    """Rows whose rank (1 + rows with a strictly larger ``by``) is at most ``k``.

    The k-th largest value is found with a distributed top-k (each task keeps
    its k largest), so only rows at or above it (``k`` plus ties) reach the
    final rank, which is the only single-task step.
    """
    if k <= 0:
        return df.withColumn(name, F.lit(None).cast("int")).limit(0)
    kth = df.where(F.col(by).isNotNull()).select(by).orderBy(F.desc(by)).limit(k) \
        .agg(F.min(by).alias("_t")).first()["_t"]
    if kth is None:
        return df.withColumn(name, F.lit(None).cast("int")).limit(0)
    cut = df.where(F.col(by) >= F.lit(kth))
    return cut.withColumn(name, F.rank().over(Window.orderBy(F.desc(by))).cast("int"))


def global_positions(df: DataFrame, count_col: str, id_col: str, name: str = "position",
                     id_bucket: int = 1 << 20) -> DataFrame:
    """Exact 1-based position by ``count_col`` descending, then ``id_col`` ascending.

    A plain ``row_number`` over all rows runs in one task. Instead:
    positions of whole count values come from a running sum over the distinct
    counts (few: distinct counts of N rows are at most about sqrt(2N)); inside a
    count value, ids are split into ranges of ``id_bucket`` ids whose sizes give
    offsets, and only rows of one (count, id range) are ranked together.
    """
    keyed = df.withColumn("_b", F.floor(F.col(id_col) / F.lit(id_bucket)).cast("long"))
    per_bucket = keyed.groupBy(count_col, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    per_count = per_bucket.groupBy(count_col).agg(F.sum("_nb").alias("_nc"))
    per_count = per_count.withColumn(
        "_off_c", F.sum("_nc").over(Window.orderBy(F.desc(count_col)).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)) - F.col("_nc")).drop("_nc")
    per_bucket = per_bucket.withColumn(
        "_off_b", F.sum("_nb").over(Window.partitionBy(count_col).orderBy("_b").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)) - F.col("_nb")).drop("_nb")
    offsets = per_bucket.join(per_count, count_col)
    ranked = keyed.join(offsets, [count_col, "_b"])
    inner = F.row_number().over(Window.partitionBy(count_col, "_b").orderBy(id_col))
    return (ranked.withColumn(name, (F.col("_off_c") + F.col("_off_b") + inner).cast("int"))
            .drop("_b", "_off_c", "_off_b"))


def numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Rows numbered from 1 by ``order``, which should leave no ties.

    Rows are dealt into ranges of the order and numbered within each; only one
    count per range is added up in one task.
    """
    rows = settled(df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_row", F.monotonically_increasing_id())).withColumn("_range", F.expr("shiftright(_row, 33)"))
    ranges = rows.groupBy("_range").agg(F.min("_row").alias("_begin"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("_range", (F.coalesce(before, F.lit(0)) + 1 - F.col("_begin")).alias("_shift"))
    return (rows.join(F.broadcast(ranges), "_range").withColumn(name, F.col("_row") + F.col("_shift"))
            .drop("_row", "_range", "_shift"))


def log_histogram(counts: DataFrame, count_col: str = "n", bins: int = 30,
                  name: str = "n_keys") -> DataFrame:
    """Histogram of log10(count) over keys, bins centred on multiples of the width.

    Width is (max - min) / (bins - 1) in log10 units, or 0.1 when all values
    are equal; bin ``b = ceil(x / w - 0.5)``; every bin from the lowest to the
    highest occupied one is returned, empty ones with 0.
    """
    x = F.log10(F.col(count_col).cast("double"))
    stats = counts.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    spark = counts.sparkSession
    if stats["lo"] is None:
        return spark.createDataFrame([], f"bin int, center double, {name} bigint")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    width = (hi - lo) / (bins - 1) if hi > lo else 0.1
    bin_col = F.ceil(x / F.lit(width) - F.lit(0.5)).cast("int")
    filled = counts.groupBy(bin_col.alias("bin")).agg(F.count(F.lit(1)).alias(name))
    first, last = math.ceil(lo / width - 0.5), math.ceil(hi / width - 0.5)
    grid = spark.range(first, last + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(filled), "bin", "left")
            .select("bin", (F.col("bin") * F.lit(width)).alias("center"),
                    F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)))


def boxplot_stats(values: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: count, quartiles, whiskers and outlier count of ``value``.

    Quartiles interpolate linearly between order statistics (Spark's exact
    ``percentile``, which keeps one counter per distinct value). Whiskers are
    the furthest values within 1.5 IQR of the box.
    """
    quart = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile(F.col(value).cast("double"), [0.25, 0.5, 0.75]).alias("_q"))
    quart = quart.select(group, "n_values", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    joined = lookup(values, quart, group, how="inner", row_bytes=64)
    lo = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi = F.col("q3") + F.lit(1.5) * F.col("iqr")
    v = F.col(value)
    return joined.groupBy(group).agg(
        F.first("n_values").alias("n_values"), F.first("q1").alias("q1"),
        F.first("median").alias("median"), F.first("q3").alias("q3"), F.first("iqr").alias("iqr"),
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count(F.when((v < lo) | (v > hi), 1)).alias("n_outliers"))


def mean_se(df: DataFrame, key: str, value: str = "rating") -> DataFrame:
    """Per key: n, mean, sample-sd standard error and the two-se band."""
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean_rating"),
                              F.stddev_samp(value).alias("_sd"))
    se = F.when(F.col("n") > 1, F.col("_sd") / F.sqrt(F.col("n")))
    return (agg.withColumn("se", se)
            .withColumn("lower", F.col("mean_rating") - 2 * F.col("se"))
            .withColumn("upper", F.col("mean_rating") + 2 * F.col("se"))
            .drop("_sd"))
