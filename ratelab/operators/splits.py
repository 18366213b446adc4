"""Reproducible hold-out splits, stratified by rating band.

Rating values are cut into bands at the distinct values of their 0, 25, 50, 75
and 100% quantiles (linear interpolation; bands closed on the right, the
lowest one including the minimum). Within a band of ``n`` rows the first
``ceil(p * n)`` rows in a seeded md5 order are held out.

Picking "the first k rows of a band" naively is a window partitioned by band,
which puts a quarter of the data in one task. Here the order key's leading hex
digits act as a histogram instead: rows are counted per (band, hash prefix),
running sums locate the one prefix in each band that holds the cut, and only
the rows of that prefix are ranked. Rows before the cut prefix are held, rows
after it are not. The result is exactly the plain ``row_number`` split, and
every step is a partial aggregate or a small window.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelab.functions.columns import order_key
from ratelab.operators.joins import fits_broadcast, settled

QUANTILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
SPLIT_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


@dataclass(frozen=True)
class Band:
    """One rating band: ratings above ``lower`` and at most ``upper``."""

    band: int
    lower: float
    upper: float
    n: int
    n_held: int


def quantile_edges(df: DataFrame, col: str = "rating",
                   probs: tuple[float, ...] = QUANTILE_PROBS) -> tuple[list[float], int]:
    """Distinct quantile values of ``col`` (exact) and the row count.

    Rows are counted per value first, which leaves few for the exact
    ``percentile`` on a star scale however many rows there are.
    """
    counts = df.groupBy(F.col(col).alias("_value")).agg(F.count(F.lit(1)).alias("_c"))
    row = counts.agg(F.percentile("_value", list(probs), F.col("_c")).alias("q"), F.sum("_c").alias("n")).first()
    if not row["n"]:
        return [], 0
    return sorted(set(float(v) for v in row["q"])), int(row["n"])


def band_column(col: Column, edges: list[float]) -> Column:
    """Band number 1..k of a value, for bands cut at ``edges``."""
    if len(edges) <= 2:
        return F.lit(1)
    expr = F.when(col <= F.lit(edges[1]), F.lit(1))
    for i in range(2, len(edges)):
        expr = expr.when(col <= F.lit(edges[i]), F.lit(i))
    return expr


def band_bounds(edges: list[float]) -> list[tuple[int, float, float]]:
    """(band, lower, upper) for each band; a single edge gives one flat band."""
    if len(edges) == 1:
        return [(1, edges[0], edges[0])]
    return [(i, edges[i - 1], edges[i]) for i in range(1, len(edges))]


def prefix_digits_for(n: int) -> int:
    """Hex digits of the order key used as histogram buckets.

    About sqrt(n) buckets balance the two small steps: the bucket counts and
    the rows inside the one cut bucket per band.
    """
    if n <= 1:
        return 1
    return max(1, min(8, round(math.log(math.sqrt(n), 16))))


def held_count(n_col: str, p: float) -> Column:
    """``ceil(p * n)`` in exact integer arithmetic, for the column ``n_col``.

    ``p`` is read as the decimal fraction it is written as (0.1 is 1/10), so
    a band of 30 rows holds exactly 3, not the 4 that floating-point
    ``30 * 0.1`` would round up to.
    """
    frac = Fraction(repr(float(p))).limit_denominator(10**9)
    num, den = frac.numerator, frac.denominator
    return F.expr(f"(`{n_col}` * {num} + {den - 1}) div {den}").cast("long")


def _by_band(mapping: dict[int, object], default=None) -> Column:
    """A CASE on ``_band`` returning a literal per band."""
    expr = None
    for b, value in mapping.items():
        lit = F.lit(value)
        expr = F.when(F.col("_band") == b, lit) if expr is None else expr.when(F.col("_band") == b, lit)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def stratified_hold(df: DataFrame, p: float, seed: int,
                    prefix_digits: int | None = None) -> tuple[DataFrame, list[Band]]:
    """Label rows ``held`` by the stratified rule; return rows and band sizes.

    ``df`` needs user_id, movie_id, rating and ts. The output has those
    columns plus ``band`` and ``held``; repeated rows stay separate rows.
    """
    base = df.select(*SPLIT_COLUMNS)
    edges, n = quantile_edges(base)
    if n == 0:
        empty = base.withColumns({"band": F.lit(None).cast("int"), "held": F.lit(None).cast("boolean")})
        return empty, []
    digits = prefix_digits or prefix_digits_for(n)
    keyed = base.withColumns({
        "_band": band_column(F.col("rating"), edges),
        "_h": order_key(seed, "user_id", "movie_id", "ts"),
    }).withColumn("_p", F.substring("_h", 1, digits))

    # Rows per (band, prefix); running sums find the prefix holding each cut.
    counts = keyed.groupBy("_band", "_p").agg(F.count(F.lit(1)).alias("_c"))
    in_band = Window.partitionBy("_band")
    running = in_band.orderBy("_p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = (counts
              .withColumn("_cum", F.sum("_c").over(running))
              .withColumn("_nb", F.sum("_c").over(in_band))
              .withColumn("_need", held_count("_nb", p)))
    cuts = (counts
            .where((F.col("_cum") - F.col("_c") < F.col("_need")) & (F.col("_cum") >= F.col("_need")))
            .select("_band", "_p", "_nb", "_need", (F.col("_need") - F.col("_cum") + F.col("_c")).alias("_left"))
            .collect())
    cut_prefix = {r["_band"]: r["_p"] for r in cuts}
    left_in_cut = {r["_band"]: int(r["_left"]) for r in cuts}
    bands = [Band(b, lo, hi, 0, 0) for b, lo, hi in band_bounds(edges)]
    sizes = {r["_band"]: (int(r["_nb"]), int(r["_need"])) for r in cuts}
    bands = [Band(x.band, x.lower, x.upper, *sizes.get(x.band, (0, 0))) for x in bands]

    # Inside each cut prefix, rank distinct records to find the last held one
    # and how many of its identical copies are held.
    order = ["_h", "rating", "user_id", "movie_id", "ts"]
    in_cut = keyed.where(F.col("_p") == _by_band(cut_prefix))
    distinct_cut = in_cut.groupBy("_band", *order).agg(F.count(F.lit(1)).alias("_k"))
    ordered = Window.partitionBy("_band").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (distinct_cut
            .withColumn("_take", _by_band(left_in_cut) - F.sum("_k").over(ordered) + F.col("_k"))
            .where((F.col("_take") > 0) & (F.col("_take") <= F.col("_k")))
            .collect())

    # One comparison per row, so its order key is computed once.
    place, held = F.struct(*order), F.lit(None).cast("boolean")
    for r in last:
        end = F.struct(*(F.lit(r[c]).cast(keyed.schema[c].dataType).alias(c) for c in order))
        held = F.when(F.col("_band") == r["_band"], place <= end).otherwise(held)
    labelled = keyed.select(*SPLIT_COLUMNS, F.col("_band").alias("band"), held.alias("held"))

    # Copies of the one record at a band's cut: identical in every output column, so
    # the right number of them is emitted as held and the rest not.
    cut_through = [r for r in last if r["_take"] < r["_k"]]
    if not cut_through:
        return labelled, bands
    copies = (df.sparkSession.createDataFrame([tuple(r[c] for c in (*SPLIT_COLUMNS, "_band", "_take", "_k")) for r in cut_through],
                                              "user_id bigint, movie_id bigint, rating double, ts bigint, band int, _take int, _k int")
              .select(*SPLIT_COLUMNS, "band", F.explode(F.concat(
                  F.array_repeat(F.lit(True), F.col("_take")),
                  F.array_repeat(F.lit(False), F.col("_k") - F.col("_take")))).alias("held")))
    is_copy = reduce(Column.__or__, (reduce(Column.__and__, (F.col(c).eqNullSafe(F.lit(r[c])) for c in SPLIT_COLUMNS))
                                     for r in cut_through))
    return labelled.where(~is_copy).unionByName(copies), bands


def mark_unseen(labelled: DataFrame, keep: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Add unseen_user / unseen_movie for held rows.

    A held row's user (movie) is unseen when it occurs in no unheld row. One
    grouped count per key, combined before its shuffle, finds those keys. They
    are rare and never popular, and only the held rows are joined to them.
    ``keep(keys, name)`` may store the keys and return them read back.
    """
    keep = keep or (lambda keys, name: settled(keys))
    for key, flag in (("user_id", "unseen_user"), ("movie_id", "unseen_movie")):
        only_held = keep(labelled.groupBy(F.col(key).alias("_key")).agg(F.bool_and("held").alias(flag)).where(flag), flag)
        same = F.col(key) == F.col("_key")
        if fits_broadcast(only_held.count(), 16):
            labelled = labelled.join(F.broadcast(only_held), F.col("held") & same, "left")
        else:
            unheld = labelled.where("NOT held").withColumns({"_key": F.lit(None).cast("long"), flag: F.lit(None).cast("boolean")})
            labelled = labelled.where("held").join(only_held, same, "left").unionByName(unheld)
        labelled = labelled.withColumn(flag, F.col(flag).isNotNull()).drop("_key")
    return labelled


def is_cold() -> Column:
    """True for a held row whose user or movie is unseen."""
    return F.col("held") & (F.col("unseen_user") | F.col("unseen_movie"))
