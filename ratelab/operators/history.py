"""What was known before each rating, and the sittings in which people rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelab.functions.columns import SECONDS_PER_DAY
from ratelab.operators.joins import lookup, settled


def with_prior_average(rows: DataFrame, key: str, count: str, mean: str, stretch: int = SECONDS_PER_DAY) -> DataFrame:
    """``rows`` (``key``, ts, rating and more) with the number and mean of the
    ratings of the same ``key`` that have a smaller ts.

    Running sums have two levels, so that a very popular movie isn't one task's work:
    sums per ``stretch`` of seconds add up over whole stretches, and only the rows of
    one key and stretch are put in order together.
    """
    rows = rows.withColumn("_stretch", F.floor(F.col("ts") / stretch))
    sums = rows.groupBy(key, "_stretch").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    earlier = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = settled(sums.select(key, "_stretch", F.sum("_n").over(earlier).alias("_n0"), F.sum("_s").over(earlier).alias("_s0")))
    within = Window.partitionBy(key, "_stretch").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"_n1": F.count("rating").over(within), "_s1": F.sum("rating").over(within)})
    n = F.coalesce("_n0", F.lit(0)) + F.col("_n1")
    total = F.coalesce("_s0", F.lit(0.0)) + F.coalesce("_s1", F.lit(0.0))
    return (lookup(rows, sums, [key, "_stretch"], how="inner", row_bytes=64).withColumns({count: n, mean: F.when(n > 0, total / n)})
            .drop("_stretch", "_n0", "_s0", "_n1", "_s1"))


SESSION_SCHEMA = ("user_id bigint, session_start bigint, session_end bigint, n bigint, rating_sum double, "
                  "movies array<bigint>")


def single_ratings(ratings: DataFrame) -> DataFrame:
    """Each rating with a value and a time as a session of its own."""
    usable = ratings.where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
    return usable.select("user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), F.lit(1).cast("bigint").alias("n"),
                         F.col("rating").alias("rating_sum"), F.array("movie_id").alias("movies"))


def merge_sessions(parts: DataFrame, gap: int = 1800) -> DataFrame:
    """Join a user's sessions that are less than ``gap`` seconds apart.

    ``parts`` are ratings or earlier sessions, in any order; merging some parts first
    and others later gives the same sessions. Those that begin on one day are merged
    first: what is left per user and day is few, however many ratings there are.
    """
    def merged(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy("user_id", *keys).orderBy("session_start", "session_end")
        reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
        apart = F.coalesce((F.col("session_start") - reached >= gap).cast("int"), F.lit(1))
        rows = rows.withColumn("_apart", apart).withColumn("_session", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        return rows.groupBy("user_id", *keys, "_session").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n").alias("n"),
            F.sum("rating_sum").alias("rating_sum"), F.array_distinct(F.flatten(F.collect_set("movies"))).alias("movies")).drop("_session")

    by_day = merged(parts.withColumn("_day", F.floor(F.col("session_start") / SECONDS_PER_DAY)), "_day")
    return merged(by_day.drop("_day"))


def session_report(sessions: DataFrame) -> DataFrame:
    """Sessions with their number of different movies and mean rating."""
    return sessions.select("user_id", "session_start", "session_end", "n", F.size("movies").cast("bigint").alias("n_movies"),
                           (F.col("rating_sum") / F.col("n")).alias("mean_rating"))
