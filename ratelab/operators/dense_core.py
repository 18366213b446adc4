"""The part of the ratings in which all users and movies have enough of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelab.operators.joins import lookup, settled


def dense_core(ratings: DataFrame, min_movies: int = 20, min_users: int = 20) -> DataFrame:
    """The largest part of ``ratings`` (one row per user_id and movie_id) in which
    every user has ``min_movies`` movies and every movie ``min_users`` users.

    Users and movies below their limit leave in turns until all have enough. Each
    leaves once and takes one rating from each of its partners, so a turn reads the
    ratings of those who leave and never counts or writes all ratings again.
    """
    ratings = settled(ratings)
    limits = {"user_id": min_movies, "movie_id": min_users}
    staying = {key: settled(ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"))) for key in limits}
    key, partner, quiet = "user_id", "movie_id", 0
    while quiet < 2:  # nobody left in the last turn of either side
        leaving = staying[key].where(F.col("n") < limits[key]).select(key)
        n_leaving = leaving.count()
        quiet = 0 if n_leaving else quiet + 1
        if n_leaving:
            lost = (lookup(ratings, leaving, key, how="left_semi", table_rows=n_leaving)
                    .groupBy(partner).agg(F.count(F.lit(1)).alias("lost")))
            staying[key] = staying[key].where(F.col("n") >= limits[key])
            staying[partner] = settled(staying[partner].join(lost, partner, "left")
                                       .select(partner, (F.col("n") - F.coalesce("lost", F.lit(0))).alias("n")))
        key, partner = partner, key
    for key in limits:
        ratings = lookup(ratings, staying[key].select(key), key, how="left_semi")
    return ratings
