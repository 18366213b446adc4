"""Pairs of titles at most two typing errors apart, without comparing all of them.

A title is cut into three parts. Two errors spare at least one of them, so a matching
title has every group of letters of that part, moved by two places at most. From each
part the group that is rarest in the catalog is looked up: a year that ends thousands
of titles proposes no pairs as long as the part holds anything rarer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelab.operators.joins import lookup, settled

MAX_DISTANCE = 2
PARTS = MAX_DISTANCE + 1
# Letters in a group; titles of under three times as many have shorter ones.
GROUP_LETTERS = 5


def _letters(length: str) -> str:
    """Letters per group for a title of this length; 0 if it is too short for groups."""
    return f"cast(least({GROUP_LETTERS}, ({length}) div {PARTS}) AS int)"


def _groups(first: str, last: str, letters: str) -> Column:
    """(place, letters) of all groups that begin from ``first`` to ``last``."""
    return F.expr(f"transform(if({last} >= {first}, sequence({first}, {last}), array()), p -> struct(p AS place, substring(title, p, {letters}) AS letters))")


def close_titles(titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """(title, match, distance) for all pairs of a title of ``titles`` and one of
    ``catalog`` (each has a column title of different values, none null) that are at
    most two insertions, deletions or replacements of a character apart."""
    length = F.length("title").alias("length")
    # A title meets those of lengths up to two apart, which may have other groups.
    sizes = F.array_distinct(F.expr(f"transform(sequence(greatest(length - {MAX_DISTANCE}, 0), length + {MAX_DISTANCE}), n -> {_letters('n')})"))
    index = catalog.select("title", length).select("title", "length", F.explode(sizes).alias("size"))
    groups = F.when(F.col("size") > 0, _groups("1", "length - size + 1", "size")).otherwise(F.expr("array(struct(1 AS place, '' AS letters))"))
    index = settled(index.select(F.col("title").alias("match"), F.col("length").alias("match_length"), "size", F.explode(groups).alias("g"))
                    .select("match", "match_length", "size", F.col("g.place").alias("match_place"), "g.letters"))
    counts = settled(index.groupBy("size", "letters").agg(F.count(F.lit(1)).alias("n")))

    part = F.explode(F.expr(f"transform(if(size > 0, sequence(0, {PARTS - 1}), array(0)), k -> struct(k AS k, "
                            f"length * k div {PARTS} + 1 AS first, length * (k + 1) div {PARTS} - size + 1 AS last))")).alias("part")
    own = titles.select("title", length).withColumn("size", F.expr(_letters("length"))).select("title", "length", "size", part)
    own = own.select("title", "length", "size", F.col("part.k").alias("k"), F.explode(
        F.when(F.col("size") > 0, _groups("cast(part.first AS int)", "cast(part.last AS int)", "size")).otherwise(F.expr("array(struct(1 AS place, '' AS letters))"))).alias("g"))
    own = lookup(own.select("title", "length", "size", "k", "g.place", "g.letters"), counts, ["size", "letters"])
    rarest = F.row_number().over(Window.partitionBy("title", "k").orderBy(F.coalesce("n", F.lit(0)), "place"))
    chosen = settled(own.withColumn("_rank", rarest).where("_rank = 1 AND n IS NOT NULL").drop("_rank", "k", "n"))
    near = F.expr(f"abs(length - match_length) <= {MAX_DISTANCE} AND abs(place - match_place) <= {MAX_DISTANCE}")
    pairs = chosen.join(index, ["size", "letters"]).where(near).select("title", "match").distinct()
    return pairs.withColumn("distance", F.levenshtein("title", "match", MAX_DISTANCE)).where("distance >= 0")


def match_titles(lines: DataFrame, movies: DataFrame) -> DataFrame:
    """``lines`` (title and more) with the number of ``movies`` (movie_id, title) whose
    title is within two edits, and the nearest one: the smallest id of equally near ones."""
    catalog = settled(movies.where("title IS NOT NULL").groupBy("title").agg(F.count(F.lit(1)).alias("n"), F.min("movie_id").alias("movie_id")))
    found = close_titles(lines.select("title").where("title IS NOT NULL").distinct(), catalog.select("title"))
    matches = (lookup(found, catalog.withColumnRenamed("title", "match"), "match", row_bytes=128).groupBy("title")
               .agg(F.sum("n").alias("n_matches"), F.min(F.struct("distance", "movie_id")).alias("_nearest")))
    return (lookup(lines, settled(matches), "title", row_bytes=128)
            .select(*lines.columns, F.coalesce("n_matches", F.lit(0)).alias("n_matches"), "_nearest.movie_id", "_nearest.distance"))
