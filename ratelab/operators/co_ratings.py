"""Sums over the users that two movies share, for all pairs of movies.

The pairs of one user's movies are far more than the ratings, so they are never
rows. Movies are dealt into blocks, and one task adds up all pairs between two
blocks in arrays of fixed size. It reads only the two blocks' ratings, which are
written once, however many tasks need them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelab.operators.joins import lookup, settled
from ratelab.operators.profile import numbered

# Movies in a block. Two blocks take 48 bytes per pair of their movies.
BLOCK = 2048
# Ratings of a block are cut by user into tiles of about this size.
TILE = 100_000
# Pairs that are added up at once.
PAIRS = 1 << 20

SUMS = ("n", "sx", "sy", "sxx", "syy", "sxy")


def _tile(rows: pa.Table) -> pa.Table:
    """A tile's ratings in one row: users in order, and movie and half stars of each."""
    users = rows["user_id"].to_numpy()
    order = np.argsort(users, kind="stable")
    return pa.table({"block": rows["block"][:1], "part": rows["part"][:1], "users": [users[order].tobytes()],
                     "movies": [rows["movie"].to_numpy()[order].tobytes()], "stars": [rows["stars"].to_numpy()[order].tobytes()]})


def _add_pairs(sums: np.ndarray, width: int, one: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...]) -> None:
    """Add the pairs of ratings by the same user to ``sums``, one row per name in SUMS."""
    (users, movies, stars), (users_2, movies_2, stars_2) = one, other
    first = np.searchsorted(users_2, users, "left")
    number = np.searchsorted(users_2, users, "right") - first
    ends = np.cumsum(number)
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], PAIRS), "left"), len(users)))
    for begin, end in zip(np.append(0, cuts[:-1]), cuts, strict=True):
        k = number[begin:end]
        i = np.repeat(np.arange(begin, end), k)
        j = np.arange(len(i)) + np.repeat(first[begin:end] - np.cumsum(k) + k, k)
        cell = movies[i].astype(np.int64) * width + movies_2[j]
        x, y = stars[i].astype(np.int64), stars_2[j].astype(np.int64)
        for total, value in zip(sums, (np.ones_like(x), x, y, x * x, y * y, x * y), strict=True):
            np.add.at(total, cell, value)


def co_rated(ratings: DataFrame, min_common: int, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Per pair of movies (a < b) that at least ``min_common`` users rated both: their
    number n, and the sums over them of both ratings, their squares and their product,
    in half stars.

    ``ratings`` has one row per user and movie. Returns the pairs, in which a and b are
    places in the order of ids, and (movie_id, place).
    """
    # A movie with fewer ratings has no pair that counts.
    popular = ratings.where("movie_id IS NOT NULL").groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_common)
    places = settled(numbered(popular, [F.col("movie_id")], "place").withColumn("place", F.col("place") - 1))
    size = places.agg(F.count(F.lit(1)).alias("movies"), F.sum("_n").alias("ratings")).first()
    places = places.drop("_n")
    blocks = max(1, -(-size["movies"] // block))
    width, parts = -(-size["movies"] // blocks), -(-(size["ratings"] or 1) // (blocks * TILE))
    rows = lookup(ratings.where("user_id IS NOT NULL"), places, "movie_id", how="inner", table_rows=size["movies"], row_bytes=48).select(
        "user_id", F.expr(f"int(place % {blocks})").alias("block"), F.expr(f"int(place div {blocks})").alias("movie"),
        F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int").alias("part"), (F.col("rating") * 2).cast("tinyint").alias("stars"))
    tiles = rows.groupBy("block", "part").applyInArrow(_tile, "block int, part int, users binary, movies binary, stars binary")
    # One partition per block, so that a task of the join below has all tiles of two blocks.
    tiles = settled(tiles.repartitionById(blocks, F.col("block")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for r in range(batch.num_rows):
                row = {name: batch[name][r] for name in batch.schema.names}
                key = row["block"].as_py(), row["block_2"].as_py()
                sums = found.setdefault(key, np.zeros((len(SUMS), width * width), np.int64))
                _add_pairs(sums, width, *(
                    tuple(np.frombuffer(row[name + end].as_buffer(), kind) for name, kind in (("users", np.int64), ("movies", np.int32), ("stars", np.int8)))
                    for end in ("", "_2")))
        for (one, other), sums in found.items():
            cells = np.flatnonzero(sums[0] >= min_common)
            a, b = cells // width * blocks + one, cells % width * blocks + other
            # Each pair of movies is met twice within a block, and once between two.
            kept = np.flatnonzero(a < b) if one == other else np.arange(len(cells))
            for chunk in np.array_split(kept, len(kept) // 100_000 + 1):
                low, high = np.minimum(a, b)[chunk], np.maximum(a, b)[chunk]
                values = sums[:, cells[chunk]]
                turned = a[chunk] > b[chunk]
                for x, y in ((1, 2), (3, 4)):
                    values[x], values[y] = np.where(turned, values[y], values[x]), np.where(turned, values[x], values[y])
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (low, high, *values)], names=["a", "b", *SUMS])

    others = tiles.select(*(F.col(c).alias(f"{c}_2") for c in tiles.columns))
    met = tiles.join(others.hint("shuffle_replicate_nl"), F.expr("part = part_2 AND block <= block_2"))
    return met.mapInArrow(add_up, "a bigint, b bigint, " + ", ".join(f"{s} bigint" for s in SUMS)), places
