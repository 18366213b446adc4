"""Exact top-k search by inner product with a pivot-distance index.

One more coordinate gives all vectors the same length. The nearest vectors are
then those of the highest inner product, and distances obey the triangle
inequality. The index files each vector under its nearest pivot, in rings by
distance. A query knows its distance to every pivot, so it knows how near a ring
can come, and visits only rings that may still hold a better vector than the
k-th best of a sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelab.llm.tables import written

PIVOTS = 64
RINGS = 16
# Pivots, ring bounds and first bounds come from this many vectors at most.
SAMPLE = 4096
# Vectors and queries are compared in blocks of this many.
BLOCK = 1024


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, v): every component x as floor(scale * x), computed in double.
    Vectors that are null, empty or hold null or non-finite components are left out."""
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & (F.size("embedding") > 0)).select("vec_id", v.alias("v"))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64).reshape(len(column), -1)


def _distances(points: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances to the pivots; ``extra`` is the square of the added coordinate."""
    square = (points ** 2).sum(axis=1) + extra
    return np.sqrt(np.maximum(square[:, None] + (pivots ** 2).sum(axis=1) - 2 * points @ pivots.T, 0))


def _blocks(rows: DataFrame, ids: str) -> DataFrame:
    """Rows (cell, ids, v) packed into blocks of about BLOCK vectors of one cell.
    A full cell has many blocks: no task gets a whole one."""
    sizes = rows.groupBy("cell").count()
    part = F.pmod(F.xxhash64(ids), F.ceil(F.col("count") / BLOCK))
    return (rows.join(F.broadcast(sizes), "cell").groupBy("cell", part.alias("part"))
            .agg(F.collect_list(F.struct(F.col(ids), "v", *(c for c in ("least",) if c in rows.columns))).alias(f"{ids}s")))


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """For each row of ``vectors`` (vec_id, v: integer components) that meets the
    SQL condition ``is_query``: the ``k`` other rows of the highest inner product,
    as (query_id, rank, vec_id, score). Equal scores go to the smaller id; with
    fewer than k other rows all are returned. Vectors are of one length. Ids are
    expected to be unique; rows with a query's own id are never its results.
    """
    vectors = written(vectors, "vectors")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score BIGINT")
    ids, known = sample["vec_id"].to_numpy(), np.stack(sample["v"].to_numpy()).astype(np.float64)
    length = float(vectors.agg(F.max(F.aggregate("v", F.lit(0).cast("bigint"), lambda s, x: s + x * x))).first()[0])
    # Pivots: sampled vectors, each far from the ones before.
    chosen, near = [0], np.full(len(known), np.inf)
    for _ in range(min(PIVOTS, len(known)) - 1):
        near = np.minimum(near, _distances(known, 0, known[chosen[-1:]])[:, 0])
        chosen.append(int(near.argmax()))
    pivots = known[chosen]
    away = _distances(known, length - (known ** 2).sum(axis=1), pivots)
    home = away.argmin(axis=1)
    bounds = np.stack([np.quantile(away[home == p, p] if (home == p).any() else [0.0], np.arange(1, RINGS) / RINGS)
                       for p in range(len(pivots))])

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                v = _matrix(batch.column("v"))
                far = _distances(v, length - (v ** 2).sum(axis=1), pivots)
                pivot = far.argmin(axis=1)
                own = far[np.arange(len(v)), pivot]
                ring = (own[:, None] > bounds[pivot]).sum(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot * RINGS + ring), pa.array(own)],
                                                 names=["vec_id", "v", "cell", "away"])

    index = written(vectors.mapInArrow(file, "vec_id BIGINT, v ARRAY<BIGINT>, cell BIGINT, away DOUBLE"), "pivot-index")
    # At most PIVOTS * RINGS rows.
    rings = np.array(sorted(tuple(r) for r in index.groupBy("cell").agg(F.min("away"), F.max("away")).collect()))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = rings[:, 0].astype(np.int64)
        for batch in batches:
            if not len(batch):
                continue
            v = _matrix(batch.column("v"))
            far = _distances(v, 0, pivots)[:, cells // RINGS]
            least = np.maximum(np.maximum(far - rings[:, 2], rings[:, 1] - far), 0)
            # The k-th best of the sample bounds the k-th best of all.
            scores = np.where(batch.column("vec_id").to_numpy()[:, None] == ids, -np.inf, v @ known.T)
            floor = np.sort(scores, axis=1)[:, -k] if len(ids) > k else np.full(len(v), -np.inf)
            # |q - x|^2 = |q|^2 + length - 2 q x; rounding may not cost a result.
            best = ((v ** 2).sum(axis=1)[:, None] + length - np.maximum(least - 1e-3, 0) ** 2) / 2
            query, ring = np.nonzero(best >= floor[:, None] - 1)
            floor = np.maximum(floor, -2.0 ** 62).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(query)), batch.column("v").take(pa.array(query)), pa.array(cells[ring]), pa.array(floor[query])],
                names=["query_id", "v", "cell", "least"])

    queries = written(vectors.where(is_query).mapInArrow(visits, "query_id BIGINT, v ARRAY<BIGINT>, cell BIGINT, least BIGINT"), "visits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, held in zip(batch.column("query_ids"), batch.column("vec_ids"), strict=True):
                asked, held = asked.values, held.values
                held = held.take(pa.array(np.argsort(held.field(0).to_numpy())))
                own, other = (x.field(0).to_numpy() for x in (asked, held))
                # Sums of products stay below 2**53, where doubles are exact.
                scores = _matrix(asked.field(1)) @ _matrix(held.field(1)).T
                scores[(own[:, None] == other) | (scores < asked.field(2).to_numpy()[:, None])] = -np.inf
                # A stable order by score leaves equal ones by id.
                first = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                query, place = np.nonzero(np.take_along_axis(scores, first, axis=1) > -np.inf)
                row = first[query, place]
                yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(other[row]), pa.array(scores[query, row].astype(np.int64))],
                                                 names=["query_id", "vec_id", "score"])

    pairs = _blocks(queries, "query_id").drop("part").join(_blocks(index, "vec_id").drop("part"), "cell")
    found = pairs.select("query_ids", "vec_ids").mapInArrow(compare, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
