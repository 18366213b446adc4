"""Best-fit packing of whole corpora into training sequences of fixed capacity.

Texts are cut only if they are longer than a sequence. Packing goes in bulk
steps, longest pieces first. A step takes all pieces of one length, finds the
smallest gaps that hold them, matches pieces and gaps by rank, and updates the
gaps; pieces that no gap holds open new sequences.

Equal lengths are interchangeable, so the steps run on counts per length: at
most ``capacity`` numbers however large the corpus is. Spark tokenises the
texts, ranks the pieces of each length and puts every piece in its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelab.llm.tables import written
from ratelab.llm.tokens import encoder
from ratelab.session import text_batches

CAPACITY = 1024
PIECE_SCHEMA = ("doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, "
                "part INT, seen BIGINT")


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over ``counts`` (length -> number of pieces).

    Returns rows (length, first rank, first sequence, offset): the pieces of a
    length from that rank on, up to the next row's, go to consecutive sequences
    at that offset. Rows are sorted by length and rank.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs (first sequence, number)
    open_gaps = 0  # bit g: some sequence has a gap of g
    opened, rows = 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fitting = open_gaps >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                first, number = gaps[gap].pop()
            else:  # as many new sequences as these pieces fill
                gap, first = capacity, opened
                number = -(-left // (capacity // length))
                opened += number
            used = min(left, number)
            if used < number:
                gaps.setdefault(gap, []).append((first + used, number - used))
            rows.append((length, rank, first, capacity - gap))
            rank, left = rank + used, left - used
            if gap > length:
                gaps.setdefault(gap - length, []).append((first, used))
                open_gaps |= 1 << (gap - length)
            if not gaps.get(gap):
                open_gaps &= ~(1 << gap)
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def cut_lengths(n: int, capacity: int) -> list[int]:
    """Lengths of a text's pieces: only the first may be shorter than a full one."""
    full = (n - 1) // capacity
    return [n - full * capacity] + [capacity] * full


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of all texts, each with its rank among those of equal length
    in its partition (``part``, ``seen``)."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, end = encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text, part in zip(*(batch.column(k) for k in range(3)), strict=True):
                ids = code.encode(text.as_py()) + end
                lengths = cut_lengths(len(ids) // 4, capacity)
                for k, (stop, n) in enumerate(zip(accumulate(lengths), lengths, strict=True)):
                    crc = zlib.crc32(memoryview(ids)[4 * (stop - n):4 * stop])
                    rows.append((doc_id.as_py(), k, stop - n, n, crc, part.as_py(), seen[n]))
                    seen[n] += 1
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "seen"])

    return docs.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(pieces, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Place every text of ``docs`` (doc_id, text; other columns are ignored).

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    text's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (its place there; a sequence has no holes). Null and empty texts
    have only the end id. Repeated rows are packed as often as they occur.
    """
    with text_batches(docs.sparkSession):
        pieces = written(tokenized_pieces(docs, tokenizer, end_id, capacity), "pieces")
    # Ranks within a length go on from partition to partition.
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    order = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = written(counts.withColumn("earlier", F.coalesce(F.sum("n").over(order), F.lit(0))), "piece-counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(totals, capacity)
    bounds = plan[:, 0].astype(np.float64) * 2.0 ** 40 + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            row = np.searchsorted(bounds, length * 2.0 ** 40 + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(plan[row, 2] + rank - plan[row, 1]), pa.array(plan[row, 3])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return (pieces.join(counts.drop("n"), ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("seen")).alias("rank"))
            .mapInArrow(place, "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, "
                               "sequence_id BIGINT, offset BIGINT"))
