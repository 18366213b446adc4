"""Token-id tables packed with word-aligned Simple-8b coding.

``write_token_file`` encodes every whole text and writes its ids in ascending
``doc_id`` order; ``read_token_file`` gives them back. A row of the file is a
block of whole documents:

* ``payload``: 64-bit little-endian words. The top 4 bits select a width, the
  other 60 hold as many ids of that width as fit, lowest bits first. Selector 0
  is the escape: one id in 60 bits.
* ``doc_ids``, ``lengths``: the block's documents and their numbers of ids.
* ``part``, ``before``: the block's file part (parts follow ``doc_id`` order)
  and the number of ids that precede it there. With the parts' totals these give
  every document's offset in the whole corpus without decoding anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelab.llm.tokens import encoder

# Bits per id for selectors 1, 2, ...; a word holds 60 // bits ids.
WIDTHS = (1, 2, 3, 4, 6, 8, 10, 12, 15, 20, 30)
ESCAPE_BITS = 60
# A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 16

BLOCK_SCHEMA = ("part INT, before BIGINT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, "
                "lengths ARRAY<BIGINT>, payload BINARY")
_BLOCK_ARROW = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                          ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                          ("payload", pa.binary())])


# By selector: bits per id and ids per word.
_BITS = np.array([ESCAPE_BITS, *WIDTHS])
_COUNTS = 60 // _BITS


def _shifts(begins: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """How far each id is shifted within its word."""
    counts = _COUNTS[selectors]
    place = np.arange(counts.sum()) - np.repeat(begins, counts)
    return (place * np.repeat(_BITS[selectors], counts)).astype(np.uint64)


def pack(ids: np.ndarray) -> bytes:
    """Simple-8b words for ids below 2**60, each word as full as possible."""
    n = len(ids)
    if not n:
        return b""
    # fitting[i]: how many widths fit a full word of ids from i on, which are the widest ones.
    fitting = np.zeros(n, dtype=np.int8)
    for bits in WIDTHS:
        # fits[i]: the ``run`` ids from i on fit; runs double up to a full word.
        fits, run, full = ids < 1 << bits, 1, 60 // bits
        while run < full and len(fits):
            step = min(run, full - run)
            fits, run = fits[:-step] & fits[step:], run + step
        fitting[:len(fits)] += fits
    selector = np.where(fitting, len(WIDTHS) + 1 - fitting, 0)
    # jumps[k][i]: where the word 2**k words after one that begins at i begins.
    jumps = [np.append(np.arange(n) + _COUNTS[selector], n)]
    for _ in range(4):
        jumps.append(jumps[-1][jumps[-1]])
    begins, at = [], 0
    while at < n:
        begins.append(at)
        at = int(jumps[-1][at])
    begins = np.array(begins)
    for jump in reversed(jumps[:-1]):
        begins = np.column_stack([begins, jump[begins]]).ravel()
    begins = begins[begins < n]
    chosen = selector[begins]
    words = np.bitwise_or.reduceat(ids.astype(np.uint64) << _shifts(begins, chosen), begins)
    return (words | chosen.astype(np.uint64) << np.uint64(60)).astype("<u8").tobytes()


def unpack(payload: bytes) -> np.ndarray:
    """The ids of Simple-8b words."""
    words = np.frombuffer(payload, dtype="<u8")
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[chosen]
    masks = (np.uint64(1) << _BITS[chosen].astype(np.uint64)) - np.uint64(1)
    return np.repeat(words, counts) >> _shifts(np.cumsum(counts) - counts, chosen) & np.repeat(masks, counts)


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the ids of all ``docs`` (doc_id, text; other columns are ignored)
    to a new folder ``path``.

    Every text ends with ``end_id``; a null text has just that. Repeated ids
    stay repeated documents, a null ``doc_id`` sorts first, and an empty table
    gives an empty file.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4").tobytes()
        code, before, size = encoder(tokenizer), 0, 0
        doc_ids, ids, part = [], [], 0

        def block() -> pa.RecordBatch:
            payload = pack(np.frombuffer(b"".join(ids), dtype="<u4"))
            return pa.RecordBatch.from_pylist([{
                "part": part, "before": before, "n_ids": size, "doc_ids": doc_ids,
                "lengths": [len(x) // 4 for x in ids], "payload": payload}], schema=_BLOCK_ARROW)

        for batch in batches:
            for doc_id, text, part in zip(*(batch.column(k) for k in range(3)), strict=True):
                part = part.as_py()
                doc_ids.append(doc_id.as_py())
                ids.append(code.encode(text.as_py()) + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    before, size, doc_ids, ids = before + size, 0, [], []
        if doc_ids:
            yield block()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .withColumn("part", F.spark_partition_id())
     .mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["payload"]).astype("<u4")
                lengths = np.array(row["lengths"])
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends - lengths),
                    pa.array(lengths), pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, lengths, strict=True)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row of two numbers per file part, few enough for every task to hold.
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    return (blocks.join(F.broadcast(totals), "part")
            .select("doc_ids", "lengths", "payload", (F.col("earlier") + F.col("before")).alias("first"))
            .mapInArrow(documents, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"))
