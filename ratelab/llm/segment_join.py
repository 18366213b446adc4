"""Documents whose sets of word shingles are similar, by dividing all shingles into
segments.

Two sets that are similar enough differ in at most H shingles. All possible shingles
are dealt into more than H segments by their hash, so the sets agree on all shingles
of at least one segment. A set's content in a segment thus serves as a key. The number
of segments follows the size of the sets: sizes fall into bands, and a set takes part
with the segments of its own band and, for larger partners, of the next one.

Some keys are frequent, such as a segment that holds one shingle of a well-known
passage. They cost much and tell little, so they are not compared. There are more
segments than H + 1 to make up for a few of them. Sets with more frequent keys than
that also list what each segment holds without one of its shingles: where all of those
keys are rare, the segment tolerates a difference of one and counts twice. What cannot
be covered at this price either, mostly texts on one long template, goes through an
exact join on the rarest shingles.

Keys only propose pairs. Bounds that cannot be wrong (sizes, and a bitmap of which
shingles occur) reject most of them, and the full sets decide about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelab.llm.graph import components
from ratelab.llm.near_dedup import confirmed, rarest_shingles, sharing_rarest
from ratelab.llm.tables import semi_join, written
from ratelab.llm.words import mix, shingles, text_slices, words_of
from ratelab.operators.joins import lookup

# Keys of more sets than this are frequent.
FREQUENT = 16
# Segments, as a multiple of those needed without frequent keys.
SPARE = 1.2
# Bits of the bitmap that bounds a difference from below.
BITMAP = 2048

_BANDS = 200


class Bands:
    """Size bands and their numbers of segments for a similarity in percent.

    A set and its largest partner are at most one band apart.
    """

    def __init__(self, percent: int):
        self.percent = percent
        edges = [1]
        while len(edges) < _BANDS and edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, -(-100 * edges[-1] // percent)))
        self.first = np.array(edges, dtype=np.int64)
        last = np.append(self.first[1:] - 1, 1 << 41)
        self.last = last
        self.segments = (SPARE * (self.difference(last, last) + 1)).astype(np.int64) + 1

    def difference(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """In how many shingles similar sets of these sizes differ at most."""
        return (100 - self.percent) * (one + other) // (100 + self.percent)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, sizes, side="right") - 1

    def needed(self, sizes: np.ndarray, band: np.ndarray) -> np.ndarray:
        """How many segments of ``band`` must be comparable to find every partner."""
        largest = np.minimum(self.last[band], 100 * sizes // self.percent)
        return self.difference(sizes, np.maximum(largest, sizes)) + 1


def _shingle_sets(column: pa.Array, length: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(number of the first text, sorted sets) for slices of a text column."""
    for texts in text_slices(column):
        values, bounds = shingles(words_of(texts), length)
        yield texts.first, [np.unique(values[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]


def _keys(values: np.ndarray, sizes: np.ndarray, band: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all sets with shingles in their ``band``'s segments, in order, and
    how many each set has. ``values`` holds the sorted sets one after the other."""
    segments = bands.segments[band]
    base = np.cumsum(segments) - segments
    cell = np.repeat(base, sizes) + _segment(values, np.repeat(segments, sizes))
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    owner = np.searchsorted(base, cell[starts], side="right") - 1
    place = _place(band[owner], cell[starts] - base[owner])
    keys = mix(np.add.reduceat(values, starts) + place) if len(starts) else values
    return keys, np.bincount(owner, minlength=len(sizes))


def _segment(values: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """The segment of each shingle; it rises with the hash."""
    return ((values >> np.uint64(32)) * segments.astype(np.uint64) >> np.uint64(32)).astype(np.int64)


def _place(band: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return mix((band.astype(np.uint64) << np.uint64(48)) + segment.astype(np.uint64) + np.uint64(1))


def _bitmap(values: np.ndarray) -> np.ndarray:
    """BITMAP bits as 64-bit integers: a bit is set if an odd number of shingles falls
    on it. Two bitmaps differ in no more bits than the sets do in shingles."""
    bits = np.bincount((values & np.uint64(BITMAP - 1)).astype(np.int64), minlength=BITMAP) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


_SET_SCHEMA = ("doc_id BIGINT, key BINARY, n BIGINT, bitmap ARRAY<BIGINT>, own ARRAY<BIGINT>, own_spare BIGINT, "
               "next ARRAY<BIGINT>, next_spare BIGINT")


def segment_keys(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Per text (doc_id, key, text): its set's size, bitmap and keys in the segments
    of its ``own`` band and of the ``next`` one, each with the number of keys it can
    spare."""
    bands = Bands(percent)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _shingle_sets(batch.column("text"), length):
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                values = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
                bitmaps = np.concatenate([_bitmap(s) for s in sets])
                columns = [batch.column(name).slice(first, len(sets)) for name in ("doc_id", "key")]
                columns += [pa.array(sizes), _lists(bitmaps, np.full(len(sets), BITMAP // 64))]
                for up in (0, 1):
                    band = np.maximum(bands.of(sizes), 0) + up
                    keys, count = _keys(values, sizes, band, bands)
                    columns += [_lists(keys.view(np.int64), count), pa.array(count - bands.needed(sizes, band))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "key", "n", "bitmap", "own", "own_spare", "next", "next_spare"])

    return texts.select("doc_id", "key", "text").mapInArrow(keyed, _SET_SCHEMA)


def _lists(values: np.ndarray, count: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(count)]).astype(np.int32), pa.array(values))


def one_deletion_keys(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """(doc_id, up, need, segment, exact, key): for every segment of a text's own band
    (up 0) and the next one (up 1), the key of its content (``exact``) and the keys of
    that content without one shingle. ``need`` is what the segments must add up to."""
    bands = Bands(percent)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _shingle_sets(batch.column("text"), length):
                for doc_id, values in zip(batch.column("doc_id").slice(first, len(sets)).to_pylist(), sets, strict=True):
                    size = np.array([len(values)])
                    for up in (0, 1) if len(values) else ():
                        band = bands.of(size) + up
                        segments = int(bands.segments[band][0])
                        segment = _segment(values, np.full(len(values), segments))
                        sums = np.zeros(segments, dtype=np.uint64)
                        np.add.at(sums, segment, values)
                        at = np.concatenate([np.arange(segments), segment])
                        keys = mix(np.concatenate([sums, sums[segment] - values]) + _place(np.full(len(at), band[0]), at))
                        yield pa.RecordBatch.from_arrays([
                            pa.array(np.full(len(at), doc_id)), pa.array(np.full(len(at), up)), pa.array(np.full(len(at), bands.needed(size, band)[0])),
                            pa.array(at), pa.array(np.arange(len(at)) < segments), pa.array(keys.view(np.int64))],
                            names=["doc_id", "up", "need", "segment", "exact", "key"])

    return texts.select("doc_id", "text").mapInArrow(keyed, "doc_id BIGINT, up BIGINT, need BIGINT, segment BIGINT, exact BOOLEAN, key BIGINT")


class _Links:
    """The links confirmed so far and the components they form."""

    def __init__(self, docs: DataFrame, sets: DataFrame, length: int, percent: int):
        self.docs, self.length, self.percent = docs, length, percent
        self.sets = sets.select("doc_id", "n", "bitmap")
        self.found, self.roots, self.tried = None, None, None

    def with_roots(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ``root`` of their ``doc_id``."""
        if self.roots is None:
            return rows.withColumn("root", F.col("doc_id"))
        return (lookup(rows, self.roots.withColumnRenamed("id", "doc_id"), "doc_id", row_bytes=16)
                .withColumn("root", F.coalesce("root", "doc_id")))

    def add(self, pairs: DataFrame) -> None:
        """Check proposed pairs (a, b), a < b, and link those that are similar."""
        pairs = written(pairs.distinct(), "proposed")
        if self.tried is not None:
            pairs = pairs.join(self.tried, ["a", "b"], "left_anti")
        one, other = (self.sets.toDF(x, f"n_{x}", f"bits_{x}") for x in "ab")
        differing = F.expr("aggregate(zip_with(bits_a, bits_b, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)")
        alike = (pairs.join(one, "a").join(other, "b")
                 .where(f"100 * least(n_a, n_b) >= {self.percent} * greatest(n_a, n_b)")
                 .where(differing <= F.expr(f"{100 - self.percent} * (n_a + n_b) div {100 + self.percent}")).select("a", "b"))
        alike = written(alike.distinct(), "possible")
        self.tried = pairs if self.tried is None else self.tried.union(pairs)
        if alike.isEmpty():
            return
        links = confirmed(alike, self.docs, self.length, self.percent)
        self.found = links if self.found is None else self.found.union(links)
        self.roots = components(self.found)


def _pairs_of_rare_keys(rows: DataFrame, links: _Links) -> DataFrame:
    """Pairs of sets of different components that share a key of ``rows`` (key,
    doc_id, sets), one that isn't frequent."""
    rare = written(links.with_roots(rows.where(F.col("sets") <= FREQUENT).select("key", "doc_id")), "rare-keys")
    apart = rare.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("key")
    rare = written(semi_join(rare, written(apart, "keys-apart"), "key"), "rare-keys-apart")
    return (rare.select("key", F.col("doc_id").alias("a"), F.col("root").alias("root_a"))
            .join(rare.select("key", F.col("doc_id").alias("b"), "root"), "key").where("a < b AND root_a <> root").select("a", "b"))


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text; other columns are ignored) whose
    sets of ``length``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns per row: ``doc_id``, ``n_shingles`` (set size) and ``component_id`` (the
    smallest id that links lead to, itself included). No link is missed. Texts of
    fewer words than ``length`` are one shingle; null texts and those without words
    have none and are linked with nothing. Ids are expected to be unique and not null:
    rows that repeat an id share its links, and a null id has a null component.
    """
    text = F.coalesce("text", F.lit(""))
    named = docs.select("doc_id", F.unhex(F.md5(text)).alias("key"), text.alias("text"))
    rows = written(named.select("doc_id", "key"), "text-keys")
    # One row per distinct text stands for all its copies.
    firsts = written(rows.where("doc_id IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("doc_id")), "distinct-texts")
    single = lookup(named, firsts, ["doc_id", "key"], how="left_semi", row_bytes=32)
    sets = written(segment_keys(single, length, percent), "segment-keys")
    keys = [sets.select(F.explode(name).alias("key"), "doc_id", F.lit(up).alias("up")) for up, name in enumerate(("own", "next"))]
    keys = keys[0].union(keys[1])
    counts = written(keys.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1"), "shared-keys")
    shared = written(lookup(keys, counts, "key", how="inner", row_bytes=16), "rows-of-shared-keys")

    links = _Links(named, sets.dropDuplicates(["doc_id"]), length, percent)
    # Every set with the first of each key: this joins most copies of one text.
    first = shared.groupBy("key").agg(F.min("doc_id").alias("a"))
    links.add(lookup(shared, written(first, "first-of-keys"), "key", how="inner", row_bytes=16).where("a < doc_id").select("a", F.col("doc_id").alias("b")))
    links.add(_pairs_of_rare_keys(shared, links))

    frequent = shared.where(F.col("sets") > FREQUENT).groupBy("doc_id", "up").count()
    spare = F.expr("if(up = 0, own_spare, next_spare)")
    none_left = sets.where("n > 0 AND (own_spare < 0 OR next_spare < 0)").select("doc_id")
    crowded = written(frequent.join(sets.select("doc_id", "own_spare", "next_spare"), "doc_id").where(F.col("count") > spare)
                      .select("doc_id").union(none_left).distinct(), "crowded-sets")
    if not crowded.isEmpty():
        rest = written(_add_one_deletion(semi_join(single, crowded, "doc_id"), links, length, percent), "crowded-rest")
        if not rest.isEmpty():
            rarest = rarest_shingles(semi_join(single, rest, "doc_id"), length, percent)
            links.add(sharing_rarest(rarest, _roots(links, rest), percent))

    sizes = sets.groupBy("key").agg(F.max("n").alias("n_shingles"), F.min("doc_id").alias("doc_id"))
    if links.roots is None:
        classes = sizes.withColumnRenamed("doc_id", "component")
    else:
        least = links.roots.groupBy("root").agg(F.min("id").alias("component"))
        members = written(links.roots.join(least, "root").select(F.col("id").alias("doc_id"), "component"), "set-components")
        classes = sizes.join(members, "doc_id", "left").select("key", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (lookup(rows, written(classes, "text-classes"), "key", row_bytes=48)
            .select("doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), component).alias("component_id")))


def _roots(links: _Links, ids: DataFrame) -> DataFrame:
    return links.with_roots(ids).select(F.col("doc_id").alias("id"), "root")


def _add_one_deletion(texts: DataFrame, links: _Links, length: int, percent: int) -> DataFrame:
    """Link crowded sets through segments that tolerate a difference of one, and
    return (doc_id) for those that even so lack enough rare keys."""
    rows = written(one_deletion_keys(texts, length, percent), "one-deletion-keys")
    counts = written(rows.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1"), "one-deletion-counts")
    counted = written(lookup(rows, counts, "key", row_bytes=16).withColumn("sets", F.coalesce("sets", F.lit(1))), "one-deletion-rows")
    links.add(_pairs_of_rare_keys(counted.where("sets > 1"), links))
    # A segment counts twice if all its keys are rare, once if only its content is.
    worth = F.when(F.max("sets") <= FREQUENT, 2).when(F.max(F.when(F.col("exact"), F.col("sets"))) <= FREQUENT, 1).otherwise(0)
    return (counted.groupBy("doc_id", "up", "need", "segment").agg(worth.alias("worth"))
            .groupBy("doc_id", "up", "need").agg(F.sum("worth").alias("worth")).where("worth < need").select("doc_id").distinct())
