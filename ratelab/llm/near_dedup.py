"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Sets that are equal are joined
first. Then every tree sends each set down a path of minwise-selected shingles:
two sets of similarity s stay together for one more step with probability s.
Branches that few sets reach are compared exhaustively; fuller ones branch
again. Independent trees repeat this, so that a pair at the threshold is missed
with a probability of about ``(1 - threshold**2) ** trees``. Sets that are still
in a full branch after the last step, such as texts on one long template, also go
through an exact join on their rarest shingles.

Inside a branch, signatures give the candidates, and every link is confirmed on
the full shingle sets. Links within a group of copies are not all listed: first
each set is linked to the most similar set of its branches; then the candidates
that still lie between two components are confirmed, every one of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelab.llm.graph import components
from ratelab.llm.tables import semi_join, written
from ratelab.llm.words import mix, shingles, text_slices, words_of

TREES = 10
# Steps of a path; a branch is compared from the second step on.
STEPS = 6
# Branches up to this size are compared exhaustively.
BRANCH_SETS = 32
# Candidates may lie this far below the threshold by their signature: over
# three standard errors of an estimate from TREES * STEPS values.
MARGIN = 0.15

_SET_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, set_hash BINARY, signature BINARY"


def shingle_sets(docs: DataFrame, length: int) -> DataFrame:
    """Per document: size and 128-bit hash of its shingle set, and a signature
    of TREES * STEPS minwise hashes (null for a text without words)."""
    seeds = mix(np.arange(1, TREES * STEPS + 1, dtype=np.uint64))
    masks, factors = (seeds >> np.uint64(32)).astype(np.uint32), seeds.astype(np.uint32) | np.uint32(1)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                values, bounds = shingles(words_of(texts), length)
                full = np.flatnonzero(np.diff(bounds))
                signatures = np.zeros((len(full), len(seeds)), dtype="<u4")
                if len(full):
                    short = (values >> np.uint64(32)).astype(np.uint32)
                    for k, (mask, factor) in enumerate(zip(masks, factors, strict=True)):
                        signatures[:, k] = np.minimum.reduceat((short ^ mask) * factor, bounds[full])
                row = dict(zip(full.tolist(), signatures, strict=True))
                unique = [np.unique(values[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(texts.first, len(texts)),
                    pa.array([len(u) for u in unique], pa.int64()),
                    pa.array([hashlib.blake2b(u.tobytes(), digest_size=16).digest() if len(u) else None for u in unique], pa.binary()),
                    pa.array([row[i].tobytes() if i in row else None for i in range(len(texts))], pa.binary())],
                    names=["doc_id", "n_shingles", "set_hash", "signature"])

    return docs.select("doc_id", "text").mapInArrow(sets, _SET_SCHEMA)


def _node(step: int) -> Column:
    """The branch that a path's first ``step`` values lead to."""
    return F.xxhash64("tree", F.substring("path", 1, 4 * step))


def branches(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(node, doc_id) for all branches that are compared, those of at most
    BRANCH_SETS sets, and (doc_id) for the sets of branches that are fuller after
    the last step, if any. Those are also dealt into groups of that size at
    random, anew in each tree: this links most copies of one text cheaply, before
    ``sharing_rarest`` finds what is left."""
    active = sets.select("doc_id", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "signature").select(
        "doc_id", "tree", F.expr(f"substring(signature, tree * {4 * STEPS} + 1, {4 * STEPS})").alias("path"))
    found, crowded = [], None
    for step in range(2, STEPS + 1):
        active = active.withColumn("node", _node(step))
        sizes = written(active.groupBy("node").count().where("count > 1"), "branch-sizes")
        if sizes.isEmpty():
            break
        active = written(semi_join(active, sizes.select("node"), "node"), "branch-rows").join(sizes, "node")
        found.append(active.where(F.col("count") <= BRANCH_SETS).select("node", "doc_id"))
        active = written(active.where(F.col("count") > BRANCH_SETS), "full-branches")
        if active.isEmpty():
            break
        if step == STEPS:
            crowded = written(active.select("doc_id").distinct(), "crowded")
            group = F.pmod(F.xxhash64("doc_id", "tree"), F.ceil(F.col("count") / BRANCH_SETS))
            found.append(active.select(F.xxhash64("node", group).alias("node"), "doc_id"))
        active = active.drop("node", "count")
    rows = found[0] if found else sets.select(F.lit(0).cast("bigint").alias("node"), "doc_id").limit(0)
    for more in found[1:]:
        rows = rows.union(more)
    return written(rows, "branches"), crowded


def rarest_shingles(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """(doc_id, n, shingle, rarer) for the rarest shingles of each set: as many as
    it takes for two similar sets to have one in common. ``n`` is the set's size,
    ``rarer`` the number of its shingles that come before this one in the order
    of all shingles by frequency."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [v.view(np.int64) for v in _sets(batch.column("text"), length)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    sets = written(docs.select("doc_id", "text").mapInArrow(listed, "doc_id BIGINT, shingles ARRAY<BIGINT>"), "crowded-sets")
    each = sets.select("doc_id", F.size("shingles").cast("bigint").alias("n"), F.explode("shingles").alias("shingle"))
    # Shingles of one set only count for the places of the others.
    shared = written(each.groupBy("shingle").count().where("count > 1"), "shared-shingles")
    own = each.join(shared, "shingle").groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct("count", "shingle"))).alias("s"))
    ranked = own.select("doc_id", "n", (F.col("n") - F.size("s")).alias("single"), F.posexplode("s").alias("at", "s"))
    return (ranked.select("doc_id", "n", "s.shingle", (F.col("single") + F.col("at")).alias("rarer"))
            .where(f"100 * (n - rarer) >= {percent} * n"))


def sharing_rarest(rarest: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components, among them all that are similar enough.

    The first shingle that two sets share, by frequency, bounds their intersection:
    what comes before it in either is not shared. The smaller set of a similar pair
    has this shingle among fewer of its rarest ones than the larger one, so that a
    template's own shingles propose pairs only for sets with little else.
    """
    rows = rarest.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    rows = written(rows, "rarest")
    # Most sets of a frequent shingle are in one component, and need no comparison.
    sizes = rows.groupBy("shingle", "root").count()
    main = written(sizes.groupBy("shingle").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots"))
                   .where("roots > 1").select("shingle", "main"), "main-components")
    rows = written(rows.join(main, "shingle").withColumn("in_main", F.expr("root = main")).drop("main"), "rarest-apart")
    small = (rows.where(f"{100 + percent} * (n - rarer) >= {2 * percent} * n")
             .select("shingle", F.explode(F.expr("if(in_main, array(false), array(false, true))")).alias("in_main"),
                     F.col("doc_id").alias("a"), F.col("root").alias("root_a"), F.col("n").alias("n_a"), F.col("rarer").alias("rarer_a")))
    fits = F.expr(f"root <> root_a AND (n_a < n OR n_a = n AND a < doc_id) "
                  f"AND {100 + percent} * least(n_a - rarer_a, n - rarer) >= {percent} * (n_a + n)")
    large = rows.withColumnRenamed("shingle", "s").withColumnRenamed("in_main", "m")
    return (small.join(large, F.expr("shingle = s AND in_main = m") & fits)
            .select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct())


def candidates(members: DataFrame, least: float, nearest: bool) -> DataFrame:
    """Pairs (a, b) of one branch whose signatures agree in a share of at least
    ``least``: for each set only the ``nearest`` of the later sets, or else all
    pairs of different ``root``."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_last(batches):
            rows = [np.zeros(0, dtype=np.int64)] * 3 + [np.zeros((0, TREES * STEPS), dtype="<u4")]
            if batch is not None and len(batch):
                rows = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
                rows.append(np.frombuffer(b"".join(batch.column(3).to_pylist()), dtype="<u4").reshape(len(batch), -1))
            if rest is not None:
                rows = [np.concatenate(x) for x in zip(rest, rows, strict=True)]
            # A branch may go on in the next batch.
            whole = len(rows[0]) if batch is None else int(np.searchsorted(rows[0] == rows[0][-1:], True)) if len(rows[0]) else 0
            rest = [x[whole:] for x in rows]
            node, doc, root, signature = (x[:whole] for x in rows)
            best, partner, out = np.zeros(whole), np.full(whole, -1), []
            for apart in range(1, whole):
                i = np.flatnonzero(node[:-apart] == node[apart:])
                if not len(i):
                    break
                if not nearest:
                    i = i[root[i] != root[i + apart]]
                for part in np.array_split(i, len(i) // 20_000 + 1):
                    alike = (signature[part] == signature[part + apart]).mean(axis=1)
                    if nearest:
                        better = part[alike > best[part]]
                        best[better], partner[better] = alike[alike > best[part]], better + apart
                    else:
                        part = part[alike >= least]
                        out.append((doc[part], doc[part + apart]))
            if nearest:
                i = np.flatnonzero(best >= least)
                out.append((doc[i], doc[partner[i]]))
            for a, b in out:
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    return (members.select("node", "doc_id", "root", "signature").repartition("node")
            .sortWithinPartitions("node", "doc_id").mapInArrow(pairs, "a BIGINT, b BIGINT").distinct())


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def confirmed(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough:
    100 * size of the intersection >= percent * size of the union."""
    ids = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "pair-ids")
    texts = written(semi_join(docs.select("doc_id", "text"), ids, "doc_id"), "pair-texts")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), dtype=bool)
            left = _sets(batch.column("text_a"), length)
            for i, (one, other) in enumerate(zip(left, _sets(batch.column("text_b"), length), strict=True)):
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep[i] = 100 * common >= percent * (len(one) + len(other) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return written(pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                   .select("a", "b", "text_a", "text_b").mapInArrow(similar, "a BIGINT, b BIGINT"), "confirmed")


def _sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    for texts in text_slices(column):
        values, bounds = shingles(words_of(texts), length)
        for a, b in zip(bounds, bounds[1:], strict=False):
            yield np.unique(values[a:b])


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text; other columns are ignored)
    by similarity of their ``length``-word shingle sets.

    Returns per row: ``doc_id``, ``n_shingles`` (set size), ``component_id``
    (the smallest id that links lead to, itself included) and ``kept`` (it is
    that smallest one). Null and empty texts are linked with nothing. Ids are
    expected to be unique and not null; rows that repeat an id share its
    component, and a null id is a component of its own with a null
    ``component_id`` and is kept.
    """
    everything = written(shingle_sets(docs, length), "sets")
    named = everything.where("doc_id IS NOT NULL AND set_hash IS NOT NULL")
    first = written(named.groupBy("set_hash").agg(F.min("doc_id").alias("first")), "set-firsts")
    sets = written(semi_join(named, first.select(F.col("first").alias("doc_id")), "doc_id")
                   .dropDuplicates(["doc_id"]).select("doc_id", "signature"), "distinct-sets")
    members, crowded = branches(sets)
    least = percent / 100 - MARGIN
    signed = members.join(sets, "doc_id")
    pairs = written(candidates(signed.withColumn("root", F.col("doc_id")), least, nearest=True), "nearest")
    links = confirmed(pairs, docs, length, percent)
    roots = components(links)
    # What the first links left apart, although signatures are alike.
    signed = signed.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    signed = signed.withColumn("root", F.coalesce("root", "doc_id"))
    more = written(candidates(signed, least, nearest=False).join(pairs, ["a", "b"], "left_anti"), "between")
    if not more.isEmpty():
        links = links.union(confirmed(more, docs, length, percent))
        roots = components(links)
    if crowded is not None:
        rarest = rarest_shingles(semi_join(docs, crowded, "doc_id"), length, percent)
        rest = written(sharing_rarest(rarest, roots, percent), "sharing-rarest")
        if not rest.isEmpty():
            links = links.union(confirmed(rest, docs, length, percent))
            roots = components(links)
    smallest = roots.groupBy("root").agg(F.min("id").alias("component"))
    classes = written(roots.join(smallest, "root").select(F.col("id").alias("first"), "component"), "classes")
    classes = written(first.join(classes, "first", "left")
                      .select("set_hash", F.coalesce("component", "first").alias("component")), "set-classes")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (everything.drop("signature").join(classes, "set_hash", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
