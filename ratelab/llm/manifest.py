"""A Merkle manifest of a table, and versions of it for rows that came back changed.

Every row is a leaf: the digest of its fields. The leaves of a source, in order of
their ids, form a tree in which each node is the digest of up to FANOUT nodes below
it, and the sources' roots form one more such tree. One root thus stands for the
whole table, and a row is checked with the few siblings on its way up.

The tree is persistent: it is never changed in place. A row that differs creates a
new version, which copies only the ancestors of that row and shares every other node.
The work is cut into aligned blocks of FANOUT**LEVELS nodes: a block's own levels are
folded in one task, and its root goes on as a node of the next round. On the way
back each block learns the siblings above it once, so that all its versions reach the
root without meeting the rest of the tree.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelab.llm.tables import written
from ratelab.operators.joins import lookup

# The fields that a row's digest covers, in this order.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

FANOUT = 16
# Levels folded within one block.
LEVELS = 3
BLOCK = FANOUT ** LEVELS

# Siblings on each level from a node up to the root: those before it and after it.
PATH_TYPE = "ARRAY<STRUCT<before: STRING, after: STRING>>"
_PATH_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_HEX = 64


def digest(text: str) -> str:
    """Lower-case hex sha256."""
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(fields: list[Column]) -> Column:
    """The digest of a row: each field as ``length in bytes:value``, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def block_levels(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of a block, lowest first, in a tree of ``size`` nodes on the
    lowest. They end with the block's one root. A lone node is its own root."""
    levels = [nodes]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def paths_up(levels: list[list[str]], above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """For each node of the lowest level: its siblings per level up to the root,
    given those ``above`` the block."""
    found = [above]
    for nodes in reversed(levels[:-1]):
        parents, found = found, []
        for i in range(0, len(nodes), FANOUT):
            family = "".join(nodes[i:i + FANOUT])
            found += [[(family[:at], family[at + _HEX:]), *parents[i // FANOUT]] for at in range(0, len(family), _HEX)]
    return found


def copied_ancestors(leaf: str, path: list[tuple[str, str]]) -> list[str]:
    """The nodes that a version with this leaf has of its own, up to its root."""
    copied = [leaf]
    for before, after in path:
        copied.append(digest(before + copied[-1] + after))
    return copied


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` (tree and more) with ``at``, a node's place in its tree by
    ``order``, and ``size``, the tree's number of nodes.

    A tree may hold most of the nodes. So they are dealt out by range, and places
    follow from the count of each tree's nodes in each range.
    """
    rows = written(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("row", F.monotonically_increasing_id()), "ranges").withColumn("part", F.expr("shiftright(row, 33)"))
    counts = rows.groupBy("tree", "part").agg(F.min("row").alias("begin"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = written(counts.select("tree", "part", (before - F.col("begin")).alias("shift"), F.sum("n").over(tree).alias("size")), "range-places")
    return lookup(rows, ranges, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _fold(nodes: DataFrame) -> DataFrame:
    """The blocks' roots (tree, at, size, digest) as nodes of the next round."""
    def fold(key: tuple, rows: pa.Table) -> pa.Table:
        size = rows.column("size")[0].as_py()
        top = block_levels(rows.sort_by("at").column("digest").to_pylist(), size)[-1]
        return pa.table({"tree": [key[0].as_py()], "at": [key[1].as_py()], "size": pa.array([-(-size // BLOCK)], pa.int64()), "digest": top})

    return (nodes.select("tree", _block(), "at", "size", "digest").groupBy("tree", "block")
            .applyInArrow(fold, "tree STRING, at BIGINT, size BIGINT, digest STRING"))


def _block() -> Column:
    return F.expr(f"at div {BLOCK}").alias("block")


def grow(nodes: DataFrame) -> list[DataFrame]:
    """The trees over ``nodes`` (tree, at, size, digest): the nodes of every round,
    last the roots."""
    rounds = [nodes]
    while not rounds[-1].where("size > 1").isEmpty() or len(rounds) == 1:
        rounds.append(written(_fold(rounds[-1]), "tree-nodes"))
    return rounds


def _paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, at, path) of ``nodes``, given the paths above their blocks."""
    def down(rows: pa.Table, over: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        found = paths_up(block_levels(rows.column("digest").to_pylist(), rows.column("size")[0].as_py()), _path(over))
        return pa.table({"tree": rows.column("tree"), "at": rows.column("at"), "path": _path_column(found)})

    return written(nodes.select("tree", _block(), "at", "size", "digest").groupBy("tree", "block")
                   .cogroup(above.withColumnRenamed("at", "block").groupBy("tree", "block"))
                   .applyInArrow(down, f"tree STRING, at BIGINT, path {PATH_TYPE}"), "tree-paths")


def _path(over: pa.Table) -> list[tuple[str, str]]:
    return [(step["before"], step["after"]) for step in over.column("path")[0].as_py()]


def _path_column(paths: list[list[tuple[str, str]]]) -> pa.Array:
    return pa.array([[{"before": before, "after": after} for before, after in path] for path in paths], _PATH_ARROW)


def dataset_versions(docs: DataFrame, columns: list[str] = FIELDS) -> DataFrame:
    """Build the manifest of ``docs`` and check each row as it was received back.

    ``docs`` has ``columns`` (among them doc_id and source), and ``received``: a
    struct of the same fields, or null for a row that came back as it was. Other
    columns are ignored. Returns per row: ``doc_id``; its ``leaf``, its source's
    ``subroot`` and the table's ``root``; ``path``, the siblings before and after it
    on each level up to the root; ``copied``, the digests from the received row up to
    the root of its version; and ``verified``: that root is the table's.

    Leaves are ordered by doc_id, null first, and repeated ids by digest, so the root
    doesn't depend on the order of rows. Rows without a source form a source of their
    own, which comes first. An empty table has no rows to check.
    """
    received = F.when(F.col("received").isNotNull(), row_digest([F.col("received")[c] for c in columns]))
    leaves = written(docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id",
        row_digest([F.col(c) for c in columns]).alias("digest"), received.alias("received")), "leaves")
    if leaves.isEmpty():
        return docs.sparkSession.createDataFrame([], _VERSION_SCHEMA)
    leaves = written(_numbered(leaves, "doc_id", "digest"), "numbered-leaves")
    rounds = grow(leaves)
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    sources = written(_numbered(subroots, "source_tree"), "numbered-sources")
    top = grow(sources)
    root = top[-1].first()["digest"]
    none = F.array().cast(PATH_TYPE)
    paths = reduce(lambda above, nodes: _paths(nodes, above), reversed(top[:-1]), top[-1].select("tree", "at", none.alias("path")))
    named = sources.select("at", F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"))
    subroots = written(named.join(paths.select("at", "path"), "at").select("tree", F.lit(0).cast("bigint").alias("at"), "path", "subroot"), "source-paths")
    paths = reduce(lambda above, nodes: _paths(nodes, above), reversed(rounds[1:-1]), subroots.select("tree", "at", "path"))
    above = lookup(paths, subroots.select("tree", "subroot"), "tree", row_bytes=256)

    def versions(rows: pa.Table, over: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        leaf = rows.column("digest").to_pylist()
        found = paths_up(block_levels(leaf, rows.column("size")[0].as_py()), _path(over))
        copied = [copied_ancestors(new or old, path) for new, old, path in zip(rows.column("received").to_pylist(), leaf, found, strict=True)]
        return pa.table({
            "doc_id": rows.column("doc_id"), "leaf": leaf, "subroot": [over.column("subroot")[0].as_py()] * len(leaf), "root": [root] * len(leaf),
            "path": _path_column(found), "copied": pa.array(copied, pa.list_(pa.string())), "verified": [nodes[-1] == root for nodes in copied]})

    return (leaves.select("tree", _block(), "at", "size", "doc_id", "digest", "received").groupBy("tree", "block")
            .cogroup(above.withColumnRenamed("at", "block").groupBy("tree", "block")).applyInArrow(versions, _VERSION_SCHEMA))


_VERSION_SCHEMA = (f"doc_id BIGINT, leaf STRING, subroot STRING, root STRING, path {PATH_TYPE}, "
                   "copied ARRAY<STRING>, verified BOOLEAN")


def version_report(found: DataFrame) -> DataFrame:
    """``dataset_versions`` with digests in place of the siblings and copied nodes."""
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        F.element_at("copied", -1).alias("folded_root"), "verified")
