"""Mixing sources to target weights by hierarchical budgeting.

The leaves of a domain - language - source tree get token budgets: every node
shares its budget among its children by weight. A child that holds fewer tokens
than its share gives the shortage to its siblings; only what a whole subtree
lacks goes back to the level above. A leaf then takes its budget as a prefix of
seeded epochs: the whole leaf as often as it fits, and the first documents of
one more pass in a random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelab.llm.tables import written
from ratelab.operators.joins import lookup

LEVELS = ("domain", "language", "origin")
# A leaf's random order is cut by two digits of this many values before ranking.
DIGIT = 256


def source_domain(source: Column) -> Column:
    """The part of a source's name before its number: ``src12`` is in ``src``."""
    return F.coalesce(F.regexp_extract(source, "^(.*?)[0-9]*$", 1), F.lit(""))


def word_count(text: Column) -> Column:
    """Words of a text, the unit of budgets; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("bigint")


def _weight(weights: dict[str, float], depth: int) -> Column:
    """A node's weight by its path, such as ``web/en``; 1 unless given."""
    path = F.concat_ws("/", *LEVELS[:depth])
    value = F.lit(1.0)
    for name, weight in weights.items():
        value = F.when(path == name, F.lit(float(weight))).otherwise(value)
    return value


def leaf_budgets(leaves: DataFrame, weights: dict[str, float], share: float, epochs: int) -> DataFrame:
    """Add ``budget`` (tokens) to ``leaves`` (LEVELS, supply).

    All budgets together are ``share`` of all tokens, or what ``epochs`` passes
    over the leaves of positive weight can give, if that is less.
    """
    for depth in range(1, len(LEVELS) + 1):
        leaves = leaves.withColumn(f"weight{depth}", _weight(weights, depth))
    usable = F.least(*(F.col(f"weight{d}") for d in range(1, len(LEVELS) + 1))) > 0
    leaves = leaves.withColumn("room", F.when(usable, F.col("supply") * epochs).otherwise(0).cast("double"))
    budgets = leaves.agg((F.sum("supply") * share).alias("budget"))
    for depth in range(1, len(LEVELS) + 1):
        keys, above = list(LEVELS[:depth]), list(LEVELS[:depth - 1])
        nodes = (leaves.where("room > 0").groupBy(*keys, F.col(f"weight{depth}").alias("weight"))
                 .agg(F.sum("room").alias("room")))
        nodes = nodes.join(budgets, above) if above else nodes.join(F.broadcast(budgets))
        # Fullest children last: the level at which the budget runs out is the
        # highest of those found with all earlier children full.
        order = Window.partitionBy(*above).orderBy(F.col("room") / F.col("weight"), F.col(keys[-1]))
        full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        level = F.max("level").over(Window.partitionBy(*above))
        budgets = (nodes.withColumn("level", (F.col("budget") - full) / open_weight)
                   .withColumn("budget", F.least("room", F.greatest(F.lit(0.0), F.col("weight") * level)))
                   .select(*keys, "budget"))
    return (leaves.select(*LEVELS, "supply").join(budgets, list(LEVELS), "left")
            .withColumn("budget", F.coalesce(F.floor(F.col("budget") + 1e-6), F.lit(0)).cast("bigint")))


def _cut(rows: DataFrame, digit: str) -> DataFrame:
    """Per leaf, the digit value at which ``rest`` tokens are reached, and the
    rest within it."""
    sums = rows.groupBy("leaf", digit, "rest").agg(F.sum("tokens").alias("n"))
    order = Window.partitionBy("leaf").orderBy(digit).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0)))
    return (sums.where("before < rest AND rest <= before + n")
            .select("leaf", F.col(digit).alias(f"cut_{digit}"), (F.col("rest") - F.col("before")).alias("rest")))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, share: float = 0.8,
                epochs: int = 4, seed: int = 1) -> DataFrame:
    """Select documents of ``docs`` (doc_id, text, lang, source; other columns
    are ignored) so that their tokens follow the target weights.

    Returns a row for each document and epoch that it is used in: ``doc_id``,
    ``domain``, ``language``, ``origin``, ``epoch``, ``tokens`` and ``taken``
    (fewer than ``tokens`` only for the document at which a leaf's budget ends).
    ``weights`` names nodes by path (``web``, ``web/en``, ``web/en/src1``); others
    weigh 1, and a weight of 0 leaves a node out. Null languages and sources form
    nodes named ``""``. Texts without words take no tokens and go along with
    their neighbours in the random order. Repeated rows count as often as they
    occur; an empty table gives an empty result.
    """
    name = {"domain": source_domain(F.col("source")), "language": F.col("lang"), "origin": F.col("source")}
    rows = written(docs.select("doc_id", *(F.coalesce(c, F.lit("")).alias(k) for k, c in name.items()),
                               word_count(F.col("text")).alias("tokens")), "leaf-rows")
    leaves = leaf_budgets(rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("supply")), weights or {}, share, epochs)
    leaves = written(leaves.where("budget > 0")
                     .withColumn("whole", F.expr("budget div supply"))
                     .withColumn("rest", F.expr("budget % supply"))
                     .withColumn("leaf", F.xxhash64(*LEVELS)), "leaf-budgets")
    rows = lookup(rows, leaves.drop("budget", "supply"), list(LEVELS), how="inner", row_bytes=128)
    out = ["doc_id", *LEVELS, "epoch", "tokens", "taken"]
    whole = (rows.where("whole > 0").withColumn("epoch", F.explode(F.expr("sequence(0, int(whole) - 1)")))
             .withColumn("taken", F.col("tokens")).select(out))
    # The pass that the budget ends in: find the cut by two digits of the random
    # order, then rank only the documents at the cut.
    key = F.xxhash64(F.lit(seed), "whole", "doc_id")
    last = (rows.where("rest > 0").withColumn("key", key)
            .withColumn("first", F.pmod("key", F.lit(DIGIT)).cast("int"))
            .withColumn("second", F.pmod(F.shiftright("key", 8), F.lit(DIGIT)).cast("int"))
            .withColumn("epoch", F.col("whole").cast("int")))
    one = written(_cut(last, "first"), "first-cut")
    last = lookup(last.drop("rest"), one, "leaf", how="inner", row_bytes=32)
    two = written(_cut(last.where("first = cut_first"), "second"), "second-cut")
    last = lookup(last.drop("rest"), two, "leaf", how="inner", row_bytes=32)
    inside = F.expr("first < cut_first OR first = cut_first AND second < cut_second")
    order = Window.partitionBy("leaf").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    edge = (last.where("first = cut_first AND second = cut_second")
            .withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0))).where("before < rest")
            .withColumn("taken", F.least("tokens", F.col("rest") - F.col("before"))))
    return whole.union(last.where(inside).withColumn("taken", F.col("tokens")).select(out)).union(edge.select(out))
