"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelab.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (a, b); linked ids share a root.

    In each round every vertex joins its first neighbour in a scrambled order,
    links are redrawn between the joined vertices, and inner links vanish. The
    scrambled order shrinks chains as well as stars by a constant factor, so
    the rounds are few. Nulls and self-links are ignored.
    """
    links = links.select("a", "b").where("a <> b")
    rounds = []
    while True:
        both = links.union(links.select("b", "a"))
        order = F.struct(F.xxhash64("b").alias("key"), F.col("b").alias("to"))
        self_order = F.struct(F.xxhash64("a").alias("key"), F.col("a").alias("to"))
        steps = written(both.groupBy("a").agg(F.min(order).alias("m"))
                        .select(F.col("a").alias("id"), F.least("m", self_order)["to"].alias("root")), "steps")
        rounds.append(steps)
        links = written(
            links.join(steps.toDF("a", "ra"), "a").join(steps.toDF("b", "rb"), "b").where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
        if links.isEmpty():
            break
    roots = rounds[0]
    for steps in rounds[1:]:
        roots = (roots.join(steps.toDF("root", "next"), "root", "left")
                 .select("id", F.coalesce("next", "root").alias("root")))
    return written(roots, "roots")
