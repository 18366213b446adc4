"""Many-to-one lookup joins with a checked broadcast.

A lookup side is broadcast only when its row count, times an estimated row
width, is under a byte budget. Beyond that the join is left to Spark's
sort-merge join, which adaptive execution can still turn into a broadcast at
run time or split when one key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelab.session import shared_dir

# Budget for an explicitly broadcast lookup side, in bytes.
BROADCAST_BYTES = 64 * 1024 * 1024


def fits_broadcast(rows: int, row_bytes: int, budget: int = BROADCAST_BYTES) -> bool:
    """True when ``rows`` of ``row_bytes`` each fit the broadcast budget."""
    return rows * row_bytes <= budget


def settled(table: DataFrame) -> DataFrame:
    """``table`` computed once, in the checkpoint folder.

    A join to an aggregate reuses the aggregate's shuffle, and adaptive execution
    can't split a hot key there. It can when the table is read as it is.
    """
    shared_dir(table.sparkSession)
    return table.checkpoint()


def lookup(facts: DataFrame, table: DataFrame, condition: Column | str | list[str], *,
           how: str = "left", table_rows: int | None = None, row_bytes: int = 64,
           budget: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``facts`` to a lookup ``table``; broadcast it only if it is small.

    ``table_rows`` is the table's known size; when absent it is counted, so
    pass it for tables that are expensive to recompute.
    """
    rows = table.count() if table_rows is None else table_rows
    side = F.broadcast(table) if fits_broadcast(rows, row_bytes, budget) else table
    return facts.join(side, condition, how)
