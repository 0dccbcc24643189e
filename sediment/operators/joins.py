"""Joins against small lookup tables with a checked broadcast.

A broadcast copies a table to every executor, so it is only safe for a
table whose size is known to be small.  ``join_small`` counts the lookup
side first (a cheap aggregate over a small table) and broadcasts it only
under the bound; beyond it the join is an ordinary shuffle join, which
adaptive execution may still turn into a broadcast from runtime sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup table is broadcast.
BROADCAST_MAX_ROWS = 100_000


def join_small(
    big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when it holds at
    most ``max_rows`` rows."""
    if small.limit(max_rows + 1).count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
