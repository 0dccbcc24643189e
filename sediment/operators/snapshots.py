"""Differences between two states of one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """``(key, change, old, new)`` for every key whose rows differ: ``added``,
    ``removed`` or ``changed``, with the values of either side as structs, NULL
    where a side lacks the key.

    Keys are unique on each side; NULL is a key, and NULL equals NULL.  Both
    sides meet in one aggregate, so rows move once and are never joined."""
    sides = [df.select(key, F.struct(*values).alias("row"), F.lit(side).alias("side")) for side, df in (("old", old), ("new", new))]
    of = lambda side: F.max(F.when(F.col("side") == side, F.col("row"))).alias(side)
    both = sides[0].unionByName(sides[1]).groupBy(key).agg(of("old"), of("new"))
    change = F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("changed"))
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(key, change.alias("change"), "old", "new")
