"""Re-delivery handling: exact repeats and conflicting rows.

Both operators aggregate, so Spark combines copies map-side before the
shuffle; a single row re-delivered a billion times costs one partial
aggregate per task, not a hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once."""
    return df.dropDuplicates()


def split_conflicts(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (clean, conflicting) by ``keys``.

    A key is clean when all of its rows are exact copies; it yields that one
    row.  A key whose rows differ anywhere outside ``keys`` is conflicting and
    all of its distinct rows are returned in the second frame, for quarantine.
    NULLs compare equal to NULLs here.  One shuffle on ``keys``.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    if not values:
        return df.dropDuplicates(), df.limit(0)
    row = F.struct(*values)
    per_key = df.groupBy(*keys).agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    same = F.col("__lo").eqNullSafe(F.col("__hi"))
    clean = per_key.filter(same).select(*keys, "__lo.*").select(*df.columns)
    bad_keys = per_key.filter(~same).select(*keys)
    conflicts = df.join(bad_keys, _null_safe_on(df, bad_keys, keys), "left_semi").dropDuplicates()
    return clean, conflicts


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
