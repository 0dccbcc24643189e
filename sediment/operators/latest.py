"""Latest row per key, in its several flavours.

All of them are aggregations rather than ``row_number`` windows: an aggregate
runs partially on the map side, so a key holding a third of the rows is
reduced to one candidate per task before the shuffle, while a window would
sort all of that key's rows in a single task.

Ordering follows Spark's struct order, in which NULL sorts below every value,
so "NULL order values lose" comes for free.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (a list of columns,
    compared left to right, NULL lowest).  Make ``order`` unique per key for a
    deterministic answer.  NULL keys form one group."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, "__best.*").select(*df.columns)


def latest_with_ties(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Every row whose ``order`` equals its key's greatest non-NULL ``order``.
    A key whose ``order`` is NULL throughout returns all of its rows."""
    keys = list(keys)
    tops = df.groupBy(*keys).agg(F.max(order).alias("__top"))
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(tops[k])
        cond = c if cond is None else cond & c
    cond = cond & df[order].eqNullSafe(tops["__top"])
    return df.join(tops, cond, "left_semi")


def latest_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, each column's value from the latest row (by ``order``) where
    that column and the order are known, plus the greatest ``order[0]``."""
    keys, order = list(keys), list(order)
    known_order = F.struct(*order)
    order_known = None
    for o in order[:1]:
        order_known = F.col(o).isNotNull()
    aggs = [F.max(order[0]).alias(f"latest_{order[0]}")]
    for c in columns:
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull() & order_known, known_order)).alias(c))
    return df.groupBy(*keys).agg(*aggs)


def min_on_latest(df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Per key, the greatest ``order`` (NULL only when all are NULL) and the
    smallest non-NULL ``value`` among the rows tied on it.  One aggregate:
    ``bitwise_not`` reverses the value order without overflow."""
    keys = list(keys)
    v = F.col(value)
    best = F.max(F.struct(F.col(order).alias("o"), v.isNotNull().alias("k"), F.bitwise_not(v).alias("nv")))
    return df.groupBy(*keys).agg(best.alias("__b")).select(
        *keys, F.col("__b.o").alias(order), F.bitwise_not(F.col("__b.nv")).alias(f"min_{value}")
    )


def aggregate_latest(df: DataFrame, keys: Sequence[str], order: str, aggregates: Sequence[Column]) -> DataFrame:
    """Per key, the greatest ``order`` (NULL only when all are NULL) and any
    aggregates over the rows that have it.  Rows are first combined by key and
    order, so a large key is never one task's work."""
    keys = list(keys)
    each = df.groupBy(*keys, order).agg(*aggregates)
    values = [c for c in each.columns if c not in keys]
    return each.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(order)).alias("__latest")).select(*keys, "__latest.*")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, place: str = "pos") -> DataFrame:
    """The first ``k`` rows of each key in ``order``, numbered from 1 in
    ``place``.  Spark keeps ``k`` rows a key and task before it shuffles."""
    turn = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(place, turn).filter(F.col(place) <= k)


def unbeaten(df: DataFrame, keys: Sequence[str], high: str, low: str) -> DataFrame:
    """Rows that no other row of their key beats: none has ``high`` as high and
    ``low`` as low and is better in one of them.  Rows with a NULL in either
    take no part; equal rows stand or fall together.

    A row must have the lowest ``low`` of its ``high``, and one lower than every
    higher ``high`` has.  Only these minima, one per key and ``high``, are put in
    order; the rows themselves are not."""
    keys = list(keys)
    known = df.filter(F.col(high).isNotNull() & F.col(low).isNotNull())
    above = Window.partitionBy(*keys).orderBy(F.desc(high)).rowsBetween(Window.unboundedPreceding, -1)
    front = known.groupBy(*keys, high).agg(F.min(low).alias(low)).withColumn("__above", F.min(low).over(above))
    return known.join(front.filter(F.col("__above").isNull() | (F.col(low) < F.col("__above"))).drop("__above"), [*keys, high, low], "left_semi")
