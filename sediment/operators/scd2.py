"""Type-2 slowly changing dimensions: apply a batch, classify its changes.

Parquet has no ``MERGE``, so a load reads the dimension snapshot, computes
the next one and writes it to a new folder.  The plan per batch:

1. reduce the batch to one row per key; keys sent with differing rows are
   quarantined (an aggregate, combined map-side, no window);
2. take each key's current version with an aggregate (``max`` of a struct
   ordered by the version order), never a sort of the whole dimension;
3. left-join the batch to those current versions on the key and classify;
4. close the superseded versions by a join on their unique surrogate or
   end key, of the open versions only -- the closed history is carried
   through without a shuffle, and the set to close is one row per changed
   key, so adaptive execution broadcasts it when it is small;
5. union the added versions.

New surrogate keys follow the highest one without a gap (``dense_numbers``).

``apply_effective_rows`` applies any number of pending batches in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sediment.operators.graph import dense_numbers
from sediment.operators.runs import first_of_runs
from sediment.operators.scan import Scan, ordered_scan

NEW, CHANGED, UNCHANGED, REJECTED = "new", "changed", "unchanged", "rejected"


@dataclass(frozen=True)
class Dimension:
    """Column roles of a type-2 dimension table."""

    key: str
    tracked: tuple[str, ...]
    valid_from: str
    valid_to: str
    open_end: str
    version_order: tuple[str, ...]


def _tracked_struct(tracked: Sequence[str], prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in tracked])


def current_versions(dim: DataFrame, spec: Dimension) -> DataFrame:
    """Each key's current version (greatest ``version_order``) as ``__cur``."""
    cols = list(dict.fromkeys([*spec.version_order, *dim.columns]))
    best = F.max(F.struct(*[F.col(c) for c in cols])).alias("__cur")
    return dim.filter(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(best)


def classify(batch: DataFrame, dim: DataFrame, spec: Dimension, compare: Column | None = None) -> DataFrame:
    """The batch (one row per key) with ``__cur`` (the current version or
    NULL) and ``change``: ``new`` for a key without rows, ``unchanged`` when
    the current version is open and equal, else ``changed``.  ``compare``
    says when batch and version are equal; by default the tracked columns,
    NULL equal to NULL."""
    cur = current_versions(dim, spec)
    j = batch.join(cur, spec.key, "left")
    if compare is None:
        compare = _tracked_struct(spec.tracked).eqNullSafe(_tracked_struct(spec.tracked, "__cur."))
    compare = F.coalesce(compare, F.lit(False))
    is_open = F.col(f"__cur.{spec.valid_to}") == F.lit(spec.open_end).cast(j.schema["__cur"].dataType[spec.valid_to].dataType)
    change = (
        F.when(F.col("__cur").isNull(), F.lit(NEW))
        .when(is_open & compare, F.lit(UNCHANGED))
        .otherwise(F.lit(CHANGED))
    )
    return j.withColumn("change", change).withColumn("__close", F.col("__cur").isNotNull() & is_open & ~compare)


def close_versions(dim: DataFrame, closing: DataFrame, match: Sequence[str], spec: Dimension, end: Column) -> DataFrame:
    """``dim`` with ``valid_to`` set to ``end`` on the rows matching
    ``closing`` (one row per version to close) on the ``match`` columns.

    Only open versions can be closed, so the closed history passes through
    untouched -- it is read and written again but never shuffled -- and only
    the open versions are joined to ``closing``.
    """
    open_end = F.lit(spec.open_end).cast(dim.schema[spec.valid_to].dataType)
    is_open = F.coalesce(F.col(spec.valid_to) == open_end, F.lit(False))
    history = dim.filter(~is_open)
    marks = closing.select(*match).withColumn("__closing", F.lit(True))
    j = dim.filter(is_open).join(marks, list(match), "left")
    vt = F.when(F.col("__closing"), end).otherwise(F.col(spec.valid_to)).alias(spec.valid_to)
    current = j.select(*[vt if c == spec.valid_to else F.col(c) for c in dim.columns])
    return history.unionByName(current)


def apply_effective_rows(dim: DataFrame, rows: DataFrame, spec: Dimension, surrogate: str) -> DataFrame:
    """``dim`` after all batches in ``rows``, each effective at its own time.

    ``rows`` has the key, the tracked columns and ``valid_from``, the time from
    which they hold, one row per key and time.  The result is that of applying
    the batches in order: a row equal to the version before it adds nothing,
    any other closes it one second earlier.  Surrogate keys of added versions
    follow the highest one by time, then key.  A row effective before its
    key's open version starts, or at that moment with other values, raises a
    ``ValueError``.
    """
    start, end, order = spec.valid_from, spec.valid_to, [spec.valid_from, "__added"]
    open_end = F.lit(spec.open_end).cast(dim.schema[end].dataType)
    is_open = F.coalesce(F.col(end) == open_end, F.lit(False))
    columns = [spec.key, *spec.tracked, start]
    opened = dim.filter(is_open)
    current = opened.select(spec.key, F.col(start).alias("__start"), _tracked_struct(spec.tracked).alias("__values"))
    early = rows.join(current, spec.key).filter(
        (F.col(start) < F.col("__start"))
        | ((F.col(start) == F.col("__start")) & ~_tracked_struct(spec.tracked).eqNullSafe(F.col("__values")))
    )
    if not early.isEmpty():
        raise ValueError("a batch takes effect before the start of an open version")

    # A key has one row a batch beside its open version: no key is crowded.
    line = opened.select(*columns, surrogate, F.lit(False).alias("__added")).unionByName(
        rows.select(*columns, F.lit(None).cast("bigint").alias(surrogate), F.lit(True).alias("__added"))
    )
    kept = first_of_runs(line, [spec.key], order, _tracked_struct(spec.tracked))
    closed = ordered_scan(kept, [spec.key], order, [Scan("next", F.col(start), "__next")]).withColumn(
        end, F.coalesce(F.col("__next") - F.expr("INTERVAL 1 SECOND"), open_end)
    )
    top = dim.agg(F.max(surrogate)).first()[0] or 0
    added = closed.filter("__added").withColumn("__order", F.struct(start, spec.key))
    numbered = dense_numbers(added, "__order", "__number").withColumn(
        surrogate, (F.lit(top) + F.col("__number")).cast("bigint")
    )
    parts = [dim.filter(~is_open), closed.filter("NOT __added"), numbered]
    return parts[0].unionByName(parts[1].select(dim.columns)).unionByName(parts[2].select(dim.columns))
