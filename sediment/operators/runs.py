"""Runs, islands and streaks.

A *run* is a maximal sequence of rows, adjacent in key order, that continue
each other: equal values, or an order value exactly one step after the
previous one (consecutive days, hours or ids).  Each row is compared with
its predecessor (a ``prev`` scan), and the order of the row that opened its
run is carried forward as the run's identity (a ``carry`` scan).  Grouping by
that identity summarises the runs.  No global row numbers are needed, so the
same code runs bucketed for hot or absent keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sediment.operators.scan import Scan, bucketed_scan, drop_buckets, ordered_scan, split_crowded


def mark_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] = (),
    step_of: Column | None = None,
    bucket: Column | None = None,
    null_breaks: bool = True,
    step: int = 1,
    run_col: str = "run_start",
) -> DataFrame:
    """Add ``run_col``: the order struct of the first row of each row's run.

    A row starts a new run when it is the first of its key, when any of
    ``values`` differs from the previous row's (NULL equal to NULL unless
    ``null_breaks``), or, with ``step_of`` (an integer position such as an
    hour number), when it is not 1 to ``step`` after the previous row.
    With ``null_breaks`` a row whose values contain a NULL belongs to no run
    and gets a NULL ``run_col``.
    """
    keys, order, values = list(keys), list(order), list(values)
    return split_crowded(
        df, keys, bucket,
        lambda rows, cut: _mark_runs(rows, keys, order, values, step_of, cut, null_breaks, step, run_col),
    )


def _mark_runs(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    step_of: Column | None,
    bucket: Column | None,
    null_breaks: bool,
    step: int,
    run_col: str,
) -> DataFrame:
    cur = F.struct(*[F.col(v) for v in values], *([step_of.alias("__step")] if step_of is not None else []))
    scanned = bucketed_scan(df, keys, order, [Scan("prev", cur, "__prev")], bucket=bucket, keep_buckets=True)
    starts = F.col("__prev").isNull()
    for v in values:
        if null_breaks:
            starts = starts | F.col(f"__prev.{v}").isNull() | (F.col(v) != F.col(f"__prev.{v}"))
        else:
            starts = starts | ~F.col(v).eqNullSafe(F.col(f"__prev.{v}"))
    if step_of is not None:
        before = F.col("__prev.__step")
        starts = starts | (step_of <= before) | (step_of > before + step)
    member = F.lit(True)
    if null_breaks:
        for v in values:
            member = member & F.col(v).isNotNull()
    opener = F.when(member & starts, F.struct(*[F.col(o) for o in order]))
    marked = bucketed_scan(
        scanned.withColumn("__open", opener), keys, order, [Scan("carry", F.col("__open"), "__carried")], bucket=bucket
    )
    if bucket is not None:
        marked = drop_buckets(marked)
    return marked.withColumn(run_col, F.when(member, F.col("__carried"))).drop("__prev", "__open", "__carried")


def first_of_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compare: Column,
    bucket: Column | None = None,
) -> DataFrame:
    """Keep the first row of each run of equal ``compare`` values (NULL equal
    to NULL): a row survives when it is its key's first row or ``compare``
    differs from the previous row's.  Only adjacent repeats go."""
    scanned = ordered_scan(df, keys, order, [Scan("prev", F.struct(compare.alias("v")), "__prev")], bucket=bucket)
    keep = F.col("__prev").isNull() | ~F.col("__prev.v").eqNullSafe(compare)
    return scanned.filter(keep).drop("__prev")


def summarize_runs(
    marked: DataFrame,
    keys: Sequence[str],
    order_col: str,
    values: Sequence[str] = (),
    run_col: str = "run_start",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per run: keys, values, first and last ``order_col`` and ``n``."""
    keys, values = list(keys), list(values)
    aggs = [
        F.min(order_col).alias("first"),
        F.max(order_col).alias("last"),
        F.count(F.lit(1)).alias("n"),
        *[F.first(v).alias(v) for v in values],
        *extra,
    ]
    return marked.filter(F.col(run_col).isNotNull()).groupBy(*keys, run_col).agg(*aggs).drop(run_col)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tracked: Sequence[str],
    blank_as_null: bool = False,
    bucket: Column | None = None,
) -> DataFrame:
    """Drop rows whose ``tracked`` values repeat the previous row's within a
    key (only adjacent repeats go: A, A, B, A keeps A, B, A).  NULL equals
    NULL; with ``blank_as_null`` an empty string equals NULL too.  Exact
    repeated rows count once; kept rows keep all their columns as stored."""
    parts = [F.nullif(F.col(c), F.lit("")) if blank_as_null else F.col(c) for c in tracked]
    compare = F.struct(*[p.alias(c) for p, c in zip(parts, tracked)])
    return split_crowded(
        df, keys, bucket, lambda rows, cut: first_of_runs(rows.dropDuplicates(), keys, order, compare, bucket=cut)
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], bucket: Column | None = None
) -> DataFrame:
    """Replace NULLs in ``columns`` with the last non-NULL value earlier in
    the key's order, in place.  Leading NULLs stay NULL; values never cross
    keys.  ``order`` should be total within a key."""
    scans = [Scan("carry", F.col(c), f"__fill_{i}") for i, c in enumerate(columns)]
    filled = ordered_scan(df, keys, order, scans, bucket=bucket)
    out = {c: F.col(f"__fill_{i}").alias(c) for i, c in enumerate(columns)}
    return filled.select(*[out.get(c, F.col(c)) for c in df.columns])


def find_runs(
    df: DataFrame,
    value: str,
    order: str,
    keys: Sequence[str] = (),
    min_length: int = 1,
    max_length: int | None = None,
    step: int | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Maximal runs of one non-NULL ``value`` in ``order`` (per key): keys,
    value, ``first`` and ``last`` order value and length ``n``, filtered to
    ``min_length <= n <= max_length``.  With ``step`` a gap in ``order``
    larger than ``step`` also breaks a run (consecutive ids or days)."""
    step_of = F.col(order).cast("long") if step else None
    marked = mark_runs(df, keys, [order], [value], step_of=step_of, bucket=bucket, step=step or 1)
    runs = summarize_runs(marked, keys, order, [value])
    keep = F.col("n") >= min_length
    if max_length is not None:
        keep = keep & (F.col("n") <= max_length)
    return runs.filter(keep)


def repeated_values(
    df: DataFrame, value: str, order: str, n: int, keys: Sequence[str] = (), step: int | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Distinct (keys, value) found on at least ``n`` adjacent rows; with
    ``step`` on ``n`` consecutive order values."""
    return find_runs(df, value, order, keys, min_length=n, step=step, bucket=bucket).select(*keys, value).distinct()
