"""Ordered scans that survive hot keys.

Most operators in this package need, for each row, something about the rows
before or after it within a key: the previous row's values (``lag``), the
next row's (``lead``), the last non-NULL value so far, or a running total.
A plain ``Window.partitionBy(keys)`` computes these with one shuffle, in one
task per key.  That is right for ordinary keys, but a key holding a third of
the data would pin a third of the work on one core.

``split_crowded`` therefore counts the rows of each key (an aggregate over the
key columns alone).  Keys up to ``spark.sediment.rowsPerKey`` rows get the
plain window.  Only the keys beyond it are cut into *buckets*: contiguous
ranges of the order, given by a caller's expression that never decreases along
the order (for example the day of a date).  Each bucket is scanned on its own;
a one-row-per-bucket summary (the bucket's last row, first row, last non-NULL
value, total or maximum) is scanned per key, and the carried values are joined
back to the bucket rows.  Both ways give the single-window answer exactly.

Where rows are unique per key and day or hour, the calendar bounds the rows of
a key, and callers leave the bucket out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sediment.session import work_dir
from sediment.sources.sinks import write_snapshot

# Most rows of one key that a single task scans; the session setting overrides it.
ROWS_PER_KEY_CONF = "spark.sediment.rowsPerKey"
ROWS_PER_KEY = 5_000_000

U = Window.unboundedPreceding

# Scan kinds and what they compute for each row, in key order:
#   prev          value of the previous row (NULL for the first row)
#   next          value of the next row (NULL for the last row)
#   carry         last non-NULL value up to and including this row
#   carry_before  last non-NULL value strictly before this row
#   cumsum        running sum up to and including this row
#   cummax_before maximum over the rows strictly before this row
KINDS = ("prev", "next", "carry", "carry_before", "cumsum", "cummax_before")


@dataclass(frozen=True)
class Scan:
    kind: str
    value: Column
    alias: str

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown scan kind {self.kind!r}")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _local(kind: str, v: Column, w) -> Column:
    if kind == "prev":
        return F.lag(v).over(w)
    if kind == "next":
        return F.lead(v).over(w)
    if kind == "carry":
        return F.last(v, True).over(w.rowsBetween(U, 0))
    if kind == "carry_before":
        return F.last(v, True).over(w.rowsBetween(U, -1))
    if kind == "cumsum":
        return F.sum(v).over(w.rowsBetween(U, 0))
    return F.max(v).over(w.rowsBetween(U, -1))


def split_crowded(
    df: DataFrame, keys: Sequence[str], bucket: Column | None, scan: Callable[[DataFrame, Column | None], DataFrame]
) -> DataFrame:
    """``scan(rows, bucket)`` over ``df``, with a bucket only for crowded keys.

    ``scan`` must treat every key on its own.  It gets all rows and no bucket
    when no key is crowded, which is the usual case; otherwise it runs once on
    the ordinary keys and once, bucketed, on the crowded ones.  Without a
    bucket, or without keys, nothing is counted.
    """
    if bucket is None or not keys:
        return scan(df, bucket)
    spark = df.sparkSession
    most = int(spark.conf.get(ROWS_PER_KEY_CONF, str(ROWS_PER_KEY)))
    # Structs keep NULL keys together and join them null-safely.
    key = F.struct(*keys).alias("__crowded_key")
    crowded = df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows")).filter(F.col("__rows") > most).select("__crowded_key")
    if crowded.isEmpty():
        return scan(df, None)
    # Written, so that Spark knows the size of the list and picks the join by it.
    crowded = write_snapshot(crowded, work_dir(spark, "crowded-keys"))
    keyed = df.select("*", key)
    ordinary = keyed.join(crowded, "__crowded_key", "left_anti").select(df.columns)
    heavy = keyed.join(crowded, "__crowded_key", "left_semi").select(df.columns)
    return scan(ordinary, None).unionByName(scan(heavy, bucket))


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    scans: Iterable[Scan],
    bucket: Column | None = None,
) -> DataFrame:
    """Add one column per ``Scan`` to ``df``.

    ``order`` must be ascending and total within a key (ties make ``prev`` and
    ``next`` arbitrary).  ``bucket`` must never decrease along ``order``; it
    cuts crowded keys only.  Leave it out when no key can be crowded; with no
    keys it is required.
    """
    scans = list(scans)
    return split_crowded(df, keys, bucket, lambda rows, cut: bucketed_scan(rows, keys, order, scans, cut))


def bucketed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    scans: Iterable[Scan],
    bucket: Column | None = None,
    keep_buckets: bool = False,
) -> DataFrame:
    """``ordered_scan`` with every key cut by ``bucket``, or none without one.

    ``keep_buckets`` keeps the internal key and bucket columns, so that a
    following scan over the same keys and bucket reuses the partitioning
    instead of shuffling the rows again; ``drop_buckets`` removes them.
    """
    scans = list(scans)
    keys = list(keys)
    order_cols = [_col(o) for o in order]
    if bucket is None:
        if not keys:
            raise ValueError("a scan without keys needs a bucket expression")
        w = Window.partitionBy(*keys).orderBy(*order_cols)
        return df.select("*", *[_local(s.kind, s.value, w).alias(s.alias) for s in scans])

    kcol = "__scan_key"
    bcol = "__scan_bucket"
    # A struct key keeps NULL keys together and joins them null-safely while
    # staying a plain equi-join key, so the bucket partitioning is reused.
    if kcol in df.columns and bcol in df.columns:
        base = df
    else:
        key_expr = F.struct(*keys) if keys else F.lit(0)
        base = df.withColumn(kcol, key_expr).withColumn(bcol, bucket)
    wb = Window.partitionBy(kcol, bcol).orderBy(*order_cols)
    order_key = F.struct(*order_cols)

    local_cols = []
    summary_aggs = []
    for i, s in enumerate(scans):
        local_cols.append(_local(s.kind, s.value, wb).alias(f"__scan_l{i}"))
        if s.kind == "prev":
            summary_aggs.append(F.max_by(s.value, order_key).alias(f"__scan_s{i}"))
        elif s.kind == "next":
            summary_aggs.append(F.min_by(s.value, order_key).alias(f"__scan_s{i}"))
        elif s.kind in ("carry", "carry_before"):
            summary_aggs.append(F.max_by(s.value, F.when(s.value.isNotNull(), order_key)).alias(f"__scan_s{i}"))
        elif s.kind == "cumsum":
            summary_aggs.append(F.sum(s.value).alias(f"__scan_s{i}"))
        else:
            summary_aggs.append(F.max(s.value).alias(f"__scan_s{i}"))
    need_first = any(s.kind == "prev" for s in scans)
    need_last = any(s.kind == "next" for s in scans)
    extra = []
    if need_first:
        extra.append((F.row_number().over(wb) == 1).alias("__scan_first"))
    if need_last:
        extra.append(F.lead(F.lit(1)).over(wb).isNull().alias("__scan_last"))
    scanned = base.select("*", *local_cols, *extra)

    # One row per key and bucket, then carried across the buckets of a key.
    # Aggregating the scanned rows (already clustered by key and bucket)
    # reuses their shuffle instead of reading the input a second time.
    summary = scanned.groupBy(kcol, bcol).agg(*summary_aggs)
    ws = Window.partitionBy(kcol).orderBy(bcol)
    carried = []
    for i, s in enumerate(scans):
        v = F.col(f"__scan_s{i}")
        if s.kind == "prev":
            c = F.lag(v).over(ws)
        elif s.kind == "next":
            c = F.lead(v).over(ws)
        elif s.kind in ("carry", "carry_before"):
            c = F.last(v, True).over(ws.rowsBetween(U, -1))
        elif s.kind == "cumsum":
            c = F.sum(v).over(ws.rowsBetween(U, -1))
        else:
            c = F.max(v).over(ws.rowsBetween(U, -1))
        carried.append(c.alias(f"__scan_c{i}"))
    summary = summary.select(kcol, bcol, *carried)

    joined = scanned.join(summary, [kcol, bcol], "left")
    outs = []
    for i, s in enumerate(scans):
        local, across = F.col(f"__scan_l{i}"), F.col(f"__scan_c{i}")
        if s.kind == "prev":
            v = F.when(F.col("__scan_first"), across).otherwise(local)
        elif s.kind == "next":
            v = F.when(F.col("__scan_last"), across).otherwise(local)
        elif s.kind in ("carry", "carry_before"):
            v = F.coalesce(local, across)
        elif s.kind == "cumsum":
            # A running sum over only NULLs is NULL, as in a plain window.
            v = F.when(across.isNotNull() | local.isNotNull(), F.coalesce(across, F.lit(0)) + F.coalesce(local, F.lit(0)))
        else:
            v = F.greatest(local, across)
        outs.append(v.alias(s.alias))
    kept = [c for c in df.columns if c not in (kcol, bcol)]
    if keep_buckets:
        kept += [kcol, bcol]
    return joined.select(*kept, *outs)


def drop_buckets(df: DataFrame) -> DataFrame:
    return df.drop("__scan_key", "__scan_bucket")


def day_number(c: str | Column) -> Column:
    """Days since 1970-01-01 of a date or zone-less timestamp, free of time zones."""
    return F.datediff(_col(c).cast("date"), F.lit("1970-01-01").cast("date"))


def hour_number(c: str | Column) -> Column:
    """Hours since 1970-01-01 00:00 of a zone-less timestamp, free of time zones."""
    return day_number(c).cast("long") * 24 + F.hour(_col(c))


def span_bucket(c: str | Column, days: int) -> Column:
    """Bucket of ``days``-long spans of a date or timestamp column."""
    return F.floor(day_number(c) / F.lit(days))


def number_bucket(c: str | Column, width: int) -> Column:
    """Bucket of ``width``-long ranges of an integer column."""
    return F.floor(_col(c) / F.lit(width))
