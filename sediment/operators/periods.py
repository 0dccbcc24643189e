"""Active periods and missing stretches of a daily (or hourly) series.

A *period* is a maximal run of active positions of one key with no step
missing between them.  Positions are integers (day or hour numbers), so "no
step missing" is "exactly one more than the previous active position".  The
runs are found with the scans of :mod:`sediment.operators.scan`.  Positions are
unique per key, so the calendar bounds a key's rows; pass a bucket only where it
does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sediment.operators.runs import summarize_runs
from sediment.operators.scan import Scan, ordered_scan


def active_periods(
    positions: DataFrame,
    keys: Sequence[str],
    pos: str,
    bucket: Column | None = None,
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per unbroken run of ``pos`` values per key.

    ``positions`` holds one row per active key and position (aggregate the
    facts to that grain first); positions must be unique per key.  The result has the keys, ``first`` and
    ``last`` position, ``n`` rows and the extra ``aggs`` over the run's rows.
    """
    # Positions are unique per key, so within a run ``pos`` minus the running
    # row count is constant and changes at every missing step: one scan.
    counted = ordered_scan(positions, keys, [pos], [Scan("cumsum", F.lit(1), "__rank")], bucket=bucket)
    marked = counted.withColumn("__run", F.col(pos) - F.col("__rank"))
    return summarize_runs(marked, keys, pos, run_col="__run", extra=aggs)


def missing_stretches(positions: DataFrame, keys: Sequence[str], pos: str, bucket: Column | None = None) -> DataFrame:
    """Runs of absent positions between each key's first and last present one.

    ``positions`` holds one row per present key and position.  Each row is
    compared with the next present position; a jump of more than one leaves
    the stretch ``pos + 1 .. next - 1``.
    """
    nxt = ordered_scan(positions, keys, [pos], [Scan("next", F.col(pos), "__next")], bucket=bucket)
    return nxt.filter(F.col("__next") > F.col(pos) + 1).select(
        *keys,
        (F.col(pos) + 1).alias("gap_first"),
        (F.col("__next") - 1).alias("gap_last"),
    )


def round_half_away(total: str, count: str) -> Column:
    """``total / count`` (two integer columns, ``count`` positive) rounded to
    the nearest integer, halves away from zero, in exact integer arithmetic."""
    return F.expr(f"CAST(signum({total}) AS BIGINT) * ((abs({total}) * 2 + {count}) div ({count} * 2))")
