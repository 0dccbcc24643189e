"""Merging any number of change logs of one entity into one history.

Each log notes, on some dates, new values of its own attributes.  ``per_date``
lines the logs up, one row per key and date; ``history`` fills every attribute
forward and closes each row on the day before the next.  The maxima of
``per_date`` may be taken in parts and merged again, so a stream can keep them
as its state.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sediment.operators.scan import Scan, ordered_scan

OPEN_DATE = "9999-12-31"


def per_date(logs: Sequence[DataFrame], key: str, date: str, attributes: Sequence[str]) -> DataFrame:
    """One row per key and date of any of ``logs``, with the greatest non-NULL
    value noted for each attribute then.  A log may lack some attributes; an
    attribute may occur in several logs.  Rows with a NULL key or date go."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), logs)
    known = rows.filter(F.col(key).isNotNull() & F.col(date).isNotNull())
    return known.groupBy(key, date).agg(*[F.max(a).alias(a) for a in attributes])


def history(dates: DataFrame, key: str, date: str, attributes: Sequence[str]) -> DataFrame:
    """``(key, start_dt, end_dt, *attributes)`` from the rows of ``per_date``:
    what each attribute was from that date to the day before the key's next.

    A key has one row a date, so the calendar bounds its rows."""
    noted = dates.select(key, date, *[F.col(a).alias(f"__{a}") for a in attributes])
    scans = [Scan("carry", F.col(f"__{a}"), a) for a in attributes] + [Scan("next", F.col(date), "__next")]
    end = F.coalesce(F.date_sub("__next", 1), F.lit(OPEN_DATE).cast("date"))
    return ordered_scan(noted, [key], [date], scans).select(
        key, F.col(date).alias("start_dt"), end.alias("end_dt"), *attributes
    )
