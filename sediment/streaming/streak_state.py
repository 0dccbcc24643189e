"""Activity streaks kept in Spark's state store.

Rows arrive in the order of ``loaded_at``, and those more than a day late are
left out before.  Once an arrival is two days past an hour, that hour is
settled: it is kept only as part of a streak's bounds and total.  Younger hours
keep their rows' digests, so that a row delivered again counts once.

Users and sites are kept in buckets by their hash, and a bucket's streaks are
worked out together, column by column.  A bucket that gets no rows isn't read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sediment.operators.scan import hour_number

SETTLED_HOURS = 48
# State entries of a stream, fixed when it first starts.  Choose so many that a
# bucket's streaks fit into a task with ease.
BUCKETS = 256
KEY = ["user_id", "site"]
SETTLED = [*KEY, "start", "end", "total"]
YOUNG = [*KEY, "digest", "hour", "events"]
STATE = ", ".join(f"{part}_{c} ARRAY<{'STRING' if c == 'site' else 'BIGINT'}>" for part, columns in (("settled", SETTLED), ("young", YOUNG)) for c in columns)
STREAK = "user_id BIGINT, site STRING, n_hours BIGINT, total_events BIGINT"


def joined(runs: pd.DataFrame) -> pd.DataFrame:
    """Runs of hours with those joined that touch, per user and site."""
    runs = runs.sort_values([*KEY, "start"], ignore_index=True)
    key = runs.groupby(KEY, sort=False).ngroup()
    reach = runs["end"].groupby(key).cummax().shift()
    opens = (key != key.shift()) | (runs["start"] > reach + 1)
    found = runs.groupby(opens.cumsum(), sort=False)
    return found.agg({"user_id": "first", "site": "first", "start": "min", "end": "max", "total": "sum", "fresh": "max"})


def extend_streaks(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in a bucket's new rows and give the streaks that they belong to."""
    rows = pd.concat(list(frames), ignore_index=True)
    held = state.get if state.exists else [[]] * (len(SETTLED) + len(YOUNG))
    settled = pd.DataFrame(dict(zip(SETTLED, held)))
    before = pd.DataFrame(dict(zip(YOUNG, held[len(SETTLED) :])))
    young = pd.concat([d for d in (before.assign(fresh=False), rows[YOUNG].assign(fresh=True)) if len(d)], ignore_index=True)
    young = young.drop_duplicates([*KEY, "digest"])
    hours = young.groupby([*KEY, "hour"], as_index=False, sort=False).agg(total=("events", "sum"), fresh=("fresh", "max"))
    hours = hours.rename(columns={"hour": "start"}).assign(end=lambda h: h["start"])
    runs = lambda some: pd.concat([d for d in (settled.assign(fresh=False), some) if len(d)] or [some], ignore_index=True)
    grown = joined(runs(hours))
    until = int(rows["arrived"].max()) - SETTLED_HOURS
    past = joined(runs(hours[hours["start"] < until]))
    young = young[young["hour"] >= until]
    state.update((*(past[c].tolist() for c in SETTLED), *(young[c].tolist() for c in YOUNG)))
    grown = grown[grown["fresh"]]
    if len(grown):
        yield grown.assign(n_hours=grown["end"] - grown["start"] + 1, total_events=grown["total"])[[*KEY, "n_hours", "total_events"]]


def streaming_streaks(rows: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``(user_id, site, n_hours, total_events)`` of every streak that a
    micro-batch of the stream ``rows`` begins or extends."""
    counted = rows.filter("num_of_events IS NOT NULL").select(
        F.pmod(F.xxhash64(*KEY), F.lit(buckets)).alias("bucket"),
        *KEY,
        F.xxhash64("ts_hour", "loaded_at", "num_of_events").alias("digest"),
        hour_number("ts_hour").cast("bigint").alias("hour"),
        F.col("num_of_events").cast("bigint").alias("events"),
        hour_number("loaded_at").cast("bigint").alias("arrived"),
    )
    return counted.groupBy("bucket").applyInPandasWithState(extend_streaks, STREAK, STATE, "append", GroupStateTimeout.NoTimeout)
