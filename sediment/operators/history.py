"""Validity histories: joining two of them, checking them, finding their gaps.

A *history* holds versions ``(key, side, start, end, value)`` with inclusive
bounds at one-second grain.  Joining two histories cuts the timeline of each
key at a set of instants and looks up, at every cut, the version of each side
that contains it.

The lookup is a sweep, not a range join: the versions and the cuts of a key
and side are merged into one stream ordered by time, and each cut carries the
latest version started before it (a bucketed ``carry`` scan, so a hot key is
spread over many tasks).  When versions never overlap, that version is the
answer if it still covers the cut and otherwise nothing does.  Overlapping
versions are rare; a cut whose latest version has ended while an earlier one
still runs is resolved exactly by an equi-join on aligned blocks of time
(``latest_covering``), whose cost does not grow with the number of overlaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sediment.operators.scan import Scan, ordered_scan, span_bucket, split_crowded

ONE_SECOND = "INTERVAL 1 SECOND"


def _ts_bucket(c: str, days: int | None) -> Column | None:
    # Whole days of the zone-less value: never passes through a time zone.
    return None if days is None else span_bucket(c, days)


def _micros(c: str) -> str:
    """SQL for the microseconds from the start of year 1 to a zone-less timestamp."""
    day = f"datediff(CAST({c} AS DATE), DATE'0001-01-01') * 86400L"
    return f"(({day} + hour({c}) * 3600 + minute({c}) * 60) * 1000000L + CAST(extract(SECOND FROM {c}) * 1000000 AS BIGINT))"


# Blocks of 2^level microseconds, each level starting at a multiple of its
# length; the last level's single block holds all years up to 9999.
LEVELS = 60


def _blocks_of_versions(versions: DataFrame) -> DataFrame:
    """Each version ``(vs, ve)`` cut into the fewest aligned blocks that fill
    it exactly, two a level at most: rows with ``level`` and ``block``."""
    # At each level, lo is the first whole block not before the start and hi
    # the block after the last whole one.  An odd lo, or an odd hi, has a block
    # at its edge that no block of the next level can take in.
    edges = F.expr(f"""flatten(transform(sequence(0, {LEVELS - 1}), level -> array(
        named_struct('level', level, 'lo', shiftright(__from + shiftleft(1L, level) - 1, level),
                     'hi', shiftright(__until, level), 'left', true),
        named_struct('level', level, 'lo', shiftright(__from + shiftleft(1L, level) - 1, level),
                     'hi', shiftright(__until, level), 'left', false))))""")
    odd = F.expr("filter(__edges, e -> e.lo < e.hi AND (if(e.left, e.lo, e.hi) & 1) = 1)")
    return (
        versions.withColumn("__from", F.expr(_micros("vs"))).withColumn("__until", F.expr(_micros("ve") + " + 1"))
        .withColumn("__edges", edges).withColumn("__edge", F.explode(odd))
        .select("k", "s", "vs", "val", "ve", F.col("__edge.level").alias("level"),
                F.expr("if(__edge.left, __edge.lo, __edge.hi - 1)").alias("block"))
    )


def latest_covering(cuts: DataFrame, versions: DataFrame) -> DataFrame:
    """For every ``(k, s, cut)`` the covering version with the latest start,
    then the greatest value, as ``b``; cuts that none covers are left out.

    A version fills a few aligned blocks of time, and a cut lies in one block
    of every level.  Only the best version of a block is kept, so each cut
    meets at most one version a level however many overlap.
    """
    rank = F.struct("vs", F.col("val").isNotNull().alias("nn"), "val", "ve")
    best = _blocks_of_versions(versions).groupBy("k", "s", "level", "block").agg(F.max(rank).alias("b"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    probes = cuts.select("k", "s", "cut", F.expr(_micros("cut")).alias("__at"), levels)
    probes = probes.withColumn("block", F.expr("shiftright(__at, level)"))
    return probes.join(best, ["k", "s", "level", "block"]).groupBy("k", "s", "cut").agg(F.max("b").alias("b"))


def _version_order() -> list[Column]:
    # Later start wins; among equal starts the greater value (NULL lowest),
    # then the later end, so the carried version is the preferred one.
    return [F.col("t"), F.col("kind"), F.col("val").isNotNull(), F.col("val"), F.col("ve")]


def lookup_at_cuts(
    versions: DataFrame,
    cuts: DataFrame,
    key: str,
    side: str,
    start: str,
    end: str,
    value: str,
    days: int | None = 30,
) -> DataFrame:
    """For every cut ``(key, side, cut)`` the ``value`` of the version of that
    key and side with ``start <= cut <= end``; of several, the latest start,
    then the greatest value (NULL lowest).  Returns ``(key, side, cut, val,
    covered)``; ``covered`` is False when no version contains the cut."""
    v = versions.select(
        F.col(key).alias("k"), F.col(side).alias("s"), F.col(start).alias("t"), F.lit(0).alias("kind"),
        F.col(value).alias("val"), F.col(end).alias("ve"),
    )
    c = cuts.select(
        F.col(key).alias("k"), F.col(side).alias("s"), F.col("cut").alias("t"), F.lit(1).alias("kind"),
        F.lit(None).cast(v.schema["val"].dataType).alias("val"), F.lit(None).cast("timestamp_ntz").alias("ve"),
    )
    stream = v.unionByName(c)
    version = F.when(F.col("kind") == 0, F.struct(F.col("t").alias("vs"), "val", "ve"))
    scanned = ordered_scan(
        stream,
        ["k", "s"],
        _version_order(),
        [Scan("carry", version, "latest"), Scan("cummax_before", F.col("ve"), "reach")],
        bucket=_ts_bucket("t", days),
    ).filter(F.col("kind") == 1)
    covers = F.coalesce(F.col("latest.ve") >= F.col("t"), F.lit(False))
    ambiguous = ~covers & F.coalesce(F.col("reach") >= F.col("t"), F.lit(False))
    direct = scanned.filter(~ambiguous).select(
        "k", "s", F.col("t").alias("cut"), F.when(covers, F.col("latest.val")).alias("val"), covers.alias("covered")
    )

    # Versions that run into their successor are the only ones that can
    # cover a cut after a later version has ended.
    nxt = ordered_scan(
        v, ["k", "s"], _version_order(), [Scan("next", F.col("t"), "next_start")], bucket=_ts_bucket("t", days)
    )
    spill = nxt.filter(F.col("ve") >= F.col("next_start")).select(
        "k", "s", F.col("t").alias("vs"), "val", "ve"
    )
    amb = scanned.filter(ambiguous).select("k", "s", F.col("t").alias("cut"))
    resolved = latest_covering(amb, spill).select(
        "k", "s", "cut", F.col("b.val").alias("val"), F.lit(True).alias("covered")
    )
    out = direct.unionByName(resolved)
    return out.withColumnRenamed("k", key).withColumnRenamed("s", side)


def join_histories(
    spans: DataFrame,
    key: str,
    side: str,
    start: str,
    end: str,
    value: str,
    sides: Sequence[str],
    open_end: str,
    cut_after_ends: bool,
    last_end: str,
    names: Sequence[str],
    days: int | None = 30,
) -> DataFrame:
    """One timeline per key from the histories of ``sides``.

    The cuts of a key are the distinct starts of all sides and, with
    ``cut_after_ends``, one second after every end other than ``open_end``.
    Each cut becomes a row ``(key, start, end, *names)``: ``end`` is the next
    cut minus one second, or ``last_end`` for the last cut, and each name
    holds the value of its side's version containing the cut, or NULL.
    ``days`` is the length of the ranges that a crowded key is cut into; None
    says that no key is crowded.
    """
    def timeline(rows: DataFrame, cut: Column | None) -> DataFrame:
        return _timeline(rows, key, side, start, end, value, list(sides), open_end, cut_after_ends, last_end, names,
                         None if cut is None else days)

    return split_crowded(spans, [key], _ts_bucket(start, days), timeline)


def _timeline(
    spans: DataFrame,
    key: str,
    side: str,
    start: str,
    end: str,
    value: str,
    sides: list[str],
    open_end: str,
    cut_after_ends: bool,
    last_end: str,
    names: Sequence[str],
    days: int | None,
) -> DataFrame:
    rows = spans.filter(F.col(side).isin(sides)).dropDuplicates()
    cuts = rows.select(key, F.col(start).alias("cut"))
    if cut_after_ends:
        open_ts = F.lit(open_end).cast("timestamp_ntz")
        cuts = cuts.unionByName(
            rows.filter(F.col(end) != open_ts).select(key, (F.col(end) + F.expr(ONE_SECOND)).alias("cut"))
        )
    cuts = cuts.distinct()
    per_side = cuts.select(key, "cut", F.explode(F.array(*[F.lit(s) for s in sides])).alias(side))
    found = lookup_at_cuts(rows, per_side, key, side, start, end, value, days=days)

    ends = ordered_scan(
        cuts, [key], ["cut"], [Scan("next", F.col("cut"), "__next")], bucket=_ts_bucket("cut", days)
    ).select(
        key,
        "cut",
        F.coalesce(F.col("__next") - F.expr(ONE_SECOND), F.lit(last_end).cast("timestamp_ntz")).alias("__end"),
    )
    pivot = found.groupBy(key, "cut").agg(
        *[F.max(F.when(F.col(side) == s, F.col("val"))).alias(n) for s, n in zip(sides, names)]
    )
    return pivot.join(ends, [key, "cut"]).select(
        key, F.col("cut").alias(start), F.col("__end").alias(end), *names
    )


def overlap_problems(spans: DataFrame, keys: Sequence[str], start: str, end: str, days: int = 30) -> DataFrame:
    """``(keys..., problem)``: 'overlap' when two distinct versions of a key
    share a second, 'inverted' when a version ends before it starts."""
    keys = list(keys)
    rows = spans.dropDuplicates()
    inverted = rows.filter(F.col(end) < F.col(start)).select(*keys).distinct().withColumn("problem", F.lit("inverted"))
    valid = rows.filter(F.col(end) >= F.col(start))
    others = [c for c in rows.columns if c not in keys and c not in (start, end)]
    order = [F.col(start), F.col(end), *[F.col(c) for c in others]]
    scanned = ordered_scan(
        valid, keys, order, [Scan("cummax_before", F.col(end), "__reach")], bucket=_ts_bucket(start, days)
    )
    overlap = (
        scanned.filter(F.col("__reach") >= F.col(start)).select(*keys).distinct().withColumn("problem", F.lit("overlap"))
    )
    return inverted.unionByName(overlap)


def coverage_gaps(spans: DataFrame, keys: Sequence[str], start: str, end: str, days: int = 30) -> DataFrame:
    """``(keys..., gap_start, gap_end)``: each maximal stretch of seconds
    between a key's earliest start and latest end that no version covers."""
    keys = list(keys)
    one = F.expr(ONE_SECOND)
    valid = spans.filter(F.col(end) >= F.col(start)).select(*keys, start, end).distinct()
    scanned = ordered_scan(
        valid, keys, [F.col(start), F.col(end)], [Scan("cummax_before", F.col(end), "__reach")],
        bucket=_ts_bucket(start, days),
    )
    inner = scanned.filter(F.col(start) > F.col("__reach") + one).select(
        *keys, (F.col("__reach") + one).alias("gap_start"), (F.col(start) - one).alias("gap_end")
    )
    # The span of a key is taken over all of its versions, inverted ones too;
    # the stretches before its first and after its last covering version.
    span = spans.groupBy(*keys).agg(F.min(start).alias("lo"), F.max(end).alias("hi"))
    cover = valid.groupBy(*keys).agg(F.min(start).alias("clo"), F.max(end).alias("chi"))
    edges = span.join(cover, keys, "left")
    head = edges.filter(F.col("clo").isNull() & (F.col("lo") <= F.col("hi"))).select(
        *keys, F.col("lo").alias("gap_start"), F.col("hi").alias("gap_end")
    )
    before = edges.filter(F.col("lo") < F.col("clo")).select(
        *keys, F.col("lo").alias("gap_start"), (F.col("clo") - one).alias("gap_end")
    )
    after = edges.filter(F.col("hi") > F.col("chi")).select(
        *keys, (F.col("chi") + one).alias("gap_start"), F.col("hi").alias("gap_end")
    )
    return inner.unionByName(head).unionByName(before).unionByName(after)
