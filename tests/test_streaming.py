"""Streaming jobs agree with their batch jobs, also across a restart."""

import pytest
from pyspark.sql import functions as F

from sediment.plans import changes, customers, sites, subscriptions
from sediment.sources.tables import read_table
from sediment.streaming import jobs
from tests.oracle import assert_same


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_change_log_collapse(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    got = jobs.streaming_change_log_collapse(spark, base, out=str(tmp_path / "s"))
    assert_same(got, rows(changes.collapse_change_runs(spark, base)))


def not_late(spark, base, tmp_path):
    raw = sites.site_hours(spark, base).filter(~jobs.is_late())
    folder = tmp_path / "on_time"
    raw.write.parquet(str(folder / "site_hours.parquet"))
    sites.site_rules(spark, base).write.parquet(str(folder / "site_rules.parquet"))
    return str(folder)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_activity_streams(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    on_time = not_late(spark, base, tmp_path)
    flags = jobs.streaming_fraud_flags(spark, base, out=str(tmp_path / "f"))
    assert_same(flags, rows(sites.fraud_flags(spark, on_time)))
    totals = jobs.streaming_hourly_site_totals(spark, base, out=str(tmp_path / "t"))
    raw = sites.site_hours(spark, on_time).dropDuplicates()
    want = raw.groupBy("site", F.date_trunc("hour", "ts_hour").cast("timestamp_ntz").alias("ts_hour")).agg(
        F.coalesce(F.sum("num_of_events"), F.lit(0)).cast("bigint"), F.countDistinct("user_id"))
    assert_same(totals, rows(want))


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_referral_and_dimension_streams(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    labels = jobs.streaming_referral_components(spark, base, out=str(tmp_path / "r"))
    assert_same(labels, rows(subscriptions.referral_component_labels(spark, base)))
    dim = jobs.streaming_scd2_customers(spark, base, out=str(tmp_path / "d"))
    want = customers.scd2_load_customers(spark, base, out=str(tmp_path / "b"))
    assert_same(dim, rows(want))


def test_restart_with_more_files(spark, sf, tmp_path):
    """Stop after part of the log, then restart with the rest."""
    src = tmp_path / "src"
    log = changes.changes(spark, sf)
    cut = log.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY change_seq)")).first()[0]
    table = src / "row_changes.parquet"
    log.filter(F.col("change_seq") <= cut).coalesce(1).write.parquet(str(table))
    out = str(tmp_path / "s")
    first = jobs.streaming_change_log_collapse(spark, str(src), out=out)
    assert first.count() > 0
    log.filter(F.col("change_seq") > cut).coalesce(1).write.mode("append").parquet(str(table))
    again = jobs.streaming_change_log_collapse(spark, str(src), out=out)
    assert_same(again, rows(changes.collapse_change_runs(spark, sf)))


def test_fraud_flags_across_many_batches(spark, sf, tmp_path):
    """Rows arrive in four loads by arrival time, with a restart after each."""
    src = tmp_path / "src"
    raw = sites.site_hours(spark, sf)
    cuts = ["2025-01-20 00:00:00", "2025-02-15 07:30:00", "2025-03-10 12:00:00"]
    bounds = [None, *cuts, None]
    sites.site_rules(spark, sf).write.parquet(str(src / "site_rules.parquet"))
    out = str(tmp_path / "f")
    for lo, hi in zip(bounds, bounds[1:]):
        part = raw
        if lo is not None:
            part = part.filter(F.col("loaded_at") > F.lit(lo).cast("timestamp_ntz"))
        if hi is not None:
            part = part.filter(F.col("loaded_at") <= F.lit(hi).cast("timestamp_ntz"))
        part.coalesce(1).write.mode("append").parquet(str(src / "site_hours.parquet"))
        got = jobs.streaming_fraud_flags(spark, str(src), out=out)
    on_time = not_late(spark, sf, tmp_path)
    assert_same(got, rows(sites.fraud_flags(spark, on_time)))


def load_in_parts(parts, table, folder):
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(str(folder / f"{table}.parquet"))
        yield


def test_referral_labels_across_batches(spark, sf, tmp_path):
    src = tmp_path / "src"
    subs = subscriptions.subscriptions(spark, sf)
    # Three loads split by a hash of the record, so later loads join components built earlier.
    parts = [subs.filter(F.abs(F.xxhash64("sub_id")) % 3 == i) for i in range(3)]
    out = str(tmp_path / "r")
    for _ in load_in_parts(parts, "subscriptions", src):
        got = jobs.streaming_referral_components(spark, str(src), out=out)
    assert_same(got, rows(subscriptions.referral_component_labels(spark, sf)))


def test_dimension_stream_applies_each_batch_once(spark, sf, tmp_path):
    src = tmp_path / "src"
    customers.versions(spark, sf).write.parquet(str(src / "customer_versions.parquet"))
    feed = customers.feed(spark, sf)
    parts = [feed.filter(F.col("batch_no") == b) for b in (1, 2, 3)]
    out = str(tmp_path / "d")
    for _ in load_in_parts(parts, "customer_feed", src):
        got = jobs.streaming_scd2_customers(spark, str(src), out=out)
    want = customers.scd2_load_customers(spark, sf, out=str(tmp_path / "b"))
    assert_same(got, rows(want))


def test_hourly_totals_across_batches(spark, sf, tmp_path):
    src = tmp_path / "src"
    raw = sites.site_hours(spark, sf)
    cut = F.lit("2025-02-10 00:00:00").cast("timestamp_ntz")
    parts = [raw.filter(F.col("loaded_at") <= cut), raw.filter(F.col("loaded_at") > cut)]
    out = str(tmp_path / "t")
    for _ in load_in_parts(parts, "site_hours", src):
        got = jobs.streaming_hourly_site_totals(spark, str(src), out=out)
    on_time = sites.site_hours(spark, not_late(spark, sf, tmp_path)).dropDuplicates()
    want = on_time.groupBy("site", F.date_trunc("hour", "ts_hour").cast("timestamp_ntz").alias("ts_hour")).agg(
        F.coalesce(F.sum("num_of_events"), F.lit(0)).cast("bigint"), F.countDistinct("user_id"))
    assert_same(got, rows(want))


def test_change_log_files_in_any_order(spark, sf, tmp_path):
    """The later half of the log arrives first, then the earlier, then a part again."""
    table, out = tmp_path / "src" / "row_changes.parquet", str(tmp_path / "s")
    log = changes.changes(spark, sf)
    cut = log.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY change_seq)")).first()[0]
    for part in (log.filter(F.col("change_seq") > cut), log.filter(F.col("change_seq") <= cut), log.filter(F.col("change_seq") % 3 == 0)):
        part.coalesce(1).write.mode("append").parquet(str(table))
        got = jobs.streaming_change_log_collapse(spark, str(tmp_path / "src"), out=out)
    assert_same(got, rows(changes.collapse_change_runs(spark, sf)))


def test_dimension_stream_stopped_inside_a_batch(spark, sf, tmp_path):
    """The feed stops with half of its second batch delivered and goes on later."""
    src, out = tmp_path / "src", str(tmp_path / "d")
    customers.versions(spark, sf).write.parquet(str(src / "customer_versions.parquet"))
    feed = customers.feed(spark, sf)
    early = (F.col("batch_no") == 1) | ((F.col("batch_no") == 2) & (F.col("customer_id") % 2 == 0))
    for part in (feed.filter(early), feed.filter(~early)):
        part.coalesce(1).write.mode("append").parquet(str(src / "customer_feed.parquet"))
        got = jobs.streaming_scd2_customers(spark, str(src), out=out)
    keyless = lambda df: df.drop("surrogate_key")
    assert_same(keyless(got), rows(keyless(customers.scd2_load_customers(spark, sf, out=str(tmp_path / "b")))))


@pytest.mark.parametrize("job, table", [
    (jobs.streaming_fraud_flags, "site_hours"),
    (jobs.streaming_change_log_collapse, "row_changes"),
    (jobs.streaming_attribute_history, "attribute_log"),
    (jobs.streaming_hourly_site_totals, "site_hours"),
    (jobs.streaming_referral_components, "subscriptions"),
])
def test_waiting_files_are_one_micro_batch(spark, sf, tmp_path, job, table):
    """State is read and replaced once for a backlog, not once for each of its files."""
    for name in {table, "site_rules"}:
        read_table(spark, sf, name).repartition(3).write.parquet(str(tmp_path / "src" / f"{name}.parquet"))
    job(spark, str(tmp_path / "src"), out=str(tmp_path / "s"))
    assert [f.name for f in (tmp_path / "s" / "_checkpoint" / "commits").glob("[0-9]*")] == ["0"]
