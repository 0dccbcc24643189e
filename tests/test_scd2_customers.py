"""The customer load checked against a plain Python replay of the batches."""

import datetime as dt

import pytest

from sediment.plans import customers
from tests.oracle import duck_rows

OPEN = dt.datetime(9999, 12, 31, 23, 59, 59)


def replay(base):
    dim = [list(r) for r in duck_rows(
        "SELECT customer_id, name, phone_number, valid_from, valid_to, surrogate_key FROM customer_versions", base)]
    feed = duck_rows("SELECT DISTINCT batch_no, batch_ts, customer_id, name, phone_number FROM customer_feed", base)
    changes = []
    for b in sorted({r[0] for r in feed}):
        rows = [r for r in feed if r[0] == b]
        ts = rows[0][1]
        per = {}
        for r in rows:
            per.setdefault(r[2], set()).add((r[3], r[4]))
        for cid, vals in sorted(per.items()):
            if len(vals) > 1:
                continue
            name, phone = next(iter(vals))
            mine = [v for v in dim if v[0] == cid]
            cur = max(mine, key=lambda v: (v[3], v[5])) if mine else None
            if cur is not None and cur[4] == OPEN and (cur[1], cur[2]) == (name, phone):
                continue
            if cur is not None and cur[4] == OPEN:
                cur[4] = ts - dt.timedelta(seconds=1)
            changes.append((b, cid, name, phone, "changed" if mine else "new"))
            dim.append([cid, name, phone, ts, OPEN, None])
    return dim, changes


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_load_matches_replay(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    want_dim, want_changes = replay(base)
    out = str(tmp_path / "load")
    got = customers.scd2_load_customers(spark, base, out=out).collect()
    before = max(r[5] for r in duck_rows("SELECT * FROM customer_versions", base))
    added = [r for r in got if r.surrogate_key > before]
    assert len({r.surrogate_key for r in got}) == len(got)
    assert len(added) == sum(1 for v in want_dim if v[5] is None)
    strip = lambda rows: sorted((tuple(r[:5]) for r in rows), key=repr)
    assert strip(got) == strip(want_dim)
    got_changes = sorted((tuple(r) for r in customers.scd2_change_set_customers(spark, base).collect()), key=repr)
    assert got_changes == sorted(want_changes, key=repr)
    # Later batches get greater keys.
    by_start = sorted(added, key=lambda r: (r.valid_from, r.surrogate_key))
    assert [r.surrogate_key for r in by_start] == sorted(r.surrogate_key for r in added) or len(
        {r.valid_from for r in added}) <= 1


def test_restart_and_replay_change_nothing(spark, sf, tmp_path):
    out = str(tmp_path / "load")
    first = sorted((tuple(r) for r in customers.scd2_load_customers(spark, sf, out=out).collect()), key=repr)
    again = sorted((tuple(r) for r in customers.scd2_load_customers(spark, sf, out=out).collect()), key=repr)
    assert first == again
    fresh = sorted((tuple(r) for r in customers.scd2_load_customers(spark, sf, out=str(tmp_path / "other")).collect()), key=repr)
    assert first == fresh


def test_load_does_not_depend_on_the_session_time_zone(spark, sf, tmp_path):
    utc = sorted((tuple(r) for r in customers.scd2_load_customers(spark, sf, out=str(tmp_path / "u")).collect()),
                 key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted((tuple(r) for r in customers.scd2_load_customers(spark, sf, out=str(tmp_path / "n")).collect()),
                       key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


VERSIONS = "customer_id long, name string, phone_number string, valid_from timestamp_ntz, valid_to timestamp_ntz, surrogate_key long"
FEED = "batch_no int, batch_ts timestamp_ntz, customer_id long, name string, phone_number string"


def test_surrogate_keys_are_dense_for_ids_at_both_ends(spark, tmp_path):
    """Made-up customers whose ids are the least and greatest there are."""
    ids = [-(2**63), 0, 2**63 - 1]
    batch = spark.createDataFrame([(1, dt.datetime(2026, 1, 5, 2), i, "n", "p") for i in ids], FEED)
    new = customers.apply_batches(spark, spark.createDataFrame([], VERSIONS), batch, str(tmp_path / "load"))
    assert sorted((r.customer_id, r.surrogate_key) for r in new.collect()) == list(zip(ids, [1, 2, 3]))


def test_pending_batches_write_one_dimension_and_their_conflicts(spark, tmp_path):
    """Made-up feed: one customer changes, returns and conflicts on the way."""
    times = [dt.datetime(2026, 1, d, 2) for d in (5, 12, 19, 26)]
    sent = [(1, 7, "Ann"), (2, 7, "Bea"), (2, 7, "Cid"), (3, 7, "Ann"), (4, 7, None), (1, 8, None), (2, 8, None), (3, 8, "")]
    feed = spark.createDataFrame([(b, times[b - 1], i, n, "1") for b, i, n in sent], FEED)
    start = spark.createDataFrame([(7, "Ann", "0", times[0] - dt.timedelta(days=9), OPEN, 5)], VERSIONS)
    got = customers.apply_batches(spark, start, feed, str(tmp_path / "load")).orderBy("surrogate_key").collect()
    second = dt.timedelta(seconds=1)
    assert [tuple(r) for r in got] == [
        (7, "Ann", "0", times[0] - dt.timedelta(days=9), times[0] - second, 5),
        (7, "Ann", "1", times[0], times[3] - second, 6),
        (8, None, "1", times[0], times[2] - second, 7),
        (8, "", "1", times[2], OPEN, 8),
        (7, None, "1", times[3], OPEN, 9),
    ]
    assert len(list((tmp_path / "load").glob("loads/*/dimension"))) == 1
    quarantine = spark.read.parquet(str(tmp_path / "load" / "loads" / "*" / "quarantine"))
    assert sorted(tuple(r) for r in quarantine.select("batch_no", "customer_id", "name").collect()) == [(2, 7, "Bea"), (2, 7, "Cid")]
