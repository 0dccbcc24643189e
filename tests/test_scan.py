"""The bucketed ordered scan equals a plain per-key window, for every scan
kind, on random rows with NULLs, a hot key and any bucket width."""

import random

import pytest
from pyspark.sql import functions as F

from sediment.operators.scan import KINDS, ROWS_PER_KEY_CONF, Scan, bucketed_scan, ordered_scan


def random_rows(seed):
    rng = random.Random(seed)
    rows = []
    for pos in range(400):
        key = 0 if rng.random() < 0.4 else rng.choice([1, 2, 3, None])  # key 0 is hot
        value = None if rng.random() < 0.3 else rng.randint(-5, 5)
        rows.append((key, pos * 3 + rng.randint(0, 2), value))
    return rows


@pytest.mark.parametrize("seed,width", [(1, 1), (2, 7), (3, 50), (4, 1000)])
def test_bucketed_scan_equals_plain_window(spark, seed, width):
    df = spark.createDataFrame(random_rows(seed), "k int, t int, v int")
    scans = [Scan(kind, F.col("v"), kind) for kind in KINDS]
    plain = ordered_scan(df.filter(F.col("k").isNotNull()), ["k"], ["t"], scans)
    bucketed = bucketed_scan(df, ["k"], ["t"], scans, bucket=F.floor(F.col("t") / width))
    want = sorted(tuple(r) for r in plain.collect())
    got = sorted(tuple(r) for r in bucketed.filter(F.col("k").isNotNull()).collect())
    assert got == want


def test_only_crowded_keys_are_cut(spark):
    df = spark.createDataFrame(random_rows(6), "k int, t int, v int")
    scans = [Scan(kind, F.col("v"), kind) for kind in KINDS]
    want = sorted((tuple(r) for r in ordered_scan(df, ["k"], ["t"], scans).collect()), key=repr)
    for most in (0, 100, 1000):  # every key, key 0 alone, none
        spark.conf.set(ROWS_PER_KEY_CONF, str(most))
        try:
            got = ordered_scan(df, ["k"], ["t"], scans, bucket=F.floor(F.col("t") / 20))
        finally:
            spark.conf.unset(ROWS_PER_KEY_CONF)
        assert sorted((tuple(r) for r in got.collect()), key=repr) == want


def test_scan_without_keys_uses_buckets(spark):
    df = spark.createDataFrame(random_rows(5), "k int, t int, v int")
    scans = [Scan("cumsum", F.col("v"), "run"), Scan("prev", F.col("v"), "before")]
    got = sorted((r.t, r.run, r.before) for r in ordered_scan(df, [], ["t"], scans, bucket=F.floor(F.col("t") / 9))
                 .collect())
    total, previous, want = 0, None, []
    for _, t, v in sorted(random_rows(5), key=lambda r: r[1]):
        total += v or 0
        want.append((t, total, previous))
        previous = v
    assert got == want


@pytest.mark.parametrize("seed", [11, 12])
def test_collapse_and_fill_equal_a_python_replay(spark, every_key_crowded, seed):
    from sediment.operators.runs import collapse_runs, forward_fill

    rng = random.Random(seed)
    values = [None, "", "A", "a", "A "]
    rows = [(rng.randint(0, 3), t, rng.choice(values)) for t in range(300)]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    for blank in (False, True):
        norm = (lambda x: None if x == "" else x) if blank else (lambda x: x)
        want, last = [], {}
        for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
            if k not in last or last[k] != norm(v):
                want.append((k, t))
            last[k] = norm(v)
        got = sorted((r.k, r.t) for r in collapse_runs(df, ["k"], ["t"], ["v"], blank_as_null=blank,
                                                        bucket=F.floor(F.col("t") / 13)).collect())
        assert got == sorted(want)
    filled_want, seen = [], {}
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        if v is not None:
            seen[k] = v
        filled_want.append((k, t, v if v is not None else seen.get(k)))
    filled = forward_fill(df, ["k"], ["t"], ["v"], bucket=F.floor(F.col("t") / 13)).collect()
    assert sorted(map(tuple, filled)) == sorted(filled_want)
