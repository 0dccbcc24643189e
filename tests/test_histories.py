import datetime

import pytest

from sediment.operators.history import join_histories
from sediment.plans import attributes, spans
from tests.oracle import assert_same, duck_rows

CASES = [
    (spans.history_join_on_starts, spans.HISTORY_JOIN_ON_STARTS_SQL),
    (spans.history_join_with_gaps, spans.HISTORY_JOIN_WITH_GAPS_SQL),
    (spans.history_join_compact, spans.HISTORY_JOIN_COMPACT_SQL),
    (spans.spans_overlap_check, spans.SPANS_OVERLAP_CHECK_SQL),
    (spans.history_gap_report, spans.HISTORY_GAP_REPORT_SQL),
    (attributes.attribute_history_merge, attributes.ATTRIBUTE_HISTORY_MERGE_SQL),
    (attributes.attribute_history_compact, attributes.ATTRIBUTE_HISTORY_COMPACT_SQL),
    (attributes.attribute_as_of, attributes.ATTRIBUTE_AS_OF_SQL),
    (attributes.attribute_log_ingest, attributes.ATTRIBUTE_LOG_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_histories_match_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck_rows(sql, base))


def test_joins_with_every_id_cut_by_day(spark, sf, every_key_crowded):
    assert_same(spans.history_join_with_gaps(spark, sf, days=1), duck_rows(spans.HISTORY_JOIN_WITH_GAPS_SQL, sf))
    assert_same(spans.history_join_on_starts(spark, sf), duck_rows(spans.HISTORY_JOIN_ON_STARTS_SQL, sf))
    assert_same(spans.history_join_compact(spark, sf), duck_rows(spans.HISTORY_JOIN_COMPACT_SQL, sf))


def test_nested_overlaps_resolve_to_latest_start(spark, tmp_path):
    t = "TIMESTAMP_NTZ'2020-01-01 00:00:00' + make_interval(0,0,0,{})"
    rows = [
        (1, "left", 0, 100, 10),   # long version
        (1, "left", 5, 50, 20),    # nested inside it
        (1, "left", 10, 20, 30),   # nested deeper
        (1, "left", 30, 30, 40),   # one-day version inside the second
        (1, "right", 0, 0, None),
        (1, "right", 0, 2, 7),     # same start, greater value, longer
    ]
    df = spark.createDataFrame(rows, "id long, side string, a int, b int, val long").selectExpr(
        "id", "side", t.format("a") + " AS sd", t.format("b") + " AS ed", "val")
    folder = tmp_path / "s"
    df.write.parquet(str(folder / "spans.parquet"))
    assert_same(spans.history_join_with_gaps(spark, str(folder)),
                duck_rows(spans.HISTORY_JOIN_WITH_GAPS_SQL, str(folder)))
    base = datetime.datetime(2020, 1, 1)
    got = {int((r.sd - base).total_seconds()): (r.x, r.y) for r in spans.history_join_with_gaps(spark, str(folder)).collect()}
    assert got[0] == (10, 7)
    assert got[20 * 86400 + 1] == (20, None)
    assert got[50 * 86400 + 1] == (10, None)


@pytest.mark.parametrize("seed", [21, 22])
def test_random_overlapping_histories_match_sql(spark, tmp_path, seed):
    import random

    rng = random.Random(seed)
    rows = []
    for i in range(150):
        ident = rng.randint(1, 6)
        side = rng.choice(["left", "right"])
        start = rng.randint(0, 400)
        length = rng.choice([0, 1, 5, 30, 120])
        end = "open" if rng.random() < 0.1 else start + length
        rows.append((ident, side, start, end, rng.choice([None, 1, 2, 3])))
    base = "TIMESTAMP_NTZ'2024-01-01 00:00:00'"
    df = spark.createDataFrame([(a, b, c, None if d == "open" else d, e) for a, b, c, d, e in rows],
                               "id long, side string, a int, b int, val long").selectExpr(
        "id", "side", f"{base} + make_interval(0,0,0,0,0,a) AS sd",
        f"coalesce({base} + make_interval(0,0,0,0,0,b), TIMESTAMP_NTZ'5999-12-31 00:00:00') AS ed", "val")
    folder = tmp_path / "spans"
    df.write.parquet(str(folder / "spans.parquet"))
    for job, sql in [(spans.history_join_with_gaps, spans.HISTORY_JOIN_WITH_GAPS_SQL),
                     (spans.history_join_on_starts, spans.HISTORY_JOIN_ON_STARTS_SQL)]:
        assert_same(job(spark, str(folder), days=1), duck_rows(sql, str(folder)))


def test_thousands_of_overlaps_of_one_id(spark):
    """Each version outlives all later ones, so every cut after the last start
    has thousands of candidates; the latest start among those still valid wins."""
    n = 4000
    t = "TIMESTAMP_NTZ'2020-01-01 00:00:00' + make_dt_interval(0, 0, 0, {})"
    rows = spark.range(n).selectExpr("1L AS id", "'left' AS side", t.format("id") + " AS sd",
                                     t.format(f"{3 * n} - id") + " AS ed", "id AS val")
    joined = join_histories(rows, "id", "side", "sd", "ed", "val", ["left"], "9999-12-31 00:00:00", True,
                            "9999-12-31 00:00:00", ["x"])
    start = datetime.datetime(2020, 1, 1)
    got = {int((r.sd - start).total_seconds()): r.x for r in joined.collect()}
    want = {i: i for i in range(n)} | {3 * n - i + 1: i - 1 if i else None for i in range(n)}
    assert got == want
