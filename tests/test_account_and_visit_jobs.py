"""Jobs checked against the SQL that states their result, on clean and odd rows."""

import pytest
from pyspark.sql import functions as F

from sediment.functions.hashing import value_checksum
from sediment.operators.runs import find_runs
from sediment.operators.scan import number_bucket
from sediment.plans import accounts, balances, customers, sites, spans
from tests.oracle import assert_same, duck_rows

CASES = [
    (balances.average_daily_balance, balances.AVERAGE_DAILY_BALANCE_SQL),
    (spans.history_join_three_sides, spans.HISTORY_JOIN_THREE_SIDES_SQL),
    (customers.customer_history_join_feed, customers.CUSTOMER_HISTORY_JOIN_FEED_SQL),
    (accounts.account_dimension_replay, accounts.SCD2_LOAD_ACCOUNTS_HASHED_SQL),
    (accounts.account_totals_by_month, accounts.ACCOUNT_TOTALS_BY_MONTH_SQL),
    (sites.site_last_day_summary, sites.SITE_LAST_DAY_SUMMARY_SQL),
    (sites.invalid_traffic_by_site, sites.INVALID_TRAFFIC_BY_SITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_jobs_match_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck_rows(sql, base))


def test_replay_of_a_changed_feed_is_seen(spark, sf, tmp_path):
    rows = accounts.hashed_feed(spark, sf)
    first, changed = accounts.merge_feed(rows, accounts.versions(spark, sf), accounts.LOAD_DATE, str(tmp_path / "a"))
    assert changed
    other = first.limit(0)
    assert accounts.merge_feed(rows, other, accounts.LOAD_DATE, str(tmp_path / "b"))[1]


def test_monthly_totals_of_overlapping_accounts(spark, tmp_path):
    """Made-up versions that overlap, touch, leave gaps or cover no month's end."""
    rows = [("a", 1, "2024-01-10", "2024-06-01", "x"), ("a", 2, "2024-03-31", "2024-04-30", "y"), ("a", 4, "2024-06-01", "9999-12-31", None),
            ("b", None, "2024-02-01", "2024-02-29", "x"), ("b", 8, "2024-02-29", "2024-03-01", "x"), ("b", 16, "2024-05-05", "2024-07-31", "x"),
            ("c", 32, None, "9999-12-31", "x"), ("c", 64, "2024-08-02", "2024-08-01", "x")]
    df = spark.createDataFrame(rows, "hk string, num long, s string, e string, checksum string")
    df = df.selectExpr("CAST(hk AS BINARY) AS hk", "'v' AS val", "num", "CAST(s AS DATE) AS start_date", "CAST(e AS DATE) AS end_date", "checksum")
    df.coalesce(1).write.parquet(str(tmp_path / "parts"))
    next((tmp_path / "parts").glob("part-*.parquet")).rename(tmp_path / "account_versions.parquet")
    got = accounts.account_totals_by_month(spark, str(tmp_path))
    assert got.count() == 8
    assert_same(got, duck_rows(accounts.ACCOUNT_TOTALS_BY_MONTH_SQL, str(tmp_path)))


def test_second_feed_of_a_day_replaces_the_first(spark, sf, tmp_path):
    """A made-up second feed with other numbers, on the same day and then an earlier one."""
    dimension, rows = accounts.versions(spark, sf), accounts.hashed_feed(spark, sf)
    other = rows.withColumn("num", F.coalesce("num", F.lit(0)) + 1).withColumn("checksum", value_checksum(F.col("val"), F.col("num")))
    first, _ = accounts.merge_feed(rows, dimension, accounts.LOAD_DATE, str(tmp_path / "a"))
    second, changed = accounts.merge_feed(other, first, accounts.LOAD_DATE, str(tmp_path / "b"))
    assert changed and second.filter("start_date >= end_date").count() == dimension.filter("start_date >= end_date").count()
    alone = accounts.merge_feed(other, dimension, accounts.LOAD_DATE, str(tmp_path / "c"))[0]
    current = lambda d: [tuple(r) for r in d.filter(f"end_date = '{accounts.OPEN_END}'").select("hk", "val", "num").collect()]
    clean = rows.groupBy("bk").count().filter("count = 1").join(rows, "bk").select("hk")
    assert_same(second.filter(f"end_date = '{accounts.OPEN_END}'").join(clean, "hk", "left_semi").select("hk", "val", "num"), current(alone.join(clean, "hk", "left_semi")))
    with pytest.raises(ValueError):
        accounts.merge_feed(other, first, "2026-01-31", str(tmp_path / "d"))


def test_average_balance_carries_over_months(spark, tmp_path):
    rows = [(1, "2025-01-30", 10), (1, "2025-02-02", 40), (1, "2025-02-04", None), (2, "2025-01-01", None)]
    df = spark.createDataFrame(rows, "acct_id long, d string, b long").selectExpr("acct_id", "CAST(d AS DATE) AS d", "b")
    df.write.parquet(str(tmp_path / "t" / "daily_balances.parquet"))
    got = sorted((str(r.month), r.n_days, r.avg_balance) for r in balances.average_daily_balance(spark, str(tmp_path / "t")).collect())
    assert got == [("2025-01-01", 2, 10.0), ("2025-02-01", 4, 32.5)]


def test_runs_break_only_at_gaps_wider_than_the_step(spark):
    df = spark.createDataFrame([(i, 5) for i in (1, 2, 3, 5, 8, 9)], "id long, v long")
    runs = lambda step: sorted((r["first"], r["last"], r["n"]) for r in find_runs(df, "v", "id", step=step, bucket=number_bucket("id", 4)).collect())
    assert runs(1) == [(1, 3, 3), (5, 5, 1), (8, 9, 2)]
    assert runs(2) == [(1, 5, 4), (8, 9, 2)]
