import pytest

from sediment.plans import balances
from tests.oracle import assert_same, duck_rows

CASES = [
    (balances.balance_forward_fill, balances.BALANCE_FORWARD_FILL_SQL),
    (balances.latest_balance_per_account, balances.LATEST_BALANCE_PER_ACCOUNT_SQL),
    (balances.active_balance_periods, balances.ACTIVE_BALANCE_PERIODS_SQL),
    (balances.longest_active_period, balances.LONGEST_ACTIVE_PERIOD_SQL),
    (balances.missing_balance_days, balances.MISSING_BALANCE_DAYS_SQL),
    (balances.daily_balances_ingest, balances.DAILY_BALANCES_INGEST_SQL),
    (balances.balance_month_end, balances.BALANCE_MONTH_END_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_balances_match_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck_rows(sql, base))


def test_rounding_and_breaks_on_small_rows(spark, tmp_path):
    rows = [
        (1, "2025-01-01", 1), (1, "2025-01-02", 2),            # mean 1.5 -> 2
        (1, "2025-01-04", -1), (1, "2025-01-05", -2),          # mean -1.5 -> -2
        (1, "2025-01-06", 0), (1, "2025-01-07", 5), (1, "2025-01-07", 5),  # repeated row counts once
        (2, "2025-01-01", None), (2, "2025-01-02", 3), (2, "2025-01-02", 4),  # a day with two balances
    ]
    df = spark.createDataFrame(rows, "acct_id long, d string, b long").selectExpr(
        "acct_id", "CAST(d AS DATE) AS d", "b")
    folder = tmp_path / "t"
    df.write.parquet(str(folder / "daily_balances.parquet"))
    got = sorted(tuple(map(str, r)) for r in balances.active_balance_periods(spark, str(folder)).collect())
    assert got == [
        ("1", "2025-01-01", "2025-01-02", "2"),
        ("1", "2025-01-04", "2025-01-05", "-2"),
        ("1", "2025-01-07", "2025-01-07", "5"),
        ("2", "2025-01-02", "2025-01-02", "4"),
    ]
