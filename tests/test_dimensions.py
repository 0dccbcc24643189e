import pytest

from sediment.plans import accounts, customers
from tests.oracle import assert_same, duck_rows

CASES = [
    (customers.customer_current_snapshot, customers.CUSTOMER_CURRENT_SNAPSHOT_SQL),
    (customers.customer_as_of, customers.CUSTOMER_AS_OF_SQL),
    (customers.customer_validity_half_open, customers.CUSTOMER_VALIDITY_HALF_OPEN_SQL),
    (customers.customer_versions_compact, customers.CUSTOMER_VERSIONS_COMPACT_SQL),
    (customers.customer_dimension_check, customers.CUSTOMER_DIMENSION_CHECK_SQL),
    (customers.customer_feed_latest, customers.CUSTOMER_FEED_LATEST_SQL),
    (accounts.account_current_snapshot, accounts.ACCOUNT_CURRENT_SNAPSHOT_SQL),
    (accounts.account_as_of, accounts.ACCOUNT_AS_OF_SQL),
    (accounts.account_dimension_check, accounts.ACCOUNT_DIMENSION_CHECK_SQL),
    (accounts.scd2_change_set_accounts, accounts.SCD2_CHANGE_SET_ACCOUNTS_SQL),
    (accounts.scd2_load_accounts_hashed, accounts.SCD2_LOAD_ACCOUNTS_HASHED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_dimensions_match_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck_rows(sql, base))


def test_account_load_replay_changes_nothing(spark, sf, tmp_path):
    first = accounts.scd2_load_accounts_hashed(spark, sf, out=str(tmp_path / "one"))
    again_base = tmp_path / "again"
    first.write.parquet(str(again_base / "account_versions.parquet"))
    accounts.feed(spark, sf).write.parquet(str(again_base / "account_feed.parquet"))
    second = accounts.scd2_load_accounts_hashed(spark, str(again_base), out=str(tmp_path / "two"))
    assert_same(second, [tuple(r) for r in first.collect()])
    changes = {r.change for r in accounts.scd2_change_set_accounts(spark, str(again_base)).collect()}
    assert changes <= {"unchanged", "rejected"}
