"""What ingests set aside, read back from the tables they write."""

from sediment.plans import attributes, balances, changes
from tests.oracle import assert_same, duck_rows


def aside(spark, out):
    return spark.read.parquet(f"{out}/quarantine")


def test_conflicting_balances(spark, odd, tmp_path):
    balances.daily_balances_ingest(spark, odd, str(tmp_path / "b"))
    want = duck_rows("""
        SELECT *, 'conflicting balances' FROM (SELECT DISTINCT * FROM daily_balances)
        QUALIFY count(*) OVER (PARTITION BY acct_id, d) > 1""", odd)
    assert want
    assert_same(aside(spark, tmp_path / "b"), want)


def test_rows_of_unknown_attribute_logs(spark, odd, tmp_path):
    attributes.attribute_log_ingest(spark, odd, str(tmp_path / "a"))
    want = duck_rows("SELECT DISTINCT * FROM attribute_log WHERE attr NOT IN ('attr1', 'attr2', 'attr3')", odd)
    assert_same(aside(spark, tmp_path / "a"), want)


def test_conflicting_changes(spark, tmp_path):
    """Made-up log: a change delivered twice, and one in two versions."""
    columns = "change_seq long, id long, c1 string, c2 string, c3 string, dml_type string, load_dt timestamp_ntz"
    rows = [(1, 7, "a", "b", None, "I"), (1, 7, "a", "b", None, "I"), (2, 7, "x", "b", None, "U"), (2, 7, "y", "b", None, "U")]
    log = spark.createDataFrame(rows, columns.rsplit(",", 1)[0]).selectExpr("*", "TIMESTAMP_NTZ'2025-01-01 00:00:00' AS load_dt")
    log.write.parquet(str(tmp_path / "row_changes.parquet"))
    clean = changes.row_changes_ingest(spark, str(tmp_path), str(tmp_path / "c"))
    assert [r.change_seq for r in clean.collect()] == [1]
    found = sorted((r.change_seq, r.c1, r.reason) for r in aside(spark, tmp_path / "c").collect())
    assert found == [(2, "x", "conflicting copies of change_seq"), (2, "y", "conflicting copies of change_seq")]
