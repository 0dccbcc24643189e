import pytest

from sediment.plans import changes
from tests.oracle import assert_same, duck_rows

CASES = [
    (changes.collapse_change_runs, changes.COLLAPSE_CHANGE_RUNS_SQL),
    (changes.collapse_change_runs_blank, changes.COLLAPSE_CHANGE_RUNS_BLANK_SQL),
    (changes.change_log_forward_fill, changes.CHANGE_LOG_FORWARD_FILL_SQL),
    (changes.change_log_latest_state, changes.CHANGE_LOG_LATEST_STATE_SQL),
    (changes.change_log_to_history, changes.CHANGE_LOG_TO_HISTORY_SQL),
    (changes.row_changes_ingest, changes.ROW_CHANGES_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_changes_match_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck_rows(sql, base))


def test_collapse_with_every_id_cut_by_day(spark, sf, every_key_crowded):
    assert_same(changes.collapse_change_runs(spark, sf, days=1), duck_rows(changes.COLLAPSE_CHANGE_RUNS_SQL, sf))
    assert_same(changes.change_log_forward_fill(spark, sf, days=1),
                duck_rows(changes.CHANGE_LOG_FORWARD_FILL_SQL, sf))


def test_only_adjacent_repeats_go(spark):
    rows = [(1, 1, "A", None), (2, 1, "A", None), (3, 1, "B", None), (4, 1, "A", None), (5, 1, "A", "")]
    df = spark.createDataFrame(rows, "change_seq long, id long, c1 string, c2 string").selectExpr(
        "*", "'x' AS c3", "'U' AS dml_type", "TIMESTAMP_NTZ'2025-01-01 00:00:00' + make_interval(0,0,0,change_seq) AS load_dt")
    kept = sorted(r.change_seq for r in changes.collapse(df).collect())
    assert kept == [1, 3, 4, 5]
    blank = sorted(r.change_seq for r in changes.collapse(df, blank_as_null=True).collect())
    assert blank == [1, 3, 4]
