"""Ingest counts and side outputs, snapshot differences and student profiles."""

from collections import defaultdict

import pytest

from sediment.operators.snapshots import snapshot_diff
from sediment.plans import customers, ingests
from sediment.plans import subscriptions as subs
from tests.oracle import assert_same, duck_rows


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_ingest_counts_match_sql(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    assert_same(ingests.ingest_row_counts(spark, base, str(tmp_path)), duck_rows(ingests.INGEST_ROW_COUNTS_SQL, base))
    # What was set aside, with its reasons.
    aside = lambda name: spark.read.parquet(str(tmp_path / name / "quarantine"))
    balances = duck_rows("SELECT DISTINCT * FROM daily_balances d WHERE (SELECT count(DISTINCT (b, 1)) FROM daily_balances e WHERE (e.acct_id, e.d) = (d.acct_id, d.d)) > 1", base)
    assert_same(aside("daily_balances"), [(*r, "conflicting balances") for r in balances])
    hours = duck_rows("SELECT DISTINCT *, 'null num_of_events' FROM site_hours WHERE num_of_events IS NULL", base)
    assert_same(aside("site_hours").distinct(), hours)
    assert aside("row_changes").filter("reason IS NULL").isEmpty()
    assert aside("attribute_log").filter("attr IN ('attr1', 'attr2', 'attr3')").isEmpty()


def test_unclean_rows_are_refused(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, None)], "k int, v string")
    for key, filled in ((["k"], ["k"]), ([], ["v"])):
        with pytest.raises(ValueError):
            ingests.check_clean(rows, "rows", key, filled)
    ingests.check_clean(rows, "rows", [], ["k"])


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_customer_differences_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(customers.customer_snapshot_diff(spark, base), duck_rows(customers.CUSTOMER_SNAPSHOT_DIFF_SQL, base))


def test_differences_of_null_keys_and_values(spark):
    table = lambda rows: spark.createDataFrame(rows, "k int, v string, w string")
    old = table([(1, None, "x"), (2, None, None), (None, "a", None), (4, "", None)])
    new = table([(1, None, "x"), (3, None, None), (None, "b", None), (4, None, None)])
    got = {r.k: r.change for r in snapshot_diff(old, new, "k", ["v", "w"]).collect()}
    assert got == {2: "removed", 3: "added", None: "changed", 4: "changed"}


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_student_profiles_match_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    n, topics, courses, referred, group = (defaultdict(t) for t in (int, set, set, set, int))
    student = {}
    for sub_id, code, referrer in duck_rows("SELECT sub_id, student_code, referrer_code FROM subscriptions", base):
        n[code] += 1
        student[sub_id] = code
        if referrer != code:
            referred[referrer].add(code)
    for sub_id, _, topic in duck_rows(subs.TOPICS_SPLIT_ROWS_SQL, base):
        topics[student[sub_id]].add(topic)
    for sub_id, _, camel in duck_rows(subs.COURSE_CODE_UPPER_CAMEL_SQL, base):
        courses[student[sub_id]].add(camel)
    last = {r[0]: r[1:] for r in subs.student_latest_expiry(spark, base).collect()}
    label = dict(subs.referral_component_labels(spark, base).collect())
    for own in label.values():
        group[own] += 1
    joined = lambda values: ",".join(sorted(values - {None, ""})) or None
    want = [(s, n[s], joined(topics[s]), joined(courses[s]), *last[s], len(referred[s]), group[label[s]]) for s in n]
    assert_same(subs.student_profile(spark, base), want)
