"""Plan properties that matter at scale: pushed filters, pruned columns,
no row-at-a-time Python, broadcasts only of the checked rule table."""

import pytest

from sediment.plans import accounts, attributes, changes, customers, goods, sites, spans, subscriptions


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,pushed", [
    (customers.customer_as_of, "LessThanOrEqual(valid_from"),
    (accounts.account_as_of, "LessThanOrEqual(start_date"),
    (attributes.attribute_as_of, "LessThanOrEqual(load_dt"),
    (goods.item_price_as_of, "LessThanOrEqual(dt"),
])
def test_point_in_time_filters_reach_the_scan(spark, sf, job, pushed):
    assert pushed in plan(job(spark, sf))


def test_scans_read_only_needed_columns(spark, sf):
    p = plan(subscriptions.topic_counts(spark, sf))
    assert "ReadSchema: struct<sub_id:string,topics:string>" in p
    p = plan(goods.repeated_prices_by_row(spark, sf))
    assert "ReadSchema: struct<sale_id:bigint,price:bigint>" in p


@pytest.mark.parametrize("job", [sites.user_site_streaks, sites.rolling_window_flags, goods.item_price_runs,
                                 customers.customer_versions_compact, subscriptions.course_code_upper_camel])
def test_no_python_in_the_hot_path(spark, sf, job):
    p = plan(job(spark, sf))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


@pytest.mark.parametrize("job", [sites.user_site_streaks, goods.item_price_runs, customers.customer_versions_compact,
                                 changes.collapse_change_runs])
def test_ordered_scans_read_their_table_once(spark, sf, job):
    assert plan(job(spark, sf)).count("FileScan parquet") == 1


def test_rule_table_is_broadcast(spark, sf):
    assert "BroadcastExchange" in plan(sites.rule_flags_all_labels(spark, sf))


def test_results_do_not_depend_on_the_session_time_zone(spark, sf, tmp_path):
    # Made-up rows inside the 2025-03-30 02:00-03:00 daylight-saving gap in Berlin.
    df = spark.createDataFrame(
        [(1, "s.example", 5, "2025-03-30 01:30:00"), (1, "s.example", 5, "2025-03-30 02:30:00"),
         (1, "s.example", 5, "2025-03-30 03:10:00")],
        "user_id long, site string, num_of_events int, ts string",
    ).selectExpr("user_id", "site", "num_of_events", "CAST(ts AS TIMESTAMP_NTZ) AS ts_hour", "CAST(ts AS TIMESTAMP_NTZ) AS loaded_at")
    utc = sorted(tuple(r) for r in sites.streaks(sites.hourly(df)).collect())
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        berlin_rows = sorted(tuple(r) for r in sites.streaks(sites.hourly(df)).collect())
        spans_berlin = sorted(map(tuple, spans.history_join_with_gaps(spark, sf, days=1).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert berlin_rows == utc and utc[0][4] == 3
    assert spans_berlin == sorted(map(tuple, spans.history_join_with_gaps(spark, sf, days=1).collect()), key=repr)


def test_checkpoint_folder_comes_from_the_session(spark):
    from sediment.session import CHECKPOINT_CONF, checkpoint_root, work_dir

    root = checkpoint_root(spark)
    assert root == spark.conf.get(CHECKPOINT_CONF)
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second and first.startswith(root.rstrip("/"))


def test_checked_join_falls_back_to_a_shuffle(spark, sf):
    from sediment.operators.joins import join_small

    streaks = sites.user_site_streaks(spark, sf)
    rules = sites.site_rules(spark, sf)
    small = join_small(streaks, rules, "site")
    big = join_small(streaks, rules, "site", max_rows=0)
    assert "BroadcastExchange" in plan(small)
    assert sorted(map(tuple, small.collect()), key=repr) == sorted(map(tuple, big.collect()), key=repr)
