import datetime as dt

import pytest

from sediment.plans import sites
from sediment.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck_rows

CASES = [
    (sites.user_site_streaks, sites.USER_SITE_STREAKS_SQL),
    (sites.fraud_streak_flags, sites.FRAUD_STREAK_FLAGS_SQL),
    (sites.rule_flags_all_labels, sites.RULE_FLAGS_ALL_LABELS_SQL),
    (sites.rolling_window_flags, sites.ROLLING_WINDOW_FLAGS_SQL),
    (sites.top_sites_by_flagged_users, sites.TOP_SITES_BY_FLAGGED_USERS_SQL),
    (sites.site_hours_ingest, sites.SITE_HOURS_INGEST_SQL),
    (sites.site_rules_check, sites.SITE_RULES_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_sites_match_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck_rows(sql, base))


def test_streaks_with_short_buckets(spark, sf):
    assert_same(sites.rolling_window_flags(spark, sf, bucket_hours=3), duck_rows(sites.ROLLING_WINDOW_FLAGS_SQL, sf))


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_distinct_user_estimates_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = {(s, d): n for s, d, n in duck_rows(sites.EXACT_DAILY_USERS_SQL, base)}
    got = {(r.site, r.day): r.est_users for r in sites.approx_daily_users_per_site(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_quantiles_within_rank_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    values = {}
    for site, e in duck_rows(sites.HOURLY_TOTALS_SQL, base):
        values.setdefault(site, []).append(e)
    got = {r.site: (r.p50, r.p95) for r in sites.approx_hourly_event_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for site, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, est in zip((0.5, 0.95), got[site]):
            # Ranks (1-based) at which the estimate occurs among the sorted totals.
            lo = sum(1 for v in vs if v < est) + 1
            hi = sum(1 for v in vs if v <= est)
            target = q * n
            assert hi >= lo, f"{site}: {est} is not one of the totals"
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("n_frames", [1, 32, 33, 100])
def test_any_number_of_frames(spark, n_frames):
    """Made-up hours of one user against rules of many frame lengths and one without."""
    active = {h: h % 5 + 1 for h in range(0, 150) if h % 7}
    hours = spark.createDataFrame(
        [(1, "s.example", dt.datetime(2025, 1, 1) + dt.timedelta(hours=h), n) for h, n in active.items()],
        "user_id long, site string, ts_hour timestamp_ntz, num_of_events long")
    needs = {f: (3 * f if f % 2 else 2 * f) for f in range(1, n_frames + 1)}
    rules = spark.createDataFrame(
        [("s.example", f"r{f}", need, f) for f, need in needs.items()] + [("s.example", "none", 1, None)],
        "site string, apply_rule string, num_of_events int, hours_frame int")
    want = [(1, "s.example", f"r{f}") for f, need in needs.items()
            if max(sum(active.get(h - i, 0) for i in range(f)) for h in active) >= need]
    assert_same(sites.window_flags(hours, rules, bucket_hours=9), want)


def test_hourly_combines_copies_before_the_shuffle(spark, sf):
    plan = sites.hourly(sites.site_hours(spark, sf))._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "HashAggregate" in below


def test_only_last_days_are_summed_by_hour(spark, tmp_path, monkeypatch):
    at = lambda day, hour=0: dt.datetime(2025, 1, day, hour, 15)
    made_up = [(u, "a", 2, at(d), at(d, 1)) for u in (1, 2) for d in range(1, 20)] + [(3, "b", 5, at(4), at(4)), (3, "b", None, at(9), at(9))]
    spark.createDataFrame(made_up, SCHEMAS["site_hours"]).write.parquet(str(tmp_path / "site_hours.parquet"))
    reduced, hourly = [], sites.hourly
    monkeypatch.setattr(sites, "hourly", lambda rows: reduced.append(rows.count()) or hourly(rows))
    want = [("a", dt.date(2025, 1, 19), 2, 2, 4, 2, 2, 2.0), ("b", dt.date(2025, 1, 4), 1, 1, 5, 5, 5, 5.0)]
    assert_same(sites.site_last_day_summary(spark, str(tmp_path)), want)
    assert reduced == [3]


def test_marked_hours_are_reduced_once(spark, tmp_path, monkeypatch):
    """Made-up hours with a repeated row, a split hour, a missing count and missing keys."""
    at = lambda day, hour: dt.datetime(2025, 1, day, hour, 15)
    hours = [
        *[(u, "a", 3, at(1, h), at(2, 0)) for u in (1, 2) for h in range(3)], (1, "a", 3, at(1, 0), at(2, 0)),
        (1, "a", 4, at(1, 0), at(2, 1)), (1, "a", 5, at(2, 9), at(3, 0)), (1, "b", 7, at(1, 5), at(2, 0)), (3, "a", 1, at(1, 5), at(2, 0)),
        (3, "a", None, at(3, 5), at(4, 0)), (4, "a", 0, at(4, 5), at(5, 0)), *[(None, "a", 9, at(1, h), at(2, 0)) for h in range(3)],
        *[(5, None, 9, at(1, h), at(2, 0)) for h in range(3)],
    ]
    spark.createDataFrame(hours, SCHEMAS["site_hours"]).write.parquet(str(tmp_path / "site_hours.parquet"))
    rules = [("a", "fraud", 9, 3), ("a", "fraud", 5, 2), (None, "fraud", 1, 1), ("b", "other", 1, 1)]
    spark.createDataFrame(rules, SCHEMAS["site_rules"]).write.parquet(str(tmp_path / "site_rules.parquet"))
    reduced, hourly = [], sites.hourly
    monkeypatch.setattr(sites, "hourly", lambda rows: reduced.append(1) or hourly(rows))
    report = sites.invalid_traffic_by_site(spark, str(tmp_path), str(tmp_path / "marked"))
    day = lambda n: dt.date(2025, 1, n)
    assert_same(report, [
        ("a", day(1), 50, 22, 2, 0.44), ("a", day(2), 5, 5, 1, 1.0), ("a", day(4), 0, 0, 0, None), ("b", day(1), 7, 0, 0, 0.0),
        (None, day(1), 27, 0, 0, 0.0),
    ])
    marks = spark.read.parquet(str(tmp_path / "marked")).groupBy("user_id", "site", "flagged").count()
    assert_same(marks, [(1, "a", True, 4), (2, "a", True, 3), (1, "b", False, 1), (3, "a", False, 1), (4, "a", False, 1), (None, "a", False, 3), (5, None, False, 3)])
    assert len(reduced) == 1
