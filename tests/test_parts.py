"""Loads that replace only the parts of a stored table that they concern."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from sediment.plans import late_hours, sites, tiers
from sediment.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck_rows


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("loads", [1, 3])
def test_tier_backfill_matches_sql(spark, request, folder, loads):
    base = request.getfixturevalue(folder)
    assert_same(tiers.customer_tier_backfill(spark, base, loads=loads), duck_rows(tiers.CUSTOMER_TIER_BACKFILL_SQL, base))


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_late_hours_match_sql(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    assert_same(late_hours.late_hours_merge(spark, base, str(tmp_path)), duck_rows(late_hours.LATE_HOURS_MERGE_SQL, base))
    merged = late_hours.HourlyTable(spark, str(tmp_path)).hours.read().select("user_id", "site", "ts_hour", "num_of_events")
    assert_same(merged, duck_rows(sites.SITE_HOURS_INGEST_SQL, base))


def files(path):
    return set(glob.glob(f"{path}/**/*.parquet", recursive=True))


def test_a_load_replaces_only_the_parts_of_its_customers(spark, tmp_path):
    at = lambda day: dt.datetime(2025, 1, day)
    schema = "visit_id long, customer_id long, visited_at timestamp_ntz, store string, tier string, amount long"
    visits = [(i, i % 40, at(1 + i % 5), "a", "gold", 1) for i in range(200)]
    table = tiers.TierHistory(spark, str(tmp_path), parts=16)
    assert len(table.load(spark.createDataFrame(visits, schema))) > 8
    before = files(tmp_path)
    # Visits of one customer, one of them late, each delivered twice.
    late = spark.createDataFrame([(900, 7, at(2), "a", "iron", 1), (901, 7, at(9), "a", "iron", 1)] * 2, schema)
    replaced = table.load(late)
    assert len(replaced) == 1
    kept = {f for f in before if f"/part={replaced[0]}/" not in f}
    assert kept == before & files(tmp_path) and kept != before
    assert table.load(late) == [] and kept == before & files(tmp_path)
    got = [(r.tier, r.valid_from.day) for r in table.history.read().filter("customer_id = 7").orderBy("valid_from").collect()]
    assert got == [("iron", 2), ("gold", 3), ("iron", 9)]


def test_merging_late_rows_again_changes_nothing(spark, sf, tmp_path):
    table, rows = late_hours.HourlyTable(spark, str(tmp_path)), sites.site_hours(spark, sf)
    late = late_hours.is_late()
    table.start(rows.filter(~late))
    before = files(tmp_path / "hourly")
    some = rows.filter(late & (F.to_date("ts_hour") < "2025-02-01"))
    days = table.merge(some)
    assert days and all(d < dt.date(2025, 2, 1) for d in days)
    untouched = {f for f in before if f.split("part=")[1][:10] not in {str(d) for d in days}}
    assert untouched and untouched <= files(tmp_path / "hourly")
    after = files(tmp_path)
    assert table.merge(some) == [] and files(tmp_path) == after
    table.merge(rows.filter(late))
    assert_same(table.hours.read().select("user_id", "site", "ts_hour", "num_of_events"), duck_rows(sites.SITE_HOURS_INGEST_SQL, sf))


def test_changes_of_late_hours_are_counted_without_a_join(spark, tmp_path):
    """Made-up hours on time and late, with repeats, counts of 0 or none and missing keys."""
    at = lambda day, hour: dt.datetime(2025, 1, day, hour, 15)
    on_time = [(u, s, 2, at(1, h), at(1, 9)) for u, s in ((1, "a"), (2, "a"), (1, "b"), (None, "a"), (1, None)) for h in (3, 4)]
    late = [
        (1, "a", 5, at(1, 3), at(4, 0)), (1, "a", 5, at(1, 3), at(4, 0)), (1, "a", 6, at(1, 3), at(4, 1)), (2, "a", 0, at(1, 4), at(4, 0)),
        (2, "a", None, at(1, 3), at(4, 0)), (3, "a", 7, at(1, 3), at(4, 0)), (3, "a", 7, at(2, 3), at(5, 0)), (None, "a", 1, at(1, 3), at(4, 0)),
        (1, None, 1, at(1, 3), at(4, 0)),
    ]
    table = late_hours.HourlyTable(spark, str(tmp_path))
    table.start(spark.createDataFrame(on_time, SCHEMAS["site_hours"]))
    assert table.changes().collect() == []
    # The second load changes an hour that the first one added, and one that it changed.
    for load in late, [(3, "a", 1, at(1, 3), at(6, 0)), (1, "a", 1, at(1, 3), at(6, 0)), (1, "a", 1, at(1, 4), at(6, 0))]:
        table.merge(spark.createDataFrame(load, SCHEMAS["site_hours"]))
    changes, day = table.changes(), lambda n: dt.date(2025, 1, n)
    assert_same(changes, [("a", day(1), 12, 34, 3, 2), ("a", day(2), 0, 7, 0, 1), (None, day(1), 4, 5, 0, 1)])
    assert "Join" not in changes._jdf.queryExecution().optimizedPlan().toString()
