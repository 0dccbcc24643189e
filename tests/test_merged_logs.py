"""Merged change logs and the tier dimension, against SQL and across restarts."""

import datetime

import pytest
from pyspark.sql import functions as F

from sediment.plans import attributes, customers
from sediment.streaming import jobs
from tests.oracle import assert_same, duck_rows


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", [
    (customers.customer_profile_merge, customers.CUSTOMER_PROFILE_MERGE_SQL),
    (customers.scd2_load_customer_tiers, customers.SCD2_LOAD_CUSTOMER_TIERS_SQL),
    (jobs.streaming_attribute_history, attributes.ATTRIBUTE_HISTORY_MERGE_SQL),
], ids=["profile", "tiers", "stream"])
def test_jobs_match_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck_rows(sql, base))


def test_history_stream_takes_dates_in_any_order_and_restarts(spark, sf, tmp_path):
    log = attributes.attribute_log(spark, sf)
    table = str(tmp_path / "src" / "attribute_log.parquet")
    for part in (2, 0, 1):
        log.filter(F.year("load_dt") % 3 == part).coalesce(1).write.mode("append").parquet(table)
        got = jobs.streaming_attribute_history(spark, str(tmp_path / "src"), out=str(tmp_path / "out"))
    assert_same(got, [tuple(r) for r in attributes.attribute_history_merge(spark, sf).collect()])


def test_tiers_month_by_month_equal_one_load(spark, sf, tmp_path):
    tiers = customers.monthly_tiers(customers.visits(spark, sf))
    empty = spark.createDataFrame([], customers.TIER_SCHEMA)
    for until in ("2021-06-01", "2024-02-01", "2030-01-01", "2030-01-01"):  # the last load is a replay
        dim = customers.load_tiers(spark, empty, tiers.filter(F.col("valid_from") <= until), str(tmp_path / "t"))
    assert_same(dim, duck_rows(customers.SCD2_LOAD_CUSTOMER_TIERS_SQL, sf))


def test_visits_of_an_unfinished_month_are_kept(spark, tmp_path):
    day = lambda month, d: datetime.datetime(2024, month, d)
    visits = [(1, 1, "gold", day(1, 5)), (2, 1, "silver", day(2, 3))]
    empty, out = spark.createDataFrame([], customers.TIER_SCHEMA), str(tmp_path / "t")

    def load(*more):
        visits.extend(more)
        rows = spark.createDataFrame(visits, "visit_id long, customer_id long, tier string, visited_at timestamp_ntz")
        dim = customers.load_tiers(spark, empty, customers.monthly_tiers(rows), out)
        return {(r.customer_id, r.tier, r.valid_from) for r in dim.collect()}

    assert load() == {(1, "gold", day(2, 1)), (1, "silver", day(3, 1))}
    whole = {(1, "gold", day(2, 1)), (1, "bronze", day(3, 1)), (2, "gold", day(3, 1))}
    assert load((3, 1, "bronze", day(2, 20)), (4, 2, "gold", day(2, 21)), (5, 1, "bronze", day(3, 2))) == whole
    assert not (tmp_path / "t" / "late").exists()
    assert load((6, 2, "silver", day(2, 25))) == whole
    late = spark.read.parquet(f"{out}/late/*").collect()
    assert [(r.customer_id, r.tier, r.valid_from) for r in late] == [(2, "silver", day(3, 1))]


def test_early_batch_is_refused(spark, tmp_path):
    jan, feb = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 2, 1)
    dim = spark.createDataFrame([(1, "gold", feb, datetime.datetime(9999, 12, 31, 23, 59, 59), 1)], customers.TIER_SCHEMA)
    for when, tier in ((jan, "gold"), (feb, "silver")):
        rows = spark.createDataFrame([(1, tier, when)], "customer_id long, tier string, valid_from timestamp_ntz")
        with pytest.raises(ValueError):
            customers.load_tiers(spark, dim, rows, str(tmp_path / tier))
