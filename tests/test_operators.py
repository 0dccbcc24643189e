"""The general-purpose operators on their own, on small built rows and on
the project tables."""

import datetime as dt

from pyspark.sql import functions as F

from sediment.operators.reshape import camelize_columns, json_unpivot, split_to_rows
from sediment.operators.runs import collapse_runs, find_runs, forward_fill, repeated_values
from sediment.operators.scan import number_bucket
from sediment.plans import goods
from tests.oracle import assert_same, duck_rows
from tests.test_goods import repeated_prices


def test_find_runs_matches_exact_three(spark, sf):
    sales = goods.sales(spark, sf)
    runs = find_runs(sales, "price", "sale_id", min_length=3, max_length=3, bucket=number_bucket("sale_id", 500))
    assert_same(runs.select("price", "first", "last"), duck_rows(goods.PRICE_RUNS_EXACT_THREE_SQL, sf))


def test_repeated_values_by_consecutive_ids(spark, sf):
    sales = goods.sales(spark, sf)
    got = repeated_values(sales, "price", "sale_id", 3, step=1, bucket=number_bucket("sale_id", 500))
    assert_same(got, repeated_prices(sf, consecutive_ids=True))


def test_collapse_and_fill_on_small_rows(spark):
    rows = [(1, 1, "A", None), (1, 2, "A", None), (1, 3, "", "x"), (1, 4, None, "x"), (1, 5, "A", None),
            (2, 1, None, None), (2, 2, "B", None), (2, 2, "B", None)]
    df = spark.createDataFrame(rows, "k long, t long, a string, b string")
    kept = sorted((r.k, r.t) for r in collapse_runs(df, ["k"], ["t"], ["a"]).collect())
    assert kept == [(1, 1), (1, 3), (1, 4), (1, 5), (2, 1), (2, 2)]
    blank = sorted((r.k, r.t) for r in collapse_runs(df, ["k"], ["t"], ["a"], blank_as_null=True).collect())
    assert blank == [(1, 1), (1, 3), (1, 5), (2, 1), (2, 2)]
    filled = sorted(tuple(r) for r in forward_fill(df.dropDuplicates(), ["k"], ["t"], ["a", "b"]).collect())
    assert filled == [(1, 1, "A", None), (1, 2, "A", None), (1, 3, "", "x"), (1, 4, "", "x"), (1, 5, "A", "x"),
                      (2, 1, None, None), (2, 2, "B", None)]


def test_reshape_on_small_rows(spark):
    # Made-up records: a clean object, a repeated key, a bad date and a list.
    df = spark.createDataFrame([
        ("a", '{"x": "2024-01-01T00:00:00", "y": "2024-02-01T10:00:00.25"}', " p, q,,", "data-lab_x"),
        ("b", '{"x": "2024-01-01T00:00:00", "x": "2024-01-02T00:00:00"}', None, "_ab_cd"),
        ("c", '{"x": "2024-13-01T00:00:00"}', "   ", None),
    ], "id string, j string, topics string, code string")
    strict = sorted(tuple(r) for r in json_unpivot(df, "j", ["id"], outer=False).collect())
    assert strict == [("a", "x", dt.datetime(2024, 1, 1)), ("a", "y", dt.datetime(2024, 2, 1, 10, 0, 0, 250000))]
    outer = json_unpivot(df, "j", ["id"]).filter(F.col("id") != "a")
    assert sorted(tuple(r) for r in outer.collect()) == [
        ("b", "x", dt.datetime(2024, 1, 1)), ("b", "x", dt.datetime(2024, 1, 2)), ("c", "x", None)]
    tokens = sorted((tuple(r) for r in split_to_rows(df, "topics", ["id"]).collect()), key=repr)
    assert tokens == sorted([("a", 1, "p"), ("a", 2, "q"), ("b", None, None), ("c", 1, None)], key=repr)
    camel = {r.id: (r.code, r.code_camel) for r in camelize_columns(df, ["code"], "lower", "_camel").collect()}
    assert camel == {"a": ("data-lab_x", "data-LabX"), "b": ("_ab_cd", "abCd"), "c": (None, None)}


def test_json_unpivot_other_value_types(spark):
    # Made-up objects of numeric text values.
    df = spark.createDataFrame([("a", '{"x": "12", "y": "z"}'), ("b", "{}")], "id string, j string")
    got = sorted((tuple(r) for r in json_unpivot(df, "j", ["id"], value_type="bigint", key_name="k",
                                                  value_name="v").collect()), key=repr)
    assert got == sorted([("a", "x", 12), ("a", "y", None), ("b", None, None)], key=repr)
    assert json_unpivot(df, "j", ["id"], outer=False, value_type="bigint").count() == 0
