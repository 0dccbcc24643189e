import pytest

from sediment.plans import goods
from tests.oracle import assert_same, duck_rows

CASES = [
    (goods.latest_sale_per_item, goods.LATEST_SALE_PER_ITEM_SQL),
    (goods.latest_sales_with_ties, goods.LATEST_SALES_WITH_TIES_SQL),
    (goods.latest_min_price, goods.LATEST_MIN_PRICE_SQL),
    (goods.latest_day_takings, goods.LATEST_DAY_TAKINGS_SQL),
    (goods.latest_three_sales_per_item, goods.LATEST_THREE_SALES_PER_ITEM_SQL),
    (goods.unbeaten_sales_per_item, goods.UNBEATEN_SALES_PER_ITEM_SQL),
    (goods.latest_item_values, goods.LATEST_ITEM_VALUES_SQL),
    (goods.item_price_as_of, goods.ITEM_PRICE_AS_OF_SQL),
    (goods.item_price_history, goods.ITEM_PRICE_HISTORY_SQL),
    (goods.item_price_runs, goods.ITEM_PRICE_RUNS_SQL),
    (goods.price_runs_exact_three, goods.PRICE_RUNS_EXACT_THREE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_goods_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck_rows(sql, base))


def repeated_prices(base, consecutive_ids):
    """Prices of three or more neighbours, by walking the sales in order."""
    found, price, last, length = set(), None, None, 0
    for sale_id, now in duck_rows("SELECT sale_id, price FROM goods_sales ORDER BY sale_id", base):
        goes_on = now is not None and now == price and (not consecutive_ids or sale_id == last + 1)
        price, last, length = now, sale_id, length + 1 if goes_on else 1
        if length >= 3 and now is not None:
            found.add((now,))
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_repeated_prices_match_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(goods.repeated_prices_by_row(spark, base), repeated_prices(base, False))
    assert_same(goods.repeated_prices_by_sale_id(spark, base), repeated_prices(base, True))


@pytest.mark.parametrize("width", [7, 64, 1000])
def test_table_runs_do_not_depend_on_bucket_width(spark, sf, every_key_crowded, width):
    assert_same(goods.price_runs_exact_three(spark, sf, width=width), duck_rows(goods.PRICE_RUNS_EXACT_THREE_SQL, sf))
    assert_same(goods.repeated_prices_by_sale_id(spark, sf, width=width), repeated_prices(sf, True))
    assert_same(goods.item_price_runs(spark, sf, width=width), duck_rows(goods.ITEM_PRICE_RUNS_SQL, sf))


def test_price_history_with_every_item_cut(spark, sf, every_key_crowded):
    assert_same(goods.item_price_history(spark, sf, days=3), duck_rows(goods.ITEM_PRICE_HISTORY_SQL, sf))


def test_three_latest_are_limited_before_the_shuffle(spark, sf, capsys):
    goods.latest_three_sales_per_item(spark, sf).explain()
    plan = capsys.readouterr().out
    assert plan.count("WindowGroupLimit") == 2 and plan.rindex("WindowGroupLimit") > plan.index("Exchange")
