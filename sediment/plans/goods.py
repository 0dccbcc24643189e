"""Jobs over ``goods_sales``: latest sales, as-of prices, price histories and runs.

``goods_sales(sale_id, item_id, price, dt)``: one row per sale; ``sale_id`` is
unique and rises with ``dt``.  One item may hold a large share of the sales,
so every per-item scan is bucketed by ranges of ``sale_id`` or ``dt``, and the
whole-table runs (no key at all) are bucketed by ranges of ``sale_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.operators.latest import (
    aggregate_latest,
    first_per_key,
    latest_per_key,
    latest_values,
    latest_with_ties,
    min_on_latest,
    unbeaten,
)
from sediment.operators.runs import first_of_runs, mark_runs, summarize_runs
from sediment.operators.scan import Scan, number_bucket, ordered_scan, span_bucket, split_crowded
from sediment.sources.tables import read_table

# Width of a sale_id bucket: consecutive sale ids scanned by one task.
SALE_BUCKET = 1 << 18
# Length of a dt bucket in days.
DAY_BUCKET = 90
AS_OF_PRICE_DAY = "2023-01-01"
OPEN_DATE = "9999-12-31"


def sales(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "goods_sales")


def latest_sale_per_item(spark: SparkSession, base: str) -> DataFrame:
    """The latest sale of each item: greatest dt (NULL lowest), then sale_id."""
    return latest_per_key(sales(spark, base), ["item_id"], ["dt", "sale_id"]).select("item_id", "sale_id", "price", "dt")


def latest_sales_with_ties(spark: SparkSession, base: str) -> DataFrame:
    """Every sale on its item's latest date; all sales of an item without dates."""
    return latest_with_ties(sales(spark, base), ["item_id"], "dt").select("item_id", "sale_id", "price", "dt")


def latest_min_price(spark: SparkSession, base: str) -> DataFrame:
    """Per item, the latest date and the lowest known price sold on it."""
    return min_on_latest(sales(spark, base), ["item_id"], "dt", "price")


def latest_day_takings(spark: SparkSession, base: str) -> DataFrame:
    """Per item, its latest date with the number of sales on it, those without
    a price included, and what they brought in."""
    takings = [F.count(F.lit(1)).alias("n_sales"), F.sum("price").alias("takings")]
    return aggregate_latest(sales(spark, base), ["item_id"], "dt", takings)


def latest_three_sales_per_item(spark: SparkSession, base: str) -> DataFrame:
    """The three latest sales of each item, numbered from the latest."""
    order = [F.desc_nulls_last("dt"), F.desc("sale_id")]
    return first_per_key(sales(spark, base), ["item_id"], order, 3).select("item_id", "pos", "sale_id", "price", "dt")


def unbeaten_sales_per_item(spark: SparkSession, base: str) -> DataFrame:
    """Sales that no other sale of the item beats on late date and low price."""
    return unbeaten(sales(spark, base), ["item_id"], "dt", "price").select("item_id", "sale_id", "price", "dt")


def latest_item_values(spark: SparkSession, base: str) -> DataFrame:
    """Per item, the latest known price (skipping NULL prices) and latest date."""
    out = latest_values(sales(spark, base), ["item_id"], ["dt", "sale_id"], ["price"])
    return out.select("item_id", F.col("price").alias("latest_price"), F.col("latest_dt"))


def item_price_as_of(spark: SparkSession, base: str, day: str = AS_OF_PRICE_DAY) -> DataFrame:
    """Each item's price as of ``day``: its latest priced sale on or before it."""
    df = sales(spark, base).filter((F.col("dt") <= F.lit(day).cast("date")) & F.col("price").isNotNull())
    return latest_per_key(df, ["item_id"], ["dt", "sale_id"]).select("item_id", "sale_id", "price", "dt")


def item_price_history(spark: SparkSession, base: str, days: int = DAY_BUCKET) -> DataFrame:
    """A validity history of each item's price, one version per price change."""
    df = sales(spark, base).filter(F.col("price").isNotNull() & F.col("dt").isNotNull())
    order = ["dt", "sale_id"]

    def versions(rows: DataFrame, cut: Column | None) -> DataFrame:
        opens = first_of_runs(rows, ["item_id"], order, F.col("price"), bucket=cut)
        return ordered_scan(opens, ["item_id"], order, [Scan("next", F.col("dt"), "__next")], bucket=cut)

    nxt = split_crowded(df, ["item_id"], span_bucket("dt", days), versions)
    return nxt.select(
        "item_id",
        "sale_id",
        "price",
        F.col("dt").alias("valid_from"),
        F.coalesce(F.date_sub("__next", 1), F.lit(OPEN_DATE).cast("date")).alias("valid_to"),
    )


def item_price_runs(spark: SparkSession, base: str, width: int = SALE_BUCKET) -> DataFrame:
    """Every maximal run of equal, known prices in each item's sale sequence."""
    marked = mark_runs(sales(spark, base), ["item_id"], ["sale_id"], ["price"], bucket=number_bucket("sale_id", width))
    runs = summarize_runs(marked, ["item_id"], "sale_id", ["price"])
    return runs.select(
        "item_id",
        "price",
        F.col("first").alias("first_sale_id"),
        F.col("last").alias("last_sale_id"),
        F.col("n").cast("bigint").alias("n_sales"),
    )


def _table_runs(spark: SparkSession, base: str, width: int, by_id: bool) -> DataFrame:
    df = sales(spark, base).select("sale_id", "price")
    step = F.col("sale_id") if by_id else None
    marked = mark_runs(df, [], ["sale_id"], ["price"], step_of=step, bucket=number_bucket("sale_id", width))
    return summarize_runs(marked, [], "sale_id", ["price"])


def price_runs_exact_three(spark: SparkSession, base: str, width: int = SALE_BUCKET) -> DataFrame:
    """Runs of exactly three adjacent sales (in sale_id order) sharing a price."""
    runs = _table_runs(spark, base, width, by_id=False)
    return runs.filter(F.col("n") == 3).select(
        "price", F.col("first").alias("first_sale_id"), F.col("last").alias("last_sale_id")
    )


def repeated_prices_by_row(spark: SparkSession, base: str, width: int = SALE_BUCKET) -> DataFrame:
    """Prices found on at least three adjacent sales, ignoring sale_id gaps."""
    return _table_runs(spark, base, width, by_id=False).filter(F.col("n") >= 3).select("price").distinct()


def repeated_prices_by_sale_id(spark: SparkSession, base: str, width: int = SALE_BUCKET) -> DataFrame:
    """Prices found on three consecutive sale_id values; a missing id breaks."""
    return _table_runs(spark, base, width, by_id=True).filter(F.col("n") >= 3).select("price").distinct()


# DuckDB statements that state the same results in plain SQL, used as
# independent checks of the jobs above.
LATEST_SALE_PER_ITEM_SQL = """
SELECT item_id, sale_id, price, dt FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY dt DESC NULLS LAST, sale_id DESC) AS rn
  FROM goods_sales) WHERE rn = 1
"""

LATEST_SALES_WITH_TIES_SQL = """
SELECT g.item_id, g.sale_id, g.price, g.dt FROM goods_sales g
WHERE g.dt IS NOT DISTINCT FROM (SELECT max(h.dt) FROM goods_sales h WHERE h.item_id = g.item_id)
"""

LATEST_MIN_PRICE_SQL = """
WITH t AS (SELECT item_id, max(dt) AS m FROM goods_sales GROUP BY item_id)
SELECT t.item_id, t.m AS dt, min(g.price) AS min_price
FROM t JOIN goods_sales g ON g.item_id = t.item_id AND g.dt IS NOT DISTINCT FROM t.m
GROUP BY t.item_id, t.m
"""

LATEST_DAY_TAKINGS_SQL = """
WITH t AS (SELECT item_id, max(dt) AS dt FROM goods_sales GROUP BY item_id)
SELECT t.item_id, t.dt, count(*) AS n_sales, CAST(sum(g.price) AS BIGINT) AS takings
FROM t JOIN goods_sales g ON g.item_id = t.item_id AND g.dt IS NOT DISTINCT FROM t.dt GROUP BY ALL
"""

LATEST_THREE_SALES_PER_ITEM_SQL = """
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY dt DESC NULLS LAST, sale_id DESC) AS pos, sale_id, price, dt
FROM goods_sales QUALIFY pos <= 3
"""

UNBEATEN_SALES_PER_ITEM_SQL = """
SELECT item_id, sale_id, price, dt FROM goods_sales g WHERE price IS NOT NULL AND dt IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM goods_sales b WHERE b.item_id = g.item_id AND b.dt >= g.dt AND b.price <= g.price
  AND (b.dt > g.dt OR b.price < g.price))
"""

LATEST_ITEM_VALUES_SQL = """
WITH i AS (SELECT item_id, max(dt) AS latest_dt FROM goods_sales GROUP BY item_id),
p AS (SELECT item_id, price FROM (
  SELECT item_id, price, row_number() OVER (PARTITION BY item_id ORDER BY dt DESC, sale_id DESC) AS rn
  FROM goods_sales WHERE price IS NOT NULL AND dt IS NOT NULL) WHERE rn = 1)
SELECT i.item_id, p.price AS latest_price, i.latest_dt FROM i LEFT JOIN p ON p.item_id = i.item_id
"""

ITEM_PRICE_AS_OF_SQL = """
SELECT item_id, sale_id, price, dt FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY dt DESC, sale_id DESC) AS rn
  FROM goods_sales WHERE dt <= DATE '2023-01-01' AND price IS NOT NULL) WHERE rn = 1
"""

ITEM_PRICE_HISTORY_SQL = """
WITH s AS (
  SELECT *, lag(price) OVER w AS pp, row_number() OVER w AS rn
  FROM goods_sales WHERE price IS NOT NULL AND dt IS NOT NULL
  WINDOW w AS (PARTITION BY item_id ORDER BY dt, sale_id)),
v AS (SELECT item_id, sale_id, price, dt AS valid_from FROM s WHERE rn = 1 OR price <> pp)
SELECT item_id, sale_id, price, valid_from,
  coalesce(lead(valid_from) OVER (PARTITION BY item_id ORDER BY valid_from, sale_id) - 1, DATE '9999-12-31') AS valid_to
FROM v
"""

ITEM_PRICE_RUNS_SQL = """
WITH s AS (
  SELECT *, lag(price) OVER w AS pp, row_number() OVER w AS rn FROM goods_sales
  WINDOW w AS (PARTITION BY item_id ORDER BY sale_id)),
g AS (SELECT *, sum(CASE WHEN price IS NOT NULL AND (rn = 1 OR pp IS NULL OR pp <> price) THEN 1 ELSE 0 END)
        OVER (PARTITION BY item_id ORDER BY sale_id) AS grp FROM s)
SELECT item_id, price, min(sale_id) AS first_sale_id, max(sale_id) AS last_sale_id, count(*) AS n_sales
FROM g WHERE price IS NOT NULL GROUP BY item_id, grp, price
"""

_TABLE_RUNS_SQL = """
WITH s AS (SELECT sale_id, price, lag(price) OVER (ORDER BY sale_id) AS pp,
                  row_number() OVER (ORDER BY sale_id) AS rn FROM goods_sales),
g AS (SELECT *, sum(CASE WHEN price IS NOT NULL AND (rn = 1 OR pp IS NULL OR pp <> price) THEN 1 ELSE 0 END)
        OVER (ORDER BY sale_id) AS grp FROM s),
r AS (SELECT price, min(sale_id) AS first_sale_id, max(sale_id) AS last_sale_id, count(*) AS n
      FROM g WHERE price IS NOT NULL GROUP BY grp, price)
"""

PRICE_RUNS_EXACT_THREE_SQL = _TABLE_RUNS_SQL + "SELECT price, first_sale_id, last_sale_id FROM r WHERE n = 3"
