"""Jobs over ``daily_balances``: fill, latest balance, active periods, gaps, ingest.

``daily_balances(acct_id, d, b)``: one balance per account and day, with
missing days, NULL balances, re-delivered rows and conflicting re-deliveries.
Facts are first reduced to one row per account and day, which Spark combines
map-side; an account is then as long as its calendar and scanned by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.operators.dedup import distinct_rows, split_conflicts
from sediment.operators.periods import active_periods, missing_stretches, round_half_away
from sediment.operators.scan import Scan, day_number, ordered_scan
from sediment.session import work_dir
from sediment.sources.sinks import write_snapshot
from sediment.sources.tables import read_table


def balances(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "daily_balances")


def _day(pos: str):
    return F.date_add(F.lit("1970-01-01").cast("date"), F.col(pos).cast("int"))


def balance_forward_fill(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct row; a NULL balance takes the account's latest earlier
    day's largest known balance (NULL when there is none)."""
    rows = distinct_rows(balances(spark, base))
    per_day = rows.groupBy("acct_id", "d").agg(F.max("b").alias("day_b"))
    carried = ordered_scan(
        per_day.withColumn("pos", day_number("d")),
        ["acct_id"],
        ["pos"],
        [Scan("carry_before", F.col("day_b"), "fill")],
    ).select("acct_id", "d", "fill")
    nulls = rows.filter(F.col("b").isNull()).select("acct_id", "d")
    filled = nulls.join(carried, ["acct_id", "d"], "left").select("acct_id", "d", F.col("fill").alias("b"))
    return rows.filter(F.col("b").isNotNull()).unionByName(filled)


def latest_balance_per_account(spark: SparkSession, base: str) -> DataFrame:
    """Per account, the latest day with a known balance and its largest balance."""
    best = F.max(F.struct("d", "b")).alias("best")
    return (
        balances(spark, base)
        .filter(F.col("b").isNotNull())
        .groupBy("acct_id")
        .agg(best)
        .select("acct_id", "best.d", "best.b")
    )


def _periods(spark: SparkSession, base: str) -> DataFrame:
    rows = distinct_rows(balances(spark, base)).filter(F.col("b").isNotNull() & (F.col("b") != 0))
    per_day = rows.groupBy("acct_id", "d").agg(F.sum("b").alias("s"), F.count("b").alias("c"))
    per_day = per_day.withColumn("pos", day_number("d"))
    runs = active_periods(
        per_day, ["acct_id"], "pos",
        aggs=[F.sum("s").alias("total"), F.sum("c").alias("cnt")],
    )
    return runs.select(
        "acct_id",
        _day("first").alias("start_dt"),
        _day("last").alias("end_dt"),
        F.col("n").cast("int").alias("n_days"),
        "total",
        "cnt",
    )


def active_balance_periods(spark: SparkSession, base: str) -> DataFrame:
    """Unbroken periods of non-zero balance with their rounded mean balance."""
    return _periods(spark, base).select(
        "acct_id", "start_dt", "end_dt", round_half_away("total", "cnt").alias("avg_balance")
    )


def longest_active_period(spark: SparkSession, base: str) -> DataFrame:
    """Per account, its longest period; the earliest of equally long ones."""
    p = _periods(spark, base)
    rank = F.struct(F.col("n_days"), F.negative(day_number("start_dt")))
    best = F.max_by(F.struct("start_dt", "end_dt", "n_days"), rank).alias("best")
    return p.groupBy("acct_id").agg(best).select("acct_id", "best.start_dt", "best.end_dt", "best.n_days")


def missing_balance_days(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of days with no row at all inside each account's span."""
    present = balances(spark, base).select("acct_id", day_number("d").alias("pos")).distinct()
    gaps = missing_stretches(present, ["acct_id"], "pos")
    return gaps.select(
        "acct_id",
        _day("gap_first").alias("gap_start"),
        _day("gap_last").alias("gap_end"),
        (F.col("gap_last") - F.col("gap_first") + 1).cast("int").alias("n_days"),
    )


def balance_month_end(spark: SparkSession, base: str) -> DataFrame:
    """Each account's balance at every month end from the month of its first
    row to the month of its last: the largest known balance of the latest
    day on or before the month end (NULL before the first known balance).

    The month ends are probe rows merged into the account's day stream, and
    each probe carries the latest known day balance -- an as-of lookup by a
    scan instead of a range join.
    """
    rows = balances(spark, base)
    per_day = rows.groupBy("acct_id", "d").agg(F.max("b").alias("day_b"))
    span = rows.groupBy("acct_id").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    months = span.select(
        "acct_id",
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("m"),
    ).select("acct_id", F.last_day("m").alias("d"))
    stream = per_day.select("acct_id", "d", "day_b", F.lit(0).alias("kind")).unionByName(
        months.select("acct_id", "d", F.lit(None).cast("bigint").alias("day_b"), F.lit(1).alias("kind"))
    ).withColumn("pos", day_number("d"))
    carried = ordered_scan(
        stream, ["acct_id"], ["pos", "kind"], [Scan("carry", F.col("day_b"), "b")]
    )
    return carried.filter(F.col("kind") == 1).select("acct_id", F.col("d").alias("month_end"), "b")


def clean_balances(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): one row per account and day whose re-deliveries
    agree, and every distinct row of the days whose rows disagree."""
    return split_conflicts(df, ["acct_id", "d"])


def daily_balances_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read with the declared schema, quarantine conflicting days and write
    the clean table (and the quarantine beside it); returns the clean table."""
    clean, bad = clean_balances(balances(spark, base))
    out = out or work_dir(spark, "daily_balances_ingest")
    write_snapshot(bad.withColumn("reason", F.lit("conflicting balances")), f"{out}/quarantine")
    return write_snapshot(clean, f"{out}/clean")


def average_daily_balance(spark: SparkSession, base: str) -> DataFrame:
    """Each account's mean balance per calendar month, every day weighing the
    same: a day without a known balance has that of the last day with one.

    A known balance holds until the next, or to the account's last recorded
    day.  Such a stretch is cut at month ends only, so its days are counted
    and never become rows.
    """
    rows = balances(spark, base)
    known = rows.filter(F.col("b").isNotNull()).groupBy("acct_id", "d").agg(F.max("b").alias("b"))
    # The day after the last recorded one closes an account's last stretch.
    closing = rows.groupBy("acct_id").agg(F.date_add(F.max("d"), 1).alias("d")).withColumn("b", F.lit(None).cast("bigint"))
    held = ordered_scan(
        known.unionByName(closing).withColumn("pos", day_number("d")),
        ["acct_id"],
        ["pos"],
        [Scan("next", F.col("pos"), "until")],
    ).filter(F.col("b").isNotNull())
    last = _day("until") - F.expr("INTERVAL 1 DAY")
    months = F.sequence(F.trunc("d", "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    n = F.datediff(F.least(last, F.last_day("month")), F.greatest("d", "month")) + 1
    total = F.sum(F.col("b").cast("decimal(20,0)") * F.col("n").cast("decimal(10,0)"))
    return (
        held.withColumn("month", F.explode(months))
        .withColumn("n", n)
        .groupBy("acct_id", "month")
        .agg(F.sum("n").cast("int").alias("n_days"), total.cast("double").alias("total"))
        .select("acct_id", "month", "n_days", (F.col("total") / F.col("n_days")).alias("avg_balance"))
    )


# DuckDB statements stating the same results, used as independent checks.
BALANCE_FORWARD_FILL_SQL = """
WITH r AS (SELECT DISTINCT * FROM daily_balances),
k AS (SELECT acct_id, d, max(b) AS mb FROM r WHERE b IS NOT NULL GROUP BY 1, 2)
SELECT r.acct_id, r.d, coalesce(r.b, (SELECT arg_max(k.mb, k.d) FROM k WHERE k.acct_id = r.acct_id AND k.d < r.d)) AS b
FROM r
"""

LATEST_BALANCE_PER_ACCOUNT_SQL = """
SELECT acct_id, max(d) AS d, arg_max(b, (d, b)) AS b FROM daily_balances WHERE b IS NOT NULL GROUP BY 1
"""

_PERIODS_SQL = """
WITH r AS (SELECT DISTINCT * FROM daily_balances WHERE b IS NOT NULL AND b <> 0),
dd AS (SELECT DISTINCT acct_id, d FROM r),
g AS (SELECT acct_id, d, d - CAST(row_number() OVER (PARTITION BY acct_id ORDER BY d) AS INTEGER) AS grp FROM dd),
p AS (SELECT g.acct_id, min(g.d) AS start_dt, max(g.d) AS end_dt, count(*) AS n_days, grp FROM g GROUP BY g.acct_id, grp),
a AS (SELECT p.acct_id, p.start_dt, p.end_dt, p.n_days, sum(r.b) AS s, count(*) AS c
      FROM p JOIN r ON r.acct_id = p.acct_id AND r.d BETWEEN p.start_dt AND p.end_dt
      GROUP BY 1, 2, 3, 4)
"""

ACTIVE_BALANCE_PERIODS_SQL = _PERIODS_SQL + """
SELECT acct_id, start_dt, end_dt, CAST(round(CAST(s AS DECIMAL(38, 6)) / c) AS BIGINT) AS avg_balance FROM a
"""

LONGEST_ACTIVE_PERIOD_SQL = _PERIODS_SQL + """
SELECT acct_id, start_dt, end_dt, CAST(n_days AS INTEGER) AS n_days FROM (
  SELECT *, row_number() OVER (PARTITION BY acct_id ORDER BY n_days DESC, start_dt) AS rn FROM a) WHERE rn = 1
"""

MISSING_BALANCE_DAYS_SQL = """
WITH dd AS (SELECT DISTINCT acct_id, d FROM daily_balances),
n AS (SELECT acct_id, d, lead(d) OVER (PARTITION BY acct_id ORDER BY d) AS nd FROM dd)
SELECT acct_id, d + 1 AS gap_start, nd - 1 AS gap_end, CAST(nd - d - 1 AS INTEGER) AS n_days FROM n WHERE nd > d + 1
"""

BALANCE_MONTH_END_SQL = """
WITH s AS (SELECT acct_id, min(d) AS lo, max(d) AS hi FROM daily_balances GROUP BY 1),
m AS (SELECT acct_id, last_day(CAST(g.m AS DATE)) AS month_end FROM s,
      generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH) AS g(m)),
k AS (SELECT acct_id, d, max(b) AS mb FROM daily_balances WHERE b IS NOT NULL GROUP BY 1, 2)
SELECT m.acct_id, m.month_end, (SELECT arg_max(k.mb, k.d) FROM k WHERE k.acct_id = m.acct_id AND k.d <= m.month_end) AS b
FROM m
"""

DAILY_BALANCES_INGEST_SQL = """
WITH r AS (SELECT DISTINCT * FROM daily_balances)
SELECT acct_id, d, any_value(b) AS b FROM r GROUP BY 1, 2 HAVING count(*) = 1
"""

AVERAGE_DAILY_BALANCE_SQL = """
WITH k AS (SELECT acct_id, d, max(b) AS b FROM daily_balances GROUP BY 1, 2),
s AS (SELECT acct_id, min(d) FILTER (WHERE b IS NOT NULL) AS lo, max(d) AS hi FROM k GROUP BY 1),
days AS (SELECT acct_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM s WHERE lo IS NOT NULL),
f AS (SELECT acct_id, d, last_value(k.b IGNORE NULLS) OVER (PARTITION BY acct_id ORDER BY d) AS b
      FROM days LEFT JOIN k USING (acct_id, d))
SELECT acct_id, CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS INTEGER) AS n_days, avg(b) AS avg_balance
FROM f GROUP BY 1, 2
"""
