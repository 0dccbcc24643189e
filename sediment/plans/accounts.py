"""Jobs over the hash-keyed type-2 account dimension and its feed.

``account_versions`` is keyed by ``hk``, the SHA-1 digest of the prefix
``test`` and the business key; the business key itself is not stored, so the
feed is hashed before it is joined.  Intervals are half-open dates and the
open version ends ``9999-12-31``.  Changes are detected by comparing a
SHA-256 checksum of the tracked values instead of the values themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sediment.functions.hashing import business_hash, value_checksum
from sediment.operators.latest import latest_per_key
from sediment.operators.scan import Scan, ordered_scan, span_bucket
from sediment.operators.scd2 import CHANGED, NEW, REJECTED, Dimension, classify, close_versions
from sediment.session import checkpoint_root, work_dir
from sediment.sources.sinks import write_snapshot
from sediment.sources.tables import read_table

OPEN_END = "9999-12-31"
AS_OF = "2024-01-01"
LOAD_DATE = "2026-02-01"
# The constant that prefixes every business key before it is hashed.
KEY_PREFIX = "test"
COLUMNS = ["hk", "val", "num", "start_date", "end_date", "checksum"]
SPEC = Dimension(
    key="hk",
    tracked=("val", "num"),
    valid_from="start_date",
    valid_to="end_date",
    open_end=OPEN_END,
    version_order=("start_date", "checksum"),
)


def versions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "account_versions")


def feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "account_feed")


def _open() -> F.Column:
    return F.col("end_date") == F.lit(OPEN_END).cast("date")


def account_current_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The open version of every hash key."""
    return latest_per_key(versions(spark, base).filter(_open()), ["hk"], ["start_date", "checksum"]).select(*COLUMNS)


def account_as_of(spark: SparkSession, base: str, day: str = AS_OF) -> DataFrame:
    """Each key's version valid on ``day`` (``start_date <= day < end_date``)."""
    d = F.lit(day).cast("date")
    valid = versions(spark, base).filter((F.col("start_date") <= d) & (F.col("end_date") > d))
    return latest_per_key(valid, ["hk"], ["start_date", "checksum"]).select(*COLUMNS)


def account_dimension_check(spark: SparkSession, base: str, days: int = 365) -> DataFrame:
    """Keys with no or several open versions, overlapping or inverted
    versions, or a stored checksum that disagrees with the values."""
    v = versions(spark, base).dropDuplicates()
    opens = v.groupBy("hk").agg(F.count(F.when(_open(), 1)).alias("n_open")).select(
        "hk",
        F.when(F.col("n_open") == 0, F.lit("no_open")).when(F.col("n_open") > 1, F.lit("many_open")).alias("problem"),
    ).filter(F.col("problem").isNotNull())
    bad_interval = F.col("start_date").isNull() | (F.col("end_date") <= F.col("start_date"))
    inverted = v.filter(bad_interval).select("hk").distinct().withColumn("problem", F.lit("inverted"))
    valid = v.filter(~bad_interval)
    # Half-open: a version overlaps an earlier one when it starts before the
    # latest end among the versions that start no later than it.
    scanned = ordered_scan(
        valid, ["hk"], ["start_date", "end_date", "checksum", "val", "num"],
        [Scan("cummax_before", F.col("end_date"), "__reach")], bucket=span_bucket("start_date", days),
    )
    overlap = scanned.filter(F.col("__reach") > F.col("start_date")).select("hk").distinct().withColumn(
        "problem", F.lit("overlap")
    )
    bad_sum = (
        v.filter(~F.col("checksum").eqNullSafe(value_checksum(F.col("val"), F.col("num"))))
        .select("hk").distinct().withColumn("problem", F.lit("bad_checksum"))
    )
    return opens.unionByName(inverted).unionByName(overlap).unionByName(bad_sum)


def _month(c: str) -> Column:
    """Months since year 0, so that neighbours differ by one."""
    return F.year(c) * 12 + F.month(c) - 1


def counting_months(rows: DataFrame, last: int) -> DataFrame:
    """``(hk, first, last, num)``: the months up to ``last`` at whose end a
    version counts.  Versions are valid from the month they start in to the one
    before that of their end.  Only keys whose versions overlap, which are few,
    are looked at month by month."""
    valid = rows.select("*", _month("start_date").alias("first"), F.least(_month("end_date") - 1, F.lit(last)).alias("last")).filter("first <= last")
    by_start = Window.partitionBy("hk").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    marked = valid.withColumn("overlaps", F.coalesce(F.max("last").over(by_start) >= F.col("first"), F.lit(False)))
    marked = marked.withColumn("overlaps", F.max("overlaps").over(Window.partitionBy("hk")))
    each = marked.filter("overlaps").withColumn("month", F.explode(F.sequence("first", "last")))
    counts = each.groupBy("hk", "month").agg(F.max(F.struct("start_date", "checksum", "end_date", "num")).alias("own"))
    return marked.filter("NOT overlaps").select("hk", "first", "last", "num").unionByName(
        counts.select("hk", F.col("month").alias("first"), F.col("month").alias("last"), "own.num")
    )


def account_totals_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Accounts valid at each month's end, their total, and how many joined or
    left since the month before: sums of what changes in a month, never a row
    per account and month."""
    v = versions(spark, base)
    earliest, latest = v.agg(F.min(_month("start_date")), F.max(_month("start_date"))).first()
    if earliest is None:
        earliest, latest = 0, -1
    around = Window.partitionBy("hk").orderBy("first")
    joins = F.coalesce(F.lag("last").over(around) < F.col("first") - 1, F.lit(True)).cast("long")
    leaves = F.coalesce(F.lead("first").over(around) > F.col("last") + 1, F.lit(True)).cast("long")
    event = lambda at, n, joined, left: F.struct(
        at.alias("at"), F.lit(n).alias("n"), (F.coalesce("num", F.lit(0)) * n).alias("num"), joined.alias("joined"), left.alias("left")
    )
    ranges = counting_months(v, latest).withColumns({"joins": joins, "leaves": leaves})
    none = F.lit(0).cast("long")
    events = ranges.select(F.inline(F.array(event(F.col("first"), 1, F.col("joins"), none), event(F.col("last") + 1, -1, none, F.col("leaves")))))
    sums = events.groupBy("at").agg(*[F.sum(c).alias(c) for c in ("n", "num", "joined", "left")])
    # One row a month, however many accounts there are.
    upto = Window.partitionBy().orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    months = spark.range(earliest, latest + 1).select(F.col("id").cast("int").alias("at"))
    return months.join(sums, "at", "left").select(
        F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1)).alias("month"),
        whole(F.sum("n").over(upto)).alias("n_accounts"),
        whole(F.sum("num").over(upto)).alias("total_num"),
        whole(F.col("joined")).alias("n_joined"),
        whole(F.col("left")).alias("n_left"),
    )


def hashed_feed(spark: SparkSession, base: str) -> DataFrame:
    """The feed's distinct rows with their digest key and checksum."""
    return feed(spark, base).select("bk", "val", "num").dropDuplicates().select(
        "bk", business_hash(KEY_PREFIX, F.col("bk")).alias("hk"), "val", "num",
        value_checksum(F.col("val"), F.col("num")).alias("checksum"),
    )


def _classified(rows: DataFrame, dimension: DataFrame) -> tuple[DataFrame, DataFrame]:
    checkpoint_root(rows.sparkSession)
    per_bk = rows.groupBy("bk").agg(F.count(F.lit(1)).alias("n"))
    clean = rows.join(per_bk.filter("n = 1").select("bk"), "bk", "left_semi")
    rejected = rows.join(per_bk.filter("n > 1").select("bk"), "bk", "left_semi")
    compare = F.col("checksum").eqNullSafe(F.col("__cur.checksum"))
    return classify(clean, dimension.filter(_open()), SPEC, compare=compare).checkpoint(), rejected


def scd2_change_set_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct feed key as new, changed, unchanged or rejected."""
    classified, rejected = _classified(hashed_feed(spark, base), versions(spark, base))
    return classified.select("bk", "hk", "change").unionByName(
        rejected.select("bk", "hk").distinct().withColumn("change", F.lit(REJECTED))
    )


def merge_feed(rows: DataFrame, dimension: DataFrame, as_of: str, out: str) -> tuple[DataFrame, bool]:
    """``dimension`` with the hashed feed ``rows`` merged as of ``as_of``,
    written under ``out``, and whether that changed any version.

    Feed keys sent with differing rows are written to the quarantine beside
    the new snapshot.  A version that started on ``as_of`` itself is replaced by
    a changed one; a change to one that starts later raises a ``ValueError``.
    """
    classified, rejected = _classified(rows, dimension)
    day = F.lit(as_of).cast("date")
    if not classified.filter(F.col("__close") & (F.col("__cur.start_date") > day)).isEmpty():
        raise ValueError(f"the feed changes versions that start after {as_of}")
    same_day = classified.filter(F.col("__close") & (F.col("__cur.start_date") == day)).select("hk", F.col("__cur.end_date").alias("end_date"))
    if not same_day.isEmpty():
        dimension = dimension.join(same_day, ["hk", "end_date"], "left_anti")
    added = classified.filter(F.col("change").isin(NEW, CHANGED)).select(
        "hk", "val", "num", day.alias("start_date"), F.lit(OPEN_END).cast("date").alias("end_date"), "checksum"
    )
    closing = classified.filter("__close").select("hk", F.col("__cur.end_date").alias("end_date"))
    closed = close_versions(dimension, closing, ["hk", "end_date"], SPEC, day)
    write_snapshot(rejected.withColumn("reason", F.lit("conflicting feed rows")), f"{out}/quarantine")
    changed = not classified.filter(F.col("change").isin(NEW, CHANGED) | F.col("__close")).isEmpty()
    return write_snapshot(closed.select(*COLUMNS).unionByName(added), f"{out}/dimension"), changed


def scd2_load_accounts_hashed(
    spark: SparkSession, base: str, as_of: str = LOAD_DATE, out: str | None = None
) -> DataFrame:
    """The account dimension after merging the feed as of ``as_of``."""
    out = out or work_dir(spark, "scd2_load_accounts_hashed")
    return merge_feed(hashed_feed(spark, base), versions(spark, base), as_of, out)[0]


def account_dimension_replay(
    spark: SparkSession, base: str, as_of: str = LOAD_DATE, out: str | None = None
) -> DataFrame:
    """The account dimension after merging the same feed twice.

    The second load runs on the dimension that the first has written; it fails
    if it closes, adds or alters a version.
    """
    out = out or work_dir(spark, "account_dimension_replay")
    rows = hashed_feed(spark, base)
    first, _ = merge_feed(rows, versions(spark, base), as_of, f"{out}/first")
    second, changed = merge_feed(rows, first, as_of, f"{out}/second")
    if changed:
        raise RuntimeError("loading the same account feed again changed the dimension")
    return second


# DuckDB statements stating the same results, used as independent checks.
ACCOUNT_TOTALS_BY_MONTH_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(start_date)), date_trunc('month', max(start_date)), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM account_versions),
c AS (SELECT m.month, v.hk, v.num FROM m JOIN account_versions v ON v.start_date <= last_day(m.month) AND last_day(m.month) < v.end_date
      QUALIFY row_number() OVER (PARTITION BY m.month, v.hk ORDER BY v.start_date DESC, v.checksum DESC NULLS LAST, v.end_date DESC) = 1),
j AS (SELECT month, count(*) AS n FROM c WHERE NOT EXISTS (SELECT 1 FROM c p WHERE p.hk = c.hk AND p.month = c.month - INTERVAL 1 MONTH) GROUP BY 1),
l AS (SELECT month + INTERVAL 1 MONTH AS month, count(*) AS n FROM c WHERE NOT EXISTS (SELECT 1 FROM c p WHERE p.hk = c.hk AND p.month = c.month + INTERVAL 1 MONTH) GROUP BY 1),
t AS (SELECT month, count(*) AS n, sum(num) AS total FROM c GROUP BY 1)
SELECT m.month, coalesce(t.n, 0) AS n_accounts, CAST(coalesce(t.total, 0) AS BIGINT) AS total_num, coalesce(j.n, 0) AS n_joined, coalesce(l.n, 0) AS n_left
FROM m LEFT JOIN t ON t.month = m.month LEFT JOIN j ON j.month = m.month LEFT JOIN l ON l.month = m.month
"""

ACCOUNT_CURRENT_SNAPSHOT_SQL = """
SELECT hk, val, num, start_date, end_date, checksum FROM (
  SELECT *, row_number() OVER (PARTITION BY hk ORDER BY start_date DESC NULLS LAST, checksum DESC NULLS LAST) AS rn
  FROM account_versions WHERE end_date = DATE '9999-12-31') WHERE rn = 1
"""

ACCOUNT_AS_OF_SQL = """
SELECT hk, val, num, start_date, end_date, checksum FROM (
  SELECT *, row_number() OVER (PARTITION BY hk ORDER BY start_date DESC, checksum DESC NULLS LAST) AS rn
  FROM account_versions WHERE start_date <= DATE '2024-01-01' AND end_date > DATE '2024-01-01') WHERE rn = 1
"""

_CHECKSUM_SQL = "lower(sha256(coalesce({v}, '') || chr(1) || coalesce(CAST({n} AS VARCHAR), '')))"

ACCOUNT_DIMENSION_CHECK_SQL = """
WITH v AS (SELECT DISTINCT * FROM account_versions),
o AS (SELECT hk, count(*) FILTER (WHERE end_date = DATE '9999-12-31') AS n FROM v GROUP BY 1),
ok AS (SELECT * FROM v WHERE start_date IS NOT NULL AND end_date > start_date)
SELECT hk, 'no_open' AS problem FROM o WHERE n = 0
UNION ALL SELECT hk, 'many_open' FROM o WHERE n > 1
UNION ALL SELECT DISTINCT hk, 'inverted' FROM v WHERE start_date IS NULL OR end_date <= start_date
UNION ALL SELECT DISTINCT a.hk, 'overlap' FROM ok a JOIN ok b ON a.hk = b.hk
  AND (a.start_date, a.end_date, a.checksum, a.val, a.num) IS DISTINCT FROM (b.start_date, b.end_date, b.checksum, b.val, b.num)
  AND a.start_date < b.end_date AND b.start_date < a.end_date
UNION ALL SELECT DISTINCT hk, 'bad_checksum' FROM v
  WHERE checksum IS DISTINCT FROM """ + _CHECKSUM_SQL.format(v="val", n="num") + """
"""

_FEED_SQL = """
WITH f AS (SELECT DISTINCT bk, val, num FROM account_feed),
h AS (SELECT bk, unhex(sha1('test' || bk)) AS hk, val, num, """ + _CHECKSUM_SQL.format(v="val", n="num") + """ AS checksum
      FROM f),
n AS (SELECT bk, count(*) AS c FROM h GROUP BY 1),
o AS (SELECT * FROM account_versions WHERE end_date = DATE '9999-12-31'),
cur AS (SELECT hk, arg_max(checksum, (start_date, checksum)) AS cs, arg_max(end_date, (start_date, checksum)) AS ed
        FROM o GROUP BY 1),
c AS (SELECT h.*, CASE WHEN n.c > 1 THEN 'rejected' WHEN cur.hk IS NULL THEN 'new'
                       WHEN cur.cs = h.checksum THEN 'unchanged' ELSE 'changed' END AS change
      FROM h JOIN n USING (bk) LEFT JOIN cur USING (hk))
"""

SCD2_CHANGE_SET_ACCOUNTS_SQL = _FEED_SQL + "SELECT DISTINCT bk, hk, change FROM c"

SCD2_LOAD_ACCOUNTS_HASHED_SQL = _FEED_SQL + """
SELECT v.hk, v.val, v.num, v.start_date,
  CASE WHEN v.end_date = DATE '9999-12-31' AND EXISTS (SELECT 1 FROM c WHERE c.hk = v.hk AND c.change = 'changed')
       THEN DATE '2026-02-01' ELSE v.end_date END AS end_date, v.checksum
FROM account_versions v
UNION ALL
SELECT hk, val, num, DATE '2026-02-01', DATE '9999-12-31', checksum FROM c WHERE change IN ('new', 'changed')
"""
