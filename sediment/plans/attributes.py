"""Jobs over ``attribute_log``: N attribute change logs merged into one history.

``attribute_log(id, load_dt, attr, value)`` stacks three change logs, told
apart by ``attr``.  Merging them is a pivot to one row per id and date (an
aggregate, combined map-side) followed by a forward fill of each attribute and
a look-ahead for each row's end date.  An id has one row a date by then, so no
id is too large for one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.operators.change_logs import history, per_date
from sediment.operators.dedup import distinct_rows
from sediment.operators.runs import mark_runs
from sediment.session import work_dir
from sediment.sources.sinks import write_snapshot
from sediment.sources.tables import read_table

ATTRS = ("attr1", "attr2", "attr3")
AS_OF_DAY = "2020-01-01"


def attribute_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "attribute_log")


def _known(df: DataFrame) -> DataFrame:
    return df.filter(F.col("attr").isin(*ATTRS))


def noted_values(log: DataFrame) -> DataFrame:
    """One row per id and logged date with the value noted for each attribute."""
    wide = [F.when(F.col("attr") == a, F.col("value")).alias(a) for a in ATTRS]
    return per_date([_known(log).select("id", "load_dt", *wide)], "id", "load_dt", ATTRS)


def merge_logs(log: DataFrame) -> DataFrame:
    """One row per id and logged date with every attribute as it stood then."""
    return history(noted_values(log), "id", "load_dt", ATTRS)


def attribute_history_merge(spark: SparkSession, base: str) -> DataFrame:
    """The attr1..attr3 logs merged into one interval history per id."""
    return merge_logs(attribute_log(spark, base))


def attribute_history_compact(spark: SparkSession, base: str) -> DataFrame:
    """The merged history with adjacent equal versions joined into one."""
    merged = merge_logs(attribute_log(spark, base))
    marked = mark_runs(merged, ["id"], ["start_dt"], list(ATTRS), null_breaks=False)
    return marked.groupBy("id", "run_start").agg(
        F.min("start_dt").alias("start_dt"), F.max("end_dt").alias("end_dt"), *[F.first(a).alias(a) for a in ATTRS]
    ).drop("run_start")


def attribute_as_of(spark: SparkSession, base: str, day: str = AS_OF_DAY) -> DataFrame:
    """Every id's attributes as they stood on ``day``.

    The merged row in force on ``day`` is the id's last logged date on or
    before it, and its values are each attribute's latest known value up to
    then; so one aggregate over the rows up to ``day`` gives the answer, and
    the filter reaches the Parquet scan.
    """
    log = _known(attribute_log(spark, base)).filter(F.col("load_dt") <= F.lit(day).cast("date"))
    latest = [
        F.max(F.when((F.col("attr") == a) & F.col("value").isNotNull(), F.struct("load_dt", "value"))).alias(a)
        for a in ATTRS
    ]
    return log.groupBy("id").agg(*latest).select("id", *[F.col(f"{a}.value").alias(a) for a in ATTRS])


def attribute_log_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Drop re-delivered rows, quarantine unknown logs and write one table
    per attribute log (a folder per ``attr``); returns all clean rows."""
    rows = distinct_rows(attribute_log(spark, base))
    out = out or work_dir(spark, "attribute_log_ingest")
    write_snapshot(rows.filter(~F.coalesce(F.col("attr").isin(*ATTRS), F.lit(False))), f"{out}/quarantine")
    clean = write_snapshot(_known(rows), f"{out}/clean", partition_by=["attr"])
    return clean.select("id", "load_dt", "attr", "value")


# DuckDB statements stating the same results, used as independent checks.
ATTRIBUTE_HISTORY_MERGE_SQL = """
WITH p AS (SELECT id, load_dt,
    max(value) FILTER (WHERE attr = 'attr1') AS a1, max(value) FILTER (WHERE attr = 'attr2') AS a2,
    max(value) FILTER (WHERE attr = 'attr3') AS a3
  FROM attribute_log WHERE attr IN ('attr1', 'attr2', 'attr3') GROUP BY 1, 2)
SELECT id, load_dt AS start_dt,
  coalesce(lead(load_dt) OVER w - 1, DATE '9999-12-31') AS end_dt,
  last_value(a1 IGNORE NULLS) OVER wc AS attr1, last_value(a2 IGNORE NULLS) OVER wc AS attr2,
  last_value(a3 IGNORE NULLS) OVER wc AS attr3
FROM p
WINDOW w AS (PARTITION BY id ORDER BY load_dt),
       wc AS (PARTITION BY id ORDER BY load_dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ATTRIBUTE_HISTORY_COMPACT_SQL = """
WITH m AS (""" + ATTRIBUTE_HISTORY_MERGE_SQL + """),
f AS (SELECT *, CASE WHEN lag((attr1, attr2, attr3)) OVER (PARTITION BY id ORDER BY start_dt)
                     IS NOT DISTINCT FROM (attr1, attr2, attr3)
                     AND row_number() OVER (PARTITION BY id ORDER BY start_dt) > 1 THEN 0 ELSE 1 END AS brk FROM m),
g AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY start_dt) AS grp FROM f)
SELECT id, min(start_dt) AS start_dt, max(end_dt) AS end_dt, any_value(attr1) AS attr1,
       any_value(attr2) AS attr2, any_value(attr3) AS attr3
FROM g GROUP BY id, grp
"""

ATTRIBUTE_AS_OF_SQL = """
WITH m AS (""" + ATTRIBUTE_HISTORY_MERGE_SQL + """)
SELECT id, attr1, attr2, attr3 FROM m WHERE start_dt <= DATE '2020-01-01' AND DATE '2020-01-01' <= end_dt
"""

ATTRIBUTE_LOG_INGEST_SQL = """
SELECT DISTINCT id, load_dt, attr, value FROM attribute_log WHERE attr IN ('attr1', 'attr2', 'attr3')
"""
