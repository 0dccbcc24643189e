"""Jobs over the ``row_changes`` change-data log.

``row_changes(change_seq, id, c1, c2, c3, dml_type, load_dt)``: one row per
change, ``change_seq`` rising with ``load_dt``; ``c1`` and ``c2`` are the
tracked attributes and ``c3`` a free-form note.  Entity sizes are skewed, so
an entity with very many rows is scanned in ranges of ``load_dt``, each by its
own task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.operators.dedup import distinct_rows, split_conflicts
from sediment.operators.latest import latest_per_key
from sediment.operators.runs import collapse_runs, forward_fill
from sediment.operators.scan import Scan, ordered_scan, span_bucket, split_crowded
from sediment.session import work_dir
from sediment.sources.sinks import write_snapshot
from sediment.sources.tables import read_table

COLUMNS = ["change_seq", "id", "c1", "c2", "c3", "dml_type", "load_dt"]
ORDER = ["load_dt", "change_seq"]
# Days of load_dt scanned together by one task within an entity: narrow, so
# that a busy period of a hot entity still splits into many tasks.
DAY_BUCKET = 2
OPEN_END = "9999-12-31 23:59:59"


def changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "row_changes")


def _bucket(days: int) -> Column:
    return span_bucket("load_dt", days)


def tracked(blank_as_null: bool = False) -> Column:
    """The compared attributes; with ``blank_as_null`` an empty string is NULL."""
    if blank_as_null:
        return F.struct(F.nullif(F.col("c1"), F.lit("")).alias("c1"), F.nullif(F.col("c2"), F.lit("")).alias("c2"))
    return F.struct("c1", "c2")


def collapse(df: DataFrame, blank_as_null: bool = False, days: int = DAY_BUCKET) -> DataFrame:
    """Keep each entity's first row and every row whose tracked values differ
    from the previous row's; adjacent repeats go (NULL equals NULL)."""
    return collapse_runs(df, ["id"], ORDER, ["c1", "c2"], blank_as_null=blank_as_null, bucket=_bucket(days))


def collapse_change_runs(spark: SparkSession, base: str, days: int = DAY_BUCKET) -> DataFrame:
    """Rows that change c1 or c2 for their id; '' differs from NULL."""
    return collapse(changes(spark, base), False, days).select(*COLUMNS)


def collapse_change_runs_blank(spark: SparkSession, base: str, days: int = DAY_BUCKET) -> DataFrame:
    """Rows that change c1 or c2 for their id, with '' the same as NULL."""
    return collapse(changes(spark, base), True, days).select(*COLUMNS)


def change_log_forward_fill(spark: SparkSession, base: str, days: int = DAY_BUCKET) -> DataFrame:
    """c1 and c2 filled in place from the last earlier non-NULL value of the id."""
    return split_crowded(
        changes(spark, base), ["id"], _bucket(days),
        lambda rows, cut: forward_fill(distinct_rows(rows), ["id"], ORDER, ["c1", "c2"], bucket=cut),
    ).select(*COLUMNS)


def change_log_latest_state(spark: SparkSession, base: str) -> DataFrame:
    """Each entity's last row by load_dt, then change_seq."""
    return latest_per_key(changes(spark, base), ["id"], ORDER).select(*COLUMNS)


def change_log_to_history(spark: SparkSession, base: str, days: int = DAY_BUCKET) -> DataFrame:
    """Closed validity intervals of (c1, c2) per id from the collapsed log."""
    def closed(rows: DataFrame, cut: Column | None) -> DataFrame:
        kept = collapse_runs(rows, ["id"], ORDER, ["c1", "c2"], bucket=cut)
        return ordered_scan(kept, ["id"], ORDER, [Scan("next", F.col("load_dt"), "__next")], bucket=cut)

    nxt = split_crowded(changes(spark, base), ["id"], _bucket(days), closed)
    return nxt.select(
        "change_seq",
        "id",
        "c1",
        "c2",
        F.col("load_dt").alias("valid_from"),
        F.coalesce(
            F.col("__next") - F.expr("INTERVAL 1 SECOND"), F.lit(OPEN_END).cast("timestamp_ntz")
        ).alias("valid_to"),
    )


def validate_changes(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) change log.

    Re-delivered copies count once.  A ``change_seq`` delivered with
    differing rows, a ``dml_type`` other than ``I``/``U`` and a NULL
    ``change_seq``, ``id`` or ``load_dt`` send the row to quarantine with a
    ``reason``; the clean log has one row per ``change_seq``.
    """
    keyed = df.filter(F.col("change_seq").isNotNull())
    clean, conflicts = split_conflicts(keyed, ["change_seq"])
    bad_row = (
        F.when(F.col("id").isNull(), F.lit("null id"))
        .when(F.col("load_dt").isNull(), F.lit("null load_dt"))
        .when(~F.coalesce(F.col("dml_type").isin("I", "U"), F.lit(False)), F.lit("bad dml_type"))
    )
    checked = clean.withColumn("reason", bad_row)
    quarantine = (
        checked.filter(F.col("reason").isNotNull())
        .unionByName(conflicts.withColumn("reason", F.lit("conflicting copies of change_seq")))
        .unionByName(
            distinct_rows(df.filter(F.col("change_seq").isNull())).withColumn("reason", F.lit("null change_seq"))
        )
    )
    return checked.filter(F.col("reason").isNull()).drop("reason"), quarantine


def row_changes_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read with the declared schema, quarantine invalid rows with a reason
    and write the deduplicated log; returns the written clean log."""
    clean, bad = validate_changes(changes(spark, base))
    out = out or work_dir(spark, "row_changes_ingest")
    write_snapshot(bad, f"{out}/quarantine")
    return write_snapshot(clean.select(*COLUMNS), f"{out}/clean")


# DuckDB statements stating the same results, used as independent checks.
_COLLAPSE_SQL = """
WITH r AS (SELECT DISTINCT * FROM row_changes),
s AS (SELECT *, lag({t}) OVER (PARTITION BY id ORDER BY load_dt, change_seq) AS p,
             row_number() OVER (PARTITION BY id ORDER BY load_dt, change_seq) AS rn FROM r)
SELECT change_seq, id, c1, c2, c3, dml_type, load_dt FROM s WHERE rn = 1 OR p IS DISTINCT FROM {t}
"""

COLLAPSE_CHANGE_RUNS_SQL = _COLLAPSE_SQL.format(t="(c1, c2)")

COLLAPSE_CHANGE_RUNS_BLANK_SQL = _COLLAPSE_SQL.format(t="(nullif(c1, ''), nullif(c2, ''))")

CHANGE_LOG_FORWARD_FILL_SQL = """
SELECT change_seq, id,
  last_value(c1 IGNORE NULLS) OVER w AS c1, last_value(c2 IGNORE NULLS) OVER w AS c2, c3, dml_type, load_dt
FROM (SELECT DISTINCT * FROM row_changes)
WINDOW w AS (PARTITION BY id ORDER BY load_dt, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CHANGE_LOG_LATEST_STATE_SQL = """
SELECT DISTINCT change_seq, id, c1, c2, c3, dml_type, load_dt FROM (
  SELECT *, max((load_dt, change_seq)) OVER (PARTITION BY id) AS m FROM row_changes) WHERE (load_dt, change_seq) = m
"""

CHANGE_LOG_TO_HISTORY_SQL = """
WITH k AS (""" + COLLAPSE_CHANGE_RUNS_SQL + """)
SELECT change_seq, id, c1, c2, load_dt AS valid_from,
  coalesce(lead(load_dt) OVER (PARTITION BY id ORDER BY load_dt, change_seq) - INTERVAL 1 SECOND,
           TIMESTAMP '9999-12-31 23:59:59') AS valid_to
FROM k
"""

ROW_CHANGES_INGEST_SQL = """
WITH r AS (SELECT DISTINCT * FROM row_changes WHERE change_seq IS NOT NULL),
one AS (SELECT change_seq FROM r GROUP BY 1 HAVING count(*) = 1)
SELECT r.* FROM r JOIN one USING (change_seq)
WHERE id IS NOT NULL AND load_dt IS NOT NULL AND dml_type IN ('I', 'U')
"""
