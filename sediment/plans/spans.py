"""Jobs over ``spans``: validity histories of one id, joined, checked, gap-listed.

``spans(id, side, sd, ed, val)``: versions of the ``left`` and ``right``
histories of an id with inclusive bounds; ``5999-12-31 00:00:00`` is the open
end.  ``third_spans(id, sd, ed, val)`` holds a third history of the same ids.
The join and check operators are in :mod:`sediment.operators.history`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.operators.history import coverage_gaps, join_histories, overlap_problems
from sediment.operators.runs import mark_runs
from sediment.operators.scan import span_bucket, split_crowded
from sediment.session import work_dir
from sediment.sources.sinks import write_snapshot
from sediment.sources.tables import read_table

OPEN_END = "5999-12-31 00:00:00"
# The timeline joined on starts reports its last version as ending one
# second before the open end, as its cuts do for every other version.
STARTS_LAST_END = "5999-12-30 23:59:59"
SIDES = ("left", "right")
THIRD = "third"


def spans(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "spans")


def history_join_on_starts(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """One timeline per id, cut wherever a version of either side starts."""
    return join_histories(
        spans(spark, base), "id", "side", "sd", "ed", "val", SIDES,
        open_end=OPEN_END, cut_after_ends=False, last_end=STARTS_LAST_END, names=("x", "y"), days=days,
    )


def history_join_with_gaps(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """One timeline per id, cut at every start and one second after every
    closed end; stretches no side covers stay, with NULL values."""
    return _join_with_gaps(spans(spark, base), days)


def _join_with_gaps(rows: DataFrame, days: int | None) -> DataFrame:
    return join_histories(
        rows, "id", "side", "sd", "ed", "val", SIDES,
        open_end=OPEN_END, cut_after_ends=True, last_end=OPEN_END, names=("x", "y"), days=days,
    )


def history_join_compact(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """The timeline of ``history_join_with_gaps`` with adjacent rows that carry
    the same (x, y) -- NULL equal to NULL -- merged into one row."""

    def merged(rows: DataFrame, cut: Column | None) -> DataFrame:
        joined = _join_with_gaps(rows, None if cut is None else days)
        return mark_runs(joined, ["id"], ["sd"], ["x", "y"], bucket=cut, null_breaks=False)

    marked = split_crowded(spans(spark, base), ["id"], span_bucket("sd", days), merged)
    return marked.groupBy("id", "run_start").agg(
        F.min("sd").alias("sd"), F.max("ed").alias("ed"), F.first("x").alias("x"), F.first("y").alias("y")
    ).drop("run_start")


def spans_overlap_check(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ids and sides whose versions overlap or run backwards, written as the
    quarantine list that the joins' callers exclude."""
    problems = overlap_problems(spans(spark, base), ["id", "side"], "sd", "ed")
    out = out or work_dir(spark, "spans_overlap_check")
    return write_snapshot(problems, out)


def history_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Stretches inside each id and side's history that no version covers."""
    return coverage_gaps(spans(spark, base), ["id", "side"], "sd", "ed")


def history_join_three_sides(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """One timeline per id from the histories of both sides and the third
    table, cut wherever a version of any of them starts."""
    third = read_table(spark, base, "third_spans").withColumn("side", F.lit(THIRD))
    rows = spans(spark, base).filter(F.col("side").isin(*SIDES)).unionByName(third)
    return join_histories(
        rows, "id", "side", "sd", "ed", "val", (*SIDES, THIRD),
        open_end=OPEN_END, cut_after_ends=False, last_end=STARTS_LAST_END, names=("x", "y", "z"), days=days,
    )


# DuckDB statements stating the same results, used as independent checks.
_JOIN_SQL = """
WITH r AS (SELECT DISTINCT * FROM spans WHERE side IN ('left', 'right')),
c AS (SELECT DISTINCT id, cut FROM ({cuts})),
e AS (SELECT id, cut, coalesce(lead(cut) OVER (PARTITION BY id ORDER BY cut) - INTERVAL 1 SECOND,
                               TIMESTAMP '{last}') AS ed FROM c)
SELECT e.id, e.cut AS sd, e.ed,
  (SELECT arg_max([val], (sd, val IS NOT NULL, val))[1] FROM r WHERE r.id = e.id AND side = 'left'
     AND r.sd <= e.cut AND e.cut <= r.ed) AS x,
  (SELECT arg_max([val], (sd, val IS NOT NULL, val))[1] FROM r WHERE r.id = e.id AND side = 'right'
     AND r.sd <= e.cut AND e.cut <= r.ed) AS y
FROM e
"""

HISTORY_JOIN_ON_STARTS_SQL = _JOIN_SQL.format(cuts="SELECT id, sd AS cut FROM r", last=STARTS_LAST_END)

HISTORY_JOIN_THREE_SIDES_SQL = f"""
WITH r AS (SELECT id, side, sd, ed, val FROM spans WHERE side IN ('left', 'right')
           UNION SELECT id, 'third', sd, ed, val FROM third_spans),
c AS (SELECT DISTINCT id, sd FROM r),
best AS (SELECT c.id, c.sd, r.side, arg_max([r.val], (r.sd, r.val IS NOT NULL, r.val))[1] AS val
         FROM c JOIN r ON r.id = c.id AND c.sd BETWEEN r.sd AND r.ed GROUP BY ALL)
SELECT id, c.sd, coalesce(lead(c.sd) OVER (PARTITION BY id ORDER BY c.sd) - INTERVAL 1 SECOND,
                          TIMESTAMP '{STARTS_LAST_END}') AS ed, x.val AS x, y.val AS y, z.val AS z
FROM c LEFT JOIN (FROM best WHERE side = 'left') x USING (id, sd)
  LEFT JOIN (FROM best WHERE side = 'right') y USING (id, sd)
  LEFT JOIN (FROM best WHERE side = 'third') z USING (id, sd)
"""

HISTORY_JOIN_WITH_GAPS_SQL = _JOIN_SQL.format(
    cuts="SELECT id, sd AS cut FROM r UNION ALL SELECT id, ed + INTERVAL 1 SECOND FROM r "
    f"WHERE ed <> TIMESTAMP '{OPEN_END}'",
    last=OPEN_END,
)

HISTORY_JOIN_COMPACT_SQL = "WITH j AS (" + HISTORY_JOIN_WITH_GAPS_SQL + """),
f AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR lag((x, y)) OVER w IS DISTINCT FROM (x, y) THEN 1 ELSE 0 END AS brk
      FROM j WINDOW w AS (PARTITION BY id ORDER BY sd)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY sd) AS grp FROM f)
SELECT id, min(sd) AS sd, max(ed) AS ed, any_value(x) AS x, any_value(y) AS y FROM g GROUP BY id, grp
"""

SPANS_OVERLAP_CHECK_SQL = """
WITH r AS (SELECT DISTINCT * FROM spans)
SELECT DISTINCT id, side, 'inverted' AS problem FROM r WHERE ed < sd
UNION
SELECT DISTINCT a.id, a.side, 'overlap' FROM r a JOIN r b
  ON a.id = b.id AND a.side = b.side AND a.sd <= a.ed AND b.sd <= b.ed
 AND (a.sd, a.ed, a.val) IS DISTINCT FROM (b.sd, b.ed, b.val) AND a.sd <= b.ed AND b.sd <= a.ed
"""

HISTORY_GAP_REPORT_SQL = """
WITH v AS (SELECT DISTINCT id, side, sd, ed FROM spans WHERE sd <= ed),
s AS (SELECT id, side, min(sd) AS lo, max(ed) AS hi FROM spans GROUP BY 1, 2),
b AS (SELECT id, side, sd AS t, 1 AS k FROM v UNION ALL SELECT id, side, ed + INTERVAL 1 SECOND, -1 FROM v),
d AS (SELECT id, side, t, sum(k) AS k FROM b GROUP BY 1, 2, 3),
run AS (SELECT id, side, t, sum(k) OVER (PARTITION BY id, side ORDER BY t) AS depth,
               lead(t) OVER (PARTITION BY id, side ORDER BY t) AS nt FROM d),
inner_gaps AS (SELECT id, side, t AS gap_start, nt - INTERVAL 1 SECOND AS gap_end FROM run WHERE depth = 0 AND nt IS NOT NULL),
cov AS (SELECT id, side, min(sd) AS clo, max(ed) AS chi FROM v GROUP BY 1, 2)
SELECT * FROM inner_gaps
UNION ALL SELECT s.id, s.side, lo, hi FROM s LEFT JOIN cov USING (id, side) WHERE clo IS NULL AND lo <= hi
UNION ALL SELECT s.id, s.side, lo, clo - INTERVAL 1 SECOND FROM s JOIN cov USING (id, side) WHERE lo < clo
UNION ALL SELECT s.id, s.side, chi + INTERVAL 1 SECOND, hi FROM s JOIN cov USING (id, side) WHERE hi > chi
"""
