"""Jobs over the type-2 customer dimension and its feed.

``customer_versions`` holds closed intervals: a superseded version ends one
second before the next starts and the open one ends ``9999-12-31 23:59:59``.
``customer_feed`` carries three batches (``batch_no`` with one ``batch_ts``
each) of full customer rows.  A load works out what all pending batches change,
writes the new snapshot once and a progress row after it, so that a stopped load
resumes after its last applied batch and a replay changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sediment.operators.change_logs import history, per_date
from sediment.operators.dedup import split_conflicts
from sediment.operators.history import lookup_at_cuts, overlap_problems
from sediment.operators.graph import dense_numbers
from sediment.operators.latest import latest_per_key, latest_with_ties
from sediment.operators.runs import mark_runs
from sediment.operators.scan import span_bucket
from sediment.operators.scd2 import CHANGED, NEW, Dimension, apply_effective_rows, current_versions
from sediment.operators.snapshots import snapshot_diff
from sediment.session import work_dir
from sediment.sources import progress
from sediment.sources.sinks import write_snapshot
from sediment.sources.tables import SCHEMAS, read_table

OPEN_END = "9999-12-31 23:59:59"
AS_OF = "2024-01-01 00:00:00"
LATER = "2025-01-01 00:00:00"
COLUMNS = ["customer_id", "name", "phone_number", "valid_from", "valid_to", "surrogate_key"]
SPEC = Dimension(
    key="customer_id",
    tracked=("name", "phone_number"),
    valid_from="valid_from",
    valid_to="valid_to",
    open_end=OPEN_END,
    version_order=("valid_from", "surrogate_key"),
)
TIER_SCHEMA = "customer_id BIGINT, tier STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, surrogate_key BIGINT"
TIERS = Dimension(
    key="customer_id",
    tracked=("tier",),
    valid_from="valid_from",
    valid_to="valid_to",
    open_end=OPEN_END,
    version_order=("valid_from", "surrogate_key"),
)
# Days of valid_from scanned together by one task within a customer.
DAY_BUCKET = 180


def versions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "customer_versions")


def feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "customer_feed")


def visits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "customer_visits")


def _open() -> F.Column:
    return F.col("valid_to") == F.lit(OPEN_END).cast("timestamp_ntz")


def customer_current_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The open version of every customer; the latest of several."""
    opened = versions(spark, base).filter(_open())
    return latest_per_key(opened, ["customer_id"], ["valid_from", "surrogate_key"]).select(
        "customer_id", "name", "phone_number", "valid_from", "surrogate_key"
    )


def customer_as_of(spark: SparkSession, base: str, at: str = AS_OF) -> DataFrame:
    """Each customer's version valid at the instant ``at`` (closed bounds)."""
    t = F.lit(at).cast("timestamp_ntz")
    valid = versions(spark, base).filter((F.col("valid_from") <= t) & (F.col("valid_to") >= t))
    return latest_per_key(valid, ["customer_id"], ["valid_from", "surrogate_key"]).select(*COLUMNS)


def customer_snapshot_diff(spark: SparkSession, base: str, earlier: str = AS_OF, later: str = LATER) -> DataFrame:
    """Customers added, removed or changed between two instants."""
    found = snapshot_diff(customer_as_of(spark, base, earlier), customer_as_of(spark, base, later), "customer_id", ["name", "phone_number"])
    return found.select(
        "customer_id", "change", F.col("old.name").alias("old_name"), F.col("new.name").alias("new_name"),
        F.col("old.phone_number").alias("old_phone"), F.col("new.phone_number").alias("new_phone"),
    )


def customer_validity_half_open(spark: SparkSession, base: str) -> DataFrame:
    """Closed intervals with a sentinel end as half-open ones with NULL open."""
    v = versions(spark, base)
    until = F.when(~_open(), F.col("valid_to") + F.expr("INTERVAL 1 SECOND"))
    return v.select("surrogate_key", "customer_id", "name", "phone_number", "valid_from", until.alias("valid_until"))


def customer_versions_compact(spark: SparkSession, base: str, days: int = DAY_BUCKET) -> DataFrame:
    """Adjacent versions with equal name and phone_number merged into one."""
    order = ["valid_from", "surrogate_key"]
    marked = mark_runs(
        versions(spark, base), ["customer_id"], order, ["name", "phone_number"],
        bucket=span_bucket("valid_from", days), null_breaks=False,
    )
    last = F.max_by(F.col("valid_to"), F.struct(*order)).alias("valid_to")
    return (
        marked.groupBy("customer_id", "run_start")
        .agg(F.first("name").alias("name"), F.first("phone_number").alias("phone_number"), last)
        .select(
            "customer_id", "name", "phone_number", F.col("run_start.valid_from").alias("valid_from"), "valid_to",
            F.col("run_start.surrogate_key").alias("surrogate_key"),
        )
    )


def customer_dimension_check(spark: SparkSession, base: str) -> DataFrame:
    """Customers with no open version, several, overlapping or inverted ones."""
    v = versions(spark, base)
    opens = v.groupBy("customer_id").agg(F.count(F.when(_open(), 1)).alias("n_open"))
    counted = opens.select(
        "customer_id",
        F.when(F.col("n_open") == 0, F.lit("no_open")).when(F.col("n_open") > 1, F.lit("many_open")).alias("problem"),
    ).filter(F.col("problem").isNotNull())
    return counted.unionByName(overlap_problems(v, ["customer_id"], "valid_from", "valid_to"))


def customer_feed_latest(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's distinct rows in the latest batch it appears in."""
    rows = feed(spark, base).select("customer_id", "name", "phone_number", "batch_no").distinct()
    return latest_with_ties(rows, ["customer_id"], "batch_no")


def customer_changes(dim: DataFrame, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the feed rows ``batches`` change in ``dim``, all batches at once.

    Returns (changes, quarantine).  ``changes`` has one row per batch and
    customer that gains a version: its values, ``change`` (new or changed),
    ``valid_from`` and ``valid_to``, and in ``closes`` the surrogate key of the
    stored version that it ends.  Customers sent with differing values in a
    batch go to the quarantine and keep what they had.

    A customer has one row per batch, so comparing each with the one before it,
    the first with the stored version, gives what applying the batches one
    after the other would.  Batch times rise with ``batch_no`` and follow the
    starts of all stored versions.
    """
    times = batches.groupBy("batch_no").agg(F.max("batch_ts").alias("valid_from"))
    sent = batches.select("batch_no", "customer_id", *SPEC.tracked).dropDuplicates()
    clean, conflicts = split_conflicts(sent, ["batch_no", "customer_id"])
    rows = clean.join(times, "batch_no").join(current_versions(dim, SPEC), "customer_id", "left")
    line = Window.partitionBy("customer_id").orderBy("batch_no")
    is_open = F.coalesce(F.col("__cur.valid_to") == F.lit(OPEN_END).cast("timestamp_ntz"), F.lit(False))
    stored = F.when(is_open, F.struct(*[F.col(f"__cur.{c}").alias(c) for c in SPEC.tracked]))
    values = F.struct(*SPEC.tracked)
    before = F.when(F.row_number().over(line) == 1, stored).otherwise(F.lag(values).over(line))
    kept = rows.withColumn("__before", before).filter(F.col("__before").isNull() | ~values.eqNullSafe(F.col("__before")))
    first = F.row_number().over(line) == 1
    following = F.lead("valid_from").over(line) - F.expr("INTERVAL 1 SECOND")
    changes = kept.select(
        "batch_no", "customer_id", *SPEC.tracked, "valid_from",
        F.coalesce(following, F.lit(OPEN_END).cast("timestamp_ntz")).alias("valid_to"),
        F.when(first & F.col("__cur").isNull(), F.lit(NEW)).otherwise(F.lit(CHANGED)).alias("change"),
        F.when(first & is_open, F.col("__cur.surrogate_key")).alias("closes"),
    )
    return changes, conflicts


def apply_changes(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """``dim`` with ``changes`` (written, as they are read several times) in it.
    New surrogate keys follow the highest one by batch, then customer."""
    top = dim.agg(F.max("surrogate_key")).first()[0] or 0
    added = dense_numbers(changes.withColumn("__order", F.struct("batch_no", "customer_id")), "__order", "__number")
    added = added.withColumn("surrogate_key", (F.lit(top) + F.col("__number")).cast("bigint"))
    ends = changes.filter("closes IS NOT NULL").select(
        F.col("closes").alias("surrogate_key"), (F.col("valid_from") - F.expr("INTERVAL 1 SECOND")).alias("__end")
    )
    # Closed history passes through without a shuffle.
    ended = dim.filter(_open()).join(ends, "surrogate_key", "left").withColumn("valid_to", F.coalesce("__end", "valid_to"))
    history = dim.filter(~F.coalesce(_open(), F.lit(False)))
    return history.select(*COLUMNS).unionByName(ended.select(*COLUMNS)).unionByName(added.select(*COLUMNS))


def apply_batches(
    spark: SparkSession, start: DataFrame, batches: DataFrame, out: str, upto: int | None = None
) -> DataFrame:
    """The dimension ``start`` after the feed rows ``batches``, going on after
    the last batch recorded in ``out``.

    However many batches are pending, the dimension is written once.  Each load
    writes a folder of its own with the changes, the quarantine and the new
    dimension, then records it; so one that was stopped half-way is never in
    use, and a replay changes nothing.  ``upto`` stops after that batch.
    """
    done = progress.applied(spark, out)
    dim = spark.read.schema(SCHEMAS["customer_versions"]).parquet(f"{done[-1][1]}/dimension") if done else start
    pending = batches.filter(F.col("batch_no") > done[-1][0]) if done else batches
    if upto is not None:
        pending = pending.filter(F.col("batch_no") <= upto)
    last = pending.agg(F.max("batch_no")).first()[0]
    if last is None:
        return dim.select(*COLUMNS)
    load = f"{out}/loads/{uuid.uuid4().hex}"
    changes, conflicts = customer_changes(dim, pending)
    write_snapshot(conflicts, f"{load}/quarantine")
    new = write_snapshot(apply_changes(dim, write_snapshot(changes, f"{load}/changes")), f"{load}/dimension")
    progress.record(spark, out, last, load)
    return new


def scd2_load_customers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The customer dimension after all feed batches, every version."""
    return apply_batches(spark, versions(spark, base), feed(spark, base), out or work_dir(spark, "scd2_load_customers"))


def scd2_change_set_customers(spark: SparkSession, base: str) -> DataFrame:
    """Per batch, the customers it adds a version for: new or changed."""
    changes, _ = customer_changes(versions(spark, base), feed(spark, base))
    return changes.select("batch_no", "customer_id", "name", "phone_number", "change")


def customer_history_join_feed(spark: SparkSession, base: str, days: int = DAY_BUCKET) -> DataFrame:
    """Every store visit with the version of its customer that was valid at
    that moment; of several the latest, and none for an unknown customer.

    Versions and visited moments are swept together in time order, so a
    customer with many visits and versions is never paired with itself.
    """
    rows = visits(spark, base).dropDuplicates()
    version = F.struct("surrogate_key", "name", "phone_number").alias("version")
    known = versions(spark, base).filter(F.col("valid_to").isNotNull()).select(
        "customer_id", F.lit("").alias("side"), "valid_from", "valid_to", version
    )
    moments = rows.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", F.lit("").alias("side"), F.col("visited_at").alias("cut")
    ).distinct()
    found = lookup_at_cuts(known, moments, "customer_id", "side", "valid_from", "valid_to", "version", days=days)
    found = found.filter("covered").select("customer_id", F.col("cut").alias("visited_at"), "val")
    return rows.join(found, ["customer_id", "visited_at"], "left").select(*rows.columns, "val.*")


def customer_profile_merge(spark: SparkSession, base: str) -> DataFrame:
    """Name, phone number and tier of each customer over time, merged from the
    dimension's versions, the feed and the store visits: one row for each date
    on which any of them noted something."""
    day = F.to_date
    logs = [
        versions(spark, base).select("customer_id", day("valid_from").alias("day"), "name", "phone_number"),
        feed(spark, base).select("customer_id", day("batch_ts").alias("day"), "name", "phone_number"),
        visits(spark, base).select("customer_id", day("visited_at").alias("day"), "tier"),
    ]
    attributes = ("name", "phone_number", "tier")
    return history(per_date(logs, "customer_id", "day", attributes), "customer_id", "day", attributes)


def monthly_tiers(rows: DataFrame) -> DataFrame:
    """Per customer and month of visits, the tier noted at the latest visit,
    effective (``valid_from``) at the start of the following month."""
    known = rows.filter(F.col("customer_id").isNotNull() & F.col("tier").isNotNull())
    following = F.add_months(F.trunc("visited_at", "month"), 1).cast("timestamp_ntz")
    return known.groupBy("customer_id", following.alias("valid_from")).agg(
        F.max_by("tier", F.struct("visited_at", "visit_id")).alias("tier")
    )


def load_tiers(spark: SparkSession, start: DataFrame, tiers: DataFrame, out: str) -> DataFrame:
    """Apply the monthly batches ``tiers`` that ``out`` has not seen to the
    dimension kept there (``start`` before the first load); returns the new one.

    All pending months are applied with the result of applying them one by one.
    A month is complete, and applied for good, once a later one has begun; the
    newest is part of the result, but is applied anew by the next load.  Tiers
    of months applied for good that the dimension doesn't show came too late:
    each load writes those it finds to a folder under ``<out>/late``.
    """
    done = progress.applied(spark, out)
    dim = spark.read.schema(TIER_SCHEMA).parquet(done[-1][1]) if done else start
    month = F.year("valid_from") * 12 + F.month("valid_from")
    pending = tiers.filter(month > done[-1][0]) if done else tiers
    if done:
        shown = dim.select("customer_id", "tier", F.col("valid_from").alias("since"), F.col("valid_to").alias("until"))
        late = tiers.filter(month <= done[-1][0]).join(shown, ["customer_id", "tier"], "left").groupBy(*tiers.columns).agg(
            F.coalesce(F.bool_or(F.col("valid_from").between(F.col("since"), F.col("until"))), F.lit(False)).alias("shown")
        ).filter("NOT shown").drop("shown")
        if not late.isEmpty():
            write_snapshot(late, f"{out}/late/{uuid.uuid4().hex}")
    newest = pending.agg(F.max(month)).first()[0]
    if newest is None:
        return dim
    complete = pending.filter(month < newest)
    last = complete.agg(F.max(month)).first()[0]
    if last is not None:
        path = f"{out}/dimension/{uuid.uuid4().hex}"
        dim = write_snapshot(apply_effective_rows(dim, complete, TIERS, "surrogate_key"), path)
        progress.record(spark, out, last, path)
    new = apply_effective_rows(dim, pending.filter(month == newest), TIERS, "surrogate_key")
    return write_snapshot(new, f"{out}/dimension/{uuid.uuid4().hex}")


def scd2_load_customer_tiers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """A type-2 dimension of loyalty tiers, built from monthly batches of visits."""
    out = out or work_dir(spark, "scd2_load_customer_tiers")
    return load_tiers(spark, spark.createDataFrame([], TIER_SCHEMA), monthly_tiers(visits(spark, base)), out)


# DuckDB statements stating the same results, used as independent checks.
CUSTOMER_CURRENT_SNAPSHOT_SQL = """
SELECT customer_id, name, phone_number, valid_from, surrogate_key FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, surrogate_key DESC) AS rn
  FROM customer_versions WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59') WHERE rn = 1
"""

CUSTOMER_AS_OF_SQL = """
SELECT customer_id, name, phone_number, valid_from, valid_to, surrogate_key FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, surrogate_key DESC) AS rn
  FROM customer_versions WHERE valid_from <= TIMESTAMP '2024-01-01 00:00:00'
   AND valid_to >= TIMESTAMP '2024-01-01 00:00:00') WHERE rn = 1
"""

CUSTOMER_SNAPSHOT_DIFF_SQL = f"""
WITH o AS ({CUSTOMER_AS_OF_SQL}), n AS ({CUSTOMER_AS_OF_SQL.replace(AS_OF, LATER)})
SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
  CASE WHEN o.surrogate_key IS NULL THEN 'added' WHEN n.surrogate_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.name AS old_name, n.name AS new_name, o.phone_number AS old_phone, n.phone_number AS new_phone
FROM o FULL JOIN n ON o.customer_id IS NOT DISTINCT FROM n.customer_id
WHERE o.surrogate_key IS NULL OR n.surrogate_key IS NULL
  OR (o.name, o.phone_number) IS DISTINCT FROM (n.name, n.phone_number)
"""

CUSTOMER_VALIDITY_HALF_OPEN_SQL = """
SELECT surrogate_key, customer_id, name, phone_number, valid_from,
  CASE WHEN valid_to = TIMESTAMP '9999-12-31 23:59:59' THEN NULL ELSE valid_to + INTERVAL 1 SECOND END AS valid_until
FROM customer_versions
"""

CUSTOMER_VERSIONS_COMPACT_SQL = """
WITH s AS (SELECT *, CASE WHEN row_number() OVER w = 1
                            OR lag((name, phone_number)) OVER w IS DISTINCT FROM (name, phone_number)
                          THEN 1 ELSE 0 END AS brk
           FROM customer_versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, surrogate_key)),
g AS (SELECT *, sum(brk) OVER (PARTITION BY customer_id ORDER BY valid_from, surrogate_key) AS grp FROM s)
SELECT customer_id, any_value(name) AS name, any_value(phone_number) AS phone_number,
  arg_min(valid_from, (valid_from, surrogate_key)) AS valid_from,
  arg_max(valid_to, (valid_from, surrogate_key)) AS valid_to,
  arg_min(surrogate_key, (valid_from, surrogate_key)) AS surrogate_key
FROM g GROUP BY customer_id, grp
"""

CUSTOMER_DIMENSION_CHECK_SQL = """
WITH v AS (SELECT * FROM customer_versions),
o AS (SELECT customer_id, count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59') AS n FROM v GROUP BY 1)
SELECT customer_id, 'no_open' AS problem FROM o WHERE n = 0
UNION ALL SELECT customer_id, 'many_open' FROM o WHERE n > 1
UNION ALL SELECT DISTINCT customer_id, 'inverted' FROM v WHERE valid_to < valid_from
UNION ALL SELECT DISTINCT a.customer_id, 'overlap' FROM v a JOIN v b
  ON a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.surrogate_key < b.surrogate_key
 AND a.valid_from <= a.valid_to AND b.valid_from <= b.valid_to
 AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to
"""

CUSTOMER_FEED_LATEST_SQL = """
WITH r AS (SELECT DISTINCT customer_id, name, phone_number, batch_no FROM customer_feed)
SELECT * FROM r WHERE batch_no = (SELECT max(batch_no) FROM r q WHERE q.customer_id = r.customer_id)
"""

CUSTOMER_HISTORY_JOIN_FEED_SQL = """
SELECT v.*, c.surrogate_key, c.name, c.phone_number
FROM (SELECT DISTINCT visit_id, customer_id, visited_at, store, tier, amount FROM customer_visits) v
LEFT JOIN customer_versions c ON c.customer_id = v.customer_id AND v.visited_at BETWEEN c.valid_from AND c.valid_to
QUALIFY row_number() OVER (PARTITION BY v.visit_id ORDER BY c.valid_from DESC NULLS LAST, c.surrogate_key DESC NULLS LAST) = 1
"""

CUSTOMER_PROFILE_MERGE_SQL = """
WITH l AS (SELECT customer_id, CAST(valid_from AS DATE) AS d, name, phone_number, NULL AS tier FROM customer_versions
  UNION ALL SELECT customer_id, CAST(batch_ts AS DATE), name, phone_number, NULL FROM customer_feed
  UNION ALL SELECT customer_id, CAST(visited_at AS DATE), NULL, NULL, tier FROM customer_visits),
p AS (SELECT customer_id, d, max(name) AS n, max(phone_number) AS ph, max(tier) AS t
  FROM l WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, d AS start_dt, coalesce(lead(d) OVER w - 1, DATE '9999-12-31') AS end_dt,
  last_value(n IGNORE NULLS) OVER w AS name, last_value(ph IGNORE NULLS) OVER w AS phone_number,
  last_value(t IGNORE NULLS) OVER w AS tier
FROM p WINDOW w AS (PARTITION BY customer_id ORDER BY d)
"""

SCD2_LOAD_CUSTOMER_TIERS_SQL = """
WITH m AS (SELECT customer_id, date_trunc('month', visited_at) + INTERVAL 1 MONTH AS t,
    arg_max(tier, (visited_at, visit_id)) AS tier
  FROM customer_visits WHERE customer_id IS NOT NULL AND tier IS NOT NULL GROUP BY ALL),
k AS (SELECT * FROM m QUALIFY tier IS DISTINCT FROM lag(tier) OVER (PARTITION BY customer_id ORDER BY t))
SELECT customer_id, tier, CAST(t AS TIMESTAMP) AS valid_from,
  CAST(coalesce(lead(t) OVER (PARTITION BY customer_id ORDER BY t) - INTERVAL 1 SECOND,
                TIMESTAMP '9999-12-31 23:59:59') AS TIMESTAMP) AS valid_to,
  row_number() OVER (ORDER BY t, customer_id) AS surrogate_key
FROM k
"""
