"""Jobs over ``site_hours`` and ``site_rules``: hourly activity, streaks, rules.

``site_hours(user_id, site, num_of_events, ts_hour, loaded_at)`` holds
pre-aggregated impressions, re-delivered and sometimes split into partial
rows; every job first reduces it to one row per user, site and hour (an
aggregate, combined map-side).  A *streak* is a maximal run of consecutive
hours of one user on one site; with one row an hour, the calendar bounds what
a single user and site bring to a task.

``site_rules`` is an analyst table of a few hundred rows.  It is joined by
broadcast only after its size has been checked; beyond the bound the join
falls back to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from sediment.functions.text import hour_start
from sediment.operators.joins import join_small
from sediment.operators.latest import latest_per_key
from sediment.operators.periods import active_periods
from sediment.operators.scan import hour_number
from sediment.session import work_dir
from sediment.sources.sinks import write_snapshot
from sediment.sources.tables import read_table

FRAUD = "fraud"
# Hours scanned together by one task within a user and site.
HOUR_BUCKET = 24 * 7
# Log2 of the distinct-user sketch's register count: about 0.8% relative
# standard error, so a 5% bound lies beyond six standard errors.  Small
# groups stay in the sketch's exact list mode.
DISTINCT_LG_K = 14
# Accuracy of the quantile sketch: rank error at most 1/accuracy of n.
QUANTILE_ACCURACY = 1000
TOP_SITES = 10


def site_hours(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "site_hours")


def site_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "site_rules")


def _hour(c: str = "ts_hour") -> Column:
    return hour_start(F.col(c))


def hourly(raw: DataFrame) -> DataFrame:
    """One row per user, site and hour with the summed events.

    Exact re-deliveries count once, rows without a count are left out and
    rows that fall inside an hour count toward it.
    """
    # Copies and partial sums are combined in each task before rows move, so
    # a row that was delivered any number of times reaches no task in bulk.
    return (
        raw.filter(F.col("num_of_events").isNotNull())
        .withColumn("__hour", _hour())
        .dropDuplicates()
        .groupBy("user_id", "site", F.col("__hour").alias("ts_hour"))
        .agg(F.sum("num_of_events").cast("bigint").alias("num_of_events"))
    )


def streaks(hours: DataFrame) -> DataFrame:
    """Every maximal run of consecutive hours per user and site, from one row
    per user, site and hour."""
    pos = hours.withColumn("pos", hour_number("ts_hour"))
    runs = active_periods(
        pos, ["user_id", "site"], "pos",
        aggs=[F.min("ts_hour").alias("start_hour"), F.max("ts_hour").alias("end_hour"),
              F.sum("num_of_events").alias("total_events")],
    )
    return runs.select(
        "user_id", "site", "start_hour", "end_hour", F.col("n").cast("int").alias("n_hours"),
        F.col("total_events").cast("bigint"),
    )


def flag_streaks(streak_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct (user, site, label) whose streak meets a rule of its site:
    at least ``hours_frame`` hours and ``num_of_events`` events in total."""
    matched = join_small(streak_rows, rules, "site")
    meets = (F.col("n_hours") >= F.col("hours_frame")) & (F.col("total_events") >= F.col("num_of_events"))
    return matched.filter(meets).select("user_id", "site", "apply_rule").distinct()


def user_site_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Every unbroken hourly streak with its bounds, length and events."""
    return streaks(hourly(site_hours(spark, base)))


def fraud_flags(spark: SparkSession, base: str, hours: DataFrame | None = None) -> DataFrame:
    """Users flagged for fraud per site; a job that has the hourly rows already
    passes them as ``hours``."""
    rules = site_rules(spark, base).filter(F.col("apply_rule") == FRAUD)
    return flag_streaks(streaks(hourly(site_hours(spark, base)) if hours is None else hours), rules)


def fraud_streak_flags(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Users whose hourly streak on a site meets that site's fraud rule,
    written to an output table."""
    out = out or work_dir(spark, "fraud_streak_flags")
    return write_snapshot(fraud_flags(spark, base), out)


def rule_flags_all_labels(spark: SparkSession, base: str) -> DataFrame:
    """Every rule applied, whatever its label; labels kept as stored."""
    return flag_streaks(streaks(hourly(site_hours(spark, base))), site_rules(spark, base))


def window_flags(hours: DataFrame, rules: DataFrame, bucket_hours: int = HOUR_BUCKET) -> DataFrame:
    """Distinct (user, site, label) reaching ``num_of_events`` within some
    ``hours_frame`` consecutive clock hours (absent hours count zero).

    The best window ends at an active hour, so it is enough to sum, for every
    active hour ``h``, the hours in ``(h - hours_frame, h]``.  Rule tables
    hold few distinct frame lengths, so those sums are range windows over
    ``(user, site, hour bucket)``: each row is also copied into the next
    bucket when it lies within the longest frame of the boundary, so a
    bucket sees every hour its windows reach -- one shuffle, no range join.
    A rule without a frame flags nobody.
    """
    rule_rows = rules.filter(F.col("hours_frame").isNotNull()).select(
        "site", "apply_rule", F.col("num_of_events").alias("need"), "hours_frame").distinct()
    frames = sorted(r.hours_frame for r in rule_rows.select("hours_frame").distinct().collect())
    if not frames:
        return hours.select("user_id", "site", F.lit(None).cast("string").alias("apply_rule")).limit(0)
    width = max(bucket_hours, max(frames))
    pos = hours.withColumn("pos", hour_number("ts_hour")).withColumn("__own", F.floor(F.col("pos") / width))
    halo = F.col("pos") >= (F.col("__own") + 1) * width - (max(frames) - 1)
    copies = F.when(halo, F.array(F.col("__own"), F.col("__own") + 1)).otherwise(F.array(F.col("__own")))
    spread = pos.select("*", F.explode(copies).alias("__bucket"))
    w = Window.partitionBy("user_id", "site", "__bucket").orderBy("pos")
    sums = {f: F.sum("num_of_events").over(w.rangeBetween(-(f - 1), 0)) for f in frames}
    ends = spread.select("user_id", "site", "__own", "__bucket", *[sums[f].alias(f"__s{f}") for f in frames])
    own = ends.filter(F.col("__own") == F.col("__bucket"))
    ruled = join_small(own, rule_rows, "site")
    window_sum = F.coalesce(*[F.when(F.col("hours_frame") == f, F.col(f"__s{f}")) for f in frames])
    return ruled.filter(window_sum >= F.col("need")).select("user_id", "site", "apply_rule").distinct()


def rolling_window_flags(spark: SparkSession, base: str, bucket_hours: int = HOUR_BUCKET) -> DataFrame:
    """Users reaching a fraud rule's event count within any span of
    ``hours_frame`` consecutive clock hours on the rule's site."""
    rules = site_rules(spark, base).filter((F.col("apply_rule") == FRAUD) & (F.col("hours_frame") >= 1))
    return window_flags(hourly(site_hours(spark, base)), rules, bucket_hours)


def top_sites_by_flagged_users(spark: SparkSession, base: str, k: int = TOP_SITES) -> DataFrame:
    """The ``k`` sites with the most distinct fraud-flagged users."""
    counts = fraud_flags(spark, base).groupBy("site").agg(F.countDistinct("user_id").alias("flagged_users"))
    top = counts.orderBy(F.col("flagged_users").desc(), F.col("site").asc()).limit(k)
    # At most k rows remain, so this un-partitioned window is a single tiny task.
    rank = F.row_number().over(Window.orderBy(F.col("flagged_users").desc(), F.col("site").asc()))
    return top.select("site", "flagged_users", rank.alias("rank"))


def approx_daily_users_per_site(spark: SparkSession, base: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Distinct users per site and day, estimated with an HLL sketch that is
    merged map-side, so no user id is shuffled and each group's state stays
    bounded however many users it has."""
    return (
        site_hours(spark, base)
        .groupBy("site", F.to_date("ts_hour").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("est_users"))
    )


def approx_hourly_event_quantiles(spark: SparkSession, base: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per site, the approximate median and 95th percentile of hourly totals."""
    q = F.percentile_approx("num_of_events", [0.5, 0.95], accuracy)
    return (
        hourly(site_hours(spark, base))
        .groupBy("site")
        .agg(q.alias("q"))
        .select("site", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p95"))
    )


def site_hours_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read with the declared schema, quarantine rows without a count and
    write the hourly table partitioned by day; returns the written table."""
    raw = site_hours(spark, base)
    out = out or work_dir(spark, "site_hours_ingest")
    write_snapshot(raw.filter(F.col("num_of_events").isNull()).withColumn("reason", F.lit("null num_of_events")),
                   f"{out}/quarantine")
    # Range-partitioned on (day, user) before the partitioned write: each task
    # holds a contiguous slice of days, so a day's folder gets a few large
    # files sorted by user instead of one small file from every task.
    clean = hourly(raw).withColumn("day", F.to_date("ts_hour"))
    clean = clean.repartitionByRange("day", "user_id").sortWithinPartitions("day", "user_id", "site", "ts_hour")
    written = write_snapshot(clean, f"{out}/hourly", partition_by=["day"])
    return written.select("user_id", "site", "ts_hour", "num_of_events")


def _below_one(c: str) -> Column:
    return F.coalesce(F.col(c) < 1, F.lit(True))


def site_rules_check(spark: SparkSession, base: str) -> DataFrame:
    """Each rule row with a problem: unknown site, label not in canonical
    form, threshold below one, or a second rule for the same site and label."""
    rules = site_rules(spark, base).dropDuplicates()
    seen = site_hours(spark, base).select("site").distinct()
    unknown = rules.join(seen, "site", "left_anti").withColumn("problem", F.lit("unknown_site"))
    label = rules.filter(F.col("apply_rule") != F.lower(F.trim(F.col("apply_rule")))).withColumn(
        "problem", F.lit("bad_label"))
    threshold = rules.filter(_below_one("hours_frame") | _below_one("num_of_events")).withColumn("problem", F.lit("bad_threshold"))
    w = Window.partitionBy("site", "apply_rule")
    dup = rules.withColumn("n", F.count(F.lit(1)).over(w)).filter("n > 1").drop("n").withColumn(
        "problem", F.lit("duplicate"))
    return unknown.unionByName(label).unionByName(threshold).unionByName(dup)


def site_last_day_summary(spark: SparkSession, base: str) -> DataFrame:
    """Users, hourly rows and events of each site on its most recent day.

    The last days come first, from one small row per site and task, so that
    only the rows of those days are reduced to hours and users."""
    counted = site_hours(spark, base).filter(F.col("num_of_events").isNotNull())
    last = counted.groupBy("site").agg(F.max(F.to_date("ts_hour")).alias("day"))
    # Structs keep rows without a site or an hour together.
    of_last = join_small(
        counted.withColumn("__day", F.struct("site", F.to_date("ts_hour").alias("day"))),
        last.select(F.struct("site", "day").alias("__day")), "__day", "left_semi",
    ).drop("__day")
    per_user = hourly(of_last).groupBy("site", F.to_date("ts_hour").alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("num_of_events").alias("total"),
        F.min("num_of_events").alias("least"), F.max("num_of_events").alias("most"),
    )
    per_day = per_user.groupBy("site", "day").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_rows"), F.sum("total").alias("total_events"),
        F.min("least").alias("min_events"), F.max("most").alias("max_events"),
    )
    return latest_per_key(per_day, ["site"], ["day"]).withColumn("avg_events", F.col("total_events") / F.col("n_rows"))


def invalid_traffic_by_site(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each site's daily events and the share from users flagged for fraud
    there.  The hourly rows are written with their mark (``flagged``)."""
    # Kept on disk by user and site until they are written: the streaks and the
    # join with the flags both read them without moving them again.  Sorted,
    # they take less room there and in the written table.
    hours = hourly(site_hours(spark, base)).repartition("user_id", "site").sortWithinPartitions("user_id", "site", "ts_hour")
    hours = hours.persist(StorageLevel.DISK_ONLY)
    try:
        # Written, so that Spark knows the size of the list and picks the join by it.
        flags = write_snapshot(fraud_flags(spark, base, hours), work_dir(spark, "fraud-flags"))
        flags = flags.select("user_id", "site", F.lit(True).alias("flagged"))
        marked = hours.join(flags, ["user_id", "site"], "left").withColumn("flagged", F.coalesce("flagged", F.lit(False)))
        marked = write_snapshot(marked, out or work_dir(spark, "invalid_traffic_by_site"))
    finally:
        hours.unpersist()
    # Only flagged users are told apart; all other rows of a site's day are
    # summed up in each task before they move.
    share = F.when(F.col("total_events") != 0, F.col("flagged_events") / F.col("total_events"))
    return marked.groupBy("site", F.to_date("ts_hour").alias("day")).agg(
        F.sum("num_of_events").alias("total_events"),
        F.sum(F.when(F.col("flagged"), F.col("num_of_events")).otherwise(0)).alias("flagged_events"),
        F.countDistinct(F.when(F.col("flagged"), F.col("user_id"))).alias("flagged_users"),
    ).withColumn("flagged_share", share)


# DuckDB statements stating the same results, used as independent checks.
_HOURLY_SQL = """
WITH h AS (SELECT user_id, site, date_trunc('hour', ts_hour) AS ts_hour, CAST(sum(num_of_events) AS BIGINT) AS e
           FROM (SELECT DISTINCT * FROM site_hours) WHERE num_of_events IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT *, epoch(ts_hour) // 3600 - row_number() OVER (PARTITION BY user_id, site ORDER BY ts_hour) AS grp FROM h),
s AS (SELECT user_id, site, min(ts_hour) AS start_hour, max(ts_hour) AS end_hour, CAST(count(*) AS INTEGER) AS n_hours,
             CAST(sum(e) AS BIGINT) AS total_events FROM g GROUP BY user_id, site, grp)
"""

USER_SITE_STREAKS_SQL = _HOURLY_SQL + "SELECT * FROM s"

FRAUD_STREAK_FLAGS_SQL = _HOURLY_SQL + """
SELECT DISTINCT s.user_id, s.site, r.apply_rule FROM s JOIN site_rules r ON r.site = s.site
WHERE r.apply_rule = 'fraud' AND s.n_hours >= r.hours_frame AND s.total_events >= r.num_of_events
"""

RULE_FLAGS_ALL_LABELS_SQL = _HOURLY_SQL + """
SELECT DISTINCT s.user_id, s.site, r.apply_rule FROM s JOIN site_rules r ON r.site = s.site
WHERE s.n_hours >= r.hours_frame AND s.total_events >= r.num_of_events
"""

ROLLING_WINDOW_FLAGS_SQL = _HOURLY_SQL + """
SELECT DISTINCT a.user_id, a.site, r.apply_rule
FROM h a JOIN site_rules r ON r.site = a.site AND r.apply_rule = 'fraud' AND r.hours_frame >= 1
JOIN h b ON b.user_id = a.user_id AND b.site = a.site
 AND b.ts_hour > a.ts_hour - r.hours_frame * INTERVAL 1 HOUR AND b.ts_hour <= a.ts_hour
GROUP BY a.user_id, a.site, a.ts_hour, r.apply_rule, r.num_of_events, r.hours_frame
HAVING sum(b.e) >= r.num_of_events
"""

TOP_SITES_BY_FLAGGED_USERS_SQL = "WITH f AS (" + FRAUD_STREAK_FLAGS_SQL + """)
SELECT site, count(DISTINCT user_id) AS flagged_users,
  CAST(row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, site) AS INTEGER) AS rank
FROM f GROUP BY site ORDER BY flagged_users DESC, site LIMIT 10
"""

SITE_HOURS_INGEST_SQL = _HOURLY_SQL + "SELECT user_id, site, ts_hour, e AS num_of_events FROM h"

SITE_RULES_CHECK_SQL = """
WITH r AS (SELECT DISTINCT * FROM site_rules)
SELECT r.*, 'unknown_site' AS problem FROM r WHERE NOT EXISTS (SELECT 1 FROM site_hours s WHERE s.site = r.site)
UNION ALL SELECT r.*, 'bad_label' FROM r WHERE apply_rule <> lower(trim(apply_rule))
UNION ALL SELECT r.*, 'bad_threshold' FROM r
  WHERE coalesce(hours_frame < 1, true) OR coalesce(num_of_events < 1, true)
UNION ALL SELECT r.*, 'duplicate' FROM r
  WHERE (SELECT count(*) FROM r q WHERE q.site = r.site AND q.apply_rule = r.apply_rule) > 1
"""

# Exact answers that the estimates are checked against.
EXACT_DAILY_USERS_SQL = """
SELECT site, CAST(ts_hour AS DATE) AS day, count(DISTINCT user_id) AS n FROM site_hours GROUP BY 1, 2
"""

HOURLY_TOTALS_SQL = _HOURLY_SQL + "SELECT site, e FROM h"

SITE_LAST_DAY_SUMMARY_SQL = _HOURLY_SQL + """, d AS (SELECT *, CAST(ts_hour AS DATE) AS day FROM h)
SELECT site, day, count(DISTINCT user_id) AS n_users, count(*) AS n_rows, CAST(sum(e) AS BIGINT) AS total_events,
  min(e) AS min_events, max(e) AS max_events, avg(e) AS avg_events
FROM d JOIN (SELECT site, max(day) AS day FROM d GROUP BY 1) USING (site, day) GROUP BY 1, 2
"""

INVALID_TRAFFIC_BY_SITE_SQL = "WITH f AS (" + FRAUD_STREAK_FLAGS_SQL + """),
h AS (SELECT user_id, site, CAST(ts_hour AS DATE) AS day, sum(num_of_events) AS e
      FROM (SELECT DISTINCT * FROM site_hours) WHERE num_of_events IS NOT NULL GROUP BY 1, 2, 3)
SELECT site, day, CAST(sum(e) AS BIGINT) AS total_events,
  CAST(coalesce(sum(e) FILTER (WHERE f.user_id IS NOT NULL), 0) AS BIGINT) AS flagged_events,
  count(DISTINCT f.user_id) AS flagged_users,
  coalesce(sum(e) FILTER (WHERE f.user_id IS NOT NULL), 0) / nullif(CAST(sum(e) AS DOUBLE), 0) AS flagged_share
FROM h LEFT JOIN f USING (user_id, site) GROUP BY 1, 2
"""
