"""Jobs over ``subscriptions``: JSON unpivots, topic lists, course codes, referrals.

``subscriptions(sub_id, student_code, referrer_code, subscriptions, topics,
course_code)``: ``subscriptions`` is a JSON object from subject to an ISO
end timestamp, ``topics`` a comma-separated list, ``course_code`` a
snake_case identifier, and ``student_code``/``referrer_code`` the edges of
the referral graph.  Every job is a per-row projection or explode except
the counts (aggregates) and the referral components (iterated joins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.functions.json_pairs import json_pairs
from sediment.functions.text import iso_timestamp
from sediment.operators.graph import component_labels, dense_numbers
from sediment.operators.hierarchy import levels, within_steps
from sediment.operators.reshape import camelize_columns, json_unpivot, split_to_rows
from sediment.session import work_dir
from sediment.sources.sinks import write_snapshot
from sediment.sources.tables import read_table


def subscriptions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "subscriptions")


def parsed(df: DataFrame) -> DataFrame:
    """``sub_id``, ``student_code`` and the parsed JSON as ``p``."""
    return df.select("sub_id", "student_code", json_pairs(F.col("subscriptions")).alias("p"))


def _pair_rows(p: DataFrame, outer: bool) -> DataFrame:
    explode = F.explode_outer if outer else F.explode
    rows = p.select("sub_id", "student_code", explode("p.pairs").alias("kv"))
    return rows.select(
        "sub_id", "student_code", F.col("kv.key").alias("subject"), iso_timestamp(F.col("kv.value")).alias("date_till")
    )


def unpivot_outer(df: DataFrame) -> DataFrame:
    """One row per key occurrence; no-subject records keep one NULL row."""
    return json_unpivot(df, "subscriptions", ["sub_id", "student_code"], outer=True)


def subscriptions_unpivot_outer(spark: SparkSession, base: str) -> DataFrame:
    """Each subscription's subjects with their end timestamps, keeping records
    without subjects as one NULL row."""
    return unpivot_outer(subscriptions(spark, base)).select("sub_id", "subject", "date_till")


def _problems(p: DataFrame) -> DataFrame:
    keys = F.col("p.pairs.key")
    dup = F.size(F.array_distinct(keys)) < F.size(keys)
    bad = F.exists("p.pairs", lambda kv: iso_timestamp(kv["value"]).isNull())
    status = F.col("p.status")
    return p.select(
        "sub_id",
        F.when(status == "null", F.array(F.lit("null")))
        .when(status == "malformed", F.array(F.lit("malformed")))
        .otherwise(F.filter(F.array(F.when(dup, F.lit("duplicate_key")), F.when(bad, F.lit("bad_value"))),
                            lambda x: x.isNotNull()))
        .alias("problems"),
        "p",
        "student_code",
    )


def subscriptions_json_check(spark: SparkSession, base: str) -> DataFrame:
    """Records whose JSON is NULL, malformed, has a repeated key or a value
    that is not an ISO timestamp; one row per record and problem."""
    checked = _problems(parsed(subscriptions(spark, base)))
    return checked.select("sub_id", F.explode("problems").alias("problem"))


def subscriptions_unpivot_strict(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Subject rows of fully valid records only; every other record's sub_id
    is written to a quarantine with its reasons."""
    checked = _problems(parsed(subscriptions(spark, base)))
    out = out or work_dir(spark, "subscriptions_unpivot_strict")
    write_snapshot(
        checked.filter(F.size("problems") > 0).select("sub_id", F.array_join("problems", ",").alias("reason")),
        f"{out}/quarantine",
    )
    valid = checked.filter(F.size("problems") == 0)
    return _pair_rows(valid, outer=False).select("sub_id", "subject", "date_till")


def student_latest_expiry(spark: SparkSession, base: str) -> DataFrame:
    """Per student, the latest valid end and the number of distinct subjects
    having one.  Rows are reduced to distinct (student, subject) with their
    latest end before the per-student aggregate, so a student with many
    records is combined map-side."""
    rows = unpivot_outer(subscriptions(spark, base))
    per_subject = rows.groupBy("student_code", "subject").agg(F.max("date_till").alias("till"))
    return per_subject.groupBy("student_code").agg(
        F.max("till").alias("last_till"),
        F.count(F.when(F.col("till").isNotNull() & F.col("subject").isNotNull(), 1)).cast("bigint").alias("n_subjects"),
    )


def topic_rows(df: DataFrame) -> DataFrame:
    """One row per non-empty topic token with its 1-based position; records
    without a token keep one row with NULL position and topic."""
    return split_to_rows(df, "topics", ["sub_id"]).withColumnRenamed("token", "topic")


def topics_split_rows(spark: SparkSession, base: str) -> DataFrame:
    """The comma-separated topics as one row per token."""
    return topic_rows(subscriptions(spark, base))


def topic_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per topic, the subscriptions mentioning it and its mentions."""
    t = topic_rows(subscriptions(spark, base)).filter(F.col("topic").isNotNull())
    return t.groupBy("topic").agg(
        F.countDistinct("sub_id").alias("n_subscriptions"), F.count(F.lit(1)).alias("n_mentions")
    )


def course_code_upper_camel(spark: SparkSession, base: str) -> DataFrame:
    """Every course_code rewritten to UpperCamelCase."""
    df = subscriptions(spark, base).select("sub_id", "course_code", F.col("course_code").alias("camel"))
    return camelize_columns(df, ["camel"], "upper")


def course_code_lower_camel(spark: SparkSession, base: str) -> DataFrame:
    """Every course_code rewritten to lowerCamelCase."""
    df = subscriptions(spark, base).select("sub_id", "course_code", F.col("course_code").alias("camel"))
    return camelize_columns(df, ["camel"], "lower")


def referral_labels(df: DataFrame) -> DataFrame:
    return component_labels(df, "student_code", "referrer_code")


def referral_component_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each student's component label: the smallest node of its component."""
    return referral_labels(subscriptions(spark, base))


def referral_components(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each node's component number, 1..k in order of the smallest node,
    written as the node-to-component table."""
    numbered = dense_numbers(referral_labels(subscriptions(spark, base)), "label", "component")
    out = out or work_dir(spark, "referral_components")
    return write_snapshot(numbered.select("node", F.col("component").cast("bigint")), out)


def referral_component_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per component: its number, smallest node and node count."""
    sizes = referral_labels(subscriptions(spark, base)).groupBy("label").agg(F.count(F.lit(1)).alias("n_nodes"))
    numbered = dense_numbers(sizes, "label", "component")
    return numbered.select(
        F.col("component").cast("bigint"), F.col("label").alias("smallest_node"), F.col("n_nodes").cast("bigint")
    )


def referral_levels(spark: SparkSession, base: str) -> DataFrame:
    """Each student's level below the nearest student whom nobody referred, and
    that root; NULL where only circular referrals lead to the student."""
    return levels(subscriptions(spark, base), "referrer_code", "student_code")


def referrals_within_three(spark: SparkSession, base: str) -> DataFrame:
    """Everyone a student brought in, up to three referrals away."""
    found = within_steps(subscriptions(spark, base), "referrer_code", "student_code", 3)
    return found.withColumnsRenamed({"up": "referrer", "down": "student"})


def listed(rows: DataFrame, value: str) -> DataFrame:
    """Per student, the distinct values of a column in order, joined by commas."""
    known = rows.filter(f"{value} <> ''").select("student_code", value).distinct()
    return known.groupBy("student_code").agg(F.expr(f"listagg({value}, ',') WITHIN GROUP (ORDER BY {value})").alias(value))


def student_profile(spark: SparkSession, base: str) -> DataFrame:
    """What the records say about each student: topics, courses, last expiry,
    the students it referred and the size of its referral group."""
    rows = subscriptions(spark, base)
    owner = rows.select("sub_id", "student_code")
    topics = listed(owner.join(topic_rows(rows), "sub_id"), "topic").withColumnRenamed("topic", "topics")
    courses = listed(owner.join(course_code_upper_camel(spark, base), "sub_id"), "camel").withColumnRenamed("camel", "courses")
    referred = rows.filter("referrer_code <> student_code").groupBy(F.col("referrer_code").alias("student_code")).agg(F.countDistinct("student_code").alias("n_referred"))
    groups = referral_labels(rows).checkpoint()
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    out = rows.groupBy("student_code").agg(F.count(F.lit(1)).alias("n_records"))
    for more in (topics, courses, student_latest_expiry(spark, base), referred, groups.join(sizes, "label").select(F.col("node").alias("student_code"), "group_size")):
        out = out.join(more, "student_code", "left")
    return out.select("student_code", "n_records", "topics", "courses", "last_till", "n_subjects", F.coalesce("n_referred", F.lit(0)).alias("n_referred"), "group_size")


# DuckDB statements stating the same results, used as independent checks.
REFERRALS_WITHIN_THREE_SQL = """
WITH e AS (SELECT DISTINCT referrer_code AS r, student_code AS s FROM subscriptions WHERE referrer_code <> student_code),
w AS (SELECT r, s, 1 AS d FROM e
      UNION ALL SELECT a.r, b.s, 2 FROM e a JOIN e b ON a.s = b.r
      UNION ALL SELECT a.r, c.s, 3 FROM e a JOIN e b ON a.s = b.r JOIN e c ON b.s = c.r)
SELECT r AS referrer, s AS student, min(d) AS distance FROM w WHERE r <> s GROUP BY ALL
"""

TOPICS_SPLIT_ROWS_SQL = """
WITH t AS (SELECT sub_id, list_filter(string_split(topics, ','), lambda x: x <> '') AS toks FROM subscriptions)
SELECT sub_id, CAST(i AS INTEGER) AS pos, nullif(ltrim(toks[i], ' '), '') AS topic
FROM t, range(1, len(toks) + 1) AS r(i) WHERE len(toks) > 0
UNION ALL SELECT sub_id, NULL, NULL FROM t WHERE toks IS NULL OR len(toks) = 0
"""

TOPIC_COUNTS_SQL = "WITH s AS (" + TOPICS_SPLIT_ROWS_SQL + """)
SELECT topic, count(DISTINCT sub_id) AS n_subscriptions, count(*) AS n_mentions FROM s
WHERE topic IS NOT NULL GROUP BY topic
"""

_CAMEL_SQL = """
array_to_string(list_transform(regexp_extract_all(course_code, '[\\pL\\pN]+|[^\\pL\\pN]+'),
  lambda w: CASE WHEN regexp_matches(w, '^[\\pL\\pN]') THEN upper(w[1]) || lower(w[2:]) ELSE replace(w, '_', '') END), '')
"""

COURSE_CODE_UPPER_CAMEL_SQL = f"SELECT sub_id, course_code, {_CAMEL_SQL} AS camel FROM subscriptions"

COURSE_CODE_LOWER_CAMEL_SQL = f"""
SELECT sub_id, course_code, lower(c[1]) || c[2:] AS camel FROM (SELECT *, {_CAMEL_SQL} AS c FROM subscriptions)
"""
