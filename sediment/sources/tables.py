"""Declared schemas of the project tables and their readers.

Every job reads with a declared schema instead of trusting the files, so a
producer that drifts (a renamed or retyped column) fails at read time rather
than silently changing results.  Tables live as ``<base>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark DDL of each table, in the column order the producers write.
SCHEMAS: dict[str, str] = {
    "site_hours": "user_id BIGINT, site STRING, num_of_events INT, ts_hour TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ",
    "site_rules": "site STRING, apply_rule STRING, num_of_events INT, hours_frame INT",
    "customer_versions": (
        "customer_id BIGINT, name STRING, phone_number STRING, valid_from TIMESTAMP_NTZ, "
        "valid_to TIMESTAMP_NTZ, surrogate_key BIGINT"
    ),
    "customer_feed": "customer_id BIGINT, name STRING, phone_number STRING, batch_no INT, batch_ts TIMESTAMP_NTZ",
    "customer_visits": (
        "visit_id BIGINT, customer_id BIGINT, visited_at TIMESTAMP_NTZ, store STRING, tier STRING, amount BIGINT"
    ),
    "account_versions": "hk BINARY, val STRING, num BIGINT, start_date DATE, end_date DATE, checksum STRING",
    "account_feed": "bk STRING, val STRING, num BIGINT, start_date DATE",
    "row_changes": (
        "change_seq BIGINT, id BIGINT, c1 STRING, c2 STRING, c3 STRING, dml_type STRING, load_dt TIMESTAMP_NTZ"
    ),
    "attribute_log": "id BIGINT, load_dt DATE, attr STRING, value BIGINT",
    "spans": "id BIGINT, side STRING, sd TIMESTAMP_NTZ, ed TIMESTAMP_NTZ, val BIGINT",
    "third_spans": "id BIGINT, sd TIMESTAMP_NTZ, ed TIMESTAMP_NTZ, val BIGINT",
    "daily_balances": "acct_id BIGINT, d DATE, b BIGINT",
    "goods_sales": "sale_id BIGINT, item_id BIGINT, price BIGINT, dt DATE",
    "subscriptions": (
        "sub_id STRING, student_code STRING, referrer_code STRING, subscriptions STRING, "
        "topics STRING, course_code STRING"
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one project table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one project table as a file stream with its declared schema.

    A micro-batch takes all files that have arrived since the last one.  Each
    reads and replaces the state that its rows belong to, so a backlog that was
    taken file by file would cost its number of files times the whole state.

    The file source watches folders; the table path is given as a one-name
    pattern so that a table stored as a single file streams as well.
    """
    path = table_path(base, name)
    return spark.readStream.schema(SCHEMAS[name]).parquet(path[:-1] + "[" + path[-1] + "]")
