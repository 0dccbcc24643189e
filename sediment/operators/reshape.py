"""Table-wide reshaping: JSON objects to rows, delimited lists to rows,
identifier columns to camel case.  All are per-row projections or explodes,
so they need no shuffle and work unchanged on streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sediment.functions.json_pairs import json_pairs
from sediment.functions.text import camelize, iso_timestamp, split_tokens


def _typed(value: Column, value_type: str) -> Column:
    # ISO text to a zone-less timestamp is checked against the exact format;
    # any other type is a plain cast that gives NULL when it fails.
    if value_type == "timestamp_ntz":
        return iso_timestamp(value)
    return value.try_cast(value_type)


def json_unpivot(
    df: DataFrame,
    column: str,
    keep: Sequence[str],
    outer: bool = True,
    value_type: str = "timestamp_ntz",
    key_name: str = "subject",
    value_name: str = "date_till",
) -> DataFrame:
    """One row per top-level key occurrence of the JSON object in ``column``:
    ``keep`` columns, the key (``key_name``) and the value read as
    ``value_type`` (``value_name``; NULL when it is not a valid value: a JSON
    string holding an ISO date-time for the default type).

    ``outer`` keeps a record without keys (NULL, ``{}``, malformed, not an
    object) as one row of NULLs.  Otherwise only well-formed objects without
    repeated keys whose every value is a valid timestamp are expanded, and
    the other records give no row.
    """
    p = df.select(*keep, json_pairs(F.col(column)).alias("__p"))
    if not outer:
        keys = F.col("__p.pairs.key")
        clean = (
            (F.col("__p.status") == "ok")
            & (F.size(F.array_distinct(keys)) == F.size(keys))
            & F.forall("__p.pairs", lambda kv: _typed(kv["value"], value_type).isNotNull())
        )
        p = p.filter(clean)
    explode = F.explode_outer if outer else F.explode
    rows = p.select(*keep, explode("__p.pairs").alias("__kv"))
    return rows.select(
        *keep, F.col("__kv.key").alias(key_name), _typed(F.col("__kv.value"), value_type).alias(value_name)
    )


def split_to_rows(df: DataFrame, column: str, keep: Sequence[str], separator: str = ",") -> DataFrame:
    """One row per non-empty token of ``column`` with its 1-based ``pos``;
    leading spaces are removed and an all-space token is NULL.  A record
    without tokens keeps one row with NULL ``pos`` and ``token``."""
    exploded = df.select(*keep, F.posexplode_outer(split_tokens(F.col(column), separator)).alias("__pos", "token"))
    return exploded.select(*keep, (F.col("__pos") + 1).cast("int").alias("pos"), "token")


def camelize_columns(df: DataFrame, columns: Sequence[str], style: str = "upper", suffix: str = "") -> DataFrame:
    """Rewrite identifier ``columns`` to camel case (``upper`` or ``lower``),
    in place or, with ``suffix``, into new columns beside them."""
    out = df
    for c in columns:
        out = out.withColumn(c + suffix, camelize(F.col(c), style))
    return out
