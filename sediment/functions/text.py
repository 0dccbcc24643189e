"""Column expressions for identifiers, delimited lists and ISO timestamps.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode letters and digits (words) and runs of anything else.
WORD_OR_OTHER = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
WORD_START = r"^[\p{L}\p{N}]"
# An ISO-8601 date and time with an optional fraction of up to six digits.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _rest_lower(w: Column) -> Column:
    return F.lower(F.substring(w, 2, 1 << 30))


def camelize(c: Column, style: str = "upper") -> Column:
    """``style`` ``upper`` gives UpperCamelCase, ``lower`` lowerCamelCase."""
    runs = F.regexp_extract_all(c, F.lit(WORD_OR_OTHER), 0)
    fixed = F.transform(
        runs,
        lambda w: F.when(w.rlike(WORD_START), F.concat(F.upper(F.substring(w, 1, 1)), _rest_lower(w))).otherwise(
            F.regexp_replace(w, "_", "")
        ),
    )
    upper = F.array_join(fixed, "")
    if style == "upper":
        return upper
    if style == "lower":
        return F.concat(F.lower(F.substring(upper, 1, 1)), F.substring(upper, 2, 1 << 30))
    raise ValueError(f"unknown style {style!r}")


def split_tokens(c: Column, separator: str = ",") -> Column:
    """The non-empty tokens of a delimited string, leading spaces removed and
    an all-space token as NULL.  NULL input gives NULL."""
    parts = F.filter(F.split(c, _quote(separator)), lambda t: t != F.lit(""))
    return F.transform(parts, lambda t: F.nullif(F.regexp_replace(t, "^ +", ""), F.lit("")))


def _quote(separator: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)


def hour_start(c: Column) -> Column:
    """The start of the hour of a zone-less timestamp, computed from its
    fields, so it does not depend on the session time zone (``date_trunc``
    passes through a zoned timestamp and shifts times in daylight-saving
    gaps)."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def iso_timestamp(c: Column) -> Column:
    """A zone-less timestamp from ISO ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` text
    naming a real calendar instant; NULL for anything else."""
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp_ntz"))
