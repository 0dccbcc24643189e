"""Digest keys and change checksums, as Spark column expressions.

Both run inside whole-stage code generation; no Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between the values of a checksum (the U+0001 character),
# chosen because it never occurs in ordinary text.
CHECKSUM_SEPARATOR = "\u0001"


def business_hash(prefix: str, key: Column) -> Column:
    """20-byte SHA-1 digest of ``prefix`` followed by the key's UTF-8 text."""
    return F.unhex(F.sha1(F.concat(F.lit(prefix), key).cast("binary")))


def value_checksum(*values: Column) -> Column:
    """Lower-case hex SHA-256 of the values as text joined by U+0001, with
    NULL written as empty text, so that NULL and '' hash alike."""
    parts = [F.coalesce(v.cast("string"), F.lit("")) for v in values]
    return F.sha2(F.concat_ws(CHECKSUM_SEPARATOR, *parts), 256)
