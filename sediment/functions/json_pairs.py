"""Top-level key/value pairs of JSON objects, every occurrence kept.

The text is put in brackets before an object that holds the text's own digest,
and read as an array of maps.  A clean object gives exactly one map and then the
digest; a second value, a damaged object or anything after the closing brace
gives something else, as no text contains its own digest.  The map keeps
repeated keys as they stand.  Everything is Spark's own parser and expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def json_pairs(c: Column) -> Column:
    """``status`` -- ``null``, ``malformed`` or ``ok`` -- and for clean objects
    ``pairs``, a ``(key, value)`` per key occurrence in document order, with
    the text of any value; a JSON null is NULL."""
    end = F.md5(c.cast("binary"))
    found = F.from_json(F.concat(F.lit("["), c, F.lit(',{"end":"'), end, F.lit('"}]')), "array<map<string,string>>", STRICT)
    ended = F.try_element_at(F.try_element_at(found, F.lit(2)), F.lit("end")) == end
    one = F.coalesce((F.size(found) == 2) & ended & F.try_element_at(found, F.lit(1)).isNotNull(), F.lit(False))
    status = F.when(c.isNull(), F.lit("null")).when(one, F.lit("ok")).otherwise(F.lit("malformed"))
    return F.struct(status.alias("status"), F.when(one, F.map_entries(F.try_element_at(found, F.lit(1)))).alias("pairs"))
