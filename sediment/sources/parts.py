"""Tables that a load corrects in place, one part at a time.

Parquet has no ``MERGE``.  A table that is split by a day or by a hash of its
key can still be corrected without rewriting all of it: a load reads the parts
that its rows belong to, works out their new content and lets Spark's dynamic
partition overwrite put it in their place.  The files of all other parts stay
as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Parts of a table that is split by key.
KEY_PARTS = 16


def key_part(*keys: str, parts: int = KEY_PARTS) -> Column:
    """The part of a row in a table split into ``parts`` by its key."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


class PartedTable:
    """A Parquet table under ``path`` whose rows lie in parts, one folder each.

    ``schema`` lists the columns without the part; ``part`` computes a row's
    part, and ``kind`` is its SQL type.  A table that is only added to, one part
    a load, needs no ``part``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, part: Column | None = None, kind: str = "INT"):
        self.spark, self.path, self.part = spark, path, part
        self.schema = f"{schema}, part {kind}"

    def read(self, parts: Sequence | None = None) -> DataFrame:
        """All rows, or those in ``parts``, with their ``part``; none before
        the first load."""
        try:
            rows = self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = self.spark.createDataFrame([], self.schema)
        return rows if parts is None else rows.filter(F.col("part").isin(list(parts)))

    def parts_of(self, rows: DataFrame) -> list:
        """The parts that ``rows`` belong to: no more than the table can have."""
        return sorted(r.part for r in rows.select(self.part.alias("part")).distinct().collect())

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows of the parts they belong to.

        ``rows`` may be computed from the table itself: parts are exchanged
        when everything is written.  Rows are dealt out by part, and a part too
        large for one task is split."""
        self._write(rows.withColumn("part", self.part))

    def put(self, part: object, rows: DataFrame) -> None:
        """Make ``rows`` the content of one part: a load that is repeated after
        a stop puts its own part in place again.  No rows change nothing."""
        kind = self.schema.rsplit(" ", 1)[1]
        self._write(rows.withColumn("part", F.lit(part).cast(kind)))

    def _write(self, rows: DataFrame) -> None:
        columns = self.spark.createDataFrame([], self.schema).columns
        dealt = rows.select(*columns).hint("rebalance", "part")
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.path)
