"""A small progress table for batch-by-batch loads that must resume.

A load that applies batches in order writes, after each batch, the new
snapshot and then one progress row ``(batch_no, snapshot)``.  The snapshot
is complete before its progress row exists, so on restart the last progress
row names the last fully applied batch and the snapshot to continue from.
The table holds one row per applied batch, so reading it on the driver is
cheap whatever the size of the data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SCHEMA = "batch_no BIGINT, snapshot STRING"


def applied(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """``(batch_no, snapshot)`` of every applied batch, in batch order."""
    try:
        rows = spark.read.schema(SCHEMA).parquet(f"{folder}/progress").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((int(r.batch_no), r.snapshot) for r in rows)


def record(spark: SparkSession, folder: str, batch_no: int, snapshot: str) -> None:
    """Append the progress row of a batch whose snapshot is written."""
    spark.createDataFrame([(batch_no, snapshot)], SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{folder}/progress"
    )
