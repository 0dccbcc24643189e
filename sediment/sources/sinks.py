"""Writers for job outputs.

Parquet has no in-place ``MERGE``/``UPDATE`` and a path cannot safely be
overwritten while it is being read, so every job writes a new snapshot to a
fresh location and returns a DataFrame that reads it back.  Reading back also
cuts the lineage: later stages start from files, not from a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return the written table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
