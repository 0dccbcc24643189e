"""Reading the corpus tables and passing texts through Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sediment.session import work_dir
from sediment.sources.sinks import write_snapshot
from sediment.sources.tables import table_path

# Bytes of text that an Arrow function works on at a time.
CHUNK_BYTES = 4 << 20


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts the
    lineage and gives later joins the size of the table."""
    return write_snapshot(df, work_dir(df.sparkSession, job))


def field(df: DataFrame, column: str, name: str | None = None) -> T.StructField:
    """The type of one column, under a new name."""
    return T.StructField(name or column, df.schema[column].dataType, True)


def byte_texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    texts = batch.column(column)
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.binary())
    elif not pa.types.is_binary(texts.type):
        texts = texts.cast(pa.large_binary())
    return [t or b"" for t in texts.to_pylist()]


def by_bytes(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about equal bytes of text, ``limit`` at most
    (a longer text is a slice of its own)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if len(sizes) > start:
        yield batch.slice(start)


def map_texts(
    df: DataFrame,
    column: str,
    work: Callable[[pa.RecordBatch], list[pa.Array]],
    schema: list[T.StructField],
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``work`` to slices of ``df`` that are balanced by bytes of text;
    it returns the columns of ``schema``."""
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, column, limit):
                yield pa.RecordBatch.from_arrays(work(part), names=names)

    return df.mapInArrow(run, T.StructType(schema))
