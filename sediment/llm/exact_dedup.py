"""Exact duplicates, found by counting quotient filters.

Every scan partition counts the 64-bit fingerprints of its texts in a
counting quotient filter: a fingerprint's high bits are its quotient, the
rest its remainder, and each quotient's remainders stand sorted with their
counts.  Filters of the same width merge without loss by merging sorted
remainders, one range of quotients per group, so only a few bytes per text
move.  Fingerprints counted more than once may still be collisions: their
texts, and only theirs, are compared byte by byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.llm.bitmaps import key_bitmap
from sediment.llm.corpus import by_bytes, byte_texts, field, map_texts, read_corpus, staged

QUOTIENT_BITS = 16
REMAINDER_BITS = 64 - QUOTIENT_BITS


class CountingQuotientFilter:
    """Counts of 64-bit fingerprints, stored as runs of sorted remainders."""

    def __init__(self, quotients: np.ndarray, runs: np.ndarray, remainders: np.ndarray, counts: np.ndarray):
        self.quotients, self.runs, self.remainders, self.counts = quotients, runs, remainders, counts

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> "CountingQuotientFilter":
        """The filter of ``fingerprints``, each with a count of one or its own."""
        order = np.argsort(fingerprints, kind="stable")
        keys = fingerprints[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        ones = np.ones(len(keys), np.uint64) if counts is None else counts[order].astype(np.uint64)
        sums = np.add.reduceat(ones, first) if len(keys) else ones
        keys = keys[first]
        quotients, runs = np.unique(keys >> np.uint64(REMAINDER_BITS), return_counts=True)
        return cls(quotients, runs, keys & np.uint64((1 << REMAINDER_BITS) - 1), sums)

    def fingerprints(self) -> np.ndarray:
        return (np.repeat(self.quotients, self.runs) << np.uint64(REMAINDER_BITS)) | self.remainders

    def ranges(self, width: int) -> list[tuple[int, "CountingQuotientFilter"]]:
        """The filter cut into ranges of ``width`` quotients."""
        of = self.quotients // np.uint64(width)
        starts = np.r_[0, np.cumsum(self.runs)].astype(np.int64)
        out = []
        for r in np.unique(of):
            a, b = np.searchsorted(of, [r, r + np.uint64(1)])
            own = slice(starts[a], starts[b])
            out.append((int(r), type(self)(self.quotients[a:b], self.runs[a:b], self.remainders[own], self.counts[own])))
        return out

    def pack(self) -> bytes:
        """Quotients in 2 bytes, remainders in 6, run lengths and counts in 8."""
        head = np.array([len(self.quotients), len(self.remainders)], "<u8").tobytes()
        low = self.remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : REMAINDER_BITS // 8]
        return b"".join((head, self.quotients.astype("<u2").tobytes(), self.runs.astype("<u8").tobytes(), low.tobytes(), self.counts.astype("<u8").tobytes()))

    @classmethod
    def unpack(cls, data: bytes) -> "CountingQuotientFilter":
        q, n = (int(x) for x in np.frombuffer(data, "<u8", 2))
        at = 16
        quotients = np.frombuffer(data, "<u2", q, at).astype(np.uint64)
        runs = np.frombuffer(data, "<u8", q, at := at + 2 * q).astype(np.int64)
        wide = np.zeros((n, 8), np.uint8)
        wide[:, : REMAINDER_BITS // 8] = np.frombuffer(data, np.uint8, n * REMAINDER_BITS // 8, at := at + 8 * q).reshape(n, -1)
        return cls(quotients, runs, wide.view("<u8").ravel(), np.frombuffer(data, "<u8", n, at + n * REMAINDER_BITS // 8))

    @classmethod
    def merge(cls, filters: list["CountingQuotientFilter"]) -> "CountingQuotientFilter":
        return cls.of(np.concatenate([f.fingerprints() for f in filters]), np.concatenate([f.counts for f in filters]))


def repeated_fingerprints(signatures: DataFrame) -> DataFrame:
    """The values of column ``fp`` that occur more than once."""
    parts = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = max(1, (1 << QUOTIENT_BITS) // (1 << (2 * parts).bit_length()))

    def build(batches):
        prints = [b.column("fp").to_numpy(zero_copy_only=False) for b in batches]
        if prints:
            cut = CountingQuotientFilter.of(np.concatenate(prints).astype(np.int64).view(np.uint64)).ranges(width)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r for r, _ in cut], pa.int32()), pa.array([f.pack() for _, f in cut], pa.binary())],
                names=["quotients", "filter"],
            )

    def merge(group: pa.Table) -> pa.Table:
        whole = CountingQuotientFilter.merge([CountingQuotientFilter.unpack(x) for x in group.column("filter").to_pylist()])
        return pa.table({"fp": pa.array(whole.fingerprints()[whole.counts > 1].view(np.int64), pa.int64())})

    filters = signatures.select("fp").mapInArrow(build, "quotients int, filter binary")
    return filters.groupBy("quotients").applyInArrow(merge, "fp long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's group of equal texts and whether it stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  The row with the largest id stays; of rows that also repeat that
    id one stays, and a null id is smaller than any other.  Returns
    ``(<id>, keep_id, group_size, kept, text_sha256)``, one row per input row;
    other input columns are ignored.
    """
    own = field(docs, id_col, "doc")

    def sign(part: pa.RecordBatch) -> list[pa.Array]:
        texts = [t.lower() for t in byte_texts(part, "text")]
        prints = np.fromiter((xxhash.xxh64_intdigest(t) for t in texts), np.uint64, len(texts))
        return [
            part.column("row"),
            part.column("doc"),
            pa.array(prints.view(np.int64), pa.int64()),
            pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
        ]

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    signed = staged(
        map_texts(
            texts.withColumn("row", F.monotonically_increasing_id()),
            "text",
            sign,
            [T.StructField("row", T.LongType()), own, T.StructField("fp", T.LongType()), T.StructField("sha", T.StringType())],
        ),
        "text-signatures",
    )
    repeated = staged(repeated_fingerprints(signed), "repeated-fingerprints")
    bitmap = docs.sparkSession.sparkContext.broadcast(key_bitmap(repeated, "fp"))

    def candidates(batches):
        for batch in batches:
            for part in by_bytes(batch, "text"):
                texts = [t.lower() for t in byte_texts(part, "text")]
                prints = np.fromiter((xxhash.xxh64_intdigest(t) for t in texts), np.uint64, len(texts))
                at = np.flatnonzero(bitmap.value.may_hold(prints))
                yield pa.RecordBatch.from_arrays([pa.array([texts[i] for i in at], pa.binary())], names=["bytes"])

    # Grouping by the bytes themselves is the verification: a collision of
    # fingerprints falls apart into its different texts.
    verified = (
        texts.select("text")
        .mapInArrow(candidates, "bytes binary")
        .groupBy("bytes")
        .count()
        .filter("count > 1")
        .select(F.sha2("bytes", 256).alias("sha"))
    )
    # Counted before the join, so that no task meets all copies of a text.
    counted = signed.groupBy("sha").agg(F.max(F.struct("doc", "row")).alias("keep"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    groups = staged(counted.join(staged(verified, "verified-texts"), "sha"), "copy-groups")
    return signed.join(groups, "sha", "left").select(
        F.col("doc").alias(id_col),
        F.when(F.col("n").isNull(), F.col("doc")).otherwise(F.col("keep.doc")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts, with the copy that stays."""
    return exact_duplicates(read_corpus(spark, folder, "documents"))
