"""A bounded bitmap that tells which keys are surely absent from a table.

A semi-join of wide rows against a long key list moves every row.  A bitmap
of the keys, small enough for every executor, lets the scan drop most rows
that cannot match before anything moves.  It has no false absences, so an
exact step behind it sees every match; when the key list outgrows the bitmap,
more rows pass and results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = 19  # log2 of the bits in one segment
MOST = 27  # log2 of the bits in the largest bitmap: 16 MB


class KeyBitmap:
    """Membership of 64-bit hashed keys by their top bits."""

    def __init__(self, bits: int, data: np.ndarray):
        self.bits, self.data = bits, data

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        at = keys.astype(np.uint64, copy=False) >> np.uint64(64 - self.bits)
        return (self.data[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def key_bitmap(keys: DataFrame, column: str) -> KeyBitmap:
    """The bitmap of a written table of uniformly hashed 64-bit keys."""
    bits = max(SEGMENT, min(MOST, int(16 * max(1, keys.count())).bit_length()))
    at = keys.select(F.shiftrightunsigned(F.col(column), 64 - bits).alias("at")).distinct()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments: dict[int, np.ndarray] = {}
        for batch in batches:
            places = batch.column("at").to_numpy(zero_copy_only=False)
            for s in np.unique(places >> SEGMENT):
                own = places[places >> SEGMENT == s] & ((1 << SEGMENT) - 1)
                held = segments.setdefault(int(s), np.zeros(1 << SEGMENT, np.uint8))
                held[own] = 1
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(list(segments), pa.int64()),
                pa.array([np.packbits(b, bitorder="little").tobytes() for b in segments.values()], pa.binary()),
            ],
            names=["segment", "bits"],
        )

    n = max(1, 1 << (bits - SEGMENT))
    dealt = at.repartition(n, F.shiftright("at", SEGMENT))
    data = np.zeros(1 << (bits - 3), np.uint8)
    size = 1 << (SEGMENT - 3)
    for row in dealt.mapInArrow(fill, "segment long, bits binary").toLocalIterator():
        data[row.segment * size : (row.segment + 1) * size] |= np.frombuffer(row.bits, np.uint8)
    return KeyBitmap(bits, data)
