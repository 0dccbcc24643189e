"""Hard negatives for anchor rows by their exact inner products.

Vectors are scaled and rounded down to integers.  For a block of anchors, the
sums of every subset of eight neighbouring dimensions are tabulated once (the
Four Russians' method).  A candidate's bits of equal weight, eight dimensions
to a byte, index those tables, so that a score is a few shifted additions of
looked-up rows and no multiplication.

Candidates are dealt into columns of bounded size; every column holds its
candidates and lets all anchors stream past them.  Two passes suffice: the
first scores rows of the anchor's label for its positives, the second all other
labels for negatives within reach of each positive's score.  A column sends on
its best few rows per anchor, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sediment.llm.corpus import staged

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative's score lies between these percentages of the positive's.
PERCENT = (30, 90)
COLUMN_ROWS = 1 << 20
ANCHOR_BLOCK = 128
TURN_BITS = 11
CANDIDATE_BLOCK = 1 << TURN_BITS
# Scaled components stay below this size, so that a score and a candidate's
# place in its block fit into 64 bits.
LARGEST = 1 << 20
SCORE_LIMIT = 1 << 62 - TURN_BITS
NOT_ASKED = np.iinfo(np.int64).min


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``[group, subset, anchor]``: sums over each subset of eight dimensions."""
    groups = anchors.shape[1] // 8
    sums = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for k in range(8):
        sums[:, 1 << k : 2 << k] = sums[:, : 1 << k] + anchors[:, k::8].T[:, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """``[plane, group, row]``: bits of equal weight, eight dimensions a byte,
    the sign's first."""
    bits = max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)) - 1, 0).bit_length()
    planes = [np.packbits((vectors >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(bits, -1, -1)]
    return np.stack(planes)


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """``[row, anchor]``: exact inner products."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    row = np.empty_like(total)
    for place, plane in enumerate(planes):
        total += total
        for table, subset in zip(sums, plane):
            np.take(table, subset, axis=0, out=row, mode="clip")
            if place:
                total += row
            else:
                total -= row
    return total


class Candidates:
    """The candidates of one column, sorted by label."""

    def __init__(self, labels: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.labels, self.ids = labels, ids
        self.blocks = [slice(a, a + CANDIDATE_BLOCK) for a in range(0, len(ids), CANDIDATE_BLOCK)]
        self.planes = [bit_planes(vectors[b]) for b in self.blocks]
        self.largest = int(np.abs(vectors).max(initial=0))

    def best(
        self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, most: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(anchor, range, id, score)`` of the ``most`` best candidates for
        each anchor and each of its ranges ``low`` to ``high`` of scores:
        other rows of the anchor's label with ``same``, else of other labels."""
        small = self.largest * int(np.abs(vectors).max(initial=0)) * vectors.shape[1] < 1 << 30
        sums = subset_sums(vectors.astype(np.int32 if small else np.int64))
        found = []
        for block, planes in zip(self.blocks, self.planes):
            own, of = self.labels[block], self.ids[block]
            if same and (own[-1] < labels.min() or own[0] > labels.max()):
                continue
            # Higher scores first, of equal ones the smaller id.
            turn = np.argsort(-of, kind="stable")
            key = scores(sums, planes[:, :, turn]).T.astype(np.int64) << TURN_BITS
            key += np.arange(len(of))
            equal = own[turn] == labels[:, None]
            key[~equal | (of[turn] == ids[:, None]) if same else equal] = NOT_ASKED
            key.sort(axis=1)
            for r in range(low.shape[1]):
                end = (key < (high[:, r, None] + 1) << TURN_BITS).sum(axis=1)
                at = end[:, None] - 1 - np.arange(most)
                top = np.take_along_axis(key, np.maximum(at, 0), axis=1)
                anchor, place = np.nonzero((at >= 0) & (top >= low[:, r, None] << TURN_BITS))
                top = top[anchor, place]
                found.append((anchor, np.full(len(anchor), r), of[turn[top & CANDIDATE_BLOCK - 1]], top >> TURN_BITS))
        anchor, span, other, score = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
        order = np.lexsort((other, -score, span, anchor))
        key = (anchor * low.shape[1] + span)[order]
        order = order[np.arange(len(key)) - np.searchsorted(key, key) < most]
        return anchor[order], span[order], other[order], score[order]


def groups_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.Table]]:
    """The sorted rows of a task: every column's candidates as one table, then
    its anchors in blocks."""
    held, key = [], None
    for batch in batches:
        column, kind = (batch.column(c).to_numpy() for c in ("column", "asks"))
        cuts = np.flatnonzero((np.diff(column) != 0) | (np.diff(kind) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(kind)]):
            if a == b:
                continue
            if held and (key != (column[a], kind[a])):
                yield bool(key[1]), pa.Table.from_batches(held)
                held = []
            key = column[a], kind[a]
            held.append(batch.slice(a, b - a))
            if key[1] and sum(map(len, held)) >= ANCHOR_BLOCK:
                yield True, pa.Table.from_batches(held)
                held = []
    if held:
        yield bool(key[1]), pa.Table.from_batches(held)


def matrix(lists: pa.ChunkedArray, fill: int, width: int = 0) -> np.ndarray:
    """Lists of integers as rows, padded to one width with ``fill``."""
    lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    width = max(width, int(sizes.max(initial=0)))
    out = np.full((len(sizes), width), fill, np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def compare(rows: DataFrame, anchors: DataFrame, columns: int, most: int, percent: tuple[int, int] | None) -> DataFrame:
    """``(anchor, positive, positive_score, other, score)``: each column's best
    rows of the anchor's label, or with ``percent``, of other labels for each of
    the anchor's ``positives``."""
    same = percent is None
    names = ["column", "asks", "id", "label", "x", "positive", "positive_score"]
    none = F.array().cast("array<long>")
    candidates = rows.select(F.pmod(F.xxhash64("id"), F.lit(columns)).cast("int").alias("column"), F.lit(0).alias("asks"), "id", "label", "x", none, none)
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(columns - 1))), F.lit(1), "id", "label", "x", "positive", "positive_score")
    dealt = candidates.union(asked).toDF(*names).repartitionById(columns, F.col("column"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, codes, column, width = None, {}, None, 0
        for asks, table in groups_of(batches):
            if column != (column := table.column("column")[0].as_py()):
                held, codes = None, {}
            # Labels arrive in order, so their numbers are in order too.
            labels = np.array([codes.setdefault(x, len(codes)) for x in table.column("label").to_pylist()], np.int64)
            ids = table.column("id").to_numpy()
            if not asks:
                x = matrix(table.column("x"), 0)
                width = -(-x.shape[1] // 8) * 8
                held = Candidates(labels, ids, np.pad(x, ((0, 0), (0, width - x.shape[1]))))
                continue
            if held is None:
                continue
            for a in range(0, len(ids), ANCHOR_BLOCK):
                part = table.slice(a, ANCHOR_BLOCK)
                x = matrix(part.column("x"), 0, width)[:, :width]
                if same:
                    positive = score = np.zeros((len(part), 1), np.int64)
                    low, high = score - SCORE_LIMIT, score + SCORE_LIMIT - 1
                else:
                    positive, score = (matrix(part.column(c), -SCORE_LIMIT) for c in ("positive", "positive_score"))
                    low, high = -(-percent[0] * score // 100), percent[1] * score // 100
                    low[score == -SCORE_LIMIT], high[score == -SCORE_LIMIT] = 0, -1
                anchor, span, other, found = held.best(ids[a : a + ANCHOR_BLOCK], labels[a : a + ANCHOR_BLOCK], x, low, high, same, most)
                out = ids[a + anchor], positive[anchor, span], score[anchor, span], other, found
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in out], names=["anchor", "positive", "positive_score", "other", "score"])

    ordered = dealt.sortWithinPartitions("column", "asks", "label", "id")
    return ordered.mapInArrow(run, "anchor long, positive long, positive_score long, other long, score long")


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = SCALE,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percent: tuple[int, int] = PERCENT,
    column_rows: int = COLUMN_ROWS,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)`` for the rows for which ``anchor`` is true.

    A component x counts as floor(``scale`` * x); a score is the inner product
    of two rows' integers, and of equal scores the smaller id comes first.  The
    ``positives`` best other rows of an anchor's label are its positives.  For
    each, the ``negatives`` best rows of other labels whose scores lie within
    ``percent`` of the positive's are returned, ranked from 1.

    Rows without id, label or vector take no part, nor do vectors with a null,
    non-finite or very large component (2^20 and over when scaled).  Shorter
    vectors count as padded with zeros.  Repeated rows are candidates each;
    rows with the anchor's id are never its positives, and of several anchors
    with one id the greatest by label and vector counts.  Other columns are
    ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    number = lambda x: F.floor(x.cast("double") * scale)
    usable = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("raw"), anchor.alias("asks"))
        .filter(usable & F.col("id").isNotNull() & F.col("label").isNotNull())
        .select("id", "label", F.transform("raw", number).cast("array<int>").alias("x"), "asks")
    )
    columns = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-vectors.count() // column_rows))
    anchors = staged(rows.filter("asks").groupBy("id").agg(F.max(F.struct("label", "x")).alias("own")).select("id", "own.label", "own.x"), "anchors")
    none = F.array().cast("array<long>")
    alike = compare(rows, anchors.select("*", none.alias("positive"), none.alias("positive_score")), columns, positives, None)
    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "other")
    best = (
        alike.withColumn("rank", F.row_number().over(first))
        .filter(F.col("rank") <= positives)
        .groupBy(F.col("anchor").alias("id"))
        .agg(F.collect_list("other").alias("positive"), F.collect_list("score").alias("positive_score"))
    )
    asked = staged(anchors.join(best, "id"), "anchor-positives")
    unlike = compare(rows, asked, columns, negatives, percent)
    first = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "other")
    return (
        unlike.withColumn("rank", F.row_number().over(first))
        .filter(F.col("rank") <= negatives)
        .select(
            F.col("anchor").alias("anchor_id"),
            F.col("positive").alias("positive_id"),
            "rank",
            F.col("other").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )
