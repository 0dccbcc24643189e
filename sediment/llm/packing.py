"""Documents packed into token sequences of a fixed length.

Documents are encoded once; only those longer than a sequence are cut.  What
is left to pack is a histogram of lengths, one number per possible length,
whatever the size of the corpus.  Patterns of two or three lengths that fill a
sequence exactly are fitted to the histogram by non-negative least squares,
their repeat counts rounded down to what the histogram holds, and the residual
lengths packed best-fit, longest first.  Documents then take their places from
their rank among equal lengths, without any of them meeting in one task.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field as member

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.llm.corpus import byte_texts, by_bytes, field, read_corpus, staged
from sediment.llm.tokens import TokenizerFile, encoder

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
MOST_PATTERNS = 40_000
FIT_STEPS = 300
RANK_BITS = 44


def fill_patterns(counts: np.ndarray, size: int, most: int = MOST_PATTERNS) -> np.ndarray:
    """Rows of three lengths that add up to ``size``: every pair (third
    length 0), and triples of the lengths present, thinned evenly to ``most``."""
    lengths = np.flatnonzero(counts[:size])
    pairs = lengths[(lengths <= size - lengths) & (counts[size - lengths] > 0)]
    pairs = np.stack([pairs, size - pairs, 0 * pairs], axis=1)
    short = lengths[lengths <= size // 2]
    a, b = np.meshgrid(lengths[lengths <= size // 3], short, indexing="ij")
    a, b = a[a <= b], b[a <= b]
    c = size - a - b
    fits = (c >= b) & (counts[np.maximum(c, 0)] > 0)
    triples = np.stack([a, b, c], axis=1)[fits]
    step = max(1, -(-len(triples) // most))
    return np.concatenate([pairs, triples[::step]])


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative repeat counts whose lengths come nearest to ``counts``
    in least squares, by multiplicative updates."""
    used = (patterns > 0).astype(float)
    gather = lambda h: (h[patterns] * used).sum(axis=1)
    spread = lambda x: np.bincount(patterns.ravel(), (used * x[:, None]).ravel(), len(counts))
    wanted = gather(counts.astype(float))
    x = wanted / max(1, len(patterns))
    for _ in range(steps):
        x = x * wanted / np.maximum(gather(spread(x)), 1e-12)
    return x


@dataclass
class Places:
    """Where the documents of each length go, by rank among equal lengths."""

    sequences: int = 0
    taken: dict[int, int] = member(default_factory=lambda: defaultdict(int))
    rows: list[tuple[int, int, int, int, int]] = member(default_factory=list)

    def add(self, items: tuple[tuple[int, int], ...], repeats: int) -> None:
        """``repeats`` sequences that hold ``(length, how many)`` each."""
        at = 0
        for length, many in items:
            self.rows.append(((length << RANK_BITS) | self.taken[length], self.taken[length], many, self.sequences, at))
            self.taken[length] += many * repeats
            at += length * many
        self.sequences += repeats

    def arrays(self) -> np.ndarray:
        return np.array(sorted(self.rows), np.int64).reshape(-1, 5).T


def best_fit(counts: np.ndarray, size: int) -> Iterator[tuple[tuple[tuple[int, int], ...], int]]:
    """Best-fit decreasing over a histogram: kinds of sequence and how many.

    Equal sequences are handled as one kind, so the work depends on the number
    of different lengths, not of documents."""
    open_kinds: list[list[tuple[tuple[tuple[int, int], ...], int]]] = [[] for _ in range(size + 1)]
    for length in range(size, 0, -1):
        left, room = int(counts[length]), length
        while left:
            while room <= size and not open_kinds[room]:
                room += 1
            if room > size:
                many = min(size // length, left)
                kind, repeats, free = (), left // many, size
            else:
                (kind, there), free = open_kinds[room].pop(), room
                many = min(free // length, left)
                repeats = min(there, left // many)
                if there > repeats:
                    open_kinds[room].append((kind, there - repeats))
            left -= many * repeats
            open_kinds[free - many * length].append(((*kind, (length, many)), repeats))
            room = length
    for kinds in open_kinds:
        yield from kinds


def plan_places(counts: np.ndarray, size: int) -> Places:
    """Places for ``counts[length]`` documents of every length up to ``size``."""
    places, left = Places(), counts.astype(np.int64).copy()
    if left[size]:
        places.add(((size, 1),), int(left[size]))
        left[size] = 0
    patterns = fill_patterns(left, size)
    repeats = np.floor(fit_repeats(patterns, left) + 1e-6).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths, many = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        n = min(int(repeats[i]), int((left[lengths] // many).min()))
        if n:
            places.add(tuple((int(a), int(b)) for a, b in zip(lengths, many)), n)
            left[lengths] -= n * many
    for kind, n in best_fit(left, size):
        places.add(kind, n)
    return places


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    size: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
    keep_ids: bool = False,
) -> DataFrame:
    """Places of all documents in sequences of at most ``size`` tokens.

    A document is its text's ids and ``end_token``.  Longer ones are cut into
    pieces of ``size`` tokens, the first of which may be shorter.  Returns per
    piece ``(<id>, piece, start, length, ids_crc32, sequence_id, offset)``,
    and with ``keep_ids`` the ids as little-endian 32-bit bytes in ``ids``.
    Null text is a document of the end token alone; repeated rows and null ids
    are documents of their own; other columns are ignored.
    """
    file = docs.sparkSession.sparkContext.broadcast(TokenizerFile.load(tokenizer))
    end = np.array([end_token], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(file.value).encode_bytes
        for part in (p for b in batches for p in by_bytes(b, "text")):
            rows, pieces = [], []
            for row, text in enumerate(byte_texts(part, "text")):
                ids = encode(text.decode("utf-8", "replace")) + end
                n = len(ids) // 4
                starts = [0, *range(n % size or size, n, size)]
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    own = ids[4 * a : 4 * b]
                    rows.append(row)
                    pieces.append((k, a, b - a, zlib.crc32(own), own if keep_ids else None))
            piece, start, length, crc, own = zip(*pieces)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc").take(pa.array(rows, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                    *([pa.array(own, pa.binary())] if keep_ids else []),
                ],
                names=names,
            )

    columns = [
        field(docs, id_col, "doc"),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        *([T.StructField("ids", T.BinaryType())] if keep_ids else []),
    ]
    names = [c.name for c in columns]
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    pieces = staged(texts.mapInArrow(cut, T.StructType(columns)).withColumn("part", F.spark_partition_id()), "token-pieces")

    counts = staged(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    histogram = np.zeros(size + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # one row per length, ``size`` at most
        histogram[length] = n
    plan = docs.sparkSession.sparkContext.broadcast(plan_places(histogram, size).arrays())

    ahead = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc", "piece")) - 1
    ranked = pieces.join(offsets, ["length", "part"]).select(*names, (F.col("before") + rank).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, first, many, sequence, at = plan.value
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            i = np.searchsorted(keys, (length << RANK_BITS) | rank, side="right") - 1
            turn = rank - first[i]
            found = [pa.array(sequence[i] + turn // many[i]), pa.array(at[i] + turn % many[i] * length)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *found], names=[*names, "sequence_id", "offset"])

    placed = T.StructType([*columns, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(place, placed).withColumnRenamed("doc", id_col)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_corpus(spark, folder, "documents"))
