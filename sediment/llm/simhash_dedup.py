"""Near-duplicate texts by SimHash and a binary-trie self-join.

Fingerprints that differ in at most ``k`` of 64 bits agree on one of ``k + 1``
disjoint blocks of bits.  For each block the fingerprints are rotated so that
it comes first; fingerprints that share it are one trie whose path from the
root costs nothing.  The self-join walks pairs of that trie's nodes from there
down, adds up the bits in which they differ and drops a pair as soon as the
sum exceeds ``k``.  Equal fingerprints are one leaf, and a task returns a
spanning forest of what it links, so its output never outgrows its input.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.llm.corpus import byte_texts, field, map_texts, read_corpus, staged
from sediment.llm.forest import Forest
from sediment.operators.graph import component_labels

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BITS = 64
# Node pairs that one step of the walk handles at a time.
FRONTIER = 1 << 20


def simhash(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, n: a + n + 1))
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :])] or [digest(line, SEED)], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


class TrieWalk:
    """Links between sorted, distinct fingerprints that share ``fixed`` top bits."""

    def __init__(self, keys: np.ndarray, fixed: int, budget: int):
        self.keys, self.fixed, self.budget = keys, fixed, budget
        self.forest = Forest(len(keys))
        self.zeros: dict[int, np.ndarray] = {}

    def run(self) -> np.ndarray:
        """For each fingerprint the first one that it is connected with."""
        top = self.keys >> np.uint64(BITS - self.fixed)
        cuts = np.flatnonzero(np.r_[True, top[1:] != top[:-1], True]) if len(top) else np.zeros(1, np.int64)
        low, high = cuts[:-1], cuts[1:]
        some = high - low > 1
        roots = np.stack([low[some], high[some], low[some], high[some], np.zeros(some.sum(), np.int64)])
        self.walk(roots, self.fixed)
        return self.forest.root

    def middle(self, depth: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where each node's second child begins."""
        if depth not in self.zeros:
            bit = (self.keys >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            self.zeros[depth] = np.r_[0, np.cumsum(bit == 0)]
        z = self.zeros[depth]
        return low + z[high] - z[low]

    def walk(self, pairs: np.ndarray, depth: int) -> None:
        while pairs.shape[1]:
            if pairs.shape[1] > FRONTIER:
                half = pairs.shape[1] // 2
                self.walk(pairs[:, :half], depth)
                pairs = pairs[:, half:]
                continue
            a0, a2, b0, b2, spent = pairs
            leaf = (a2 - a0 == 1) & (b2 - b0 == 1) | (depth == BITS)
            if leaf.any():
                i, j = a0[leaf], b0[leaf]
                near = np.bitwise_count(self.keys[i] ^ self.keys[j]) <= self.budget
                self.forest.link(i[near], j[near])
                a0, a2, b0, b2, spent = pairs[:, ~leaf]
                if not len(a0):
                    return
            a1, b1, own = self.middle(depth, a0, a2), self.middle(depth, b0, b2), a0 == b0
            pairs = np.concatenate(
                [
                    np.stack([a0, a1, b0, b1, spent]),
                    np.stack([a1, a2, b1, b2, spent]),
                    np.stack([a0, a1, b1, b2, spent + 1]),
                    np.stack([a1, a2, b0, b1, spent + 1])[:, ~own],
                ],
                axis=1,
            )
            a0, a2, b0, b2, spent = pairs
            alone = (a0 == b0) & (a2 - a0 < 2)
            pairs = pairs[:, (a2 > a0) & (b2 > b0) & (spent <= self.budget) & ~alone]
            depth += 1


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)``: links that connect all distinct values of ``fp`` that are
    linked by chains of at most ``max_bits`` differing bits."""
    width = BITS // (max_bits + 1)
    shifts = [width * i for i in range(max_bits + 1)]
    turned = [
        F.struct(
            F.lit(s).alias("shift"),
            (F.shiftleft("fp", s).bitwiseOR(F.shiftrightunsigned("fp", BITS - s)) if s else F.col("fp")).alias("turned"),
        )
        for s in shifts
    ]

    def join(batches):
        found = [(b.column("shift").to_numpy(), b.column("turned").to_numpy().view(np.uint64)) for b in batches]
        for s in shifts if found else ():
            keys = np.unique(np.concatenate([k[shift == s] for shift, k in found]))
            first = TrieWalk(keys, width, max_bits).run()
            linked = np.flatnonzero(first != np.arange(len(keys)))
            back = lambda k: pa.array((((k >> np.uint64(s)) | (k << np.uint64(BITS - s))) if s else k).view(np.int64))
            yield pa.RecordBatch.from_arrays([back(keys[linked]), back(keys[first[linked]])], names=["a", "b"])

    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        prints.select(F.explode(F.array(*turned)).alias("t"))
        .select("t.*")
        .repartition(parts, "shift", F.shiftrightunsigned("turned", BITS - width))
        .mapInArrow(join, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(<id>, fingerprint, component_id)`` for every row of ``docs``.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  ``component_id`` is the smallest id reachable through links of at
    most ``max_bits`` differing bits, a row's own included.  Null and empty
    texts have fingerprint zero and link like any other; a text of fewer words
    than a shingle is one shingle; a null id never names a component; repeated
    rows are returned each; other columns are ignored.
    """

    def sign(part: pa.RecordBatch) -> list[pa.Array]:
        prints = [simhash(t, shingle) for t in byte_texts(part, "text")]
        return [part.column("doc"), pa.array(np.array(prints, np.uint64).view(np.int64), pa.int64())]

    signed = staged(
        map_texts(
            docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")),
            "text",
            sign,
            [field(docs, id_col, "doc"), T.StructField("fp", T.LongType())],
        ),
        "simhashes",
    )
    prints = staged(signed.groupBy("fp").agg(F.min("doc").alias("first")), "distinct-simhashes")
    links = staged(near_fingerprints(prints, max_bits), "simhash-links")
    labels = component_labels(links, "a", "b").withColumnRenamed("node", "fp")
    linked = staged(labels.join(prints, "fp"), "linked-simhashes")
    smallest = staged(linked.groupBy("label").agg(F.min("first").alias("component")), "simhash-components")
    classes = staged(
        prints.join(linked.select("fp", "label").join(smallest, "label"), "fp", "left").select("fp", F.coalesce("component", "first").alias("component")),
        "simhash-classes",
    )
    return signed.join(classes, "fp").select(
        F.col("doc").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and its group of near copies."""
    return near_duplicates(read_corpus(spark, folder, "documents"))
