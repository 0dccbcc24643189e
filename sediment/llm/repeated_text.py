"""Passages that occur more than once, found by hashes of their phrases.

A phrase is ``window`` consecutive words.  Every phrase of a document is looked
up by its 64-bit hash among those of the whole corpus, and the words of all
that also start elsewhere are duplicate spans, exact to the word.  This takes
the place of a greedy parse into the longest matches with a reference: whether
a word goes depends on single phrases, not on where a longest match ends, and
no task has to hold reference texts.  Words themselves aren't compared, so two
phrases of equal hash count as equal.

The phrase index stays small because most phrases can't repeat.  Every phrase
contains a seed, the smallest hash among its shorter word runs; equal phrases
have equal seeds, and few positions are seeds.  Only phrases whose seed occurs
twice are indexed.  They go to index shards by hash, one entry per scan task,
and a shard answers which documents' blocks hold phrases that others hold too.
Texts themselves move once, to meet the answers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.llm.bitmaps import key_bitmap
from sediment.llm.corpus import by_bytes, byte_texts, field, map_texts, read_corpus, staged

WINDOW = 35
SEED_WORDS = 8
BLOCK_BYTES = 12 << 20
CHUNK = 2 << 20
# Odd, so that its powers have inverses modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]``, the same wherever a range stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), len(values) + 1)[starts])


def slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


class Phrases:
    """The words of several texts and the hashes of their phrases."""

    def __init__(self, texts: list[bytes], window: int):
        self.window = window
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        blank = BLANK[data]
        starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
        self.words = range_hashes(BYTE_VALUES[data], starts, ends) + mixed((ends - starts).astype(np.uint64))
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.text_starts = np.r_[0, np.searchsorted(starts, text_ends)]
        n = max(0, len(self.words) - window + 1)
        first = np.arange(n)
        text = np.searchsorted(self.text_starts, first, side="right") - 1
        inside = first + window <= self.text_starts[text + 1]
        self.at, self.text = first[inside], text[inside]

    def hashes(self, at: np.ndarray) -> np.ndarray:
        return range_hashes(self.words, at, at + self.window)

    def seeds(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The seed of each phrase, and the hash at each place that is one."""
        if not len(self.at):
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        runs = np.arange(len(self.words) - length + 1)
        hashes, width = range_hashes(self.words, runs, runs + length), self.window - length + 1
        least = slide(hashes, width, np.minimum)
        within = np.zeros(len(hashes) + width - 1, np.uint64)
        within[self.at + width - 1] = least[self.at]
        return least[self.at], hashes[slide(within, width, np.maximum) == hashes]


def repeated_phrases(texts: DataFrame, window: int, seed: int) -> DataFrame:
    """``(block, phrases)``: packed hashes of the phrases in each block of
    ``texts`` (``text``, ``block``) that start at more than one place."""
    seeds = map_texts(
        texts.select("text"),
        "text",
        lambda part: [pa.array(Phrases(byte_texts(part, "text"), window).seeds(seed)[1].view(np.int64), pa.int64())],
        [T.StructField("seed", T.LongType())],
        CHUNK,
    )
    again = staged(seeds.groupBy("seed").count().filter("count > 1").select("seed"), "repeated-seeds")
    bitmap = texts.sparkSession.sparkContext.broadcast(key_bitmap(again, "seed"))
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = 1 << (2 * parts).bit_length()
    shift = np.uint64(64 - (shards.bit_length() - 1))

    def packed(block: np.ndarray, phrase: np.ndarray) -> Iterator[tuple[int, bytes]]:
        order = np.argsort(block, kind="stable")
        block, phrase = block[order], phrase[order]
        for own in np.split(np.arange(len(block)), np.flatnonzero(np.diff(block)) + 1) if len(block) else ():
            yield int(block[own[0]]), np.unique(phrase[own]).tobytes()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, blocks = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in (p for b in batches for p in by_bytes(b, "text", CHUNK)):
            phrases = Phrases(byte_texts(part, "text"), window)
            some = bitmap.value.may_hold(phrases.seeds(seed)[0])
            held.append(phrases.hashes(phrases.at[some]))
            blocks.append(part.column("block").to_numpy()[phrases.text[some]])
        phrase, block = np.concatenate(held), np.concatenate(blocks)
        order = np.argsort(phrase)
        phrase, block = phrase[order], block[order]
        first = np.flatnonzero(np.r_[True, phrase[1:] != phrase[:-1]][: len(phrase)])
        many = np.diff(np.r_[first, len(phrase)]) > 1
        # A phrase found twice here needs no answer; its one entry answers others.
        known = np.repeat(many, np.diff(np.r_[first, len(phrase)]))
        rows = [(i % shards, b, p, None) for i, (b, p) in enumerate(packed(block[known], phrase[known]))]
        phrase, block = phrase[first], np.where(many, -1, block[first])
        cuts = np.flatnonzero(np.diff(phrase >> shift)) + 1
        for own in np.split(np.arange(len(phrase)), cuts) if len(phrase) else ():
            rows.append((int(phrase[own[0]] >> shift), None, phrase[own].tobytes(), block[own].astype("<i4").tobytes()))
        for at in range(0, len(rows), 1000):
            yield pa.RecordBatch.from_pylist([dict(zip(entries.names, r)) for r in rows[at : at + 1000]], entries)

    entries = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("phrases", pa.binary()), ("blocks", pa.binary())])
    answer = pa.schema([("block", pa.int64()), ("phrases", pa.binary())])

    def look_up(shard: pa.Table) -> pa.Table:
        rows = shard.to_pylist()
        asked = [r for r in rows if r["blocks"] is not None]
        out = [(r["block"], r["phrases"]) for r in rows if r["blocks"] is None]
        if asked:
            phrase = np.frombuffer(b"".join(r["phrases"] for r in asked), np.uint64)
            block = np.frombuffer(b"".join(r["blocks"] for r in asked), "<i4").astype(np.int64)
            order = np.argsort(phrase)
            phrase, block = phrase[order], block[order]
            same = phrase[1:] == phrase[:-1]
            again = (np.r_[False, same] | np.r_[same, False]) & (block >= 0)
            out += packed(block[again], phrase[again])
        return pa.Table.from_pylist([{"block": b, "phrases": p} for b, p in out], answer)

    found = texts.mapInArrow(index, "shard int, block long, phrases binary, blocks binary")
    return found.groupBy("shard").applyInArrow(look_up, "block long, phrases binary")


def remove_repeated_text(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, seed: int = SEED_WORDS, keep_text: bool = False
) -> DataFrame:
    """Texts without the words of any phrase that also starts elsewhere.

    Returns per row ``(<id>, n_words, n_removed, kept_sha256)``: words are
    separated by ASCII white space, and the digest is that of the words left,
    joined by one space.  With ``keep_text`` the words themselves follow in
    ``kept_text`` and the removed spans ``(first word, words)`` in ``spans``.
    Phrases are judged on the input: all copies of a passage go, within one
    text as between texts.  Null counts as empty; texts shorter than a phrase
    stay whole; repeated rows repeat each other; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocked = texts.withColumn("block", F.pmod(F.xxhash64("doc", "text"), F.lit(size // BLOCK_BYTES + 1)))
    schema = [
        field(docs, id_col, "doc"),
        T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("kept_sha256", T.StringType()),
        *([T.StructField("kept_text", T.BinaryType()), T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType())))] if keep_text else []),
    ]

    def factor(block: pa.Table, repeated: pa.Table) -> pa.Table:
        index = np.unique(np.frombuffer(b"".join(repeated.column("phrases").to_pylist()), np.uint64))
        out = []
        for part in (p for b in block.combine_chunks().to_batches() for p in by_bytes(b, "text", CHUNK)):
            texts = byte_texts(part, "text")
            phrases = Phrases(texts, window)
            if len(index):
                hashes = phrases.hashes(phrases.at)
                at = phrases.at[index[np.minimum(np.searchsorted(index, hashes), len(index) - 1)] == hashes]
            else:
                at = phrases.at[:0]
            edges = np.zeros(len(phrases.words) + 1, np.int64)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + window, -1)
            kept = np.cumsum(edges)[:-1] == 0
            for doc, text, a, b in zip(part.column("doc").to_pylist(), texts, phrases.text_starts, phrases.text_starts[1:]):
                words, own = text.split(), kept[a:b]
                left = b" ".join(words if own.all() else compress(words, own))
                row = [doc, len(words), int((~own).sum()), hashlib.sha256(left).hexdigest()]
                if keep_text:
                    turns = np.flatnonzero(np.diff(np.r_[True, own, True].astype(np.int8)))
                    row += [left, [[int(i), int(j - i)] for i, j in zip(turns[::2], turns[1::2])]]
                out.append(row)
        columns = list(zip(*out)) if out else [[] for _ in schema]
        kinds = [block.schema.field("doc").type, pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.list_(pa.list_(pa.int64()))]
        return pa.table({f.name: pa.array(c, t) for f, c, t in zip(schema, columns, kinds)})

    found = repeated_phrases(blocked.select("text", "block"), window, seed)
    return (
        blocked.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(factor, T.StructType(schema)).withColumnRenamed("doc", id_col)
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 35 words that occur elsewhere."""
    return remove_repeated_text(read_corpus(spark, folder, "documents"))
