"""Tokens of two tokenizers aligned over the same texts.

Both tokenizers cut the same bytes.  For a batch of texts, an as-of merge keyed
by document finds, for every token's start, the other side's token that covers
it; both directions together give all overlaps.  Where two overlapping tokens
end together, a group ends.  Every token of a group is linked with every token
of the other side in it.

How common a pair of ids is depends on the whole corpus.  A batch therefore
lists its distinct pairs once, with the number of its documents that hold them,
and documents refer to the list by position.  Summing up and looking up pairs
moves one row per batch and pair, not one per document and pair.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.llm.corpus import byte_texts, by_bytes, field, read_corpus, staged
from sediment.llm.tokens import TokenizerFile, byte_letters, encoder

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
BATCH_BYTES = 2 << 20
PART_CHARS = 1 << 20
LONGEST_WORD = 64
PAIR_BITS = 40
MOST_WORDS = 700_000
# A single space between two words: tokens of either kind may start with it but
# never reach across it.
WORD_SPACE = re.compile(r"(?<=\S) (?=\S)")
PIECE_SPACE = "▁"
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


@dataclass(frozen=True)
class Tokenizers:
    """The two files, read once for all workers."""

    bytewise: TokenizerFile
    pieces: bytes


class Side:
    """Ids and bytes of one tokenizer's tokens."""

    def __init__(self, encode, tokens: list[bytes], cuts: bool):
        self.encode, self.tokens, self.cuts = encode, tokens, cuts
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        # Each id as text, followed by any of the signs that separate ids.
        self.written = np.array([f"{i}{sign}" for i in range(len(tokens)) for sign in ",|;"], object)


def byte_side(file: TokenizerFile) -> Side:
    """Byte-level tokens; strings of special tokens are plain text."""
    own = encoder(file)
    if own.fast:
        encode = own.fast.encode_ordinary
    else:
        own.tokenizer.encode_special_tokens = True
        encode = lambda text: own.tokenizer.encode(text, add_special_tokens=False).ids
    letters, vocab = byte_letters(), json.loads(file.content)["model"]["vocab"]
    tokens = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        tokens[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    # Ranks merge within words only, and a word starts at a single space.
    return Side(encode, tokens, own.fast is not None)


def piece_side(model: bytes) -> Side:
    """Sentence pieces; the model adds the space before a text."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    pieces = [library.id_to_piece(i) for i in range(len(library))]
    single = [BYTE_PIECE.fullmatch(p) for p in pieces]
    tokens = [bytes([int(m[1], 16)]) if m else p.replace(PIECE_SPACE, " ").encode() for p, m in zip(pieces, single)]
    return Side(library.encode, tokens, not any(PIECE_SPACE in p.lstrip(PIECE_SPACE) for p in pieces))


class PairEncoder(dict):
    """Ids of both sides by word, as bytes; none where a side's tokens spell
    out something else.  Words recur, so most are encoded once per worker."""

    def __init__(self, a: Side, b: Side):
        super().__init__()
        self.sides = a, b
        self.cuts = a.cuts and b.cuts

    def both(self, text: str) -> tuple[bytes, bytes] | None:
        (a, b), whole = self.sides, " " + text
        ids_a, ids_b, spelt = a.encode(whole), b.encode(text), whole.encode()
        if b"".join([a.tokens[i] for i in ids_a]) != spelt or b"".join([b.tokens[i] for i in ids_b]) != spelt:
            return None
        return array("i", ids_a).tobytes(), array("i", ids_b).tobytes()

    def __missing__(self, word: str) -> tuple[bytes, bytes] | None:
        ids = self.both(word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both sides for every part of a text; none if the text is
        empty or not spelt out."""
        out = []
        for part in text_parts(text, self.cuts) if text else ():
            found = [self[word] for word in WORD_SPACE.split(part)] if self.cuts else [self.both(part)]
            if None in found:
                return []
            out.append(tuple(np.frombuffer(b"".join([ids[side] for ids in found]), np.int32).astype(np.int64) for side in (0, 1)))
        return out


ENCODERS: dict[int, PairEncoder] = {}


def pair_encoder(files: Tokenizers) -> PairEncoder:
    """One encoder per worker: that of the last files used."""
    key = hash((files.bytewise.content, files.pieces))
    if key not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[key] = PairEncoder(byte_side(files.bytewise), piece_side(files.pieces))
    return ENCODERS[key]


def text_parts(text: str, cut: bool) -> Iterator[str]:
    """A long text cut at single spaces, which belong to the part behind them."""
    at = 0
    while cut and len(text) - at > PART_CHARS and (found := WORD_SPACE.search(text, at + PART_CHARS)):
        yield text[at : found.start()]
        at = found.end()
    yield text[at:]


def closes(start_a: np.ndarray, end_a: np.ndarray, doc_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray, doc_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of either side end a group, from the overlaps that an as-of
    merge finds in both directions."""
    left = pd.DataFrame({"at": start_a, "doc": doc_a, "a": np.arange(len(start_a))})
    right = pd.DataFrame({"at": start_b, "doc": doc_b, "b": np.arange(len(start_b))})
    last_a, last_b = np.zeros(len(start_a), bool), np.zeros(len(start_b), bool)
    for overlaps in (pd.merge_asof(left, right, on="at", by="doc"), pd.merge_asof(right, left, on="at", by="doc")):
        a, b = overlaps["a"].to_numpy(np.int64), overlaps["b"].to_numpy(np.int64)
        together = end_a[a] == end_b[b]
        last_a[a[together]] = True
        last_b[b[together]] = True
    return last_a, last_b


class Aligned:
    """The aligned tokens of a batch of text parts, each numbered in ``doc``."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray]], a: Side, b: Side):
        n = len(parts)
        self.a, self.b = (np.concatenate([*(p[side] for p in parts), np.zeros(0, np.int64)]) for side in (0, 1))
        self.n_a, self.n_b = (np.array([len(p[side]) for p in parts], np.int64) for side in (0, 1))
        self.doc_a, self.doc_b = np.repeat(np.arange(n), self.n_a), np.repeat(np.arange(n), self.n_b)
        size_a, size_b = a.sizes[self.a], b.sizes[self.b]
        end_a, end_b = size_a.cumsum(), size_b.cumsum()
        self.last_a, self.last_b = closes(end_a - size_a, end_a, self.doc_a, end_b - size_b, end_b, self.doc_b)
        self.group_a, self.group_b = self.last_a.cumsum() - self.last_a, self.last_b.cumsum() - self.last_b
        groups = int(self.last_a.sum())
        self.in_a, self.in_b = np.bincount(self.group_a, minlength=groups), np.bincount(self.group_b, minlength=groups)
        self.doc_group = self.doc_a[self.last_a]
        self.n_groups = np.bincount(self.doc_group, minlength=n)
        self.n_links = np.bincount(self.doc_group, self.in_a * self.in_b, n).astype(np.int64)
        self.sides = a, b

    def written(self) -> list[str]:
        """Each part's groups as text, with ';' behind each."""
        a, b = self.sides
        before_a, before_b = (np.r_[0, x.cumsum()] for x in (self.in_a, self.in_b))
        words = np.empty(len(self.a) + len(self.b), object)
        words[np.arange(len(self.a)) + before_b[self.group_a]] = a.written[3 * self.a + self.last_a]
        words[np.arange(len(self.b)) + before_a[self.group_b + 1]] = b.written[3 * self.b + 2 * self.last_b]
        ends, words = np.r_[0, (self.n_a + self.n_b).cumsum()], words.tolist()
        return ["".join(words[i:j]) for i, j in zip(ends[:-1], ends[1:])]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(doc, pair, links)`` by document and pair of ids, where a pair's
        number is the first id times the other vocabulary's size plus the other."""
        size = len(self.sides[1].tokens)
        single = (self.in_a == 1) & (self.in_b == 1)
        one_a, one_b = single[self.group_a], single[self.group_b]
        docs, keys, links = [self.doc_a[one_a]], [self.a[one_a] * size + self.b[one_b]], [np.ones(int(one_a.sum()), np.int64)]
        # Other groups by their distinct ids, which stay few however long the group.
        a, b = (
            pd.DataFrame({"group": g[~one], "id": i[~one]}).value_counts(sort=False).rename("n").reset_index()
            for g, i, one in ((self.group_a, self.a, one_a), (self.group_b, self.b, one_b))
        )
        both = a.merge(b, on="group")
        docs.append(self.doc_group[both["group"].to_numpy(np.int64)])
        keys.append(both["id_x"].to_numpy(np.int64) * size + both["id_y"].to_numpy(np.int64))
        links.append((both["n_x"] * both["n_y"]).to_numpy(np.int64))
        return tuple(np.concatenate(x) for x in (docs, keys, links))


def distinct_sums(major: np.ndarray, minor: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``values`` summed over equal ``(major, minor)``, in their order."""
    order = np.argsort(major << PAIR_BITS | minor, kind="stable")
    major, minor = major[order], minor[order]
    first = np.flatnonzero(np.r_[True, (np.diff(major) != 0) | (np.diff(minor) != 0)]) if len(order) else order
    return major[first], minor[first], np.add.reduceat(values[order], first) if len(order) else values


def aligned_batches(texts: list[str], encoder: PairEncoder) -> Iterator[tuple[np.ndarray, Aligned]]:
    """The texts' parts, aligned some at a time, with the place of their text."""
    held, place, size = [], [], 0
    for row, text in enumerate(texts):
        for part in encoder.encode(text):
            held.append(part)
            place.append(row)
            size += len(part[0])
            if size >= BATCH_BYTES // 4:
                yield np.array(place), Aligned(held, *encoder.sides)
                held, place, size = [], [], 0
    if held:
        yield np.array(place), Aligned(held, *encoder.sides)


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align_texts(texts: list[str], encoder: PairEncoder) -> tuple[dict[str, np.ndarray], list[str], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per text its counts and the digest of its groups, and all
    ``(text, pair, links)`` once each."""
    counts = {c: np.zeros(len(texts), np.int64) for c in COUNTS}
    digests, open_end = {}, {}
    found = []
    for place, own in aligned_batches(texts, encoder):
        for c in COUNTS:
            np.add.at(counts[c], place, getattr(own, c))
        for row, written in zip(place.tolist(), own.written()):
            # The last group's ';' is written only if another group follows.
            digest = digests.setdefault(row, hashlib.sha256())
            digest.update((open_end.get(row, "") + written[:-1]).encode())
            open_end[row] = ";"
        doc, pair, links = own.pairs()
        found.append(distinct_sums(place[doc], pair, links))
    row, pair, links = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
    return counts, [digests[i].hexdigest() if i in digests else "" for i in range(len(texts))], distinct_sums(row, pair, links)


def align_tokenizers(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    byte_file: str | None = None,
    piece_file: str | None = None,
) -> DataFrame:
    """``(<id>, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``
    for every row of ``docs``.

    ``byte_file`` is a byte-level ``tokenizers`` file (side A), ``piece_file`` a
    ``sentencepiece`` model (side B); by default ``BYTE_FILE`` and
    ``PIECE_FILE`` in the folder that TOKENIZER_DIR names.  Both encode the text
    behind one space.  ``n_groups`` counts the shortest stretches at whose ends
    tokens of both sides end, ``n_links`` the A-B pairs of tokens that share
    one.  A pair of ids counts once for each document that links it:
    ``count_sum`` adds these counts up over the document's links, and ``n_best``
    counts its links whose pair is the most common of its A id, ties included.
    ``groups_sha256`` digests the groups' ids, written as ``a1,a2|b1;a3|b2``.

    Texts that are null or empty, or that either side's tokens do not spell out,
    have no tokens: zeros and an empty digest.  Repeated rows and null ids are
    documents of their own; other columns are ignored.
    """
    folder = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(piece_file or folder(PIECE_FILE), "rb") as f:
        files = docs.sparkSession.sparkContext.broadcast(Tokenizers(TokenizerFile.load(byte_file or folder(BYTE_FILE)), f.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pair_encoder(files.value)
        for number, part in enumerate(p for batch in batches for p in by_bytes(batch, "text", BATCH_BYTES)):
            counts, digests, (row, pair, links) = align_texts([t.decode("utf-8", "replace") for t in byte_texts(part, "text")], own)
            # One row has the batch's pairs, all refer to them by position.
            pairs, position, holders = np.unique(pair, return_inverse=True, return_counts=True)
            # Equal numbers of links stand together in a document's list, which
            # then compresses far better when it is written and shuffled.
            order = np.argsort(row << PAIR_BITS | links, kind="stable")
            position, links = position[order], links[order]
            n, ends = len(part), np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
            first = pa.array(np.r_[0, np.full(n, len(pairs))].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc"),
                    pa.array((part.column("part").to_numpy() << 32) + number),
                    *(pa.array(counts[c]) for c in COUNTS),
                    pa.array(digests, pa.string()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(position.astype(np.int32))),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(links.astype(np.int32))),
                    pa.ListArray.from_arrays(first, pa.array(pairs.astype(np.int64))),
                    pa.ListArray.from_arrays(first, pa.array(holders.astype(np.int32))),
                ],
                names=names,
            )

    own = field(docs, id_col, "doc")
    numbers, more = T.ArrayType(T.IntegerType()), T.ArrayType(T.LongType())
    columns = [
        own,
        *(T.StructField(c, T.LongType()) for c in ("batch", *COUNTS)),
        T.StructField("groups_sha256", T.StringType()),
        *(T.StructField(c, t) for c, t in (("position", numbers), ("links", numbers), ("pairs", more), ("holders", numbers))),
    ]
    names = [c.name for c in columns]
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"), F.spark_partition_id().cast("long").alias("part"))
    aligned = staged(texts.mapInArrow(align, T.StructType(columns)), "aligned-tokens")

    listed = aligned.filter(F.size("pairs") > 0).select("batch", F.posexplode(F.arrays_zip("pairs", "holders")).alias("position", "own"))
    listed = listed.select("batch", "position", "own.pairs", "own.holders")
    size = F.lit(len(piece_side(files.value.pieces).tokens))
    counts = staged(listed.groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("n")).withColumn("a", F.floor(F.col("pair") / size)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    rated = counts.join(most, "a").select(F.col("pair").alias("pairs"), "n", (F.col("n") == F.col("most")).alias("best"))

    def rate(key: tuple, rows: pa.Table, rated: pa.Table) -> pa.Table:
        n, best = np.zeros(rated.num_rows, np.int64), np.zeros(rated.num_rows, np.int64)
        at = rated.column("position").to_numpy()
        n[at], best[at] = rated.column("n").to_numpy(), rated.column("best").to_numpy()
        lists, links = (rows.column(c).combine_chunks() for c in ("position", "links"))
        row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        at, links = lists.flatten().to_numpy(), links.flatten().to_numpy()
        total = lambda values: pa.array(sums(row, values[at] * links, len(lists)))
        return pa.table([*(rows.column(c) for c in ("doc", *COUNTS)), total(best), total(n), rows.column("groups_sha256")], names=result)

    result = ["doc", *COUNTS, "n_best", "count_sum", "groups_sha256"]
    schema = T.StructType([own, *(T.StructField(c, T.LongType()) for c in result[1:-1]), T.StructField("groups_sha256", T.StringType())])
    ratings = listed.join(rated, "pairs").select(F.col("batch").alias("of"), "position", "n", F.col("best").cast("long").alias("best"))
    return (
        aligned.select("batch", "doc", *COUNTS, "groups_sha256", "position", "links")
        .groupBy("batch")
        .cogroup(ratings.groupBy("of"))
        .applyInArrow(rate, schema)
        .withColumnRenamed("doc", id_col)
    )


def sums(row: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Whole-number sums of ``values`` by ``row``."""
    out = np.zeros(n, np.int64)
    np.add.at(out, row, values)
    return out


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return align_tokenizers(read_corpus(spark, folder, "documents"))
