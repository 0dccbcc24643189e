"""Documents packed into full windows by minimum bin slack.

A scan task encodes its documents and keeps the lengths of what is still to
pack.  Each window takes the longest remaining piece; a subset-sum over the
other lengths, a bitset of reachable totals, then finds the pieces that fill
the rest most closely, and stepping back through the bitsets tells how many of
each length they are.  What is still open is closed with a cut-off piece, so a
window has no padding.  The few pieces that no longer fill one fill sequences
whose lengths are powers of two.

Tasks pack independently: nothing is shuffled, collected or broadcast but the
tokenizer, and a task holds some millions of tokens at a time.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.llm.corpus import byte_texts, by_bytes, field, read_corpus
from sediment.llm.word_tokens import WordFile, word_encoder

WINDOW_TOKENS = 4096
END_TOKEN = 2
TOKENIZER_FILE = "word_bpe_49k.json"
# Tokens that a task gathers before it packs them.
HELD_TOKENS = 1 << 22
SEQUENCE_BITS = 40


class Pieces:
    """Pieces ``(document, start)`` that are still to pack, by length."""

    def __init__(self):
        self.lengths: list[int] = []
        self.places: dict[int, list[tuple[int, int]]] = {}
        self.total = 0

    def add(self, length: int, document: int, start: int) -> None:
        if length not in self.places:
            insort(self.lengths, length)
            self.places[length] = []
        self.places[length].append((document, start))
        self.total += length

    def take(self, length: int) -> tuple[int, int]:
        """One piece of that length."""
        own = self.places[length]
        piece = own.pop()
        if not own:
            del self.places[length], self.lengths[bisect_left(self.lengths, length)]
        self.total -= length
        return piece

    def closest(self, room: int) -> list[int]:
        """Lengths of the pieces that fill ``room`` most closely."""
        reach, steps = 1, []
        for at in range(bisect_left(self.lengths, room + 1) - 1, -1, -1):
            length = self.lengths[at]
            left, many = min(len(self.places[length]), room // length), 1
            # Doubled groups of equal pieces make up every smaller count.
            while left:
                many = min(many, left)
                steps.append((reach, length, many))
                reach = (reach | reach << many * length) & ((2 << room) - 1)
                left -= many
                many *= 2
            if reach >> room:
                break
        total, found = reach.bit_length() - 1, []
        for before, length, many in reversed(steps):
            if not before >> total & 1:
                found += [length] * many
                total -= many * length
        return found

    def window(self, size: int) -> Iterator[tuple[int, int, int]]:
        """``(document, start, length)`` of the pieces of one full window;
        there must be as many tokens left."""
        longest = self.lengths[-1]
        yield (*self.take(longest), longest)
        room = size - longest
        for length in self.closest(room):
            yield (*self.take(length), length)
            room -= length
        if room:
            # Every piece left is longer than what is open, or it would be in.
            length = self.lengths[-1]
            document, start = self.take(length)
            yield document, start, room
            self.add(length - room, document, start + room)

    def rest(self, size: int) -> Iterator[list[tuple[int, int, int]]]:
        """What is left, cut into sequences of falling powers of two."""
        while self.total:
            room, own = 1 << min(self.total.bit_length(), size.bit_length()) - 1, []
            while room:
                length = self.lengths[-1]
                document, start = self.take(length)
                used = min(length, room)
                own.append((document, start, used))
                if length > used:
                    self.add(length - used, document, start + used)
                room -= used
            yield own


def pack_windows(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    size: int = WINDOW_TOKENS,
    end_token: int = END_TOKEN,
    keep_ids: bool = False,
    held_tokens: int = HELD_TOKENS,
) -> DataFrame:
    """All documents packed into sequences of ``size`` tokens without padding.

    ``tokenizer`` is the path of a ``tokenizers`` file, by default
    ``TOKENIZER_FILE`` in the folder that TOKENIZER_DIR names.  A document is
    its text's ids and ``end_token``; null text is a document of the end token
    alone.  Returns per piece ``(<id>, start, length, ids_crc32, doc_tokens,
    sequence_id, offset)``, and with ``keep_ids`` its ids as little-endian
    32-bit bytes in ``ids``.  Every id lies in one piece.  A sequence holds
    ``size`` tokens, or a smaller power of two for the last documents of a scan
    task.  Repeated rows and null ids are documents of their own; other columns
    are ignored; an empty table gives no pieces.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    file = docs.sparkSession.sparkContext.broadcast(WordFile.load(path))
    end = end_token.to_bytes(4, "little")
    columns = [
        field(docs, id_col, "doc"),
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")),
        *([T.StructField("ids", T.BinaryType())] if keep_ids else []),
    ]
    names = [c.name for c in columns]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(file.value).encode_bytes
        left, texts = Pieces(), {}
        document = sequence = 0

        def rows(sequences: Iterator[Iterator[tuple[int, int, int]]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in sequences:
                at = 0
                for number, start, length in pieces:
                    name, ids = texts[number]
                    own = memoryview(ids)[4 * start : 4 * (start + length)]
                    out.append((name, start, length, zlib.crc32(own), len(ids) // 4, sequence, at, *([bytes(own)] if keep_ids else [])))
                    at += length
                sequence += 1
            values = zip(*out) if out else [[]] * len(columns)
            return pa.RecordBatch.from_arrays([pa.array(list(v), t) for v, t in zip(values, kinds)], names=names)

        for batch in batches:
            kinds = [batch.schema.field("doc").type, *[pa.int64()] * 6, *([pa.binary()] if keep_ids else [])]
            if not document and batch.num_rows:
                sequence = batch.column("part")[0].as_py() << SEQUENCE_BITS
            for part in by_bytes(batch, "text"):
                for name, text in zip(part.column("doc").to_pylist(), byte_texts(part, "text")):
                    ids = encode(text.decode("utf-8", "replace")) + end
                    texts[document] = name, ids
                    n = len(ids) // 4
                    whole = n - n % size
                    for start in range(0, whole, size):
                        left.add(size, document, start)
                    if n > whole:
                        left.add(n - whole, document, whole)
                    document += 1
                if left.total >= held_tokens:
                    yield rows(left.window(size) for _ in iter(lambda: left.total >= size, False))
                    open_texts = {d for places in left.places.values() for d, _ in places}
                    texts = {d: texts[d] for d in open_texts}
        if document:
            yield rows(left.window(size) for _ in iter(lambda: left.total >= size, False))
            yield rows(left.rest(size))

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"), F.spark_partition_id().alias("part"))
    return texts.mapInArrow(pack, T.StructType(columns)).withColumnRenamed("doc", id_col)


def document_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_windows(read_corpus(spark, folder, "documents"))
