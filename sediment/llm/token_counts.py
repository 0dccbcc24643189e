"""Token counts of whole texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.llm.corpus import byte_texts, field, map_texts, read_corpus
from sediment.llm.tokens import TokenizerFile, encoder

TOKEN_LIMIT = 1024


def count_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """``(<id>, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``tokenizer`` is the path of a ``tokenizers`` file.  Only lengths leave the
    Arrow function, whose batches are balanced by bytes.  Null counts as empty
    text with no tokens; repeated rows are counted each; other columns are
    ignored.  ``over_limit`` is true for more than ``limit`` tokens.
    """
    file = docs.sparkSession.sparkContext.broadcast(TokenizerFile.load(tokenizer))

    def count(part: pa.RecordBatch) -> list[pa.Array]:
        encode = encoder(file.value).encode
        texts = byte_texts(part, "text")
        n = [len(encode(t.decode("utf-8", "replace"))) for t in texts]
        return [part.column("doc"), pa.array([len(t) for t in texts], pa.int64()), pa.array(n, pa.int64()), pa.array([x > limit for x in n], pa.bool_())]

    return map_texts(
        docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")),
        "text",
        count,
        [field(docs, id_col, "doc"), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())],
    ).withColumnRenamed("doc", id_col)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    return count_tokens(read_corpus(spark, folder, "documents"))
