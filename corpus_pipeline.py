"""From raw documents to packed training sequences.

Five stages, each a function of the documents that the one before it kept:
texts in none of the known languages go, then exact copies, then near copies;
the sources are mixed to their target weights; what remains is packed into
token sequences.  ``run`` writes every stage's result and starts the next from
the written table, so a lost executor repeats a part of one stage.

All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.llm.corpus import read_corpus, staged
from sediment.llm.exact_dedup import exact_duplicates
from sediment.llm.language_id import keep_known_languages
from sediment.llm.mixing import mix_sources
from sediment.llm.packing import pack_documents
from sediment.llm.simhash_dedup import near_duplicates


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the corpus has labels for."""
    return keep_known_languages(docs, read_corpus(spark, folder, "documents"))


def located(docs: DataFrame) -> DataFrame:
    """``(row, doc)``: every document as one value, beside the file and place
    it is read from, which tell rows apart where ids are null or repeated.

    ``docs`` is a table read from files, on whose rows no join or explode has
    been at work; rows that come from no file are written first."""
    try:
        at = docs.metadataColumn("_metadata")
        row = F.struct(F.xxhash64(at["file_path"]).alias("file"), at["row_index"].alias("place"))
        return docs.select(row.alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    except AnalysisException as error:
        if not str(error.getCondition()).startswith("UNRESOLVED_COLUMN"):
            raise
        return located(staged(docs, "documents"))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` but for those in ``dropped``.  Texts move once,
    to wherever their rows' decisions are, however short the list is."""
    return rows.join(dropped.hint("shuffle_hash"), "row", "left_anti").select("doc.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest id."""
    rows = located(docs)
    by_id = F.struct(F.col("doc.doc_id").isNotNull().alias("named"), F.col("doc.doc_id").alias("id"), "row")
    found = exact_duplicates(rows.select(by_id.alias("key"), "doc.text"), "key")
    return without(rows, staged(found.filter("NOT kept").select("key.row"), "copies"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id;
    one without an id only if none of the group has one."""
    rows = located(docs)
    by_id = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    found = near_duplicates(rows.select(by_id.alias("key"), "doc.text"), "key")
    return without(rows, staged(found.filter("key.row != component_id.row").select("key.row"), "near-copies"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, in whole documents: not at
    all, once or twice.  Documents without words go."""
    rows = located(docs)
    taken = mix_sources(rows.select("row", "doc.doc_id", "doc.text", "doc.source"), row_col="row").filter("size > 0")
    copies = taken.select("row", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies")).filter("copies > 0")
    found = rows.join(staged(copies, "mix-copies").hint("shuffle_hash"), "row")
    return found.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language_id", known_languages),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the last result."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
