"""Sources mixed to target weights by a low-discrepancy schedule.

Each source's documents are shuffled onto a line of words and cut into blocks
of equal length.  The points of the golden-ratio sequence, mapped through the
sources' cumulative shares, deal the slots of the mix out so evenly that any
stretch of it has nearly the target weights; a source's k-th slot takes its
k-th block, and starts over when its blocks run out.  Everything is DataFrame
expressions; only tables of sources or of small summaries meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sediment.llm.corpus import read_corpus, staged

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
BLOCK_WORDS = 2048
WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
# Equal cells of the unit interval in which points look for their source.
CELLS = 4096
SLOTS_A_GROUP = 65536


def source_targets(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, most: float = MOST_REPEATS
) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources by code point, null last, take the weights in turn.  They share
    ``total_share`` of all words by weight; no target exceeds ``most`` times
    its source's size, and what that cuts off goes to the others by weight.
    """
    every = Window.partitionBy()
    by_name = every.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    s = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("cap", F.col("source_size") * most)
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
    )
    # Raise the level of words per weight until the words are spent: sources
    # fill up in the order of ``fills_at``, and the first that doesn't sets it.
    order = every.orderBy("fills_at", F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * total_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    s = s.withColumn("level", left / F.sum("weight").over(rest)).withColumn("place", F.row_number().over(order))
    first = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("place", "level"))).over(every)
    return s.withColumn("first", first).select(
        "source",
        "source_size",
        F.coalesce(F.least("cap", F.col("first.level") * F.col("weight")), F.col("cap")).alias("target"),
    )


def slot_schedule(targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """``(slot, source, block, words)``: the blocks of the mix in order.

    ``words`` counts from the block's start; it is less than a whole block at
    the end of a source's line and where its target is reached.
    """
    spark = targets.sparkSession
    blocks = F.ceil(F.col("source_size") / block)
    whole = F.floor(F.col("words") / F.col("source_size"))
    s = (
        targets.withColumn("words", F.round("target").cast("long"))
        .filter("words > 0")
        .withColumn("blocks", blocks.cast("long"))
        .withColumn("slots", (whole * F.col("blocks") + F.ceil((F.col("words") - whole * F.col("source_size")) / block)).cast("long"))
        .withColumn("upto", F.sum("slots").over(Window.partitionBy().orderBy(F.asc_nulls_last("source"))))
        .withColumn("all", F.sum("slots").over(Window.partitionBy()))
        .withColumn("low", (F.col("upto") - F.col("slots")) / F.col("all"))
        .withColumn("high", F.col("upto") / F.col("all"))
    )
    s = staged(s, "mix-sources")
    n = s.agg(F.max("all")).first()[0] or 0
    cell = lambda c: F.least(F.floor(c * CELLS), F.lit(CELLS - 1))
    cells = s.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    # The fraction of slot * GOLDEN, in two parts to keep its digits.
    high, low = F.floor(F.col("slot") / 2**20), F.col("slot") % 2**20
    point = (high * ((GOLDEN * 2**20) % 1) + low * GOLDEN) % 1.0
    dealt = (
        spark.range(n)
        .select(F.col("id").alias("slot"))
        .withColumn("point", point)
        .withColumn("cell", cell(F.col("point")))
        .join(cells, "cell")
        .filter("low <= point AND point < high")
        .select("slot", "source", F.floor(F.col("slot") / SLOTS_A_GROUP).alias("part"))
    )
    dealt = staged(dealt, "mix-slots")
    counts = dealt.groupBy("source", "part").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("source").alias("of"), F.col("part").alias("in"), F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("source", "part").orderBy("slot")) - 1
    ranked = dealt.join(offsets, dealt.source.eqNullSafe(F.col("of")) & (dealt.part == F.col("in"))).select(
        "slot", "source", (F.col("offset") + rank).alias("turn")
    )
    # Points come within a few slots of the shares: surplus turns go, and
    # missing ones follow at the end.
    had = counts.groupBy(F.col("source").alias("of")).agg(F.sum("n").alias("had"))
    missing = (
        s.join(had, s.source.eqNullSafe(F.col("of")), "left")
        .withColumn("had", F.coalesce("had", F.lit(0)))
        .filter("had < slots")
        .select((F.lit(n) + F.col("upto")).alias("slot"), "source", F.explode(F.sequence("had", F.col("slots") - 1)).alias("turn"))
        .withColumn("slot", F.col("slot") + F.col("turn"))
    )
    t = s.select(F.col("source").alias("of"), "source_size", "words", "blocks", "slots")
    start = F.col("block") * block
    repeat = F.floor(F.col("turn") / F.col("blocks"))
    return (
        ranked.unionByName(missing)
        .join(t, F.col("source").eqNullSafe(F.col("of")))
        .filter("turn < slots")
        .withColumn("block", F.col("turn") % F.col("blocks"))
        .select(
            "slot",
            "source",
            "block",
            F.least(F.lit(block), F.col("source_size") - start, F.col("words") - repeat * F.col("source_size") - start).alias("words"),
        )
    )


def shuffled_line(sized: DataFrame) -> DataFrame:
    """``sized`` with ``start``: each document's place on its source's line of
    words, in a fixed random order.  Places are summed within 65,536 hash
    ranges a source and carried over between them, so a large source is never
    one task's work."""
    hashed = sized.withColumn("draw", F.xxhash64(F.col("doc"), F.lit("mix"))).withColumn("range", F.shiftrightunsigned("draw", 48))
    ahead = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        hashed.groupBy("source", "range")
        .agg(F.sum("size").alias("n"))
        .select(F.col("source").alias("of"), F.col("range").alias("in"), F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy("source", "range").orderBy("draw", "doc", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.join(offsets, hashed.source.eqNullSafe(F.col("of")) & (hashed.range == F.col("in"))).select(
        "row", "doc", "source", "size", (F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("start")
    )


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most: float = MOST_REPEATS,
    block: int = BLOCK_WORDS,
    row_col: str | None = None,
) -> DataFrame:
    """How many words the mix takes of every document.

    Returns ``(<id>, size, source_size, target, taken)``, one row per input
    row: ``taken`` is summed over the scheduled blocks that the document lies
    in, repeats included, and adds up to each source's rounded target.  Null
    text has no words and is never taken; a null source is a source of its
    own, the last; repeated rows are documents of their own; other columns are
    ignored.  ``row_col``, a number that differs from row to row, is returned
    too, for ids that don't tell rows apart.
    """
    sized = staged(
        docs.select(
            (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
            F.col(id_col).alias("doc"),
            F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"),
        ),
        "sized-documents",
    )
    targets = staged(source_targets(sized, weights, total_share, most), "mix-targets")
    slots = slot_schedule(targets, block).select(F.col("source").alias("of"), F.col("block").alias("at"), "words")
    blocks = F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))
    pieces = shuffled_line(sized).withColumn("block", F.explode_outer(F.when(F.col("size") > 0, blocks)))
    begin = F.greatest(F.col("start") - F.col("block") * block, F.lit(0))
    end = F.least(F.col("start") + F.col("size") - F.col("block") * block, F.coalesce("words", F.lit(0)))
    taken = (
        pieces.join(slots, pieces.source.eqNullSafe(F.col("of")) & (pieces.block == F.col("at")), "left")
        .groupBy("row", "doc", "source", "size")
        .agg(F.coalesce(F.sum(F.greatest(end - begin, F.lit(0))), F.lit(0)).alias("taken"))
    )
    t = targets.withColumnRenamed("source", "of")
    return taken.join(t, taken.source.eqNullSafe(F.col("of"))).select(
        *([F.col("row").alias(row_col)] if row_col else []),
        F.col("doc").alias(id_col),
        "size",
        "source_size",
        "target",
        F.col("taken").cast("long").alias("taken"),
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' sources mixed 5 : 2 : 1 in turn to 150% of all words."""
    return mix_sources(read_corpus(spark, folder, "documents"))
