"""Connected components of an undirected graph, as iterated Spark joins.

The algorithm alternates the *large-star* and *small-star* steps of Kiveris
et al., "Connected Components in MapReduce and Beyond" (SoCC 2014), which
reach a forest of stars centred on each component's smallest node in
O(log^2 n) rounds.  Each step is one aggregate (the smallest neighbour, with
map-side combining, so a hub with millions of edges is reduced per task)
and one join back to the edges; no node's neighbour list is ever collected.
The minima are checkpointed before that join, so both of its sides are plain
shuffles and adaptive execution can split the edges of a hub, which would
otherwise be one task's work.  Every round's edges are checkpointed too, which
cuts the lineage so a lost executor recomputes one round, not all of them.

Nodes are compared with the column type's own order (for strings, by code
point), so the component label is the smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sediment.session import checkpoint_root

MAX_ROUNDS = 200


def _undirected(pairs: DataFrame) -> DataFrame:
    both = pairs.select("u", "v").unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.filter(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")).checkpoint()
    nxt = e.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    # Both directions, repeats kept: the small-star step that follows only
    # takes minima and removes repeats itself, which saves a shuffle.
    both = nxt.unionByName(nxt.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.filter(F.col("u") != F.col("v"))


def _small_star(e: DataFrame) -> DataFrame:
    lower = e.filter(F.col("v") < F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    moved = lower.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = m.select("u", F.col("m").alias("v"))
    return _undirected(moved.unionByName(centre))


def component_labels(edges: DataFrame, src: str, dst: str, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(node, label)`` for every non-NULL node of ``edges``.

    Each row of ``edges`` links ``src`` and ``dst``; a NULL ``dst`` only
    declares ``src`` as a node, and NULL never links anything.  ``label`` is
    the smallest node of the node's component.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    nodes = (
        edges.select(F.col(src).alias("node"))
        .unionByName(edges.select(F.col(dst).alias("node")))
        .filter(F.col("node").isNotNull())
        .distinct()
    )
    e = _undirected(
        edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(F.col(src).alias("u"), F.col(dst).alias("v"))
    ).checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        # The edge sets differ when some edge is in only one of them.
        tagged = nxt.select("u", "v", F.lit(1).alias("side")).unionByName(e.select("u", "v", F.lit(2).alias("side")))
        changed = tagged.groupBy("u", "v").agg(F.sum("side").alias("s")).filter("s <> 3").limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # Every component is now a star around its smallest node.
    centre = e.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("label"))
    return nodes.join(centre.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce(F.col("label"), F.col("node")).alias("label")
    )


def dense_numbers(df: DataFrame, col: str, out: str = "number", partitions: int | None = None) -> DataFrame:
    """``df`` with ``out``: 1..k numbering the distinct values of ``col`` in
    ascending order, computed without collecting the values to one task.

    The distinct values are range-partitioned and materialised; each
    partition's count (one number per partition) gives its offset, and rows
    are numbered within their partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = (
        df.select(col).distinct().repartitionByRange(n, col).select(col, F.spark_partition_id().alias("__part"))
    ).checkpoint()
    counts = sorted((r["__part"], r["count"]) for r in values.groupBy("__part").count().collect())
    offsets, total = [], 0
    for part, cnt in counts:
        offsets.append((part, total))
        total += cnt
    off = spark.createDataFrame(offsets, "__part INT, __offset BIGINT")
    local = F.row_number().over(Window.partitionBy("__part").orderBy(col))
    numbered = values.join(F.broadcast(off), "__part").select(col, (F.col("__offset") + local).alias(out))
    return df.join(numbered, col)
