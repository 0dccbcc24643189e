"""Levels and reach in a directed graph, as iterated Spark joins.

Edges lead down, from ``src`` to ``dst``.  Repeated edges, edges from a node to
itself and edges with a NULL end add nothing.  Rounds checkpoint what the next
one starts from, so a lost executor repeats one round; both sides of each join
are plain shuffles, which adaptive execution can split at a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sediment.session import checkpoint_root


def proper_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct ``(up, down)`` between two different nodes, checkpointed."""
    checkpoint_root(edges.sparkSession)
    return edges.select(F.col(src).alias("up"), F.col(dst).alias("down")).filter("up <> down").distinct().checkpoint()


def within_steps(edges: DataFrame, src: str, dst: str, steps: int) -> DataFrame:
    """``(up, down, distance)`` for all pairs of different nodes that at most
    ``steps`` edges in a row lead between, with the fewest that do.

    Each round extends only the pairs that the round before found first."""
    e = proper_edges(edges, src, dst)
    found = newest = e.withColumn("distance", F.lit(1))
    onward = e.select(F.col("up").alias("down"), F.col("down").alias("further"))
    for step in range(2, steps + 1):
        reached = newest.join(onward, "down").select("up", F.col("further").alias("down")).filter("up <> down").distinct()
        newest = reached.join(found, ["up", "down"], "left_anti").withColumn("distance", F.lit(step)).checkpoint()
        found = found.unionByName(newest)
    return found


def anchored(single: DataFrame) -> DataFrame:
    """``(node, anchor, distance)`` from ``(node, anchor)``, which gives each of
    some nodes the one node above it.

    ``anchor`` becomes the first node on the way up that is not among them.
    Pointers double their reach each round, so a chain of n nodes takes log n
    rounds.  Nodes whose way up never ends are left out."""
    among = single.select(F.col("node").alias("anchor"), F.lit(True).alias("among"))
    ways = single.withColumn("distance", F.lit(1).cast("long")).join(among, "anchor", "left")
    ways = ways.select("node", "anchor", "distance", F.col("among").isNull().alias("ends")).checkpoint()
    left = None
    while True:
        going = ways.filter("NOT ends")
        n = going.count()
        # Some way ends in every round until only circles are left.
        if n == 0 or n == left:
            return ways.filter("ends").drop("ends")
        left = n
        onward = ways.select(F.col("node").alias("anchor"), F.col("anchor").alias("next"), F.col("distance").alias("more"), "ends")
        moved = going.drop("ends").join(onward, "anchor").select("node", F.col("next").alias("anchor"), (F.col("distance") + F.col("more")).alias("distance"), "ends")
        ways = ways.filter("ends").unionByName(moved).checkpoint()


def levels(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(node, root, level)`` for every node of ``edges``: the fewest edges
    that lead down to it from a node without one above, and the smallest of the
    roots that so many edges lead from.  Both are NULL where every way up ends
    in a circle.

    Most nodes have one node above them.  Those are skipped over by pointer
    doubling, so rounds count the nodes with several above on a way, not its
    length."""
    e = proper_edges(edges, src, dst)
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node"))).filter("node IS NOT NULL").distinct()
    above = e.groupBy(F.col("down").alias("node")).agg(F.min("up").alias("anchor"), F.count(F.lit(1)).alias("n")).checkpoint()
    chained = anchored(above.filter("n = 1").drop("n")).checkpoint()
    roots = nodes.join(above, "node", "left_anti").select("node", F.struct(F.lit(0).cast("long").alias("level"), F.col("node").alias("root")).alias("best"))
    # Edges into nodes with several above, from the start of the way to each.
    several = e.join(above.filter("n > 1").select(F.col("node").alias("down")), "down")
    circling = above.filter("n = 1").join(chained, "node", "left_anti").select(F.col("node").alias("up"))
    jumps = (
        several.join(circling, "up", "left_anti")
        .join(chained.withColumnRenamed("node", "up"), "up", "left")
        .groupBy(F.coalesce("anchor", "up").alias("node"), "down")
        .agg((F.min(F.coalesce("distance", F.lit(0))) + 1).alias("distance"))
        .checkpoint()
    )
    best = newest = roots.checkpoint()
    while not newest.isEmpty():
        step = F.struct((F.col("best.level") + F.col("distance")).alias("level"), F.col("best.root").alias("root"))
        offered = newest.join(jumps, "node").groupBy(F.col("down").alias("node")).agg(F.min(step).alias("offer"))
        newest = (
            offered.join(best, "node", "left").filter("best IS NULL OR offer < best").select("node", F.col("offer").alias("best")).checkpoint()
        )
        best = best.unionByName(newest).groupBy("node").agg(F.min("best").alias("best")).checkpoint()
    start = best.withColumnRenamed("node", "anchor")
    below = chained.join(start, "anchor").select("node", F.struct((F.col("best.level") + F.col("distance")).alias("level"), "best.root").alias("best"))
    return nodes.join(best.unionByName(below), "node", "left").select("node", F.col("best.root").alias("root"), F.col("best.level").cast("int").alias("level"))
