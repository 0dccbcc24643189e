"""Near-equal vectors by cross-polytope hashing with multiprobe buckets.

A fast Hadamard rotation -- random signs and a Walsh-Hadamard transform, three
times -- turns a vector, and the nearest signed axis is its hash.  Two such
hashes make a bucket in each of several tables; a vector stands in its own
bucket and also asks in the next likeliest ones.  Within a bucket every found
pair is verified by its exact cosine.  Equal vectors are one before anything
is hashed, and a task returns link counts and a spanning forest, not pairs.
A crowded bucket is dealt into parts, and each pair of parts is compared by
itself, so no task has to hold a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.llm.corpus import read_corpus, staged
from sediment.llm.forest import Forest
from sediment.operators.graph import component_labels

COSINE = 0.93
TABLES = 8
# Buckets that a vector asks in, its own included.
PROBES = 4
# Vectors of a bucket, and their bytes, beyond which it is dealt into parts.
PART_ROWS = 8192
PART_BYTES = 32 << 20
# Rows that are compared with as many others at a time.
TILE = 512
# Bytes of rows that a task reads before it compares them.
HELD_BYTES = 64 << 20
# What a matrix product may be off by.
SLACK = 1e-9
# One comparison: a whole bucket, or two parts of it.
COMPARISON = ["group", "table", "bucket", "low", "high"]


def rotations(size: int, tables: int, seed: int = 11) -> np.ndarray:
    """The random signs of each table's two rotations, three layers each."""
    return np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 2, 3, size))


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, keeping its length."""
    n, d = x.shape
    width = 1
    while width < d:
        x = x.reshape(n, d // (2 * width), 2, width)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2)
        width *= 2
    return x.reshape(n, d) / np.sqrt(d)


def buckets(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """For each row and table the buckets to ask in, its own first."""
    size = 1 << max(1, (unit.shape[1] - 1).bit_length())
    padded = np.zeros((len(unit), size))
    padded[:, : unit.shape[1]] = unit
    out = np.empty((len(unit), tables, probes), np.int32)
    for t, signs in enumerate(rotations(size, tables)):
        axes, loss = [], []
        for layers in signs:
            x = padded
            for s in layers:
                x = hadamard(x * s)
            # The likeliest axes, with what choosing each would give away.
            best = np.argsort(-np.abs(x), axis=1)[:, :probes]
            value = np.take_along_axis(x, best, axis=1)
            axes.append(2 * best + (value < 0))
            loss.append((np.abs(value[:, :1]) - np.abs(value)) ** 2)
        both = (axes[0][:, :, None] * (2 * size) + axes[1][:, None, :]).reshape(len(unit), -1)
        cost = (loss[0][:, :, None] + loss[1][:, None, :]).reshape(len(unit), -1)
        out[:, t] = np.take_along_axis(both, np.argsort(cost, axis=1, kind="stable")[:, :probes], axis=1)
    return out


def first_meeting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first table and bucket in which each pair of rows meets, so that a
    pair found in several is counted once."""
    table, bucket = np.full(len(a), -1), np.full(len(a), -1)
    for t in range(a.shape[1] - 1, -1, -1):
        own_a, own_b = a[:, t, 0], b[:, t, 0]
        in_b, in_a = (b[:, t] == own_a[:, None]).any(axis=1), (a[:, t] == own_b[:, None]).any(axis=1)
        least = np.minimum(np.where(in_b, own_a, 1 << 30), np.where(in_a, own_b, 1 << 30))
        meet = in_b | in_a
        table[meet], bucket[meet] = t, least[meet]
    return table, bucket


def linked(x: np.ndarray, y: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``x`` and ``y`` whose cosine is at least ``cosine``."""
    near = x @ y.T
    i, j = np.nonzero(near >= cosine - SLACK)
    fits = np.ones(len(i), bool)
    unsure = np.flatnonzero(near[i, j] < cosine + SLACK)
    for some in np.array_split(unsure, 1 + unsure.size * x.shape[1] // (1 << 22)):
        fits[some] = np.einsum("ij,ij->i", x[i[some]], y[j[some]]) >= cosine
    return i[fits], j[fits]


def starts(rows: pa.Table) -> np.ndarray:
    """Where each comparison begins in rows sorted by them."""
    change = np.zeros(max(len(rows) - 1, 0), bool)
    for c in COMPARISON:
        change |= np.diff(rows.column(c).to_numpy()) != 0
    return np.r_[0, np.flatnonzero(change) + 1]


def whole_comparisons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``HELD_BYTES`` that cut no comparison."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= HELD_BYTES:
            rows = pa.Table.from_batches(held)
            last = int(starts(rows)[-1])
            if last:
                yield rows.slice(0, last)
                held = rows.slice(last).to_batches()
                size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def comparisons(hashed: DataFrame, probes: int = PROBES, part_rows: int = PART_ROWS) -> DataFrame:
    """Every vector in each bucket that it asks in, by ``COMPARISON``.

    A bucket of more than ``part_rows`` vectors (fewer, if they are long) is
    dealt into parts.  Its vectors are repeated for every pair of parts that
    theirs is in, so each two of them still meet.
    """
    table, own = F.floor(F.col("place") / probes).cast("int"), F.col("place") % probes == 0
    sizes = (
        hashed.select("group", F.length("unit").alias("bytes"), F.posexplode("asked").alias("place", "bucket"))
        .groupBy("group", table.alias("table"), "bucket")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("bytes").alias("bytes"))
    )
    room = F.greatest(F.lit(1), F.least(F.lit(part_rows), F.floor(F.lit(PART_BYTES) / F.col("bytes"))))
    crowded = staged(
        sizes.select("group", "table", "bucket", F.ceil(F.col("rows") / room).cast("int").alias("parts")).filter("parts > 1"), "crowded-buckets"
    )
    parts = F.coalesce("parts", F.lit(1))
    return (
        hashed.select("*", F.posexplode("asked").alias("place", "bucket"))
        .withColumn("table", table)
        .join(crowded, ["group", "table", "bucket"], "left")
        .withColumn("part", F.pmod("k1", parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            "group", "table", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
            "part", own.alias("own"), "vec", "n", "unit", "asked",
        )
    )


def usable(vector: Column) -> Column:
    """True for vectors with a direction: finite, without nulls, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = COSINE,
    tables: int = TABLES,
    probes: int = PROBES,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """``(<id>, n_links, component_id, kept)`` for every row of ``vectors``.

    Rows are compared when their labels are equal and not null and their
    vectors equally long; they link at a cosine, in double precision, of at
    least ``cosine``.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable, and ``kept`` is true for
    that row.  Vectors that are null, zero or hold null or non-finite numbers
    link with nothing.  Repeated rows link with each other.  Links below
    ``cosine`` are never returned; hashing finds nearly all at or above it.
    """
    rows = vectors.select(
        F.col(id_col).alias("vec"), F.col(vector_col).cast("array<double>").alias("x"), F.col(label_col).cast("string").alias("label")
    ).withColumn("known", usable(F.col("x")) & F.col("label").isNotNull())
    key = [F.xxhash64("label", "x").alias("k1"), F.xxhash64(F.lit("second"), "x", "label").alias("k2")]
    named = staged(rows.select("vec", "known", *key), "vector-keys")
    kind = rows.schema["vec"].dataType.simpleString()

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 2048) for b in batches for i in range(0, b.num_rows, 2048)):
            x, sizes = batch.column("x"), np.diff(batch.column("x").offsets.to_numpy())
            flat = x.flatten().to_numpy()
            ends = np.cumsum(sizes)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                unit = flat[(ends[own] - size)[:, None] + np.arange(size)]
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                asked = buckets(unit, tables, probes)
                ask_ends = pa.array(np.arange(len(own) + 1, dtype=np.int32) * (tables * probes), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).take(pa.array(own)) for c in ("group", "k1", "k2", "vec", "n")),
                        pa.array([u.tobytes() for u in unit], pa.binary()),
                        pa.ListArray.from_arrays(ask_ends, pa.array(asked.ravel())),
                    ],
                    names=["group", "k1", "k2", "vec", "n", "unit", "asked"],
                )

    distinct = staged(
        rows.filter("known").select("vec", "x", "label", *key).groupBy("k1", "k2").agg(
            F.min("vec").alias("vec"), F.count(F.lit(1)).alias("n"), F.first("x").alias("x"), F.first("label").alias("label")
        ).withColumn("group", F.xxhash64("label", F.size("x"))).filter("vec IS NOT NULL")
        .select("group", "k1", "k2", "vec", "n", "x")
        .mapInArrow(hash_vectors, f"group long, k1 long, k2 long, vec {kind}, n long, unit binary, asked array<int>"),
        "distinct-vectors",
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in whole_comparisons(batches):
            table, bucket, low, high, part, own, vec, n = (
                held.column(c).to_numpy() for c in ("table", "bucket", "low", "high", "part", "own", "vec", "n")
            )
            units, asks = held.column("unit").combine_chunks(), held.column("asked").combine_chunks()
            cuts = np.r_[starts(held), len(vec)]
            ids, place = np.unique(vec, return_inverse=True)
            links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b - a < 2 or not own[a:b].any():
                    continue
                x = np.frombuffer(b"".join(units.slice(a, b - a).to_pylist())).reshape(b - a, -1)
                codes = asks.slice(a, b - a).flatten().to_numpy().reshape(b - a, tables, probes)
                # Two parts are compared with each other, a single one with itself.
                alone = low[a] == high[a]
                end = b - a if alone else int(np.searchsorted(part[a:b], high[a]))
                for top in range(0, end, TILE):
                    bottom = min(top + TILE, end)
                    for left in range(top if alone else end, b - a, TILE):
                        i, j = linked(x[top:bottom], x[left : left + TILE], cosine)
                        i, j = i + top, j + left
                        fits = (i < j) & (own[a + i] | own[a + j])
                        i, j = i[fits], j[fits]
                        t, k = first_meeting(codes[i], codes[j])
                        first = (t == table[a]) & (k == bucket[a])
                        i, j = a + i[first], a + j[first]
                        np.add.at(links, place[i], n[j])
                        np.add.at(links, place[j], n[i])
                        forest.link(place[i], place[j])
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[forest.root[some]]), pa.array(links[some])], names=["a", "b", "links"])

    dealt = comparisons(distinct, probes, part_rows).repartition(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), *COMPARISON)
    found = staged(dealt.sortWithinPartitions(*COMPARISON, "part").mapInArrow(verify, f"a {kind}, b {kind}, links long"), "vector-links")
    labels = component_labels(found, "a", "b").select(F.col("node").alias("vec"), F.col("label").alias("component"))
    classes = staged(
        distinct.select("k1", "k2", "vec", "n")
        .join(found.groupBy(F.col("a").alias("vec")).agg(F.sum("links").alias("links")), "vec", "left")
        .join(labels, "vec", "left")
        .select("k1", "k2", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "vec").alias("component")),
        "vector-classes",
    )
    alone = named.filter("NOT known").select("vec", F.lit(0).cast("long").alias("links"), F.col("vec").alias("component"))
    return (
        named.filter("known")
        .join(classes, ["k1", "k2"], "left")
        .select("vec", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "vec").alias("component"))
        .unionByName(alone)
        .select(F.col("vec").alias(id_col), F.col("links").alias("n_links"), F.col("component").alias("component_id"), F.col("vec").eqNullSafe(F.col("component")).alias("kept"))
    )


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links to near-equal ones of the same label."""
    return near_vectors(read_corpus(spark, folder, "embeddings"))
