"""Text quality by hierarchical empirical Bayes.

A classifier gives each text's own evidence.  Texts of one host, and of one
path on it, tend to be alike: their mean quality is a second witness, worth as
much as there are texts behind it.  A path's mean is shrunk towards its host's
and a host's towards the corpus mean, by prior strengths that are estimated
from how much hosts and paths really differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.llm.corpus import byte_texts, field, map_texts, read_corpus, staged
from sediment.llm.linear import fit_dense, sigmoid

# Labelled texts that the classifier is fitted to, at most about.
SAMPLE_TEXTS = 10_000
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;'\"-()")
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"


def shape(text: bytes) -> list[float]:
    """What a text looks like: length, repetition, case, symbols and digits."""
    words = text.split()
    n, size = len(words), max(1, len(text))
    if not n:
        return [0.0] * 8
    kinds = len(set(words))
    echoes = sum(map(bytes.__eq__, words, words[1:])) / n
    share = lambda chars: (len(text) - len(text.translate(None, chars))) / size
    return [np.log(n), np.log(kinds) / np.log(n + 1), kinds / n, echoes, share(UPPER), share(SYMBOLS), share(DIGITS), (size - n) / n / 10]


def design(shapes: np.ndarray, middle: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standardised measures, their squares and products, and a constant."""
    z = np.clip((shapes - middle) / scale, -8, 8)
    i, j = np.triu_indices(z.shape[1])
    return np.column_stack([np.ones(len(z)), z, z[:, i] * z[:, j] / 8])


def prior_strength(mean: Column, between: Column) -> Column:
    """How many texts a prior counts for, by the variance ``between`` groups."""
    return F.least(F.greatest(mean * (1 - mean) / F.greatest(between, F.lit(1e-6)) - 1, F.lit(1.0)), F.lit(10_000.0))


def site_posteriors(scored: DataFrame) -> DataFrame:
    """``scored`` (``doc``, ``host``, ``path``, ``p``) with ``site``: the mean
    quality of the other texts on its path, shrunk to the host and the corpus."""
    paths = staged(
        scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("path_n"), F.sum("p").alias("path_p"), F.sum(F.col("p") * F.col("p")).alias("path_pp")),
        "path-quality",
    )
    hosts = staged(paths.groupBy("host").agg(F.sum("path_n").alias("host_n"), F.sum("path_p").alias("host_p"), F.sum("path_pp").alias("host_pp")), "host-quality")

    def between(groups: DataFrame, kind: str) -> Column | tuple:
        """Variance of group means beyond what their sizes explain."""
        n, p, pp = (F.col(f"{kind}_{x}") for x in ("n", "p", "pp"))
        total, mean, squares, k, within = groups.agg(F.sum(n), F.sum(p) / F.sum(n), F.sum(p * p / n), F.count(F.lit(1)), F.sum(pp - p * p / n)).first()
        if not total:
            return 0.5, 0.0
        noise = within / max(1, total - k)
        return mean, max(0.0, (squares - total * mean * mean - (k - 1) * noise) / total)

    mean, host_var = between(hosts, "host")
    _, path_var = between(paths, "path")
    corpus = F.lit(float(mean))
    host_prior = prior_strength(corpus, F.lit(float(host_var)))
    path_prior = prior_strength(corpus, F.lit(float(max(0.0, path_var - host_var))))
    # A text is no witness for itself.
    host_mean = (F.col("host_p") - F.col("p") + host_prior * corpus) / (F.col("host_n") - 1 + host_prior)
    groups = paths.join(hosts.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of"))).select(
        F.col("host").alias("h"), F.col("path").alias("q"), "path_n", "path_p", "host_n", "host_p"
    )
    return (
        scored.join(staged(groups, "site-quality"), F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("q")))
        .withColumn("host_mean", host_mean)
        .withColumn("site", (F.col("path_p") - F.col("p") + path_prior * F.col("host_mean")) / (F.col("path_n") - 1 + path_prior))
        .withColumn("corpus", corpus)
    )


def rate_quality(
    docs: DataFrame,
    labels: DataFrame,
    host_col: str,
    path_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = SAMPLE_TEXTS,
) -> DataFrame:
    """``(<id>, text_score, host_score, path_score, score, kept)`` per row.

    ``score`` is the probability of good quality by the text's own evidence
    and its site's; rows of one half or more are kept.  ``labels`` has ids and
    0 or 1; about ``sample`` labelled texts, chosen by a hash of their id, fit
    the classifier.  Null hosts and paths are groups of their own, null text
    counts as empty, repeated rows are rated each, other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).alias("doc"), F.col(host_col).cast("string").alias("host"), F.col(path_col).cast("string").alias("path"), F.col(text_col).cast("string").alias("text")
    )
    share = min(1.0, sample / max(1, labels.count()))
    drawn = lambda c: F.pmod(F.xxhash64(c, F.lit("quality")), F.lit(1 << 20)) < int(share * (1 << 20))
    marks = labels.filter(drawn(F.col(id_col))).select(F.col(id_col).alias("doc"), F.col(label_col).cast("double").alias("good")).filter("good IS NOT NULL")

    def measure(part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([shape(t) for t in byte_texts(part, "text")], pa.list_(pa.float64())), part.column("good")]

    schema = [T.StructField("shape", T.ArrayType(T.DoubleType())), T.StructField("good", T.DoubleType())]
    known = map_texts(texts.filter(drawn(F.col("doc"))).join(marks, "doc").select("text", "good"), "text", measure, schema).toArrow()
    shapes, good = np.array(known.column("shape").to_pylist()).reshape(-1, 8), known.column("good").to_numpy()
    middle, scale = (shapes.mean(axis=0), shapes.std(axis=0) + 1e-3) if len(shapes) else (np.zeros(8), np.ones(8))
    weights = fit_dense(design(shapes, middle, scale), good)

    def rate(part: pa.RecordBatch) -> list[pa.Array]:
        own = np.array([shape(t) for t in byte_texts(part, "text")]).reshape(-1, 8)
        return [part.column("doc"), part.column("host"), part.column("path"), pa.array(sigmoid(design(own, middle, scale) @ weights), pa.float64())]

    scored = staged(
        map_texts(texts, "text", rate, [field(docs, id_col, "doc"), T.StructField("host", T.StringType()), T.StructField("path", T.StringType()), T.StructField("p", T.DoubleType())]),
        "text-quality",
    )
    bounded = lambda c: F.least(F.greatest(c, F.lit(1e-6)), F.lit(1 - 1e-6))
    log_odds = lambda c: F.log(bounded(c) / (1 - bounded(c)))
    z = log_odds(F.col("p")) + log_odds(F.col("site")) - log_odds(F.col("corpus"))
    return (
        site_posteriors(scored)
        .withColumn("score", 1 / (1 + F.exp(-z)))
        .select(
            F.col("doc").alias(id_col),
            F.col("p").alias("text_score"),
            F.col("host_mean").alias("host_score"),
            F.col("site").alias("path_score"),
            "score",
            (F.col("score") >= 0.5).alias("kept"),
        )
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, with its source as host and the source's
    section in one language as path."""
    return rate_quality(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"), "source", "lang")
