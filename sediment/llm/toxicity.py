"""Unwanted categories of text by a chain of linear models.

Categories are predicted in turn.  Each model sees which words and word
beginnings a text has, and the probabilities of the categories before it.
While learning, those come from models that hadn't seen the text (out-of-fold),
so that later models learn how far earlier ones can be trusted.  The same
predictions give the score from which a text belongs to a category.

All labelled texts are learned from.  They are dealt into groups that a task
can hold, each group fits a chain of its own, and the chains' weights are
averaged ("Efficient Large-Scale Distributed Training of Conditional Maximum
Entropy Models", Mann et al., 2009).
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.llm.bitmaps import key_bitmap
from sediment.llm.corpus import field, map_texts, read_corpus, staged
from sediment.llm.linear import SparseRows, fit_sparse, logit, sigmoid

# Labelled texts that one chain is fitted to, about.
GROUP_TEXTS = 8000
FOLDS = 3
HASH_BITS = 20
STEM = 5
# Features with the strongest association that each model keeps.
FEATURES = 3000
LEAST_TEXTS = 5
# Share of the texts outside a category that may be taken to belong to it, and
# the score that a text of the category has at least.
FALSE_SHARE = 0.005
LEAST_SCORE = 0.1


def word_features(text: str | None) -> np.ndarray:
    """Hashes of the distinct words of a text, stripped of punctuation and in
    lower case, and of the beginnings of longer ones."""
    words = {w.strip(".,;:!?\"'()[]*#$%&") for w in set((text or "").lower().split())}
    stems = {w[:STEM] + "*" for w in words if len(w) > STEM}
    return np.unique([zlib.crc32(w.encode("utf-8", "replace")) >> (32 - HASH_BITS) for w in words | stems if w] or np.zeros(0, np.int64))


@dataclass
class Model:
    """One category: the place of each used feature, and the weights."""

    places: np.ndarray
    weights: np.ndarray
    extra: np.ndarray

    @classmethod
    def fit(cls, rows: list[np.ndarray], before: np.ndarray, y: np.ndarray) -> "Model":
        size = 1 << HASH_BITS
        every = SparseRows(rows)
        seen = np.bincount(every.features, minlength=size)
        hits = np.bincount(every.features, y[every.row], size)
        expected = seen * y.mean() if len(y) else seen * 0.0
        strength = np.where(seen >= LEAST_TEXTS, np.abs(hits - expected) / np.sqrt(expected + 1), 0)
        chosen = np.argsort(-strength, kind="stable")[:FEATURES]
        places = np.full(size, -1, np.int32)
        places[chosen] = np.arange(len(chosen))
        model = cls(places, np.zeros(len(chosen)), np.zeros(before.shape[1] + 1))
        model.weights, model.extra = fit_sparse(model.known(rows), model.columns(before), y, len(chosen))
        return model

    def known(self, rows: list[np.ndarray]) -> SparseRows:
        placed = (self.places[r] for r in rows)
        return SparseRows([p[p >= 0] for p in placed])

    @staticmethod
    def columns(before: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(before)), logit(before)])

    def predict(self, rows: list[np.ndarray], before: np.ndarray) -> np.ndarray:
        return sigmoid(self.known(rows).sums(self.weights) + self.columns(before) @ self.extra)


def least_score(scores: np.ndarray, truth: np.ndarray) -> float:
    """The score from which a text is taken to belong to a category: hardly
    any text outside it gets that far."""
    outside = scores[truth == 0]
    return max(LEAST_SCORE, float(np.quantile(outside, 1 - FALSE_SHARE))) if len(outside) else LEAST_SCORE


def fit_chain(rows: list[np.ndarray], labels: np.ndarray, folds: int = FOLDS) -> tuple[list[Model], list[float]]:
    """One model per column of ``labels``, each fed by those before it, and the
    score from which its category applies."""
    fold = np.arange(len(rows)) % folds
    before, chain = np.zeros((len(rows), 0)), []
    for y in labels.T:
        chain.append(Model.fit(rows, before, y))
        unseen = np.zeros(len(rows))
        for k in range(folds):
            learn, test = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            part = Model.fit([rows[i] for i in learn], before[learn], y[learn])
            unseen[test] = part.predict([rows[i] for i in test], before[test])
        before = np.column_stack([before, unseen])
    return chain, [least_score(p, y) for p, y in zip(before.T, labels.T)]


# Numbers of a chain beside the weights of features, which are numbered from 0:
# a category's least score, and from EXTRA downwards the weights of its columns.
LEAST, EXTRA = -1, -2


FITTED = "category long, number long, value double"


def fit_group(texts: pa.Table, marks: pa.Table) -> pa.Table:
    """The chain of one group of texts and their marks, a row for each number."""
    # Arrow joins no lists, so their places are joined.
    texts, marks = (t.append_column(at, pa.array(np.arange(len(t)))) for t, at in ((texts, "text_at"), (marks, "mark_at")))
    both = texts.select(["doc", "draw", "text_at"]).join(marks.select(["doc", "mark_at"]), "doc", join_type="inner", use_threads=False)
    if not len(both):
        return pa.table({"category": pa.array([], pa.int64()), "number": pa.array([], pa.int64()), "value": pa.array([], pa.float64())})
    # Folds and sums follow the ids, not the order of arrival.
    both = both.sort_by("draw")
    rows = [np.array(r, np.int64) for r in texts.column("features").take(both.column("text_at")).to_pylist()]
    chain, least = fit_chain(rows, np.array(marks.column("marks").take(both.column("mark_at")).to_pylist()).reshape(len(rows), -1))
    numbers = [
        (np.r_[np.flatnonzero(m.places >= 0), LEAST, EXTRA - np.arange(len(m.extra))], np.r_[m.weights[m.places[m.places >= 0]], k, m.extra])
        for m, k in zip(chain, least)
    ]
    category = np.repeat(np.arange(len(numbers)), [len(n) for n, _ in numbers])
    return pa.table({"category": category, "number": np.concatenate([n for n, _ in numbers]), "value": np.concatenate([v for _, v in numbers])})


def fit_groups(texts: DataFrame, marks: DataFrame, groups: int) -> DataFrame:
    """The chains of ``groups`` groups of labelled texts.

    Texts and marks are dealt by their id and meet within the group, so that
    features, the bulk of the data, move once.  There are more partitions than
    groups, so that few groups wait for another."""
    group = F.pmod(F.xxhash64("doc"), F.lit(groups))
    texts, marks = (df.withColumn("group", group).repartition(4 * groups, "group").groupBy("group") for df in (texts, marks))
    return texts.cogroup(marks).applyInArrow(fit_group, FITTED)


def mean_chain(fitted: DataFrame, n_categories: int) -> tuple[list[Model], list[float]]:
    """The mean of all groups' chains.  A feature that a group has not chosen
    has no weight there.  Hashing bounds the features, so the result is small."""
    # Sorted, so that the sums don't follow the order of arrival.
    total = F.aggregate(F.sort_array(F.collect_list("value")), F.lit(0.0), lambda a, b: a + b)
    sums = fitted.groupBy("category", "number").agg(total.alias("total"), F.count(F.lit(1)).alias("n")).toArrow().sort_by([("category", "ascending"), ("number", "ascending")])
    category, number, total, n = (sums.column(c).to_numpy() for c in ("category", "number", "total", "n"))
    chain, least = [], []
    for k in range(n_categories if len(number) else 0):
        own = category == k
        at, mean = number[own], total[own] / n[own & (number == LEAST)][0]
        places = np.full(1 << HASH_BITS, -1, np.int32)
        places[at[at >= 0]] = np.arange((at >= 0).sum())
        chain.append(Model(places, mean[at >= 0], mean[at <= EXTRA][::-1]))
        least.append(float(mean[at == LEAST][0]))
    return chain, least


def label_categories(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id", text_col: str = "text", group_texts: int = GROUP_TEXTS
) -> DataFrame:
    """``(<id>, <category>_score..., is_<category>...)`` for every row of ``docs``.

    ``labels`` has the id and, per category, 0 or 1 (null counts as 0); the
    chain follows the order of ``categories`` and is fitted to all labelled
    texts, in groups of about ``group_texts``.  Null text has no words; repeated
    rows are scored each; other columns are ignored.  Without any labelled text
    every score is one half and no category applies.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    marks = labels.select(
        F.col(id_col).cast(docs.schema[id_col].dataType).alias("doc"),
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in categories]).alias("marks"),
    )
    bitmap = docs.sparkSession.sparkContext.broadcast(key_bitmap(staged(marks.select(F.xxhash64("doc").alias("key")), "labelled-ids"), "key"))

    def describe(part: pa.RecordBatch) -> list[pa.Array]:
        part = part.filter(pa.array(bitmap.value.may_hold(part.column("key").to_numpy())))
        return [part.column("doc"), part.column("draw"), pa.array([word_features(t) for t in part.column("text").to_pylist()], pa.list_(pa.int32()))]

    # Only labelled texts are described, and only their features move.
    schema = [field(docs, id_col, "doc"), T.StructField("draw", T.LongType()), T.StructField("features", T.ArrayType(T.IntegerType()))]
    keyed = texts.select("doc", "text", F.xxhash64("doc").alias("key"), F.xxhash64("doc", "text").alias("draw"))
    fitted = fit_groups(map_texts(keyed, "text", describe, schema), marks, max(1, round(labels.count() / group_texts)))
    chain = docs.sparkSession.sparkContext.broadcast(mean_chain(fitted, len(categories)))

    def score(part: pa.RecordBatch) -> list[pa.Array]:
        rows = [word_features(t) for t in part.column("text").to_pylist()]
        models, least = chain.value
        found = np.zeros((len(rows), 0))
        for model in models:
            found = np.column_stack([found, model.predict(rows, found)])
        if not models:
            found, least = np.full((len(rows), len(categories)), 0.5), np.ones(len(categories))
        return [part.column("doc"), *(pa.array(c, pa.float64()) for c in found.T), *(pa.array(c >= k, pa.bool_()) for c, k in zip(found.T, least))]

    scores = [T.StructField(f"{c}_score", T.DoubleType()) for c in categories] + [T.StructField(f"is_{c}", T.BooleanType()) for c in categories]
    return map_texts(texts, "text", score, [field(docs, id_col, "doc"), *scores]).withColumnRenamed("doc", id_col)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, predicted after and from its quality."""
    labels = read_corpus(spark, folder, "labels").withColumn("junk", 1 - F.col("quality"))
    found = label_categories(read_corpus(spark, folder, "documents"), labels, ["junk", "toxic"])
    return found.select("doc_id", F.col("is_toxic").alias("toxic"), "toxic_score", "junk_score")
