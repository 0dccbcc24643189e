"""Languages of texts by interpolated Kneser-Ney character models.

Each language's model gives the probability of a letter after the letters
before it.  The n-grams of all languages stand in one sorted array of hashes
per order, beside a row of log-probabilities with a column per language, so a
text is scored for every language by one search per letter.  The language with
the lowest cross-entropy per letter wins; labelled texts that the models
haven't seen calibrate its probability and the cross-entropy from which a text
is rejected as being in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sediment.llm.corpus import field, map_texts, read_corpus, staged

ORDER = 4
# Labelled texts per language that the models are fitted to, about.
SAMPLE_TEXTS = 2500
# One in so many of them calibrates instead.
CALIBRATION = 5
UNKNOWN = "und"
CHUNK = 1 << 20
# Letters of a longer text that are worked on at a time.
PIECE = 1 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)
SPACE = 32
# Letters beyond which a longer text doesn't make its cross-entropy steadier.
STEADY = 400
LEAST_CHANCE = 1e-4
# Share of a language's usual cross-entropy by which any text may exceed it.
LEEWAY = 0.2


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_stream(texts: list[str], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case letters of all texts, words parted by one space, and
    where each text begins; ``order - 1`` spaces stand before each text."""
    pad = " " * (order - 1)
    lowered = [pad + t.lower() for t in texts]
    starts = np.r_[0, np.cumsum([len(t) for t in lowered])].astype(np.int64)
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = letter_table()[np.minimum(codes, 0x10FFFF)]
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    for i in range(order - 1):
        keep[starts[:-1] + i] = True
    if order > 1:
        after = starts[:-1] + order - 1
        after = after[after < starts[1:]]
        keep[after] = letters[after]
    kept = np.r_[0, np.cumsum(keep)]
    return np.where(letters, codes, SPACE)[keep].astype(np.uint64), kept[starts]


def letter_streams(texts: list[str], order: int = ORDER, piece: int = PIECE) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """``letter_stream`` of ``texts`` with the places of those it holds.  Texts
    beyond ``piece`` letters come alone and in several parts, each led by the
    last letters of the part before it."""
    short = [i for i, t in enumerate(texts) if len(t) <= piece]
    if short:
        yield short, *letter_stream([texts[i] for i in short], order)
    for i in (i for i, t in enumerate(texts) if len(t) > piece):
        text, start, before = texts[i].lower(), 0, None
        while start < len(text):
            end = start + piece
            # A word and the space after it stay together.
            if end < len(text) and text[end - 1].isalpha() and not text[end].isalpha():
                end += 1
            codes, starts = letter_stream([text[start:end]], order)
            if before is not None:
                codes[: order - 1] = before
            before = codes[len(codes) - order + 1 :]
            yield [i], codes, starts
            start = end


def gram_hashes(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """By order, the hash of the n-gram that ends at each letter; places
    before the first whole n-gram hold no meaning."""
    one = (codes + np.uint64(1)) * STEP
    one = (one ^ (one >> np.uint64(29))) * STEP
    out = [one]
    for _ in range(order - 1):
        longer = one.copy()
        longer[1:] += out[-1][:-1] * (STEP ^ np.uint64(0x5851F42D4C957F2C))
        out.append(longer)
    return out


def row_hashes(grams: np.ndarray) -> np.ndarray:
    """The hash of each row of letters."""
    h = gram_hashes(grams[:, 0].astype(np.uint64), 1)[0]
    for i in range(1, grams.shape[1]):
        h = gram_hashes(grams[:, i].astype(np.uint64), 1)[0] + h * (STEP ^ np.uint64(0x5851F42D4C957F2C))
    return h


@dataclass
class LanguageModels:
    """Sorted n-gram hashes by order with a column per language."""

    languages: list[str]
    keys: list[np.ndarray]
    logp: list[np.ndarray]
    back_off: list[np.ndarray]
    unseen: np.ndarray

    @classmethod
    def fit(cls, languages: list[str], grams: np.ndarray, counts: np.ndarray) -> "LanguageModels":
        """From the distinct n-grams of the highest order and how often each
        language has them."""
        order = grams.shape[1]
        rows, seen, parts = [grams], [counts.astype(float)], []
        for _ in range(order - 1):
            g, c = rows[0], seen[0]
            both = np.concatenate([g[:, 1:], g[:, :-1]])
            _, first, at = np.unique(row_hashes(both), return_index=True, return_inverse=True)
            suffix, prefix = at[: len(g)], at[len(g) :]
            # A shorter n-gram counts the different letters that come before it.
            shorter = np.stack([np.bincount(suffix, c[:, i] > 0, len(first)) for i in range(c.shape[1])], axis=1)
            rows.insert(0, both[first])
            seen.insert(0, shorter)
            parts.insert(0, (suffix, prefix))
        keys, logp, back_off, p, unseen = [], [], [], None, None
        for k, (g, c) in enumerate(zip(rows, seen)):
            once, twice = (c == 1).sum(axis=0), (c == 2).sum(axis=0)
            cut = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
            less = np.maximum(c - cut, 0)
            if k == 0:
                total = np.maximum(c.sum(axis=0), 1)
                unseen = cut * np.maximum((c > 0).sum(axis=0), 1) / total / (len(g) + 1000)
                # A stray foreign letter mustn't outweigh a whole text.
                unseen = np.maximum(unseen, LEAST_CHANCE)
                p = less / total + unseen
            else:
                suffix, prefix = parts[k - 1]
                sums = lambda x: np.stack([np.bincount(prefix, x[:, i], len(rows[k - 1])) for i in range(x.shape[1])], axis=1)
                total, kinds = sums(c), sums(c > 0)
                known = total > 0
                rest = np.where(known, cut * kinds / np.maximum(total, 1), 1.0)
                back_off.append(rest)
                p = less / np.maximum(total[prefix], 1) + rest[prefix] * p[suffix]
            keys.append(row_hashes(g))
            logp.append(p)
        order_of = [np.argsort(k) for k in keys]
        return cls(
            languages,
            [k[o] for k, o in zip(keys, order_of)],
            [np.log(p[o]).astype(np.float32) for p, o in zip(logp, order_of)],
            [np.log(b[o]).astype(np.float32) for b, o in zip(back_off, order_of)],
            np.log(unseen).astype(np.float32),
        )

    def cross_entropies(self, texts: list[str], piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
        """Per text, nats per letter in each language, and its letters."""
        sums, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for which, codes, starts in letter_streams(texts, len(self.keys), piece):
            sums[which] += np.add.reduceat(self.letter_scores(codes, starts), starts[:-1], axis=0, dtype=np.float64)
            n[which] += np.diff(starts) - (len(self.keys) - 1)
        return -sums / np.maximum(n, 1)[:, None], n

    def letter_scores(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The log-probability of each letter in each language."""
        order = len(self.keys)
        hashes = gram_hashes(codes, order)
        score = np.zeros((len(codes) + 1, len(self.languages)), np.float32)
        # The letters that lead a text are context only.
        lead = np.zeros(len(codes), bool)
        for i in range(order - 1):
            lead[starts[:-1] + i] = True
        left = np.flatnonzero(~lead)
        for k in range(order - 1, -1, -1):
            at, found = find(self.keys[k], hashes[k][left])
            score[left[found]] += self.logp[k][at[found]]
            left = left[~found]
            if k and len(left):
                at, found = find(self.keys[k - 1], hashes[k - 1][left - 1])
                score[left[found]] += self.back_off[k - 1][at[found]]
        score[left] += self.unseen
        return score


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Calibration:
    """How sure a difference in cross-entropy is, and what to reject."""

    sharpness: float
    usual: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(cls, truth: np.ndarray, entropies: np.ndarray, letters: np.ndarray) -> "Calibration":
        def loss(s: float) -> float:
            z = -s * entropies
            z -= z.max(axis=1, keepdims=True)
            return float(np.mean(np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), truth]))

        n = entropies.shape[1]
        usual, spread = np.full(n, np.inf), np.ones(n)
        for i in range(n):
            own = truth == i
            if own.any():
                usual[i] = entropies[own, i].mean()
                off = (entropies[own, i] - usual[i]) * np.sqrt(np.minimum(letters[own], STEADY))
                spread[i] = max(2 * np.quantile(off, 0.999), 1.0)
        return cls(min((1.0, 2.0, 4.0, 8.0, 16.0, 32.0), key=loss) if len(truth) else 8.0, usual, spread)

    def judge(self, entropies: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best language, its probability, and whether it is accepted."""
        best = entropies.argmin(axis=1)
        lowest = entropies[np.arange(len(best)), best]
        p = 1 / np.exp(-self.sharpness * (entropies - lowest[:, None])).sum(axis=1)
        limit = (1 + LEEWAY) * self.usual[best] + self.spread[best] / np.sqrt(np.clip(letters, 1, STEADY))
        return best, p, lowest <= limit


def has_letters(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def fit_languages(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, sample: int = SAMPLE_TEXTS) -> tuple[LanguageModels, Calibration] | None:
    """Models and calibration from about ``sample`` texts of each language,
    chosen by a hash of their id; smaller languages give all.  None if no
    labelled text holds a letter."""
    texts = labelled.select(
        F.xxhash64(F.col(id_col), F.lit("language")).alias("draw"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r.n for r in texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return None
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / sizes[k]))])
    chosen = staged(texts.filter((F.pmod("draw", F.lit(1 << 20)) / float(1 << 20)) < share[F.col("lang")]), "language-sample")
    # A language of few texts is learned from all of them.
    few = F.col("lang").isin([k for k in languages if sizes[k] < 10 * CALIBRATION])
    apart = (F.pmod(F.shiftright("draw", 24), F.lit(CALIBRATION)) == 0) & ~few

    def count(part: pa.RecordBatch) -> list[pa.Array]:
        langs = np.array(part.column("lang").to_pylist(), object)
        texts = part.column("text").to_pylist()
        out: list[tuple[str, str, int]] = []
        for lang in sorted(set(langs)):
            for _, codes, starts in letter_streams([t for t, k in zip(texts, langs) if k == lang]):
                whole = np.ones(len(codes), bool)
                for i in range(ORDER - 1):
                    whole[starts[:-1] + i] = False
                ends = np.flatnonzero(whole)
                _, first, n = np.unique(gram_hashes(codes, ORDER)[-1][ends], return_index=True, return_counts=True)
                grams = np.stack([codes[ends[first] - i] for i in range(ORDER - 1, -1, -1)], axis=1)
                flat = grams.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
                out += [(lang, flat[ORDER * i : ORDER * (i + 1)], int(c)) for i, c in enumerate(n)]
        lang, gram, n = zip(*out) if out else ((), (), ())
        return [pa.array(lang, pa.string()), pa.array(gram, pa.string()), pa.array(n, pa.int64())]

    schema = [T.StructField("lang", T.StringType()), T.StructField("gram", T.StringType()), T.StructField("n", T.LongType())]
    counted = map_texts(chosen.filter(~apart), "text", count, schema).groupBy("gram", "lang").agg(F.sum("n").alias("n")).toArrow()
    flat = "".join(counted.column("gram").to_pylist())
    grams = np.frombuffer(flat.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, ORDER)
    if not len(grams):
        return None
    _, first, at = np.unique(row_hashes(grams), return_index=True, return_inverse=True)
    counts = np.zeros((len(first), len(languages)))
    which = np.searchsorted(languages, counted.column("lang").to_pylist())
    np.add.at(counts, (at, which), counted.column("n").to_numpy())
    models = LanguageModels.fit(languages, grams[first], counts)

    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def measure(part: pa.RecordBatch) -> list[pa.Array]:
        entropies, n = shared.value.cross_entropies(part.column("text").to_pylist())
        return [part.column("lang"), pa.array(entropies.tolist(), pa.list_(pa.float64())), pa.array(n, pa.int64())]

    schema = [T.StructField("lang", T.StringType()), T.StructField("entropies", T.ArrayType(T.DoubleType())), T.StructField("n", T.LongType())]
    tried = map_texts(chosen.filter(apart), "text", measure, schema, CHUNK).filter("n > 0").toArrow()
    truth = np.searchsorted(languages, tried.column("lang").to_pylist()) if len(tried) else np.zeros(0, np.int64)
    entropies = np.array(tried.column("entropies").to_pylist()).reshape(-1, len(languages))
    return models, Calibration.fit(truth, entropies, tried.column("n").to_numpy())


def judge_texts(fitted: tuple[LanguageModels, Calibration] | None, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Each text's language, its probability, and whether it is accepted."""
    if fitted is None:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
    models, calibration = fitted
    entropies, n = models.cross_entropies([t or "" for t in texts])
    best, p, accepted = calibration.judge(entropies, n)
    named = np.array([has_letters(t) for t in texts], bool)
    return [models.languages[b] if ok else UNKNOWN for b, ok in zip(best, named)], np.where(named, p, 0.0), accepted & named


def predict_languages(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE_TEXTS
) -> DataFrame:
    """``(<id>, lang_pred, score, accepted)`` for every row of ``docs``.

    Only the texts and languages of ``labelled`` are learned from; rows of it
    without either are passed over.  Predictions see the text alone.  Null
    text and text without a letter is ``und`` with score 0 and not accepted, as
    is every text when ``labelled`` has nothing to learn from;
    repeated rows are judged each; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(labelled, id_col, text_col, lang_col, sample))

    def predict(part: pa.RecordBatch) -> list[pa.Array]:
        names, p, accepted = judge_texts(model.value, part.column("text").to_pylist())
        return [part.column("doc"), pa.array(names, pa.string()), pa.array(p, pa.float64()), pa.array(accepted, pa.bool_())]

    return map_texts(
        docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")),
        "text",
        predict,
        [field(docs, id_col, "doc"), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())],
        CHUNK,
    ).withColumnRenamed("doc", id_col)


def keep_known_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The whole rows of ``docs`` whose language ``predict_languages`` accepts;
    none when ``labelled`` has nothing to learn from."""
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(labelled, id_col, text_col, lang_col))

    def accepted(part: pa.RecordBatch) -> list[pa.Array]:
        return part.filter(pa.array(judge_texts(model.value, part.column(text_col).to_pylist())[2], pa.bool_())).columns

    return map_texts(docs, text_col, accepted, list(docs.schema), CHUNK)


def held_out(id_col: str = "doc_id"):
    """True for the quarter of ids that models are tested on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labels."""
    docs = read_corpus(spark, folder, "documents")
    found = predict_languages(docs, docs.filter(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
