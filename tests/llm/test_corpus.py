"""Corpus operators against brute-force versions over small rows made for the tests.

All texts here are made up, odd ones included: nulls, empty and very long
texts, ties, repeated rows and columns with clashing names.
"""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from sediment.llm import embedding_dedup
from sediment.llm.embedding_dedup import near_vectors
from sediment.llm.exact_dedup import CountingQuotientFilter, exact_duplicates
from sediment.llm.language_id import document_languages, fit_languages, keep_known_languages, predict_languages
from sediment.llm.mixing import mix_sources
from sediment.llm.packing import pack_documents, plan_places
from sediment.llm.quality import rate_quality
from sediment.llm.repeated_text import remove_repeated_text
from sediment.llm.simhash_dedup import near_duplicates
from sediment.llm.token_counts import count_tokens
from sediment.llm.tokens import tokenizer_text
from sediment.llm.toxicity import fit_groups, label_categories

SCHEMA = "doc_id long, text string, lang string, source string, fp long, row string"
WORDS = {"en": "the of and there with house water tree under light".split(), "de": "der und schön über straße haus wasser baum licht für".split()}


def sentence(r, lang, n):
    return " ".join(r.choice(WORDS[lang]) + r.choice(["", "s", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    rows = []
    for i in range(60):
        lang = "de" if i % 3 == 0 else "en"
        rows.append([i, sentence(r, lang, r.randint(5, 120)), lang, f"s{i % 4}"])
    passage = sentence(r, "en", 40)
    rows[5][1] += " " + passage + " tail"
    rows[9][1] = passage + "\n" + rows[9][1]
    rows[11][1] = rows[10][1].upper()
    rows[12][1:3] = rows[10][1:3]
    rows[13][1] = " ".join(["again"] * 50)
    rows += [[60, None, "en", None], [61, "", None, "s1"], [62, " \t\n", "en", "s1"], [63, "42 !!", "en", "s2"], [64, sentence(r, "en", 9000), "en", "s3"], [65, "one two", "en", "s3"]]
    rows.append(list(rows[7]))
    rows.append([None, "a row without an id", "en", "s0"])
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*t, 7, "clash") for t in texts], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").encode().lower()


def test_quotient_filters_merge_without_loss():
    r = np.random.default_rng(1)
    parts = [r.integers(0, 1 << 64, 500, dtype=np.uint64) & np.uint64(0xFFFF00000000001F) for _ in range(4)]
    merged = CountingQuotientFilter.merge([CountingQuotientFilter.unpack(CountingQuotientFilter.of(p).pack()) for p in parts])
    assert Counter(np.concatenate(parts).tolist()) == dict(zip(merged.fingerprints().tolist(), merged.counts.tolist()))


def test_exact_duplicates(docs, none, texts):
    groups = defaultdict(list)
    for i, text, *_ in texts:
        groups[lower(text)].append(i)
    got = exact_duplicates(docs).collect()
    assert len(got) == len(texts)
    kept = Counter(r.text_sha256 for r in got if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len(groups)
    want = {hashlib.sha256(t).hexdigest(): (max((i for i in ids if i is not None), default=None), len(ids)) for t, ids in groups.items()}
    assert all((r.keep_id, r.group_size) == want[r.text_sha256] for r in got)
    assert exact_duplicates(none).count() == 0


def test_near_duplicates(docs, none, texts):
    def simhash(text):
        words = lower(text).split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [(i, simhash(t)) for i, t, *_ in texts]
    parent = list(range(len(prints)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 2:
                parent[root(a)] = root(b)
    smallest = defaultdict(list)
    for k, (i, _) in enumerate(prints):
        smallest[root(k)].append(i)
    want = Counter((i, f"{f:016x}", min((x for x in smallest[root(k)] if x is not None), default=None)) for k, (i, f) in enumerate(prints))
    assert Counter(map(tuple, near_duplicates(docs).collect())) == want
    assert near_duplicates(none).count() == 0


def test_repeated_text(docs, none, texts):
    words = [(i, (t or "").encode().split()) for i, t, *_ in texts]
    phrases = Counter(tuple(w[k : k + 35]) for _, w in words for k in range(len(w) - 34))
    want = Counter()
    for i, w in words:
        gone = [False] * len(w)
        for k in range(len(w) - 34):
            if phrases[tuple(w[k : k + 35])] > 1:
                gone[k : k + 35] = [True] * 35
        left = b" ".join(x for x, g in zip(w, gone) if not g)
        want[(i, len(w), sum(gone), hashlib.sha256(left).hexdigest())] += 1
    assert Counter(map(tuple, remove_repeated_text(docs).collect())) == want
    assert remove_repeated_text(none).count() == 0


def test_mix_reaches_its_targets(docs, none, texts):
    got = mix_sources(docs, block=16).collect()
    assert len(got) == len(texts) and sum(r.size for r in got) == sum(len((t or "").split()) for _, t, *_ in texts)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    by_source = defaultdict(int)
    for r in got:
        by_source[r.source_size, r.target] += r.taken
    assert all(abs(taken - target) <= 1 for (_, target), taken in by_source.items())
    assert abs(sum(by_source.values()) - 1.5 * sum(r.size for r in got)) <= len(by_source)
    assert sorted(map(repr, got)) == sorted(map(repr, mix_sources(docs, block=16).collect()))
    assert mix_sources(none).count() == 0


def test_tokens_and_packing_round_trip(docs, none, texts, spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_text())
    odd = ["a  b \n\n c", "x<|endoftext|> y", "don't 12ab ½ ñ 漢字", " lead", "w " * 700_000]
    more = docs.unionByName(spark.createDataFrame([(100 + i, t, None, None, 0, "") for i, t in enumerate(odd)], SCHEMA))
    every = [(i, t or "") for i, t, *_ in texts] + [(100 + i, t) for i, t in enumerate(odd)]
    ids = [(i, t, tokenizer.encode(t, add_special_tokens=False).ids) for i, t in every]
    want = Counter((i, len(t.encode()), len(x), len(x) > 1024) for i, t, x in ids)
    assert Counter(map(tuple, count_tokens(more).collect())) == want

    pieces = Counter()
    for i, _, x in ids:
        x, at, k = [*x, 0], 0, 0
        while at < len(x):
            end = at + ((len(x) - at) % 2048 or 2048)
            pieces[i, k, at, end - at, zlib.crc32(np.array(x[at:end], "<u4").tobytes())] += 1
            at, k = end, k + 1
    got = pack_documents(more).collect()
    assert Counter(tuple(r)[:5] for r in got) == pieces
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for s in sequences.values():
        at = 0
        for offset, length in sorted(s):
            assert offset == at
            at += length
        assert at <= 2048
    assert count_tokens(none).count() == 0 and pack_documents(none).count() == 0


def test_packing_plan_is_close_to_the_bound():
    counts = np.bincount(np.random.default_rng(2).integers(1, 2049, 20_000), minlength=2049)
    bound = (counts * np.arange(2049)).sum() / 2048
    assert bound <= plan_places(counts, 2048).sequences <= 1.01 * bound


def test_languages(docs, none, texts):
    got = predict_languages(docs, docs).collect()
    assert len(got) == len(texts)
    # Text 9 begins in one language and goes on in the other.
    truth = {i: lang for i, t, lang, _ in texts if t and any(map(str.isalpha, t)) and i != 9}
    assert all(r.lang_pred == truth[r.doc_id] for r in got if r.doc_id in truth and truth[r.doc_id])
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {60, 61, 62, 63}
    assert all(0 <= r.score <= 1 for r in got)
    assert predict_languages(none, docs).count() == 0


def test_long_texts_are_judged_in_pieces(docs, texts):
    models, _ = fit_languages(docs, "doc_id", "text", "lang")
    some = [t or "" for _, t, *_ in texts] + ["ΟΔΥΣΣΕΥΣ der " * 9, "x" * 50, "a  b, c.  " * 9]
    whole, letters = models.cross_entropies(some)
    for piece in (1, 3, 20):
        again, counted = models.cross_entropies(some, piece)
        assert np.allclose(whole, again) and (letters == counted).all()


def test_languages_match_a_plain_model(docs, texts):
    """Interpolated Kneser-Ney written out for one text at a time."""
    models, _ = fit_languages(docs, "doc_id", "text", "lang")
    letters = lambda t: "   " + " ".join("".join(c if c.isalpha() else " " for c in t.lower()).split())
    learned = defaultdict(Counter)
    for _, t, lang, _ in texts:
        s = letters(t or "") + (" " if t and not t[-1].isalpha() and any(map(str.isalpha, t)) else "")
        learned[lang].update(s[i - 3 : i + 1] for i in range(3, len(s)))
    every = {g for c in learned.values() for g in c}
    kinds = len({g[-1] for g in every} | {g[0] for g in every} | {g[1] for g in every} | {g[2] for g in every})

    def chances(counts):
        levels = [counts]
        for _ in range(3):
            levels.insert(0, Counter(g[1:] for g in levels[0]))
        return levels

    def chance(levels, gram):
        c = levels[len(gram) - 1]
        once, twice = (sum(n == k for n in c.values()) for k in (1, 2))
        cut = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
        less = max(c[gram] - cut, 0)
        if len(gram) == 1:
            total = sum(c.values())
            return less / total + max(cut * len(c) / total / (kinds + 1000), 1e-4)
        after = [n for g, n in c.items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(levels, gram[1:])
        return less / sum(after) + cut * len(after) / sum(after) * chance(levels, gram[1:])

    text = "the house über water"
    s = letters(text)
    for k, lang in enumerate(models.languages):
        levels = chances(learned[lang])
        want = -np.mean([np.log(chance(levels, s[i - 3 : i + 1])) for i in range(3, len(s))])
        assert models.cross_entropies([text])[0][0, k] == pytest.approx(want, rel=1e-3)


def test_languages_without_labels(docs, none, texts):
    for labelled in (none, docs.withColumn("lang", F.lit(None).cast("string")), docs.filter("doc_id = 63")):
        got = predict_languages(docs, labelled).collect()
        assert len(got) == len(texts) and {(r.lang_pred, r.score, r.accepted) for r in got} == {("und", 0.0, False)}
    assert keep_known_languages(docs, none).count() == 0


def test_empty_tables(spark, none, tmp_path):
    none.write.parquet(str(tmp_path / "documents.parquet"))
    assert document_languages(spark, str(tmp_path)).count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, str(tmp_path)).count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_embeddings_link_at_the_threshold(spark):
    r = np.random.default_rng(5)
    base = r.normal(size=(40, 24))
    x = np.concatenate([base, base[:20] + 0.2 * r.normal(size=(20, 24)), base[:5], 3 * base[:5]])
    rows = [(i, [float(v) for v in row], i % 2) for i, row in enumerate(x)]
    rows += [(200, None, 0), (201, [0.0] * 24, 0), (202, [float("nan")] * 24, 0), (203, [1.0, None], 0), (204, rows[0][1], None), (205, [1.0, 2.0], 0)]
    got = {g.vec_id: g for g in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    y = np.float32(x).astype(float)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    label = np.arange(len(x)) % 2
    links = ((y @ y.T >= 0.93) & (label[:, None] == label)).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(200, 206))
    assert all(g.kept == (g.vec_id == g.component_id) for g in got.values())


def test_crowded_buckets_are_compared_in_parts(spark, monkeypatch):
    r = np.random.default_rng(6)
    base = r.normal(size=(2, 24))
    x = np.concatenate([base[0] + 0.15 * r.normal(size=(400, 24)), base[1] + 0.25 * r.normal(size=(200, 24)), r.normal(size=(50, 24))])
    vectors = spark.createDataFrame([(i, [float(v) for v in row], 0) for i, row in enumerate(x)], "vec_id long, embedding array<double>, label int")
    whole = sorted(near_vectors(vectors).collect())
    y = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert 0.9 * ((y @ y.T >= 0.93).sum() - len(x)) <= sum(g.n_links for g in whole) <= (y @ y.T >= 0.93).sum() - len(x)

    sizes, deal = [], embedding_dedup.comparisons

    def watched(*args):
        dealt = deal(*args)
        sizes.append(dealt.groupBy(*embedding_dedup.COMPARISON).count().agg(F.max("count")).first()[0])
        return dealt

    monkeypatch.setattr(embedding_dedup, "comparisons", watched)
    assert sorted(near_vectors(vectors, part_rows=40).collect()) == whole
    assert sizes[0] <= 3 * 40


def test_toxicity_and_quality_on_unseen_texts(spark):
    r = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        bad, junk = i % 5 == 0, i % 7 == 0
        text = sentence(r, "en", 60) + (" blorg" if bad else "")
        rows.append((i, text.upper() + " !!! $$$ %%%" * 20 if junk else text, "en", f"s{i % 3}", 0, ""))
        if i % 2:
            labels.append((i, 0 if junk else 1, int(bad)))
    docs = spark.createDataFrame([*rows, (1000, None, None, None, 0, "")], SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").withColumn("junk", 1 - F.col("quality"))
    rated = label_categories(docs, marks, ["junk", "toxic"]).collect()
    got = {g.doc_id: g.toxic_score for g in rated}
    assert len(got) == 601 and all((got[i] > 0.3) == (i % 5 == 0) for i in range(0, 600, 2))
    assert all(g.is_toxic == (g.doc_id % 5 == 0) for g in rated if g.doc_id < 600)
    assert sorted(rated) == sorted(label_categories(docs.repartition(7), marks.repartition(3), ["junk", "toxic"]).collect())
    assert label_categories(docs.limit(0), marks, ["junk", "toxic"]).count() == 0
    assert {(g.toxic_score, g.is_toxic) for g in label_categories(docs, marks.limit(0), ["junk", "toxic"]).collect()} == {(0.5, False)}
    kept = {g.doc_id: g.kept for g in rate_quality(docs, marks, "source", "lang").collect()}
    assert len(kept) == 601 and all(kept[i] == (i % 7 != 0) for i in range(0, 600, 2))
    assert rate_quality(docs.limit(0), marks, "source", "lang").count() == 0


def test_each_labelled_text_counts_in_every_category_model(spark):
    r = random.Random(10)
    texts = [(i, sentence(r, "en", 30) + (" blorg" if i % 4 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")

    def scores(changed=None):
        marks = spark.createDataFrame([(i, int(i % 4 == 0) ^ int(i == changed)) for i, _ in texts], "doc_id long, rude int")
        return {d.doc_id: (d.rude_score, d.is_rude) for d in label_categories(docs, marks, ["rude"], group_texts=60).collect()}

    whole = scores()
    assert all(whole[i][1] == (i % 4 == 0) for i in range(300))
    assert all(scores(i)[299] != whole[299] for i in (1, 50, 123, 200))


def test_features_of_labelled_texts_move_once(spark):
    """Texts meet their marks in the groups that models are fitted to.  Some ids
    stand on one side only, and one text comes twice."""
    ids = [*range(10, 90), 30, None]
    texts = spark.createDataFrame([(i, k, [1, 2 + k % 2]) for k, i in enumerate(ids)], "doc long, draw long, features array<int>")
    marks = spark.createDataFrame([(i, [float(i % 2)]) for i in range(100)], "doc long, marks array<double>")
    fitted = fit_groups(texts, marks, 3)
    plan = fitted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
    assert fitted.filter("number = -1").count() == 3
    assert fit_groups(texts, marks.filter("doc > 95"), 3).count() == 0


def test_stages_judge_rows_without_ids_one_by_one(spark, tmp_path):
    r = random.Random(9)
    words = [sentence(r, "en", 80) for _ in range(40)]
    rows = [(None if i % 2 else i, t, "en", f"s{i % 4}", 0, str(i)) for i, t in enumerate(words)]
    # Other white space leaves a text's fingerprint as it is.
    near = [(None, words[i].replace(" ", "  "), "en", "s0", 0, str(i)) for i in (0, 1, 1, 3)]
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["near_dedup"](spark, spark.createDataFrame([*near, *rows], SCHEMA), str(tmp_path)).collect()
    assert Counter(d.row for d in kept) == Counter(str(i) for i in range(40))
    assert {d.doc_id for d in kept} == {None, *range(0, 40, 2)}

    some = spark.createDataFrame([(None, *row[1:5], str(i)) for i, row in enumerate(rows * 5)], SCHEMA)
    copies = Counter(d.row for d in stages["mixing"](spark, some, str(tmp_path)).collect())
    taken = Counter()
    for row in mix_sources(some.withColumn("doc_id", F.col("row").cast("long"))).collect():
        taken[row.source_size] += row.taken
    assert len({copies[str(i)] for i in range(200)}) > 1
    assert abs(80 * sum(copies.values()) - sum(taken.values())) < 0.1 * sum(taken.values())


def test_stages_keep_columns_of_any_name(spark, docs, tmp_path):
    names = ["copies", "_row", "_copy", "row", "doc", "key"]
    some = docs.drop("row").select("*", *[F.concat_ws("-", F.lit(n), "doc_id").alias(n) for n in names])
    some.write.parquet(str(tmp_path / "some"))
    for table in (some, spark.read.parquet(str(tmp_path / "some"))):
        for _, stage in corpus_pipeline.STAGES[1:4]:
            got = stage(spark, table, str(tmp_path))
            assert got.columns == some.columns
            rows = got.filter("doc_id IS NOT NULL").collect()
            assert rows and all(r[n] == f"{n}-{r.doc_id}" for r in rows for n in names)


def test_pipeline_stages(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    now = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path)).persist()
        assert now.columns == docs.columns and now.count() > 0
    last = corpus_pipeline.STAGES[-1][1](spark, now, str(tmp_path))
    assert last.filter("piece = 0").count() == now.count()
