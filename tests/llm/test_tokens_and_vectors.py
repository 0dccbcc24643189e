"""Token alignment, window packing and hard negatives against brute force.

All texts and vectors here are made up for the tests, odd ones included.
"""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sediment.llm import token_alignment
from sediment.llm.hard_negatives import Candidates, bit_planes, mine_hard_negatives, scores, subset_sums
from sediment.llm.token_alignment import BYTE_PIECE, align_tokenizers
from sediment.llm.tokens import byte_letters
from sediment.llm.window_packing import Pieces, pack_windows

# Column names that clash with those the operators use inside.
SCHEMA = "doc_id long, text string, doc string, part string, batch int, start int"
ODD_TEXTS = [
    None, "", " ", "   ", "a  b", "\n\n tab\t\tx \r\n", "<|endoftext|> x <s> </s>y<|startoftext|>", "▁ x▁y", "a" * 70, "12345678901234567890",
    "日本語 テキスト \U0001f600\U0001f600 ab", "\x00 a\x00b", "İSTANBUL ΣΑΣ it's DON'T'LL", "é ́x Å", "ÿÿ ­x­ y z\u0085\x1c",
]


def word_texts():
    r = random.Random(5)
    words = ["Water", "häuser", "niño,", "tree.", "l'eau", "under", "(42)", "x\ny", "of", "the"]
    return [" ".join(r.choice(words) + r.choice(["", "s", "ing"]) for _ in range(r.randint(1, 400))) for _ in range(40)]


@pytest.fixture(scope="module")
def texts():
    some = word_texts()
    return [*ODD_TEXTS, *some, some[3], some[3], "long text here " * 90_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash", 3, 4) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def groups_of(text, bytewise, pieces):
    """Groups of ids by stepping through both sides' ends, or None."""
    whole = (" " + text).encode() if text else b""
    letters, found = byte_letters(), bytewise.encode(" " + (text or ""), add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
    b = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text or "")]
    b = [(i, bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode()) for i, p in b]
    if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
        return None
    ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
    groups, at = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        to = [e.index(end) + 1 for e in ends]
        groups.append(([i for i, _ in a[at[0] : to[0]]], [i for i, _ in b[at[1] : to[1]]]))
        at = to
    return groups


def test_alignment_equals_brute_force(docs, texts):
    from sentencepiece import SentencePieceProcessor

    bytewise = tokenizer("byte_bpe_50k.json")
    bytewise.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    short = [t for t in texts if not t or len(t) < 100_000]
    groups = [groups_of(t, bytewise, pieces) for t in short]
    links = [Counter((a, b) for x, y in g or () for a in x for b in y) for g in groups]
    documents = Counter(p for own in links for p in own)
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    written = [";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g) if g else None for g in groups]
    want = {
        i: (
            sum(len(x) for x, _ in g or ()), sum(len(y) for _, y in g or ()), len(g or ()), sum(own.values()),
            sum(n for p, n in own.items() if documents[p] == most[p[0]]), sum(n * documents[p] for p, n in own.items()),
            hashlib.sha256(w.encode()).hexdigest() if w else "",
        )
        for i, (g, own, w) in enumerate(zip(groups, links, written))
    }
    got = align_tokenizers(docs.filter("coalesce(length(text), 0) < 100000")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    long = align_tokenizers(docs.filter("length(text) >= 100000")).collect()[0]
    assert long.n_a == len(bytewise.encode(" " + texts[-1], add_special_tokens=False).ids)
    assert long.n_b == len(pieces.encode(texts[-1]))
    assert align_tokenizers(docs.limit(0)).collect() == []


def test_alignment_lists_equal_link_counts_together(docs, monkeypatch):
    """Runs of one value keep the lists small where they are stored and moved."""
    stored, staged = {}, token_alignment.staged
    monkeypatch.setattr(token_alignment, "staged", lambda df, job: stored.setdefault(job, staged(df, job)))
    align_tokenizers(docs)
    links = [r.links for r in stored["aligned-tokens"].select("links").collect()]
    assert len({n for own in links for n in own}) > 2
    assert all(own == sorted(own) for own in links)


def test_windows_hold_every_token_once_without_padding(docs, texts):
    library = tokenizer("word_bpe_49k.json")
    # A small store of tokens, so that tasks pack several times.
    rows = pack_windows(docs, keep_ids=True, held_tokens=10_000).collect()
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for i, t in enumerate(texts)}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, r.length, bytes(r.ids)))
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.doc_tokens == len(ids[r.doc_id]) // 4 and r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
    assert {i: b"".join(own for *_, own in sorted(v)) for i, v in by_doc.items()} == ids
    for places in by_sequence.values():
        total = 0
        for offset, length in sorted(places):
            assert offset == total
            total += length
        assert total == 4096 or total & (total - 1) == 0
    assert sum(sum(n for _, n in p) < 4096 for p in by_sequence.values()) <= 12 * 3
    assert pack_windows(docs.limit(0)).collect() == []


def test_closest_fill_is_the_best_subset_sum():
    r = random.Random(2)
    for _ in range(60):
        lengths, room = [r.choice([r.randint(1, 40), 7]) for _ in range(r.randint(0, 8))], r.randint(0, 90)
        left, sums = Pieces(), {0}
        for i, n in enumerate(lengths):
            left.add(n, i, 0)
            sums |= {s + n for s in sums}
        found = left.closest(room)
        assert sum(found) == max(s for s in sums if s <= room) and not Counter(found) - Counter(lengths)


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(4)
    centres = r.normal(size=(4, 20)) * 0.2
    rows = [[i, (centres[i % 4] + r.normal(size=20) * 0.1).astype(np.float32).tolist(), (i + (i % 7 == 0)) % 4] for i in range(400)]
    rows[11][1] = rows[12][1] = rows[15][1] = rows[10][1]
    rows[20][1], rows[21][1][3], rows[22][1][0], rows[23][2], rows[24][1] = None, None, float("nan"), None, [1e30] * 20
    rows[200][1], rows[30][1] = [0.0] * 20, [0.25] * 3
    return rows


def test_looked_up_scores_are_inner_products():
    r = np.random.default_rng(1)
    for largest in (1, 300, 1 << 19):
        a, c = (r.integers(-largest, largest, (n, 24)) for n in (5, 9))
        assert np.array_equal(scores(subset_sums(a), bit_planes(c)), c @ a.T)


def test_best_candidates_across_blocks():
    r = np.random.default_rng(6)
    ids, labels, x = r.permutation(5000), np.sort(r.integers(0, 3, 5000)), r.integers(-3, 4, (5000, 8))
    held = Candidates(labels, ids, x)
    own, low, high = np.arange(3), np.array([[-9, 0]] * 3), np.array([[9, 4]] * 3)
    got = defaultdict(list)
    for a, span, other, score in zip(*held.best(ids[own], labels[own], x[own], low, high, False, 6)):
        got[a, span].append((-score, other))
    for a in own:
        found = sorted((-int(x[j] @ x[a]), ids[j]) for j in range(5000) if labels[j] != labels[a])
        for span in range(2):
            assert got[a, span] == [f for f in found if low[a, span] <= -f[0] <= high[a, span]][:6]


def test_hard_negatives_equal_brute_force(spark, vectors):
    rows = [(i, np.pad(np.floor(256 * np.array(v, float)), (0, 20 - len(v))).astype(int), label) for i, v, label in vectors if v and label is not None and all(x is not None and abs(x) < 4096 for x in v)]
    want = set()
    for anchor, own, label in rows:
        if anchor % 50:
            continue
        ranked = sorted((-int(v @ own), i, of) for i, v, of in rows)
        for p, positive in [(-s, i) for s, i, of in ranked if of == label and i != anchor][:5]:
            fits = [(i, -s) for s, i, of in ranked if of != label and 30 * p <= -100 * s <= 90 * p][:10]
            want |= {(anchor, positive, k, i, p, s) for k, (i, s) in enumerate(fits, 1)}
    table = spark.createDataFrame([(*v, "clash", 5) for v in vectors], "vec_id long, embedding array<float>, label int, id string, asks int")
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 50 == 0).collect()]
    assert len(got) == len(want) > 100 and set(got) == want
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 50 == 0).collect() == []
