"""Levels and reach of referrals against breadth-first searches."""

import random
from collections import defaultdict, deque

import pytest

from sediment.operators.hierarchy import levels, within_steps
from sediment.plans import subscriptions as subs
from tests.oracle import assert_same, duck_rows


def searched_levels(edges):
    """``(node, root, level)`` by a search from all roots at once."""
    down, referred, nodes = defaultdict(set), set(), set()
    for a, b in edges:
        nodes |= {a, b} - {None}
        if a is not None and b is not None and a != b:
            down[a].add(b)
            referred.add(b)
    best = {n: (0, n) for n in nodes - referred}
    queue = deque(sorted(best))
    while queue:
        a = queue.popleft()
        for b in down[a]:
            offer = (best[a][0] + 1, best[a][1])
            if b not in best or offer < best[b]:
                best[b] = offer
                queue.append(b)
    return [(n, *reversed(best.get(n, (None, None)))) for n in nodes]


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_referrals_match_searches(spark, request, folder):
    base = request.getfixturevalue(folder)
    edges = duck_rows("SELECT referrer_code, student_code FROM subscriptions", base)
    assert_same(subs.referral_levels(spark, base), searched_levels(edges))
    assert_same(subs.referrals_within_three(spark, base), duck_rows(subs.REFERRALS_WITHIN_THREE_SQL, base))


def test_levels_of_chains_circles_and_random_graphs(spark):
    r = random.Random(3)
    chain = [(f"c{i:04}", f"c{i + 1:04}") for i in range(3000)]
    circle = [("x", "y"), ("y", "z"), ("z", "x"), ("z", "t"), ("t", "u"), ("x", "c2990")]
    tangle = [(f"n{r.randint(0, 200)}", f"n{r.randint(0, 200)}") for _ in range(230)]
    edges = chain + circle + tangle + [("c0500", "w"), ("a", "w"), (None, "alone"), ("alone2", None), ("w", "v"), ("v", "c2999")]
    r.shuffle(edges)
    df = spark.createDataFrame(edges, "a string, b string")
    assert_same(levels(df, "a", "b"), searched_levels(edges))
    assert levels(df.limit(0), "a", "b").count() == 0
    assert within_steps(df.limit(0), "a", "b", 3).count() == 0


def test_reach_of_a_hub(spark):
    edges = [("hub", i) for i in map(str, range(300))] + [("top", "hub"), ("7", "hub")]
    got = {tuple(x) for x in within_steps(spark.createDataFrame(edges, "a string, b string"), "a", "b", 2).collect()}
    below = {str(i) for i in range(300)}
    assert got == {("hub", b, 1) for b in below} | {("top", "hub", 1), ("7", "hub", 1)} | {("top", b, 2) for b in below} | {("7", b, 2) for b in below - {"7"}}
