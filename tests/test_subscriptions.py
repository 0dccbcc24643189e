"""Subscription jobs against DuckDB statements and plain Python versions."""

import datetime as dt
import json
import re

import pytest

from sediment.operators.graph import component_labels
from sediment.plans import subscriptions as subs
from tests.oracle import assert_same, duck_rows

CASES = [
    (subs.topics_split_rows, subs.TOPICS_SPLIT_ROWS_SQL),
    (subs.topic_counts, subs.TOPIC_COUNTS_SQL),
    (subs.course_code_upper_camel, subs.COURSE_CODE_UPPER_CAMEL_SQL),
    (subs.course_code_lower_camel, subs.COURSE_CODE_LOWER_CAMEL_SQL),
]

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_text_jobs_match_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), duck_rows(sql, base))


def till(v):
    if not isinstance(v, str) or not ISO.fullmatch(v):
        return None
    try:
        return dt.datetime.fromisoformat(v)
    except ValueError:
        return None


def parse(text):
    """('null'|'malformed'|'ok', [(key, value)]) with every key occurrence."""
    if text is None:
        return "null", []
    try:
        pairs = json.loads(text, object_pairs_hook=list)
    except ValueError:
        return "malformed", []
    if not text.lstrip().startswith("{"):
        return "malformed", []
    return "ok", pairs


def records(base):
    return duck_rows("SELECT sub_id, student_code, subscriptions FROM subscriptions", base)


def outer_rows(base):
    out = []
    for sub_id, student, text in records(base):
        status, pairs = parse(text)
        if not pairs:
            out.append((sub_id, student, None, None))
        for k, v in pairs:
            out.append((sub_id, student, k, till(v)))
    return out


def problems(text):
    status, pairs = parse(text)
    if status != "ok":
        return [status]
    found = []
    keys = [k for k, _ in pairs]
    if len(set(keys)) < len(keys):
        found.append("duplicate_key")
    if any(till(v) is None for _, v in pairs):
        found.append("bad_value")
    return found


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_json_jobs_match_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    outer = outer_rows(base)
    assert_same(subs.subscriptions_unpivot_outer(spark, base), [(a, c, d) for a, _, c, d in outer])
    checks = [(s, p) for s, _, t in records(base) for p in problems(t)]
    assert_same(subs.subscriptions_json_check(spark, base), checks)
    bad = {s for s, _ in checks}
    strict = [(a, c, d) for a, _, c, d in outer if a not in bad and c is not None]
    assert_same(subs.subscriptions_unpivot_strict(spark, base), strict)
    per = {}
    for _, student, subject, t in outer:
        last, names = per.setdefault(student, [None, set()])
        if t is not None:
            per[student][0] = t if last is None else max(last, t)
            names.add(subject)
    assert_same(subs.student_latest_expiry(spark, base), [(s, v[0], len(v[1])) for s, v in per.items()])


def test_json_edge_cases(spark):
    # Made-up records covering each way a JSON value can be damaged.
    texts = ['{"a": "2024-01-01T00:00:00", "a": "2024-01-02T00:00:00"}', "{}", '{"a": "2025-01-0', "[1]",
             '{"a": {"b": 1}}', '{"a": null}', '{"a": "2024-02-30T00:00:00"}', '{"a": "b"} junk', None, "",
             '{"7": "2024-01-01T00:00:00.5"}']
    df = spark.createDataFrame([(f"s{i}", "st", t) for i, t in enumerate(texts)],
                               "sub_id string, student_code string, subscriptions string")
    got = sorted(((r.sub_id, r.subject, r.date_till) for r in subs.unpivot_outer(df).collect()), key=repr)
    assert ("s0", "a", dt.datetime(2024, 1, 1)) in got and ("s0", "a", dt.datetime(2024, 1, 2)) in got
    assert ("s1", None, None) in got and ("s7", None, None) in got and ("s8", None, None) in got
    assert ("s6", "a", None) in got and ("s10", "7", dt.datetime(2024, 1, 1, 0, 0, 0, 500000)) in got


def components(base):
    rows = duck_rows("SELECT student_code, referrer_code FROM subscriptions", base)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in rows:
        for n in (a, b):
            if n is not None:
                parent.setdefault(n, n)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_referral_components_match_union_find(spark, request, folder):
    base = request.getfixturevalue(folder)
    label = components(base)
    assert_same(subs.referral_component_labels(spark, base), list(label.items()))
    order = {c: i + 1 for i, c in enumerate(sorted(set(label.values())))}
    assert_same(subs.referral_components(spark, base), [(n, order[c]) for n, c in label.items()])
    sizes = {}
    for c in label.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert_same(subs.referral_component_sizes(spark, base), [(order[c], c, n) for c, n in sizes.items()])


def test_components_of_a_hub(spark):
    """One node holds nearly all links."""
    edges = [("hub", f"s{i:04}") for i in range(2000)] + [("s0007", "a"), ("x", "y"), ("y", "x"), ("z", None)]
    got = dict(component_labels(spark.createDataFrame(edges, "u string, v string"), "u", "v").collect())
    assert got == {**{n: "a" for e in edges[:2001] for n in e}, "x": "x", "y": "x", "z": "z"}


def test_json_edges(spark):
    """Made-up values: a lone surrogate, trailing text and a trailing newline."""
    from sediment.functions.json_pairs import json_pairs
    from sediment.functions.text import iso_timestamp

    cases = {'{"a":"\\ud800"}': "ok", '{"a":1} x': "malformed", '{"a":1},{"b":2}': "malformed", '{"a":1': "malformed",
             "[1]": "malformed", "null": "malformed", "": "malformed", "{}": "ok", "{'a':1}": "malformed", '{"a":1}]': "malformed",
             '{"a":1},null]': "malformed", '{"a":"2025-01-01T00:00:00"},null] junk': "malformed", '{"a":1},{"end":"0"}]': "malformed"}
    df = spark.createDataFrame([(c,) for c in cases], "j string")
    got = {r.j: r.status for r in df.select("j", json_pairs(df.j).status.alias("status")).collect()}
    assert got == cases
    times = spark.createDataFrame([("2025-01-01T00:00:00\n",), ("2025-01-01T00:00:00",)], "t string")
    assert [r[0] is None for r in times.select(iso_timestamp(times.t)).collect()] == [True, False]
