"""Single-prefix and whole-workload searches against a plain-Python model."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from table_checks import lines_df, prefixes_df
from keyscope.operators import batch as B
from keyscope.operators import search as S
from model import key_of, matches, scan_matches

TS = "2025-03-02 10:11:12.000"
SHOP = [f"{TS} {key} {text}" for key, text in [
    ("cart.add", "2 items"), ("cart.remove", "1 item"), ("cart", "opened"),
    ("pay.card.declined", "cart.add"), ("Cart.add", "by phone"), ("stock", "")]]


def ids(df):
    return sorted(r.line_id for r in df.collect())


@pytest.mark.parametrize("prefix,expected", [
    ("cart", [0, 1, 2]), ("cart.", [0, 1]), ("cart.add", [0]), ("C", [4]),
    ("pay.card.declined.now", []), ("add", []), ("", [0, 1, 2, 3, 4, 5])])
def test_prefixes_of_shop_events(spark, prefix, expected):
    df = lines_df(spark, SHOP)
    assert ids(S.search_lines(df, prefix)) == ids(S.scan_lines(df, prefix)) == expected
    assert S.count_matches(df, prefix).first().n_matches == len(expected)


def test_wildcards_are_literal(spark):
    df = lines_df(spark, [f"{TS} a_b", f"{TS} aXb", f"{TS} A_b", f"{TS} a%c", f"{TS} abc"])
    assert ids(S.search_lines(df, "a_")) == [0]
    assert ids(S.search_lines(df, "a%")) == [3]


def test_null_prefix_matches_nothing_and_unkeyed_never_match(spark):
    df = lines_df(spark, [f"{TS} A.b", "prose", "", f"{TS} "])
    assert ids(S.search_lines(df, None)) == []
    assert ids(S.search_lines(df, "")) == [0]
    assert S.count_matches(df, None).first().n_matches == 0


def test_identical_lines_stay_separate(spark):
    df = lines_df(spark, [f"{TS} A.b x", f"{TS} A.b x"])
    assert ids(S.search_lines(df, "A")) == [0, 1]


def test_scan_differs_where_expected(spark):
    df = lines_df(spark, [f"{TS} A.b hello", f"{TS} "])
    assert ids(S.scan_lines(df, "A.b h")) == [0]
    assert ids(S.search_lines(df, "A.b h")) == []
    assert ids(S.scan_lines(df, "")) == [0, 1]
    assert ids(S.search_lines(df, "")) == [0]


def test_first_matches_limits(spark):
    df = lines_df(spark, [f"{TS} A.b", "x", f"{TS} A.c"])
    rows = S.first_matches(df, "A", 1).collect()
    assert [(r.rank, r.line_id, r.n_matches, r.n_hidden) for r in rows] == [(1, 0, 2, 1)]
    rows = S.first_matches(df, "A", 0).collect()
    assert [(r.rank, r.line_id, r.n_matches, r.n_hidden) for r in rows] == [(0, None, 2, 2)]
    rows = sorted(S.first_matches(df, "A", 5).collect())
    assert [(r.rank, r.line_id, r.n_hidden) for r in rows] == [(1, 0, 0), (2, 2, 0)]
    rows = S.first_matches(df, "Z", 5).collect()
    assert [(r.rank, r.line_id, r.n_matches) for r in rows] == [(0, None, 0)]
    with pytest.raises(ValueError):
        S.first_matches(df, "A", -1)


_KEYCHARS = st.sampled_from(list("AEIR._%数😀 \t") + ["ER", "ERROR", "ERROR."])


def _words(max_size):
    """Short strings built from single characters and a few longer pieces."""
    return st.lists(_KEYCHARS, max_size=max_size).map("".join)


@st.composite
def corpus(draw):
    keys = draw(st.lists(_words(6), min_size=1, max_size=20))
    texts = [f"{TS} {k} m" if draw(st.booleans()) else f"{TS}  {k}" for k in keys]
    texts += draw(st.lists(st.sampled_from(["", "prose", f" {TS} A", f"{TS} "]), max_size=3))
    prefixes = draw(st.lists(st.one_of(st.none(), _words(4)),
                             min_size=1, max_size=6))
    return texts, prefixes


@settings(max_examples=25, deadline=None)
@given(corpus())
def test_workload_jobs_follow_the_model(spark, case):
    texts, prefixes = case
    df = lines_df(spark, texts)
    pre = prefixes_df(spark, prefixes)
    keys = [key_of(t) for t in texts]
    want_pairs = sorted((n + 1, i) for n, p in enumerate(prefixes)
                        for i, k in enumerate(keys) if matches(k, p))
    got_pairs = sorted((r.prefix_no, r.line_id) for r in B.search_lines_many(df, pre).collect())
    assert got_pairs == want_pairs

    counts = {r.prefix_no: (r.n_matches, r.first_line) for r in B.search_many(df, pre).collect()}
    for n, p in enumerate(prefixes, 1):
        hits = [i for i, k in enumerate(keys) if matches(k, p)]
        first = texts[hits[0]][:80] if hits else None
        assert counts[n] == (len(hits), first)

    audit = {r.prefix_no: (r.n_index, r.n_scan) for r in B.reconcile_index(df, pre).collect()}
    for n, p in enumerate(prefixes, 1):
        n_index = sum(matches(k, p) for k in keys)
        n_scan = sum(scan_matches(t, p) for t in texts)
        assert audit[n] == (n_index, n_scan)

    diff = sorted((r.prefix_no, r.line_id, r.side) for r in B.index_scan_diff(df, pre).collect())
    want_diff = sorted(
        (n, i, "index" if matches(key_of(t), p) else "scan")
        for n, p in enumerate(prefixes, 1) for i, t in enumerate(texts)
        if matches(key_of(t), p) != scan_matches(t, p))
    assert diff == want_diff

    shown = sorted((r.prefix_no, r.rank, r.line_id) for r in
                   B.first_matches_many(df, pre, 2).collect())
    want_shown = []
    for n, p in enumerate(prefixes, 1):
        hits = [i for i, k in enumerate(keys) if matches(k, p)][:2]
        want_shown += [(n, r, i) for r, i in enumerate(hits, 1)] or [(n, 0, None)]
    assert shown == sorted(want_shown, key=lambda t: (t[0], t[1], t[2] is not None, t[2] or 0))

    exists = {r.prefix_no: r.exists for r in B.prefix_exists(df, pre).collect()}
    assert exists == {n: p == "" or any(matches(k, p) for k in keys)
                      for n, p in enumerate(prefixes, 1)}

    completions = sorted((r.prefix_no, r.rank, r.key) for r in
                         B.autocomplete_many(df, pre).collect())
    want_completions = []
    for n, p in enumerate(prefixes, 1):
        found = sorted({k for k in keys if matches(k, p)})
        want_completions += [(n, r, k) for r, k in enumerate(found, 1)]
    assert completions == sorted(want_completions)


def test_prefix_join_plans_a_hash_join(spark):
    df = lines_df(spark, SHOP)
    pre = prefixes_df(spark, ["ERROR", "", "WARN.memory"])
    plan = B.search_lines_many(df, pre)._jdf.queryExecution().executedPlan().toString()
    assert "HashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_top_keys_rank_by_volume_then_key(spark):
    texts = [f"{TS} A.x", f"{TS} A.y", f"{TS} A.y", f"{TS} A.z", f"{TS} A.x",
             f"{TS} B", "prose", f"{TS} A.w"]
    df = lines_df(spark, texts)
    pre = prefixes_df(spark, ["A", "", "C", None])
    got = sorted(tuple(r) for r in B.top_keys_many(df, pre, 2).collect())
    # A.x and A.y tie on two lines each; the smaller key ranks first.
    assert got == [(1, 1, "A.x", 2), (1, 2, "A.y", 2), (2, 1, "A.x", 2), (2, 2, "A.y", 2)]
    plan = B.top_keys_many(df, pre, 2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
