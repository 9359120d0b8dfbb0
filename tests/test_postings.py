"""Postings indexes checked against plain-Python sets."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from keyscope.operators import postings as P
from keyscope.plans.posting_index import PostingIndex

SCHEMA = "batch_no int, key string, line_id bigint"

# Repeated pairs, one id under several keys sharing prefixes, the empty key,
# null keys and ids, keys that extend other keys.
ODD = [(0, "A.b", 1), (0, "A.b", 1), (0, "A.c", 1), (0, "A.b", 2), (0, "A", 3),
       (1, "A.b", 1), (1, "", 4), (1, None, 5), (1, "B", None), (2, "B.x", 2),
       (2, "A.bc", 6), (3, "数.字", 7), (3, "A.b", 6)]


def _pairs(rows):
    return {(k, i) for _, k, i in rows if k is not None and i is not None}


def _rollup(rows):
    pairs = {(k, i) for k, i in _pairs(rows) if k}
    keys = {k for k, _ in pairs}
    out = {}
    for k, i in pairs:
        for d in range(1, len(k) + 1):
            out.setdefault((k[:d], d), set()).add(i)
    return {(p, d, len(ids), p in keys) for (p, d), ids in out.items()}


def test_rollup_counts_each_id_once_per_prefix(spark):
    df = spark.createDataFrame(ODD, SCHEMA)
    # The limits put no id, some and all into the way for ids with many rows.
    for rows_per_id in (P.ROWS_PER_ID, 2, 0):
        got = [tuple(r) for r in P.posting_prefix_rollup(df, rows_per_id).collect()]
        assert len(got) == len(set(got)) and set(got) == _rollup(ODD)


def test_keys_share_whole_characters(spark):
    rows = [(0, "a😀b", 1), (0, "a😁b", 1), (0, "a😀bc", 1), (0, "é", 1), (0, "e\u0301", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in P.posting_prefix_rollup(df).collect()} == _rollup(rows)


_WORDS = st.lists(st.sampled_from(["A", ".", "b", "c", "数"]), max_size=4).map("".join)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), _WORDS),
                          st.one_of(st.none(), st.integers(-2, 6))), max_size=25))
def test_rollup_follows_the_model(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in P.posting_prefix_rollup(df).collect()} == _rollup(rows)


def test_searches_and_stats(spark):
    df = spark.createDataFrame(ODD, SCHEMA)
    pairs = _pairs(ODD)
    for prefix in ["A", "A.b", "", "数", "Z"]:
        want = {i for k, i in pairs if k and k.startswith(prefix)}
        assert {r.line_id for r in P.search_ids(df, prefix).collect()} == want
        assert P.count_ids(df, prefix).first().n_ids == len(want)
    assert P.search_ids(df, None).collect() == []
    keys = sorted({k for k, _ in pairs})
    assert [r.key for r in sorted(P.list_posting_keys(df).collect())] == keys
    stats = P.posting_key_stats(df).first()
    assert stats.n_keys == len(keys)
    assert stats.n_ids == len({i for k, i in pairs if k})
    nodes = {k[:d] for k in keys if k for d in range(1, len(k) + 1)}
    assert stats.prefix_nodes == len(nodes) + 1


def test_batches_apply_once_in_order_and_survive_a_rerun(spark, scratch):
    df = spark.createDataFrame(ODD, SCHEMA)
    index = PostingIndex(spark, f"{scratch}/postings")
    assert index.apply_all(df) == [0, 1, 2, 3]
    assert index.apply_all(df) == []
    # A stop after storing pairs but before recording the batch: the rerun
    # finds nothing new to add.
    index.add(df.filter("batch_no = 3"), 3)
    stored = index.read().collect()
    assert {(r.key, r.line_id) for r in stored} == _pairs(ODD)
    assert len(stored) == len(_pairs(ODD))
    first = {}
    for b, k, i in ODD:
        if k is not None and i is not None:
            first[(k, i)] = min(first.get((k, i), b), b)
    assert {(r.key, r.line_id): r.first_batch for r in stored} == first
