"""The tree of shared beginnings, against lists of all beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from keyscope.llm.conversation_tree import beginnings


def tree_by_listing(conversations):
    """All nodes, from the beginnings of every conversation."""
    members = defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    rows = []
    for path, convs in members.items():
        under = [p for p in members if p[:len(path)] == path]
        children = [p for p in under if len(p) == len(path) + 1]
        leaves = [p for p in under if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                     len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda row: row[:2])


@pytest.mark.parametrize("range_conversations", [1, 4, 1000])
def test_nodes(spark, range_conversations):
    rng = random.Random(2)
    # Made-up chat turns.
    turns = [("user", "hi"), ("bot", "hi"), ("user", "é"), ("", "")]
    big = 1 << 60
    conversations = {big + i: rng.choices(turns, [5, 2, 1, 1], k=rng.choice([0, 1, 1, 3, 6]))
                     for i in range(60)}
    rows = [(conv, n or None, *(v or None for v in turn), "x")
            for conv, listed in conversations.items() for n, turn in enumerate(listed)]
    rng.shuffle(rows)
    table = spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string, depth string")
    turnless = spark.createDataFrame([(c,) for c, t in conversations.items() if not t],
                                     "conv_id long")
    found = beginnings(table, turnless, range_conversations=range_conversations).collect()
    assert sorted(map(tuple, found), key=lambda row: row[:2]) == tree_by_listing(conversations)


def test_odd_tables(spark):
    table = spark.createDataFrame([(None, 1, "user", "hi"), (3, 1, "user", "hi"), (3, 1, None, None)],
                                  "conv_id long, turn int, role string, text string")
    assert beginnings(table.limit(0)).count() == 0
    # Turns of one number are still two turns; a row without an id is no conversation.
    assert sorted((r.first, r.depth, r.n_convs) for r in beginnings(table).collect()) == [
        (3, 0, 1), (3, 1, 1), (3, 2, 1)]
