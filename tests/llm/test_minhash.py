"""Groups of similar documents, against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from keyscope.llm.minhash import estimated_similarity, registers, shingle_set, similar_documents


def groups_by_comparison(rows, shingle_words):
    """The smallest id reachable from each row, from comparing every pair."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        n = min(shingle_words, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] | sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    lowest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), lowest[group[i]]) for i in range(len(rows)))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, and chains of texts that change word by word."""
    rng = random.Random(5)
    texts = [None, "", " \n", "One", "one", "two words", "Two words", "é É"]
    for _ in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([6, 20, 60]))]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = f"new{rng.randrange(500)}"
    texts += texts[10:20]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("shingle_words, bucket_limit", [(2, 4_000_000), (5, 4_000_000), (2, 50)])
def test_groups(spark, rows, shingle_words, bucket_limit):
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows],
                                 "doc_id long, text string, component int, keys string")
    found = similar_documents(docs, shingle_words=shingle_words, bucket_limit=bucket_limit)
    assert sorted(map(tuple, found.collect())) == groups_by_comparison(rows, shingle_words)


def test_null_and_repeated_ids(spark):
    text = "some words that both have"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (8, None)],
                                 "doc_id long, text string")
    got = sorted(((r.id, r.component) for r in similar_documents(docs).collect()), key=str)
    assert got == [(7, 7), (7, 7), (8, 8), (None, 7)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_estimates_are_near_the_truth():
    rng = np.random.default_rng(1)
    for shared in (0, 300, 800):
        left = np.unique(rng.integers(0, 2 ** 63, 1000, np.uint64))
        right = np.r_[left[:shared], rng.integers(0, 2 ** 63, 1000 - shared, np.uint64)]
        a, b = registers([left, right])
        estimate = estimated_similarity(np.array([(a == b).mean()]), 1000, np.array([1000]))
        assert abs(estimate[0] - shared / (2000 - shared)) < 0.1


def test_shingles_ignore_case_of_ascii_letters_only():
    assert shingle_set("A b", 2).tolist() == shingle_set("a\tB", 2).tolist()
    assert shingle_set("É b", 2).tolist() != shingle_set("é b", 2).tolist()
