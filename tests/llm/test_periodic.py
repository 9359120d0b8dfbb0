"""Runs of repeating words, against a search over every period."""

from __future__ import annotations

import random

from keyscope.llm.periodic import collapse, collapse_periodic, find_runs


def runs_by_search(words, least):
    """Every run, from comparing each word with the one a period later."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            # A multiple of a period found before gives the same stretch.
            if length >= max(least, 2 * period) and (start, length) not in found:
                found[start, length] = period
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_random_words():
    rng = random.Random(3)
    for _ in range(400):
        letters = [b"a", b"b", b"c", b"d"][:rng.randint(1, 4)]
        words = rng.choices(letters, k=rng.randint(0, 70))
        if len(words) > 20 and rng.random() < 0.5:
            start, period = rng.randrange(10), rng.randint(1, 9)
            words = [words[i if i < start else start + (i - start) % period]
                     for i in range(len(words))]
        for least in (2, 5, 12):
            assert sorted(find_runs(words, least)) == runs_by_search(words, least)


def test_each_run_keeps_its_first_period():
    words = b"x a b c a b c a b c a b c a b y".split()
    assert find_runs(words, 12) == [(1, 14, 3)]
    assert collapse(words, [(1, 14, 3)]) == b"x a b c y".split()


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "one", "a b " * 4000, "é　ü " * 12]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)] + [(4, "a", "x", 0)],
                                 "doc_id long, text string, runs string, id int")
    got = {(r.id, r.n_words): (r.collapsed, [tuple(x) for x in r.runs])
           for r in collapse_periodic(docs).collect()}
    assert got == {(0, 0): ("", []), (1, 0): ("", []), (2, 0): ("", []), (3, 1): ("one", []),
                   (4, 8000): ("a b", [(0, 8000, 2)]), (4, 1): ("a", []),
                   (5, 12): ("é　ü", [(0, 12, 1)])}
    assert collapse_periodic(docs.limit(0)).count() == 0
