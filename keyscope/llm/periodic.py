"""Stretches of words that repeat with a period, such as looping boilerplate.

A run is a longest stretch in which words ``period`` apart are equal, with the
smallest such period, at least two periods long.

Runs are found with a suffix automaton of the words and a link-cut tree over
its suffix links. The words are taken in order. Appending one recolours the
path from its state to the root with the word's place. The path falls into
segments by their old colour, the last place where the segment's suffixes ended
before. If a segment's longest suffix is no shorter than the distance between
the two places, that distance is a period of the text just read, and distance
and length together say where its run begins.

In a run every word lies in a repeated stretch of half the least length. Only
such parts of a text, often none, get an automaton.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12

_RESULT = ("n_words long, runs array<struct<start: long, length: long, period: long>>, "
           "collapsed string")


def _suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest lengths of all states, and each prefix's state.

    State 1 is the root; its link is 0, which is no state.
    """
    steps: list[dict[int, int]] = [{}, {}]
    link, length, ends = [0, 0], [0, 0], []
    last = 1
    for at, word in enumerate(words, 1):
        new = len(link)
        steps.append({})
        length.append(at)
        link.append(1)
        state = last
        while state and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state:
            after = steps[state][word]
            if length[after] == length[state] + 1:
                link[new] = after
            else:
                copy = len(link)
                steps.append(steps[after].copy())
                length.append(length[state] + 1)
                link.append(link[after])
                link[new] = link[after] = copy
                while state and steps[state].get(word) == after:
                    steps[state][word] = copy
                    state = link[state]
        ends.append(new)
        last = new
    return link, length, ends


class _LastSeen:
    """A link-cut tree whose preferred paths carry the place of their last visit.

    Every preferred path is a splay tree ordered by depth. One path has one
    colour, kept at the root of its splay tree.
    """

    def __init__(self, parents: list[int]):
        self.parent = parents
        self.upper = [0] * len(parents)
        self.lower = [0] * len(parents)
        self.colour = [-1] * len(parents)

    def _splay(self, node: int) -> None:
        parent, upper, lower = self.parent, self.upper, self.lower
        while True:
            above = parent[node]
            is_upper = upper[above] == node
            if not above or not (is_upper or lower[above] == node):
                return
            top = parent[above]
            top_upper = upper[top] == above
            if top and (top_upper or lower[top] == above):
                # Turn the parent first where both hang on the same side.
                self._rotate(above if top_upper == is_upper else node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        parent, upper, lower, colour = self.parent, self.upper, self.lower, self.colour
        above = parent[node]
        top = parent[above]
        if upper[above] == node:
            moved = upper[above] = lower[node]
            lower[node] = above
        else:
            moved = lower[above] = upper[node]
            upper[node] = above
        if moved:
            parent[moved] = above
        parent[above], parent[node] = node, top
        if upper[top] == above and top:
            upper[top] = node
        elif lower[top] == above and top:
            lower[top] = node
        else:
            colour[node] = colour[above]

    def access(self, node: int, place: int) -> Iterator[tuple[int, int]]:
        """Recolour the path from the root to ``node``.

        Yields each old segment's lowest state and colour, from below.
        """
        below, at = 0, node
        while at:
            self._splay(at)
            cut, old = self.lower[at], self.colour[at]
            self.colour[cut] = old
            if old >= 0:
                yield at, old
            self.lower[at] = below
            below, at = at, self.parent[at]
        self._splay(node)
        self.colour[node] = place


def _runs_of(words: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``least`` words."""
    link, length, ends = _suffix_links(words)
    seen, last = _LastSeen(link), {}
    for place, state in enumerate(ends):
        for lowest, before in seen.access(state, place):
            period, shared = place - before, length[lowest]
            if shared >= period and shared + period >= least:
                # A run is met at each of its later words; the last one ends it.
                last[place - shared - period + 1, period] = place
    for (start, period), end in last.items():
        yield start, end - start + 1, period


def _repeated_parts(words: np.ndarray, gram: int) -> Iterator[tuple[int, int]]:
    """Stretches whose every word lies in ``gram`` words that occur again there."""
    waiting = [(0, len(words))]
    while waiting:
        start, end = waiting.pop()
        if end - start < 2 * gram:
            continue
        part = words[start:end]
        hashes = np.zeros(len(part) - gram + 1, np.uint64)
        for i in range(gram):
            hashes = (hashes ^ part[i:len(part) - gram + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        order = np.argsort(hashes)
        equal = hashes[order[1:]] == hashes[order[:-1]]
        again = np.zeros(len(part) + 1, np.int32)
        for side in (order[1:][equal], order[:-1][equal]):
            again[side] = 1
        covered = np.cumsum(again - np.r_[np.zeros(gram, np.int32), again[:-gram]])[:-1] > 0
        edges = np.flatnonzero(np.diff(np.r_[False, covered, False])).reshape(-1, 2)
        if len(edges) == 1 and edges[0, 1] - edges[0, 0] == len(part):
            yield start, end
        else:
            waiting.extend((start + a, start + b) for a, b in edges.tolist())


def find_runs(words: list[bytes], least: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period."""
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    found = []
    for start, end in _repeated_parts(codes, max(1, least // 2)):
        part = np.unique(codes[start:end], return_inverse=True)[1].tolist()
        found += [(start + at, n, period) for at, n, period in _runs_of(part, least)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: Iterable[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that lie behind the first period of any run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return words if kept.all() else [words[i] for i in np.flatnonzero(kept)]


def collapse_periodic(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least: int = MIN_WORDS) -> DataFrame:
    """``(id, n_words, runs, collapsed)`` of every row of ``docs``.

    ``runs`` lists ``start``, ``length`` and ``period`` in words, counted from
    0, of all runs of at least ``least`` words, by start, then period.
    ``collapsed`` has the words that are left when each run keeps its first
    period only, joined by single spaces. Words end at ASCII whitespace. A null,
    empty or blank text has no words and no runs. Null and repeated ids are kept
    as they are. Other columns of ``docs`` are ignored.

    One text at a time is held in memory with, for its repeated parts alone, an
    automaton of at most two states per word.
    """
    if least < 2:
        raise ValueError("a run has at least two words")

    @F.pandas_udf(_RESULT)
    def collapsed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8").split()
            runs = find_runs(words, least)
            rows.append((len(words), [dict(zip(("start", "length", "period"), r)) for r in runs],
                         b" ".join(collapse(words, runs)).decode("utf-8")))
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return (docs.select(F.col(id_col).alias("id"), collapsed(text_col).alias("found"))
            .select("id", "found.*"))
