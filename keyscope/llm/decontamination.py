"""Documents that hold benchmark passages, verbatim or reworded.

A passage counts as held when the longest common subsequence of its words and
those of a stretch of text covers most of the passage, or somewhat less of it if
the passage's last words, where its answer stands, follow one another there.

Few stretches need that comparison. One that holds a passage lacks at most so
many of its words, and therefore has some of any larger choice of them. So each
passage is looked up by its rarest words, and no stretch that would count is
passed over. How often words occur decides only about speed.

A benchmark too large for one task's memory is searched for in several blocks.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
ANSWER_WORDS = 5

# Length of the stretches that are compared with a passage, in its own lengths.
# They begin every half length.
STRETCH = 4

# Rare words of a passage that a stretch must have to be compared with it.
SURE_WORDS = 4

# Shares of a passage's words that must be found in order: alone, and beside
# the passage's answer.
LEAST_COMMON = 0.8
LEAST_COMMON_WITH_ANSWER = 0.6

# Passages that are searched for at once, and words of a text.
BLOCK_ITEMS = 20_000
WORDS_AT_ONCE = 1 << 16

_PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15

# What a character is to words: between them, a part of one, or one by itself.
_BETWEEN, _PART, _ALONE = range(3)

# Thai and Lao, Myanmar, Khmer, Tai, kana and Chinese characters.
_UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF),
             (0x1A20, 0x1AAF), (0x2E80, 0x2FDF), (0x3005, 0x3007), (0x3021, 0x30FF),
             (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA9E0, 0xA9FF),
             (0xAA60, 0xAA7F), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F),
             (0x20000, 0x3FFFF))


def _character_kinds() -> np.ndarray:
    kinds = np.full(0x110000, _PART, np.uint8)
    for first, last in _UNSPACED:
        kinds[first:last + 1] = _ALONE
    # No punctuation or symbols are assigned above.
    for code in range(0x20000):
        char = chr(code)
        if not char.isalnum() and (code < 128 or char in "\x85\u200b\ufeff"
                                   or unicodedata.category(char)[0] in "PSZ"):
            kinds[code] = _BETWEEN
    return kinds


_KINDS = _character_kinds()


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [base] * _PIECE, np.uint64))


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words of one piece, from running sums over its characters."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _UP[:len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _DOWN[starts]
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every lower-cased word, in order.

    Words are runs of characters other than spaces, punctuation and symbols. In
    scripts that put no spaces between words, every character is one.
    """
    text = f" {(text or '').lower()} "
    data = (np.frombuffer(text.encode("ascii"), np.uint8) if text.isascii() else
            np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"))
    kinds = _KINDS[data]
    inside = kinds != _BETWEEN
    # Two characters belong together if both are parts of a word.
    apart = (kinds[1:] != _PART) | (kinds[:-1] != _PART)
    starts = np.flatnonzero(inside[1:] & apart) + 1
    ends = np.flatnonzero(inside[:-1] & apart) + 1
    if len(data) <= _PIECE:
        return _piece_hashes(data, starts, ends)
    parts, first = [], 0
    while first < len(starts):
        begin = starts[first]
        if ends[first] - begin > _PIECE:
            whole = data[begin:ends[first]].astype("<u4").tobytes()
            parts.append(np.array([xxhash.xxh3_64_intdigest(whole)], np.uint64))
            first += 1
            continue
        last = max(first + 1, int(np.searchsorted(ends, begin + _PIECE, "right")))
        parts.append(_piece_hashes(data[begin:begin + _PIECE], starts[first:last] - begin,
                                   ends[first:last] - begin))
        first = last
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def word_counts(docs: DataFrame) -> np.ndarray:
    """How many rows of ``text`` hold a word of each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                # Repeated buckets count once in such an assignment.
                holding[_buckets(word_hashes(text))] += 1
        used = np.flatnonzero(holding)
        yield pd.DataFrame({"bucket": used, "n": holding[used]})

    rows = (docs.select("text").mapInPandas(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    holding = np.zeros(BUCKETS, np.int64)
    holding[rows["bucket"].to_numpy(int)] = rows["n"].to_numpy()
    return holding


def common_words(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, by one bit per item word."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    free = everything = (1 << len(item)) - 1
    for word in words:
        if at := free & places.get(word, 0):
            free = ((free + at) | (free - at)) & everything
    return len(item) - free.bit_count()


def holds_item(item: list[int], words: list[int]) -> float:
    """Share of the passage that ``words`` holds in order; 0 if that is too little."""
    missing = len(set(item).difference(words))
    if len(item) - missing < LEAST_COMMON_WITH_ANSWER * len(item):
        return 0.0
    share = common_words(item, words) / len(item)
    if share >= LEAST_COMMON:
        return share
    answer = item[-ANSWER_WORDS:]
    n = len(answer)
    if share >= LEAST_COMMON_WITH_ANSWER and any(
            words[i:i + n] == answer for i in range(len(words) - n + 1)):
        return share
    return 0.0


@dataclass(frozen=True)
class Benchmark:
    """A block of passages, ready to be searched for.

    ``rare`` has the sorted hashes of the words they are looked up by. Those of
    ``rare[i]`` stand in the passages ``holders[first[i]:first[i + 1]]``, which
    name a passage once for every place. ``sure`` is the number of such places
    that a stretch holding the passage matches at least.
    """

    ids: list[int]
    words: list[list[int]]
    lengths: np.ndarray
    sure: np.ndarray
    rare: np.ndarray
    first: np.ndarray
    holders: np.ndarray


def prepare(items: DataFrame, counts: np.ndarray) -> Benchmark:
    """Collect the passages ``(item, text)`` of one block and their rarest words."""
    rows = [(i, word_hashes(t)) for i, t in items.orderBy("item").toPandas().itertuples(index=False)]
    lengths = np.array([len(words) for _, words in rows], np.int64)
    needed = np.ceil(LEAST_COMMON_WITH_ANSWER * lengths - 1e-6).astype(np.int64)
    sure = np.minimum(SURE_WORDS, needed)
    chosen = [words[np.argsort(counts[_buckets(words)], kind="stable")][:n]
              for (_, words), n in zip(rows, lengths - needed + sure)]
    places = np.concatenate([np.zeros(0, np.uint64), *chosen])
    order = np.argsort(places, kind="stable")
    rare, first = np.unique(places[order], return_index=True)
    holders = np.repeat(np.arange(len(rows)), [len(c) for c in chosen])[order]
    return Benchmark([int(i) for i, _ in rows], [w.tolist() for _, w in rows], lengths, sure,
                     rare, np.append(first, len(places)), holders)


def _stretches(words: np.ndarray, benchmark: Benchmark) -> Iterator[tuple[int, int]]:
    """``(passage, start)`` of every stretch that has enough of its rare words."""
    if not len(benchmark.rare):
        return
    reach = STRETCH * int(benchmark.lengths.max())
    for begin in range(0, len(words), WORDS_AT_ONCE):
        piece = words[begin:begin + WORDS_AT_ONCE + reach]
        found = np.minimum(np.searchsorted(benchmark.rare, piece), len(benchmark.rare) - 1)
        hits = np.flatnonzero(benchmark.rare[found] == piece)
        first = benchmark.first[found[hits]]
        times = benchmark.first[found[hits] + 1] - first
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        items = benchmark.holders[np.repeat(first, times) + within]
        order = np.argsort(items, kind="stable")
        items, places = items[order], np.repeat(hits, times)[order] + begin
        # From each hit to the one that completes the sure number.
        last = np.arange(len(items)) + benchmark.sure[items] - 1
        full = np.flatnonzero(last < len(items))
        full = full[items[last[full]] == items[full]]
        items, places, last = items[full], places[full], places[last[full]]
        lengths = benchmark.lengths[items]
        steps = np.maximum(1, lengths // 2)
        lowest = np.maximum(0, -((STRETCH * lengths - 1 - last) // steps))
        highest = places // steps
        near = lowest <= highest
        seen = set()
        for i, step, low, high in zip(*(x[near].tolist() for x in (items, steps, lowest, highest))):
            for start in range(low * step, high * step + 1, step):
                if (i, start) not in seen:
                    seen.add((i, start))
                    yield i, start


def matches(text: str | None, benchmark: Benchmark) -> list[tuple[int, float]]:
    """``(item, share)`` of every passage that the text holds."""
    words = word_hashes(text)
    best: dict[int, float] = {}
    for i, start in _stretches(words, benchmark):
        item = benchmark.words[i]
        if best.get(i, 0.0) < 1.0:
            stretch = words[start:start + STRETCH * len(item)].tolist()
            best[i] = max(best.get(i, 0.0), holds_item(item, stretch))
    return [(benchmark.ids[i], share) for i, share in sorted(best.items()) if share]


def _search(texts: DataFrame, benchmark: Benchmark) -> DataFrame:
    """``(id, item, share)`` of every match with one block of passages."""
    shared = texts.sparkSession.sparkContext.broadcast(benchmark)

    @F.pandas_udf("array<struct<item:long,share:double>>")
    def held(column: pd.Series) -> pd.Series:
        return pd.Series([[{"item": i, "share": s} for i, s in matches(t, shared.value)]
                          for t in column], dtype=object)

    return (texts.select("id", F.explode(held("text")).alias("hit"))
            .select("id", "hit.item", "hit.share"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
               block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``(id, items, share)`` of every document that holds a benchmark passage.

    ``items`` lists the passages and ``share`` is the largest part found of one.
    Documents without any are left out, and so are null texts. Passages without
    a word match nothing. Other columns of both tables are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = (benchmark.select(F.col(item_col).cast("long").alias("item"),
                              F.col(item_text_col).alias("text"))
             .where(F.col("item").isNotNull() & F.col("text").rlike(r"[\p{L}\p{N}]")))
    counts = word_counts(texts)
    blocks = math.ceil(items.count() / block_items)
    found = texts.select("id").limit(0).withColumn("item", F.lit(0).cast("long")).withColumn(
        "share", F.lit(0.0))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        found = found.union(_search(texts, prepare(part, counts)))
    return found.groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("items"),
                                   F.max("share").alias("share"))
