"""Removal of byte strings that occur again anywhere in a corpus.

Every string of ``window`` bytes that also starts earlier is removed. Such
windows are found by grouping, from coarse to fine, and not by sorting suffixes:

1. Each window belongs to one short gram inside it, the one with the smallest
   hash. Neighbouring windows mostly share that gram, so a whole run of windows
   is one row, and equal windows meet at their gram.
2. Runs of one gram are compared by the text that all their windows cover
   together. A run whose text occurs earlier is repeated as a whole.
3. Only runs that share a gram but not their text are compared window by window.
   Their texts are brought together by gram; where too many share one gram, by
   the hash of each window.

Each task first keeps the earliest of equal runs among its own rows and marks
the others as repeats, so a passage that very many documents share reaches the
shuffle about once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyscope.session import checkpoint_dir

WINDOW = 100
GRAM = 16

# Windows that are worked on at once, which bounds memory for long texts. The
# position inside such a piece fits into the low bits of a hash.
_PIECE_BITS = 18
_PLACE = np.uint64((1 << (_PIECE_BITS + 1)) - 1)

# Runs of one gram that one task compares; its memory holds their windows.
CROWD = 10_000

_RUNS = "digit long, rest long, id long, start int, n int, repeated boolean"
_TEXTS = "digit long, id long, start int, content binary"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    width = 1
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(0xD6E8FEB86659FD93 + 2 * width) + hashes[width:]
        hashes ^= hashes >> np.uint64(32)
        width *= 2
    return hashes * np.uint64(0xFF51AFD7ED558CCD)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - width + done], values[width - done:])


def window_runs(data: bytes, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of neighbouring windows with one smallest gram: grams, starts, sizes."""
    whole = np.frombuffer(data, np.uint8)
    for begin in range(0, len(data) - window + 1, 1 << _PIECE_BITS):
        hashes = _gram_hashes(whole[begin:begin + (1 << _PIECE_BITS) + window - 1])
        # The first of equal grams wins, as its place is lower.
        placed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        smallest = _sliding_min(placed, window - GRAM + 1) & _PLACE
        starts = np.flatnonzero(np.r_[True, smallest[1:] != smallest[:-1]])
        sizes = np.diff(np.r_[starts, len(smallest)])
        yield hashes[smallest[starts].astype(np.int64)].view(np.int64), starts + begin, sizes


def _batch_runs(window: int, ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
    """All runs of a batch of texts, in order, with the hash of their text."""
    parts = []
    for doc, text in zip(ids, texts):
        data = text.encode("utf-8")
        for grams, starts, sizes in window_runs(data, window):
            ends = (starts + sizes + window - 1).tolist()
            rests = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends)]
            parts.append((grams, np.array(rests, np.uint64).view(np.int64),
                          np.full(len(grams), doc), starts, sizes))
    columns = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0, np.int64)] * 5
    return pd.DataFrame(dict(zip(("digit", "rest", "id", "start", "n"), columns)))


def _find_runs(window: int):
    """A function for ``mapInPandas`` from texts to ``_RUNS``.

    A run that has an equal, earlier one in the same batch is marked. It needs
    no comparison any more, so it gets a digit of its own that spreads such rows
    over the shuffle, and neighbours become one row.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = _batch_runs(window, batch["id"], batch["text"])
            digit, rest, doc, start = (runs[c].to_numpy() for c in ("digit", "rest", "id", "start"))
            order = np.lexsort((start, doc, rest, digit))
            fresh = np.ones(len(runs), bool)
            fresh[1:] = ((np.diff(digit[order]) != 0) | (np.diff(rest[order]) != 0))
            first = np.empty(len(runs), np.int64)
            first[order] = order[np.maximum.accumulate(np.where(fresh, np.arange(len(runs)), 0))]
            later = (doc != doc[first]) | (start != start[first])
            yield runs[~later].assign(repeated=False)
            marked = runs[later]
            ends = (marked["start"] + marked["n"]).shift()
            apart = (marked["id"] != marked["id"].shift()) | (marked["start"] != ends)
            joined = marked.groupby(apart.cumsum().to_numpy()).agg(
                {"digit": "first", "rest": "first", "id": "first", "start": "first", "n": "sum"})
            joined["digit"] = joined["id"] * 1_000_003 + joined["start"]
            yield joined.assign(repeated=True)

    return run


def _compare_runs(runs: DataFrame) -> DataFrame:
    """Runs that are repeated, and first ones whose gram has other runs, too.

    ``crowded`` says that the gram has too many runs for one task.
    """
    group = Window.partitionBy("digit", "repeated")
    equal = Window.partitionBy("digit", "repeated", "rest").orderBy("id", "start")
    first = F.first(F.struct("id", "start")).over(equal)
    return (runs.withColumn("first", first)
            .withColumn("mixed", F.min("rest").over(group) != F.max("rest").over(group))
            .withColumn("crowded", F.count(F.lit(1)).over(group) > CROWD)
            .select("digit", "id", "start", "n", "mixed", "crowded",
                    (F.col("repeated") | (F.struct("id", "start") > F.col("first"))).alias("repeated"))
            .where("repeated or mixed"))


def _cut_texts(window: int):
    """A function for ``mapInPandas`` from texts with unsure runs to ``_TEXTS``."""
    def rows(batch: pd.DataFrame) -> Iterator[tuple[int, int, int, bytes]]:
        for doc, text, runs in zip(batch["id"], batch["text"], batch["runs"]):
            if runs is None:
                continue
            data = text.encode("utf-8")
            for run in runs:
                start, end = run["start"], run["start"] + run["n"] + window - 1
                if not run["crowded"]:
                    yield run["digit"], doc, start, data[start:end]
                    continue
                for at in range(start, start + run["n"]):
                    content = data[at:at + window]
                    digit = xxhash.xxh3_64_intdigest(content) - (1 << 63)
                    yield digit, doc, at, content

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(rows(batch), columns=["digit", "id", "start", "content"])

    return run


def _compare_windows(window: int):
    """A function for ``mapInPandas`` from sorted ``_TEXTS`` to repeated windows.

    Rows come by digit, then place, so a window that was seen is earlier. Only
    the windows of one digit are remembered.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digit, place, seen = None, None, set()
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if row.digit != digit:
                    digit, place, seen = row.digit, None, set()
                if (row.id, row.start) == place:
                    continue
                place, since = (row.id, row.start), None
                for at in range(len(row.content) - window + 1):
                    content = row.content[at:at + window]
                    if content not in seen:
                        seen.add(content)
                        if since is not None:
                            found.append((row.id, row.start + since, at - since))
                            since = None
                    elif since is None:
                        since = at
                if since is not None:
                    found.append((row.id, row.start + since,
                                  len(row.content) - window + 1 - since))
            yield pd.DataFrame(found, columns=["id", "start", "n"])

    return run


def repeated_windows(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(id, start, n)``: runs of ``n`` windows that also start earlier.

    ``texts`` has a numeric ``id`` and a ``text``; rows with a null are passed
    over. Earlier means a smaller id, or an earlier start in the same document.
    """
    if window < GRAM:
        raise ValueError(f"a window needs {GRAM} bytes or more")
    whole = texts.where(F.col("id").isNotNull() & (F.octet_length("text") >= window))
    runs = _compare_runs(whole.mapInPandas(_find_runs(window), _RUNS)).checkpoint()
    unsure = (runs.where("not repeated").groupBy("id")
              .agg(F.collect_list(F.struct("digit", "start", "n", "crowded")).alias("runs")))
    # A left join, so that this and the final join share one shuffle of texts.
    windows = (texts.join(unsure, "id", "left").mapInPandas(_cut_texts(window), _TEXTS)
               .repartition("digit").sortWithinPartitions("digit", "id", "start")
               .mapInPandas(_compare_windows(window), "id long, start int, n int"))
    return runs.where("repeated").select("id", "start", "n").union(windows)


def cut_windows(text: str | None, starts: np.ndarray | None, sizes: np.ndarray | None,
                window: int) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed stretches, and what is left of a text."""
    data = (text or "").encode("utf-8")
    kept, removed, stretches, at = [], 0, 0, 0
    for start, size in sorted(zip(starts, sizes)) if starts is not None else ():
        end = min(len(data), int(start + size) + window - 1)
        if start > at or not stretches:
            kept.append(data[at:start])
            stretches, at = stretches + 1, int(start)
        removed += max(0, end - at)
        at = max(at, end)
    kept.append(data[at:])
    return len(data), removed, stretches, b"".join(kept)


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` of every row of ``docs``.

    ``kept`` has the bytes that are left, which may end inside a character.
    Ids are whole numbers. A null text has no bytes, and a row with a null id
    is left as it is. Rows that repeat an id count as one document, so equal
    ones don't remove each other. Other columns of ``docs`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marks = (repeated_windows(texts, window)
             .groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("marks"))
             .select("id", F.col("marks.start").alias("starts"), F.col("marks.n").alias("sizes")))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(text: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_windows(*row, window) for row in zip(text, starts, sizes)],
                            columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(marks, "id", "left")
            .select("id", cut("text", "starts", "sizes").alias("cut")).select("id", "cut.*"))
