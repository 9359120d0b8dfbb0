"""Groups of documents that share most of their word shingles, by HyperMinHash.

Two documents are linked when at least ``similarity`` of the shingles that
either has occur in both, and linked documents form a group.

A document's sketch has one register per hash function. It keeps of the smallest
shingle hash only the number of leading zeros and the ten bits behind the first
one. Registers of two documents agree about as often as their sets are similar.
Six registers in a row make a band; documents that agree in one of the 60 bands
share a bucket. At a similarity of 0.8, one link in 80 million is in none.

Equal sets are one from the start, and of buckets with the same members one is
kept. Within a bucket, sets are compared by the share of equal registers, less
what would agree by chance; where that comes near the limit, the full sets
decide. A set that has been linked leaves the search, so large groups of near
copies need few comparisons and never yield all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.llm.components import connected_components
from keyscope.session import checkpoint_dir, maybe_broadcast

BANDS = 60
BAND_SIZE = 6
REGISTERS = BANDS * BAND_SIZE
MANTISSA_BITS = 10

# An estimate from this many registers is off by more than this only once in
# many million pairs, so nearly equal sets always reach the full comparison.
MARGIN = 0.15

# Shingles that one task compares at once; a bucket with more of them is cut
# into blocks, and each pair of blocks is compared on its own.
BUCKET_LIMIT = 4_000_000

_SHINGLES_AT_ONCE = 1 << 15

_FACTORS, _SHIFTS = np.random.default_rng(42).integers(
    0, 1 << 32, (2, REGISTERS), np.uint32) | np.array([[1], [0]], np.uint32)

_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of one text.

    ASCII letters are lower-cased and words end at ASCII whitespace. A text
    shorter than a shingle is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    if not width:
        return hashes
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        joined = (joined ^ hashes[i:len(hashes) - width + 1 + i]) * _ODD
        joined ^= joined >> np.uint64(32)
    return np.unique(joined)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of non-empty sets, one row per set."""
    found, first = np.empty((len(sets), REGISTERS), np.uint16), 0
    ends = np.cumsum([len(s) for s in sets])
    while first < len(sets):
        # A few sets at a time, so that they stay in the processor's cache.
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + _SHINGLES_AT_ONCE)))
        hashes = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = np.r_[0, ends[first:last - 1] - done]
        lowest = np.stack([np.minimum.reduceat(hashes * a + b, starts)
                           for a, b in zip(_FACTORS, _SHIFTS)], axis=1)
        # A float holds just what is wanted: the place of the first one bit, and
        # the bits behind it.
        bits = np.maximum(lowest, 1).astype(np.float64).view(np.uint64)
        found[first:last] = (bits >> np.uint64(52 - MANTISSA_BITS)) - (1023 << MANTISSA_BITS)
        first = last
    return found


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One key per band of every sketch."""
    bands = sketches.reshape(-1, BANDS, BAND_SIZE).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_SIZE):
        keys = (keys ^ bands[:, :, i]) * _ODD
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def estimated_similarity(equal: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that a share of ``equal`` registers stands for.

    Smallest hashes of unrelated sets fall into one register value by chance. A
    value spans about ``1 / (2 ln 2)`` of its distance from zero, over
    ``2 ** MANTISSA_BITS``, and the sets' sizes say how close both come.
    """
    chance = size * sizes / (size + sizes) ** 2 / (2 * np.log(2)) / 2 ** MANTISSA_BITS
    return (equal - chance) / (1 - chance)


def _sketch(texts: pd.Series, shingle_words: int) -> pd.DataFrame:
    sets = [shingle_set(t, shingle_words) for t in texts]
    filled = [i for i, s in enumerate(sets) if len(s)]
    keys = np.full(len(sets), None, object)
    if filled:
        keys[filled] = list(band_keys(registers([sets[i] for i in filled])))
    digests = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
    return pd.DataFrame({"size": [len(s) for s in sets],
                         "digest": pd.Series(digests, dtype="Int64"), "keys": keys})


class _Bucket:
    """Sets that share a bucket."""

    def __init__(self, digests: np.ndarray, sketches: list[bytes], sets: list[bytes],
                 similarity: float):
        self.digests = digests
        self.sketches = np.frombuffer(b"".join(sketches), np.uint16).reshape(len(sketches), -1)
        self.sets = [np.frombuffer(s, np.uint64) for s in sets]
        self.sizes = np.array([len(s) for s in self.sets], np.int64)
        self.similarity = similarity

    def near(self, one: int, others: np.ndarray) -> np.ndarray:
        """Which of ``others`` are similar enough to ``one``."""
        size, sizes = int(self.sizes[one]), self.sizes[others]
        equal = (self.sketches[others] == self.sketches[one]).mean(axis=1)
        found = estimated_similarity(equal, size, sizes) >= self.similarity - MARGIN
        own = self.sets[one]
        for i in np.flatnonzero(found):
            other = self.sets[others[i]]
            at = np.minimum(np.searchsorted(own, other), size - 1)
            both = int((own[at] == other).sum())
            # Whole percents keep sets that lie exactly at the limit.
            found[i] = 100 * both >= round(100 * self.similarity) * (size + len(other) - both)
        return found

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that connect what is connected, each set linked once."""
        rest = np.arange(len(self.digests))
        while len(rest) > 1:
            waiting, rest = [rest[0]], rest[1:]
            while waiting and len(rest):
                one = waiting.pop()
                near = self.near(one, rest)
                for other in rest[near].tolist():
                    waiting.append(other)
                    yield self.digests[one], self.digests[other]
                rest = rest[~near]


def _compare_buckets(similarity: float):
    """A function for ``mapInArrow`` over rows sorted by bucket and block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def links() -> pa.RecordBatch:
            digests, sketches, sets = zip(*held)
            found = list(_Bucket(np.array(digests), sketches, sets, similarity).links())
            return pa.RecordBatch.from_pydict(
                {"a": pa.array([a for a, _ in found], pa.int64()),
                 "b": pa.array([b for _, b in found], pa.int64())})

        for batch in batches:
            for *bucket, digest, sketch, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != key:
                    if len(held) > 1:
                        yield links()
                    key, held = bucket, []
                held.append((digest, sketch, shingles))
        if len(held) > 1:
            yield links()

    return run


def similar_sets(docs: DataFrame, sets: DataFrame, shingle_words: int, similarity: float,
                 bucket_limit: int) -> DataFrame:
    """Links ``(a, b)`` between the digests of similar sets.

    ``sets`` has one row per distinct set: ``digest``, ``size``, ``keys`` and
    ``one``, the id and the text's hash of a document in ``docs`` that has it.
    """
    filed = sets.select("digest", "size", F.explode("keys").alias("key"))
    buckets = (filed.groupBy("key")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("weight"),
                    F.bit_xor(F.xxhash64("digest")).alias("members"))
               .where("n > 1")
               .groupBy("n", "members", "weight").agg(F.min("key").alias("key"))
               .select("key", F.ceil(F.col("weight") / bucket_limit).alias("blocks")))
    own = F.pmod(F.xxhash64("digest"), F.col("blocks"))
    placed = (filed.join(maybe_broadcast(buckets), "key")
              .select("key", "digest", own.alias("own"),
                      F.explode(F.expr("sequence(0L, blocks - 1L)")).alias("other"))
              .select("key", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high"), "digest").checkpoint())

    @F.pandas_udf("sketch binary, shingles binary")
    def full(texts: pd.Series) -> pd.DataFrame:
        found = [shingle_set(t, shingle_words) for t in texts]
        return pd.DataFrame({"sketch": [s.tobytes() for s in registers(found)],
                             "shingles": [s.tobytes() for s in found]})

    wanted = sets.join(placed.select("digest").distinct(), "digest").select("digest", "one.*")
    same = F.col("d.id").eqNullSafe(F.col("w.id")) & (F.col("d.hash") == F.col("w.hash"))
    texts = (docs.alias("d").join(maybe_broadcast(wanted).alias("w"), same)
             .select("digest", "text").dropDuplicates(["digest"]))
    compared = (texts.select("digest", full("text").alias("full"))
                .join(placed, "digest").select("key", "low", "high", "digest", "full.*"))
    return (compared.repartition("key", "low", "high")
            .sortWithinPartitions("key", "low", "high")
            .mapInArrow(_compare_buckets(similarity), "a long, b long"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 5, similarity: float = 0.8,
                      bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """``(id, size, component)`` of every row of ``docs``.

    ``size`` is the number of distinct shingles and ``component`` the smallest id
    that can be reached over links, the own one included. ``similarity`` counts
    in whole percents, from 80 on. A null, empty or blank text has no shingles
    and no links. A row with a null id joins its group without naming it. Other
    columns of ``docs`` are ignored.

    Sets are told apart by 64-bit hashes. One document's shingles, and those of
    one block of a bucket, are held in memory.
    """
    if not 0.8 <= similarity <= 1:
        raise ValueError("the bands find similarities of 0.8 and more")
    checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("size long, digest long, keys array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        return _sketch(texts, shingle_words)

    named = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"),
                        F.col(text_col).alias("text"))
    rows = (named.select("id", "hash", sketched("text").alias("sketch"))
            .select("id", "hash", "sketch.*").checkpoint())
    # Equal sets have equal keys.
    sets = (rows.where("size > 0").groupBy("digest", "size")
            .agg(F.min(F.struct("id", "hash")).alias("one"), F.min("id").alias("first"),
                 F.count(F.lit(1)).alias("copies"), F.min("keys").alias("keys")))
    links = similar_sets(named, sets, shingle_words, similarity, bucket_limit)
    roots = connected_components(links, "a", "b").withColumnRenamed("node", "digest")
    rooted = (sets.select("digest", "first", "copies").join(roots, "digest", "left")
              .withColumn("linked", F.coalesce("root", "digest")))
    names = rooted.groupBy("linked").agg(F.min("first").alias("component"),
                                         F.sum("copies").alias("members")).where("members > 1")
    grouped = rooted.join(maybe_broadcast(names), "linked").select("digest", "component")
    return (rows.select("id", "size", "digest").join(maybe_broadcast(grouped), "digest", "left")
            .select("id", "size", F.coalesce("component", "id").alias("component")))
