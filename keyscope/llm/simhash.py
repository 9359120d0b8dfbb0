"""Groups of near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint holds, per bit, the majority vote of the hashes of all word
shingles, so texts with few different shingles differ in few bits. Two
documents are linked when their fingerprints differ in at most ``max_bits``
bits, and linked documents form a group.

Links are found with deletion variants. The 64 bits are cut into
``max_bits // 2 + 1`` segments, so that two linked fingerprints differ by at
most one bit in at least one segment. Every fingerprint is indexed under each
of its segments with one bit left out, 64 keys in all; linked fingerprints
always share a key, and those that share one are compared in full.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyscope.llm.components import connected_components
from keyscope.session import checkpoint_dir, maybe_broadcast

BITS = 64

# Fingerprints that one task compares at once; a key with more of them is cut
# into blocks, and each pair of blocks is compared on its own.
GROUP_LIMIT = 50_000

_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number.

    ASCII letters are lower-cased and words end at ASCII whitespace. A text
    shorter than a shingle is one shingle; one without words, or a null, has
    fingerprint zero.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)))
    if len(words) < shingle_words:
        shingles = iter([words])
    votes, total = np.zeros(BITS, np.int64), max(1, len(words) - shingle_words + 1)
    while chunk := [xxhash.xxh64_intdigest(b" ".join(s), 42)
                    for s in itertools.islice(shingles, _SHINGLES_AT_ONCE)]:
        bits = np.unpackbits(np.array(chunk, "<u8").view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str,
                 shingle_words: int) -> DataFrame:
    """``(id, fingerprint)`` of every row."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), hashed(text_col).alias("fingerprint"))


def _segment_masks(max_bits: int) -> list[int]:
    """One mask per segment, together covering all bits."""
    cuts = np.linspace(0, BITS, max_bits // 2 + 2).astype(int).tolist()
    return [(1 << high) - (1 << low) for low, high in itertools.pairwise(cuts)]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")


def _block_counts(prints: DataFrame, masks: list[int], group_limit: int) -> DataFrame:
    """``(bit, rest, blocks)`` of the keys with too many fingerprints for one task.

    Leaving out a bit merges two segment values, so only a key that holds a
    frequent segment value can be large.
    """
    values = F.array(*[F.col("fingerprint").bitwiseAND(_signed(m)) for m in masks])
    frequent = (prints.select(F.posexplode(values).alias("segment", "value"))
                .groupBy("segment", "value").count()
                .where(F.col("count") * 2 > group_limit))
    bits = F.array(*[F.array(*[F.lit(b) for b in range(BITS) if m >> b & 1]) for m in masks])
    without = F.col("value").bitwiseAND(
        F.bitwise_not(F.expr("shiftleft(cast(1 as bigint), bit)")))
    return (frequent.select("value", "count", F.explode(F.get(bits, "segment")).alias("bit"))
            .groupBy("bit", without.alias("rest")).agg(F.sum("count").alias("n"))
            .select("bit", "rest", F.ceil(2 * F.col("n") / group_limit).cast("int").alias("blocks")))


def _spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, np.ndarray]]:
    """Links that connect what is connected among ``members``, each found once.

    A found member leaves the search, so dense groups cost little more than
    one comparison each.
    """
    links, rest = [], members
    while len(rest) > 1:
        first, waiting, rest = rest[0], [rest[:1]], rest[1:]
        while waiting and len(rest):
            for x in waiting.pop():
                near = np.bitwise_count(rest ^ x) <= max_bits
                if near.any():
                    waiting.append(rest[near])
                    links.append((first, rest[near]))
                    rest = rest[~near]
    return links


def _compare_groups(max_bits: int):
    """A function for ``mapInArrow`` over rows sorted by key."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links_of(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(prints)])
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        left, right = [prints[pairs]], [prints[pairs + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            for first, found in _spanning_links(prints[start:start + size], max_bits):
                left.append(np.full(len(found), first))
                right.append(found)
        columns = [pa.array(np.concatenate(x).view(np.int64)) for x in (left, right)]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(i).to_numpy() for i in range(4)], axis=1)
            prints = batch.column(4).to_numpy().view(np.uint64)
            # The last key may go on in the next batch, so its rows wait.
            open_from = len(keys) - int((keys[::-1] != keys[-1]).any(axis=1).argmax())
            if (keys == keys[-1]).all():
                open_from = 0
            if held and (open_from or (held[-1][0][-1] != keys[-1]).any()):
                held.append((keys[:open_from], prints[:open_from]))
                yield links_of(*map(np.concatenate, zip(*held)))
                held = []
            elif open_from:
                yield links_of(keys[:open_from], prints[:open_from])
            held.append((keys[open_from:], prints[open_from:]))
        if held:
            yield links_of(*map(np.concatenate, zip(*held)))

    return run


def fingerprint_links(prints: DataFrame, max_bits: int,
                      group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits``.

    ``prints`` has distinct values in ``fingerprint``. Not every close pair is
    returned, but any two are joined by a path of links.
    """
    masks = _segment_masks(max_bits)
    of_bit = [next(m for m in masks if m >> b & 1) & ~(1 << b) for b in range(BITS)]
    variants = F.array(*[F.col("fingerprint").bitwiseAND(_signed(m)) for m in of_bit])
    indexed = prints.select("fingerprint", F.posexplode(variants).alias("bit", "rest"))
    blocks = maybe_broadcast(_block_counts(prints, masks, group_limit))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("long")
    other = F.explode(F.expr("sequence(0L, coalesce(blocks, 1) - 1L)"))
    keyed = (indexed.join(blocks, ["bit", "rest"], "left")
             .withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", other)
             .select(F.col("bit").cast("long"), "rest", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), "fingerprint"))
    return (keyed.repartition("bit", "rest", "low", "high")
            .sortWithinPartitions("bit", "rest", "low", "high")
            .mapInArrow(_compare_groups(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4,
                    group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``(id, fingerprint, component)`` of every row of ``docs``.

    ``component`` is the smallest id that can be reached over links, the own
    one included. Equal texts are one fingerprint from the start, so copies
    never multiply the work. Texts that are null, empty or blank have
    fingerprint zero and are linked like all others. A row with a null id joins its group
    without naming it. Other columns of ``docs`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    hashed = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    firsts = hashed.groupBy("fingerprint").agg(F.min("id").alias("first"))
    links = fingerprint_links(firsts.select("fingerprint"), max_bits, group_limit)
    roots = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    rooted = (firsts.join(roots, "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    named = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return hashed.join(rooted.join(named, "root").select("fingerprint", "component"),
                       "fingerprint", "left")
