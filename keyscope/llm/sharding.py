"""Stable assignment of records to weighted shards by rendezvous hashing.

Every shard draws a pseudo-random score for every record key, and the record
goes to the shard with the best score. The draw of one shard never depends on
the others, so adding a shard moves only the records that the new shard wins,
and removing one moves only its own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyscope.operators.numbering import rank_within_groups

# Hashes become fractions of 2^53, which doubles hold exactly.
_FRACTION_BITS = 53


def shard_of(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard that ``key`` goes to, among ``{shard: weight}``.

    A shard gets a share of the keys in proportion to its weight; a weight of
    zero gets none. Null keys count as one more key value, so they share a
    shard. Equal scores go to the lower shard number.
    """
    live = {shard: float(w) for shard, w in weights.items() if w > 0}
    if not live:
        raise ValueError("at least one shard needs a weight above zero")
    scores = []
    for shard in sorted(live):
        drawn = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 64 - _FRACTION_BITS)
        uniform = (drawn + F.lit(0.5)) / F.lit(float(1 << _FRACTION_BITS))
        scores.append(F.struct((-F.ln(uniform) / F.lit(live[shard])).alias("score"),
                               F.lit(shard).alias("shard")))
    best = F.least(*scores) if len(scores) > 1 else scores[0]
    return best.getField("shard")


def assign_shards(docs: DataFrame, weights: Mapping[int, float],
                  id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the gap-free place in the shard.

    Slots start at 0 and follow a hash of the id, so that neighbours in the
    input are spread over a shard. Rows that repeat an id share its shard and
    have slots of their own. Existing columns named ``shard`` or ``slot`` are
    replaced.
    """
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    placed = docs.select(F.struct(*names).alias("row"), F.col(id_col).alias("id"),
                         shard_of(F.col(id_col), weights).alias("shard"))
    return rank_within_groups(placed, [F.xxhash64("id"), F.col("id")], ["shard"],
                              rank_col="slot", start=0).select("row.*", "shard", "slot")


def write_shards(docs: DataFrame, weights: Mapping[int, float], path: str,
                 id_col: str = "doc_id") -> None:
    """Write ``docs`` as Parquet, one ``shard=N`` folder per shard, in slot order."""
    placed = assign_shards(docs, weights, id_col)
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
