"""Exact, gap-free ranks at any scale, without a single-task window.

A window over a whole table (or over one huge group) puts every row into one
task. Two ways around that live here.

``number_in_order`` numbers a table by a unique numeric column, such as the
line id. Cut points at approximate quantiles of that column, fixed as
literals in the plan, split the rows into pieces of bounded size. One small
aggregate counts the rows of each piece; those counts, one row per piece,
give each piece its offset, and a row's number is its piece's offset plus
its ``row_number`` within the piece. Every step is a pure function of the
row, so a lost executor recomputes exactly the same numbers, and nothing is
checkpointed.

``rank_within_groups`` ranks within groups by any order. The rows are
range-partitioned on ``(group, order)``, sorted within each partition and
tagged with ``monotonically_increasing_id``, whose value is consecutive
within a partition. That tagged table is checkpointed, so both passes read
the very same partitioning. A small table of ``(partition, group)`` counts
then gives every piece its offset within its group.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyscope.session import checkpoint_dir, maybe_broadcast

_PART_BITS = 33

# Rows per piece that ``number_in_order`` aims for: small enough for one
# task to sort in memory, large enough that the per-piece counts stay few
# (200,000 pieces for a trillion rows).
ROWS_PER_PIECE = 5_000_000

# Ids the driver looks at to cut few pieces, on average. A trillion rows need
# four million, 32 MB.
CUT_SAMPLE = 200_000


def _cut_points(df: DataFrame, order_col: str, n_rows: int) -> list[float]:
    """Strictly increasing cut points splitting ``order_col`` into pieces.

    They come from a sample of some twenty ids per piece and only set how even
    the pieces are.
    """
    spark = df.sparkSession
    parallelism = max(spark.sparkContext.defaultParallelism,
                      int(spark.conf.get("spark.sql.shuffle.partitions")))
    n_pieces = max(2 * parallelism, math.ceil(n_rows / ROWS_PER_PIECE))
    n_pieces = min(n_pieces, max(1, n_rows))
    share = min(1.0, max(CUT_SAMPLE, 20 * n_pieces) / max(1, n_rows))
    ids = df.select(order_col).sample(share, 0).toArrow().column(0)
    sample = np.sort(ids.to_numpy().astype(float))
    return np.unique(sample[np.arange(1, n_pieces) * len(sample) // n_pieces]).tolist() \
        if len(sample) else []


def number_in_order(df: DataFrame, order_col: str, out_col: str = "row_no",
                    start: int = 0,
                    cut_from: DataFrame | None = None) -> tuple[DataFrame, int]:
    """Number rows ``start, start + 1, ...`` in ``order_col`` order.

    ``order_col`` must be numeric, never null and unique. Returns the
    numbered rows and how many there are. Three small jobs run while
    planning: a count and a sample of ``order_col`` of
    ``cut_from`` (default ``df``), and the per-piece counts of ``df``; the
    numbered rows are then one shuffle by piece. The cut points only set how
    evenly the rows spread over pieces, never the numbers, so ``cut_from``
    may be any cheaper table holding about the same ids, such as the
    unfiltered id column of the input.
    """
    source = (cut_from if cut_from is not None else df).select(order_col)
    cuts = _cut_points(source, order_col, source.count())
    if cuts:
        splits = [-math.inf, *cuts, math.inf]
        pieces = Bucketizer(splits=splits, inputCol="_order", outputCol="_piece")
        tagged = pieces.transform(df.withColumn("_order", F.col(order_col).cast("double")))
        tagged = tagged.withColumn("_piece", F.col("_piece").cast("int")).drop("_order")
    else:
        tagged = df.withColumn("_piece", F.lit(0))
    counts = sorted(tuple(r) for r in tagged.groupBy("_piece").count().collect())
    offsets, running = [], start
    for piece, n in counts:
        offsets.append((piece, running))
        running += n
    # One row per piece: at most ``len(cuts) + 1`` rows, fixed above.
    offset_df = F.broadcast(df.sparkSession.createDataFrame(
        offsets, "_piece int, _offset bigint"))
    within = Window.partitionBy("_piece").orderBy(order_col)
    numbered = (tagged.withColumn("_pos", F.row_number().over(within))
                .join(offset_df, "_piece")
                .withColumn(out_col, F.col("_offset") + F.col("_pos") - F.lit(1))
                .drop("_piece", "_pos", "_offset"))
    return numbered, running - start


def rank_within_groups(df: DataFrame, order_cols: list[str | Column],
                       group_cols: list[str] | None = None,
                       rank_col: str = "rank", start: int = 1) -> DataFrame:
    """Add ``rank_col``: the row's position within its group, from ``start``.

    Rows are ordered by ``order_cols``; ties get distinct, arbitrary but
    stable ranks, so give a unique order for a fully determined result.
    ``group_cols`` may be empty for one rank over the whole table.
    """
    group_cols = list(group_cols or [])
    spark = df.sparkSession
    checkpoint_dir(spark)
    sort_cols = [F.col(c) for c in group_cols] + [
        F.col(c) if isinstance(c, str) else c for c in order_cols]
    tagged = (df.repartitionByRange(*sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_rid"), _PART_BITS)
    keys = ["_part"] + group_cols
    pieces = (tagged.withColumn("_part", part)
              .groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = pieces.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # Without groups there is one offset row per range partition, a bound
    # set by the partition count; with groups the size is checked first.
    small = F.broadcast(offsets) if not group_cols else maybe_broadcast(offsets)
    joined = tagged.withColumn("_part", part).join(small, keys)
    rank = F.col("_offset") + (F.col("_rid") - F.col("_first")) + F.lit(start)
    return joined.withColumn(rank_col, rank).drop(
        "_rid", "_part", "_first", "_offset")
