"""What stands before and after a line in its file.

A file may hold a large part of all lines, so no window spans one. Files are
worked on in pieces, and what one piece leaves behind is carried over to the
next by a small table with one row per piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyscope.functions import columns as C
from keyscope.functions import patterns as P
from keyscope.operators.keys import extract_keys, keyed_only
from keyscope.operators.numbering import rank_within_groups
from keyscope.operators.prefixjoin import prefix_join
from keyscope.session import maybe_broadcast

# Line ids are unique, so a range of this many ids holds no more lines.
IDS_PER_PIECE = 1_000_000


def carried(rows: DataFrame, value: Column, name: str, backward: bool = False) -> DataFrame:
    """Add ``name``: the last ``value`` in the file up to each row, nulls passed over.

    ``value`` must rise with ``line_id``. With ``backward`` it is the next value
    from the row on.
    """
    best, order = (F.min, F.desc) if backward else (F.max, F.asc)
    tagged = (rows.withColumn("_value", value)
              .withColumn("_piece", F.expr(f"line_id div {IDS_PER_PIECE}")))
    before = (Window.partitionBy("file_name").orderBy(order("_piece"))
              .rowsBetween(Window.unboundedPreceding, -1))
    left = (tagged.groupBy("file_name", "_piece").agg(best("_value").alias("_left"))
            .select("file_name", "_piece", best("_left").over(before).alias("_open")))
    so_far = (Window.partitionBy("file_name", "_piece").orderBy(order("line_id"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (tagged.withColumn("_own", best("_value").over(so_far))
            .join(maybe_broadcast(left, ("file_name",)), ["file_name", "_piece"])
            .withColumn(name, F.coalesce("_own", "_open"))
            .drop("_value", "_piece", "_own", "_open"))


def match_context(lines: DataFrame, prefix: str | None, n: int = 3) -> DataFrame:
    """Matching lines with up to ``n`` lines before and after them in their file.

    Columns: ``line_id, file_name, line, is_match, block_id``. Lines that are
    shown without a gap form a block, named by its first line.
    """
    if n < 0:
        raise ValueError("n must be zero or more")
    # Texts stay behind until it is clear which are shown.
    hit = F.coalesce(C.starts_with(F.nullif(C.raw_key("line"), F.lit("")), prefix), F.lit(False))
    rows = rank_within_groups(lines.select("file_name", "line_id", hit.alias("is_match")),
                              ["line_id"], ["file_name"], "place")
    place = F.when(F.col("is_match"), F.col("place"))
    near = carried(carried(rows, place, "last"), place, "next", backward=True)
    shown = near.where((F.col("place") - F.col("last") <= n)
                       | (F.col("next") - F.col("place") <= n))
    # Neighbours in a file stay as far apart when only shown lines are counted.
    counted = rank_within_groups(shown.select("file_name", "line_id", "is_match", "place"),
                                 ["line_id"], ["file_name"], "nth")
    blocked = counted.withColumn("block", F.col("place") - F.col("nth"))
    blocks = blocked.groupBy("file_name", "block").agg(F.min("line_id").alias("block_id"))
    found = (blocked.join(maybe_broadcast(blocks, ("file_name",)), ["file_name", "block"])
             .select("line_id", "is_match", "block_id"))
    return (lines.join(maybe_broadcast(found), "line_id")
            .select("line_id", "file_name", "line", "is_match", "block_id"))


def merge_by_time(lines: DataFrame) -> DataFrame:
    """``merged_no, line_id, file_name, line``: all files' lines in the order of time.

    A keyed line starts an event and takes the lines without a key that follow it
    in its file along. Times are compared as written, without the space between
    date and time. Lines of no event come first, and blank lines are left out.
    """
    kept = extract_keys(lines.select("file_name", "line_id", "line").where(~C.is_blank("line")))
    time = F.regexp_replace(F.regexp_extract("line", P.HEADER, 0), P.WS + "+", "")
    start = F.when(F.col("key").isNotNull(), F.struct("line_id", time.alias("time")))
    events = (carried(kept, start, "event")
              .select("event", "line_id", "file_name",
                      C.strip_trailing_whitespace("line").alias("line")))
    order = [F.asc_nulls_first("event.time"), F.col("event.line_id"), F.col("line_id")]
    ranked = rank_within_groups(events, order, rank_col="merged_no", start=0)
    return ranked.select("merged_no", "line_id", "file_name", "line")


def key_precursors(lines: DataFrame, prefixes: DataFrame, n: int = 20) -> DataFrame:
    """Keys among the ``n`` keyed lines before those under a prefix, in their file.

    Columns: ``prefix_no, key``; ``n_before``, the matching lines that have the
    key before them; ``n_matches``; and ``lift``, the share of such lines divided
    by the same share among all keyed lines.
    """
    rows = keyed_only(extract_keys(lines.select("file_name", "line_id", "line"))).drop("line")
    ranked = rank_within_groups(rows, ["line_id"], ["file_name"], "place", start=0)
    # A piece begins with the last lines of the one before, for their keys only.
    piece = F.floor(F.col("place") / IDS_PER_PIECE)
    overlap = F.array_distinct(F.array(piece, F.floor((F.col("place") + n) / IDS_PER_PIECE)))
    pieces = ranked.select("*", piece.alias("own"), F.explode(overlap).alias("piece"))
    before = (Window.partitionBy("file_name", "piece").orderBy("place").rowsBetween(-n, -1))
    led = (pieces.withColumn("lead_up", F.collect_set("key").over(before))
           .where("own = piece").select("key", "lead_up"))
    pairs = (led.select(F.col("key").alias("at"), F.explode_outer("lead_up").alias("key"))
             .groupBy("at", "key").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    found = pairs.where("key is not null")
    per_key = ranked.groupBy("key").agg(F.count(F.lit(1)).alias("n_lines"))
    matching = prefix_join(per_key.withColumnRenamed("key", "at"), "at", prefixes).checkpoint()
    totals = matching.groupBy("prefix_no").agg(F.sum("n_lines").alias("n_matches"))
    everywhere = found.groupBy("key").agg(F.sum("n").alias("n_anywhere"))
    n_all = per_key.agg(F.sum("n_lines")).first()[0] or 1
    lift = (F.col("n_before") / F.col("n_matches")) / (F.col("n_anywhere") / F.lit(n_all))
    return (found.join(maybe_broadcast(matching.select("at", "prefix_no"), ("at",)), "at")
            .groupBy("prefix_no", "key").agg(F.sum("n").alias("n_before"))
            .join(maybe_broadcast(totals), "prefix_no")
            .join(maybe_broadcast(everywhere, ("key",)), "key")
            .select("prefix_no", "key", "n_before", "n_matches", lift.alias("lift")))
