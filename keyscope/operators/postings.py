"""Indexes built from arbitrary ``(key, line_id)`` postings.

Postings are a set: a pair is stored once however often it arrives, one id
may sit under many keys, and an id posted under the empty key is stored
nowhere (the empty key is still a key). Pairs with a null key or id are
dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyscope.operators.keyspace import key_prefixes, prefix_node_count
from keyscope.operators.numbering import rank_within_groups
from keyscope.operators.rows import side_by_side
from keyscope.session import fits_broadcast, maybe_broadcast

# Rows of one id that a task sorts when ids are counted per prefix.
ROWS_PER_ID = 1_000_000


def clean_postings(postings: DataFrame) -> DataFrame:
    """Drop pairs with a null key or id; repeats are kept for the caller."""
    return postings.filter(F.col("key").isNotNull() & F.col("line_id").isNotNull())


def distinct_pairs(postings: DataFrame) -> DataFrame:
    """The set of ``(key, line_id)`` pairs."""
    return clean_postings(postings).select("key", "line_id").distinct()


def _id_rows(postings: DataFrame, prefix: str | None) -> DataFrame:
    rows = clean_postings(postings).filter(F.length("key") > 0)
    if prefix is None:
        return rows.limit(0)
    return rows.filter(F.col("key").startswith(prefix))


def search_ids(postings: DataFrame, prefix: str | None) -> DataFrame:
    """``line_id``: distinct ids under any non-empty key starting with ``prefix``."""
    return _id_rows(postings, prefix).select("line_id").distinct()


def count_ids(postings: DataFrame, prefix: str | None) -> DataFrame:
    """One row, ``n_ids``: how many distinct ids ``search_ids`` finds."""
    return _id_rows(postings, prefix).agg(
        F.count_distinct("line_id").cast("bigint").alias("n_ids"))


def fetch_lines(postings: DataFrame, lines: DataFrame, prefix: str | None,
                line_col: str = "line") -> DataFrame:
    """``line_id, line``: matching ids resolved against ``lines``.

    Ids that have no line are dropped by the semi-join; an id matched under
    several keys appears once.
    """
    ids = search_ids(postings, prefix)
    return lines.select("line_id", line_col).join(ids, "line_id", "left_semi")


def new_pairs(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Pairs of ``batch`` that ``existing`` does not hold yet, once each.

    A batch is usually small next to the stored index. When it passes the
    size check, the stored pairs are semi-joined against the broadcast
    batch, so the index is streamed once without a shuffle, and only the
    few pairs found there are taken away from the batch. A batch too large
    to broadcast is anti-joined against the index by a shuffle join.
    """
    pairs = distinct_pairs(batch)
    stored = existing.select("key", "line_id")
    if not fits_broadcast(pairs, ("key",)):
        return pairs.join(stored, ["key", "line_id"], "left_anti")
    held = stored.join(F.broadcast(pairs), ["key", "line_id"], "left_semi")
    return pairs.join(held, ["key", "line_id"], "left_anti")


def add_postings(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """The set union of an index and a batch of postings."""
    return existing.select("key", "line_id").unionByName(new_pairs(existing, batch))


def list_posting_keys(postings: DataFrame) -> DataFrame:
    """``rank, key``: distinct posted keys, '' included, in code-point order."""
    keys = clean_postings(postings).select("key").distinct()
    ranked = rank_within_groups(keys, ["key"], [], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "key")


def posting_key_stats(postings: DataFrame) -> DataFrame:
    """One row: ``n_keys`` (with ''), ``prefix_nodes`` and ``n_ids``."""
    pairs = clean_postings(postings)
    keys = pairs.select("key").distinct()
    n_keys = keys.agg(F.count(F.lit(1)).cast("bigint").alias("n_keys"))
    n_ids = pairs.filter(F.length("key") > 0).agg(
        F.count_distinct("line_id").cast("bigint").alias("n_ids"))
    return (side_by_side(n_keys, prefix_node_count(keys), n_ids)
            .select("n_keys", "prefix_nodes", "n_ids"))


def _shared_beginning(a: str, b: str) -> Column:
    """The characters that two columns have in common from the start on."""
    same = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y))
    apart = F.array_position(same, F.lit(False))
    return F.when(apart > 0, F.substring(a, F.lit(1), apart - 1)).otherwise(F.col(a))


def posting_prefix_rollup(postings: DataFrame, rows_per_id: int = ROWS_PER_ID) -> DataFrame:
    """``prefix, depth, n_ids, is_key`` for every non-empty prefix of a key.

    ``n_ids`` counts each id once even when it sits under several keys that
    share the prefix. No pair is expanded into its prefixes for that. An id's
    keys that share a prefix are neighbours in key order, so the distinct ids
    under it are its rows less the neighbours that both have it. Rows are
    therefore counted per key, neighbours per beginning that they share, and
    only these counts are expanded. A repeated pair shares its whole key with
    itself and cancels out.

    Ids with more than ``rows_per_id`` rows, which one task would have to sort,
    are few. Their distinct ``(prefix, line_id)`` are counted instead.
    """
    rows = clean_postings(postings).filter(F.length("key") > 0).select("key", "line_id")
    crowded = maybe_broadcast(rows.groupBy("line_id").agg(F.count(F.lit(1)).alias("n"))
                              .filter(F.col("n") > rows_per_id).select("line_id"))
    before = F.lag("key").over(Window.partitionBy("line_id").orderBy("key"))
    steps = (rows.join(crowded, "line_id", "left_anti").withColumn("before", before)
             .groupBy("key", "before").agg(F.count(F.lit(1)).alias("n")))
    counted = F.struct("key", "n", F.lit(True).alias("posted"))
    shared = F.struct(_shared_beginning("key", "before").alias("key"), (-F.col("n")).alias("n"),
                      F.lit(False).alias("posted"))
    per_key = (steps.select(F.explode(F.when(F.col("before").isNull(), F.array(counted))
                                      .otherwise(F.array(counted, shared))).alias("step"))
               .groupBy("step.key").agg(F.sum("step.n").alias("n"),
                                        F.bool_or("step.posted").alias("posted")))
    is_key = F.col("depth") == F.length("key")
    usual = key_prefixes(per_key, ("n", "posted")).select(
        "prefix", "depth", "n", (is_key & F.col("posted")).alias("is_key"))
    rest = (key_prefixes(rows.join(crowded, "line_id", "left_semi"), ("line_id",))
            .groupBy("prefix", "depth", "line_id").agg(F.bool_or(is_key).alias("is_key"))
            .select("prefix", "depth", F.lit(1).cast("bigint").alias("n"), "is_key"))
    return (usual.unionByName(rest).groupBy("prefix", "depth")
            .agg(F.sum("n").alias("n_ids"), F.bool_or("is_key").alias("is_key")))
