"""The key namespace: per-key counts, listings, prefix trees and statistics.

Line-level work is reduced to one row per distinct key first (a partial
aggregate before the shuffle), and only distinct keys are expanded into
their prefixes, since a row per prefix multiplies the data by key length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyscope.operators.numbering import rank_within_groups
from keyscope.operators.rows import side_by_side

# Relative standard deviation of the distinct-count sketches.
SKETCH_RSD = 0.01

# Mergeable sketches have 2 to this power buckets, for errors below 1% mostly.
SKETCH_LOG_BUCKETS = 14


def key_counts(keyed_rows: DataFrame) -> DataFrame:
    """``key, n_lines``: the number of keyed rows under each key."""
    return (keyed_rows.filter(F.length("key") > 0).groupBy("key")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_lines")))


def list_keys(keys: DataFrame) -> DataFrame:
    """``rank, key``: distinct keys in code-point order, from rank 1."""
    distinct = keys.select("key").filter(F.col("key").isNotNull()).distinct()
    ranked = rank_within_groups(distinct, ["key"], [], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "key")


def autocomplete(keys: DataFrame, prefix: str | None) -> DataFrame:
    """``rank, key``: distinct keys starting with ``prefix``, sorted."""
    if prefix is None:
        return list_keys(keys.limit(0))
    return list_keys(keys.filter(F.col("key").startswith(prefix)))


def key_prefixes(keys: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Expand each non-empty key into its non-empty leading substrings.

    Returns ``prefix, depth, key`` plus ``extra`` columns; ``depth`` is the
    prefix length in code points.
    """
    nonempty = keys.filter(F.length("key") > 0)
    return (nonempty
            .withColumn("depth", F.explode(F.sequence(F.lit(1), F.length("key"))))
            .select(F.substring("key", 1, F.col("depth")).alias("prefix"),
                    F.col("depth").cast("int").alias("depth"), "key", *extra))


def prefix_node_count(keys: DataFrame) -> DataFrame:
    """One row, ``prefix_nodes``: 1 for the root plus distinct prefixes."""
    distinct = keys.select("key").filter(F.length("key") > 0).distinct()
    return key_prefixes(distinct).agg(
        (F.count_distinct("prefix") + 1).cast("bigint").alias("prefix_nodes"))


def key_cardinality(keyed_rows: DataFrame) -> DataFrame:
    """One row: ``n_keys`` distinct keys and ``prefix_nodes``."""
    distinct = keyed_rows.select("key").filter(F.length("key") > 0).distinct()
    n_keys = distinct.agg(F.count(F.lit(1)).cast("bigint").alias("n_keys"))
    return side_by_side(n_keys, prefix_node_count(distinct))


def approx_key_cardinality(keyed_rows: DataFrame,
                           rsd: float = SKETCH_RSD) -> DataFrame:
    """Sketch estimates of distinct keys and prefix nodes.

    Lines are reduced to distinct keys first, and one pass over the prefixes
    of those fills both HyperLogLog++ sketches. With the default relative
    standard deviation of 1%, an estimate off by 5% is a five-sigma event.
    """
    return key_prefixes(keyed_rows.select("key").distinct()).agg(
        F.approx_count_distinct("key", rsd).cast("bigint").alias("n_keys_est"),
        (F.approx_count_distinct("prefix", rsd) + 1).cast("bigint").alias("prefix_nodes_est"))


def key_sketches(keys: DataFrame) -> DataFrame:
    """One row of mergeable sketches: the distinct ``keys`` and their ``prefixes``."""
    return key_prefixes(keys.select("key")).agg(
        F.hll_sketch_agg("key", SKETCH_LOG_BUCKETS).alias("keys"),
        F.hll_sketch_agg("prefix", SKETCH_LOG_BUCKETS).alias("prefixes"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """The sketches of all rows as one."""
    return sketches.agg(F.hll_union_agg("keys").alias("keys"),
                        F.hll_union_agg("prefixes").alias("prefixes"))


def sketched_cardinality(sketches: DataFrame) -> DataFrame:
    """``n_keys_est, prefix_nodes_est`` of merged sketches; the root is a node, too."""
    return sketches.select(F.hll_sketch_estimate("keys").alias("n_keys_est"),
                           (F.hll_sketch_estimate("prefixes") + 1).alias("prefix_nodes_est"))


def index_stats(lines_with_keys: DataFrame) -> DataFrame:
    """One row: ``total_lines``, ``indexed_lines``, ``prefix_nodes``.

    ``lines_with_keys`` holds every line seen, with a null key for lines
    that had none; ``indexed_lines`` counts lines, not distinct keys. Lines are
    counted per key, and one pass over the prefixes of the keys gives all three
    figures: a key's lines count at its first prefix, or where it has none.
    """
    per_key = lines_with_keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    ends = F.when(F.length("key") > 0, F.sequence(F.lit(1), F.length("key")))
    nodes = per_key.select("key", "n", F.explode_outer(ends).alias("end"))
    indexed = F.sum(F.when(F.col("end") == 1, F.col("n")))
    total = F.sum(F.when(F.coalesce("end", F.lit(1)) == 1, F.col("n")))
    prefix = F.when(F.col("end").isNotNull(), F.substring("key", F.lit(1), F.col("end")))
    return nodes.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("total_lines"),
                     F.coalesce(indexed, F.lit(0)).cast("bigint").alias("indexed_lines"),
                     (F.count_distinct(prefix) + 1).cast("bigint").alias("prefix_nodes"))


def prefix_rollup(keyed_rows: DataFrame) -> DataFrame:
    """``prefix, depth, n_lines, is_key`` for every non-empty key prefix.

    Per-key line counts are summed over the prefixes of each distinct key,
    which is exact because every line has one key.
    """
    per_key = key_counts(keyed_rows)
    return (key_prefixes(per_key, ("n_lines",))
            .groupBy("prefix", "depth")
            .agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
                 F.bool_or(F.col("depth") == F.length("key")).alias("is_key")))


def prefix_children(keyed_rows: DataFrame, prefix: str) -> DataFrame:
    """The one-character extensions of ``prefix`` that lead to some key.

    Columns: ``child, next_char, n_lines, is_key``.
    """
    width = len(prefix) + 1
    under = key_counts(keyed_rows.filter(F.col("key").startswith(prefix)))
    under = under.filter(F.length("key") >= width)
    return (under.withColumn("child", F.substring("key", 1, width))
            .groupBy("child")
            .agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
                 F.bool_or(F.length("key") == width).alias("is_key"))
            .select("child", F.substring("child", width, 1).alias("next_char"),
                    "n_lines", "is_key"))


def prefix_hierarchy(keyed_rows: DataFrame) -> DataFrame:
    """The prefix tree as a parent-child table in depth-first order.

    Columns: ``prefix, parent, last_char, depth, is_key, n_lines,
    sibling_rank, is_last_sibling, preorder_rank``. Depth-first pre-order
    with children by code point is exactly code-point order of the prefix,
    so no recursion is needed. Sibling groups are bounded by the number of
    distinct characters; the pre-order rank runs over all nodes and uses the
    partitioned ranking.
    """
    nodes = prefix_rollup(keyed_rows)
    nodes = nodes.select(
        "prefix",
        F.substring("prefix", 1, F.col("depth") - 1).alias("parent"),
        F.substring("prefix", F.col("depth"), 1).alias("last_char"),
        "depth", "is_key", "n_lines")
    siblings = Window.partitionBy("parent").orderBy("last_char")
    siblings_all = Window.partitionBy("parent")
    nodes = (nodes
             .withColumn("sibling_rank", F.row_number().over(siblings).cast("int"))
             .withColumn("is_last_sibling",
                         F.col("sibling_rank") == F.count(F.lit(1)).over(siblings_all)))
    ranked = rank_within_groups(nodes, ["prefix"], [], "preorder_rank")
    return ranked.select(
        "prefix", "parent", "last_char", "depth", "is_key", "n_lines",
        "sibling_rank", "is_last_sibling",
        F.col("preorder_rank").cast("bigint").alias("preorder_rank"))
