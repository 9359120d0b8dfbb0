"""Whole-workload operators: answer every prefix of a list in one job.

Counts are aggregated to one row per key first (a map-side partial
aggregate, so a key holding a third of all lines costs one row per task),
and only the distinct keys are joined to the prefixes. Operators that return
lines join the keyed lines to the workload directly, without a shuffle when
the workload is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyscope.functions import columns as C
from keyscope.operators.keys import extract_keys, keyed_only, with_computed_once
from keyscope.operators.numbering import rank_within_groups
from keyscope.operators.prefixjoin import prefix_join, prefix_lengths
from keyscope.operators.search import check_limit
from keyscope.session import fits_broadcast

FIRST_LINE_CHARS = 80


def keyed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keyed rows of raw lines: ``line_id, key, <line_col>``."""
    return keyed_only(extract_keys(lines, line_col)).select(
        "line_id", "key", line_col)


def _one_per_prefix(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``df``, which has no more rows than ``prefixes``, for broadcast if those are few."""
    return F.broadcast(df) if fits_broadcast(prefixes) else df


def search_many(lines: DataFrame, prefixes: DataFrame,
                line_col: str = "line") -> DataFrame:
    """Per prefix: ``prefix_no, prefix, n_matches, first_line``; zeros kept.

    A line counts under every prefix it matches; ``first_line`` is the first
    80 characters of the matching line with the smallest id. Only ids and
    counts are aggregated; the few lines shown are then fetched by their ids,
    which are unique.
    """
    per_key = keyed(lines, line_col).groupBy("key").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_id").alias("first_id"))
    hits = (prefix_join(per_key, "key", prefixes)
            .groupBy("prefix_no")
            .agg(F.sum("n_lines").alias("n_matches"),
                 F.min("first_id").alias("line_id")))
    shown = (lines.select("line_id", F.substring(line_col, 1, FIRST_LINE_CHARS).alias("first_line"))
             .join(_one_per_prefix(hits, prefixes), "line_id"))
    return (prefixes.select("prefix_no", "prefix")
            .join(shown, "prefix_no", "left")
            .select("prefix_no", "prefix",
                    F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"),
                    "first_line"))


def search_lines_many(lines: DataFrame, prefixes: DataFrame,
                      line_col: str = "line") -> DataFrame:
    """Every keyed line under every prefix it matches: ``prefix_no, line_id, line``."""
    return prefix_join(keyed(lines, line_col), "key", prefixes).select(
        "prefix_no", "line_id", line_col)


def match_counts(keyed_rows: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``prefix_no, n_matches`` for every prefix, zero when nothing matches."""
    per_key = keyed_rows.groupBy("key").agg(F.count(F.lit(1)).alias("n_lines"))
    return counts_from_keys(per_key, prefixes)


def counts_from_keys(per_key: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``prefix_no, n_matches`` from a ``key, n_lines`` table; zeros kept."""
    hits = (prefix_join(per_key.select("key", "n_lines"), "key", prefixes)
            .groupBy("prefix_no").agg(F.sum("n_lines").alias("n_matches")))
    return (prefixes.select("prefix_no").join(hits, "prefix_no", "left")
            .select("prefix_no",
                    F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches")))


def first_per_key(keyed_rows: DataFrame, limit: int,
                  line_col: str = "line") -> DataFrame:
    """The ``limit`` smallest-id rows of every key: ``key, line_id, line``.

    The first ``limit`` matches of any prefix are among the first ``limit``
    rows of the keys it matches, so only these rows need to meet the
    workload. The filter on ``row_number`` is planned as a group limit that
    runs inside each task before the shuffle, so a key holding a third of
    all lines moves at most ``limit`` rows per task.
    """
    by_id = Window.partitionBy("key").orderBy("line_id")
    return (keyed_rows.withColumn("_r", F.row_number().over(by_id))
            .filter(F.col("_r") <= limit).drop("_r"))


def first_matches_many(lines: DataFrame, prefixes: DataFrame, limit: int = 10,
                       line_col: str = "line") -> DataFrame:
    """Per prefix, the ``limit`` first matches by id with totals.

    Columns: ``prefix_no, rank, line_id, line, n_matches, n_hidden``. A prefix
    showing nothing gets one row with rank 0 and null line. Totals come from
    per-key counts; the shown rows from each key's first ``limit`` rows, so
    the prefix join never sees more than ``limit`` rows per key.
    """
    check_limit(limit)
    rows = keyed(lines, line_col)
    per_key = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n_lines"))
    return first_matches_of_keyed(rows, per_key, prefixes, limit, line_col)


def first_matches_of_keyed(rows: DataFrame, per_key: DataFrame, prefixes: DataFrame,
                           limit: int = 10, line_col: str = "line",
                           extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Per prefix, the ``limit`` first of already keyed rows by ``line_id``.

    ``rows`` holds ``line_id, key, <line_col>`` and ``extra_cols``;
    ``per_key`` holds ``key, n_lines`` for the same rows, such as the key
    table a saved index keeps. Columns: ``prefix_no, rank, line_id,
    <extra_cols>, <line_col>, n_matches, n_hidden``.
    """
    check_limit(limit)
    out_cols = ["line_id", *extra_cols, line_col]
    totals = counts_from_keys(per_key, prefixes)
    by_id = Window.partitionBy("prefix_no").orderBy("line_id")
    heads = first_per_key(rows, limit, line_col) if limit > 0 else rows.limit(0)
    shown = (prefix_join(heads, "key", prefixes)
             .withColumn("rank", F.row_number().over(by_id))
             .filter(F.col("rank") <= limit)
             .select("prefix_no", F.col("rank").cast("int").alias("rank"), *out_cols))
    types = {c: rows.schema[c].dataType for c in out_cols}
    n_shown = F.least(F.col("n_matches"), F.lit(limit))
    empty = totals.filter(n_shown == 0).select(
        "prefix_no", F.lit(0).alias("rank"),
        *[F.lit(None).cast(types[c]).alias(c) for c in out_cols])
    return (shown.unionByName(empty)
            .join(_one_per_prefix(totals, prefixes), "prefix_no")
            .select("prefix_no", "rank", *out_cols, "n_matches",
                    (F.col("n_matches") - n_shown).alias("n_hidden")))


def top_keys_many(lines: DataFrame, prefixes: DataFrame, k: int = 5,
                  line_col: str = "line") -> DataFrame:
    """Per prefix, the ``k`` keys with the most lines beneath it.

    Columns: ``prefix_no, rank, key, n_lines``; ties go to the smaller key
    in code-point order, and a prefix matching no key has no rows. Lines are
    counted per key first (map-side), and the ranking filter is planned as a
    group limit inside each task before the shuffle, so a prefix matching
    every key still moves at most ``k`` rows per task.
    """
    check_limit(k)
    per_key = keyed(lines, line_col).groupBy("key").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"))
    by_volume = Window.partitionBy("prefix_no").orderBy(F.col("n_lines").desc(), "key")
    return (prefix_join(per_key, "key", prefixes)
            .withColumn("rank", F.row_number().over(by_volume))
            .filter(F.col("rank") <= k)
            .select("prefix_no", F.col("rank").cast("int").alias("rank"), "key", "n_lines"))


def autocomplete_many(lines: DataFrame, prefixes: DataFrame,
                      line_col: str = "line") -> DataFrame:
    """Per prefix, its sorted distinct completions: ``prefix_no, rank, key``."""
    keys = keyed(lines, line_col).select("key").distinct()
    pairs = prefix_join(keys, "key", prefixes)
    ranked = rank_within_groups(pairs, ["key"], ["prefix_no"], "rank")
    return ranked.select("prefix_no", F.col("rank").cast("int").alias("rank"), "key")


def prefix_exists(lines: DataFrame, prefixes: DataFrame,
                  line_col: str = "line") -> DataFrame:
    """Per prefix: whether any key starts with it; '' always exists."""
    keys = keyed(lines, line_col).select("key").distinct()
    found = prefix_join(keys, "key", prefixes).select("prefix_no").distinct()
    found = found.withColumn("_hit", F.lit(True))
    return (prefixes.select("prefix_no", "prefix")
            .join(found, "prefix_no", "left")
            .select("prefix_no", "prefix",
                    (F.coalesce("_hit", F.lit(False))
                     | F.coalesce(F.col("prefix") == "", F.lit(False))).alias("exists")))


def scan_split(lines: DataFrame, line_col: str = "line",
               extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Lines that start with a header and whitespace, split for scanning.

    Adds ``_gap`` (the whitespace run after the header) and ``_rest`` (the
    text after it). The header regex runs once per line.
    """
    tail = with_computed_once(lines.select("line_id", line_col, *extra_cols), "_tail",
                              C.after_header(line_col))
    tail = tail.filter(C.header_matched(line_col, F.col("_tail")))
    gapped = with_computed_once(tail, "_gap", C.leading_gap(F.col("_tail")))
    return (gapped.filter(F.length("_gap") > 0)
            .select("line_id", line_col, *extra_cols, "_gap",
                    C.rest_after(F.col("_tail"), F.col("_gap")).alias("_rest")))


def _scan_matches(lines: DataFrame, prefixes: DataFrame, line_col: str) -> DataFrame:
    """Scan matches of every prefix: ``prefix_no, line_id, <line_col>, indexed``.

    Each line is split once into the whitespace run after its header (the
    gap) and the text after it (the rest). A prefix is split the same way;
    its non-whitespace remainder joins against the start of the rest, and its
    leading whitespace is then checked against the gap.

    ``indexed`` says whether the line's own key starts with the prefix, too. A
    key is the beginning of the rest, so the index never finds a line that the
    scan misses. Lines meet the workload where they are read; only a workload
    too large to broadcast makes them cross a shuffle.
    """
    lead, body = C.split_prefix("prefix")
    work = prefixes.select("prefix_no", "prefix", lead.alias("_lead"), body.alias("_body"))
    longest = max(prefix_lengths(work, "_body"), default=0)
    keyed_rows = extract_keys(lines.select("line_id", line_col), line_col, "_key")
    split = scan_split(keyed_rows, line_col, ("_key",))
    # No more of a line than the longest prefix is compared.
    headed = with_computed_once(split, "_head", F.substring("_rest", 1, longest)).drop("_rest")
    pairs = prefix_join(headed, "_head", work, prefix_col="_body",
                        prefix_keep=("prefix_no", "prefix", "_lead", "_body"))
    ok = C.scan_match_columns(F.col("_gap"), F.col("_head"), F.col("_lead"), F.col("_body"))
    indexed = F.coalesce(C.starts_with("_key", F.col("prefix")), F.lit(False))
    return pairs.filter(ok).select("prefix_no", "line_id", line_col, indexed.alias("indexed"))


def reconcile_index(lines: DataFrame, prefixes: DataFrame,
                    line_col: str = "line") -> DataFrame:
    """Per prefix: index and scan match counts and whether they agree.

    Both counts come from one pass over the lines, whatever the number of
    prefixes, and are summed up before the shuffle. Disagreements are reported,
    never raised.
    """
    hits = (_scan_matches(lines, prefixes, line_col).groupBy("prefix_no")
            .agg(F.count_if("indexed").alias("n_index"), F.count(F.lit(1)).alias("n_scan")))
    counts = [F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_index", "n_scan")]
    return (prefixes.select("prefix_no", "prefix").join(hits, "prefix_no", "left")
            .select("prefix_no", "prefix", *counts)
            .withColumn("agree", F.col("n_index") == F.col("n_scan")))


def reconcile_counts(per_key: DataFrame, lines: DataFrame, prefixes: DataFrame,
                     line_col: str = "line") -> DataFrame:
    """As ``reconcile_index``, for an index that was built before.

    ``per_key`` is the ``key, n_lines`` table of that index. The scan reads
    ``lines`` on its own, so lines that the index lost or kept too long show up.
    """
    n_scan = (_scan_matches(lines, prefixes, line_col).groupBy("prefix_no")
              .agg(F.count(F.lit(1)).alias("n_scan")))
    return (prefixes.select("prefix_no", "prefix")
            .join(counts_from_keys(per_key, prefixes), "prefix_no")
            .join(n_scan, "prefix_no", "left")
            .select("prefix_no", "prefix", F.col("n_matches").alias("n_index"),
                    F.coalesce("n_scan", F.lit(0)).cast("bigint").alias("n_scan"))
            .withColumn("agree", F.col("n_index") == F.col("n_scan")))


def index_scan_diff(lines: DataFrame, prefixes: DataFrame,
                    line_col: str = "line") -> DataFrame:
    """Lines found by exactly one of index and scan, per prefix.

    Columns: ``prefix_no, line_id, line, side``. The index never finds more than
    the scan, so ``side`` is always 'scan'. One pass over the lines answers all
    prefixes.
    """
    return (_scan_matches(lines, prefixes, line_col).where(~F.col("indexed"))
            .select("prefix_no", "line_id", line_col, F.lit("scan").alias("side")))
