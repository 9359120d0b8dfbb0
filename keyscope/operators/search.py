"""Single-prefix searches over keyed lines and raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyscope.functions import columns as C
from keyscope.operators.keys import extract_keys


def _check_prefix(prefix: str | None) -> None:
    if prefix is not None and not isinstance(prefix, str):
        raise TypeError("prefix must be a string or None")


def prefix_filter(df: DataFrame, prefix: str | None,
                  key_col: str = "key") -> DataFrame:
    """Rows whose key starts with ``prefix``; null keys never match.

    On a stored, key-sorted index the predicate reaches the Parquet reader as
    a ``StringStartsWith`` filter and skips row groups by their statistics.
    """
    _check_prefix(prefix)
    if prefix is None:
        return df.limit(0)
    return df.filter(C.starts_with(key_col, prefix) & (F.length(key_col) > 0))


def search_lines(lines: DataFrame, prefix: str | None,
                 line_col: str = "line") -> DataFrame:
    """Keyed lines whose key starts with ``prefix``: ``line_id, line``.

    ``line_id`` gives the order. A cheap substring test runs before the key
    regex, since a key that starts with the prefix makes the line contain it.
    """
    _check_prefix(prefix)
    if prefix is None:
        return lines.select("line_id", line_col).limit(0)
    narrowed = lines.filter(F.instr(F.col(line_col), prefix) > 0) if prefix else lines
    keyed = extract_keys(narrowed, line_col)
    return prefix_filter(keyed, prefix).select("line_id", line_col)


def scan_lines(lines: DataFrame, prefix: str | None,
               line_col: str = "line") -> DataFrame:
    """Index-free search: lines reading ``header, whitespace+, prefix``.

    The prefix may start inside the whitespace after the header and may run
    past the key into padding and message text, so it can match lines the
    key index does not.
    """
    _check_prefix(prefix)
    if prefix is None:
        return lines.select("line_id", line_col).limit(0)
    line = F.col(line_col)
    cond = line.rlike(C.scan_line_pattern(prefix))
    if prefix:
        cond = (F.instr(line, prefix) > 0) & cond
    return lines.filter(cond).select("line_id", line_col)


def count_matches(lines: DataFrame, prefix: str | None,
                  line_col: str = "line") -> DataFrame:
    """One row, ``n_matches``: keyed lines whose key starts with ``prefix``."""
    return search_lines(lines, prefix, line_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_matches"))


def check_limit(limit: int) -> int:
    """Reject a negative or non-integer display limit."""
    if isinstance(limit, bool) or not isinstance(limit, int):
        raise TypeError("limit must be an integer")
    if limit < 0:
        raise ValueError(f"limit must be zero or more, got {limit}")
    return limit


def first_rows(matches: DataFrame, limit: int, order_col: str,
               out_cols: list[str]) -> DataFrame:
    """The ``limit`` first matches by ``order_col`` with totals.

    Returns ``rank, <out_cols>, n_matches, n_hidden``. When nothing is shown
    (no match, or limit 0) there is one row with rank 0 and null values.
    The first rows come from a top-k (``TakeOrderedAndProject``), so the
    full match set is never sorted; the total is a separate count.
    """
    check_limit(limit)
    total = matches.agg(F.count(F.lit(1)).cast("bigint").alias("n_matches"))
    n_shown = F.least(F.col("n_matches"), F.lit(limit))
    shown = (matches.orderBy(order_col).limit(limit)
             .withColumn("rank", F.row_number().over(Window.orderBy(order_col)))
             .select(F.col("rank").cast("int").alias("rank"), *out_cols))
    types = {c: matches.schema[c].dataType for c in out_cols}
    placeholder = total.filter(n_shown == 0).select(
        F.lit(0).alias("rank"), *[F.lit(None).cast(types[c]).alias(c) for c in out_cols])
    rows = shown.unionByName(placeholder).withColumn("_one", F.lit(1))
    totals = F.broadcast(total.withColumn("_one", F.lit(1)))
    return rows.join(totals, "_one").select(
        "rank", *out_cols, "n_matches",
        (F.col("n_matches") - n_shown).alias("n_hidden"))


def first_matches(lines: DataFrame, prefix: str | None, limit: int = 10,
                  line_col: str = "line") -> DataFrame:
    """First ``limit`` matching lines by id, the total and how many were left out.

    Columns: ``rank, line_id, line, n_matches, n_hidden``.
    """
    check_limit(limit)
    matches = search_lines(lines, prefix, line_col)
    return first_rows(matches, limit, "line_id", ["line_id", line_col])
