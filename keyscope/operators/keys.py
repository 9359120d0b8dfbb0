"""Keying operators: attach keys to lines, keep or quarantine lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyscope.functions import columns as C

KeyRule = Callable[[Column], Column]


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated exactly once per row.

    The optimizer would otherwise copy an aliased expression into every
    filter and projection that uses it, which runs a regex several times per
    row. A column produced by a generator cannot be copied, so the value is
    made by exploding a one-element array; the step stays inside whole-stage
    code generation.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def extract_keys(lines: DataFrame, line_col: str = "line",
                 key_col: str = "key") -> DataFrame:
    """Add the key after each line's leading timestamp (null when none)."""
    raw = with_computed_once(lines, "_key_raw", C.raw_key(line_col))
    return raw.withColumn(key_col, F.nullif(F.col("_key_raw"), F.lit(""))).drop("_key_raw")


def extract_keys_with(lines: DataFrame, rule: KeyRule, line_col: str = "line",
                      key_col: str = "key") -> DataFrame:
    """Add a key made by a caller's rule instead of the timestamp rule.

    ``rule`` goes from Column to Column, so it stays on the JVM. An empty
    result becomes null, so the line is unkeyed.
    """
    raw = with_computed_once(lines, "_key_raw", rule(F.col(line_col)))
    return raw.withColumn(key_col, F.nullif(F.col("_key_raw"), F.lit(""))).drop("_key_raw")


def python_key_rule(function: Callable[[str], str | None]) -> KeyRule:
    """A key rule from a plain Python function of one line.

    It runs as an Arrow-batched UDF; errors that it raises propagate.
    """
    return F.udf(function, "string", useArrow=True)


def keyed_only(keyed: DataFrame, key_col: str = "key") -> DataFrame:
    """Drop rows whose key is null or empty; ids are left untouched."""
    return keyed.filter(F.length(key_col) > 0)


def keyed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows that carry a key: ``line_id, key, line`` with the line as stored."""
    return keyed_only(extract_keys(lines, line_col)).select(
        "line_id", "key", line_col)


def unkeyed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows that indexing skips: ``line_id, line, blank``.

    ``blank`` tells empty or whitespace-only lines from lines that have text
    but no recognisable timestamp and key.
    """
    return (lines
            .filter(C.raw_key(line_col) == "")
            .select("line_id", line_col, C.is_blank(line_col).alias("blank")))


def clean_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop blank lines and strip trailing whitespace; leading stays."""
    return (lines
            .filter(~C.is_blank(line_col))
            .withColumn(line_col, C.strip_trailing_whitespace(line_col)))
