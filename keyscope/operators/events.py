"""Log lines as events: stack traces joined, messages by pattern, volume by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyscope.functions import columns as C
from keyscope.functions import patterns as P
from keyscope.operators.keys import extract_keys, keyed_only
from keyscope.operators.prefixjoin import prefix_join
from keyscope.operators.reading_order import carried


def join_events(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, key, n_lines, text``: each keyed line with what follows it.

    Within a file, lines without a key belong to the last keyed line before
    them; those before the first one are left out, and so are blank lines.
    """
    kept = extract_keys(lines.select("file_name", "line_id", "line").where(~C.is_blank("line")))
    event = F.when(F.col("key").isNotNull(), F.col("line_id"))
    in_order = F.array_sort(F.collect_list(F.struct(
        "line_id", C.strip_trailing_whitespace("line").alias("line"))))
    return (carried(kept, event, "event").where("event is not null").groupBy("event", "file_name")
            .agg(F.max("key").alias("key"), F.count(F.lit(1)).alias("n_lines"),
                 F.array_join(F.transform(in_order, lambda x: x["line"]), "\n").alias("text"))
            .select(F.col("event").alias("line_id"), "file_name", "key", "n_lines", "text"))


def _pattern() -> Column:
    """What follows a line's key, with every run of digits as '#'."""
    message = F.trim(F.regexp_replace("line", P.KEY_PATTERN, ""), F.lit(P.WHITESPACE_CHARS))
    return F.regexp_replace(message, P.DIGIT + "+", "#").alias("pattern")


def message_patterns(lines: DataFrame) -> DataFrame:
    """``key, pattern, n_lines, first_line_id``: messages per key, numbers masked.

    A message is what follows the key. Every run of digits in it becomes '#'.
    """
    return (keyed_only(extract_keys(lines.select("line_id", "line"))).groupBy("key", _pattern())
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_id").alias("first_line_id")))


def pattern_changes(lines: DataFrame, since: str) -> DataFrame:
    """``key, pattern, change, n_lines, line_id``: messages that began or ended at a moment.

    ``change`` is 'new' for patterns that were only written from ``since`` on, and
    'gone' for those that were only written before; others are left out.
    ``line_id`` names the new pattern's first line, or the last one of a gone
    pattern. Times are compared as text, as in '2024-01-18 09:30'.
    """
    late = C.written_time("line") >= since
    return (keyed_only(extract_keys(lines.select("line_id", "line"))).groupBy("key", _pattern())
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(late).alias("n_late"),
                 F.min("line_id").alias("first"), F.max("line_id").alias("last"))
            .where("n_late = 0 or n_late = n_lines")
            .select("key", "pattern",
                    F.when(F.col("n_late") > 0, "new").otherwise("gone").alias("change"), "n_lines",
                    F.when(F.col("n_late") > 0, F.col("first")).otherwise(F.col("last"))
                    .alias("line_id")))


def prefix_activity(lines: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``prefix_no, prefix, hour, n_lines``: matching lines per prefix and hour.

    Hours read like ``2024-01-15 09``, in the digits of the line. Lines are
    counted per key and hour before any prefix is looked at.
    """
    hour = F.concat_ws(" ", F.substring("line", 1, 10),
                       F.regexp_extract("line", P.HOUR_PATTERN, 1))
    counts = (keyed_only(extract_keys(lines.select("line")))
              .groupBy("key", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    return (prefix_join(counts, "key", prefixes, prefix_keep=("prefix_no", "prefix"))
            .groupBy("prefix_no", "prefix", "hour").agg(F.sum("n").alias("n_lines")))
