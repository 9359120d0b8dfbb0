"""Jobs that look at log lines as events, messages and hourly volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyscope.functions.patterns import render_sql
from keyscope.operators import events as E
from keyscope.sources.tables import log_lines, search_prefixes

# DuckDB check: lines grouped under the last keyed line of their file.
LOG_EVENTS_SQL = render_sql("""
WITH l AS (
  SELECT *, nullif(regexp_extract(line, $KEY_PATTERN$, 1), '') AS key
  FROM log_lines WHERE NOT regexp_matches(line, $BLANK_PATTERN$)),
e AS (SELECT *, max(CASE WHEN key IS NOT NULL THEN line_id END)
             OVER (PARTITION BY file_name ORDER BY line_id) AS event FROM l)
SELECT event AS line_id, file_name, max(key) AS key, count(*)::BIGINT AS n_lines,
       string_agg(regexp_replace(line, $TRAILING_WS_PATTERN$, ''), chr(10) ORDER BY line_id) AS text
FROM e WHERE event IS NOT NULL GROUP BY event, file_name
""")


def log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole events: every keyed line with its continuation lines."""
    return E.join_events(log_lines(spark, tables_dir))


# DuckDB check: messages by key and pattern.
MESSAGE_PATTERNS_SQL = render_sql(r"""
WITH k AS (
  SELECT line_id, nullif(regexp_extract(line, $KEY_PATTERN$, 1), '') AS key,
         regexp_replace(line, $KEY_PATTERN$, '') AS rest FROM log_lines)
SELECT key, regexp_replace(regexp_replace(regexp_replace(rest, $TRAILING_WS_PATTERN$, ''),
            $LEADING_WS_PATTERN$, ''), '\p{Nd}+', '#', 'g') AS pattern,
       count(*)::BIGINT AS n_lines, min(line_id) AS first_line_id
FROM k WHERE key IS NOT NULL GROUP BY ALL
""")


def message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is said under each key, with numbers masked."""
    return E.message_patterns(log_lines(spark, tables_dir))


# DuckDB check: message patterns on one side of the default moment only.
PATTERN_CHANGES_SQL = render_sql(r"""
WITH k AS (
  SELECT line_id, nullif(regexp_extract(line, $KEY_PATTERN$, 1), '') AS key,
         regexp_replace(line, $KEY_PATTERN$, '') AS rest,
         regexp_replace(regexp_extract(line, $HEADER$), $WS$ || '+', ' ') >= '2024-01-18 12' AS late
  FROM log_lines),
p AS (SELECT key, late, line_id,
             regexp_replace(regexp_replace(regexp_replace(rest, $TRAILING_WS_PATTERN$, ''),
                            $LEADING_WS_PATTERN$, ''), '\p{Nd}+', '#', 'g') AS pattern
      FROM k WHERE key IS NOT NULL)
SELECT key, pattern, CASE WHEN bool_and(late) THEN 'new' ELSE 'gone' END AS change,
       count(*)::BIGINT AS n_lines,
       CASE WHEN bool_and(late) THEN min(line_id) ELSE max(line_id) END AS line_id
FROM p GROUP BY key, pattern HAVING bool_and(late) OR NOT bool_or(late)
""")


def pattern_changes(spark: SparkSession, tables_dir: str, since: str = "2024-01-18 12") -> DataFrame:
    """Messages that began or stopped at a moment, such as a release."""
    return E.pattern_changes(log_lines(spark, tables_dir), since)


# DuckDB check: matching lines per prefix and hour.
PREFIX_ACTIVITY_SQL = render_sql("""
WITH k AS (
  SELECT nullif(regexp_extract(line, $KEY_PATTERN$, 1), '') AS key,
         substring(line, 1, 10) || ' ' || regexp_extract(line, $HOUR_PATTERN$, 1) AS hour
  FROM log_lines),
c AS (SELECT key, hour, count(*) AS n FROM k WHERE key IS NOT NULL GROUP BY ALL)
SELECT prefix_no, prefix, hour, sum(n)::BIGINT AS n_lines
FROM search_prefixes JOIN c ON starts_with(key, prefix) GROUP BY ALL
""")


def prefix_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log volume per prefix of the workload and hour."""
    return E.prefix_activity(log_lines(spark, tables_dir), search_prefixes(spark, tables_dir))
