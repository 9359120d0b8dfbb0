"""Jobs that read log lines in the order of their files, or merge the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyscope.functions.patterns import render_sql
from keyscope.operators import reading_order as R
from keyscope.session import checkpoint_dir, fresh_path
from keyscope.sources.tables import log_lines, search_prefixes
from keyscope.sources.text import write_log_text

# DuckDB check: lines with a match at most three lines away, in blocks.
MATCH_CONTEXT_SQL = render_sql("""
WITH l AS (
  SELECT line_id, file_name, line, row_number() OVER w AS place,
         starts_with(regexp_extract(line, $KEY_PATTERN$, 1), 'ERROR.database') AS is_match
  FROM log_lines WINDOW w AS (PARTITION BY file_name ORDER BY line_id)),
s AS (SELECT *, place - row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS block FROM (
        SELECT *, max(is_match) OVER (PARTITION BY file_name ORDER BY line_id
                                      ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS shown FROM l)
      WHERE shown)
SELECT line_id, file_name, line, is_match,
       min(line_id) OVER (PARTITION BY file_name, block) AS block_id FROM s
""")


def match_context(spark: SparkSession, tables_dir: str, prefix: str | None = "ERROR.database",
                  n: int = 3) -> DataFrame:
    """Matches with the lines around them, as one reads a log."""
    return R.match_context(log_lines(spark, tables_dir), prefix, n)


# DuckDB check: events by their time, as written.
MERGE_LOGS_BY_TIME_SQL = render_sql("""
WITH l AS (
  SELECT *, regexp_extract(line, $KEY_PATTERN$, 1) <> '' AS keyed,
         regexp_replace(regexp_extract(line, $HEADER$), $WS$, '', 'g') AS time
  FROM log_lines WHERE NOT regexp_matches(line, $BLANK_PATTERN$)),
e AS (SELECT *, max(CASE WHEN keyed THEN line_id END)
             OVER (PARTITION BY file_name ORDER BY line_id) AS event FROM l)
SELECT row_number() OVER (ORDER BY s.time NULLS FIRST, e.event, e.line_id) - 1 AS merged_no,
       e.line_id, e.file_name, regexp_replace(e.line, $TRAILING_WS_PATTERN$, '') AS line
FROM e LEFT JOIN l s ON s.line_id = e.event
""")


def merge_logs_by_time(spark: SparkSession, tables_dir: str,
                       location: str | None = None) -> DataFrame:
    """One log of all files, also written as text in its order."""
    merged = R.merge_by_time(log_lines(spark, tables_dir)).checkpoint()
    write_log_text(merged, location or fresh_path(spark, "merged-log"), ["merged_no"])
    return merged


# DuckDB check: keys of the last twenty keyed lines before each match.
KEY_PRECURSORS_SQL = render_sql("""
WITH k AS (
  SELECT line_id, file_name, regexp_extract(line, $KEY_PATTERN$, 1) AS key,
         row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS place
  FROM log_lines WHERE regexp_extract(line, $KEY_PATTERN$, 1) <> ''),
b AS (SELECT DISTINCT x.line_id, x.key AS at, y.key FROM k x JOIN k y
      ON x.file_name = y.file_name AND y.place BETWEEN x.place - 20 AND x.place - 1),
a AS (SELECT key, count(*) AS n_anywhere FROM b GROUP BY key),
m AS (SELECT prefix_no, count(*) AS n_matches
      FROM search_prefixes JOIN k ON starts_with(key, prefix) GROUP BY prefix_no),
f AS (SELECT prefix_no, b.key, count(*) AS n_before
      FROM search_prefixes JOIN b ON starts_with(b.at, prefix) GROUP BY ALL)
SELECT prefix_no, key, n_before, n_matches,
       n_before / n_matches / (n_anywhere / (SELECT count(*) FROM k)) AS lift
FROM f JOIN m USING (prefix_no) JOIN a USING (key)
""")


def key_precursors(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Keys that are frequent shortly before the lines under each prefix."""
    checkpoint_dir(spark)
    return R.key_precursors(log_lines(spark, tables_dir), search_prefixes(spark, tables_dir), n)
