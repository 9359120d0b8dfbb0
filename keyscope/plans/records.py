"""Jobs over structured log records: render, export, index and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyscope.functions import columns as C
from keyscope.functions.patterns import render_sql
from keyscope.operators.keys import extract_keys, keyed_only
from keyscope.operators.search import prefix_filter
from keyscope.session import fresh_path
from keyscope.sources.tables import log_records
from keyscope.sources.text import WriteReport, write_log_text

# The rendered line of a record, shared by the checks below.
_RENDERED = """
  strftime(ts, '%Y-%m-%d %H:%M:%S.') || lpad(((epoch_us(ts) % 1000000 + 1000000) % 1000000 // 1000)::VARCHAR, 3, '0')
  || '  ' || rpad(coalesce(key, ''), greatest(35, length(coalesce(key, '')))::INTEGER, ' ')
  || '  ' || coalesce(message, '')
"""

# DuckDB check: every record rendered as a log line.
FORMAT_LINES_SQL = f"SELECT record_id, {_RENDERED} AS line FROM log_records"


def format_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``record_id, line``: each record rendered as a log line."""
    records = log_records(spark, tables_dir)
    return records.select("record_id", C.render_line("ts", "key", "message").alias("line"))


# DuckDB check: the rendered rows an export writes.
EXPORT_LOG_RECORDS_SQL = f"SELECT record_id, ts, {_RENDERED} AS line FROM log_records"


def export_records(records: DataFrame, location: str) -> WriteReport:
    """Write records as log text in ``ts, record_id`` order."""
    rendered = records.select("record_id", "ts",
                              C.render_line("ts", "key", "message").alias("line"))
    return write_log_text(rendered, location, ["ts", "record_id"])


def export_log_records(spark: SparkSession, tables_dir: str,
                       location: str | None = None) -> DataFrame:
    """``record_id, ts, line``: the rendered records, also written as text."""
    records = log_records(spark, tables_dir)
    export_records(records, location or fresh_path(spark, "export"))
    return records.select("record_id", "ts",
                          C.render_line("ts", "key", "message").alias("line"))


# DuckDB check: keys found in the rendered lines.
INDEX_LOG_RECORDS_SQL = render_sql(f"""
SELECT record_id, key, line FROM (
  SELECT record_id, line, nullif(regexp_extract(line, $KEY_PATTERN$, 1), '') AS key
  FROM (SELECT record_id, {_RENDERED} AS line FROM log_records))
WHERE key IS NOT NULL
""")


def index_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``record_id, key, line``: records rendered, then keyed from the text.

    A record without a key is keyed by the first token of its message, as a
    reader of the text would see it.
    """
    rendered = log_records(spark, tables_dir).select(
        "record_id", C.render_line("ts", "key", "message").alias("line"))
    return keyed_only(extract_keys(rendered)).select("record_id", "key", "line")


# DuckDB check: records whose key starts with the default prefix.
SEARCH_RECORD_KEYS_SQL = """
SELECT record_id, ts, key, message FROM log_records
WHERE key <> '' AND starts_with(key, 'ERROR.database')
"""


def search_record_keys(spark: SparkSession, tables_dir: str,
                       prefix: str | None = "ERROR.database") -> DataFrame:
    """``record_id, ts, key, message``: records whose key starts with ``prefix``."""
    records = log_records(spark, tables_dir)
    return prefix_filter(records, prefix).select("record_id", "ts", "key", "message")
