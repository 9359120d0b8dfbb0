"""Jobs that read and write log lines as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyscope.functions.patterns import render_sql
from keyscope.operators.keys import clean_lines
from keyscope.session import fresh_path
from keyscope.sources import published
from keyscope.sources.tables import log_lines, read_table
from keyscope.sources.text import (TextLines, WriteReport, lines_in_folder, lines_in_table,
                                   write_log_text)

# DuckDB check: lines and bytes of the cleaned text.
WRITE_LOG_TEXT_SQL = render_sql("""
SELECT count(*)::BIGINT AS n_lines, coalesce(sum(octet_length(encode(line)) + 1), 0)::BIGINT AS n_bytes
FROM (SELECT regexp_replace(line, $TRAILING_WS_PATTERN$, '') AS line
      FROM log_lines WHERE NOT regexp_matches(line, $BLANK_PATTERN$))
""")


def write_clean_text(lines: DataFrame, location: str) -> WriteReport:
    """Write the cleaned lines in ``line_id`` order as newline-terminated text."""
    return write_log_text(clean_lines(lines), location, ["line_id"])


def write_log_text_job(spark: SparkSession, tables_dir: str,
                       location: str | None = None) -> DataFrame:
    """``n_lines, n_bytes``: what writing the cleaned log text produced."""
    report = write_clean_text(log_lines(spark, tables_dir),
                              location or fresh_path(spark, "text"))
    return spark.createDataFrame([(report.n_lines, report.n_bytes)],
                                 "n_lines bigint, n_bytes bigint")


def save_text_lines(text: TextLines, location: str) -> str:
    """Save lines, and the files left out as ``rejected``; returns the generation."""
    gen = published.new_generation()
    text.lines.write.parquet(published.generation_path(location, gen, "lines"))
    text.rejected.write.parquet(published.generation_path(location, gen, "rejected"))
    published.commit(text.lines.sparkSession, location, gen)
    return gen


# DuckDB check: the lines of every valid file. A break at the end adds no line.
READ_LOG_TEXT_SQL = r"""
WITH f AS (SELECT file_id, file_name, TRY(decode(content)) AS body FROM log_files),
p AS (SELECT file_id, file_name,
             regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS parts
      FROM f WHERE body <> '')
SELECT file_id, file_name, i::BIGINT AS line_no, parts[i] AS line
FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM p)
"""


def read_log_text(spark: SparkSession, tables_dir: str, folder: str | None = None,
                  location: str | None = None) -> DataFrame:
    """``file_id, file_name, line_no, line`` of text files.

    They are those below ``folder``, or else in the table ``log_files``. The
    lines are saved at ``location``, together with the table ``rejected`` of the
    files that aren't valid UTF-8 and have no lines here.
    """
    location = location or fresh_path(spark, "text-lines")
    save_text_lines(lines_in_folder(spark, folder) if folder else
                    lines_in_table(read_table(spark, tables_dir, "log_files")), location)
    return published.read_current(spark, location, "lines")
