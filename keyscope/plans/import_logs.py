"""Turn raw log text into a table of structured records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscope.functions import patterns as P
from keyscope.functions.patterns import render_sql
from keyscope.operators.events import join_events
from keyscope.session import fresh_path
from keyscope.sources import published
from keyscope.sources.tables import read_table
from keyscope.sources.text import TextLines, lines_in_table

# A time that can be read: ASCII digits, and a fraction of one dot and digits.
_TIME = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})" + P.WS
         + r"+([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?" + P.WS)


def records(lines: DataFrame) -> DataFrame:
    """``file_id, file_line_no, ts, key, message`` from the lines of text files.

    A line with a key starts a record and takes those without one that follow it.
    ``ts`` is null where the time is impossible or not written plainly. The
    message is what follows the key, and then the further lines, blank ones left
    out.
    """
    # A file's lines are numbered on their own, so they are told apart by file.
    found = join_events(lines.select(F.col("file_id").alias("file_name"),
                                     F.col("line_no").alias("line_id"), "line"))
    head = F.substring_index("text", "\n", 1)
    more = F.substring("text", F.length(head) + 1, F.length("text"))
    first = F.trim(F.regexp_replace(head, P.KEY_PATTERN, ""), F.lit(P.WHITESPACE_CHARS))
    day, time, fraction = (F.regexp_extract(head, _TIME, i) for i in (1, 2, 3))
    # Ten characters are a day with nothing behind it, which must not pass as a time.
    written = F.when(day != "", F.concat(day, F.lit(" "), time, F.substring(fraction, 1, 7)))
    return found.select(F.col("file_name").alias("file_id"), F.col("line_id").alias("file_line_no"),
                        written.try_cast("timestamp_ntz").alias("ts"), "key",
                        F.concat(first, more).alias("message"))


def import_text(text: TextLines, location: str) -> str:
    """Save the records of text files, and the files left out as ``rejected``."""
    gen = published.new_generation()
    records(text.lines).write.parquet(published.generation_path(location, gen, "records"))
    text.rejected.write.parquet(published.generation_path(location, gen, "rejected"))
    published.commit(text.lines.sparkSession, location, gen)
    return gen


# DuckDB check: events of every valid file, taken apart.
IMPORT_LOG_FILES_SQL = render_sql(r"""
WITH f AS (SELECT file_id, TRY(decode(content)) AS body FROM log_files),
p AS (SELECT file_id, regexp_split_to_array(body, '\r\n|\r|\n') AS parts FROM f WHERE body <> ''),
l AS (SELECT file_id, i AS n, regexp_replace(parts[i], $TRAILING_WS_PATTERN$, '') AS line,
             regexp_extract(parts[i], $KEY_PATTERN$, 1) AS key
      FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM p)
      WHERE NOT regexp_matches(parts[i], $BLANK_PATTERN$)),
e AS (SELECT *, max(CASE WHEN key <> '' THEN n END) OVER (PARTITION BY file_id ORDER BY n) AS event
      FROM l),
r AS (SELECT file_id, event, max(key) AS key, min_by(line, n) AS head,
             string_agg(CASE WHEN key <> ''
                        THEN regexp_replace(regexp_replace(line, $KEY_PATTERN$, ''), $LEADING_WS_PATTERN$, '')
                        ELSE line END, chr(10) ORDER BY n) AS message
      FROM e WHERE event IS NOT NULL GROUP BY ALL),
t AS (SELECT *, regexp_extract(head, '^([0-9]{4}-[0-9]{2}-[0-9]{2})' || $WS$
                || '+([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?' || $WS$, ['d', 't', 'f']) AS w FROM r)
SELECT file_id, event::BIGINT AS file_line_no,
       TRY_CAST(nullif(w.d || ' ' || w.t || substring(w.f, 1, 7), ' ') AS TIMESTAMP) AS ts, key, message
FROM t
""")


def import_log_files(spark: SparkSession, tables_dir: str,
                     location: str | None = None) -> DataFrame:
    """Import the table ``log_files`` and return its records."""
    location = location or fresh_path(spark, "records")
    import_text(lines_in_table(read_table(spark, tables_dir, "log_files")), location)
    return published.read_current(spark, location, "records")
