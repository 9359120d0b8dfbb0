"""An index over raw text files, each line traceable to its file and position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscope.functions.patterns import render_sql
from keyscope.operators.numbering import number_in_order
from keyscope.plans.index import build_index, read_index, search_index
from keyscope.session import checkpoint_dir, fresh_path, maybe_broadcast
from keyscope.sources.tables import read_table
from keyscope.sources.text import TextLines, lines_in_table

# A line's id has its file's number above these bits and its position below.
_LINE_BITS = 40


def index_text(text: TextLines, location: str) -> str:
    """Index the lines of text files at ``location``, replacing its current index.

    Files are in the order of their ids, which are numeric and unique. Those that
    aren't valid UTF-8 are listed in the saved table ``rejected``. Returns the
    committed generation.
    """
    spark = text.lines.sparkSession
    checkpoint_dir(spark)
    # Reading and splitting is done once; the passes of the build read columns.
    path = fresh_path(spark, "file-lines")
    text.lines.write.parquet(path)
    saved = spark.read.parquet(path)
    numbered, _ = number_in_order(saved.select("file_id", "file_name").distinct(),
                                  "file_id", "file_no")
    numbered = numbered.checkpoint()
    line_id = F.shiftleft("file_no", _LINE_BITS) + F.col("line_no") - 1
    lines = (saved.join(maybe_broadcast(numbered.select("file_id", "file_no")), "file_id")
             .select(line_id.alias("line_id"), "line"))
    return build_index(lines, location, beside={"files": numbered, "rejected": text.rejected})


def _traced(found: DataFrame, files: DataFrame) -> DataFrame:
    """Index rows with their file and 1-based position there."""
    return (found.withColumn("file_no", F.shiftright("line_id", _LINE_BITS))
            .join(maybe_broadcast(files, ("file_name",)), "file_no")
            .select("line_no", "file_id", "file_name",
                    (F.col("line_id").bitwiseAND((1 << _LINE_BITS) - 1) + 1).alias("file_line_no"),
                    "key", "line"))


def search_text_index(spark: SparkSession, location: str, prefix: str | None) -> DataFrame:
    """``line_no, file_id, file_name, file_line_no, key, line`` of matching lines."""
    return _traced(search_index(spark, location, prefix), read_index(spark, location, "files"))


# DuckDB check: keyed lines of all valid files, numbered over all files.
INDEX_TEXT_FILES_SQL = render_sql(r"""
WITH f AS (SELECT file_id, file_name, TRY(decode(content)) AS body FROM log_files),
p AS (SELECT file_id, file_name, regexp_split_to_array(body, '\r\n|\r|\n') AS parts
      FROM f WHERE body IS NOT NULL),
l AS (SELECT file_id, file_name, i AS file_line_no, parts[i] AS line
      FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM p)),
n AS (SELECT row_number() OVER (ORDER BY file_id, file_line_no) - 1 AS line_no, file_id, file_name,
             file_line_no, regexp_replace(line, $TRAILING_WS_PATTERN$, '') AS line
      FROM l WHERE NOT regexp_matches(line, $BLANK_PATTERN$)),
k AS (SELECT *, nullif(regexp_extract(line, $KEY_PATTERN$, 1), '') AS key FROM n)
SELECT line_no::BIGINT, file_id, file_name, file_line_no::BIGINT, key, line
FROM k WHERE key IS NOT NULL
""")


def index_text_files(spark: SparkSession, tables_dir: str,
                     location: str | None = None) -> DataFrame:
    """Build the index of the table ``log_files`` and return its lines."""
    location = location or fresh_path(spark, "text-index")
    index_text(lines_in_table(read_table(spark, tables_dir, "log_files")), location)
    return search_text_index(spark, location, "")
