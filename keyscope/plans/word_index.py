"""An index of log lines under each of their words.

It is a table of ``key, line_id`` pairs, the word and the line, sorted by both. A
frequent word therefore spreads over many tasks and files, and a search for a
prefix reads only the row groups that may hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscope.functions import patterns as P
from keyscope.functions.patterns import render_sql
from keyscope.operators.postings import search_ids
from keyscope.session import fresh_path, spread
from keyscope.sources import published
from keyscope.sources.tables import log_lines

PAIRS_PER_FILE = 20_000_000


def line_words(lines: DataFrame) -> DataFrame:
    """``key, line_id``: every word of every line, once per line.

    A word is a longest run without whitespace, kept as it is. Lines are split at
    single spaces, as a pattern would be compiled again for every line; the few
    that hold other whitespace get spaces in its place first.
    """
    line = F.col("line")
    spaced = (F.when(line.rlike(P.JVM_OTHER_WS), F.regexp_replace(line, P.JVM_OTHER_WS, " "))
              .otherwise(line))
    words = F.array_remove(F.array_distinct(F.split(spaced, " ")), "")
    return lines.select(F.explode(words).alias("key"), "line_id")


def build_word_index(lines: DataFrame, location: str) -> str:
    """Index ``lines`` by word at ``location``; returns the committed generation."""
    gen = published.new_generation()
    (line_words(spread(lines.select("line_id", "line")))
     .repartitionByRange("key", "line_id").sortWithinPartitions("key", "line_id")
     .write.option("maxRecordsPerFile", PAIRS_PER_FILE)
     .parquet(published.generation_path(location, gen, "words")))
    published.commit(lines.sparkSession, location, gen)
    return gen


def search_words(spark: SparkSession, location: str, prefix: str | None) -> DataFrame:
    """``line_id``: the lines with a word that starts with ``prefix``, each once.

    '' finds every line with a word, and a null prefix none.
    """
    return search_ids(published.read_current(spark, location, "words"), prefix)


# DuckDB check: the distinct words of every line.
INDEX_LINE_WORDS_SQL = render_sql("""
SELECT DISTINCT key, line_id
FROM (SELECT unnest(regexp_split_to_array(line, $WS$ || '+')) AS key, line_id FROM log_lines)
WHERE key <> ''
""")


def index_line_words(spark: SparkSession, tables_dir: str,
                     location: str | None = None) -> DataFrame:
    """Build the word index of ``log_lines`` and return its pairs."""
    location = location or fresh_path(spark, "word-index")
    build_word_index(log_lines(spark, tables_dir), location)
    return published.read_current(spark, location, "words")


# DuckDB check: lines that have a word with the default prefix.
SEARCH_LINE_WORDS_SQL = ("SELECT DISTINCT line_id FROM (" + INDEX_LINE_WORDS_SQL
                         + ") WHERE starts_with(key, 're')")


def search_line_words(spark: SparkSession, tables_dir: str, prefix: str | None = "re",
                      location: str | None = None) -> DataFrame:
    """Find lines of ``log_lines`` by a word's beginning, from the saved word index.

    With no ``location``, the index is first built in a fresh one.
    """
    if location is None:
        location = fresh_path(spark, "word-index")
        build_word_index(log_lines(spark, tables_dir), location)
    return search_words(spark, location, prefix)
