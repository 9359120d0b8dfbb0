"""Build a persisted key index over raw log lines and search it.

Building drops blank lines, numbers the rest 0, 1, 2, ... in line order,
strips trailing whitespace, keys each line and skips unkeyed ones. Three
tables are written as one new generation of the index location:

* ``lines``: ``line_no, line_id, key, line``, range-partitioned and sorted
  by ``(key, line_no)``, so a prefix search reads only the row groups whose
  key statistics overlap the prefix, and a frequent key spans many files;
* ``keys``: ``key, n_lines``;
* ``stats``: one row of ``total_lines, indexed_lines, distinct_keys,
  prefix_nodes``, ``next_line_no``, the number a further line would get, and
  ``additions``;
* ``sketches``: one row from which the numbers of keys and prefixes are estimated.

The generation is committed only after all are written, so a stop
part-way leaves the previous index in force and a rerun writes the same
tables again. ``index_updates`` adds lines to a saved index and takes old ones
out; its ``lines`` may then lie in several generations, each sorted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyscope.functions import columns as C
from keyscope.functions.patterns import render_sql
from keyscope.operators import batch as B
from keyscope.operators import keyspace as KS
from keyscope.operators.audit import audit_entries
from keyscope.operators.keys import (KeyRule, clean_lines, extract_keys, extract_keys_with,
                                     keyed_only)
from keyscope.operators.numbering import number_in_order
from keyscope.operators.rows import side_by_side
from keyscope.operators.search import first_rows, prefix_filter
from keyscope.session import fresh_path, spread
from keyscope.sources import published
from keyscope.sources.tables import log_lines, search_prefixes


# Lines that one file of an index holds at most, on average.
LINES_PER_FILE = 2_000_000

# Fewer lines than this are not spread over several files.
LEAST_LINES_PER_FILE = 10_000


def numbered_keyed_lines(lines: DataFrame) -> DataFrame:
    """``line_no, line_id, key, line`` for the keyed, non-blank lines."""
    return number_keyed_lines(lines)[0]


def number_keyed_lines(lines: DataFrame,
                          prefix: str | None = None,
                          key_rule: KeyRule = C.extract_key,
                          start: int = 0) -> tuple[DataFrame, int]:
    """The keyed, numbered lines, and how many non-blank lines were numbered.

    With a ``prefix``, only lines whose key starts with it are returned, and
    only they keep their text through the numbering shuffle; every other
    line still takes up its number but travels as a bare id.

    Keys are extracted in the scan stage, before the numbering shuffle, so
    the key rule runs once per line however many passes follow and however
    often its result is used. Unkeyed lines still take up a number, so they
    cross the shuffle, but as bare ids without their text. An input of few
    splits is first spread over all cores, so the regex work is shared even then.
    """
    # A column of its own, which several expressions can use without a second run.
    kept = (clean_lines(spread(lines.select("line_id", "line")))
            .withColumn("key", F.nullif(key_rule(F.col("line")), F.lit(""))))
    wanted = F.col("key").isNotNull() if prefix is None else C.starts_with("key", prefix)
    slim = kept.select(
        "line_id", F.when(wanted, F.col("key")).alias("key"),
        F.when(wanted, F.col("line")).alias("line"))
    numbered, n_non_blank = number_in_order(slim, "line_id", "line_no", start,
                                            cut_from=lines.select("line_id"))
    keyed = keyed_only(numbered).select(
        F.col("line_no").cast("bigint").alias("line_no"), "line_id", "key", "line")
    return keyed, n_non_blank


def statistics_from_keys(per_key: DataFrame) -> DataFrame:
    """``total_lines, indexed_lines, distinct_keys, prefix_nodes`` from key counts.

    ``per_key`` holds ``key, n_lines`` for every key, plus rows with a null
    key counting the lines that had none. It has one row per key, so the
    aggregates over it are cheap.
    """
    counts = per_key.agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("total_lines"),
        F.coalesce(F.sum(F.when(F.col("key").isNotNull(), F.col("n_lines"))), F.lit(0))
        .cast("bigint").alias("indexed_lines"),
        F.count_distinct("key").cast("bigint").alias("distinct_keys"))
    nodes = KS.prefix_node_count(per_key.filter(F.col("key").isNotNull()))
    return side_by_side(counts, nodes).select(
        "total_lines", "indexed_lines", "distinct_keys", "prefix_nodes")


def index_statistics(lines: DataFrame) -> DataFrame:
    """``total_lines, indexed_lines, distinct_keys, prefix_nodes`` of a build.

    Non-blank lines are keyed once and reduced to one row per key (lines
    without a key fall under a null key) by a map-side partial aggregate.
    """
    kept = extract_keys(lines.select("line").filter(~C.is_blank("line")))
    per_key = kept.groupBy("key").agg(F.count(F.lit(1)).alias("n_lines"))
    return statistics_from_keys(per_key)


def write_lines(keyed: DataFrame, n_lines: int, location: str, gen: str) -> DataFrame:
    """Save keyed lines sorted for prefix searches; returns the saved table.

    ``n_lines``, about their number, sets how many files there are. The oldest
    day among the lines, as written, is noted on the way, in the table ``span``.
    """
    spark = keyed.sparkSession
    parts = max(1, math.ceil(n_lines / LINES_PER_FILE),
                min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                    math.ceil(n_lines / LEAST_LINES_PER_FILE)))
    span = Observation()
    (keyed.observe(span, F.min(C.written_day("line")).alias("oldest_day"))
     .repartitionByRange(parts, "key", "line_no")
     .sortWithinPartitions("key", "line_no")
     .write.mode("errorifexists")
     .parquet(published.generation_path(location, gen, "lines")))
    stored = spark.read.parquet(published.generation_path(location, gen, "lines"))
    # A plan without rows may be cut short before it observes anything.
    oldest = None if stored.isEmpty() else span.get["oldest_day"]
    (spark.createDataFrame([(oldest,)], "oldest_day string").coalesce(1)
     .write.parquet(published.generation_path(location, gen, "span")))
    return stored


def write_summaries(keys: DataFrame, n_unkeyed: int, next_line_no: int, location: str,
                    gen: str, additions: Sequence[str] = (),
                    sketches: DataFrame | None = None) -> None:
    """Save the per-key counts ``keys``, and the statistics and sketches of the index.

    ``additions`` names what has been added to it since it was built. Given
    ``sketches`` are merged; without them, all keys are sketched.
    """
    spark = keys.sparkSession
    path = published.generation_path(location, gen, "keys")
    keys.write.mode("errorifexists").parquet(path)
    unkeyed = spark.createDataFrame([(None, n_unkeyed)], "key string, n_lines bigint")
    (statistics_from_keys(spark.read.parquet(path).union(unkeyed))
     .withColumn("next_line_no", F.lit(next_line_no).cast("bigint"))
     .withColumn("additions", F.array(*map(F.lit, additions)).cast("array<string>"))
     .coalesce(1).write.mode("errorifexists")
     .parquet(published.generation_path(location, gen, "stats")))
    sketches = KS.key_sketches(spark.read.parquet(path)) if sketches is None else sketches
    (KS.merge_sketches(sketches).coalesce(1)
     .write.parquet(published.generation_path(location, gen, "sketches")))


def build_index(lines: DataFrame, location: str, key_rule: KeyRule = C.extract_key,
                beside: Mapping[str, DataFrame] | None = None) -> str:
    """Index ``lines`` at ``location``, replacing its current index.

    ``key_rule`` makes the key of a line's text; by default it is the token
    after the timestamp. Searches read the saved keys and need no rule.
    ``beside`` holds further tables by name, saved and replaced with the index.

    The numbering shuffles the lines by piece before any key is extracted,
    so even an input of few splits is keyed by every core.

    Returns the committed generation.
    """
    spark = lines.sparkSession
    gen = published.new_generation()
    keyed, n_non_blank = number_keyed_lines(lines, key_rule=key_rule)
    stored = write_lines(keyed, n_non_blank, location, gen)
    # Statistics come from the key counts and the number of non-blank lines that
    # the numbering found; the raw lines are not read again.
    write_summaries(KS.key_counts(stored), n_non_blank - stored.count(), n_non_blank,
                    location, gen)
    for name, table in (beside or {}).items():
        table.write.parquet(published.generation_path(location, gen, name))
    published.commit(spark, location, gen)
    return gen


def read_index(spark: SparkSession, location: str, table: str = "lines") -> DataFrame:
    """A table of the current index at ``location``; fails if none exists."""
    if table != "lines":
        return published.read_current(spark, location, table)
    return spark.read.parquet(*[published.generation_path(location, gen, table)
                                for gen in published.current_generations(spark, location)])


def search_index(spark: SparkSession, location: str, prefix: str | None) -> DataFrame:
    """``line_no, line_id, key, line``: indexed lines whose key starts with ``prefix``.

    Reads only the saved index; the prefix test reaches the Parquet reader.
    """
    return prefix_filter(read_index(spark, location), prefix).select(
        "line_no", "line_id", "key", "line")


def search_index_between(spark: SparkSession, location: str, prefix: str | None,
                         since: str, until: str) -> DataFrame:
    """As ``search_index``, for lines written from ``since`` on and before ``until``.

    Lines of one key are stored in the order of the log, so the reader also
    passes over row groups of other days. See ``columns.written_between``.
    """
    return search_index(spark, location, prefix).where(C.written_between("line", since, until))


def audit_index(lines: DataFrame, location: str, key_rule: KeyRule = C.extract_key) -> DataFrame:
    """Where the index at ``location`` disagrees with ``lines``; see ``audit_entries``."""
    logged = keyed_only(extract_keys_with(clean_lines(lines.select("line_id", "line")), key_rule))
    return audit_entries(read_index(lines.sparkSession, location), logged)


def search_index_many(spark: SparkSession, location: str, prefixes: DataFrame,
                      limit: int = 10) -> DataFrame:
    """Answer a whole prefix workload from the saved index alone.

    Columns: ``prefix_no, rank, line_no, line_id, line, n_matches,
    n_hidden``. Totals come from the index's small ``keys`` table; the shown
    lines from each key's first ``limit`` indexed lines, so no raw line is
    read and a hot key moves at most ``limit`` rows per task.
    """
    lines = read_index(spark, location)
    keys = read_index(spark, location, "keys")
    found = B.first_matches_of_keyed(lines, keys, prefixes, limit, "line", ("line_no",))
    return found.select("prefix_no", "rank", "line_no", "line_id", "line",
                        "n_matches", "n_hidden")


# DuckDB check: the keyed, numbered, right-trimmed non-blank lines.
INDEX_LOG_FILES_SQL = render_sql("""
WITH n AS (
  SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS line_no,
         regexp_replace(line, $TRAILING_WS_PATTERN$, '') AS line
  FROM log_lines WHERE NOT regexp_matches(line, $BLANK_PATTERN$)),
k AS (SELECT line_no, line_id, nullif(regexp_extract(line, $KEY_PATTERN$, 1), '') AS key, line FROM n)
SELECT line_no::BIGINT AS line_no, line_id, key, line FROM k WHERE key IS NOT NULL
""")


def index_log_files(spark: SparkSession, tables_dir: str,
                    location: str | None = None) -> DataFrame:
    """Build the index of ``log_lines`` and return its ``lines`` table."""
    location = location or fresh_path(spark, "index")
    build_index(log_lines(spark, tables_dir), location)
    return read_index(spark, location)


# DuckDB check: as above, keyed by the text in a line's first brackets.
INDEX_LINES_BY_RULE_SQL = INDEX_LOG_FILES_SQL.replace(
    render_sql("$KEY_PATTERN$"), render_sql("$BRACKET_TAG_PATTERN$"))


def index_lines_by_rule(spark: SparkSession, tables_dir: str,
                        key_rule: KeyRule = C.bracket_tag,
                        location: str | None = None) -> DataFrame:
    """Build an index of ``log_lines`` under the caller's key rule; return its lines."""
    location = location or fresh_path(spark, "index")
    build_index(log_lines(spark, tables_dir), location, key_rule)
    return read_index(spark, location)


# DuckDB check: statistics of the index build.
INDEX_LOG_FILE_STATS_SQL = render_sql("""
WITH n AS (SELECT line FROM log_lines WHERE NOT regexp_matches(line, $BLANK_PATTERN$)),
k AS (SELECT nullif(regexp_extract(line, $KEY_PATTERN$, 1), '') AS key FROM n),
dk AS (SELECT DISTINCT key FROM k WHERE key IS NOT NULL),
px AS (SELECT DISTINCT substring(key, 1, i) AS prefix
       FROM dk, LATERAL (SELECT unnest(range(1, length(key) + 1)) AS i))
SELECT (SELECT count(*) FROM n)::BIGINT AS total_lines,
       (SELECT count(key) FROM k)::BIGINT AS indexed_lines,
       (SELECT count(*) FROM dk)::BIGINT AS distinct_keys,
       (SELECT count(*) + 1 FROM px)::BIGINT AS prefix_nodes
""")


def index_log_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``total_lines, indexed_lines, distinct_keys, prefix_nodes`` of the index."""
    return index_statistics(spread(log_lines(spark, tables_dir)))


# DuckDB check: the saved index filtered by the default prefix.
SEARCH_SAVED_INDEX_SQL = INDEX_LOG_FILES_SQL.replace(
    "WHERE key IS NOT NULL", "WHERE starts_with(key, 'ERROR.database')")


def search_saved_index(spark: SparkSession, tables_dir: str,
                       prefix: str | None = "ERROR.database",
                       location: str | None = None) -> DataFrame:
    """Search the saved index of ``log_lines`` by ``prefix``.

    With no ``location``, the index is first built in a fresh one; the
    search itself reads only the saved tables.
    """
    if location is None:
        location = fresh_path(spark, "index")
        build_index(log_lines(spark, tables_dir), location)
    return search_index(spark, location, prefix)


# DuckDB check: as above, within the default hours.
SEARCH_SAVED_INDEX_BETWEEN_SQL = render_sql("""
SELECT * FROM (""" + INDEX_LOG_FILES_SQL + """)
WHERE starts_with(key, 'ERROR')
  AND regexp_replace(regexp_extract(line, $HEADER$), $WS$ || '+', ' ') >= '2024-01-17 06:00'
  AND regexp_replace(regexp_extract(line, $HEADER$), $WS$ || '+', ' ') < '2024-01-18 18:00'
""")


def search_saved_index_between(spark: SparkSession, tables_dir: str, prefix: str | None = "ERROR",
                               since: str = "2024-01-17 06:00", until: str = "2024-01-18 18:00",
                               location: str | None = None) -> DataFrame:
    """Search the saved index of ``log_lines`` for what was written within some hours."""
    if location is None:
        location = fresh_path(spark, "index")
        build_index(log_lines(spark, tables_dir), location)
    return search_index_between(spark, location, prefix, since, until)


# DuckDB check: first ten matches by line_no with totals.
SEARCH_LOG_FILE_SQL = render_sql("""
WITH n AS (
  SELECT row_number() OVER (ORDER BY line_id) - 1 AS line_no,
         regexp_replace(line, $TRAILING_WS_PATTERN$, '') AS line
  FROM log_lines WHERE NOT regexp_matches(line, $BLANK_PATTERN$)),
m AS (SELECT line_no, line FROM n
      WHERE starts_with(nullif(regexp_extract(line, $KEY_PATTERN$, 1), ''), 'ERROR.database')),
t AS (SELECT count(*)::BIGINT AS n FROM m),
s AS (SELECT row_number() OVER (ORDER BY line_no)::INT AS rank, line_no, line FROM m
      QUALIFY rank <= 10)
SELECT s.rank, s.line_no::BIGINT, s.line, t.n AS n_matches, t.n - least(t.n, 10) AS n_hidden
FROM s, t
UNION ALL
SELECT 0, NULL, NULL, t.n, t.n FROM t WHERE least(t.n, 10) = 0
""")


def search_log_file(spark: SparkSession, tables_dir: str,
                    prefix: str | None = "ERROR.database",
                    limit: int = 10) -> DataFrame:
    """``rank, line_no, line, n_matches, n_hidden``: index, then show first matches."""
    from keyscope.operators.search import check_limit

    check_limit(limit)
    if prefix is not None and not isinstance(prefix, str):
        raise TypeError("prefix must be a string or None")
    lines = log_lines(spark, tables_dir)
    if prefix is None:
        matches = numbered_keyed_lines(lines).limit(0)
    else:
        matches = number_keyed_lines(lines, prefix)[0]
    return first_rows(matches, limit, "line_no", ["line_no", "line"])


# DuckDB check: per prefix, the first ten indexed lines by number, with totals.
SEARCH_SAVED_INDEX_MANY_SQL = ("""
WITH idx AS (""" + INDEX_LOG_FILES_SQL + """),
m AS (SELECT p.prefix_no, i.line_no, i.line_id, i.line
      FROM search_prefixes p JOIN idx i ON starts_with(i.key, p.prefix)),
t AS (SELECT p.prefix_no, count(m.line_id)::BIGINT AS n
      FROM search_prefixes p LEFT JOIN m USING (prefix_no) GROUP BY p.prefix_no),
s AS (SELECT prefix_no, row_number() OVER (PARTITION BY prefix_no ORDER BY line_no)::INT AS rank,
             line_no, line_id, line FROM m QUALIFY rank <= 10)
SELECT s.prefix_no, s.rank, s.line_no, s.line_id, s.line, t.n AS n_matches,
       t.n - least(t.n, 10) AS n_hidden
FROM s JOIN t USING (prefix_no)
UNION ALL
SELECT prefix_no, 0, NULL, NULL, NULL, n, n FROM t WHERE least(n, 10) = 0
""")


def search_saved_index_many(spark: SparkSession, tables_dir: str, limit: int = 10,
                            location: str | None = None) -> DataFrame:
    """Index ``log_lines`` once, then answer every prefix of the workload from it.

    With no ``location`` the index is built in a fresh one first; the
    answers themselves read only the saved tables.
    """
    if location is None:
        location = fresh_path(spark, "index")
        build_index(log_lines(spark, tables_dir), location)
    return search_index_many(spark, location, search_prefixes(spark, tables_dir), limit)
