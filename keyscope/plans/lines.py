"""Jobs over the raw log lines: keying, cleaning, numbering and searching.

Every job takes a session and the folder holding the input tables, and
returns a lazy DataFrame with the columns named in its docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscope.functions import columns as C
from keyscope.functions.patterns import render_sql
from keyscope.operators import keys as K
from keyscope.operators import search as S
from keyscope.operators.numbering import number_in_order
from keyscope.session import fresh_path
from keyscope.sources import published
from keyscope.sources.tables import log_lines, read_table

# DuckDB check: the key of every line, or null.
EXTRACT_KEYS_SQL = render_sql("""
SELECT line_id, nullif(regexp_extract(line, $KEY_PATTERN$, 1), '') AS key
FROM log_lines
""")


def extract_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, key``: every line with its key, null when it has none."""
    return K.extract_keys(log_lines(spark, tables_dir)).select("line_id", "key")


# DuckDB check: lines that carry a key, with the key beside them.
KEYED_LINES_SQL = render_sql("""
SELECT line_id, key, line FROM (
  SELECT line_id, nullif(regexp_extract(line, $KEY_PATTERN$, 1), '') AS key, line
  FROM log_lines) WHERE key IS NOT NULL
""")


def keyed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, key, line``: lines that carry a key, line as stored."""
    return K.keyed_lines(log_lines(spark, tables_dir))


# DuckDB check: lines without a key and whether they are blank.
UNKEYED_LINES_SQL = render_sql("""
SELECT line_id, line, regexp_matches(line, $BLANK_PATTERN$) AS blank
FROM log_lines
WHERE nullif(regexp_extract(line, $KEY_PATTERN$, 1), '') IS NULL
""")


def unkeyed_lines(spark: SparkSession, tables_dir: str,
                  quarantine: str | None = None) -> DataFrame:
    """``line_id, line, blank``: lines indexing skips, kept in a quarantine table.

    The rows are written as a new generation of the quarantine location (a
    fresh one below the work folder unless given) and read back from there.
    """
    rows = K.unkeyed_lines(log_lines(spark, tables_dir))
    location = quarantine or fresh_path(spark, "quarantine")
    gen = published.new_generation()
    rows.write.mode("errorifexists").parquet(
        published.generation_path(location, gen, "lines"))
    published.commit(spark, location, gen)
    return published.read_current(spark, location, "lines")


# DuckDB check: non-blank lines with trailing whitespace removed.
CLEAN_LINES_SQL = render_sql("""
SELECT line_id, regexp_replace(line, $TRAILING_WS_PATTERN$, '') AS line
FROM log_lines WHERE NOT regexp_matches(line, $BLANK_PATTERN$)
""")


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, line``: non-blank lines without trailing whitespace."""
    return K.clean_lines(log_lines(spark, tables_dir)).select("line_id", "line")


# DuckDB check: gap-free numbers of non-blank lines in line_id order.
NUMBER_LINES_SQL = render_sql("""
SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS line_no
FROM log_lines WHERE NOT regexp_matches(line, $BLANK_PATTERN$)
""")


def number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, line_no``: 0-based position among non-blank lines."""
    raw = log_lines(spark, tables_dir)
    rows = raw.filter(~C.is_blank("line")).select("line_id")
    numbered, _ = number_in_order(rows, "line_id", "line_no", cut_from=raw.select("line_id"))
    return numbered.select("line_id", F.col("line_no").cast("bigint"))


# DuckDB check: lines whose key starts with the default prefix.
SEARCH_LINES_SQL = render_sql("""
SELECT line_id, line FROM log_lines
WHERE starts_with(nullif(regexp_extract(line, $KEY_PATTERN$, 1), ''), 'ERROR.database')
""")


def search_lines(spark: SparkSession, tables_dir: str,
                 prefix: str | None = "ERROR.database") -> DataFrame:
    """``line_id, line``: lines whose key starts with ``prefix``."""
    return S.search_lines(log_lines(spark, tables_dir), prefix)


# DuckDB check: raw lines reading header, whitespace, then the prefix.
SCAN_LINES_SQL = render_sql("""
SELECT line_id, line FROM log_lines
WHERE regexp_matches(line, $HEADER$ || $WS$ || '+' || regexp_escape('ERROR.database'))
""")


def scan_lines(spark: SparkSession, tables_dir: str,
               prefix: str | None = "ERROR.database") -> DataFrame:
    """``line_id, line``: index-free search right after the timestamp."""
    return S.scan_lines(log_lines(spark, tables_dir), prefix)


# DuckDB check: number of lines whose key starts with the default prefix.
COUNT_MATCHES_SQL = render_sql("""
SELECT count(*)::BIGINT AS n_matches FROM log_lines
WHERE starts_with(nullif(regexp_extract(line, $KEY_PATTERN$, 1), ''), 'ERROR')
""")


def count_matches(spark: SparkSession, tables_dir: str,
                  prefix: str | None = "ERROR") -> DataFrame:
    """``n_matches``: lines whose key starts with ``prefix``, 0 if none."""
    return S.count_matches(log_lines(spark, tables_dir), prefix)


# DuckDB check: first ten matches of the default prefix with totals.
FIRST_MATCHES_SQL = render_sql("""
WITH m AS (
  SELECT line_id, line FROM log_lines
  WHERE starts_with(nullif(regexp_extract(line, $KEY_PATTERN$, 1), ''), 'ERROR.database')),
t AS (SELECT count(*)::BIGINT AS n FROM m),
s AS (SELECT row_number() OVER (ORDER BY line_id)::INT AS rank, line_id, line FROM m
      QUALIFY rank <= 10)
SELECT s.rank, s.line_id, s.line, t.n AS n_matches, t.n - least(t.n, 10) AS n_hidden
FROM s, t
UNION ALL
SELECT 0, NULL, NULL, t.n, t.n FROM t WHERE least(t.n, 10) = 0
""")


def first_matches(spark: SparkSession, tables_dir: str,
                  prefix: str | None = "ERROR.database",
                  limit: int = 10) -> DataFrame:
    """``rank, line_id, line, n_matches, n_hidden``: the first matches by id."""
    return S.first_matches(log_lines(spark, tables_dir), prefix, limit)


# DuckDB check: bracket-tag keys starting with the default prefix.
SEARCH_LINES_BY_RULE_SQL = render_sql("""
SELECT line_id, key, line FROM (
  SELECT line_id, nullif(regexp_extract(line, $BRACKET_TAG_PATTERN$, 1), '') AS key, line
  FROM log_lines) WHERE starts_with(key, 'worker-1')
""")


def search_lines_by_rule(spark: SparkSession, tables_dir: str,
                         prefix: str | None = "worker-1") -> DataFrame:
    """``line_id, key, line``: prefix search keyed by the bracketed tag.

    The tag rule is a Column function, so it stays on the JVM.
    """
    keyed = K.extract_keys_with(log_lines(spark, tables_dir), C.bracket_tag)
    return S.prefix_filter(keyed, prefix).select("line_id", "key", "line")


def extract_keys_with(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, key, line``: web page URLs keyed by host and path.

    Shows that any string table becomes prefix-searchable under a caller's
    rule: the key is the URL's host followed by its path, so a prefix such
    as ``shop.example/cart`` finds every page below it.
    """
    pages = read_table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("line_id"), F.col("url").alias("line"))

    def host_and_path(url):
        return F.concat(F.try_parse_url(url, F.lit("HOST")),
                        F.coalesce(F.try_parse_url(url, F.lit("PATH")), F.lit("")))

    keyed = K.extract_keys_with(pages, host_and_path)
    return K.keyed_only(keyed).select("line_id", "key", "line")
