"""Jobs that answer a whole prefix workload over the raw log lines at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyscope.functions.patterns import render_sql
from keyscope.operators import batch as B
from keyscope.session import spread
from keyscope.sources.tables import log_lines, search_prefixes

# The key of every keyed line, shared by the DuckDB checks below.
_KEYED = render_sql("""
WITH k AS (
  SELECT line_id, line, nullif(regexp_extract(line, $KEY_PATTERN$, 1), '') AS key
  FROM log_lines)
""")

# DuckDB check: per prefix, match count and the first matching line's start.
SEARCH_MANY_SQL = render_sql(_KEYED + """
SELECT p.prefix_no, p.prefix, count(k.line_id)::BIGINT AS n_matches,
       substring(arg_min(k.line, k.line_id), 1, 80) AS first_line
FROM search_prefixes p LEFT JOIN k ON starts_with(k.key, p.prefix)
GROUP BY p.prefix_no, p.prefix
""")


def search_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``prefix_no, prefix, n_matches, first_line`` for every prefix."""
    return B.search_many(spread(log_lines(spark, tables_dir)), search_prefixes(spark, tables_dir))


# DuckDB check: every keyed line under every prefix it matches.
SEARCH_LINES_MANY_SQL = render_sql(_KEYED + """
SELECT p.prefix_no, k.line_id, k.line
FROM search_prefixes p JOIN k ON starts_with(k.key, p.prefix)
""")


def search_lines_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``prefix_no, line_id, line``: matches of every prefix."""
    return B.search_lines_many(spread(log_lines(spark, tables_dir)),
                               search_prefixes(spark, tables_dir))


# DuckDB check: the first ten matches of every prefix with totals.
FIRST_MATCHES_MANY_SQL = render_sql(_KEYED + """,
m AS (SELECT p.prefix_no, k.line_id, k.line
      FROM search_prefixes p JOIN k ON starts_with(k.key, p.prefix)),
t AS (SELECT p.prefix_no, count(m.line_id)::BIGINT AS n
      FROM search_prefixes p LEFT JOIN m USING (prefix_no) GROUP BY p.prefix_no),
s AS (SELECT prefix_no, row_number() OVER (PARTITION BY prefix_no ORDER BY line_id)::INT AS rank,
             line_id, line FROM m QUALIFY rank <= 10)
SELECT s.prefix_no, s.rank, s.line_id, s.line, t.n AS n_matches, t.n - least(t.n, 10) AS n_hidden
FROM s JOIN t USING (prefix_no)
UNION ALL
SELECT prefix_no, 0, NULL, NULL, n, n FROM t WHERE least(n, 10) = 0
""")


def first_matches_many(spark: SparkSession, tables_dir: str,
                       limit: int = 10) -> DataFrame:
    """``prefix_no, rank, line_id, line, n_matches, n_hidden`` per prefix."""
    return B.first_matches_many(spread(log_lines(spark, tables_dir)),
                                search_prefixes(spark, tables_dir), limit)


# DuckDB check: the five keys with the most lines under every prefix.
TOP_KEYS_MANY_SQL = render_sql(_KEYED + """,
c AS (SELECT key, count(*)::BIGINT AS n_lines FROM k WHERE key IS NOT NULL GROUP BY key),
r AS (SELECT p.prefix_no, c.key, c.n_lines,
             row_number() OVER (PARTITION BY p.prefix_no ORDER BY c.n_lines DESC, c.key)::INT AS rank
      FROM search_prefixes p JOIN c ON starts_with(c.key, p.prefix))
SELECT prefix_no, rank, key, n_lines FROM r WHERE rank <= 5
""")


def prefix_top_keys(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """``prefix_no, rank, key, n_lines``: the busiest keys under every prefix."""
    return B.top_keys_many(spread(log_lines(spark, tables_dir)),
                           search_prefixes(spark, tables_dir), k)


# DuckDB check: sorted distinct completions of every prefix.
AUTOCOMPLETE_MANY_SQL = render_sql(_KEYED + """,
d AS (SELECT DISTINCT key FROM k WHERE key IS NOT NULL)
SELECT p.prefix_no,
       row_number() OVER (PARTITION BY p.prefix_no ORDER BY d.key)::INT AS rank,
       d.key
FROM search_prefixes p JOIN d ON starts_with(d.key, p.prefix)
""")


def autocomplete_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``prefix_no, rank, key``: completions of every prefix."""
    return B.autocomplete_many(spread(log_lines(spark, tables_dir)),
                               search_prefixes(spark, tables_dir))


# DuckDB check: whether any key starts with each prefix.
PREFIX_EXISTS_SQL = render_sql(_KEYED + """
SELECT p.prefix_no, p.prefix,
       coalesce(p.prefix = '' OR EXISTS (
         SELECT 1 FROM k WHERE starts_with(k.key, p.prefix)), false) AS exists
FROM search_prefixes p
""")


def prefix_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``prefix_no, prefix, exists`` for every prefix."""
    return B.prefix_exists(spread(log_lines(spark, tables_dir)), search_prefixes(spark, tables_dir))


# Lines split after their header, for the scan checks below: a prefix
# matches when, for some split of the whitespace run after the header, the
# text after the split starts with it.
_SCANNED = render_sql(""",
s0 AS (SELECT line_id, line,
              CASE WHEN regexp_matches(line, $HEADER$) THEN regexp_replace(line, $HEADER$, '') END AS t
       FROM log_lines),
s1 AS (SELECT line_id, line, t, length(regexp_extract(t, $LEADING_WS_PATTERN$, 0)) AS w
       FROM s0 WHERE t IS NOT NULL)
""")
_SCAN_HIT = """s1.w >= 1 AND len(list_filter(range(1, s1.w + 1),
               lambda j: starts_with(substring(s1.t, j + 1), p.prefix))) > 0"""

# DuckDB check: index and scan counts per prefix.
RECONCILE_INDEX_SQL = render_sql(_KEYED + _SCANNED + """,
i AS (SELECT p.prefix_no, count(k.line_id) AS n FROM search_prefixes p
      LEFT JOIN k ON starts_with(k.key, p.prefix) GROUP BY p.prefix_no),
s AS (SELECT p.prefix_no, count(s1.line_id) AS n FROM search_prefixes p
      LEFT JOIN s1 ON """ + _SCAN_HIT + """ GROUP BY p.prefix_no)
SELECT p.prefix_no, p.prefix, i.n::BIGINT AS n_index, s.n::BIGINT AS n_scan, i.n = s.n AS agree
FROM search_prefixes p JOIN i USING (prefix_no) JOIN s USING (prefix_no)
""")


def reconcile_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``prefix_no, prefix, n_index, n_scan, agree`` for every prefix."""
    return B.reconcile_index(spread(log_lines(spark, tables_dir)),
                             search_prefixes(spark, tables_dir))


# DuckDB check: lines found by exactly one of index and scan.
INDEX_SCAN_DIFF_SQL = render_sql(_KEYED + _SCANNED + """,
i AS (SELECT p.prefix_no, k.line_id, k.line FROM search_prefixes p
      JOIN k ON starts_with(k.key, p.prefix)),
s AS (SELECT p.prefix_no, s1.line_id, s1.line FROM search_prefixes p
      JOIN s1 ON """ + _SCAN_HIT + """)
SELECT prefix_no, line_id, line, 'index' AS side FROM (SELECT * FROM i EXCEPT ALL SELECT * FROM s)
UNION ALL
SELECT prefix_no, line_id, line, 'scan' AS side FROM (SELECT * FROM s EXCEPT ALL SELECT * FROM i)
""")


def index_scan_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``prefix_no, line_id, line, side``: where index and scan disagree."""
    return B.index_scan_diff(spread(log_lines(spark, tables_dir)),
                             search_prefixes(spark, tables_dir))
