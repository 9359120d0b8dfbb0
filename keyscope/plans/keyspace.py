"""Jobs over the key namespace of the raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyscope.functions.patterns import render_sql
from keyscope.operators import keyspace as KS
from keyscope.operators.batch import keyed
from keyscope.operators.keys import extract_keys
from keyscope.session import spread
from keyscope.sources.tables import log_lines

# Keys of the keyed lines, and the distinct non-empty prefixes of the
# distinct keys (with the key they came from), shared by the checks below.
_KEYS = render_sql("""
WITH k AS (
  SELECT line_id, line, nullif(regexp_extract(line, $KEY_PATTERN$, 1), '') AS key
  FROM log_lines),
kk AS (SELECT key FROM k WHERE key IS NOT NULL),
dk AS (SELECT DISTINCT key FROM kk),
px AS (SELECT substring(key, 1, n) AS prefix, n AS depth, key
       FROM dk, LATERAL (SELECT unnest(range(1, length(key) + 1)) AS n))
""")

# DuckDB check: lines per distinct key.
KEY_COUNTS_SQL = _KEYS + """
SELECT key, count(*)::BIGINT AS n_lines FROM kk GROUP BY key
"""


def key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, n_lines``: keyed lines under each distinct key."""
    return KS.key_counts(keyed(spread(log_lines(spark, tables_dir))))


# DuckDB check: distinct keys ranked in code-point order.
LIST_KEYS_SQL = _KEYS + """
SELECT row_number() OVER (ORDER BY key)::INT AS rank, key FROM dk
"""


def list_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rank, key``: every distinct key in code-point order."""
    return KS.list_keys(keyed(spread(log_lines(spark, tables_dir))))


# DuckDB check: completions of the default prefix.
AUTOCOMPLETE_SQL = _KEYS + """
SELECT row_number() OVER (ORDER BY key)::INT AS rank, key FROM dk
WHERE starts_with(key, 'ERROR.database')
"""


def autocomplete(spark: SparkSession, tables_dir: str,
                 prefix: str | None = "ERROR.database") -> DataFrame:
    """``rank, key``: distinct keys starting with ``prefix``, sorted."""
    return KS.autocomplete(keyed(spread(log_lines(spark, tables_dir))), prefix)


# DuckDB check: distinct keys and prefix nodes.
KEY_CARDINALITY_SQL = _KEYS + """
SELECT (SELECT count(*) FROM dk)::BIGINT AS n_keys,
       (SELECT count(DISTINCT prefix) + 1 FROM px)::BIGINT AS prefix_nodes
"""


def key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_keys, prefix_nodes``: exact distinct keys and prefix-tree nodes."""
    return KS.key_cardinality(keyed(spread(log_lines(spark, tables_dir))))


def approx_key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_keys_est, prefix_nodes_est``: sketch estimates within a few percent."""
    return KS.approx_key_cardinality(keyed(spread(log_lines(spark, tables_dir))))


# DuckDB check: lines seen, lines with a key, prefix nodes.
INDEX_STATS_SQL = _KEYS + """
SELECT (SELECT count(*) FROM log_lines)::BIGINT AS total_lines,
       (SELECT count(*) FROM kk)::BIGINT AS indexed_lines,
       (SELECT count(DISTINCT prefix) + 1 FROM px)::BIGINT AS prefix_nodes
"""


def index_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``total_lines, indexed_lines, prefix_nodes`` over the lines as given."""
    return KS.index_stats(extract_keys(spread(log_lines(spark, tables_dir))))


# DuckDB check: lines beneath every prefix and whether it is a key.
PREFIX_ROLLUP_SQL = _KEYS + """,
kc AS (SELECT key, count(*) AS n FROM kk GROUP BY key)
SELECT px.prefix, px.depth::INT AS depth, sum(kc.n)::BIGINT AS n_lines,
       bool_or(px.depth = length(px.key)) AS is_key
FROM px JOIN kc USING (key) GROUP BY px.prefix, px.depth
"""


def prefix_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``prefix, depth, n_lines, is_key`` for every non-empty key prefix."""
    return KS.prefix_rollup(keyed(spread(log_lines(spark, tables_dir))))


# DuckDB check: the one-character extensions of the default prefix.
PREFIX_CHILDREN_SQL = _KEYS + """
SELECT substring(key, 1, 7) AS child, substring(key, 7, 1) AS next_char,
       count(*)::BIGINT AS n_lines, bool_or(length(key) = 7) AS is_key
FROM kk WHERE starts_with(key, 'ERROR.') AND length(key) >= 7
GROUP BY 1, 2
"""


def prefix_children(spark: SparkSession, tables_dir: str,
                    prefix: str = "ERROR.") -> DataFrame:
    """``child, next_char, n_lines, is_key``: one step down from ``prefix``."""
    return KS.prefix_children(keyed(spread(log_lines(spark, tables_dir))), prefix)


# DuckDB check: the prefix tree with parents, siblings and pre-order.
PREFIX_HIERARCHY_SQL = _KEYS + """,
kc AS (SELECT key, count(*) AS n FROM kk GROUP BY key),
nodes AS (
  SELECT px.prefix, px.depth, sum(kc.n) AS n_lines, bool_or(px.depth = length(px.key)) AS is_key
  FROM px JOIN kc USING (key) GROUP BY px.prefix, px.depth)
SELECT prefix, substring(prefix, 1, depth - 1) AS parent,
       substring(prefix, depth, 1) AS last_char, depth::INT AS depth, is_key,
       n_lines::BIGINT AS n_lines,
       row_number() OVER (PARTITION BY substring(prefix, 1, depth - 1)
                          ORDER BY substring(prefix, depth, 1))::INT AS sibling_rank,
       sibling_rank = count(*) OVER (PARTITION BY substring(prefix, 1, depth - 1))
         AS is_last_sibling,
       row_number() OVER (ORDER BY prefix)::BIGINT AS preorder_rank
FROM nodes
"""


def prefix_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key prefix tree in depth-first order, one row per node."""
    return KS.prefix_hierarchy(keyed(spread(log_lines(spark, tables_dir))))
