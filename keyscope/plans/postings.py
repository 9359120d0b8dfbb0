"""Jobs over indexes built from arbitrary ``(key, line_id)`` postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscope.operators import postings as PO
from keyscope.operators.prefixjoin import prefix_join
from keyscope.plans.posting_index import PostingIndex
from keyscope.session import fresh_path
from keyscope.sources.tables import key_postings, log_lines, search_prefixes

# The valid postings (no null key or id), shared by the checks below.
_VALID = """
WITH v AS (SELECT batch_no, key, line_id FROM key_postings
           WHERE key IS NOT NULL AND line_id IS NOT NULL)
"""

# DuckDB check: distinct ids under keys starting with the default prefix.
SEARCH_IDS_SQL = _VALID + """
SELECT DISTINCT line_id FROM v WHERE key <> '' AND starts_with(key, 'ERROR')
"""


def search_ids(spark: SparkSession, tables_dir: str,
               prefix: str | None = "ERROR") -> DataFrame:
    """``line_id``: distinct ids posted under keys starting with ``prefix``."""
    return PO.search_ids(key_postings(spark, tables_dir), prefix)


# DuckDB check: distinct ids per prefix of the workload.
SEARCH_IDS_MANY_SQL = _VALID + """
SELECT DISTINCT p.prefix_no, v.line_id
FROM search_prefixes p JOIN v ON v.key <> '' AND starts_with(v.key, p.prefix)
"""


def _ids_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = PO.distinct_pairs(key_postings(spark, tables_dir)).filter(F.length("key") > 0)
    return (prefix_join(pairs, "key", search_prefixes(spark, tables_dir))
            .select("prefix_no", "line_id").distinct())


def search_ids_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``prefix_no, line_id``: distinct posted ids under every prefix."""
    return _ids_many(spark, tables_dir)


# DuckDB check: how many distinct ids the default prefix finds.
COUNT_IDS_SQL = _VALID + """
SELECT count(DISTINCT line_id)::BIGINT AS n_ids FROM v
WHERE key <> '' AND starts_with(key, 'ERROR')
"""


def count_ids(spark: SparkSession, tables_dir: str,
              prefix: str | None = "ERROR") -> DataFrame:
    """``n_ids``: distinct ids under keys starting with ``prefix``."""
    return PO.count_ids(key_postings(spark, tables_dir), prefix)


# DuckDB check: matching ids resolved to their stored lines.
FETCH_LINES_SQL = _VALID + """
SELECT l.line_id, l.line FROM log_lines l
WHERE l.line_id IN (SELECT line_id FROM v WHERE key <> '' AND starts_with(key, 'ERROR'))
"""


def fetch_lines(spark: SparkSession, tables_dir: str,
                prefix: str | None = "ERROR") -> DataFrame:
    """``line_id, line``: posted ids matching ``prefix`` that have a line."""
    return PO.fetch_lines(key_postings(spark, tables_dir), log_lines(spark, tables_dir), prefix)


# DuckDB check: ids of every prefix resolved to their stored lines.
FETCH_LINES_MANY_SQL = _VALID + """,
ids AS (SELECT DISTINCT p.prefix_no, v.line_id
        FROM search_prefixes p JOIN v ON v.key <> '' AND starts_with(v.key, p.prefix))
SELECT ids.prefix_no, l.line_id, l.line FROM ids JOIN log_lines l USING (line_id)
"""


def fetch_lines_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``prefix_no, line_id, line``: every prefix's ids resolved to lines."""
    lines = log_lines(spark, tables_dir).select("line_id", "line")
    return _ids_many(spark, tables_dir).join(lines, "line_id").select(
        "prefix_no", "line_id", "line")


# DuckDB check: the union of batch 0 and batch 1 as a set.
ADD_POSTINGS_SQL = _VALID + """
SELECT DISTINCT key, line_id FROM v WHERE batch_no IN (0, 1)
"""


def add_postings(spark: SparkSession, tables_dir: str, batch: int = 1,
                 location: str | None = None) -> DataFrame:
    """``key, line_id``: a stored index of batch 0 after adding ``batch``.

    The base index is stored first; adding appends only pairs it does not
    hold yet, so adding the same batch again appends nothing.
    """
    postings = key_postings(spark, tables_dir)
    index = PostingIndex(spark, location or fresh_path(spark, "postings"))
    index.apply_batch(postings, 0)
    index.add(postings.filter(F.col("batch_no") == batch), batch)
    return index.read().select("key", "line_id")


# DuckDB check: every pair with the first batch that holds it.
APPLY_POSTING_BATCHES_SQL = _VALID + """
SELECT key, line_id, min(batch_no)::INT AS first_batch FROM v GROUP BY key, line_id
"""


def apply_posting_batches(spark: SparkSession, tables_dir: str,
                          location: str | None = None) -> DataFrame:
    """``key, line_id, first_batch``: all batches merged in batch order."""
    index = PostingIndex(spark, location or fresh_path(spark, "posting-index"))
    index.apply_all(key_postings(spark, tables_dir))
    return index.read()


# DuckDB check: distinct posted keys, '' included, ranked.
LIST_POSTING_KEYS_SQL = _VALID + """
SELECT row_number() OVER (ORDER BY key)::INT AS rank, key FROM (SELECT DISTINCT key FROM v)
"""


def list_posting_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rank, key``: distinct posted keys in code-point order."""
    return PO.list_posting_keys(key_postings(spark, tables_dir))


# DuckDB check: key, prefix-node and id counts of the postings.
POSTING_KEY_STATS_SQL = _VALID + """,
dk AS (SELECT DISTINCT key FROM v),
px AS (SELECT DISTINCT substring(key, 1, n) AS prefix
       FROM dk, LATERAL (SELECT unnest(range(1, length(key) + 1)) AS n) WHERE key <> '')
SELECT (SELECT count(*) FROM dk)::BIGINT AS n_keys,
       (SELECT count(*) + 1 FROM px)::BIGINT AS prefix_nodes,
       (SELECT count(DISTINCT line_id) FROM v WHERE key <> '')::BIGINT AS n_ids
"""


def posting_key_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_keys, prefix_nodes, n_ids`` of the postings index."""
    return PO.posting_key_stats(key_postings(spark, tables_dir))


# DuckDB check: distinct ids beneath every prefix of a posted key.
POSTING_PREFIX_ROLLUP_SQL = _VALID + """,
pr AS (SELECT DISTINCT key, line_id FROM v WHERE key <> '')
SELECT substring(key, 1, n) AS prefix, n::INT AS depth,
       count(DISTINCT line_id)::BIGINT AS n_ids, bool_or(n = length(key)) AS is_key
FROM pr, LATERAL (SELECT unnest(range(1, length(key) + 1)) AS n)
GROUP BY 1, 2
"""


def posting_prefix_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``prefix, depth, n_ids, is_key`` for every prefix of a posted key."""
    return PO.posting_prefix_rollup(key_postings(spark, tables_dir))
