"""Hand out log lines to the owners of key prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscope.functions.patterns import render_sql
from keyscope.operators.keys import extract_keys
from keyscope.operators.prefixjoin import prefix_join
from keyscope.session import fresh_path, maybe_broadcast, spread
from keyscope.sources import published
from keyscope.sources.tables import log_lines, search_prefixes


def route(lines: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``line_id, prefix_no, line``: every line with the longest prefix of its key.

    Of equal prefixes the smallest number counts. Lines that no prefix fits have
    a null. The choice is made once per key.
    """
    keyed = extract_keys(lines.select("line_id", "line"))
    owners = (prefix_join(keyed.select("key").distinct(), "key", prefixes,
                          prefix_keep=("prefix_no", "prefix"))
              .groupBy("key").agg(F.min(F.struct((-F.length("prefix")).alias("length"),
                                                 "prefix_no")).alias("best"))
              .select("key", "best.prefix_no"))
    return (keyed.join(maybe_broadcast(owners, ("key",)), "key", "left")
            .select("line_id", "prefix_no", "line"))


def save_routes(routed: DataFrame, location: str) -> str:
    """Save routed lines in one folder per prefix; returns the generation.

    A prefix with very many lines is written by several tasks.
    """
    gen = published.new_generation()
    (routed.repartitionByRange("prefix_no", "line_id").sortWithinPartitions("prefix_no", "line_id")
     .write.partitionBy("prefix_no").parquet(published.generation_path(location, gen, "lines")))
    published.commit(routed.sparkSession, location, gen)
    return gen


def read_routes(spark: SparkSession, location: str) -> DataFrame:
    """The saved lines; a filter on ``prefix_no`` reads that prefix's folder alone."""
    path = published.generation_path(location, published.latest_generation(spark, location), "lines")
    return (spark.read.schema("line_id bigint, line string, prefix_no int").parquet(path)
            .select("line_id", "prefix_no", "line"))


# DuckDB check: the longest prefix of every line's key.
ROUTE_LINES_SQL = render_sql("""
WITH k AS (SELECT line_id, line, nullif(regexp_extract(line, $KEY_PATTERN$, 1), '') AS key
           FROM log_lines)
SELECT line_id, (SELECT p.prefix_no FROM search_prefixes p WHERE starts_with(k.key, p.prefix)
                 ORDER BY length(p.prefix) DESC, p.prefix_no LIMIT 1) AS prefix_no, line
FROM k
""")


def route_lines(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Route ``log_lines`` by the prefixes of ``search_prefixes`` and save the result."""
    location = location or fresh_path(spark, "routes")
    save_routes(route(spread(log_lines(spark, tables_dir)), search_prefixes(spark, tables_dir)),
                location)
    return read_routes(spark, location)
