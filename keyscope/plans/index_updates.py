"""Keep a saved index up to date: add new lines, and take out old ones.

A saved index may consist of several generations, each sorted by key and line
number. New lines become a generation of their own, so their cost doesn't grow
with the index. Expired lines are taken out of those generations alone that
hold any; all others stay as they are. ``merge_index`` makes one sorted
generation of many, and ``merge_small`` leaves out the large ones.

Counts per key, statistics and sketches cover the whole index. They are small,
and every change writes them anew from those of the version before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscope.functions import columns as C
from keyscope.functions.patterns import render_sql
from keyscope.operators import keyspace as KS
from keyscope.operators.keys import KeyRule
from keyscope.plans.index import (build_index, number_keyed_lines, read_index, write_lines,
                                  write_summaries)
from keyscope.session import fresh_path
from keyscope.sources import published
from keyscope.sources.tables import log_lines


def _addition_name(lines: DataFrame) -> str | None:
    """A name for a set of lines that follows from their ids; null without lines."""
    ids = F.xxhash64("line_id")
    n, mixed, low = lines.agg(F.count(F.lit(1)), F.bit_xor(ids), F.min("line_id")).first()
    return f"{n}-{mixed}-{low}" if n else None


def _sum_counts(*counts: DataFrame) -> DataFrame:
    """Add up ``key, n_lines`` tables; keys without lines are dropped."""
    both = counts[0]
    for more in counts[1:]:
        both = both.union(more)
    return both.groupBy("key").agg(F.sum("n_lines").alias("n_lines")).where("n_lines > 0")


def add_to_index(lines: DataFrame, location: str, key_rule: KeyRule = C.extract_key,
                 name: str | None = None, follows: str | None = None) -> bool:
    """Add ``lines`` to the index at ``location`` without reading its lines again.

    Their numbers continue where the index ends, in ``line_id`` order, even if
    an id is below a saved one. Lines without a key take up a number. An
    addition is known by its ids: adding the same lines again, as after a stop,
    changes nothing. Returns whether lines were added.

    A caller that numbers its additions may ``name`` this one instead, and say
    which it ``follows``; that one can't come again and is forgotten.
    """
    spark = lines.sparkSession
    generations = published.current_generations(spark, location)
    stats = read_index(spark, location, "stats").first()
    name = name or _addition_name(lines)
    if name is None or name in stats.additions:
        return False
    gen = published.new_generation()
    keyed, n_numbered = number_keyed_lines(lines, key_rule=key_rule, start=stats.next_line_no)
    stored = write_lines(keyed, n_numbered, location, gen)
    new_keys = KS.key_counts(stored)
    n_unkeyed = stats.total_lines - stats.indexed_lines + n_numbered - stored.count()
    write_summaries(_sum_counts(read_index(spark, location, "keys"), new_keys), n_unkeyed,
                    stats.next_line_no + n_numbered, location, gen,
                    additions=[*(a for a in stats.additions if a != follows), name],
                    sketches=KS.key_sketches(new_keys).union(
                        read_index(spark, location, "sketches")))
    published.commit(spark, location, gen, generations)
    return True


def _replace_lines(spark: SparkSession, location: str, lines: DataFrame, n_lines: int,
                   removed: DataFrame, kept: list[str]) -> None:
    """Commit ``lines``, about ``n_lines``, in place of all generations but ``kept``.

    ``removed`` counts the lines per key that are no longer there.
    """
    stats = read_index(spark, location, "stats").first()
    gen = published.new_generation()
    write_lines(lines, n_lines, location, gen)
    keys = _sum_counts(read_index(spark, location, "keys"),
                       removed.select("key", -F.col("n_lines")))
    write_summaries(keys, stats.total_lines - stats.indexed_lines, stats.next_line_no,
                    location, gen, additions=stats.additions)
    published.commit(spark, location, gen, kept)


def expire_lines(spark: SparkSession, location: str, day: str) -> list[str]:
    """Take the lines written before ``day`` out of the index at ``location``.

    A line's first ten characters are its day, compared as text, so an
    impossible date is judged like any other. All others keep their numbers.
    Only generations with expired lines are written again; if none has any,
    nothing changes.

    Replaced generations are removed where this process wrote them. The folders
    of all others are returned, for the owner of the location to remove.
    """
    generations = published.current_generations(spark, location)
    path = {gen: published.generation_path(location, gen) for gen in generations}
    oldest = {gen: spark.read.parquet(f"{path[gen]}/span").first().oldest_day
              for gen in generations}
    stale = [gen for gen in generations if oldest[gen] is not None and oldest[gen] < day]
    if stale:
        lines = spark.read.parquet(*[f"{path[gen]}/lines" for gen in stale])
        expired = C.written_day("line") < day
        _replace_lines(spark, location, lines.where(~expired), lines.count(),
                       KS.key_counts(lines.where(expired)),
                       [gen for gen in generations if gen not in stale])
    return published.release(spark, location)


def merge_index(spark: SparkSession, location: str) -> list[str]:
    """Write an index of many generations as one; returns as ``expire_lines`` does."""
    if len(published.current_generations(spark, location)) > 1:
        lines = read_index(spark, location)
        _replace_lines(spark, location, lines, lines.count(), KS.key_counts(lines.limit(0)), [])
    return published.release(spark, location)


def merge_small(spark: SparkSession, location: str) -> list[str]:
    """Merge generations that hold no more lines than all smaller ones together.

    Each that is left is larger than the sum of those below it, so there are few,
    and a line is written again only when what it lies in doubles. Returns as
    ``expire_lines`` does.
    """
    tables = {gen: spark.read.parquet(published.generation_path(location, gen, "lines"))
              for gen in published.current_generations(spark, location)}
    sizes = sorted((table.count(), gen) for gen, table in tables.items())
    merged, below = 0, 0
    for place, (n, _) in enumerate(sizes):
        if place and n <= below:
            merged = place + 1
        below += n
    if merged:
        lines = spark.read.parquet(*[published.generation_path(location, gen, "lines")
                                     for _, gen in sizes[:merged]])
        _replace_lines(spark, location, lines, sum(n for n, _ in sizes[:merged]),
                       KS.key_counts(lines.limit(0)), [gen for _, gen in sizes[merged:]])
    return published.release(spark, location)


def estimate_index_keys(spark: SparkSession, location: str) -> DataFrame:
    """``n_keys_est, prefix_nodes_est`` of a saved index, from its sketches alone."""
    return KS.sketched_cardinality(read_index(spark, location, "sketches"))


# DuckDB check: lines of the first file are numbered behind all others.
EXTEND_INDEX_SQL = render_sql("""
WITH n AS (
  SELECT row_number() OVER (
           ORDER BY file_name = (SELECT min(file_name) FROM log_lines), line_id) - 1 AS line_no,
         line_id, regexp_replace(line, $TRAILING_WS_PATTERN$, '') AS line
  FROM log_lines WHERE NOT regexp_matches(line, $BLANK_PATTERN$)),
k AS (SELECT line_no, line_id, nullif(regexp_extract(line, $KEY_PATTERN$, 1), '') AS key, line FROM n)
SELECT line_no::BIGINT AS line_no, line_id, key, line FROM k WHERE key IS NOT NULL
""")


def _grown_index(spark: SparkSession, tables_dir: str, late_file: str | None,
                 location: str | None) -> str:
    """An index of all files but ``late_file``, to which that file is then added."""
    location = location or fresh_path(spark, "index")
    lines = log_lines(spark, tables_dir)
    if late_file is None:
        late_file = lines.agg(F.min("file_name")).first()[0]
    build_index(lines.where(~F.col("file_name").eqNullSafe(late_file)), location)
    add_to_index(lines.where(F.col("file_name") == late_file), location)
    return location


def extend_index(spark: SparkSession, tables_dir: str, late_file: str | None = None,
                 location: str | None = None) -> DataFrame:
    """Index ``log_lines`` without one file, then add that file's lines.

    ``late_file`` is by default the first by name. Returns the index's lines.
    """
    return read_index(spark, _grown_index(spark, tables_dir, late_file, location))


def index_key_estimates(spark: SparkSession, tables_dir: str, late_file: str | None = None,
                        location: str | None = None) -> DataFrame:
    """Estimated keys and prefixes of an index that has grown, from saved sketches."""
    return estimate_index_keys(spark, _grown_index(spark, tables_dir, late_file, location))


# DuckDB check: the indexed lines from the default day on.
EXPIRE_INDEX_SQL = render_sql("""
WITH n AS (
  SELECT row_number() OVER (ORDER BY line_id) - 1 AS line_no, line_id,
         regexp_replace(line, $TRAILING_WS_PATTERN$, '') AS line
  FROM log_lines WHERE NOT regexp_matches(line, $BLANK_PATTERN$)),
k AS (SELECT line_no, line_id, nullif(regexp_extract(line, $KEY_PATTERN$, 1), '') AS key, line FROM n)
SELECT line_no::BIGINT AS line_no, line_id, key, line
FROM k WHERE key IS NOT NULL AND substring(line, 1, 10) >= '2024-01-18'
""")


def expire_index(spark: SparkSession, tables_dir: str, day: str = "2024-01-18",
                 location: str | None = None) -> DataFrame:
    """Index ``log_lines``, expire what was written before ``day``; return the rest."""
    location = location or fresh_path(spark, "index")
    build_index(log_lines(spark, tables_dir), location)
    expire_lines(spark, location, day)
    return read_index(spark, location)
