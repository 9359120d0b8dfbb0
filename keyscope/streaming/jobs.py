"""Structured Streaming jobs over log lines as they arrive.

Each job reads new Parquet files of a folder as a stream, keeps its progress
in a checkpoint below its location, and writes to a table beside it:

* append jobs (keyed lines, matches, quarantined lines) use the Parquet
  file sink, whose commit log makes every row appear exactly once however
  often the job stops and restarts;
* count jobs keep running counts in the streaming state store and, per
  micro-batch, append the counts that changed together with the batch id.
  The current count of a key is its row from the latest batch, so a batch
  replayed after a stop writes the same rows again and changes nothing;
* the index job adds each micro-batch to a saved index, which can be searched
  all the while.

The ``run_*`` functions process everything available and return; calling
them again picks up only files that arrived since.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscope.operators.batch import keyed
from keyscope.operators.keys import unkeyed_lines
from keyscope.operators.prefixjoin import prefix_join
from keyscope.plans import batch as batch_plans
from keyscope.plans import index as index_plans
from keyscope.plans import keyspace as keyspace_plans
from keyscope.plans import lines as line_plans
from keyscope.plans.index_updates import add_to_index, merge_small
from keyscope.session import fresh_path
from keyscope.sources import published
from keyscope.sources.tables import search_prefixes

LOG_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"

# Additions that a saved index holds before small ones are merged.
MOST_ADDITIONS = 16

# DuckDB checks: once the stream has been read to its end, each job's table
# equals the batch answer over the whole input.
STREAM_INDEX_LINES_SQL = line_plans.KEYED_LINES_SQL
STREAM_UNKEYED_LINES_SQL = line_plans.UNKEYED_LINES_SQL
STREAM_SEARCH_LINES_SQL = batch_plans.SEARCH_LINES_MANY_SQL
STREAM_KEY_COUNTS_SQL = keyspace_plans.KEY_COUNTS_SQL
STREAM_PREFIX_COUNTS_SQL = (
    "SELECT prefix_no, prefix, n_matches FROM ("
    + batch_plans.SEARCH_MANY_SQL + ")")
STREAM_EXTEND_INDEX_SQL = (
    "SELECT line_id, key, line FROM (" + index_plans.INDEX_LOG_FILES_SQL + ")")


def read_line_stream(spark: SparkSession, path: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files at ``path``, a folder or a glob, as a stream of lines.

    A batch takes four files for each core unless told otherwise, so a backlog
    keeps the whole cluster busy.
    """
    files = files_per_batch or 4 * spark.sparkContext.defaultParallelism
    return (spark.readStream.schema(LOG_LINES_SCHEMA)
            .option("maxFilesPerTrigger", files)
            .parquet(path))


def _append(rows: DataFrame, location: str) -> None:
    query = (rows.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{location}/_checkpoint")
             .trigger(availableNow=True)
             .start(f"{location}/table"))
    query.awaitTermination()


def _counts(rows: DataFrame, location: str) -> None:
    table = f"{location}/table"

    def append_changed(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(table)

    query = (rows.writeStream.outputMode("update")
             .option("checkpointLocation", f"{location}/_checkpoint")
             .foreachBatch(append_changed)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_counts(spark: SparkSession, location: str, key_cols: list[str],
                schema: str) -> DataFrame:
    """Current counts of a count job: each key's row from its latest batch.

    A job that has not had a line yet has no table, which means no counts.
    """
    try:
        rows = spark.read.parquet(f"{location}/table")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    # A replayed batch repeats its rows exactly, so any row of a key's
    # latest batch is the current one. The aggregate combines map-side, so a
    # key that changed in every batch still moves one row per task.
    values = [c for c in rows.columns if c not in (*key_cols, "batch_id")]
    return rows.groupBy(*key_cols).agg(
        *[F.max_by(c, "batch_id").alias(c) for c in values])


def run_index_lines(stream: DataFrame, location: str) -> None:
    """Append keyed lines, ids unchanged and lines untrimmed."""
    _append(keyed(stream), location)


def run_unkeyed_lines(stream: DataFrame, location: str) -> None:
    """Append lines without a key to the quarantine table."""
    _append(unkeyed_lines(stream), location)


def run_search_lines(stream: DataFrame, prefixes: DataFrame, location: str) -> None:
    """Append every line matching a watched prefix, once per prefix."""
    matches = prefix_join(keyed(stream), "key", prefixes)
    _append(matches.select("prefix_no", "line_id", "line"), location)


def run_key_counts(stream: DataFrame, location: str) -> None:
    """Keep per-key line counts up to date."""
    counts = keyed(stream).groupBy("key").agg(F.count(F.lit(1)).alias("n_lines"))
    _counts(counts, location)


def run_prefix_counts(stream: DataFrame, prefixes: DataFrame, location: str) -> None:
    """Keep match counts of the watched prefixes up to date."""
    hits = prefix_join(keyed(stream), "key", prefixes)
    counts = hits.groupBy("prefix_no").agg(F.count(F.lit(1)).alias("n_matches"))
    _counts(counts, location)


def run_extend_index(stream: DataFrame, location: str,
                     most_additions: int = MOST_ADDITIONS) -> None:
    """Add lines to the saved index at ``location`` as they arrive.

    Without an index there, one is begun. Lines are numbered batch by batch, in
    the order of their ids within one. A batch that comes again after a stop adds
    nothing. Beyond ``most_additions``, small additions are merged, which removes
    the files they were in; searches that began before may fail and can be
    repeated.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            published.latest_generation(spark, location)
        except FileNotFoundError:
            index_plans.build_index(batch.limit(0), location)
        add_to_index(batch, location, name=f"batch {batch_id}", follows=f"batch {batch_id - 1}")
        if len(published.current_generations(spark, location)) > most_additions:
            merge_small(spark, location)

    query = (stream.writeStream.foreachBatch(add)
             .option("checkpointLocation", f"{location}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    # As a glob, the path may name one file or a folder of part files.
    return read_line_stream(spark, f"{tables_dir.rstrip('/')}/log_lines.parquet*")


def stream_index_lines(spark: SparkSession, tables_dir: str,
                       location: str | None = None) -> DataFrame:
    """``line_id, key, line``: keyed lines appended as they arrive."""
    location = location or fresh_path(spark, "stream-index")
    run_index_lines(_lines(spark, tables_dir), location)
    return spark.read.parquet(f"{location}/table").select("line_id", "key", "line")


def stream_extend_index(spark: SparkSession, tables_dir: str,
                        location: str | None = None) -> DataFrame:
    """``line_id, key, line`` of a saved index that grows with the stream."""
    location = location or fresh_path(spark, "stream-saved-index")
    run_extend_index(_lines(spark, tables_dir), location)
    return index_plans.read_index(spark, location).select("line_id", "key", "line")


def stream_unkeyed_lines(spark: SparkSession, tables_dir: str,
                         location: str | None = None) -> DataFrame:
    """``line_id, line, blank``: unkeyed lines diverted as they arrive."""
    location = location or fresh_path(spark, "stream-quarantine")
    run_unkeyed_lines(_lines(spark, tables_dir), location)
    return spark.read.parquet(f"{location}/table").select("line_id", "line", "blank")


def stream_search_lines(spark: SparkSession, tables_dir: str,
                        location: str | None = None) -> DataFrame:
    """``prefix_no, line_id, line``: matches of the watched prefixes."""
    location = location or fresh_path(spark, "stream-search")
    run_search_lines(_lines(spark, tables_dir), search_prefixes(spark, tables_dir), location)
    return spark.read.parquet(f"{location}/table").select("prefix_no", "line_id", "line")


def stream_key_counts(spark: SparkSession, tables_dir: str,
                      location: str | None = None) -> DataFrame:
    """``key, n_lines``: per-key counts maintained while lines stream in."""
    location = location or fresh_path(spark, "stream-key-counts")
    run_key_counts(_lines(spark, tables_dir), location)
    return read_counts(spark, location, ["key"], "key string, n_lines bigint").select(
        "key", F.col("n_lines").cast("bigint"))


def stream_prefix_counts(spark: SparkSession, tables_dir: str,
                         location: str | None = None) -> DataFrame:
    """``prefix_no, prefix, n_matches``: running counts, zeros kept."""
    location = location or fresh_path(spark, "stream-prefix-counts")
    prefixes = search_prefixes(spark, tables_dir)
    run_prefix_counts(_lines(spark, tables_dir), prefixes, location)
    counts = read_counts(spark, location, ["prefix_no"], "prefix_no int, n_matches bigint")
    return (prefixes.select("prefix_no", "prefix").join(counts, "prefix_no", "left")
            .select("prefix_no", "prefix",
                    F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches")))
