"""Session-level helpers: shared folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows, and of payload characters, a side table may have
# before it is broadcast to every executor instead of being shuffled.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_CHARS = 64 * 1024 * 1024

# Session setting naming a shared folder for the outputs of jobs that are not
# given an explicit location. When unset, a folder below the checkpoint
# folder is used.
WORK_DIR_CONF = "keyscope.work.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    On a cluster the folder must be set (``spark.checkpoint.dir``), as it has
    to be visible to every executor. Only a local session without one gets a
    fresh private folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyscope-checkpoint-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """Base folder for job outputs that were not given a location."""
    base = spark.conf.get(WORK_DIR_CONF, None)
    if base:
        return base.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/keyscope-work"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def fits_broadcast(df: DataFrame, text_cols: tuple[str, ...] = ()) -> bool:
    """Check that ``df`` is small enough to broadcast.

    Counts at most ``BROADCAST_MAX_ROWS + 1`` rows and sums the length of the
    named text columns over them, so the check itself stays cheap.
    """
    probe = df.limit(BROADCAST_MAX_ROWS + 1)
    chars = [F.coalesce(F.sum(F.length(c)), F.lit(0)) for c in text_cols]
    row = probe.agg(F.count(F.lit(1)), *chars).first()
    if row[0] > BROADCAST_MAX_ROWS:
        return False
    return sum(row[1:]) <= BROADCAST_MAX_CHARS


def maybe_broadcast(df: DataFrame, text_cols: tuple[str, ...] = ()) -> DataFrame:
    """Mark ``df`` for broadcast when it passes ``fits_broadcast``.

    A side that is too large is returned unmarked, and the join it takes part
    in is planned as a shuffle join instead.
    """
    return F.broadcast(df) if fits_broadcast(df, text_cols) else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a few-split input over all cores before CPU-heavy work.

    A table stored as one large row group is read by one task, which then
    runs every regex of a multi-pass job alone. When the input has fewer
    splits than half the session's parallelism, rows are dealt round-robin
    to that many partitions; a large input, with many splits, is returned
    unchanged and pays nothing.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= target:
        return df.repartition(target)
    return df
