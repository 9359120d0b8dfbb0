"""Log lines stored in the order of their ids, to look few of them up quickly.

An index by key answers which lines match, but not where a line with a given id
lies. This second layout does: ids that are wanted become a few ranges, and the
reader passes over all row groups outside them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscope.operators.postings import search_ids
from keyscope.session import fits_broadcast, fresh_path
from keyscope.sources import published
from keyscope.sources.tables import key_postings, log_lines

# Small row groups, so that a range of ids meets little else.
ROW_GROUP_BYTES = 8 * 1024 * 1024

MAX_RANGES = 100


def store_lines(lines: DataFrame, location: str) -> str:
    """Save ``line_id, line`` by id at ``location``; returns the generation."""
    gen = published.new_generation()
    (lines.select("line_id", "line").repartitionByRange("line_id").sortWithinPartitions("line_id")
     .write.option("parquet.block.size", ROW_GROUP_BYTES)
     .parquet(published.generation_path(location, gen, "lines")))
    published.commit(lines.sparkSession, location, gen)
    return gen


def in_ranges(ids: np.ndarray, column: str = "line_id") -> Column:
    """Whether a column lies in one of few ranges that hold all ``ids``.

    The ranges are cut at the widest gaps.
    """
    if not len(ids):
        return F.lit(False)
    ids = np.sort(ids)
    gaps = np.diff(ids)
    cuts = np.sort(np.argsort(-gaps, kind="stable")[:MAX_RANGES - 1])
    cuts = cuts[gaps[cuts] > 1]
    lows, highs = ids[np.r_[0, cuts + 1]], ids[np.r_[cuts, len(ids) - 1]]
    return reduce(Column.__or__, [F.col(column).between(int(a), int(b))
                                  for a, b in zip(lows, highs)])


def fetch_stored(spark: SparkSession, location: str, ids: DataFrame) -> DataFrame:
    """``line_id, line`` of the stored lines whose id is in ``ids``, each once.

    Ids without a line are passed over. Where the ids are too many to send to
    every task, all lines are read.
    """
    wanted = ids.select("line_id").where("line_id is not null").distinct()
    stored = published.read_current(spark, location, "lines")
    if fits_broadcast(wanted):
        ranges = in_ranges(wanted.toArrow().column(0).to_numpy())
        return stored.where(ranges).join(F.broadcast(wanted), "line_id", "left_semi")
    return stored.join(wanted, "line_id", "left_semi")


def fetch_stored_lines(spark: SparkSession, tables_dir: str, prefix: str | None = "ERROR",
                       location: str | None = None) -> DataFrame:
    """The lines posted under keys that start with ``prefix``, from stored lines.

    With no ``location``, ``log_lines`` is first stored in a fresh one.
    """
    if location is None:
        location = fresh_path(spark, "lines-by-id")
        store_lines(log_lines(spark, tables_dir), location)
    return fetch_stored(spark, location, search_ids(key_postings(spark, tables_dir), prefix))
