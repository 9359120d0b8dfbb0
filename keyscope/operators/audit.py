"""Compare the entries of an index with the log lines they were made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_entries(entries: DataFrame, logged: DataFrame) -> DataFrame:
    """``line_id, fault, log_key, index_key`` for every line where both disagree.

    Both have ``line_id, key, line``; ``logged`` is what the index should hold,
    one row per line. A fault is ``missing``, if the index lacks the line,
    ``surplus``, if the log does, ``changed``, if an entry has another key or
    text, or ``repeated``. Of several keys in the index, the smallest is shown.

    Only a hash of key and text is compared, so no text is shuffled.
    """
    def side(rows: DataFrame, n_log: int) -> DataFrame:
        return rows.select("line_id", F.lit(n_log).alias("in_log"),
                           F.lit(1 - n_log).alias("in_index"), "key",
                           F.xxhash64("key", "line").alias("digest"))

    def key_in(side: str):
        return F.min(F.when(F.col(side) == 1, F.col("key")))

    found = (side(logged, 1).union(side(entries, 0)).groupBy("line_id")
             .agg(F.sum("in_log").alias("in_log"), F.sum("in_index").alias("in_index"),
                  (F.min("digest") != F.max("digest")).alias("differs"),
                  key_in("in_log").alias("log_key"), key_in("in_index").alias("index_key")))
    fault = (F.when(F.col("in_index") == 0, "missing").when(F.col("in_log") == 0, "surplus")
             .when(F.col("differs"), "changed").when(F.col("in_index") > 1, "repeated"))
    return (found.select("line_id", fault.alias("fault"), "log_key", "index_key")
            .where("fault is not null"))
