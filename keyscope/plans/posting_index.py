"""A persisted postings index that takes batches idempotently.

The location holds two append-only Parquet tables: ``postings`` with one
row per stored ``(key, line_id)`` pair and the batch that first brought it,
and ``_applied`` with one row per batch whose pairs are all stored. Applying
a batch appends only the pairs not stored yet (an anti-join against the
stored pairs on both columns, so a hot key spreads over all tasks), then
records the batch. A stop between the two steps is harmless: the batch is
applied again on restart and the anti-join finds nothing new.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscope.operators.postings import clean_postings, new_pairs

_SCHEMA = "key string, line_id bigint, first_batch int"


class PostingIndex:
    """Postings stored at ``location``, grown one batch at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.postings_path = f"{self.location}/postings"
        self.applied_path = f"{self.location}/_applied"

    def _read_or_empty(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The stored pairs: ``key, line_id, first_batch``."""
        return self._read_or_empty(self.postings_path, _SCHEMA)

    def applied_batches(self) -> list[int]:
        """Batches already applied, in order (one small row per batch)."""
        rows = (self._read_or_empty(self.applied_path, "batch_no int")
                .select("batch_no").distinct().collect())
        return sorted(r.batch_no for r in rows)

    def add(self, pairs: DataFrame, batch_no: int) -> None:
        """Append the pairs of ``pairs`` that are not stored yet."""
        fresh = new_pairs(self.read(), pairs).withColumn(
            "first_batch", F.lit(batch_no).cast("int"))
        fresh.write.mode("append").parquet(self.postings_path)

    def apply_batch(self, postings: DataFrame, batch_no: int) -> bool:
        """Apply one batch unless it was applied before; True if applied now."""
        if batch_no in self.applied_batches():
            return False
        self.add(postings.filter(F.col("batch_no") == batch_no), batch_no)
        (self.spark.createDataFrame([(batch_no,)], "batch_no int")
         .coalesce(1).write.mode("append").parquet(self.applied_path))
        return True

    def apply_all(self, postings: DataFrame) -> list[int]:
        """Apply every batch of ``postings`` that was not applied yet.

        All are applied in one pass, as a pair belongs to the first batch that
        has it. Returns the batches applied by this call. Only the list of batch
        numbers reaches the driver.
        """
        done = self.applied_batches()
        pending = postings.where(~F.col("batch_no").isin(done))
        batches = sorted(r.batch_no for r in pending.select("batch_no").distinct().collect())
        if batches:
            first = (clean_postings(pending).groupBy("key", "line_id")
                     .agg(F.min("batch_no").cast("int").alias("first_batch")))
            fresh = first.join(new_pairs(self.read(), pending), ["key", "line_id"], "left_semi")
            fresh.select("key", "line_id", "first_batch").write.mode("append").parquet(
                self.postings_path)
            (self.spark.createDataFrame([(b,) for b in batches], "batch_no int")
             .coalesce(1).write.mode("append").parquet(self.applied_path))
        return batches
