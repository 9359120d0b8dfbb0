"""Follow the number of distinct keys from day to day.

Each day's keys are kept as a sketch. Sketches merge, so a new day, or late lines
of an old one, are added without reading any line again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyscope.functions import columns as C
from keyscope.functions.patterns import render_sql
from keyscope.operators.keys import extract_keys, keyed_only
from keyscope.operators.keyspace import SKETCH_LOG_BUCKETS
from keyscope.session import fresh_path
from keyscope.sources import published
from keyscope.sources.tables import log_lines


def add_days(lines: DataFrame, location: str) -> str:
    """Add the keys of ``lines`` to the days at ``location``; returns the generation.

    Adding the same lines again changes no estimate.
    """
    spark = lines.sparkSession
    try:
        earlier = published.current_generations(spark, location)
    except FileNotFoundError:
        earlier = []
    gen = published.new_generation()
    (keyed_only(extract_keys(lines.select("line")))
     .groupBy(C.written_day("line").alias("day"))
     .agg(F.hll_sketch_agg("key", SKETCH_LOG_BUCKETS).alias("keys"))
     .coalesce(1).write.parquet(published.generation_path(location, gen, "days")))
    published.commit(spark, location, gen, earlier)
    return gen


def growth(spark: SparkSession, location: str) -> DataFrame:
    """``day, n_keys_est, n_keys_so_far_est`` of every day, as written in the lines.

    There is one small row per day, so one task can go through them in order.
    """
    days = spark.read.parquet(*[published.generation_path(location, gen, "days")
                                for gen in published.current_generations(spark, location)])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = days.groupBy("day").agg(F.hll_union_agg("keys").alias("keys"))
    return (merged.withColumn("all", F.hll_union_agg("keys").over(so_far))
            .select("day", F.hll_sketch_estimate("keys").cast("double").alias("n_keys_est"),
                    F.hll_sketch_estimate("all").cast("double").alias("n_keys_so_far_est")))


# DuckDB check: the exact numbers, which the estimates come near to.
EXACT_KEY_GROWTH_SQL = render_sql("""
WITH k AS (SELECT DISTINCT substring(line, 1, 10) AS day,
                  regexp_extract(line, $KEY_PATTERN$, 1) AS key
           FROM log_lines WHERE regexp_extract(line, $KEY_PATTERN$, 1) <> ''),
f AS (SELECT key, min(day) AS day FROM k GROUP BY key)
SELECT day, count(*)::DOUBLE AS n_keys,
       (SELECT count(*) FROM f WHERE f.day <= k.day)::DOUBLE AS n_keys_so_far
FROM k GROUP BY day
""")


def key_growth(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """How many distinct keys ``log_lines`` had on and up to each day."""
    location = location or fresh_path(spark, "key-growth")
    add_days(log_lines(spark, tables_dir), location)
    return growth(spark, location)
