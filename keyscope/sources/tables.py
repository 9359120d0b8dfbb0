"""Readers for the Parquet tables the jobs take as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines: ``line_id, file_name, line_no, line``."""
    return read_table(spark, tables_dir, "log_lines")


def log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structured records: ``record_id, ts, key, message``."""
    return read_table(spark, tables_dir, "log_records")


def key_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arbitrary postings: ``batch_no, key, line_id``."""
    return read_table(spark, tables_dir, "key_postings")


def search_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefix workloads: ``prefix_no, workload, prefix``."""
    return read_table(spark, tables_dir, "search_prefixes")


def key_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generator keys: ``level, category, leaf, level_weight``."""
    return read_table(spark, tables_dir, "key_taxonomy")


def message_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generator messages: ``key, messages``; key '*' is the fallback."""
    return read_table(spark, tables_dir, "message_catalogue")
