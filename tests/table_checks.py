"""Helpers that make small tables and compare results as plain rows."""

from __future__ import annotations

import math
from pathlib import Path

TABLES = ("log_lines", "log_records", "key_postings", "search_prefixes",
          "key_taxonomy", "message_catalogue", "pages", "log_files")


def lines_df(spark, texts):
    """A ``line_id, line`` table with ids 0, 1, 2, ... for ``texts``."""
    return spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string")


def prefixes_df(spark, prefixes):
    """A ``prefix_no, prefix`` workload numbered from 1."""
    return spark.createDataFrame([(i + 1, p) for i, p in enumerate(prefixes)],
                                 "prefix_no int, prefix string")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


def rows_of(df) -> list[tuple]:
    """Spark rows as sortable tuples, nulls first."""
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()),
                  key=lambda t: tuple((v is not None, v) for v in t))


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB over the Parquet tables registered as views."""
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    got = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(_norm(v) for v in r) for r in got),
                  key=lambda t: tuple((v is not None, v) for v in t))
