"""Jobs over a folder of small made-up tables, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from keyscope.plans import index, keyspace, line_store, postings, records, text
from keyscope.sources import text as text_source

HEAD = "2024-01-15 09:00:00 "


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Five lines, of which 30 has no text and 40 no key, and what is posted about them."""
    folder = str(tmp_path_factory.mktemp("tables"))
    made = {
        "log_lines": ([(10, "f", 1, HEAD + "A.b one \t"), (20, "f", 2, HEAD + "A two"),
                       (30, "f", 3, " "), (40, "g", 1, "ü"), (50, "g", 2, HEAD + "B three")],
                      "line_id bigint, file_name string, line_no bigint, line string"),
        "key_postings": ([(0, "A.b", 10), (0, "A", 10), (0, "A", 20), (1, "A.c", 99), (1, "B", 50),
                          (1, "B", 50), (2, "", 20), (2, None, 20), (2, "A", None)],
                         "batch_no int, key string, line_id bigint"),
        "search_prefixes": ([(1, "mixed", "A"), (2, "mixed", "A."), (3, "mixed", ""), (4, "edge", None)],
                            "prefix_no int, workload string, prefix string"),
        "log_records": ([(1, dt.datetime(2024, 1, 15, 9, 0, 0, 123999), "A.b", "hi"),
                         (2, dt.datetime(2024, 1, 15, 9), None, "word"),
                         (3, dt.datetime(2024, 1, 15, 9), None, None)],
                        "record_id bigint, ts timestamp_ntz, key string, message string"),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_posted_ids_lead_to_lines(spark, tables):
    one, two, three = HEAD + "A.b one \t", HEAD + "A two", HEAD + "B three"
    for fetch in (postings.fetch_lines, line_store.fetch_stored_lines):
        assert _set(fetch(spark, tables, "A")) == {(10, one), (20, two)}
        assert _set(fetch(spark, tables, "A.c")) == set()
        assert _set(fetch(spark, tables, None)) == set()
    assert _set(postings.search_ids_many(spark, tables)) == {
        (1, 10), (1, 20), (1, 99), (2, 10), (2, 99), (3, 10), (3, 20), (3, 99), (3, 50)}
    assert _set(postings.fetch_lines_many(spark, tables)) == {
        (1, 10, one), (1, 20, two), (2, 10, one), (3, 10, one), (3, 20, two), (3, 50, three)}


def test_few_ids_become_few_ranges(spark, scratch):
    lines = spark.range(100_000).selectExpr("id AS line_id", "concat('line ', id) AS line")
    line_store.store_lines(lines, scratch)
    ids = [5, 6, 7, 70_000, 99_999, 100_001]
    found = line_store.fetch_stored(spark, scratch, spark.createDataFrame(
        [(i,) for i in [*ids, 5, None]], "line_id bigint"))
    assert _set(found) == {(i, f"line {i}") for i in ids[:-1]}
    # The reader itself gets the ranges, so that it can pass over row groups.
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        plan = line_store.fetch_stored(spark, scratch, spark.range(5, 8).withColumnRenamed(
            "id", "line_id"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(line_id,5)" in pushed and "LessThanOrEqual(line_id,7)" in pushed


def test_the_tree_of_prefixes(spark, tables):
    found = keyspace.prefix_hierarchy(spark, tables).orderBy("preorder_rank").collect()
    assert [tuple(r) for r in found] == [
        ("A", "", "A", 1, True, 2, 1, False, 1), ("A.", "A", ".", 2, False, 1, 1, True, 2),
        ("A.b", "A.", "b", 3, True, 1, 1, True, 3), ("B", "", "B", 1, True, 1, 2, True, 4)]


def test_index_statistics(spark, tables):
    assert _set(index.index_log_file_stats(spark, tables)) == {(4, 3, 3, 5)}


def test_written_text_reads_back_and_replaces_the_last(spark, tables, scratch, tmp_path):
    lines = spark.read.parquet(f"{tables}/log_lines.parquet")
    text.write_clean_text(lines.limit(1), scratch)
    report = text.write_clean_text(lines, scratch)
    want = [HEAD + "A.b one", HEAD + "A two", "ü", HEAD + "B three"]
    whole = "".join(f"{line}\n" for line in want).encode()
    assert (report.n_lines, report.n_bytes) == (4, len(whole))
    files = sorted(tmp_path.rglob("part-*.txt"))
    files = [f for f in files if "_commits" not in str(f)]
    assert b"".join(f.read_bytes() for f in files) == whole
    back = text_source.read_log_text(spark, text_source.current_text_path(spark, scratch))
    assert {r.line for r in back.collect()} == set(want)


def test_records_become_lines_with_keys(spark, tables):
    blank = " " * 35
    first = f"2024-01-15 09:00:00.123  {'A.b':<35}  hi"
    second = f"2024-01-15 09:00:00.000  {blank}  word"
    assert _set(records.index_log_records(spark, tables)) == {(1, "A.b", first), (2, "word", second)}
    exported = {tuple(r) for r in records.export_log_records(spark, tables).collect()}
    assert any(first in row for row in exported) and len(exported) == 3
    assert {r.record_id for r in records.search_record_keys(spark, tables, "A").collect()} == {1}
