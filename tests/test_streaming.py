"""Streaming jobs: files arrive over time and jobs stop and restart between them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from table_checks import duckdb_rows, prefixes_df, rows_of

from keyscope.plans import index
from keyscope.plans.index_updates import add_to_index
from keyscope.sources import published
from keyscope.streaming import jobs as S
from model import key_of, matches

TS = "2024-01-15 09:00:00.000"
ARRIVALS = [
    [f"{TS}  ERROR.db.timeout  a", "prose without a header", f"{TS}  INFO.api  b", "  "],
    [f"{TS}  ERROR.db.timeout  a", f"{TS}  ERROR.disk  c", f"{TS}\tWARN.mem  d"],
    [f"{TS}  INFO.api  b", f" {TS}  INFO.api  indented", f"{TS}  "],
]


def _write_arrival(spark, folder, arrival_no, start_id):
    texts = ARRIVALS[arrival_no]
    rows = [(start_id + i, f"f{arrival_no}.log", i + 1, t) for i, t in enumerate(texts)]
    (spark.createDataFrame(rows, S.LOG_LINES_SCHEMA).coalesce(1)
     .write.parquet(f"{folder}/arrival={arrival_no}", mode="errorifexists"))
    return start_id + len(texts)


def test_jobs_survive_restarts_and_match_the_batch_answer(spark, scratch):
    source = f"{scratch}/incoming"
    prefixes = prefixes_df(spark, ["ERROR", "INFO.api", "", "none"])
    seen, next_id = [], 0
    for arrival_no in range(len(ARRIVALS)):
        next_id = _write_arrival(spark, source, arrival_no, next_id)
        seen += ARRIVALS[arrival_no]
        for _ in range(2):  # a second run with nothing new changes nothing
            stream = S.read_line_stream(spark, source)
            S.run_index_lines(stream, f"{scratch}/index")
            S.run_key_counts(S.read_line_stream(spark, source), f"{scratch}/counts")
            S.run_prefix_counts(S.read_line_stream(spark, source), prefixes,
                                f"{scratch}/prefix-counts")
            S.run_unkeyed_lines(S.read_line_stream(spark, source), f"{scratch}/unkeyed")
            S.run_search_lines(S.read_line_stream(spark, source), prefixes, f"{scratch}/found")

        keys = [key_of(t) for t in seen]
        indexed = sorted(r.line_id for r in
                         spark.read.parquet(f"{scratch}/index/table").collect())
        assert indexed == [i for i, k in enumerate(keys) if k]

        unkeyed = spark.read.parquet(f"{scratch}/unkeyed/table").collect()
        assert sorted(r.line_id for r in unkeyed) == [i for i, k in enumerate(keys) if not k]
        found = spark.read.parquet(f"{scratch}/found/table").collect()
        assert sorted((r.prefix_no, r.line_id) for r in found) == [
            (n, i) for n, p in enumerate(["ERROR", "INFO.api", "", "none"], 1)
            for i, k in enumerate(keys) if matches(k, p)]

        counts = S.read_counts(spark, f"{scratch}/counts", ["key"],
                               "key string, n_lines bigint").collect()
        assert {r.key: r.n_lines for r in counts} == Counter(k for k in keys if k)

        got = {r.prefix_no: r.n_matches for r in S.read_counts(
            spark, f"{scratch}/prefix-counts", ["prefix_no"],
            "prefix_no int, n_matches bigint").collect()}
        want = {n: sum(matches(k, p) for k in keys)
                for n, p in enumerate(["ERROR", "INFO.api", "", "none"], 1)}
        assert {n: got.get(n, 0) for n in want} == want


def test_tables_of_one_or_many_files_give_the_batch_answer(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    lines.repartition(5).write.parquet(f"{scratch}/log_lines.parquet")
    spark.read.parquet(f"{sf001}/search_prefixes.parquet").write.parquet(
        f"{scratch}/search_prefixes.parquet")
    for job in (S.stream_index_lines, S.stream_unkeyed_lines, S.stream_search_lines,
                S.stream_key_counts, S.stream_prefix_counts):
        one = rows_of(job(spark, sf001))
        assert one and rows_of(job(spark, scratch)) == one


def test_a_saved_index_grows_with_the_stream(spark, scratch):
    source, location = f"{scratch}/incoming", f"{scratch}/saved"
    seen, next_id = [], 0
    for arrival_no, arrival in enumerate(ARRIVALS):
        next_id = _write_arrival(spark, source, arrival_no, next_id)
        seen += arrival
        for _ in range(2):
            S.run_extend_index(S.read_line_stream(spark, source), location, most_additions=2)
        numbered = [(i, t.rstrip()) for i, t in enumerate(seen) if t.strip()]
        want = [(n, i, key_of(t), t) for n, (i, t) in enumerate(numbered) if key_of(t)]
        assert sorted(map(tuple, index.read_index(spark, location).collect())) == want
        assert len(published.current_generations(spark, location)) <= 3
        found = index.search_index(spark, location, "ERROR").collect()
        assert sorted(r.line_id for r in found) == [i for _, i, k, _ in want if matches(k, "ERROR")]


def test_a_batch_that_comes_again_adds_nothing(spark, scratch, monkeypatch):
    source, location = f"{scratch}/incoming", f"{scratch}/saved"
    _write_arrival(spark, source, 1, 0)

    def stop_after_adding(*args, **names):
        add_to_index(*args, **names)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(S, "add_to_index", stop_after_adding)
        with pytest.raises(StreamingQueryException):
            S.run_extend_index(S.read_line_stream(spark, source), location)
    S.run_extend_index(S.read_line_stream(spark, source), location)
    assert index.read_index(spark, location).count() == len(ARRIVALS[1])


def test_saved_index_of_a_stream_matches_sql(spark, odd):
    assert rows_of(S.stream_extend_index(spark, odd)) == duckdb_rows(S.STREAM_EXTEND_INDEX_SQL, odd)
