"""Context, precursors, merging, routing, growth and import on made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest
from model import is_blank, key_of, matches
from table_checks import duckdb_rows, prefixes_df, rows_of

from keyscope.operators import reading_order as R
from keyscope.plans import growth, import_logs, routes
from keyscope.plans import reading_order as jobs

KEYS = "ab..a.....b.a" + "." * 12 + "ca"


@pytest.fixture(scope="module")
def rows():
    """Two files whose lines alternate; a dot is a line without a key."""
    made = []
    for i, key in enumerate(KEYS):
        for f in (0, 1):
            time = f"2024-01-{16 - f} 09:00:{i % 7:02d}.{i}"
            made.append((10 * i + f, f"f{f}", f"  part {i} " if key == "." else f"{time} {key}.x {i}"))
    return [*made, (5, "f0", " "), (1000, "f2", "nothing keyed"), (1001, "f2", "")]


@pytest.fixture(scope="module")
def lines(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line string")


@pytest.fixture(params=[15, 1_000_000])
def pieces(request, monkeypatch):
    """Pieces of files that hold few lines, or all."""
    monkeypatch.setattr(R, "IDS_PER_PIECE", request.param)


def _files(rows):
    return [sorted(r for r in rows if r[1] == name) for name in sorted({r[1] for r in rows})]


@pytest.mark.parametrize("prefix, n", [("a", 0), ("a", 2), ("b.", 3), ("", 1), (None, 3), ("z", 3)])
def test_lines_around_matches(lines, rows, pieces, prefix, n):
    want = set()
    for listed in _files(rows):
        hits = [matches(key_of(r[2]), prefix) for r in listed]
        block = None
        for i, row in enumerate(listed):
            if any(hits[max(0, i - n):i + n + 1]):
                block = row[0] if block is None else block
                want.add((*row, hits[i], block))
            else:
                block = None
    assert {tuple(r) for r in R.match_context(lines, prefix, n).collect()} == want


def test_a_negative_context_is_rejected(lines):
    with pytest.raises(ValueError):
        R.match_context(lines, "a", -1)


def test_keys_before_matches(spark, lines, rows, monkeypatch):
    monkeypatch.setattr(R, "IDS_PER_PIECE", 4)
    led = []
    for listed in _files(rows):
        keys = [key_of(r[2]) for r in listed if key_of(r[2])]
        led += [(k, set(keys[max(0, i - 3):i])) for i, k in enumerate(keys)]
    prefixes = ["a", "", None, "z", "b.x"]
    want = {}
    for no, prefix in enumerate(prefixes, 1):
        under = [before for k, before in led if matches(k, prefix)]
        for key in set().union(*under):
            n = sum(key in before for before in under)
            share = sum(key in before for _, before in led) / len(led)
            want[no, key] = (n, len(under), pytest.approx(n / len(under) / share))
    found = R.key_precursors(lines, prefixes_df(spark, prefixes), 3).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == want


def test_merged_files_keep_events_together(lines, rows, pieces):
    placed = []
    for listed in _files(rows):
        event = ("", -1)
        for i, _, line in listed:
            if key_of(line):
                event = (line[:10] + line[11:].split(" ")[0], i)
            if not is_blank(line):
                placed.append((*event, i, line.rstrip()))
    found = R.merge_by_time(lines).orderBy("merged_no").collect()
    assert [(r.merged_no, r.line_id, r.line) for r in found] == [
        (n, *row[2:]) for n, row in enumerate(sorted(placed))]


def test_each_line_goes_to_the_longest_prefix(spark, lines, rows, scratch):
    prefixes = ["a", "a.x", "a.x", None, "c", "zz"]
    routes.save_routes(routes.route(lines, prefixes_df(spark, prefixes)), scratch)
    saved = routes.read_routes(spark, scratch)
    want = {"a": 2, "c": 5}
    assert {(r.line_id, r.prefix_no) for r in saved.collect()} == {
        (i, want.get((key_of(line) or " ")[0])) for i, _, line in rows}
    files = saved.where("prefix_no = 5").select("_metadata.file_path").distinct().collect()
    assert files and all("prefix_no=5" in f.file_path for f in files)


def test_days_are_added_without_older_lines(spark, scratch):
    def day(n, keys):
        return spark.createDataFrame([(f"2024-01-{n} 10:00:00 {k}",) for k in keys], "line string")

    growth.add_days(day(15, "abc"), scratch)
    growth.add_days(day(17, "cd"), scratch)
    growth.add_days(day(15, "ae"), scratch)
    found = growth.growth(spark, scratch).orderBy("day").collect()
    assert [(r[0][-2:], round(r[1]), round(r[2])) for r in found] == [("15", 4, 4), ("17", 2, 5)]


def test_estimates_are_near_the_exact_growth(spark, sf001):
    exact = {r[0]: r[1:] for r in duckdb_rows(growth.EXACT_KEY_GROWTH_SQL, sf001)}
    found = {r[0]: tuple(r)[1:] for r in growth.key_growth(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(a / b - 1) < 0.05 for day in exact for a, b in zip(found[day], exact[day]))


def test_records_have_times_and_whole_messages(spark):
    texts = ["lost", "2024-01-15 09:00:00.1234567  K.a   first  ", "", "  more ", "2024-02-30 09:00:00 K.b",
             "2024-01-15\t09:00:01 K.c x", "2024-01-15 09:00:01.2.3 K.d x", "٢٠٢٤-01-15 09:00:01 K.e x",
             "2024-01-15 09:00:01. K.f x"]
    lines = spark.createDataFrame([(7, i, t) for i, t in enumerate(texts, 1)],
                                  "file_id bigint, line_no bigint, line string")
    found = import_logs.records(lines).orderBy("file_line_no").collect()
    nine = dt.datetime(2024, 1, 15, 9)
    assert [tuple(r)[1:] for r in found] == [
        (2, nine.replace(microsecond=123456), "K.a", "first\n  more"), (5, None, "K.b", ""),
        (6, nine.replace(second=1), "K.c", "x"), (7, None, "K.d", "x"), (8, None, "K.e", "x"),
        (9, None, "K.f", "x")]


@pytest.mark.parametrize("job, sql", [
    (jobs.match_context, jobs.MATCH_CONTEXT_SQL),
    (jobs.merge_logs_by_time, jobs.MERGE_LOGS_BY_TIME_SQL),
    (jobs.key_precursors, jobs.KEY_PRECURSORS_SQL),
    (routes.route_lines, routes.ROUTE_LINES_SQL),
    (import_logs.import_log_files, import_logs.IMPORT_LOG_FILES_SQL),
])
def test_jobs_match_sql(spark, odd, job, sql):
    assert rows_of(job(spark, odd)) == duckdb_rows(sql, odd)
