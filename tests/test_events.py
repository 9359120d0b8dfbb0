"""Events, message patterns, hourly volume and text files on made-up lines."""

from __future__ import annotations

from collections import Counter

import pytest
from model import is_blank, key_of
from table_checks import duckdb_rows, prefixes_df, rows_of

from keyscope.operators import events, reading_order
from keyscope.plans import events as jobs
from keyscope.plans import index, text, text_index, word_index
from keyscope.sources.text import lines_in_folder, restore_byte_order_marks

LINES = [
    "  before any key", "2024-01-15 09:00:00.1 ERROR.db  took 12.5ms at 10 ", "   at line 7  ",
    "", "2024-99-15 10:00:00 ERROR.db took 3.25ms at 4", "2024-01-15 09:59:59 INFO.up",
    "caused by", "\t", "  more", "2024-01-15 09:30:00 ERROR.db.slow # 5",
]


@pytest.fixture(scope="module")
def lines(spark):
    """Two files whose lines alternate, with ids that lie apart."""
    return spark.createDataFrame(
        [(10 * i + f, f"f{f}", line) for i, line in enumerate(LINES) for f in (0, 1)],
        "line_id bigint, file_name string, line string")


@pytest.mark.parametrize("ids_per_piece", [1, 25, 1_000_000])
def test_events_take_the_lines_that_follow(lines, monkeypatch, ids_per_piece):
    monkeypatch.setattr(reading_order, "IDS_PER_PIECE", ids_per_piece)
    expected = []
    for f in (0, 1):
        for i, line in enumerate(LINES):
            if key_of(line):
                expected.append([10 * i + f, f"f{f}", key_of(line), 0, []])
            if not is_blank(line) and i:
                expected[-1][3] += 1
                expected[-1][4].append(line.rstrip())
    assert rows_of(events.join_events(lines)) == sorted(
        (*e[:4], "\n".join(e[4])) for e in expected)


def test_patterns_mask_numbers(lines):
    assert rows_of(events.message_patterns(lines)) == [
        ("ERROR.db", "took #.#ms at #", 4, 10), ("ERROR.db.slow", "# #", 2, 90), ("INFO.up", "", 2, 50)]


@pytest.mark.parametrize("since, found", [
    ("2024-01-15 09:00:00.2", [("ERROR.db.slow", "# #", "new", 2, 90), ("INFO.up", "", "new", 2, 50)]),
    ("2024-01-15 09:45", [("ERROR.db.slow", "# #", "gone", 2, 91), ("INFO.up", "", "new", 2, 50)]),
    ("2025", [("ERROR.db", "took #.#ms at #", "gone", 4, 41), ("ERROR.db.slow", "# #", "gone", 2, 91),
              ("INFO.up", "", "gone", 2, 51)]),
])
def test_patterns_that_begin_or_end(lines, since, found):
    assert rows_of(events.pattern_changes(lines, since)) == found
    assert events.pattern_changes(lines.limit(0), since).count() == 0


def test_activity_counts_each_prefix_and_hour(spark, lines):
    prefixes = ["ERROR", "ERROR", "", None, "ERROR.db.", "none"]
    expected = Counter()
    for line in LINES * 2:
        for i, p in enumerate(prefixes):
            if key_of(line) and p is not None and key_of(line).startswith(p):
                expected[i + 1, p, line[:13]] += 1
    found = rows_of(events.prefix_activity(lines, prefixes_df(spark, prefixes)))
    assert found == sorted((*k, n) for k, n in expected.items())


def test_lines_are_the_same_however_a_file_is_split(spark, tmp_path):
    content = "".join(f"line {i}{' ' * (i % 3)}" + ("\r\n", "\n", "\r", "\r\n\r\n")[i % 4]
                      for i in range(40))
    (tmp_path / "one.log").write_bytes(content.encode())
    # In short splits, borders fall on every place of a line break.
    spark.conf.set("spark.sql.files.maxPartitionBytes", 17)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        found = lines_in_folder(spark, str(tmp_path)).lines.orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = content.replace("\r\n", "\n").replace("\r", "\n").split("\n")[:-1]
    assert [(r.line_no, r.line) for r in found] == list(enumerate(want, 1))


def test_text_files_are_indexed_with_their_positions(spark, tmp_path):
    keyed = "2024-01-15 09:00:00 K.{} x"
    folder = tmp_path / "in"
    (folder / "sub").mkdir(parents=True)
    # The last two files are corrupted or empty on purpose.
    for name, content in {
            "a b%+.log": f"\n{keyed.format(1)}\r\n\rno key\r{keyed.format(2)} \u2028 \n".encode(),
            "b.log": ("\ufeff" + keyed.format(3) + "\n" + keyed.format(4)).encode(),
            "sub/b.log": (keyed.format(6) + "\r\n").encode() * 2,
            "c.log": keyed.format(5).encode() + b"\xff\nvalid again", "d.log": b""}.items():
        (folder / name).write_bytes(content)
    location = str(tmp_path / "index")
    text_index.index_text(lines_in_folder(spark, str(folder)), location)
    found = text_index.search_text_index(spark, location, "K.").orderBy("line_no").collect()
    assert [(r.line_no, r.file_name.partition("/in/")[2], r.file_line_no, r.key) for r in found] == [
        (0, "a b%+.log", 2, "K.1"), (2, "a b%+.log", 5, "K.2"), (4, "b.log", 2, "K.4"),
        *[(5 + i, "sub/b.log", 1 + i, "K.6") for i in range(2)]]
    rejected = index.read_index(spark, location, "rejected").collect()
    assert [r.file_name.rsplit("/")[-1] for r in rejected] == ["c.log"]


def test_lines_of_stores_without_a_reader_stay_as_they_are(spark):
    lines = spark.createDataFrame([("s3a://logs/a.log", 1, "x"), ("s3a://logs/a.log", 2, "y")],
                                  "file_name string, line_no long, line string")
    assert rows_of(restore_byte_order_marks(lines)) == rows_of(lines)


@pytest.mark.parametrize("job, sql", [
    (jobs.log_events, jobs.LOG_EVENTS_SQL),
    (jobs.message_patterns, jobs.MESSAGE_PATTERNS_SQL),
    (jobs.pattern_changes, jobs.PATTERN_CHANGES_SQL),
    (jobs.prefix_activity, jobs.PREFIX_ACTIVITY_SQL),
    (text_index.index_text_files, text_index.INDEX_TEXT_FILES_SQL),
    (text.read_log_text, text.READ_LOG_TEXT_SQL),
    (word_index.index_line_words, word_index.INDEX_LINE_WORDS_SQL),
    (word_index.search_line_words, word_index.SEARCH_LINE_WORDS_SQL),
    (index.index_lines_by_rule, index.INDEX_LINES_BY_RULE_SQL),
])
def test_jobs_match_sql(spark, odd, job, sql):
    assert rows_of(job(spark, odd)) == duckdb_rows(sql, odd)
