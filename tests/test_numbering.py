"""Gap-free numbering and replaceable outputs, checked against plain sorting."""

from __future__ import annotations

import random

import pytest

from keyscope.operators import numbering as N
from keyscope.plans import index
from keyscope.sources import published


@pytest.fixture()
def tiny_pieces(monkeypatch):
    """Force many pieces even for a few hundred rows."""
    monkeypatch.setattr(N, "ROWS_PER_PIECE", 7)


def _ids():
    rng = random.Random(7)
    ids = set(rng.sample(range(-10**6, 10**6), 300))
    ids |= {2**62, 2**62 + 1, -(2**62), 0, 1}  # far apart and adjacent ids
    return sorted(ids)


def test_number_in_order_matches_a_sort(spark, tiny_pieces):
    ids = _ids()
    shuffled = ids[:]
    random.Random(3).shuffle(shuffled)
    df = spark.createDataFrame([(i, f"row {i}") for i in shuffled], "line_id bigint, line string")
    numbered, n = N.number_in_order(df, "line_id", "line_no", start=5)
    got = sorted((r.line_id, r.line_no) for r in numbered.collect())
    assert n == len(ids)
    assert got == [(i, k + 5) for k, i in enumerate(ids)]


def test_cut_points_from_a_superset_keep_numbers_exact(spark, tiny_pieces):
    ids = _ids()
    df = spark.createDataFrame([(i,) for i in ids], "line_id bigint")
    kept = df.filter("line_id % 3 != 0")
    numbered, n = N.number_in_order(kept, "line_id", "line_no", cut_from=df)
    want = [i for i in ids if i % 3 != 0]
    assert n == len(want)
    assert sorted((r.line_id, r.line_no) for r in numbered.collect()) == [
        (i, k) for k, i in enumerate(want)]


def test_number_in_order_on_empty_and_single_rows(spark):
    empty = spark.createDataFrame([], "line_id bigint")
    numbered, n = N.number_in_order(empty, "line_id", "line_no")
    assert n == 0 and numbered.collect() == []
    one = spark.createDataFrame([(42,)], "line_id bigint")
    numbered, n = N.number_in_order(one, "line_id", "line_no")
    assert n == 1 and [(r.line_id, r.line_no) for r in numbered.collect()] == [(42, 0)]


def test_latest_commit_wins_and_missing_location_fails(spark, scratch):
    location = f"{scratch}/out"
    with pytest.raises(FileNotFoundError):
        published.latest_generation(spark, location)
    first, second = published.new_generation(), published.new_generation()
    for gen, value in [(first, 1), (second, 2)]:
        spark.createDataFrame([(value,)], "v int").write.parquet(
            published.generation_path(location, gen, "t"))
    published.commit(spark, location, first)
    assert published.read_current(spark, location, "t").first().v == 1
    published.commit(spark, location, second)
    assert published.latest_generation(spark, location) == second
    assert published.read_current(spark, location, "t").first().v == 2


def test_rebuilt_index_replaces_the_old_one(spark, scratch):
    ts = "2024-01-15 09:00:00.000"
    lines = spark.createDataFrame(
        [(10, f"{ts}  A.b  x"), (20, "   "), (30, "prose"), (40, f"{ts} A.c  y  ")],
        "line_id bigint, line string")
    location = f"{scratch}/idx"
    index.build_index(lines, location)
    got = sorted(tuple(r) for r in index.search_index(spark, location, "A").collect())
    # The blank line uses no number; the unkeyed prose line uses number 1.
    assert got == [(0, 10, "A.b", f"{ts}  A.b  x"), (2, 40, "A.c", f"{ts} A.c  y")]
    stats = index.read_index(spark, location, "stats").first()
    assert (stats.total_lines, stats.indexed_lines, stats.distinct_keys) == (3, 2, 2)
    index.build_index(lines.filter("line_id != 10"), location)
    got = sorted(r.line_id for r in index.search_index(spark, location, "A").collect())
    assert got == [40]


def test_workload_from_saved_index_matches_a_brute_force_answer(spark, scratch):
    from table_checks import prefixes_df
    from model import is_blank, key_of, matches

    ts = "2024-01-15 09:00:00.000"
    texts = [f"{ts}  A.b  x  ", "", f"{ts} A.b  x  ", "prose", f"{ts}  A.c", "\t",
             f"{ts}  B", f"{ts}  A.b  x  "]
    ids = [5, 9, 12, 13, 20, 21, 30, 31]
    lines = spark.createDataFrame(list(zip(ids, texts)), "line_id bigint, line string")
    location = f"{scratch}/idx"
    index.build_index(lines, location)
    prefixes = [None, "", "A", "A.b", "zzz", "A"]
    got = sorted((r.prefix_no, r.rank, r.line_no, r.line_id, r.line, r.n_matches, r.n_hidden)
                 for r in index.search_index_many(spark, location,
                                                  prefixes_df(spark, prefixes), 1).collect())

    kept = [(i, t) for i, t in zip(ids, texts) if not is_blank(t)]
    numbered = [(n, i, t.rstrip()) for n, (i, t) in enumerate(kept)]
    want = []
    for no, p in enumerate(prefixes, 1):
        hits = [(n, i, t) for n, i, t in numbered if matches(key_of(t), p)]
        if hits:
            n, i, t = hits[0]
            want.append((no, 1, n, i, t, len(hits), len(hits) - 1))
        else:
            want.append((no, 0, None, None, None, 0, 0))
    assert got == sorted(want, key=lambda r: r[:2])


def test_search_log_file_numbers_every_line_but_shows_only_matches(spark, scratch):
    from model import is_blank, key_of, matches

    ts = "2024-01-15 09:00:00.000"
    texts = ["prose", f"{ts}  A.b  x  ", "  ", f"{ts}  B.c", f"{ts}  A.bc  y", f"{ts} ",
             f"{ts}  A.b  x  "]
    rows = [(10 + 3 * n, "f.log", n + 1, t) for n, t in enumerate(texts)]
    folder = f"{scratch}/tables"
    spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string") \
        .write.parquet(f"{folder}/log_lines.parquet")
    numbered = [(n, t.rstrip()) for n, t in enumerate(t for t in texts if not is_blank(t))]
    for prefix, limit in [("A.b", 2), ("", 10), ("B", 1), ("Z", 3), (None, 3), ("A.b ", 5),
                          ("A", 0)]:
        got = sorted(tuple(r) for r in index.search_log_file(spark, folder, prefix, limit).collect())
        hits = [(n, t) for n, t in numbered if matches(key_of(t), prefix)]
        shown = [(r, n, t, len(hits), len(hits) - min(len(hits), limit))
                 for r, (n, t) in enumerate(hits[:limit], 1)]
        assert got == (shown or [(0, None, None, len(hits), len(hits))]), prefix


@pytest.mark.parametrize("prefix", [None, "K1"])
def test_the_key_rule_runs_once_per_line(spark, capsys, prefix):
    lines = spark.range(20).selectExpr(
        "id AS line_id", "concat('2024-01-15 09:00:00 K', id, ' text') AS line")
    keyed, _ = index.number_keyed_lines(lines, prefix)
    keyed.explain()
    assert capsys.readouterr().out.count("regexp_extract(") == 1
    assert keyed.count() == (20 if prefix is None else 11)
