"""Growing, ageing and merging a saved index."""

from __future__ import annotations

import pytest
from table_checks import duckdb_rows, rows_of

from keyscope.plans import index
from keyscope.plans import index_updates as U
from keyscope.sources import published

OLD, NEW = "2024-01-16 10:00:00.000  ", "2024-01-19 10:00:00.000  "


def _table(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, line string")


def _rows(spark, location):
    return sorted(tuple(r) for r in index.read_index(spark, location).collect())


def _stats(spark, location):
    return index.read_index(spark, location, "stats").first().asDict()


def test_added_lines_continue_the_numbers_once(spark, scratch):
    location = f"{scratch}/grown"
    index.build_index(_table(spark, [(10, OLD + "A.b x"), (20, " "), (30, "no key")]), location)
    before = published.generation_path(location, published.latest_generation(spark, location))
    late = _table(spark, [(5, OLD + "A.b late  "), (40, "no key either"), (50, NEW + "C y")])
    assert U.add_to_index(late, location)
    want = [(0, 10, "A.b", OLD + "A.b x"), (2, 5, "A.b", OLD + "A.b late"), (4, 50, "C", NEW + "C y")]
    assert _rows(spark, location) == want
    assert not U.add_to_index(late, location)
    assert not U.add_to_index(late.limit(0), location)
    assert _rows(spark, location) == want
    # The lines saved first are still the same files.
    files = index.read_index(spark, location).inputFiles()
    assert any(before in f for f in files) and not all(before in f for f in files)
    keys = {r.key: r.n_lines for r in index.read_index(spark, location, "keys").collect()}
    assert keys == {"A.b": 2, "C": 1}
    stats = _stats(spark, location)
    assert (stats["total_lines"], stats["indexed_lines"], stats["distinct_keys"],
            stats["prefix_nodes"], stats["next_line_no"]) == (5, 3, 2, 5, 5)
    assert tuple(U.estimate_index_keys(spark, location).first()) == (2, 5)


def test_a_stop_before_the_commit_adds_nothing(spark, scratch, monkeypatch):
    location = f"{scratch}/stopped"
    index.build_index(_table(spark, [(1, OLD + "A x")]), location)
    late = _table(spark, [(2, OLD + "B y")])

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(published, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            U.add_to_index(late, location)
    assert [r[1] for r in _rows(spark, location)] == [1]
    assert U.add_to_index(late, location)
    assert [r[:2] for r in _rows(spark, location)] == [(0, 1), (1, 2)]


def test_an_empty_index_can_grow(spark, scratch):
    location = f"{scratch}/empty"
    index.build_index(_table(spark, []), location)
    assert U.estimate_index_keys(spark, location).first().prefix_nodes_est == 1
    U.add_to_index(_table(spark, [(7, "no key"), (8, OLD + "A x")]), location)
    assert [r[:3] for r in _rows(spark, location)] == [(1, 8, "A")]


def test_expired_lines_and_replaced_versions_go(spark, scratch, tmp_path):
    location = f"{scratch}/aged"
    filler = "word " * 50
    index.build_index(_table(spark, [(i, f"{OLD}K{i} {filler}{i}") for i in range(2000)]), location)
    U.add_to_index(_table(spark, [(3000, NEW + "K1 new")]), location)
    U.add_to_index(_table(spark, [(4000, "2024-99-99 10:00:00 K2 odd"), (4001, OLD + "K2")]), location)
    added = [f for f in index.read_index(spark, location).inputFiles()]
    size = sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file())
    assert U.expire_lines(spark, location, "2024-01-18") == []
    want = [(2000, 3000, "K1", NEW + "K1 new"), (2001, 4000, "K2", "2024-99-99 10:00:00 K2 odd")]
    assert _rows(spark, location) == want
    assert sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file()) < size / 2
    # The generation without expired lines was left as it was.
    assert set(index.read_index(spark, location).inputFiles()) & set(added)
    keys = {r.key: r.n_lines for r in index.read_index(spark, location, "keys").collect()}
    assert keys == {"K1": 1, "K2": 1}
    assert _stats(spark, location)["next_line_no"] == 2003
    version = published.current_generations(spark, location)
    assert U.expire_lines(spark, location, "2024-01-18") == []
    assert published.current_generations(spark, location) == version
    assert U.merge_index(spark, location) == []
    assert len(published.current_generations(spark, location)) == 1
    assert _rows(spark, location) == want


def test_folders_of_other_processes_are_only_named(spark, scratch, monkeypatch):
    location = f"{scratch}/foreign"
    index.build_index(_table(spark, [(1, OLD + "A x")]), location)
    first = published.latest_generation(spark, location)
    monkeypatch.setattr(published, "_written_here", set())
    assert U.expire_lines(spark, location, "2024-01-18") == [
        published.generation_path(location, first)]
    assert spark.read.parquet(published.generation_path(location, first, "lines")).count() == 1
    assert _rows(spark, location) == []


@pytest.mark.parametrize("job, sql", [(U.extend_index, U.EXTEND_INDEX_SQL),
                                      (U.expire_index, U.EXPIRE_INDEX_SQL)])
def test_jobs_match_sql(spark, odd, job, sql):
    assert rows_of(job(spark, odd)) == duckdb_rows(sql, odd)


def test_estimates_of_a_grown_index(spark, sf001):
    got = U.index_key_estimates(spark, sf001).first()
    index_stats = index.index_log_file_stats(spark, sf001).first()
    assert abs(got.n_keys_est / index_stats.distinct_keys - 1) < 0.05
    assert abs(got.prefix_nodes_est / index_stats.prefix_nodes - 1) < 0.05


def test_merging_leaves_large_additions_alone(spark, scratch, tmp_path):
    location = f"{scratch}/tiers"
    index.build_index(_table(spark, [(i, f"{OLD}K{i % 7} x") for i in range(100)]), location)
    large = published.latest_generation(spark, location)
    for start in (200, 210, 220):
        U.add_to_index(_table(spark, [(start + i, f"{NEW}K{i} y") for i in range(10)]), location)
    want = _rows(spark, location)
    assert U.merge_small(spark, location) == []
    merged = published.current_generations(spark, location)
    assert len(merged) == 2 and merged[1] == large
    assert _rows(spark, location) == want and len(want) == 130
    assert _stats(spark, location)["indexed_lines"] == 130
    # Nothing is left of the versions before, and nothing more to merge.
    assert len(list((tmp_path / "tiers").glob("g=*"))) == 2
    assert len(list((tmp_path / "tiers" / "_commits").glob("*=*"))) == 1
    assert U.merge_small(spark, location) == []
    assert published.current_generations(spark, location) == merged


def test_named_additions_count_once(spark, scratch):
    location = f"{scratch}/named"
    index.build_index(_table(spark, []), location)
    rows = _table(spark, [(1, OLD + "A x")])
    assert U.add_to_index(rows, location, name="one")
    assert not U.add_to_index(rows, location, name="one")
    assert U.add_to_index(rows, location, name="two", follows="one")
    assert _stats(spark, location)["additions"] == ["two"]
    assert [r[:2] for r in _rows(spark, location)] == [(0, 1), (1, 1)]
