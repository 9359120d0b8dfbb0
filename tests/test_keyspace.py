"""Key listings and statistics against answers worked out by hand."""

from __future__ import annotations

import pytest

from keyscope.operators import keyspace as KS
from table_checks import rows_of


@pytest.fixture(scope="module")
def keyed(spark):
    keys = ["a.b", "a.c", "a.b", None, ""]
    return spark.createDataFrame([(k,) for k in keys], "key string").coalesce(1)


def test_keys_are_counted_and_listed(keyed):
    assert rows_of(KS.key_counts(keyed)) == [("a.b", 2), ("a.c", 1)]
    assert rows_of(KS.autocomplete(keyed, "a.")) == [(1, "a.b"), (2, "a.c")]
    assert rows_of(KS.autocomplete(keyed, None)) == []


def test_statistics_count_every_line_and_prefix_once(keyed):
    assert rows_of(KS.index_stats(keyed)) == [(5, 3, 5)]
    assert rows_of(KS.key_cardinality(keyed)) == [(2, 5)]
    assert rows_of(KS.approx_key_cardinality(keyed)) == [(2, 5)]


def test_statistics_of_no_lines(keyed):
    nothing = keyed.limit(0)
    assert rows_of(KS.index_stats(nothing)) == [(0, 0, 1)]
    assert rows_of(KS.approx_key_cardinality(nothing)) == [(0, 1)]


def test_prefixes_sum_up_the_lines_beneath_them(keyed):
    assert rows_of(KS.prefix_rollup(keyed)) == [
        ("a", 1, 3, False), ("a.", 2, 3, False), ("a.b", 3, 2, True), ("a.c", 3, 1, True)]
    assert rows_of(KS.prefix_children(keyed, "a.")) == [
        ("a.b", "b", 2, True), ("a.c", "c", 1, True)]
