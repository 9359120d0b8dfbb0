"""Searching a saved index for lines written within some hours."""

from __future__ import annotations

import pytest
from table_checks import duckdb_rows, lines_df, rows_of

from keyscope.plans import index

TIMES = ["2024-01-17 23:59:59.999", "2024-01-18 00:00:00", "2024-01-18\t09:30:00.5",
         "2024-01-18  10:00:00.000", "2024-01-18 10:00:00.001", "2024-01-19 00:00:00.000",
         "2024-99-99 10:00:00"]
LINES = [f"{time}  {key} said" for time in TIMES for key in ("A.b", "B")] + ["2024-01-18 no time"]


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("between"))
    index.build_index(lines_df(spark, LINES), folder)
    return folder


@pytest.mark.parametrize("since, until, found", [
    ("2024-01-18", "2024-01-19", [1, 2, 3, 4]),
    ("2024-01-18 09", "2024-01-18 10:00:00.001", [2, 3]),
    ("2024-01-17 23:59:59.999", "2024-01-18 00:00:00", [0]),
    ("2024-01-18 10:00:00.001", "2024-01-19 00:00:00.0001", [4, 5]),
    ("2024-02-01", "2025-01-01", [6]),
    ("2024-01-19", "2024-01-18", []),
])
def test_both_ends(spark, location, since, until, found):
    got = index.search_index_between(spark, location, "A", since, until).collect()
    assert sorted(r.line_id for r in got) == [2 * i for i in found]


def test_days_reach_the_reader(spark, location):
    found = index.search_index_between(spark, location, "A", "2024-01-18 09", "2024-01-18 10")
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = found._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(line,2024-01-18)" in pushed
    assert "LessThan(line,2024-01-19)" in pushed and "StringStartsWith(key,A)" in pushed


def test_a_time_needs_a_day(spark, location):
    with pytest.raises(ValueError):
        index.search_index_between(spark, location, "A", "2024-01", "2024-02-01")


def test_job_matches_sql(spark, odd):
    got = rows_of(index.search_saved_index_between(spark, odd))
    assert got and got == duckdb_rows(index.SEARCH_SAVED_INDEX_BETWEEN_SQL, odd)
