"""The audit of a saved index finds what was damaged on purpose."""

from __future__ import annotations

from keyscope.operators.audit import audit_entries
from keyscope.functions import patterns as P
from keyscope.plans import index
from keyscope.plans.word_index import build_word_index, line_words, search_words

HEAD = "2024-01-15 09:00:00 "


def test_a_sound_index_has_no_faults_and_a_changed_line_is_named(spark, scratch):
    lines = spark.createDataFrame(
        [(i, f"{HEAD}K.{i} text  ") for i in range(9)] + [(9, "no key"), (10, " ")],
        "line_id bigint, line string")
    location = f"{scratch}/index"
    index.build_index(lines, location)
    assert index.audit_index(lines, location).collect() == []
    later = (lines.where("line_id not in (1, 9)")
             .replace({f"{HEAD}K.4 text  ": f"{HEAD}K.5 text"})
             .union(spark.createDataFrame([(9, HEAD + "K.new")], lines.schema)))
    assert sorted(map(tuple, index.audit_index(later, location).collect())) == [
        (1, "surplus", None, "K.1"), (4, "changed", "K.5", "K.4"), (9, "missing", "K.new", None)]


def test_repeated_entries(spark):
    logged = spark.createDataFrame([(1, "a", "a x"), (2, "b", "b x")],
                                   "line_id bigint, key string, line string")
    changed = spark.createDataFrame([(2, "b", "b y")], logged.schema)
    found = audit_entries(logged.union(logged).union(changed), logged).collect()
    assert sorted(map(tuple, found)) == [(1, "repeated", "a", "a"), (2, "changed", "b", "b")]


def test_a_line_is_found_once_by_any_of_its_words(spark, scratch):
    lines = spark.createDataFrame([(1, "Time time timer %x"), (2, "\ttimer　time_out "),
                                   (3, None), (4, " \n"), (5, "%")], "line_id bigint, line string")
    build_word_index(lines, scratch)
    for prefix, want in [("time", [1, 2]), ("T", [1]), ("%", [1, 5]), ("", [1, 2, 5]),
                         ("time_", [2]), (None, [])]:
        assert sorted(r.line_id for r in search_words(spark, scratch, prefix).collect()) == want


def test_lines_are_split_at_any_whitespace_without_a_pattern_per_line(spark, capsys):
    # Every kind of whitespace, and characters next to them in code-point order.
    texts = [f"a{c}b{chr(ord(c) - 1)}{c}{c}a " for c in P.WHITESPACE_CHARS]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string")
    words = line_words(lines.repartition(2))
    assert sorted((r.line_id, r.key) for r in words.collect()) == sorted(
        (i, word) for i, text in enumerate(texts) for word in set(text.split()))
    words.explain()
    assert P.WS + "+" not in capsys.readouterr().out
