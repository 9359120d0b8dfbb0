"""Key extraction, keyed and unkeyed lines, cleaning, and caller-chosen rules."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from table_checks import lines_df
from keyscope.functions import columns as C
from keyscope.operators import keys as K
from model import key_of

TS = "2025-03-02 10:11:12"

EDGE_LINES = [
    (f"{TS} A.b hello", "A.b"),
    (f"{TS}.1.2 A.b", "A.b"),
    ("2025-13-45 99:99:99 A.b", "A.b"),
    (f"{TS} plain words", "plain"),
    (f"{TS},123 A.b", None),
    ("2025-03-02T10:11:12 A.b", None),
    (f" {TS} A.b", None),
    (f"{TS} ", None),
    (f"{TS} A.b\u001fx", "A.b"),
    (f"﻿{TS} A.b", None),
    (f"{TS}.123\tERROR.数据库  msg", "ERROR.数据库"),
    (f"{TS}.123　INFO.😀 x", "INFO.😀"),
    ("２０２５-０３-０２ １０:１１:１２ WIDE.key", "WIDE.key"),
    (f"{TS}.123  INFO.api.request\r", "INFO.api.request"),
    (f"{TS}Z A.b", None),
    ("", None),
    ("   ", None),
    ("  at frame 3", None),
]


def test_edge_lines_get_the_expected_key(spark):
    df = K.extract_keys(lines_df(spark, [t for t, _ in EDGE_LINES]))
    got = {r.line_id: r.key for r in df.collect()}
    assert [got[i] for i in range(len(EDGE_LINES))] == [k for _, k in EDGE_LINES]


def test_model_agrees_with_the_examples():
    assert [key_of(t) for t, _ in EDGE_LINES] == [k for _, k in EDGE_LINES]


_ALPHABET = st.sampled_from(list("0123456789-:. \t 　 aZ_%.数😀\r\x1c") + ["２"])


@st.composite
def log_like(draw):
    if draw(st.booleans()):
        date = draw(st.sampled_from(["2024", "２０２４", "99"]))
        gap = draw(st.sampled_from([" ", "\t", "  ", " ", "T", ""]))
        frac = draw(st.sampled_from(["", ".1", ".123456", "..9", ",5"]))
        sep = draw(st.sampled_from([" ", "   ", "\t", "　", ""]))
        tail = draw(st.text(_ALPHABET, max_size=12))
        return f"{date}-01-15{gap}09:00:00{frac}{sep}{tail}"
    return draw(st.text(_ALPHABET, max_size=30))


@settings(max_examples=60, deadline=None)
@given(st.lists(log_like(), min_size=1, max_size=25))
def test_extracted_keys_follow_the_model(spark, texts):
    df = K.extract_keys(lines_df(spark, texts))
    got = {r.line_id: r.key for r in df.collect()}
    assert [got[i] for i in range(len(texts))] == [key_of(t) for t in texts]


def test_keyed_and_unkeyed_lines_split_the_input(spark):
    texts = ["", "  \t", f"{TS} A.b x", f"{TS} A.b x", "prose", f"{TS}   "]
    df = lines_df(spark, texts)
    keyed = sorted((r.line_id, r.key, r.line) for r in K.keyed_lines(df).collect())
    assert keyed == [(2, "A.b", texts[2]), (3, "A.b", texts[3])]
    unkeyed = sorted((r.line_id, r.blank) for r in K.unkeyed_lines(df).collect())
    assert unkeyed == [(0, True), (1, True), (4, False), (5, False)]


def test_clean_lines_strips_only_trailing_whitespace(spark):
    texts = ["  lead kept \t\r", "　", "", "﻿bom ", "x"]
    got = sorted((r.line_id, r.line) for r in K.clean_lines(lines_df(spark, texts)).collect())
    assert got == [(0, "  lead kept"), (3, "﻿bom"), (4, "x")]


def test_rule_as_column_function(spark):
    texts = ["a [worker-12] b", "[] empty", "no tag", "[unclosed", "x [worker-1] [y]"]
    keyed = K.extract_keys_with(lines_df(spark, texts), C.bracket_tag)
    got = {r.line_id: r.key for r in keyed.collect()}
    assert got == {0: "worker-12", 1: None, 2: None, 3: None, 4: "worker-1"}
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rule_as_python_function(spark):
    texts = ["user=alice x", "nothing", "user= y"]

    def user(text):
        for word in text.split():
            if word.startswith("user="):
                return word[5:]
        return None

    got = {r.line_id: r.key for r in K.extract_keys_with(
        lines_df(spark, texts), K.python_key_rule(user)).collect()}
    assert got == {0: "alice", 1: None, 2: None}


def test_rule_errors_propagate(spark):
    def broken(text):
        raise RuntimeError("made-up failure for the test")

    with pytest.raises(Exception, match="made-up failure"):
        K.extract_keys_with(lines_df(spark, ["a"]), K.python_key_rule(broken)).collect()


def test_python_rules_slice_like_python(spark):
    df = lines_df(spark, ["abcdefghijklmnop"])
    for rule in (lambda s: s[5:10], lambda s: s[0]):
        got = K.extract_keys_with(df, K.python_key_rule(rule)).first().key
        assert got == rule("abcdefghijklmnop")


def test_long_blank_runs_are_cleaned_in_linear_time(spark):
    texts = ["a" + " " * 200_000 + "b \t"] * 20
    start = time.monotonic()
    assert {r.line for r in K.clean_lines(lines_df(spark, texts)).collect()} == {texts[0][:-2]}
    assert time.monotonic() - start < 30


def test_key_regex_runs_once_per_row(spark):
    df = K.keyed_lines(lines_df(spark, [f"{TS} A.b"])).filter(F.col("key").startswith("A"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract") == 1
