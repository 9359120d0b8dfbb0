"""Quality rules applied as a short-circuit cascade.

A document is kept when no rule rejects it, so the order of the rules changes
only the work. A sample shows what each rule costs and how much it rejects,
and the rules that reject most per second go first. A rule that is never
reached costs nothing, and neither do the measures that only it needs.
"""

from __future__ import annotations

import operator
import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

# Documents on which costs and rejections are measured, on average.
SAMPLE_ROWS = 2_000


class Measures:
    """Measures of one text, each worked out when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[str]:
        return WORD.findall(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters inside words."""
        return sum(map(len, self.words))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_echo_words(self) -> int:
        """Words that only repeat the word before them."""
        return sum(map(operator.eq, self.words, self.words[1:]))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.text.split("\n") if WORD.search(line)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside five-word windows that the text holds twice or more."""
        windows = list(zip(*(self.words[i:] for i in range(WINDOW_WORDS))))
        times = Counter(windows)
        if len(times) == len(windows):
            return 0
        covered, end = 0, 0
        for start, window in enumerate(windows):
            if times[window] > 1:
                covered += start + WINDOW_WORDS - max(end, start)
                end = start + WINDOW_WORDS
        return covered


Rule = Callable[[Measures], bool]

# True means rejected. Ratios are written as products, so that empty texts pass
# through them.
DEFAULT_RULES: dict[str, Rule] = {
    "few_words": lambda m: m.n_words < 10,
    "repeated_windows": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "many_symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.text.count("\n") + 1,
    "echoed_words": lambda m: 5 * m.n_echo_words > m.n_words,
    "word_length": lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words,
}


def order_rules(docs: DataFrame, rules: Mapping[str, Rule], text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS, seed: int = 0) -> list[str]:
    """Names of ``rules``, most rejections per second first.

    Each rule is timed on its own measures, so the cost of a measure counts
    for every rule that needs it. Without rows, the given order stays.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rejects in rules.items():
                start = time.perf_counter()
                rejected = sum(bool(rejects(Measures(t))) for t in batch["text"])
                yield pd.DataFrame({"rule": [name], "rejected": [rejected],
                                    "seconds": [time.perf_counter() - start]})

    share = min(1.0, sample_rows / max(1, docs.count()))
    rates = (docs.select(F.col(text_col).alias("text")).sample(share, seed)
             .mapInPandas(measure, "rule string, rejected long, seconds double")
             .groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("rate")))
    rate = {r["rule"]: r["rate"] or 0.0 for r in rates.collect()}
    return sorted(rules, key=lambda name: -rate.get(name, 0.0))


def apply_rules(docs: DataFrame, rules: Mapping[str, Rule] = DEFAULT_RULES,
                measures: Sequence[str] = (), id_col: str = "doc_id",
                text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(id, *measures, kept)`` of every row.

    ``measures`` names attributes of ``Measures`` to return as well; they are
    worked out even where the cascade stops early. A null text counts as an
    empty one. Other columns of ``docs`` are ignored.
    """
    ordered = [rules[name] for name in order_rules(docs, rules, text_col, sample_rows)]
    schema = ", ".join([*(f"{m} long" for m in measures), "kept boolean"])

    @F.pandas_udf(schema)
    def judged(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = Measures(text)
            kept = not any(rejects(found) for rejects in ordered)
            rows.append((*(getattr(found, m) for m in measures), kept))
        return pd.DataFrame(rows, columns=[*measures, "kept"])

    return (docs.select(F.col(id_col).alias("id"), judged(text_col).alias("found"))
            .select("id", "found.*"))
