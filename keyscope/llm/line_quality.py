"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own measures and those of the lines before and
after it speak for either, and so does the state of its neighbours. The
probability that a line is good, averaged over a document by line length and
calibrated on labelled documents, is the document's quality.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.llm.quality_rules import SYMBOLS

# The model is fitted on about this many labelled documents, of at most so many
# lines each, which bounds what the driver holds. Scoring reads all lines.
TRAINING_DOCS = 4_000
TRAINING_LINES = 300

WINDOW_WORDS = 4
N_MEASURES = 10
# Log-odds beyond this make no difference to a probability.
_MOST = 30.0


def line_measures(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Measures and lengths of all lines: ``(n, N_MEASURES)`` and ``(n,)``."""
    rows, lengths = [], []
    windows: set[tuple[str, ...]] = set()
    for line in (text or "").split("\n"):
        words = line.split()
        n = max(1, len(words))
        seen = len(windows)
        windows.update(own := list(zip(*(words[i:] for i in range(WINDOW_WORDS)))))
        rows.append((
            1.0,
            math.log1p(len(words)) / 5,
            not words,
            min(1.0, sum(map(line.count, SYMBOLS)) / n),
            min(1.0, line.count("!") / n),
            line.isupper(),
            1 - len(set(words)) / n,
            1 - (len(windows) - seen) / max(1, len(own)),
            sum(a == b for a, b in zip(words, words[1:])) / n,
            min(2.0, len(line) / n / 10),
        ))
        lengths.append(len(line) + 1)
    return np.array(rows, np.float64), np.array(lengths, np.float64)


def with_neighbours(measures: np.ndarray) -> np.ndarray:
    """Each line's measures beside those of the lines before and after it."""
    edge = np.zeros((1, measures.shape[1]))
    return np.hstack([measures, np.vstack([edge, measures[:-1]]),
                      np.vstack([measures[1:], edge])])


@dataclass(frozen=True)
class LineModel:
    """``weights``: log-odds of good per feature. ``stay``: log-weight of two
    neighbours in one state. ``slope`` and ``shift`` calibrate the average."""

    weights: np.ndarray
    stay: float
    slope: float = 1.0
    shift: float = 0.0


def good_probabilities(odds: np.ndarray, stay: float) -> np.ndarray:
    """Forward-backward marginals of the state "good" for one document.

    With two states, a message is one number: the ratio of good to bad.
    """
    same = math.exp(stay)
    local = np.exp(np.clip(odds, -_MOST, _MOST)).tolist()

    def messages(values: list[float]) -> list[float]:
        out, ratio = [], 1.0
        for value in values:
            out.append(ratio)
            ratio *= value
            ratio = (same * ratio + 1) / (ratio + same)
        return out

    before, after = messages(local), messages(local[::-1])[::-1]
    total = np.array(local) * before * after
    return total / (1 + total)


def _average(text: str | None, model: LineModel) -> float:
    measures, lengths = line_measures(text)
    good = good_probabilities(with_neighbours(measures) @ model.weights, model.stay)
    return float(good @ lengths / lengths.sum())


def quality(text: str | None, model: LineModel) -> float:
    """Probability from 0 to 1 that a document is good."""
    return 1 / (1 + math.exp(-(model.slope * _average(text, model) + model.shift)))


def _fit(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Climb along ``gradient`` with step sizes adapted per parameter."""
    x, mean, spread = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g * g
        x += rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(spread / (1 - 0.99 ** t)) + 1e-8)
    return x


def fit_line_model(docs: list[np.ndarray], lengths: list[np.ndarray],
                   labels: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> LineModel:
    """Fit on line measures per document, each line taking its document's label."""
    features = [with_neighbours(d) for d in docs]
    longest, width = max(map(len, features)), features[0].shape[1]
    grid = np.zeros((longest, len(features), width))
    real = np.zeros((longest, len(features)))
    for i, f in enumerate(features):
        grid[:len(f), i], real[:len(f), i] = f, 1.0
    both, n = real[1:] * real[:-1], real.sum()

    def marginals(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of a good line, and of two neighbours in one state."""
        same = math.exp(x[-1])
        local = np.exp(np.clip(grid @ x[:-1], -_MOST, _MOST)) * real + (1 - real)
        before, after = np.ones_like(local), np.ones_like(local)
        for t in range(1, longest):
            r = before[t - 1] * local[t - 1]
            before[t] = (same * r + 1) / (r + same)
            r = after[-t] * local[-t]
            after[-t - 1] = np.where(real[-t] > 0, (same * r + 1) / (r + same), 1.0)
        left, right = (before * local)[:-1], (after * local)[1:]
        agree = same * (left * right + 1)
        total = before * local * after
        return total / (1 + total), agree / (agree + left + right)

    def gradient(x: np.ndarray) -> np.ndarray:
        good, agree = marginals(x)
        own = np.einsum("tdf,td->f", grid, (labels - good) * real) / n
        return np.append(own, ((1 - agree) * both).sum() / n) - penalty * x

    fitted = _fit(gradient, np.zeros(width + 1), steps, 0.1)
    weight = np.zeros_like(real)
    for i, size in enumerate(lengths):
        weight[:len(size), i] = size / size.sum()
    average = (marginals(fitted)[0] * weight).sum(axis=0)

    def calibration(x: np.ndarray) -> np.ndarray:
        miss = labels - 1 / (1 + np.exp(-(x[0] * average + x[1])))
        return np.array([(miss * average).mean(), miss.mean()]) - 1e-4 * x

    slope, shift = _fit(calibration, np.zeros(2), 500, 0.1)
    return LineModel(fitted[:-1], float(fitted[-1]), float(slope), float(shift))


def train_line_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality", most_docs: int = TRAINING_DOCS,
                     most_lines: int = TRAINING_LINES) -> LineModel:
    """Fit on a sample of the rows whose label is 0 or 1.

    The sample follows a hash of the id, so it is the same in every run.
    Without any labelled row, every document is good or bad alike.
    """
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(label, *(a.ravel() for a in line_measures(text)))
                    for text, label in zip(batch["text"], batch["label"])]
            yield pd.DataFrame(rows, columns=["label", "measures", "lengths"])

    label = F.col(label_col).cast("double")
    rows = labelled.where(label.isin(0.0, 1.0)).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), label.alias("label"))
    share = min(1.0, most_docs / max(1, rows.count()))
    drawn = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(float(1 << 53))
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    sample = (rows.where((drawn < share) & (F.coalesce(breaks, F.lit(0)) < most_lines))
              .mapInPandas(measured, "label double, measures array<double>, lengths array<double>")
              .toPandas())
    if sample.empty:
        return LineModel(np.zeros(3 * N_MEASURES), 0.0)
    return fit_line_model([np.reshape(m, (-1, N_MEASURES)) for m in sample["measures"]],
                          [np.asarray(n) for n in sample["lengths"]], sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: LineModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id, score)`` of every row.

    Null and empty texts are one blank line and get a score like any other.
    Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([quality(t, shared.value) for t in texts], dtype="float64")

    return docs.select(F.col(id_col).alias("id"), scored(text_col).alias("score"))
