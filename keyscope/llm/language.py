"""Language identification by multinomial naive Bayes over character n-grams.

Runs of one to three characters are hashed into a fixed number of buckets.
Training counts the buckets per language, and the logarithms of the smoothed
shares form one small matrix that every task gets. A text's score for a
language is the sum of that language's logarithms over all its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
LONGEST = 3
UNKNOWN = "und"

# Characters that are worked on at once, which bounds memory for long texts.
_CHARS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities: a row per bucket, a column per language."""

    languages: list[str]
    log_probs: np.ndarray


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of the lower-cased text, piece by piece."""
    text = text.lower()
    for start in range(0, len(text), _CHARS_AT_ONCE):
        piece = text[start:start + _CHARS_AT_ONCE + LONGEST - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), "<u4")
        own = min(len(text) - start, _CHARS_AT_ONCE)
        grams = np.zeros(len(codes) + 1, np.uint32)
        for n in range(1, LONGEST + 1):
            grams = (grams[:len(codes) - n + 1] * np.uint32(0x01000193)) ^ codes[n - 1:]
            mixed = grams[:own] * np.uint32(0x9E3779B1)
            yield mixed >> np.uint32(32 - BUCKETS.bit_length() + 1)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def train_language_model(labelled: DataFrame, text_col: str = "text",
                         lang_col: str = "lang") -> LanguageModel:
    """Learn from every row that has a text and a language.

    The driver gets one count per language and bucket, whatever the number of
    rows. All languages are taken as equally likely beforehand.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                counts = seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets in ngram_buckets(text):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        for lang, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})

    rows = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .where("text is not null and lang is not null")
            .mapInPandas(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.ones((BUCKETS, len(languages)))
    column = rows["lang"].map({lang: i for i, lang in enumerate(languages)})
    counts[rows["bucket"].to_numpy(int), column.to_numpy(int)] += rows["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def predict(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The likeliest language and its posterior probability.

    A text that is null or has no letter, and any text under a model that has
    learned nothing, is ``und`` with probability 0.
    """
    if not model.languages or not has_letter(text):
        return UNKNOWN, 0.0
    total = np.zeros(len(model.languages))
    for buckets in ngram_buckets(text):
        total += np.take(model.log_probs, buckets, axis=0).sum(axis=0, dtype=np.float64)
    best = int(total.argmax())
    return model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       lang_out: str = "lang_pred", score_out: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its probability.

    Only the text is looked at. Existing columns with the two output names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(t, shared.value) for t in texts],
                            columns=["lang", "score"])

    found = F.struct(predicted(F.col(text_col)).alias("found")).getField("found")
    names = [c for c in docs.columns if c.lower() not in (lang_out.lower(), score_out.lower())]
    return (docs.select(F.struct(*names).alias("row"), found.alias("found"))
            .select("row.*", F.col("found.lang").alias(lang_out),
                    F.col("found.score").alias(score_out)))
