"""Personal data in text, found by labelers whose reliability is estimated.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers, and what they find always counts. Looser patterns propose further
spans. For every span, labelers vote yes, no or nothing: the strict pattern, a
gazetteer, the words nearby and the characters around it. No labels are needed:
expectation-maximisation estimates how reliable each labeler is from how they
agree, and a classifier trained on the resulting probabilities decides about
the proposed spans.

Votes and shapes have few combinations, so the driver learns from a small table
of combinations and counts, however many spans there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyscope.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digit runs are taken whole, so that long ones are read only once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Spans that may be personal data but don't have the strict form.
_PROPOSED = {
    "email": re.compile(
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]| at ) ?"
        r"[A-Za-z0-9-]{1,63} ?(?:\(dot\)|\[dot\]| dot |\.) ?[A-Za-z]{2,24}\b"),
    "card": re.compile(r"(?<![0-9])(?:[0-9]{4}[ ./-]?){3}[0-9]{2,4}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9(])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
}

# Top-level domains, card issuers' first digits, and words beside each kind.
_GAZETTEER = {
    "email": re.compile(r"[. ](?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$", re.I),
    "card": re.compile(r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"),
    "phone": re.compile(r"^(?:\+[1-9]|\(?[2-9][0-9]{2})"),
    "ip": re.compile(r"^(?!0|127\.|255\.)"),
}
_NEAR_YES = {
    "email": re.compile(r"\b(?:e-?mail|contact|write|reach|mailto|correo|courriel)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|carte|karte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|teléfono|téléphone)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|server|client|host|login)\b", re.I),
}
_NEAR_NO = re.compile(r"\b(?:version|invoice|order|isbn|part|serial|section|page)\b", re.I)
_NEAR = 30

N_LABELERS = 4


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, read from each @ outwards so that long words cost no more."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", domain.end() if domain else at + 1)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind index, end)`` of every span with the strict form, sorted."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) < 4 and int(part or 0) < 256 for part in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _proposed_spans(text: str, strict: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Loosely matching spans that touch none before them, strict ones first.

    A number that fails its checksum is no card, whatever stands around it.
    """
    taken = sorted((start, end) for start, _, end in strict)
    loose = sorted((m.start(), KINDS.index(kind), m.end())
                   for kind, pattern in _PROPOSED.items() for m in pattern.finditer(text)
                   if kind != "card" or passes_luhn("".join(filter(str.isdigit, m[0]))))
    at, free = 0, 0
    for start, kind, end in loose:
        while at < len(taken) and taken[at][0] < end:
            free = max(free, taken[at][1])
            at += 1
        if start >= free:
            yield start, kind, end
            free = end


def _pattern(text: str, start: int, kind: int, end: int, strict: bool) -> int:
    """Kind, votes and shape of a span as one small number.

    A vote is 0 for no, 1 for nothing and 2 for yes.
    """
    name, span = KINDS[kind], text[start:end]
    near = text[max(0, start - _NEAR):start] + " " + text[end:end + _NEAR]
    whole = not (text[start - 1:start].isalnum() or text[end:end + 1].isalnum())
    votes = (
        2 if strict else 1,
        2 if _GAZETTEER[name].search(span) else 0,
        0 if _NEAR_NO.search(near) else 2 if _NEAR_YES[name].search(near) else 1,
        2 if whole else 0,
    )
    shape = min(3, len(span) // 8)
    code = kind
    for vote in votes:
        code = code * 3 + vote
    return code * 4 + shape


def _decode(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kinds, votes ``(n, N_LABELERS)`` and shapes of pattern numbers."""
    shapes, rest = patterns % 4, patterns // 4
    votes = [rest // 3 ** i % 3 for i in reversed(range(N_LABELERS))]
    return rest // 3 ** N_LABELERS, np.stack(votes, axis=1), shapes


def span_probabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each combination of votes marks personal data.

    Every labeler has its own chances of each vote on real and on other spans.
    They start from the majority of votes and are estimated in turn with the
    probabilities until both settle.
    """
    real = 1 / (1 + np.exp(-(votes - 1).sum(axis=1).astype(float)))
    chosen = votes[:, :, None] == np.arange(3)
    for _ in range(rounds):
        odds = np.zeros(len(votes))
        for weight, sign in ((real * counts, 1), ((1 - real) * counts, -1)):
            share = (chosen * weight[:, None, None]).sum(axis=0) + 1.0
            share /= share.sum(axis=1, keepdims=True)
            odds += sign * (np.log(weight.sum() + 1.0)
                            + (np.log(share)[None] * chosen).sum(axis=(1, 2)))
        real = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return real


def _features(patterns: np.ndarray) -> np.ndarray:
    """One column for each kind, vote and shape."""
    kinds, votes, shapes = _decode(patterns)
    parts = [kinds[:, None] == np.arange(len(KINDS)), shapes[:, None] == np.arange(4)]
    parts += [votes[:, [i]] == np.arange(3) for i in range(N_LABELERS)]
    return np.hstack(parts).astype(float)


def accepted_patterns(patterns: np.ndarray, counts: np.ndarray,
                      threshold: float = 0.5, steps: int = 2000) -> list[int]:
    """Patterns that the trained classifier takes for personal data."""
    if not len(patterns):
        return []
    real = np.zeros(len(patterns))
    kinds, votes, _ = _decode(patterns)
    for kind in np.unique(kinds):
        of_kind = kinds == kind
        real[of_kind] = span_probabilities(votes[of_kind], counts[of_kind])
    features, share = _features(patterns), counts / counts.sum()
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        predicted = 1 / (1 + np.exp(-features @ weights))
        weights += features.T @ (share * (real - predicted)) - 1e-4 * weights
    return patterns[1 / (1 + np.exp(-features @ weights)) >= threshold].tolist()


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       threshold: float = 0.5) -> DataFrame:
    """``(id, spans, strict_spans, n_email, n_ip, n_card, n_phone)`` of every row.

    Spans read ``kind:start:end``, joined by commas and sorted by start, then
    kind. Positions count characters from 0, and the end is exclusive. The
    counts are those of the strict spans. Null and empty texts have no spans.
    Other columns of ``docs`` are ignored.
    """
    span = "start int, kind int, end int, strict boolean, pattern int"

    @F.pandas_udf(f"array<struct<{span.replace(' ', ':').replace(',:', ',')}>>")
    def spans_of(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            strict = strict_spans(text or "")
            loose = _proposed_spans(text or "", strict)
            rows = [(*s, True) for s in strict] + [(*s, False) for s in loose]
            out.append([dict(start=start, kind=kind, end=end, strict=sure,
                             pattern=_pattern(text, start, kind, end, sure))
                        for start, kind, end, sure in sorted(rows)])
        return pd.Series(out, dtype=object)

    checkpoint_dir(docs.sparkSession)
    found = docs.select(F.col(id_col).alias("id"), spans_of(text_col).alias("spans")).checkpoint()
    seen = (found.select(F.explode("spans.pattern").alias("pattern"))
            .groupBy("pattern").count().toPandas())
    accepted = accepted_patterns(seen["pattern"].to_numpy(int), seen["count"].to_numpy(float),
                                 threshold)
    known = F.array(*[F.lit(p) for p in accepted]).cast("array<int>")
    strict = F.filter("spans", lambda s: s["strict"])
    kept = F.filter("spans", lambda s: s["strict"] | F.array_contains(known, s["pattern"]))
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return found.select("id", _written(kept).alias("spans"),
                        _written(strict).alias("strict_spans"), *counts)
