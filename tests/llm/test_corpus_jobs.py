"""The corpus jobs over whole tables, against plain versions of what they promise."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from keyscope.llm import queries
from keyscope.llm.personal_data import passes_luhn


def _table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def texts(spark, odd) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in _table(spark, odd, "documents").collect()}


def _by_id(found, texts):
    rows = found.collect()
    assert len(rows) == len(texts) and {r[0] for r in rows} == texts.keys()
    return {r[0]: r for r in rows}


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _crc(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


def _fingerprint(text: str | None) -> int:
    words = _words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    return sum(1 << b for b in range(64)
               if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))


def test_simhash_groups(spark, odd, texts):
    rows = _by_id(queries.simhash_groups(spark, odd), texts)
    ids = sorted(texts)
    prints = np.array([_fingerprint(texts[i]) for i in ids], np.uint64)
    assert [rows[i].fingerprint for i in ids] == [f"{p:016x}" for p in prints.tolist()]
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    lowest, before = np.array(ids), None
    while before is None or (lowest != before).any():
        before = lowest
        lowest = np.where(near, lowest, max(ids)).min(axis=1)
    assert [rows[i].component_id for i in ids] == lowest.tolist()


def test_shard_documents(spark, odd, texts):
    rows = _by_id(queries.shard_documents(spark, odd), texts)
    slots = defaultdict(list)
    for i, text in texts.items():
        data = (text or "").encode()
        assert (rows[i].size, rows[i].text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert rows[i].grown_shard in (rows[i].shard, queries.SHARDS)
        slots[rows[i].shard].append(rows[i].slot)
    assert set(slots) <= set(range(queries.SHARDS))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9](?:[ -]?[0-9])+", lambda m: 14 <= len(re.sub("[ -]", "", m)) <= 19
             and passes_luhn(re.sub("[ -]", "", m))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data(spark, odd, texts):
    rows = _by_id(queries.personal_data(spark, odd), texts)
    for i, text in texts.items():
        spans = sorted((m.start(), n, kind, m.end())
                       for n, (kind, (pattern, holds)) in enumerate(_KINDS.items())
                       for m in re.finditer(pattern, text or "") if holds(m[0]))
        written = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        counts = Counter(kind for _, _, kind, _ in spans)
        assert tuple(rows[i])[1:5] == tuple(counts[kind] for kind in _KINDS)
        assert rows[i].base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(rows[i].spans.split(","))


def _targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    """Shares of all words by weight, none above three times its source's words."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    left, found = Fraction(sum(sizes.values())), {}
    while weights:
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        over = [s for s in weights if share[s] > 3 * sizes[s]]
        if not over:
            return found | share
        for s in over:
            found[s] = Fraction(3 * sizes[s])
            left -= found[s]
            del weights[s]
    return found


def test_source_mix(spark, odd, texts):
    rows = _by_id(queries.source_mix(spark, odd), texts)
    source = {r.doc_id: r.source for r in _table(spark, odd, "documents").collect()}
    size = {i: len(_words(text)) for i, text in texts.items()}
    sizes, taken, largest = Counter(), Counter(), Counter()
    for i, s in source.items():
        sizes[s] += size[i]
        taken[s] += rows[i].taken
        largest[s] = max(largest[s], size[i])
        assert rows[i].size == size[i] and 0 <= rows[i].taken <= 3 * size[i]
    targets = _targets(sizes)
    for i, s in source.items():
        assert rows[i].source_size == sizes[s]
        assert rows[i].target == pytest.approx(float(targets[s]))
    # The last copy taken or left decides by how much a source misses its target.
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)


def test_repeated_text(spark, sf001):
    rows = {r.doc_id: r for r in queries.repeated_text(spark, sf001).collect()}
    docs = _table(spark, sf001, "documents").orderBy("doc_id").collect()
    seen: set[bytes] = set()
    for doc in docs:
        data = (doc.text or "").encode()
        gone = np.zeros(len(data) + 1, int)
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                gone[at + 1:at + 101] = 1
            seen.add(window)
        kept = np.frombuffer(data, np.uint8)[gone[1:] == 0].tobytes()
        assert tuple(rows[doc.doc_id]) == (
            doc.doc_id, len(data), gone.sum(), (np.diff(gone) == 1).sum(),
            hashlib.sha256(kept).hexdigest())
    assert len(rows) == len(docs)


def _verbatim_leaks(spark, folder, texts) -> dict[int, set[int]]:
    items = {r.item_id: r.text for r in _table(spark, folder, "benchmark").collect() if r.text}
    found = {i: {n for n, item in items.items() if item in (text or "")}
             for i, text in texts.items()}
    return {i: held for i, held in found.items() if held}


def test_benchmark_leaks(spark, odd, texts):
    found = {r.doc_id: set(r.item_ids) for r in queries.benchmark_leaks(spark, odd).collect()}
    leaks = _verbatim_leaks(spark, odd, texts)
    assert leaks and all(held <= found.get(i, set()) for i, held in leaks.items())


def test_document_languages(spark, odd, texts):
    rows = _by_id(queries.document_languages(spark, odd), texts)
    known = {r.doc_id: r.lang for r in _table(spark, odd, "documents").collect() if r.lang}
    for i, text in texts.items():
        assert rows[i].held_out == (_crc(i) % 4 == 2) and 0 <= rows[i].score <= 1
        assert (rows[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
    judged = [rows[i].lang_pred == lang for i, lang in known.items()
              if rows[i].held_out and rows[i].lang_pred != "und"]
    assert np.mean(judged) > 0.95


def test_document_quality(spark, odd, texts):
    rows = _by_id(queries.document_quality(spark, odd), texts)
    for i in texts:
        assert rows[i].held_out == (_crc(i) % 5 == 0) and 0 <= rows[i].score <= 1
        assert rows[i].predicted == (rows[i].score >= 0.3)
    labels = {r.doc_id: r.quality for r in _table(spark, odd, "labels").collect()}
    judged = [rows[i].predicted == labels[i] for i in texts
              if rows[i].held_out and labels.get(i) is not None]
    assert np.mean(judged) > 0.9


def test_url_verdicts(spark, odd):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"),
             ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
    rows = {r.page_id: r for r in queries.url_verdicts(spark, odd).collect()}
    pages = _table(spark, odd, "pages").collect()
    assert len(rows) == len(pages)
    for page in pages:
        rest = (page.url or "").partition("://")[2]
        host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", rest).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [(len(h + p), h + p, verdict) for h, p, verdict in rules
                   if f".{host}".endswith(f".{h}") and path.startswith(p)]
        row = rows[page.page_id]
        assert (row.host, row.path) == (host, path)
        if fitting:
            assert (row.rule, row.verdict) == max(fitting)[1:]
        else:
            assert row.rule is None and row.verdict in ("allow", "block")


def test_rule_verdicts(spark, odd, texts):
    rows = _by_id(queries.rule_verdicts(spark, odd), texts)
    for i, text in texts.items():
        words, lines = _words(text), [x for x in (text or "").split("\n") if _words(x)]
        windows = [tuple(words[at:at + 5]) for at in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {at + n for at, w in enumerate(windows) if times[w] > 1 for n in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert tuple(rows[i])[1:7] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and rows[i].kept)


def test_shared_pair_groups(spark, sf001):
    docs = {r.doc_id: r.text for r in _table(spark, sf001, "documents").collect()}
    rows = _by_id(queries.shared_pair_groups(spark, sf001), docs)
    sets = {}
    for i, text in docs.items():
        words = _words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[at:at + 2]) for at in range(max(1, len(words) - 1))} - {()}
    lowest = {i: i for i in docs}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in docs:
        before = dict(lowest)
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if lowest == before:
            break
    assert {i: tuple(r)[1:] for i, r in rows.items()} == {
        i: (len(sets[i]), lowest[i], lowest[i] == i) for i in docs}


def test_pipeline(spark, odd, texts):
    rows = corpus_pipeline.run(spark, odd).collect()
    slots = defaultdict(list)
    for r in rows:
        assert texts[r.doc_id] == r.text
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    kept = {r.doc_id: r.text for r in rows}
    assert len(set(kept.values())) == len(kept) > len(texts) / 3
    assert not _verbatim_leaks(spark, odd, kept)
