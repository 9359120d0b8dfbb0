"""Corpus operators against brute-force versions on small made-up documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from keyscope.llm import repeats
from keyscope.llm.components import connected_components
from keyscope.llm.decontamination import common_words, find_leaks, word_hashes
from keyscope.llm.host_reputation import UrlRule, filter_urls
from keyscope.llm.language import UNKNOWN, identify_languages, train_language_model
from keyscope.llm.line_quality import score_quality, train_line_model
from keyscope.llm.mixing import mix_sources, take_mix
from keyscope.llm.personal_data import find_personal_data, passes_luhn, strict_spans
from keyscope.llm.quality_rules import DEFAULT_RULES, Measures, apply_rules
from keyscope.llm.sharding import assign_shards, shard_of, write_shards
from keyscope.llm.simhash import fingerprint, near_duplicates

ODD_TEXTS = [None, "", " \t\n", "one", "one", "ß" * 3000, "a b " * 5000, "\x00﻿ "]


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages and odd ones."""
    rng = random.Random(7)
    base = [words(rng, rng.choice([3, 40, 200])) for _ in range(40)]
    passage = words(rng, 40)
    near = [t + f" tail{i}" for i, t in enumerate(base[:15])]
    return base + base[:5] + near + [f"{t} {passage} {t[::-1]}" for t in base[20:30]] + ODD_TEXTS


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids, sources, and columns whose names operators use."""
    rows = [(i, t, [None, "b", "a"][i % 3], i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, shard int, component string")


def test_fingerprint_is_a_majority_vote_of_shingle_hashes():
    text = "The quick  Brown fox\tjumps the quick brown fox"
    tokens = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i:i + 4]), 42) for i in range(6)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 6)
    assert fingerprint(text, 4) % 2 ** 64 == expected
    assert fingerprint("Two words", 4) % 2 ** 64 == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


@pytest.mark.parametrize("max_bits, group_limit", [(4, 50_000), (4, 4), (16, 50_000)])
def test_near_duplicates_match_all_pairs(docs, texts, max_bits, group_limit):
    prints = [fingerprint(t, 4) % 2 ** 64 for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints)
                               if (a ^ b).bit_count() <= max_bits)
    found = near_duplicates(docs, max_bits=max_bits, group_limit=group_limit).collect()
    assert sorted((r["id"], r["component"]) for r in found) == list(enumerate(component))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(7, 7), (300, 299)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(1, 101)}, 300: 299}


def test_shards_follow_weights_and_move_few_rows(spark, docs, scratch):
    keys = spark.range(20_000)
    even = {i: 1.0 for i in range(5)}
    rows = keys.select(shard_of(keys.id, even).alias("old"),
                       shard_of(keys.id, {**even, 5: 2.0, 6: 0}).alias("new")).collect()
    assert all(r["new"] in (r["old"], 5) for r in rows)
    assert sum(r["new"] == 5 for r in rows) / 20_000 == pytest.approx(2 / 7, abs=0.02)
    placed = assign_shards(docs, even).collect()
    for shard in even:
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len(placed) == docs.count()
    write_shards(docs, even, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == len(placed)


def test_mix_comes_near_its_targets(docs):
    rows = mix_sources(docs, (5, 2, 1), 3).collect()
    total = sum(r["size"] for r in rows)
    by_source = {s: [r for r in rows if r["source"] == s] for s in ("a", "b", None)}
    size = {s: sum(r["size"] for r in own) for s, own in by_source.items()}
    target = {s: own[0]["target"] for s, own in by_source.items()}
    assert sum(target.values()) == pytest.approx(total)
    left, weights = float(total), {"a": 5, "b": 2, None: 1}
    while over := [s for s in weights if left * weights[s] / sum(weights.values()) > 3 * size[s]]:
        for s in over:
            assert target[s] == pytest.approx(3 * size[s])
        left -= sum(3 * size[s] for s in over)
        weights = {s: w for s, w in weights.items() if s not in over}
    for s, w in weights.items():
        assert target[s] == pytest.approx(left * w / sum(weights.values()))
    largest = max(r["size"] for r in rows)
    for s, own in by_source.items():
        assert abs(sum(r["copies"] * r["size"] for r in own) - target[s]) <= 3 * largest
        assert all(0 <= r["copies"] <= 3 for r in own)
    mix = mix_sources(docs)
    assert take_mix(docs, mix).count() == sum(r["copies"] for r in mix.collect())
    assert take_mix(docs, mix).columns == docs.columns
    repeated = docs.union(docs).withColumn("doc_id", F.nullif("doc_id", F.lit(3)))
    mix = mix_sources(repeated)
    assert take_mix(repeated, mix).count() == sum(r["copies"] for r in mix.collect())


@pytest.mark.parametrize("crowd", [repeats.CROWD, 0])
def test_repeats_match_a_search_for_every_window(docs, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    found = {r["id"]: r for r in repeats.remove_repeats(docs, 60).collect()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, int)
        for at in range(len(data) - 59):
            if data[at:at + 60] in seen:
                gone[at + 1:at + 61] = 1
            seen.add(data[at:at + 60])
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        assert (found[i]["n_bytes"], found[i]["n_removed"], found[i]["n_spans"], found[i]["kept"]) == (
            len(data), gone.sum(), (np.diff(gone) == 1).sum(), kept)


def test_address_parts_may_have_any_number_of_leading_zeros():
    zeros = "0" * 5_000
    assert strict_spans(f"{zeros}.2.3.{zeros}4") == [(0, 1, 10_006)]


def test_strict_personal_data_and_proposed_spans(spark):
    # All addresses and numbers are made up for this test.
    rows = ["Mail a.b@c.de@f.org or call +1 (383) 555-6083, ip 10.0.0.1 and 1.2.3.400",
            "card 4111 1111 1111 1111 not 4111111111111112", None, "", "@" * 500 + "x" * 5000,
            "phone (415) 555-0100 for info"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["id"]: r for r in find_personal_data(df).collect()}
    assert found[0]["strict_spans"] == "email:5:13,phone:28:45,ip:50:58"
    assert found[1]["strict_spans"] == "card:5:24"
    assert [found[i]["strict_spans"] for i in (2, 3, 4, 5)] == ["", "", "", ""]
    for r in found.values():
        assert set(filter(None, r["strict_spans"].split(","))) <= set(r["spans"].split(","))
    assert (found[0]["n_email"], found[0]["n_ip"], found[0]["n_phone"], found[1]["n_card"]) == (1, 1, 1, 1)


def test_leaks_are_found_reworded_and_in_blocks(spark, texts):
    rng = random.Random(3)
    items = [words(rng, n) for n in (15, 30, 50)]
    reworded = items[1].split()
    reworded[3] = reworded[11] = reworded[17] = "other"
    rows = [words(rng, 60) + " " + items[0].upper() + " " + words(rng, 9), " ".join(reworded),
            items[0] + ". " + items[2], items[2][:60], *texts]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "..."), (11, "")],
                                  "item_id long, text string")
    for block_items in (100, 2):
        found = find_leaks(docs, bench, block_items=block_items).collect()
        assert {r["id"]: r["items"] for r in found} == {0: [0], 1: [1], 2: [0, 2]}
    assert find_leaks(docs, bench.limit(0)).count() == 0


def test_leaks_are_found_among_rare_words(spark, texts):
    """Every third word gives way to one that no other text has; the answer stays."""
    rng = random.Random(11)
    items = [words(rng, n) for n in (15, 30, 45, 60)]
    rows = []
    for i, item in enumerate(items):
        reworded = item.split()
        for j in range(0, len(reworded) - 5, 3):
            reworded[j] = f"rare{i}x{j}"
        rows.append(f"{words(rng, 70)} {' '.join(reworded)} {words(rng, 70)}")
    usual = [" ".join(items)] * 30
    docs = spark.createDataFrame(list(enumerate(rows + usual + texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r["id"]: r["items"] for r in find_leaks(docs, bench).collect()}
    assert [found.get(i) for i in range(5)] == [[0], [1], [2], [3], [0, 1, 2, 3]]


@pytest.mark.parametrize("others", [[], ["{0}"] * 3, ["nothing in common"], ["{0} and more"]])
def test_leaks_do_not_depend_on_other_documents(spark, others):
    passage = words(random.Random(13), 30)
    rows = [passage, *(t.format(passage) for t in others)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    bench = spark.createDataFrame([(5, passage)], "item_id long, text string")
    found = {r["id"]: r["items"] for r in find_leaks(docs, bench).collect()}
    assert found == {i: [5] for i, t in enumerate(rows) if passage in t}


@pytest.mark.parametrize("passage", [
    "春天的早晨,农民把新鲜的蔬菜送到城里的市场", "朝ごはんのあとで、みんなは海まで歩いて行きました",
    "ชาวนานำผักสดไปขายที่ตลาดในเมืองทุกเช้า"])
def test_leaks_are_found_in_text_without_spaces(spark, passage):
    """A passage inside a longer made-up sentence, and one of its characters alone."""
    docs = spark.createDataFrame([(1, f"他说{passage}然后回家。"), (2, passage[0])],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(5, passage)], "item_id long, text string")
    assert [(r["id"], r["items"]) for r in find_leaks(docs, bench).collect()] == [(1, [5])]


def test_words_end_at_punctuation_of_any_script():
    assert word_hashes("«été»…l’été—год。한국어!हिन्दी").tolist() == word_hashes(
        "été l été год 한국어 हिन्दी").tolist()
    assert len(word_hashes("été l été год 한국어 हिन्दी")) == 6
    assert word_hashes("plain words").tolist() == word_hashes("plain words é").tolist()[:2]


def test_common_words_and_hashes_match_plain_versions(monkeypatch):
    rng = random.Random(5)
    for _ in range(50):
        a, b = (rng.choices(range(6), k=rng.randint(1, 20)) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *(0 for _ in b)] if not row else row
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        assert common_words(a, b) == row[-1]
    assert len(word_hashes("Ab, ab-AB  é!")) == 4
    assert len(set(word_hashes("Ab, ab-AB").tolist())) == 1
    long = "word and " * 60_000
    assert len(set(word_hashes(long).tolist())) == 2 and len(word_hashes(long)) == 120_000


def test_languages_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held_out = docs.doc_id % 4 == 1
    model = train_language_model(docs.where(~held_out))
    found = identify_languages(docs.where(held_out), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    odd = spark.createDataFrame([(None, 1), ("", 2), ("12 !", 3), ("the", 4)], "text string, score int")
    assert [r["lang_pred"] == UNKNOWN for r in identify_languages(odd, model).collect()] == [True, True, True, False]
    empty = train_language_model(docs.limit(0))
    assert {r["lang_pred"] for r in identify_languages(odd, empty).collect()} == {UNKNOWN}


def test_url_rules_and_reputation(spark):
    urls = (["https://good.example.org/a"] * 30 + ["https://www.bad.example.org/a"] * 30
            + ["HTTP://X.Shop.net/en/1?q", "http://shop.net", "no scheme", None, "https://new.info/#x"])
    outcomes = spark.createDataFrame(
        [(u, True if "good" in (u or "") else False if "bad" in (u or "") else None) for u in urls],
        "url string, good boolean")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [UrlRule("allow", "net", "/"), UrlRule("block", "shop.net", "/en/")]
    found = {r["id"]: tuple(r)[1:] for r in filter_urls(pages, outcomes, rules).collect()}
    assert found[0] == ("good.example.org", "/a", None, "allow")
    assert found[30] == ("www.bad.example.org", "/a", None, "block")
    assert found[60] == ("x.shop.net", "/en/1", "shop.net/en/", "block")
    assert found[61] == ("shop.net", "", None, "allow")
    assert found[62][:3] == found[63][:3] == ("", "", None)
    assert found[64] == ("new.info", "/", None, "allow")


def test_line_quality_on_held_out_labels(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    folded = {d: zlib.crc32(str(d).encode()) % 5 == 0 for d, in docs.select("doc_id").collect()}
    held = [d for d, out in folded.items() if out]
    model = train_line_model(docs.where(~docs.doc_id.isin(held)).join(labels, "doc_id"))
    found = score_quality(docs.where(docs.doc_id.isin(held)), model).withColumnRenamed("id", "doc_id")
    rows = found.join(labels, "doc_id").collect()
    assert np.mean([(r["score"] >= 0.3) == r["quality"] for r in rows]) > 0.93
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert train_line_model(docs.join(labels.limit(0), "doc_id")).stay == 0


def test_rules_and_measures(spark, docs, texts):
    text = "a b c d e\nx # y\n\na b c d e f\nx # y"
    m = Measures(text)
    assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (17, 17, 2, 1, 10)
    found = {r["id"]: r for r in apply_rules(docs, measures=["n_words"]).collect()}
    for i, t in enumerate(texts):
        assert found[i]["n_words"] == len((t or "").encode().split())
        assert found[i]["kept"] == (not any(rule(Measures(t)) for rule in DEFAULT_RULES.values()))


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (near_duplicates(none), assign_shards(none, {0: 1}), mix_sources(none),
                   repeats.remove_repeats(none), find_personal_data(none), apply_rules(none),
                   find_leaks(none, none, item_col="doc_id")):
        assert result.count() == 0


def test_pipeline_stages_on_odd_rows(spark, texts, sf001):
    rows = [(i if i % 9 else None, t, [None, "en", "de"][i % 3], [None, "a", "b"][i % 3], len(t or ""))
            for i, t in enumerate(texts)]
    docs = spark.createDataFrame(
        rows + rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns
        assert stage(spark, docs.limit(0), sf001).count() == 0
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, sf001)
    groups = near_duplicates(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text"))
    assert kept.count() == groups.select("component").distinct().count()


def test_documents_stay_when_no_language_is_known(spark, sf001):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None),
                                  (4, "é", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, sf001)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_added_spans_are_more_often_right_than_wrong(spark):
    """Numbers and addresses made up for the test, half of them decoys."""
    rng = random.Random(11)
    rows, real = [], set()
    for i in range(300):
        digits = "4" + "".join(rng.choices("0123456789", k=14))
        check = next(c for c in "0123456789" if passes_luhn(digits + c))
        wrong = str((int(check) + rng.randint(1, 9)) % 10)
        number = digits + (check if i % 2 else wrong)
        dotted = ".".join(number[j:j + 4] for j in range(0, 16, 4))
        text, span = [(f"card {dotted} ok", (5, 24)), (f"card {number} ok", (5, 21)),
                      (f"mail ann{i} at post{i} dot org ok", None)][i % 3]
        if i % 3 == 2:
            span = (5, len(text) - 3)
        if i % 3 == 2 or i % 2:
            real.add((i, *span))
        rows.append((i, text))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    added = set()
    for r in find_personal_data(docs).collect():
        for written in set(r.spans.split(",")) - set(r.strict_spans.split(",")):
            added.add((r.id, *map(int, written.split(":")[1:])))
    assert len(added & real) > len(added - real)


def test_names_of_other_columns_do_not_clash(spark, docs):
    odd = docs.select("doc_id", "text", "source", *[F.lit(c).alias(c) for c in (
        "_found", "_first", "_rid", "_lang", "_score", "_document", "row", "document", "found", "id")])
    labelled = odd.withColumn("lang", F.lit("xx"))
    stages = dict(corpus_pipeline.STAGES)
    for name in ("language identification", "near-duplicate removal", "source mixing"):
        kept = stages[name](spark, labelled, "")
        assert kept.columns == labelled.columns
        assert {r._lang for r in kept.collect()} == {"_lang"}
    placed = stages["sharding"](spark, odd, "")
    assert placed.columns == [*odd.columns, "shard", "slot"]
    assert placed.count() == odd.count()


def test_long_words_are_told_apart_by_their_ends():
    long = "x" * (1 << 18)
    same, other = (word_hashes(f"é {long}{end} b") for end in ("yz", "yy"))
    assert same[0] == other[0] and same[2] == other[2] and same[1] != other[1]
    assert word_hashes(f"a {long}yz b")[1] == same[1]
