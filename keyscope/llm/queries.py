"""The corpus jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

Each job applies one operator with production settings to its whole table and
names the result's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscope.llm.decontamination import find_leaks
from keyscope.llm.host_reputation import UrlRule, filter_urls
from keyscope.llm.language import identify_languages, train_language_model
from keyscope.llm.line_quality import score_quality, train_line_model
from keyscope.llm.minhash import similar_documents
from keyscope.llm.mixing import mix_sources
from keyscope.llm.personal_data import find_personal_data
from keyscope.llm.quality_rules import apply_rules
from keyscope.llm.repeats import remove_repeats
from keyscope.llm.sharding import assign_shards, shard_of
from keyscope.llm.simhash import near_duplicates
from keyscope.sources.tables import read_table

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def _fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document, for holding labels out."""
    return F.crc32(doc_id.cast("string")) % folds


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, and its shard if there were one more."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = assign_shards(sized, {shard: 1 for shard in range(SHARDS)})
    grown = shard_of(F.col("doc_id"), {shard: 1 for shard in range(SHARDS + 1)})
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                         grown.alias("grown_shard"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("strict_spans", 256).alias("base_sha256"), "spans")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings seen earlier."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the passages' ids."""
    found = find_leaks(read_table(spark, tables_dir, "documents"),
                       read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), F.col("items").alias("item_ids"), "share")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, with a quarter of the labels held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _fold(F.col("doc_id"), 4) == 2
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")),
                              model).drop("text")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep every page, by rules and by its host's reputation.

    The number in a page's path names the document taken from it, whose labels
    say how the page turned out: good if of high quality and not toxic.
    """
    pages = read_table(spark, tables_dir, "pages")
    labels = read_table(spark, tables_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    number = F.regexp_extract("url", r"://[^/?#]*/[a-z]+/([0-9]{1,18})", 1)
    named = pages.select("url", number.try_cast("long").alias("doc_id"))
    outcomes = named.join(labels, "doc_id", "left").select("url", "good")
    return (filter_urls(pages, outcomes, URL_RULES)
            .select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, with a fifth of the labels held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = train_line_model(docs.select("doc_id", "text").where(~held_out).join(labels, "doc_id"))
    scored = score_quality(docs, model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep every document by quality rules, with the main measures."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = apply_rules(read_table(spark, tables_dir, "documents"), measures=measures)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(F.col("id").alias("doc_id"), *measures,
                         failed.alias("base_failed"), "kept")


def shared_pair_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group by shared word pairs, and whether it stands for the group."""
    groups = similar_documents(read_table(spark, tables_dir, "documents"), shingle_words=2)
    return groups.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                         F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept"))
