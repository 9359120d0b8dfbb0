"""From raw documents to a sharded training corpus, in five stages.

Every stage takes the documents that the one before it kept, and its result is
written before the next begins, so a failure repeats one stage at most. All
stages but the last return the columns of ``documents``.

Where a stage decides about single documents, a document is its id and text
together, so null and repeated ids are told apart. Rows that repeat both are
copies of one document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscope.llm.decontamination import find_leaks
from keyscope.llm.language import UNKNOWN, identify_languages, train_language_model
from keyscope.llm.mixing import mix_sources, take_mix
from keyscope.llm.queries import SHARDS, SOURCE_WEIGHTS
from keyscope.llm.sharding import assign_shards
from keyscope.llm.simhash import near_duplicates
from keyscope.session import fresh_path
from keyscope.sources.tables import read_table

# A document whose likeliest language is less likely than this is rejected.
LEAST_LANGUAGE_SCORE = 0.5


def _identified(docs: DataFrame) -> DataFrame:
    """Whole rows as ``row``, and ``document``, which stands for a row's id and text."""
    return docs.select(F.struct("*").alias("row"), "text", "source",
                       F.struct("doc_id", F.xxhash64("text").alias("text")).alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those of no clear language.

    If no document names its language, all with letters stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    return (found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
            .select("row.*"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    known = _identified(docs)
    kept = near_duplicates(known, id_col="document").where("id = component")
    return (known.join(kept.select(F.col("id").alias("document")), "document", "left_semi")
            .dropDuplicates(["document"]).select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    known = _identified(docs)
    leaks = find_leaks(known, read_table(spark, sf_dir, "benchmark"), id_col="document")
    return (known.join(leaks.select(F.col("id").alias("document")), "document", "left_anti")
            .select("row.*"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as its source's weight asks for."""
    known = _identified(docs)
    mix = mix_sources(known, SOURCE_WEIGHTS, id_col="document")
    return take_mix(known.select("row", "document"), mix, id_col="document").select("row.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard and its slot there."""
    return assign_shards(docs, {shard: 1 for shard in range(SHARDS)})


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading each result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
