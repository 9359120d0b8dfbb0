"""Mixing of sources to target weights by systematic sampling.

Every source gets a target number of words from its weight. The copies that
each of its documents should have on average are summed up along the source,
one offset is added to all sums, and a document is taken once for every whole
number that its part of the sum crosses. Along the source, documents are
ordered by size, so the words taken come close to the target for any offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyscope.operators.numbering import rank_within_groups
from keyscope.session import maybe_broadcast

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII whitespace; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float],
                   most_copies: float) -> DataFrame:
    """``(source, source_size, n_docs, target)``, one row per source.

    ``sizes`` has ``source`` and ``size``. The weights are dealt to the
    sources in code-point order, null last, and repeat. Together the targets
    are as large as all sources. No target exceeds ``most_copies`` times its
    source; what is cut there goes to the others by weight.

    One task sorts the sources, which are few next to their documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count(F.lit(1)).alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))
    limit = F.col("source_size") * F.lit(float(most_copies))
    # Sources reach their limits in the order of limit / weight. The rate is
    # what is left for one unit of weight once all sources before have theirs.
    reached = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = reached.rowsBetween(Window.unboundedPreceding, -1)
    onwards = reached.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rated = (totals.withColumn("weight", dealt).withColumn("limit", limit)
             .withColumn("full_at", F.col("limit") / F.col("weight"))
             .withColumn("rate", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                         / F.sum("weight").over(onwards)))
    open_rate = F.min(F.when(F.col("rate") <= F.col("full_at"), F.struct("full_at", "rate")))
    return (rated.withColumn("open", open_rate.over(everything).getField("rate"))
            .select("source", "source_size", "n_docs",
                    F.least("limit", F.coalesce(F.col("open") * F.col("weight"), "limit"))
                    .alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1),
                most_copies: int = 3, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(id, source, size, source_size, target, copies)`` of every row.

    ``copies`` says how often the mix takes the document, from 0 up to
    ``most_copies``. The same input and seed give the same mix, however the
    rows are dealt out. Rows with a null text have size 0 and rows with a null
    source form one source. Rows that repeat an id are documents of their own.
    """
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    # A text for every source, as a null never meets itself in a join.
    named = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    ranked = rank_within_groups(
        sizes.withColumn("along", named),
        [F.col("size"), F.xxhash64("id", F.lit(seed)), F.col("id")], ["along"],
        rank_col="place", start=0)
    targets = source_targets(ranked, weights, most_copies).withColumnRenamed("source", "of")
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    drawn = F.shiftrightunsigned(F.xxhash64("source", F.lit(seed)), 11) / F.lit(float(1 << 53))
    crossed = (F.floor((F.col("place") + 1) * F.col("each") + F.col("offset"))
               - F.floor(F.col("place") * F.col("each") + F.col("offset")))
    return (ranked.join(maybe_broadcast(targets, ("of",)), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("each", each).withColumn("offset", drawn)
            .select("id", "source", "size", "source_size", "target",
                    F.least(crossed, F.lit(most_copies)).cast("long").alias("copies")))


def take_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, with ids kept.

    Rows that repeat an id, null included, are interchangeable: one of them is
    given as often as all of them together are taken.
    """
    taken = mix.groupBy("id").agg(F.sum("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("of"))
    return (rows.join(taken, F.col("of").eqNullSafe(F.col("id"))).dropDuplicates(["of"])
            .select("row", F.explode(F.expr("sequence(1L, copies)"))).select("row.*"))
