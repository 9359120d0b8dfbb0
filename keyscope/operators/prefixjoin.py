"""Join rows to every prefix of a workload that their text starts with.

A join on ``startswith`` can only be planned as a nested loop over all
pairs. Instead, each row is expanded once per distinct prefix length that
fits its text and joined on ``(length, leading substring)``, which is an
ordinary equi-join: a broadcast hash join when the workload passed the size
check, a shuffle hash or sort-merge join otherwise. Short texts are not
expanded to lengths they cannot match, so no pair is produced twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.session import maybe_broadcast


def prefix_lengths(prefixes: DataFrame, prefix_col: str = "prefix") -> list[int]:
    """Distinct lengths of the non-null prefixes, in code points.

    Only the distinct lengths reach the driver; there are at most as many as
    the longest prefix has characters.
    """
    rows = (prefixes.filter(F.col(prefix_col).isNotNull())
            .select(F.length(prefix_col).alias("n")).distinct().collect())
    return sorted(r.n for r in rows)


def prefix_join(rows: DataFrame, text_col: str, prefixes: DataFrame,
                prefix_col: str = "prefix",
                prefix_keep: tuple[str, ...] = ("prefix_no",)) -> DataFrame:
    """Pair each row with each prefix its ``text_col`` starts with.

    Returns the columns of ``rows`` plus ``prefix_keep`` from ``prefixes``.
    A null text or a null prefix matches nothing; '' matches every non-null
    text. Repeated prefixes pair separately under their own numbers.
    """
    lengths = prefix_lengths(prefixes, prefix_col) or [0]
    side = (prefixes.filter(F.col(prefix_col).isNotNull())
            .select(*prefix_keep,
                    F.length(prefix_col).alias("_plen"),
                    F.col(prefix_col).alias("_phead")))
    side = maybe_broadcast(side, ("_phead",))
    text = F.col(text_col)
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]),
                       lambda n: n <= F.length(text))
    expanded = (rows
                .withColumn("_plen", F.explode(fitting))
                .withColumn("_phead", F.substring(text, 1, F.col("_plen"))))
    return expanded.join(side, ["_plen", "_phead"]).drop("_plen", "_phead")
