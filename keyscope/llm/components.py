"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.session import checkpoint_dir


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("low"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest reachable node of every linked node.

    ``links`` holds undirected links between two numeric columns. Returns
    ``(node, root)``, one row per node that is not itself the smallest of its
    component. Links with a null end are ignored.

    Two steps alternate until nothing changes. The first hangs every larger
    neighbour of a node on that node's smallest neighbour, the second does the
    same with the smaller ones, so a chain of n nodes needs about log n turns.
    Minima are aggregated before they are joined back, and a node with very
    many links is an ordinary skewed join that adaptive execution splits. Each
    turn is checkpointed to the shared folder, so a lost executor costs one
    turn at most.
    """
    checkpoint_dir(links.sparkSession)
    a, b = F.col(left), F.col(right)
    edges = (links.where(a != b)
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .distinct().checkpoint())
    state = None
    while True:
        digest = edges.agg(F.count(F.lit(1)),
                           F.bit_xor(F.xxhash64("node", "root"))).first()
        if digest[0] == 0 or digest == state:
            return edges
        state = digest
        both = edges.union(edges.select(F.col("root").alias("node"),
                                        F.col("node").alias("root")))
        larger = (both.join(_lowest(both), "node").where("root > node")
                  .select(F.col("root").alias("node"),
                          F.least("node", "low").alias("root")).distinct())
        lowest = _lowest(larger)
        smaller = (larger.join(lowest, "node").where("root > low")
                   .select(F.col("root").alias("node"), F.col("low").alias("root")))
        edges = smaller.union(lowest).distinct().checkpoint()
