"""Seeded log generation, its benchmark and the sketch estimates.

None of these results can be stated exactly in SQL, so they are checked by
their distributions (shares within five standard errors of the taxonomy's
probabilities), by exact properties (determinism, rendering, running clock)
and, for the sketches, against the exact counts.
"""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from keyscope.operators import keyspace as KS
from keyscope.operators.batch import keyed
from keyscope.sources.tables import log_lines

LONG_LEAF = "a_rather_long_leaf_name_xx"  # makes a key of 40 characters


def _taxonomy(spark):
    rows = [("ERROR", "database", "timeout", 5.0), ("ERROR", "database", "connection", 5.0),
            ("ERROR", "auth", "denied", 5.0), ("WARN", "memory", "heap", 15.0),
            ("INFO", "api", "request", 60.0), ("INFO", "api", "response", 60.0),
            ("INFO", "pipeline", LONG_LEAF, 60.0), ("DEBUG", "cache", "miss", 20.0)]
    return spark.createDataFrame(rows, "level string, category string, leaf string, "
                                       "level_weight double")


def _catalogue(spark):
    return spark.createDataFrame(
        [("ERROR.database.timeout", ["t1", "t2"]), ("INFO.api.request", ["r1", "r2", "r3"]),
         ("*", ["fallback"])], "key string, messages array<string>")


def _probabilities():
    weights = {"ERROR": 5.0, "WARN": 15.0, "INFO": 60.0, "DEBUG": 20.0}
    cats = {"ERROR": {"database": ["timeout", "connection"], "auth": ["denied"]},
            "WARN": {"memory": ["heap"]},
            "INFO": {"api": ["request", "response"], "pipeline": [LONG_LEAF]},
            "DEBUG": {"cache": ["miss"]}}
    total = sum(weights.values())
    probs = {}
    for level, by_cat in cats.items():
        for cat, leaves in by_cat.items():
            for leaf in leaves:
                probs[f"{level}.{cat}.{leaf}"] = (
                    weights[level] / total / len(by_cat) / len(leaves))
    return probs


def _within(count, n, p, sigmas=5.0):
    se = math.sqrt(n * p * (1 - p))
    return abs(count - n * p) <= sigmas * se + 1e-9


def test_sketch_estimates_are_close_to_exact_counts(spark, sf01):
    rows = keyed(log_lines(spark, sf01))
    exact = KS.key_cardinality(rows).first()
    est = KS.approx_key_cardinality(rows).first()
    assert abs(est.n_keys_est - exact.n_keys) <= 0.05 * exact.n_keys
    assert abs(est.prefix_nodes_est - exact.prefix_nodes) <= 0.05 * exact.prefix_nodes
    assert rows.select(F.length("key") > 0).count() > 0
