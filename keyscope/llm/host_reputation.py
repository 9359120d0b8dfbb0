"""URL filtering by rules and by the reputation of hosts.

Some pages are known to be good or bad. Their outcomes give every host a share
of good pages, but most hosts have few known pages. So a host starts from what
is known of its registered domain, the domain from its suffix, and the suffix
from all pages, each as a beta distribution. How much the level above counts is
estimated from how much its members differ. A host is blocked when even the
upper bound of its share is too low, so that hosts of which little is known
stay.

Everything is DataFrame functions; the outcomes are counted per host before
anything else is done with them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyscope.session import checkpoint_dir, maybe_broadcast

# Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.nz")


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host, its subdomains, and paths that start alike."""

    verdict: str
    host: str
    path: str

    @property
    def written(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, capitals, small), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; else empty."""
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.written), r.written)):
        fits = (((host == rule.host) | host.endswith("." + rule.host))
                & path.startswith(rule.path))
        chosen = F.when(fits, F.struct(F.lit(rule.written).alias("rule"),
                                       F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _levels(host: Column, long_suffixes: Sequence[str]) -> dict[str, Column]:
    """Suffix and registered domain of a host."""
    last_two = F.substring_index(host, ".", -2)
    long_suffix = last_two.isin(*long_suffixes)
    return {
        "suffix": F.when(long_suffix, last_two).otherwise(F.substring_index(host, ".", -1)),
        "domain": F.when(long_suffix, F.substring_index(host, ".", -3)).otherwise(last_two),
    }


def _prior_weight(units: DataFrame, bounds: tuple[float, float]) -> float:
    """How many pages the level above counts for, within ``bounds``.

    ``units`` has pages ``n`` and good ones ``good``. The more the units' shares
    differ beyond chance, the less the level above says about them.
    """
    total = units.agg(F.count(F.lit(1)).alias("units"), F.sum("n").alias("n"),
                      F.sum("good").alias("good"), F.sum(F.col("n") * F.col("n")).alias("squares"),
                      F.sum(F.col("good") * F.col("good") / F.col("n")).alias("within")).first()
    if not total["n"]:
        return bounds[0]
    mean, free = total["good"] / total["n"], total["units"] - 1
    chance = mean * (1 - mean)
    between = total["within"] - total["n"] * mean * mean
    room = (total["n"] - total["squares"] / total["n"] - free) * chance
    alike = (between - free * chance) / room if room > 0 else 0.0
    # Shares that differ no more than by chance would give an endless weight.
    return min(bounds[1], max(bounds[0], 1 / alike - 1)) if alike > 0 else bounds[1]


def host_reputations(outcomes: DataFrame, deviations: float = 2.0,
                     prior_pages: tuple[float, float] = (1.0, 999.0),
                     long_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """``(host, share, upper)`` of every host in ``outcomes``.

    ``outcomes`` has ``host`` and ``good``: true, false, or null for a page of
    which nothing is known. ``share`` is the expected share of good pages and
    ``upper`` lies ``deviations`` standard deviations above it. What is known of
    the level above counts as a number of pages that is estimated, but kept within
    ``prior_pages``. ``long_suffixes`` are those of two labels.

    The outcomes are read once: one row per host is saved to the checkpoint
    folder, and all levels follow from it.
    """
    checkpoint_dir(outcomes.sparkSession)
    known = F.col("good").isNotNull()
    hosts = (outcomes.groupBy("host")
             .agg(F.count_if(known).alias("n"), F.count_if(known & F.col("good")).alias("good"))
             .withColumns(_levels(F.col("host"), long_suffixes)).checkpoint())
    everything = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    # With nothing known, one good and one bad page are assumed.
    mean = F.lit(((everything["good"] or 0) + 1) / ((everything["n"] or 0) + 2))

    def prior_weight(level: str) -> float:
        """As in ``_prior_weight``, for the members of ``level``."""
        units = hosts.groupBy(level).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        return _prior_weight(units.where("n > 0"), prior_pages)

    for level in ("suffix", "domain"):
        weight = prior_weight(level)
        shares = hosts.groupBy(level).agg(F.sum("n").alias("level_n"),
                                          F.sum("good").alias("level_good"))
        mean = (F.col("level_good") + weight * mean) / (F.col("level_n") + weight)
        hosts = (hosts.join(maybe_broadcast(shares, (level,)), level)
                 .withColumn(f"{level}_mean", mean).drop("level_n", "level_good"))
        mean = F.col(f"{level}_mean")
    weight = prior_weight("host")
    size = F.col("n") + weight
    share = (F.col("good") + weight * mean) / size
    spread = F.sqrt(share * (1 - share) / (size + 1))
    return hosts.select("host", share.alias("share"), (share + deviations * spread).alias("upper"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[UrlRule],
                least_good: float = 0.5, id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` of every row of ``pages``.

    ``outcomes`` has ``url`` and ``good``, as for ``host_reputations``. A URL
    that a rule fits gets the rule's verdict. Any other is blocked if its host's
    upper bound is below ``least_good``, and allowed if not, or if the host is
    unknown. A URL that is null or has no ``://`` has an empty host and path.
    """
    url = F.col(url_col)
    judged = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"),
                          url_path(url).alias("path"))
    judged = judged.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    known = outcomes.select(url_host(F.col("url")).alias("host"), "good")
    bounds = host_reputations(known).select("host", "upper")
    by_host = F.when(F.col("upper") < least_good, "block").otherwise("allow")
    return (judged.join(maybe_broadcast(bounds, ("host",)), "host", "left")
            .select("id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", by_host).alias("verdict")))
