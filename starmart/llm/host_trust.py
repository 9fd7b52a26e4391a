"""URL filtering by rules and by trust that flows along links between hosts.

Rules judge the hosts and paths they name. Every other url is judged by its
host's place in the link graph: trust starts at the hosts that the rules allow
and follows links (personalised PageRank), distrust starts at the hosts that
they block and follows links backwards, because who links to a bad host is
suspect. A host is blocked if its distrust is at least ``BLOCKED_FROM`` and
exceeds its trust, so a far link to a blocked host does not condemn it.

A host is a seed when the rules allow, or block, more than half of its pages,
so one blocked path does not condemn a whole site.

Edge cases: a NULL url or one without ``://`` has an empty host and path, fits
no rule and is allowed, as is every host that neither trust nor distrust
reaches; relative links and links within a host carry nothing; repeated pages
are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import string
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.storage import drop, save

#: Share of a host's standing that its neighbours receive at each step.
DAMPING = 0.5

#: Distrust from which a host can be blocked; a blocked host itself starts with 1.
BLOCKED_FROM = 0.1

#: Propagation ends when no host's trust or distrust grows by more than this share of itself, or of ``BLOCKED_FROM`` if that is more.
TOLERANCE = 1e-4

_LINK = r"""(?i)<a\b[^>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


class UrlRule(NamedTuple):
    """``allow`` or ``block`` for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def rule(verdict: str, text: str) -> UrlRule:
    """The rule written as host and path, such as ``example.com/en/``."""
    host, slash, path = text.partition("/")
    return UrlRule(verdict, host, slash + path)


def _after_scheme(url: Column) -> Column:
    found = F.locate("://", url)
    return F.when(found > 0, F.substring(url, found + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct (text, verdict) of the longest rule that fits, else NULL."""

    def tried(later: Column, r: UrlRule) -> Column:
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        return F.when(fits, F.struct(F.lit(r.text).alias("text"), F.lit(r.verdict).alias("verdict"))).otherwise(later)

    nothing = F.lit(None).cast("struct<text: string, verdict: string>")
    return reduce(tried, sorted(rules, key=lambda r: len(r.text)), nothing)


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target, forward, backward) for each link between two hosts.

    ``forward`` is the link's share of the pages that link from its source,
    ``backward`` its share of those that link to its target.
    """
    linked = F.array_distinct(F.regexp_extract_all(F.col(html), F.lit(_LINK), F.lit(1)))
    found = pages.select(url_host(F.col(url)).alias("source"), F.explode(linked).alias("target"))
    found = found.withColumn("target", F.translate("target", string.ascii_uppercase, string.ascii_lowercase))
    counted = save(found.where("source != '' and source != target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))
    out = counted.groupBy("source").agg(F.sum("n").alias("out"))
    into = counted.groupBy("target").agg(F.sum("n").alias("into"))
    return save(
        counted.join(out, "source")
        .join(into, "target")
        .select("source", "target", (F.col("n") / F.col("out")).alias("forward"), (F.col("n") / F.col("into")).alias("backward"))
    )


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust) of every host that the seeds (host, trust, distrust) reach.

    Each step passes on ``DAMPING`` of what the last one moved, so what still
    arrives at a host shrinks against what it has, and the loop ends, after some
    seventeen steps along a chain of any length. Hosts are judged one by one:
    how many others there are does not matter.
    """
    reached = save(seeds.select("host", "trust", "distrust", F.col("trust").alias("new_trust"), F.col("distrust").alias("new_distrust")))
    changed = " OR ".join(f"new_{kind} > {TOLERANCE} * greatest({kind}, {BLOCKED_FROM})" for kind in ("trust", "distrust"))
    none = F.lit(0.0)
    while not reached.where(changed).isEmpty():
        onward = links.join(reached.where("new_trust > 0"), F.col("source") == F.col("host")).select(
            F.col("target").alias("host"), (DAMPING * F.col("new_trust") * F.col("forward")).alias("new_trust"), none.alias("new_distrust")
        )
        back = links.join(reached.where("new_distrust > 0"), F.col("target") == F.col("host")).select(
            F.col("source").alias("host"), none.alias("new_trust"), (DAMPING * F.col("new_distrust") * F.col("backward")).alias("new_distrust")
        )
        moved = onward.unionByName(back).select("host", F.col("new_trust").alias("trust"), F.col("new_distrust").alias("distrust"), "new_trust", "new_distrust")
        before = reached.select("host", "trust", "distrust", none.alias("new_trust"), none.alias("new_distrust"))
        last, sums = reached, [F.sum(c).alias(c) for c in ("trust", "distrust", "new_trust", "new_distrust")]
        reached = save(before.unionByName(moved).groupBy("host").agg(*sums))
        drop(last)
    return reached.select("host", "trust", "distrust")


def _seeds(judged: DataFrame) -> DataFrame:
    """One unit of trust or distrust for each host that the rules mostly allow or block."""
    share = lambda verdict: F.avg(F.coalesce((F.col("found.verdict") == verdict).cast("double"), F.lit(0.0)))
    hosts = judged.where("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    return hosts.where("allowed > 0.5 or blocked > 0.5").select(
        "host", (F.col("allowed") > 0.5).cast("double").alias("trust"), (F.col("blocked") > 0.5).cast("double").alias("distrust")
    )


def judge_urls(pages: DataFrame, rules: list[UrlRule], key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: key, host, path, rule and verdict (allow or block)."""
    host, path = url_host(F.col(url)), url_path(F.col(url))
    judged = pages.select(F.col(key), host.alias("host"), path.alias("path")).withColumn(
        "found", matching_rule(F.col("host"), F.col("path"), rules)
    )
    standing = spread(_seeds(judged), host_links(pages, url, html))
    distrusted = save(standing.where(f"distrust > trust AND distrust >= {BLOCKED_FROM}").select("host", F.lit("block").alias("by_links")))
    return judged.join(distrusted, "host", "left").select(
        key, "host", "path", F.col("found.text").alias("rule"), F.coalesce("found.verdict", "by_links", F.lit("allow")).alias("verdict")
    )
