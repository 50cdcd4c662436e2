"""Allowing and blocking web pages by rules and by the company their hosts keep.

Rules decide for the hosts and paths they name.  For all other pages the host
decides: trust spreads along links from hosts whose pages the rules allow, as a
personalised PageRank over the graph of hosts.  Distrust spreads against the
links from hosts whose pages the rules block, since a host answers for what it
links to: each takes on the mean distrust of the hosts it links to, weighted by
its own links, if that is more than its own pages earn it.  How many others link
to the same hosts makes no difference, nor do circles of links add anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read
from churnwise.session import work_dir

#: (verdict, host, path): the rule fits the host, its subdomains, and paths that begin like this.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """After the first "://" up to "/", "?", "#" or the end; empty without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """After the host up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as a struct (length, rule, verdict); NULL if none fits."""
    fits = lambda h, p: ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
    return F.array_max(F.array(*[
        F.when(fits(h, p), F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for v, h, p in rules]))


def spread(seeds: DataFrame, edges: DataFrame, damping: float, join: Callable[[str], Column] = F.sum, tolerance: float = 1e-4) -> DataFrame:
    """Scores spread over edges: (host, score) with score = seed joined with damping × what its sources hand on.

    `seeds` has (host, seed); `edges` (source, target, share) with the share
    of a source's score that the target gets.  Shares add up to one for each
    source (personalised PageRank, `join` the sum) or for each target (a mean of
    its sources, `join` the maximum).  Either way each round changes scores by
    `damping` times as much as the last at most, so that they settle.
    """
    now, change = seeds.select("host", F.col("seed").alias("score")).checkpoint(), None
    while True:
        given = (edges.join(now, edges["source"] == now["host"]).groupBy(F.col("target").alias("host"))
                 .agg((F.sum(F.col("share") * F.col("score")) * damping).alias("score")))
        fresh = (seeds.select("host", F.col("seed").alias("score")).unionByName(given).groupBy("host").agg(join("score").alias("score")).checkpoint())
        change = fresh.join(now.withColumnRenamed("score", "old"), "host", "left").agg(F.max(F.col("score") - F.coalesce("old", F.lit(0.0)))).first()[0]
        now = fresh
        if not change or change < tolerance:
            return now


def host_verdicts(judged: DataFrame, links: DataFrame, *, damping: float = 0.85, threshold: float = 0.5) -> DataFrame:
    """(host, trust, distrust, blocked) for every host with a score.

    `judged` has host and verdict (NULL without a rule) for each page, `links`
    (source, target) for each link between hosts.  A host's seed of trust or
    distrust is the share of its pages that rules allow or block.  It is blocked if its
    distrust is above its trust and at least `threshold`: as much as if rules
    blocked that share of its own pages.
    """
    share = lambda v: (F.count_if(F.col("verdict") == v) / F.count("*")).alias(v)
    seeds = judged.groupBy("host").agg(share("allow"), share("block")).checkpoint()
    pairs = links.filter("source != target").groupBy("source", "target").count().checkpoint()
    totals = pairs.groupBy("source").agg(F.sum("count").alias("all"))
    onward = pairs.join(totals, "source").select("source", "target", (F.col("count") / F.col("all")).alias("share")).checkpoint()
    back = onward.select(F.col("target").alias("source"), F.col("source").alias("target"), "share")
    trust = spread(seeds.select("host", F.col("allow").alias("seed")), onward, damping).withColumnRenamed("score", "trust")
    distrust = spread(seeds.select("host", F.col("block").alias("seed")), back, damping, F.max).withColumnRenamed("score", "distrust")
    both = trust.join(distrust, "host", "full").fillna(0.0)
    return both.withColumn("blocked", (F.col("distrust") > F.col("trust")) & (F.col("distrust") >= threshold))


def judge(pages: DataFrame, rules=RULES) -> DataFrame:
    """A verdict for every page: page_id, host, path, rule, verdict, trust, distrust.

    Pages with a NULL url, or one without "://", have an empty host and path
    and are judged like any other host.  Hosts without links or ruled pages
    have no scores and are allowed.  Pages without html have no links.
    Repeated rows are judged alike and count as often as they occur; an empty
    table gives an empty result.  Other columns are not read.
    """
    work_dir(pages.sparkSession)
    places = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = places.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    judged = judged.select("page_id", "host", "path", "_rule.rule", "_rule.verdict").checkpoint()
    links = pages.select(host_of(F.col("url")).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    hosts = host_verdicts(judged.select("host", "verdict"), links.select("source", ascii_lower(F.col("target")).alias("target")))
    method = F.when(F.col("blocked"), "block").otherwise("allow")
    return (judged.join(hosts, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", method).alias("verdict"), "trust", "distrust"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page is allowed or blocked, and why."""
    return judge(read(spark, data_dir, "pages"))
