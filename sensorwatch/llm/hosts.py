"""URL verdicts from host rules and from trust that spreads over the link graph.

Rules name a host and a path beginning; the longest that fits decides. Hosts without a rule are
judged by two personalised PageRanks over host links: trust flows along links from hosts with
allowed pages, distrust flows against them from hosts with blocked ones. A host is a source of each
in the measure of its pages that the rules allow or block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.common import table, written

RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
DAMPING = 0.85
SETTLED = 1e-3
STEPS = 5           # steps between two writes of the ranks
LEAST_DISTRUST = 0.05   # distrust that blocks a host, 1 being what a wholly blocked host is given at each step


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; empty for null and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a URL, up to the query or fragment; empty likewise."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """``(verdict, rule)`` of the longest rule that fits, or null. Equal lengths: the later in order."""
    fits = [F.when(((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(start)), F.struct(
        F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, name, start in rules]
    return F.array_max(F.array(*fits))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """Personalised PageRanks: ``kind``, ``host`` and ``rank`` once the ranks move less than ``settled``.

    ``links`` has ``kind``, ``a``, ``b`` and ``n`` links; ``seeds`` has ``kind``, ``host`` and
    ``weight``. Each kind is a graph of its own, but the weights of all kinds share one scale, so
    ranks of different kinds compare. Rank that reaches a host without links ends there.
    A few steps run between two writes; each pass over the links costs one join and one sum.
    """
    total = seeds.agg(F.sum("weight").alias("total"))
    start = written(seeds.crossJoin(F.broadcast(total)).select("kind", "host", ((1 - damping) * F.col("weight") / F.col("total")).alias("rank")), "seeds")
    out = links.groupBy("kind", "a").agg(F.sum("n").alias("all"))
    shares = written(links.join(out, ["kind", "a"]).select(
        "kind", F.col("a").alias("host"), "b", (damping * F.col("n") / F.col("all")).alias("share")), "shares")
    ranks, moved = start, 1.0
    while moved > settled:
        new = ranks
        for _ in range(STEPS):
            passed = shares.join(new, ["kind", "host"]).select("kind", F.col("b").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
            new = passed.union(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        new = written(new, "ranks")
        change = new.union(ranks.select("kind", "host", (-F.col("rank")).alias("rank"))).groupBy("kind", "host").agg(F.abs(F.sum("rank")).alias("by"))
        moved = change.agg(F.sum("by")).first()[0] or 0.0
        ranks = new
    return ranks


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts, with their number: ``a``, ``b``, ``n``.

    Links come from the pages' ``href`` values; those without a host stay on the page's own. A host
    and the one right above it are linked both ways if both have pages, so subdomains share in the
    standing of their site, while strangers under one public suffix don't.
    """
    hrefs = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"""(?i)href\s*=\s*["']([^"']*)["']"""), F.lit(1))
    absolute = F.transform(F.filter(hrefs, lambda h: h.rlike(r"^([a-zA-Z][a-zA-Z0-9+.-]*:)?//")), lambda h: host_of(F.concat(F.lit("x:"), F.regexp_replace(h, "^[^/]*", ""))))
    own = F.size(hrefs) - F.size(absolute)
    per_page = pages.select(F.col("host").alias("a"), F.concat(F.array(F.struct(F.col("host").alias("b"), own.cast("long").alias("n"))),
                            F.transform(absolute, lambda b: F.struct(b.alias("b"), F.lit(1).cast("long").alias("n")))).alias("to"))
    found = per_page.select("a", F.explode("to").alias("to")).where("a <> '' and to.b <> '' and to.n > 0").groupBy("a", "to.b").agg(F.sum("to.n").alias("n"))
    hosts = pages.select("host").distinct()
    above = hosts.select(F.col("host").alias("a"), F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("b")).join(
        hosts.where("host <> ''"), F.col("b") == F.col("host"), "left_semi")
    both = above.union(above.select(F.col("b").alias("a"), F.col("a").alias("b"))).select("a", "b", F.lit(1).cast("long").alias("n"))
    return found.union(both).groupBy("a", "b").agg(F.sum("n").alias("n"))


def judge_urls(pages: DataFrame, rules=RULES, least_distrust: float = LEAST_DISTRUST) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``.

    A rule fits its host and all hosts under it when the path begins with the rule's path. Without a
    fitting rule a page is blocked when its host's distrust exceeds its trust and ``least_distrust``, and
    allowed otherwise, which includes pages without a host. So a few bad pages don't block a
    large host. Trust and distrust are in units of what a host whose pages are all allowed, or all
    blocked, is given at each step, before any links add to it. Other columns than ``page_id``, ``url`` and ``html`` are
    ignored.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    ruled = split.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    links = written(host_links(split), "host-links")
    # Shares rather than numbers of pages, so that large hosts don't outweigh the others.
    verdict = F.col("found.verdict")
    marked = ruled.where("host <> ''").groupBy("host").agg(
        (F.count_if(verdict == "allow") / F.count("*")).alias("allow"), (F.count_if(verdict == "block") / F.count("*")).alias("block"))
    seeds = marked.select("host", F.explode(F.create_map(F.lit("trust"), "allow", F.lit("distrust"), "block")).alias("kind", "weight"))
    both = links.select(F.lit("trust").alias("kind"), "a", "b", "n").union(
        links.select(F.lit("distrust"), F.col("b"), F.col("a"), F.col("n")))
    seeds = written(seeds.where("weight > 0").select("kind", "host", "weight"), "host-seeds")
    unit = (1 - DAMPING) / (seeds.agg(F.sum("weight")).first()[0] or 1.0)
    ranks = spread(both, seeds).withColumn("rank", F.col("rank") / unit)
    standing = ranks.groupBy(F.col("host").alias("of")).agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("rank"))).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("rank"))).alias("distrust"))
    worse = F.coalesce("distrust", F.lit(0.0)) > F.greatest(F.coalesce("trust", F.lit(0.0)), F.lit(least_distrust))
    return ruled.drop("html").join(standing, F.col("host") == F.col("of"), "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), F.when(worse, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on every page's URL."""
    return judge_urls(table(spark, tables_dir, "pages"))
