"""URL filtering by rules, with trust and distrust spread over the links between hosts.

Rules decide the urls they fit. For all others the host decides: trust flows from
hosts with allowed pages along their links, and distrust flows from hosts with
blocked pages back to the hosts that link to them. Both are personalised
PageRank, on the link graph and on its reverse. Everything is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelval.config import work_root
from panelval.llm.joins import join_grouped

DAMPING = 0.85
TOLERANCE = 1e-5
ROUNDS_PER_CHECKPOINT = 4
BLOCK_SHARE = 0.5

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINKS = r"""(?i)href\s*=\s*["']?([^"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """``struct<rule, verdict>`` of the longest fitting rule, or null.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule fits its host
    and all subdomains when the path starts with the rule's path. This is for
    short, hand-kept lists; large host lists belong in the seeds.
    """
    cases = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        cases.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source, target`` hosts of every absolute link in the pages; links within a host are left out."""
    found = pages.select(url_host(F.col(url_col)).alias("source"),
                         F.explode(F.regexp_extract_all(F.col(html_col), F.lit(_LINKS), 1)).alias("link"))
    link = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    return found.select("source", url_host(link).alias("target")).where("source <> '' and target <> '' and source <> target")


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host, trust, distrust``, once no new host is reached and all scores together change by less than TOLERANCE.

    ``links`` holds ``source, target`` (repeats add weight), ``seeds`` holds
    ``host, trust, distrust`` weights of any scale, one row per host. Each kind's
    seeds are scaled to sum to 1. Hosts that neither kind reaches are missing.
    """
    work_root(links.sparkSession)
    total = seeds.agg(F.sum("trust").alias("t"), F.sum("distrust").alias("d")).first()
    start = seeds.select("host", F.explode(F.array(
        F.struct(F.lit(1).alias("kind"), (F.col("trust") / (total["t"] or 1)).alias("seed")),
        F.struct(F.lit(-1).alias("kind"), (F.col("distrust") / (total["d"] or 1)).alias("seed")))).alias("s")
    ).select("s.kind", "host", "s.seed").where("seed > 0").checkpoint()
    weights = links.groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))
    both = weights.select(F.explode(F.array(
        F.struct(F.lit(1).alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "weight"),
        F.struct(F.lit(-1).alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "weight")
    )).alias("e")).select("e.*").checkpoint()
    out = both.groupBy("kind", "host").agg(F.sum("weight").alias("out"))
    edges = (join_grouped(both, out, ["kind", "host"])
             .select("kind", "host", "next", (F.col("weight") / F.col("out")).alias("share")).checkpoint())
    seeded = start.select("kind", "host", ((1 - DAMPING) * F.col("seed")).alias("rank"))
    ranks, settled = seeded, False
    while not settled:
        before = ranks
        for _ in range(ROUNDS_PER_CHECKPOINT):
            moved = (join_grouped(edges, ranks, ["kind", "host"])
                     .select("kind", F.col("next").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank")))
            ranks = moved.unionByName(seeded).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = ranks.checkpoint()
        change = (ranks.unionByName(before.withColumn("rank", -F.col("rank"))).groupBy("kind", "host")
                  .agg(F.sum("rank").alias("gap"), F.count(F.lit(1)).alias("seen"))
                  .agg(F.sum(F.abs("gap")).alias("gap"), F.count_if(F.col("seen") == 1).alias("new")).first())
        settled = not change["new"] and (change["gap"] or 0) < TOLERANCE
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    return ranks.groupBy("host").agg(of(1).alias("trust"), of(-1).alias("distrust"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """The rows with ``host, path, rule, verdict, trust, distrust``.

    A fitting rule decides. Otherwise a host is blocked when distrust makes up
    more than half of what reached it, and allowed when nothing did. Urls that
    are null or have no ``://`` have an empty host and are allowed. An empty
    table gives an empty result. Columns of ``pages`` with these names are replaced.
    """
    new = ("host", "path", "rule", "verdict", "trust", "distrust")
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    judged = pages.select(*[c for c in pages.columns if c not in new], host.alias("host"), path.alias("path"),
                          matching_rule(host, path, rules).alias("_fit"))
    count = lambda verdict: F.count(F.when(F.col("_fit.verdict") == verdict, 1)).alias
    seeds = (judged.where("_fit is not null and host <> ''").groupBy("host")
             .agg(count("allow")("trust"), count("block")("distrust")))
    scored = join_grouped(judged, spread(links, seeds), ["host"], "left").fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") > BLOCK_SHARE * (F.col("trust") + F.col("distrust")), "block").otherwise("allow")
    return (scored.withColumns({"rule": F.col("_fit.rule"), "verdict": F.coalesce("_fit.verdict", by_host)})
            .drop("_fit"))
