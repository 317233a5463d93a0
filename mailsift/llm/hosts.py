"""URL filtering by rules and by trust that spreads over the link graph.

A URL that a rule fits gets the verdict of the longest such rule. All others
are judged by their host: trust spreads from hosts that rules allow along the
links, distrust spreads from hosts that rules block against the links, as two
personalised PageRanks, and a host with too much distrust for its trust is
blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.common import saved

DAMPING = 0.85
#: Scores have settled when a round adds less than this share to them.
TOLERANCE = 1e-4
#: A host is blocked if its distrust is over this many times its trust.
DISTRUST_LIMIT = 1.0

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (in lower case) and path of a URL; both empty without ``://`` or for NULL."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _domains(host: Column) -> Column:
    """The host and each domain above it."""
    labels = F.split(host, "\\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): the rules for the host itself or a domain above it."""
    parts = rules.where(F.col("rule").isNotNull()).select(
        F.lower(F.substring_index("rule", "/", 1)).alias("domain"),
        F.struct(F.length("rule").alias("length"), F.expr("substring(rule, locate('/', rule))").alias("path"),
                 "rule", "verdict").alias("r"))
    return (hosts.select("host", F.explode(_domains(F.col("host"))).alias("domain")).join(parts, "domain")
            .groupBy("host").agg(F.collect_set("r").alias("rules")))


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst) between hosts: the links to other hosts in the pages' HTML."""
    links = pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(
        F.transform(F.regexp_extract_all("html", F.lit(_LINK), 1), F.lower))).alias("dst"))
    return links.where((F.col("src") != F.col("dst")) & (F.col("src") != "") & (F.col("dst") != "")).distinct()


def spread_trust(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """(host, kind, score) of a PageRank that restarts at the seeds, for all hosts that it reaches.

    ``seeds`` has (host, kind), kind being ``trust`` or ``distrust``. Trust goes
    from a page's host to the hosts it links to, distrust the other way. The scores of
    each kind sum to one; those of hosts without links go back to the seeds.
    """
    edges = (links.select("src", "dst", F.lit("trust").alias("kind"))
             .union(links.select("dst", "src", F.lit("distrust"))))
    degrees = edges.groupBy("src", "kind").agg(F.count(F.lit(1)).alias("degree"))
    edges = saved(edges.join(saved(degrees, "host-degrees"), ["src", "kind"]), "host-edges")
    sizes = seeds.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))  # two rows
    start = saved(seeds.join(F.broadcast(sizes), "kind").select("host", "kind", ((1 - damping) / F.col("n")).alias("score")), "host-seeds")
    scores, total, reached = start, 0.0, -1
    while True:
        # Scores only grow from round to round, so what the round adds is all that changes.
        sums = scores.groupBy("kind").agg(F.sum("score").alias("total"), F.count(F.lit(1)).alias("hosts")).collect()
        before, total = total, sum(r["total"] for r in sums)
        known, reached = reached, sum(r["hosts"] for r in sums)
        if reached == known and total - before <= tolerance * total:
            break
        moved = (edges.join(scores.withColumnRenamed("host", "src"), ["src", "kind"])
                 .select(F.col("dst").alias("host"), "kind", (damping * F.col("score") / F.col("degree")).alias("score")))
        scores = saved(moved.union(start).groupBy("host", "kind").agg(F.sum("score").alias("score")), "host-scores")
    totals = F.create_map(*[F.lit(x) for r in sums for x in (r["kind"], r["total"])]) if sums else F.create_map(F.lit(""), F.lit(1.0))
    return scores.withColumn("score", F.col("score") / F.element_at(totals, F.col("kind")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] | DataFrame,
               limit: float = DISTRUST_LIMIT) -> DataFrame:
    """``pages`` (url, html) with host, path, ``rule`` and ``verdict`` (allow or block).

    ``rules`` are pairs of a host with a path, like ``example.org/en/``, and a
    verdict. A rule fits its host and all hosts below it if the URL's path starts
    with the rule's path; the longest wins, and of equally long ones the last in
    alphabetical order. Without a rule, ``rule`` is NULL and the host's scores
    decide: distrust starts at hosts that a rule blocks in whole, trust at others with pages
    that a rule allows. Hosts that no score reaches, and URLs without a host, are allowed.
    Repeated pages count once.
    Columns of these names are replaced.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "rule string, verdict string")
    host, path = host_and_path(F.col("url"))
    located = pages.withColumns({"host": host, "path": path})
    hosts = located.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    by_host = saved(_rules_by_host(hosts, rules), "host-rules")

    def ruled(df: DataFrame) -> DataFrame:
        fitting = F.array_max(F.filter("__rules", lambda r: F.startswith(F.col("path"), r["path"])))
        return df.join(by_host.withColumnRenamed("rules", "__rules"), "host", "left").withColumn("__rule", fitting)

    # A block of some paths says nothing about the rest of a host, but a page that is allowed earns it trust.
    whole = by_host.select("host", F.array_max(F.filter("rules", lambda r: r["path"] == "/"))["verdict"].alias("whole"))
    allowed = ruled(located.select("host", "path")).where("__rule.verdict = 'allow'").select("host", F.lit(True).alias("allowed")).distinct()
    seeds = (whole.join(allowed, "host", "left").where("whole = 'block' or allowed")
             .select("host", F.when(F.col("whole") == "block", "distrust").otherwise("trust").alias("kind")))
    scores = spread_trust(host_links(located.select("host", "html")), seeds)
    distrusted = (scores.groupBy("host").agg(F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0)).alias("bad"),
                                             F.sum(F.when(F.col("kind") == "trust", F.col("score")).otherwise(0)).alias("good"))
                  .where(F.col("bad") > limit * F.col("good")).select("host", F.lit("block").alias("__host_verdict")))
    judged = ruled(located).join(saved(distrusted, "blocked-hosts"), "host", "left")
    return judged.withColumns({"rule": F.col("__rule.rule"),
                               "verdict": F.coalesce("__rule.verdict", "__host_verdict", F.lit("allow"))}
                              ).drop("__rules", "__rule", "__host_verdict")
