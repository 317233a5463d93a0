"""Threat detection over parsed messages: indicators, enrichment, rules, verdicts.

Reference lists (reputation entries, URL watchlist, protected domains, known
people, detection rules) are small curated tables. Joins against them are
broadcast only after their size is checked; larger lists fall back to ordinary
shuffle joins. Rule conditions are Spark SQL text, compiled once on the driver into
projections, so rules are evaluated inside the same generated code as the features.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.columns import WS, strip_ws
from mailsift.operators.graph import connected_components
from mailsift.operators.messages import (
    aligned_column,
    attachment_hashes,
    reply_to_mismatch_column,
    well_formed,
    with_auth,
)
from mailsift.operators.patterns import with_matches
from mailsift.sources.tables import small

#: Rules compiled into one projection; more rules take further scans of the features.
RULES_PER_SCAN = 500

# Severity labels from least to most severe.
SEVERITIES = ["low", "medium", "high", "critical"]

# Phrases that mark a request for payment (matched case-insensitively).
PAYMENT_PHRASES = ["wire transfer", "bank details", "invoice", "payment", "gift card"]

PHISHING_THRESHOLD = 0.6
#: Sums of rule scores may miss the threshold by rounding alone.
ROUNDING = 1e-9

_URL_RE = rf"(?i)(https?://[^{WS}]+)"
_URL_TAIL_RE = r"""[.,;:!?)>'"]+$"""
_OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4_RE = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def severity_rank(c: Column) -> Column:
    """1-based position of a severity label (0 when unknown or NULL)."""
    return F.coalesce(F.array_position(F.array(*[F.lit(s) for s in SEVERITIES]), c), F.lit(0))


def severity_label(rank: Column) -> Column:
    """Severity label of a 1-based rank; NULL for 0."""
    return F.when(rank > 0, F.element_at(F.array(*[F.lit(s) for s in SEVERITIES]), rank.cast("int")))


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL, without user part or port; NULL when empty."""
    authority = F.regexp_extract(url, r"(?i)^https?://([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(F.substring_index(authority, "@", -1), r":[0-9]*$", ""))
    return F.when(host != "", host)


def message_urls(messages: DataFrame) -> DataFrame:
    """(path, message_id, date, url) for each URL written in the body."""
    found = F.regexp_extract_all(F.coalesce(F.col("body"), F.lit("")), F.lit(_URL_RE), 1)
    return (well_formed(messages)
            .select("path", "message_id", "date", F.explode(found).alias("u"))
            .select("path", "message_id", "date",
                    F.regexp_replace(F.col("u"), _URL_TAIL_RE, "").alias("url")))


def message_indicators(messages: DataFrame) -> DataFrame:
    """One row per distinct (path, type, value): url, domain, ip, sha256, sender."""
    urls = message_urls(messages)
    url_rows = urls.select("path", "message_id", "date", F.lit("url").alias("type"), F.col("url").alias("value"))
    host = url_host(F.col("url"))
    host_rows = (urls.select("path", "message_id", "date", host.alias("value"))
                 .where(F.col("value").isNotNull())
                 .select("path", "message_id", "date",
                         F.when(F.col("value").rlike(_IPV4_RE), F.lit("ip")).otherwise(F.lit("domain")).alias("type"),
                         "value"))
    meta = well_formed(messages).select("path", "message_id", "date")
    hashes = (attachment_hashes(messages).select("path", F.col("sha256").alias("value"))
              .join(meta, "path").select("path", "message_id", "date", F.lit("sha256").alias("type"), "value"))
    senders = (well_formed(messages).where(F.col("from_addr").isNotNull())
               .select("path", "message_id", "date", F.lit("sender").alias("type"), F.col("from_addr").alias("value")))
    return (reduce(DataFrame.unionByName, [url_rows, host_rows, hashes, senders])
            .dropDuplicates(["path", "type", "value"]))


def normalized_reputation(reputation: DataFrame) -> DataFrame:
    """Reputation entries merged per (type, trimmed lower-case value)."""
    return (reputation.select("type", F.lower(strip_ws(F.col("value"))).alias("key"), "source", "severity",
                              F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"))
            .groupBy("type", "key")
            .agg(F.max(severity_rank(F.col("severity"))).alias("sev_rank"),
                 F.array_sort(F.collect_set("source")).alias("sources"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("tags")))).alias("tags")))


def enrich_reputation(indicators: DataFrame, reputation: DataFrame) -> DataFrame:
    """Each indicator with listed, highest severity, and the union of sources and tags."""
    rep = small(normalized_reputation(reputation))
    ind = indicators.withColumn("key", F.lower(strip_ws(F.col("value"))))
    empty = F.array().cast("array<string>")
    return (ind.join(rep, ["type", "key"], "left")
            .select("path", "type", "value", "date",
                    F.col("sev_rank").isNotNull().alias("listed"),
                    severity_label(F.coalesce(F.col("sev_rank"), F.lit(0))).alias("severity"),
                    F.coalesce(F.col("sources"), empty).alias("sources"),
                    F.coalesce(F.col("tags"), empty).alias("tags")))


def aggregate_iocs(enriched: DataFrame) -> DataFrame:
    """One IOC per (type, trimmed lower-case value) with first/last seen,
    sources, severity, tags and the number of messages."""
    # Every row of one indicator carries the same few source and tag lists, so
    # collecting the distinct lists keeps each partial aggregate tiny even for
    # an indicator found in a large share of all messages.
    return (enriched.withColumn("value", F.lower(strip_ws(F.col("value"))))
            .groupBy("type", "value")
            .agg(F.min("date").alias("first_seen"), F.max("date").alias("last_seen"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("sources")))).alias("sources"),
                 F.max(severity_rank(F.col("severity"))).alias("_sev"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("tags")))).alias("tags"),
                 F.count_distinct("path").alias("messages"))
            .select("type", "value", "first_seen", "last_seen", "sources",
                    severity_label(F.col("_sev")).alias("severity"), "tags", "messages"))


def malware_linked_messages(enriched: DataFrame) -> DataFrame:
    """Messages with a URL, domain or IP tagged 'malware' and those values."""
    hits = enriched.where(F.col("type").isin("url", "domain", "ip")
                          & F.array_contains(F.col("tags"), "malware"))
    return hits.groupBy("path").agg(F.array_sort(F.collect_set("value")).alias("indicators"))


def top_indicator_domains(indicators: DataFrame, k: int = 20) -> DataFrame:
    """The k URL domains found in the most messages."""
    from mailsift.operators.stats import ranked_top

    counts = (indicators.where(F.col("type") == "domain").groupBy("value")
              .agg(F.count_distinct("path").alias("messages")).withColumnRenamed("value", "domain"))
    return ranked_top(counts, [F.desc("messages"), F.asc("domain")], k).select("rank", "domain", "messages")


def approx_distinct_indicators(indicators: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per indicator type."""
    return indicators.groupBy("type").agg(F.approx_count_distinct("value", rsd).cast("double").alias("values"))


def suspicious_urls(messages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per (path, url): host, listed top-level domain, and matching watch patterns."""
    urls = message_urls(messages).select("path", "url").dropDuplicates(["path", "url"])
    return url_flags(urls, watchlist).select("path", "url", "host", "suspicious_tld", "matched_patterns",
                                             "pattern_match")


def _shortened(text: Column, most: int) -> Column:
    """``text`` and all that is left of it with up to ``most`` characters deleted."""
    found = last = F.array(text)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, lambda s: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
            lambda k: F.concat(F.substr(s, F.lit(1), k - 1), F.substr(s, k + 1))))))
        found = F.concat(found, last)
    return F.array_distinct(found)


def lookalike_senders(messages: DataFrame, protected: DataFrame) -> DataFrame:
    """Sender domains within 1..max_edits code-point edits of a protected domain.

    Two strings that are k edits apart have a common rest after k deletions from
    each. So distinct sender domains (far fewer than messages) meet the protected
    ones in an equality join on such rests, and only pairs that share one are
    compared. A domain of n characters has about n^k / k! rests: keep max_edits small.
    """
    most = protected.agg(F.max("max_edits")).first()[0] or 0
    doms = well_formed(messages).where(F.col("from_domain").isNotNull()).select(
        "path", F.lower(F.col("from_domain")).alias("d"), "from_domain")
    senders = doms.select("d").distinct().select("d", F.explode(_shortened(F.col("d"), most)).alias("rest"))
    names = protected.select(F.col("domain").alias("protected_domain"), "max_edits",
                             F.explode(_shortened(F.col("domain"), most)).alias("rest"))
    near = (senders.join(names, "rest").select("d", "protected_domain", "max_edits").distinct()
            .withColumn("edits", F.levenshtein("d", "protected_domain"))
            .where((F.col("edits") >= 1) & (F.col("edits") <= F.col("max_edits"))))
    return doms.join(near, "d").select("path", "from_domain", "protected_domain", F.col("edits").cast("int"))


def bec_signals(messages: DataFrame, people: DataFrame) -> DataFrame:
    """Messages whose display name is a known person's but whose address is not theirs."""
    name = F.lower(F.regexp_replace(strip_ws(F.col("from_name")), f"[{WS}]+", " "))
    m = well_formed(messages).where(F.col("from_name").isNotNull()).select(
        "path", "from_addr", name.alias("n"), "body")
    ppl = small(people.select("person_id", F.lower(F.col("display_name")).alias("n"),
                              F.lower(F.col("address")).alias("addr")))
    pay = reduce(lambda a, b: a | b,
                 [F.lower(F.col("body")).contains(p) for p in PAYMENT_PHRASES])
    return (m.join(ppl, "n")
            .where(F.col("from_addr").isNull() | (F.lower(F.col("from_addr")) != F.col("addr")))
            .select("path", "person_id", "from_addr", F.coalesce(pay, F.lit(False)).alias("payment_wording")))


def url_flags(urls: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add host, suspicious_tld, matched_patterns and pattern_match to rows with a
    ``url`` column. Top-level domains are looked up by a join; invalid patterns match
    nothing."""
    tlds = (watchlist.where((F.col("kind") == "tld") & F.col("value").isNotNull())
            .select(F.lower(strip_ws(F.col("value"))).alias("_tld")).distinct().withColumn("_listed_tld", F.lit(True)))
    host = url_host(F.col("url"))
    tld = F.substring_index(host, ".", -1)
    flagged = with_matches(urls, "url", watchlist.where(F.col("kind") == "pattern"))
    return (flagged.withColumn("host", host).withColumn("_tld", F.lower(tld)).join(small(tlds), "_tld", "left")
            .withColumn("suspicious_tld", F.coalesce("_listed_tld", F.lit(False))).drop("_tld", "_listed_tld")
            .withColumn("pattern_match", F.size("matched_patterns") > 0))


def flagged_indicators(messages: DataFrame, reputation: DataFrame, watchlist: DataFrame, enrichment: bool = True) -> DataFrame:
    """Indicators with whether they are listed and, for URLs, the flags of ``url_flags``."""
    ind = message_indicators(messages)
    listed = enrich_reputation(ind, reputation) if enrichment else ind.withColumn("listed", F.lit(False))
    return url_flags(listed.withColumn("url", F.when(F.col("type") == "url", F.col("value"))), watchlist)


def message_features(messages: DataFrame, reputation: DataFrame, watchlist: DataFrame,
                     protected: DataFrame, people: DataFrame, enrichment: bool = True) -> DataFrame:
    """One row of detection features per well-formed message.

    Authentication, alignment and header flags are projections of the parsed
    row. Everything derived from indicators (listed values, suspicious URLs, URL
    and hash lists) is one aggregation per path over the indicator rows, which
    meet the small reputation table in a broadcast join. Look-alike and BEC
    flags come from joins on the sender domain and display name. So the
    messages are shuffled once, for the single join on path.
    """
    base = with_auth(messages).select(
        "path", "message_id", "attachments", "from_domain", "from_name", "from_addr", "body",
        "spf", "dkim", "dmarc", aligned_column().alias("aligned"),
        reply_to_mismatch_column().alias("reply_to_mismatch"))
    per_path = flagged_indicators(messages, reputation, watchlist, enrichment).groupBy("path").agg(
        F.max("listed").alias("listed_indicator"),
        F.max(F.when(F.col("type") == "url", F.col("suspicious_tld"))).alias("suspicious_tld"),
        F.max(F.when(F.col("type") == "url", F.col("pattern_match"))).alias("url_pattern"),
        F.array_sort(F.collect_set(F.when(F.col("type") == "url", F.col("value")))).alias("urls"),
        F.array_sort(F.collect_set(F.when(F.col("type") == "sha256", F.col("value")))).alias("sha256"))
    look = (lookalike_senders(messages, protected).select("path").distinct()
            .withColumn("lookalike", F.lit(True)))
    bec = (bec_signals(messages, people).where("payment_wording").select("path").distinct()
           .withColumn("bec", F.lit(True)))
    empty = F.array().cast("array<string>")
    out = (base.join(per_path, "path", "left").join(look, "path", "left").join(bec, "path", "left"))

    def flag(c):
        return F.coalesce(F.col(c), F.lit(False)).alias(c)
    return out.select(
        "path", "message_id", "spf", "dkim", "dmarc", flag("aligned"), flag("reply_to_mismatch"),
        flag("suspicious_tld"), flag("url_pattern"), flag("listed_indicator"), flag("lookalike"), flag("bec"),
        F.coalesce(F.col("urls"), empty).alias("urls"), F.coalesce(F.col("sha256"), empty).alias("sha256"),
        F.coalesce(F.col("attachments"), empty).alias("attachments"))


def load_rules(rules: DataFrame) -> list:
    """Enabled rules as (rule_id, condition, score, tags)."""
    return [(r["rule_id"], r["condition"], float(r["score"]), list(r["tags"] or []))
            for r in rules.where(F.col("enabled")).orderBy("rule_id").collect()]


def rule_hits(features: DataFrame, rules: DataFrame) -> DataFrame:
    """(path, rule_id, score, tags) for every enabled rule whose condition is true."""
    compiled = load_rules(rules)
    if not compiled:
        return features.select("path", F.lit(None).cast("string").alias("rule_id"),
                               F.lit(None).cast("double").alias("score"),
                               F.lit(None).cast("array<string>").alias("tags")).where(F.lit(False))

    def hits_of(some: list) -> DataFrame:
        hits = F.array(*[
            F.when(F.coalesce(F.expr(cond).cast("boolean"), F.lit(False)),
                   F.struct(F.lit(rid).alias("rule_id"), F.lit(score).alias("score"),
                            F.array(*[F.lit(t) for t in tags]).cast("array<string>").alias("tags")))
            for rid, cond, score, tags in some])
        return (features.select("path", F.explode(F.array_compact(hits)).alias("h"))
                .select("path", "h.rule_id", "h.score", "h.tags"))

    return reduce(DataFrame.union, [hits_of(compiled[k:k + RULES_PER_SCAN])
                                    for k in range(0, len(compiled), RULES_PER_SCAN)])


def is_phishing(score: Column) -> Column:
    """Whether a score reaches the phishing threshold."""
    return score >= PHISHING_THRESHOLD - ROUNDING


def rule_effectiveness(hits: DataFrame, rules: DataFrame, labels: DataFrame) -> DataFrame:
    """For each enabled rule: the messages it hits, how many of them have a label, how many labels
    confirm phishing, the share of these (NULL without labels), and ``decisive``.

    Decisive counts the phishing messages that would be clean without the rule. All
    verdicts without one rule come from a single pass: a message's total less the
    rule's own score tells what is left.
    """
    totals = hits.groupBy("path").agg(F.sum("score").alias("total"))
    labelled = labels.select("path", "is_phishing")
    counted = (hits.select("path", "rule_id", "score").join(totals, "path").join(labelled, "path", "left")
               .groupBy("rule_id").agg(
                   F.count(F.lit(1)).alias("hits"), F.count("is_phishing").alias("labelled"),
                   F.count_if(F.col("is_phishing") == 1).alias("confirmed"),
                   F.count_if(is_phishing(F.col("total")) & ~is_phishing(F.col("total") - F.col("score"))).alias("decisive")))
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("hits", "labelled", "confirmed", "decisive")}
    return (rules.where("enabled").select("rule_id").join(counted, "rule_id", "left").withColumns(counts)
            .select("rule_id", "hits", "labelled", "confirmed",
                    F.when(F.col("labelled") > 0, F.col("confirmed") / F.col("labelled")).alias("precision"), "decisive"))


def phishing_campaigns(verdicts: DataFrame) -> DataFrame:
    """Campaigns of phishing messages that share a URL or an attached file, directly or
    through other messages, however long the chain.

    Messages and the values they carry form a two-sided graph whose connected
    components are the campaigns, so a value in many messages adds one edge for each
    of them, not one for each pair. A campaign is named by its least path; messages
    that share nothing are campaigns of one.
    """
    phishing = (verdicts.where(F.col("verdict") == "phishing").select("path", "from", "date", "urls", "sha256")).checkpoint()
    values = phishing.select("path", F.explode(F.concat(
        F.transform("urls", lambda u: F.concat(F.lit("u"), u)), F.transform("sha256", lambda h: F.concat(F.lit("f"), h)))).alias("value"))
    # Message nodes start with m, as a value could look like a path.
    groups = connected_components(values.select(F.concat(F.lit("m"), "path").alias("src"), F.concat(F.lit("v"), "value").alias("dst")),
                                  phishing.select(F.concat(F.lit("m"), "path").alias("node")))
    members = (groups.where(F.col("node").startswith("m"))
               .select(F.expr("substring(node, 2)").alias("path"), F.expr("substring(component, 2)").alias("campaign")).checkpoint())
    found = values.join(members, "path").select("campaign", "value").distinct()
    counts = found.groupBy("campaign").agg(F.count_if(F.col("value").startswith("u")).alias("urls"),
                                           F.count_if(F.col("value").startswith("f")).alias("files"))
    return (phishing.join(members, "path").groupBy("campaign")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("from").alias("senders"),
                 F.min("date").alias("first_seen"), F.max("date").alias("last_seen"))
            .join(counts, "campaign", "left")
            .select("campaign", "messages", "senders", F.coalesce("urls", F.lit(0)).alias("urls"),
                    F.coalesce("files", F.lit(0)).alias("files"), "first_seen", "last_seen"))


def score_severity(score: Column) -> Column:
    """Severity label of a verdict score."""
    return (F.when(score >= 0.9, "critical").when(score >= PHISHING_THRESHOLD, "high")
            .when(score >= 0.3, "medium").otherwise("low"))


def message_verdicts(messages: DataFrame, features: DataFrame, hits: DataFrame,
                     ml_scores: DataFrame | None = None) -> DataFrame:
    """One event per well-formed message: rule score (capped at 1), verdict,
    categories and severity; with ``ml_scores`` the score is the greater of the
    two."""
    agg = hits.groupBy("path").agg(F.sum("score").alias("_s"),
                                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("tags")))).alias("categories"))
    ev = (well_formed(messages).select("path", "date", F.col("from_addr").alias("from"),
                                       F.col("reply_to_addr").alias("reply_to"), "subject")
          .join(features.select("path", "message_id", "dmarc", "spf", "dkim", "urls", "attachments", "sha256"), "path")
          .join(agg, "path", "left")
          .withColumn("score", F.least(F.lit(1.0), F.coalesce(F.col("_s"), F.lit(0.0)))))
    if ml_scores is not None:
        ev = ev.join(ml_scores, "path", "left").withColumn(
            "score", F.greatest(F.col("score"), F.coalesce(F.col("ml_score"), F.lit(0.0))))
    return ev.select(
        "path", "message_id", "date", "from", "reply_to", "subject", "dmarc", "spf", "dkim",
        "urls", "attachments", "sha256", "score",
        F.when(is_phishing(F.col("score")), "phishing").otherwise("clean").alias("verdict"),
        F.coalesce(F.col("categories"), F.array().cast("array<string>")).alias("categories"),
        score_severity(F.col("score")).alias("severity"))


def security_alerts(verdicts: DataFrame, hits: DataFrame, messages: DataFrame, reputation: DataFrame,
                    watchlist: DataFrame) -> DataFrame:
    """An alert per phishing verdict with its rule ids and short evidence excerpts.

    Evidence names the indicators that are listed and the URLs that the watchlist flags (all
    URLs where none is), the attachments, the sender, and the first payment phrase in
    its context. Only phishing messages are looked at again.
    """
    ph = verdicts.where(F.col("verdict") == "phishing")
    suspects = messages.join(ph.select("path"), "path", "left_semi")
    watched = F.coalesce(F.col("suspicious_tld") | F.col("pattern_match"), F.lit(False))
    flagged = (flagged_indicators(suspects, reputation, watchlist).where(F.col("listed") | watched).groupBy("path")
               .agg(F.array_sort(F.collect_set(F.concat("type", F.lit(": "), "value"))).alias("flagged")))
    rule_ids = hits.groupBy("path").agg(F.array_sort(F.collect_list("rule_id")).alias("hits"))
    pay_re = "(?i)(" + "|".join(PAYMENT_PHRASES) + ")"
    body = F.coalesce(F.col("body"), F.lit(""))
    pos = F.regexp_instr(body, F.lit(pay_re))
    excerpt = F.when(pos > 0, F.substring(body, F.greatest(pos - 40, F.lit(1)), 120))
    ev = F.array_compact(F.flatten(F.array(
        F.coalesce("flagged", F.transform(F.col("urls"), lambda u: F.concat(F.lit("url: "), u))),
        F.transform(F.col("attachments"), lambda a: F.concat(F.lit("attachment: "), a)),
        F.array(F.concat(F.lit("from: "), F.col("from")), F.concat(F.lit("text: "), excerpt)))))
    return (ph.join(rule_ids, "path", "left").join(well_formed(suspects).select("path", "body"), "path", "left")
            .join(flagged, "path", "left")
            .select("path", "message_id", "score",
                    F.coalesce(F.col("hits"), F.array().cast("array<string>")).alias("hits"),
                    "severity", ev.alias("evidence")))
