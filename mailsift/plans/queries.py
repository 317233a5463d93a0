"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder that holds the tables
(``<name>.parquet``) and returns a DataFrame; nothing is collected. They are
thin compositions of the operators in ``mailsift.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import cluster, detect, edges, graph, ingest, messages, sampling, sentiment, stats, stix
from mailsift.sources.tables import read_table, spread


# --------------------------------------------------------------------------
# Loading
# --------------------------------------------------------------------------

def _raw(spark, base):
    return spread(read_table(spark, base, "raw_emails"), "email_id")


def _store(spark, base):
    return spread(read_table(spark, base, "email_store"), "email_id")


def _message_files(spark, base):
    return spread(read_table(spark, base, "message_files"), "path")


def _lexicon(spark, base):
    return read_table(spark, base, "sentiment_lexicon")


def _edges(spark, base):
    return edges.convert_edge_list(read_table(spark, base, "edge_lines").select("line_id", "line"))


def parsed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Parsed message files, persisted because most detection queries read them
    several times and parsing runs in Python workers."""
    return messages.ingest_message_files(_message_files(spark, base)).persist()


def _outcomes(spark, base):
    return ingest.ingest_outcomes(_raw(spark, base), _store(spark, base))


# --------------------------------------------------------------------------
# Raw email validation and ingest
# --------------------------------------------------------------------------

def reject_reasons(spark, base):
    return ingest.reject_reasons(_raw(spark, base))


def sender_addresses(spark, base):
    return ingest.sender_addresses(_raw(spark, base)).select(
        "email_id", "from_addr", "from_ok", "to_addr", "to_ok")


def mail_dates(spark, base):
    return ingest.mail_dates(_raw(spark, base)).select("email_id", "parsed_date", "date_ok")


def sanitized_bodies(spark, base):
    return ingest.sanitized_bodies(_raw(spark, base))


def duplicate_emails(spark, base):
    return ingest.duplicate_emails(_raw(spark, base))


def unseen_emails(spark, base):
    return ingest.unseen_emails(_raw(spark, base), _store(spark, base))


def ingest_email_shards(spark, base):
    return ingest.ingest_email_shards(_raw(spark, base), _store(spark, base))


def ingest_audit(spark, base):
    return ingest.ingest_audit(_outcomes(spark, base))


def clean_top_senders(spark, base):
    return ingest.clean_top_senders(_outcomes(spark, base))


def clean_daily_traffic(spark, base):
    return ingest.clean_daily_traffic(_outcomes(spark, base))


def store_after_ingest(spark, base):
    return ingest.store_after_ingest(_store(spark, base), _raw(spark, base), _outcomes(spark, base))


def late_arrivals(spark, base):
    return ingest.late_arrivals(_outcomes(spark, base))


# --------------------------------------------------------------------------
# Stored collection reports
# --------------------------------------------------------------------------

def export_email_store(spark, base):
    """The stored collection as read back from a copy in JSON documents."""
    from mailsift.plans.workspace import scratch_dir
    from mailsift.sources.stores import read_store, write_store

    store, path = _store(spark, base), scratch_dir(spark, "json-store")
    write_store(store, path, "json")
    return read_store(spark, path, "json").select(store.columns)


def email_summary(spark, base):
    return stats.email_summary(_store(spark, base))


def daily_traffic(spark, base):
    return stats.daily_traffic(_store(spark, base))


def word_counts(spark, base):
    return stats.word_counts(_store(spark, base))


def word_count_histogram(spark, base):
    return stats.word_count_histogram(_store(spark, base))


def top_senders(spark, base):
    return stats.top_senders(_store(spark, base))


def top_subject_words(spark, base):
    return stats.top_subject_words(_store(spark, base))


def subject_tokens(spark, base):
    return stats.subject_tokens(_store(spark, base))


def shortest_email(spark, base):
    return stats.shortest_email(_store(spark, base))


def longest_email(spark, base):
    return stats.longest_email(_store(spark, base))


def top_senders_by_attachments(spark, base):
    return stats.top_senders_by_attachments(_store(spark, base))


def sender_activity(spark, base):
    return stats.sender_activity(_store(spark, base))


def contact_pairs(spark, base):
    return stats.contact_pairs(_store(spark, base))


def approx_distinct_senders(spark, base):
    return stats.approx_distinct_senders(_store(spark, base))


def approx_distinct_contacts(spark, base):
    return stats.approx_distinct_contacts(_store(spark, base))


def approx_word_count_percentiles(spark, base):
    return stats.approx_word_count_percentiles(_store(spark, base))


def approx_top_subject_words(spark, base):
    return stats.approx_top_subject_words(_store(spark, base))


def sample_bernoulli(spark, base):
    return sampling.sample_bernoulli(_store(spark, base).select("email_id")).select("email_id", "h")


def sample_exact(spark, base):
    return sampling.sample_exact(_store(spark, base).select("email_id")).select("email_id", "h")


def email_report_sampled(spark, base):
    """Headline figures of the seeded sample; the report CSVs go to a scratch folder."""
    from mailsift.plans.reports import email_report
    from mailsift.plans.workspace import scratch_dir

    return email_report(_store(spark, base), scratch_dir(spark, "email-report"))


# --------------------------------------------------------------------------
# Sentiment and density clusters
# --------------------------------------------------------------------------

def email_sentiment(spark, base):
    return sentiment.email_sentiment(_store(spark, base), _lexicon(spark, base))


def sender_sentiment(spark, base):
    return sentiment.sender_sentiment(_store(spark, base), _lexicon(spark, base))


def sentiment_minmax(spark, base):
    scores = sentiment.email_sentiment(_store(spark, base), _lexicon(spark, base))
    return sentiment.minmax_scale(scores).select("email_id", "polarity_scaled", "subjectivity_scaled")


def sentiment_grid(spark, base):
    scores = sentiment.email_sentiment(_store(spark, base), _lexicon(spark, base))
    return sentiment.sentiment_grid(sentiment.minmax_scale(scores))


def _points(spark, base):
    return sentiment.email_sentiment(_store(spark, base), _lexicon(spark, base)).persist()


def eps_neighbor_counts(spark, base):
    return cluster.neighbor_counts(_points(spark, base))


def dbscan_sentiment(spark, base):
    return cluster.dbscan(_points(spark, base))


def _labelled(spark, base):
    pts = _points(spark, base)
    return pts.join(cluster.dbscan(pts), "email_id")


def cluster_centroids(spark, base):
    return cluster.cluster_centroids(_labelled(spark, base))


def cluster_exemplars(spark, base):
    labelled = _labelled(spark, base).persist()
    best = cluster.cluster_exemplars(labelled)
    texts = _store(spark, base).select(
        "email_id", "from", "to", F.coalesce("subject", F.lit("")).alias("subject"),
        F.coalesce("body", F.lit("")).alias("body"))
    return (best.join(labelled.select("email_id", "polarity", "subjectivity"), "email_id")
            .join(texts, "email_id")
            .select("cluster_label", "email_id", "from", "to", "subject", "body",
                    "polarity", "subjectivity", "distance"))


def sentiment_cluster_report(spark, base):
    from mailsift.plans.reports import sentiment_cluster_rows

    from mailsift.plans.workspace import scratch_dir

    return sentiment_cluster_rows(_store(spark, base), _lexicon(spark, base),
                                  out_dir=scratch_dir(spark, "sentiment-clusters"))


def sentiment_cluster_document(spark, base):
    """The clusters of all stored emails as one JSON document, as written, and their number."""
    from mailsift.plans.reports import sentiment_cluster_rows, write_cluster_json
    from mailsift.plans.workspace import scratch_dir

    path = scratch_dir(spark, "cluster-document")
    write_cluster_json(sentiment_cluster_rows(_store(spark, base), _lexicon(spark, base), fraction=1.0), path)
    labels = F.json_object_keys(F.get_json_object("value", "$.centroids"))
    return spark.read.text(path).select(F.size(labels).cast("bigint").alias("clusters"), F.col("value").alias("document"))


# --------------------------------------------------------------------------
# Edge lists
# --------------------------------------------------------------------------

def convert_edge_list(spark, base):
    """The edges as written in JSON Lines, each with the line it comes from."""
    from mailsift.plans.workspace import scratch_dir

    path = scratch_dir(spark, "edges")
    edges.write_edges_json(_edges(spark, base), path)
    return edges.read_edges_json(spark, path, "line_id bigint")


def edge_count(spark, base):
    return edges.edge_count(_edges(spark, base))


def node_degrees(spark, base):
    return edges.node_degrees(_edges(spark, base))


def distinct_edges(spark, base):
    return edges.distinct_edges(_edges(spark, base))


def reciprocal_pairs(spark, base):
    return edges.reciprocal_pairs(_edges(spark, base))


def edge_graph_components(spark, base):
    return edges.edge_graph_components(_edges(spark, base))


def user_triangles(spark, base):
    return edges.user_triangles(_edges(spark, base))


def user_pagerank(spark, base):
    """Users by influence; each pair of sender and recipient counts once."""
    pairs = _edges(spark, base).select(F.col("from").alias("src"), F.col("to").alias("dst")).distinct()
    return graph.pagerank(pairs.checkpoint())


def approx_distinct_nodes(spark, base):
    return edges.approx_distinct_nodes(_edges(spark, base))


# --------------------------------------------------------------------------
# Message files and detection
# --------------------------------------------------------------------------


def attachment_hashes(spark, base):
    return messages.attachment_hashes(parsed_messages(spark, base))


def duplicate_messages(spark, base):
    return messages.duplicate_messages(_message_files(spark, base))


def auth_results(spark, base):
    return messages.auth_results(parsed_messages(spark, base))


def spoofing_flags(spark, base):
    return messages.spoofing_flags(parsed_messages(spark, base))


def header_anomalies(spark, base):
    return messages.header_anomalies(parsed_messages(spark, base))


def sender_domain_auth(spark, base):
    return messages.sender_domain_auth(parsed_messages(spark, base))


def sender_history(spark, base):
    return messages.sender_history(parsed_messages(spark, base), read_table(spark, base, "message_files"))


def message_indicators(spark, base):
    return detect.message_indicators(parsed_messages(spark, base))


def approx_distinct_indicators(spark, base):
    return detect.approx_distinct_indicators(detect.message_indicators(parsed_messages(spark, base)))


def top_indicator_domains(spark, base):
    return detect.top_indicator_domains(detect.message_indicators(parsed_messages(spark, base)))


def suspicious_urls(spark, base):
    return detect.suspicious_urls(parsed_messages(spark, base), read_table(spark, base, "url_watchlist"))


def lookalike_senders(spark, base):
    return detect.lookalike_senders(parsed_messages(spark, base), read_table(spark, base, "protected_domains")) \
        .select("path", "from_domain", "protected_domain", "edits")


def bec_signals(spark, base):
    return detect.bec_signals(parsed_messages(spark, base), read_table(spark, base, "known_people"))


def _enriched(spark, base, msgs=None):
    msgs = parsed_messages(spark, base) if msgs is None else msgs
    return detect.enrich_reputation(detect.message_indicators(msgs), read_table(spark, base, "reputation_list"))


def enrich_reputation(spark, base):
    return _enriched(spark, base)


def aggregate_iocs(spark, base):
    return detect.aggregate_iocs(_enriched(spark, base))


def export_stix(spark, base):
    """The indicators with their STIX ids and patterns; the bundles go to a scratch folder."""
    from mailsift.plans.workspace import scratch_dir

    objects = stix.stix_objects(detect.aggregate_iocs(_enriched(spark, base))).checkpoint()
    stix.write_bundles(objects, scratch_dir(spark, "stix"))
    return objects.select("type", "value", "object_id", "pattern")


def malware_linked_messages(spark, base):
    msgs = parsed_messages(spark, base)
    linked = detect.malware_linked_messages(_enriched(spark, base, msgs))
    return linked.join(messages.well_formed(msgs).select("path", "message_id"), "path") \
        .select("path", "message_id", "indicators")


def _features(spark, base, msgs, enrichment=True):
    return detect.message_features(
        msgs, read_table(spark, base, "reputation_list"), read_table(spark, base, "url_watchlist"),
        read_table(spark, base, "protected_domains"), read_table(spark, base, "known_people"),
        enrichment=enrichment)


def message_features(spark, base):
    return _features(spark, base, parsed_messages(spark, base))


def rule_hits(spark, base):
    feats = _features(spark, base, parsed_messages(spark, base))
    return detect.rule_hits(feats, read_table(spark, base, "detection_rules"))


def verdicts_for(spark, base, msgs, ml_scores=None, enrichment=True):
    """Events of ``msgs`` with rules on and the given model scores, if any."""
    feats = _features(spark, base, msgs, enrichment).persist()
    hits = detect.rule_hits(feats, read_table(spark, base, "detection_rules")).persist()
    return detect.message_verdicts(msgs, feats, hits, ml_scores), hits


def message_verdicts(spark, base):
    return verdicts_for(spark, base, parsed_messages(spark, base))[0]


def daily_verdicts(spark, base):
    from mailsift.functions.columns import utc_day

    ev = message_verdicts(spark, base)
    return (ev.select(utc_day(F.col("date")).alias("day"), "verdict", "score")
            .groupBy("day", "verdict")
            .agg(F.count(F.lit(1)).alias("messages"), F.avg("score").alias("avg_score")))


def security_alerts(spark, base):
    msgs = parsed_messages(spark, base)
    ev, hits = verdicts_for(spark, base, msgs)
    # Stored, so that the plan of the alerts doesn't hold those of the verdicts several times.
    phishing = ev.where(F.col("verdict") == "phishing").checkpoint()
    hits = hits.join(phishing.select("path"), "path", "left_semi").checkpoint()
    return detect.security_alerts(phishing, hits, msgs, read_table(spark, base, "reputation_list"),
                                  read_table(spark, base, "url_watchlist"))


def rules_vs_labels(spark, base):
    ev = message_verdicts(spark, base)
    labels = read_table(spark, base, "message_labels")
    return (ev.join(labels, "path").groupBy("label_source", "is_phishing", "verdict")
            .agg(F.count(F.lit(1)).alias("messages")))


def rule_effectiveness(spark, base):
    feats = _features(spark, base, parsed_messages(spark, base))
    rules = read_table(spark, base, "detection_rules")
    return detect.rule_effectiveness(detect.rule_hits(feats, rules).persist(), rules, read_table(spark, base, "message_labels"))


def phishing_campaigns(spark, base):
    return detect.phishing_campaigns(message_verdicts(spark, base))


def sender_domain_daily(spark, base):
    """Messages and phishing verdicts per sender domain and UTC day."""
    from mailsift.functions.columns import utc_day

    msgs = parsed_messages(spark, base)
    domains = messages.well_formed(msgs).select("path", F.lower("from_domain").alias("from_domain"))
    return (verdicts_for(spark, base, msgs)[0].select("path", utc_day(F.col("date")).alias("day"), "verdict").join(domains, "path")
            .groupBy("from_domain", "day")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("verdict") == "phishing").alias("phishing")))
