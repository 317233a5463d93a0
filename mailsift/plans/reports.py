"""Report jobs that write files: the sampled descriptive report and the
sentiment cluster report.

CSV output keeps bodies intact: values are quoted with doubled quotes, empty
strings are written as ``""`` (NULL as nothing), and neither leading nor
trailing white space is trimmed, so newlines, quotes and trailing spaces
survive a round trip (read back with ``multiLine``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators import cluster, sampling, sentiment, stats

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header, keeping values byte for byte."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark, path: str, schema: str) -> DataFrame:
    """Read a folder written by ``write_csv``."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def email_report(emails: DataFrame, out_dir: str | None = None,
                 fraction: float = sampling.FRACTION, seed: int = sampling.SEED) -> DataFrame:
    """Headline figures of a seeded Bernoulli sample; with ``out_dir``, also the
    sender counts, top subject words, per-email word counts and sender
    attachment statistics of the same sample as CSV folders."""
    sample = sampling.sample_bernoulli(emails, fraction, seed).persist()
    if out_dir is not None:
        write_csv(stats.top_senders(sample).select("from", "count"), os.path.join(out_dir, "sender_counts"))
        write_csv(stats.top_subject_words(sample).select("word", "count"), os.path.join(out_dir, "top_words"))
        write_csv(stats.word_counts(sample).select("word_count"), os.path.join(out_dir, "word_counts"))
        write_csv(stats.top_senders_by_attachments(sample).select("from", "avg_attachments"),
                  os.path.join(out_dir, "sender_attach_stats"))
    return stats.email_summary(sample)


def sentiment_cluster_rows(emails: DataFrame, lexicon: DataFrame, out_dir: str | None = None,
                           eps: float = cluster.EPS, min_samples: int = cluster.MIN_SAMPLES,
                           fraction: float = sampling.FRACTION, seed: int = sampling.SEED) -> DataFrame:
    """Cluster the sentiment of an exact seeded sample and report each cluster's
    centroid and exemplar.

    With ``out_dir`` it also writes the labelled sentiment rows as CSV, one JSON
    document of centroids and closest emails keyed by label, and the min-max
    scaled score grid.
    """
    sample = sampling.sample_exact(emails, fraction, seed).select(
        "email_id", "from", "to", F.coalesce("subject", F.lit("")).alias("subject"),
        F.coalesce("body", F.lit("")).alias("body"))
    scored = sentiment.email_sentiment(sample, lexicon, keep=("from", "to", "subject", "body")).persist()
    labels = cluster.dbscan(scored.select("email_id", "polarity", "subjectivity"),
                            eps=eps, min_samples=min_samples)
    labelled = scored.join(labels, "email_id").persist()
    cents = cluster.cluster_centroids(labelled).select(
        "cluster_label", F.col("polarity").alias("centroid_polarity"),
        F.col("subjectivity").alias("centroid_subjectivity"))
    best = cluster.cluster_exemplars(labelled).select("cluster_label", "email_id")
    rows = (cents.join(best, "cluster_label")
            .join(labelled.select("email_id", "from", "to", "subject", "body", "polarity", "subjectivity"),
                  "email_id")
            .select("cluster_label", "centroid_polarity", "centroid_subjectivity", "email_id",
                    "from", "to", "subject", "body", "polarity", "subjectivity"))
    if out_dir is not None:
        write_csv(labelled.select("from", "to", "subject", "body", "polarity", "subjectivity", "cluster_label"),
                  os.path.join(out_dir, "sentiment_rows"))
        write_cluster_json(rows, os.path.join(out_dir, "clustering_results"))
        grid = sentiment.sentiment_grid(sentiment.minmax_scale(scored))
        write_csv(grid, os.path.join(out_dir, "sentiment_grid"))
    return rows


def write_cluster_json(rows: DataFrame, path: str) -> None:
    """One JSON document {centroids: {label: [p, s]}, closest_emails: {label: {...}}}.

    The document holds one entry per cluster, so it is assembled from a
    single-group aggregate of the (small) per-cluster rows.
    """
    label = F.col("cluster_label").cast("string")
    doc = rows.agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(
            label.alias("k"), F.array("centroid_polarity", "centroid_subjectivity").alias("v"))))).alias("centroids"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(
            label.alias("k"),
            F.struct("from", "to", "subject", "body", "polarity", "subjectivity").alias("v"))))).alias("closest_emails"))
    doc.select(F.to_json(F.struct("centroids", "closest_emails")).alias("value")) \
        .coalesce(1).write.mode("overwrite").text(path)
