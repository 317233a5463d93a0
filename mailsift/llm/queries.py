"""The training-data operators applied to a folder of tables.

Each function takes a session and the folder that holds ``<table>.parquet``, and
returns its operator's result for the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import (bpe, decontaminate, hosts, importance, jaccard_join, quality, secret_scan, suffix_dedup, token_counts,
                          toxicity, warc)
from mailsift.plans.workspace import scratch_dir
from mailsift.sources.tables import read_table, spread

#: Verdicts on hosts and paths.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
WORD_VOCABULARY = "word_bpe_49k.json"
#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.7


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, over as many tasks as there are cores at least."""
    return spread(read_table(spark, folder, "documents"), "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Signals and verdict of the quality rules for each document."""
    return quality.report_quality(documents(spark, folder).select("doc_id", "text")).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words lie in passages of benchmark items, and which items."""
    found = decontaminate.mark_contaminated(documents(spark, folder).select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    return bpe.encoding_digests(documents(spark, folder).select("doc_id", "text"), bpe.vocabulary_path(WORD_VOCABULARY)).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents by a model that never saw the held-out third.

    A document is held out if the CRC-32 of its id, modulo 3, is 1.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.fit_from_labels(docs.where(~held_out), read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return hosts.judge_urls(read_table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere."""
    cut = suffix_dedup.remove_repeats(documents(spark, folder).select("doc_id", "text"), digest=True)
    return cut.drop("text").withColumn("has_repeats", F.col("n_removed") > 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard_join.near_duplicates(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under a unigram vocabulary."""
    return token_counts.count_tokens(documents(spark, folder).select("doc_id", "text")).drop("text")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files in the shared folder, then read every record back."""
    archives = scratch_dir(spark, "warc")
    index = warc.write_archives(spread(read_table(spark, folder, "pages"), "page_id"), archives)
    return warc.read_records(index, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys or random strings."""
    return secret_scan.summarize_secrets(documents(spark, folder).select("doc_id", "text")).drop("text")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents whose words come closest to those of the benchmark, by rank."""
    drawn = importance.resample(documents(spark, folder).select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
