"""The batch ingest job: raw JSON shards into the stored email collection.

Steps: read shards under a declared schema, give every row an id, label it with
its outcome, append the accepted rows (body sanitized, ``system`` dropped) to the store,
write rejected rows with their reason and per-shard outcome counts.

A rerun on the same shards appends nothing: every key it would append is
already stored, so all its valid rows come out as duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.operators import ingest
from mailsift.sources.stores import read_store, write_store


def run_ingest(raw: DataFrame, store_path: str, out_dir: str, order=("source_file",),
               store_format: str = "parquet") -> DataFrame:
    """Ingest ``raw`` (rows with source_file) into the store at ``store_path``, kept as
    ``store_format`` (parquet or json); returns (email_id, source_file, outcome).

    Rows without an ``email_id`` get one, ascending by ``order``, and are written
    to ``out_dir`` with it; of equal new emails the one with the least id is kept.
    Outcomes are written to ``out_dir`` first and read back, so the append, the
    reject table and the audit all come from one evaluation against the store
    as it was before this run.
    """
    spark = raw.sparkSession
    store = read_store(spark, store_path, store_format)
    if "email_id" not in raw.columns or not raw.where(F.col("email_id").isNull()).isEmpty():
        incoming = os.path.join(out_dir, "incoming")
        ingest.with_ids(raw, store, order).write.mode("overwrite").parquet(incoming)
        raw = spark.read.parquet(incoming)
    # Checked rows are stored with the reason, so that rejects need no join and only valid mail is joined below.
    checked_path = os.path.join(out_dir, "checked")
    ingest.with_reject_reason(raw).write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    outcomes_path = os.path.join(out_dir, "outcomes")
    ingest.outcomes_of(checked.select("email_id", "source_file", *ingest.KEY, "reason"), store).write.mode("overwrite").parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    if not outcomes.where(F.col("outcome") == "accepted").isEmpty():
        valid = checked.where(F.col("reason").isNull()).drop("reason")
        accepted = ingest.accepted_emails(valid, outcomes).withColumn("stored_at", F.current_timestamp())
        write_store(accepted, store_path, store_format)
    (checked.where(F.col("reason").isNotNull()).select("email_id", *[c for c in checked.columns if c != "email_id"])
     .write.mode("overwrite").parquet(os.path.join(out_dir, "rejects")))
    ingest.ingest_audit(outcomes).write.mode("overwrite").parquet(os.path.join(out_dir, "audit"))
    return outcomes.select("email_id", "source_file", "outcome")
