"""Validation, cleaning and deduplication of raw emails.

A raw email is accepted when it carries a sender, a recipient, a date and a
body that pass the checks below, and when its key — the exact raw
(from, to, date) strings — is neither stored already nor claimed by an earlier
valid row of the same batch. Every row gets exactly one outcome, so outcome
counts always add up to the input.

Deduplication is an aggregate rather than a window: the smallest email_id per
key is the row that claims it. A hot key then costs one partial-aggregate row
per task instead of one task holding all of its rows. Only short columns take
part; bodies are read again for the accepted rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.sources.tables import CORRUPT_COLUMN
from mailsift.functions.columns import (
    address_ok,
    extract_address,
    is_ascii,
    parse_mail_date,
    sanitize_body,
    utc_day,
)

KEY = ["from", "to", "date"]

# Rejection reasons in the order they are checked; the first failure wins.
REJECT_REASONS = [
    "missing_from",
    "missing_to",
    "invalid_from",
    "invalid_to",
    "missing_date",
    "invalid_date",
    "missing_body",
    "non_ascii_body",
]


def sender_addresses(raw: DataFrame) -> DataFrame:
    """Add from_addr/from_ok and to_addr/to_ok (NULL field gives NULL address and ok)."""
    return (raw.withColumn("from_addr", extract_address(F.col("from")))
               .withColumn("to_addr", extract_address(F.col("to")))
               .withColumn("from_ok", address_ok(F.col("from_addr")))
               .withColumn("to_ok", address_ok(F.col("to_addr"))))


def mail_dates(raw: DataFrame) -> DataFrame:
    """Add parsed_date (UTC instant or NULL) and date_ok."""
    return (raw.withColumn("parsed_date", parse_mail_date(F.col("date")))
               .withColumn("date_ok", F.col("parsed_date").isNotNull()))


def sanitized_bodies(raw: DataFrame) -> DataFrame:
    """Sanitized body and its ASCII test for every row with a body."""
    return (raw.where(F.col("body").isNotNull())
               .select("email_id", sanitize_body(F.col("body")).alias("body"))
               .withColumn("ascii_ok", is_ascii(F.col("body"))))


def with_reject_reason(raw: DataFrame, sanitized: bool = False) -> DataFrame:
    """Add ``reason``: the first failed check, NULL when the row is valid.

    Rows read from a shard file that did not parse get ``corrupt_file``. With
    ``sanitized``, bodies are in stored form already.

    Checks run in order and stop at the first failure, so later (more costly)
    expressions such as body sanitizing only decide rows that passed before.
    """
    f, t, d, b = F.col("from"), F.col("to"), F.col("date"), F.col("body")
    start = F.when(F.lit(False), F.lit(None).cast("string"))
    if CORRUPT_COLUMN in raw.columns:
        start = F.when(F.col(CORRUPT_COLUMN).isNotNull(), "corrupt_file")
    reason = (start.when(f.isNull(), "missing_from")
              .when(t.isNull(), "missing_to")
              .when(~F.coalesce(address_ok(extract_address(f)), F.lit(False)), "invalid_from")
              .when(~F.coalesce(address_ok(extract_address(t)), F.lit(False)), "invalid_to")
              .when(d.isNull(), "missing_date")
              .when(parse_mail_date(d).isNull(), "invalid_date")
              .when(b.isNull(), "missing_body")
              .when(~is_ascii(b if sanitized else sanitize_body(b)), "non_ascii_body"))
    return raw.withColumn("reason", reason)


def checked_emails(raw: DataFrame) -> DataFrame:
    """``raw`` with ``reason`` and with bodies in stored form, each sanitized once."""
    return with_reject_reason(raw.withColumn("body", sanitize_body(F.col("body"))), sanitized=True)


def reject_reasons(raw: DataFrame) -> DataFrame:
    """(email_id, reason) for every raw row, before deduplication."""
    return with_reject_reason(raw).select("email_id", "reason")


def first_of_key(valid: DataFrame) -> DataFrame:
    """Add first_email_id, the smallest email_id of the row's key among ``valid``."""
    # Checkpointed, so that the join can split the rows of a hot key over tasks.
    firsts = valid.groupBy(*KEY).agg(F.min("email_id").alias("first_email_id")).checkpoint()
    return valid.join(firsts, on=KEY, how="inner")


def valid_keys(raw: DataFrame) -> DataFrame:
    """(email_id, from, to, date) of the rows that pass validation, persisted
    because the key aggregate and the join back both read it."""
    return with_reject_reason(raw).where(F.col("reason").isNull()).select("email_id", *KEY).persist()


def duplicate_emails(raw: DataFrame) -> DataFrame:
    """Mark valid rows that repeat the key of an earlier valid row of the batch."""
    valid = valid_keys(raw)
    return (first_of_key(valid)
            .select("email_id", "first_email_id",
                    (F.col("email_id") != F.col("first_email_id")).alias("is_duplicate")))


def new_keys(valid: DataFrame, store: DataFrame) -> DataFrame:
    """(email_id, from, to, date) of the first valid row of each key that the store does not hold."""
    firsts = valid.groupBy(*KEY).agg(F.min("email_id").alias("email_id"))
    return firsts.join(store.select(*KEY), on=KEY, how="left_anti").select("email_id", *KEY)


def unseen_emails(raw: DataFrame, store: DataFrame) -> DataFrame:
    """Valid, batch-first rows whose key the store does not hold."""
    return new_keys(with_reject_reason(raw).where(F.col("reason").isNull()), store)


def ingest_outcomes(raw: DataFrame, store: DataFrame) -> DataFrame:
    """Outcome of every raw row: a rejection reason, ``duplicate`` or ``accepted``.

    Returns (email_id, source_file, from, to, date, outcome). Keys are compared
    as exact raw strings; rejected rows never claim a key. A valid row without an
    email_id is an error: ``with_ids`` gives incoming rows theirs.
    """
    # Validation is the costly part and feeds two branches; persist its short result.
    return outcomes_of(labelled_keys(raw).persist(), store)


def labelled_keys(raw: DataFrame) -> DataFrame:
    """(email_id, source_file, from, to, date, reason) of every raw row."""
    return with_reject_reason(raw).select("email_id", "source_file", *KEY, "reason")


def outcomes_of(labelled: DataFrame, store: DataFrame) -> DataFrame:
    """``ingest_outcomes`` from the rows of ``labelled_keys``, which are read twice."""
    fresh = new_keys(labelled.where(F.col("reason").isNull()), store).select(
        "email_id", F.lit("accepted").alias("_fresh"))
    no_id = F.when(F.col("email_id").isNull(), F.raise_error(F.lit("an email has no email_id")).cast("string"))
    return (labelled.join(fresh, on="email_id", how="left")
            .withColumn("outcome", F.coalesce("reason", no_id, "_fresh", F.lit("duplicate")))
            .select("email_id", "source_file", *KEY, "outcome"))


def with_ids(raw: DataFrame, store: DataFrame, order=("source_file",)) -> DataFrame:
    """``raw`` with an ``email_id`` for every row that has none: above all ids in use,
    and ascending by ``order``, then by the place in which rows were read.

    Spark may number rows differently when it computes them again, so write the
    result before using it more than once.
    """
    if "email_id" not in raw.columns:
        raw = raw.withColumn("email_id", F.lit(None).cast("bigint"))
    used = store.select("email_id").union(raw.select("email_id")).agg(F.max("email_id")).first()[0]
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (raw.withColumn("_read", F.monotonically_increasing_id())
            .repartitionByRange(parts, *order, "_read").sortWithinPartitions(*order, "_read")
            .withColumn("email_id", F.coalesce("email_id", F.lit((used or 0) + 1) + F.monotonically_increasing_id()))
            .drop("_read"))


def ingest_email_shards(raw: DataFrame, store: DataFrame) -> DataFrame:
    """(email_id, source_file, outcome) for every raw row."""
    return ingest_outcomes(raw, store).select("email_id", "source_file", "outcome")


def accepted_emails(raw: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The accepted rows of ``raw`` in stored form: body sanitized, ``system`` and the
    columns about the file dropped, every other field as it came."""
    accepted = outcomes.where(F.col("outcome") == "accepted").select("email_id")
    return (raw.join(accepted, "email_id", "left_semi").withColumn("body", sanitize_body(F.col("body")))
            .drop("system", "source_file", "position", CORRUPT_COLUMN))


def ingest_audit(outcomes: DataFrame) -> DataFrame:
    """Row count per (source_file, outcome)."""
    return outcomes.groupBy("source_file", "outcome").agg(F.count(F.lit(1)).alias("count"))


def clean_top_senders(outcomes: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest raw senders among accepted rows."""
    from mailsift.operators.stats import ranked_top

    counts = (outcomes.where(F.col("outcome") == "accepted")
              .groupBy("from").agg(F.count(F.lit(1)).alias("count")))
    return ranked_top(counts, [F.desc("count"), F.asc("from")], k).select("rank", "from", "count")


def clean_daily_traffic(outcomes: DataFrame) -> DataFrame:
    """Accepted rows per UTC day of their parsed date."""
    return (outcomes.where(F.col("outcome") == "accepted")
            .select(utc_day(parse_mail_date(F.col("date"))).alias("day"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("count")))


def store_after_ingest(store: DataFrame, raw: DataFrame, outcomes: DataFrame, write_time=None) -> DataFrame:
    """The store with the accepted rows of a batch appended (origin 'ingested')."""
    stamp = F.current_timestamp() if write_time is None else F.lit(write_time).cast("timestamp")
    old = store.select("email_id", "from", "to", "date", "subject", "body", "attachments",
                       "stored_at", F.lit("stored").alias("origin"))
    new = accepted_emails(raw, outcomes).select(
        "email_id", "from", "to", "date", "subject", "body", "attachments",
        stamp.alias("stored_at"), F.lit("ingested").alias("origin"))
    return old.unionByName(new)


def late_arrivals(outcomes: DataFrame, block_ids: int = 1 << 20,
                  min_lateness_seconds: int = 86400) -> DataFrame:
    """Rows whose parsed date lies more than a day behind the latest date accepted before them.

    ``outcomes`` comes from ``ingest_outcomes``. Every row with a date is judged, but
    only accepted ones move the latest date on: resent mail may bear any date. "Before" is
    ascending email_id. A running maximum over the whole table would put every row
    in one task, so ids are cut into fixed-width blocks: each block's running maximum
    is a window partitioned by block, and the maximum of all earlier blocks comes
    from a per-block table (one row per block) whose prefix maximum is joined back.
    """
    from pyspark.sql import Window

    dated = (outcomes.select("email_id", "source_file", "outcome", parse_mail_date(F.col("date")).alias("parsed_date"))
             .where(F.col("parsed_date").isNotNull())
             .withColumn("accepted_date", F.when(F.col("outcome") == "accepted", F.col("parsed_date")))
             .withColumn("block", F.floor(F.col("email_id") / F.lit(block_ids))))
    in_block = Window.partitionBy("block").orderBy("email_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = dated.groupBy("block").agg(F.max("accepted_date").alias("block_max"))
    prefix = per_block.select("block", F.max("block_max").over(earlier).alias("before_block"))
    late = F.unix_micros("max_prior_date") - F.unix_micros("parsed_date")
    return (dated.withColumn("in_block_prior", F.max("accepted_date").over(in_block))
            .join(prefix, "block", "left")
            .withColumn("max_prior_date", F.greatest("in_block_prior", "before_block"))
            .where(late > min_lateness_seconds * 1_000_000)
            .select("email_id", "source_file", "parsed_date", "max_prior_date",
                    (late / 1_000_000).cast("bigint").alias("lateness_seconds")))
