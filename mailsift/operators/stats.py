"""Descriptive statistics over a stored email collection.

All figures are plain aggregations: Spark computes partial aggregates in each
task and merges them after one small shuffle, so none of them funnels rows
through a single task. Top-k lists use ``orderBy(...).limit(k)``, which Spark
plans as a per-task top-k followed by a merge of k rows per task.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.columns import (
    attachment_count,
    extract_address,
    parse_mail_date,
    utc_day,
    word_count,
)


def ranked_top(df: DataFrame, order, k: int) -> DataFrame:
    """The first k rows of ``df`` in ``order`` with a 1-based ``rank`` column.

    ``limit`` makes Spark keep k rows per task before the final merge, so the
    rank window only ever sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def word_counts(emails: DataFrame) -> DataFrame:
    """(email_id, word_count): spaces in the body plus one."""
    return emails.select("email_id", word_count(F.col("body")).alias("word_count"))


def email_summary(emails: DataFrame) -> DataFrame:
    """Row count, mean attachments, mean word count, share with attachments and
    the most frequent attachment count (lowest on a tie), in one pass."""
    n = attachment_count(F.col("attachments"))
    return emails.agg(
        F.count(F.lit(1)).alias("total_emails"),
        F.avg(n).alias("avg_attach"),
        F.avg(word_count(F.col("body"))).alias("avg_word_count"),
        F.try_divide(F.count_if(n > 0), F.count(F.lit(1))).cast("double").alias("attachment_share"),
        F.mode(n, deterministic=True).alias("attachment_mode"),
    ).withColumn("attachment_share",
                 F.when(F.col("total_emails") > 0, F.col("attachment_share")))


def daily_traffic(emails: DataFrame) -> DataFrame:
    """Emails per UTC day; unparseable dates form the NULL day."""
    return (emails.select(utc_day(parse_mail_date(F.col("date"))).alias("day"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("count")))


def word_count_histogram(emails: DataFrame, bins: int = 50) -> DataFrame:
    """``bins`` equal-width bins of word counts between their min and max, empty bins kept.

    The min/max row is a single-row aggregate, so cross-joining it is a
    broadcast of one row.
    """
    wc = emails.select(word_count(F.col("body")).alias("x"))
    bounds = wc.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).where(F.col("lo").isNotNull())
    span = F.col("hi") - F.col("lo")
    binned = (wc.crossJoin(F.broadcast(bounds))
              .select(F.when(span == 0, F.lit(0))
                      .otherwise(F.least(F.lit(bins - 1),
                                         F.floor((F.col("x") - F.col("lo")) * bins / span)))
                      .cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = (emails.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
            .crossJoin(F.broadcast(bounds)))
    w = (F.col("hi") - F.col("lo")).cast("double") / bins
    return (grid.join(binned, "bin", "left")
            .select("bin",
                    (F.col("lo") + F.col("bin") * w).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") + 1) * w).alias("bin_hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def top_senders(emails: DataFrame, k: int = 10) -> DataFrame:
    """The k raw senders with most emails, ties by sender ascending."""
    counts = emails.groupBy("from").agg(F.count(F.lit(1)).alias("count"))
    return ranked_top(counts, [F.desc("count"), F.asc("from")], k).select("rank", "from", "count")


def top_senders_by_attachments(emails: DataFrame, k: int = 10) -> DataFrame:
    """The k raw senders with the highest mean attachment count."""
    avgs = emails.groupBy("from").agg(
        F.avg(attachment_count(F.col("attachments"))).alias("avg_attachments"))
    return ranked_top(avgs, [F.desc("avg_attachments"), F.asc("from")], k).select(
        "rank", "from", "avg_attachments")


def subject_tokens(emails: DataFrame) -> DataFrame:
    """Lower-cased subject tokens (split on each white-space character) with and
    without Spark's default English stop words."""
    prepared = emails.select("email_id", F.coalesce(F.col("subject"), F.lit("")).alias("_subject"))
    tokens = Tokenizer(inputCol="_subject", outputCol="words").transform(prepared)
    filtered = StopWordsRemover(inputCol="words", outputCol="filtered_words").transform(tokens)
    return filtered.select("email_id", "words", "filtered_words")


def top_subject_words(emails: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent filtered subject tokens, counting occurrences."""
    counts = (subject_tokens(emails).select(F.explode("filtered_words").alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return ranked_top(counts, [F.desc("count"), F.asc("word")], k).select("rank", "word", "count")


def _extreme_email(emails: DataFrame, longest: bool) -> DataFrame:
    wc = F.col("word_count")
    order = [wc.desc() if longest else wc.asc(), F.col("email_id").asc()]
    return (emails.select("email_id", "from", "to", "date", "subject", "body", "attachments",
                          word_count(F.col("body")).alias("word_count"))
            .orderBy(*order).limit(1))


def shortest_email(emails: DataFrame) -> DataFrame:
    """The email with the fewest words, smallest email_id on a tie."""
    return _extreme_email(emails, longest=False)


def longest_email(emails: DataFrame) -> DataFrame:
    """The email with the most words, smallest email_id on a tie."""
    return _extreme_email(emails, longest=True)


def sender_activity(emails: DataFrame) -> DataFrame:
    """Per raw sender: volume, first/last parsed date, active UTC days and averages."""
    ts = parse_mail_date(F.col("date"))
    return (emails.select("from", ts.alias("ts"),
                          attachment_count(F.col("attachments")).alias("n_att"),
                          word_count(F.col("body")).alias("wc"))
            .groupBy("from").agg(
                F.count(F.lit(1)).alias("emails"),
                F.min("ts").alias("first_date"),
                F.max("ts").alias("last_date"),
                F.count_distinct(utc_day(F.col("ts"))).alias("active_days"),
                F.avg("n_att").alias("avg_attachments"),
                F.avg("wc").alias("avg_word_count")))


def contact_addresses(emails: DataFrame) -> DataFrame:
    """Lower-cased sender and first-recipient addresses of each email."""
    return emails.select(
        "email_id",
        F.lower(extract_address(F.col("from"))).alias("from_addr"),
        F.lower(extract_address(F.col("to"))).alias("to_addr"),
        parse_mail_date(F.col("date")).alias("ts"))


def contact_pairs(emails: DataFrame) -> DataFrame:
    """Email count and first/last parsed date per (sender, recipient) address pair."""
    return (contact_addresses(emails).groupBy("from_addr", "to_addr")
            .agg(F.count(F.lit(1)).alias("emails"),
                 F.min("ts").alias("first_date"),
                 F.max("ts").alias("last_date")))


def approx_distinct_senders(emails: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raw senders."""
    return emails.agg(F.approx_count_distinct("from", rsd).cast("double").alias("senders"))


def approx_distinct_contacts(emails: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (sender, recipient) address pairs."""
    pair = F.concat_ws("\u0000", "from_addr", "to_addr")
    return contact_addresses(emails).agg(
        F.approx_count_distinct(pair, rsd).cast("double").alias("pairs"))


def approx_word_count_percentiles(emails: DataFrame, ps=(0.5, 0.9, 0.99),
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of word counts (Greenwald-Khanna summaries merged per task)."""
    est = emails.agg(F.percentile_approx(word_count(F.col("body")), list(ps), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "word_count")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("i") + 1).alias("p"),
        F.col("word_count").cast("int"))


def approx_top_subject_words(emails: DataFrame, k: int = 10, capacity: int = 20_000) -> DataFrame:
    """Approximate top-k subject words from frequency sketches merged over tasks.

    A sketch follows ``capacity`` words at a time, whatever the vocabulary, and
    misses a word's count by a few T / capacity at most, for T tokens.
    """
    words = subject_tokens(emails).select(F.explode("filtered_words").alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {k}, {capacity})").alias("top")).select(F.explode("top").alias("t"))
    found = top.select(F.col("t.item").alias("word"), "t.count")
    return ranked_top(found, [F.desc("count"), F.asc("word")], k).select("rank", "word", "count")
