"""DMARC aggregate reports: who sends mail in a domain's name, and how much of it passes.

Mail receivers send such reports (RFC 7489) as XML files, mostly compressed with gzip,
and often more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = """
    report_metadata struct<org_name string, report_id string, date_range struct<`begin` bigint, `end` bigint>>,
    policy_published struct<domain string>,
    record array<struct<`row` struct<source_ip string, `count` bigint, policy_evaluated struct<dkim string, spf string>>>>"""


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all reports in ``folder`` and its subfolders, each report once.

    Returns (domain, org_name, report_id, day, source_ip, messages, dkim, spf). ``day`` is the UTC day on
    which the report begins. The organisation, domain and report_id tell whether two
    files hold the same report. Files with the ending .gz are decompressed.
    """
    reports = (spark.read.option("rowTag", "feedback").option("recursiveFileLookup", "true").schema(REPORT_SCHEMA).xml(folder)
               .select(F.lower("policy_published.domain").alias("domain"), "report_metadata.org_name", "report_metadata.report_id",
                       F.date_from_unix_date(F.floor(F.col("report_metadata.date_range.begin") / 86400).cast("int")).alias("day"),
                       F.col("record.row").alias("rows"))
               .dropDuplicates(["domain", "org_name", "report_id"]))
    return (reports.select("domain", "org_name", "report_id", "day", F.explode("rows").alias("r"))
            .select("domain", "org_name", "report_id", "day", "r.source_ip", F.col("r.count").alias("messages"),
                    F.lower("r.policy_evaluated.dkim").alias("dkim"), F.lower("r.policy_evaluated.spf").alias("spf")))


def sending_servers(records: DataFrame) -> DataFrame:
    """Per domain and server: its messages, those that passed DMARC (an aligned DKIM or SPF
    pass), and the first days of the earliest and latest month with such messages."""
    passed = F.coalesce(F.col("dkim") == "pass", F.lit(False)) | F.coalesce(F.col("spf") == "pass", F.lit(False))
    return (records.groupBy("domain", "source_ip")
            .agg(F.sum("messages").alias("messages"), F.sum(F.when(passed, F.col("messages")).otherwise(0)).alias("passed"),
                 F.trunc(F.min("day"), "month").alias("first_month"), F.trunc(F.max("day"), "month").alias("last_month")))
