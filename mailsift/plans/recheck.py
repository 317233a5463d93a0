"""Stored verdicts that follow the reputation lists.

``store_verdicts`` judges mail and keeps, beside the events, each message's features and
indicators. When the lists change, ``update_verdicts`` looks up the changed entries
among the stored indicators and judges only the messages that they can affect: no
message is parsed again. Each update writes a new version of the events, so one that
dies half-way leaves the last version as it was.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.columns import strip_ws
from mailsift.operators import detect
from mailsift.plans.detection import run_message_ingest
from mailsift.plans.workspace import complete_versions
from mailsift.sources.tables import small


def _keys(entries: DataFrame) -> DataFrame:
    """Distinct (type, key) of indicators or list entries, as they are compared."""
    return entries.select("type", F.lower(strip_ws(F.col("value"))).alias("key")).dropna().distinct()


def store_verdicts(files: DataFrame, lists: dict[str, DataFrame], out_dir: str) -> None:
    """Judge message ``files`` by ``lists`` (reputation_list, url_watchlist, protected_domains,
    known_people, detection_rules) and store the first version of their events under ``out_dir``."""
    spark = files.sparkSession
    run_message_ingest(files, out_dir)
    msgs = spark.read.parquet(os.path.join(out_dir, "messages"))
    indicators = detect.message_indicators(msgs).select("path", "type", F.lower(strip_ws(F.col("value"))).alias("key"))
    indicators.distinct().write.mode("overwrite").parquet(os.path.join(out_dir, "indicators"))
    features = os.path.join(out_dir, "features", "v=0")
    detect.message_features(msgs, lists["reputation_list"], lists["url_watchlist"], lists["protected_domains"],
                            lists["known_people"]).write.mode("overwrite").parquet(features)
    stored = spark.read.parquet(features)
    (detect.message_verdicts(msgs, stored, detect.rule_hits(stored, lists["detection_rules"]))
     .write.mode("overwrite").parquet(os.path.join(out_dir, "events", "v=0")))


def stored_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of the events."""
    return spark.read.parquet(os.path.join(out_dir, "events", f"v={complete_versions(spark, os.path.join(out_dir, 'events'))[-1]}"))


def update_verdicts(spark: SparkSession, out_dir: str, old_list: DataFrame, lists: dict[str, DataFrame]) -> DataFrame:
    """Bring the events under ``out_dir`` from the reputation entries of ``old_list`` to those of ``lists``,
    whose other tables are as they were.

    Writes an alert for each message newly judged phishing to ``alerts/v=N``. Returns
    (path, old_score, new_score, old_verdict, new_verdict, changed) for the messages that
    other rules hit than before; ``changed`` lists their indicators that are in only one of the lists.
    """
    last = complete_versions(spark, os.path.join(out_dir, "events"))[-1]

    def folder(part: str, version: int) -> str:
        return os.path.join(out_dir, part, f"v={version}")

    msgs = spark.read.parquet(os.path.join(out_dir, "messages"))
    indicators = spark.read.parquet(os.path.join(out_dir, "indicators"))
    features, events = spark.read.parquet(folder("features", last)), spark.read.parquet(folder("events", last))
    rules = lists["detection_rules"]
    old, new = _keys(old_list), _keys(lists["reputation_list"])
    changes = old.subtract(new).union(new.subtract(old))
    touched = indicators.join(small(changes), ["type", "key"]).groupBy("path").agg(F.array_sort(F.collect_set("key")).alias("changed"))
    listed = (indicators.join(touched, "path", "left_semi").join(small(new), ["type", "key"], "left_semi")
              .select("path", F.lit(True).alias("now_listed")).distinct())
    # The lists reach the rules through one feature only: whether a message has a listed indicator.
    flipped = (features.join(touched, "path").join(listed, "path", "left")
               .withColumn("now_listed", F.coalesce("now_listed", F.lit(False)))
               .where(F.col("now_listed") != F.col("listed_indicator")).checkpoint())
    judged = flipped.withColumn("listed_indicator", F.col("now_listed")).select(features.columns)
    old_hits, new_hits = detect.rule_hits(flipped, rules), detect.rule_hits(judged, rules)
    affected = msgs.join(flipped.select("path"), "path", "left_semi")
    renewed = detect.message_verdicts(affected, judged, new_hits).checkpoint()

    for part, before, now in (("features", features, judged), ("events", events, renewed)):
        kept = before.join(flipped.select("path"), "path", "left_anti")
        kept.unionByName(now).write.mode("overwrite").parquet(folder(part, last + 1))
    verdicts = (events.select("path", F.col("score").alias("old_score"), F.col("verdict").alias("old_verdict"))
                .join(renewed.select("path", F.col("score").alias("new_score"), F.col("verdict").alias("new_verdict")), "path"))
    fresh = verdicts.where((F.col("old_verdict") != "phishing") & (F.col("new_verdict") == "phishing"))
    (detect.security_alerts(renewed.join(fresh, "path", "left_semi"), new_hits, affected, lists["reputation_list"], lists["url_watchlist"])
     .write.mode("overwrite").json(folder("alerts", last + 1)))

    def rule_ids(hits: DataFrame, name: str) -> DataFrame:
        return hits.groupBy("path").agg(F.array_sort(F.collect_set("rule_id")).alias(name))

    return (flipped.select("path", "changed").join(rule_ids(old_hits, "before"), "path", "left")
            .join(rule_ids(new_hits, "after"), "path", "left").where(~F.col("before").eqNullSafe(F.col("after")))
            .join(verdicts, "path").select("path", "old_score", "new_score", "old_verdict", "new_verdict", "changed"))
