"""Indicators of compromise as STIX 2.1 objects, to share them with other security tools.

Ids are version-5 UUIDs of what they identify, so a later export names the same things
alike and a receiver can merge the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The namespace that STIX 2.1 sets for ids of observable objects.
OBJECT_NAMESPACE = "00abedb4-aa42-466c-9c01-fed23315a9b7"
#: The namespace of the indicators that this module writes.
INDICATOR_NAMESPACE = "6d0f3c1e-5b0a-4c57-9a35-2f8f6c1b7e90"

#: STIX object type of each indicator type.
OBJECT_TYPES = {"url": "url", "domain": "domain-name", "ip": "ipv4-addr", "sha256": "file", "sender": "email-addr"}

#: Objects and indicators are spread over bundles of about this many indicators of compromise.
BUNDLE_SIZE = 5_000


def uuid5(namespace: str, name: Column) -> Column:
    """The version-5 UUID of ``name`` in UTF-8."""
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.replace("-", ""))), F.encode(name, "UTF-8")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat(F.substring(digest, 1, 8), F.lit("-"), F.substring(digest, 9, 4), F.lit("-5"), F.substring(digest, 14, 3),
                    F.lit("-"), variant, F.substring(digest, 18, 3), F.lit("-"), F.substring(digest, 21, 12))


def stix_objects(iocs: DataFrame) -> DataFrame:
    """``iocs`` with object_type, object_id and ``pattern``, which is NULL for those on no list.

    Values are in lower case, as ``aggregate_iocs`` gives them.
    """
    types = F.create_map(*[F.lit(x) for pair in OBJECT_TYPES.items() for x in pair])
    is_file = F.col("type") == "sha256"
    # Canonical JSON escapes control characters with lower-case digits; the value has no other capitals.
    as_json = F.translate(F.to_json(F.struct("value")), "ABCDEF", "abcdef")
    file_json = F.concat(F.lit('{"hashes":{"SHA-256":'), F.expr("substring(_json, 10, length(_json) - 10)"), F.lit("}}"))
    quoted = F.regexp_replace("value", r"(['\\])", r"\\$1")
    what = F.when(is_file, "file:hashes.'SHA-256'").otherwise(F.concat("object_type", F.lit(":value")))
    return (iocs.withColumn("object_type", types[F.col("type")]).withColumn("_json", as_json)
            .withColumn("object_id", F.concat("object_type", F.lit("--"), uuid5(OBJECT_NAMESPACE, F.when(is_file, file_json).otherwise(F.col("_json")))))
            .withColumn("pattern", F.when(F.col("severity").isNotNull(), F.concat(F.lit("["), what, F.lit(" = '"), quoted, F.lit("']"))))
            .drop("_json"))


def _instant(c: Column) -> Column:
    """A time in UTC as STIX writes it; 1970 when unknown, as the field must be there."""
    utc = F.to_utc_timestamp(F.coalesce(c, F.timestamp_seconds(F.lit(0))), F.current_timezone())
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def write_bundles(objects: DataFrame, path: str) -> None:
    """Write the rows of ``stix_objects`` as text files with one STIX bundle a line. Each
    holds its observable objects and an indicator for every listed one."""
    version = F.lit("2.1").alias("spec_version")
    is_file = F.col("type") == "sha256"
    observed = F.to_json(F.struct(
        F.col("object_type").alias("type"), version, F.col("object_id").alias("id"), F.when(~is_file, F.col("value")).alias("value"),
        F.when(is_file, F.create_map(F.lit("SHA-256"), F.col("value"))).alias("hashes")))
    indicator = F.to_json(F.struct(
        F.lit("indicator").alias("type"), version, F.concat(F.lit("indicator--"), uuid5(INDICATOR_NAMESPACE, F.col("object_id"))).alias("id"),
        _instant(F.col("first_seen")).alias("created"), _instant(F.greatest("first_seen", "last_seen")).alias("modified"),
        F.col("pattern"), F.lit("stix").alias("pattern_type"), _instant(F.col("first_seen")).alias("valid_from"),
        F.when(F.size("tags") > 0, F.col("tags")).alias("labels")))
    bundles = objects.count() // BUNDLE_SIZE + 1
    texts = F.array_compact(F.array(observed, F.when(F.col("pattern").isNotNull(), indicator)))
    listed = (objects.select(F.pmod(F.xxhash64("object_id"), F.lit(bundles)).alias("bundle"), F.explode(texts).alias("text"))
              .groupBy("bundle").agg(F.array_join(F.array_sort(F.collect_list("text")), ",").alias("texts")))
    name = F.concat(F.lit('{"type":"bundle","id":"bundle--'), uuid5(INDICATOR_NAMESPACE, F.col("texts")), F.lit('","objects":['))
    listed.select(F.concat(name, "texts", F.lit("]}")).alias("value")).write.text(path)


def read_bundles(spark, path: str) -> DataFrame:
    """(type, id, value, hashes, pattern, labels) of every object in the bundles under ``path``."""
    schema = ("objects array<struct<type: string, id: string, value: string, hashes: map<string, string>, created: string, "
              "valid_from: string, pattern: string, labels: array<string>>>")
    return spark.read.schema(schema).json(path).select(F.inline("objects"))
