"""The stored email collection, as Parquet or as one JSON document per email.

Both hold the same rows and serve every job that takes a store. JSON documents
keep NULL, an empty string and an empty list apart, and instants in UTC to the
microsecond, whatever the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.sources.tables import EXTRA_FIELDS

STORE_FIELDS = T.StructType([
    T.StructField("email_id", T.LongType()),
    *(T.StructField(c, T.StringType()) for c in ("from", "to", "date", "subject", "body")),
    T.StructField("attachments", T.ArrayType(T.StringType())),
    T.StructField("stored_at", T.TimestampType()),
])

_INSTANTS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def write_store(emails: DataFrame, path: str, store_format: str = "parquet", mode: str = "append") -> None:
    """Add ``emails`` to the store at ``path``, which may be new."""
    if store_format == "json":
        document = F.to_json(F.struct("*"), {**_INSTANTS, "ignoreNullFields": "false"})
        emails.select(document.alias("value")).write.mode(mode).text(path)
    else:
        emails.write.mode(mode).parquet(path)


def read_store(spark: SparkSession, path: str, store_format: str = "parquet", extra: T.StructType = EXTRA_FIELDS) -> DataFrame:
    """The stored emails. A JSON store has the fields of ``extra`` too, NULL where a document
    has none; appended parts of a Parquet store may have more fields than others."""
    if store_format == "json":
        schema = T.StructType(STORE_FIELDS.fields + extra.fields)
        return spark.read.text(path).select(F.from_json("value", schema, _INSTANTS).alias("e")).select("e.*")
    return spark.read.option("mergeSchema", True).parquet(path)
