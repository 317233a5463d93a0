"""Readers for the stored tables and raw inputs.

Every reader declares its schema or reads a self-describing format, selects
only what callers need late (Catalyst prunes columns down to the Parquet scan),
and never collects rows to the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema of one raw email as a JSON shard element arrives, plus the two
# ingest-assigned columns.
RAW_EMAIL_SCHEMA = T.StructType([
    T.StructField("email_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("attachments", T.ArrayType(T.StringType())),
    T.StructField("system", T.StringType()),
])

# Schema of a shard element as written by mail exporters (no ingest columns).
SHARD_SCHEMA = T.StructType([f for f in RAW_EMAIL_SCHEMA.fields if f.name != "source_file"])


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base``."""
    return spark.read.parquet(table_path(base, name))


#: Lists of up to this many bytes are sent whole to every executor for a join.
SMALL_BYTES = 64 << 20


def small(df: DataFrame, limit: int = SMALL_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its rows take no more than ``limit`` bytes;
    otherwise Spark plans an ordinary join."""
    row = F.length(F.to_json(F.struct("*"))) + 16
    return F.broadcast(df) if (df.agg(F.sum(row)).first()[0] or 0) <= limit else df


CORRUPT_COLUMN = "_corrupt_record"


#: Further fields that exporters add to an email.
EXTRA_FIELDS = T.StructType([
    T.StructField("thread_id", T.StringType()),
    T.StructField("priority", T.LongType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
])


def shard_rows(files: DataFrame, extra: T.StructType = EXTRA_FIELDS) -> DataFrame:
    """The emails in JSON files listed as (path, content), one row each, with
    source_file, 0-based ``position`` and the fields of ``extra``.

    A file that is not one whole JSON array of objects gives one row that holds
    its text in ``_corrupt_record``; an empty array gives none.
    """
    fields = [f for f in SHARD_SCHEMA.fields if f.name != "email_id"] + extra.fields
    text = F.coalesce(F.col("content").cast("string"), F.lit(""))
    read = files.select(F.col("path").alias("source_file"), text.alias("text"),
                        F.from_json(text, T.ArrayType(T.StructType(fields))).alias("emails"))
    # In brackets, the text is one element only if nothing follows the array in it.
    one_array = (F.json_array_length(F.concat(F.lit("["), "text", F.lit("]"))) == 1) & (F.json_array_length("text") == F.size("emails"))
    whole = F.coalesce(one_array & ~F.exists("emails", lambda e: e.isNull()), F.lit(False))
    corrupt = F.struct(F.lit(None).cast("int").alias("position"), F.lit(None).cast(T.StructType(fields)).alias("e"),
                       F.col("text").alias(CORRUPT_COLUMN))
    rows = F.when(whole, F.transform("emails", lambda e, k: F.struct(
        k.alias("position"), e.alias("e"), F.lit(None).cast("string").alias(CORRUPT_COLUMN)))).otherwise(F.array(corrupt))
    # An outer explode with a filter behind it: Spark would parse each file twice to filter before.
    return (read.select("source_file", F.explode_outer(rows).alias("r")).where("r is not null")
            .select("source_file", "r.position", "r.e.*", f"r.{CORRUPT_COLUMN}"))


def read_json_shards(spark: SparkSession, paths, multiline: bool = True) -> DataFrame:
    """Read JSON email shards (top-level arrays, or JSON Lines with ``multiline=False``)
    under a declared schema and record each row's shard file name.

    A whole-array file cannot be split, so each shard is one task; that is why
    shards are kept at a few thousand rows each. A file that does not parse
    (such as a truncated array) comes back as one row carrying its text in
    ``_corrupt_record``, which ingest reports as ``corrupt_file``.
    """
    schema = T.StructType(SHARD_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    df = (spark.read.schema(schema).option("multiLine", multiline)
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN).json(paths))
    return df.withColumn("source_file", F.col("_metadata.file_name")).select(
        *[f.name for f in RAW_EMAIL_SCHEMA.fields], CORRUPT_COLUMN)


def numbered_lines(spark: SparkSession, paths) -> DataFrame:
    """The lines of plain-text files as (file, line_number, line), numbered from 1 in each file.

    A file may be read in several splits, each of which only knows its own lines.
    Within a split, rows are numbered in reading order; the lines of a file's earlier
    splits are counted and added, so the way files are split changes no number.
    Lines end with a newline; a carriage return before it stays in ``line``.
    """
    split = ["path", "split"]
    lines = (spark.read.option("lineSep", "\n").text(paths)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
                     F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))
             .withColumn("read", F.monotonically_increasing_id()))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy(*split).agg(F.min("read").alias("first"), F.count(F.lit(1)).alias("n"))
              .select(*split, (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift")))
    return lines.join(splits, split).select("file", (F.col("read") + F.col("shift")).alias("line_number"), "line")


def read_text_lines(spark: SparkSession, paths) -> DataFrame:
    """Read plain-text files as one row per line with the file name."""
    return (spark.read.text(paths)
            .select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line")))


def many_files_a_task(files: DataFrame) -> DataFrame:
    """``files`` over fewer tasks where there are many more than cores.

    Spark gives a task about 32 small files. With hundreds of thousands of messages,
    starting tasks and reading the small tables that they write would take most of the time.
    """
    tasks, cores = files.rdd.getNumPartitions(), files.sparkSession.sparkContext.defaultParallelism
    return files.coalesce(max(4 * cores, tasks // 32))


def read_binary_files(spark: SparkSession, path: str, glob: str = "*.eml") -> DataFrame:
    """List message files as (path, modification_time, length, content)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    return many_files_a_task(files).withColumnRenamed("modificationTime", "modification_time")


def spread(df: DataFrame, key: str, count: bool = True) -> DataFrame:
    """Hash-partition ``df`` on ``key`` when its rows lie in fewer partitions than the
    cluster has cores.

    Validation regexes and MIME parsing cost far more per row than reading, so
    an input stored as a few large row groups would otherwise be processed by
    a few tasks. Spark splits a file by its size, but a row group is read whole by one
    task and the others get nothing; so rows are counted, which reads no column
    of a stored table. Without ``count``, for rows that are costly to get, only partitions are.
    Large inputs with many row groups pass through unchanged. Hash partitioning on a key is
    deterministic, so a recomputed partition after a lost executor holds the same rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        if not count:
            return df
        tasks = df.groupBy(F.spark_partition_id()).count()
        most, total = tasks.agg(F.max("count"), F.sum("count")).first()
        if not total or most * cores <= 2 * total:  # no task has more than twice its share
            return df
    return df.repartition(cores, key)
