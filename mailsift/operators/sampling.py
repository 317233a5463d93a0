"""Seeded samples that do not depend on partitioning.

Both samplers rank rows by a hash of (seed, email_id) instead of a random
number generator, so the chosen rows are the same for any partitioning, row
order or retry of a lost task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.columns import seeded_hash

FRACTION = 0.3333
SEED = 987654321
_HASH_RANGE = 1 << 32


def with_sample_hash(df: DataFrame, seed: int = SEED, key: str = "email_id") -> DataFrame:
    """Add ``h``, the seeded 32-bit hash of the row key."""
    return df.withColumn("h", seeded_hash(F.col(key), seed))


def sample_bernoulli(df: DataFrame, fraction: float = FRACTION, seed: int = SEED) -> DataFrame:
    """Keep each row independently when its hash falls below fraction * 2^32."""
    return with_sample_hash(df, seed).where(F.col("h") < F.lit(fraction * _HASH_RANGE))


def sample_exact(df: DataFrame, fraction: float = FRACTION, seed: int = SEED,
                 bucket_bits: int = 16) -> DataFrame:
    """Keep exactly floor(n * fraction) rows: those with the smallest (h, email_id).

    A global sort would pull a third of the table through one task, so the
    hash range is cut into 2^bucket_bits buckets. A histogram of bucket counts
    (at most 2^bucket_bits rows) gives, through a running sum, the bucket that
    holds the boundary. Rows below it are kept as they are; only the boundary
    bucket (about n / 2^bucket_bits rows) is ranked.
    """
    hashed = with_sample_hash(df, seed).withColumn(
        "_bucket", F.shiftright(F.col("h"), 32 - bucket_bits))
    n = hashed.agg(F.count(F.lit(1)).alias("n"))
    k_col = F.floor(F.col("n") * F.lit(fraction))
    hist = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("c"))
    upto = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cum = (hist.withColumn("_cum", F.sum("c").over(upto))
           .withColumn("_before", F.col("_cum") - F.col("c"))
           .crossJoin(F.broadcast(n)).withColumn("_k", k_col)
           .where(F.col("_before") < F.col("_k"))
           .select("_bucket", "_before", "_k", (F.col("_cum") <= F.col("_k")).alias("_whole")))
    joined = hashed.join(F.broadcast(cum), "_bucket", "inner")
    in_bucket = Window.partitionBy("_bucket").orderBy("h", "email_id")
    boundary = (joined.where(~F.col("_whole"))
                .withColumn("_r", F.row_number().over(in_bucket))
                .where(F.col("_before") + F.col("_r") <= F.col("_k")))
    whole = joined.where(F.col("_whole"))
    cols = [c for c in hashed.columns if c != "_bucket"]
    return whole.select(*cols).unionByName(boundary.select(*cols))


def exact_sample_size(n: int, fraction: float = FRACTION) -> int:
    """Number of rows sample_exact keeps out of n."""
    return int(math.floor(n * fraction))
